"""DuckDB SQL equivalents of the data preparation queries."""

from riskloom.queries.inputs_sql import (
    RAW_TABLES,
    SPLITS,
    TRAIN_TABLES,
    unpivot_cells,
    finite_or_null,
    merged,
    unpivot_numeric_cells,
    deduplicated,
    schema,
    stacked,
)

# Trimmed cell text, or null if the value is missing or blank.
CLEANED_TEXT = "CASE WHEN present THEN nullif(trim(text, ' '), '') END"

CLEAN_RAW_TABLES = stacked(
    "table_name",
    RAW_TABLES,
    lambda table: f"""
SELECT column_name, rows_before, rows_after, nulls_before, nulls_after, values_changed
FROM (SELECT column_name, count(*) AS rows_before, count(*) - count(text) AS nulls_before
      FROM {unpivot_cells(table)} GROUP BY ALL)
JOIN (SELECT column_name, count(*) AS rows_after, count(*) - count({CLEANED_TEXT}) AS nulls_after,
             count_if({CLEANED_TEXT} IS DISTINCT FROM text) AS values_changed
      FROM {unpivot_cells(deduplicated(table))} GROUP BY ALL) USING (column_name)""",
)

IMPUTE_MISSING_VALUES = f"""
WITH cleaned AS MATERIALIZED (
    SELECT column_name, data_type, x, {CLEANED_TEXT} AS text FROM {unpivot_cells(deduplicated('train_transaction'))}
    WHERE column_name NOT IN ('transactionid', 'isfraud', 'transactiondt', 'card1')),
modes AS (
    SELECT column_name, first(text ORDER BY n DESC, text) AS commonest
    FROM (SELECT column_name, text, count(*) AS n
          FROM cleaned WHERE data_type = 'string' AND text IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT column_name, missing_count,
       CASE WHEN NOT kept THEN 'dropped' WHEN missing_count > 0 THEN 'filled' ELSE 'complete' END AS outcome,
       if(kept, middle, NULL) AS fill_number, if(kept, commonest, NULL) AS fill_text, if(kept, 0, NULL) AS missing_after
FROM (SELECT column_name, count(*) - count(text) AS missing_count, missing_count * 10 <= count(*) * 9 AS kept,
             median(x) AS middle
      FROM cleaned GROUP BY column_name)
LEFT JOIN modes USING (column_name)"""

DOWNCAST_NUMERIC_COLUMNS = stacked(
    "table_name",
    TRAIN_TABLES,
    lambda table: f"""
SELECT column_name, data_type AS source_type,
       CASE WHEN data_type = 'double' THEN if(max(abs(coalesce(try_cast(x AS float), 0)::double - x)) > 0.0005,
       'double', 'float')
            WHEN count(x) = 0 OR min(x) >= -128 AND max(x) <= 127 THEN 'tinyint'
            WHEN min(x) >= -32768 AND max(x) <= 32767 THEN 'smallint'
            WHEN min(x) >= -2147483648 AND max(x) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type,
       min(x) AS min_value, max(x) AS max_value
FROM {unpivot_numeric_cells(table)} GROUP BY column_name, data_type""",
)

MERGE_IDENTITY = stacked(
    "split_name",
    SPLITS,
    lambda split: f"""
SELECT t.transactionid, card1, productcd, i.transactionid IS NOT NULL AS has_identity, id_31, devicetype, deviceinfo
FROM {split}_transaction t LEFT JOIN {split}_identity i ON t.transactionid = i.transactionid""",
)

MERGE_AUDIT = stacked(
    "split_name",
    SPLITS,
    lambda split: f"""
WITH t AS (SELECT transactionid AS id FROM {split}_transaction), i AS (SELECT transactionid AS id FROM {split}_identity)
SELECT *, matched_rows / nullif(transaction_rows, 0) AS coverage
FROM (SELECT (SELECT count(*) FROM t) AS transaction_rows, (SELECT count(*) FROM i) AS identity_rows,
             (SELECT count(*) FROM t LEFT JOIN i USING (id)) AS merged_rows,
             (SELECT count(*) FROM t SEMI JOIN i USING (id)) AS matched_rows,
             (SELECT count(*) FROM i ANTI JOIN t USING (id)) AS orphan_rows,
             (SELECT count(*) FROM (SELECT id FROM t GROUP BY id HAVING count(*) > 1)) AS repeated_transaction_ids,
             (SELECT count(*) FROM (SELECT id FROM i GROUP BY id HAVING count(*) > 1)) AS repeated_identity_ids)""",
)

ALIGN_SPLITS = f"""
WITH sides AS (
    SELECT *, CASE WHEN column_name = 'isfraud' THEN 'label' WHEN test_type IS NULL THEN 'train_only'
                   WHEN train_type IS NULL THEN 'test_only' ELSE 'common' END AS status
    FROM (SELECT column_name, place, data_type AS train_type, count(text) AS in_train
          FROM {unpivot_cells(merged('train'))} GROUP BY ALL)
    FULL JOIN (SELECT column_name, data_type AS test_type, count(text) AS in_test
               FROM {unpivot_cells(merged('test'))} GROUP BY ALL)
    USING (column_name))
SELECT column_name, status, train_type, test_type, aligned.* EXCLUDE (column_name, widths)
FROM sides
LEFT JOIN (SELECT column_name, row_number() OVER (ORDER BY place) AS aligned_position,
                  ['int', 'bigint', 'double', 'string'] AS widths,
                  widths[greatest(list_position(widths, train_type), list_position(widths, test_type))] AS aligned_type,
                  in_train AS train_non_null, in_test AS test_non_null
           FROM sides WHERE status = 'common') aligned USING (column_name)"""


def _train_median(name: str) -> str:
    return f"(SELECT coalesce(median({finite_or_null(name)}), 0) FROM {merged('train')}) AS {name}"


CONFORM_TO_TRAIN_SCHEMA = f"""
SELECT transactionid, card5::double AS card5, v199, {', '.join(map(_train_median, ('v200', 'v201', 'id_18')))},
       id_32::double AS id_32, devicetype, missing_count, extra_count, missing_count + extra_count = 0 AS is_consistent
FROM {merged('test')},
     (SELECT count_if(found.place IS NULL) AS missing_count, count_if(wanted.place IS NULL) AS extra_count
      FROM {schema(merged('train'))} wanted FULL JOIN {schema(merged('test'))} found USING (column_name)
      WHERE column_name != 'isfraud')"""

EXPORT_SORTED_BY_CARD_TIME = """
SELECT row_number() OVER (ORDER BY card1 NULLS LAST, transactiondt NULLS LAST, transactionid) - 1 AS row_no,
       card1, transactiondt, transactionid
FROM train_transaction"""
