"""DuckDB SQL equivalents of the profiling queries."""

from collections.abc import Mapping

from riskloom.functions.names import (
    CATEGORY_KEYWORDS,
    DERIVED_KEYWORDS,
    GROUP_KEYWORDS,
    KIND_KEYWORDS,
)
from riskloom.queries.inputs_sql import (
    RAW_TABLES,
    SPLITS,
    TRAIN_TABLES,
    unpivot_cells,
    correlations_sql,
    merged,
    unpivot_numeric_cells,
    stacked,
)

_SKEWNESS = "CASE WHEN count(x) > 2 THEN if(min(x) = max(x), 0, skewness(centred)) END"
_IS_STRONG_CORRELATION = "abs(round(correlation, 9)) > 0.7"


def _with_centred_values(source: str) -> str:
    return f"(SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS centred FROM {source})"


def _family_match_exprs(name_expr: str, keywords_by_family: Mapping[str, str]) -> str:
    """Build comma-separated expressions, one per family, that return its name on a keyword match and null otherwise."""
    return ", ".join(
        f"if(regexp_matches({name_expr}, '{keywords.replace(' ', '|')}'), '{family}', NULL)"
        for family, keywords in keywords_by_family.items()
    )


def _raw_merged(split: str) -> str:
    return f"(SELECT * FROM {split}_transaction LEFT JOIN {split}_identity USING (transactionid))"


_CATEGORY = f"coalesce({_family_match_exprs('lower(column_name)', CATEGORY_KEYWORDS)}, 'original')"
_DISTINCT_COUNT = "if(data_type = 'double', count(DISTINCT x), count(DISTINCT text))"

MISSING_VALUES = stacked(
    "table_name",
    RAW_TABLES,
    lambda table: f"""
SELECT column_name, count_if(NOT present) AS missing_count, 100 * missing_count / count(*) AS missing_pct,
       row_number() OVER (ORDER BY missing_count DESC, column_name) AS missing_rank, missing_rank <= 10 AS in_top_10
FROM {unpivot_cells(table)} GROUP BY column_name HAVING missing_count > 0""",
)

DESCRIBE_NUMERIC = stacked(
    "table_name",
    TRAIN_TABLES,
    lambda table: f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(centred) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM {_with_centred_values(unpivot_numeric_cells(table))} GROUP BY column_name""",
)

NUMERIC_HISTOGRAMS = stacked(
    "table_name",
    TRAIN_TABLES,
    lambda table: f"""
WITH seen AS MATERIALIZED (SELECT column_name, x FROM {unpivot_numeric_cells(table)} WHERE present),
ranges AS (SELECT column_name, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
           FROM seen GROUP BY column_name),
counts AS (
    SELECT column_name, least(floor(10 * (x - lo) / (hi - lo)), 9)::int AS bin_no, count(*) AS n
    FROM seen JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high,
       coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)""",
)

CONSTANT_AND_SKEWED_COLUMNS = stacked(
    "table_name",
    TRAIN_TABLES,
    lambda table: f"""
SELECT column_name, CASE WHEN count(DISTINCT x) <= 1 THEN 'constant'
                         WHEN abs({_SKEWNESS}) > 3 THEN 'skewed' END AS issue,
       count(x) AS value_count, {_SKEWNESS} AS skewness
FROM {_with_centred_values(unpivot_numeric_cells(table))} GROUP BY column_name HAVING issue IS NOT NULL""",
)

SPLIT_DISTRIBUTION_SHIFT = f"""
WITH seen AS MATERIALIZED (
    SELECT 'train' AS split, column_name, x FROM {unpivot_numeric_cells('train_transaction')}
    UNION ALL SELECT 'test', column_name, x FROM {unpivot_numeric_cells('test_transaction')}),
ranges AS (
    SELECT column_name, min(x) FILTER (split = 'train') AS lo, max(x) FILTER (split = 'train') AS hi,
           count_if(split = 'train') AS train_rows, count_if(split = 'test') AS test_rows
    FROM seen GROUP BY column_name HAVING train_rows > 0 AND test_rows > 0),
shares AS (
    SELECT column_name,
           CASE WHEN x IS NULL THEN 'missing' WHEN x < lo THEN 'below' WHEN x > hi OR hi IS NULL THEN 'above'
                WHEN x = hi THEN '9'
                ELSE least(floor(10 * (x - lo) / (hi - lo)), 9)::int::varchar END AS cell,
           count_if(split = 'train') / max(train_rows) AS train, count_if(split = 'test') / max(test_rows) AS test
    FROM seen JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, sum(if(cell = 'missing', train, 0)) AS missing_rate_train,
       sum(if(cell = 'missing', test, 0)) AS missing_rate_test,
       sum(if(cell IN ('below', 'above'), test, 0)) AS out_of_range_rate, sum(abs(train - test)) / 2 AS shift
FROM shares GROUP BY column_name"""

COMPARE_SPLITS = f"""
WITH counted AS (
    SELECT split_name, column_name, data_type, count(*) AS n, count_if(present) AS filled,
           column_name != 'isfraud' AS is_feature,
           count(*) OVER (PARTITION BY column_name) = 2 AS shared
    FROM ({stacked('split_name', SPLITS, lambda split: f'FROM {unpivot_cells(_raw_merged(split))}')})
    GROUP BY split_name, column_name, data_type)
SELECT split_name, max(n) AS row_count, count(*) AS column_count, sum(n) AS cell_count, sum(filled) / sum(n) AS density,
       count_if(filled < n) AS columns_with_missing, count_if(is_feature) AS feature_count,
       count_if(is_feature AND data_type != 'string') AS numeric_features,
       count_if(data_type = 'string') AS text_features,
       count_if(is_feature AND shared) AS common_features,
       coalesce(list(column_name ORDER BY column_name) FILTER (is_feature AND NOT shared), []) AS own_features,
       max(feature_count) OVER () - min(feature_count) OVER () AS feature_difference
FROM counted GROUP BY split_name"""

COLUMN_FAMILY_OVERVIEW = stacked(
    "table_name",
    RAW_TABLES,
    lambda table: f"""
WITH counted AS MATERIALIZED (SELECT column_name, data_type, avg((NOT present)::int) AS gaps
                              FROM {unpivot_cells(table)} GROUP BY ALL)
SELECT scheme, family, count(*) AS column_count, count_if(gaps > 0) AS columns_with_missing, avg(gaps) AS missing_rate
FROM (SELECT gaps, 'type' AS scheme, data_type AS family FROM counted
      UNION ALL SELECT gaps, 'category', {_CATEGORY} FROM counted
      UNION ALL SELECT gaps, 'group', unnest([{_family_match_exprs('lower(column_name)', GROUP_KEYWORDS)}]) FROM counted
      UNION ALL SELECT gaps, 'kind', unnest([{_family_match_exprs('column_name', KIND_KEYWORDS)}]) FROM counted
      UNION ALL SELECT gaps, 'kind', 'Original'
                FROM counted WHERE NOT regexp_matches(column_name, '{DERIVED_KEYWORDS.replace(' ', '|')}'))
WHERE family IS NOT NULL GROUP BY scheme, family""",
)

FEATURE_METADATA_REPORT = f"""
SELECT column_name AS feature_name, train.data_type, {_CATEGORY} AS category, train.gaps AS missing_rate_train,
       coalesce(test.gaps, 1) AS missing_rate_test, train.seen AS unique_values_train,
       coalesce(test.seen, 0) AS unique_values_test,
       min_value, max_value, mean_value
FROM (SELECT column_name, data_type, avg((NOT present)::int) AS gaps, {_DISTINCT_COUNT} AS seen,
             min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
      FROM {unpivot_cells(merged('train'))} WHERE column_name != 'isfraud' GROUP BY column_name, data_type) train
LEFT JOIN (SELECT column_name, avg((NOT present)::int) AS gaps, {_DISTINCT_COUNT} AS seen
           FROM {unpivot_cells(merged('test'))} GROUP BY column_name, data_type) test USING (column_name)"""

CORRELATION_MATRIX = stacked(
    "table_name",
    TRAIN_TABLES,
    lambda table: f"""
SELECT feature1, feature2, pair_count, correlation FROM {correlations_sql(table)} WHERE place1 < place2""",
)

HIGH_CORRELATION_PAIRS = f"""
SELECT feature1, feature2, correlation, pair_count
FROM {correlations_sql(merged('train'))} WHERE place1 < place2 AND {_IS_STRONG_CORRELATION}"""

CORRELATION_VARIANCE_TOP = f"""
WITH matrix AS MATERIALIZED {correlations_sql('train_transaction')},
kept AS (
    SELECT feature1 AS feature, var_samp(correlation) AS spread,
           row_number() OVER (ORDER BY round(spread, 9) DESC NULLS LAST, place1) AS place
    FROM matrix GROUP BY feature1, place1 QUALIFY place <= 50)
SELECT feature1, feature2, a.place AS rank1, b.place AS rank2, a.spread AS variance1, b.spread AS variance2, correlation
FROM matrix JOIN kept a ON a.feature = feature1 JOIN kept b ON b.feature = feature2 WHERE a.place > b.place"""

RAW_EXPLORATION_JOB = stacked(
    "table_name",
    TRAIN_TABLES,
    lambda table: f"""
SELECT *
FROM (SELECT column_name, data_type != 'string' AS is_numeric, 100 * avg((NOT present)::int) AS missing_pct,
             avg(x) AS mean_value,
             stddev_samp(centred) AS std_value, min(x) AS min_value, median(x) AS median_value, max(x) AS max_value,
             if(is_numeric, count(DISTINCT x) <= 1, NULL) AS is_constant,
             if(is_numeric, coalesce(abs({_SKEWNESS}) > 3, false), NULL) AS is_skewed
      FROM {_with_centred_values(unpivot_cells(table))} GROUP BY column_name, is_numeric)
LEFT JOIN (SELECT feature1 AS column_name, count(*) FILTER (place1 != place2 AND {_IS_STRONG_CORRELATION}) AS correlated_columns
           FROM {correlations_sql(table)} GROUP BY feature1) USING (column_name)""",
)
