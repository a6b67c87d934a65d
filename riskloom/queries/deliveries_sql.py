"""DuckDB reference SQL for the CSV ingestion queries."""

from riskloom.queries.encodings_sql import encoding_exprs
from riskloom.queries.inputs_sql import (
    TIME_SINCE_LAST_TXN,
    ZSCORE,
    finite_or_null,
    deduplicated,
    over_card,
    payments,
    schema,
    velocity,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _parse_fields(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields, or yields null if its quoting is malformed."""
    return f"""CASE WHEN regexp_full_match({line} || ',', '((?:{_FIELD_PATTERN}),)+') THEN
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all({line} || ',', '({_FIELD_PATTERN}),', 1)] END"""


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS bigint) END"


def _decimal(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite_or_null(f'try_cast({text} AS double)')} END"


def _field_by_name(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


_CLEANED_VALUES = f"[if(trim(v, ' ') IN ('', 'NA', 'NaN', 'NULL'), NULL, trim(v, ' ')) FOR v IN {_parse_fields('line_text')}]"

# All non-empty, non-header payment lines, with their validation status and main parsed columns.
PAYMENT_LINES = f"""(
    SELECT *, {_parse_integer('fields[1]')} AS transactionid, {_parse_integer('fields[2]')} AS isfraud,
           {_parse_integer('fields[3]')} AS transactiondt,
           {_decimal('fields[4]')} AS transactionamt, {_parse_integer('fields[6]')} AS card1,
           CASE WHEN len(fields) IS DISTINCT FROM 248 THEN 'bad_shape'
                WHEN transactionid IS NOT NULL AND isfraud IN (0, 1) THEN 'ok' ELSE 'bad_key' END AS status
    FROM (SELECT *, {_CLEANED_VALUES} AS fields
          FROM transaction_csv WHERE line_text != '' AND line_text NOT LIKE 'TransactionID,%'))"""

_PAYMENT_FIELDS = f"""(
    SELECT *, {_parse_integer('text')} IS NOT NULL AS is_integer, {_decimal('text')} IS NOT NULL AS is_decimal
    FROM (SELECT line_id, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
          FROM {PAYMENT_LINES} WHERE status != 'bad_shape')
    JOIN {schema('train_transaction')} USING (place))"""

INGEST_TRANSACTION_CSV = f"""
SELECT line_id, status, transactionid, isfraud, transactiondt, coalesce(transactionamt, 0) AS transactionamt, card1,
       fields[11] AS card6, {_decimal('fields[14]')} AS dist1, fields[16] AS p_emaildomain, coerced_fields
FROM {PAYMENT_LINES}
JOIN (SELECT line_id, count(text) FILTER (data_type != 'string' AND NOT if(data_type = 'double', is_decimal,
             is_integer)) AS coerced_fields
      FROM {_PAYMENT_FIELDS} GROUP BY line_id) USING (line_id)
WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, status FROM {PAYMENT_LINES} WHERE status != 'ok'"""

INGEST_IDENTITY_CSV = f"""
WITH headers AS (
    SELECT file_name, line_id AS header_id,
           [regexp_replace(lower(n), '[^a-z0-9]', '_', 'g') FOR n IN {_parse_fields("nullif(line_text, '')")}] AS names
    FROM identity_csv QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)),
records AS (
    SELECT *, {_parse_integer(_field_by_name('transactionid'))} AS transactionid,
           if(len(fields) = len(names), if(transactionid IS NULL, 'bad_key', 'ok'), 'bad_shape') AS status
    FROM (SELECT *, {_CLEANED_VALUES} AS fields
          FROM identity_csv JOIN headers USING (file_name) WHERE line_id != header_id AND line_text != ''))
SELECT line_id, file_name, status, transactionid, {_decimal(_field_by_name('id_02'))} AS id_02,
       {_decimal(_field_by_name('id_18'))} AS id_18,
       {', '.join(f'{_field_by_name(name)} AS {name}' for name in ('id_31', 'id_33', 'devicetype', 'deviceinfo'))}
FROM records WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, file_name, status FROM records WHERE status != 'ok'"""

INFER_CSV_SCHEMA = f"""
SELECT place AS field_no, column_name, count(*) - count(text) AS missing_count, count_if(is_integer) AS integer_count,
       count_if(is_decimal AND NOT is_integer) AS decimal_count,
       count(text) - integer_count - decimal_count AS text_count,
       CASE WHEN text_count > 0 THEN 'string' WHEN integer_count = count(*) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM {_PAYMENT_FIELDS} GROUP BY place, column_name"""

UPSERT_DELIVERED_TRANSACTIONS = f"""
WITH winners AS (
    SELECT * FROM {PAYMENT_LINES} WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY delivered_at DESC, line_id DESC) = 1)
SELECT transactionid, isfraud, transactiondt, transactionamt, card1,
       if(transactionid IN (SELECT transactionid FROM train_transaction), 'updated', 'inserted') AS outcome,
       line_id AS source_line_id
FROM winners
UNION ALL
SELECT transactionid, isfraud, transactiondt, {finite_or_null('transactionamt')}, card1, 'kept', NULL
FROM {deduplicated('train_transaction')} ANTI JOIN winners USING (transactionid)"""

_IS_LATEST_DELIVERY = "row_number() OVER (PARTITION BY transactionid ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1"

REFRESH_FEATURES_FROM_DELIVERIES = f"""
WITH paid AS (
    FROM (FROM train_transaction
          UNION ALL BY NAME SELECT *, fields[16] AS p_emaildomain FROM {PAYMENT_LINES} WHERE status = 'ok')
    QUALIFY {_IS_LATEST_DELIVERY}),
devices AS (
    FROM (FROM train_identity
          UNION ALL BY NAME SELECT transactionid, devicetype, line_id, delivered_at
          FROM ({INGEST_IDENTITY_CSV}) JOIN identity_csv USING (line_id) WHERE status = 'ok')
    QUALIFY {_IS_LATEST_DELIVERY}),
corrected AS MATERIALIZED (
    SELECT transactionid, isfraud, transactiondt, transactionamt, card1, trim(devicetype, ' ') AS devicetype,
           nullif(trim(p_emaildomain, ' '), '') AS mail
    FROM paid LEFT JOIN devices USING (transactionid))
SELECT transactionid, isfraud, amt AS transactionamt, {velocity(1)} AS velocity_1h, {TIME_SINCE_LAST_TXN} AS time_since_last_txn,
       {over_card('avg(amt)')} AS card_amt_mean, if(devicetype = 'mobile', 1, 0) AS is_mobile, {ZSCORE} AS amt_zscore,
       {encoding_exprs('corrected', 'mail', 'train')[0]} AS p_emaildomain_fraud_rate_smooth
FROM {payments('corrected')} r"""
