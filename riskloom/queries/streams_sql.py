"""DuckDB SQL queries that reproduce the final output tables of the streaming jobs."""

from riskloom.queries.deliveries_sql import PAYMENT_LINES
from riskloom.queries.encodings_sql import (
    risk_exprs,
    smoothed_rates_sql,
    with_card_family,
)
from riskloom.queries.inputs_sql import (
    CATEGORICAL,
    SPLITS,
    VELOCITIES,
    merged,
    deduplicated,
    payments,
    stacked,
)

_TRAIN, _TEST = (
    with_card_family(payments(deduplicated(f"{split}_transaction"))) for split in SPLITS
)

STREAM_INGEST_CSV = f"""
SELECT delivered.file_name, count(*) - count(status) AS skipped_lines,
       count(*) FILTER (status = 'bad_shape') AS bad_shape_lines,
       count(*) FILTER (status = 'bad_key') AS bad_key_lines, count(*) FILTER (status = 'ok') AS accepted_lines,
       count(*) FILTER (status = 'ok' AND isfraud = 1) AS fraud_lines,
       coalesce(sum(transactionamt) FILTER (status = 'ok'), 0) AS amount_sum
FROM transaction_csv delivered LEFT JOIN {PAYMENT_LINES} USING (line_id) GROUP BY delivered.file_name"""

STREAM_MERGE_IDENTITY = f"""
SELECT transactionid, transactiondt, card1, transactionid IN (SELECT transactionid FROM test_identity) AS has_identity,
       devicetype, id_30, id_31
FROM {merged('test')}"""

STREAM_SCORE_TRANSACTIONS = f"""
WITH train AS MATERIALIZED (SELECT isfraud, card1, card_family, p_emaildomain, amt FROM {_TRAIN})
SELECT transactionid, {risk_exprs('train', 'p_emaildomain', 'test')[0]} AS email_fraud_rate,
       {risk_exprs('train', 'card_family', 'test')[0]} AS card_family_fraud_rate,
       abs(amt - usual) / (spread + 1e-6) AS amt_deviation_from_mean,
       if(amt_deviation_from_mean > 2, 1, 0) AS is_amt_outlier
FROM {_TEST} r
LEFT JOIN (SELECT card1, if(min(amt) = max(amt), min(amt), avg(amt)) AS usual, stddev_samp(amt) AS spread
           FROM train GROUP BY card1)
USING (card1)"""

STREAM_CARD_VELOCITY = f"SELECT transactionid, {VELOCITIES} FROM {_TEST}"

STREAM_CARD_PROFILES = f"""
SELECT card1, count(*) AS card_amt_count, count_if(streamed) AS streamed_count, avg(amt) AS card_amt_mean,
       stddev_samp(amt) AS card_amt_std, min(amt) AS card_amt_min, max(amt) AS card_amt_max, min(t) AS first_time,
       max(t) AS last_time
FROM (SELECT card1, amt, t, false AS streamed FROM {_TRAIN} UNION ALL SELECT card1, amt, t, true FROM {_TEST})
WHERE card1 IS NOT NULL GROUP BY card1"""

STREAM_CATEGORY_ENCODINGS = stacked(
    "column_name",
    CATEGORICAL,
    lambda column: f"""
SELECT category, frequency, fraud_count, rate AS fraud_rate_smooth
FROM {smoothed_rates_sql(_TRAIN, column)} WHERE category IS NOT NULL""",
)

STREAM_HOURLY_FRAUD_RATE = f"""
SELECT floor(t / 3600)::bigint * 3600 AS hour_start, count(*) AS row_count, sum(isfraud) AS fraud_count,
       avg(isfraud) AS fraud_rate,
       sum(amt) AS amount_sum, sum(amt * isfraud) AS fraud_amount
FROM {_TRAIN} WHERE t IS NOT NULL GROUP BY hour_start"""
