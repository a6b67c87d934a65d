"""DuckDB reference SQL for the fraud pattern queries."""

from riskloom.queries.inputs_sql import (
    CARD_DEVIATION,
    ZSCORE,
    merged,
    payments,
    velocity,
)

_FRAUD_AGGREGATES = (
    "count(*) AS row_count, sum(isfraud) AS fraud_count, avg(isfraud) AS fraud_rate"
)

CLASS_BALANCE = """
SELECT count(*) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count, row_count - fraud_count AS normal_count,
       avg(isfraud) AS fraud_rate, normal_count / nullif(fraud_count, 0) AS imbalance_ratio
FROM train_transaction"""

FRAUD_RATE_BY_HOUR = """
SELECT grain, coalesce((transactiondt % 86400 + 86400) % 86400, 0) // step * step AS start_second,
       start_second / 3600 AS hour_of_day, count(*) AS row_count, avg(isfraud) AS fraud_rate
FROM train_transaction, (VALUES ('fractional', 1), ('whole', 3600)) grains(grain, step)
GROUP BY grain, start_second"""

FRAUD_RATE_BY_VELOCITY = f"""
SELECT velocity_1h, {_FRAUD_AGGREGATES} FROM (SELECT isfraud, {velocity(1)} AS velocity_1h FROM train_transaction)
WHERE velocity_1h <= 20 GROUP BY velocity_1h"""

NIGHT_FRAUD_LIFT = f"""
SELECT count(*) FILTER (night) AS night_rows, count(*) FILTER (NOT night) AS day_rows,
       avg(isfraud) FILTER (night) AS night_fraud_rate, avg(isfraud) FILTER (NOT night) AS day_fraud_rate,
       night_fraud_rate / nullif(day_fraud_rate, 0) AS lift,
       coalesce(night_fraud_rate > 1.2 * day_fraud_rate, false) AS is_notable
FROM (SELECT isfraud, hour >= 22 OR hour <= 6 AS night FROM {payments()})"""

AMOUNT_DENSITY_BY_CLASS = f"""
WITH logs AS MATERIALIZED (SELECT isfraud, ln(1 + amt) AS x FROM {payments()} WHERE amt > -1),
ranges AS (
    SELECT isfraud, count(*) AS n, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo,
           (max(x) + pad - lo) / 50 AS width
    FROM logs GROUP BY isfraud),
bins AS (SELECT *, lo + bin_no * width AS bin_low, lo + (bin_no + 1) * width AS bin_high
         FROM ranges, range(50) steps(bin_no))
SELECT bins.isfraud, bin_no, bin_low, bin_high, count(x) AS row_count, row_count / max(n) / max(width) AS density
FROM bins LEFT JOIN logs ON logs.isfraud = bins.isfraud AND x >= bin_low AND (x < bin_high OR bin_no = 49)
GROUP BY bins.isfraud, bin_no, bin_low, bin_high"""

FRAUD_RATE_BY_DEVICE = f"""
SELECT CASE WHEN transactionid NOT IN (SELECT transactionid FROM train_identity) THEN 'no_record'
            WHEN devicetype IN ('mobile', 'desktop') THEN devicetype ELSE 'other' END AS device_kind,
       CASE WHEN id_30 LIKE '%Windows%' THEN 'Windows' WHEN id_30 LIKE '%iOS%' THEN 'iOS'
            WHEN id_30 LIKE '%Android%' THEN 'Android' ELSE 'other' END AS os_family,
       {_FRAUD_AGGREGATES}, count(DISTINCT card1) AS card_count, sum(amt * isfraud) AS fraud_amount
FROM {payments(merged('train'))} GROUP BY 1, 2"""

ANOMALY_FLAG_FRAUD_RATES = f"""
SELECT is_amt_outlier, is_amt_extreme, {_FRAUD_AGGREGATES}, fraud_count / nullif(sum(fraud_count) OVER (), 0) AS fraud_share
FROM (SELECT isfraud, if({CARD_DEVIATION} > 2, 1, 0) AS is_amt_outlier, if({ZSCORE} > 3, 1, 0) AS is_amt_extreme
      FROM {payments()})
GROUP BY is_amt_outlier, is_amt_extreme"""
