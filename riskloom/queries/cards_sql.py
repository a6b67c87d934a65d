"""DuckDB reference SQL for the card queries."""

from riskloom.queries.inputs_sql import (
    AMOUNT_RANK,
    CARD_DEVIATION,
    CARD_MEAN,
    TIME_SINCE_LAST_TXN,
    SPLITS,
    VELOCITIES,
    ZSCORE,
    merged,
    deduplicated,
    over_card,
    payments,
    stacked,
    velocity,
)

CARD_VELOCITY = f"SELECT transactionid, {VELOCITIES} FROM train_transaction"

CARD_TIME_GAPS = """
SELECT transactionid, coalesce(t - lag(t) OVER card, 0) AS time_since_last_txn,
       coalesce(lead(t) OVER card - t, 0) AS time_to_next_txn
FROM (SELECT *, CASE WHEN card1 IS NOT NULL THEN transactiondt END AS t FROM train_transaction)
WINDOW card AS (PARTITION BY card1 ORDER BY t, transactionid)"""

VELOCITY_WITH_TRAIN_HISTORY = f"""
SELECT transactionid, {VELOCITIES}, {TIME_SINCE_LAST_TXN} AS time_since_last_txn
FROM (SELECT transactionid, card1, transactiondt, true AS is_new FROM test_transaction
      UNION SELECT transactionid, card1, transactiondt, false
            FROM train_transaction ANTI JOIN test_transaction USING (transactionid))
QUALIFY is_new"""

CARD_AMOUNT_STATS = f"""
SELECT card1, count(*) AS card_amt_count, avg(amt) AS card_amt_mean, stddev_samp(amt) AS card_amt_std,
       min(amt) AS card_amt_min,
       max(amt) AS card_amt_max, quantile_cont(amt, 0.25) AS card_amt_p25, quantile_cont(amt, 0.5) AS card_amt_median,
       quantile_cont(amt, 0.75) AS card_amt_p75, quantile_cont(amt, 0.95) AS card_amt_p95
FROM {payments()} WHERE card1 IS NOT NULL GROUP BY card1"""

CARD_AMOUNT_OUTLIERS = f"""
SELECT *, if(amt_deviation_from_mean > 2, 1, 0) AS is_amt_outlier
FROM (SELECT transactionid, {CARD_MEAN} AS card_amt_mean, {over_card('stddev_samp(amt)')} AS card_amt_std,
             {CARD_DEVIATION} AS amt_deviation_from_mean
      FROM {payments()})"""

CARD_OUTLIERS_FROM_PAST = f"""
SELECT * EXCLUDE (amt), abs(amt - past_mean) / (past_std + 1e-6) AS amt_deviation_from_past,
       if(amt_deviation_from_past > 2, 1, 0) AS is_amt_outlier
FROM (SELECT transactionid, amt, count(known) OVER past AS past_count,
             if(min(known) OVER past = max(known) OVER past, min(known) OVER past, avg(known) OVER past) AS past_mean,
             stddev_samp(known) OVER past AS past_std
      FROM (SELECT *, CASE WHEN card1 IS NOT NULL AND t IS NOT NULL THEN amt END AS known
            FROM {payments(deduplicated('train_transaction'))})
      WINDOW past AS (PARTITION BY card1, t IS NULL ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

AMOUNT_RANK_WITHIN_CARD = (
    f"SELECT transactionid, {AMOUNT_RANK} AS amt_rank_within_card FROM {payments()}"
)

AMOUNT_ZSCORE = stacked(
    "split_name",
    SPLITS,
    lambda split: f"""
SELECT transactionid, {ZSCORE} AS amt_zscore, if({ZSCORE} > 3, 1, 0) AS is_amt_extreme
FROM {payments(f'{split}_transaction')}""",
)

BEHAVIOR_CONSISTENCY = f"""
SELECT *, 1 / (transactiondt_hour_user_std + 1e-6) AS transactiondt_hour_consistency,
       1 / (is_weekend_user_std + 1e-6) AS is_weekend_consistency,
       1 / (transactionamt_user_std + 1e-6) AS transactionamt_consistency
FROM (SELECT transactionid, {over_card('stddev_samp(hour)')} AS transactiondt_hour_user_std,
             {over_card('stddev_samp((day IN (5, 6))::int)')} AS is_weekend_user_std,
             {over_card('stddev_samp(amt)')} AS transactionamt_user_std
      FROM {payments()})"""

BEHAVIOR_INTERACTIONS = f"""
SELECT transactionid, hour * {AMOUNT_RANK} AS amt_rank_hour_interaction,
       {velocity(1)} * CASE WHEN amt > -1 THEN ln(1 + amt) END AS velocity_amt_interaction
FROM {payments()}"""

LINKED_CARD_GROUPS = f"""
WITH RECURSIVE paid AS MATERIALIZED (
    SELECT card1, isfraud, deviceinfo, id_19, id_20 FROM {merged('train')} WHERE card1 IS NOT NULL),
uses AS (SELECT DISTINCT * EXCLUDE (isfraud)
         FROM paid WHERE trim(deviceinfo, ' ') != '' AND isfinite(id_19) AND isfinite(id_20)),
links AS MATERIALIZED (SELECT DISTINCT a.card1 AS here, b.card1 AS there
                       FROM uses a JOIN uses b USING (deviceinfo, id_19, id_20)),
reached(card1, here) AS (SELECT card1, card1 FROM paid UNION SELECT card1, there FROM reached JOIN links USING (here)),
members AS (SELECT card1, min(here) AS group_id FROM reached GROUP BY card1)
SELECT * FROM members
JOIN (SELECT group_id, count(DISTINCT card1) AS group_cards, count(*) AS group_rows, avg(isfraud) AS group_fraud_rate
      FROM paid JOIN members USING (card1) GROUP BY group_id) USING (group_id)"""
