"""DuckDB SQL equivalents of the feature job outputs."""

from riskloom.queries.encodings_sql import encoding_exprs, risk_exprs, with_card_family
from riskloom.queries.inputs_sql import (
    AMOUNT_RANK,
    TIME_SINCE_LAST_TXN,
    SPLITS,
    ZSCORE,
    unpivot_cells,
    merged,
    deduplicated,
    over_card,
    payments,
    schema,
    stacked,
    velocity,
)
from riskloom.queries.preparation_sql import CLEANED_TEXT


def _cleaned_split(split: str) -> str:
    """Clean the merged split's string columns used in this module and add a ``label`` that is null for test."""
    string_columns = ("productcd", "card4", "p_emaildomain", "devicetype", "deviceinfo")
    replace_exprs = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in string_columns
    )
    label_expr = "isfraud" if split == "train" else "NULL::int"
    return f"(SELECT * REPLACE ({replace_exprs}), {label_expr} AS label FROM {payments(merged(split))})"


def _with_email_group(split: str) -> str:
    frequent_domains_sql = f"SELECT p_emaildomain FROM {_cleaned_split('train')} GROUP BY ALL HAVING count(p_emaildomain) >= 5"
    email_group_expr = f"if(p_emaildomain IS NULL OR p_emaildomain IN ({frequent_domains_sql}), p_emaildomain, '__rare__')"
    return f"(SELECT *, {email_group_expr} AS mail FROM {_cleaned_split(split)})"


def _fitted_features_sql(split: str) -> str:
    rate_expr, frequency_expr = encoding_exprs("train", "mail", split)
    return f"""
        WITH train AS MATERIALIZED (SELECT mail, isfraud FROM {_with_email_group('train')})
        SELECT transactionid, label AS isfraud, mail AS p_emaildomain_group, {rate_expr} AS p_emaildomain_fraud_rate_smooth,
               {frequency_expr} AS p_emaildomain_frequency,
               CASE WHEN t IS NOT NULL THEN floor(day)::int END AS transactiondt_dayofweek,
               floor(card1 / 1000) * amt AS card_family_amt_interaction
        FROM {_with_email_group(split)} r"""


def _non_null_counts_sql(split: str) -> str:
    return f"""(SELECT column_name, if(column_name = 'transactionamt', count(*), count({CLEANED_TEXT})) AS {split}_values
                FROM {unpivot_cells(deduplicated(f'{split}_transaction'))} GROUP BY column_name)"""


FEATURE_ENGINEERING_JOB = stacked(
    "split_name",
    SPLITS,
    lambda split: f"""
SELECT transactionid, {velocity(1)} AS velocity_1h, {TIME_SINCE_LAST_TXN} AS time_since_last_txn,
       {over_card('avg(amt)')} AS card_amt_mean,
       {velocity(1)} * CASE WHEN amt > -1 THEN ln(1 + amt) END AS velocity_amt_interaction,
       if(devicetype = 'mobile', 1, 0) AS is_mobile,
       {encoding_exprs(_cleaned_split('train'), 'p_emaildomain', split)[1]} AS p_emaildomain_frequency, {ZSCORE} AS amt_zscore
FROM {_cleaned_split(split)} r""",
)

FITTED_FEATURE_JOB = stacked("split_name", SPLITS, _fitted_features_sql)

_CARD4_RATE, _CARD4_FREQUENCY = encoding_exprs("train", "card4", "test")

# Output of scoring with saved state, excluding the anomaly flag.
SAVED_STATE_RATES = f"""
WITH train AS MATERIALIZED (SELECT isfraud, card4, p_emaildomain, card_family FROM {with_card_family(_cleaned_split('train'))})
SELECT transactionid, {_CARD4_RATE} AS card4_fraud_rate_smooth, {_CARD4_FREQUENCY} AS card4_frequency,
       {risk_exprs('train', 'p_emaildomain', 'test')[0]} AS email_fraud_rate,
       {risk_exprs('train', 'card_family', 'test')[0]} AS card_family_fraud_rate
FROM {with_card_family(_cleaned_split('test'))} r"""

# Feature analysis metrics, excluding those based on estimates.
ANALYSIS_RATES = f"""
SELECT count(*) AS train_rows, (SELECT count(*) FROM {merged('test')}) AS test_rows, avg(isfraud) AS fraud_rate,
       avg(isfraud) FILTER (hour >= 22 OR hour <= 6) AS night_fraud_rate,
       avg(isfraud) FILTER (hour > 6 AND hour < 22) AS day_fraud_rate
FROM {_cleaned_split('train')}"""

_FOLDS = f"""(
    SELECT transactionid, isfraud, p_emaildomain,
           if(t IS NULL, 0, 4 * (rank() OVER (ORDER BY t NULLS LAST) - 1) // count(t) OVER ()) AS fold_no
    FROM {_cleaned_split('train')})"""

# Cross-validation output for each model, excluding the model's scores.
FOLD_RATES = f"WITH folds AS MATERIALIZED {_FOLDS}" + " UNION ALL ".join(f"""
SELECT transactionid, fold_no, isfraud,
       {encoding_exprs(f'(FROM folds WHERE fold_no < {fold})', 'p_emaildomain', 'test')[0]} AS p_emaildomain_fraud_rate_smooth
FROM folds r WHERE fold_no = {fold}""" for fold in (1, 2, 3))

BATCH_FEATURE_JOB = stacked(
    "split_name",
    SPLITS,
    lambda split: f"""
SELECT transactionid, label AS isfraud, deviceinfo, amt AS transactionamt, {over_card('count(*)')} AS card_amt_count,
       {over_card('quantile_cont(amt, 0.95)')} AS card_amt_p95, {AMOUNT_RANK} AS amt_rank_within_card,
       coalesce(productcd, 'nan') || '_' || coalesce(card4, 'nan') AS productcd_card4_combo
FROM {_cleaned_split(split)}""",
)

BATCH_JOB_WITHOUT_IDENTITY = f"""
SELECT column_name, column_name = 'isfraud' OR test_values IS NOT NULL AS kept,
       if(kept, train_values, NULL) AS train_non_null,
       test_values AS test_non_null
FROM {schema(merged('train'))} LEFT JOIN {_non_null_counts_sql('train')} USING (column_name)
LEFT JOIN {_non_null_counts_sql('test')} USING (column_name)"""
