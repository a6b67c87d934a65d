"""Feature importance and feature selection queries in DuckDB SQL."""

from riskloom.queries.inputs_sql import (
    ZSCORE,
    correlations_sql,
    finite_or_null,
    importance_sql,
    merged,
    unpivot_numeric_cells,
    payments,
    schema,
    velocity,
)

_TOP_TEN = (
    f"(SELECT * FROM {importance_sql('train_transaction')} WHERE importance_rank <= 10)"
)
_IN_TOP_TEN = "column_name IN (SELECT feature_name FROM top_ten)"
_NOT_ID_OR_LABEL = "column_name NOT IN ('transactionid', 'isfraud')"


def _selection_decisions_sql(train_table: str, test_table: str) -> str:
    """Build a subquery returning the selection decision and ordinal position (``place``) of each train column."""
    in_test = f"column_name IN (SELECT column_name FROM {schema(test_table)})"
    return f"""(
        SELECT column_name, place,
               CASE WHEN NOT ({_NOT_ID_OR_LABEL}) THEN 'kept' WHEN NOT {in_test} THEN 'not_in_test'
                    WHEN seen <= 1 THEN 'constant'
                    WHEN partner IS NOT NULL THEN 'correlated' ELSE 'kept' END AS decision,
               partner, correlation
        FROM {schema(train_table)}
        LEFT JOIN (SELECT column_name, count(DISTINCT x) AS seen FROM {unpivot_numeric_cells(train_table)} GROUP BY ALL) USING (column_name)
        LEFT JOIN (SELECT feature2 AS column_name, arg_min(feature1, place1) AS partner,
                          arg_min(correlation, place1) AS correlation
                   FROM {correlations_sql(train_table, f'{_NOT_ID_OR_LABEL} AND {in_test}')}
                   WHERE place1 < place2 AND abs(round(correlation, 9)) > 0.7 GROUP BY feature2) USING (column_name))"""


FEATURE_IMPORTANCE_RANKING = f"SELECT *, importance_rank <= 15 AS in_top_15 FROM {importance_sql(merged('train'))}"

TOP_FEATURE_CORRELATIONS = f"""
WITH top_ten AS MATERIALIZED {_TOP_TEN}
SELECT feature1, feature2, a.importance_rank AS rank1, b.importance_rank AS rank2, correlation
FROM {correlations_sql('train_transaction', _IN_TOP_TEN)}
JOIN top_ten a ON a.feature_name = feature1 JOIN top_ten b ON b.feature_name = feature2"""

CLASS_CONTRAST = f"""
SELECT feature_name, importance_rank, avg(x) FILTER (y = 1) AS fraud_mean, avg(x) FILTER (y = 0) AS normal_mean,
       abs(fraud_mean - normal_mean) AS mean_difference, {finite_or_null('corr(x, y)')} AS label_correlation
FROM {_TOP_TEN} JOIN {unpivot_numeric_cells('train_transaction', 'isfraud')} ON column_name = feature_name
GROUP BY feature_name, importance_rank"""

_REPRESENTATIVE_FEATURES = f"""(
    SELECT isfraud, hour, amt, {velocity(1)} AS recent, if(devicetype = 'mobile', 1, 0) AS mobile,
           if(productcd IS NULL, 1, count(*) OVER (PARTITION BY productcd)) AS product_rows,
           if(hour >= 22 OR hour <= 6, amt, 0) AS at_night, {ZSCORE} AS zscore
    FROM {payments(merged('train'))})"""

FEATURE_GROUP_SUMMARY = f"""
SELECT feature_group, count(*) AS feature_count, avg(importance_score) AS mean_score,
       row_number() OVER (ORDER BY mean_score DESC, feature_group) = 1 AS is_best
FROM {importance_sql(_REPRESENTATIVE_FEATURES)}
JOIN (VALUES ('hour', 'temporal'), ('hour', 'amount'), ('amt', 'amount'), ('recent', 'temporal'), ('mobile', 'device'),
             ('product_rows', 'frequency'), ('at_night', 'amount'), ('at_night', 'interaction'), ('zscore', 'amount'),
             ('zscore', 'anomaly')) members(feature_name, feature_group) USING (feature_name)
GROUP BY feature_group"""

FEATURE_SELECTION = f"SELECT * EXCLUDE (place) FROM {_selection_decisions_sql(merged('train'), merged('test'))}"

_IS_CANDIDATE_FEATURE = f"{_NOT_ID_OR_LABEL} AND column_name IN (SELECT column_name FROM decided WHERE decision = 'kept')"

TOP_K_FEATURE_SELECTION = f"""
WITH decided AS MATERIALIZED {_selection_decisions_sql(merged('train'), merged('test'))}
SELECT column_name, if(importance_rank > 15, 'outside_top_k', decision) AS decision, importance_score, importance_rank
FROM decided LEFT JOIN {importance_sql(merged('train'), _IS_CANDIDATE_FEATURE)} ON feature_name = column_name"""

GREEDY_FEATURE_PRUNING = f"""
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT feature_name, importance_rank, seen <= 1 AS is_constant, coalesce(related, []) AS related
    FROM {importance_sql('train_transaction', _NOT_ID_OR_LABEL)}
    JOIN (SELECT column_name AS feature_name, count(DISTINCT x) AS seen
          FROM {unpivot_numeric_cells('train_transaction')} GROUP BY ALL)
    USING (feature_name)
    LEFT JOIN (SELECT feature1 AS feature_name, list(feature2) AS related FROM {correlations_sql('train_transaction')}
               WHERE abs(round(correlation, 9)) > 0.7 GROUP BY ALL) USING (feature_name)),
walk(feature_name, importance_rank, decision, blocked_by, kept) AS (
    SELECT '', 0::bigint, '', '', []::varchar[]
    UNION ALL
    SELECT ranked.feature_name, ranked.importance_rank,
           CASE WHEN is_constant THEN 'constant' WHEN list_has_any(kept, related) THEN 'redundant'
                ELSE 'kept' END AS verdict,
           [name FOR name IN kept IF list_contains(related, name)][1],
           if(verdict = 'kept', kept || [ranked.feature_name], kept)
    FROM walk JOIN ranked ON ranked.importance_rank = walk.importance_rank + 1)
SELECT * EXCLUDE (kept) FROM walk WHERE importance_rank > 0"""

SELECTION_SUMMARY_REPORT = f"""
SELECT count(*) AS total_features_after_engineering, count_if(decision = 'kept') AS final_selected_features,
       1 - final_selected_features / count(*) AS reduction_ratio,
       (SELECT count(*) FROM train_transaction) AS train_samples,
       (SELECT count(*) FROM test_transaction) AS test_samples,
       (SELECT sum(isfraud) FROM train_transaction) AS fraud_rows,
       (SELECT sum(1 - isfraud) FROM train_transaction) AS normal_rows,
       list(column_name ORDER BY place) FILTER (decision = 'kept') AS selected_features,
       list(column_name ORDER BY place) FILTER (decision != 'kept') AS dropped_features
FROM {_selection_decisions_sql('train_transaction', 'test_transaction')}
WHERE decision != 'not_in_test' AND column_name != 'isfraud'"""
