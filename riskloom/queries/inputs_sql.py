"""Shared DuckDB SQL fragments for the queries. They favour readability over performance."""

from __future__ import annotations

from collections.abc import Callable, Iterable

SPLITS = ("train", "test")
TRAIN_TABLES = ("train_transaction", "train_identity")
RAW_TABLES = (*TRAIN_TABLES, "test_transaction", "test_identity")
CATEGORICAL = (
    "productcd",
    "card4",
    "card6",
    "p_emaildomain",
    "r_emaildomain",
    "m1",
    "m2",
    "m3",
)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def deduplicated(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table})"


def merged(split: str) -> str:
    return f"(SELECT * FROM {deduplicated(f'{split}_transaction')} LEFT JOIN {deduplicated(f'{split}_identity')} USING (transactionid))"


def stacked(
    label_column: str, names: Iterable[str], build_query: Callable[[str], str]
) -> str:
    return " UNION ALL ".join(
        f"(SELECT '{name}' AS {label_column}, * FROM ({build_query(name)}))"
        for name in names
    )


def payments(source: str = "train_transaction") -> str:
    """Build a subquery that adds the zero-filled amount ``amt``, time ``t`` and fractional ``hour`` and ``day``."""
    return f"""(
        SELECT *, coalesce({finite_or_null('transactionamt')}, 0) AS amt, transactiondt AS t,
               coalesce((t % 86400 + 86400) % 86400, 0) / 3600 AS hour,
               coalesce((t % 604800 + 604800) % 604800, 0) / 86400 AS day
        FROM {source})"""


def velocity(hours: int) -> str:
    window_spec = f"PARTITION BY card1 ORDER BY transactiondt RANGE BETWEEN {hours * 3600 - 1} PRECEDING AND CURRENT ROW"
    return f"CASE WHEN card1 IS NULL OR transactiondt IS NULL THEN 1 ELSE count(*) OVER ({window_spec}) END"


def over_card(agg_expr: str) -> str:
    return f"CASE WHEN card1 IS NOT NULL THEN {agg_expr} OVER (PARTITION BY card1) END"


VELOCITIES = ", ".join(
    f"{velocity(hours)} AS velocity_{hours}h" for hours in (1, 24, 168)
)
TIME_SINCE_LAST_TXN = """coalesce(CASE WHEN card1 IS NOT NULL THEN transactiondt
    - lag(transactiondt) OVER (PARTITION BY card1 ORDER BY transactiondt NULLS LAST, transactionid) END, 0)"""
AMOUNT_RANK = f"""(rank() OVER (PARTITION BY card1 ORDER BY amt) + count(*) OVER (PARTITION BY card1 ORDER BY amt))
    / 2 / {over_card('count(*)')}"""
CARD_MEAN = f"if({over_card('min(amt)')} = {over_card('max(amt)')}, amt, {over_card('avg(amt)')})"
CARD_DEVIATION = f"abs(amt - {CARD_MEAN}) / ({over_card('stddev_samp(amt)')} + 1e-6)"
ZSCORE = "abs(amt - avg(amt) OVER ()) / nullif(stddev_pop(amt) OVER (), 0)"


def schema(source: str) -> str:
    """Build a subquery that lists the source's columns with their 1-based position (``place``) and ``data_type``."""
    return f"""(
        SELECT column_name, row_number() OVER () AS place,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE SELECT * FROM {source}))"""


def unpivot_cells(source: str, label_expr: str = "0") -> str:
    """Unpivot to one row per cell, with its raw ``text``, finite numeric value ``x`` and ``present`` flag."""
    return f"""(
        SELECT *, CASE WHEN data_type != 'string' THEN {finite_or_null('try_cast(text AS double)')} END AS x,
               if(data_type = 'string', text IS NOT NULL, x IS NOT NULL) AS present
        FROM (SELECT * FROM (SELECT row_number() OVER () AS row_no, {label_expr} AS y, COLUMNS(*)::varchar FROM {source})
              UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no, y)))))
        JOIN {schema(source)} USING (column_name))"""


def unpivot_numeric_cells(source: str, label_expr: str = "0") -> str:
    return f"(SELECT * FROM {unpivot_cells(source, label_expr)} WHERE data_type != 'string')"


def correlations_sql(source: str, column_filter: str = "true") -> str:
    """Build a subquery for the full correlation matrix of the numeric columns matching ``column_filter``."""
    return f"""(
        WITH lists AS MATERIALIZED (
            SELECT column_name, place, list(x ORDER BY row_no) AS xs
            FROM {unpivot_numeric_cells(source)} WHERE {column_filter} GROUP BY ALL)
        SELECT feature1, feature2, place1, place2, regr_count(x1, x2) AS pair_count,
               {finite_or_null('corr(x1, x2)')} AS correlation
        FROM (SELECT a.column_name AS feature1, b.column_name AS feature2, a.place AS place1, b.place AS place2,
                     unnest(a.xs) AS x1, unnest(b.xs) AS x2
              FROM lists a, lists b)
        GROUP BY ALL)"""


def importance_sql(source: str, column_filter: str = "true") -> str:
    """Rank the numeric columns matching ``column_filter`` by binned mutual information with the label."""
    return f"""(
        WITH binned AS (
            SELECT column_name, y,
                   10 * (rank() OVER (PARTITION BY column_name ORDER BY coalesce(x, 0)) - 1)
                       // count(*) OVER (PARTITION BY column_name) AS bin
            FROM {unpivot_numeric_cells(source, 'isfraud')} WHERE column_name != 'isfraud' AND {column_filter}),
        joint AS (
            SELECT column_name, count(*) AS n, sum(n) OVER (PARTITION BY column_name) AS total,
                   sum(n) OVER (PARTITION BY column_name, bin) AS in_bin,
                   sum(n) OVER (PARTITION BY column_name, y) AS in_class
            FROM binned GROUP BY column_name, bin, y)
        SELECT column_name AS feature_name, sum(n / total * ln(n * total / (in_bin * in_class))) AS importance_score,
               row_number() OVER (ORDER BY round(importance_score, 9) DESC, column_name) AS importance_rank
        FROM joint GROUP BY column_name)"""
