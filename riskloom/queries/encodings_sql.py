"""DuckDB reference SQL for the encoding queries."""

from riskloom.queries.inputs_sql import (
    CATEGORICAL,
    SPLITS,
    finite_or_null,
    deduplicated,
    stacked,
)


def categories(source: str) -> str:
    """Return a subquery that unpivots ``source`` to one row per input row and categorical column."""
    return f"({stacked('column_name', CATEGORICAL, lambda name: f'SELECT {name} AS category, * FROM {source}')})"


def smoothed_rates_sql(train_table: str, key: str) -> str:
    """Return SQL for the ``frequency`` and smoothed ``rate`` per non-null ``category``, and the key's ``fallback``."""
    return f"""(
        SELECT *, sum(rate * frequency) OVER () / sum(frequency) OVER () AS fallback
        FROM (SELECT {key} AS category, g, count(*) AS frequency, sum(isfraud) AS fraud_count,
                     if(category IS NULL, g, (fraud_count + 10 * g) / (frequency + 10)) AS rate
              FROM (SELECT *, avg(isfraud) OVER () AS g FROM {train_table}) GROUP BY category, g))"""


def encoding_exprs(train_table: str, key: str, split: str) -> tuple[str, str]:
    """Return SQL expressions that look up the smoothed rate and frequency of ``key`` for the outer row ``r``."""
    lookup = smoothed_rates_sql(train_table, key)
    fallback = f"(SELECT max({'g' if split == 'train' else 'fallback'}) FROM {lookup})"
    lookup_clause = f"FROM {lookup} WHERE category = r.{key}"
    return (
        f"coalesce((SELECT rate {lookup_clause}), {fallback})",
        f"coalesce((SELECT frequency {lookup_clause}), 1)",
    )


def risk_exprs(train_table: str, key: str, split: str) -> tuple[str, str]:
    """Return SQL expressions that look up the unsmoothed rate and count of ``key`` for the outer row ``r``."""
    lookup = f"""(SELECT {key} AS category, avg(isfraud) AS rate, count(*) AS n
                  FROM {train_table} WHERE {key} IS NOT NULL GROUP BY ALL)"""
    rate, count = (
        f"(SELECT {name} FROM {lookup} WHERE category = r.{key})"
        for name in ("rate", "n")
    )
    if split == "train":
        return rate, count
    return (
        f"coalesce({rate}, (SELECT avg(rate) FROM {lookup}))",
        f"coalesce({count}, 1)",
    )


def with_card_family(source: str) -> str:
    return f"(SELECT *, floor(card1 / 1000)::bigint AS card_family FROM {source})"


def _apply_encodings_sql(split: str) -> str:
    columns = []
    for name in CATEGORICAL:
        rate, frequency = encoding_exprs("train_transaction", name, split)
        columns += [
            f"{rate} AS {name}_fraud_rate_smooth",
            f"{frequency} AS {name}_frequency",
        ]
    return f"SELECT transactionid, {', '.join(columns)} FROM {split}_transaction r"


def _out_of_fold_rate(key: str) -> str:
    def oof_total(aggregate: str, group_key: str) -> str:
        return f"({aggregate} OVER (PARTITION BY {group_key}) - {aggregate} OVER (PARTITION BY {group_key}, fold_no))"

    prior = f"{oof_total('sum(isfraud)', 'NULL')} / nullif({oof_total('count(*)', 'NULL')}, 0)"
    rate = f"({oof_total('sum(isfraud)', key)} + 10 * {prior}) / ({oof_total('count(*)', key)} + 10)"
    return f"if({key} IS NULL, {prior}, {rate}) AS {key}_fraud_rate_oof"


def _email_risk_sql(split: str) -> str:
    rate, count = risk_exprs("train_transaction", "p_emaildomain", split)
    free_domains = "'gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com', 'postfree.example', 'mailgratis.example'"
    return f"""SELECT transactionid, {count} AS email_frequency, {rate} AS email_fraud_rate,
                      if(p_emaildomain IN ({free_domains}), 1, 0) AS is_free_email
               FROM {split}_transaction r"""


def _family_risk_sql(split: str) -> str:
    rate, count = risk_exprs(
        with_card_family("train_transaction"), "card_family", split
    )
    return f"""SELECT transactionid, card_family, {count} AS card_family_count, {rate} AS card_family_fraud_rate
               FROM {with_card_family(f'{split}_transaction')} r"""


def _with_feature_crosses(split: str) -> str:
    return f"""SELECT *, [card1::varchar, productcd] AS card_product, [{finite_or_null('addr1')}, {finite_or_null('addr2')}] AS addr,
                      [p_emaildomain, r_emaildomain] AS email_domains
               FROM {deduplicated(f'{split}_transaction')}"""


def _cross_encoding_columns(name: str) -> str:
    rate, frequency = encoding_exprs("train", name, "test")
    return f"{frequency} AS {name}_frequency, {rate} AS {name}_rate"


FIT_CATEGORY_ENCODINGS = stacked(
    "column_name",
    CATEGORICAL,
    lambda name: f"""
SELECT category, frequency, fraud_count, g AS global_rate, rate AS fraud_rate_smooth, fallback AS fallback_rate
FROM {smoothed_rates_sql('train_transaction', name)} WHERE category IS NOT NULL""",
)

APPLY_CATEGORY_ENCODINGS = stacked("split_name", SPLITS, _apply_encodings_sql)

RARE_CATEGORY_GROUPING = stacked(
    "split_name",
    SPLITS,
    lambda split: f"""
SELECT column_name, if(in_train >= 5, original, '__rare__') AS category, count(*) AS row_count,
       count(DISTINCT original) AS source_values
FROM (SELECT column_name, category AS original FROM {categories(f'{split}_transaction')} WHERE category IS NOT NULL)
LEFT JOIN (SELECT column_name, category AS original, count(*) AS in_train
           FROM {categories('train_transaction')} GROUP BY ALL)
USING (column_name, original)
GROUP BY ALL""",
)

EMAIL_DOMAIN_RISK = stacked("split_name", SPLITS, _email_risk_sql)

CARD_FAMILY_RISK = stacked("split_name", SPLITS, _family_risk_sql)

COMBO_TARGET_ENCODING = f"""
WITH train AS MATERIALIZED ({_with_feature_crosses('train')})
SELECT transactionid, {', '.join(map(_cross_encoding_columns, ('card_product', 'addr', 'email_domains')))}
FROM ({_with_feature_crosses('test')}) r"""

OUT_OF_FOLD_TARGET_ENCODING = f"""
    SELECT transactionid, fold_no, {', '.join(map(_out_of_fold_rate, ('card1', *CATEGORICAL)))}
    FROM (SELECT *, (transactionid % 5 + 5) % 5 AS fold_no FROM {deduplicated('train_transaction')})"""
