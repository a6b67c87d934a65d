"""Transaction amount features. The amount must be a non-null double, as produced by ``cleaning.coerce_inputs``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.columns import AMOUNT
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.sql_text import quote_identifier
from riskloom.functions.values import EPSILON, format_decimal, flag


def amount_features(
    amount_col: str = AMOUNT, endings: Sequence[str] = DEFAULT_CONFIG.price_endings
) -> dict[str, Column]:
    """Build amount transforms and price flags. Endings are string suffixes: 19.99 ends in 99, but 199.0 does not."""
    amount = F.col(amount_col)
    amount_str = format_decimal(quote_identifier(amount_col))
    return {
        f"{amount_col}_log": F.log1p(amount),
        f"{amount_col}_sqrt": F.when(amount >= 0, F.sqrt(amount)),
        f"{amount_col}_decimal": amount % 1 + 0.0,
        "amount_digits": F.length(amount_str),
        "is_round_amount": flag(amount % 1 == 0),
        "is_even_amount": flag(amount % 2 == 0),
        "ends_with_00": flag(amount % 100 == 0),
        **{
            f"ends_with_{ending}": flag(amount_str.endswith(ending))
            for ending in endings
        },
    }


def zscore(mean_col: str, std_col: str, amount_col: str = AMOUNT) -> Column:
    """Return the absolute z-score of the amount, or null if the standard deviation is null."""
    return F.abs(F.col(amount_col) - F.col(mean_col)) / (F.col(std_col) + EPSILON)


def outlier_features(
    threshold: float = DEFAULT_CONFIG.outlier_threshold,
) -> dict[str, Column]:
    """Build the per-card amount z-score and outlier flag. Requires ``card_amt_mean`` and ``card_amt_std``."""
    card_zscore = zscore("card_amt_mean", "card_amt_std")
    return {
        "amt_deviation_from_mean": card_zscore,
        "is_amt_outlier": flag(card_zscore > threshold),
    }
