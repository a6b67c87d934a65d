"""Per-card transaction velocity and recency features. Rows with a null card or time do not affect other rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import CARD, ID, TIME
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions.temporal import HOUR_SECONDS, WEEK_SECONDS
from riskloom.functions.values import floor_div
from riskloom.operators.cleaning import deduplicate_by_id
from riskloom.operators.distributions import add_running_totals
from riskloom.operators.lookups import Lookup
from riskloom.operators.per_card import ROW_ID, CardFeatures, add_card_features
from riskloom.sources.scratch import materialize

TIME_SINCE_LAST = "time_since_last_txn"
TIME_TO_NEXT = "time_to_next_txn"

# Holds any 64-bit number of seconds with nanosecond precision.
EXACT_TIME_TYPE = "decimal(30, 9)"


def velocity_name(hours: int) -> str:
    return f"velocity_{hours}h"


def add_velocity(
    df: DataFrame, hours: Sequence[int] = DEFAULT_CONFIG.velocity_hours
) -> DataFrame:
    """Add ``velocity_<h>h``: the card's row count over the trailing ``h`` hours, including the current second.

    A row exactly ``h`` hours earlier is excluded. The velocity is 1 if the card or time is null.
    """
    return add_card_features(df, Activity(hours))


def add_time_gaps(df: DataFrame) -> DataFrame:
    """Add ``time_since_last_txn`` and ``time_to_next_txn``, ordering each card's rows by time and id.

    A gap is 0 if there is no previous or next row. Duplicate rows are ordered consecutively. ``time_to_next_txn`` looks
    ahead, so it is not point-in-time safe.
    """
    return add_card_features(df, Activity(gaps=True))


def add_exact_activity(
    df: DataFrame, hours: Sequence[int] = DEFAULT_CONFIG.velocity_hours
) -> DataFrame:
    """Add velocities and time gaps for numeric or string times with sub-second precision.

    The time is returned as an exact decimal (null if unparseable) and the gaps as doubles. Each window ends at the
    row's exact time, so later rows in the same second are excluded.
    """
    parsed_df = materialize(df.withColumn(TIME, F.col(TIME).try_cast(EXACT_TIME_TYPE)))
    activity_df = add_card_features(parsed_df, ExactActivity(hours, gaps=True))
    return activity_df.withColumns(
        {gap: F.col(gap).cast("double") for gap in (TIME_SINCE_LAST, TIME_TO_NEXT)}
    )


def activity_with_history(
    new_df: DataFrame,
    history_df: DataFrame,
    hours: Sequence[int] = DEFAULT_CONFIG.velocity_hours,
) -> DataFrame:
    """Return velocities and ``time_since_last_txn`` for each new transaction, taking stored history into account.

    Rows are deduplicated by id, with new rows taking precedence over stored ones.
    """
    union_df = new_df.selectExpr(ID, CARD, TIME, "true AS is_new").union(
        history_df.selectExpr(ID, CARD, TIME, "false")
    )
    deduplicated_df = materialize(
        deduplicate_by_id(union_df, prefer=[F.desc("is_new")])
    )
    activity_df = add_card_features(deduplicated_df, Activity(hours, gaps=True))
    return activity_df.filter("is_new").select(
        ID, *map(velocity_name, hours), TIME_SINCE_LAST
    )


@dataclass(frozen=True)
class Activity(CardFeatures):
    """Velocity for each window in ``hours`` and, if ``gaps`` is set, seconds to the previous and next transactions."""

    hours: Sequence[int] = ()
    gaps: bool = False

    wide_time: ClassVar[str] = f"bigint({TIME})"

    def by_window(self, df: DataFrame) -> DataFrame:
        if self.gaps:
            card_window = f"OVER (PARTITION BY {CARD} ORDER BY {TIME}, {ID})"
            df = df.selectExpr(
                "*",
                f"{self.wide_time} - lag({TIME}) {card_window} AS {TIME_SINCE_LAST}",
                f"lead({TIME}) {card_window} - {self.wide_time} AS {TIME_TO_NEXT}",
            )
        return df.withColumns(
            self._velocities(f"count({TIME})", partition=CARD, time=self.wide_time)
        )

    def lookups(self, df: DataFrame) -> list[Lookup]:
        """Pre-aggregate by card and second, then partition by time block so the block length bounds partition size."""
        tie_bounds = (
            [F.min(_tiebreaker()).alias("_first"), F.max(_tiebreaker()).alias("_last")]
            if self.gaps
            else []
        )
        per_second = (
            df.dropna(subset=TIME)
            .groupBy(CARD, TIME)
            .agg(F.count("*").alias("_rows"), *tie_bounds)
            .withColumn("_block", floor_div(F.col(TIME), self._block_seconds))
        )
        if self.gaps:
            per_second = _with_gaps(materialize(per_second))
        if self.hours:
            per_second = self._with_velocities(per_second)
        return [Lookup.of(per_second.drop("_rows", "_block"), CARD, TIME)]

    def from_lookups(self, df: DataFrame) -> DataFrame:
        """Within each second, keep the preceding gap only on the first row and the following gap only on the last."""
        if not self.gaps:
            return df
        bound_cols = {TIME_SINCE_LAST: "_first", TIME_TO_NEXT: "_last"}
        row_gaps = {
            gap: F.when(_tiebreaker() == F.col(bound), F.col(gap))
            for gap, bound in bound_cols.items()
        }
        return df.withColumns(row_gaps).drop(*bound_cols.values())

    def defaults(self) -> dict[str, int]:
        velocities = dict.fromkeys(map(velocity_name, self.hours), 1)
        return velocities | ({TIME_SINCE_LAST: 0, TIME_TO_NEXT: 0} if self.gaps else {})

    @property
    def _block_seconds(self) -> int:
        return max(self.hours) * HOUR_SECONDS if self.hours else WEEK_SECONDS

    def _with_velocities(self, per_second: DataFrame) -> DataFrame:
        """Add velocities. No window is longer than a block, so each row is replicated into the next block only."""
        block_seconds = self._block_seconds
        replicated = per_second.selectExpr(
            "*", "explode(array(0L, 1L)) AS _lent"
        ).withColumns(
            {
                "_block": F.expr("_block + _lent"),
                "_offset": F.expr(
                    f"pmod({TIME}, {block_seconds}) - _lent * {block_seconds}"
                ),
            }
        )
        velocities = replicated.withColumns(
            self._velocities("sum(_rows)", partition=f"{CARD}, _block", time="_offset")
        )
        return velocities.filter("_lent = 0").drop("_lent", "_offset")

    def _velocities(
        self, agg_expr: str, partition: str, time: str
    ) -> dict[str, Column]:
        """Compute velocities as differences of running totals, since Spark re-aggregates a sliding frame per row."""

        def running_total(seconds_ago: int) -> str:
            frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds_ago} PRECEDING"
            return f"coalesce({agg_expr} OVER (PARTITION BY {partition} ORDER BY {time} {frame}), 0)"

        counts = {
            hours: f"{running_total(0)} - {running_total(hours * HOUR_SECONDS)}"
            for hours in self.hours
        }
        return {
            velocity_name(hours): F.expr(f"if({time} IS NULL, NULL, {count})")
            for hours, count in counts.items()
        }


@dataclass(frozen=True)
class ExactActivity(Activity):
    """``Activity`` for ``EXACT_TIME_TYPE`` times, where even a short interval can hold any number of distinct times."""

    wide_time: ClassVar[str] = TIME

    def lookups(self, df: DataFrame) -> list[Lookup]:
        """Compute range-partitioned running counts per card, at each transaction time and each window start."""
        group_cols = [CARD, TIME, "_first", "_last"]
        per_timestamp = (
            df.dropna(subset=TIME)
            .groupBy(CARD, TIME)
            .agg(
                F.min(_tiebreaker()).alias("_first"),
                F.max(_tiebreaker()).alias("_last"),
                F.count("*").alias("_rows"),
            )
        )
        boundaries = per_timestamp.withColumn(
            "_hours", F.explode(F.lit([0, *self.hours]))
        ).selectExpr(
            *group_cols,
            "_hours",
            f"{TIME} - _hours * {HOUR_SECONDS} AS _at",
            "if(_hours = 0, _rows, 0) AS _rows",
        )

        def running_total(hours: int) -> str:
            return f"max(if(_hours = {hours}, _rows_before + _rows, NULL))"

        counts = materialize(
            add_running_totals(boundaries, CARD, ["_at", "_hours"], ["_rows"])
            .groupBy(group_cols)
            .agg(
                F.expr(f"{running_total(0)} - sum(_rows) AS _from"),
                F.expr(f"{running_total(0)} AS _to"),
                *(
                    F.expr(
                        f"{running_total(0)} - {running_total(hours)} AS {velocity_name(hours)}"
                    )
                    for hours in self.hours
                ),
            )
        )
        # Self-join on the running count: each timestamp's count starts where the previous timestamp's ends.
        prev_times = counts.selectExpr(CARD, "_to AS _from", f"{TIME} AS _before").hint(
            "merge"
        )
        next_times = counts.selectExpr(CARD, "_from AS _to", f"{TIME} AS _after").hint(
            "merge"
        )
        gaps = (
            counts.join(prev_times, [CARD, "_from"], "left")
            .join(next_times, [CARD, "_to"], "left")
            .selectExpr(
                "* EXCEPT (_from, _to, _before, _after)",
                f"{TIME} - _before AS {TIME_SINCE_LAST}",
                f"_after - {TIME} AS {TIME_TO_NEXT}",
            )
        )
        return [
            Lookup.of(
                gaps if self.gaps else counts.drop("_first", "_last", "_from", "_to"),
                CARD,
                TIME,
            )
        ]


def _tiebreaker() -> Column:
    """Return the sort key for rows with the same time."""
    return F.struct(ID, ROW_ID)


def _with_gaps(per_second: DataFrame) -> DataFrame:
    """Add time gaps. At block boundaries, the adjacent time comes from a summary of the card's non-empty blocks."""
    card_window = Window.partitionBy(CARD).orderBy("_block")
    adjacent_times = per_second.groupBy(CARD, "_block").agg(
        F.lag(F.max(TIME)).over(card_window).alias("_before"),
        F.lead(F.min(TIME)).over(card_window).alias("_after"),
    )
    block_window = f"OVER (PARTITION BY {CARD}, _block ORDER BY {TIME})"
    return per_second.join(adjacent_times.hint("merge"), [CARD, "_block"]).selectExpr(
        "* EXCEPT (_before, _after)",
        f"bigint({TIME}) - coalesce(lag({TIME}) {block_window}, _before) AS {TIME_SINCE_LAST}",
        f"coalesce(lead({TIME}) {block_window}, _after) - bigint({TIME}) AS {TIME_TO_NEXT}",
    )
