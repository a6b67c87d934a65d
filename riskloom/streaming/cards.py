"""Streaming card velocities and spending profiles that handle late and out-of-order payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import AMOUNT, CARD, ID, TIME
from riskloom.config import DEFAULT_CONFIG
from riskloom.functions import moments
from riskloom.functions.temporal import HOUR_SECONDS
from riskloom.functions.values import floor_div
from riskloom.operators.card_activity import add_velocity, velocity_name
from riskloom.operators.cleaning import coerce_inputs, deduplicate_by_id
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.sources.scratch import materialize
from riskloom.streaming import runner
from riskloom.streaming.increments import IncrementalTable


class CardVelocities:
    """Maintains card velocities per payment, updating previously stored counts when late payments arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: Sequence[int] = DEFAULT_CONFIG.velocity_hours,
    ) -> None:
        self.folder, self.hours = folder, hours
        self.velocities = IncrementalTable(
            spark, f"{folder}/velocities", [ID], order=TIME
        )

    def start(
        self, payments_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        deduplicated_df = runner.deduplicate_transactions(
            coerce_inputs(payments_df.select(ID, CARD, TIME))
        )
        return runner.start(deduplicated_df, self.folder, self._revise, interval)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute velocities over the batch and nearby stored rows, and upsert the rows whose counts increased.

        The nearby rows cover the full window of every row the batch affects. Unaffected rows may have partial
        windows, which can only undercount, so they keep their stored values.
        """
        velocity_columns = [velocity_name(window_hours) for window_hours in self.hours]
        new_df = materialize(batch_df)
        if self.velocities.last_number(before=batch_id) is None:
            self.velocities.write(batch_id, add_velocity(new_df, self.hours))
            return
        stored_df = self._neighbours(new_df, batch_id).select(
            ID, CARD, TIME, F.struct(*velocity_columns).alias("stored")
        )
        recomputed_df = add_velocity(
            materialize(stored_df.unionByName(new_df, allowMissingColumns=True)),
            self.hours,
        )
        increased_df = recomputed_df.filter(
            " OR ".join(
                f"{name} > zeroifnull(stored.{name})" for name in velocity_columns
            )
        )
        updated_columns = [
            F.greatest(name, f"stored.{name}").alias(name) for name in velocity_columns
        ]
        self.velocities.write(
            batch_id, increased_df.select(ID, CARD, TIME, *updated_columns)
        )

    def _neighbours(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored rows that share a card with a new row and fall in the same or an adjacent time bucket."""
        max_window_seconds = max(self.hours) * HOUR_SECONDS
        time_bucket = floor_div(F.col(TIME), max_window_seconds)
        valid_df = new_df.dropna(subset=[CARD, TIME])
        buckets_df = valid_df.select(
            CARD,
            F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("_block"),
        ).distinct()
        bucket_lookup = Lookup.of(
            buckets_df.withColumn("_near", F.lit(True)), CARD, "_block"
        )

        def filter_to_buckets(df: DataFrame) -> DataFrame:
            return join_lookups(
                df.withColumn("_block", time_bucket), bucket_lookup
            ).filter("_near")

        return self.velocities.read_near(
            valid_df, filter_to_buckets, max_window_seconds, before=batch_id
        )


class CardProfiles:
    """Maintains one spending profile per card. Each micro-batch upserts profiles only for the cards it contains."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.profiles = IncrementalTable(
            spark, f"{folder}/profiles", [CARD], order=CARD
        )

    def create(self, history_df: DataFrame) -> None:
        """Initialize profiles from historical payments before the stream first runs. The history is not read again."""
        if self.profiles.last_number() is not None:
            raise FileExistsError(
                f"profiles are already stored at {self.profiles.path}"
            )
        self.profiles.write(
            0,
            _aggregate_by_card(
                deduplicate_by_id(history_df.select(ID, CARD, TIME, AMOUNT)),
                streamed=False,
            ),
        )

    def start(
        self, payments_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        deduplicated_df = runner.deduplicate_transactions(
            payments_df.select(ID, CARD, TIME, AMOUNT)
        )
        return runner.start(deduplicated_df, self.folder, self._update, interval)

    def read(self) -> DataFrame:
        amount_stats = F.col("amounts")
        return self.profiles.read().select(
            CARD,
            amount_stats["n"].alias("card_amt_count"),
            "streamed_count",
            amount_stats["mean"].alias("card_amt_mean"),
            moments.sample_std(amount_stats).alias("card_amt_std"),
            amount_stats["low"].alias("card_amt_min"),
            amount_stats["high"].alias("card_amt_max"),
            "first_time",
            "last_time",
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        updates_df = materialize(_aggregate_by_card(batch_df, streamed=True))
        if self.profiles.last_number(before=version) is not None:
            stored_df = self.profiles.read_matching(updates_df, before=version).select(
                CARD, F.struct("*").alias("stored")
            )
            updates_df = updates_df.join(stored_df.hint("merge"), CARD, "left").select(
                CARD,
                moments.merged(F.col("stored.amounts"), F.col("amounts")).alias(
                    "amounts"
                ),
                (F.zeroifnull("stored.streamed_count") + F.col("streamed_count")).alias(
                    "streamed_count"
                ),
                F.least("stored.first_time", "first_time").alias("first_time"),
                F.greatest("stored.last_time", "last_time").alias("last_time"),
            )
        self.profiles.write(version, updates_df)


def _aggregate_by_card(payments_df: DataFrame, streamed: bool) -> DataFrame:
    return (
        coerce_inputs(payments_df)
        .dropna(subset=CARD)
        .groupBy(CARD)
        .agg(
            moments.aggregate_moments(AMOUNT).alias("amounts"),
            F.count_if(F.lit(streamed)).alias("streamed_count"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
    )
