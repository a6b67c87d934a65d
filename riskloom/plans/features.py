"""Feature engineering pipeline: time, amount, device, card, encoding, interaction, risk and anomaly features.

Fitting and all cross-row features need only about a dozen *core* columns. These are materialized and processed
separately, and the results are joined back by ID, so the wide table is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.columns import (
    CARD,
    EMAIL,
    ID,
    LABEL,
    REQUIRED_COLUMNS,
    TIME,
    existing_columns,
    require_columns,
)
from riskloom.config import BASIC_CONFIG, FeatureConfig
from riskloom.functions import amounts, devices, interactions, temporal
from riskloom.operators import card_activity, card_amounts
from riskloom.operators.alignment import align, require_same_columns
from riskloom.operators.cleaning import coerce_inputs, require_unique_ids
from riskloom.operators.encoding import (
    CategoryEncoder,
    RiskTable,
    fit_email_risk,
    fit_family_risk,
)
from riskloom.operators.isolation import IsolationForest
from riskloom.operators.lookups import (
    repartition_if_needed,
    estimate_shuffle_partitions,
    salted_partition_hash,
)
from riskloom.operators.merging import join_partitioned_by_card
from riskloom.operators.per_card import add_card_features
from riskloom.session import (
    run_concurrently,
    shuffle_cleanup,
    allow_subset_key_partitioning,
    limit_split_size,
)
from riskloom.sources import files
from riskloom.sources.scratch import ScratchFolder, materialize_columnar
from riskloom.sources.tables import SPLITS, read_complete, write_parquet


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds all features for cleaned, merged transactions with one row per ID.

    Encodings, risk rates and the isolation forest are fitted on the training data. Card statistics and the amount
    z-score are computed from the DataFrame being transformed.
    """

    config: FeatureConfig
    encoder: CategoryEncoder
    email_risk: RiskTable | None
    family_risk: RiskTable
    forest: IsolationForest

    @classmethod
    def fit(
        cls, train: DataFrame, config: FeatureConfig = BASIC_CONFIG
    ) -> FeatureBuilder:
        """Fit on ``train``. Raises ``ValueError`` if the ID, time, amount, card or label column is missing."""
        require_columns(train, *REQUIRED_COLUMNS, LABEL)
        with ScratchFolder(train.sparkSession):
            core = _materialize_core(train, config)
            builder = _fit_builder(core, config)
            forest, _ = builder.forest.calibrate(
                core.select(*builder.forest.inputs), config.contamination
            )
        return replace(builder, forest=forest)

    def transform(self, rows: DataFrame, training: bool = False) -> DataFrame:
        """Add all features to ``rows``. Set ``training`` when transforming the data the builder was fitted on.

        Raises ``ValueError`` if the ID, time, amount or card column is missing, or if there are duplicate IDs.
        """
        core = _materialize_core(rows, self.config)
        return _assemble_features(
            self,
            rows,
            _score_and_materialize(self, _add_behavior_features(core, self.config)),
            training,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        run_concurrently(
            spark,
            lambda: self.encoder.save(f"{folder}/encodings"),
            lambda: (
                self.email_risk.save(f"{folder}/email_risk")
                if self.email_risk
                else None
            ),
            lambda: self.family_risk.save(f"{folder}/family_risk"),
            lambda: self.forest.save(spark, f"{folder}/forest.json"),
        )
        metadata = {
            "config": self.config.to_dict(),
            "has_email_risk": self.email_risk is not None,
        }
        files.write_json(spark, f"{folder}/features.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureBuilder:
        metadata = files.read_json(spark, f"{folder}/features.json")
        return cls(
            FeatureConfig.from_dict(metadata["config"]),
            CategoryEncoder.load(spark, f"{folder}/encodings"),
            (
                RiskTable.load(spark, f"{folder}/email_risk")
                if metadata["has_email_risk"]
                else None
            ),
            RiskTable.load(spark, f"{folder}/family_risk"),
            IsolationForest.load(spark, f"{folder}/forest.json"),
        )


class EngineeredSplits(NamedTuple):
    """The saved train and test feature tables, and the fitted builder that produced them."""

    train: DataFrame
    test: DataFrame
    builder: FeatureBuilder


def fit_and_transform(
    train: DataFrame,
    others: Sequence[DataFrame] = (),
    config: FeatureConfig = BASIC_CONFIG,
    by_card: bool = False,
) -> tuple[FeatureBuilder, list[DataFrame]]:
    """Fit a builder on ``train`` and return it with the feature tables for ``train`` and ``others``.

    Faster than ``fit`` then ``transform``: train is materialized and scored once, and card features run during fitting.
    The results depend on intermediate tables, so save them before any enclosing ``ScratchFolder`` exits.
    Set ``by_card`` for tables from ``merge_by_card``, and save their features inside ``allow_subset_key_partitioning``.
    """
    require_columns(train, *REQUIRED_COLUMNS, LABEL)
    spark = train.sparkSession
    input_dfs = [train, *others]
    core_dfs = run_concurrently(
        spark, *(partial(_materialize_core, df, config) for df in input_dfs)
    )
    builder, *behavior_dfs = run_concurrently(
        spark,
        partial(_fit_builder, core_dfs[0], config),
        *(partial(_add_behavior_features, df, config) for df in core_dfs),
    )
    scored_dfs = run_concurrently(
        spark, *(partial(_score_and_materialize, builder, df) for df in behavior_dfs)
    )
    builder = replace(
        builder,
        forest=builder.forest.with_threshold(scored_dfs[0], config.contamination),
    )
    assembly_tasks = [
        partial(
            _assemble_features,
            builder,
            input_df,
            scored_df,
            training=index == 0,
            by_card=by_card,
        )
        for index, (input_df, scored_df) in enumerate(zip(input_dfs, scored_dfs))
    ]
    return builder, run_concurrently(spark, *assembly_tasks)


def engineer_splits(
    train: DataFrame,
    test: DataFrame,
    folder: str,
    config: FeatureConfig = BASIC_CONFIG,
    by_card: bool = False,
) -> EngineeredSplits:
    """Align the cleaned, merged splits, fit on train, and write each feature table as Parquet to ``<folder>/<split>``.

    With ``by_card``, splits from ``merge_by_card`` are written clustered by card, which reduces the output size.
    Raises ``ColumnMismatchError`` if the feature tables differ in any column other than the label.
    """
    spark = train.sparkSession
    train, test = align(train, test)
    with ScratchFolder(spark), shuffle_cleanup(spark), limit_split_size(spark):
        builder, (train_features, test_features) = fit_and_transform(
            train, [test], config, by_card
        )
        require_same_columns(train_features, test_features)
        with allow_subset_key_partitioning(spark) if by_card else nullcontext():
            saved_dfs = run_concurrently(
                spark,
                lambda: write_parquet(train_features, f"{folder}/train"),
                lambda: write_parquet(test_features, f"{folder}/test"),
            )
    return EngineeredSplits(*saved_dfs, builder)


def load_or_engineer(
    spark: SparkSession,
    folder: str,
    read_splits: Callable[[], tuple[DataFrame, DataFrame]],
    config: FeatureConfig = BASIC_CONFIG,
) -> tuple[DataFrame, DataFrame]:
    """Load the output of ``engineer_splits``, building it from ``read_splits()`` unless both splits are complete."""
    if not all(files.is_complete(spark, f"{folder}/{split}") for split in SPLITS):
        engineer_splits(*read_splits(), folder, config)
    return read_complete(spark, f"{folder}/train"), read_complete(
        spark, f"{folder}/test"
    )


def _core_input_columns(config: FeatureConfig) -> list[str]:
    return [*REQUIRED_COLUMNS, LABEL, EMAIL, *config.encoded_columns]


def _core_time_features(config: FeatureConfig) -> dict[str, Column]:
    hour = temporal.hour_of_day(whole_units=config.whole_time_units)
    day = temporal.day_of_week(whole_units=config.whole_time_units)
    return {
        temporal.HOUR: hour,
        temporal.DAY: day,
        "is_weekend": temporal.is_weekend(day),
    }


def _materialize_core(rows: DataFrame, config: FeatureConfig) -> DataFrame:
    require_columns(rows, *REQUIRED_COLUMNS)
    core = coerce_inputs(
        rows.select(*existing_columns(rows, _core_input_columns(config)))
    )
    return materialize_columnar(core).withColumns(_core_time_features(config))


def _fit_builder(core: DataFrame, config: FeatureConfig) -> FeatureBuilder:
    """Fit the encoder, risk tables and isolation forest. The caller must still calibrate the forest."""
    fitted_models = run_concurrently(
        core.sparkSession,
        lambda: CategoryEncoder.fit(
            core,
            config.encoded_columns,
            config.smoothing,
            config.min_category_frequency,
        ),
        lambda: fit_email_risk(core) if EMAIL in core.columns else None,
        lambda: fit_family_risk(core),
        lambda: IsolationForest.grow(core, seed=config.seed),
    )
    return FeatureBuilder(config, *fitted_models)


def _add_behavior_features(core: DataFrame, config: FeatureConfig) -> DataFrame:
    """Add per-card features and table-wide amount z-scores. These require no fitted state."""
    activity = card_activity.Activity(config.velocity_hours, gaps=True)
    spending_profile = card_amounts.SpendingProfile(config.amount_percentiles)
    card_features_df, zscores, _ = run_concurrently(
        core.sparkSession,
        lambda: add_card_features(
            core, activity, card_amounts.BehaviorStddevs(), spending_profile
        ),
        lambda: card_amounts.zscore_features(core, config.zscore_threshold),
        lambda: require_unique_ids(core),
    )
    return card_features_df.withColumns(
        {**zscores, interactions.CARD_FAMILY: interactions.card_family()}
    )


def _score_and_materialize(builder: FeatureBuilder, behavior: DataFrame) -> DataFrame:
    """Materialize ``_add_behavior_features`` output with anomaly scores, dropping all core columns except join keys."""
    config = builder.config
    columns_to_drop = {*_core_input_columns(config), *_core_time_features(config)} - {
        ID,
        CARD,
        EMAIL,
        *config.encoded_columns,
    }
    # Recompute the time features here so those used only by the forest are pruned from the per-card shuffle.
    scored = behavior.withColumns(_core_time_features(config)).withColumn(
        "anomaly_score", builder.forest.score()
    )
    return materialize_columnar(scored.drop(*columns_to_drop))


def _assemble_features(
    builder: FeatureBuilder,
    rows: DataFrame,
    scored: DataFrame,
    training: bool,
    by_card: bool = False,
) -> DataFrame:
    """Apply the fitted transformers to the scored core table, join it to ``rows``, and add the derived features."""
    config = builder.config
    features_df = builder.forest.flagged(scored).drop("anomaly_score")
    for transformer in filter(
        None, (builder.encoder, builder.email_risk, builder.family_risk)
    ):
        features_df = transformer.transform(features_df, training)
    core_columns = {*_core_input_columns(config), *_core_time_features(config)}
    rows = coerce_inputs(rows)
    features_df = features_df.drop(*core_columns - {ID, CARD})

    if by_card:
        joined_df = join_partitioned_by_card(
            rows, features_df, salted_partition_hash(scored, CARD)
        )
    else:
        partitioned_df = repartition_if_needed(
            features_df.drop(CARD),
            estimate_shuffle_partitions(rows, scored.count()),
            ID,
        )
        joined_df = rows.join(partitioned_df.hint("merge"), ID, "left")
    return joined_df.withColumns(_derived_features(rows.schema, config))


def _derived_features(
    input_schema: StructType, config: FeatureConfig
) -> dict[str, Column]:
    """Return row-level feature expressions derived from the input columns and the joined features."""
    time_features = temporal.time_features(
        whole_units=config.whole_time_units, cyclical_parts=config.cyclical_features
    )
    shortest_velocity_column = card_activity.velocity_name(min(config.velocity_hours))
    return {
        **time_features,
        **(
            _calendar_features(config.calendar_origin) if config.calendar_origin else {}
        ),
        **amounts.amount_features(endings=config.price_endings),
        **amounts.outlier_features(config.outlier_threshold),
        **card_amounts.consistency_features(),
        **devices.device_features(input_schema, config.parse_device_text),
        **interactions.amount_time_interactions(time_features),
        **interactions.categorical_combos(input_schema),
        **interactions.match_and_distance_features(input_schema),
        **interactions.behavior_interactions(
            time_features[temporal.HOUR], shortest_velocity_column
        ),
        **(
            {"is_free_email": interactions.is_free_email()}
            if EMAIL in input_schema.names
            else {}
        ),
    }


def _calendar_features(origin: str) -> dict[str, Column]:
    return temporal.calendar_features(origin) | {
        f"{TIME}_dayofweek": temporal.calendar_weekday(origin)
    }
