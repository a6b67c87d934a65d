"""Standalone cleaning of raw tables, with a report of the changes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import ID
from riskloom.operators.cleaning import clean, build_cleaning_report
from riskloom.session import map_concurrently
from riskloom.sources import csv_tables, files
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import (
    UnreadableTableError,
    translate_read_errors,
    repartition_if_small,
    union_with_label,
)

log = logging.getLogger(__name__)


def clean_tables(
    spark: SparkSession, readers: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> DataFrame:
    """Clean each table, write it to ``<output_dir>/<name>.csv``, and report changes per ``table_name`` and column.

    The part files are gzipped. Missing or unreadable inputs are logged, listed in ``skipped_inputs.json`` and skipped
    without affecting the other tables. Any other error is raised.
    """
    reports, skipped = {}, {}

    def clean_table(name: str) -> None:
        try:
            with translate_read_errors(name):
                raw_df = readers[name]()
                cleaned_df = materialize(clean(repartition_if_small(raw_df, ID)))
        except (FileNotFoundError, UnreadableTableError) as error:
            log.warning("skipping %s: %s", name, error)
            skipped[name] = str(error)
            return
        csv_tables.write_csv(cleaned_df, f"{output_dir}/{name}.csv", compressed=True)
        reports[name] = materialize(build_cleaning_report(raw_df, cleaned_df))

    map_concurrently(spark, readers, clean_table)
    files.write_json(spark, f"{output_dir}/skipped_inputs.json", skipped)
    if not reports:
        raise FileNotFoundError(f"none of the inputs can be read: {skipped}")
    return union_with_label(
        "table_name", {name: reports[name] for name in readers if name in reports}
    )
