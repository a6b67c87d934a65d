"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import CARD, ID, TIME
from riskloom.functions import sql_text
from riskloom.sources.scratch import materialize

# monotonically_increasing_id is the partition id times this stride, plus the row's index within the partition.
PARTITION_ID_STRIDE = 2**33


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[str] = (CARD, TIME, ID),
    output_column: str = "row_no",
) -> DataFrame:
    """Sort ascending with nulls last and number the rows from 0.

    The result is range-partitioned, so part files written from it are in order too. The rows are shuffled once,
    and only one count per partition is collected.
    """
    sort_keys = [F.asc_nulls_last(key) for key in (*order_by, "_source")]
    # Break ties by source partition so that a long run of duplicates can be split across range partitions.
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df = materialize(
        sorted_df.selectExpr(
            "* EXCEPT (_source)", "monotonically_increasing_id() AS _place"
        )
    )

    partition_expr = f"int(_place div {PARTITION_ID_STRIDE})"
    partition_sizes = dict(indexed_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    row_number_expr = f"{sql_text.array(map(str, offsets), 'bigint')}[{partition_expr}] + _place % {PARTITION_ID_STRIDE}"
    return indexed_df.selectExpr(
        f"{row_number_expr} AS {sql_text.quote_identifier(output_column)}",
        "* EXCEPT (_place)",
    )
