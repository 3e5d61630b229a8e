"""`lag` and `row_number` for groups that may be too large for one task.

A standard window sends each group to a single task. Here, rows are range-partitioned into blocks by the grouping
and ordering columns, so a large group spans many blocks. Windows run per block, and each block needs only a single
row of state from the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from lakeloom.session import materialize


def _assign_range_blocks(df: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Range-partition into blocks. Bounds are sampled, so materialize the result to keep it stable across reads."""
    return materialize(
        df.repartitionByRange(*sort_key).withColumn("_block", spark_partition_id()),
        "blocks",
    )


def _repartition_by_block(df: DataFrame) -> DataFrame:
    """Put each block in its own partition. Hash partitioning could colocate several blocks of a large group."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_block"
    )


def with_previous(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the group's preceding row, or null for its first row.

    `order_by` must uniquely identify rows within a group.
    """
    sort_key = [*partition_by, *order_by]
    blocks_df = _assign_range_blocks(df, sort_key)
    boundary_columns = [
        *sort_key,
        *(column for column in columns if column not in sort_key),
    ]
    last_rows_df = blocks_df.groupBy("_block").agg(
        F.max(struct(*boundary_columns)).alias("last")
    )
    # One row per block: copy each block's last row into the next block so that lag works across the boundary.
    boundary_df = last_rows_df.select(
        "last.*", lead("_block").over(Window.orderBy("_block")).alias("_block")
    )
    block_window = Window.partitionBy(*partition_by, "_block").orderBy(*order_by)
    return (
        _repartition_by_block(
            blocks_df.unionByName(
                boundary_df.withColumn("_lent", lit(True)), allowMissingColumns=True
            )
        )
        .withColumn("previous", lag(struct(*columns)).over(block_window))
        .filter(col("_lent").isNull())
        .drop("_block", "_lent")
    )


def with_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the 1-based bigint row number within each group."""
    blocks_df = _assign_range_blocks(df, [*partition_by, *order_by]).withColumn(
        "_group", struct(*partition_by)
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a block's first group can start in an earlier block, so there is at most one offset per block.
    offsets_df = (
        blocks_df.groupBy("_group", "_block")
        .count()
        .select("_group", "_block", F.sum("count").over(offset_window).alias("_offset"))
        .filter(col("_offset").isNotNull())
    )
    block_window = Window.partitionBy("_group", "_block").orderBy(*order_by)
    return (
        _repartition_by_block(
            blocks_df.join(broadcast(offsets_df), ["_group", "_block"], "left")
        )
        .withColumn(
            output_column, coalesce("_offset", lit(0)) + row_number().over(block_window)
        )
        .select(*df.columns, output_column)
    )
