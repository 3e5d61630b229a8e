"""Deduplicate resent and corrected records, keeping the latest row per key.

The latest row is the one with the greatest load date. Ties are broken by the greatest column values from left to
right, with nulls lowest, so the result is deterministic regardless of read order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lakeloom.functions.text import quoted
from lakeloom.model.specs import LOAD_DATE
from lakeloom.operators.joins import lookup
from lakeloom.session import materialize

SALTS_PER_PARTITION = 16
# Number of 64-bit words in the duplicate key bitmap.
BITMAP_WORDS = 1 << 19
# A longer list of duplicate keys might not be broadcast, in which case joining it would shuffle and sort all rows.
MAX_LISTED_REPEATS = 500_000


def get_recency_order(columns: Sequence[str]) -> list[str]:
    """Return the columns in sort priority for selecting the latest row, with the load date first."""
    return sorted(columns, key=lambda column: column != LOAD_DATE)


def get_latest_rows(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the key and `columns` (default: all) of the latest row for each non-null key.

    Uses an aggregation, so hot keys are partially aggregated before the shuffle. Tiebreaker columns after the last
    requested column cannot affect the result and are pruned.
    """
    all_columns = df.columns
    output_columns = all_columns if columns is None else [key, *columns]
    last_index = max(
        all_columns.index(column) for column in output_columns if column != LOAD_DATE
    )
    sort_columns = [
        name
        for index, name in enumerate(all_columns)
        if index <= last_index or name == LOAD_DATE
    ]
    latest_row = F.expr(
        f"max(struct({', '.join(map(quoted, get_recency_order(sort_columns)))})) AS _latest"
    )
    return (
        df.filter(f"{quoted(key)} IS NOT NULL")
        .groupBy(quoted(key))
        .agg(latest_row)
        .selectExpr(
            *(
                quoted(column) if column == key else f"_latest.{quoted(column)}"
                for column in output_columns
            )
        )
    )


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and possible duplicates. Null is treated as a key value.

    Only keys are shuffled. Duplicate keys are hashed into a bitmap whose size is bounded so that it can always be
    broadcast. False positives are harmless: the unique row is just returned with the possible duplicates.
    """
    key_hash = xxhash64(quoted(key))
    return _split_by_hashes(
        df, key_hash, df.groupBy(key_hash.alias("hash")).count().filter("count > 1")
    )


def _split_by_hashes(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key_hash` is definitely not in `hashes_df.hash` and rows that may match."""

    def get_bitmap_position(hash_value: Column) -> tuple[Column, Column]:
        return pmod(hash_value, lit(BITMAP_WORDS)), shiftrightunsigned(
            hash_value, 58
        ).cast("int")

    positions_df = hashes_df.select(*get_bitmap_position(col("hash")))
    bitmap_df = (
        positions_df.toDF("_word", "bit")
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS _bits"))
    )
    word_index, bit_index = get_bitmap_position(key_hash)
    joined_df = df.join(
        broadcast(materialize(bitmap_df, "repeated-keys")),
        word_index == col("_word"),
        "left",
    )
    bit_value = getbit(coalesce("_bits", lit(0)), bit_index)
    return joined_df.filter(bit_value == 0).drop("_word", "_bits"), joined_df.filter(
        bit_value == 1
    ).drop("_word", "_bits")


def mark_superseded(
    df: DataFrame,
    key: Column,
    order_by: Sequence[str],
    flag_column: str,
    is_eligible: Column | None = None,
) -> DataFrame:
    """Add Boolean `flag_column`, true for all but the greatest row per key by the `order_by` SQL expressions.

    Rows where `key` is null or `is_eligible` is false are never superseded and never supersede other rows. Duplicate
    keys are identified first using only the key, and only their rows are ranked.
    """
    # The struct is never null, so neither join gets its own null filter and both can reuse one shuffle if needed.
    keyed_df = df.withColumn("_key", struct(key.alias("value")))
    counts_df = (
        keyed_df.groupBy("_key.value").count().filter("count > 1 AND value IS NOT NULL")
    )
    duplicate_keys_df = materialize(
        counts_df.drop("count"), "repeated-keys"
    ).selectExpr("struct(value) AS _key")
    if duplicate_keys_df.count() > MAX_LISTED_REPEATS:
        unique_df, candidates_df = _split_by_hashes(
            df,
            xxhash64(key),
            duplicate_keys_df.selectExpr("xxhash64(_key.value) AS hash"),
        )
    else:
        unique_df, candidates_df = (
            lookup(keyed_df, duplicate_keys_df, "_key", how).drop("_key")
            for how in ("left_anti", "left_semi")
        )
    ranked_df = _mark_superseded_salted(
        candidates_df,
        key if is_eligible is None else when(is_eligible, key),
        order_by,
        flag_column,
    )
    return unique_df.withColumn(flag_column, lit(False)).unionByName(ranked_df)


def _mark_superseded_salted(
    df: DataFrame, key: Column, order_by: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag superseded rows in two stages: rank within each salt bucket, then rank the buckets' top rows.

    Each salted window holds only a fraction of one input partition's rows for a hot key. The row hash spreads
    those rows across the partition's buckets, and the partition id spreads exact duplicates.
    """
    latest_first = Window.partitionBy("_key", "_heat").orderBy(
        *(F.expr(expr).desc_nulls_last() for expr in order_by)
    )
    is_superseded = col("_key").isNotNull() & (row_number().over(latest_first) > 1)
    salt = F.expr(
        f"spark_partition_id() * {SALTS_PER_PARTITION} + pmod(hash(*), {SALTS_PER_PARTITION})"
    )
    salted_df = df.withColumns({"_key": key, "_heat": salt}).withColumn(
        flag_column, is_superseded
    )
    regrouped_df = salted_df.withColumn(
        "_heat", when(col(flag_column) | col("_key").isNull(), col("_heat"))
    )
    return regrouped_df.withColumn(flag_column, col(flag_column) | is_superseded).drop(
        "_key", "_heat"
    )
