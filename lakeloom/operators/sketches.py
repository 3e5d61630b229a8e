"""Low-cost approximate aggregations and membership tests using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    spark_partition_id,
)

from lakeloom.frames import Tables, create_local_df, union_all
from lakeloom.functions.text import quote_sql_literal, quoted
from lakeloom.model.specs import LOAD_DATE, Entity, Relationship

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# Gives quantiles a rank error of about 0.04%.
KLL_SIZE = 8192
# Merge sketches in two stages, so that no task has to merge one from every input partition.
MERGE_GROUPS = 256


def _build_sketches(
    df: DataFrame, group_columns: Sequence[str], build_sql: str, merge_sql: str
) -> DataFrame:
    """Aggregate each group's non-null `value`s into a `sketch` and a count `n`."""
    grouped = df.withColumn(
        "_merge_group", spark_partition_id() % MERGE_GROUPS
    ).groupBy(*group_columns, "_merge_group")
    return (
        grouped.agg(expr(build_sql).alias("sketch"), count("value").alias("n"))
        .groupBy(*group_columns)
        .agg(expr(merge_sql).alias("sketch"), F.sum("n").alias("n"))
    )


def build_monthly_key_sketches(entities: Sequence[Entity], tables: Tables) -> DataFrame:
    """Count `keyed_rows` and build a HyperLogLog `sketch` of their keys per `table_name` and load `month`."""
    keys = union_all(
        tables[entity.name].selectExpr(
            f"{quote_sql_literal(entity.name)} AS table_name",
            f"trunc({LOAD_DATE}, 'month') AS month",
            f"{quoted(entity.key)} AS value",
        )
        for entity in entities
    )
    sketches = _build_sketches(
        keys,
        ["table_name", "month"],
        f"hll_sketch_agg(value, {HLL_BITS})",
        "hll_union_agg(sketch)",
    )
    return sketches.withColumnRenamed("n", "keyed_rows")


def estimate_key_counts(sketches: DataFrame, period: Column) -> DataFrame:
    """Roll up sketches into `keyed_rows` and `approx_keys` per table and `period`, an expression over `month`."""
    return sketches.groupBy("table_name", period.alias("period")).agg(
        expr("coalesce(sum(keyed_rows), 0) AS keyed_rows"),
        expr("coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS approx_keys"),
    )


def find_hot_keys(
    relationships: Sequence[Relationship], tables: Tables, min_fraction: float = 0.01
) -> DataFrame:
    """Find the values that make up at least `min_fraction` of a relationship's non-null foreign keys.

    The result is approximate, but excludes values below half that fraction.
    """
    values = union_all(
        tables[rel.child.name].selectExpr(
            f"{quote_sql_literal(rel.rel_type)} AS rel_type",
            f"{quoted(rel.column)} AS value",
        )
        for rel in relationships
    ).filter("value IS NOT NULL")
    # Tracking this many items keeps the frequency error below a tenth of `min_fraction`.
    max_tracked = math.ceil(40 / min_fraction)
    sketches = _build_sketches(
        values,
        ["rel_type"],
        f"approx_top_k_accumulate(value, {max_tracked})",
        f"approx_top_k_combine(sketch, {max_tracked})",
    )
    top_keys = sketches.selectExpr(
        "rel_type",
        "n",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_fraction)}))",
    )
    return top_keys.filter(col("count") >= 0.75 * min_fraction * col("n")).selectExpr(
        "rel_type", "item AS parent_key", "n AS child_rows", "count AS approx_rows"
    )


def estimate_quantiles(
    measures: Mapping[Entity, Sequence[str]], tables: Tables, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `value_count` and an observed value near the percentile, per `measure_name` and `pct`.

    Values are scaled by 100 and sketched as integers, because doubles would lose precision on large amounts.
    """
    values = union_all(
        tables[entity.name].selectExpr(
            f"{quote_sql_literal(name)} AS measure_name",
            f"bigint({quoted(name)} * 100L) AS value",
        )
        for entity, names in measures.items()
        for name in names
    ).filter("value IS NOT NULL")
    build_sql = f"kll_sketch_agg_bigint(value, {KLL_SIZE})"
    merge_sql = f"kll_merge_agg_bigint(sketch, {KLL_SIZE})"
    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = _build_sketches(
        values, ["measure_name"], build_sql, merge_sql
    ).selectExpr(
        "measure_name",
        "n",
        f"kll_sketch_get_quantile_bigint(sketch, array({ranks})) AS found",
    )
    measure_rows = [(name,) for names in measures.values() for name in names]
    return (
        create_local_df(values.sparkSession, measure_rows, "measure_name string")
        .join(quantiles, "measure_name", "left")
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .selectExpr(
            "measure_name",
            "pct",
            "coalesce(n, 0) AS value_count",
            "CAST(found[position] * 0.01 AS decimal(18,2)) AS approx_value",
        )
    )


class KeyBloomFilter:
    """A Bloom filter of integer keys, stored as a DataFrame of blocks so that it can scale beyond one machine.

    Each key sets a few bits in one 64-bit word. A key whose bits are not all set is definitely absent; the false
    positive rate is about 1 in 170.
    """

    BITS_PER_KEY = 14
    BITS_SET = 6
    BLOCK_WORDS = 64
    # 64 MB, which is enough for 38 million keys.
    BROADCAST_BLOCKS = 125_000

    def __init__(self, blocks: DataFrame, size: int):
        self.blocks = blocks
        self.size = size

    @classmethod
    def build(cls, df: DataFrame, key: str) -> KeyBloomFilter:
        distinct_count = df.agg(approx_count_distinct(key, 0.02)).first()[0]
        size = distinct_count * cls.BITS_PER_KEY // (64 * cls.BLOCK_WORDS) + 1
        positions = df.filter(isnotnull(key)).withColumns(cls._position(key, size))
        words = positions.groupBy("block", "slot").agg(bit_or("mask").alias("bits"))
        sparse_blocks = words.groupBy("block").agg(
            expr("map_from_entries(collect_list(struct(slot, bits))) AS filled")
        )
        dense_words_sql = f"transform(sequence(0, {cls.BLOCK_WORDS - 1}), slot -> coalesce(filled[slot], 0)) AS words"
        return cls(sparse_blocks.selectExpr("block", dense_words_sql), size)

    def save(self, path: str) -> None:
        self.blocks.withColumn("size", lit(self.size).cast("bigint")).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyBloomFilter:
        blocks = spark.read.schema(
            "block bigint, words array<bigint>, size bigint"
        ).parquet(path)
        first_row = blocks.select("size").first()
        return cls(blocks.drop("size"), first_row["size"] if first_row else 1)

    def unknown_keys(self, df: DataFrame, key: str, *aggregations: Column) -> DataFrame:
        """Compute `aggregations` for each non-null `key` that is definitely absent from the filter.

        A small enough filter is broadcast, so only unmatched rows are shuffled. Otherwise rows are shuffled by block
        and aggregated there; use `session.SKEW_JOIN_SETTINGS` in that case if the keys may be skewed.
        """
        blocks = (
            broadcast(self.blocks)
            if self.size <= self.BROADCAST_BLOCKS
            else self.blocks
        )
        position = self._position(key, self.size)
        joined_df = (
            df.filter(isnotnull(key))
            .withColumn("block", position.pop("block"))
            .join(blocks, "block", "left")
        )
        unmatched_df = joined_df.withColumns(position).filter(
            "(coalesce(words[slot], 0) & mask) <> mask"
        )
        return unmatched_df.groupBy("block", key).agg(*aggregations).drop("block")

    @classmethod
    def _position(cls, key: str, size: int) -> dict[str, Column]:
        key_sql = f"CAST({quoted(key)} AS bigint)"
        bits = (
            f"shiftleft(1L, int(shiftright(xxhash64(1, {key_sql}), {6 * n}) & 63))"
            for n in range(cls.BITS_SET)
        )
        return {
            "block": expr(f"pmod(xxhash64({key_sql}), {size})"),
            "slot": expr(f"int(pmod(xxhash64(2, {key_sql}), {cls.BLOCK_WORDS}))"),
            "mask": expr(" | ".join(bits)),
        }
