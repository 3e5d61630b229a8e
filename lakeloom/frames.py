"""Helpers for building and combining DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.functions.text import quote_sql_literal, quoted

Tables = Mapping[str, DataFrame]

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to avoid reanalysing a growing plan for each input."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to union")
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def add_projection_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent expensive `columns` from being recomputed, moving them to the end of the schema.

    Predicate pushdown inlines projected expressions into downstream filters, but stops at the generator producing them.
    """
    other_columns = (quoted(column) for column in df.columns if column not in columns)
    return df.select(*other_columns, inline(array(struct(*columns))))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation for config or summary data. It has exact size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_to_local_df(summary_df: DataFrame) -> DataFrame:
    """Collect a summary into a local relation for reuse. Use only for results with a row per table, column or rule."""
    return create_local_df(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )


def row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return `table_name` and `row_count` for all tables in a single query, with zero for empty tables."""
    zero_counts = create_local_df(
        spark, [(name, 0) for name in tables], "table_name string, one int"
    )
    unit_counts = [
        df.selectExpr(f"{quote_sql_literal(name)} AS table_name", "1 AS one")
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts, *unit_counts])
        .groupBy("table_name")
        .agg(F.sum("one").alias("row_count"))
    )


def iter_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run independent Spark actions concurrently so that small tables do not leave the cluster idle.

    Yields results in the order of `items`. The first failure is raised and cancels any actions that have not started.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `iter_concurrently` to completion and return the results as a list."""
    return list(iter_concurrently(spark, action, items))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
