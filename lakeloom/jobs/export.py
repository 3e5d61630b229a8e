"""Export the stored graph as bulk-load payloads for a graph database.

A payload is one JSON line, `{"batch_no": ..., "records": [...]}`, whose records can be bound to a single statement.
Node payloads are written to `nodes/label=...`, edge payloads to `edges/rel_type=.../src_label=.../dst_label=...`.
The files are gzipped.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from itertools import count
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    floor,
    inline,
    lit,
    row_number,
    spark_partition_id,
)

from lakeloom.errors import SourceError
from lakeloom.frames import map_concurrently, create_local_df
from lakeloom.operators.edges import EDGE_PATTERN
from lakeloom.session import enable_concurrent_writers
from lakeloom.sources.datasets import CommitLog
from lakeloom.sources.files import FAST_GZIP_OPTIONS
from lakeloom.sources.graph_store import GraphStore

# Maximum number of records sent to the graph database per request.
BATCH_SIZE = 1000
PAYLOADS_PER_BUCKET = 8

# Properties are already stored as JSON, so concatenate them directly to avoid reparsing.
_NODE_RECORD_SQL = """concat(regexp_replace(to_json(struct(id)), '}$', ',"properties":'), properties, '}') AS record"""
_EDGE_RECORD_SQL = "to_json(struct(src_id AS source_id, dst_id AS target_id)) AS record"
_PAYLOAD_SQL = """concat('{"batch_no":', string(batch_no), ',"records":[', records, ']}') AS payload"""


class GraphConnection(Protocol):
    """Graph database client interface. Both write methods must be idempotent because Spark retries failed tasks."""

    def upsert_nodes(self, label: str, records: list[dict]) -> None: ...

    def merge_edges(
        self, src_label: str, rel_type: str, dst_label: str, records: list[dict]
    ) -> None: ...

    def close(self) -> None: ...


def export_graph(store: GraphStore, root: str, batch_size: int = BATCH_SIZE) -> str:
    """Write each node and edge to exactly one payload, replacing the previous export, and return the export path."""
    commit_log = CommitLog(store.spark, root)
    export_path = commit_log.new_folder()

    def write_payloads(dataset: tuple[str, DataFrame, Sequence[str], str]) -> None:
        name, df, group_columns, record_sql = dataset
        payloads = _build_payloads(
            df.selectExpr(*group_columns, record_sql), group_columns, batch_size
        )
        payloads.write.options(**FAST_GZIP_OPTIONS).partitionBy(*group_columns).text(
            f"{export_path}/{name}"
        )

    datasets = [
        ("nodes", store.nodes(), ["label"], _NODE_RECORD_SQL),
        ("edges", store.edges(), EDGE_PATTERN, _EDGE_RECORD_SQL),
    ]
    enable_concurrent_writers(store.spark)
    map_concurrently(store.spark, write_payloads, datasets)
    commit_log.commit(export_path)
    return export_path


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the current export as one row per record: `kind`, `name`, `source_id`, `target_id` and `batch_no`."""
    export_path = _get_current_export_path(spark, root)

    def read_records(dataset: str, name_column: str, record_fields: str) -> DataFrame:
        schema = f"batch_no bigint, records array<struct<{record_fields}>>, {name_column} string"
        payloads = spark.read.schema(schema).json(
            f"{export_path}/{dataset}", mode="FAILFAST"
        )
        return payloads.select(
            col(name_column).alias("name"), inline("records"), "batch_no"
        )

    nodes = read_records("nodes", "label", "id: string")
    edges = read_records("edges", "rel_type", "source_id: string, target_id: string")
    return nodes.selectExpr(
        "'node' AS kind", "name", "id AS source_id", "'' AS target_id", "batch_no"
    ).unionByName(edges.withColumn("kind", lit("edge")))


def send_export(
    spark: SparkSession,
    root: str,
    connect: Callable[[], GraphConnection],
    connections: int = 8,
) -> None:
    """Send the current export to a graph database from the executors: first all nodes, then all edges.

    `connections` limits the number of concurrent writers. Size it for the database rather than the cluster.
    """
    export_path = _get_current_export_path(spark, root)

    def send_partition(payloads: Iterable[Row]) -> None:
        with closing(connect()) as client:
            for payload in payloads:
                records = json.loads(payload.value)["records"]
                if "label" in payload:
                    client.upsert_nodes(payload.label, records)
                else:
                    client.merge_edges(
                        payload.src_label, payload.rel_type, payload.dst_label, records
                    )

    for dataset in ("nodes", "edges"):
        spark.read.text(f"{export_path}/{dataset}").coalesce(
            connections
        ).foreachPartition(send_partition)


def _get_current_export_path(spark: SparkSession, root: str) -> str:
    if export_path := CommitLog(spark, root).latest():
        return export_path
    raise SourceError(f"there is no export in {root}")


def _build_payloads(
    records: DataFrame, group_columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Batch each group's JSON `record` values into payloads.

    Each group is split into buckets sized for several payloads or more, and only a bucket's last payload can be partial.
    Large groups use their input partitions as buckets to avoid a shuffle. Smaller groups are bucketed by hash.
    """
    # Safe to collect: one row per label or relationship in the model.
    grouped = records.select(
        *group_columns, spark_partition_id().alias("task")
    ).groupBy(*group_columns)
    group_stats = grouped.agg(
        F.count("*").alias("total"), F.max("task").alias("last_task")
    ).collect()
    num_partitions = 1 + max((row.last_task for row in group_stats), default=0)
    bucket_counts = [
        (*row[:-2], group_no, max(row.total // (batch_size * PAYLOADS_PER_BUCKET), 1))
        for group_no, row in enumerate(group_stats)
    ]
    schema = ", ".join(
        [
            *(f"{column} string" for column in group_columns),
            "group_no int",
            "lanes bigint",
        ]
    )
    small_groups, large_groups = (
        broadcast(
            create_local_df(
                records.sparkSession,
                [
                    row
                    for row in bucket_counts
                    if (row[-1] > num_partitions) == is_large
                ],
                schema,
            )
        )
        for is_large in (False, True)
    )

    def get_group_records(groups: DataFrame) -> DataFrame:
        return records.filter(
            col(group_columns[0]).isin([row[0] for row in groups.collect()])
        ).join(groups, list(group_columns))

    partition_batches = _batch_within_partitions(
        get_group_records(large_groups).select("group_no", "record"),
        batch_size,
        num_partitions,
    ).join(large_groups, "group_no")
    hash_batches = _batch_by_hash(
        get_group_records(small_groups), group_columns, batch_size
    )
    return hash_batches.selectExpr(*group_columns, _PAYLOAD_SQL).union(
        partition_batches.selectExpr(*group_columns, _PAYLOAD_SQL)
    )


def _batch_by_hash(
    records: DataFrame, group_columns: Sequence[str], batch_size: int
) -> DataFrame:
    row_index = (
        row_number().over(
            Window.partitionBy(*group_columns, "lane").orderBy("hash", "record")
        )
        - 1
    )
    return (
        records.selectExpr("*", "xxhash64(record) AS hash", "pmod(hash, lanes) AS lane")
        .withColumn(
            "batch_no", floor(row_index / batch_size) * col("lanes") + col("lane")
        )
        .groupBy(*group_columns, "lane", "batch_no")
        .agg(array_join(collect_list("record"), ",").alias("records"))
    )


def _batch_within_partitions(
    records: DataFrame, batch_size: int, num_partitions: int
) -> DataFrame:
    def batch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {}
        batch_counters = defaultdict(
            lambda: count(TaskContext.get().partitionId(), num_partitions)
        )

        def build_payload(group_no: int, json_records: pa.Array) -> pa.RecordBatch:
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(json_records)], json_records), ","
            )
            return pa.record_batch(
                {
                    "group_no": [group_no],
                    "batch_no": [next(batch_counters[group_no])],
                    "records": joined,
                }
            )

        for batch in batches:
            for group_no in batch["group_no"].unique().to_pylist():
                json_records = (
                    batch["record"]
                    .filter(pc.equal(batch["group_no"], group_no))
                    .cast(pa.string())
                )
                json_records = pa.concat_arrays(
                    [buffers.get(group_no, json_records[:0]), json_records]
                )
                flush_count = len(json_records) // batch_size * batch_size
                yield from (
                    build_payload(group_no, json_records.slice(offset, batch_size))
                    for offset in range(0, flush_count, batch_size)
                )
                buffers[group_no] = json_records[flush_count:]
        yield from (
            build_payload(group_no, json_records)
            for group_no, json_records in buffers.items()
            if len(json_records)
        )

    return records.coalesce(num_partitions).mapInArrow(
        batch_partition, "group_no bigint, batch_no bigint, records string"
    )
