"""Streaming jobs that upsert nodes and append edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from lakeloom.model.specs import LOAD_DATE, Entity, GraphModel
from lakeloom.operators.edges import EDGE_SCHEMA, label_edges
from lakeloom.operators.joins import lookup
from lakeloom.operators.keys import KEYS_NOT_NULL, ModelKeys
from lakeloom.operators.latest import get_recency_order
from lakeloom.sources.datasets import AppendDataset, SnapshotDataset, UpsertDataset
from lakeloom.streaming.job import (
    StreamJob,
    foreach_deduplicated_batch,
    store_stateful_batch,
)


class NodeUpsert(StreamJob):
    """Maintains one node per key with all columns of its latest row, regardless of arrival order.

    The latest row is tracked by a streaming aggregation, so each batch reads and writes only the affected nodes.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        super().__init__(spark, root)
        self.entity = entity
        schema = f"id string, {entity.schema}, {LOAD_DATE} date, rows_seen bigint"
        self._nodes = UpsertDataset(spark, f"{root}/nodes", schema, key=["id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        nodes_df = (
            stream_df.filter(isnotnull(self.entity.key))
            .groupBy(col(self.entity.key).cast("string").alias("id"))
            .agg(
                F.max(struct(*get_recency_order(stream_df.columns))).alias("latest"),
                count("*").alias("rows_seen"),
            )
            .select("id", "latest.*", "rows_seen")
        )
        return nodes_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return self._nodes.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        store_stateful_batch(self._nodes, updates_df, batch_id)


class EdgeMerge(StreamJob):
    """Writes an edge as soon as both the child row and its parent have arrived, in either order.

    Takes one stream per entity, in model order, with integer keys. A stream-stream join would send all children of
    a hot parent key to one task. Instead, each batch joins only its new children and those still unmatched.
    """

    PARENT = ["link", "parent_key"]

    def __init__(self, spark: SparkSession, root: str, model: GraphModel):
        super().__init__(spark, root)
        self.model = model
        key_schema = "link int, parent_key bigint, child_key bigint"
        self._arrived = AppendDataset(spark, f"{root}/arrived", key_schema)
        self._children = SnapshotDataset(
            spark, f"{root}/children", f"{key_schema}, matched boolean"
        )
        self._edges = AppendDataset(
            spark, f"{root}/edges", EDGE_SCHEMA, partition_by=["rel_type"]
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        model_keys = ModelKeys(
            self.model, dict(zip(self.model.table_names, streams, strict=True))
        )
        keys_df = model_keys.roles(self.model.relationships).filter(
            f"(is_parent AND parent_key IS NOT NULL) OR ({KEYS_NOT_NULL})"
        )
        return foreach_deduplicated_batch(
            keys_df.drop("is_parent"), self._arrived, self._merge
        )

    def result(self) -> DataFrame:
        return self._edges.read()

    def waiting(self, before: int | None = None) -> DataFrame:
        """Return `link`, `parent_key` and `child_key` for child rows whose parent has not arrived yet."""
        return self._children.read(before).filter("matched IS NULL").drop("matched")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        children_df = self.waiting(before=batch_id).unionByName(
            batch_df.filter("child_key IS NOT NULL")
        )
        # Semi join to the referenced parent keys so that a small batch does not shuffle every parent.
        parents_df = (
            self._arrived.read()
            .filter("child_key IS NULL")
            .join(children_df.select(self.PARENT).distinct(), self.PARENT, "left_semi")
            .selectExpr(*self.PARENT, "true AS matched")
        )
        self._children.write(
            lookup(children_df, parents_df, self.PARENT, "left"), batch_id
        )
        self._edges.write(
            label_edges(
                self.model, self._children.written_by(batch_id).filter("matched")
            ),
            batch_id,
        )
