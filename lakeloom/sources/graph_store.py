"""Property graph storage. Loads upsert nodes and append edges; nothing is ever deleted."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from lakeloom.frames import create_local_df
from lakeloom.model.specs import GraphModel
from lakeloom.operators.edges import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    MATCHED,
    with_endpoint_status,
)
from lakeloom.operators.nodes import NODE_SCHEMA
from lakeloom.session import materialize, scratch_folder
from lakeloom.sources import files
from lakeloom.sources.datasets import AppendDataset, UpsertDataset


class GraphStore:
    """Stores nodes partitioned by label and edges partitioned by type, to allow partition pruning on either."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._nodes = UpsertDataset(
            spark,
            f"{root}/nodes",
            NODE_SCHEMA,
            key=["label", "id"],
            partition_by=["label"],
        )
        self._edges = AppendDataset(
            spark, f"{root}/edges", EDGE_SCHEMA, partition_by=["rel_type"]
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> GraphStore:
        """Create an empty graph store in the scratch folder, for dry runs."""
        return cls(spark, scratch_folder(spark, "graph"))

    def require_writable(self) -> None:
        files.require_writable(self.spark, self.root)

    def nodes(self) -> DataFrame:
        return self._nodes.read()

    def edges(self) -> DataFrame:
        return self._edges.read()

    def upsert_nodes(self, nodes_df: DataFrame) -> None:
        """Upsert nodes by label and id, replacing all properties on a match. `nodes_df` must have one row per node.

        Only new or changed nodes are written. Changes are detected by comparing row hashes, so the stored properties
        are never shuffled.
        """
        if self._nodes.commits.latest():
            existing_df = self.nodes()
            values = struct(
                *(
                    column
                    for column in existing_df.columns
                    if column not in ("label", "id", "properties")
                )
            )
            row_hash = unhex(
                sha2(concat_ws(" ", to_json(values), "properties"), 224)
            ).alias("digest")
            new_df, old_df = (
                df.select("label", "id", row_hash) for df in (nodes_df, existing_df)
            )
            is_unchanged = expr(
                " AND ".join(
                    f"new.{column} <=> old.{column}" for column in old_df.columns
                )
            )
            changed_keys_df = (
                new_df.alias("new")
                .join(old_df.alias("old"), is_unchanged, "left_anti")
                .drop("digest")
            )
            changed_keys_df = materialize(
                changed_keys_df.toDF("changed_label", "changed_id"), "changed-nodes"
            )
            nodes_df = nodes_df.join(
                changed_keys_df,
                expr("label <=> changed_label AND id <=> changed_id"),
                "left_semi",
            )
        self._nodes.write(nodes_df)

    def merge_edges(
        self, edges_df: DataFrame, rel_types: Collection[str] | None = None
    ) -> DataFrame:
        """Insert edges that are not yet stored and return them as read from the store. `edges_df` must be deduplicated.

        Endpoints are not validated; use `submit_edges` for that. If given, `rel_types` must cover every input edge
        and avoids scanning the partitions of other types.
        """
        existing_df = (
            self.edges()
            if rel_types is None
            else self.edges().filter(col("rel_type").isin(*rel_types))
        )
        self._edges.write(edges_df.join(existing_df, list(EDGE_COLUMNS), "left_anti"))
        return self._edges.last_written()

    def submit_edges(self, edges_df: DataFrame) -> DataFrame:
        """Merge edges whose endpoints both exist. Expects deduplicated input and returns every edge with its `status`."""
        validated_df = materialize(
            with_endpoint_status(edges_df, self.nodes()), "submitted-edges"
        )
        self.merge_edges(validated_df.filter(col("status") == MATCHED).drop("status"))
        return validated_df

    def node_counts(self, model: GraphModel) -> DataFrame:
        """Return the `stored` node count for each `label` in the model, including labels with no nodes."""
        labels_df = create_local_df(
            self.spark, [(entity.label,) for entity in model.entities], "label string"
        )
        return _count_by_group(labels_df, self.nodes())

    def edge_counts(self, model: GraphModel) -> DataFrame:
        """Return the `stored` edge count for each relationship, by `src_label`, `rel_type` and `dst_label`."""
        patterns = [
            (rel.source.label, rel.rel_type, rel.target.label)
            for rel in model.relationships
        ]
        schema = "src_label string, rel_type string, dst_label string"
        return _count_by_group(
            create_local_df(self.spark, patterns, schema), self.edges()
        )


def _count_by_group(groups_df: DataFrame, df: DataFrame) -> DataFrame:
    group_columns = groups_df.columns
    combined_df = groups_df.withColumn("one", lit(0)).unionByName(
        df.select(*group_columns, lit(1).alias("one"))
    )
    return combined_df.groupBy(*group_columns).agg(F.sum("one").alias("stored"))
