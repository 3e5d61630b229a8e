"""Build graph edges by matching foreign keys to their parent keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lakeloom.frames import union_all
from lakeloom.model.specs import GraphModel
from lakeloom.operators.joins import lookup
from lakeloom.operators.keys import KEYS_NOT_NULL, ModelKeys, lookup_by_position_sql

EDGE_COLUMNS = ("rel_type", "src_label", "src_id", "dst_label", "dst_id")
EDGE_SCHEMA = ", ".join(f"{column} string" for column in EDGE_COLUMNS)

# Columns that identify an edge's relationship. The type alone is not enough, as two relationships may share it.
EDGE_PATTERN = ("rel_type", "src_label", "dst_label")

MATCHED = "matched"


def get_edge_rows(keys: ModelKeys, orphan_keys: DataFrame | None = None) -> DataFrame:
    """Return `link`, `parent_key` and `child_key` for each child row with a non-null key and an existing parent.

    Duplicates are kept. `orphan_keys` optionally lists the missing parents found by an audit, as `link` and
    `unknown_key`. It is usually small, so anti-joining against it avoids shuffling the child rows.
    """
    if orphan_keys is None:
        return keys.join_parents("left_semi")
    matched = []
    for index, rel in enumerate(keys.model.relationships):
        missing_parents = orphan_keys.filter(f"link = {index}").selectExpr(
            "unknown_key AS parent_key"
        )
        matched.append(
            lookup(
                keys.keyed_children(rel, f"{index} AS link"),
                missing_parents,
                "parent_key",
                "left_anti",
            )
        )
    return union_all(matched)


def get_edge_keys(keys: ModelKeys) -> DataFrame:
    """Return the model's edges as distinct (`link`, `parent_key`, `child_key`) rows."""
    return get_bucketed_edge_keys(keys).drop("lane")


def get_bucketed_edge_keys(keys: ModelKeys) -> DataFrame:
    """Return the same edges as `get_edge_keys`, partitioned by the bucket column `lane`.

    Rows are repartitioned before deduplication to balance the load across tasks.
    """
    edge_rows = get_edge_rows(keys).selectExpr(
        "*", keys.lane_sql("parent_key", "child_key")
    )
    return edge_rows.repartition(keys.tasks, "lane").distinct()


def get_candidate_edge_keys(keys: ModelKeys) -> DataFrame:
    """Return edge keys like `get_edge_keys`, without checking that the referenced parents exist."""
    return keys.child_key_pairs().filter(KEYS_NOT_NULL).distinct()


def label_edges(model: GraphModel, edge_keys: DataFrame, *columns: str) -> DataFrame:
    """Convert `link`, `parent_key` and `child_key` to `EDGE_COLUMNS`, in each link's direction, plus `columns`."""
    relationships = model.relationships
    from_child = (
        lookup_by_position_sql("link", (int(rel.from_child) for rel in relationships))
        + " = 1"
    )
    return edge_keys.selectExpr(
        f"{lookup_by_position_sql('link', (rel.rel_type for rel in relationships))} AS rel_type",
        f"{lookup_by_position_sql('link', (rel.source.label for rel in relationships))} AS src_label",
        f"CAST(IF({from_child}, child_key, parent_key) AS string) AS src_id",
        f"{lookup_by_position_sql('link', (rel.target.label for rel in relationships))} AS dst_label",
        f"CAST(IF({from_child}, parent_key, child_key) AS string) AS dst_id",
        *columns,
    )


def build_graph_edges(keys: ModelKeys) -> DataFrame:
    """Build the model's edge table, with one edge per distinct parent-child pair whose parent exists."""
    return label_edges(keys.model, get_edge_keys(keys))


def classify_merge_states(
    existing: DataFrame, merged: DataFrame, added: DataFrame
) -> DataFrame:
    """Set each edge's `state` after a merge: `added` if new, otherwise `confirmed` if in `merged` or `stale` if not."""
    classified = existing.join(
        merged.withColumn("state", lit("confirmed")), list(EDGE_COLUMNS), "left"
    )
    return classified.fillna("stale", ["state"]).unionByName(
        added.withColumn("state", lit("added"))
    )


def alias_as_endpoint(nodes: DataFrame, end: str, *columns: str) -> DataFrame:
    """Select `label`, `id` and `columns` from `nodes`, prefixed to match an edge's `src` or `dst` endpoint."""
    return nodes.selectExpr(
        *(f"{column} AS {end}_{column}" for column in ("label", "id", *columns))
    )


def with_endpoint_status(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `status`: `matched` if both endpoints exist in `nodes`, otherwise `no_source`, `no_target` or `neither`."""
    stored_nodes = nodes.withColumn("stored", lit(True))
    for end in ("src", "dst"):
        edges = lookup(
            edges,
            alias_as_endpoint(stored_nodes, end, "stored"),
            [f"{end}_label", f"{end}_id"],
            "left",
        )
    has_source = col("src_stored")
    has_target = col("dst_stored")
    status = (
        when(has_source & has_target, MATCHED)
        .when(has_target, "no_source")
        .when(has_source, "no_target")
    )
    return edges.withColumn("status", status.otherwise("neither")).drop(
        "src_stored", "dst_stored"
    )
