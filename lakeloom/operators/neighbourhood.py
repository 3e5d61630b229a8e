"""Neighbourhood queries on a stored graph. A start node may be a hub, so neighbourhoods are never collected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeloom.frames import collect_to_local_df
from lakeloom.operators.edges import alias_as_endpoint
from lakeloom.operators.joins import lookup
from lakeloom.session import materialize

NODE_COLUMNS = ["label", "id"]
START_COLUMNS = ["start_label", "start_id"]
PATH_COLUMNS = ["src_label", "src_id", "rel_type", "dst_label", "dst_id"]


def find_highest_degree_nodes(edges_df: DataFrame) -> DataFrame:
    """Return `label` and `id` of the highest-degree node per label, breaking ties by the smallest string id."""
    degrees_df = _explode_endpoints(edges_df).groupBy(*NODE_COLUMNS).count()
    return collect_to_local_df(
        degrees_df.groupBy("label").agg(expr("min(struct(-count, id)).id AS id"))
    )


def find_two_hop_edges(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """For each start node, return the edges incident to it (`hop` 1) or otherwise to a neighbour (`hop` 2)."""
    incident_df = _explode_endpoints(edges_df)
    start_nodes_df = start_nodes_df.selectExpr(
        "label AS start_label", "id AS start_id", *NODE_COLUMNS
    )
    neighbours_df = lookup(incident_df, start_nodes_df, NODE_COLUMNS).selectExpr(
        *START_COLUMNS, "other_label AS label", "other_id AS id"
    )
    # First-hop edges are also incident to a neighbour, so this join covers both hops.
    reachable_df = (
        lookup(
            incident_df,
            materialize(neighbours_df.distinct(), "neighbours"),
            NODE_COLUMNS,
        )
        .select(*START_COLUMNS, *PATH_COLUMNS)
        .distinct()
    )
    is_first_hop = " OR ".join(
        f"{endpoint}_label = start_label AND {endpoint}_id = start_id"
        for endpoint in ("src", "dst")
    )
    return reachable_df.selectExpr(
        *START_COLUMNS, f"IF({is_first_hop}, 1, 2) AS hop", *PATH_COLUMNS
    )


def with_endpoints(
    edges_df: DataFrame, nodes_df: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from each edge's source and destination nodes as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        edges_df = lookup(
            edges_df,
            alias_as_endpoint(nodes_df, endpoint, *columns),
            [f"{endpoint}_label", f"{endpoint}_id"],
        )
    return edges_df


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    stack_sql = "stack(2, src_label, src_id, dst_label, dst_id, dst_label, dst_id, src_label, src_id)"
    return edges_df.selectExpr(
        *PATH_COLUMNS, f"{stack_sql} AS (label, id, other_label, other_id)"
    )
