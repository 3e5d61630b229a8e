"""Fetch a deterministic first page of a graph's nodes, edges or paths.

A page is selected from the keys alone, using a top-k instead of a full sort. Properties are then fetched only for the
nodes on the page, using a predicate that can be pushed down for file skipping.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakeloom.frames import create_local_df, union_all
from lakeloom.functions.text import quote_sql_literal
from lakeloom.operators.edges import alias_as_endpoint
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.nodes import NODE_SCHEMA, build_entity_nodes

PATH_ORDER = ("dst_id", "rel_type", "src_id", "src_label")


def find_nodes(keys: ModelKeys, page: DataFrame) -> DataFrame:
    """Build the nodes for each `label` and `id` in `page`, using only the matching source rows."""
    id_literals_by_label: dict[str, list[str]] = {}
    for node in page.collect():
        id_literals_by_label.setdefault(node.label, []).append(
            f"{int(node.id)}L" if keys.integral else quote_sql_literal(node.id)
        )
    node_dfs = [
        build_entity_nodes(
            keys.tables[entity.name].filter(
                f"{keys.key_sql(entity)} IN ({', '.join(id_literals)})"
            ),
            entity,
        )
        for entity in keys.model.entities
        if (id_literals := id_literals_by_label.get(entity.label))
    ]
    return (
        union_all(node_dfs)
        if node_dfs
        else create_local_df(keys.spark, [], NODE_SCHEMA)
    )


def get_first_nodes(keys: ModelKeys, page_size: int) -> DataFrame:
    """Return the first `page_size` nodes ordered by id and label, both compared as strings."""
    nodes = (
        keys.node_keys()
        .distinct()
        .selectExpr(f"{keys.label_sql()} AS label", "CAST(key AS string) AS id")
    )
    return (
        find_nodes(keys, nodes.orderBy("id", "label").limit(page_size))
        .orderBy("id", "label")
        .limit(page_size)
    )


def get_first_edges(edges: DataFrame, page_size: int) -> DataFrame:
    """Return the first `page_size` edges ordered by target id, type and source id, all compared as strings."""
    return create_local_df(
        edges.sparkSession, edges.orderBy(*PATH_ORDER).take(page_size), edges.schema
    )


def get_endpoints(page: DataFrame) -> DataFrame:
    """Return the `label` and `id` of both endpoints of every edge in `page`."""
    return page.selectExpr(
        "stack(2, src_label, src_id, dst_label, dst_id) AS (label, id)"
    )


def filter_page_nodes(nodes: DataFrame, page: DataFrame) -> DataFrame:
    """Filter `nodes` to the endpoints of the edges in `page`."""
    return nodes.join(broadcast(get_endpoints(page)), ["label", "id"], "left_semi")


def get_first_paths(nodes: DataFrame, edges: DataFrame, page_size: int) -> DataFrame:
    """Return the first `page_size` edges of a stored graph with the properties of both endpoints."""
    page = get_first_edges(edges, page_size)
    return build_paths(page, filter_page_nodes(nodes, page), "properties")


def build_paths(page: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` from both endpoints onto a page of edges, as `src_<column>` and `dst_<column>`.

    `nodes` must contain only the page's endpoints, which keeps it small enough to broadcast.
    """
    for endpoint in ("src", "dst"):
        page = page.join(
            broadcast(alias_as_endpoint(nodes, endpoint, *columns)),
            [f"{endpoint}_label", f"{endpoint}_id"],
        )
    return page.orderBy(*PATH_ORDER)
