"""Graph traversals: fixed paths, descendants and multi-source shortest paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lakeloom.frames import union_all
from lakeloom.functions.text import quote_sql_literal
from lakeloom.model.specs import Entity, Relationship
from lakeloom.operators.joins import lookup
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.topology import symmetrize_edges
from lakeloom.session import materialize

# Number of hops between materializations. All hops in one query reuse a single shuffle of the edges.
HOPS_PER_QUERY = 4


def traverse_path(keys: ModelKeys, path: Sequence[Relationship]) -> DataFrame:
    """Return the distinct complete paths along a chain of relationships, with one key column per entity."""
    paths = keys.parent_keys(path[0].parent).toDF(path[0].parent.key)
    for relationship in path:
        edges = (
            keys.keyed_children(relationship)
            .distinct()
            .toDF(relationship.parent.key, relationship.child.key)
        )
        paths = lookup(edges, paths, relationship.parent.key).select(
            *paths.columns, relationship.child.key
        )
    return paths


def find_descendants(keys: ModelKeys, root: Entity) -> DataFrame:
    """Return `root_id`, `label`, `id` and the minimum `hops` for every descendant of each `root` entity node.

    Entities are visited in topological order, so each relationship is joined once regardless of depth. Child rows are
    deduplicated before the join, where each duplicate would fan out to every root that reaches its parent.
    """
    reached = {
        root: keys.parent_keys(root).selectExpr(
            "parent_key AS root_key", "parent_key", "0 AS hops"
        )
    }
    for entity in keys.model.parents_first():
        incoming_paths = [
            lookup(
                keys.keyed_children(relationship).distinct(),
                reached[relationship.parent],
                "parent_key",
            )
            for relationship in keys.model.parents_of(entity)
            if relationship.parent in reached
        ]
        if incoming_paths:
            shortest_paths = (
                union_all(incoming_paths)
                .groupBy("root_key", "child_key")
                .agg(F.min("hops") + 1)
            )
            reached[entity] = shortest_paths.toDF("root_key", "parent_key", "hops")
    return union_all(
        nodes.selectExpr(
            "CAST(root_key AS string) AS root_id",
            f"{quote_sql_literal(entity.label)} AS label",
            "CAST(parent_key AS string) AS id",
            "hops",
        )
        for entity, nodes in reached.items()
        if entity != root
    )


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable `vertex` with the `hops` to its nearest `source`. Ties go to the smallest source.

    `sources` has `vertex` and `source` columns; `edges` are treated as undirected. Most vertices are leaves that no
    shortest path passes through, so they are pruned before the search and resolved from their neighbour afterwards.
    """
    seeds = sources.groupBy("vertex").agg(
        lit(0).alias("hops"), F.min("source").alias("source")
    )
    leaves = materialize(
        symmetrize_edges(edges)
        .groupBy(col("dst").alias("vertex"))
        .agg(count("*").alias("degree"), F.min("src").alias("src"))
        .filter("degree = 1")
        .join(seeds, "vertex", "left_anti")
        .select("vertex", "src"),
        "dead-ends",
    )
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, leaves.selectExpr(f"vertex AS {endpoint}"), endpoint, "left_anti"
        )
    reached = _breadth_first_search(
        materialize(seeds, "band"), symmetrize_edges(materialize(edges, "inner-edges"))
    )
    reached_leaves = lookup(leaves, reached.withColumnRenamed("vertex", "src"), "src")
    return reached.union(reached_leaves.selectExpr("vertex", "hops + 1", "source"))


def _breadth_first_search(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in batches of `HOPS_PER_QUERY` hops until the frontier is empty.

    Expanding a batch's frontier can only revisit that batch and the previous one, so older batches are not reread.
    """
    batches, frontier, depth = [seeds], seeds, 0
    while not frontier.isEmpty():
        levels = [frontier]
        for _ in range(HOPS_PER_QUERY):
            paths_by_dst = lookup(
                edges, levels[-1].toDF("src", "hops", "source"), "src"
            ).groupBy("dst")
            levels.append(
                paths_by_dst.agg(expr("min(hops) + 1"), expr("min(source)")).toDF(
                    *seeds.columns
                )
            )
        shortest_paths = (
            union_all([*batches[-2:], *levels[1:]])
            .groupBy("vertex")
            .agg(expr("min(struct(hops, source)) AS way"))
        )
        batches.append(
            materialize(
                shortest_paths.select("vertex", "way.*").filter(col("hops") > depth),
                "band",
            )
        )
        depth += HOPS_PER_QUERY
        frontier = batches[-1].filter(col("hops") == depth)
    return union_all(batches)
