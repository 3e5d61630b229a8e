"""Node centrality metrics: degree and PageRank."""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from lakeloom.frames import create_local_df
from lakeloom.operators import rank_blocks
from lakeloom.operators.edges import get_bucketed_edge_keys
from lakeloom.operators.joins import lookup
from lakeloom.operators.keys import ModelKeys
from lakeloom.session import materialize

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(rank_blocks)

# Target number of vertices and edges that a task holds in memory at once.
BLOCK_SIZE = 1 << 20


def degrees(keys: ModelKeys) -> DataFrame:
    """Count the edges in which each node is the parent (`out_degree`) and the child (`in_degree`)."""
    relationships = keys.model.relationships
    parent_kind = keys.kind_sql([relationship.parent for relationship in relationships])
    child_kind = keys.kind_sql([relationship.child for relationship in relationships])
    endpoints = get_bucketed_edge_keys(keys).selectExpr(
        "lane",
        f"stack(2, {parent_kind}, parent_key, 1, 0, {child_kind}, child_key, 0, 1) AS (kind, key, outgoing, incoming)",
    )
    # Pre-aggregating by bucket (`lane`) needs no shuffle and reduces a high-degree node to one row per bucket.
    per_bucket = endpoints.groupBy("lane", "kind", "key").agg(
        *(F.sum(c).alias(c) for c in ("outgoing", "incoming"))
    )
    return (
        per_bucket.drop("lane")
        .unionByName(keys.node_keys().selectExpr("*", "0 AS outgoing", "0 AS incoming"))
        .repartition(keys.tasks, "kind", "key")
        .groupBy("kind", "key")
        .agg(
            F.sum("outgoing").alias("out_degree"), F.sum("incoming").alias("in_degree")
        )
        .selectExpr(
            f"{keys.label_sql()} AS label",
            "CAST(key AS string) AS id",
            "out_degree",
            "in_degree",
        )
    )


def pagerank(
    vertices: DataFrame, edges: DataFrame, iterations: int = 10, reset: float = 0.15
) -> DataFrame:
    """Compute the PageRank `score` of each `vertex` over a fixed number of iterations, treating edges as undirected.

    Scores start at 1 and are not normalized. Vertices are hash-partitioned into blocks, and each edge is co-located
    with its `dst` (the child), which spreads the edges of a high-degree parent across all blocks. Edges are sorted
    once. Each iteration then shuffles two numbers per combination of parent and child block.
    """
    if (
        edges.schema["src"].dataType.simpleString()
        == vertices.schema["vertex"].dataType.simpleString()
        == "bigint"
    ):
        return _pagerank_in_blocks(vertices, edges, iterations, reset)
    all_vertices = (
        vertices.select("vertex")
        .union(edges.selectExpr("stack(2, src, dst)"))
        .distinct()
    )
    vertex_ids = materialize(
        all_vertices.withColumn("number", monotonically_increasing_id()),
        "vertex-numbers",
    )
    for end in ("src", "dst"):
        edges = (
            lookup(edges, vertex_ids.toDF(end, "number"), end)
            .drop(end)
            .withColumnRenamed("number", end)
        )
    scores = _pagerank_in_blocks(
        vertex_ids.selectExpr("number AS vertex"), edges, iterations, reset
    )
    return (
        vertices.join(vertex_ids, "vertex")
        .join(scores.toDF("number", "score"), "number")
        .drop("number")
    )


def _pagerank_in_blocks(
    vertices: DataFrame, edges: DataFrame, iterations: int, reset: float
) -> DataFrame:
    vertices = materialize(vertices, "vertices")
    num_blocks = 1 + (vertices.count() + edges.count()) // BLOCK_SIZE

    def block_sql(vertex_col: str) -> str:
        return f"int(pmod(xxhash64({vertex_col}), {num_blocks}))"

    def run_step(
        func: Callable[..., pa.Table],
        blocks: DataFrame,
        messages: DataFrame,
        schema: str,
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_messages: func(reset, block, block_messages), schema
        )

    block_edges = edges.selectExpr(
        f"{block_sql('dst')} AS block", f"{block_sql('src')} AS peer", "src", "dst"
    ).dropna()
    routes = (
        block_edges.groupBy("block")
        .applyInArrow(rank_blocks.routes, rank_blocks.SCHEMA)
        .groupBy("block")
    )
    members = vertices.selectExpr(f"{block_sql('vertex')} AS block", "vertex").groupBy(
        "block"
    )
    layout = materialize(
        routes.cogroup(members).applyInArrow(rank_blocks.layout, rank_blocks.SCHEMA),
        "pagerank",
    )
    messages = create_local_df(vertices.sparkSession, [], rank_blocks.SCHEMA)
    for _ in range(iterations):
        messages = run_step(
            rank_blocks.shares,
            layout.filter(col("part") <= rank_blocks.DEGREES),
            messages,
            rank_blocks.SCHEMA,
        )
    return run_step(rank_blocks.scores, layout, messages, "vertex bigint, score double")
