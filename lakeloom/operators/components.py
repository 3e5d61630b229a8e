"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration merges vertices
with their neighbours, removing a constant fraction of them on average. The iteration count is therefore logarithmic
in a component's size, regardless of its diameter, and each iteration processes less data than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeloom.operators.joins import lookup
from lakeloom.operators.topology import symmetrize_edges
from lakeloom.session import materialize


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `vertex` with the ID of its connected `component`.

    `edges` must have `src` and `dst` columns. It is treated as undirected and is read multiple times.
    """
    mappings = [vertices.selectExpr("vertex", "vertex AS leader")]
    while not edges.isEmpty():
        mappings.append(
            materialize(_find_representatives(edges, seed=len(mappings)), "leaders")
        )
        edges = materialize(_contract(edges, mappings[-1]), "contracted-edges")

    # Resolve the mappings in reverse, starting from the smallest, so that all but the final joins stay small.
    resolved = mappings.pop()
    for representatives in reversed(mappings):
        joined = lookup(
            representatives, resolved.toDF("leader", "final"), "leader", "left"
        )
        resolved = joined.selectExpr("vertex", "coalesce(final, leader)")
    return materialize(resolved.toDF("vertex", "component"), "components")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its min-hash neighbour or that neighbour's own min-hash neighbour, whichever hashes lower.

    The second hop lets all neighbours of a high-degree vertex converge on one representative in a single iteration.
    """
    min_neighbour = expr(f"min_by(dst, xxhash64('{seed}', dst)) AS near")
    neighbours = symmetrize_edges(edges).groupBy("src").agg(min_neighbour)
    return lookup(neighbours, neighbours.toDF("near", "far"), "near").selectExpr(
        "src AS vertex",
        f"IF(xxhash64('{seed}', far) < xxhash64('{seed}', near), far, near) AS leader",
    )


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for end in ("src", "dst"):
        edges = lookup(edges, representatives.toDF(end, f"{end}_leader"), end)
    return (
        edges.filter("src_leader <> dst_leader")
        .selectExpr(
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        .distinct()
    )
