"""Louvain community detection for people who attend the same meetings, such as agents on the same calls.

The edge weight between two people is the number of meetings they share. Communities are found by optimizing the
modularity of that graph, following Blondel et al., "Fast unfolding of communities in large networks" (2008): nodes
move to their best community, then each community is collapsed into a single node of a smaller graph.

A meeting of n people implies O(n^2) edges, so edges are never materialized. Each meeting is instead stored as a list
of nodes with their attendee counts (`heads`), and all weights are computed exactly from those counts.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from lakeloom.frames import union_all
from lakeloom.operators.joins import lookup
from lakeloom.session import materialize


@dataclass(frozen=True)
class _Partition:
    """An assignment of nodes to communities.

    `placed` holds each node's assignment: node, degree, community, volume.
    `presence` holds attendee counts by meeting and community: meeting, option (the community), volume, present.
    `modularity` omits a term that is constant across all partitions of the same level.
    """

    placed: DataFrame
    presence: DataFrame
    modularity: float


def find_communities(
    people: DataFrame, attendance: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` in `people` with its `link_weight` and its `community`, identified by its smallest node.

    `attendance` must contain distinct (`meeting`, `node`) pairs. The algorithm stops when neither moving nodes nor
    merging communities improves modularity by more than `tolerance`. The result is deterministic.
    """
    attendees = _filter_shared_meetings(attendance.withColumn("heads", lit(1)))
    nodes = materialize(
        attendees.groupBy("node").agg(expr("sum(size - 1) AS degree")), "degrees"
    )
    total_weight = nodes.agg(F.sum("degree")).first()[0]
    members = nodes.selectExpr("node AS person", "degree AS link_weight", "node")
    while total_weight:
        singletons = _build_partition(
            attendees, nodes.withColumn("community", col("node")), total_weight
        )
        optimized = _optimize_modularity(attendees, singletons, total_weight, tolerance)
        members = _merge_communities(members, optimized)
        if optimized.modularity - singletons.modularity <= tolerance:
            break
        nodes = optimized.placed.selectExpr(
            "community AS node", "volume AS degree"
        ).distinct()
        attendees = _filter_shared_meetings(
            optimized.presence.selectExpr(
                "meeting", "option AS node", "present AS heads"
            )
        )
    community_ids = members.groupBy("node").agg(F.min("person").alias("community"))
    assignments = lookup(members, community_ids, "node").selectExpr(
        "person AS node", "link_weight", "community"
    )
    return people.join(assignments, "node", "left").selectExpr(
        "node",
        "coalesce(link_weight, 0) AS link_weight",
        "coalesce(community, node) AS community",
    )


def _filter_shared_meetings(attendees: DataFrame) -> DataFrame:
    """Keep the rows of meetings with more than one node, adding the node count as `size`."""
    sizes = (
        attendees.groupBy("meeting").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup(attendees, sizes, "meeting"), "crowds")


def _merge_communities(members: DataFrame, partition: _Partition) -> DataFrame:
    assignments = lookup(members, partition.placed.select("node", "community"), "node")
    return assignments.selectExpr("person", "link_weight", "community AS node")


def _build_partition(
    attendees: DataFrame, assignments: DataFrame, total_weight: int
) -> _Partition:
    assignments = materialize(assignments, "moves")
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    assignments = materialize(lookup(assignments, volumes, "community"), "communities")
    by_meeting = lookup(attendees, assignments, "node").groupBy(
        "meeting", col("community").alias("option"), "volume"
    )
    presence = materialize(by_meeting.agg(F.sum("heads").alias("present")), "presence")
    # Exact integer arithmetic keeps the sum, and every decision based on it, independent of row order.
    observed = presence.selectExpr(
        f"CAST(present AS decimal(19,0)) * present * {total_weight} AS term"
    )
    expected = assignments.selectExpr("-CAST(degree AS decimal(19,0)) * volume AS term")
    scaled_modularity = union_all([observed, expected]).agg(F.sum("term")).first()[0]
    return _Partition(assignments, presence, int(scaled_modularity) / total_weight**2)


def _optimize_modularity(
    attendees: DataFrame, partition: _Partition, total_weight: int, tolerance: float
) -> _Partition:
    """Move nodes between communities while modularity improves, discarding any step that does not improve it.

    All nodes move in parallel, so neighbours could swap communities indefinitely. To prevent this, only moves into a
    larger community are allowed at first. After that, two pseudo-random halves of the nodes alternate until two
    consecutive steps fail to improve modularity by more than `tolerance`.
    """
    stalled_steps = 0
    for step in count(1):
        can_move = (
            f"pmod(xxhash64('{step // 2}', node), 2) = {step % 2}"
            if step > 1
            else "false"
        )
        if not stalled_steps:
            can_move += " OR (best.volume, xxhash64(best.option)) > (volume, xxhash64(community))"
        assignments = _compute_move_gains(
            attendees, partition, total_weight
        ).selectExpr(
            "node",
            "degree",
            f"IF(gain > 0 AND ({can_move}), best.option, community) AS community",
        )
        candidate = _build_partition(attendees, assignments, total_weight)
        stalled_steps = (
            0
            if candidate.modularity - partition.modularity > tolerance
            else stalled_steps + 1
        )
        if candidate.modularity > partition.modularity:
            partition = candidate
        if stalled_steps == 2:
            return partition


def _compute_move_gains(
    attendees: DataFrame, partition: _Partition, total_weight: int
) -> DataFrame:
    """Return each node with its `best` alternative community and the exact weight `gain` from moving there."""
    candidates = materialize(
        _find_candidate_communities(attendees, partition, total_weight), "choices"
    )
    target_and_current = lookup(attendees, candidates, "node").selectExpr(
        "meeting",
        "node",
        "heads",
        "stack(2, 1, best.option, -1, community) AS (sign, option)",
    )
    delta_agg = expr("sum(sign * heads * (present - IF(sign < 0, heads, 0))) AS tie")
    weight_deltas = (
        lookup(target_and_current, partition.presence, ["meeting", "option"])
        .groupBy("node")
        .agg(delta_agg)
    )
    gain = expr(f"tie - degree / {total_weight} * (best.volume - volume + degree)")
    return candidates.join(weight_deltas, "node", "left").withColumn("gain", gain)


def _find_candidate_communities(
    attendees: DataFrame, partition: _Partition, total_weight: int
) -> DataFrame:
    """Select each node's `best` candidate community by estimated gain.

    Each of a node's meetings contributes one candidate: the community with the most attendees, other than its own.
    """
    window = Window.partitionBy("meeting").orderBy(
        desc("present"), desc("volume"), xxhash64("option").desc()
    )
    candidate = struct("option", "volume", "present")
    top_communities = (
        partition.presence.withColumn("place", row_number().over(window))
        .filter("place <= 2")
        .groupBy("meeting")
        .agg(
            min_by(candidate, "place").alias("first"),
            max_by(candidate, "place").alias("second"),
        )
    )
    best_candidates = (
        lookup(lookup(attendees, partition.placed, "node"), top_communities, "meeting")
        .withColumn("offer", expr("IF(first.option = community, second, first)"))
        .filter("offer.option <> community")
        .groupBy("node", "degree", "offer.option", "offer.volume")
        .agg(expr("sum(heads * offer.present) AS weight"))
        .groupBy("node")
        .agg(
            expr(
                f"max(struct(weight - degree / {total_weight} * volume AS promise, option, volume)) AS best"
            )
        )
    )
    return partition.placed.join(best_candidates, "node", "left")
