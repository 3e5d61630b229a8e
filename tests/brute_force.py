"""Single-machine reference implementations of the graph algorithms, used to validate the Spark versions."""

from collections import Counter, defaultdict
from itertools import permutations


def build_adjacency(edges):
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    return neighbours


def nearest_sources(sources, edges):
    """Return `{vertex: (hops, source)}` using multi-source breadth-first search."""
    neighbours = build_adjacency(edges)
    visited = {}
    frontier = {source: (0, source) for source in sources}
    while frontier:
        visited |= frontier
        candidates = [
            (dst, (hops + 1, source))
            for vertex, (hops, source) in frontier.items()
            for dst in neighbours[vertex]
        ]
        frontier = {
            vertex: candidate
            for vertex, candidate in sorted(candidates, reverse=True)
            if vertex not in visited
        }
    return visited


def components(vertices, edges):
    result, unvisited = set(), set(vertices)
    while unvisited:
        component = frozenset(nearest_sources([unvisited.pop()], edges))
        result.add(component)
        unvisited -= component
    return result


def pagerank(vertices, edges):
    neighbours = build_adjacency(edges)
    scores = dict.fromkeys(vertices, 1.0)
    for _ in range(10):
        scores = {
            v: 0.15 + 0.85 * sum(scores[n] / len(neighbours[n]) for n in neighbours[v])
            for v in vertices
        }
    return scores


def shared_meetings(attendance):
    """Count the meetings shared by each ordered pair of people."""
    attendees = defaultdict(list)
    for meeting, person in attendance:
        attendees[meeting].append(person)
    return Counter(
        pair for people in attendees.values() for pair in permutations(people, 2)
    )


def modularity(weights, community_by_person):
    total_weight = sum(weights.values())
    volumes = Counter()
    for (person, _), weight in weights.items():
        volumes[community_by_person[person]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in weights.items()
        if community_by_person[src] == community_by_person[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def groups(memberships):
    """Convert `(member, group)` pairs into one set of members per group."""
    members_by_group = defaultdict(set)
    for member, group in memberships:
        members_by_group[group].add(member)
    return set(map(frozenset, members_by_group.values()))
