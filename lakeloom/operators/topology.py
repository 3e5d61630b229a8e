"""A model's graph topology for iterative algorithms, with each node encoded as a single `vertex` value."""

from functools import cached_property

from pyspark.sql import DataFrame

from lakeloom.operators.edges import get_edge_keys
from lakeloom.operators.keys import ModelKeys
from lakeloom.session import materialize


class Topology:
    """Vertices and edges without properties.

    A vertex packs a node's kind and key into one bigint, which is far cheaper to join, hash and shuffle than a
    label and an ID. If any key is a string or too large to pack, vertices fall back to a struct of kind and key.
    """

    def __init__(self, keys: ModelKeys):
        self.keys = keys
        self._kind_bits = len(keys.model.entities).bit_length()
        max_key = 2 ** (63 - self._kind_bits) - 1
        self._packed = (
            keys.integral
            and keys.node_keys().filter(f"key < -{max_key} OR key > {max_key}").count()
            == 0
        )

    def vertex_sql(self, kind: str | int, key: str) -> str:
        if self._packed:
            return f"(shiftleft({key}, {self._kind_bits}) | {kind})"
        return f"named_struct('kind', {kind}, 'key', {key})"

    @property
    def vertices(self) -> DataFrame:
        """One `vertex` per node."""
        return (
            self.keys.node_keys()
            .selectExpr(f"{self.vertex_sql('kind', 'key')} AS vertex")
            .distinct()
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The edge list as `src` (parent) and `dst` (child), materialized on first access."""
        relationships = self.keys.model.relationships
        parent = self.vertex_sql(
            self.keys.kind_sql([rel.parent for rel in relationships]), "parent_key"
        )
        child = self.vertex_sql(
            self.keys.kind_sql([rel.child for rel in relationships]), "child_key"
        )
        return materialize(
            get_edge_keys(self.keys).selectExpr(f"{parent} AS src", f"{child} AS dst"),
            "edges",
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace the `vertex` column with the node's `label` and `id`."""
        kind, key = "vertex.kind", "vertex.key"
        if self._packed:
            kind = f"int(vertex & {2**self._kind_bits - 1})"
            key = f"shiftright(vertex, {self._kind_bits})"
        node_exprs = (
            f"{self.keys.label_sql(kind)} AS label",
            f"CAST({key} AS string) AS id",
        )
        return df.selectExpr(*node_exprs, "*").drop("vertex")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (`src`, `dst`) edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
