"""Graph stage: audit relationships, then load rows as nodes and foreign-key matches as edges."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeloom.errors import CardinalityError
from lakeloom.frames import Tables, collect_to_local_df, run_concurrently
from lakeloom.model.specs import ONE_TO_ONE, GraphModel
from lakeloom.operators import landed_nodes
from lakeloom.operators.edges import EDGE_PATTERN, get_edge_rows, label_edges
from lakeloom.operators.integrity import (
    VIOLATION_COLUMNS,
    compute_audit_metrics,
    audit_relationships,
)
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.nodes import build_graph_nodes, split_tables
from lakeloom.session import materialize
from lakeloom.sources import landing
from lakeloom.sources.graph_store import GraphStore
from lakeloom.sources.logs import EDGES, GATE, NODES, AuditLog, audited

log = logging.getLogger(__name__)

EDGE_KEY_COLUMNS = ("link", "parent_key", "child_key")


@dataclass(frozen=True)
class GraphLoadResult:
    """Graph load metrics, with one row per label or relationship.

    `nodes` has `label` and counts of rows `submitted`, rows `skipped` for a null key and nodes `stored` after the load.
    `edges` has the relationship audit columns and counts of distinct edges `submitted` and `stored` after the load.
    """

    nodes: DataFrame
    edges: DataFrame


def run_graph(
    model: GraphModel,
    tables: Tables,
    store: GraphStore,
    audit_log: AuditLog | None = None,
) -> GraphLoadResult:
    """Load tables into the graph. The load is idempotent and safe to rerun after a failure.

    Raises `MissingColumnError` or `CardinalityError` before writing to the graph. The cardinality check, node load and
    edge load are each recorded in `audit_log` as soon as they complete or fail.
    """
    keys = ModelKeys.declared(model, tables)
    table_splits = split_tables(model, keys.tables)
    return _load_graph(
        keys,
        table_splits,
        build_graph_nodes(model, keys.tables, table_splits),
        store,
        audit_log,
    )


def run_landed_graph(
    model: GraphModel, lines: DataFrame, store: GraphStore
) -> GraphLoadResult:
    """Load the graph as in `run_graph`, but directly from raw landing lines, for sources without a declared schema."""
    records = landing.records(lines)
    keys = ModelKeys(
        model,
        {
            entity.name: landing.select_raw_entity_rows(records, entity)
            for entity in model.entities
        },
    )
    landing.require_key_columns(lines, model.entities)
    nodes = landed_nodes.build_property_map_nodes(
        landed_nodes.get_node_records(records, model)
    )
    # Checking key uniqueness would reparse the lines, so treat every row as a potential duplicate.
    table_splits = {name: df.limit(0) for name, df in keys.tables.items()}, keys.tables
    return _load_graph(keys, table_splits, landed_nodes.serialize_nodes(nodes), store)


def enforce_cardinality(audit_rows: Sequence[Row]) -> None:
    """Raise `CardinalityError` if any relationship failed the audit, listing each with its four violation counts."""
    violations = [
        f"{row.rel_type} is not {row.cardinality} ("
        + ", ".join(f"{name}={row[name]}" for name in VIOLATION_COLUMNS)
        + ")"
        for row in audit_rows
        if not row.passed
    ]
    if violations:
        raise CardinalityError("; ".join(violations))


def _load_graph(
    keys: ModelKeys,
    table_splits: tuple[Tables, Tables],
    nodes: DataFrame,
    store: GraphStore,
    audit_log: AuditLog | None = None,
) -> GraphLoadResult:
    """Validate cardinality, then upsert nodes and merge edges.

    `table_splits` holds the rows with unique keys, followed by the potential duplicates. Only the latter need
    deduplication, since a row with a unique key cannot produce a duplicate node or edge.
    """
    model, join_keys = keys.model, list(EDGE_PATTERN)
    unique_keys, duplicate_candidates = (
        ModelKeys(model, tables) for tables in table_splits
    )
    with audited(
        audit_log,
        GATE,
        (rel.rel_type for rel in model.relationships if rel.cardinality == ONE_TO_ONE),
    ):
        audit_metrics = materialize(compute_audit_metrics(keys), "audit")
        audit_df = collect_to_local_df(audit_relationships(keys, audit_metrics))
        audit_rows = audit_df.collect()
        enforce_cardinality(audit_rows)
    for audit_row in audit_rows:
        log.info(
            "%s: %d child rows give no edge", audit_row.rel_type, audit_row.skipped
        )

    # Nodes are written first and edges are derived from the same rows, so both endpoints of every edge exist.
    with audited(
        audit_log, NODES, (entity.label for entity in model.entities)
    ) as record_counts:
        _, edge_key_counts, source_counts = run_concurrently(
            keys.spark,
            lambda: store.upsert_nodes(nodes),
            lambda: materialize(
                get_edge_rows(duplicate_candidates, audit_metrics)
                .groupBy(*EDGE_KEY_COLUMNS)
                .count(),
                "edge-keys",
            ),
            lambda: collect_to_local_df(
                _count_delivered_keys(keys, duplicate_candidates)
            ),
        )
        record_counts.update(source_counts.select("label", "nodes").collect())

    key_pairs = get_edge_rows(unique_keys, audit_metrics).unionByName(
        edge_key_counts.drop("count")
    )
    edges = label_edges(model, key_pairs)
    rel_types = [rel.rel_type for rel in model.relationships]
    with audited(audit_log, EDGES, rel_types) as record_counts:
        _, submitted_counts = run_concurrently(
            keys.spark,
            lambda: store.merge_edges(edges, rel_types),
            lambda: collect_to_local_df(
                _count_submitted_edges(model, audit_df, edge_key_counts)
            ),
        )
        for row in submitted_counts.collect():
            record_counts[row.rel_type] += row.submitted

    return GraphLoadResult(
        store.node_counts(model)
        .join(source_counts.drop("nodes"), "label", "left")
        .fillna(0),
        audit_df.join(submitted_counts, join_keys, "left")
        .join(store.edge_counts(model), join_keys)
        .fillna(0),
    )


def _count_delivered_keys(
    keys: ModelKeys, duplicate_candidates: ModelKeys
) -> DataFrame:
    """Count submitted rows, skipped rows and distinct nodes per label. All duplicates are in `duplicate_candidates`."""
    count_exprs = ("count(key) AS submitted", "count_if(key IS NULL) AS skipped")
    duplicate_counts = (
        duplicate_candidates.node_keys()
        .groupBy("kind")
        .agg(expr("count(*) - count(DISTINCT key) AS repeats"))
    )
    counts_by_kind = (
        keys.all_keys()
        .groupBy("kind")
        .agg(*map(expr, count_exprs))
        .join(duplicate_counts, "kind", "left")
        .fillna(0)
    )
    return counts_by_kind.selectExpr(
        f"{keys.label_sql()} AS label",
        "submitted",
        "skipped",
        "submitted - repeats AS nodes",
    )


def _count_submitted_edges(
    model: GraphModel, audit_df: DataFrame, edge_key_counts: DataFrame
) -> DataFrame:
    """Count distinct edges per relationship as matched child rows minus the duplicates in `edge_key_counts`."""
    duplicate_adjustments = label_edges(
        model, edge_key_counts.filter("count > 1"), "1 - count AS edges"
    ).select(*EDGE_PATTERN, "edges")
    partial_counts = duplicate_adjustments.union(
        audit_df.select(*EDGE_PATTERN, "matched_children")
    )
    return partial_counts.groupBy(*EDGE_PATTERN).agg(F.sum("edges").alias("submitted"))
