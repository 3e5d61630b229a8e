"""Tests for nodes, edges, cardinality validation, the graph store and graph export."""

import json
import math
import uuid
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from lakeloom.errors import CardinalityError, MissingColumnError
from lakeloom.frames import create_local_df
from lakeloom.jobs.export import export_graph, read_export, send_export
from lakeloom.jobs.graph import run_graph, run_landed_graph
from lakeloom.model.call_center import CALL_CENTER
from lakeloom.model.insurance import (
    CALL,
    HAS_TERMINATION,
    INSURANCE,
    OWNS,
    PARTY,
    POLICY,
    TERMINATION,
)
from lakeloom.model.specs import Entity, Field, GraphModel, Relationship
from lakeloom.operators.edges import (
    get_candidate_edge_keys,
    build_graph_edges,
    label_edges,
)
from lakeloom.operators.integrity import VIOLATION_COLUMNS, audit_relationships
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.nodes import build_graph_nodes, select_node_properties
from lakeloom.plans import FIRST_LOAD_UNTIL
from lakeloom.plans.expected import with_views
from lakeloom.plans.graph import queries
from lakeloom.session import temporary_settings
from lakeloom.sources.datasets import CommitLog
from tests.builders import day, entity_table, landed_lines, write_extracts
from tests.compare import to_multiset, collect_rows, sql_rows

OWNERSHIP_MODEL = GraphModel.of(OWNS)
TERMINATION_MODEL = GraphModel.of(HAS_TERMINATION)


def build_ownership_tables(spark, parties, policies):
    return {
        PARTY.name: entity_table(spark, PARTY, "party_sk party_name", parties),
        POLICY.name: entity_table(spark, POLICY, "policy_sk party_sk", policies),
    }


def build_termination_tables(spark, calls, terminations):
    return {
        CALL.name: entity_table(
            spark, CALL, "route_call_sk", [(call,) for call in calls]
        ),
        TERMINATION.name: entity_table(
            spark, TERMINATION, "termination_call_sk route_call_sk", terminations
        ),
    }


def row_to_properties(entity, row):
    """Convert a row to its expected node properties in plain Python."""
    converters = {
        date: date.isoformat,
        datetime: datetime.isoformat,
        Decimal: float,
        int: int,
        str: str,
    }
    fields = zip(entity.types, row, strict=True)
    return {"id": str(row[0])} | {
        name: converters[type(value)](value)
        for name, value in fields
        if value is not None
    }


def test_property_values_are_converted_recursively_by_type(spark):
    schema = "key bigint, times array<timestamp_ntz>, amounts array<array<decimal(18,2)>>, day date, text string"
    times = [datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 1, 0, 0, 0, 500000), None]
    rows = [
        (10**12, times, [[Decimal("1.10"), None], None], day(1), " "),
        (None, None, None, None, "keyless"),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        converted = collect_rows(
            select_node_properties(create_local_df(spark, rows, schema), "key")
        )
    iso_times = ["2024-03-10T02:30:00", "2024-01-01T00:00:00.500000", None]
    assert converted == to_multiset(
        [("1000000000000", 10**12, iso_times, [[1.1, None], None], "2024-01-01", " ")]
    )


def test_name_collision_keeps_last_column_and_id_is_always_the_key(spark):
    schema = (
        "Key int, ID int, `Talk Time` int, `Talk-Time` int, `Gebühr ($)` int, `#` int"
    )
    node = select_node_properties(
        create_local_df(spark, [(1, 2, 3, None, 5, 6)], schema), "key"
    ).first()
    assert node.asDict() == {"id": "1", "key": 1, "talk_time": None, "geb_hr": 5}


def test_nodes_use_latest_row_per_key(spark, data_dir):
    expected = {}
    for entity in INSURANCE.entities:
        for row in sql_rows(
            data_dir, with_views(f"SELECT * FROM latest_{entity.name}")
        ):
            properties = row_to_properties(entity, row)
            expected[entity.label, properties["id"], row[-1], len(properties)] = (
                properties
            )
    nodes = queries.graph_nodes(spark, data_dir).collect()
    assert len(nodes) == len(expected)
    assert {node[:4]: json.loads(node.properties) for node in nodes} == expected


def test_property_changes_match_diff_between_loads(spark, data_dir):
    expected = {}
    for entity in INSURANCE.entities:
        order_by = ", ".join(
            f"{column} NULLS FIRST" for column in ("load_dt", *entity.columns)
        )
        old, new = {}, {}
        statement = f"SELECT {', '.join(entity.types)} FROM {entity.name} WHERE {entity.key} IS NOT NULL"
        for row in sql_rows(data_dir, f"{with_views(statement)} ORDER BY {order_by}"):
            (old if row[-1] <= FIRST_LOAD_UNTIL else new)[str(row[0])] = (
                row_to_properties(entity, row)
            )
        for node in old.keys() & new.keys():
            values = {
                column: (old[node].get(column), new[node].get(column))
                for column in entity.columns
            }
            expected |= {
                (entity.label, node, name): pair
                for name, pair in values.items()
                if pair[0] != pair[1]
            }
    actual = queries.node_property_changes(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    for row in actual:
        for text, value in zip(row[3:], expected[row[:3]], strict=True):
            assert text is None if value is None else type(value)(text) == value


@pytest.mark.parametrize(
    ("calls", "terminations", "breaches"),
    [
        pytest.param([], [], (0, 0, 0, 0), id="empty tables"),
        pytest.param(
            [1, 1, 2, None],
            [(9, 1), (9, 2)],
            (0, 0, 0, 0),
            id="repeated call and reused own key",
        ),
        pytest.param(
            [1], [(None, 1), (9, None)], (2, 0, 1, 0), id="a keyless child is no child"
        ),
        pytest.param([1], [(9, 1), (8, 5), (8, 5)], (0, 2, 0, 1), id="repeated orphan"),
        pytest.param([1], [(9, 1), (9, 1)], (0, 0, 0, 1), id="repeated child"),
    ],
)
def test_one_to_one_is_mandatory_on_both_sides(spark, calls, terminations, breaches):
    audit = audit_relationships(
        ModelKeys(
            TERMINATION_MODEL, build_termination_tables(spark, calls, terminations)
        )
    )
    assert collect_rows(audit, *VIOLATION_COLUMNS, "passed") == to_multiset(
        [(*breaches, not any(breaches))]
    )


def test_join_keys_of_different_types_are_compared_as_strings(spark):
    parent = Entity("p", "P", (Field("key"),))
    child = Entity("c", "C", (Field("key"), Field("parent")))
    tables = {
        "p": create_local_df(spark, [(1,)], "key int"),
        "c": create_local_df(
            spark, [(7, "1"), (8, "1.0"), (9, "01")], "key bigint, parent string"
        ),
    }
    model = GraphModel.of(
        Relationship(parent, child, "parent", "PART_OF", from_child=True)
    )
    assert collect_rows(build_graph_edges(ModelKeys(model, tables))) == to_multiset(
        [("PART_OF", "C", "7", "P", "1")]
    )


def test_cardinality_violation_reports_counts_and_writes_nothing(spark, store):
    counts = "invalid_keys=0, unmatched_children=0, missing_children=1, duplicate_parent_refs=0"
    with pytest.raises(CardinalityError, match=f"HAS_TERMINATION.*{counts}"):
        run_graph(
            TERMINATION_MODEL, build_termination_tables(spark, [1, 2], [(9, 1)]), store
        )
    assert store.nodes().isEmpty() and store.edges().isEmpty()


def test_missing_key_column_fails_before_any_write(spark, store):
    tables = build_ownership_tables(spark, [(1, "a")], [(7, 1)])
    with pytest.raises(MissingColumnError, match="policy_sk"):
        run_graph(
            OWNERSHIP_MODEL,
            tables | {POLICY.name: tables[POLICY.name].drop("policy_sk")},
            store,
        )
    with pytest.raises(MissingColumnError, match="TID"):
        run_landed_graph(
            CALL_CENTER,
            landed_lines(spark, {("cc_agents", "f"): ["Agent Name", "a"]}),
            store,
        )
    assert store.nodes().isEmpty()


def test_graph_load_is_idempotent_and_never_deletes_nodes_or_edges(spark, store):
    run_graph(
        OWNERSHIP_MODEL,
        build_ownership_tables(spark, [(1, "gone"), (2, "erased")], [(7, 1)]),
        store,
    )
    for _ in range(2):
        load = run_graph(
            OWNERSHIP_MODEL,
            build_ownership_tables(
                spark, [(2, None), (2, None), (None, "x")], [(7, 2), (8, 1)]
            ),
            store,
        )
        assert collect_rows(
            load.nodes, "label", "submitted", "skipped", "stored"
        ) == to_multiset([("Party", 2, 1, 2), ("Policy", 2, 0, 2)])
        assert collect_rows(
            load.edges, "submitted", "skipped", "stored"
        ) == to_multiset([(1, 1, 2)])
        assert collect_rows(store.edges(), "src_id", "dst_id") == to_multiset(
            [("1", "7"), ("2", "7")]
        )
        parties = store.nodes().filter("label = 'Party'").collect()
        assert {
            node.id: json.loads(node.properties).get("party_name") for node in parties
        } == {"1": "gone", "2": None}


def test_upsert_writes_only_changed_nodes(spark, store):
    for name in ("b", "renamed"):
        store.upsert_nodes(
            build_graph_nodes(
                OWNERSHIP_MODEL,
                build_ownership_tables(spark, [(1, "a"), (2, name)], [(7, 1)]),
            )
        )
    assert collect_rows(
        spark.read.parquet(CommitLog(spark, f"{store.root}/nodes").latest()),
        "label",
        "id",
    ) == to_multiset([("Party", "2")])
    assert collect_rows(
        store.nodes().selectExpr("id", "contains(properties, 'renamed')")
    ) == to_multiset([("1", False), ("2", True), ("7", False)])


def test_cardinality_violation_blocks_every_label_and_relationship(spark, tmp_path):
    load = queries.graph_load_job(
        spark, write_extracts(tmp_path, {CALL: ("route_call_sk", [(1,)])})
    )
    assert collect_rows(load.drop("name")) == {
        ("node", "blocked", 0, 0, 0): 13,
        ("edge", "blocked", 0, 0, 0): 12,
    }


def test_only_edges_between_stored_nodes_are_merged(spark, store):
    tables = build_ownership_tables(spark, [(1, "a")], [(7, 1), (8, 7)])
    store.upsert_nodes(build_graph_nodes(OWNERSHIP_MODEL, tables))
    status_df = store.submit_edges(
        label_edges(
            OWNERSHIP_MODEL, get_candidate_edge_keys(ModelKeys(OWNERSHIP_MODEL, tables))
        )
    )
    assert collect_rows(status_df, "dst_id", "status") == to_multiset(
        [("7", "matched"), ("8", "no_source")]
    )
    assert collect_rows(store.edges(), "dst_id") == to_multiset([("7",)])
    assert store.nodes().count() == 3


def test_records_are_exported_once_with_bounded_batch_size_and_count(spark, data_dir):
    statement = """SELECT 'node', label, key::VARCHAR, '' FROM core_nodes
        UNION ALL SELECT 'edge', rel_type, parent_key::VARCHAR, child_key::VARCHAR FROM core_edges"""
    records = queries.graph_export_batches(spark, data_dir).collect()
    assert to_multiset(record[:4] for record in records) == to_multiset(
        sql_rows(data_dir, with_views(statement))
    )
    for name, total in Counter(record.name for record in records).items():
        batch_sizes = Counter(
            record.batch_no for record in records if record.name == name
        )
        assert max(batch_sizes.values()) <= 1000
        assert len(batch_sizes) <= 2 * math.ceil(total / 1000)


def test_export_overwrites_previous_export_and_sends_nodes_first(
    spark, store, tmp_path
):
    root = str(tmp_path / "export")

    class FakeGraphClient:
        """Fake database client that writes one file per record it receives."""

        def upsert_nodes(self, label, records):
            for record in records:
                (tmp_path / f"{label}-{record['id']}.node").write_text(
                    json.dumps(record["properties"])
                )

        def merge_edges(self, src_label, rel_type, dst_label, records):
            for record in records:
                endpoints = (
                    f"{src_label}-{record['source_id']}",
                    f"{dst_label}-{record['target_id']}",
                )
                if all(
                    (tmp_path / f"{endpoint}.node").exists() for endpoint in endpoints
                ):
                    (tmp_path / f"{rel_type}-{uuid.uuid4()}.edge").touch()

        def close(self):
            pass

    export_graph(store, root)
    send_export(spark, root, FakeGraphClient)
    run_graph(
        OWNERSHIP_MODEL,
        build_ownership_tables(
            spark, [(1, 'two\nlines"}')], [(key, 1) for key in range(50)]
        ),
        store,
    )
    for _ in range(2):
        export_graph(store, root, batch_size=2)
    send_export(spark, root, FakeGraphClient, connections=2)

    assert read_export(spark, root).count() == 101
    assert max(collect_rows(read_export(spark, root), "name", "batch_no").values()) == 2
    assert (
        json.loads((tmp_path / "Party-1.node").read_text())["party_name"]
        == 'two\nlines"}'
    )
    assert len(list(tmp_path.glob("OWNS-*.edge"))) == 50
