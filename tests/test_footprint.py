"""Tests for the shuffle, storage and per-task memory footprint of the graph and data quality steps."""

import re

import pytest

from lakeloom.frames import create_local_df
from lakeloom.jobs.export import export_graph, read_export
from lakeloom.model.insurance import COVERAGE, HAS_COVERAGE, OWNS, PARTY, POLICY
from lakeloom.model.specs import GraphModel
from lakeloom.operators import centrality, edges, integrity, keys, latest
from lakeloom.operators.nodes import build_entity_nodes, build_graph_nodes
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import BRONZE
from tests import brute_force
from tests.builders import entity_table
from tests.compare import to_multiset, physical_plan, collect_rows


def test_rows_with_unique_keys_become_nodes_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(latest, "BITMAP_WORDS", 1)
    parties_df = entity_table(
        spark,
        PARTY,
        "party_sk party_name",
        [(n % 90 or None, str(n)) for n in range(100)],
    )
    nodes_df = build_graph_nodes(GraphModel((PARTY,), ()), {PARTY.name: parties_df})
    assert collect_rows(nodes_df) == collect_rows(build_entity_nodes(parties_df, PARTY))
    assert (
        re.search("BroadcastHashJoin|hashpartitioning", physical_plan(nodes_df))[0]
        == "BroadcastHashJoin"
    )


@pytest.mark.parametrize(("data_type", "named"), [("bigint", int), ("string", str)])
def test_pagerank_over_many_blocks_shuffles_once_per_iteration(
    spark, monkeypatch, data_type, named
):
    monkeypatch.setattr(centrality, "BLOCK_SIZE", 6)
    vertices = [named(number) for number in range(-20, 40)]
    pairs = [
        *((0, child) for child in range(1, 20)),
        *((parent, parent + 3) for parent in range(25)),
    ]
    edge_list = [
        (named(parent), named(child)) for parent, child in dict.fromkeys(pairs)
    ]
    scores_df = centrality.pagerank(
        create_local_df(spark, zip(vertices), f"vertex {data_type}"),
        create_local_df(spark, edge_list, f"src {data_type}, dst {data_type}"),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(vertices, edge_list), rel=1e-9
    )
    assert "Aggregate" not in physical_plan(scores_df)


def test_exports_large_and_small_labels_in_full_compressed_batches(
    spark, store, tmp_path
):
    columns = (
        "IF(id < 20, 'Few', 'Many') AS label",
        "string(id) AS id",
        "date(NULL) AS load_dt",
    )
    nodes_df = spark.range(0, 3001, 1, 3).selectExpr(
        *columns, "0 AS property_count", "'{}' AS properties"
    )
    store.upsert_nodes(nodes_df)
    export_graph(store, str(tmp_path), batch_size=7)
    assert {file.suffix for file in tmp_path.glob("*/nodes/*/part-*")} == {".gz"}
    exported_df = read_export(spark, str(tmp_path))
    assert collect_rows(exported_df, "name", "source_id") == collect_rows(
        nodes_df, "label", "id"
    )
    batch_sizes = sorted(collect_rows(exported_df, "name", "batch_no").values())
    assert set(batch_sizes[4:]) == {7}


def test_layers_and_graph_are_stored_with_zstandard(spark, lake, store):
    bronze_df = lake.replace(
        BRONZE, PARTY.name, entity_table(spark, PARTY, "party_sk", [(1,)])
    )
    store.upsert_nodes(build_entity_nodes(bronze_df, PARTY))
    for df in (bronze_df, store.nodes()):
        assert {file.split(".")[-2] for file in df.inputFiles()} == {"zstd"}


@pytest.fixture
def ownership(spark, monkeypatch):
    """Return model keys sized for 101 tasks: three parties and 100 duplicated policies referencing party 1, 2 or the nonexistent 0."""
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 2)
    tables = {
        PARTY.name: entity_table(spark, PARTY, "party_sk", zip([1, 2, 3])),
        POLICY.name: entity_table(
            spark,
            POLICY,
            "policy_sk party_sk",
            2 * [(key, key % 3) for key in range(100)],
        ),
    }
    return keys.ModelKeys(GraphModel.of(OWNS), tables)


def count_large_repartitions(df):
    return sum(
        int(num_partitions) > 100
        for num_partitions in re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", physical_plan(df)
        )
    )


def test_edges_are_deduplicated_in_bounded_size_partitions(ownership):
    edges_df = edges.build_graph_edges(ownership).select("src_id", "dst_id")
    assert collect_rows(edges_df) == to_multiset(
        (str(key % 3), str(key)) for key in range(100) if key % 3
    )
    assert count_large_repartitions(edges_df) == 1


def test_degrees_are_aggregated_in_bounded_size_partitions(ownership):
    degrees_df = centrality.degrees(ownership)
    party_degrees = [
        (PARTY.label, "1", 33, 0),
        (PARTY.label, "2", 33, 0),
        (PARTY.label, "3", 0, 0),
    ]
    assert collect_rows(degrees_df) == to_multiset(
        [
            *party_degrees,
            *((POLICY.label, str(key), 0, int(key % 3 > 0)) for key in range(100)),
        ]
    )
    assert count_large_repartitions(degrees_df) == 2


def test_duplicate_parent_refs_are_counted_in_bounded_size_partitions(ownership):
    duplicates_df = integrity.find_duplicate_parent_refs(ownership)
    expected = [
        ("OWNS", "0", 68, 34, False),
        ("OWNS", "1", 66, 33, True),
        ("OWNS", "2", 66, 33, True),
    ]
    assert collect_rows(duplicates_df) == to_multiset(expected)
    assert count_large_repartitions(duplicates_df) == 2


def test_parsed_tables_return_same_rows_without_rescanning_landing_lines(
    spark, odd_dir
):
    reader = ExtractReader(spark, odd_dir)
    parsed_df = reader.parsed_tables(GraphModel.of(HAS_COVERAGE))[COVERAGE.name]
    assert collect_rows(parsed_df) == collect_rows(reader.table(COVERAGE))
    assert not any("landing_lines" in file for file in parsed_df.inputFiles())
