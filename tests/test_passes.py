"""Tests for the number of scans and shuffles in the graph and silver stages."""

import re

import pytest
from pyspark.sql.functions import col, expr, udf

from lakeloom import session
from lakeloom.jobs.graph import run_graph
from lakeloom.jobs.routing import (
    get_quarantine_table,
    get_reject_table,
    write_routed_rows,
)
from lakeloom.model import rules
from lakeloom.model.insurance import OWNS, PARTY, POLICY
from lakeloom.model.specs import GraphModel
from lakeloom.operators import latest, quality
from lakeloom.sources.lakehouse import SILVER
from lakeloom.sources.logs import AuditLog
from tests.builders import entity_table
from tests.compare import to_multiset, physical_plan, collect_rows


def test_only_duplicate_key_edges_are_grouped_and_all_edges_are_counted(
    spark, lake, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        session,
        "scratch_folder",
        lambda _, name: str(tmp_path / name / session.unique_name()),
    )
    policies = [
        *((key, key % 3) for key in range(100)),
        (0, 0),
        (1, 1),
        (1, 1),
        (2, 1),
        (None, 1),
        (100, None),
    ]
    tables = {
        PARTY.name: entity_table(
            spark, PARTY, "party_sk", zip([1, 2, 2, 3, None, None])
        ),
        POLICY.name: entity_table(spark, POLICY, "policy_sk party_sk", policies),
    }
    load = run_graph(GraphModel.of(OWNS), tables, store, AuditLog(lake))

    expected_edges = {
        (str(party), str(key)) for key, party in policies if party and key is not None
    }
    assert collect_rows(store.edges(), "src_id", "dst_id") == to_multiset(
        expected_edges
    )
    assert collect_rows(
        load.edges, "unmatched_children", "submitted", "stored"
    ) == to_multiset([(35, 67, 67)])
    expected_node_counts = [(PARTY.label, 4, 2, 3), (POLICY.label, 105, 1, 101)]
    assert collect_rows(
        load.nodes, "label", "submitted", "skipped", "stored"
    ) == to_multiset(expected_node_counts)
    audit_rows = collect_rows(AuditLog(lake).read(), "table_name", "records")
    assert audit_rows == to_multiset(
        [(PARTY.label, 3), (POLICY.label, 101), ("OWNS", 67)]
    )
    assert spark.read.parquet(str(tmp_path / "edge-keys" / "*")).count() == 3


def test_codegen_method_limit_is_scoped_and_preserves_existing_setting(spark):
    (conf_key,) = session.CODEGEN_LIMIT_SETTINGS
    with session.codegen_method_limit(spark), session.codegen_method_limit(spark):
        assert spark.conf.get(conf_key) == "8000"
    assert spark.conf.get(conf_key, None) is None
    with session.temporary_settings(
        spark, {conf_key: "9000"}
    ), session.codegen_method_limit(spark):
        assert spark.conf.get(conf_key) == "9000"


def test_routing_evaluates_typed_rows_once_for_all_three_tables(spark, lake):
    dispositions = [rules.ACCEPT, rules.QUARANTINE, rules.REJECT]
    udf_calls = spark.sparkContext.accumulator(0)

    def get_disposition(key):
        udf_calls.add(1)
        return dispositions[key % 3]

    df = entity_table(spark, PARTY, "party_sk", zip(range(9)))
    checked_df = df.withColumn(
        "disposition", udf(get_disposition).asNondeterministic()("party_sk")
    )
    write_routed_rows(lake, [PARTY], lambda _: checked_df)
    for offset, table in enumerate(
        [
            (SILVER, PARTY.name),
            get_quarantine_table(PARTY.name),
            get_reject_table(PARTY.name),
        ]
    ):
        assert collect_rows(lake.read(*table), "party_sk") == to_multiset(
            zip(range(offset, 9, 3))
        )
    assert udf_calls.value == 9


def test_check_is_evaluated_once_per_row(spark):
    check = quality.Check(
        rules.DATATYPE, expr("string(nullif(id, 2)) RLIKE '[1]'"), rules.QUARANTINE
    )
    checked_df = quality.apply_checks(spark.range(3), [check])
    results = [(row.failed_rules, row.disposition) for row in checked_df.collect()]
    assert results == [
        ([], rules.ACCEPT),
        ([rules.DATATYPE.rule_id], rules.QUARANTINE),
        ([], rules.ACCEPT),
    ]
    assert physical_plan(checked_df).count("RLIKE") == 1


@pytest.mark.parametrize("words", [1, 1024])
def test_unique_rows_are_not_shuffled_when_duplicate_keys_exceed_broadcast_limit(
    spark, monkeypatch, words
):
    monkeypatch.setattr(latest, "MAX_LISTED_REPEATS", 5, raising=False)
    monkeypatch.setattr(latest, "BITMAP_WORDS", words)
    df = spark.range(500).selectExpr("nullif(id % 490, 0) AS key", "id")
    with session.temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        marked_df = latest.mark_superseded(df, col("key"), ["id"], "superseded")
        assert collect_rows(marked_df) == to_multiset(
            (row_id % 490 or None, row_id, 0 < row_id < 10) for row_id in range(500)
        )
        assert set(re.findall(r"\w+Join\b", physical_plan(marked_df))) == {
            "BroadcastHashJoin"
        }
