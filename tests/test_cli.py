"""End-to-end CLI tests, from CSV directories to the exported graph, using synthetic data."""

import json
import re

import pytest

from lakeloom import cli
from lakeloom.frames import create_local_df
from lakeloom.jobs.routing import get_quarantine_table
from lakeloom.model.insurance import (
    AGENT_EVENT,
    CALL,
    HAS_AGENT_EVENT,
    HAS_TERMINATION,
    TERMINATION,
)
from lakeloom.model.specs import GraphModel
from lakeloom.session import unique_name
from lakeloom.sources.extracts import GRANTS_SCHEMA
from lakeloom.sources.graph_store import GraphStore
from lakeloom.sources.lakehouse import Lakehouse
from lakeloom.sources.logs import AuditLog, QualityLog
from tests.builders import landed_lines, write_files
from tests.compare import to_multiset, collect_rows

VALID_FILES = {
    "route_call_details/1.csv": "route_call_sk,channel_cd\n1,VOICE\n2,CHAT\n2,CHAT\n",
    "terminate_calls/1.csv": "ROUTE_CALL_SK,TERMINATION_CALL_SK\n1,11\n2,12\n",
}
EXPECTED_EDGES = to_multiset([("1", "11"), ("2", "12")])


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner for a two-table model. Each run gets its own empty schemas to simulate a new session."""
    monkeypatch.setitem(cli.MODELS, "insurance", GraphModel.of(HAS_TERMINATION))
    write_files(tmp_path / "raw", VALID_FILES)

    def run_command(command, *extra_args):
        options = {
            f"--{name}": tmp_path / name
            for name in ("lake", "raw", "graph", "to", "grants", "lines")
        }
        options["--prefix"] = f"run_{unique_name()}_"
        supported_args = [
            f"{name}={value}"
            for name, value in options.items()
            if name in cli.COMMANDS[getattr(cli, command)]
        ]
        return cli.main([command, *supported_args, *extra_args])

    return run_command


@pytest.fixture
def graph(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "graph"))


def reopen_lakehouse(spark, tmp_path):
    return Lakehouse.open(spark, str(tmp_path / "lake"), f"run_{unique_name()}_")


def test_stages_can_run_individually(run, graph, tmp_path, capsys):
    assert [
        run(command)
        for command in ("bronze", "silver", "reconcile", "audit", "graph", "export")
    ] == [0] * 6
    assert collect_rows(graph.edges(), "src_id", "dst_id") == EXPECTED_EDGES
    assert list(tmp_path.glob("to/*/edges/rel_type=HAS_TERMINATION/*/*/part-*"))
    capsys.readouterr()
    assert run("counts") == 0
    assert "|route_call_details|3 " in capsys.readouterr().out
    assert run("browse", "--type", "HAS_TERMINATION") == 0
    assert '"channel_cd":"CHAT"' in capsys.readouterr().out

    def get_printed_channels(*args):
        assert run(*args) == 0
        return set(re.findall("VOICE|CHAT", capsys.readouterr().out))

    assert (
        get_printed_channels("browse", "--from-label", "TerminationCallDetail") == set()
    )
    assert get_printed_channels("nodes", "--label", "RouteCallDetail") == {
        "VOICE",
        "CHAT",
    }
    assert get_printed_channels(
        "expand", "--label", "TerminationCallDetail", "--id", "11"
    ) == {"VOICE"}


@pytest.mark.parametrize("rules", [(), ("--enforce-rules",)])
def test_staged_and_end_to_end_loads_build_same_graph_for_edge_case_keys(
    spark, run, graph, tmp_path, rules
):
    calls_csv = (
        f"route_call_sk,contact_id\n{2**53},007\n{2**53 + 1},007\n1e3,008\n12,009\n"
    )
    events_csv = f"agent_event_sk,route_call_sk\n1,12.0\n2,{2**53 + 1}\n"
    write_files(
        tmp_path,
        {"calls/1.csv": calls_csv, "raw/agent_event_details/1.csv": events_csv},
    )
    cli.MODELS["insurance"], source_arg = (
        GraphModel.of(HAS_AGENT_EVENT),
        f"--source=route_call_details={tmp_path}/calls",
    )
    end_to_end_graph = GraphStore(spark, str(tmp_path / "whole"))
    assert (
        run(
            "load",
            source_arg,
            f"--graph={end_to_end_graph.root}",
            f"--lake={tmp_path}/other",
            *rules,
        )
        == 0
    )
    assert [run("bronze", source_arg), run("silver", *rules), run("graph")] == [0] * 3

    assert collect_rows(graph.nodes()) == collect_rows(end_to_end_graph.nodes())
    assert collect_rows(graph.edges()) == collect_rows(end_to_end_graph.edges())
    assert collect_rows(graph.edges(), "src_id", "dst_id") == to_multiset(
        [(str(2**53 + 1), "2")]
    )
    call_nodes = (
        graph.nodes().filter("label = 'RouteCallDetail'").orderBy("id").collect()
    )
    assert [json.loads(node.properties) for node in call_nodes] == [
        {"id": str(key), "route_call_sk": key, "contact_id": contact_id}
        for key, contact_id in ((12, "009"), (2**53, "007"), (2**53 + 1, "007"))
    ]
    if rules:
        quarantine_dfs = [
            reopen_lakehouse(spark, tmp_path).read(*get_quarantine_table(entity.name))
            for entity in (CALL, AGENT_EVENT)
        ]
        assert [
            [row.route_call_sk for row in df.collect()] for df in quarantine_dfs
        ] == [["1e3"], ["12.0"]]


def test_extra_rules_reject_file_with_schema_drift_and_every_stage_writes_audit_log(
    spark, run, tmp_path
):
    files = {
        "route_call_details/1.csv": ",".join(CALL.columns) + "\n1\n2\n",
        "terminate_calls/1.csv": ",".join(TERMINATION.columns) + "\n11,1\n",
        "terminate_calls/2.csv": ",".join(TERMINATION.columns) + ",colour\n12,2\n",
    }
    write_files(tmp_path / "raw", files)
    assert [
        run("bronze"),
        run("silver", "--rules", "schema", "keys"),
        run("graph"),
        run("load"),
    ] == [0, 0, 1, 0]

    lake = reopen_lakehouse(spark, tmp_path)
    quality_log_df = QualityLog(lake).read()
    assert [
        row.subject[-5:]
        for row in quality_log_df.filter("NOT passed AND subject IS NOT NULL").collect()
    ] == ["2.csv"]
    assert {"ENG_DQ_REF13", "ENG_DQ_REF14"} <= {
        row.rule_id for row in quality_log_df.filter("passed").collect()
    }
    audit_log_df = AuditLog(lake).read().filter("start_time <= end_time")
    assert collect_rows(
        audit_log_df.groupBy("run_no", "job_name", "status").sum("records")
    ) == to_multiset(
        [
            (1, "bronze", "success", 4),
            (1, "silver", "success", 3),
            (1, "gate", "failed", 0),
        ]
        + [
            (2, step, "success", record_count)
            for step, record_count in zip(AuditLog.STEPS, (4, 4, 0, 4, 2), strict=True)
        ]
    )
    assert (
        "missing_children=1" in audit_log_df.filter("status = 'failed'").first().error
    )


def test_failed_quality_gate_leaves_graph_empty_until_rules_are_enforced(
    run, graph, tmp_path, caplog
):
    write_files(
        tmp_path / "raw",
        {"terminate_calls/resent.csv": "termination_call_sk,route_call_sk\n12,2\n"},
    )
    assert run("load") == 1
    assert "duplicate_parent_refs=1" in caplog.text
    assert graph.nodes().isEmpty()
    assert run("load", "--enforce-rules") == 0
    assert collect_rows(graph.edges(), "src_id", "dst_id") == EXPECTED_EDGES


def test_load_can_restart_after_crash_between_node_and_edge_writes(run, graph):
    def simulate_crash(*_):
        raise SystemExit

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(GraphStore, "merge_edges", simulate_crash)
        run("load")
    assert (graph.nodes().count(), graph.edges().count()) == (4, 0)
    assert [run("verify"), run("load"), run("verify")] == [1, 0, 0]
    assert (graph.nodes().count(), collect_rows(graph.edges(), "src_id", "dst_id")) == (
        4,
        EXPECTED_EDGES,
    )


def test_invalid_graph_directory_fails_before_reading_sources(run, tmp_path):
    (tmp_path / "graph").write_text("a file where the folder should be")
    assert run("load") == 1
    assert not list(tmp_path.glob("lake/bronze/*"))


def test_source_failure_blocks_downstream_stages(run, tmp_path, caplog):
    assert run("load", f"--raw={tmp_path / 'elsewhere'}") == 1
    assert "route_call_details" in caplog.text
    assert not list(tmp_path.glob("lake/silver/*"))


def test_stage_reports_missing_input_table(run, caplog):
    assert run("silver") == 1
    assert "route_call_details has not been loaded" in caplog.text


def test_ingest_processes_each_landed_file_exactly_once(spark, run, tmp_path):
    for file_name in ("first", "second"):
        landed_lines(spark, {("coverage", file_name): ["a", "1"]}).write.mode(
            "append"
        ).parquet(str(tmp_path / "lines"))
        assert run("ingest") == 0
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "to" / "bronze")), "file_name"
    ) == to_multiset([("first",), ("second",)])


def test_grant_reports_existing_and_newly_granted_privileges(
    spark, run, tmp_path, capsys
):
    create_local_df(
        spark, [("ann", "SELECT", "silver.agents")], GRANTS_SCHEMA
    ).write.parquet(str(tmp_path / "grants"))
    assert run("grant", "--users", "ann") == 0
    output = capsys.readouterr().out
    assert (output.count("exists"), output.count("granted")) == (1, 5)


def test_query_writes_results_to_output_directory(spark, odd_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "relationship_audit",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 12
