"""Tests for the bronze and silver stages and the tables and logs they write."""

from pathlib import Path

import pytest
from lakeloom.frames import create_local_df
from lakeloom.jobs.grants import grant_read_access
from lakeloom.sources.datasets import AppendDataset, SnapshotDataset, UpsertDataset
from lakeloom.sources.extracts import GRANTS_SCHEMA
from lakeloom.sources.lakehouse import FRAMEWORK, SILVER
from tests.builders import write_files
from tests.compare import to_multiset, collect_rows


def test_table_can_be_replaced_by_rows_read_from_it(spark, lake):
    original_df = lake.replace(SILVER, "a", spark.range(4))
    assert collect_rows(
        lake.replace(SILVER, "a", original_df.filter("id > 1"))
    ) == to_multiset([(2,), (3,)])
    assert [
        spark.read.parquet(folder).count()
        for folder in lake.superseded_folders(SILVER, "a")
    ] == [4]


def test_table_created_by_another_tool_can_be_replaced(spark, lake):
    spark.range(4).write.saveAsTable(lake.name(SILVER, "a"), format="json")
    assert collect_rows(lake.replace(SILVER, "a", spark.range(1))) == to_multiset(
        [(0,)]
    )


def test_replace_all_leaves_tables_unchanged_if_one_write_fails(spark, lake):
    lake.replace(SILVER, "a", spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('unreadable'), id) AS id"
    )
    with pytest.raises(Exception, match="unreadable"):
        lake.replace_all({(SILVER, "a"): spark.range(5), (SILVER, "b"): failing_df})
    assert lake.read(SILVER, "a").count() == 1


@pytest.mark.parametrize(
    ("kind", "options", "expected"),
    [
        (AppendDataset, {}, [(1, "old"), (2, "old"), (2, "new")]),
        (SnapshotDataset, {}, [(2, "new")]),
        (UpsertDataset, {"key": ["key"]}, [(1, "old"), (2, "new")]),
    ],
)
def test_datasets_ignore_replayed_and_uncommitted_writes(
    spark, tmp_path, kind, options, expected
):
    schema = "key int, text string"
    dataset = kind(spark, str(tmp_path), schema, **options)
    dataset.write(create_local_df(spark, [(1, "old"), (2, "old")], schema), 0)
    uncommitted_dir = dataset.commits.new_folder()
    write_files(
        Path(uncommitted_dir),
        {"part-0.parquet": "made-up remains of a write that was killed"},
    )
    assert dataset.write(create_local_df(spark, [(2, "new")], schema), 1)
    assert not dataset.write(create_local_df(spark, [(3, "replayed")], schema), 1)
    assert collect_rows(dataset.read()) == to_multiset(expected)
    assert collect_rows(dataset.read(before=1)) == to_multiset([(1, "old"), (2, "old")])


def test_upsert_reads_start_from_last_full_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertDataset, "FULL_EVERY", 3)
    dataset = UpsertDataset(spark, str(tmp_path), "key int, value int", key=["key"])
    for batch in range(5):
        dataset.write(
            create_local_df(
                spark, [(batch, batch), (9, batch)], dataset.schema
            ).coalesce(1)
        )
        assert collect_rows(dataset.read()) == to_multiset(
            [*((n, n) for n in range(batch + 1)), (9, batch)]
        )
    assert len({Path(file).parent for file in dataset.read().inputFiles()}) == 2


def test_each_missing_grant_is_added_once(spark, lake):
    # The users are fictional.
    existing_grants = [
        ("ann", "SELECT", "t"),
        ("ann", "SELECT", "t"),
        ("Ann", "ALL PRIVILEGES", "t"),
    ]
    users = create_local_df(spark, [("ann",), ("Ann",), ("Ann",)], "principal string")
    first_run = grant_read_access(
        lake, create_local_df(spark, existing_grants, GRANTS_SCHEMA), users, ["t"]
    )
    second_run = grant_read_access(
        lake, lake.read(FRAMEWORK, "table_grants"), users, ["t"]
    )
    assert collect_rows(first_run) == to_multiset(
        [("ann", "t", "exists"), ("Ann", "t", "granted")]
    )
    assert collect_rows(second_run, "status") == to_multiset([("exists",)] * 2)
    assert collect_rows(lake.read(FRAMEWORK, "table_grants")) == to_multiset(
        [*existing_grants, ("Ann", "SELECT", "t")]
    )
