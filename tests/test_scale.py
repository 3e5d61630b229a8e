"""Tests for operators on large and skewed data: hot key splitting, column pruning and shared checkpoint storage."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, struct

from lakeloom import session
from lakeloom.errors import TargetError
from lakeloom.frames import create_local_df
from lakeloom.model.insurance import PARTY
from lakeloom.operators.history import get_versions_as_of
from lakeloom.operators.joins import lookup
from lakeloom.operators.latest import mark_superseded
from lakeloom.operators.ordering import with_row_number, with_previous
from lakeloom.plans.integrity.queries import childless_parents
from lakeloom.session import (
    CHECKPOINT_DIR,
    materialize,
    scratch_folder,
    temporary_settings,
)
from tests.builders import day, hour
from tests.compare import to_multiset, physical_plan, collect_rows

# Lower the thresholds so that Spark plans a few megabytes the way it would plan terabytes.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    with temporary_settings(spark, LARGE_SCALE_SPARK_CONF):
        yield spark.range(0, 60_000, 1, 16).selectExpr(
            "id", "IF(id % 3 = 0, 0, nullif(id % 5000, 1)) AS key"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_even_between_two_aggregations(skewed, how):
    lookup_df = skewed.filter("key < 4000").groupBy("key").count()
    joined_df = lookup(skewed, lookup_df, "key", how).groupBy("key").agg(F.sum("id"))
    assert collect_rows(joined_df) == collect_rows(
        skewed.join(lookup_df, "key", how).groupBy("key").agg(F.sum("id"))
    )
    assert "skew=true" in physical_plan(joined_df)


def test_lag_and_row_number_are_correct_across_block_boundaries(skewed):
    window = Window.partitionBy("key").orderBy("id")
    lagged_df = with_previous(skewed, ["key"], ["id"], ["id"])
    assert collect_rows(lagged_df) == collect_rows(
        skewed.withColumn("previous", lag(struct("id")).over(window))
    )
    assert len(lagged_df.inputFiles()) > 10
    numbered_df = with_row_number(skewed, ["key"], ["id"], "position")
    assert collect_rows(numbered_df) == collect_rows(
        skewed.withColumn("position", row_number().over(window))
    )


def test_deduplication_keeps_one_row_per_key_across_partitions(skewed):
    marked = mark_superseded(
        skewed.withColumn("id", col("id") % 7), col("key"), ["id"], "superseded"
    ).collect()
    max_id_by_key = {
        row.key: row.id
        for row in sorted(marked, key=lambda row: row.id)
        if row.key is not None
    }
    null_key_rows = [(None, row.id) for row in marked if row.key is None]
    assert len(marked) == 60_000
    assert to_multiset(
        (row.key, row.id) for row in marked if not row.superseded
    ) == to_multiset([*max_id_by_key.items(), *null_key_rows])


def test_only_duplicate_keys_are_ranked_and_detection_shuffles_full_rows_at_most_once(
    spark,
):
    df = materialize(
        spark.range(5000).selectExpr("id % 4990 AS key", "string(id) AS payload"),
        "test",
    )
    marked_df = mark_superseded(df, col("key"), ["payload"], "superseded")
    unique_plan, duplicate_plan = physical_plan(marked_df).split("Window", 1)
    assert "LeftAnti" in unique_plan and "hashpartitioning" not in unique_plan
    assert (
        "LeftSemi" in duplicate_plan
        and "hashpartitioning" not in duplicate_plan.split("LeftSemi")[1]
    )
    with temporary_settings(spark, LARGE_SCALE_SPARK_CONF):
        no_broadcast_df = marked_df.select("*")
        assert sum(row.superseded for row in no_broadcast_df.collect()) == 10
    assert re.search(
        r"ReusedExchange \[key#\w+, payload", physical_plan(no_broadcast_df)
    )


def test_as_of_lookup_finds_effective_version_among_overlapping_versions(spark):
    rng = random.Random(7)
    versions = []
    for number in range(400):
        start, duration = 6 * rng.randrange(1400), rng.choice((-24, 0, 6, 24, 72, 500))
        is_open = start > 7000 and number % 9 == 0
        versions.append(
            (
                rng.choice("aab"),
                number,
                hour(start),
                None if is_open else hour(start + duration),
            )
        )
    expected = []
    for key in "ab":
        for number in range(1, 380):
            as_of = hour(24 * (number - 1))
            started_versions = [
                version[1:]
                for version in versions
                if version[0] == key and version[2] <= as_of
            ]
            active_versions = [
                (start, n)
                for n, start, end in started_versions
                if end is None or as_of < end
            ]
            expected += (
                [(key, day(number), max(active_versions))] if active_versions else []
            )

    schema = (
        "key string, number int, effective_dtm timestamp_ntz, expiry_dtm timestamp_ntz"
    )
    versions_df = create_local_df(spark, versions, schema)
    days_df = create_local_df(
        spark,
        [(key, day(number)) for key in "abc" for number in range(1, 380)],
        "key string, day date",
    )
    assert collect_rows(
        get_versions_as_of(versions_df, days_df, "key", ["number"])
    ) == to_multiset(expected)


def test_audit_reads_only_key_columns_and_shuffles_once(spark, odd_dir):
    plan = physical_plan(childless_parents(spark, odd_dir))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(scans) == 10
    assert all(
        column.endswith("_sk:bigint") for scan in scans for column in scan.split(",")
    )
    assert plan.count("Exchange") == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TargetError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
