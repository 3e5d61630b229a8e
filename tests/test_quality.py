"""Tests for the tables and logs written by the quality and reconciliation jobs. The invalid rows are synthetic."""

import pytest
from pyspark.sql.functions import expr
from lakeloom.jobs.version_history import VersionHistory
from lakeloom.model import rules
from lakeloom.model.insurance import (
    CALL,
    CLAIM,
    COVERAGE,
    INSURANCE,
    PARTY,
    PAYMENT,
    POLICY,
)
from lakeloom.operators import quality
from lakeloom.sources.logs import QualityLog
from tests.builders import day, entity_table, hour
from tests.compare import to_multiset, collect_rows

COVERAGE_CSV_LINES = [
    "coverage_sk,policy_sk,deductible_amt",
    "1,7,9",
    "01,7,10",
    "2,8,1",
    ",7,1",
    "3,x,1.005",
]


def read_quality_log(lake, *columns):
    return collect_rows(
        QualityLog(lake).read(), *columns, "rule_id", "rows_checked", "rows_failed"
    )


def test_checks_accept_any_expression_and_first_failure_sets_disposition(spark):
    odd_rule = rules.Rule("ODD", "Record", rules.HIGH)
    large_rule = rules.Rule("LARGE", "Record", rules.HIGH)
    checks = [
        quality.Check(large_rule, expr("id > 2"), rules.REJECT),
        quality.Check(odd_rule, expr("id % 2 = 1"), rules.FLAG),
    ]
    assert collect_rows(quality.apply_checks(spark.range(1, 4), checks)) == to_multiset(
        [(1, ["ODD"], "flag"), (2, [], "accept"), (3, ["LARGE", "ODD"], "reject")]
    )


def test_business_key_correction_updates_both_histories_and_stale_batch_is_ignored(
    spark, tmp_path
):
    columns = "party_sk party_bk effective_dtm current_ind load_dt"
    initial_rows = [(key, "a", hour(key), "Y", day(1)) for key in (1, 2, 3)] + [
        (5, "b", hour(5), "Y", day(1))
    ]
    corrections = [
        (2, "b", hour(2), "Y", day(2)),
        (3, None, hour(3), "Y", day(2)),
        (None, "a", hour(9), "Y", day(2)),
    ]
    history = VersionHistory(spark, str(tmp_path), PARTY, "party_bk")
    for batch in (initial_rows, corrections, initial_rows + corrections[2:]):
        history.merge(entity_table(spark, PARTY, columns, batch))
    assert collect_rows(
        history.versions(),
        "party_sk",
        "version_no",
        "expiry_dtm",
        "current_ind",
        "repaired",
    ) == to_multiset(
        [(1, 1, None, "Y", False), (2, 1, hour(5), "N", True), (5, 2, None, "Y", False)]
    )
    assert collect_rows(history.set_aside(), "party_sk") == to_multiset([(3,), (None,)])
