"""Tests for the trained models, evaluated on held-out data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lakeloom.frames import create_local_df
from lakeloom.model.insurance import CLAIM, CORE, PARTY, POLICY
from lakeloom.operators import scoring, segments
from lakeloom.operators.keys import ModelKeys
from lakeloom.plans.expected import with_views
from lakeloom.plans.learning import queries
from tests.builders import day, entity_table
from tests.compare import to_multiset, collect_rows, sql_rows

NEW_CLAIMS = "SELECT claim_sk, upper(trim(fraud_ind)) FROM latest_fact_claim WHERE reported_dt >= '2024-10-01'"
NEW_CALLS = """SELECT route_call_sk, upper(trim(transfer_ind)) FROM latest_route_call_details
    WHERE call_start_dtm >= '2024-10-01'"""


def held_out(scores_df, data_dir, statement):
    """Assert that exactly the rows `statement` selects are scored, and return `score` and `label` for labelled rows."""
    labels = dict(sql_rows(data_dir, with_views(statement)))
    scored_rows = scores_df.collect()
    assert sorted(key for key, _, _ in scored_rows) == sorted(labels)
    assert all(0 <= score <= 1 for _, _, score in scored_rows)
    labelled_rows = [
        (score, labels[key] == "Y")
        for key, _, score in scored_rows
        if labels[key] in ("Y", "N")
    ]
    return pd.DataFrame(labelled_rows, columns=["score", "label"])


def area_under_roc(examples):
    positives = examples.label.sum()
    negatives = (~examples.label).sum()
    return (
        examples.score.rank()[examples.label].mean() - (positives + 1) / 2
    ) / negatives


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_fraud_scores_meet_auc_threshold_on_held_out_claims(spark, large_dir):
    assert (
        area_under_roc(
            held_out(
                queries.claim_fraud_scores(spark, large_dir), large_dir, NEW_CLAIMS
            )
        )
        >= 0.75
    )


def test_transfer_scores_meet_auc_threshold_and_are_calibrated(spark, large_dir):
    examples = held_out(
        queries.call_transfer_scores(spark, large_dir), large_dir, NEW_CALLS
    )
    assert area_under_roc(examples) >= 0.65
    assert examples.score.mean() == pytest.approx(examples.label.mean(), abs=0.05)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.claim_fraud_scores, NEW_CLAIMS),
        (queries.call_transfer_scores, NEW_CALLS),
    ],
    ids=["claims", "calls"],
)
def test_all_edge_case_rows_are_scored_deterministically(
    spark, odd_dir, query, statement
):
    scores_df = query(spark, odd_dir)
    held_out(scores_df, odd_dir, statement)
    assert collect_rows(query(spark, odd_dir)) == collect_rows(scores_df)


def test_fraud_features_do_not_leak_post_report_data(spark):
    columns = "claim_sk reported_dt claim_status_cd closed_dt approved_amt settlement_amt fraud_ind"
    claims = entity_table(
        spark,
        CLAIM,
        columns,
        [(1, day(5), "DENIED", day(9), 0, 0, "Y"), (2, day(5), *[None] * 5)],
    )
    assert (
        len(
            collect_rows(
                scoring.build_fraud_examples(
                    claims, entity_table(spark, POLICY, "", [])
                ),
                "inputs",
            )
        )
        == 1
    )


def test_model_can_be_trained_without_labels(spark, tmp_path):
    examples = create_local_df(
        spark,
        [(1, None, {"x": "a"})],
        "key int, label boolean, inputs struct<x: string>",
    )
    scoring.train(examples, str(tmp_path / "model"))
    assert collect_rows(
        scoring.score(examples, str(tmp_path / "model"), "score")
    ) == to_multiset([(1, 0.5)])


def test_segments_explain_most_of_the_variance(spark, data_dir):
    statement = """SELECT DISTINCT party_sk,
            (SELECT count(DISTINCT policy_sk) FROM policies WHERE party_sk = party.party_sk),
            (SELECT count(DISTINCT claim_sk) FROM fact_claim WHERE party_sk = party.party_sk),
            (SELECT count(DISTINCT route_call_sk) FROM route_call_details WHERE customer_sk = party.party_sk)
        FROM party WHERE party_sk IS NOT NULL"""
    actual = queries.customer_segments(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        sql_rows(data_dir, statement)
    )
    points = np.log1p([row[1:4] for row in actual])
    segment_ids = np.array([row.segment for row in actual])
    assert set(segment_ids) == set(range(6))
    within_variance = sum(
        points[segment_ids == n].var(axis=0).sum() * (segment_ids == n).mean()
        for n in range(6)
    )
    assert within_variance <= 0.3 * points.var(axis=0).sum()


def test_distinct_points_get_separate_segments_when_fewer_than_k(spark):
    df = create_local_df(spark, [(0,), (0,), (50,)], "calls bigint")
    segment = segments.nearest_segment(
        segments.fit_centres(df, ["calls"], 6), ["calls"]
    )
    assert collect_rows(df.withColumn("segment", segment)) == to_multiset(
        [(0, 0), (0, 0), (50, 1)]
    )
