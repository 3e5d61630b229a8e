"""Machine learning queries. Each model is saved and reloaded before it is applied."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.model.insurance import (
    CALL,
    CALL_TYPE,
    CLAIM,
    CORE,
    FOREIGN_KEYS,
    PARTY,
    POLICY,
    SHARED_ATTRIBUTES,
)
from lakeloom.operators import customers, scoring, segments
from lakeloom.session import materialize, scratch_folder
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import FRAMEWORK, Lakehouse

SCORE_FROM = date(2024, 10, 1)


def claim_fraud_scores(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the fraud probability of claims reported on or after `score_from`, training on earlier claims."""
    examples_df = scoring.build_fraud_examples(
        *ExtractReader(spark, data_dir).each(CLAIM, POLICY)
    )
    return _train_and_score(examples_df, "reported_dt", score_from, "fraud_score")


def call_transfer_scores(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the transfer probability of calls on or after `score_from`, training on earlier calls."""
    examples_df = scoring.build_transfer_examples(
        *ExtractReader(spark, data_dir).each(CALL, CALL_TYPE)
    )
    return _train_and_score(examples_df, "call_start_dtm", score_from, "transfer_score")


def customer_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 6
) -> DataFrame:
    """Cluster customers by policy, claim and call counts. Higher segment numbers indicate more activity."""
    feature_columns = ("policy_count", "claim_count", "call_count")
    activity_df = customers.count_activity(
        *ExtractReader(spark, data_dir).each(PARTY, POLICY, CLAIM, CALL)
    )
    activity_df = materialize(activity_df, "activity")
    centroids_df = segments.fit_centres(activity_df, feature_columns, segment_count)
    stored_centroids_df = Lakehouse.scratch(spark).replace(
        FRAMEWORK, "segment_centres", centroids_df
    )
    return activity_df.withColumn(
        "segment", segments.nearest_segment(stored_centroids_df, feature_columns)
    )


def _train_and_score(
    examples_df: DataFrame, time_column: str, score_from: date, name: str
) -> DataFrame:
    in_scoring_period = col(time_column).cast("date") >= score_from
    model_dir = scratch_folder(examples_df.sparkSession, "model")
    scoring.train(examples_df.filter(~in_scoring_period), model_dir)
    return scoring.score(examples_df.filter(in_scoring_period), model_dir, name)
