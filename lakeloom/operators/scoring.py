"""Logistic regression models that predict claim fraud and call transfers.

Examples are rows with a Boolean `label` (null if unknown) and an `inputs` struct of features. String features are
categorical and numeric ones are continuous; nulls are ignored. Feature hashing avoids building a vocabulary, and
categories unseen in training need no special handling.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    hour,
    least,
    lit,
    log1p,
    struct,
    when,
)

from lakeloom.frames import create_local_df, union_all
from lakeloom.functions.text import normalize_code, parse_yes_no
from lakeloom.operators.joins import lookup
from lakeloom.operators.latest import get_latest_rows
from lakeloom.session import materialize

HASHED_FEATURES = 2**14
REGULARIZATION = 0.002
# Floating-point sums vary with task completion order, but the differences are far below this precision.
SCORE_DIGITS = 6


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit a model to the labelled examples and save it to a new directory."""
    feature_columns = examples.schema["inputs"].dataType.names
    # Aggregate identical examples into one weighted row, which reduces purely categorical data to a small table.
    weighted_df = (
        examples.filter("label IS NOT NULL")
        .select("label", "inputs.*")
        .groupBy("label", *feature_columns)
        .count()
    )
    # A pseudocount of 0.5 per class keeps the fit well-defined when the data has only one class, or no labels at all.
    prior_df = create_local_df(
        examples.sparkSession,
        [(False, 0.5), (True, 0.5)],
        "label boolean, count double",
    )
    training_df = materialize(
        union_all([weighted_df, prior_df]).withColumn(
            "label", col("label").cast("double")
        ),
        "examples",
    )
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=1e-4
    )
    Pipeline(stages=[hasher, regression]).fit(training_df).save(model_dir)


def score(examples: DataFrame, model_dir: str, output_column: str) -> DataFrame:
    """Replace `label` and `inputs` with `output_column`, the saved model's positive-class probability."""
    passthrough_columns = examples.drop("label", "inputs").columns
    predictions = PipelineModel.load(model_dir).transform(
        examples.select(*passthrough_columns, "inputs.*")
    )
    return predictions.select(
        *passthrough_columns,
        F.round(vector_to_array(col("probability"))[1], SCORE_DIGITS).alias(
            output_column
        ),
    )


def build_fraud_examples(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Build one example per claim, using only features available when the claim is reported."""
    latest_policies = get_latest_rows(
        policies, "policy_sk", ["policy_start_dt", "annual_premium_amt"]
    )
    days_to_report = datediff("reported_dt", "loss_dt")
    features = struct(
        normalize_code("claim_type_cd").alias("claim_type"),
        *_log_scale_features("amount", col("claimed_amt")),
        *_log_scale_features("premium", col("annual_premium_amt")),
        *_log_scale_features("days_insured", datediff("loss_dt", "policy_start_dt")),
        *_log_scale_features("days_to_report", days_to_report),
        when(days_to_report >= 0, least(days_to_report, lit(60))).alias("delay"),
    )
    return lookup(
        get_latest_rows(claims, "claim_sk"), latest_policies, "policy_sk", "left"
    ).select(
        "claim_sk",
        "reported_dt",
        parse_yes_no("fraud_ind").alias("label"),
        features.alias("inputs"),
    )


def build_transfer_examples(calls: DataFrame, call_types: DataFrame) -> DataFrame:
    """Build one example per call, using only features available when the call is routed."""
    categories = get_latest_rows(call_types, "call_type_sk", ["call_category_cd"])
    features = struct(
        col("call_type_sk").cast("string").alias("call_type"),
        col("call_category_cd").cast("string").alias("category"),
        normalize_code("routing_queue_cd").alias("queue"),
        normalize_code("routing_profile_cd").alias("profile"),
        normalize_code("channel_cd").alias("channel"),
        floor(hour("call_start_dtm") / 6).cast("string").alias("quarter_of_day"),
    )
    return lookup(
        get_latest_rows(calls, "route_call_sk"), categories, "call_type_sk", "left"
    ).select(
        "route_call_sk",
        "call_start_dtm",
        parse_yes_no("transfer_ind").alias("label"),
        features.alias("inputs"),
    )


def _log_scale_features(name: str, value: Column) -> tuple[Column, Column]:
    """Return `log1p(value)` and an indicator that distinguishes null or negative values from zero."""
    log_value = when(value >= 0, log1p(value))
    return log_value.alias(name), log_value.isNull().cast("int").alias(
        f"{name}_unknown"
    )
