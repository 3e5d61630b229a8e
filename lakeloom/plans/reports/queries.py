"""Queries that join the insurance and contact-centre tables into business views."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.service_mart import build_service_mart
from lakeloom.model.insurance import (
    AGENT,
    AGENT_EVENT,
    CALL,
    CALL_TYPE,
    CLAIM,
    COVERAGE,
    PARTY,
    PAYMENT,
    POLICY,
    PRODUCT,
    SERVICE_REQUEST,
    SERVICE_WORK,
    TERMINATION,
)
from lakeloom.operators import calls, claims, customers
from lakeloom.operators.coverage import check_coverage
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import Lakehouse


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's policies, claims, service requests and contacts across all versions."""
    return customers.build_customer_overview(
        *ExtractReader(spark, data_dir).each(
            PARTY, POLICY, CLAIM, SERVICE_REQUEST, CALL
        )
    )


def call_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its type, the sequence of agents who handled it and its outcome."""
    return calls.build_call_journeys(
        *ExtractReader(spark, data_dir).each(CALL, CALL_TYPE, AGENT_EVENT, TERMINATION)
    )


def agent_handoff_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call handoffs from one agent to another and flag whether both are on the same team."""
    return calls.count_handoffs(
        *ExtractReader(spark, data_dir).each(AGENT_EVENT, AGENT)
    )


def product_claim_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up policies, claims and payments by product and line of business, with a grand total."""
    return claims.rollup_by_product(
        *ExtractReader(spark, data_dir).each(PRODUCT, POLICY, CLAIM, PAYMENT)
    )


def calls_after_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claimant's call count and duration in the two weeks after the claim was reported."""
    return claims.count_follow_up_calls(
        *ExtractReader(spark, data_dir).each(CLAIM, CALL)
    )


def claim_policy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the policy version as of each claim's loss date to identify claims linked to a different version."""
    return claims.find_policy_at_loss(
        *ExtractReader(spark, data_dir).each(CLAIM, POLICY)
    )


def claim_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each claim had active coverage on its loss date and is within the coverage limits."""
    reader = ExtractReader(spark, data_dir)
    coverage_df = reader.latest(
        COVERAGE, "policy_sk", "coverage_limit_amt", "effective_dt", "expiration_dt"
    )
    return check_coverage(
        reader.latest(CLAIM, "policy_sk", "loss_dt", "claimed_amt"), coverage_df
    )


def service_request_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service request work by request type and month, quarter and year, using a generated date dimension."""
    return build_service_mart(
        Lakehouse.scratch(spark),
        *ExtractReader(spark, data_dir).each(SERVICE_WORK, SERVICE_REQUEST)
    )
