"""Reports across products, customers, policies, claims and payments.

All reports take raw source tables and deduplicate them to the latest row per key. Child tables are aggregated before
being joined to their parent, which avoids double counting and reduces each skewed join key to a single row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit

from lakeloom.frames import create_local_df, union_all
from lakeloom.functions.amounts import total
from lakeloom.functions.text import normalize_code, normalize_code_or_unknown
from lakeloom.operators.history import get_versions_as_of
from lakeloom.operators.joins import lookup
from lakeloom.operators.latest import get_latest_rows
from lakeloom.session import materialize


def _sum_paid_per_claim(payments: DataFrame) -> DataFrame:
    return (
        get_latest_rows(
            payments, "payment_sk", ["claim_sk", "payment_amt", "payment_status_cd"]
        )
        .filter(isnotnull("claim_sk") & (normalize_code("payment_status_cd") == "PAID"))
        .groupBy("claim_sk")
        .agg(count("*").alias("payments"), total("payment_amt").alias("paid_amt"))
    )


def reconcile_settlements(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each claim's settlement with the amount paid, including payments that have no matching claim."""
    settlements = get_latest_rows(claims, "claim_sk", ["settlement_amt"]).withColumn(
        "known", lit(True)
    )
    return settlements.join(
        _sum_paid_per_claim(payments), "claim_sk", "full"
    ).selectExpr(
        "claim_sk",
        "settlement_amt",
        "coalesce(payments, 0) AS payments",
        "coalesce(paid_amt, 0) AS paid_amt",
        "coalesce(paid_amt, 0) - coalesce(settlement_amt, 0) AS difference",
        """CASE WHEN known IS NULL THEN 'no_claim' WHEN difference = 0 THEN 'balanced'
                WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS status""",
    )


def rollup_by_product(
    products: DataFrame, policies: DataFrame, claims: DataFrame, payments: DataFrame
) -> DataFrame:
    """Roll up policy versions, claims, and claimed and paid amounts by product, line of business and grand total."""
    amount_aggs = [
        total(column).alias(column) for column in ("claimed_amt", "paid_amt")
    ]
    per_policy = (
        get_latest_rows(claims, "claim_sk", ["policy_sk", "claimed_amt"])
        .join(_sum_paid_per_claim(payments), "claim_sk", "left")
        .groupBy("policy_sk")
        .agg(count("*").alias("claim_count"), *amount_aggs)
    )
    per_product = (
        get_latest_rows(policies, "policy_sk", ["product_sk"])
        .join(per_policy, "policy_sk", "left")
        .groupBy("product_sk")
        .agg(
            count("*").alias("policy_versions"),
            F.sum("claim_count").alias("claim_count"),
            *amount_aggs,
        )
    )
    levels_sql = (
        "'product', lob_cd, product_sk, 'lob', lob_cd, NULL, 'total', NULL, NULL"
    )
    per_level = (
        get_latest_rows(products, "product_sk", ["lob_cd"])
        .withColumn("lob_cd", normalize_code_or_unknown("lob_cd"))
        .join(per_product, "product_sk", "left")
        .selectExpr(
            f"stack(3, {levels_sql}) AS (rollup_level, lob_cd, product_sk)",
            *per_product.columns[1:],
        )
    )
    # Spark's built-in rollup omits the grand total row when there are no products.
    empty_total = create_local_df(
        products.sparkSession, [("total",)], "rollup_level string"
    )
    count_aggs = [
        expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ("policy_versions", "claim_count")
    ]
    return (
        union_all([per_level, empty_total])
        .groupBy("rollup_level", "lob_cd", "product_sk")
        .agg(*count_aggs, *amount_aggs)
    )


def find_policy_at_loss(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Find the policy version in force on each claim's loss date and check whether the claim references it."""
    versions = get_latest_rows(
        policies,
        "policy_sk",
        ["policy_bk", "annual_premium_amt", "effective_dtm", "expiry_dtm"],
    )
    versions = materialize(versions, "policy-versions")
    losses = get_latest_rows(
        claims, "claim_sk", ["policy_sk", "loss_dt"]
    ).withColumnRenamed("loss_dt", "day")
    enriched = materialize(
        lookup(losses, versions.select("policy_sk", "policy_bk"), "policy_sk", "left"),
        "losses",
    )
    loss_days = enriched.select("policy_bk", "day").dropna()
    in_force = get_versions_as_of(
        versions, loss_days, "policy_bk", ["policy_sk", "annual_premium_amt"]
    )
    return lookup(enriched, in_force, ["policy_bk", "day"], "left").selectExpr(
        "claim_sk",
        "policy_sk",
        "version.policy_sk AS in_force_sk",
        "version.annual_premium_amt",
        """CASE WHEN policy_bk IS NULL OR day IS NULL THEN 'unknown' WHEN version IS NULL THEN 'none_in_force'
                WHEN version.policy_sk = policy_sk THEN 'same' ELSE 'other' END AS status""",
    )


def count_follow_up_calls(
    claims: DataFrame, calls: DataFrame, days: int = 14
) -> DataFrame:
    """Count the claimant's calls for each claim in a window of `days` days starting on the reported date.

    Calls are pre-aggregated by customer and day, then summed over a sliding window. This avoids a many-to-many join
    between claims and calls, so a broker with millions of both contributes only one row per calendar day.
    """
    reported_claims = get_latest_rows(
        claims, "claim_sk", ["party_sk", "reported_dt"]
    ).selectExpr("claim_sk", "party_sk", "unix_date(reported_dt) AS day")
    latest_calls = get_latest_rows(
        calls, "route_call_sk", ["customer_sk", "call_start_dtm", "total_duration_sec"]
    ).selectExpr(
        "customer_sk AS party_sk",
        "unix_date(CAST(call_start_dtm AS date)) AS day",
        "call_start_dtm",
        "total_duration_sec",
    )
    follow_up_window = (
        Window.partitionBy("party_sk").orderBy("day").rangeBetween(0, days - 1)
    )
    per_report_day = (
        union_all([latest_calls, reported_claims])
        .dropna(subset=["party_sk", "day"])
        .groupBy("party_sk", "day")
        .agg(
            count("claim_sk").alias("claims"),
            F.sum(count("call_start_dtm")).over(follow_up_window).alias("call_count"),
            F.sum(expr("sum(greatest(total_duration_sec, 0))"))
            .over(follow_up_window)
            .alias("call_seconds"),
            F.min(F.min("call_start_dtm"))
            .over(follow_up_window)
            .alias("first_call_dtm"),
        )
        .filter("claims > 0")
    )
    return (
        lookup(reported_claims, per_report_day, ["party_sk", "day"], "left")
        .fillna(0, ["call_count", "call_seconds"])
        .select("claim_sk", "party_sk", "call_count", "call_seconds", "first_call_dtm")
    )
