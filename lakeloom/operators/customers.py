"""Customer-level aggregates and identity resolution across the versions and registrations in the party table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from lakeloom.frames import union_all
from lakeloom.functions.amounts import total
from lakeloom.operators.components import connected_components
from lakeloom.operators.joins import distinct_keys, lookup
from lakeloom.operators.latest import get_latest_rows
from lakeloom.session import materialize

PLACEHOLDER_EMAILS = ("none@unknown.example",)
MIN_PHONE_DIGITS = 7


def build_customer_overview(
    parties: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    requests: DataFrame,
    calls: DataFrame,
) -> DataFrame:
    """Aggregate the latest policies, claims, requests and calls by party business key, across all its versions."""
    versions = get_latest_rows(
        parties, "party_sk", ["party_bk", "party_name", "effective_dtm"]
    ).dropna(subset="party_bk")
    claim_totals = (
        get_latest_rows(claims, "claim_sk", ["policy_sk", "claimed_amt"])
        .groupBy("policy_sk")
        .agg(count("*").alias("claim_count"), F.sum("claimed_amt").alias("claimed_amt"))
    )
    per_policy = get_latest_rows(policies, "policy_sk", ["policy_bk", "party_sk"]).join(
        claim_totals, "policy_sk", "left"
    )
    requests_per_party = (
        get_latest_rows(requests, "service_request_sk", ["party_sk"])
        .groupBy("party_sk")
        .agg(count("*").alias("request_count"))
    )
    calls_per_party = (
        get_latest_rows(calls, "route_call_sk", ["customer_sk", "call_start_dtm"])
        .groupBy(col("customer_sk").alias("party_sk"))
        .agg(
            count("*").alias("call_count"),
            F.max("call_start_dtm").alias("last_call_dtm"),
        )
    )
    activity = union_all([per_policy, requests_per_party, calls_per_party])
    totals = (
        lookup(activity, versions.select("party_sk", "party_bk"), "party_sk")
        .groupBy("party_bk")
        .agg(
            count_distinct("policy_bk").alias("policy_count"),
            F.sum("claim_count").alias("claim_count"),
            total("claimed_amt").alias("claimed_amt"),
            F.sum("request_count").alias("request_count"),
            F.sum("call_count").alias("call_count"),
            F.max("last_call_dtm").alias("last_call_dtm"),
        )
    )
    latest_name = max_by("party_name", struct("effective_dtm", "party_sk")).alias(
        "party_name"
    )
    return (
        versions.groupBy("party_bk")
        .agg(latest_name)
        .join(totals, "party_bk", "left")
        .fillna(0)
    )


def cluster_identities(parties: DataFrame) -> DataFrame:
    """Cluster party keys that share a business key, email address or phone number, directly or transitively.

    Each key is linked only to the smallest key with the same identifier. This yields the same connected components as
    linking all pairs, but needs only one edge per row, however many keys share the identifier.
    """
    email = lower(trim("email_address"))
    phone_digits = regexp_replace("phone_number", "[^0-9]", "")
    identifier_array = array(
        nullif("party_bk", lit("")),
        when(email.contains("@") & ~email.isin(*PLACEHOLDER_EMAILS), email),
        when(
            (length(phone_digits) >= MIN_PHONE_DIGITS) & phone_digits.rlike("[1-9]"),
            phone_digits,
        ),
    )
    identifiers = parties.select(
        "party_sk", posexplode(identifier_array).alias("kind", "identifier")
    ).dropna()
    min_keys = identifiers.groupBy("kind", "identifier").agg(
        F.min("party_sk").alias("src")
    )
    edges = lookup(identifiers, min_keys, ["kind", "identifier"]).selectExpr(
        "src", "party_sk AS dst"
    )
    edges = materialize(edges.filter("src <> dst").distinct(), "identity-links")

    members = connected_components(distinct_keys(parties, "party_sk", "vertex"), edges)
    clusters = members.groupBy("component").agg(
        F.min("vertex").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup(members, clusters, "component").selectExpr(
        "vertex AS party_sk", "cluster_id", "cluster_size"
    )


def count_activity(
    parties: DataFrame, policies: DataFrame, claims: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count distinct policies, claims and calls per party key, using all source rows rather than only the latest."""
    references = union_all(
        [
            parties.selectExpr("party_sk", "'party' AS kind", "party_sk AS key"),
            policies.selectExpr("party_sk", "'policy' AS kind", "policy_sk AS key"),
            claims.selectExpr("party_sk", "'claim' AS kind", "claim_sk AS key"),
            calls.selectExpr(
                "customer_sk AS party_sk", "'call' AS kind", "route_call_sk AS key"
            ),
        ]
    )
    counts = (
        expr(f"count_if(kind = '{kind}') AS {kind}_count")
        for kind in ("party", "policy", "claim", "call")
    )
    return (
        references.dropna()
        .distinct()
        .groupBy("party_sk")
        .agg(*counts)
        .filter("party_count > 0")
        .drop("party_count")
    )
