"""Reports on calls and the agents who handled them. Inputs are raw tables, deduplicated to the latest row per key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    sort_array,
    struct,
    when,
)

from lakeloom.frames import union_all
from lakeloom.functions.text import normalize_code, quote_sql_literal
from lakeloom.model.specs import Entity
from lakeloom.operators.joins import lookup
from lakeloom.operators.latest import get_latest_rows
from lakeloom.operators.ordering import with_previous


def build_call_journeys(
    calls: DataFrame, call_types: DataFrame, events: DataFrame, terminations: DataFrame
) -> DataFrame:
    """Return one row per call with its type, event totals, sequence of agents and outcome.

    Each event is compared with the previous one before aggregation, so only the agent changes needed for the output
    are collected per call.
    """
    latest_events = get_latest_rows(events, "agent_event_sk").selectExpr(
        "route_call_sk",
        "agent_event_sk",
        "agent_sk",
        "event_start_dtm",
        "event_duration_sec",
        "agent_sk IS NULL AS anonymous",
        "event_start_dtm IS NULL AS undated",
    )
    latest_calls = get_latest_rows(
        calls, "route_call_sk", ["customer_sk", "call_type_sk"]
    )
    # Drop orphan events first to avoid skew: placeholder keys such as -1 can have more events than any real call.
    latest_events = lookup(latest_events, latest_calls, "route_call_sk", "left_semi")
    order_columns = ["undated", "event_start_dtm", "agent_event_sk"]
    is_agent_change = expr(
        "NOT anonymous AND agent_sk IS DISTINCT FROM previous.agent_sk"
    )
    event_summary = (
        with_previous(
            latest_events, ["route_call_sk", "anonymous"], order_columns, ["agent_sk"]
        )
        .groupBy("route_call_sk")
        .agg(
            count("*").alias("event_count"),
            expr("sum(greatest(event_duration_sec, 0)) AS event_seconds"),
            sort_array(
                collect_list(when(is_agent_change, struct(*order_columns, "agent_sk")))
            ).alias("turns"),
        )
    )
    outcomes = get_latest_rows(terminations, "route_call_sk", ["call_outcome_cd"])
    enriched_calls = latest_calls.join(event_summary, "route_call_sk", "left").join(
        outcomes, "route_call_sk", "left"
    )
    type_names = get_latest_rows(call_types, "call_type_sk", ["call_type_name"])
    return lookup(enriched_calls, type_names, "call_type_sk", "left").selectExpr(
        "route_call_sk",
        "customer_sk",
        "call_type_name",
        "coalesce(event_count, 0) AS event_count",
        "coalesce(event_seconds, 0) AS event_seconds",
        "coalesce(turns.agent_sk, array()) AS agent_path",
        "call_outcome_cd",
    )


def count_handoffs(events: DataFrame, agents: DataFrame) -> DataFrame:
    """Count handoffs, and the distinct calls they occurred in, for each (from, to) pair of known agents."""
    agent_teams = get_latest_rows(agents, "agent_sk", ["team_name"])
    latest_events = get_latest_rows(
        events, "agent_event_sk", ["agent_sk", "route_call_sk", "event_start_dtm"]
    ).dropna()
    known_agent_events = lookup(latest_events, agent_teams, "agent_sk", "left_semi")
    handoff_counts = (
        with_previous(
            known_agent_events,
            ["route_call_sk"],
            ["event_start_dtm", "agent_event_sk"],
            ["agent_sk"],
        )
        .filter("previous.agent_sk <> agent_sk")
        .groupBy(
            col("previous.agent_sk").alias("from_agent_sk"),
            col("agent_sk").alias("to_agent_sk"),
        )
        .agg(
            count("*").alias("handoffs"), count_distinct("route_call_sk").alias("calls")
        )
    )
    for prefix in ("from", "to"):
        handoff_counts = lookup(
            handoff_counts,
            agent_teams.toDF(f"{prefix}_agent_sk", f"{prefix}_team"),
            f"{prefix}_agent_sk",
        )
    return handoff_counts.selectExpr(
        "from_agent_sk",
        "to_agent_sk",
        "handoffs",
        "calls",
        "from_team = to_team AS same_team",
    )


def find_contact_conflicts(
    calls: DataFrame, child_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return child rows whose contact id differs from their call's, with a suggested call matching the child's contact id."""
    call_contacts = (
        get_latest_rows(calls, "route_call_sk", ["contact_id"])
        .select(
            "route_call_sk",
            col("contact_id").alias("call_contact_id"),
            normalize_code("contact_id").alias("of_call"),
        )
        .filter("of_call IS NOT NULL")
    )
    child_contacts = union_all(
        get_latest_rows(
            child_df, entity.key, ["route_call_sk", "contact_id"]
        ).selectExpr(
            f"{quote_sql_literal(entity.name)} AS table_name",
            f"{entity.key} AS child_key",
            "route_call_sk",
            "contact_id AS child_contact_id",
        )
        for entity, child_df in child_tables.items()
    ).withColumn("of_child", normalize_code("child_contact_id"))
    conflicts = lookup(child_contacts, call_contacts, "route_call_sk").filter(
        "of_child <> of_call"
    )
    suggestions = (
        call_contacts.groupBy("of_call")
        .min("route_call_sk")
        .toDF("of_child", "suggested_call_sk")
    )
    return lookup(conflicts, suggestions, "of_child", "left").drop(
        "of_call", "of_child"
    )
