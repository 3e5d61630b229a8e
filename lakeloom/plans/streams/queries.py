"""Queries that replay the extracts through a streaming job in multiple batches, with a restart between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, count, size

from lakeloom.model.insurance import (
    AGENT_EVENT,
    CALL,
    CLAIM,
    GENERATES_CLAIM,
    HAS_PAYMENT,
    PARTY,
    PAYMENT,
    TERMINATION,
)
from lakeloom.model.specs import LOAD_DATE, GraphModel
from lakeloom.session import scratch_folder
from lakeloom.sources.extracts import ExtractReader
from lakeloom.streaming.calls import (
    ContactSessionization,
    HourlyCallQuality,
    TerminationCheck,
)
from lakeloom.streaming.graph import EdgeMerge, NodeUpsert
from lakeloom.streaming.ingest import BronzeIngest, Deduplication, QualityRouting
from lakeloom.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into bronze as they land, then count the records and non-empty values per file."""
    bronze_df = replay(
        BronzeIngest(spark, scratch_folder(spark, "stream")),
        ExtractReader(spark, data_dir).lines,
    )
    non_empty_count = size(array_remove(F.slice("fields", 1, size("names")), ""))
    grouped_by_file = bronze_df.groupBy("source_name", "file_name")
    return grouped_by_file.agg(
        count("*").alias("records"), F.sum(non_empty_count).alias("filled_values")
    )


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payments as they arrive and read each back from the sink it was routed to."""
    payments_df, claims_df = ExtractReader(spark, data_dir).each(PAYMENT, CLAIM)
    required_columns = ("claim_sk", "payment_amt", "payment_dt")
    parent_keys = {HAS_PAYMENT: claims_df.select(CLAIM.key)}
    job = QualityRouting(
        spark, scratch_folder(spark, "stream"), PAYMENT, required_columns, parent_keys
    )
    return replay(job, payments_df).select(
        "payment_sk", "claim_sk", "payment_amt", LOAD_DATE, "disposition"
    )


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate agent events, dropping repeated and redelivered events but keeping corrections."""
    job = Deduplication(spark, scratch_folder(spark, "stream"), AGENT_EVENT)
    return replay(job, ExtractReader(spark, data_dir).table(AGENT_EVENT))


def stream_node_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Party nodes from a stream of customer rows and return each node's final state and input row count."""
    nodes_df = replay(
        NodeUpsert(spark, scratch_folder(spark, "stream"), PARTY),
        ExtractReader(spark, data_dir).table(PARTY),
    )
    property_columns = (
        "party_name",
        "last_name",
        "email_address",
        "party_status_cd",
        "preferred_language_cd",
    )
    return nodes_df.select("id", *property_columns, LOAD_DATE, "rows_seen")


def stream_edge_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge policy -> claim -> payment edges from streams in which children may arrive before their parents."""
    model = GraphModel.of(GENERATES_CLAIM, HAS_PAYMENT)
    job = EdgeMerge(spark, scratch_folder(spark, "stream"), model)
    return replay(job, *ExtractReader(spark, data_dir).each(*model.entities)).select(
        "rel_type", "src_id", "dst_id"
    )


def stream_termination_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match calls to terminations up to four hours later, keeping unmatched rows from both sides."""
    job = TerminationCheck(spark, scratch_folder(spark, "stream"))
    return replay(job, *ExtractReader(spark, data_dir).each(CALL, TERMINATION))


def stream_hourly_call_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call volume and missing or unknown customers per hour and channel to detect a broken feed early."""
    calls_df, parties_df = ExtractReader(spark, data_dir).each(CALL, PARTY)
    return replay(
        HourlyCallQuality(
            spark, scratch_folder(spark, "stream"), parties_df.select(PARTY.key)
        ),
        calls_df,
    )


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's contacts into sessions to identify repeat callers."""
    return replay(
        ContactSessionization(spark, scratch_folder(spark, "stream")),
        ExtractReader(spark, data_dir).table(CALL),
    )
