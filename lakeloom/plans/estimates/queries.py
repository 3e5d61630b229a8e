"""Sketch-based approximate queries. They have bounded error but still scan every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_format, lit

from lakeloom.frames import create_local_df, union_all
from lakeloom.model.insurance import AGENT_EVENT, CALL, CLAIM, CORE, PAYMENT
from lakeloom.model.specs import LOAD_DATE
from lakeloom.operators import sketches
from lakeloom.session import (
    SKEW_JOIN_SETTINGS,
    materialize,
    scratch_folder,
    temporary_settings,
)
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import FRAMEWORK, Lakehouse

MEASURES = {
    CLAIM: ("claimed_amt", "approved_amt", "settlement_amt"),
    PAYMENT: ("payment_amt",),
    CALL: ("total_duration_sec",),
    AGENT_EVENT: ("event_duration_sec",),
}
PERCENTS = (1, 25, 50, 75, 95, 99)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per table and load month, and across `all` months, from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_key_sketches(
        CORE.entities, ExtractReader(spark, data_dir).tables(CORE)
    )
    stored_df = Lakehouse.scratch(spark).replace(
        FRAMEWORK, "key_sketches", monthly_sketches
    )
    all_tables_df = union_all(
        [
            stored_df,
            create_local_df(
                spark, [(name,) for name in CORE.table_names], "table_name string"
            ),
        ]
    )
    monthly_counts = sketches.estimate_key_counts(
        stored_df, date_format("month", "yyyy-MM")
    )
    return monthly_counts.union(sketches.estimate_key_counts(all_tables_df, lit("all")))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign-key values that occur in 1% or more of a relationship's child rows and will become supernodes."""
    return sketches.find_hot_keys(
        CORE.relationships, ExtractReader(spark, data_dir).tables(CORE)
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned call keys in agent events using a stored Bloom filter. False positives may hide a few."""
    calls, events = ExtractReader(spark, data_dir).each(CALL, AGENT_EVENT)
    filter_dir = scratch_folder(spark, "call-keys")
    sketches.KeyBloomFilter.build(calls, CALL.key).save(filter_dir)
    aggregations = count("*").alias("event_rows"), F.min(LOAD_DATE).alias(
        "first_load_dt"
    )
    with temporary_settings(spark, SKEW_JOIN_SETTINGS):
        return materialize(
            sketches.KeyBloomFilter.load(spark, filter_dir).unknown_keys(
                events, CALL.key, *aggregations
            ),
            "unknown",
        )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of amounts and durations, for setting and monitoring validation thresholds."""
    reader = ExtractReader(spark, data_dir)
    return sketches.estimate_quantiles(
        MEASURES, {entity.name: reader.table(entity) for entity in MEASURES}, PERCENTS
    )
