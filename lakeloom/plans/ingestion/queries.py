"""Queries that read CSV extracts and load tables through the lakehouse layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeloom.frames import create_local_df
from lakeloom.model.insurance import (
    COVERAGE,
    CSV_ENTITIES,
    INSURANCE,
    PROPERTY,
    SERVICE_REQUEST,
    SERVICE_WORK,
)
from lakeloom.operators.column_types import infer_types, find_lossy_inferences
from lakeloom.plans import FIRST_LOAD_UNTIL
from lakeloom.sources import landing
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import BRONZE, SILVER, Lakehouse
from lakeloom.sources.logs import AuditLog


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's column types from all of its values rather than a sample."""
    fields_df = landing.explode_fields(
        landing.with_fields(ExtractReader(spark, data_dir).lines), keep=["source_name"]
    )
    return infer_types(fields_df, ["source_name", "column_name"])


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed lines that a permissive load would silently drop, pad or truncate."""
    return landing.find_malformed_lines(ExtractReader(spark, data_dir).lines).drop(
        "header_text", "load_dt"
    )


def csv_inference_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that need an explicit type because the inferred type would lose leading zeros or precision."""
    fields_df = landing.explode_fields(
        ExtractReader(spark, data_dir).records, keep=["source_name"]
    )
    return find_lossy_inferences(fields_df, ["source_name", "column_name"])
