"""Queries that reconcile row counts and amounts."""

from pyspark.sql import DataFrame, SparkSession
from lakeloom.model.insurance import CLAIM, CORE, CSV_ENTITIES, PAYMENT
from lakeloom.operators import claims
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import Lakehouse


def recon_claim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each claim's payments against its settled amount and report payments with no matching claim."""
    return claims.reconcile_settlements(
        *ExtractReader(spark, data_dir).each(CLAIM, PAYMENT)
    )
