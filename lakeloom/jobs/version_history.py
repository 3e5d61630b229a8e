"""Maintain SCD Type 2 histories (no gaps or overlaps, one current version) under late-arriving data and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from lakeloom.model.specs import LOAD_DATE, Entity
from lakeloom.operators.joins import distinct_keys, lookup
from lakeloom.operators.latest import get_latest_rows
from lakeloom.operators.ordering import with_row_number
from lakeloom.session import materialize
from lakeloom.sources.datasets import AppendDataset, UpsertDataset

# Sentinel expiry date that some sources use instead of null for an open-ended version.
END_OF_TIME = "2199-12-31"
# Maps each recomputed column to the column that preserves its delivered value.
DELIVERED_COLUMN_NAMES = {
    "expiry_dtm": "delivered_expiry_dtm",
    "current_ind": "delivered_current_ind",
}


class VersionHistory:
    """SCD Type 2 history for an entity with `effective_dtm`, `expiry_dtm`, `current_ind` and a business key.

    The latest row for each key is a version, valid until the next version of the same business key takes effect.
    Merges are idempotent, and the result does not depend on delivery order or on how rows are split across deliveries.
    """

    def __init__(
        self, spark: SparkSession, root: str, entity: Entity, business_key: str
    ):
        self.entity = entity
        self.business_key = business_key
        base_schema = f"{entity.schema}, {LOAD_DATE} date"
        derived_schema = "version_no bigint, delivered_expiry_dtm timestamp_ntz, delivered_current_ind string"
        self._latest = UpsertDataset(
            spark,
            f"{root}/versions",
            f"{base_schema}, {derived_schema}",
            key=[entity.key],
        )
        self._set_aside = AppendDataset(spark, f"{root}/set_aside", base_schema)

    def versions(self) -> DataFrame:
        """Return all versions with `version_no` and `repaired` (true if the expiry or current flag was corrected)."""
        delivered_expiry = f"IF(date(delivered_expiry_dtm) = '{END_OF_TIME}', NULL, delivered_expiry_dtm)"
        is_unchanged = expr(
            f"expiry_dtm <=> {delivered_expiry} AND current_ind <=> delivered_current_ind"
        )
        return (
            self._latest.read()
            .filter("version_no IS NOT NULL")
            .withColumn("repaired", ~is_unchanged)
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct rows quarantined for a null key, business key or effective time."""
        return self._set_aside.read()

    def merge(self, delivery: DataFrame) -> None:
        """Upsert a delivery, renumbering and rewriting only the affected histories."""
        key = self.entity.key
        columns = list(self.entity.types)
        is_valid = (
            isnotnull(key) & isnotnull(self.business_key) & isnotnull("effective_dtm")
        )
        delivery = delivery.select(*columns)
        self._set_aside.write(delivery.filter(~is_valid).subtract(self.set_aside()))

        existing = self._latest.read().select(
            *(
                col(DELIVERED_COLUMN_NAMES.get(name, name)).alias(name)
                for name in columns
            )
        )
        # A correction can move a version to another business key, so its previous history must be rebuilt too.
        candidates = delivery.unionByName(
            lookup(existing, distinct_keys(delivery, key), key, "left_semi")
        )
        affected = lookup(
            existing,
            distinct_keys(candidates, self.business_key),
            self.business_key,
            "left_semi",
        )
        latest = materialize(
            get_latest_rows(candidates.unionByName(affected), key), "latest-versions"
        )
        latest = latest.withColumns(
            {target: col(source) for source, target in DELIVERED_COLUMN_NAMES.items()}
        )
        # Store an invalid latest row with a null version number so that older rows for its key stay superseded.
        self._latest.write(
            self._chained(latest.filter(is_valid)).unionByName(
                latest.filter(~is_valid), True
            )
        )

    def _chained(self, versions: DataFrame) -> DataFrame:
        """Derive version numbers, expiry times and current flags without loading a whole history into one task."""
        numbered = with_row_number(
            versions,
            [self.business_key],
            ["effective_dtm", self.entity.key],
            "version_no",
        )
        expiries = numbered.selectExpr(
            self.business_key,
            "version_no - 1 AS version_no",
            "effective_dtm AS expiry_dtm",
        )
        history = numbered.drop("expiry_dtm").join(
            expiries, [self.business_key, "version_no"], "left"
        )
        return history.withColumn(
            "current_ind", expr("IF(expiry_dtm IS NULL, 'Y', 'N')")
        )
