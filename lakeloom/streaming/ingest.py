"""Streaming jobs for bronze ingestion, deduplication and data quality routing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from lakeloom.model import rules
from lakeloom.model.specs import LOAD_DATE, Entity, ForeignKey
from lakeloom.operators import quality
from lakeloom.sources import landing
from lakeloom.sources.datasets import AppendDataset
from lakeloom.streaming.job import StreamJob, foreach_deduplicated_batch


class BronzeIngest(StreamJob):
    """Appends each landing record exactly once to its source's bronze partition.

    Each record stores its header as `names` alongside its `fields`, so schema drift cannot break the stream.
    """

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        stream_writer = landing.records(lines_df).writeStream
        return (
            stream_writer.format("parquet")
            .partitionBy("source_name")
            .option("path", f"{self.root}/bronze")
        )

    def result(self) -> DataFrame:
        schema = f"{landing.LINES_SCHEMA}, names array<string>, fields array<string>"
        return self.spark.read.schema(schema).parquet(f"{self.root}/bronze")


class Deduplication(StreamJob):
    """Appends rows with a non-null key, dropping exact duplicates however late they arrive. Corrections are kept."""

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        super().__init__(spark, root)
        self.entity = entity
        self._rows = AppendDataset(spark, f"{root}/rows", entity.schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return foreach_deduplicated_batch(
            stream_df.filter(isnotnull(self.entity.key)).select(*self.entity.columns),
            self._rows,
        )

    def result(self) -> DataFrame:
        return self._rows.read()


class QualityRouting(StreamJob):
    """Validates incoming rows and routes each to the `accepted`, `quarantine` or `reject` target.

    Rows with a null key are rejected. Rows that lack a `required` value or exceed a length limit are quarantined.
    Rows with a foreign key missing from `parent_keys` are accepted and flagged. The targets are partitions of one
    dataset, so each batch is committed to all three atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        entity: Entity,
        required: Sequence[str],
        parent_keys: Mapping[ForeignKey, DataFrame],
    ):
        super().__init__(spark, root)
        self.entity = entity
        self.required = required
        self.parent_keys = parent_keys
        schema = f"{entity.schema}, {LOAD_DATE} date, failed_rules array<string>, disposition string, target string"
        self._routed = AppendDataset(
            spark, f"{root}/routed", schema, partition_by=["target"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._route)

    def result(self) -> DataFrame:
        return self._routed.read()

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        checks = [
            quality.not_null_check([self.entity.key], rules.REJECT),
            quality.not_null_check(self.required, rules.QUARANTINE),
            quality.schema_conformance_check(batch_df, self.entity, rules.QUARANTINE),
        ]
        validated_df = quality.validate_entity(
            batch_df, self.entity, checks, self.parent_keys, deduplicate=False
        )
        target = when(
            col("disposition").isin(*rules.RETAINED_DISPOSITIONS), "accepted"
        ).otherwise(col("disposition"))
        self._routed.write(validated_df.withColumn("target", target), batch_id)
