"""Group WARC records into captures, regardless of which archive contains each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    transform,
    when,
)

from lakeloom.llm.documents import materialize_and_release_shuffle
from lakeloom.llm.warc_writer import PAGE_ID_FIELD
from lakeloom.operators.joins import lookup

MAIN_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with `capture_id`, the main record as `response`, and `requests` and `metadata` arrays.

    `records` is the output of `read_records`. Drop `payload` first if only its length and digest are needed.

    Each request or metadata record is assigned to a main record linked by `concurrent_to` in either direction, directly
    or through one intermediate record. If several match, the one with the fewest hops is used, then the lowest id.
    Companion records with no main record form a capture with a null `response`. Records are deduplicated by id.
    Records of other types, or with a null id, are dropped.
    """
    type_col = col("record_type")
    records = materialize_and_release_shuffle(
        records.filter(type_col.isin(*MAIN_TYPES, *COMPANION_TYPES)).dropna(
            subset="record_id"
        ),
        "records",
    )
    main_records = records.filter(type_col.isin(*MAIN_TYPES))
    companion_records = records.filter(type_col.isin(*COMPANION_TYPES))
    record_struct = struct(*records.columns)

    def collect_sorted_records(record_type: str) -> Column:
        collected = collect_list(when(type_col == record_type, record_struct))
        return array_sort(
            collected,
            lambda left, right: when(left.record_id < right.record_id, -1).otherwise(1),
        )

    companions_by_capture = (
        companion_records.dropDuplicates(["record_id"])
        .join(_resolve_main_records(records, main_records), "record_id", "left")
        .groupBy(
            coalesce("home", array_min("concurrent_to"), "record_id").alias(
                "capture_id"
            )
        )
        .agg(
            collect_sorted_records("request").alias("requests"),
            collect_sorted_records("metadata").alias("metadata"),
        )
    )
    responses = main_records.dropDuplicates(["record_id"]).select(
        expr("record_id AS capture_id"), record_struct.alias("response")
    )
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("requests", "metadata")
    }
    return responses.join(companions_by_capture, "capture_id", "full").withColumns(
        non_null_arrays
    )


def _resolve_main_records(records: DataFrame, main_records: DataFrame) -> DataFrame:
    """Map each `record_id` to the id of its main record, as `home`. The joins carry only id columns."""
    references = records.select("record_id", explode("concurrent_to").alias("other"))
    links = references.union(references.select("other", "record_id"))
    direct = lookup(
        links,
        main_records.select(col("record_id").alias("other")),
        "other",
        "left_semi",
    )
    direct = materialize_and_release_shuffle(
        direct.groupBy("record_id").agg(F.min("other").alias("home")),
        "concurrent-records",
    )
    indirect = lookup(links, direct.toDF("other", "home"), "other").select(
        "record_id", "home"
    )
    reachable = direct.withColumn("hops", lit(1)).union(
        indirect.withColumn("hops", lit(2))
    )
    return reachable.groupBy("record_id").agg(
        F.min(struct("hops", "home"))["home"].alias("home")
    )


def extract_captured_pages(captures: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `record_type` and the full payload for each capture that has a main record.

    The payload columns are `payload`, `payload_bytes` and `payload_digest`. A revisit takes them from the capture it
    references, along with that capture's page id as `refers_to`. They are null if the referenced capture is missing
    from the archives. The page id is read from the metadata records.
    """
    page_ids = transform(
        "metadata", lambda record: record.fields[PAGE_ID_FIELD].try_cast("bigint")
    )
    pages = captures.filter("response IS NOT NULL").select(
        array_max(page_ids).alias("page_id"), "response.*"
    )
    pages = materialize_and_release_shuffle(pages, "captured-pages")
    payload_columns = [
        column for column in pages.columns if column.startswith("payload")
    ]
    is_revisit = col("record_type") == "revisit"
    originals = pages.filter(~is_revisit).selectExpr(
        "record_id AS holder", "page_id AS holder_page", *payload_columns
    )
    original_id = coalesce(when(is_revisit, col("refers_to")), "record_id").alias(
        "holder"
    )
    return lookup(
        pages.select("page_id", "target_uri", "record_type", original_id),
        originals,
        "holder",
        "left",
    ).select(
        "page_id",
        col("target_uri").alias("url"),
        "record_type",
        when(is_revisit, col("holder_page")).alias("refers_to"),
        *payload_columns,
    )
