"""Queries that run each operator on its full input table. Each query takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2, size, sort_array

from lakeloom.frames import create_local_df
from lakeloom.llm.decontamination import find_contamination
from lakeloom.llm.language_id import fit_language_centroids, identify_languages
from lakeloom.llm.lm_scoring import score_documents, train_ngram_model
from lakeloom.llm.packing import pack_into_batches
from lakeloom.llm.quality_classifier import fit_quality_model, score_quality
from lakeloom.llm.quality_rules import REPORTED_COUNTS, apply_quality_rules
from lakeloom.llm.repeated_passages import remove_repeated_passages
from lakeloom.llm.simhash import find_near_duplicate_groups
from lakeloom.llm.tables import read_table
from lakeloom.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from lakeloom.llm.warc_captures import assemble_captures, extract_captured_pages
from lakeloom.llm.warc_reader import read_records
from lakeloom.llm.warc_writer import write_archives
from lakeloom.session import scratch_folder

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
GOOD_QUALITY_SCORE = 0.3


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from centroids fitted on a 75% split, flagging low-confidence predictions."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(
        docs, fit_language_centroids(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out,
        expr("nearest AS lang_pred"),
        expr("cosine AS score"),
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training with 80% of the positive examples in `labels`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    trusted = (
        read_table(spark, data_dir, "labels").filter(~held_out).filter("quality = 1")
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, fit_quality_model(docs, trusted)).select(
        "doc_id", held_out, "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    scores = score_documents(docs, train_ngram_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out, *scores.columns[1:])


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into training sequences and assign each a bucket, batch and slot."""
    return pack_into_batches(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in the shared scratch folder, read them back and return each capture's metadata."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    pages = extract_captured_pages(
        assemble_captures(read_records(spark, archive_dir).drop("payload"))
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication counts and a SHA-256 digest of the remaining bytes."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality rule results, using `source` as the host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *REPORTED_COUNTS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_chars",
        "depleted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
