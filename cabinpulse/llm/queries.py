"""Queries that run the operators with their production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cabinpulse.llm.decontamination import find_contamination
from cabinpulse.llm.line_dedup import build_line_dedup_report
from cabinpulse.llm.packing import plan_packing
from cabinpulse.llm.personal_data import PII_KINDS, find_personal_data
from cabinpulse.llm.quality import quality_report
from cabinpulse.llm.simhash import near_duplicate_groups
from cabinpulse.llm.substring_dedup import remove_repeated_passages
from cabinpulse.llm.token_matrices import pack_token_ids, write_matrices
from cabinpulse.llm.wrappers import extract_main_text
from cabinpulse.scratch import new_scratch_path
from cabinpulse.sizing import spread
from cabinpulse.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that differ from an earlier line by at most two characters or one word in twenty."""
    return build_line_dedup_report(read_documents(spark, data_dir))


def token_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token id matrices, and return the stored sequences with a checksum of their ids."""
    output_path = output_dir or new_scratch_path(spark, "token-matrices")
    sequences = write_matrices(
        pack_token_ids(read_documents(spark, data_dir)), output_path
    )
    return sequences.withColumn("ids_crc32", crc32("input_ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, and all spans, including learned ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    base_kinds = [kind.name for kind in PII_KINDS[:-1]]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ],
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, removed lines and cleaned text."""
    return quality_report(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and ranges, and a digest of the rest."""
    report = remove_repeated_passages(read_documents(spark, data_dir))
    return report.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each chunk of ``docs`` in 1,024-token sequences, with a checksum instead of its ids."""
    return plan_packing(docs).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for the whole corpus."""
    return packing_plan(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, spans and a digest of the matched item ids."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return texts.withColumn("n_chars", length("text").cast("long"))
