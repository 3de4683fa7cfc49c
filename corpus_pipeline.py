"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except
the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.llm.decontamination import drop_contaminated
from cabinpulse.llm.line_dedup import drop_duplicate_lines
from cabinpulse.llm.quality import filter_by_quality
from cabinpulse.llm.queries import packing_plan, read_documents
from cabinpulse.llm.simhash import drop_near_duplicates
from cabinpulse.scratch import staged, staging
from cabinpulse.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are too short, too repetitive or lose too much text."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop any documents left empty.

    A near-duplicate differs from an earlier line by at most two characters or one word in twenty.
    """
    return drop_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 1,024 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with staging(spark) as materialise:
        for _, apply_filter in filter_stages:
            docs = materialise(apply_filter(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir))
