"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, PII masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and the benchmark.
All stages except the last preserve the columns of ``docs``. Every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgersift import scratch
from ledgersift.llm.columns import apply_preserving_columns
from ledgersift.llm.decontamination import find_contamination
from ledgersift.llm.piece_model import PieceModel
from ledgersift.llm.pii import find_personal_data, train_detector
from ledgersift.llm.quality_rules import apply_quality_rules, learn_quality_rules
from ledgersift.llm.simhash import drop_near_duplicates
from ledgersift.llm.tables import read_benchmark, read_documents, read_labels
from ledgersift.llm.tokenization import Tokenizer, encode_texts


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check or a learned rule, including null and empty texts."""
    rules = learn_quality_rules(docs, read_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, rules).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null text are kept.

    The entire document is dropped because the answer often appears next to the passage.
    """
    benchmark = read_benchmark(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter(col("n_hit") == 0)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind, and recount ``n_chars`` there. All rows stay."""
    weights = train_detector(docs)
    n_chars = when(size("spans") > 0, length("masked_text")).otherwise(col("n_chars"))

    def mask(df: DataFrame) -> DataFrame:
        return find_personal_data(df, weights).withColumns(
            {"text": col("masked_text"), "n_chars": n_chars}
        )

    return apply_preserving_columns(docs, mask, changed=("text", "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that the ids decode back to its text. Null text yields no tokens."""
    encoded_df = encode_texts(docs, Tokenizer(PieceModel.load()), verify=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trips"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory for the next stage."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = scratch.new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch.discarding_spools(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
