"""Readers for the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents (see ``DOCUMENTS_SCHEMA``)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human-annotated 0/1 labels for a subset of the documents (see ``LABELS_SCHEMA``)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training (see ``BENCHMARK_SCHEMA``)."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
