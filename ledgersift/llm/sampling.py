"""Deterministic sampling of training data. Samples depend only on IDs, never on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from ledgersift.llm.columns import sanitize_text
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.ranking import top_n_per_group

_STRATUM_ROWS = 250


def assign_fold(n_folds: int) -> Column:
    """Return the fold index: the CRC-32 of ``doc_id`` cast to string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null IDs, non-binary values and IDs with conflicting labels."""
    valid_labels = labels.select("doc_id", col(column).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(col("label") == col("highest")).drop("highest")


def bounded_sample(df: DataFrame, limit: int, *group_by: str) -> DataFrame:
    """Sample at most ``limit`` rows per group from a narrow DataFrame with a ``doc_id`` column.

    IDs are hashed into strata with equal quotas. The quota is small enough for Spark to apply each stratum's
    limit before the shuffle, so no task receives an entire group.
    """
    n_strata = -(-limit // _STRATUM_ROWS)
    sample_hash = xxhash64(lit("sample"), "doc_id")
    bucketed = df.withColumns(
        {"_stratum": pmod(sample_hash, lit(n_strata)), "_lot": sample_hash}
    )
    return top_n_per_group(
        bucketed, [*group_by, "_stratum"], ["_lot"], limit // n_strata, "_place"
    ).select(df.columns)


def join_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join the sanitized document ``text`` to ``sample`` on ``doc_id``."""
    return lookup_join(
        documents.select("doc_id", "text"), sample, ["doc_id"]
    ).withColumn("text", sanitize_text())


def join_distinct_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Like ``join_texts``, but deduplicate on text and the non-ID columns of ``sample``, keeping the minimum ID."""
    digests = lookup_join(
        documents.select("doc_id", xxhash64("text").alias("_digest")),
        sample,
        ["doc_id"],
    )
    deduplicated = digests.groupBy(digests.drop("doc_id").columns).agg(
        F.min("doc_id").alias("doc_id")
    )
    return join_texts(documents, deduplicated.drop("_digest"))
