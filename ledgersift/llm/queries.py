"""Predefined queries over a corpus directory. Each takes ``(spark, data_dir)`` and processes all of ``documents``.

Each query runs one operator with its default parameters and reports on every document, with hashes instead of text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    inline,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgersift import scratch
from ledgersift.llm.decontamination import find_contamination
from ledgersift.llm.language_id import identify_languages, train_language_model
from ledgersift.llm.licenses import scan_licenses
from ledgersift.llm.perplexity import (
    score_documents,
    train_model,
    apply_perplexity_thresholds,
)
from ledgersift.llm.piece_model import PieceModel
from ledgersift.llm.pii import find_personal_data, train_detector
from ledgersift.llm.pii_patterns import PATTERN_KINDS, Span
from ledgersift.llm.quality_rules import apply_quality_rules, learn_quality_rules
from ledgersift.llm.sampling import get_binary_labels, join_distinct_texts, assign_fold
from ledgersift.llm.simhash import find_near_duplicate_groups
from ledgersift.llm.tables import read_benchmark, read_documents, read_labels
from ledgersift.llm.tokenization import Tokenizer, encode_texts
from ledgersift.llm.toxicity import score_toxicity, train_toxicity
from ledgersift.llm.training_order import write_training_shards


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels, and return each document's statistics and whether it is kept."""
    documents = read_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        documents, learn_quality_rules(documents, read_labels(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on those labelled good, and keep the best 90% per language."""
    documents = read_documents(spark, data_dir)
    labels = get_binary_labels(read_labels(spark, data_dir), "quality")
    model = train_model(
        join_distinct_texts(
            documents, labels.filter(col("label") == 1).select("doc_id")
        )
    )
    return apply_perplexity_thresholds(score_documents(documents, model))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts, a hash of the matches, and all spans as ``kind:start:end``."""

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, data_dir)
    return find_personal_data(documents, train_detector(documents)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(_format_spans("pattern_spans", *Span._fields), 256).alias("base_sha256"),
        _format_spans("spans", *Span._fields),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip to the original text."""
    encoded = encode_texts(
        read_documents(spark, data_dir), Tokenizer(PieceModel.load()), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trips")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping word count, matched items and removal spans."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_format_list("item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans("removal_spans", "first_word", "end_word"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One of five folds is ``held_out``: its labels are excluded from training."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = train_toxicity(documents, read_labels(spark, data_dir).filter(~held_out))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is ``held_out`` and excluded from training."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold(4) == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    segments = _format_spans("segments", "lang", "start", "end")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", segments
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of the base phrase matches."""
    labels = [_format_list(name).alias(name) for name in ("base_labels", "labels")]
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *labels, "score"
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards to shared scratch storage, and return each sequence's location and checksum."""
    output_dir = scratch.new_scratch_path(spark, "token-shards")
    layout, manifest = write_training_shards(
        read_documents(spark, data_dir), Tokenizer(PieceModel.load()), output_dir
    )
    byte_offset = (col("slot") % layout.shard_sequences * layout.stride).alias(
        "byte_offset"
    )
    sequences = manifest.select("shard", "file", inline("sequences"))
    return sequences.select(
        "slot", "sequence", "shard", "file", byte_offset, "n_tokens", "checksum"
    )


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference SQL that defines a query's exact columns from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _format_list(values: Column | str) -> Column:
    return array_join(values, ",")


def _format_spans(column: str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return _format_list(
        transform(
            column, lambda span: concat_ws(":", *[span[field] for field in fields])
        )
    ).alias(column)
