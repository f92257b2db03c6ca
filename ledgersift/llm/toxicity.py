"""Toxicity scoring using the likelihood ratio of two character-level Kneser-Ney models, one per class.

Every n-gram of every labelled text is counted per class, and every word is scored. Both models back off to the same
lower orders, estimated from the pooled counts. Most rare words are skewed towards one class by chance, so each count's
class proportions are smoothed by empirical Bayes: the observed proportions gain weight with every text, starting with
the first. Scoring does not shuffle text. Training removes exact duplicates.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    least,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
)

from ledgersift import scratch
from ledgersift.llm import kneser_ney
from ledgersift.llm.blocks import read_block, write_blocks
from ledgersift.llm.chunks import TextChunk, to_binary_array, characters, concat_ranges
from ledgersift.llm.kneser_ney import N_SYMBOLS, context_of, truncate_ngrams
from ledgersift.llm.sampling import get_binary_labels, join_distinct_texts
from ledgersift.llm.tasks import Columns, map_batches, iter_text_chunks, map_text_chunks

ORDER = kneser_ney.MAX_ORDER

_CLASSES = ("ordinary", "toxic")
# The (ordinary, toxic) occurrence counts held out from each estimate of an n-gram's gain.
_LEAVE_ONE_OUT_COUNTS = {"gain": (0, 0), "ordinary_gain": (1, 0), "toxic_gain": (0, 1)}
# Uniform prior grid for an offensive n-gram's toxic share, as fractions of the interval from the base share to 1.
_TOXIC_SHARE_GRID = (np.arange(32) + 0.5) / 32
_CHUNK_BYTES = 1 << 21
_WORD_END = ord(" ")
_SCORES_SCHEMA = "log_ratio double, score double, predicted int"


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of the two class models, stored in a DataFrame of arbitrary size.

    Attributes:
        gains: one row per n-gram and context seen in training, with its ``gram`` and the ``gain`` it adds to a word's
            log ratio. An unseen n-gram falls back to its context's gain, which is the log ratio of the backoff weights.
    """

    gains: DataFrame
    slope: float = 0.0
    intercept: float = 0.0


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, block_rows: int = 1 << 20
) -> DataFrame:
    """Add ``log_ratio``, a calibrated ``score`` between 0 and 1, and ``predicted``, which is 1 if ``score >= 0.5``.

    The log ratio is the toxic minus the ordinary log-likelihood, averaged over words. Texts without words, including
    nulls, get a log ratio and score of zero. The model is written to the shared folder in blocks of about ``block_rows``
    rows, at 12 bytes per row. Log ratios are additive, so a task reads one block at a time for each chunk of texts.
    """
    blocks = write_blocks(
        model.gains, -(-model.gains.count() // block_rows), _gains_to_arrays
    )
    score_chunk = functools.partial(_score_texts, blocks, model.slope, model.intercept)
    return map_text_chunks(
        documents, score_chunk, _SCORES_SCHEMA, chunk_bytes=_CHUNK_BYTES
    )


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all documents where ``labels.toxic`` is 0 or 1. If a class is missing, scores fall back to the prior.

    Calibration uses leave-one-out estimates: each n-gram's own occurrence is excluded to simulate unseen text.
    """
    examples = join_distinct_texts(
        documents, get_binary_labels(labels, "toxic")
    ).select("label", "text")
    word_counts = _count_words(examples)
    gains = documents.sparkSession.range(0).selectExpr(
        "id AS gram", *[f"0F AS {name}" for name in _LEAVE_ONE_OUT_COUNTS]
    )
    if all(word_counts.metrics.values()):
        gains = _compute_likelihood_ratios(word_counts)
    ordinary_scores, toxic_scores = (
        score_toxicity(
            examples.filter(col("label") == label),
            ToxicityModel(gains.select("gram", gain.alias("gain"))),
        )
        for label, gain in enumerate(col(f"{name}_gain") for name in _CLASSES)
    )
    bins = (
        ordinary_scores.union(toxic_scores)
        .groupBy(F.round("log_ratio", 3), "label")
        .count()
    )
    calibration = _fit_platt_scaling(*np.array(sorted(bins.collect())).reshape(-1, 3).T)
    return ToxicityModel(gains.select("gram", "gain"), **calibration)


def _gains_to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("gram")
    return rows["gram"].to_numpy(), rows["gain"].to_numpy()


def _score_texts(
    blocks: Sequence[str], slope: float, intercept: float, texts: pa.Array
) -> Columns:
    """Score each text by summing its n-gram and context gains, averaging over words, and calibrating the result."""
    words, text_indices = _words(texts)
    ngrams, word_indices = _extract_word_ngrams(words.dictionary)
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    gains = np.zeros(len(unique_ngrams))
    for block_ngrams, block_gains in map(read_block, blocks):
        for keys in (unique_ngrams, context_of(unique_ngrams)):
            indices = np.minimum(
                np.searchsorted(block_ngrams, keys), len(block_ngrams) - 1
            )
            gains += np.where(block_ngrams[indices] == keys, block_gains[indices], 0)
    word_gains = np.bincount(word_indices, gains[inverse], len(words.dictionary))
    totals = np.bincount(
        text_indices, word_gains.take(words.indices.to_numpy()), len(texts)
    )
    n_words = np.bincount(text_indices, minlength=len(texts))
    log_ratios = totals / np.maximum(n_words, 1)
    scores = _sigmoid(slope * _dampen_ratios(log_ratios) + intercept) * (n_words > 0)
    return {
        "log_ratio": log_ratios,
        "score": scores,
        "predicted": (scores >= 0.5).astype(np.int32),
    }


@functools.cache
def _build_symbol_table() -> np.ndarray:
    """Map letters and digits to one lowercase byte each (by modulo beyond Latin-1), and the rest to ``_WORD_END``."""
    char_table = characters()
    folded = np.where(
        char_table.lower < N_SYMBOLS, char_table.lower, 128 + char_table.lower % 127
    )
    return np.where(
        char_table.is_letter | char_table.is_digit, folded, _WORD_END
    ).astype(np.uint8)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, each terminated by ``_WORD_END``, and each word's text index."""
    chunk = TextChunk.of_code_points(texts)
    symbols = _build_symbol_table().take(chunk.symbols)
    in_word = symbols != _WORD_END
    is_end = ~in_word & np.roll(in_word, 1)
    symbols = symbols.compress(in_word | is_end)
    words = to_binary_array(
        symbols, np.flatnonzero(np.append(True, symbols == _WORD_END))
    )
    return words.dictionary_encode(), chunk.owners(np.flatnonzero(is_end))


def _extract_word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, zero-padded at the start of its word, and that word's index."""
    lengths = pc.binary_length(words).to_numpy()
    content = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
    )[0].as_py()
    masks = np.array(
        [(1 << 8 * length) - 1 | 1 << 8 * ORDER for length in range(1, ORDER + 1)]
    )
    ngrams = kneser_ney.pack_ngrams(
        np.frombuffer(content, np.uint8), ORDER
    ) & masks.take(concat_ranges(0, lengths), mode="clip")
    return ngrams, np.repeat(np.arange(len(words)), lengths)


def _count_words(examples: DataFrame) -> scratch.MaterializedResult:
    """Compute each word's document frequency per class, with totals as metrics. Repeats in a text add no evidence."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words, text_indices = _words(chunk["text"])
            text_word_pairs = (
                pa.array(text_indices << 32 | words.indices.to_numpy())
                .unique()
                .to_numpy()
            )
            word_class_keys = (
                2 * (text_word_pairs & 0xFFFFFFFF)
                + chunk["label"].to_numpy()[text_word_pairs >> 32]
            )
            counts = np.bincount(word_class_keys, minlength=2 * len(words.dictionary))
            yield {
                "word": words.dictionary,
                "ordinary": counts[::2],
                "toxic": counts[1::2],
            }

    sums = {name: F.sum(name).alias(name) for name in _CLASSES}
    partial_counts = map_batches(
        examples, count_partition, "word binary, ordinary long, toxic long"
    )
    return scratch.spool(partial_counts.groupBy("word").agg(*sums.values()), **sums)


def _count_ngrams(word_counts: DataFrame) -> DataFrame:
    """Return each n-gram's count per class, and their sum as ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ngrams, word_indices = _extract_word_ngrams(batch["word"])
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            sums = {
                name: np.bincount(inverse, batch[name].to_numpy()[word_indices]).astype(
                    np.int64
                )
                for name in _CLASSES
            }
            yield {"gram": unique_ngrams, **sums}

    partial_counts = map_batches(
        word_counts, count_partition, "gram long, ordinary long, toxic long"
    )
    counts = scratch.spool(
        partial_counts.groupBy("gram").agg(
            *[F.sum(name).alias(name) for name in _CLASSES]
        )
    ).rows
    return counts.withColumn("count", col("ordinary") + col("toxic"))


def _compute_evidence(
    n_ordinary: np.ndarray, n_toxic: np.ndarray, base_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log Bayes factor for offensive versus neutral, and the expected toxic share if offensive.

    Neutral n-grams have a toxic share of ``base_share``. Lower shares are excluded, as no word cancels out an insult.
    """
    log_total = log_weighted = np.full(len(n_toxic), -np.inf)
    for share in base_share + (1 - base_share) * _TOXIC_SHARE_GRID:
        log_ratio = n_toxic * np.log(share / base_share) + n_ordinary * np.log(
            (1 - share) / (1 - base_share)
        )
        log_total = np.logaddexp(log_total, log_ratio)
        log_weighted = np.logaddexp(log_weighted, log_ratio + np.log(share))
    return log_total - np.log(len(_TOXIC_SHARE_GRID)), np.exp(log_weighted - log_total)


def _estimate_prior_log_odds(ngrams: DataFrame, base_share: float) -> float:
    """Estimate the prior log odds of an offensive n-gram by expectation-maximisation over distinct count pairs."""
    count_pairs = (
        ngrams.groupBy(*_CLASSES)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in _CLASSES])
    )
    n_ordinary, n_toxic, n_ngrams = (
        column.to_numpy() for column in count_pairs.columns
    )
    evidence = _compute_evidence(n_ordinary, n_toxic, base_share)[0]
    log_odds = 0.0
    while True:
        n_offensive = (n_ngrams * _sigmoid(evidence + log_odds)).sum()
        prev_log_odds = log_odds
        log_odds = float(np.log((n_offensive + 1) / (n_ngrams.sum() - n_offensive + 1)))
        if abs(log_odds - prev_log_odds) < 1e-6:
            return log_odds


def _with_toxic_shares(ngrams: DataFrame, base_share: float) -> DataFrame:
    """Return ``gram``, ``count`` and the smoothed toxic share for each estimate in ``_LEAVE_ONE_OUT_COUNTS``."""
    log_odds = _estimate_prior_log_odds(ngrams, base_share)

    def smooth_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            count_pairs, inverse = np.unique(
                np.column_stack([batch[name] for name in _CLASSES]),
                axis=0,
                return_inverse=True,
            )
            shares = {}
            for name, held_out in _LEAVE_ONE_OUT_COUNTS.items():
                evidence, share = _compute_evidence(
                    *np.maximum(count_pairs - held_out, 0).T, base_share
                )
                shares[f"{name}_share"] = (
                    base_share + _sigmoid(evidence + log_odds) * (share - base_share)
                )[inverse]
            yield {"gram": batch["gram"], "count": batch["count"], **shares}

    fields = [
        "gram long, count long",
        *[f"{name}_share double" for name in _LEAVE_ONE_OUT_COUNTS],
    ]
    return map_batches(ngrams, smooth_shares, ", ".join(fields))


def _sum_over_context(values: Column) -> Column:
    context_window = Window.partitionBy("context").orderBy("gram")
    return F.sum(values).over(
        context_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _apply_discounts(counts: Column, discounts: kneser_ney.Discounts) -> Column:
    return counts - lit([0.0, *discounts])[least(counts, lit(3))]


def _with_backoff(
    ngrams: DataFrame, pooled_counts: kneser_ney.NgramCounts, order: int
) -> DataFrame:
    """Add each observed n-gram's ``context`` and its lower-order backoff probability, ``lower``.

    Only adjacent orders are joined, so at most 256 rows share a join key.
    """
    ngrams = ngrams.withColumn("context", context_of(col("gram")))
    if order == 1:
        return ngrams.withColumn("lower", lit(1 / N_SYMBOLS))
    suffixes = _with_backoff(
        pooled_counts.rows.filter(col("order") == order - 1), pooled_counts, order - 1
    )
    discounted = _apply_discounts(col("count"), pooled_counts.discounts[order - 1])
    total = _sum_over_context(col("count"))
    probability = discounted / total + (
        1 - _sum_over_context(discounted) / total
    ) * col("lower")
    suffix_probs = suffixes.select(
        col("gram").alias("suffix"), probability.alias("lower")
    )
    return (
        ngrams.withColumn("suffix", truncate_ngrams(col("gram"), order - 1))
        .join(suffix_probs, "suffix")
        .drop("suffix")
    )


def _word_variant_probability(ngrams: DataFrame, n_words: int) -> Column:
    """Return the probability that a new word is a variant of known words with its ``context``, not a chance match."""
    symbol_counts = (
        ngrams.groupBy(truncate_ngrams(col("gram"), 1)).sum("count").collect()
    )
    counts = np.array([count for _, count in sorted(symbol_counts)], float)
    collision_prob = float(np.square(counts / counts.sum()).sum())
    context_length = sum(
        (col("context").bitwiseAND(255 << 8 * index) != 0).cast("int")
        for index in range(ORDER - 1)
    )
    return 1 / (1 + n_words * F.pow(collision_prob, context_length))


def _compute_likelihood_ratios(word_counts: scratch.MaterializedResult) -> DataFrame:
    """Fit both models and compute log ratios per n-gram and context for each estimate in ``_LEAVE_ONE_OUT_COUNTS``.

    Each discounted count is split between the classes by its toxic share. The toxic share of the backoff mass is
    interpolated between the context's share, weighted by the word variant probability, and the base share.
    """
    ngrams = _count_ngrams(word_counts.rows)
    base_share = word_counts.metrics["toxic"] / sum(word_counts.metrics.values())
    pooled_counts = kneser_ney.compute_adjusted_counts(ngrams, ORDER)
    count = col("count")
    discount = functools.partial(
        _apply_discounts, discounts=pooled_counts.discounts[ORDER]
    )
    terms = {
        "kept": discount(count),
        "toxic": discount(count) * col("gain_share"),
        "count": count,
    }
    ngram_stats = _with_backoff(
        _with_toxic_shares(ngrams, base_share), pooled_counts, ORDER
    ).select(
        "*",
        *[
            (_sum_over_context(term) - term).alias(f"other_{name}")
            for name, term in terms.items()
        ],
        (row_number().over(Window.partitionBy("context").orderBy("gram")) == 1).alias(
            "is_first"
        ),
        _word_variant_probability(ngrams, word_counts.row_count).alias("kinship"),
    )

    def compute_gain(
        remaining_count: Column, toxic_share: Column, is_seen: bool = True
    ) -> Column:
        discounted = discount(remaining_count)
        retained_mass = col("other_kept") + discounted
        toxic_mass = col("other_toxic") + discounted * toxic_share
        backoff_mass = col("other_count") + remaining_count - retained_mass
        backoff_share = base_share + col("kinship") * (
            try_divide(toxic_mass, retained_mass) - base_share
        )

        def log_odds(total: Column, toxic: Column, backoff: Column) -> Column:
            return log(toxic + backoff * backoff_share) - log(
                total - toxic + backoff * (1 - backoff_share)
            )

        symbol_log_odds = (
            log_odds(discounted, discounted * toxic_share, backoff_mass * col("lower"))
            if is_seen
            else log_odds(lit(0), lit(0), backoff_mass)
        )
        return when(
            col("other_count") + remaining_count > 0,
            symbol_log_odds - log_odds(retained_mass, toxic_mass, backoff_mass),
        ).otherwise(0)

    gains = {
        name: compute_gain(count - sum(held_out), col(f"{name}_share"))
        for name, held_out in _LEAVE_ONE_OUT_COUNTS.items()
    }
    log_ratios = ngram_stats.withColumns(
        {**gains, "unseen": compute_gain(count, col("gain_share"), is_seen=False)}
    )
    ngram_row = struct(
        "gram",
        *[(col(name) - col("unseen")).cast("float").alias(name) for name in gains],
    )
    context_row = struct(
        col("context").alias("gram"), *map(col("unseen").cast("float").alias, gains)
    )
    return scratch.spool(
        log_ratios.select(
            inline(array(ngram_row, when(col("is_first"), context_row)))
        ).dropna()
    ).rows


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> dict[str, float]:
    """Fit a logistic curve to binned log ratios by Newton's method, with Platt's smoothed targets."""
    n_toxic = counts @ labels
    n_ordinary = counts @ (1 - labels)
    if not n_toxic or not n_ordinary:
        return {"intercept": float(np.log((n_toxic + 0.5) / (n_ordinary + 1)))}
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.column_stack([_dampen_ratios(log_ratios), np.ones(len(log_ratios))])
    weights = np.zeros(2)
    ridge = 1e-4 * np.eye(2)
    for _ in range(100):
        fitted = _sigmoid(features @ weights)
        hessian = (features.T * (counts * fitted * (1 - fitted))) @ features + ridge
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (counts * (targets - fitted)) - ridge @ weights
        )
    return {"slope": float(weights[0]), "intercept": float(weights[1])}


def _dampen_ratios(log_ratios: np.ndarray) -> np.ndarray:
    """Apply an arcsinh transform so that extreme log ratios from very short texts do not dominate calibration."""
    return np.arcsinh(10 * log_ratios)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
