"""Word-level language identification for mixed-language text, using a linear-chain conditional random field (CRF).

Word features are affixes, character n-grams and lexicon membership. Learned transition weights use neighbouring
words to disambiguate words that could belong to several languages. Documents have only one label each, so training
splices runs of words from different documents into synthetic code-switched sequences.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, sort_array, xxhash64

from ledgersift import scratch
from ledgersift.llm.chain_crf import forward_backward
from ledgersift.llm.chunks import (
    TextChunk,
    SliceHasher,
    characters,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from ledgersift.llm.mixing import (
    Adagrad,
    hash_features,
    fit_by_parameter_mixing,
    sum_feature_weights,
)
from ledgersift.llm.sampling import bounded_sample, join_texts
from ledgersift.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    iter_text_chunks,
    map_text_chunks,
)
from ledgersift.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GRAM_LENGTHS = (1, 2, 3)
_MEAN_RUN_WORDS = 20
_RUNS_PER_STEP = 64
_STEPS_PER_CHUNK = 20
_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start: long, end: long>>"


class Lexicon(NamedTuple):
    """Hashes of each language's most frequent words, each paired with a hash of the languages it is frequent in."""

    words: pa.Array
    listings: pa.Array


class LanguageModel(NamedTuple):
    """A trained CRF. ``weights`` has a 256 KB column per language: hashed feature weights, then transition weights."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray


def train_language_model(
    documents: DataFrame, documents_per_language: int = 1000, lexicon_words: int = 500
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling at most ``documents_per_language`` documents for each language.

    Rows with a null id or language are skipped. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.select("doc_id", col("lang").cast("string")).dropna()
    sampled = bounded_sample(labelled, documents_per_language, "lang")
    examples = scratch.spool(join_texts(documents, sampled)).rows
    languages = sorted(
        row.lang
        for row in examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    lexicon = _build_lexicon(examples, lexicon_words)
    shape = ((1 << _FEATURE_BITS) + len(languages), len(languages))
    epoch_fn = functools.partial(_train_on_spliced_runs, languages, lexicon)
    return LanguageModel(
        languages,
        lexicon,
        fit_by_parameter_mixing(examples, epoch_fn, shape, rate=0.15, epochs=2),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments``, computed from all words (runs of letters) in each text.

    ``lang_pred`` is the language with the highest expected share of the letters, with ties broken by name, and
    ``score`` is that share. ``segments`` are spans of words with the same most likely language, as code point offsets.
    Null texts and texts without letters get ``und``, 0 and no segments, as do all texts if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    # Memory usage scales with words times languages.
    chunk_bytes = CHUNK_BYTES * 8 // max(len(model.languages), 8)
    return map_text_chunks(
        documents,
        lambda texts: _identify_chunk_languages(texts, broadcast_model.value),
        _RESULT_SCHEMA,
        chunk_bytes=chunk_bytes,
    )


class _ChunkWords:
    """The words in a chunk of texts. ``firsts[i]`` is the index of the first word of text ``i``."""

    def __init__(self, texts: pa.Array) -> None:
        self.chunk = TextChunk.of_code_points(texts)
        self.starts, self.ends = find_runs(
            characters().is_letter.take(self.chunk.symbols)
        )
        self.firsts = np.searchsorted(self.starts, self.chunk.bounds)
        self.owners = self.chunk.owners(self.starts)
        self.hash = SliceHasher(characters().lower.take(self.chunk.symbols))


class _WordFeatures:
    """Hashed features for the selected words, computed once per distinct word."""

    def __init__(
        self, words: _ChunkWords, word_indices: np.ndarray | slice, lexicon: Lexicon
    ) -> None:
        starts, ends = words.starts[word_indices], words.ends[word_indices]
        encoded = pa.array(words.hash(starts, ends).view(np.int64)).dictionary_encode()
        self._spellings = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[self._spellings] = np.arange(len(starts))
        starts, ends = starts[unique_indices], ends[unique_indices]
        self._lengths = ends - starts

        language_set_hashes = (
            lexicon.listings.take(pc.index_in(encoded.dictionary, lexicon.words))
            .fill_null(0)
            .to_numpy()
        )
        prefixes = [
            words.hash(starts, np.minimum(starts + size, ends))
            for size in _AFFIX_LENGTHS
        ]
        suffixes = [
            words.hash(np.maximum(ends - size, starts), ends) for size in _AFFIX_LENGTHS
        ]
        self._per_word = hash_features(
            [language_set_hashes, *prefixes, *suffixes], _FEATURE_BITS
        )
        letter_positions = concat_ranges(starts, self._lengths)
        word_ends = np.repeat(ends, self._lengths)
        grams = [
            words.hash(letter_positions, np.minimum(letter_positions + size, word_ends))
            for size in _GRAM_LENGTHS
        ]
        self._per_letter = hash_features(
            grams, _FEATURE_BITS, first_template=len(self._per_word)
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return a score per word and language."""
        ngram_scores = np.add.reduceat(
            sum_feature_weights(weights, self._per_letter),
            lengths_to_offsets(self._lengths)[:-1],
        )
        return (sum_feature_weights(weights, self._per_word) + ngram_scores).take(
            self._spellings, axis=0
        )

    def learn(self, learner: Adagrad, errors: np.ndarray) -> None:
        """Update each word's feature weights, using its row of ``errors`` as the gradient."""
        word_gradients = np.column_stack(
            [np.bincount(self._spellings, column) for column in errors.T]
        )
        letter_gradients = np.repeat(word_gradients, self._lengths, axis=0)
        for feature_indices, gradients in (
            (self._per_word, word_gradients),
            (self._per_letter, letter_gradients),
        ):
            learner.step(
                feature_indices.ravel(), np.tile(gradients, (len(feature_indices), 1))
            )


def _build_lexicon(examples: DataFrame, words_per_language: int) -> Lexicon:
    def extract_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = _ChunkWords(chunk["text"])
            hashes = words.hash(words.starts, words.ends).view(np.int64)
            yield {"lang": chunk["lang"].take(words.owners), "word": hashes}

    counts = (
        map_batches(examples, extract_word_hashes, "lang string, word long")
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_n_per_group(
        counts, ["lang"], [desc("count"), "word"], words_per_language, "rank"
    )
    lexicon_table = (
        top_words.groupBy("word")
        .agg(xxhash64(sort_array(collect_list("lang"))).alias("listing"))
        .toArrow()
    )
    return Lexicon(
        lexicon_table["word"].combine_chunks(),
        lexicon_table["listing"].combine_chunks(),
    )


def _train_on_spliced_runs(
    languages: list[str],
    lexicon: Lexicon,
    learner: Adagrad,
    batches: Iterator[pa.RecordBatch],
    random: np.random.Generator,
) -> None:
    """Run gradient ascent on the conditional likelihood of sequences spliced from randomly sampled runs of words."""
    transition_rows = np.arange(len(languages)) + (1 << _FEATURE_BITS)
    for chunk in iter_text_chunks(batches):
        words = _ChunkWords(chunk["text"])
        labels = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
        non_empty_indices = np.flatnonzero(np.diff(words.firsts))
        for _ in range(_STEPS_PER_CHUNK if len(non_empty_indices) else 0):
            text_indices = random.choice(non_empty_indices, _RUNS_PER_STEP)
            text_ends = words.firsts[text_indices + 1]
            run_starts = random.integers(words.firsts[text_indices], text_ends)
            run_lengths = np.minimum(
                random.geometric(1 / _MEAN_RUN_WORDS, len(text_indices)),
                text_ends - run_starts,
            )
            features = _WordFeatures(
                words, concat_ranges(run_starts, run_lengths), lexicon
            )
            targets = np.eye(len(languages))[
                np.repeat(labels[text_indices], run_lengths)
            ]
            is_sequence_start = np.arange(len(targets)) == 0
            expected = forward_backward(
                features.scores(learner.weights),
                is_sequence_start,
                learner.weights[transition_rows],
            )
            features.learn(learner, targets - expected.labels)
            learner.step(
                transition_rows, targets[:-1].T @ targets[1:] - expected.transitions
            )


def _identify_chunk_languages(texts: pa.Array, model: LanguageModel) -> Columns:
    words = _ChunkWords(texts)
    if not model.languages or not len(words.starts):
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": [0.0] * len(texts),
            "segments": [[]] * len(texts),
        }
    is_sequence_start = np.diff(words.owners, prepend=-1) > 0
    scores = _WordFeatures(words, slice(None), model.lexicon).scores(model.weights)
    marginals = forward_backward(
        scores, is_sequence_start, model.weights[1 << _FEATURE_BITS :]
    ).labels

    word_lengths = words.ends - words.starts
    language_names = pa.array([*model.languages, UNDETERMINED])
    letter_counts = np.array(
        [
            np.bincount(words.owners, column * word_lengths, len(texts))
            for column in marginals.T
        ]
    )
    labels = marginals.argmax(axis=1)
    first_words = np.flatnonzero(is_sequence_start | (np.diff(labels, prepend=-1) != 0))
    last_words = np.append(first_words[1:], len(labels)) - 1
    text_offsets = words.chunk.bounds[words.owners[first_words]]
    segments = pa.StructArray.from_arrays(
        [
            language_names.take(labels[first_words]),
            words.starts[first_words] - text_offsets,
            words.ends[last_words] - text_offsets,
        ],
        ["lang", "start", "end"],
    )
    return {
        "lang_pred": language_names.take(
            np.where(
                np.diff(words.firsts) > 0,
                letter_counts.argmax(axis=0),
                len(model.languages),
            )
        ),
        "score": (
            letter_counts.max(axis=0) / np.maximum(letter_counts.sum(axis=0), 1)
        ).round(6),
        "segments": pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.firsts).astype(np.int32), segments
        ),
    }
