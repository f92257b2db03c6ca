"""Finds and masks personal data with a semi-Markov conditional random field, beside checked patterns.

Patterns find what has a fixed form. The model scores all segments, whatever their case, by their shape, words
and surroundings, and chooses boundaries and kinds together; it adds names, street addresses, dates of birth, national
ids, IBANs, secrets, IPv6 addresses and phone numbers without a country code. Detection is one scan without a
shuffle, with weights of a fixed 5 MB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ledgersift.llm import semi_crf
from ledgersift.llm.chunks import replace_spans
from ledgersift.llm.mixing import Adagrad, fit_by_parameter_mixing
from ledgersift.llm.pii_candidates import FEATURE_BITS, KINDS, Candidates
from ledgersift.llm.pii_examples import SyntheticExampleGenerator
from ledgersift.llm.pii_patterns import Span, pattern_spans
from ledgersift.llm.sampling import bounded_sample, join_texts
from ledgersift.llm.tasks import Columns, map_text_chunks

WEIGHTS_SHAPE = ((1 << FEATURE_BITS) + len(KINDS), len(KINDS))

_TRANSITION_ROWS = np.arange(len(KINDS)) + (1 << FEATURE_BITS)
_EXCERPTS_PER_DOCUMENT = 8
_EXCERPT_REACH = 40
_EXAMPLES_PER_STEP = 48
_STEPS_PER_EPOCH = 80
_CHUNK_BYTES = 1 << 18
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def train_detector(documents: DataFrame, max_documents: int = 2000) -> np.ndarray:
    """Train weights on synthetic entities inserted into excerpts from at most ``max_documents`` sampled documents.

    The excerpts provide examples of the corpus's non-PII text. If no document has an id, the weights are zero and
    only pattern matches are detected.
    """
    sample = join_texts(
        documents,
        bounded_sample(documents.select("doc_id").dropna(), max_documents).distinct(),
    )
    return fit_by_parameter_mixing(
        sample, train_epoch, WEIGHTS_SHAPE, rate=0.4, epochs=2
    )


def find_personal_data(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Detect PII in each document's full text and add ``pattern_spans``, ``spans`` and ``masked_text``.

    Spans are sorted by kind, in ``KINDS`` order, then by start. ``spans`` contains all ``pattern_spans`` plus any
    predicted entities they do not fully cover. ``masked_text`` replaces each span with a placeholder such as
    ``[EMAIL]``, merging overlapping spans. A null text has no spans and stays null.
    """
    weights_bc = documents.sparkSession.sparkContext.broadcast(weights)
    schema = f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}, masked_text string"
    annotated = map_text_chunks(
        documents,
        lambda texts: detect_pii_in_chunk(texts, weights_bc.value),
        schema,
        chunk_bytes=_CHUNK_BYTES,
    )
    return annotated.withColumn("masked_text", coalesce("masked_text", "text"))


def detect_pii_in_chunk(texts: pa.Array, weights: np.ndarray) -> Columns:
    """Return the ``find_personal_data`` columns for one chunk. ``masked_text`` is null for texts with no spans."""
    strings = texts.to_pylist()
    candidates = Candidates(texts)
    matches = [pattern_spans(text) for text in strings]
    transitions = weights[_TRANSITION_ROWS]
    viable_candidates = []
    for block in candidates.blocks(matches):
        scores = block.scores(weights)
        viable = np.unique(semi_crf.find_viable_entities(scores, transitions)[0])
        viable_candidates.append(
            (block.firsts[viable], block.lasts[viable], scores[viable])
        )
    firsts, lasts, scores = map(np.concatenate, zip(*viable_candidates))
    segments = candidates.segments(firsts, lasts)
    entities: list[list[Span]] = [[] for _ in strings]
    for segment, kind in semi_crf.decode_best_labelling(segments, scores, transitions):
        entities[segments.texts[segment]].append(
            candidates.span(firsts[segment], lasts[segment], kind)
        )
    spans = [_merge_spans(*span_lists) for span_lists in zip(matches, entities)]
    masked = [
        (
            replace_spans(
                text,
                [(start, end, f"[{kind.upper()}]") for kind, start, end in doc_spans],
            )
            if doc_spans
            else None
        )
        for text, doc_spans in zip(strings, spans)
    ]
    return {"pattern_spans": matches, "spans": spans, "masked_text": masked}


def train_epoch(
    learner: Adagrad, batches: Iterator[pa.RecordBatch], random: np.random.Generator
) -> None:
    """Train for one epoch, maximizing the conditional likelihood of synthetic entities and nearby pattern matches."""
    excerpts = [
        excerpt
        for batch in batches
        for text in batch["text"]
        for excerpt in _excerpts(text.as_py(), random)
    ]
    generator = SyntheticExampleGenerator(excerpts, int(random.integers(1 << 32)))
    for _ in range(_STEPS_PER_EPOCH):
        texts, synthetic_spans = zip(
            *[generator.example() for _ in range(_EXAMPLES_PER_STEP)]
        )
        candidates, matches = Candidates(pa.array(texts)), [
            pattern_spans(text) for text in texts
        ]
        (block,) = candidates.blocks(matches, block_tokens=sum(map(len, texts)))
        segments = candidates.segments(block.firsts, block.lasts)
        kinds = candidates.kinds_by(
            block,
            [_merge_spans(*span_lists) for span_lists in zip(synthetic_spans, matches)],
        )
        labels = (kinds[:, None] == np.arange(len(KINDS))).astype(float)
        left = np.flatnonzero(kinds >= 0)[:-1]
        right = np.flatnonzero(kinds >= 0)[1:]
        is_adjacent = (segments.texts[left] == segments.texts[right]) & (
            segments.ends[left] == segments.firsts[right]
        )

        scores = block.scores(learner.weights)
        transitions = learner.weights[_TRANSITION_ROWS]
        expected, expected_transitions = semi_crf.compute_marginals(
            segments, scores, transitions
        )
        for rows, cases in block.factors:
            gradients = np.column_stack(
                [
                    np.bincount(cases, errors, rows.shape[1])
                    for errors in (labels - expected).T
                ]
            )
            learner.step(rows.ravel(), np.tile(gradients, (len(rows), 1)))
        learner.step(
            _TRANSITION_ROWS,
            labels[left[is_adjacent]].T @ labels[right[is_adjacent]]
            - expected_transitions,
        )


def _excerpts(text: str, random: np.random.Generator) -> Iterator[tuple[str, str]]:
    """Yield a few words of left and right context around randomly chosen spaces in the text."""
    for offset in random.integers(len(text) + 1, size=_EXCERPTS_PER_DOCUMENT):
        boundary = text.rfind(" ", 0, offset) + 1
        before = text[max(boundary - _EXCERPT_REACH, 0) : boundary]
        after = text[boundary : boundary + _EXCERPT_REACH]
        yield before.split(" ", boundary > _EXCERPT_REACH)[-1].strip(), after.rsplit(
            " ", 1
        )[0]


def _merge_spans(base_spans: list[Span], extra_spans: list[Span]) -> list[Span]:
    """Add any extra spans not fully covered by the base spans, and sort the merged list by kind and start."""
    if not extra_spans:
        return base_spans
    is_covered = np.zeros(max(span.end for span in extra_spans), bool)
    for span in base_spans:
        is_covered[span.start : span.end] = True
    new_spans = [
        span for span in extra_spans if not is_covered[span.start : span.end].all()
    ]
    return sorted(
        [*base_spans, *new_spans],
        key=lambda span: (KINDS.index(span.kind), span.start, span.end),
    )
