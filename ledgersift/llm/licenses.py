"""Detect licence notices using an ordered table of signatures, in a single scan without a shuffle.

One Aho-Corasick pass finds the keywords in a text, and only the rules for those keywords are evaluated. Detections
contained in a longer one are dropped, and remaining overlaps are resolved by priority. Rules match on words only,
so punctuation, line wrapping and comment markers are ignored.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any, NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.chunks import WORD_BYTE_TABLE
from ledgersift.llm.tasks import Columns, map_text_chunks

# Phrases that are always reported, regardless of which signatures match the surrounding text.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Rule tiers in descending priority, mapped to the confidence that a detection is a licence notice.
CONFIDENCE = {
    "denial": 0.0,
    "tag": 0.99,
    "wording": 0.95,
    "name": 0.85,
    "family": 0.6,
    "hint": 0.4,
}

_RESULT_FIELDS = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "array<string>",
    "labels": "array<string>",
    "detections": "array<struct<label: string, tier: string, first_word: long, end_word: long>>",
    "score": "double",
}


class Signature(NamedTuple):
    """A regular expression over words, evaluated only on texts that contain one of its keywords."""

    tier: str
    label: str
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A matched word range with an exclusive end. A lower ``rank`` means a higher-priority rule."""

    first_word: int
    end_word: int
    rank: int


def read_signatures(
    path: Path = Path(__file__).with_name("license_signatures.txt"),
) -> list[Signature]:
    """Parse a signature file. See the bundled ``license_signatures.txt`` for the format."""
    signatures, keywords = [], ()
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("@"):
            keywords = tuple(keyword.strip() for keyword in line[1:].split(","))
        elif line and not line.startswith("#"):
            tier, label, pattern = line.split(maxsplit=2)
            pattern = pattern.replace(" ?~", "( ~|v?)").replace(
                "~", "(version |ver |v ?)?"
            )
            signatures.append(Signature(tier, label, keywords, pattern))
    return signatures


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Scan each document's full text and add licence detection columns. Word indices are zero-based.

    ``n_words``: the number of runs of ASCII letters, digits and non-ASCII characters.
    ``n_base``, ``first_word``, ``last_word``: the number of ``BASE_PHRASES`` matches, and their minimum and
    maximum start index (null if there are none).
    ``base_labels``, ``labels``: the sorted, distinct labels of those phrases, and their union with all detection labels.
    ``detections``: the signature matches left after overlap resolution, ordered by position.
    ``score``: the probability that at least one label is correct; 0 for texts without labels, including null texts.
    """
    scanner = LicenseScanner(read_signatures() if signatures is None else signatures)
    broadcast_scanner = documents.sparkSession.sparkContext.broadcast(scanner)

    def scan_chunk(texts: pa.Array) -> Columns:
        reports = [
            broadcast_scanner.value.report(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {name: [report[name] for report in reports] for name in _RESULT_FIELDS}

    return map_text_chunks(
        documents, scan_chunk, ", ".join(map(" ".join, _RESULT_FIELDS.items()))
    )


class LicenseScanner:
    """Compiled signatures sorted by priority, with an Aho-Corasick keyword prefilter."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = sorted(
            signatures, key=lambda signature: list(CONFIDENCE).index(signature.tier)
        )
        self._patterns = [
            _compile_whole_word_pattern(signature.pattern)
            for signature in self._signatures
        ]
        self._base_patterns = {
            phrase: _compile_whole_word_pattern(phrase) for phrase in BASE_PHRASES
        }
        self._ranks_by_keyword = defaultdict(
            list, {phrase: [] for phrase in BASE_PHRASES}
        )
        for rank, signature in enumerate(self._signatures):
            for keyword in signature.keywords:
                self._ranks_by_keyword[keyword].append(rank)
        self._keywords = ahocorasick.Automaton()
        for keyword in self._ranks_by_keyword:
            self._keywords.add_word(f" {keyword} ", keyword)
        self._keywords.make_automaton()

    def report(self, text: bytes) -> dict[str, Any]:
        """Return the ``scan_licenses`` column values for one UTF-8 encoded text."""
        words = text.translate(WORD_BYTE_TABLE).split()
        normalized_text = b" ".join([b"", *words, b""]).decode()
        keywords = {keyword for _, keyword in self._keywords.iter(normalized_text)}
        phrases = keywords & BASE_PHRASES.keys()
        starts = [
            start
            for phrase in phrases
            for start, _ in _find_word_ranges(
                self._base_patterns[phrase], normalized_text
            )
        ]
        ranks = {
            rank for keyword in keywords for rank in self._ranks_by_keyword[keyword]
        }
        matches = [
            Detection(*span, rank)
            for rank in ranks
            for span in _find_word_ranges(self._patterns[rank], normalized_text)
        ]
        detections = [
            (signature.label, signature.tier, start, end)
            for start, end, rank in resolve_overlaps(matches)
            if (signature := self._signatures[rank]).tier != "denial"
        ]
        confidence = {BASE_PHRASES[phrase]: CONFIDENCE["hint"] for phrase in phrases}
        for label, tier, _, _ in detections:
            confidence[label] = max(confidence.get(label, 0), CONFIDENCE[tier])
        return {
            "n_words": len(words),
            "n_base": len(starts),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": sorted(BASE_PHRASES[phrase] for phrase in phrases),
            "labels": sorted(confidence),
            "detections": detections,
            "score": 1.0
            - math.prod(1 - probability for probability in sorted(confidence.values())),
        }


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop detections contained in another, then those that overlap a selected detection of higher priority."""
    outermost, max_end = [], 0
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.end_word, d.rank)
    ):
        if detection.end_word > max_end:
            outermost.append(detection)
            max_end = detection.end_word
    selected, covered_indices = [], set()
    for detection in sorted(outermost, key=lambda d: d.rank):
        word_indices = range(detection.first_word, detection.end_word)
        if covered_indices.isdisjoint(word_indices):
            selected.append(detection)
            covered_indices.update(word_indices)
    return sorted(selected)


def _compile_whole_word_pattern(pattern: str) -> re.Pattern:
    return re.compile(f" (?:{pattern})(?= )")


def _find_word_ranges(
    pattern: re.Pattern, normalized_text: str
) -> Iterator[tuple[int, int]]:
    """Yield the word range of each match. The text must have exactly one space before each word."""
    first_word, previous_start = 0, 0
    for match in pattern.finditer(normalized_text):
        first_word = first_word + normalized_text.count(
            " ", previous_start, match.start()
        )
        previous_start = match.start()
        yield first_word, first_word + match[0].count(" ")
