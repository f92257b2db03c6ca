"""Shared fixtures for the tokenizer and the edge-case corpus."""

import pytest

from ledgersift.llm.piece_model import PieceModel
from ledgersift.llm.tokenization import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, build_document_rows, prose, write_corpus


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer(PieceModel.load())


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    benchmark_text = prose("item", 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(12)),
        f"é😀 {benchmark_text.upper()} and once more: {benchmark_text[:90]}",
        "CC-BY-NC, cc by nc; UNDER the\nMIT license. Apache License, Version 2.0 but not cc by ncx or écc by nc",
    ]
    labels = [
        (doc_id, [1, 0, None][doc_id % 3], [0, 1, None][doc_id % 3])
        for doc_id in range(40)
    ]
    benchmark = [
        (9, benchmark_text),
        (10, benchmark_text),
        (2, "Two, WORDS"),
        (3, ""),
        (4, None),
        (5, "again " * 12),
        (None, "one"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), build_document_rows(texts), labels, benchmark
    )


@pytest.fixture(params=["sample", "awkward"])
def any_corpus(request, small_ledger, awkward_corpus):
    return small_ledger if request.param == "sample" else awkward_corpus
