"""Test the FM-index against a linear scan, and decontamination against reference SQL and hand-computed results."""

import numpy as np
import pytest

from ledgersift.llm import decontamination, queries, tables
from ledgersift.llm.decontamination import find_contamination
from ledgersift.llm.fm_index import END, FMIndex, suffix_array
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    assert_equals_sql,
    documents,
    create_df,
    collect_by_doc_id,
    prose,
)


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 2), (63, 2), (64, 3), (500, 4), (500, 37)]
)
def test_fm_index_matches_linear_scan(size, alphabet):
    rng = np.random.default_rng(size)
    symbols = rng.integers(1, alphabet, size).tolist()
    terminated = [*symbols, END]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )

    patterns = [
        rng.integers(1, alphabet, length).tolist() for length in rng.integers(1, 6, 60)
    ]
    padded = np.array([[END] * (5 - len(pattern)) + pattern for pattern in patterns])
    assert sorted(
        zip(*FMIndex(np.array(symbols), alphabet, sample_step=7).find(padded))
    ) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(size)
        if symbols[start : start + len(pattern)] == pattern
    ]


def test_benchmark_overlap_matches_reference_sql_without_shuffle(spark, any_corpus):
    result_df = queries.benchmark_overlap(spark, any_corpus)
    assert_equals_sql(result_df, "benchmark_overlap", any_corpus)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 10, "block_bytes": 20}],
    ids=["at once", "in shards and blocks"],
)
def test_merges_overlapping_spans_within_document_boundaries(spark, sizes):
    benchmark_df = create_df(
        spark,
        [(10, "a b c d"), (9, "C, d; é"), (2, "solo"), (2, "solo"), (3, "...")],
        tables.BENCHMARK_SCHEMA,
    )
    texts = ["😀 x A-b c d é! y solo.", "x a b", "c d", "c d É", None]
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, window_words=3, **sizes
    )
    contaminated_row, *clean_rows = collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids", "removal_spans", "clean_text"
    )
    assert contaminated_row[:3] == (9, 6, ["10", "2", "9"])
    assert [tuple(span.values()) for span in contaminated_row[3]] == [
        (2, 7, 4, 13),
        (8, 9, 17, 21),
    ]
    assert contaminated_row[4] == "😀 x ! y ."
    assert [row[1:] for row in clean_rows] == [(0, [], [], text) for text in texts[1:]]


def test_benchmark_is_tokenized_only_on_executors(spark, monkeypatch):
    # This removes the word splitter on the driver only; tasks run in separate worker processes.
    monkeypatch.delattr(decontamination._ChunkWords, "of")
    texts = [prose(seed, 20) for seed in range(12)]
    benchmark_df = create_df(spark, [*enumerate(texts)] * 2, tables.BENCHMARK_SCHEMA)
    result_df = find_contamination(
        documents(spark, [*texts, prose("clean")]), benchmark_df, block_bytes=500
    )
    assert collect_by_doc_id(result_df, "n_hit", "item_ids") == [
        *[(20, [str(item_id)]) for item_id in range(12)],
        (0, []),
    ]
