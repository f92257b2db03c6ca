"""Test forward-backward against brute-force enumeration, and the trained model on code-switched and held-out texts."""

import itertools

import numpy as np
import pytest

from ledgersift.llm import chain_crf, queries, tables
from ledgersift.llm.language_id import identify_languages, train_language_model
from tests.helpers import collect_row_counts
from tests.llm.corpus import SYLLABLES, documents, create_df, collect_by_doc_id, prose


@pytest.mark.parametrize("lane_steps", [2, 3, 64])
def test_marginals_match_brute_force_for_any_lane_size(monkeypatch, lane_steps):
    monkeypatch.setattr(chain_crf, "_LANE_STEPS", lane_steps)
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(13, 3))
    transitions = rng.normal(0, 2, (3, 3))
    chains = [range(7), range(7, 8), range(8, 13)]
    expected_marginals = np.zeros((13, 3))
    expected_counts = np.zeros((3, 3))
    for chain in chains:
        paths = np.array(list(itertools.product(range(3), repeat=len(chain))))
        weights = np.exp(
            [
                emissions[chain, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[chain, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    actual = chain_crf.forward_backward(
        emissions, np.isin(np.arange(13), [0, 7, 8]), transitions
    )
    assert actual.labels == pytest.approx(
        expected_marginals
    ) and actual.transitions == pytest.approx(expected_counts)


def test_segments_code_switched_text_at_language_boundaries(spark):
    languages = [*SYLLABLES] * 20
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    model = train_language_model(
        create_df(
            spark,
            [*rows, (98, prose(98), None), (99, None, "east")],
            tables.DOCUMENTS_SCHEMA,
        )
    )
    parts = [prose("a", 27, "north"), prose("b", 63, "south"), prose("c", 18, "east")]
    mixed_text = " ".join(parts)
    result_df = identify_languages(
        documents(spark, [mixed_text, parts[2].upper(), None, "", "12 ½ 😀 _"]), model
    )
    (lang, score, segments), uppercase_row, *rows_without_words = collect_by_doc_id(
        result_df, "lang_pred", "score", "segments"
    )
    assert [
        (segment["lang"], mixed_text[segment["start"] : segment["end"] + 1])
        for segment in segments
    ] == list(zip(SYLLABLES, parts))
    assert (lang, score) == (
        "south",
        pytest.approx(len(parts[1]) / len(mixed_text), abs=0.03),
    )
    assert uppercase_row[0] == "east"
    assert rows_without_words == [("und", 0, [])] * 3


def test_predicts_language_of_held_out_documents(spark, medium_ledger):
    predictions_df = queries.predicted_languages(spark, medium_ledger).filter(
        "held_out"
    )
    labelled_df = predictions_df.join(
        tables.read_documents(spark, medium_ledger), "doc_id"
    )
    match_counts = collect_row_counts(labelled_df.selectExpr("lang = lang_pred"))
    assert match_counts[(True,)] >= 0.99 * match_counts.total() > 200
