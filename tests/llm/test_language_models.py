"""Test Kneser-Ney scores against a reference implementation, and perplexity and toxicity filters against labels."""

import dataclasses
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgersift.llm import kneser_ney, perplexity, queries, tables
from ledgersift.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import get_executed_plan, collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_by_doc_id,
    prose,
)


def extract_ngrams(text, order):
    symbols = perplexity.BEGIN * (order - 1) + (text or "").encode() + perplexity.END
    return [symbols[start : start + order] for start in range(len(symbols) - order + 1)]


def build_reference_model(texts, order):
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(order, 0, -1):
        count_of_counts = Counter(counts.values())
        discounts[length] = (
            0,
            *kneser_ney.estimate_discounts(
                [count_of_counts[count] for count in (1, 2, 3, 4)]
            ),
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (next_counts := counts_by_context[ngram[:-1]]):
            return backoff_prob
        discount = discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discounted_mass = sum(
            discount[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (count - discount[min(count, 3)] + discounted_mass * backoff_prob) / sum(
            next_counts.values()
        )

    return probability


def test_discounts_match_hand_computed_values():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts([5, 0, 0, 0])
        == kneser_ney.estimate_discounts([100, 1, 50, 1])
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order", [1, 5, 7])
def test_sharded_scores_match_reference_model(spark, order):
    train_texts = [*map(prose, range(30)), None]
    texts = [prose(1), prose("unseen"), prose(1, lang="east"), *EDGE_CASE_TEXTS]
    model = perplexity.train_model(documents(spark, train_texts), order)
    scores = perplexity.score_documents(
        documents(spark, texts), model, block_bytes=40_000
    )
    probability = build_reference_model(train_texts, order)
    expected = []
    for counts in (Counter(extract_ngrams(text, order)) for text in texts):
        expected.append(
            sum(
                -math.log2(probability(ngram)) * count
                for ngram, count in counts.items()
            )
            / counts.total()
        )
    assert collect_by_doc_id(scores, "bits_per_byte") == pytest.approx(
        expected, abs=1e-4
    )

    full_model = kneser_ney.PartialModel(model.table.toArrow())
    for history in (prose(1)[:20].encode(), b"never seen \xc3"):
        last_ngram = kneser_ney.pack_ngrams(
            np.frombuffer(history + b"\0", np.uint8), order
        )[-1]
        assert full_model.probabilities(
            last_ngram + np.arange(256), order
        ).sum() == pytest.approx(1, abs=1e-5)


def test_join_based_probabilities_match_reference_model(spark):
    train_texts = [*map(prose, range(10))]
    ngrams = {
        int.from_bytes(b"\1" + ngram): ngram
        for ngram in extract_ngrams(prose("unseen", 12) + " é?", 4)
    }
    model = perplexity.train_model(documents(spark, train_texts), 4)
    joined = kneser_ney.with_probability(
        create_df(spark, zip(ngrams), "gram long"), model.table, 4
    )
    probability = build_reference_model(train_texts, 4)
    assert dict(joined.collect()) == pytest.approx(
        {key: probability(ngram) for key, ngram in ngrams.items()}, rel=1e-5
    )


def test_texts_are_shuffled_once_and_model_is_not_broadcast(spark, small_ledger):
    docs = tables.read_documents(spark, small_ledger)
    plan = get_executed_plan(
        perplexity.score_documents(docs, perplexity.train_model(docs, 2))
    )
    assert "ReusedExchange" in plan and "Broadcast" not in plan


def test_thresholds_are_per_language_and_do_not_split_ties(spark):
    values = (
        [("a", value) for value in range(1, 12)]
        + [("b", 50)] * 3
        + [(None, 70), (None, 80)]
    )
    rows = [
        (doc_id, lang, 1, 0.0, float(value))
        for doc_id, (lang, value) in enumerate(values)
    ]
    scores = create_df(
        spark,
        rows,
        "doc_id long, lang string, n_bytes long, bits_per_byte double, perplexity double",
    )
    result = perplexity.apply_perplexity_thresholds(scores)
    assert collect_by_doc_id(result, "threshold") == pytest.approx(
        [10] * 11 + [50] * 3 + [79] * 2
    )
    assert collect_by_doc_id(result.filter("NOT kept"), "doc_id") == [10, 15]
    assert (
        collect_by_doc_id(result, "bucket")[:11]
        == ["head"] * 4 + ["middle"] * 3 + ["tail"] * 4
    )


def test_perplexity_filter_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, medium_ledger
):
    result = queries.perplexity_verdicts(spark, medium_ledger)
    confusion = collect_row_counts(
        result.join(tables.read_labels(spark, medium_ledger), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, False] > 2 * confusion[0, True]


def generate_text_with_insults(seed, insults):
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_toxicity_generalises_to_unseen_word_forms_and_ignores_rare_words(spark):
    # The insults are synthetic. One toxic text repeats a benign word many times.
    toxic = [
        generate_text_with_insults(seed, ["grublord", "snarfwit", "ЖУТЬКО"])
        for seed in range(30)
    ]
    texts = [*toxic, toxic[0] + " zebra" * 500, *map(prose, range(100, 300))]
    labels = create_df(
        spark,
        [(doc_id, 1, int(doc_id <= 30)) for doc_id in range(len(texts))],
        tables.LABELS_SCHEMA,
    )
    model = train_toxicity(documents(spark, texts), labels)

    unseen = [
        generate_text_with_insults(50, ["Snarfwit"]),
        generate_text_with_insults(51, ["grublords"]),
        generate_text_with_insults(52, ["жутько"]),
    ]
    unseen += [
        prose(53),
        prose(54) + " zebra zebra zebra",
        prose(55, lang="south"),
        None,
        "",
        "?!",
    ]
    scored = score_toxicity(documents(spark, [*unseen, f"{unseen[0]} " * 50]), model)
    assert collect_by_doc_id(scored, "predicted") == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]
    ratios = collect_by_doc_id(scored, "log_ratio")
    assert ratios[-1] == pytest.approx(ratios[0])
    assert collect_by_doc_id(scored, "score")[6:9] == [0, 0, 0]


def test_rare_insult_weight_increases_with_toxic_document_frequency(spark):
    # The synthetic insults occur in one, two and three toxic texts. The synthetic benign word is in one non-toxic text.
    benign, *rare = ["vlomp", "quuzzik", "jibwock", "klumfy"]
    texts = [
        " ".join([generate_text_with_insults(seed, ["grublord"]), *rare[seed:]])
        for seed in range(30)
    ]
    texts += [f"{prose(99)} {benign}", *map(prose, range(100, 300))]
    labels = create_df(
        spark,
        [(doc_id, 1, int(doc_id < 30)) for doc_id in range(len(texts))],
        tables.LABELS_SCHEMA,
    )
    model = train_toxicity(documents(spark, texts), labels)

    scored = score_toxicity(
        documents(spark, [f"{prose(50, 9)} {word}" for word in (benign, *rare)]), model
    )
    assert min(np.diff(collect_by_doc_id(scored, "log_ratio"))) > 1e-6
    assert min(np.diff(collect_by_doc_id(scored, "score"))) > 0


def test_large_model_retains_all_predictive_words_regardless_of_block_count(spark):
    # Every toxic text contains the same 10,000 synthetic insults.
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcfgjklmpquvwxyz", k=12)) for _ in range(10_000)]
    toxic = [" ".join([*insults, prose(seed, 3)]) for seed in range(8)]
    non_toxic = [
        " ".join([*map(str, range(10_000)), prose(seed, 3)]) for seed in range(40)
    ]
    labels = create_df(
        spark,
        [(doc_id, 1, int(doc_id < 8)) for doc_id in range(48)],
        tables.LABELS_SCHEMA,
    )
    model = train_toxicity(documents(spark, toxic + non_toxic), labels)

    docs = documents(spark, [*insults, "17 4711", None])
    ratios = collect_by_doc_id(score_toxicity(docs, model), "log_ratio")
    assert min(ratios[:-2]) > 0 >= max(ratios[-2:])
    pruned_model = dataclasses.replace(model, gains=model.gains.filter("gram % 7 = 0"))
    block_scores = score_toxicity(docs, pruned_model, block_rows=9000)
    assert pruned_model.gains.count() > 9000
    assert collect_by_doc_id(block_scores, "log_ratio") == pytest.approx(
        collect_by_doc_id(score_toxicity(docs, pruned_model), "log_ratio")
    )


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, medium_ledger):
    scores = queries.toxicity_scores(spark, medium_ledger).filter("held_out")
    confusion = collect_row_counts(
        scores.join(tables.read_labels(spark, medium_ledger), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion[0, 1] + confusion[1, 0] <= 0.03 * confusion.total()
    assert confusion[1, 1] >= 4 * confusion[1, 0]
