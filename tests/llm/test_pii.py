"""Test PII patterns and inference against brute force, and the trained model on unseen sentences.

All names, addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm import queries, semi_crf, tables
from ledgersift.llm.pii import WEIGHTS_SHAPE, find_personal_data, train_detector
from ledgersift.llm.pii_candidates import MAX_ENTITY_TOKENS, Candidates
from ledgersift.llm.pii_patterns import pattern_spans
from tests.llm.corpus import documents, collect_by_doc_id, prose


def find_reference_regex_matches(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(get_digits(match)))
        )
        return (
            13 <= len(get_digits(match)) <= 19
            and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_search_matches_reference_regexes():
    rng = random.Random(1)
    parts = [
        *"a@@...+ -()0é\n٣",
        "1.",
        "25.",
        "256",
        "0007.",
        "b.c",
        "@x.y",
        "+1 555",
        "4111111111111111",
        "12 34",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(5000)]
    assert [pattern_spans(text) for text in texts] == [
        find_reference_regex_matches(text) for text in texts
    ]
    assert {span.kind for text in texts for span in pattern_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_character_runs_do_not_cause_excessive_backtracking():
    assert (
        pattern_spans("7" * 500_000 + ".1.1.1 " + "a" * 500_000 + " +1" + " " * 500_000)
        == []
    )


def enumerate_labellings(segments, segment_ids, scores, transitions, state=(0, None)):
    """Yield the score, entities and transitions of every labelling from `state`: (start token, previous label)."""
    yield 0.0, (), ()
    for segment_id in (
        segment_id
        for segment_id in segment_ids
        if segments.firsts[segment_id] >= state[0]
    ):
        for label in range(scores.shape[1]):
            label_pairs = (
                ((state[1], label),)
                if segments.firsts[segment_id] == state[0] and state[1] is not None
                else ()
            )
            score = scores[segment_id, label] + sum(
                transitions[pair] for pair in label_pairs
            )
            next_state = segments.ends[segment_id], label
            for suffix_score, entities, suffix_pairs in enumerate_labellings(
                segments, segment_ids, scores, transitions, next_state
            ):
                yield score + suffix_score, ((segment_id, label), *entities), (
                    *label_pairs,
                    *suffix_pairs,
                )


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (text_id, *span)
        for text_id, size in enumerate((6, 4))
        for span in combinations(range(size + 1), 2)
    ]
    segments = semi_crf.Segments(
        *np.array(
            [span for span in spans if span[2] - span[1] <= 3 and rng.random() < 0.8]
        ).T
    )
    scores = rng.normal(-1, 2, (len(segments.texts), 2))
    transitions = rng.normal(0, 2, (2, 2))

    best_labelling = []
    marginals = np.zeros_like(scores)
    counts = np.zeros_like(transitions)
    for text_id in range(2):
        labellings = list(
            enumerate_labellings(
                segments, np.flatnonzero(segments.texts == text_id), scores, transitions
            )
        )
        normaliser = sum(math.exp(score) for score, _, _ in labellings)
        best_labelling += max(labellings)[1]
        for score, entities, label_pairs in labellings:
            for acc, index in [
                *((marginals, entity) for entity in entities),
                *((counts, pair) for pair in label_pairs),
            ]:
                acc[index] += math.exp(score) / normaliser
    assert (
        semi_crf.decode_best_labelling(segments, scores, transitions) == best_labelling
    )
    actual_marginals, actual_counts = semi_crf.compute_marginals(
        segments, scores, transitions
    )
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(counts)


MASKING_CASES = {
    "😀 Write to jo.doe@example.com or 10.0.0.255.": "😀 Write to [EMAIL] or [IP].",
    "Please ask Dr. Okonkwo about it.": "Please ask Dr. [NAME] about it.",
    "It was signed by Maria Lindqvist last week.": "It was signed by [NAME] last week.",
    "She lives at 42 Willow Street and works nearby.": "She lives at [ADDRESS] and works nearby.",
    "He was born on 1984-03-17 in a village.": "He was born on [BIRTH_DATE] in a village.",
    "Her SSN is 000-12-3456, she said.": "Her SSN is [NATIONAL_ID], she said.",
    "You can call 202-555-0147 today.": "You can call [PHONE] today.",
    "Pay to XX00 1234 5678 9012 3456 78 by then.": "Pay to [IBAN] by then.",
    'Set api_key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" first.': 'Set api_key = "[SECRET]" first.',
    "then +1 (202) 555-0147 192.168.100.200 and on": "then [PHONE] [IP] and on",
}
NON_PII_TEXTS = [
    None,
    "The report was published on 1984-03-17 in full.",
    "Licensed under the Apache License, Version 2.0.",
    "Your order 4111111111111112 has left the depot.",
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 for details.",
    prose("clean", 3000),
    prose("loud", 300).upper(),
]


def test_model_masks_pii_missed_by_patterns_and_ignores_lookalikes(spark, small_ledger):
    weights = train_detector(tables.read_documents(spark, small_ledger))
    result = find_personal_data(
        documents(spark, [*MASKING_CASES, *NON_PII_TEXTS]), weights
    )
    assert collect_by_doc_id(result, "masked_text") == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


LOWERCASE_MASKING_CASES = {
    "my name is john smith": "my name is [NAME]",
    "please ask dr. okonkwo about it": "please ask dr. [NAME] about it",
    "password: correcthorsebattery": "password: [SECRET]",
    "she lives at 42 willow street and works nearby": "she lives at [ADDRESS] and works nearby",
    "我叫王伟，今天很忙。": "我叫[NAME]，今天很忙。",
    "اسمي محمد الخطيب": "اسمي [NAME]",
    "मेरा नाम राहुल वर्मा है": "मेरा नाम [NAME] है",
    **{
        text: text
        for text in (
            "the weather is fine today",
            "今天天气很好。",
            "الطقس جميل اليوم",
            "आज मौसम अच्छा है",
        )
    },
}


def test_detects_entities_in_lowercase_and_caseless_text(spark, small_ledger):
    weights = train_detector(tables.read_documents(spark, small_ledger))
    result = find_personal_data(documents(spark, LOWERCASE_MASKING_CASES), weights)
    assert collect_by_doc_id(result, "masked_text") == [
        *LOWERCASE_MASKING_CASES.values()
    ]


def test_segment_scores_are_independent_of_block_size():
    texts = [prose("plain", 20).lower(), "", *MASKING_CASES, *LOWERCASE_MASKING_CASES]
    candidates = Candidates(pa.array(texts))
    matches = [*map(pattern_spans, texts)]
    (single_block,) = candidates.blocks(matches)
    segments = [
        (start, end)
        for text_id, start, end in zip(
            *candidates.segments(single_block.firsts, single_block.lasts)
        )
        if text_id == 0
    ]
    assert segments == [
        (start, end)
        for start, end in combinations(range(21), 2)
        if end - start <= MAX_ENTITY_TOKENS
    ]

    weights = np.random.default_rng(0).normal(size=WEIGHTS_SHAPE)
    block_scores = [
        block.scores(weights) for block in candidates.blocks(matches, block_tokens=1)
    ]
    assert np.array_equal(np.vstack(block_scores), single_block.scores(weights))


def test_report_includes_every_pattern_match(spark, small_ledger):
    texts = collect_by_doc_id(tables.read_documents(spark, small_ledger), "text")
    report = queries.personal_data(spark, small_ledger)
    rows = collect_by_doc_id(
        report, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    for text, (*counts, digest, spans) in zip(texts, rows, strict=True):
        expected = [
            ":".join(map(str, span)) for span in find_reference_regex_matches(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
        assert bool(spans) <= bool(re.search("[0-9]", text))
