"""Test licence detection: base phrases against reference SQL, overlap resolution and keyword prefilter recall."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgersift.llm import queries
from ledgersift.llm.licenses import (
    Detection,
    LicenseScanner,
    read_signatures,
    resolve_overlaps,
)
from tests.llm.corpus import assert_equals_sql, prose

SIGNATURES = read_signatures()
SCANNER = LicenseScanner(SIGNATURES)


def test_base_columns_match_reference_sql(spark, any_corpus):
    assert_equals_sql(
        queries.license_notices(spark, any_corpus), "base_license_phrases", any_corpus
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl-2.1"]),
        ("Licensed under the GNU General Public License, version 3.", ["gpl-3"]),
        ("under the GNU Lesser General\n * Public License v2.1", ["lgpl-2.1"]),
        (
            "the GNU Affero General Public License as published by the Free Software Foundation, version 3",
            ["agpl-3"],
        ),
        (
            "Dual licensed: GPLv2 or the BSD 3-Clause License.",
            ["bsd-3-clause", "gpl-2"],
        ),
        ("It comes under the GPL.", ["gpl"]),
        ("This part is not licensed under the GNU GPL v3.", []),
        ("This part is not released under the MIT License.", ["mit"]),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("CC BY-NC-ND 4.0", ["cc-by-nc", "cc-by-nc-nd"]),
        (
            "under a Creative Commons Attribution-ShareAlike 4.0 International License",
            ["cc-by-sa"],
        ),
        ("Creative Commons Namensnennung - Nicht kommerziell", ["cc-by-nc"]),
        (
            "This is free and unencumbered software released into the public domain.",
            ["unlicense"],
        ),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        ("Er kam mit einer Lizenz, an Apache helicopter and a driving license.", []),
        (prose(1, 500), []),
    ],
)
def test_notices_get_most_specific_label(text, labels):
    report = SCANNER.report(text.encode())
    assert report["labels"] == labels
    assert (0 < report["score"] <= 1) == bool(labels)


def test_overlaps_are_resolved_by_containment_then_priority():
    inner = Detection(2, 4, 0)
    outer = Detection(1, 6, 5)
    overlapping = Detection(5, 8, 7)
    disjoint = Detection(7, 9, 9)
    assert resolve_overlaps(
        [inner, outer, overlapping, disjoint, outer._replace(rank=6)]
    ) == [outer, disjoint]


def test_detections_include_word_offsets():
    detections = SCANNER.report(
        b"First: MIT-licensed. Then, the ISC License; MIT licensed again"
    )["detections"]
    assert detections == [
        ("mit", "name", 1, 3),
        ("isc", "name", 5, 7),
        ("mit", "name", 7, 9),
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
@pytest.mark.parametrize("share", range(8))
def test_every_signature_match_contains_a_prefilter_keyword(share, data):
    assert len(SIGNATURES) > 250
    for signature in SIGNATURES[share::8]:
        match = data.draw(st.from_regex(re.compile(signature.pattern), fullmatch=True))
        assert any(
            f" {keyword} " in f" {match} " for keyword in signature.keywords
        ), signature
