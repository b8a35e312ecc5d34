"""Test license detection on hand-labeled statements, and overlap resolution against a brute-force reference."""

import random
import re

from ledgerspark.llm.license_rules import SIGNATURES, Signature
from ledgerspark.llm.license_scan import scan_licenses
from tests.llm.support import documents, make_edge_case_documents, sort_rows

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License,\nVersion 2.0.": ["apache-2"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2"
    ],
    "SPDX-License-Identifier: AGPL-3.0-or-later": ["agpl-3"],
    "GPLv3, or else the GPL": ["gpl", "gpl-3"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "Dual licensed: 3-clause BSD license / MPL 2.0": [
        "bsd-3-clause",
        "dual-license",
        "mpl-2",
    ],
    "Copyright (c) 2019 Somebody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright-notice",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Er kam mit dem Zug; a permit license; an Apache helicopter; the general public.": [],
}


def brute_force(text: str | None, signatures) -> tuple[int, list[tuple]]:
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    normalized = "".join(f" {word}" for word in words) + " "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            (-rule.priority, rule_index),
        )
        for rule_index, rule in enumerate(signatures)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def contains(outer, inner):
        return (
            outer[2] < inner[2]
            if outer[:2] == inner[:2]
            else outer[0] <= inner[0] and inner[1] <= outer[1]
        )

    outermost = [
        match
        for match in matches
        if not any(contains(other, match) for other in matches)
    ]
    selected = [
        m
        for m in outermost
        if not any(o[2] < m[2] and o[0] < m[1] and m[0] < o[1] for o in outermost)
    ]
    matches.sort(key=lambda match: (match[0], -match[1], match[2]))
    return len(words), [
        (*m[:2], m[2][1], signatures[m[2][1]].label, -m[2][0], m in selected)
        for m in matches
    ]


def assert_equals_brute_force(spark, rows: list[tuple], signatures) -> None:
    scanned_rows = scan_licenses(
        documents(spark, rows, "licenses", "row", "words", "matches"), signatures
    ).collect()
    actual = [
        (row.doc_id, row.words, row.n_words, list(map(tuple, row.detections)))
        for row in scanned_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, "extra", *brute_force(text, signatures)) for doc_id, text in rows
    )


def test_assigns_most_specific_license_labels(spark):
    scanned_rows = (
        scan_licenses(documents(spark, list(enumerate(LICENSE_STATEMENTS))))
        .orderBy("doc_id")
        .collect()
    )
    assert {row.text: row.licenses for row in scanned_rows} == LICENSE_STATEMENTS
    assert [row.license_score for row in scanned_rows[-4:]] == [0.8, 0.4, 1.0, 0.0]


def test_handles_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (50, " ".join(LICENSE_STATEMENTS)),
        (51, "x " * 50_000 + "cc_by-NC"),
        (52, "mit licenseé \u212a"),
    ]
    assert_equals_brute_force(spark, rows, SIGNATURES)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_overlaps_are_resolved_by_containment_and_then_by_priority(spark):
    rng = random.Random(0)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(40)]
    signatures = [
        Signature(phrase, phrase[0], phrase, rng.randint(1, 3)) for phrase in phrases
    ]
    assert_equals_brute_force(
        spark, [(i, " ".join(rng.choices("abc", k=i))) for i in range(70)], signatures
    )


def test_detects_all_statements_in_long_document(spark):
    scanned_df = scan_licenses(documents(spark, [(1, "CC BY-NC-SA. " * 40_000)]))
    counts_df = scanned_df.selectExpr("inline(detections)").selectExpr(
        "count(*)", "count_if(kept)", "max(end)"
    )
    assert tuple(counts_df.first()) == (80_000, 40_000, 160_000)


def spellings(pattern: list) -> list[str]:
    """Enumerate the strings a parsed regex matches, using only the first character of each character class."""
    texts = [""]
    for opcode, value in pattern:
        if opcode.name == "LITERAL":
            suffixes = [chr(value)]
        elif opcode.name == "IN":
            suffixes = [
                chr(value[0][1] if value[0][0].name == "LITERAL" else value[0][1][0])
            ]
        elif opcode.name == "BRANCH":
            suffixes = [text for branch in value[1] for text in spellings(branch)]
        else:
            min_repeats, max_repeats, subpattern = value
            suffixes = [
                text * count
                for count in range(min_repeats, max_repeats + 1)
                for text in spellings(subpattern)
            ]
        texts = [text + suffix for text in texts for suffix in set(suffixes)]
    return texts


def test_keyword_prefilter_has_no_false_negatives():
    assert len(SIGNATURES) > 200
    matches = (
        (rule.keywords, text)
        for rule in SIGNATURES
        for text in spellings(re._parser.parse(rule.pattern))
    )
    assert [
        text
        for keywords, text in matches
        if not set(text.split()) & set(keywords.split())
    ] == []
