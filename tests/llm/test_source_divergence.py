"""Test the source divergence audit against brute-force sums over all terms, using arbitrary-precision integers."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.llm import queries, queries_sql, source_divergence
from ledgerspark.llm.source_divergence import (
    audit_sources,
    galloping_intersect,
    smoothed_probabilities,
)
from tests.llm.support import make_edge_case_documents, sort_rows, random_words
from tests.support import assert_matches_sql, make_df

TEXT_SCHEMA = "lang string, source string, text string"


def brute_force(
    rows: list[tuple], min_docs: int = 3, top_terms: int = 200
) -> list[tuple]:
    docs = [
        (lang or "", source or "", (text or "").encode().lower())
        for lang, source, text in rows
    ]
    report = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [
            (source, re.findall(rb"[a-z\x80-\xff]+", text))
            for doc_lang, source, text in docs
            if doc_lang == lang
        ]
        vocab = [
            term
            for term, n in Counter(
                term for _, terms in lang_docs for term in set(terms)
            ).items()
            if n >= min_docs
        ]
        counts = {
            name: Counter(
                t for source, terms in lang_docs if source == name for t in terms
            )
            for name, _ in lang_docs
        }
        probs = {
            name: smoothed_term_shares(term_counts, vocab)
            for name, term_counts in counts.items()
        }
        lang_probs = smoothed_term_shares(sum(counts.values(), Counter()), vocab)
        for name, p in probs.items():
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in probs.items()
                if other != name
            }
            overrepresented = (
                term
                for term in vocab
                if counts[name][term] and p[term] > lang_probs[term]
            )
            terms = {
                term.decode(): (p[term] - lang_probs[term]) ** 2 // lang_probs[term]
                for term in overrepresented
            }
            for part, divergences, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    divergences.items(),
                    key=lambda entry: (-entry[1], entry[0].encode()),
                )[:limit]
                report += [
                    (lang, name, part, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                ]
    return report


def smoothed_term_shares(counts: Counter, vocab: list[bytes]) -> dict[bytes, int]:
    total = sum(counts[term] + 1 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}


def corpus() -> list[tuple]:
    edge_rows = [
        ([None, "", "en"][i % 3], [None, "", "é", "🧿"][i % 4], row[1])
        for i, row in enumerate(make_edge_case_documents())
    ]
    regular_rows = [
        ("en", "hot" if i % 3 else f"s{i % 5}", " ".join(random_words(i, 60)).title())
        for i in range(90)
    ]
    same_text_rows = [
        ("de", source, "Größe gleich, GRÖSSE 2gleich_")
        for source in ("a", "b", "\uffff", "🧿")
    ]
    out_of_vocab_rows = [
        ("en", "digits", "1 2 3"),
        ("xx", "one", "rare"),
        ("xx", "two", None),
        ("alone", "only", "a"),
    ]
    return [*edge_rows * 3, *regular_rows, *same_text_rows, *out_of_vocab_rows]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 5000), st.integers(0, 5000), st.sampled_from([10, 6000, 2**62]))
def test_galloping_intersect_matches_numpy(n_left, n_right, upper_bound):
    rng = np.random.default_rng(n_left)
    left, right = (
        np.unique(rng.integers(0, upper_bound, size)) for size in (n_left, n_right)
    )
    expected = np.intersect1d(left, right, return_indices=True)[1:]
    assert all(map(np.array_equal, galloping_intersect(left, right), expected))


def test_smoothed_probabilities_are_exact_for_large_counts():
    total = 9 * 10**15 + 7
    counts = [0, 10**10, total // 3, total - 1]
    expected = [1 + 10**9 * (count + 1) // total for count in counts]
    assert smoothed_probabilities(np.array(counts), total).tolist() == expected


def test_audit_handles_edge_cases_and_empty_input(spark):
    conflicting_columns = {
        name: F.lit("extra") for name in ("term", "n", "item", "value", "rank", "part")
    }
    docs = (
        make_df(spark, TEXT_SCHEMA, corpus())
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    assert sort_rows(audit_sources(docs).collect()) == sort_rows(brute_force(corpus()))
    assert audit_sources(docs.limit(0)).collect() == []


def test_audit_is_independent_of_slice_and_buffer_sizes(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(source_divergence, "_PENDING_COUNTS", 50)
    monkeypatch.setattr(source_divergence, "_BYTES_PER_SHARD", 20_000)
    result = audit_sources(
        make_df(spark, TEXT_SCHEMA, corpus()).repartition(2),
        min_docs=2,
        top_terms=5,
        slice_terms=2000,
    )
    assert sort_rows(result.collect()) == sort_rows(brute_force(corpus(), 2, 5))


@pytest.mark.parametrize(
    "rows", [[(None, None, None)] * 3, [("en", "a", "x"), ("en", "b", "y")]]
)
def test_audit_handles_languages_with_empty_vocabulary(spark, rows):
    assert sort_rows(
        audit_sources(make_df(spark, TEXT_SCHEMA, rows)).collect()
    ) == sort_rows(brute_force(rows))


def test_source_divergence_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.source_divergence(spark, sample_dir),
        queries_sql.SOURCE_DIVERGENCE,
        sample_dir,
    )
