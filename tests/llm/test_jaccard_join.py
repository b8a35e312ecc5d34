"""Test the shingle-based Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgerspark.llm.jaccard_join import JaccardJoin
from ledgerspark.llm.prefix_signatures import compute_prefix_signatures
from ledgerspark.llm.shingles import (
    MAX_FAN,
    build_count_messages,
    compute_shingle_set_features,
    deduplicate_texts,
    compute_relay_widths,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    sort_rows,
    random_words,
    smallest_ids,
)


def shingles(text: str | None, shingle_words: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
        }
        if words
        else set()
    )


def brute_force(
    rows: list[tuple], threshold: str = "0.8", shingle_words: int = 5
) -> tuple[list[set], dict]:
    sets = [shingles(text, shingle_words) for _, text in rows]
    pairs = ((a, b) for a, b in combinations(range(len(rows)), 2) if sets[a] & sets[b])
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return sets, {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def make_near_duplicate_documents() -> list[tuple]:
    """Return near-duplicates of an omitted original, sliding windows, a shared passage, and pairs at and just below Jaccard 0.8."""
    rng = random.Random(0)
    base_words = random_words(1, 120)
    passage = random_words(2, 60)
    chain_words = random_words(3, 400)
    texts = [chain_words[start : start + 100] for start in range(0, 300, 9)]
    for i in range(120):
        edited = list(base_words)
        for _ in range(i % 4 + 1):
            edited[rng.randrange(0, 120, 7)] = rng.choice(["x", "y"])
        texts.append(edited[: 120 - i % 5])
    texts += [passage + random_words(100 + i, i) for i in range(50)]
    numbered = [f"w{i}" for i in range(14)]
    texts += [
        numbered,
        numbered[:12],
        [word.upper() for word in numbered],
        numbered[::-1],
        numbered[:2:-1],
    ]
    texts += [
        ["a", "b"],
        ["A\tb"],
        ["b", "a"],
        ["É"],
        ["é"],
        ["go"] * 9,
        ["go"] * 5,
        ["go"] * 4,
        *[passage[:20]] * 40,
    ]
    texts += [random_words(0, 3000)[:2500]]
    ids = rng.sample(range(100, 10**12), len(texts))
    return [
        *make_edge_case_documents(3000),
        *zip(ids, map(" ".join, texts)),
        (None, " ".join(numbered)),
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.93", "1"])
def test_similar_sets_share_signature_within_size_bounds(threshold):
    rng, threshold = np.random.default_rng(0), Fraction(threshold)
    for _ in range(3000):
        n_shared = int(rng.integers(1, 140))
        n_unshared = int(n_shared / threshold) - n_shared
        tokens = rng.integers(2**64, size=n_shared + n_unshared, dtype=np.uint64)
        log_frequencies = rng.choice(rng.integers(1, 14, 3), len(tokens)).astype(
            np.uint8
        )
        if rng.random() < 0.5:
            tokens, log_frequencies = np.sort(tokens), np.sort(log_frequencies)
        is_left = rng.random(n_unshared) < rng.choice([0, 0.5, 1])
        masks = [
            np.append(unshared_mask, np.ones(n_shared, bool))
            for unshared_mask in (is_left, ~is_left)
        ]
        left, right = (
            compute_prefix_signatures(
                int(mask.sum()), tokens[mask], log_frequencies[mask], threshold
            )
            for mask in masks
        )
        assert any(
            left[key] >= masks[1].sum() and right[key] >= masks[0].sum()
            for key in left.keys() & right.keys()
        )


def test_signatures_use_rare_tokens_directly_and_combine_frequent_tokens():
    tokens = np.random.default_rng(0).integers(2**63, size=100, dtype=np.uint64)
    rare, frequent = (
        compute_prefix_signatures(100, tokens, np.full(100, level), Fraction(4, 5))
        for level in (1, 12)
    )
    assert set(rare) == set(sorted(tokens.tolist())[:21])
    assert frequent and not set(frequent) & set(tokens.tolist())


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_documents()
    sets, edges = brute_force(rows)
    docs_df = documents(spark, rows, "size", "digest", "node", "component_id")
    actual = JaccardJoin(chunk_bytes=3000, tile_rows=7).groups(docs_df).collect()
    ids = [doc_id for doc_id, _ in rows]
    assert sort_rows(actual) == sort_rows(
        zip(ids, map(len, sets), smallest_ids(ids, edges))
    )


def test_multi_stage_aggregation_preserves_shingle_frequencies(spark, monkeypatch):
    monkeypatch.setattr("ledgerspark.llm.shingles.MAX_FAN", 4)
    rows = make_near_duplicate_documents()
    sets = [shingles(text, 5) for text in {text or "" for _, text in rows}]
    frequencies = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    expected = [
        (
            len(shingle_set),
            sorted(
                frequencies[s].bit_length() - 1
                for s in shingle_set
                if frequencies[s] > 1
            ),
        )
        for shingle_set in sets
    ]

    def build_features(
        size: int, shared_hashes: np.ndarray, log_frequencies: np.ndarray
    ) -> dict:
        return {"size": size, "commonness": sorted(log_frequencies.tolist())}

    features_df = compute_shingle_set_features(
        documents(spark, rows),
        5,
        build_features,
        "size int, commonness array<int>",
        3000,
    )
    assert sort_rows(features_df.drop("digest").collect()) == sort_rows(expected)


@pytest.mark.parametrize("n_chunks", [129, 129_000, 129_000_000])
def test_fan_in_and_fan_out_are_bounded_for_any_chunk_count(n_chunks):
    slots = np.unique(
        np.random.default_rng(0).integers(n_chunks << 32, size=200_000, dtype=np.uint64)
    )
    # Trace one chunk's counts to a block (fan-out) and a shingle shared by up to a million chunks (fan-in).
    senders = np.arange(min(n_chunks, 10**6))
    hot_slot = slots[:1]
    for width in compute_relay_widths(n_chunks):
        messages = build_count_messages(7, slots, np.ones(len(slots)), width)
        receivers = (
            build_count_messages(0, hot_slot, np.ones(1), width)["block"][0].as_py()
            + senders % width
        )
        senders, fan_in = np.unique(receivers, return_counts=True)
        assert len(messages) <= MAX_FAN and fan_in.max() <= MAX_FAN
        slots = slots[: len(messages["counts"][0].as_py()) // 4]
    assert len(senders) == 1


def test_pairs_match_brute_force_on_distinct_texts(spark):
    rows = [row for row in make_near_duplicate_documents() if (row[0] or 0) >= 100]
    min_id_by_text = {
        text: min(doc_id for doc_id, other_text in rows if other_text == text)
        for _, text in rows
    }
    distinct_rows = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    _, similarities = brute_force(distinct_rows, "0.7", 3)
    expected = [
        (distinct_rows[a][0], distinct_rows[b][0], float(similarity))
        for (a, b), similarity in similarities.items()
    ]
    pairs_df, id_mapping_df = JaccardJoin(
        threshold=0.7, shingle_words=3, tile_rows=20
    ).pairs(documents(spark, rows))
    assert sort_rows(pairs_df.collect()) == sort_rows(expected)
    assert sort_rows(id_mapping_df.collect()) == sort_rows(
        (doc_id, min_id_by_text[text]) for doc_id, text in rows
    )


def test_drop_duplicates_keeps_one_row_per_group_with_one_extra_text_shuffle(
    spark, configure, capsys
):
    words = random_words(5, 60)
    text = " ".join(words)
    similar_text = " ".join(words[:-2])
    unrelated_text = " ".join(random_words(6, 60))
    expected = [
        (2, similar_text),
        (2, unrelated_text),
        (None, "lone"),
        (7, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [
        (5, text),
        (None, text),
        (2, similar_text),
        (3, unrelated_text),
        (None, "lone"),
        (7, None),
    ]
    deduplicated_df = JaccardJoin().drop_duplicates(
        documents(spark, expected + duplicates, "key", "row", "digest")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, "extra", "extra", "extra") for row in expected
    )


def test_deduplicates_texts_across_partitions_in_one_shuffle(spark, capsys):
    docs_df = spark.range(0, 60, numPartitions=12).selectExpr(
        "if(id % 5 = 0, string(id), 'much copied') as text"
    )
    texts_df = deduplicate_texts(docs_df, n_chunks=4)
    texts_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(row.text for row in texts_df.collect()) == sorted(
        [*map(str, range(0, 60, 5)), "much copied"]
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
