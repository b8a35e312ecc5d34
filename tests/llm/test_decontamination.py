"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerspark.llm import decontamination, queries
from ledgerspark.llm.corpus import BENCHMARK
from ledgerspark.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    documents,
    make_edge_case_documents,
    sort_rows,
    random_words,
)
from tests.support import make_arrow_table, make_df, values


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids - {None}),
                bool(hit_positions),
            )
        )
    return results


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and benchmark items with overlaps of every length, plus x/y texts that force fingerprint ties."""
    rng = random.Random(0)
    items = [
        (item_id, " ".join(random_words(100 + item_id, 30))) for item_id in range(12)
    ]
    items += [
        (20, "Same ID!"),
        (21, None),
        (22, "..."),
        (None, "twice"),
        (3, items[4][1]),
        items[5],
        (23, "z " * 12),
    ]
    items += [
        (24, " ".join(random_words(7, 7))),
        (25, " ".join(rng.choices("xy", k=60))),
    ]
    rows = [
        *make_edge_case_documents(),
        (200, "Z, " * 30),
        (201, "z " * 9),
        (202, " ".join(random_words(7, 9))),
    ]
    for length in range(1, 31):
        source = items[length % 12][1].split()
        start = rng.randint(0, 30 - length)
        words = [
            *random_words(length, length % 4),
            *source[start : start + length],
            *random_words(-length - 50, length % 3),
        ]
        rows += [(300 + length, ",\n".join(words).replace("th", "TH"))]
        rows += [(400 + length, " ".join(rng.choices("xy", k=5 * length)))]
    return rows, items


def test_winnow_selects_rightmost_minimum_per_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98], np.uint64
    )
    assert winnow(hashes, np.arange(14), 4).tolist() == [
        3,
        3,
        3,
        6,
        6,
        8,
        8,
        8,
        8,
        11,
        11,
        11,
        15,
        15,
    ]


@pytest.mark.parametrize(
    "window, gram, is_large", [(10, 7, False), (10, 3, True), (4, 4, False)]
)
def test_find_contamination_matches_brute_force(spark, request, window, gram, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows, items = make_contaminated_corpus()
    docs_df = documents(spark, rows, "key", "n_words", "item_id")
    result_df = find_contamination(
        docs_df, make_df(spark, BENCHMARK, items), window, gram
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(rows, items, window))


def test_hits_are_extended_to_maximal_spans(spark):
    item_words = [f"w{i}" for i in range(40)]
    text = " ".join(
        ["a", "b", *item_words[:25], "c", *item_words[30:], "d", *item_words[5:14]]
    )
    result = find_contamination(
        documents(spark, [(1, text)]),
        make_df(spark, BENCHMARK, [(8, " ".join(item_words))]),
    ).first()
    assert ([tuple(span) for span in result.spans], result.n_hit, result.item_ids) == (
        [(2, 27), (28, 38)],
        35,
        [8],
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = make_contaminated_corpus()
    clean_df = drop_contaminated(
        documents(spark, rows, "key", "row"), make_df(spark, BENCHMARK, items)
    )
    expected = [
        (*row, "extra", "extra")
        for row, result in zip(rows, brute_force(rows, items, 10))
        if not result[-1]
    ]
    assert sort_rows(clean_df.collect()) == sort_rows(expected)


def test_drop_contaminated_handles_many_duplicates_and_map_columns(spark, as_if_large):
    item_text = " ".join(random_words(1, 12))
    docs_df = spark.range(300).selectExpr(
        "id",
        f"if(id % 3 = 0, '{item_text}', string(id)) as text",
        "map('id', id) as tags",
    )
    clean_rows = (
        drop_contaminated(docs_df, make_df(spark, BENCHMARK, [(1, item_text)]))
        .orderBy("id")
        .collect()
    )
    assert [row.tags for row in clean_rows] == [{"id": i} for i in range(300) if i % 3]


def test_hits_are_independent_of_slice_size(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SLICE_WORDS", 23)
    rows, items = make_contaminated_corpus()
    result_df = find_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK, items)
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(rows, items, 10))


def test_handles_long_fully_contaminated_document(spark):
    docs_df = documents(spark, [(1, "0 " * 1_000_000), (2, "0 1")])
    benchmark_df = make_df(spark, BENCHMARK, [(5, "0 " * 12)])
    assert values(find_contamination(docs_df, benchmark_df), "n_hit", "spans") == [
        (0, []),
        (1_000_000, [(0, 1_000_000)]),
    ]
    assert values(drop_contaminated(docs_df, benchmark_df), "doc_id") == [2]


def test_shared_benchmark_preamble_does_not_cause_join_fanout(spark, monkeypatch):
    preamble = " ".join(f"w{i}" for i in range(13))
    hit_counts = []
    original_merge = decontamination._merged
    monkeypatch.setattr(
        decontamination,
        "_merged",
        lambda df: hit_counts.append(df.count()) or original_merge(df),
    )
    docs_df = documents(
        spark, [(doc_id, f"d{doc_id} {preamble} d{doc_id}") for doc_id in range(500)]
    )
    benchmark_df = make_df(
        spark,
        BENCHMARK,
        [(item_id, f"{preamble} i{item_id} j{item_id}") for item_id in range(2000)],
    )
    result_df = (
        find_contamination(docs_df, benchmark_df).groupBy("n_hit", "item_ids").count()
    )
    assert sort_rows(result_df.collect()) == [(13, list(range(2000)), 500)]
    assert hit_counts == [500 * 4]


def test_report_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    rows, items = make_contaminated_corpus()
    rows.append((900, f"{items[2][1]} {items[10][1]}"))
    pq.write_table(make_arrow_table(TEXT_SCHEMA, rows), tmp_path / "documents.parquet")
    pq.write_table(make_arrow_table(BENCHMARK, items), tmp_path / "benchmark.parquet")
    expected = [
        (
            *fields,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, ids, is_contaminated in brute_force(rows, items, 10)
    ]
    assert sort_rows(
        queries.benchmark_overlap(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "some words")])
    benchmark_df = make_df(spark, BENCHMARK, [(1, "some words")])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert values(
        find_contamination(docs_df, benchmark_df.limit(0)),
        "n_words",
        "n_hit",
        "contaminated",
    ) == [(2, 0, False)]
