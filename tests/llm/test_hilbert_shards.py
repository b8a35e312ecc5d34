"""Test Hilbert curve indexing, shard balance and min/max shard pruning."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import queries
from ledgerspark.llm.corpus import DOCUMENTS
from ledgerspark.llm.hilbert_shards import (
    assign_shards,
    compute_shard_stats,
    with_hilbert_index,
    write_shards,
)
from tests.llm.support import make_edge_case_documents, sort_rows, random_words
from tests.support import make_arrow_table, make_df

ROWS = "doc_id bigint, source string, score double, size bigint"


def make_skewed_rows() -> list[tuple]:
    """Return skewed rows with about half in one cell, including duplicates and nulls in every column."""
    rng = random.Random(0)
    rows = [
        (doc_id, f"s{doc_id % 7}", rng.random(), rng.randint(1, 90))
        for doc_id in range(300)
    ]
    edge_cases = [
        (None, None, None, None),
        (1, "", float("nan"), 0),
        (2, None, float("inf"), -4),
    ]
    return [
        *rows,
        *((doc_id, "hot", 0.5, 10) for doc_id in range(200)),
        *[(7, "hot", 0.5, 10)] * 100,
        *edge_cases,
    ]


def assert_contiguous_ranges(sharded_rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    indexes = [
        row.curve_index
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert indexes == sorted(indexes)


@pytest.mark.parametrize("n_axes, bits", [(1, 3), (2, 1), (2, 4), (3, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_axes, bits):
    cells_df = make_df(
        spark,
        "cell array<int>",
        [(list(cell),) for cell in product(range(2**bits), repeat=n_axes)],
    )
    path = with_hilbert_index(cells_df, n_axes, bits).orderBy("curve_index").collect()
    assert [row.curve_index for row in path] == list(range(2 ** (bits * n_axes)))
    assert {
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell))
        for prev, curr in pairwise(path)
    } == {1}


def test_shard_row_counts_differ_by_at_most_one_under_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    extra_columns = {
        name: F.lit("extra") for name in ("shard", "row", "cell", "weight", "rank")
    }
    df = (
        make_df(spark, ROWS, make_skewed_rows())
        .repartition(5)
        .withColumns(extra_columns)
    )
    sharded_rows = assign_shards(df, ["source", "score", "size"], 40).collect()
    counts = Counter(row.shard for row in sharded_rows)
    assert (
        sorted(counts) == list(range(40))
        and max(counts.values()) - min(counts.values()) == 1
    )
    assert repr(sort_rows(row[:8] for row in sharded_rows)) == repr(
        sort_rows((*row, *["extra"] * 4) for row in make_skewed_rows())
    )
    assert_contiguous_ranges(sharded_rows)


def test_shard_weights_are_within_max_row_weight_of_mean(spark):
    sharded_rows = assign_shards(
        make_df(spark, ROWS, make_skewed_rows()), ["source", "score"], 8, weight="size"
    ).collect()
    shard_weights = [
        sum(max(row.size or 1, 1) for row in sharded_rows if row.shard == shard)
        for shard in range(8)
    ]
    assert all(abs(weight - sum(shard_weights) / 8) <= 90 for weight in shard_weights)
    assert_contiguous_ranges(sharded_rows)


def test_filter_on_either_dimension_prunes_three_quarters_of_shards(spark, folder):
    grid = [
        (doc_id, f"s{doc_id // 16:02d}", 2.0 ** (doc_id % 16), 1)
        for doc_id in range(256)
    ]
    write_shards(
        assign_shards(make_df(spark, ROWS, grid), ["source", "score"], 16), folder
    )
    shard_stats = compute_shard_stats(
        spark.read.parquet(folder), ["source", "score"]
    ).collect()
    assert [row.n_rows for row in shard_stats] == [16] * 16
    assert sum(row.min_source <= "s05" <= row.max_source for row in shard_stats) == 4
    assert sum(row.min_score <= 512 <= row.max_score for row in shard_stats) == 4


def test_small_or_empty_input_leaves_shards_empty(spark):
    assert (
        assign_shards(make_df(spark, ROWS, []), ["source", "size"], 4).collect() == []
    )
    sharded_rows = assign_shards(
        make_df(spark, ROWS, [(1, None, None, 1), (2, None, None, 1)]), ["source"], 4
    ).collect()
    assert sort_rows((row.doc_id, row.shard, row.slot) for row in sharded_rows) == [
        (1, 0, 0),
        (2, 2, 0),
    ]


def test_rows_in_same_cell_are_sharded_by_id(spark):
    df = spark.range(6).selectExpr(
        "id as doc_id", "'en' as lang", "string(null) as source", "16 as size"
    )
    sharded_rows = (
        assign_shards(df, ["lang", "source", "size"], 3).orderBy("doc_id").collect()
    )
    assert [(row.shard, row.slot) for row in sharded_rows] == [
        divmod(rank, 2) for rank in range(6)
    ]


def test_max_width_index_supports_filtering(spark):
    corners_df = spark.range(2).selectExpr(f"array(id * {2**21 - 1}, 0, 0) as cell")
    assert (
        with_hilbert_index(corners_df, 3, 21)
        .filter("curve_index > 0")
        .first()
        .curve_index
        == 2**63 - 1
    )


def curve_index(cell: list[int], bits: int) -> int:
    """Compute a cell's Hilbert index with a pure Python implementation of Skilling's transform."""
    coords, index = list(cell), 0
    for bit, axis in product(
        [1 << level for level in reversed(range(bits))], range(len(cell))
    ):
        if coords[axis] & bit:
            coords[0] ^= bit - 1
        else:
            swap_mask = (coords[0] ^ coords[axis]) & (bit - 1)
            coords[0], coords[axis] = coords[0] ^ swap_mask, coords[axis] ^ swap_mask
    for level, value in product(reversed(range(bits)), coords):
        index = 2 * index + ((value >> level ^ index) & 1)
    return index


def test_report_matches_python_reference(spark, tmp_path):
    texts = [
        *make_edge_case_documents(),
        *((100 + i, " ".join(random_words(i % 90, i % 30))) for i in range(150)),
    ]
    rows = [
        (*row, [None, "de", "en", "en"][i % 4], [None, *"abbbbc"][i % 7], 0)
        for i, row in enumerate(texts)
    ]
    pq.write_table(make_arrow_table(DOCUMENTS, rows), tmp_path / "documents.parquet")
    contents = [(row[1] or "").encode() for row in rows]
    points = [
        (row[2] or "", row[3] or "", len(content) + 16)
        for row, content in zip(rows, contents)
    ]
    axes = [sorted(axis) for axis in zip(*points)]

    def sort_key(i: int) -> tuple:
        cell = [
            (axis.index(value) + axis.count(value) // 2) * 64 // len(rows)
            for axis, value in zip(axes, points[i])
        ]
        return (
            curve_index(cell, 6),
            zlib.crc32(contents[i]),
            -1 if rows[i][0] is None else rows[i][0],
        )

    expected = []
    shards = [rank * 40 // len(rows) for rank in range(len(rows))]
    for rank, (i, shard) in enumerate(
        zip(sorted(range(len(rows)), key=sort_key), shards)
    ):
        index, checksum, _ = sort_key(i)
        expected.append(
            (
                rows[i][0],
                points[i][2],
                checksum,
                "rows",
                shard,
                rank - shards.index(shard),
                None,
                index,
            )
        )
    assert sort_rows(
        queries.hilbert_shards(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)
