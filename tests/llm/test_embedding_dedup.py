"""Test sign-hashing LSH against all-pairs cosine similarity, and connected components against a Python reference."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.embedding_dedup import SignHashing, find_duplicate_vectors
from tests.llm.support import sort_rows, smallest_ids, smallest_reachable
from tests.support import make_df, values

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def cosine_similarity(left: list | None, right: list | None) -> float:
    if (
        not left
        or not right
        or len(left) != len(right)
        or None in left
        or None in right
    ):
        return math.nan
    return math.sumprod(left, right) / (
        math.hypot(*left) * math.hypot(*right) or math.nan
    )


def make_near_duplicate_vectors() -> list[tuple]:
    """Return a cluster spanning the similarity threshold, a chain along an arc, duplicates, singletons and invalid vectors."""
    rng = np.random.default_rng(0)
    centroid = rng.standard_normal(16)
    vectors = [
        *(centroid + 0.22 * rng.standard_normal((90, 16))),
        *rng.standard_normal((150, 16)),
    ]
    vectors += [
        np.array([math.cos(step * 0.3), math.sin(step * 0.3), 0]) for step in range(12)
    ]
    vectors += [centroid] * 30 + [
        centroid * 1e30,
        centroid * 1e-30,
        -centroid,
        centroid[:15],
    ]
    ids = (10 + rng.permutation(999)).tolist()
    rows = [
        (vec_id, vector.astype(np.float32).tolist())
        for vec_id, vector in zip(ids, vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    return [
        *rows,
        *enumerate(invalid_vectors),
        (None, rows[0][1]),
        (None, [7.0]),
        rows[100],
        (rows[101][0], rows[1][1]),
    ]


@pytest.mark.parametrize("tile_rows", [1024, 16])
def test_link_counts_and_components_match_brute_force(spark, tile_rows):
    rows = make_near_duplicate_vectors()
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if cosine_similarity(rows[a][1], rows[b][1]) >= 0.95
    ]
    ids = [vec_id for vec_id, _ in rows]
    n_links = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    expected = [
        (*row, row[0] is not None and row[0] == row[2])
        for row in zip(ids, n_links, smallest_ids(ids, edges))
    ]
    vectors_df = (
        make_df(spark, VECTOR_SCHEMA, rows)
        .repartition(3)
        .withColumns({name: F.lit("x") for name in ("node", "kept")})
    )
    assert sort_rows(
        find_duplicate_vectors(
            vectors_df, miss_rate=1e-6, tile_rows=tile_rows
        ).collect()
    ) == sort_rows(expected)


def test_dense_cluster_skips_pairwise_comparison(spark):
    """With tile_rows=2, comparing every pair of slices would produce over a billion tiles."""
    cluster = 1 + 0.02 * np.random.default_rng(0).standard_normal((30_000, 16))
    result_df = find_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, list(enumerate(cluster.tolist()))), tile_rows=2
    )
    assert values(
        result_df.groupBy("n_links", "component_id").count(), "n_links", "count"
    ) == [(29_999, 30_000)]


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**9])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    lsh = SignHashing.plan(n_vectors, 0.95, 0.01, seed=0)
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((4000, 64, 2)))[0]
    (keys, sketches), (near_keys, near_sketches) = map(
        lsh.signs, (bases[..., 0], bases @ [0.95, 0.0975**0.5])
    )
    distances = np.unpackbits((sketches ^ near_sketches).view(np.uint8), axis=1).sum(
        axis=1
    )
    assert (
        (keys == near_keys).any(axis=1) & (distances <= lsh.max_sketch_distance)
    ).mean() > 0.98


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    result_df = connected_components(
        make_df(
            spark,
            "node bigint, other bigint",
            [*edges, *edges[:9], (70, 70), (5, None)],
        )
    )
    expected = [
        (node, root)
        for node, root in enumerate(smallest_reachable(300, edges))
        if node != root
    ]
    assert values(result_df, "node", "component") == expected
