"""Embedding deduplication with random-hyperplane LSH (Charikar, 2002), cosine similarity and connected components.

Two vectors at angle ``a`` lie on the same side of a random hyperplane with probability ``1 - a / pi``. Each hash table
keys a vector by its sign bits for several hyperplanes, and vectors that collide in any table are compared. Buckets are
processed in two passes: the first finds candidates using a 16-byte sketch of additional sign bits per vector, and the
second compares the full vectors of those candidates exactly.

Vectors within half the threshold angle of a centroid are all near-duplicates of each other. Edges in such a *clique*
are counted without pairwise comparison, so a dense cluster holding a large share of the rows takes linear time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import lists_from_offsets
from ledgerspark.llm.components import (
    connected_components,
    with_component,
    with_component_id,
)
from ledgerspark.operators.skew import lookup_join
from ledgerspark.sources.workspace import materialize, scratch_scope

_SKETCH_BITS = 128
_BUCKET_ROWS = 256
_MIN_KEY_BITS = 4
# Sample size for finding centroids. The sample only affects which pairs can skip comparison.
_SAMPLE_ROWS = 2048
_MIN_SAMPLED_CLUSTER_SIZE = 4


@dataclass(frozen=True)
class SignHashing:
    """LSH tables for finding pairs with a cosine similarity of at least ``threshold``."""

    threshold: float
    key_bits: int
    n_tables: int
    max_sketch_distance: int
    seed: int

    @classmethod
    def plan(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "SignHashing":
        """Choose a key length that keeps buckets small, and enough tables to meet ``miss_rate`` at the threshold."""
        if not (0 < threshold < 1 and 0 < miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")
        p_flip = math.acos(threshold) / math.pi
        key_bits = max(_MIN_KEY_BITS, (n_vectors // _BUCKET_ROWS).bit_length())
        n_tables = math.ceil(
            math.log(0.9 * miss_rate) / math.log1p(-((1 - p_flip) ** key_bits))
        )
        pmf = (
            math.comb(_SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (_SKETCH_BITS - n)
            for n in range(_SKETCH_BITS)
        )
        max_distance = sum(cdf < 1 - 0.1 * miss_rate for cdf in accumulate(pmf))
        return cls(threshold, key_bits, n_tables, max_distance, seed)

    def signs(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's per-table keys and its sketch. Vectors of different dimensions never share a key."""
        dim = vectors.shape[1]
        n_planes = _SKETCH_BITS + self.n_tables * self.key_bits
        sign_bits = (
            vectors @ np.random.default_rng(self.seed).standard_normal((dim, n_planes))
            > 0
        )
        keys = sign_bits[:, _SKETCH_BITS:].reshape(-1, self.n_tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )
        return keys + (dim << self.key_bits), np.packbits(
            sign_bits[:, :_SKETCH_BITS], axis=1
        ).view(np.int64)


def find_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors (``vec_id``, ``embedding``) into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``.

    Linked vectors always have a cosine similarity of at least ``threshold`` in double precision. A pair exactly at the
    threshold is missed with probability ``miss_rate`` regardless of input size, and closer pairs far less often.
    Identical vectors are processed once. Large buckets are split into tiles, which emit edge counts and a spanning
    forest instead of all pairs.

    A vector that is null, empty or zero, or has a null or non-finite element, has no edges, and vectors of different
    dimensions are never linked. Rows with a null or duplicate id are processed normally, but a row with a null id is
    never ``kept``. Empty input yields empty output, and other columns are ignored.
    """
    lsh = SignHashing.plan(vectors.count(), threshold, miss_rate, seed)
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )
    valid_vectors = vectors.filter(is_valid).select("vec_id", "embedding")
    with scratch_scope(vectors.sparkSession) as persist_result:
        hash_vectors = _make_lsh_hasher(
            lsh, _find_dense_cluster_centroids(valid_vectors, threshold)
        )
        nodes = valid_vectors.groupBy("embedding").agg(F.count("*").alias("copies"))
        nodes = nodes.withColumns(
            {"node": F.monotonically_increasing_id(), "hash": hash_vectors("embedding")}
        )
        nodes = materialize(
            nodes.select("node", "embedding", "copies", "hash.*"), "vectors"
        )
        candidate_ids = _apply_per_tile(
            nodes.drop("embedding", "copies"),
            tile_rows,
            _make_sketch_filter(lsh),
            "node bigint",
        )
        candidates = materialize(
            nodes.drop("sketch").join(candidate_ids.distinct(), "node"), "close-vectors"
        )
        edges = _apply_per_tile(
            candidates,
            tile_rows,
            _make_edge_finder(lsh),
            "node bigint, other bigint, n_links bigint",
        )
        edges = materialize(edges.union(_build_clique_edges(nodes)), "vector-links")
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = with_component(
            nodes.join(degrees, "node", "left"), connected_components(edges)
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        members = valid_vectors.join(nodes, "embedding").select(
            "vec_id", n_links.alias("n_links"), "component"
        )
        invalid_vectors = vectors.filter(~is_valid).selectExpr(
            "vec_id", "0L", "bigint(null)"
        )
        groups = with_component_id(members.union(invalid_vectors), "vec_id")
        is_canonical = F.coalesce(
            F.col("vec_id") == F.col("component_id"), F.lit(False)
        )
        return persist_result(
            groups.select(
                "vec_id", "n_links", "component_id", is_canonical.alias("kept")
            ),
            "vector-groups",
        )


def _find_dense_cluster_centroids(
    valid_vectors: DataFrame, threshold: float
) -> dict[int, np.ndarray]:
    """Return the unit centroids of the dense clusters in a sample, keyed by dimension and ordered densest first."""
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(_SAMPLE_ROWS)
        .toArrow()["embedding"]
    )
    dims = pc.list_value_length(sample).to_numpy()
    centroids = {}
    for dim in np.unique(dims).tolist():
        unit_vectors = _normalize_vectors(sample.filter(dims == dim))
        cluster_sums = []
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        is_unassigned = np.ones(len(unit_vectors), bool)
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            if (
                cluster_mask := is_similar[row] & is_unassigned
            ).sum() >= _MIN_SAMPLED_CLUSTER_SIZE:
                cluster_sums.append(unit_vectors[cluster_mask].sum(axis=0))
                is_unassigned &= ~cluster_mask
        if cluster_sums:
            centroids[dim] = cluster_sums / np.linalg.norm(
                cluster_sums, axis=1, keepdims=True
            )
    return centroids


def _make_lsh_hasher(lsh: SignHashing, centroids: dict[int, np.ndarray]):
    """Build an Arrow UDF that returns each vector's LSH keys, sketch and clique id (-1 if it has no clique)."""
    half_angle_cosine = math.sqrt((1 + lsh.threshold) / 2) + 1e-12

    @F.arrow_udf("keys array<bigint>, sketch array<bigint>, clique bigint")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        cliques = np.full(len(vectors), -1)
        keys, sketches = (
            np.empty((len(vectors), width), np.int64)
            for width in (lsh.n_tables, _SKETCH_BITS // 64)
        )
        for dim in np.unique(dims).tolist():
            mask = dims == dim
            unit_vectors = _normalize_vectors(vectors.filter(mask))
            keys[mask], sketches[mask] = lsh.signs(unit_vectors)
            if dim in centroids:
                in_clique = unit_vectors @ centroids[dim].T >= half_angle_cosine
                cliques[mask] = np.where(
                    in_clique.any(axis=1),
                    dim * _SAMPLE_ROWS + in_clique.argmax(axis=1),
                    -1,
                )
        list_arrays = [
            lists_from_offsets(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
            for rows in (keys, sketches)
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, cliques], ["keys", "sketch", "clique"]
        )

    return hash_vectors


def _build_clique_edges(nodes: DataFrame) -> DataFrame:
    """Link each clique member to the clique's smallest node (``other``) and count its ``n_links`` in the clique."""
    members = nodes.filter("clique >= 0").select("node", "clique", "copies")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are fewer cliques than sampled rows.
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "other", "size - copies as n_links"
    )


def _apply_per_tile(
    nodes: DataFrame,
    tile_rows: int,
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to every bucket of every hash table, one tile at a time.

    A large bucket is split into slices, with separate slices for its largest clique. Each pair of slices forms a tile,
    unless both belong to that clique.
    """
    entries = nodes.select("*", F.posexplode("keys").alias("table", "key")).drop("keys")
    clique_counts = entries.groupBy("table", "key", "clique").agg(
        F.count("*").alias("n")
    )
    sizes = clique_counts.withColumn(
        "n_inside", F.expr("if(clique < 0, 0, n)")
    ).groupBy("table", "key")
    sizes = sizes.agg(
        F.expr("sum(n) as n"),
        F.expr("max(struct(n_inside as n, nullif(clique, -1) as clique)) as main"),
    )
    large_buckets = sizes.filter(F.col("n") > tile_rows).selectExpr(
        "table",
        "key",
        "main.clique as main_clique",
        f"ceil(main.n / {tile_rows}) as n_inner",
        f"ceil((n - main.n) / {tile_rows}) as n_outer",
    )
    with_sizes = lookup_join(
        entries, materialize(large_buckets, "large-buckets"), ["table", "key"], "left"
    )
    in_main_clique = F.col("clique") == F.col("main_clique")
    node_hash = F.xxhash64("node")
    n_inner = F.coalesce("n_inner", F.lit(0))
    n_outer = F.coalesce("n_outer", F.lit(1))
    slice_id = F.when(in_main_clique, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_paired_slices = F.when(in_main_clique, n_outer).otherwise(n_outer + n_inner)
    paired_slice = F.explode(
        F.when(n_paired_slices > 0, F.sequence(F.lit(0), n_paired_slices - 1))
    )
    tiled = with_sizes.select(
        *entries.columns, slice_id.alias("slice"), paired_slice.alias("partner")
    )
    tiled = tiled.withColumns(
        {"row": F.least("slice", "partner"), "column": F.greatest("slice", "partner")}
    )
    return (
        tiled.drop("partner")
        .groupBy("table", "key", "row", "column")
        .applyInArrow(compare_fn, schema)
    )


def _make_sketch_filter(lsh: SignHashing) -> Callable[[pa.Table], pa.Table]:
    """Build a tile filter that keeps nodes whose sketch is within the maximum Hamming distance of another's."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        signs = (
            np.unpackbits(_to_matrix(tile["sketch"]).view(np.uint8), axis=1).astype(
                np.float32
            )
            * 2
            - 1
        )
        src, dst = _find_pairs_above_threshold(
            tile, signs, _SKETCH_BITS - 2 * lsh.max_sketch_distance
        )
        return tile.select(["node"]).filter(
            np.bincount(np.append(src, dst), minlength=len(tile)) > 0
        )

    return filter_candidates


def _make_edge_finder(lsh: SignHashing) -> Callable[[pa.Table], pa.Table]:
    """Build a function that returns the edge count and component root of each linked node in a tile.

    A pair is counted only in the first hash table in which it collides.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        unit_vectors = _normalize_vectors(tile["embedding"])
        src, dst = _find_pairs_above_threshold(tile, unit_vectors, lsh.threshold)
        for keys in (
            lsh.signs(unit_vectors)[0].T[: tile["table"][0].as_py()] if len(src) else ()
        ):
            is_new = keys[src] != keys[dst]
            src, dst = src[is_new], dst[is_new]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        edges = {
            "node": nodes,
            "other": nodes[_find_component_roots(len(tile), src, dst)],
            "n_links": n_links.astype(np.int64),
        }
        return pa.table(edges).filter(n_links > 0)

    return find_edges


def _find_pairs_above_threshold(
    tile: pa.Table, vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's unique index pairs with a dot product of at least ``threshold``, excluding same-clique pairs."""
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    slices = tile["slice"].to_numpy()
    row_idx = np.flatnonzero(slices == row)
    col_idx = np.flatnonzero(slices == column)
    is_match = vectors[row_idx] @ vectors[col_idx].T >= threshold
    cliques = tile["clique"].to_numpy()
    is_match &= (cliques[row_idx, None] != cliques[col_idx]) | (cliques[col_idx] < 0)
    src, dst = np.nonzero(np.triu(is_match, 1) if row == column else is_match)
    return row_idx[src], col_idx[dst]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in the connected component of each row of a tile."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow or underflow when squaring."""
    scaled = _to_matrix(vectors).astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
