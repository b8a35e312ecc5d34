"""Exact nearest-neighbour search with distance-based pruning for large scopes, such as business accounts.

Documents in a large scope are clustered into k-means cells. By the triangle inequality, if a request is at distance
``d`` from the centroid of a cell with radius ``r``, every document in that cell is between ``d - r`` and ``d + r``
away. The upper bounds limit the k-th nearest distance, and cells whose lower bound exceeds that limit are pruned.
Centroids are computed from a sample, but only affect how much is pruned: results match ``vectors.knn_join``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.operators.clustering import is_sampled, init_centroids
from ledgerspark.operators.skew import LookupTable
from ledgerspark.operators.vectors import (
    APPROX_DISTANCE_TOLERANCE,
    Tiling,
    to_matrix,
    knn_join,
)
from ledgerspark.sources.workspace import materialize

_CELLS_PER_TILE = 8
_MAX_CELLS = 512
_SEEDS_PER_CELL = 16
# Assigning a document costs one distance computation per cell, so there must be far fewer cells than requests.
_REQUESTS_PER_CELL = 8


def knn_search_with_pruning(
    documents: DataFrame,
    requests: DataFrame,
    scope: Sequence[str],
    count: int,
    decimals: int | None = None,
) -> DataFrame:
    """Run ``vectors.knn_join`` with fewer distance computations in scopes with many documents and requests."""
    tiling = Tiling(documents, requests, scope)
    assignments = assign_to_cells(
        tiling, count, 0 if decimals is None else 10.0**-decimals
    )
    if assignments is None:
        return tiling.search(count, decimals)
    return knn_join(*assignments, [*scope, "_cell"], count, decimals).drop("_cell")


def assign_to_cells(
    tiling: Tiling, count: int, tolerance: float = 0
) -> tuple[DataFrame, DataFrame] | None:
    """Assign each document a ``_cell`` and each request its candidate cells. Return None if pruning would not help.

    Distances that differ by less than ``tolerance`` are treated as ties. Unpruned scopes use a single cell.
    """
    if tiling.oversized is None:
        return None
    scope = tiling.scope
    documents = tiling.documents
    requests = tiling.requests
    cell_count_expr = f"least({_CELLS_PER_TILE} * _document_blocks, _requests div {_REQUESTS_PER_CELL}, {_MAX_CELLS})"
    plan = tiling.oversized.withColumn("_cells", F.expr(cell_count_expr)).filter(
        "_document_blocks > 1 and _cells > 1"
    )
    if plan.isEmpty():
        return None
    skewed_scopes = LookupTable(plan, scope)
    skewed_documents, skewed_requests = (
        skewed_scopes.join(df, "inner") for df in (documents, requests)
    )

    sample = skewed_documents.filter(
        is_sampled("doc_id", F.col("_documents"), _SEEDS_PER_CELL * F.col("_cells"))
    )
    centroids = _find_centroids(sample, [*scope, "_document_blocks", "_request_blocks"])
    assigned = _apply_per_block(
        skewed_documents,
        "doc_id",
        centroids,
        scope,
        "_document_blocks",
        _place,
        "_cell int, _gap double",
    )
    assigned = materialize(
        assigned.select(*documents.columns, "_cell", "_gap"), "placed-documents"
    )
    cells = assigned.groupBy(*scope, "_cell").agg(
        F.count("*").alias("size"), F.max("_gap").alias("radius")
    )

    def select_cells(request_vectors: np.ndarray, scope_cells: pa.Table) -> list:
        return [_find_candidate_cells(request_vectors, scope_cells, count, tolerance)]

    cells = cells.join(centroids, [*scope, "_cell"])
    candidates = _apply_per_block(
        skewed_requests,
        "request_id",
        cells,
        scope,
        "_request_blocks",
        select_cells,
        "_visited array<int>",
    )
    probes = candidates.select(*requests.columns, F.explode("_visited").alias("_cell"))
    unpruned = (
        skewed_scopes.join(df, "left_anti").withColumn("_cell", F.lit(0))
        for df in (documents, requests)
    )
    return tuple(
        map(
            DataFrame.unionByName,
            (assigned.drop("_gap"), materialize(probes, "probes")),
            unpruned,
        )
    )


def _find_centroids(sample: DataFrame, group_keys: list[str]) -> DataFrame:
    def compute_centroids(group: pa.Table) -> pa.Table:
        centroids = init_centroids(group, group["_cells"][0].as_py())
        table = group.select(group_keys).take(np.zeros(len(centroids), np.int64))
        table = table.append_column(
            "_cell", pa.array(range(len(centroids)), pa.int32())
        )
        return table.append_column("centre", pa.array(centroids.tolist()))

    schema = StructType(
        [
            *sample.select(group_keys).schema,
            *StructType.fromDDL("_cell int, centre array<double>"),
        ]
    )
    return materialize(
        sample.groupBy(group_keys).applyInArrow(compute_centroids, schema.toNullable()),
        "centres",
    )


def _apply_per_block(
    df: DataFrame,
    id_col: str,
    cells: DataFrame,
    scope: list[str],
    block_count_col: str,
    func: Callable,
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each block's vectors and all cells in its scope, appending the columns in ``output_ddl``."""
    schema = StructType([*df.schema, *StructType.fromDDL(output_ddl)]).toNullable()

    def process_block(block: pa.Table, scope_cells: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        vectors = to_matrix(block["embedding"])
        # Fall back to a single cell at the origin if the scope's sample was empty.
        fallback = {
            "_cell": pa.array([0], pa.int32()),
            "centre": [[0.0] * vectors.shape[1]],
            "size": [0],
            "radius": [0],
        }
        new_columns = func(
            vectors,
            scope_cells.sort_by("_cell") if len(scope_cells) else pa.table(fallback),
        )
        return pa.table(
            [*block.drop_columns("_block").columns, *new_columns], names=schema.names
        )

    salted = df.withColumn(
        "_block", F.pmod(F.xxhash64(id_col), block_count_col)
    ).groupBy(*scope, "_block")
    replicated = cells.withColumn(
        "_block", F.expr(f"explode(sequence(0L, {block_count_col} - 1))")
    ).groupBy(*scope, "_block")
    return salted.cogroup(replicated).applyInArrow(process_block, schema)


def _place(vectors: np.ndarray, cells: pa.Table) -> list:
    centroids = to_matrix(cells["centre"])
    nearest = _pairwise_distances(vectors, centroids).argmin(axis=1)
    return [
        cells["_cell"].take(nearest),
        np.linalg.norm(vectors - centroids[nearest], axis=1),
    ]


def _find_candidate_cells(
    request_vectors: np.ndarray, cells: pa.Table, count: int, tolerance: float
) -> pa.Array:
    """Return, per request, the cells whose lower bound is within the upper bound on the top ``count`` distances."""
    centroids = to_matrix(cells["centre"])
    sizes = cells["size"].to_numpy()
    radii = cells["radius"].to_numpy()
    distances = _pairwise_distances(request_vectors, centroids)
    sort_order = np.argsort(distances + radii, axis=1)
    upper_bounds = np.take_along_axis(distances + radii, sort_order, axis=1)
    kth_bound = np.where(
        sizes[sort_order].cumsum(axis=1) >= count, upper_bounds, np.inf
    ).min(axis=1)
    error_scale = (
        (request_vectors**2).sum(axis=1)
        + (centroids**2).sum(axis=1).max()
        + radii.max() ** 2
    )
    is_candidate = (
        distances - radii
        <= (
            kth_bound + 2 * np.sqrt(APPROX_DISTANCE_TOLERANCE * error_scale) + tolerance
        )[:, None]
    )
    offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, cells["_cell"].to_numpy()[np.nonzero(is_candidate)[1]]
    )


def _pairwise_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_distances = (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))
