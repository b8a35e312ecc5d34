"""Exact nearest-neighbour search over the ``embedding`` column.

Documents and requests are cogrouped into tiles of bounded size. Each tile computes distances with a matrix product
and emits only the top-k documents per request, so the cross join is never materialised as rows.

An embedding is either a dense array or a struct of ``SPARSE_COLUMNS``: the vector's ``length``, its non-zero indices
(``slots``) and their values (``weights``). If ``slots`` is null, ``weights`` holds the dense vector.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.defaults import EMBEDDING_DIM
from ledgerspark.operators.common import top_n_per_group
from ledgerspark.operators.skew import SPLITS_PER_TASK, LookupTable
from ledgerspark.schemas import column_names
from ledgerspark.session import SEARCH_TILE_ROWS, get_setting, get_shuffle_partitions
from ledgerspark.sources.workspace import materialize

SPARSE_COLUMNS = "length int, slots array<int>, weights array<float>"
# A request with a ``PARTS`` list is compared only with documents in its scope whose ``PART`` is in that list.
PART, PARTS = "_part", "_parts"

# Number of distances held in memory at once, and a conservative bound on the relative error of their approximation.
_PAIRS_PER_BATCH = 2**18
APPROX_DISTANCE_TOLERANCE = 1e-12
_DIFFERENCES_PER_BATCH = 2**22
_DOCUMENTS_PER_BATCH = 2**14


def filter_valid_vectors(df: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Keep rows whose embedding has length ``dim`` and only finite values."""
    # Spark orders NaN above infinity. With no match, array_contains returns null, not false, if the array has a null.
    return df.where(
        f"array_size(embedding) = {dim} and array_max(embedding) < float('inf') "
        "and not array_contains(embedding, float('-inf'))"
    )


def sparse_embedding() -> Column:
    """Build the ``embedding`` struct from a row's ``SPARSE_COLUMNS``."""
    return F.struct(*column_names(SPARSE_COLUMNS)).alias("embedding")


def dense_embedding() -> Column:
    """Convert ``sparse_embedding`` to a dense array."""

    @F.arrow_udf("array<float>")
    def to_dense(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
        )

    return to_dense(sparse_embedding()).alias("embedding")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_struct(vectors.type):
        values = vectors.flatten().to_numpy().astype(np.float64)
        return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
    lengths, slots, weights = vectors.flatten()
    if slots.null_count == len(slots):
        return to_matrix(weights)
    matrix = np.zeros((len(vectors), lengths[0].as_py()))
    row_idx = np.repeat(np.arange(len(vectors)), slots.value_lengths())
    matrix[row_idx, slots.flatten().to_numpy()] = weights.flatten().to_numpy()
    return matrix


def knn_join(
    documents: DataFrame,
    requests: DataFrame,
    scope: Sequence[str],
    count: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return the ``count`` nearest documents for each ``request_id``, using the ``scope`` columns as the join key.

    Vectors must pass ``filter_valid_vectors``, and null keys match nothing. A request may appear in several scopes.
    The result has both sides' columns except the vectors, plus the Euclidean ``distance`` and a 1-based ``hit_rank``,
    with ties broken by lowest ``doc_id``. If ``decimals`` is set, distances are rounded before ranking.
    """
    return Tiling(documents, requests, scope).search(count, decimals)


class Tiling:
    """Splits the documents and requests of a search into tiles, based on their row counts per scope.

    A scope within the size limit is a single tile. ``oversized`` lists any others with their ``_documents`` and
    ``_requests`` counts. For those, each side is hashed into blocks and replicated for every block of the other side.
    """

    def __init__(
        self,
        documents: DataFrame,
        requests: DataFrame,
        scope: Sequence[str],
        tile_rows: int | None = None,
    ):
        self.scope = list(scope)
        self.documents, self.requests = documents.dropna(
            subset=self.scope
        ), requests.dropna(subset=self.scope)
        spark = documents.sparkSession
        tile_rows = tile_rows or get_setting(spark, SEARCH_TILE_ROWS)
        sides = self.documents.select(*scope, F.lit(True).alias("is_document"))
        sides = sides.union(self.requests.select(*scope, F.lit(False))).groupBy(*scope)
        sizes = sides.agg(
            F.expr("count_if(is_document) _documents"),
            F.expr("count_if(not is_document) _requests"),
        )
        blocks = {
            f"_{side}_blocks": F.expr(f"ceil(_{side}s / {tile_rows})")
            for side in ("document", "request")
        }
        is_oversized = F.expr(f"greatest(_documents, _requests) > {tile_rows}")
        total_rows, any_oversized = sizes.agg(
            F.expr("sum(_documents + _requests)"), F.bool_or(is_oversized)
        ).first()
        # Number of hash buckets. Small tiles in the same bucket share one Python call.
        self._bundles = max(
            (total_rows or 0) // tile_rows,
            SPLITS_PER_TASK * get_shuffle_partitions(spark),
        )
        self.oversized = None
        if any_oversized:
            self.oversized = materialize(
                sizes.where(is_oversized).withColumns(blocks), "oversized-scopes"
            )

    def search(self, count: int, decimals: int | None = None) -> DataFrame:
        """Run the nearest-neighbour search. See ``knn_join`` for the output."""
        request_schema = self.requests.drop("embedding", PARTS).schema
        document_schema = self.documents.drop("embedding", PART, *self.scope).schema
        schema = (
            StructType([*request_schema, *document_schema])
            .add("distance", "double")
            .toNullable()
        )
        documents, requests, tile_key = self._tiles()

        def search_bucket(bucket_docs: pa.Table, bucket_requests: pa.Table) -> pa.Table:
            request_idx, doc_idx, distances = _search_tiles(
                bucket_docs, bucket_requests, tile_key, count, decimals
            )
            columns = [
                *bucket_requests.select(request_schema.names).take(request_idx).columns,
                *bucket_docs.select(document_schema.names).take(doc_idx).columns,
                distances,
            ]
            return pa.table(columns, names=schema.names)

        bucket = F.pmod(F.xxhash64(*tile_key), self._bundles)
        left, right = (
            side.withColumn("_bundle", bucket).groupBy("_bundle")
            for side in (documents, requests)
        )
        candidates = left.cogroup(right).applyInArrow(search_bucket, schema)
        return top_n_per_group(
            candidates, ["request_id"], ["distance", "doc_id"], count, "hit_rank"
        )

    def _tiles(self) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the tiled documents, the tiled requests and the tile key columns."""
        if self.oversized is None:
            return self.documents, self.requests, self.scope
        oversized = LookupTable(self.oversized, self.scope)

        def assign_tiles(
            df: DataFrame, id_col: str, block_col: str, other_block_col: str
        ) -> DataFrame:
            # A scope with no rows on the other side produces no tiles.
            with_block_counts = oversized.join(df, "left").where(
                f"not {other_block_col}s <=> 0"
            )
            return with_block_counts.selectExpr(
                *df.columns,
                f"pmod(xxhash64({id_col}), coalesce({block_col}s, 1)) as {block_col}",
                f"explode(sequence(0, coalesce({other_block_col}s, 1) - 1)) as {other_block_col}",
            )

        return (
            assign_tiles(self.documents, "doc_id", "_document_block", "_request_block"),
            assign_tiles(
                self.requests, "request_id", "_request_block", "_document_block"
            ),
            [*self.scope, "_document_block", "_request_block"],
        )


def broadcast_knn_join(
    documents: DataFrame, requests: pa.Table, count: int
) -> DataFrame:
    """Like ``knn_join``, but search all documents for a small set of requests shipped in the task closure."""
    request_ids = requests["request_id"].to_numpy()
    queries = to_matrix(requests["embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for request_idx, doc_idx, distances in _iter_nearest_neighbors(
                queries, to_matrix(batch["embedding"]), ids, count
            ):
                hits = batch.drop_columns("embedding").take(doc_idx)
                yield pa.record_batch(
                    [*hits.columns, request_ids[request_idx], distances], schema.names
                )

    schema = (
        documents.drop("embedding")
        .schema.toNullable()
        .add("request_id", "long")
        .add("distance", "double")
    )
    candidates = documents.mapInArrow(search, schema)
    return top_n_per_group(
        candidates, ["request_id"], ["distance", "doc_id"], count, "hit_rank"
    )


def _search_tiles(
    documents: pa.Table,
    requests: pa.Table,
    tile_key: list[str],
    count: int,
    decimals: int | None,
) -> list[np.ndarray]:
    """Search each tile in a bucket and return the top hits as request row indices, document row indices and distances."""
    document_vectors = documents["embedding"].combine_chunks()
    request_vectors = requests["embedding"].combine_chunks()
    ids = documents["doc_id"].to_numpy()
    top_k = _TopKAccumulator(requests.num_rows, ids, count)
    for doc_rows, request_rows in _iter_candidate_batches(
        documents, requests, tile_key
    ):
        docs = to_matrix(document_vectors.take(doc_rows))
        queries = to_matrix(request_vectors.take(request_rows))
        if pa.types.is_struct(document_vectors.type):
            active_dims = np.append(
                True, docs[:, 1:].any(axis=0) | queries[:, 1:].any(axis=0)
            )
            docs = docs.compress(active_dims, axis=1)
            queries = queries.compress(active_dims, axis=1)
        for request_idx, doc_idx, distances in _iter_nearest_neighbors(
            queries, docs, ids[doc_rows], count, decimals
        ):
            top_k.add(request_rows[request_idx], doc_rows[doc_idx], distances)
    return top_k.settle()


def _iter_candidate_batches(
    documents: pa.Table, requests: pa.Table, tile_key: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of document row indices, each with the row indices of its matching requests."""
    request_idx = np.arange(requests.num_rows)
    request_keys = requests.select(tile_key)
    if PARTS in requests.column_names:
        parts = requests[PARTS].combine_chunks()
        request_idx = np.repeat(request_idx, parts.value_lengths().to_numpy())
        request_keys = request_keys.take(request_idx).append_column(
            PART, parts.flatten()
        )
    key_cols = request_keys.column_names
    doc_groups = documents.select(key_cols).to_pandas().groupby(key_cols).indices
    request_groups = request_keys.to_pandas().groupby(key_cols).indices
    for key in doc_groups.keys() & request_groups.keys():
        doc_rows = doc_groups[key]
        request_rows = request_idx[request_groups[key]]
        for start in range(0, len(doc_rows), _DOCUMENTS_PER_BATCH):
            yield doc_rows[start : start + _DOCUMENTS_PER_BATCH], request_rows


class _TopKAccumulator:
    """Tracks the running top ``count`` hits per request as request indices, document indices and distances."""

    def __init__(self, request_count: int, ids: np.ndarray, count: int):
        self._ids = ids
        self._count = count
        self._reach = np.full(request_count, np.inf)
        self._hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._size = 0

    def add(
        self, request_idx: np.ndarray, doc_idx: np.ndarray, distances: np.ndarray
    ) -> None:
        """Buffer new hits, skipping any beyond their request's current top-k distance cutoff."""
        within_cutoff = distances <= self._reach[request_idx]
        self._hits.append(
            (
                request_idx[within_cutoff],
                doc_idx[within_cutoff],
                distances[within_cutoff],
            )
        )
        self._size += within_cutoff.sum()
        if self._size > 2 * self._count * len(self._reach):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """Prune the buffer to the top ``count`` hits per request and return them."""
        request_idx, doc_idx, distances = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((self._ids[doc_idx], distances, request_idx))
        ranks = _rank_within_run(request_idx[order])
        top_k = order[ranks < self._count]
        kth = order[ranks == self._count - 1]
        self._reach[request_idx[kth]] = distances[kth]
        self._hits, self._size = [
            (request_idx[top_k], doc_idx[top_k], distances[top_k])
        ], len(top_k)
        return list(self._hits[0])


def _iter_nearest_neighbors(
    requests: np.ndarray,
    documents: np.ndarray,
    ids: np.ndarray,
    count: int,
    decimals: int | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each request's nearest documents in batches of request indices, document indices and distances.

    The matrix product only selects a candidate set guaranteed to contain the nearest documents. Candidate distances
    are then computed directly, so identical vectors tie exactly regardless of their tile.
    """
    doc_rows = _limit_duplicate_vectors(documents, ids, count)
    documents, ids, count = (
        documents[doc_rows],
        ids[doc_rows],
        min(count, len(doc_rows)),
    )
    doc_sq_norms = (documents**2).sum(axis=1)
    batch_size = max(1, _PAIRS_PER_BATCH // len(documents))
    rounding = 0 if decimals is None else 10.0**-decimals
    for start in range(0, len(requests), batch_size):
        batch = requests[start : start + batch_size]
        approx_scores = (-2 * batch) @ documents.T
        approx_scores += doc_sq_norms
        sq_norm_bound = doc_sq_norms.max() + (batch**2).sum(axis=1)
        tolerance = APPROX_DISTANCE_TOLERANCE * sq_norm_bound + rounding * (
            3 * np.sqrt(sq_norm_bound) + rounding
        )
        cutoff = (
            np.partition(approx_scores, count - 1, axis=1)[:, count - 1] + tolerance
        )
        request_idx, doc_idx = np.nonzero(approx_scores <= cutoff[:, None])
        chunks = np.array_split(
            np.arange(len(request_idx)),
            len(request_idx) * batch.shape[1] // _DIFFERENCES_PER_BATCH + 1,
        )
        sq_distances = [
            ((batch[request_idx[chunk]] - documents[doc_idx[chunk]]) ** 2).sum(axis=1)
            for chunk in chunks
        ]
        distances = np.sqrt(np.concatenate(sq_distances))
        if decimals is not None:
            distances = distances.round(decimals)
        order = np.lexsort((ids[doc_idx], distances, request_idx))
        top_k = order[_rank_within_run(request_idx) < count]
        yield start + request_idx[top_k], doc_rows[doc_idx[top_k]], distances[top_k]


def _limit_duplicate_vectors(
    documents: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the row indices of the ``count`` lowest ids per distinct vector. Other duplicates can never be hits."""
    as_bytes = documents.view(f"V{documents[0].nbytes}").ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    return order[_rank_within_run(group_ids[order]) < count]


def _rank_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values. The input must be sorted ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
