"""K-means clustering of vectors, with results that are independent of partitioning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.vectors import to_matrix

CENTROID_SCHEMA = "cell_id int, documents bigint, embedding array<double>"

_SAMPLES_PER_CLUSTER = 128
_SEED_CANDIDATES = 4
_SAMPLE_ITERATIONS = 12
_MAX_ITERATIONS = 100


def is_sampled(
    row_id: str, population: Column | int, sample_size: Column | int
) -> Column:
    """Return a predicate that samples about ``sample_size`` of ``population`` rows by ID hash, or all if fewer."""
    return F.pmod(F.xxhash64(F.lit("sample"), row_id), F.lit(population)) < sample_size


def nearest_centroids(centroids: np.ndarray, k: int) -> Column:
    """Return the unordered indices of the ``k`` centroids nearest to each row's ``embedding``, without a shuffle."""
    k = min(k, len(centroids))

    @F.arrow_udf("array<bigint>")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        indices = np.argpartition(
            _shifted_squared_distances(to_matrix(embeddings), centroids), k - 1, axis=1
        )[:, :k]
        return pa.FixedSizeListArray.from_arrays(indices.ravel(), k).cast(
            pa.list_(pa.int64())
        )

    return find_nearest("embedding")


def init_centroids(sample: pa.Table, num_clusters: int) -> np.ndarray:
    """Compute up to ``num_clusters`` initial centroids from a document sample, dropping empty clusters.

    Seeds are chosen with greedy k-means++ and refined with a few Lloyd iterations.
    """
    vectors = to_matrix(sample.sort_by("doc_id")["embedding"])
    sq_norms = (vectors**2).sum(axis=1)
    rng = np.random.default_rng(0)
    seeds = [0]
    min_sq_dists = ((vectors - vectors[0]) ** 2).sum(axis=1)
    while len(seeds) < num_clusters and min_sq_dists.any():
        candidates = rng.choice(
            len(vectors), _SEED_CANDIDATES, p=min_sq_dists / min_sq_dists.sum()
        )
        new_sq_dists = np.clip(
            _shifted_squared_distances(vectors, vectors[candidates]).T + sq_norms,
            0,
            min_sq_dists,
        )
        best = new_sq_dists.sum(axis=1).argmin()
        seeds.append(candidates[best])
        min_sq_dists = new_sq_dists[best]
    centroids = np.unique(vectors[seeds], axis=0)
    for _ in range(_SAMPLE_ITERATIONS):
        sizes, sums = _sum_by_cluster(
            vectors, _assign_clusters(vectors, centroids), len(centroids)
        )
        centroids = _round_centroids(_update_centroids(sizes, sums, centroids))
    return centroids[np.unique(_assign_clusters(vectors, centroids))]


def fit_kmeans(
    documents: DataFrame, num_clusters: int = 32, min_stable_ratio: float = 0.975
) -> tuple[DataFrame, DataFrame]:
    """Return up to ``num_clusters`` centroids, and the documents with their ``cell_id`` and ``distance``.

    Centroids are initialized from a bounded sample. Each iteration then sums all vectors by cluster on the executors,
    until at least ``min_stable_ratio`` of the documents keep their cluster assignment.
    """
    spark = documents.sparkSession
    doc_count = documents.count()
    if doc_count == 0:
        empty_assignments = documents.withColumns(
            {"cell_id": F.lit(0), "distance": F.lit(0.0)}
        )
        return spark.createDataFrame([], CENTROID_SCHEMA), empty_assignments

    sample = documents.filter(
        is_sampled("doc_id", doc_count, _SAMPLES_PER_CLUSTER * num_clusters)
    ).select("doc_id", "embedding")
    centroids = init_centroids(sample.toArrow(), num_clusters)
    sizes, means, _ = _run_assignment_step(documents, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        next_sizes, next_means, reassigned_count = _run_assignment_step(
            documents, _round_centroids(means), centroids
        )
        if reassigned_count <= (1 - min_stable_ratio) * doc_count:
            break
        centroids, sizes, means = _round_centroids(means), next_sizes, next_means
    else:
        raise RuntimeError(f"the cells did not settle in {_MAX_ITERATIONS} passes")

    @F.arrow_udf("cell_id int, distance double")
    def assign_cluster(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings)
        labels = _assign_clusters(vectors, centroids)
        distances = np.linalg.norm(vectors - means[labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], names=["cell_id", "distance"]
        )

    nonempty = np.flatnonzero(sizes)
    centroid_table = pa.table(
        {
            "cell_id": nonempty,
            "documents": sizes[nonempty],
            "embedding": means[nonempty].tolist(),
        }
    )
    assignments = documents.withColumn("_cell", assign_cluster("embedding")).select(
        *documents.columns, "_cell.*"
    )
    return spark.createDataFrame(centroid_table, CENTROID_SCHEMA), assignments


def _run_assignment_step(
    documents: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return cluster sizes and means under ``centroids``, and the reassignment count relative to ``prev_centroids``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), 2 + centroids.shape[1]))
        for batch in batches:
            vectors = to_matrix(batch["embedding"])
            labels = _assign_clusters(vectors, centroids)
            reassigned = np.bincount(
                labels[labels != _assign_clusters(vectors, prev_centroids)],
                minlength=len(centroids),
            )
            totals += np.column_stack(
                [reassigned, *_sum_by_cluster(vectors, labels, len(centroids))]
            )
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = documents.select("embedding").mapInArrow(
        aggregate_partition, "slot bigint, total double"
    )
    merged_sums = (
        partial_sums.groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("slot")
    )
    totals = merged_sums["total"].to_numpy().reshape(len(centroids), -1)
    sizes = totals[:, 1].astype(np.int64)
    return (
        sizes,
        _update_centroids(sizes, totals[:, 2:], centroids),
        int(totals[:, 0].sum()),
    )


def _shifted_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each vector's squared norm, which does not affect the centroid ranking."""
    distances = vectors @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    return distances


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _shifted_squared_distances(vectors, centroids).argmin(axis=1)


def _sum_by_cluster(
    vectors: np.ndarray, labels: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = [
        np.bincount(labels, weights=coordinate, minlength=num_clusters)
        for coordinate in vectors.T
    ]
    return np.bincount(labels, minlength=num_clusters), np.column_stack(sums)


def _update_centroids(
    sizes: np.ndarray, sums: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster; an empty cluster keeps its current centroid."""
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)


def _round_centroids(centroids: np.ndarray) -> np.ndarray:
    """Round centroids to float32 precision, dropping the low-order bits that depend on summation order."""
    return centroids.astype(np.float32).astype(np.float64)
