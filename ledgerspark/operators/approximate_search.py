"""Approximate nearest-neighbour search across all accounts, using a hierarchical k-means tree.

Cells are split level by level until they hold a few hundred documents. Each request runs a beam search down the
tree, so its cost is logarithmic in the number of documents. The first level has a bounded number of centroids,
which are shipped with the tasks; deeper centroids are stored as DataFrames. Identical vectors cannot be separated
by clustering, so vectors are deduplicated and each has a posting list of its documents.

The required beam width depends on the data, so every search measures its recall and widens the beam as needed.
Neighbouring cells are grouped into shards. A request is shuffled once to each shard it probes and returns one list
of hits per shard, regardless of how many cells it probes there.
"""

import logging
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.defaults import RETRIEVAL_TOP_K, SEARCH_RECALL
from ledgerspark.operators.clustering import (
    is_sampled,
    nearest_centroids,
    init_centroids,
)
from ledgerspark.operators.postings import expand_hits, split_vectors_and_postings
from ledgerspark.operators.skew import lookup_join
from ledgerspark.operators.vectors import (
    PART,
    PARTS,
    Tiling,
    knn_join,
    broadcast_knn_join,
)
from ledgerspark.session import SEARCH_TILE_ROWS, get_setting
from ledgerspark.sources.workspace import materialize

log = logging.getLogger(__name__)

_SEEDS_PER_CHILD = 24
# Adding a tree level is only worthwhile once cells reach this multiple of the leaf size.
_WORTH_SPLITTING = 8
# Number of requests sampled to estimate recall. For much larger batches, the beam is tuned on the sample first.
_CHECKED_REQUESTS = 256
_WORTH_A_TRIAL = 64 * _CHECKED_REQUESTS
# Sample recall must exceed the target by this many standard errors to generalise to all requests.
_RECALL_MARGIN = 3
# Fall back to exact search with large tiles once the beam exceeds this fraction of the cells.
_WIDEST_SHARE = 1 / 8
# Maximum beam width below the top level. Beyond it, requests probe whole cells of the parent level instead.
_WIDEST_BEAM = 128
# Maximum shard size in standard tiles, and target shards per core. Shards are made smaller to meet that target.
_TILES_PER_SHARD = 8
_SHARDS_PER_CORE = 2


def approximate_knn_search(
    documents: DataFrame,
    requests: DataFrame,
    count: int = RETRIEVAL_TOP_K,
    *,
    recall: float = SEARCH_RECALL,
    leaf_size: int = 256,
    max_children: int = 1024,
) -> DataFrame:
    """Return the top ``count`` documents from each request's nearest cells, with exact distances.

    Vectors must pass ``filter_valid_vectors``. The beam widens until the target ``recall`` is met; see
    ``CellTree.checked_search``.
    """
    documents = documents.select("doc_id", "embedding")
    requests = requests.select("request_id", "embedding")
    if documents.isEmpty() or requests.isEmpty():
        return search_exactly(documents.limit(0), requests.limit(0), count)
    tree = CellTree.build(documents, leaf_size, max_children)
    return tree.checked_search(requests, count, count, recall).drop("cell")


def search_exactly(
    documents: DataFrame, requests: DataFrame, count: int, tile_rows: int | None = None
) -> DataFrame:
    """Return each request's ``count`` nearest documents by brute-force search in tiles of bounded size."""
    documents, requests = (
        df.withColumn("_everywhere", F.lit(True)) for df in (documents, requests)
    )
    return (
        Tiling(documents, requests, ["_everywhere"], tile_rows)
        .search(count)
        .drop("_everywhere")
    )


@dataclass(frozen=True)
class CellTree:
    """Hierarchical k-means index of deduplicated vectors, with per-level centroids and posting lists.

    ``placed`` assigns each vector to a leaf ``cell``. Below the top level, a cell's parent is ``cell // max_children``.
    """

    first_centres: np.ndarray
    deeper_centres: list[DataFrame]
    placed: DataFrame
    postings: DataFrame
    max_children: int

    @classmethod
    def build(
        cls, documents: DataFrame, leaf_size: int, max_children: int
    ) -> "CellTree":
        """Build the index from ``documents``, which must not be empty."""
        vectors, postings = split_vectors_and_postings(documents)
        vectors = materialize(vectors, "vectors")
        vector_count = vectors.count()
        top_cell_count = min(math.ceil(vector_count / leaf_size), max_children)
        sample = vectors.filter(
            is_sampled("doc_id", vector_count, _SEEDS_PER_CHILD * top_cell_count)
        )
        top_centroids = init_centroids(
            sample.select("doc_id", "embedding").toArrow(), top_cell_count
        )
        top_cell = nearest_centroids(top_centroids, 1)[0]
        assigned_vectors = materialize(vectors.withColumn("cell", top_cell), "cells")

        lower_centroids = []
        depth = math.ceil(
            math.log(vector_count / (_WORTH_SPLITTING * leaf_size), max_children)
        )
        for levels_left in range(depth - 1, 0, -1):
            child_count = F.least(
                F.ceil(F.pow(F.count("*") / leaf_size, 1 / levels_left)),
                F.lit(max_children),
            )
            split_plan = assigned_vectors.groupBy("cell").agg(
                F.count("*").alias("size"), child_count.alias("children")
            )
            assigned_vectors, centroids = _split_cells(
                assigned_vectors, split_plan, max_children
            )
            lower_centroids.append(centroids)
        return cls(
            top_centroids, lower_centroids, assigned_vectors, postings, max_children
        )

    def probes(self, requests: DataFrame, beam: int) -> DataFrame:
        """Return a row for each of a request's ``beam`` nearest leaf cells. Upper levels use half the beam width."""
        return (
            self._visits(requests, beam, len(self.deeper_centres))
            .withColumn("cell", F.explode(PARTS))
            .drop(PARTS)
        )

    def search(
        self, requests: DataFrame, beam: int, count: int, level: int | None = None
    ) -> DataFrame:
        """Return the top ``count`` documents in the leaf cells from ``probes``, shuffling only those cells' vectors.

        If ``level`` is given (0 is the top), the nearest cells at that level are scanned in full instead.
        """
        level = len(self.deeper_centres) if level is None else level
        probes = self._visits(requests, beam, level)
        probed_cells = probes.select(F.explode(PARTS).alias(PART)).distinct()
        candidates = lookup_join(
            self.placed.withColumn(PART, self._cell_at(level)),
            probed_cells,
            [PART],
            "left_semi",
        )
        return self._documents(
            self._nearest_in_cells(candidates, probes, level, count), count
        )

    def checked_search(
        self, requests: DataFrame, beam: int, count: int, recall: float
    ) -> DataFrame:
        """Run ``search`` starting with ``beam`` leaf cells, validating against exact search on a sample of requests.

        The beam width doubles at every level until the target ``recall`` is met and every request has enough hits.
        If the beam gets too wide, the search falls back to the larger cells of the parent level and ultimately to
        exact search, so it makes no assumptions about the data distribution.
        """
        request_count, id_count = requests.agg(
            F.count("*"), F.count_distinct("request_id")
        ).first()
        if id_count != request_count:
            raise ValueError("request ids must be unique and not null")
        if not request_count:
            return self._documents(
                search_exactly(self.placed.limit(0), requests, count), count
            )
        document_count = self.postings.count()
        cell_count = self.placed.select("cell").distinct().count()
        initial_beam, level = beam, len(self.deeper_centres)
        sampled_requests = requests.filter(
            is_sampled("request_id", request_count, _CHECKED_REQUESTS)
        )
        sample = sampled_requests.toArrow()
        exact_hits = self._documents(
            broadcast_knn_join(self.placed.drop("cell"), sample, count), count
        )
        reach = materialize(
            exact_hits.groupBy("request_id").agg(F.max("distance").alias("reach")),
            "true-reach",
        )

        def meets_targets(hits: DataFrame, batch_size: int) -> bool:
            if hits.count() < batch_size * min(count, document_count):
                log.info(
                    "%d cells of level %d left requests short of hits", beam, level
                )
                return False
            mean_recall, std_error = _estimate_recall(hits, reach, request_count)
            log.info(
                "%d cells of level %d gave recall %.3f on %d requests",
                beam,
                level,
                mean_recall,
                sample.num_rows,
            )
            return mean_recall - _RECALL_MARGIN * std_error >= recall

        batches = [(requests, request_count)]
        if request_count > _WORTH_A_TRIAL:
            batches.insert(0, (sampled_requests, sample.num_rows))
        for batch, batch_size in batches:
            while not meets_targets(
                hits := self.search(batch, beam, count, level), batch_size
            ):
                beam *= 2
                if beam > _WIDEST_SHARE * cell_count:
                    log.info("searching all %d cells exactly", cell_count)
                    return self._documents(
                        search_exactly(self.placed, requests, count, self._shard_rows),
                        count,
                    )
                if level and beam > _WIDEST_BEAM:
                    beam, level = initial_beam, level - 1
                    cell_count = (
                        self.placed.select(self._cell_at(level)).distinct().count()
                    )
        return hits

    def _cell_at(self, level: int) -> Column:
        """Return the ID of a leaf ``cell``'s ancestor at ``level``."""
        return F.expr(
            f"cell div {self.max_children ** (len(self.deeper_centres) - level)}"
        )

    def _visits(self, requests: DataFrame, beam: int, level: int) -> DataFrame:
        """Add a ``PARTS`` column listing each request's ``beam`` nearest cells at ``level``."""
        beam_widths = [(beam + 1) // 2] * level + [beam]
        probes = materialize(
            requests.withColumn(
                PARTS, nearest_centroids(self.first_centres, beam_widths[0])
            ),
            "probes",
        )
        for parent_level, (centroids, width) in enumerate(
            zip(self.deeper_centres, beam_widths[1:])
        ):
            children = self._nearest_in_cells(
                centroids.withColumnRenamed("cell", PART), probes, parent_level, width
            )
            cells_by_request = children.groupBy("request_id").agg(
                F.collect_list("doc_id").alias(PARTS)
            )
            probes = materialize(
                cells_by_request.join(requests, "request_id"), "probes"
            )
        return probes

    def _nearest_in_cells(
        self, documents: DataFrame, probes: DataFrame, level: int, count: int
    ) -> DataFrame:
        """Run a k-NN join over the documents whose ``PART`` (a cell at ``level``) each request probes."""
        offsets, counts = (
            f"array({', '.join(map(str, values))})" for values in self._shards
        )

        def build_shard_expr(cell: str) -> str:
            top_cell, subcell = (
                f"{cell} div {self.max_children ** max(level - depth, 0)}"
                for depth in (0, 1)
            )
            return f"get({offsets}, int({top_cell})) + pmod({subcell}, get({counts}, int({top_cell})))"

        probes = probes.withColumn(
            "_shards", F.expr(f"transform({PARTS}, part -> {build_shard_expr('part')})")
        )
        probes = probes.withColumn("_shard", F.explode(F.array_distinct("_shards")))
        probes = probes.withColumn(
            PARTS, F.expr(f"filter({PARTS}, (part, place) -> _shards[place] = _shard)")
        )
        documents = documents.withColumn("_shard", F.expr(build_shard_expr(PART)))
        tile_rows = _TILES_PER_SHARD * get_setting(
            documents.sparkSession, SEARCH_TILE_ROWS
        )
        return (
            Tiling(documents, probes.drop("_shards"), ["_shard"], tile_rows)
            .search(count)
            .drop("_shard")
        )

    @cached_property
    def _first_sizes(self) -> list[int]:
        """The number of vectors in each top-level cell."""
        sizes = dict(self.placed.groupBy(self._cell_at(0)).count().collect())
        return [sizes.get(cell, 0) for cell in range(len(self.first_centres))]

    @cached_property
    def _shard_rows(self) -> int:
        spark = self.placed.sparkSession
        target_rows = sum(self._first_sizes) // (
            _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        tile_rows = get_setting(spark, SEARCH_TILE_ROWS)
        return min(max(target_rows, tile_rows), _TILES_PER_SHARD * tile_rows)

    @cached_property
    def _shards(self) -> tuple[list[int], list[int]]:
        return _assign_cells_to_shards(
            self.first_centres, self._first_sizes, self._shard_rows
        )

    def _documents(self, hits: DataFrame, count: int) -> DataFrame:
        document_hits = expand_hits(
            materialize(hits, "vector-hits"),
            self.postings,
            ["vector_id"],
            ["doc_id"],
            count,
        )
        return materialize(document_hits.drop("vector_id"), "hits")


def _assign_cells_to_shards(
    centroids: np.ndarray, sizes: list[int], shard_rows: int
) -> tuple[list[int], list[int]]:
    """Return each cell's first shard ID and shard count. The assignment does not affect search results.

    Each shard is seeded with the unassigned cell farthest from the mean, then greedily filled with its nearest cells.
    """
    offsets = [0] * len(sizes)
    counts = [max(math.ceil(size / shard_rows), 1) for size in sizes]
    unassigned, shard_id = np.arange(len(sizes)), 0
    while len(unassigned):
        points = centroids[unassigned]
        seed_centroid = points[
            ((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()
        ]
        unassigned = unassigned[
            ((points - seed_centroid) ** 2).sum(axis=1).argsort(kind="stable")
        ]
        cutoff = np.searchsorted(
            np.take(sizes, unassigned).cumsum(), shard_rows, side="right"
        )
        shard_cells, unassigned = np.split(unassigned, [max(cutoff, 1)])
        for cell in shard_cells:
            offsets[cell] = shard_id
        shard_id += counts[shard_cells[0]]
    return offsets, counts


def _estimate_recall(
    hits: DataFrame, reach: DataFrame, request_count: int
) -> tuple[float, float]:
    """Return the mean recall of the sampled requests and its standard error as an estimate for all requests.

    ``reach`` holds each sampled request's exact k-th neighbour distance. Hits within it count as true neighbours.
    """
    recalls = (
        hits.join(reach, "request_id")
        .groupBy("request_id")
        .agg(F.expr("avg(int(distance <= reach)) as share"))
    )
    mean, stddev, sample_size = recalls.agg(
        F.avg("share"), F.stddev_pop("share"), F.count("*")
    ).first()
    return mean, stddev * math.sqrt(1 / sample_size - 1 / request_count)


def _split_cells(
    documents: DataFrame, split_plan: DataFrame, max_children: int
) -> tuple[DataFrame, DataFrame]:
    """Split each cell, returning the documents reassigned to child cells and the child centroids.

    Centroids are searched like documents: ``cell`` is the parent cell ID and ``doc_id`` is the child cell ID.
    """

    def compute_child_centroids(sample: pa.Table) -> pa.Table:
        parent_cell = sample["cell"][0].as_py()
        centroids = init_centroids(sample, sample["children"][0].as_py())
        return pa.table(
            {
                "cell": np.full(len(centroids), parent_cell),
                "doc_id": parent_cell * max_children + np.arange(len(centroids)),
                "embedding": pa.array(centroids.tolist(), pa.list_(pa.float32())),
            }
        )

    documents_with_plan = lookup_join(documents, split_plan, ["cell"], "inner")
    samples = documents_with_plan.filter(
        is_sampled("doc_id", F.col("size"), _SEEDS_PER_CHILD * F.col("children"))
    )
    schema = "cell bigint, doc_id bigint, embedding array<float>"
    centroids = materialize(
        samples.groupBy("cell").applyInArrow(compute_child_centroids, schema), "centres"
    )
    assignments = _find_nearest_child_cells(
        documents.withColumnRenamed("doc_id", "request_id"), centroids, 1
    )
    reassigned = documents.drop("cell").join(
        assignments.withColumnRenamed("request_id", "doc_id"), "doc_id"
    )
    return materialize(reassigned, "cells"), centroids


def _find_nearest_child_cells(
    probes: DataFrame, centroids: DataFrame, beam: int
) -> DataFrame:
    """Return the ``beam`` nearest child cells for each ``request_id``, across all cells it probes."""
    return knn_join(centroids, probes, ["cell"], beam).selectExpr(
        "request_id", "doc_id as cell"
    )
