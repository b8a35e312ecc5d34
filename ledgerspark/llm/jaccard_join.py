"""Exact Jaccard similarity self-join of documents on their word shingles.

Each document is represented by its set of ``shingle_words``-word shingles, after splitting on ASCII whitespace and
lowercasing A-Z. A text with fewer words yields one shingle. Null, empty or blank text yields none and matches nothing.

Identical texts are processed once. Texts that share a signature (see ``compute_prefix_signatures``) become candidate
pairs, which are verified against their full sets. Neither matches per text nor bucket sizes are capped.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import null_to_empty
from ledgerspark.llm.components import (
    connected_components,
    with_component,
    with_component_id,
)
from ledgerspark.llm.corpus import text_digest
from ledgerspark.llm.prefix_signatures import compute_prefix_signatures
from ledgerspark.llm.shingles import CHUNK_BYTES, compute_shingle_set_features
from ledgerspark.sources.workspace import materialize, scratch_scope

_SET_SCHEMA = "size bigint, shared array<bigint>, parity array<bigint>, signature array<bigint>, reach array<bigint>"
_PARITY_WORDS = 4


class JaccardJoin:
    """Jaccard similarity self-join. ``chunk_bytes`` and ``tile_rows`` limit per-task work and never affect results."""

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        chunk_bytes: int = CHUNK_BYTES,
        tile_rows: int = 256,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "need a threshold above 0 and at most 1, and at least one word per shingle"
            )
        self._threshold = Fraction(str(threshold)).limit_denominator(10**6)
        self._shingle_words = shingle_words
        self._chunk_bytes = chunk_bytes
        self._tile_rows = tile_rows

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id).

        Rows with null or duplicate ids are processed normally; ``component_id`` is null only if all ids in the
        connected component are null. Each text is shingled in full by a single task, regardless of length. Empty input
        produces empty output, and other columns are ignored.
        """
        with scratch_scope(docs.sparkSession) as persist:
            members = with_component_id(self._members(docs), "doc_id")
            return persist(
                members.select(
                    "doc_id", F.col("size").alias("n_shingles"), "component_id"
                ),
                "text-groups",
            )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id per group, plus every distinct row without words, preserving all columns."""
        # A single flat key lets deduplication and the join share one shuffle of the texts.
        key = F.concat(
            "digest", null_to_empty(F.col("doc_id").cast("string")).cast("binary")
        ).alias("key")
        with scratch_scope(docs.sparkSession) as persist:
            groups = self._members(docs).groupBy(
                "component", F.when(F.col("size") == 0, key)
            )
            first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias(
                "first"
            )
            retained_keys = persist(groups.agg(first).select("first.key"), "kept-texts")
        rows = docs.select(
            F.struct("*").alias("row"), "doc_id", text_digest().alias("digest")
        )
        return (
            rows.select("row", key)
            .dropDuplicates(["key"])
            .join(retained_keys, "key", "semi")
            .select("row.*")
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct texts, and the document-to-text mapping.

        A text is identified by the minimum id among its exact duplicates. The first DataFrame has ``text_id``,
        ``other_text_id`` and ``similarity``; the second has ``doc_id`` and ``text_id``. The number of pairs is
        quadratic in the size of a near-duplicate group, so prefer ``groups`` for deduplication.
        """
        with scratch_scope(docs.sparkSession) as persist:
            sets = self._sets(docs)
            digests = docs.select("doc_id", text_digest().alias("digest"))
            members = with_component_id(
                digests.join(sets.selectExpr("digest", "node as component"), "digest"),
                "doc_id",
            )
            text_ids = materialize(
                members.select("component", "component_id").distinct(), "text-ids"
            )
            edges = self._verified(
                self._unsettled_pairs(sets.withColumn("component", F.col("node"))), sets
            )
            edges = edges.join(text_ids.toDF("node", "one_id"), "node").join(
                text_ids.toDF("other", "other_id"), "other"
            )
            ids = F.array_sort(F.array("one_id", "other_id"))
            edges = edges.select(
                ids[0].alias("text_id"), ids[1].alias("other_text_id"), "similarity"
            )
            return persist(edges, "text-links"), persist(
                members.selectExpr("doc_id", "component_id as text_id"), "copies"
            )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``digest``, set ``size`` and ``component`` (null if the text has no words).

        The first pass compares each text with its bucket leaders, which connects a near-duplicate group in linear work.
        The second pass only compares texts that share a bucket but are still in different components.
        """
        sets = self._sets(docs)
        components = connected_components(
            self._verified(_pair_with_bucket_leaders(sets), sets)
        )
        labeled_sets = with_component(sets.filter("shared is not null"), components)
        edges = materialize(
            self._verified(self._unsettled_pairs(labeled_sets), sets).select(
                "node", "other"
            ),
            "links",
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components))
        texts = with_component(sets.select("node", "digest", "size"), components)
        texts = texts.select(
            "digest",
            "size",
            F.when(F.col("size") > 0, F.col("component")).alias("component"),
        )
        return docs.select("doc_id", text_digest().alias("digest")).join(
            texts, "digest"
        )

    def _sets(self, docs: DataFrame) -> DataFrame:
        feature_fn = partial(_compute_set_features, self._threshold)
        sets = compute_shingle_set_features(
            docs, self._shingle_words, feature_fn, _SET_SCHEMA, self._chunk_bytes
        )
        return materialize(
            sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
        )

    def _unsettled_pairs(self, sets: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs, each with at least one side outside its bucket's largest component.

        Buckets are partitioned into tiles, and the join only emits pairs that pass the positional and parity filters.
        """
        n_exclusive = (F.col("size") - F.size("shared")).alias("n_own")
        sets = materialize(
            sets.select(
                "node", "component", "size", n_exclusive, "parity", "signature", "reach"
            ),
            "prefixes",
        )
        by_component = _postings(sets).groupBy("signature", "component")
        component_stats = by_component.agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        buckets = component_stats.groupBy("signature").agg(
            F.max(F.struct("n", "component")).alias("main"),
            F.sum("n").alias("n"),
            F.min("size").alias("least_size"),
        )
        postings = _postings(sets).join(
            materialize(buckets.filter("n > main.n"), "open-buckets"), "signature"
        )
        postings = postings.filter("reach >= least_size").select(
            "signature",
            F.struct("node", "component", "size", "n_own", "parity", "reach").alias(
                "text"
            ),
            (F.col("component") != F.col("main.component")).alias("is_outside"),
            F.ceil((F.col("n") - F.col("main.n")) / self._tile_rows).alias("n_rows"),
            F.ceil(F.col("n") / self._tile_rows).alias("n_columns"),
        )
        postings = materialize(postings, "open-entries")
        left_tiles = _replicate_across_tiles(
            postings.filter("is_outside"), "one", "row", "column"
        )
        right_tiles = _replicate_across_tiles(postings, "other", "column", "row")
        left, right = F.col("one"), F.col("other")
        is_candidate = (
            (left.component != right.component)
            & _passes_size_filter(left, right)
            & self._parity_agrees(left, right)
        )
        pairs = left_tiles.join(right_tiles, ["signature", "row", "column"]).filter(
            is_candidate
        )
        return pairs.selectExpr(
            "greatest(one.node, other.node) as node",
            "least(one.node, other.node) as other",
        )

    def _parity_agrees(self, left: Column, right: Column) -> Column:
        """Check whether a pair can meet the threshold, using a lower bound on its symmetric difference.

        Each differing parity bit, and each shingle exclusive to one text, implies a shingle outside the intersection.
        """
        hamming = sum(
            F.bit_count(left.parity[word].bitwiseXOR(right.parity[word]))
            for word in range(_PARITY_WORDS)
        )
        numer, denom = self._threshold.as_integer_ratio()
        return (hamming + left.n_own + right.n_own) * (denom + numer) <= (
            left.size + right.size
        ) * (denom - numer)

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

        ``other`` may be a skewed join key, so it is joined last, when partition sizes reflect the full row width.
        """
        sets = sets.filter("shared is not null").select("node", "size", "shared")
        joined = (
            pairs.distinct()
            .join(sets, "node")
            .join(sets.toDF("other", "other_size", "other_shared"), "other")
        )
        overlap = F.size(F.array_intersect("shared", "other_shared")).cast("bigint")
        total_size = F.col("size") + F.col("other_size")
        numer, denom = self._threshold.as_integer_ratio()
        similar_pairs = joined.filter(overlap * (denom + numer) >= total_size * numer)
        return similar_pairs.select(
            "node", "other", (overlap / (total_size - overlap)).alias("similarity")
        )


def _compute_set_features(
    threshold: Fraction, size: int, shared: np.ndarray, commonness: np.ndarray
) -> dict:
    """Compute a shingle set's join features, or only its size if it has too few shared shingles to match any set."""
    if not size or len(shared) < threshold * size:
        return {"size": size}
    max_size_by_signature = compute_prefix_signatures(
        size, shared, commonness, threshold
    )
    shared = shared.view(np.int64)
    parity = (
        np.bincount(shared % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS) % 2
    )
    return {
        "size": size,
        "shared": shared,
        "parity": np.packbits(parity).view(np.int64),
        "signature": np.fromiter(max_size_by_signature, np.int64),
        "reach": np.fromiter(max_size_by_signature.values(), np.int64),
    }


def _postings(sets: DataFrame) -> DataFrame:
    other_columns = [
        name for name in sets.columns if name not in ("signature", "reach")
    ]
    return sets.select(*other_columns, F.inline(F.arrays_zip("signature", "reach")))


def _pair_with_bucket_leaders(sets: DataFrame) -> DataFrame:
    """Pair each text with its bucket leaders, the members with the largest ``reach`` (maximum matching set size)."""
    postings = _postings(sets).select(
        "signature", F.struct("reach", "node", "size").alias("one")
    )
    leaders = (
        postings.groupBy("signature")
        .agg(F.max("one").alias("other"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    member, leader = F.col("one"), F.col("other")
    pairs = postings.join(materialize(leaders, "leaders"), "signature")
    pairs = pairs.filter(
        (member.node != leader.node) & _passes_size_filter(member, leader)
    )
    return pairs.select(member.node.alias("node"), leader.node.alias("other"))


def _passes_size_filter(left: Column, right: Column) -> Column:
    return (right.size <= left.reach) & (left.size <= right.reach)


def _replicate_across_tiles(
    postings: DataFrame, alias: str, hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Hash-partition postings along one axis of their bucket's tile grid and replicate them along the other."""
    return postings.select(
        "signature",
        F.col("text").alias(alias),
        F.pmod(F.xxhash64("text.node"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
        F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)).alias(
            replicate_axis
        ),
    )
