"""Posting lists: search each distinct vector once, then expand its hits to the documents that share it.

Identify each distinct vector by its first document in tie-break order. The top ``k`` vectors are then guaranteed to
contain the top ``k`` documents, and no document has to be excluded from an index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.common import top_n_per_group
from ledgerspark.operators.skew import lookup_join
from ledgerspark.sources.workspace import materialize


def split_vectors_and_postings(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct ``embedding`` with its lowest ``doc_id``, and a posting per document, linked by ``vector_id``."""
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0")
        for seed in range(2)
    )
    keyed = documents.withColumn("vector_id", F.unhex(F.concat(*hash_parts)))
    vectors = keyed.groupBy("vector_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("embedding").alias("embedding")
    )
    return vectors, keyed.drop("embedding")


def expand_hits(
    hits: DataFrame,
    postings: DataFrame,
    join_keys: Sequence[str],
    order_cols: Sequence[str],
    top_k: int,
) -> DataFrame:
    """Expand vector hits into the ``top_k`` documents for each request. ``hits`` is read more than once.

    ``join_keys`` identifies a vector on both sides, and ``order_cols`` breaks ties. Only a vector's first ``top_k``
    documents can be hits, so each posting list is truncated to those before the shuffle.
    """
    join_keys = list(join_keys)
    matched = lookup_join(
        postings, hits.select(join_keys).distinct(), join_keys, "left_semi"
    )
    top_postings = materialize(
        top_n_per_group(matched, join_keys, order_cols, top_k, "_place").drop("_place"),
        "first-postings",
    )
    documents = lookup_join(
        hits.drop("doc_id", "hit_rank"), top_postings, join_keys, "inner"
    )
    return top_n_per_group(
        documents, ["request_id"], ["distance", *order_cols], top_k, "hit_rank"
    )
