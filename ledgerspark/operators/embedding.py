"""Text embeddings from hashed token counts (the default) or a custom encoder."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import null_to_empty, tokens
from ledgerspark.operators.common import with_columns_evaluated_once

# An encoder maps a batch of texts to one fixed-length vector per text. It runs on the executors.
Encoder = Callable[[list[str]], Sequence[Sequence[float]]]

HASHED_DIM = 256
# Sparse vectors do not store zeros, so they can use a higher dimension to reduce hash collisions.
SPARSE_DIM = 1024


def record_search_text() -> Column:
    """Build the search text for a published record from its month, merchant and category."""
    return F.concat_ws(" ", "month_key", "merchant_clean", "category")


def embed_text(
    df: DataFrame, text: Column, encoder: Encoder | None = None
) -> DataFrame:
    """Add ``token_count`` and ``embedding`` columns for ``text``.

    By default, token counts are hashed into an L2-normalized vector, which needs no external service or second pass.
    This captures word overlap but not semantics. Text without tokens gets a zero vector.
    """
    tokenized = df.withColumn("_tokens", tokens(text)).withColumn(
        "token_count", F.array_size("_tokens")
    )
    if encoder is not None:
        return tokenized.withColumn(
            "embedding", _apply_encoder(null_to_empty(text), encoder)
        ).drop("_tokens")
    hashed = HashingTF(
        inputCol="_tokens", outputCol="_counts", numFeatures=HASHED_DIM
    ).transform(tokenized)
    normalized = Normalizer(inputCol="_counts", outputCol="_unit").transform(hashed)
    return normalized.withColumn("embedding", vector_to_array("_unit", "float32")).drop(
        "_tokens", "_counts", "_unit"
    )


def embed_chunks(pieces: DataFrame, key: Sequence[str], text: Column) -> DataFrame:
    """Compute ``token_count`` and a hashed ``embedding`` per ``key``, matching ``embed_text`` on the combined chunks.

    Chunks must be split on token boundaries. Each is hashed map-side and only counts are shuffled, so there is no
    limit on text length.
    """
    buckets = _count_tokens_by_bucket(pieces, key, text, HASHED_DIM)
    documents = buckets.groupBy(*key).agg(
        F.expr("bigint(zeroifnull(sum(n))) as token_count"),
        F.expr("sqrt(sum(n * n)) as norm"),
        F.expr(
            "map_from_entries(collect_list(struct(bucket, n)) filter (where bucket is not null)) as counts"
        ),
    )
    embedding_sql = f"transform(sequence(0, {HASHED_DIM - 1}), i -> float(zeroifnull(try_element_at(counts, i) / norm)))"
    return documents.select(
        *key, "token_count", F.expr(embedding_sql).alias("embedding")
    )


def embed_sparse(
    df: DataFrame, key: Sequence[str], text: Column, encoder: Encoder | None = None
) -> DataFrame:
    """Return ``key``, ``token_count`` and ``vectors.SPARSE_COLUMNS`` for rows with at least one token.

    All vectors are L2-normalized, including those from a custom encoder. Non-finite encoder output raises an error.
    """
    tokenized = with_columns_evaluated_once(df, _tokens=tokens(text)).withColumn(
        "token_count", F.array_size("_tokens")
    )
    tokenized = tokenized.where("token_count > 0")
    if encoder is not None:
        encoded = tokenized.select(
            *key,
            "token_count",
            _apply_encoder(text, _make_normalized_encoder(encoder)).alias("weights"),
        )
        return encoded.selectExpr(
            "*", "array_size(weights) as length", "cast(null as array<int>) as slots"
        )
    hashed = HashingTF(
        inputCol="_tokens", outputCol="_counts", numFeatures=SPARSE_DIM
    ).transform(tokenized)
    counts = F.unwrap_udt("_counts")
    term_counts = hashed.select(
        *key,
        "token_count",
        counts["indices"].alias("slots"),
        counts["values"].alias("counts"),
    )
    return _normalize_weights(term_counts)


def embed_pieces_sparsely(
    pieces: DataFrame, key: Sequence[str], text: Column
) -> DataFrame:
    """Compute a sparse embedding per ``key``, matching ``embed_sparse`` on the combined chunks; see ``embed_chunks``."""
    buckets = (
        _count_tokens_by_bucket(pieces, key, text, SPARSE_DIM)
        .where("bucket is not null")
        .groupBy(*key)
    )
    documents = buckets.agg(
        F.expr("bigint(sum(n)) token_count"),
        F.expr("sort_array(collect_list(struct(bucket, n))) own"),
    )
    return _normalize_weights(
        documents.selectExpr(
            *key, "token_count", "own.bucket as slots", "own.n as counts"
        )
    )


def _count_tokens_by_bucket(
    pieces: DataFrame, key: Sequence[str], text: Column, num_features: int
) -> DataFrame:
    """Count tokens per key and hash ``bucket`` as ``n``. A chunk without tokens yields a null bucket."""
    tokenized = pieces.select(*key, tokens(text).alias("_tokens"))
    hashed = HashingTF(
        inputCol="_tokens", outputCol="_counts", numFeatures=num_features
    ).transform(tokenized)
    counts = F.unwrap_udt("_counts")
    entries = F.inline_outer(F.arrays_zip(counts["indices"], counts["values"])).alias(
        "bucket", "n"
    )
    return (
        hashed.select(*key, entries).groupBy(*key, "bucket").agg(F.sum("n").alias("n"))
    )


def _normalize_weights(df: DataFrame) -> DataFrame:
    with_norm = with_columns_evaluated_once(
        df, norm=F.expr("sqrt(aggregate(counts, 0d, (total, n) -> total + n * n))")
    )
    weights_sql = "transform(counts, n -> float(n / norm)) as weights"
    return with_norm.selectExpr("*", f"{SPARSE_DIM} as length", weights_sql).drop(
        "counts", "norm"
    )


def _make_normalized_encoder(encoder: Encoder) -> Encoder:
    def encode(texts: list[str]) -> np.ndarray:
        vectors = np.asarray_chkfinite(encoder(texts), dtype=np.float64)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms > 0, norms, 1)

    return encode


def _apply_encoder(text: Column, encoder: Encoder) -> Column:
    @F.pandas_udf("array<float>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(np.asarray(encoder(texts.tolist()), dtype=np.float32)))

    return encode(text)
