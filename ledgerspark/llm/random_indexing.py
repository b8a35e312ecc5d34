"""Word vectors built with random indexing (Sahlgren, 2005) and pooled into one feature vector per document.

Each word has a sparse random *index vector* determined by its hash. Its *context vector* is the sum of its neighbours'
index vectors over the whole corpus, so words used in similar contexts get similar vectors. Words are hashed into a
fixed-size table, where frequent words dominate their buckets. A *spelling vector*, the sum of the index vectors of a
word's first byte, last byte, length and shape, covers rare and out-of-vocabulary words. Tokenization splits on
whitespace and preserves case.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import (
    iter_byte_batches,
    lists_from_offsets,
    to_utf8_buffer,
)
from ledgerspark.llm.words import NOT_SPACE, TokenizedTexts, chain, split_words

NUM_HASH_BUCKETS = 2**15
CONTEXT_DIM = 32
INDEX_DIM = 128
POOLED_DIM = CONTEXT_DIM + INDEX_DIM + 3

_NUM_TABLE_PARTITIONS = 32
_AGGREGATION_FAN_IN = 256
# Pseudocount added to the word count when averaging, which shrinks the means of very short texts toward zero.
_PRIOR_WORDS = 8
# Character class per byte: 1 for lowercase or non-ASCII, 2 for uppercase, 3 for digits, and 0 for symbols.
_BYTE_CHAR_CLASSES = np.array(
    [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in map(chr, range(128))]
    + [1] * 128
)


def learn_context_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a table of L2-normalized context vectors from all words in the ``text`` column.

    Each task accumulates one integer table. The tables are summed per table partition in a two-level tree aggregation.
    """
    schema = "part bigint, sums array<bigint>"
    partial_sums = docs.select("text").mapInArrow(_sum_context_vectors, schema)
    grouped = partial_sums.withColumn(
        "bundle", F.floor(F.spark_partition_id() / _AGGREGATION_FAN_IN)
    ).groupBy("part", "bundle")
    totals = (
        grouped.applyInArrow(_merge_partial_sums, schema)
        .groupBy("part")
        .applyInArrow(_merge_partial_sums, schema)
        .toArrow()
    )
    table = np.zeros((NUM_HASH_BUCKETS, CONTEXT_DIM))
    if totals.num_rows:
        table += (
            pc.list_flatten(totals.sort_by("part")["sums"])
            .to_numpy()
            .reshape(table.shape)
        )
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def pool_features(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return a row of ``POOLED_DIM`` features per text. Texts with no words get all zeros.

    The features are the mean context and spelling vectors, the norm of the mean index vector (high when a few words
    dominate the text), the mean dot product of adjacent index vectors (high when words repeat), and the log word count.
    """
    words = split_words(texts, NOT_SPACE, lower=False)
    doc_indices = words.owners()
    has_words = words.counts > 0
    hashes = words.vocabulary_hashes()
    context_sums = np.zeros((len(texts), CONTEXT_DIM))
    buckets = _hash_to_bucket(hashes)[words.codes]
    for dim, values in enumerate(np.ascontiguousarray(context_vectors.T)):
        context_sums[has_words, dim] = np.add.reduceat(
            values.take(buckets), words.bounds[:-1][has_words]
        )
    spelling_sums = sum(
        _sum_index_vectors(words, doc_indices, feature)
        for feature in _hash_spelling_features(words.vocabulary)
    )
    concentration = np.linalg.norm(
        _sum_index_vectors(words, doc_indices, hashes), axis=1
    )
    plus, minus = (
        positions[words.codes]
        for positions in _index_vector_positions(hashes, INDEX_DIM)
    )
    dot_products = 1.0 * (plus[1:] == plus[:-1]) + (minus[1:] == minus[:-1])
    dot_products -= 1.0 * (plus[1:] == minus[:-1]) + (minus[1:] == plus[:-1])
    repetition = np.bincount(
        doc_indices[1:],
        dot_products * (doc_indices[1:] == doc_indices[:-1]),
        len(texts),
    )
    means = (
        np.column_stack([context_sums, spelling_sums, concentration, repetition])
        / (words.counts + _PRIOR_WORDS)[:, None]
    )
    return np.column_stack([means, np.log1p(words.counts) / 10])


def _hash_spelling_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Hash each word's first byte, last byte, length, and shape (character classes of its first and last two bytes)."""
    data, offsets = to_utf8_buffer(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shape = _BYTE_CHAR_CLASSES[data[[first, np.maximum(last - 1, first), last]]].T @ [
        16,
        4,
        1,
    ]
    features = (data[first], data[last], np.diff(offsets).clip(max=20), shape)
    return [
        chain(feature.astype(np.uint64), feature_id)
        for feature_id, feature in enumerate(features, start=1)
    ]


def _index_vector_positions(
    hashes: np.ndarray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the +1 and -1 entries in each hash's index vector."""
    plus, step = (
        (hashes >> np.uint64(shift)).astype(np.uint16).astype(np.intp)
        for shift in (32, 48)
    )
    return plus % dim, (plus + 1 + step % (dim - 1)) % dim


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(NUM_HASH_BUCKETS)).astype(np.intp)


def _sum_index_vectors(
    words: TokenizedTexts, doc_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Sum the index vectors of each text's words, given one hash per vocabulary entry."""
    n_cells = len(words.counts) * INDEX_DIM
    plus, minus = (
        doc_indices * INDEX_DIM + positions[words.codes]
        for positions in _index_vector_positions(hashes, INDEX_DIM)
    )
    return (
        np.bincount(plus, minlength=n_cells) - np.bincount(minus, minlength=n_cells)
    ).reshape(-1, INDEX_DIM)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(NUM_HASH_BUCKETS * CONTEXT_DIM, np.int64)
    for batch in batches:
        for texts in iter_byte_batches(batch["text"]):
            words = split_words(texts, NOT_SPACE, lower=False)
            hashes = words.vocabulary_hashes()
            bigram_starts = np.flatnonzero(words.remaining() > 1)
            row_offsets, (plus, minus) = _hash_to_bucket(
                hashes
            ) * CONTEXT_DIM, _index_vector_positions(hashes, CONTEXT_DIM)
            left = words.codes[bigram_starts]
            right = words.codes[bigram_starts + 1]
            for word, neighbour in ((left, right), (right, left)):
                np.add.at(table, row_offsets[word] + plus[neighbour], 1)
                np.add.at(table, row_offsets[word] + minus[neighbour], -1)
    if table.any():
        parts = np.arange(_NUM_TABLE_PARTITIONS + 1)
        yield pa.record_batch(
            {
                "part": parts[:-1],
                "sums": lists_from_offsets(
                    table, parts * (len(table) // _NUM_TABLE_PARTITIONS)
                ),
            }
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
    yield pa.record_batch(
        {
            "part": batch["part"][:1],
            "sums": lists_from_offsets(total, np.array([0, len(total)])),
        }
    )
