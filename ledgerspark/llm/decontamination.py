"""Benchmark contamination detection for training documents, based on winnowing.

The minimum ``gram``-word hash in each run of ``window`` consecutive words is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). The selection depends only on that run, so two texts that share a run also share its
fingerprint. Documents are joined to benchmark items on fingerprint, candidates are verified against the hashes of the
surrounding runs, and overlapping matches are merged into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.llm.batches import iter_byte_batches, lists_from_offsets
from ledgerspark.llm.corpus import text_digest
from ledgerspark.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    chain,
    hash_ngrams,
    split_words,
)
from ledgerspark.operators.skew import lookup_join
from ledgerspark.sources.workspace import materialize

# ``runs`` holds the hashes of the consecutive ``length``-word runs that selected the fingerprint, from ``start`` on.
# Each text also has a summary row with a null fingerprint and its word count in ``length``.
_PRINTS = "fingerprint bigint, start int, length int, runs array<bigint>"
_SLICE_WORDS = 2**17
_FILTER_BITS_PER_PRINT = 1024
_MAX_FILTER_BITS = 2**27


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find the word spans in each document that match benchmark items (``item_id``, ``text``).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word matches if it
    is part of an occurrence of ``window`` consecutive words of an item, or of an entire shorter item. There are no
    false negatives. Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched words (zero-based ``start``,
    exclusive ``end``), the sorted matching ``item_ids``, and ``contaminated``.

    Texts are scanned once and never shuffled. A bitmap of at most 16 MiB prefilters fingerprints before the join, so
    the benchmark can be any size. Passages shared by many items are joined once, and item ids are looked up once for
    all documents that match the same items. Very long texts emit their fingerprints as rows, one slice at a time, so
    even a text that matches throughout is supported.

    A null or empty text has no words and, as an item, matches nothing. Each document row yields one output row, even
    with a null or duplicate id, so empty input yields empty output. Items that share an id count as one, an item with
    a null id matches but is not listed, and an empty benchmark matches nothing. Other columns are ignored.
    """
    doc_fingerprints, item_runs = _build_fingerprints(
        docs, F.col("doc_id"), benchmark, window, gram
    )
    # Represent the set of items that contain each run by a hash of their ids.
    runs = item_runs.groupBy("fingerprint", "run").agg(
        F.expr("bit_xor(xxhash64(item_id))").alias("item_set")
    )
    runs = materialize(runs, "benchmark-runs")
    matches = materialize(_merged(_hits(doc_fingerprints, runs)), "spans")
    matches = lookup_join(
        matches.drop("item_sets"),
        _collect_item_ids(matches, item_runs, runs),
        ["signature"],
        "inner",
    )
    word_counts = doc_fingerprints.filter("fingerprint is null").selectExpr(
        "row_number", "key as doc_id", "bigint(length) as n_words"
    )
    return word_counts.join(matches, "row_number", "left").select(
        "doc_id",
        "n_words",
        F.expr(
            "zeroifnull(aggregate(spans, 0L, (total, span) -> total + span.end - span.start))"
        ).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("signature").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    doc_fingerprints, item_runs = _build_fingerprints(
        docs, text_digest(), benchmark, window, gram
    )
    hits = _hits(doc_fingerprints, item_runs.select("fingerprint", "run").distinct())
    contaminated = materialize(hits.select("key").distinct(), "contaminated")
    keyed_docs = docs.select(F.struct("*").alias("row"), text_digest().alias("key"))
    return lookup_join(keyed_docs, contaminated, ["key"], "left_anti").select("row.*")


def winnow(
    ngram_hashes: np.ndarray, window_starts: np.ndarray, grams_per_window: int
) -> np.ndarray:
    """Return the position of each window's minimum hash, rightmost on ties. Adjacent windows usually share it."""
    n_windows = max(len(ngram_hashes) - grams_per_window + 1, 0)
    min_hashes = ngram_hashes[:n_windows]
    offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, grams_per_window):
        candidates = ngram_hashes[offset : offset + n_windows]
        offsets[candidates <= min_hashes] = offset
        min_hashes = np.minimum(min_hashes, candidates)
    return window_starts + offsets[window_starts]


def _build_fingerprints(
    docs: DataFrame, key: Column, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered documents with their candidate fingerprints, and the distinct runs of each item."""
    if not 1 <= gram <= window:
        raise ValueError("a gram must have between one word and a window's")
    item_fingerprints = _Fingerprinter(window, gram, tuple(range(1, window))).apply(
        benchmark.select("item_id", "text")
    )
    item_runs = item_fingerprints.select(
        "item_id", "fingerprint", "length", F.explode("runs").alias("run")
    )
    item_runs = materialize(item_runs.distinct(), "item-runs")
    n_runs, lengths = item_runs.agg(F.count("*"), F.collect_set("length")).first()
    fingerprinter = _Fingerprinter(
        window,
        gram,
        tuple(sorted(set(lengths) - {window})),
        _build_fingerprint_bitmap(item_runs, n_runs),
    )
    numbered_docs = docs.select(
        key.alias("key"), F.monotonically_increasing_id().alias("row_number"), "text"
    )
    return materialize(fingerprinter.apply(numbered_docs), "document-prints"), item_runs


def _hits(doc_fingerprints: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each occurrence of the given distinct runs in the documents, with its ``start`` and ``end``."""
    fingerprints = doc_fingerprints.filter("fingerprint is not null")
    candidates = lookup_join(
        fingerprints,
        runs.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    candidate_runs = candidates.select(
        "*", F.posexplode("runs").alias("offset", "run")
    ).selectExpr(
        "row_number",
        "key",
        "fingerprint",
        "run",
        "start + offset as start",
        "start + offset + length as end",
    )
    return lookup_join(candidate_runs, runs, ["fingerprint", "run"], "inner")


def _merged(hits: DataFrame) -> DataFrame:
    """Merge each document's hits into ``spans``, ``item_sets`` and a ``signature``, collecting only span boundaries."""
    preceding_rows = (
        Window.partitionBy("row_number")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hits_by_doc = hits.withColumn("reached", F.max("end").over(preceding_rows)).groupBy(
        "row_number"
    )
    aggregated = hits_by_doc.agg(
        F.expr(
            "sort_array(collect_list(start) filter (where (start <= reached) is not true)) as starts"
        ),
        F.expr(
            "sort_array(array_append(collect_list(reached) filter (where start > reached), max(end))) as ends"
        ),
        F.sort_array(F.collect_set("item_set")).alias("item_sets"),
    )
    spans = F.arrays_zip(
        F.col("starts").alias("start"), F.col("ends").alias("end")
    ).alias("spans")
    return aggregated.select(
        "row_number", spans, "item_sets", F.xxhash64("item_sets").alias("signature")
    )


def _collect_item_ids(
    matches: DataFrame, item_runs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Resolve each signature to its sorted ``item_ids``."""
    members = (
        lookup_join(item_runs, runs, ["fingerprint", "run"], "inner")
        .select("item_set", "item_id")
        .distinct()
    )
    matched_sets = matches.select(
        "signature", F.explode("item_sets").alias("item_set")
    ).distinct()
    items = lookup_join(
        matched_sets, materialize(members, "item-sets"), ["item_set"], "inner"
    ).groupBy("signature")
    return materialize(
        items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        "item-lists",
    )


@dataclass(frozen=True)
class _Fingerprinter:
    """Converts texts to fingerprint rows. Without a ``bit_table``, the texts are treated as benchmark items.

    An item shorter than the window is a single run whose hash is its fingerprint, so every document run of that
    length is a candidate.
    """

    window: int
    gram: int
    short_lengths: tuple[int, ...]
    bit_table: np.ndarray | None = None

    def apply(self, texts: DataFrame) -> DataFrame:
        schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(_PRINTS)])
        return texts.mapInArrow(self._rows, schema.toNullable())

    def _rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns("text")
            for texts in iter_byte_batches(batch["text"]):
                words = split_words(texts, LETTERS_AND_DIGITS)
                zeros = np.zeros(len(texts) + 1, np.int64)
                null_fingerprints = pa.nulls(len(texts), pa.int64())
                empty_runs = lists_from_offsets(zeros[:0], zeros)
                yield _build_fingerprint_batch(
                    keys[: len(texts)],
                    null_fingerprints,
                    zeros[1:],
                    words.counts,
                    empty_runs,
                )
                yield from self._fingerprints(words, keys)
                keys = keys[len(texts) :]

    def _fingerprints(
        self, words: TokenizedTexts, keys: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        vocab_hashes = words.vocabulary_hashes()
        for slice_start in range(0, len(words.codes), _SLICE_WORDS):
            hashes = vocab_hashes[
                words.codes[slice_start : slice_start + _SLICE_WORDS + self.window - 1]
            ]
            slice_counts = np.diff(np.clip(words.bounds - slice_start, 0, _SLICE_WORDS))
            text_idx = np.repeat(np.arange(len(slice_counts)), slice_counts)
            word_offsets = (
                slice_start + np.arange(len(text_idx)) - words.bounds[text_idx]
            )
            counts = words.counts[text_idx]
            for length in (self.window, *self.short_lengths):
                starts, positions, fingerprints = self._choose(
                    hashes, word_offsets, counts, length
                )
                runs = hashes[starts]
                for offset in range(1, length):
                    runs = chain(runs, hashes[starts + offset])
                group_offsets = np.flatnonzero(np.diff(positions, prepend=-1))
                group_starts = starts[group_offsets]
                grouped_runs = lists_from_offsets(
                    runs.view(np.int64), np.append(group_offsets, len(runs))
                )
                lengths = np.full(len(group_starts), length)
                yield _build_fingerprint_batch(
                    keys.take(text_idx[group_starts]),
                    fingerprints[group_offsets].view(np.int64),
                    word_offsets[group_starts],
                    lengths,
                    grouped_runs,
                )

    def _choose(
        self,
        hashes: np.ndarray,
        word_offsets: np.ndarray,
        counts: np.ndarray,
        length: int,
    ) -> list[np.ndarray]:
        """Return the start, fingerprint position and fingerprint hash of each candidate run of ``length`` words."""
        in_bounds = word_offsets + length <= counts
        if length == self.window:
            starts = np.flatnonzero(in_bounds)
            ngram_hashes = hash_ngrams(hashes, self.gram)
            positions = winnow(ngram_hashes, starts, self.window - self.gram + 1)
        else:
            starts = positions = np.flatnonzero(
                in_bounds & (counts == length) if self.bit_table is None else in_bounds
            )
            ngram_hashes = hash_ngrams(hashes, length)
        candidates = [starts, positions, ngram_hashes[positions]]
        if self.bit_table is None:
            return candidates
        bit_idx = candidates[2].view(np.int64) & (64 * len(self.bit_table) - 1)
        match_idx = np.flatnonzero(self.bit_table[bit_idx >> 6] >> (bit_idx & 63) & 1)
        return [values[match_idx] for values in candidates]


def _build_fingerprint_batch(
    keys: pa.RecordBatch,
    fingerprints: np.ndarray | pa.Array,
    starts: np.ndarray,
    lengths: np.ndarray,
    runs: pa.Array,
) -> pa.RecordBatch:
    columns = {
        "fingerprint": fingerprints,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
        "runs": runs,
    }
    return pa.record_batch(dict(zip(keys.column_names, keys.columns)) | columns)


def _build_fingerprint_bitmap(item_runs: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each fingerprint's low-order bits."""
    n_bits = min(
        1 << ((n_fingerprints + 1) * _FILTER_BITS_PER_PRINT).bit_length(),
        _MAX_FILTER_BITS,
    )
    bits = item_runs.select(F.pmod("fingerprint", F.lit(n_bits)).alias("bit"))
    nonzero_words = (
        bits.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap
