"""Chi-square divergence between the term distributions of a language's sources, using integer arithmetic.

Each source is represented as a sorted array of term IDs with counts. One task per unordered pair of sources intersects
the two arrays with galloping search and computes the divergence in both directions, covering terms found in both, one
or neither. A large vocabulary is split into slices that are scored separately and summed, so each array fits in a task.

Shuffling one row per source and term would cost more than reading the texts, so counts are packed. Tasks send their
partial counts to hash shards of the vocabulary. Each shard sums them, assigns IDs to the retained terms and emits its
part of each array.
"""

import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerspark.functions.text import null_to_empty
from ledgerspark.llm.batches import iter_byte_batches, lists_from_offsets
from ledgerspark.llm.corpus import sanitize_utf8
from ledgerspark.llm.words import LETTERS, split_words
from ledgerspark.operators.common import top_n_per_group
from ledgerspark.operators.skew import lookup_join
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources.workspace import materialize

SLICE_TERMS = 2**18

# Probabilities are fixed-point integers scaled by 1e9: three digits in base 1000.
_BASE, _DIGITS = 1000, 3
_GROUP = ["lang", "source"]
_MESSAGES = "lang string, source string, shard int, terms string, n array<bigint>, n_docs array<bigint>"
# Each shard has one row per source, where ``n`` is the total count in ``entries``. The row with a null source holds the
# language-wide entries, along with the number of terms and their ``spellings``.
_ARRAYS = pa.schema(
    dict.fromkeys([*_GROUP, "spellings"], pa.string())
    | dict.fromkeys(["shard", "n", "n_terms"], pa.int64())
    | {"entries": pa.binary()}
)
_COSTS = "lang string, source string, item string, value bigint"
# Bytes of input text per vocabulary shard. This bounds the shard size even if every word is unique.
_BYTES_PER_SHARD = 16 * 1024 * 1024
_PENDING_COUNTS = 750_000
_IDS_PER_LEAP = 1024


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    slice_terms: int = SLICE_TERMS,
) -> DataFrame:
    """Compare each ``source`` with every other source in its ``lang`` and list its most overrepresented terms.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
    terms that occur in at least ``min_docs`` of its documents. A source or language with N occurrences of these terms
    assigns each the smoothed, scaled probability ``1 + floor(1e9 * (count + 1) / (N + V))``. A term with probability p
    and reference probability q contributes ``floor((p - q)**2 / q)`` to the divergence.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (one-based, by descending value, then by
    item). Where ``part`` is ``pair``, the item is another source and the value is the divergence from it over the whole
    vocabulary, with one row per ordered pair of sources. Where ``part`` is ``term``, the item is one of the
    ``top_terms`` highest-contributing terms that occur in the source with a higher probability than in its language.

    A null text, language or source is treated as an empty string. Texts are never truncated, and only their counts are
    shuffled. Duplicate rows are counted each time. A source with no vocabulary terms is still compared, with zero
    divergence if its language has none either. Empty input produces empty output, and other columns are ignored.
    """
    group_cols = [null_to_empty(sanitize_utf8(name)).alias(name) for name in _GROUP]
    sizes = materialize(
        docs.groupBy(group_cols).agg(F.sum(F.octet_length("text")).alias("n_bytes")),
        "source-sizes",
    )
    n_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    spark = docs.sparkSession
    n_shards = max(
        n_bytes // _BYTES_PER_SHARD + 1, spark.sparkContext.defaultParallelism
    )

    texts = docs.select(*group_cols, null_to_empty(sanitize_utf8("text")).alias("text"))
    messages = texts.mapInArrow(
        lambda batches: _count_terms(batches, n_shards), _MESSAGES
    )
    shuffled = messages.repartitionById(
        get_shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("shard", "lang")
    arrays = shuffled.mapInArrow(
        lambda batches: _aggregate_shard_counts(batches, min_docs),
        from_arrow_schema(_ARRAYS),
    )
    arrays = materialize(arrays, "term-counts")
    group_totals = materialize(
        _compute_group_totals(sizes, arrays, slice_terms), "source-totals"
    )

    def find_top_terms(shard: pa.Table) -> pa.Table:
        return pa.concat_tables(_find_overrepresented_terms(shard, top_terms))

    order_by = [F.desc("value"), "item"]
    terms = (
        lookup_join(arrays, group_totals, _GROUP, "left")
        .groupBy("lang", "shard")
        .applyInArrow(find_top_terms, _COSTS)
    )
    terms = terms.selectExpr(*_GROUP, "'term' as part", "item", "value")
    pairs = _compute_pairwise_divergence(arrays, group_totals).selectExpr(
        *_GROUP, "'pair' as part", "item", "value"
    )
    ranked_pairs = pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy(_GROUP).orderBy(*order_by))
    )
    return ranked_pairs.union(
        top_n_per_group(terms, _GROUP, order_by, top_terms, "rank")
    )


def galloping_intersect(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two arrays sorted in ascending order.

    For each block of the shorter array, the search window in the longer array doubles until it covers the block's last
    value. Only that window is binary-searched, and the next block resumes where this one ended.
    """
    if len(left) > len(right):
        return galloping_intersect(right, left)[::-1]
    positions = np.zeros(len(left), np.int64)
    cursor = 0
    for start in range(0, len(left), _IDS_PER_LEAP):
        block = left[start : start + _IDS_PER_LEAP]
        window_size = 1
        while (
            cursor + window_size < len(right)
            and right[cursor + window_size] < block[-1]
        ):
            window_size *= 2
        block_positions = cursor + np.searchsorted(
            right[cursor : cursor + window_size], block
        )
        positions[start : start + len(block)], cursor = (
            block_positions,
            block_positions[-1],
        )
    matches = np.flatnonzero(right[np.minimum(positions, len(right) - 1)] == left)
    return matches, positions[matches]


def smoothed_probabilities(counts: np.ndarray, denominator: int) -> np.ndarray:
    """Return the add-one smoothed probabilities ``1 + floor(1e9 * (count + 1) / denominator)``.

    Long division avoids 64-bit overflow for denominators up to 9e15.
    """
    quotient, remainder = 0, counts + 1
    for _ in range(_DIGITS):
        digit, remainder = np.divmod(remainder * _BASE, max(denominator, 1))
        quotient = quotient * _BASE + digit
    return quotient + 1


def _compute_group_totals(
    sizes: DataFrame, arrays: DataFrame, slice_terms: int
) -> DataFrame:
    """Compute each group's denominator N + V (``mass``), along with its language's ``lang_mass`` and ``n_slices``."""
    counts = arrays.select(*_GROUP, "n", "n_terms").union(
        sizes.select(*_GROUP, F.lit(0), F.lit(0))
    )
    totals = counts.groupBy(_GROUP).agg(
        F.sum("n").alias("n"), F.sum("n_terms").alias("n_terms")
    )
    lang_window = Window.partitionBy("lang")
    n_terms = F.sum("n_terms").over(lang_window)
    return totals.select(
        *_GROUP,
        (F.col("n") + n_terms).alias("mass"),
        (F.sum("n").over(lang_window) + n_terms).alias("lang_mass"),
        F.ceil(n_terms / slice_terms).alias("n_slices"),
    ).where("source is not null")


def _find_overrepresented_terms(shard: pa.Table, top_terms: int) -> Iterator[pa.Table]:
    """Yield each source's top terms in one shard. These include all the shard's candidates for its global top terms."""
    lang_row, *source_rows = sorted(
        shard.to_pylist(), key=lambda row: row["source"] is not None
    )
    (all_ids, lang_counts), vocabulary = _decompress_term_counts(
        lang_row["entries"]
    ), pa.array(lang_row["spellings"].split(" "))
    lang_probs = smoothed_probabilities(lang_counts, source_rows[0]["lang_mass"])
    for row in source_rows:
        ids, counts = _decompress_term_counts(row["entries"])
        positions = ids - all_ids[0]
        p = smoothed_probabilities(counts, row["mass"])
        q = lang_probs[positions]
        positions = positions[p > q]
        scores = ((p - q) ** 2 // q)[p > q]
        top_indices = np.argsort(-scores, kind="stable")[:top_terms]
        group_cols = {name: pa.repeat(row[name], len(top_indices)) for name in _GROUP}
        yield pa.table(
            group_cols
            | {
                "item": vocabulary.take(positions[top_indices]),
                "value": scores[top_indices],
            }
        )


def _compute_pairwise_divergence(
    shards: DataFrame, group_totals: DataFrame
) -> DataFrame:
    """Compute each group's divergence (``value``) from every other source (``item``). Slices contain whole shards."""
    sliced = lookup_join(
        shards, group_totals.select("lang", "n_slices").distinct(), ["lang"], "inner"
    )
    sliced = sliced.withColumn("slice", F.col("shard") % F.col("n_slices"))
    slices = (
        sliced.where("source is null")
        .groupBy("lang", "slice")
        .agg(F.sum("n_terms").alias("n_terms"))
    )
    slice_keys = [*_GROUP, "slice"]
    packed = (
        sliced.where("source is not null")
        .select(*slice_keys, "shard", "entries")
        .groupBy(slice_keys)
    )
    packed = packed.applyInArrow(
        _concatenate_shards, "lang string, source string, slice bigint, entries binary"
    )
    arrays = (
        group_totals.join(slices, "lang", "left")
        .fillna(0, ["slice", "n_terms"])
        .join(packed, slice_keys, "left")
    )
    arrays = materialize(
        arrays.select(*slice_keys, "mass", "n_terms", "entries"), "term-arrays"
    )

    pairs = lookup_join(
        arrays, group_totals.selectExpr("lang", "source as item"), ["lang"], "inner"
    )
    left = pairs.where("source < item").groupBy("lang", "slice", "source", "item")
    right = (
        pairs.where("source > item")
        .toDF(*pairs.columns)
        .groupBy("lang", "slice", "item", "source")
    )
    slice_divergences = left.cogroup(right).applyInArrow(
        _compute_slice_divergence, _COSTS
    )
    return slice_divergences.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _compute_slice_divergence(one: pa.Table, other: pa.Table) -> pa.Table:
    """Compute the divergence in both directions over one vocabulary slice, given one row for each of two sources."""
    (ids, p, unseen_p), (other_ids, q, unseen_q) = _get_term_probabilities(
        one
    ), _get_term_probabilities(other)
    p_indices, q_indices = galloping_intersect(ids, other_ids)
    n_absent = one["n_terms"][0].as_py() - (len(ids) + len(other_ids) - len(p_indices))
    divergences = (
        _bidirectional_divergence(p[p_indices], q[q_indices])
        + _bidirectional_divergence(np.delete(p, p_indices), unseen_q)
        + _bidirectional_divergence(unseen_p, np.delete(q, q_indices))
        + _bidirectional_divergence(unseen_p, unseen_q) * n_absent
    )
    pair_keys = pa.concat_tables([one, other], promote_options="default").select(
        [*_GROUP, "item"]
    )
    return pair_keys.append_column("value", pa.array(divergences))


def _bidirectional_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    squared_diffs = (p - q) ** 2
    return np.array([np.sum(squared_diffs // q), np.sum(squared_diffs // p)])


def _get_term_probabilities(side: pa.Table) -> tuple[np.ndarray, np.ndarray, np.int64]:
    """Return a source's term IDs, their smoothed probabilities, and the probability of an unseen term."""
    (ids, counts), denominator = (
        _decompress_term_counts(side["entries"][0].as_py()),
        side["mass"][0].as_py(),
    )
    return (
        ids,
        smoothed_probabilities(counts, denominator),
        smoothed_probabilities(np.int64(0), denominator),
    )


def _concatenate_shards(shards: pa.Table) -> pa.Table:
    ids, counts = map(
        np.concatenate,
        zip(
            *map(
                _decompress_term_counts, shards.sort_by("shard")["entries"].to_pylist()
            )
        ),
    )
    return shards.select([*_GROUP, "slice"])[:1].append_column(
        "entries", pa.array([_compress_term_counts(ids, counts)])
    )


def _compress_term_counts(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the IDs and compress them with their counts, since each array is shuffled once per source pair.

    Most deltas and counts are small, so the result takes about two bytes per term.
    """
    return zlib.compress(np.stack([np.diff(ids, prepend=0), counts]), 1)


def _decompress_term_counts(entries: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(
        zlib.decompress(entries) if entries else b"", np.int64
    ).reshape(2, -1)
    return deltas.cumsum(), counts


def _count_terms(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts as shard messages, pre-aggregated map-side in a bounded buffer."""
    pending: list[pa.Table] = []
    for batch in batches:
        start = 0
        for texts in iter_byte_batches(batch["text"]):
            if len(counts := _count_batch(batch.slice(start, len(texts)), texts)):
                pending.append(counts)
            start += len(texts)
            if sum(map(len, pending)) > _PENDING_COUNTS:
                yield _to_shard_messages(_merge_counts(pending), n_shards)
                pending = []
    if pending:
        yield _to_shard_messages(_merge_counts(pending), n_shards)


def _count_batch(docs: pa.RecordBatch, texts: pa.Array) -> pa.Table:
    """Compute term and document frequencies per group with a single sort of the words by term, group and document."""
    words = split_words(texts, LETTERS)
    langs, sources = (docs[name].dictionary_encode() for name in _GROUP)
    group_ids = (
        langs.indices.to_numpy().astype(np.int64) * len(docs)
        + sources.indices.to_numpy()
    )
    group_order = np.argsort(group_ids)
    keys, counts = np.unique(
        words.codes * len(docs) + np.argsort(group_order)[words.owners()],
        return_counts=True,
    )
    codes = keys // len(docs)
    doc_indices = group_order[keys % len(docs)]
    starts = np.flatnonzero(
        np.diff(codes, prepend=-1) | np.diff(group_ids[doc_indices], prepend=-1)
    )
    return pa.table(
        {
            "lang": langs.take(doc_indices[starts]),
            "source": sources.take(doc_indices[starts]),
            "term": pa.DictionaryArray.from_arrays(
                codes[starts].astype(np.int32), words.vocabulary
            ),
            "n": np.add.reduceat(counts, starts),
            "n_docs": np.diff(starts, append=len(keys)),
        }
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    key_cols = counts[0].column_names[:-2]
    grouped = (
        pa.concat_tables(counts)
        .unify_dictionaries()
        .combine_chunks()
        .group_by(key_cols, use_threads=False)
    )
    sums = grouped.aggregate([("n", "sum"), ("n_docs", "sum")])
    return sums.select([*key_cols, "n_sum", "n_docs_sum"]).rename_columns(
        counts[0].column_names
    )


def _to_shard_messages(counts: pa.Table, n_shards: int) -> pa.RecordBatch:
    """Pack the counts into one row per group and shard, with the terms joined by spaces."""
    langs, sources, terms = (
        counts[name].combine_chunks() for name in (*_GROUP, "term")
    )
    term_bytes = terms.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    shards = (
        np.fromiter(map(zlib.crc32, term_bytes), np.int64, len(term_bytes)) % n_shards
    )[terms.indices.to_numpy()]
    group_ids = (
        langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary)
        + sources.indices.to_numpy()
    )
    keys = group_ids * n_shards + shards
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    first_rows = order[starts]
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "lang": langs.take(first_rows).dictionary_decode(),
            "source": sources.take(first_rows).dictionary_decode(),
            "shard": shards[first_rows].astype(np.int32),
            "terms": pc.binary_join(
                lists_from_offsets(
                    terms.take(order).dictionary_decode().cast(pa.string()), offsets
                ),
                " ",
            ),
            **{
                name: lists_from_offsets(counts[name].to_numpy()[order], offsets)
                for name in ("n", "n_docs")
            },
        }
    )


def _parse_shard_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Table]]:
    """Unpack sorted messages into (key, partial counts) pairs, each for a single ``lang`` and ``shard``."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(
            np.diff(langs, prepend=-1) | np.diff(batch["shard"].to_numpy(), prepend=-1)
        )
        for messages in (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        ):
            terms = pc.split_pattern(messages["terms"], " ")
            counts = {
                "source": messages["source"]
                .dictionary_encode()
                .take(pc.list_parent_indices(terms)),
                "term": terms.flatten().dictionary_encode(),
                **{name: messages[name].flatten() for name in ("n", "n_docs")},
            }
            yield messages.select(["lang", "shard"])[:1].to_pylist()[0], pa.table(
                counts
            )


def _aggregate_shard_counts(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's ``_ARRAYS`` rows. Counts merge incrementally, so a term may be in any number of messages."""
    for shard_key, partial_counts in groupby(
        _parse_shard_messages(batches), itemgetter(0)
    ):
        pending: list[pa.Table] = []
        for _, counts in partial_counts:
            pending.append(counts)
            if sum(map(len, pending[1:])) > _PENDING_COUNTS:
                pending = [_merge_counts(pending)]
        rows = _build_shard_arrays(
            _merge_counts(pending), shard_key["shard"] << 32, min_docs
        )
        yield pa.RecordBatch.from_pylist([shard_key | row for row in rows], _ARRAYS)


def _build_shard_arrays(
    counts: pa.Table, first_id: int, min_docs: int
) -> Iterator[dict]:
    """Yield the language-wide array, then one per source. Retained terms get IDs in lexicographic byte order."""
    sources, terms = (counts[name].combine_chunks() for name in ("source", "term"))
    source_codes = sources.indices.to_numpy()
    term_codes = terms.indices.to_numpy()
    n = counts["n"].to_numpy()
    lang_counts, doc_freqs, ids = np.zeros((3, len(terms.dictionary)), np.int64)
    np.add.at(lang_counts, term_codes, n)
    np.add.at(doc_freqs, term_codes, counts["n_docs"].to_numpy())
    vocab_codes = np.flatnonzero(doc_freqs >= min_docs)
    if not len(vocab_codes):
        return
    vocab_codes = vocab_codes[
        pc.sort_indices(terms.dictionary.take(vocab_codes)).to_numpy()
    ]
    ids[vocab_codes] = first_id + np.arange(len(vocab_codes))
    joined_terms = " ".join(terms.dictionary.take(vocab_codes).to_pylist())
    yield {
        "n_terms": len(vocab_codes),
        "spellings": joined_terms,
        "entries": _compress_term_counts(ids[vocab_codes], lang_counts[vocab_codes]),
    }

    rows = np.flatnonzero(doc_freqs[term_codes] >= min_docs)
    rows = rows[np.lexsort((ids[term_codes[rows]], source_codes[rows]))]
    for source_rows in np.split(rows, np.flatnonzero(np.diff(source_codes[rows])) + 1):
        yield {
            "source": sources[source_rows[0]].as_py(),
            "n": int(n[source_rows].sum()),
            "entries": _compress_term_counts(
                ids[term_codes[source_rows]], n[source_rows]
            ),
        }
