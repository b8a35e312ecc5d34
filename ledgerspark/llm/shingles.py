"""Shingle sets for each distinct text, with corpus-wide document frequencies.

Shuffling one row per shingle would move many times the size of the corpus. Instead, texts are partitioned into chunks
of bounded size. Each chunk counts its shingles locally and sends the counts, packed into arrays, to the blocks that
partition the hash space. Each block sums its counts and responds to each chunk with the frequencies of shingles that
occur in more than one text. A shingle therefore costs about four bytes per chunk containing it, regardless of how many
texts contain it. Shingles are compared by their 64-bit hashes.

With more than ``MAX_FAN`` chunks, counts are routed through relays that partially aggregate them, and responses return
along the same route. This caps fan-in and fan-out at ``MAX_FAN`` messages, even for a shingle that occurs in every
chunk.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.llm.batches import BATCH_BYTES, lengths_to_offsets, iter_byte_batches
from ledgerspark.llm.corpus import text_digest
from ledgerspark.llm.words import NOT_SPACE, hash_ngrams, split_words
from ledgerspark.session import get_shuffle_partitions

CHUNK_BYTES = 4 * 1024 * 1024
MAX_FAN = 1024
_DEDUP_CACHE_SIZE = 200_000
_CHUNKS_PER_CORE = 4
_COUNTS_SCHEMA = "block int, sender int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block int, sender int, keys binary, commonness binary"
_HALF_WORD_BITS = np.uint64(32)

# Maps a set's size, its shared shingles and their log2 frequencies to a dict of column values.
SetFeatureFn = Callable[[int, np.ndarray, np.ndarray], dict]


def compute_shingle_set_features(
    docs: DataFrame,
    shingle_size: int,
    feature_fn: SetFeatureFn,
    feature_ddl: str,
    chunk_bytes: int,
) -> DataFrame:
    """Return one row per distinct ``text``, with its ``digest`` and the ``feature_fn`` output for its shingle set."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = max(
        n_bytes // chunk_bytes + 1,
        _CHUNKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType.fromDDL(f"digest binary, {feature_ddl}")
    arrow_schema = to_arrow_schema(schema)
    widths = compute_relay_widths(n_chunks)

    def count_shingles(chunk: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(chunk["text"].combine_chunks(), shingle_size)
        slots, counts = np.unique(_slots(shingles, n_chunks), return_counts=True)
        return build_count_messages(chunk["chunk"][0].as_py(), slots, counts, widths[0])

    def compute_features(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(chunk["text"].combine_chunks(), shingle_size)
        log_freqs = _lookup_frequencies(
            _slots(shingles, n_chunks), responses, widths[0]
        )
        rows = []
        for digest, (start, stop) in zip(
            chunk["digest"].to_pylist(), pairwise(offsets.tolist())
        ):
            shared = start + np.flatnonzero(log_freqs[start:stop])
            rows.append(
                {
                    "digest": digest,
                    **feature_fn(stop - start, shingles[shared], log_freqs[shared]),
                }
            )
        return pa.Table.from_pylist(rows, arrow_schema)

    chunks = deduplicate_texts(docs, n_chunks).groupBy("chunk")
    responses = _group_responses_by_sender(
        chunks.applyInArrow(count_shingles, _COUNTS_SCHEMA), widths
    )
    return chunks.cogroup(responses).applyInArrow(compute_features, schema)


def compute_relay_widths(n_chunks: int) -> list[int]:
    """Return the number of blocks that one message covers at each hop. The last hop targets individual blocks."""
    n_hops = 1
    while MAX_FAN**n_hops < n_chunks:
        n_hops += 1
    fan_out = min(math.ceil(n_chunks ** (1 / n_hops)), MAX_FAN)
    return [fan_out**hop for hop in reversed(range(n_hops))]


def build_count_messages(
    sender: int, slots: np.ndarray, counts: np.ndarray, width: int
) -> pa.Table:
    """Pack the counts of sorted slots into one message per ``width`` blocks, addressed to the sender's relay block."""
    block_groups = (slots >> _HALF_WORD_BITS).astype(np.int64) // width
    starts = np.flatnonzero(_run_start_mask(block_groups))
    offsets = np.append(starts, len(slots))
    return pa.table(
        {
            "block": (block_groups[starts] * width + sender % width).astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "keys": _packed(slots.astype(_key_dtype(width)), offsets),
            "counts": _packed(counts.clip(max=2**32 - 1).astype(np.uint32), offsets),
        }
    )


def deduplicate_texts(docs: DataFrame, n_chunks: int) -> DataFrame:
    """Return each distinct ``text`` with its ``digest``, partitioned by ``chunk``, using a single shuffle.

    Each input task still emits its own copy of a heavily duplicated text. The reduce-side sort that groups a chunk
    drops those copies and can spill to disk, so the data passed to Python does not grow with the number of tasks.
    """
    texts = docs.select(text_digest().alias("digest"), "text")
    texts = texts.mapInArrow(_drop_recent_duplicates, texts.schema)
    chunked = texts.withColumn("chunk", F.pmod(F.hash("digest"), F.lit(n_chunks)))
    return _repartition_round_robin(chunked, "chunk").dropDuplicates(
        ["chunk", "digest"]
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with offsets.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    sets = []
    for batch in iter_byte_batches(texts):
        words = split_words(batch, NOT_SPACE)
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, shingle_size)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= shingle_size:
                sorted_ngrams = np.sort(ngrams[start : stop - shingle_size + 1])
                sets.append(sorted_ngrams[_run_start_mask(sorted_ngrams)])
            else:
                sets.append(hash_ngrams(hashes[start:stop], stop - start))
    return np.concatenate([np.empty(0, np.uint64), *sets]), lengths_to_offsets(
        np.fromiter(map(len, sets), np.int64)
    )


def _repartition_round_robin(df: DataFrame, id_col: str) -> DataFrame:
    """Assign sequential IDs to partitions round-robin. Unlike hash partitioning, this spreads the IDs evenly."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col)


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, so that a heavily duplicated text is shuffled once per task instead of once per row."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _DEDUP_CACHE_SIZE:
            seen.clear()
        unseen = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(unseen)
        # Emit small batches to limit the off-heap buffers retained by both Python and the JVM.
        for indices in np.array_split(
            np.fromiter(unseen.values(), np.int64), batch.nbytes // BATCH_BYTES + 1
        ):
            yield batch.take(indices)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _slots(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    """Map shingles to counter slots, with the block ID in the high 32 bits and a key in the low 32 bits.

    Rare slot collisions overestimate frequencies. This is harmless because all texts see the same estimate.
    """
    return (shingles >> _HALF_WORD_BITS) * np.uint64(
        n_blocks
    ) >> _HALF_WORD_BITS << _HALF_WORD_BITS | shingles.astype(np.uint32)


def _key_dtype(width: int) -> type:
    """Return the dtype of message keys. Single-block messages omit the block ID, so 32 bits are enough."""
    return np.uint32 if width == 1 else np.uint64


def _group_responses_by_sender(counts: DataFrame, widths: list[int]) -> GroupedData:
    """Return the responses to messages of the first width, grouped by sender. Each further width adds a relay hop."""
    by_block = _repartition_round_robin(counts, "block").groupBy("block")

    def relay_counts(messages: pa.Table) -> pa.Table:
        slots, inverse = np.unique(
            _unpack_binary_column(messages["keys"], np.uint64)[0], return_inverse=True
        )
        sums = np.bincount(
            inverse, _unpack_binary_column(messages["counts"], np.uint32)[0]
        )
        return build_count_messages(
            messages["block"][0].as_py(), slots, sums, widths[1]
        )

    def relay_responses(messages: pa.Table, next_hop_responses: pa.Table) -> pa.Table:
        slots, offsets = _unpack_binary_column(messages["keys"], np.uint64)
        return _build_responses(
            messages,
            slots,
            offsets,
            _lookup_frequencies(slots, next_hop_responses, widths[1]),
        )

    if len(widths) == 1:
        responses = by_block.applyInArrow(_aggregate_block_counts, _RESPONSE_SCHEMA)
    else:
        relayed = _group_responses_by_sender(
            by_block.applyInArrow(relay_counts, _COUNTS_SCHEMA), widths[1:]
        )
        responses = by_block.cogroup(relayed).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )
    return _repartition_round_robin(responses, "sender").groupBy("sender")


def _aggregate_block_counts(block: pa.Table) -> pa.Table:
    """Sum a block's counts and return, for each sender, the log2 frequencies of its keys that occur more than once."""
    (keys, offsets), (counts, _) = _unpack_binary_column(
        block["keys"], np.uint32
    ), _unpack_binary_column(block["counts"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << _HALF_WORD_BITS
        | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    run_starts = np.flatnonzero(_run_start_mask(indexed_keys >> _HALF_WORD_BITS))
    totals = np.add.reduceat(counts[order].astype(np.int64), run_starts)
    log_freqs = np.empty(len(keys), np.uint8)
    log_freqs[order] = np.repeat(
        np.log2(totals).astype(np.uint8), np.diff(run_starts, append=len(keys))
    )
    return _build_responses(block, keys, offsets, log_freqs)


def _build_responses(
    messages: pa.Table, keys: np.ndarray, offsets: np.ndarray, log_freqs: np.ndarray
) -> pa.Table:
    shared = np.flatnonzero(log_freqs)
    offsets = np.searchsorted(shared, offsets)
    responses = messages.select(["block", "sender"]).append_column(
        "keys", _packed(keys[shared], offsets)
    )
    return responses.append_column(
        "commonness", _packed(log_freqs[shared], offsets)
    ).filter(np.diff(offsets) > 0)


def _lookup_frequencies(
    slots: np.ndarray, responses: pa.Table, width: int
) -> np.ndarray:
    """Return each slot's log2 frequency, rounded down. It is 0 for a shingle that occurs in only one text."""
    keys, offsets = _unpack_binary_column(responses["keys"], _key_dtype(width))
    log_freqs, _ = _unpack_binary_column(responses["commonness"], np.uint8)
    if width == 1:
        keys = (
            np.repeat(responses["block"].to_numpy().astype(np.uint64), np.diff(offsets))
            << _HALF_WORD_BITS
            | keys
        )
    return np.append(log_freqs, np.uint8(0))[
        pc.index_in(slots, pa.array(keys)).fill_null(-1).to_numpy()
    ]


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(offsets)], pa.binary()
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), lengths_to_offsets(
        lengths
    )
