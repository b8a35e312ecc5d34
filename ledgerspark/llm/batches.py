"""Arrow and NumPy helpers for processing batches of text within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2 * 1024 * 1024


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying the bytes."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split before each flagged byte. Return segments and per-text offsets into them; empty texts have no segments."""
    is_start = np.append(split_mask, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return strings_from_offsets(data, starts), np.searchsorted(starts, offsets)


def iter_byte_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of at most ``max_bytes``, with null as empty. An oversized text gets its own batch."""
    data, offsets = to_utf8_buffer(texts)
    non_null_texts = strings_from_offsets(data, offsets)
    start = 0
    while start < len(non_null_texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield non_null_texts[start:stop]
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lists_from_offsets(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by ``starts``, ``lengths`` and ``step`` into one array."""
    positions = np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    return np.repeat(starts, lengths) + step * positions
