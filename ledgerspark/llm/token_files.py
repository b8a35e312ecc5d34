"""Store token ids as Arrow IPC stream files of fixed-length sequences, for zero-copy reads by a training data loader.

A dataset is a folder of ``.arrows`` files and a Parquet table ``index`` with one row per file. Each row of a file is
one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a file's last sequence
- ``end_mask``: a fixed-size list of booleans, true at each document's end id, which may also be an ordinary token
- ``doc_ids``: the ids of the documents that end in this sequence

Documents can span sequences, but never files. Only the files listed in the index belong to the dataset: every task
attempt writes to unique file names, and Spark commits the index rows of only one attempt.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.batches import (
    lengths_to_offsets,
    iter_byte_batches,
    split_texts,
    lists_from_offsets,
    to_utf8_buffer,
)
from ledgerspark.llm.corpus import sanitize_utf8
from ledgerspark.llm.tokenizer import TokenizerFile, encode_parts
from ledgerspark.sources.filesystem import FileSystem

_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_rows": pa.int32(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)
_INDEX_SPARK_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_sequences bigint, batch_rows int, batch_offsets array<bigint>"
# Repeated words are encoded once per batch, so larger batches save more work.
_ENCODE_BATCH_BYTES = 24 * 1024 * 1024


@dataclass(frozen=True)
class TokenFileLayout:
    """Tokens per sequence, sequences per record batch, and the token count at which a task rolls to a new file."""

    sequence_length: int = 2048
    batch_rows: int = 256
    file_tokens: int = 2**28

    def schema(self, vocab_size: int) -> pa.Schema:
        """Return the Arrow schema of a token file for the given vocabulary size."""
        ids_type, mask_type = (
            pa.list_(dtype, self.sequence_length)
            for dtype in (_token_id_type(vocab_size), pa.bool_())
        )
        return pa.schema(
            {
                "input_ids": ids_type,
                "attention_mask": mask_type,
                "end_mask": mask_type,
                "doc_ids": pa.list_(pa.int64()),
            }
        )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the tokens in ascending ``doc_id`` order and return the index.

    The folder must be accessible to all executors and to PyArrow, and must not already contain a dataset. The texts are
    range-partitioned by id in a single shuffle. The index includes each file's ``first_token`` and ``first_sequence``.

    A null or empty text produces only the end id. Long texts are never truncated and span as many sequences as needed.
    Null ids sort last. Rows with duplicate ids are all written, ordered by a hash of their text. Empty input produces
    an empty index. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    folder = FileSystem(spark, folder).qualified(folder)
    # Use the input partition id as the last sort key so that even duplicate rows can spread across range partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    keyed_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_utf8().alias("text"))
    )
    index_df = sorted_df.mapInArrow(
        lambda batches: _write_partition(
            batches, folder, tokenizer_file, end_id, layout
        ),
        _INDEX_SPARK_SCHEMA,
    )
    running_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_cols = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(running_window) - F.col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    index_df.withColumns(offset_cols).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start`` (its global token offset) and ``ids``.

    ``ids`` includes the end id. It is an integer array, or little-endian 32-bit binary if ``as_bytes`` is set.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    index_df = spark.read.parquet(f"{folder}/index").select("file", "first_token")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_documents(
                f"{folder}/{entry['file']}", entry["first_token"], as_bytes
            )

    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return index_df.repartition(max(index_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


class SequenceReader:
    """Random access to a dataset's sequences, for a training process. Local files are memory-mapped."""

    def __init__(self, folder: str):
        fs, path = _resolve_filesystem(f"{folder}/index")
        self._folder = folder
        self._index = pq.read_table(path, filesystem=fs).sort_by("file")
        self._bounds = lengths_to_offsets(self._index["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, idx: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence as zero-copy views of its record batch."""
        if not 0 <= idx < len(self):
            raise IndexError(idx)
        file_idx = int(np.searchsorted(self._bounds, idx, "right")) - 1
        batch_idx, row_idx = divmod(
            int(idx - self._bounds[file_idx]),
            self._index["batch_rows"][file_idx].as_py(),
        )
        with _open(f"{self._folder}/{self._index['file'][file_idx]}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(self._index["batch_offsets"][file_idx][batch_idx].as_py())
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return {name: batch[name][row_idx].values for name in schema.names}


class _TokenFileWriter:
    """Packs documents into one file, buffering tokens only until they fill a record batch."""

    def __init__(
        self, folder: str, file_name: str, layout: TokenFileLayout, vocab_size: int
    ):
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        self._name = file_name
        self._layout = layout
        self._schema = layout.schema(vocab_size)
        self._sink = fs.open_output_stream(f"{path}/{file_name}")
        self._writer = pa.ipc.new_stream(self._sink, self._schema)
        self._ids = np.empty(0, _token_id_type(vocab_size).to_pandas_dtype())
        self._is_end = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        self._offsets: list[int] = []
        self._n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        is_end = np.zeros(len(token_ids.values), bool)
        is_end[token_ids.offsets.to_numpy()[1:] - 1] = True
        self._ids = np.concatenate(
            [self._ids, token_ids.values.to_numpy().astype(self._ids.dtype)]
        )
        self._is_end = np.concatenate([self._is_end, is_end])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._n_documents += len(doc_ids)
        self.n_tokens += len(is_end)
        batch_tokens = self._layout.batch_rows * self._layout.sequence_length
        while len(self._ids) >= batch_tokens:
            self._write_batch(batch_tokens)

    def close(self) -> pa.RecordBatch:
        """Flush buffered tokens, close the file and return its index row."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()
        self._sink.close()
        n_sequences = -(-self.n_tokens // self._layout.sequence_length)
        entry = (
            self._name,
            self._n_documents,
            self.n_tokens,
            n_sequences,
            self._layout.batch_rows,
            self._offsets,
        )
        return pa.record_batch([[value] for value in entry], schema=_INDEX_ARROW_SCHEMA)

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        unpadded = (
            self._ids[:n_tokens],
            np.ones(n_tokens, bool),
            self._is_end[:n_tokens],
        )
        ids, is_token, is_end = (
            np.pad(values, (0, -n_tokens % seq_len)) for values in unpadded
        )
        doc_offsets = lengths_to_offsets(is_end.reshape(-1, seq_len).sum(axis=1))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
            for values in (ids, is_token, is_end)
        ]
        # The schema is written lazily with the first batch, so that batch's offset is the serialized schema size.
        self._offsets.append(self._sink.tell() or self._schema.serialize().size)
        self._writer.write_batch(
            pa.record_batch(
                [*columns, lists_from_offsets(self._doc_ids, doc_offsets)],
                schema=self._schema,
            )
        )
        self._ids, self._is_end, self._doc_ids = (
            self._ids[n_tokens:],
            self._is_end[n_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer_file: TokenizerFile,
    end_id: int,
    layout: TokenFileLayout,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and write one partition, yielding an index row per file. File names sort in document order."""
    tokenizer = tokenizer_file.load()
    writer = None
    n_files = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_byte_batches(
            batch["text"], min(_ENCODE_BATCH_BYTES, layout.file_tokens)
        ):
            if writer is None:
                name = f"tokens-{TaskContext.get().partitionId():08d}-{n_files:06d}-{uuid4().hex}.arrows"
                writer = _TokenFileWriter(
                    folder, name, layout, max(tokenizer.n_ids, end_id + 1)
                )
                n_files = n_files + 1
            data, offsets = to_utf8_buffer(texts)
            parts, part_offsets = split_texts(
                data, offsets, tokenizer.part_starts(data, offsets)
            )
            writer.add(
                doc_ids[: len(texts)],
                encode_parts(parts, part_offsets, tokenizer.encode_column, end_id),
            )
            doc_ids = doc_ids[len(texts) :]
            if writer.n_tokens >= layout.file_tokens:
                yield writer.close()
                writer = None
    if writer is not None:
        yield writer.close()


def _read_documents(
    uri: str, first_token: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    buffered_ids: list[np.ndarray] = []
    with _open(uri) as source:
        for batch in pa.ipc.open_stream(source):
            n_buffered = sum(map(len, buffered_ids))
            buffered_ids.append(batch["input_ids"].flatten().to_numpy().astype("<i4"))
            doc_ends = (
                np.flatnonzero(
                    batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
                )
                + n_buffered
                + 1
            )
            if len(doc_ends):
                ids, offsets = np.concatenate(buffered_ids), np.insert(doc_ends, 0, 0)
                ids_column = (
                    _binary_from_offsets(ids, offsets)
                    if as_bytes
                    else lists_from_offsets(ids, offsets)
                )
                doc_ids = batch["doc_ids"].flatten()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": first_token + offsets[:-1],
                        "ids": ids_column,
                    }
                )
                buffered_ids, first_token = [
                    ids[doc_ends[-1] :]
                ], first_token + doc_ends[-1]


def _binary_from_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _token_id_type(vocab_size: int) -> pa.DataType:
    return pa.uint16() if vocab_size <= 2**16 else pa.uint32()


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return arrow_fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file://"
        ).removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)
