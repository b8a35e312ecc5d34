"""Exact token counts for budgeting training runs and finding documents that exceed the context window."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import (
    lengths_to_offsets,
    iter_byte_batches,
    split_texts,
    to_utf8_buffer,
)
from ledgerspark.llm.corpus import sanitize_utf8
from ledgerspark.llm.tokenizer import (
    JsonTokenizer,
    SentencePieceTokenizer,
    TokenizerFile,
    mark_spaces_after_words,
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    batch_bytes: int = 2**19,
    part_bytes: int = 512,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, excluding BOS and EOS tokens.

    Texts are split roughly every ``part_bytes`` at spaces that no token can span. The parts are tokenized in batches
    of ``batch_bytes``, regardless of document length. The Arrow UDF returns only the counts, and no shuffle is needed.
    A span with no safe split point is encoded in one piece, as is every text if the tokenizer's tokens can span
    spaces.

    Null and empty texts have 0 tokens. All rows, including duplicates, and all other columns are preserved. An existing
    ``n_tokens`` column is overwritten. Empty input produces empty output.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_file.load()
        for batch in batches:
            for texts in iter_byte_batches(batch, batch_bytes):
                yield pa.array(
                    _count_batch_tokens(texts, tokenizer, batch_bytes, part_bytes)
                )

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_utf8()))


def _count_batch_tokens(
    texts: pa.Array,
    tokenizer: JsonTokenizer | SentencePieceTokenizer,
    batch_bytes: int,
    part_bytes: int,
) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    split_mask = np.zeros(len(data), bool)
    if tokenizer.splits_at_spaces:
        safe_splits = np.flatnonzero(mark_spaces_after_words(data, offsets))
        split_mask[safe_splits[np.diff(safe_splits // part_bytes, prepend=0) > 0]] = (
            True
        )
    parts, part_offsets = split_texts(data, offsets, split_mask)
    chars_to_skip = np.full(len(parts) + 1, int(tokenizer.restores_space))
    chars_to_skip[part_offsets] = 0
    token_counts: list[int] = []
    for batch in iter_byte_batches(parts, batch_bytes):
        inputs = [
            part[skip:]
            for part, skip in zip(batch.to_pylist(), chars_to_skip[len(token_counts) :])
        ]
        token_counts.extend(map(len, tokenizer.encode(inputs)))
    return np.diff(lengths_to_offsets(np.array(token_counts, np.int64))[part_offsets])
