"""Split batches of text into words, and compute 64-bit hashes of words and n-grams."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ledgerspark.llm.batches import (
    lengths_to_offsets,
    strings_from_offsets,
    to_utf8_buffer,
)


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


# Byte masks that define word characters. Every mask includes all non-ASCII characters.
NOT_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
LETTERS = _build_byte_mask(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, in order. ``codes`` index ``vocabulary``; ``bounds`` delimit each text's codes."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        utf8_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, utf8_words), np.uint64, len(utf8_words)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return self.vocabulary_hashes()[self.codes]


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray, lower: bool = True
) -> TokenizedTexts:
    """Split texts into maximal runs of ``word_byte_mask`` bytes, optionally ASCII-lowercased. Nulls yield no words."""
    data, offsets = to_utf8_buffer(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_byte_mask.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_data = data[in_word]
    if lower:
        word_data = np.frombuffer(word_data.tobytes().lower(), np.uint8)
    words = strings_from_offsets(
        word_data, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy().astype(np.intp),
        np.searchsorted(starts, offsets),
    )


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine the running hash ``first`` with the next value in the sequence, ``second``."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(hashes: np.ndarray, ngram_length: int) -> np.ndarray:
    """Return the hash of every full sliding window of ``ngram_length`` items."""
    n_ngrams = max(len(hashes) - ngram_length + 1, 0)
    ngram_hashes = hashes[:n_ngrams]
    for offset in range(1, ngram_length):
        ngram_hashes = chain(ngram_hashes, hashes[offset : offset + n_ngrams])
    return ngram_hashes
