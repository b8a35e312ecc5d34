"""Ready-made tokenizers, and the places where a text can be cut without changing its tokens."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from ledgerspark.llm.batches import (
    lengths_to_offsets,
    split_texts,
    lists_from_offsets,
    to_utf8_buffer,
)

SPACE_MARKER = "\u2581"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The last UTF-8 byte of every control or white-space character, and of SPACE_MARK.
_WHITESPACE_FINAL_BYTES = [
    *range(0x21),
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]
_IS_WORD_END_BYTE = ~np.isin(np.arange(256), _WHITESPACE_FINAL_BYTES)
_DELIMITERS = frozenset(",.;:!?\n")
_IS_DELIMITER = bytes(chr(byte) in _DELIMITERS for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_WORDS = ["One", "of", "the", "12", "34", "(odd)", "--", "café's,", "it", "is."]
_PARTS_PER_CALL = 20_000
_PARTS_PER_INPUT = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class JsonTokenizer:
    """A ``tokenizers`` file. It adds no special tokens, and neither truncates nor pads."""

    restores_space = False

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.n_ids = self._library.get_vocab_size()
        self.splits_at_spaces = self._keeps_words_apart()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def part_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mark the bytes before which texts can be cut into parts whose ids, in a row, are theirs.

        The byte-level pattern also ends every run of letters, which frees words of the punctuation after them.
        """
        marked = mark_spaces_after_words(data, bounds) & self.splits_at_spaces
        if self._widths is not None:
            stops = np.flatnonzero(
                np.frombuffer(data[1:].tobytes().translate(_IS_DELIMITER), bool)
            )
            marked[stops[_IS_LETTER[data[stops]]] + 1] = True
        return marked

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The ids of many short texts.

        The library's cost per input exceeds that of a word. So if tokens have known widths, texts that could be cut
        apart again go in together, and their ids are told apart afterwards.
        """
        if self._widths is None:
            return pa.array(self.encode(texts.to_pylist()), TOKEN_IDS_TYPE)
        data, bounds = to_utf8_buffer(texts)
        starts = bounds[bounds < len(data)]
        cuts = np.zeros(len(data), bool)
        cuts[starts] = ~self.part_starts(data, bounds)[starts]
        cuts[starts[::_PARTS_PER_INPUT]] = True
        inputs, _ = split_texts(data, bounds[[0, -1]], cuts)
        ids = pa.array(self.encode(inputs.to_pylist()), TOKEN_IDS_TYPE).flatten()
        return lists_from_offsets(
            ids,
            np.searchsorted(lengths_to_offsets(self._widths[ids.to_numpy()]), bounds),
        )

    @cached_property
    def _widths(self) -> np.ndarray | None:
        """The bytes of text that each token stands for, if tokens spell out their text byte by byte."""
        library = self._library
        is_byte_level = isinstance(
            library.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
        )
        added_tokens = library.get_added_tokens_decoder()
        if (
            not (is_byte_level and self.splits_at_spaces)
            or library.normalizer is not None
        ):
            return None
        if any(
            added.lstrip or added.single_word or set(added.content) & _DELIMITERS
            for added in added_tokens.values()
        ):
            return None
        widths = np.array(
            [len(library.id_to_token(token) or "") for token in range(self.n_ids)]
        )
        for token, added in added_tokens.items():
            widths[token] = len(added.content.encode())
        probe = " ".join(_PROBE_WORDS)
        return (
            widths
            if widths[self.encode([probe])[0]].sum() == len(probe.encode())
            else None
        )

    def _keeps_words_apart(self) -> bool:
        added = self._library.get_added_tokens_decoder().values()
        if (
            any(" " in token.content or token.rstrip for token in added)
            or self._library.pre_tokenizer is None
        ):
            return False
        first, *rest = _PROBE_WORDS
        whole, *parts = self.encode(
            [" ".join(_PROBE_WORDS), first, *(f" {word}" for word in rest)]
        )
        is_split = len(self._library.pre_tokenizer.pre_tokenize_str("a b , , 1 2")) == 6
        return is_split and whole == [token for part in parts for token in part]


class SentencePieceTokenizer:
    """A ``sentencepiece`` file. It adds no begin or end id."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.n_ids = self._library.get_piece_size()
        # The library puts a space before every text, so a part cut off at a space must come without it.
        self.restores_space = self._library.normalize("a").startswith(SPACE_MARKER)
        pieces = self._library.id_to_piece(list(range(self.n_ids)))
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        self.splits_at_spaces = self.restores_space and not spans_words

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        return self._library.encode(texts, num_threads=1)

    def part_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """No part encodes as it does inside its text, because the library would put a space before it."""
        return np.zeros(len(data), bool)

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The ids of each text of an Arrow column."""
        return pa.array(self.encode(texts.to_pylist()), TOKEN_IDS_TYPE)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file. Its content travels with the tasks, so only the submitting machine needs to have it."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a ``.json`` file of the tokenizers library or a ``.model`` file of sentencepiece."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(file.read_bytes(), file.suffix == ".json")

    def load(self) -> JsonTokenizer | SentencePieceTokenizer:
        """The tokenizer, working on one thread as befits a task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            JsonTokenizer(self.content)
            if self.is_json
            else SentencePieceTokenizer(self.content)
        )


def mark_spaces_after_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the spaces that follow a visible character and do not end their text.

    A tokenizer that ``splits_at_spaces`` starts a token at each of them, whatever stands on either side.
    """
    marked = data == ord(" ")
    marked[1:] &= _IS_WORD_END_BYTE[data[:-1]]
    marked[bounds[bounds > 0] - 1] = False
    return marked


def encode_parts(
    parts: pa.Array,
    bounds: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
    end_id: int,
) -> pa.Array:
    """Each text's ids and the end id, from parts that encode independently. A repeated part is encoded once."""
    coded = parts.dictionary_encode()
    calls = (
        coded.dictionary[at : at + _PARTS_PER_CALL]
        for at in range(0, len(coded.dictionary), _PARTS_PER_CALL)
    )
    encoded = (
        pa.chunked_array(map(encode, calls), TOKEN_IDS_TYPE)
        .combine_chunks()
        .take(coded.indices)
    )
    id_bounds = encoded.offsets.to_numpy()[bounds]
    return lists_from_offsets(
        np.insert(encoded.values.to_numpy(), id_bounds[1:], end_id),
        id_bounds + np.arange(len(bounds)),
    )
