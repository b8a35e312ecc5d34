"""SentencePiece BPE codec that encodes by dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated text gives the same two tokens. Every prefix of a text therefore has a unique last token: the only piece
ending there that is compatible with the last token of the prefix before that piece. One Aho-Corasick pass fills the
table of last tokens, and backtracking recovers the ids. This takes linear time and needs no priority queue.
See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import iter_byte_batches, split_texts, to_utf8_buffer
from ledgerspark.llm.corpus import sanitize_utf8
from ledgerspark.llm.tokenizer import TOKEN_IDS_TYPE, SPACE_MARKER, encode_parts

_ENCODE_BATCH_BYTES = 8 * 1024 * 1024
_PAIR_CACHE_SIZE = 2**17


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Add ``ids``: the token ids of ``text``, matching the sentencepiece library, followed by the EOS id.

    With ``decode``, also add the round-tripped text as ``decoded`` in the same pass. Requires a BPE model with byte
    fallback, and raises ValueError if the model's encoding cannot be reproduced. Does not shuffle.

    Null or empty text encodes to just the EOS id, which decodes to an empty string. All rows, including duplicates, are
    kept with their other columns; existing columns with the output names are replaced. Long texts are encoded in linear
    time without truncation. Empty input gives empty output.
    """
    model = Path(model_path).read_bytes()
    SentencePieceCodec(model).check_against_library()
    output_cols = ["ids", "decoded"] if decode else ["ids"]

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = SentencePieceCodec(model)
        for batch in batches:
            for texts in iter_byte_batches(batch, _ENCODE_BATCH_BYTES):
                ids = codec.encode(texts)
                decoded = (
                    codec.decode(ids) if decode else pa.nulls(len(ids), pa.string())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
                del ids, decoded
                pa.default_memory_pool().release_unused()

    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_cols
    ]
    results = docs.select(
        F.struct("*").alias("row"), encode_udf(sanitize_utf8()).alias("result")
    )
    return results.select(
        *passthrough_cols, *(f"result.{name}" for name in output_cols)
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, replacing that column if it exists.

    BOS ids, EOS ids and null lists decode to an empty string. Null or out-of-vocabulary ids map to the unknown piece.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(SentencePieceCodec(model).decode, batches)

    return df.withColumn("decoded", decode_udf("ids"))


class SentencePieceCodec:
    """Per-task encoder and decoder. Uses the sentencepiece library for the vocabulary, normalisation and decoding."""

    def __init__(self, model: bytes):
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            token
            for token in range(processor.get_piece_size())
            if not any(check(token) for check in special_checks)
        ]
        self._ids = dict(zip(processor.id_to_piece(regular_ids), regular_ids))
        self._ranks = {
            piece: -processor.get_score(token) for piece, token in self._ids.items()
        }
        self._characters = frozenset("".join(self._ids))
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if (
            processor.unk_id() in self._byte_ids
            or processor.eos_id() < 0
            or not self._characters <= self._ids.keys()
        ):
            raise ValueError(
                "the model needs byte fallback, an end id and a piece for each of its characters"
            )
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._separable = _separable_byte_pairs(list(self._ids))
        self._merges = lru_cache(maxsize=None)(self._replay_merges)
        self._compatible = lru_cache(maxsize=_PAIR_CACHE_SIZE)(self._test_pair)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids, splitting at boundaries no piece can span and encoding each distinct part once."""
        normalised = (self._library.normalize(text.as_py()).encode() for text in texts)
        data, offsets = to_utf8_buffer(pa.array(normalised, pa.large_string()))
        can_split = np.ones(len(data), bool)
        can_split[1:] = self._separable[data[:-1], data[1:]]
        parts, part_offsets = split_texts(data, offsets, can_split)
        return encode_parts(
            parts, part_offsets, self._encode_each, self._library.eos_id()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        processor, texts = self._library, []
        for id_list in id_lists:
            ids = (
                pc.fill_null(id_list.values, -1).to_numpy()
                if id_list.is_valid
                else np.empty(0, int)
            )
            valid_ids = np.where(
                (ids >= 0) & (ids < processor.get_piece_size()), ids, processor.unk_id()
            )
            texts.append(processor.decode(valid_ids.tolist()) if len(valid_ids) else "")
        return pa.array(texts, pa.string())

    def check_against_library(self) -> None:
        """Raise ValueError if a vocabulary sample encodes differently in the library, implying an unsupported model."""
        sample_text = "".join(list(self._ids)[:: len(self._ids) // 2000 + 1]).replace(
            SPACE_MARKER, " "
        )
        if self.encode(pa.array([sample_text]))[0].as_py() != self._library.encode(
            sample_text, add_eos=True
        ):
            raise ValueError("the model does not encode by merging pieces")

    def _encode_each(self, parts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode_part, parts.to_pylist()), TOKEN_IDS_TYPE)

    def _encode_part(self, part: str) -> list[int]:
        if self._characters.issuperset(part):
            return self._encode_known(part)
        ids = []
        for in_vocab, characters in groupby(part, self._characters.__contains__):
            run = "".join(characters)
            ids += (
                self._encode_known(run)
                if in_vocab
                else [self._byte_ids[byte] for byte in run.encode()]
            )
        return ids

    def _encode_known(self, text: str) -> list[int]:
        """Encode in-vocabulary characters. ``last_tokens[n]`` is the last token of the prefix of length ``n``."""
        last_tokens = [""]
        prefix_length = 0
        is_compatible = self._compatible
        for end, piece in self._automaton.iter(text):
            if end == prefix_length and is_compatible(last_tokens[-len(piece)], piece):
                last_tokens.append(piece)
                prefix_length += 1
        ids, length = [], len(text)
        while length:
            ids.append(self._ids[last_tokens[length]])
            length -= len(last_tokens[length])
        return ids[::-1]

    def _test_pair(self, left: str, right: str) -> bool:
        """Check compatibility by replaying both pieces' merges; no merge across their boundary may take priority.

        Rank ties go to the leftmost merge. An empty ``left`` marks the start of the text.
        """
        right_steps = self._merges(right)
        if right_steps[-1][1] != right:
            return False
        if not left:
            return True
        left_steps = self._merges(left)
        left_idx = 0
        right_idx = 0
        while True:
            (left_rank, _, left_symbol), (right_rank, right_symbol, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_rank = self._ranks.get(left_symbol + right_symbol, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_idx += 1
            else:
                right_idx += 1

    def _replay_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece's characters and return (next merge rank, first symbol, last symbol) for each step."""
        symbols, steps = list(piece), []
        while True:
            merges = (
                (self._ranks.get(left + right, inf), idx)
                for idx, (left, right) in enumerate(pairwise(symbols))
            )
            rank, idx = min(merges, default=(inf, 0))
            steps.append((rank, symbols[0], symbols[-1]))
            if rank == inf:
                return steps
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def _separable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Build a mask of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
    data, offsets = to_utf8_buffer(pa.array(pieces))
    inner_indices = np.delete(np.arange(len(data)), offsets[:-1])
    separable = np.ones((256, 256), bool)
    separable[data[inner_indices - 1], data[inner_indices]] = False
    separable[:, 0x80:0xC0] = False
    return separable
