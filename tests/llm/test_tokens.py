"""Test token counts, token files and SentencePiece IDs against the reference tokenizer libraries."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerspark.llm.batches import iter_byte_batches, split_texts, to_utf8_buffer
from ledgerspark.llm.piece_codec import SentencePieceCodec, decode_pieces, encode_pieces
from ledgerspark.llm.token_counts import count_tokens
from ledgerspark.llm.token_files import (
    TokenFileLayout,
    SequenceReader,
    read_token_files,
    write_token_files,
)
from ledgerspark.llm.tokenizer import TokenizerFile, encode_parts, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    sort_rows,
    random_words,
    require_tokenizers,
)
from tests.support import make_df, values

require_tokenizers()

BYTES, WORDS, PIECES = map(
    tokenizer_path, ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
)
LIBRARY = SentencePieceProcessor(model_file=PIECES)
CODEC = SentencePieceCodec(Path(PIECES).read_bytes())
BYTE_TOKENIZER = TokenizerFile.read(BYTES).load()
TRICKY_TEXT = st.text(
    " \n\t\r\u00a0\u2003\u2581'.,=-*aesthnio01é漢🧿", max_size=80
) | st.text(max_size=40)
SMALL_LAYOUT = TokenFileLayout(sequence_length=16, batch_rows=3, file_tokens=500)


def make_reference_encoder(path: str):
    if path.endswith(".model"):
        return lambda text: LIBRARY.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["ab", None, "cd", "x" * 9, "é", "é", "é"])
    assert [batch.to_pylist() for batch in iter_byte_batches(texts, 4)] == [
        ["ab", "", "cd"],
        ["x" * 9],
        ["é", "é"],
        ["é"],
    ]


@pytest.mark.parametrize("path", [BYTES, WORDS, PIECES])
def test_token_counts_match_reference_with_minimum_part_size(spark, path):
    rows = make_edge_case_documents()
    encode = make_reference_encoder(path)
    assert TokenizerFile.read(path).load().splits_at_spaces
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens", "row"), path, batch_bytes=300, part_bytes=1
    )
    assert counts_df.columns == ["doc_id", "text", "n_tokens", "row"]
    assert sort_rows(counts_df.drop("row").collect()) == sort_rows(
        (*row, len(encode(row[1]))) for row in rows
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("ranks.tiktoken")


@settings(max_examples=300, deadline=None)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    data, offsets = to_utf8_buffer(pa.array(texts))
    parts, part_offsets = split_texts(
        data, offsets, BYTE_TOKENIZER.part_starts(data, offsets)
    )
    encoded = encode_parts(parts, part_offsets, BYTE_TOKENIZER.encode_column, 7)
    assert encoded.to_pylist() == [[*ids, 7] for ids in BYTE_TOKENIZER.encode(texts)]


@pytest.mark.parametrize("path", [BYTES, PIECES])
def test_token_files_round_trip_in_doc_id_order(spark, folder, configure, path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [*make_edge_case_documents(), (-5, "! the end id is also a token !")]
    encode = make_reference_encoder(path)
    index = write_token_files(
        documents(spark, rows, "tie", "origin", "ids"), folder, path, 0, SMALL_LAYOUT
    )
    actual = read_token_files(spark, folder).orderBy("start").collect()
    assert index.count() > 3
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        (doc_id, [*encode(text), 0]) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == [
        sum(len(row.ids) for row in actual[:i]) for i in range(len(actual))
    ]


def test_sequence_reader_supports_zero_copy_random_access(spark, folder):
    rows = [(doc_id, " ".join(random_words(doc_id, 40))) for doc_id in range(30)]
    encode = make_reference_encoder(BYTES)
    index = (
        write_token_files(documents(spark, rows), folder, BYTES, 50256, SMALL_LAYOUT)
        .orderBy("file")
        .collect()
    )
    reader = SequenceReader(folder)
    allocated_before = pa.total_allocated_bytes()
    sequences = {
        i: reader[i] for i in random.Random(0).sample(range(len(reader)), len(reader))
    }
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        len(index) > 1
        and len(reader) == index[-1].first_sequence + index[-1].n_sequences
    )
    assert {
        len(seq[name])
        for seq in sequences.values()
        for name in ("input_ids", "attention_mask")
    } == {16}
    ordered_sequences = [sequences[i] for i in range(len(reader))]
    ids = [
        token
        for seq in ordered_sequences
        for token in seq["input_ids"].filter(seq["attention_mask"]).to_pylist()
    ]
    assert ids == [token for _, text in rows for token in [*encode(text), 50256]]
    assert pa.ipc.open_stream(f"{folder}/{index[0].file}").schema.field(
        "input_ids"
    ).type == pa.list_(pa.uint16(), 16)
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_read_ignores_orphan_files_and_write_rejects_existing_dataset(spark, folder):
    docs = documents(spark, [(1, "one")])
    write_token_files(docs, folder, BYTES, 70_000)
    Path(folder, "tokens-00000000-000000-lost.arrows").write_bytes(b"cut short")
    assert values(read_token_files(spark, folder), "doc_id", "ids") == [
        (1, [505, 70_000])
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, folder, BYTES, 0)


@settings(max_examples=1000, deadline=None)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_codec_ids_match_reference_tokenizer(texts):
    assert CODEC.encode(pa.array(texts)).to_pylist() == LIBRARY.encode(
        texts, add_eos=True, num_threads=1
    )


def test_codec_handles_full_vocabulary_and_tied_merges():
    rng = random.Random(1)
    pieces = [
        piece.replace("\u2581", " ")
        for piece in LIBRARY.id_to_piece(list(range(LIBRARY.get_piece_size())))
    ]
    texts = [piece + rng.choice(pieces) for piece in pieces]
    texts += [f"x{char * count}y" for char in " -=*.a\r" for count in range(70)]
    assert CODEC.encode(pa.array(texts)).to_pylist() == LIBRARY.encode(
        texts, add_eos=True, num_threads=1
    )


def test_sentencepiece_round_trip_handles_edge_cases(spark):
    rows = make_edge_case_documents()
    encoded_df = encode_pieces(
        documents(spark, rows, "ids", "decoded", "result", "row"), PIECES, decode=True
    )
    expected = [(*row, LIBRARY.encode(row[1] or "", add_eos=True)) for row in rows]
    assert encoded_df.columns == ["doc_id", "text", "result", "row", "ids", "decoded"]
    actual = encoded_df.drop("result", "row").collect()
    assert sort_rows(actual) == sort_rows(
        (*row, LIBRARY.decode(row[2])) for row in expected
    )
    assert {row.text for row in actual if row.decoded != (row.text or "")} == {
        t for t in EDGE_CASE_TEXTS[1:] if "\u2581" in t
    }


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 264, 2]),
        (4, [264, None]),
        (5, [264, 99_999]),
        (6, [264, 243]),
    ]
    decoded = (
        decode_pieces(make_df(spark, "key int, ids array<int>", rows), PIECES)
        .orderBy("key")
        .collect()
    )
    assert [row.decoded for row in decoded] == [
        "",
        "",
        "a",
        "a \u2047 ",
        "a \u2047 ",
        "a\ufffd",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, folder):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("select 1L as doc_id, string(x'6120ff') as text")
    sanitized_text = "a \ufffd"
    assert count_tokens(docs, PIECES).select("n_tokens").first()[0] == len(
        LIBRARY.encode(sanitized_text)
    )
    assert (
        encode_pieces(docs, PIECES, decode=True).select("decoded").first()[0]
        == sanitized_text
    )
    write_token_files(docs, folder, BYTES, 0)
    assert read_token_files(spark, folder).first().ids == [
        *make_reference_encoder(BYTES)(sanitized_text),
        0,
    ]


def test_empty_input_produces_no_tokens(spark, folder):
    docs = documents(spark, [])
    assert (
        count_tokens(docs, PIECES).collect()
        == encode_pieces(docs, PIECES).collect()
        == []
    )
    assert (
        write_token_files(docs, folder, BYTES, 0).collect()
        == read_token_files(spark, folder).collect()
        == []
    )
    assert len(SequenceReader(folder)) == 0
