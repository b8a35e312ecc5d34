"""Test the pipeline on injected low-quality, duplicate and contaminated documents, and each stage on edge cases."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerspark.llm import corpus
from ledgerspark.llm.queries import PIECE_TOKENIZER
from ledgerspark.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    documents,
    make_labeled_documents,
    make_edge_case_documents,
    sort_rows,
    random_words,
    require_tokenizers,
)
from tests.support import make_arrow_table, values

require_tokenizers()

ROWS, LABELS = make_labeled_documents(400)
BENCHMARK_ITEM = random_words(7, 30)
INJECTED_ROWS = [
    (500, ROWS[101][1]),
    (501, ROWS[102][1] + " and more"),
    (
        502,
        " ".join([*random_words(8, 80), *BENCHMARK_ITEM[5:15], *random_words(9, 20)]),
    ),
    (503, " | ".join(random_words(10, 90))),
]
CLEAN_ROWS = [
    *(row for row, (_, label) in zip(ROWS, LABELS) if label),
    (504, " ".join([*random_words(11, 80), *BENCHMARK_ITEM[5:14]])),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (*row, "en", "web", len(row[1]))
            for row in [*ROWS, *INJECTED_ROWS, CLEAN_ROWS[-1]]
        ],
        "labels": [(*row, 0) for row in LABELS],
        "benchmark": [(1, " ".join(BENCHMARK_ITEM))],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(getattr(corpus, name.upper()), rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_pipeline_encodes_exactly_the_clean_documents(spark, corpus_dir):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))
    result = corpus_pipeline.run(spark, corpus_dir)
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
        "is_lossless",
    ]
    actual = [
        (row.doc_id, row.ids, row.is_lossless)
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == [
        (doc_id, tokenizer.encode(text, add_eos=True), True)
        for doc_id, text in CLEAN_ROWS
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    rows = [
        (doc_id and doc_id + 1000, text)
        for doc_id, text in make_edge_case_documents()[1:]
    ]
    docs = documents(spark, rows, "score", "key", "row", "component", "n_tokens")
    result = stage(spark, docs, corpus_dir)
    assert result.count() == len(rows) - 2 * (name == "near_duplicates")
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_quality_stage_filters_edge_cases_mixed_with_labeled_rows(spark, corpus_dir):
    good_text = " ".join(random_words(12, 30_000))
    bad_text = " | ".join(random_words(13, 30_000))
    good_rows = [(None, ROWS[1][1]), (600, good_text), ROWS[2]]
    bad_rows = [(None, ROWS[0][1]), (601, bad_text), ROWS[4]]
    blank_rows = [(5, None), (6, ""), (None, None)]
    docs = documents(
        spark, [*ROWS, *good_rows, *bad_rows, *blank_rows], "score", "quality"
    )
    actual = values(
        corpus_pipeline.keep_good_quality(spark, docs, corpus_dir), "doc_id", "text"
    )
    assert sort_rows(row for row in actual if row[1]) == sort_rows(
        [*CLEAN_ROWS[:-1], *good_rows]
    )
    assert sum(not text for _, text in actual) in (0, len(blank_rows))


def test_encode_overwrites_only_its_output_columns(spark, corpus_dir):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))
    docs = documents(spark, make_edge_case_documents(), "decoded", "document", "IDS")
    encoded = [
        (doc_id, text or "", tokenizer.encode(text or "", add_eos=True))
        for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, "extra", "extra", ids, len(ids), tokenizer.decode(ids) == text)
        for doc_id, text, ids in encoded
    ]
    assert sort_rows(
        corpus_pipeline.encode(spark, docs, corpus_dir).collect()
    ) == sort_rows(expected)
