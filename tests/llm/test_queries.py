"""Test the corpus reports on sample tables against reference SQL, the tokenizer libraries and held-out labels."""

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerspark.llm import queries, queries_sql
from ledgerspark.llm.corpus import Corpus
from ledgerspark.llm.tokenizer import tokenizer_path
from tests.llm.support import require_tokenizers
from tests.support import assert_matches_sql, values

require_tokenizers()

REPORTS = [
    queries.token_file_round_trip,
    queries.hilbert_shards,
    queries.jaccard_groups,
    queries.embedding_groups,
    queries.token_counts,
    queries.license_report,
    queries.quality_scores,
    queries.piece_round_trip,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.page_texts,
    queries.manifest_proofs,
]


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def test_jaccard_groups_match_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.jaccard_groups(spark, sample_dir),
        queries_sql.JACCARD_GROUPS,
        sample_dir,
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        queries_sql.BENCHMARK_OVERLAP,
        sample_dir,
    )


def test_base_license_labels_match_reference_sql_and_are_subset_of_labels(
    spark, sample_dir
):
    report = queries.license_report(spark, sample_dir)
    assert assert_matches_sql(
        report.drop("labels", "score"), queries_sql.BASE_LICENSE_MATCHES, sample_dir
    )
    matches = values(report.where("n_base > 0"), "base_labels", "labels")
    assert matches and all(
        set(base.split(",")) <= set(labels.split(",")) for base, labels in matches
    )


def test_license_report_matches_hand_computed_values(spark, tmp_path):
    texts = [
        "A: Under the MIT-License CC BY-NC cc by nc.",
        "apache license version 2",
        "under the mit licenses",
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    report = queries.license_report(spark, str(tmp_path)).drop("labels", "score")
    assert values(report, *report.columns) == [
        (0, 11, 3, 1, 8, "cc-by-nc,mit"),
        (1, 4, 1, 0, 0, "apache-2"),
        (2, 4, 0, None, None, ""),
        (3, 0, 0, None, None, ""),
    ]


def test_token_file_ids_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    result = queries.token_file_round_trip(spark, sample_dir)
    assert values(result, "doc_id", "start", "n_tokens", "ids_crc32") == list(expected)


def test_sentencepiece_digests_and_counts_match_reference_tokenizer(
    spark, sample_dir, texts
):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_TOKENIZER)
    )
    digests, counts = [], []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), tokenizer.decode(ids))
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(content.encode()).hexdigest() for content in hash_inputs),
            )
        )
        counts.append((doc_id, len(text.encode()), len(ids) - 1, len(ids) > 4097))
    for query, expected in (
        (queries.piece_round_trip, digests),
        (queries.token_counts, counts),
    ):
        result = query(spark, sample_dir)
        assert values(result, *result.columns) == expected


def test_quality_model_is_accurate_on_held_out_documents(spark, sample_dir):
    scored = (
        queries.quality_scores(spark, sample_dir)
        .join(Corpus(spark, sample_dir).labels(), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert (
        np.mean([row.predicted == row.quality for row in scored if row.held_out])
        >= 0.97
    )


@pytest.mark.parametrize("query", [queries.hilbert_shards, queries.license_report])
def test_sharding_and_license_plans_have_no_python_udfs(
    spark, sample_dir, texts, capsys, query
):
    result = query(spark, sample_dir)
    result.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        capsys.readouterr().out,
    )
    assert values(result, "doc_id") == list(texts)


@pytest.mark.parametrize("n_rows", [0, 3])
@pytest.mark.parametrize("query", REPORTS)
def test_reports_preserve_row_count_for_empty_and_all_null_tables(
    spark, sample_dir, tmp_path, query, n_rows
):
    for name in ("documents", "embeddings", "benchmark", "labels", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        null_table = pa.table(
            {field.name: pa.nulls(n_rows, field.type) for field in schema}
        )
        pq.write_table(null_table, tmp_path / f"{name}.parquet")
    assert len(query(spark, str(tmp_path)).collect()) == n_rows
