"""Test the Merkle manifest against a reference tree built level by level in pure Python."""

from collections.abc import Callable
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import queries
from ledgerspark.llm.corpus import DOCUMENTS
from ledgerspark.llm.merkle_manifest import (
    MerkleFrontier,
    audit_rows,
    build_manifest,
    compute_root_from_witness,
    update_manifest,
    verify_texts,
)
from ledgerspark.sources.workspace import materialize
from tests.llm.support import make_edge_case_documents, sort_rows
from tests.support import make_arrow_table, make_df, values

SOURCES = [None, "", "web", "web", "web", "Zeitung", "é", "\uffff", "🧿"]


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's witness (its left and right siblings at every level)."""
    witnesses, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for witness, pos in zip(witnesses, positions):
            start = pos - pos % arity
            witness.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], witnesses


def brute_force(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return each row with its expected leaf hash, subroot, root and witness."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[3] == source] for source in sources]
    subtrees = [tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_witnesses = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, leaf_of(row), subroot, root, leaf_witness + subroot_witness)
        for group, (subroot, leaf_witnesses), subroot_witness in zip(
            groups, subtrees, subroot_witnesses
        )
        for row, leaf_witness in zip(group, leaf_witnesses)
    ]


def expected_proof_report(
    rows: list[tuple], get_presented_text: Callable = lambda doc_id, text: text
) -> list[tuple]:
    report = []
    for (doc_id, text, *metadata), leaf, subroot, root, witness in brute_force(rows):
        node = leaf_of((doc_id, get_presented_text(doc_id, text), *metadata))
        for left, right in witness:
            node = digest(left, node, right)
        report.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                digest(*map("".join, witness)),
                node,
                node == root,
            )
        )
    return report


def corpus(n_hot: int = 100) -> list[tuple]:
    edge_rows = [
        (*row, [None, "en"][i % 2], SOURCES[i % 9], i % 5 or None)
        for i, row in enumerate(make_edge_case_documents())
    ]
    hot_key_rows = [
        (-(2**62) + i**9, f"line\n{i}", "de", "hot", i) for i in range(n_hot)
    ]
    boundary_rows = [
        (i, "x", "fr", f"of {size}", 1)
        for size in (1, 2, 3, 4, 9, 10, 27, 28)
        for i in range(size)
    ]
    return [*edge_rows, *hot_key_rows, *boundary_rows, *edge_rows[-1:] * 12]


def assert_manifest_matches(manifest, rows: list[tuple], arity: int = 3) -> None:
    actual = [
        (*row[:4], [tuple(step) for step in row.witness]) for row in manifest.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], *rest) for row, *rest in brute_force(rows, arity)
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_frontier_root_and_witnesses_match_reference_tree(arity):
    for size in range(1, 40):
        nodes = [digest(str(i)) for i in range(size)]
        root, witnesses = tree(nodes, arity)
        frontier = MerkleFrontier(arity, len(witnesses[0]))
        for node in nodes:
            frontier.append(node)
        frontier.finish()
        actual = [
            [tuple(frontier.steps[i].values()) for i in witness]
            for witness in frontier.witnesses
        ]
        assert (frontier.root, actual) == (root, witnesses)


@pytest.mark.parametrize(
    "arity, block_height, is_large", [(3, 7, False), (3, 2, True), (2, 3, False)]
)
def test_manifest_is_independent_of_block_size(
    spark, request, configure, arity, block_height, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    docs = make_df(spark, DOCUMENTS, corpus()).repartition(3)
    docs = docs.withColumns(
        {
            name: F.lit("extra")
            for name in ("leaf", "root", "node", "row", "group", "rank", "tree")
        }
    )
    assert_manifest_matches(
        build_manifest(docs, arity=arity, block_height=block_height), corpus(), arity
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (None, None, None, None, None)
    docs = make_df(spark, DOCUMENTS, [row])
    manifest = build_manifest(docs).withColumn(
        "folded", compute_root_from_witness("leaf")
    )
    assert sort_rows(manifest.collect()) == [
        (None, *[digest("-----")] * 3, [], digest("-----"))
    ]
    assert build_manifest(docs.limit(0)).collect() == []


def test_incremental_update_matches_full_rebuild(spark):
    manifest = materialize(
        build_manifest(make_df(spark, DOCUMENTS, corpus()), carry=["source"]),
        "manifest",
    )
    upserts = [
        (3, "moved", "en", "new source", 5),
        (None, None, None, None, None),
        *[(10**6, "", "", "hot", 0)] * 2,
    ]
    deletes_df = make_df(spark, "doc_id bigint", [(0,), (0,), (3,), (-1,)])
    conflicting_columns = {
        name: F.lit("extra") for name in ("leaf", "row", "whole_key")
    }
    upserts_df = make_df(spark, DOCUMENTS, upserts).withColumns(conflicting_columns)
    updated_manifest = materialize(
        update_manifest(manifest, upserts_df, deletes_df), "revised"
    )
    expected_rows = [
        row for row in corpus() if row[0] not in (None, -1, 0, 3, 10**6)
    ] + upserts
    assert_manifest_matches(updated_manifest.drop("source"), expected_rows)
    assert_manifest_matches(
        update_manifest(updated_manifest, upserts_df).drop("source"), expected_rows
    )

    assert (
        update_manifest(
            updated_manifest, upserts_df.limit(0), updated_manifest
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="carry"):
        update_manifest(manifest.drop("source"), upserts_df)


def test_audit_reports_status_of_each_document(spark):
    rows = [(i, f"text {i}", "en", f"s{i % 2}", 6) for i in range(6)] + [
        (None, "no id", None, None, None)
    ] * 2
    manifest = build_manifest(make_df(spark, DOCUMENTS, rows))
    root = manifest.first().root
    forged_row = (3, "forged", "en", "s1", 6)
    manifest = manifest.withColumn(
        "leaf", F.expr(f"if(doc_id = 3, '{leaf_of(forged_row)}', leaf)")
    )
    current_rows = [
        rows[0],
        (1, "text 1", "en", "s0", 6),
        forged_row,
        rows[4],
        rows[4],
        *rows[5:],
        (9, "", "", "", 0),
    ]
    statuses = dict(
        values(
            audit_rows(make_df(spark, DOCUMENTS, current_rows), manifest, root),
            "doc_id",
            "status",
        )
    )
    expected_changes = {
        1: "altered",
        2: "missing",
        3: "forged",
        4: "altered",
        9: "unlisted",
    }
    assert statuses == dict.fromkeys([None, 0, 5], "intact") | expected_changes


def test_only_unmodified_text_passes_verification(spark):
    def corrupt_text(doc_id: int | None, text: str | None) -> str | None:
        """Deliberately corrupt three out of every five texts."""
        return [text, text, None, "", f"{text} "][(doc_id or 0) % 5]

    docs = make_df(
        spark,
        f"{DOCUMENTS}, presented_text string",
        [(*row, corrupt_text(*row[:2])) for row in corpus()],
    )
    actual = verify_texts(docs).collect()
    assert sort_rows(actual) == sort_rows(expected_proof_report(corpus(), corrupt_text))
    assert {row.verified for row in actual} == {True, False}


def test_manifest_proofs_match_reference_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert sort_rows(queries.manifest_proofs(spark, sample_dir).collect()) == sort_rows(
        expected_proof_report(rows)
    )
