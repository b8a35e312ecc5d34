"""Tests for embeddings, the vector index and approximate search against a brute-force NumPy baseline."""

import json
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark import cli
from ledgerspark.operators import approximate_search, month_lines
from ledgerspark.operators.approximate_search import approximate_knn_search
from ledgerspark.operators.bounded_search import (
    assign_to_cells,
    knn_search_with_pruning,
)
from ledgerspark.operators.clustering import fit_kmeans
from ledgerspark.operators.embedding import embed_text
from ledgerspark.operators.month_files import to_file_documents
from ledgerspark.operators.retrieval import of_kind
from ledgerspark.operators.vectors import Tiling, knn_join, filter_valid_vectors
from ledgerspark.plans import search as jobs
from ledgerspark.plans.state import MONTHS, CurrentTables
from ledgerspark.queries import publishing_sql, search
from ledgerspark.session import SEARCH_TILE_ROWS
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from tests.support import make_df, run_sql, values, write_tables


def collect_valid_vectors(df, id_col: str) -> dict[int, np.ndarray]:
    vectors = {
        key: np.array(vector or [], dtype=float)
        for key, vector in values(df, id_col, "embedding")
    }
    return {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }


def make_vector_df(spark, id_col: str, vectors: np.ndarray):
    return make_df(
        spark,
        f"{id_col} bigint, embedding array<float>",
        list(enumerate(vectors.tolist())),
    )


def check_hits_and_compute_recall(
    hits, documents: dict, requests: dict, k: int = 20
) -> float:
    """Assert that each request has the expected number of distinct, correctly ranked hits, and return recall@k."""
    matrix = np.stack(list(documents.values()))
    is_true_neighbour = []
    hits_by_request = dict(list(hits.toPandas().groupby("request_id")))
    k = min(k, len(documents))
    assert hits_by_request.keys() == requests.keys()
    for request_id, request_hits in hits_by_request.items():
        request_hits = request_hits.sort_values(["distance", "doc_id"])
        assert (
            list(request_hits.hit_rank) == list(range(1, k + 1))
            and request_hits.doc_id.is_unique
        )
        assert np.allclose(
            request_hits.distance,
            [
                np.linalg.norm(documents[d] - requests[request_id])
                for d in request_hits.doc_id
            ],
        )
        true_distances = np.sort(np.linalg.norm(matrix - requests[request_id], axis=1))
        is_true_neighbour += list(request_hits.distance <= true_distances[k - 1] + 1e-9)
    return np.mean(is_true_neighbour)


def test_exact_search_ranks_vectors_closer_than_matmul_precision(spark):
    vectors = np.full((50, 64), 1e7)
    vectors[:, 0] = np.arange(50)[::-1] / 1024
    documents = make_vector_df(spark, "doc_id", vectors).withColumn("scope", F.lit(1))
    requests = make_vector_df(spark, "request_id", vectors[[20]]).withColumn(
        "scope", F.lit(1)
    )
    hits = knn_join(documents, requests, ["scope"], 3)
    assert values(hits, "hit_rank", "doc_id", "distance") == [
        (1, 20, 0),
        (2, 19, 1 / 1024),
        (3, 21, 1 / 1024),
    ]


@pytest.mark.parametrize(
    "query", [search.retrieve_approximate, search.vector_index_search]
)
@pytest.mark.parametrize("tables_fixture", ["odd_dir", "large_sample_dir"])
def test_cross_account_search_meets_recall_target(
    request, spark, query, tables_fixture
):
    tables = Tables(spark, request.getfixturevalue(tables_fixture))
    documents = collect_valid_vectors(
        of_kind(tables.documents(), "transaction"), "doc_id"
    )
    assert (
        check_hits_and_compute_recall(
            query(spark, tables.folder),
            documents,
            collect_valid_vectors(tables.requests(), "request_id"),
        )
        >= 0.9
    )


def test_deep_tree_handles_unclustered_data_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(approximate_search, "_WORTH_A_TRIAL", 0)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1800, 64))
    vectors[::3] = vectors[0]
    documents = make_vector_df(spark, "doc_id", vectors)
    requests = make_vector_df(
        spark, "request_id", np.vstack([vectors[:1], rng.normal(size=(30, 64))])
    )
    hits = approximate_knn_search(documents, requests, leaf_size=12, max_children=16)
    assert (
        check_hits_and_compute_recall(
            hits,
            collect_valid_vectors(documents, "doc_id"),
            collect_valid_vectors(requests, "request_id"),
        )
        >= 0.9
    )
    assert values(hits.where("request_id = 0"), "doc_id") == list(range(0, 60, 3))


def test_approximate_search_does_not_stop_just_below_recall_target(spark):
    # The first 20 cells hold between 85% and 90% of these requests' neighbours.
    vectors = np.random.default_rng(6).normal(size=(1000, 64))
    documents = make_vector_df(spark, "doc_id", vectors[100:])
    requests = make_vector_df(spark, "request_id", vectors[:100])
    hits = approximate_knn_search(documents, requests, leaf_size=24)
    assert (
        check_hits_and_compute_recall(
            hits,
            collect_valid_vectors(documents, "doc_id"),
            collect_valid_vectors(requests, "request_id"),
        )
        >= 0.9
    )


def test_approximate_search_handles_small_and_empty_inputs(spark):
    documents = make_vector_df(spark, "doc_id", np.eye(64)[:3])
    requests = make_vector_df(spark, "request_id", np.eye(64)[:2])
    hits = approximate_knn_search(documents, requests)
    assert (
        check_hits_and_compute_recall(
            hits,
            collect_valid_vectors(documents, "doc_id"),
            collect_valid_vectors(requests, "request_id"),
        )
        == 1
    )
    assert approximate_knn_search(documents.limit(0), requests).isEmpty()
    assert approximate_knn_search(documents, requests.limit(0)).isEmpty()


def test_index_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    transactions = of_kind(Tables(spark, data_dir).documents(), "transaction")
    documents = collect_valid_vectors(transactions, "doc_id")
    indexed = search.vector_index_build(spark, data_dir)
    ids, cells, distances = map(
        np.array, zip(*values(indexed, "doc_id", "cell_id", "distance"))
    )
    matrix = np.stack(list(documents.values()))
    centroid_distances = np.stack(
        [
            np.linalg.norm(matrix - matrix[cells == cell].mean(axis=0), axis=1)
            for cell in range(32)
        ]
    )

    assert list(ids) == list(documents) and np.allclose(
        distances, centroid_distances[cells, np.arange(len(ids))], atol=1e-12
    )
    assert (distances <= centroid_distances.min(axis=0) + 1e-9).mean() >= 0.97
    assert (distances**2).sum() <= 0.6 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    assert values(
        fit_kmeans(filter_valid_vectors(transactions).repartition(3))[1],
        "doc_id",
        "cell_id",
    ) == list(zip(ids, cells))


def test_index_is_partitioned_by_cell_and_reports_invalid_vectors(
    spark, tmp_path, folder
):
    vectors = [[0.0] * 64, [0.0] * 64, [1.0] * 64, [1.0] * 63, None]
    rows = [
        (doc_id, 1, "transaction", None, None, vector)
        for doc_id, vector in enumerate(vectors)
    ]
    jobs.build_vector_index(write_tables(spark, tmp_path, doc_vectors=rows), folder)
    assert len(list(Path(folder).glob("index_documents/cell_id=*"))) == 2
    assert (
        values(spark.read.parquet(f"{folder}/index_centres"), "embedding")
        == vectors[1:3]
    )
    report = json.loads(spark.read.text(f"{folder}/index_report").first().value)
    assert report == {"indexed_vectors": 3, "unusable_vectors": 2}


def test_candidates_per_request_stay_roughly_constant_with_10x_data(
    spark, tmp_path, sample_dir, large_sample_dir
):
    def count_candidates_per_request(data_dir: str) -> float:
        tables = Tables(spark, data_dir)
        folder = str(tmp_path / Path(data_dir).name)
        jobs.build_search_index(tables, folder)
        tree = jobs.load_tree(Store(spark, folder), "documents")
        requests = filter_valid_vectors(tables.requests())
        return (
            tree.probes(requests, 16).join(tree.placed, "cell").count()
            / requests.count()
        )

    assert count_candidates_per_request(
        large_sample_dir
    ) < 1.5 * count_candidates_per_request(sample_dir)


@pytest.mark.parametrize("source, record_no", [("records", 2), ("months", None)])
def test_cli_embeds_indexes_and_searches_month_files(
    spark, tmp_path, folder, source, record_no
):
    merchants_by_month = {
        "2025-07": ["LIBRARY", "BAKERY"],
        "2025-08": ["GARAGE", "CORNER PIZZA"],
        "2025-09": ["FLORIST"],
    }
    files = [
        (
            file_id,
            7,
            f"{month}.json",
            json.dumps([{"merchant_clean": name} for name in names]),
        )
        for file_id, (month, names) in enumerate(merchants_by_month.items())
    ]
    tables = write_tables(
        spark,
        tmp_path,
        month_files=files,
        search_requests=[(1, 7, None, "corner pizza", None)],
    )
    path_args = ["--tables", tables.folder, "--folder", folder]
    cli.main(["run", f"embed-{source}", *path_args])
    for job in ("build-search-index", "search"):
        cli.main(["run", job, *path_args, "--source", source])
    top_hits = spark.read.parquet(f"{folder}/search_hits").where("hit_rank = 1")
    assert values(top_hits, "request_id", "account_id", "month_key", "record_no") == [
        (1, 7, "2025-08", record_no)
    ]


def test_stored_index_supports_deep_and_empty_trees(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(jobs, "_LEAF_SIZE", 4)
    monkeypatch.setattr(jobs, "_MAX_CHILDREN", 8)
    vectors = np.random.default_rng(3).normal(size=(300, 3)).tolist()
    rows = [
        (doc_id, 1, "transaction", None, None, vector)
        for doc_id, vector in enumerate(vectors)
    ]
    tables = write_tables(
        spark,
        tmp_path,
        doc_vectors=rows,
        search_requests=[(1, 1, None, None, vectors[42])],
    )
    jobs.build_search_index(tables, folder)
    assert len(jobs.load_tree(Store(spark, folder), "documents").deeper_centres) == 1
    assert values(
        jobs.search_index(tables, folder).where("hit_rank = 1"), "doc_id", "distance"
    ) == [(42, 0)]
    jobs.build_search_index(write_tables(spark, tmp_path, doc_vectors=[]), folder)
    assert jobs.search_index(tables, folder).isEmpty()


def write_indexed_tables(
    spark, tmp_path, folder: str, documents: np.ndarray, requests: np.ndarray
) -> Tables:
    document_rows = [
        (doc_id, 1, "transaction", None, None, vector)
        for doc_id, vector in enumerate(documents.tolist())
    ]
    request_rows = [
        (request_id, 1, None, None, vector)
        for request_id, vector in enumerate(requests.tolist())
    ]
    tables = write_tables(
        spark, tmp_path, doc_vectors=document_rows, search_requests=request_rows
    )
    jobs.build_search_index(tables, folder)
    return tables


def compute_recall_from_tables(tables: Tables, hits) -> float:
    return check_hits_and_compute_recall(
        hits,
        collect_valid_vectors(tables.documents(), "doc_id"),
        collect_valid_vectors(tables.requests(), "request_id"),
    )


def test_stored_index_meets_recall_target_on_unclustered_data(
    spark, tmp_path, folder, configure
):
    configure({SEARCH_TILE_ROWS: 250})
    rng = np.random.default_rng(7)
    tables = write_indexed_tables(
        spark, tmp_path, folder, rng.normal(size=(4000, 64)), rng.normal(size=(400, 64))
    )
    hits = jobs.search_index(tables, folder)
    assert compute_recall_from_tables(tables, hits) >= 0.9
    tree = jobs.load_tree(Store(spark, folder), "documents")
    assignments = tree.postings.join(tree.placed.drop("doc_id"), "vector_id")
    assert set(values(hits, "doc_id", "account_id", "cell_id")) <= set(
        values(assignments, "doc_id", "account_id", "cell")
    )


def test_two_level_index_widens_search_over_near_duplicate_cluster(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(jobs, "_LEAF_SIZE", 6)
    monkeypatch.setattr(jobs, "_MAX_CHILDREN", 96)
    # The near-duplicates are a small part of the index, so widening must not fall back to exact search.
    monkeypatch.delattr(approximate_search, "search_exactly", raising=False)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(9000, 64))
    vectors[:630] = vectors[0] + 0.01 * rng.normal(size=(630, 64))
    tables = write_indexed_tables(spark, tmp_path, folder, vectors[30:], vectors[:30])
    assert len(jobs.load_tree(Store(spark, folder), "documents").deeper_centres) == 1
    assert compute_recall_from_tables(tables, jobs.search_index(tables, folder)) >= 0.9


def test_every_request_gets_k_hits_with_minimum_leaf_size(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(jobs, "_LEAF_SIZE", 1)
    vectors = np.random.default_rng(9).normal(size=(43, 64))
    tables = write_indexed_tables(spark, tmp_path, folder, vectors[3:], vectors[:3])
    assert compute_recall_from_tables(tables, jobs.search_index(tables, folder)) == 1
    assert jobs.search_index(
        write_tables(spark, tmp_path, search_requests=[]), folder
    ).isEmpty()
    duplicate_requests = [(1, 1, None, None, vectors[0].tolist())] * 2
    with pytest.raises(ValueError, match="unique"):
        jobs.search_index(
            write_tables(spark, tmp_path, search_requests=duplicate_requests), folder
        )


def test_stored_index_keeps_postings_for_all_duplicate_vectors(spark, tmp_path, folder):
    vectors = np.random.default_rng(4).normal(size=(150, 64))
    vectors[50:] = vectors[0]
    tables = write_indexed_tables(spark, tmp_path, folder, vectors, vectors[:1])
    store = Store(spark, folder)
    tree = jobs.load_tree(store, "documents")
    assert (
        values(tree.postings, "doc_id") == list(range(150))
        and tree.placed.count() == 50
    )
    assert store.progress["search_index_of_documents"] == {
        "indexed": 150,
        "unusable": 0,
    }
    hits = tree.search(tables.requests().select("request_id", "embedding"), 2, 101)
    assert values(hits, "hit_rank", "doc_id") == list(
        enumerate([0, *range(50, 150)], start=1)
    )


@pytest.mark.parametrize("spread, compared_share", [(0.15, 0.2), (5, 1.2)])
def test_pruning_skips_distant_cells_without_changing_hits(
    spark, configure, spread, compared_share
):
    configure({SEARCH_TILE_ROWS: 500})
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(0, 30, 4800)
    ] + spread * rng.normal(size=(4800, 16))
    vectors[1000:1400] = vectors[1]
    documents, requests = (
        make_vector_df(spark, id_col, subset).withColumn(
            "account", F.expr(f"if({id_col} % 40 = 0, {id_col} % 80, -1)")
        )
        for id_col, subset in (("doc_id", vectors[800:]), ("request_id", vectors[:800]))
    )

    columns = ["request_id", "hit_rank", "doc_id", "distance"]
    expected = values(knn_join(documents, requests, ["account"], 20), *columns)
    assert (
        values(knn_search_with_pruning(documents, requests, ["account"], 20), *columns)
        == expected
    )
    assignments, probes = (
        df.where("account = -1")
        for df in assign_to_cells(Tiling(documents, requests, ["account"]), 20)
    )
    centroid_comparisons = (3900 + 780) * assignments.select("_cell").distinct().count()
    assert (
        assignments.join(probes, "_cell").count() + centroid_comparisons
        < compared_share * 3900 * 780
    )


def test_identical_vectors_are_assigned_to_same_cell(spark):
    duplicate_vectors = np.random.default_rng(2).normal(size=(3, 64)).repeat(20, axis=0)
    centroids, assignments = fit_kmeans(
        make_vector_df(spark, "doc_id", duplicate_vectors)
    )
    assert (
        values(centroids, "documents") == [20, 20, 20]
        and max(values(assignments, "distance")) < 1e-9
    )


def test_feature_hashing_preserves_cosine_similarity_of_token_counts(spark, data_dir):
    records = (
        run_sql(publishing_sql.MONTH_RECORDS_SCAN, data_dir).to_pandas().fillna("")
    )
    embedded = records.merge(
        search.record_embedding(spark, data_dir).toPandas(), validate="1:1"
    )
    texts = embedded.month_key + " " + embedded.merchant_clean + " " + embedded.category
    token_counts = [
        Counter(token.lower() for token in re.findall("[A-Za-z0-9]+", text))
        for text in texts
    ]
    assert len(embedded) == len(records) and list(embedded.token_count) == [
        tokens.total() for tokens in token_counts
    ]

    vocabulary = sorted(set().union(*token_counts))
    exact = np.array(
        [[tokens[word] for word in vocabulary] for tokens in token_counts],
        dtype=np.float32,
    )
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hashed = np.stack(embedded.embedding)
    merchants = embedded.merchant_clean.factorize()[0]
    errors = np.abs(hashed @ hashed.T - exact @ exact.T)
    assert np.allclose(np.linalg.norm(hashed, axis=1), 1, atol=1e-6)
    assert (
        errors.mean() <= 0.05 and errors[merchants[:, None] == merchants].mean() <= 0.05
    )


def test_stored_months_are_embedded_without_concatenating_text(
    spark, tmp_path, folder, monkeypatch
):
    # Synthetic data: a republished month, an unchanged month and a truncated file.
    files = [
        (1, 7, "2025-07.json", '[{"merchant_clean": "OLD"}]'),
        (2, 7, "2025-08.json", '[{"merchant_clean": "FLORIST"}]'),
        (3, 7, "2025-09.json", '[{"merchant_clean": "CU'),
    ]
    inputs = write_tables(spark, tmp_path, month_files=files)
    texts = [
        json.dumps(
            {"merchant_clean": f"Café\t{n % 7}", "amount": -n}, ensure_ascii=n % 2
        )
        for n in range(900)
    ]
    rows = [
        *((7, "2025-07", seq, text) for seq, text in enumerate(texts)),
        (8, "2025-07", None, None),
    ]
    records = make_df(
        spark, "account_id bigint, month_key string, seq bigint, record string", rows
    )
    store = Store(spark, folder)
    store.replace(
        MONTHS,
        month_lines.serialize_records(
            records, month_lines.plan_file_pages(records, "seq")
        ),
    )
    store.commit()
    tables = CurrentTables(spark, inputs.folder, state_folder=folder)
    file_documents = to_file_documents(tables.month_files())
    columns = ["file_id", "account_id", "month_key", "token_count", "embedding"]
    expected = values(embed_text(file_documents, F.col("doc_text")), *columns)

    encoded = jobs.embed_months(
        tables, folder, lambda batch: [[len(text)] for text in batch]
    )
    assert values(encoded, "embedding") == [
        [length] for length in values(file_documents, "char_count")
    ]
    monkeypatch.setattr(
        month_lines,
        "element_files",
        lambda _: pytest.fail("a month was gathered into one text"),
    )
    assert (
        len(expected) == 3
        and values(jobs.embed_months(tables, folder), *columns) == expected
    )


def test_embedding_depends_only_on_tokens_unless_encoder_is_provided(spark):
    texts = make_df(
        spark, "text string", [("Corner PIZZA",), ("pizza, corner",), (None,)]
    )
    null_text_embedding, first, second = values(
        embed_text(texts, F.col("text")), "embedding"
    )
    assert first == second and not any(null_text_embedding)
    encoded = embed_text(
        texts, F.col("text"), lambda batch: [[len(text), 1] for text in batch]
    )
    assert values(encoded, "embedding") == [[0, 1], [12, 1], [13, 1]]


@pytest.mark.parametrize("max_children", [8, 200])
def test_search_replicates_requests_once_per_shard_and_matches_per_leaf_knn(
    spark, configure, monkeypatch, max_children
):
    configure({SEARCH_TILE_ROWS: 300})
    vectors = np.random.default_rng(11).normal(size=(1240, 8))
    documents = make_vector_df(spark, "doc_id", vectors[40:])
    requests = make_vector_df(spark, "request_id", vectors[:40])
    tree = approximate_search.CellTree.build(documents, 8, max_children)
    columns = ["request_id", "hit_rank", "doc_id", "cell", "distance"]
    expected = values(
        knn_join(tree.placed, tree.probes(requests, 32), ["cell"], 20), *columns
    )
    request_row_counts = []
    original_search = Tiling.search
    monkeypatch.setattr(
        Tiling,
        "search",
        lambda tiling, *args: request_row_counts.append(tiling.requests.count())
        or original_search(tiling, *args),
    )
    assert values(tree.search(requests, 32, 20), *columns) == expected
    assert max(request_row_counts) <= 40 * 8


def test_search_scans_parent_cells_when_many_leaves_are_needed(spark, monkeypatch):
    monkeypatch.setattr(approximate_search, "_WIDEST_BEAM", 8)
    monkeypatch.delattr(approximate_search, "search_exactly")
    rng = np.random.default_rng(12)
    vectors = 3 * rng.normal(size=(4, 64))[np.arange(1220) % 4] + rng.normal(
        size=(1220, 64)
    )
    documents = make_vector_df(spark, "doc_id", vectors[20:])
    requests = make_vector_df(spark, "request_id", vectors[:20])
    hits = approximate_search.CellTree.build(documents, 4, 16).checked_search(
        requests, 8, 20, 0.9
    )
    assert (
        check_hits_and_compute_recall(
            hits,
            collect_valid_vectors(documents, "doc_id"),
            collect_valid_vectors(requests, "request_id"),
        )
        >= 0.9
    )
