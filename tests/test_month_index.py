"""Tests for the persisted month index: search results vs. exact cosine similarity, and updates vs. a full rebuild."""

import json
import re
from collections import Counter, defaultdict
from math import hypot
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest

from ledgerspark import cli
from ledgerspark.plans import month_index, publishing, reports
from ledgerspark.plans.month_index import POSTINGS, VECTORS, read_indexed_documents
from ledgerspark.queries import publishing_sql, search
from ledgerspark.session import RANGE_ROWS
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store
from tests.support import entry, run_sql, values, write_tables

HIT_COLUMNS = ["request_id", "doc_kind", "hit_rank", "found_month", "record_no"]


def make_month_file(
    file_id: int, account_id: int, month: str, *merchants: str
) -> tuple:
    records = [
        {"date": f"{month}-01", "merchant_clean": name, "amount": -1}
        for name in merchants
    ]
    return file_id, account_id, f"{month}.json", json.dumps(records)


def normalized_token_counts(*texts: str | None) -> dict[str, float]:
    counts = Counter(
        token.lower()
        for text in texts
        for token in re.findall("[A-Za-z0-9]+", text or "")
    )
    norm = hypot(*counts.values())
    return {token: count / norm for token, count in counts.items()}


def documents_in(spark, folder: str) -> list[tuple]:
    documents = read_indexed_documents(Store(spark, folder))
    return values(documents, *documents.columns)


def read_file_problems(spark, folder: str) -> list[tuple]:
    schema = "file_id bigint, account_id bigint, file_name string, problem string"
    return values(
        Outputs(spark, folder).read_csv("month_file_problems", schema),
        "file_name",
        "problem",
    )


def make_logging_encoder(log_folder: Path):
    """Return a stub encoder that produces 3-dimensional vectors and logs each input batch to `log_folder`."""
    log_folder.mkdir()

    def encode(texts: list[str]) -> list[list[int]]:
        (log_folder / uuid4().hex).write_text(json.dumps(texts))
        return [[text.lower().count(letter) for letter in "aez"] for text in texts]

    return encode


def read_logged_texts(log_folder: Path) -> list[str]:
    return sorted(
        text for path in log_folder.iterdir() for text in json.loads(path.read_text())
    )


def test_search_approximates_exact_cosine_similarity(spark, data_dir):
    documents = defaultdict(dict)
    records = run_sql(publishing_sql.LATEST_RECORDS, data_dir).to_pylist()
    for row in records:
        vector = normalized_token_counts(
            row["month_key"], row["merchant_clean"], row["category"]
        )
        documents[row["account_id"], "transaction"][
            row["month_key"], row["record_no"]
        ] = vector
    latest_file_ids = {row["file_id"] for row in records}
    for row in run_sql(publishing_sql.MONTH_DOCUMENTS_SCAN, data_dir).to_pylist():
        if row["file_id"] in latest_file_ids and (
            vector := normalized_token_counts(row["doc_text"])
        ):
            documents[row["account_id"], "month"][row["month_key"], 0] = vector
    hits = dict(
        list(
            search.month_files_search(spark, data_dir)
            .toPandas()
            .groupby(["request_id", "doc_kind"])
        )
    )

    for kind, top_k in (("transaction", 20), ("month", 1)):
        errors, within_tolerance = [], []
        for request in run_sql("FROM search_requests", data_dir).to_pylist():
            query, candidates = (
                normalized_token_counts(request["query_text"]),
                documents[request["account_id"], kind],
            )
            if not (query and candidates):
                continue
            cosines = {
                key: sum(query[token] * doc.get(token, 0) for token in query)
                for key, doc in candidates.items()
            }
            top_cosines = sorted(cosines.values(), reverse=True)[:top_k]
            actual = hits.pop((request["request_id"], kind)).sort_values(
                ["distance", "found_month", "record_no"]
            )
            assert list(actual.hit_rank) == list(range(1, len(top_cosines) + 1))
            exact_cosines = np.array(
                [cosines.pop(key) for key in zip(actual.found_month, actual.record_no)]
            )
            errors += list(abs(1 - actual.distance**2 / 2 - exact_cosines))
            within_tolerance += list(exact_cosines >= top_cosines[-1] - 0.02)
        assert np.mean(errors) <= 0.02 and np.mean(within_tolerance) >= 0.9
    assert not hits


def test_search_isolates_accounts_with_identical_records(
    spark, tmp_path, folder, configure, opened
):
    configure({RANGE_ROWS: 20})
    files = [
        make_month_file(account, account, "2025-07", "CORNER PIZZA")
        for account in range(50)
    ]
    files += [
        make_month_file(99, 99, "2025-07", "LIBRARY", *["CORNER PIZZA"] * 300),
        make_month_file(98, 99, "2025-06", "PIZZA"),
    ]
    requests = [
        (account, account, None, "corner pizza", None) for account in (*range(50), 99)
    ]
    tables = write_tables(spark, tmp_path, month_files=files, search_requests=requests)
    hits = month_index.search_month_files(tables, folder).where(
        "doc_kind = 'transaction'"
    )
    expected = [(account, account, 1, 1) for account in range(50)] + [
        (99, 99, rank, rank + 1) for rank in range(1, 21)
    ]
    assert values(hits, "request_id", "account_id", "hit_rank", "record_no") == expected
    store = Store(spark, folder)
    assert (store.read(POSTINGS).count(), store.read(VECTORS).count()) == (
        50 + 302 + 52,
        50 + 3 + 52,
    )

    opened.clear()
    hits = month_index.search_month_index(
        write_tables(spark, tmp_path, search_requests=requests[25:26]), folder
    )
    assert values(hits, *HIT_COLUMNS) == [
        (25, "month", 1, "2025-07", 0),
        (25, "transaction", 1, "2025-07", 1),
    ]
    july_paths = [path for path in store.folders(VECTORS) if "2025-07" in path]
    assert len(july_paths) > 3 and len(opened.intersection(july_paths)) == 1


def test_cli_searches_flat_folder_for_single_account(spark, tmp_path, folder):
    requests = [
        (1, 5, "2025-07", "A bakery?", None),
        (2, 5, None, "?!", None),
        (3, 6, None, "bakery", None),
    ]
    tables = write_tables(spark, tmp_path, search_requests=requests)
    files = [
        make_month_file(0, 5, "2025-07", "GARAGE", "BAKERY"),
        make_month_file(0, 5, "2025-08", "BAKERY"),
    ]
    files += [
        (0, 5, "2025-09.json", '[{"cut'),
        (0, 5, "2025-10.json", "[]"),
        (0, 5, "notes.json", "[{}]"),
    ]
    Path(tables.folder, "month_files").mkdir()
    for _, _, name, text in files:
        Path(tables.folder, "month_files", name).write_text(text)
    cli.main(
        [
            "run",
            "search-months",
            "--tables",
            tables.folder,
            "--folder",
            folder,
            "--account-id",
            "5",
        ]
    )
    assert values(spark.read.parquet(f"{folder}/month_index_hits"), *HIT_COLUMNS) == [
        (1, "month", 1, "2025-08", 0),
        (1, "transaction", 1, "2025-07", 2),
        (1, "transaction", 2, "2025-08", 1),
        (1, "transaction", 3, "2025-07", 1),
    ]
    assert read_file_problems(spark, folder) == [
        ("2025-09.json", "unreadable"),
        ("notes.json", "wrong_name"),
    ]


@pytest.fixture
def tables(spark, tmp_path):
    files = [
        make_month_file(1, 1, "2025-07", "OLDER VERSION"),
        make_month_file(2, 1, "2025-07", "BAKERY", "BAKERY", "GARAGE"),
        make_month_file(3, 1, "2025-06", "PIZZERIA"),
        make_month_file(4, 2, "2025-07", "THEATRE", "THEATRE"),
    ]
    new_rows = [
        entry(1, "2025-07-09", -2, merchant="PIZZA", tag="new"),
        entry(2, "2025-08-01", -3, tag="new"),
    ]
    requests = [(1, 1, None, "pizza", None)]
    return write_tables(
        spark,
        tmp_path,
        month_files=files,
        ledger_entries=new_rows,
        search_requests=requests,
    )


def test_update_is_atomic_and_embeds_only_changed_months(
    spark, tmp_path, tables, folder, monkeypatch
):
    encoder = make_logging_encoder(tmp_path / "built")
    month_index.build_month_index(tables, folder, encoder)
    assert read_logged_texts(tmp_path / "built").count("2025-07 THEATRE") == 1
    initial_docs = documents_in(spark, folder)
    june_paths = Store(spark, folder).folders(VECTORS, ["2025-06"])
    publishing.publish_new_rows(tables, folder)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda store: 1 / 0)
        month_index.update_month_index(tables, folder, encoder)
    assert documents_in(spark, folder) == initial_docs
    hits = month_index.search_month_index(tables, folder, encoder, count=1).where(
        "record_no > 0"
    )
    assert values(hits, "found_month", "distance") == [
        ("2025-06", round((2 - 2 * 5 / 30**0.5) ** 0.5, 6))
    ]

    month_index.update_month_index(
        tables, folder, make_logging_encoder(tmp_path / "updated")
    )
    texts = read_logged_texts(tmp_path / "updated")
    assert texts[:2] == ["2025-07 PIZZA Food", "2025-08 CAFE Food"]
    assert [len(json.loads(text)) for text in texts[2:]] == [3, 1]
    updated_docs = documents_in(spark, folder)
    store = Store(spark, folder)
    assert store.folders(VECTORS, ["2025-06"]) == june_paths
    month_index.update_month_index(tables, folder, encoder)
    assert Store(spark, folder).version == store.version

    with pytest.raises(ValueError, match="with an encoder"):
        month_index.search_month_index(tables, folder)
    with pytest.raises(ValueError, match="equally long"):
        month_index.search_month_index(
            tables, folder, lambda batch: [[1.0]] * len(batch)
        )
    month_index.build_month_index(tables, folder, encoder)
    assert documents_in(spark, folder) == updated_docs


def test_incremental_update_matches_full_rebuild(spark, tables, folder, configure):
    configure({RANGE_ROWS: 2})
    month_index.update_month_index(tables, folder)
    publishing.publish_new_rows(tables, folder)
    month_index.update_month_index(tables, folder)
    updated_docs = documents_in(spark, folder)
    month_index.build_month_index(tables, folder)
    assert documents_in(spark, folder) == updated_docs and len(updated_docs) == 7 + 4

    publishing.rebuild_months(tables, folder)
    month_index.update_month_index(tables, folder)
    documents = values(
        read_indexed_documents(Store(spark, folder)), "month_key", "record_no"
    )
    assert documents == [
        (month, record_no) for month in ("2025-07", "2025-08") for record_no in (0, 1)
    ]


def test_updated_index_contains_all_latest_records(spark, odd_dir):
    published = run_sql(publishing_sql.MONTH_FILES_PUBLISH, odd_dir).to_pylist()
    changed_months = {(row["account_id"], row["month_key"]) for row in published}
    existing = run_sql(publishing_sql.LATEST_RECORDS, odd_dir).to_pylist()
    existing = [
        row
        for row in existing
        if (row["account_id"], row["month_key"]) not in changed_months
    ]
    get_key = itemgetter("account_id", "month_key", "record_no")
    texts_by_key = {
        get_key(row): (row["month_key"], row["merchant_clean"], row["category"])
        for row in published + existing
    }
    index = search.search_index_update(spark, odd_dir).toPandas()
    assert list(index.is_touched) == [
        key in changed_months for key in zip(index.account_id, index.month_key)
    ]
    assert np.allclose(np.linalg.norm(np.stack(index.embedding), axis=1), 1, atol=1e-6)
    assert (
        list(index.token_count.isna())
        == list(index.record_no == 0)
        == list(index.doc_kind == "month")
    )

    records = index[index.record_no > 0]
    texts = [
        texts_by_key.pop(key)
        for key in zip(records.account_id, records.month_key, records.record_no)
    ]
    assert list(records.token_count) == [
        len(re.findall("[A-Za-z0-9]+", " ".join(filter(None, fields))))
        for fields in texts
    ]
    counts = [normalized_token_counts(*fields) for fields in texts]
    hashed = np.stack(records.embedding)
    exact = np.array(
        [
            [vector.get(token, 0) for token in sorted(set().union(*counts))]
            for vector in counts
        ]
    )
    assert (
        not texts_by_key and np.abs(hashed @ hashed.T - exact @ exact.T).mean() <= 0.01
    )


def test_sync_embeds_only_changed_files(spark, tmp_path, folder):
    unchanged = make_month_file(1, 1, "2025-05", "GARAGE")
    superseded = make_month_file(2, 1, "2025-06", "OLD")
    edited, removed, corrupted = (
        make_month_file(i, i, "2025-07", "CAFE") for i in (3, 4, 5)
    )
    # Two files intentionally contain truncated JSON.
    before = [
        unchanged,
        superseded,
        edited,
        removed,
        corrupted,
        (6, 6, "2025-08.json", '[{"cut'),
    ]
    after = [
        unchanged,
        superseded,
        make_month_file(7, 1, "2025-06", "NEW"),
        make_month_file(3, 3, "2025-07", "CAFE", "ZOO"),
    ]
    after += [
        (*corrupted[:3], '[{"cut'),
        make_month_file(6, 6, "2025-08", "MENDED"),
        make_month_file(8, 1, "2025-09", "SEA"),
    ]
    tables = write_tables(spark, tmp_path, month_files=before)
    month_index.sync_month_index(
        tables, folder, make_logging_encoder(tmp_path / "built")
    )
    may_paths = Store(spark, folder).folders(VECTORS, ["2025-05"])
    assert read_file_problems(spark, folder) == [("2025-08.json", "unreadable")]

    tables = write_tables(spark, tmp_path, month_files=after)
    encoder = make_logging_encoder(tmp_path / "synced")
    month_index.sync_month_index(tables, folder, encoder)
    synced_docs = documents_in(spark, folder)
    store = Store(spark, folder)
    month_index.sync_month_index(tables, folder, encoder)
    texts = read_logged_texts(tmp_path / "synced")
    assert texts[:4] == ["2025-06 NEW", "2025-07 ZOO", "2025-08 MENDED", "2025-09 SEA"]
    assert len(texts) == 4 + 4 and Store(spark, folder).version == store.version
    assert store.folders(VECTORS, ["2025-05"]) == may_paths and read_file_problems(
        spark, folder
    ) == [("2025-07.json", "unreadable")]
    month_index.build_month_index(tables, folder, encoder)
    assert documents_in(spark, folder) == synced_docs


def test_search_within_month_prunes_other_partitions(
    spark, tmp_path, tables, folder, opened
):
    month_index.build_month_index(tables, folder)
    months = ["2025-07", None, "2024-01", "July/../*"]
    requests = [
        (request_id, 1, month, "garage or pizzeria", None)
        for request_id, month in enumerate(months)
    ]
    opened.clear()
    hits = month_index.search_asked_months(
        write_tables(spark, tmp_path, search_requests=requests), folder
    )
    assert values(hits, "request_id", "hit_rank", "record_no") == [
        (0, 1, 3),
        (0, 2, 1),
        (0, 3, 2),
    ]
    assert {path.rpartition("=")[2] for path in opened} == {"2025-07"}


def test_prompts_reflect_records_published_after_index_build(
    spark, tmp_path, tables, folder
):
    requests = [
        (1, 1, "2025-07", "garage", None),
        (2, 1, None, "pizzeria", None),
        (3, 2, "2025-07", "?", None),
    ]
    tables = write_tables(
        spark, tmp_path, search_requests=[*requests, (4, 9, None, "garage", None)]
    )
    month_index.build_month_index(tables, folder)
    # Publishing deduplicates the BAKERY records, which shifts GARAGE from record 3 to record 2.
    publishing.publish_new_rows(tables, folder)
    rows = (
        reports.prepare_index_prompts(tables, folder, template="Records: {data_json}")
        .sort("request_id")
        .collect()
    )
    merchants = [
        [json.loads(record)["merchant_clean"] for record in json.loads(row.data_json)]
        for row in rows
    ]
    assert merchants == [["GARAGE", "BAKERY", "PIZZA"], ["PIZZERIA"], [], []]
    assert [row.month_key for row in rows] == ["2025-07", "2025-06", "2025-07", None]
    assert [
        row.month_totals and json.loads(row.month_totals)["net_amount"] for row in rows
    ] == [-4, -1, -2, None]
    assert (
        rows[0].doc_ids == "2,1,3"
        and rows[0].month_totals in rows[0].prompt
        and rows[3].prompt == "Records: []"
    )


def test_prompts_contain_nearest_records_and_month_totals(spark, sample_dir):
    records_by_month = defaultdict(dict)
    for row in run_sql(publishing_sql.LATEST_RECORDS, sample_dir).to_pylist():
        records_by_month[row["account_id"], row["month_key"]][row["record_no"]] = row
    requests = {
        row["request_id"]: row
        for row in run_sql("FROM search_requests", sample_dir).to_pylist()
    }
    get_text_fields = itemgetter("month_key", "merchant_clean", "category")
    within_tolerance = []
    for row in search.month_index_prompts(spark, sample_dir).collect():
        request, records = (
            requests.pop(row.request_id),
            records_by_month[row.account_id, row.month_key],
        )
        query = normalized_token_counts(request["query_text"])
        assert request["month_key"] in (None, row.month_key) and row.doc_count == (
            min(20, len(records)) if query else 0
        )
        totals = (
            json.loads(row.month_totals) if records else {"records": 0, "net_amount": 0}
        )
        net_amount = sum(record["amount"] or 0 for record in records.values())
        assert (totals["records"], totals["net_amount"]) == (
            len(records),
            pytest.approx(net_amount, abs=1e-6),
        )
        if row.doc_count:
            vectors = {
                record_no: normalized_token_counts(*get_text_fields(record))
                for record_no, record in records.items()
            }
            cosines = {
                key: sum(query[token] * doc.get(token, 0) for token in query)
                for key, doc in vectors.items()
            }
            cutoff = sorted(cosines.values())[-row.doc_count]
            within_tolerance += [
                cosines.pop(int(record_no)) >= cutoff - 0.02
                for record_no in row.doc_ids.split(",")
            ]
    assert not requests and np.mean(within_tolerance) >= 0.98
