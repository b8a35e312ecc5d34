"""Month index tests: streaming updates in sync with publishing, streaming search requests, and index audits."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark import cli, schemas
from ledgerspark.plans import month_index, publishing
from ledgerspark.plans.index_audit import audit_month_index
from ledgerspark.plans.month_index import VECTORS
from ledgerspark.plans.state import MONTHS
from ledgerspark.sources.store import Store
from ledgerspark.streaming.search import stream_answers, stream_indexed_publishing
from tests.support import make_arrow_table, entry, values, write_tables
from tests.test_month_index import (
    HIT_COLUMNS,
    documents_in,
    read_logged_texts,
    make_logging_encoder,
    make_month_file,
)

AUDIT_COLUMNS = [
    "account_id",
    "published_records",
    "indexed_records",
    "vectors",
    "unsearchable_records",
    "status",
]


def write_to_inbox(inbox: Path, schema: str, *rows: tuple) -> str:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, list(rows)), inbox / f"{uuid4().hex}.parquet"
    )
    return str(inbox)


def test_batch_is_published_and_indexed_atomically(spark, tmp_path, folder):
    files = [
        make_month_file(1, 1, "2025-07", "BAKERY", "BAKERY", "GARAGE"),
        make_month_file(2, 2, "2025-07", "THEATRE"),
    ]
    tables = write_tables(spark, tmp_path, month_files=files)
    encoder = make_logging_encoder(tmp_path / "streamed")
    month_index.build_month_index(
        tables, folder, make_logging_encoder(tmp_path / "built")
    )
    pizza_entry = entry(1, "2025-07-09", -2, merchant="PIZZA", tag="new")
    rows = [
        pizza_entry,
        (2, *pizza_entry[1:]),
        entry(3, None, -1, tag="new"),
        entry(4, "2025-06-01", -1),
    ]
    inbox = write_to_inbox(tmp_path / "inbox", schemas.LEDGER_ENTRIES, *rows)
    initial_version = Store(spark, folder).version

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        stream_indexed_publishing(tables, folder, inbox, lambda texts: 1 / 0)
    assert Store(spark, folder).version == initial_version and not Store(
        spark, folder
    ).has(MONTHS)

    for _ in range(2):
        acknowledged_df = stream_indexed_publishing(tables, folder, inbox, encoder)
        assert values(acknowledged_df, "seq", "is_added") == [(1, True), (2, False)]
        assert Store(spark, folder).version == initial_version + 1
    transaction_text, month_text = read_logged_texts(tmp_path / "streamed")
    assert transaction_text == "2025-07 PIZZA Food" and "GARAGE" in month_text

    # Publishing removed the duplicate BAKERY record, so the stored GARAGE vector now maps to a lower record number.
    assert values(
        Store(spark, folder).read(VECTORS).filter("account_id = 1"), "first_no"
    ) == [0, 1, 2, 3]
    streamed_documents = documents_in(spark, folder)
    month_index.build_month_index(tables, folder, encoder)
    assert documents_in(spark, folder) == streamed_documents


def test_search_requests_use_index_version_current_on_arrival(spark, tmp_path, folder):
    pizza_request = (1, 1, None, "pizza", None)
    requests = [
        pizza_request,
        (2, 1, "2025-07", None, None),
        (3, 9, None, "pizza", None),
        (4, 1, None, "garage", None),
    ]
    tables = write_tables(
        spark,
        tmp_path,
        month_files=[make_month_file(1, 1, "2025-07", "GARAGE", "PIZZA OVEN SHOP")],
        ledger_entries=[entry(1, "2025-08-09", -2, merchant="PIZZA", tag="new")],
        search_requests=requests,
    )
    inbox = write_to_inbox(
        tmp_path / "inbox", schemas.SEARCH_REQUESTS, *requests, pizza_request
    )
    with pytest.raises(StreamingQueryException, match="holds no index"):
        stream_answers(tables, folder, inbox)

    expected_hits = values(
        month_index.search_month_files(tables, folder), *HIT_COLUMNS, "distance"
    )
    initial_version = Store(spark, folder).version
    cli.main(
        [
            "stream",
            "answers",
            "--tables",
            tables.folder,
            "--folder",
            folder,
            "--inbox",
            inbox,
        ]
    )
    assert (
        values(stream_answers(tables, folder, inbox), *HIT_COLUMNS, "distance")
        == expected_hits
        and len(expected_hits) == 6
    )
    assert Store(spark, folder).version == initial_version

    publishing.publish_new_rows(tables, folder)
    month_index.update_month_index(tables, folder)
    hits_df = stream_answers(
        tables,
        folder,
        write_to_inbox(tmp_path / "inbox", schemas.SEARCH_REQUESTS, pizza_request),
    )
    top_hits_df = hits_df.filter(
        "request_id = 1 and doc_kind = 'transaction' and hit_rank = 1"
    )
    updated_version = Store(spark, folder).version
    assert values(top_hits_df, "batch_no", "state_version", "found_month") == [
        (1, initial_version, "2025-07"),
        (2, updated_version, "2025-08"),
    ]


def test_audit_detects_index_drift(spark, tmp_path, folder):
    def make_month_files(merchants_by_account: dict[int, str]) -> list[tuple]:
        return [
            make_month_file(account, account, "2025-07", *names.split())
            for account, names in merchants_by_account.items()
        ]

    initial_merchants = {
        1: "CAFE CAFE ZOO",
        2: "CAFE ZOO",
        3: "CAFE",
        4: "CAFE",
        6: "GYM GYM ZOO",
        7: "",
    }
    tables = write_tables(
        spark, tmp_path, month_files=make_month_files(initial_merchants)
    )
    assert values(audit_month_index(tables, folder), "status") == ["missing"] * 5
    month_index.build_month_index(tables, folder)
    # Deliberately corrupt the index by deleting the GYM vector.
    store = Store(spark, folder)
    store.replace(
        VECTORS, store.read(VECTORS).filter("account_id != 6 or first_no != 1")
    )
    store.commit()

    tables = write_tables(
        spark,
        tmp_path,
        month_files=make_month_files(
            initial_merchants | {2: "ZOO CAFE", 3: "SEA", 4: "", 5: "SEA"}
        ),
    )
    assert values(audit_month_index(tables, folder), *AUDIT_COLUMNS) == [
        (1, 3, 3, 2, 0, "current"),
        (2, 2, 2, 2, 0, "stale"),
        (3, 1, 1, 1, 0, "stale"),
        (4, 0, 1, 1, 0, "orphaned"),
        (5, 1, 0, 0, 0, "missing"),
        (6, 3, 3, 1, 2, "current"),
    ]
