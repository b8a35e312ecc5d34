"""Streaming jobs that keep the month index in sync with published data and answer search requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.defaults import RETRIEVAL_TOP_K
from ledgerspark.operators.embedding import Encoder
from ledgerspark.operators.merge import keep_last
from ledgerspark.plans.month_index import (
    IndexSearch,
    embed_requests,
    index_published_months,
    update_month_index,
)
from ledgerspark.sources.store import Store, Table
from ledgerspark.sources.tables import Tables
from ledgerspark.streaming.ledger import stream_publishing
from ledgerspark.streaming.runner import drain_into_store, read_inbox

REQUEST_HITS = Table(
    "request_hits",
    "request_id bigint, doc_kind string, hit_rank int, account_id bigint, found_month string, record_no int, "
    "distance double, batch_no bigint, state_version bigint",
)

_QUERY_COLUMNS = ["account_id", "month_key", "query_text"]


def stream_indexed_publishing(
    tables: Tables, folder: str, inbox: str, encoder: Encoder | None = None
) -> DataFrame:
    """Publish new ledger rows as they arrive, and index them in the same commit.

    Readers always see consistent months and index; if the encoder fails, the batch is not published either.
    The index is built or refreshed first. The job shares its progress with ``stream_publishing``, so either can
    resume from the other, and it returns the same acknowledged rows.
    """
    update_month_index(tables, folder, encoder)
    return stream_publishing(
        tables,
        folder,
        inbox,
        lambda store: index_published_months(store, tables, encoder),
    )


def stream_answers(
    tables: Tables,
    folder: str,
    inbox: str,
    encoder: Encoder | None = None,
    count: int = RETRIEVAL_TOP_K,
) -> DataFrame:
    """Retrieve the nearest transactions and month within each incoming request's account. Returns all hits so far.

    Each batch searches the latest committed index in the folder, recorded as ``state_version``, and appends to
    ``request_hits`` in a separate ``answers`` store, so this stream can run concurrently with the index writer.
    Requests are deduplicated by ``request_id`` within a batch only: a later redelivery is answered again with a
    higher ``batch_no``. If there is no index, the batch fails and is retried on the next run.
    """

    def process_batch(answer_store: Store, batch: DataFrame) -> None:
        if batch.isEmpty():
            return
        index_store = Store(answer_store.spark, folder)
        requests = keep_last(batch, [F.col("request_id")], _QUERY_COLUMNS)
        search = IndexSearch(
            index_store, embed_requests(index_store, requests, encoder)
        )
        hits = (
            search.records(count)
            .unionByName(search.months())
            .withColumnRenamed("month_key", "found_month")
        )
        audit_columns = {
            "batch_no": F.lit(answer_store.version + 1),
            "state_version": F.lit(index_store.version),
        }
        answer_store.append(REQUEST_HITS, hits.withColumns(audit_columns))

    answers_folder = f"{folder}/answers"
    stream = read_inbox(tables.spark, inbox, schemas.SEARCH_REQUESTS).select(
        "request_id", *_QUERY_COLUMNS
    )
    drain_into_store(stream, answers_folder, "answering_batch", process_batch)
    return Store(tables.spark, answers_folder).read(REQUEST_HITS)
