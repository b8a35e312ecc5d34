"""Streaming job that updates the stored monthly summaries from LLM replies."""

from pyspark.sql import DataFrame

from ledgerspark import schemas
from ledgerspark.plans.reports import MODEL_SUMMARIES, upsert_replies
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.streaming.runner import drain_into_store, read_inbox


def stream_summaries(tables: Tables, folder: str, inbox: str) -> DataFrame:
    """Upsert valid replies into ``model_summaries`` as they arrive and return that table. Invalid ones are quarantined.

    A summary is replaced only by one for the same account and month with an equal or higher ``reply_id``, so the
    result is independent of arrival order, batching and duplicate deliveries.
    """
    drain_into_store(
        read_inbox(tables.spark, inbox, schemas.SUMMARY_REPLIES),
        folder,
        "summary_batch",
        upsert_replies,
    )
    return Store(tables.spark, folder).read(MODEL_SUMMARIES)
