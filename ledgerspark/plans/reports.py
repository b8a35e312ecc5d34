"""Jobs that produce monthly reports, by aggregation or with a language model."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.defaults import RETRIEVAL_TOP_K
from ledgerspark.operators import month_lines, prompts, replies, retrieval, summaries
from ledgerspark.operators.embedding import Encoder, embed_text, record_search_text
from ledgerspark.operators.month_files import FILE_KEY, validate_files
from ledgerspark.operators.skew import lookup_join
from ledgerspark.operators.vectors import knn_join
from ledgerspark.operators.writers import LanguageModel, generate_reply
from ledgerspark.plans.month_index import (
    IndexSearch,
    embed_requests,
    filter_to_indexed_months,
    sync_month_index,
)
from ledgerspark.plans.scoring import load_thresholds
from ledgerspark.plans.state import read_current_months
from ledgerspark.session import run_concurrently
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.ranges import AccountRanges
from ledgerspark.sources.store import Partitioning, Store, Table
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize, scratch_scope

_SAVED_SUMMARY_SCHEMA = f"account_id bigint, {schemas.MONTH_SUMMARY}, month_key string"

_BY_MONTH_KEY = Partitioning(
    "period", r"if(month_key rlike r'\A[0-9]{4}-[0-9]{2}\z', month_key, 'other')"
)
MODEL_SUMMARIES = Table(
    "model_summaries",
    f"reply_id bigint, {_SAVED_SUMMARY_SCHEMA}",
    _BY_MONTH_KEY,
    format="json",
)
REJECTED_REPLIES = Table(
    "rejected_replies", f"{schemas.SUMMARY_REPLIES}, status string", _BY_MONTH_KEY
)


def summarize_months(tables: Tables, folder: str) -> DataFrame:
    """Write a nested JSON summary of every account and month to ``month_summaries``, and return them as read back.

    Raises ``RuntimeError`` if a written summary is missing a required field.
    """
    nested_summaries = summaries.score_and_summarize(
        tables.ledger(),
        tables.budgets(),
        lambda scored: summaries.month_summaries(summaries.category_summaries(scored)),
        load_thresholds(tables.spark, folder),
    )
    outputs = Outputs(tables.spark, folder)
    outputs.write_json("month_summaries", nested_summaries, ["month_key"])
    written = outputs.read_json("month_summaries", _SAVED_SUMMARY_SCHEMA)
    incomplete_count = written.filter(~replies.is_complete_summary()).count()
    if incomplete_count:
        raise RuntimeError(
            f"{incomplete_count} summaries in {outputs.path('month_summaries')} lack a required field"
        )
    return written


def prepare_prompts(
    tables: Tables, folder: str, template: str = prompts.SUMMARY_TEMPLATE
) -> DataFrame:
    """Render the template with each request's 20 nearest transactions, and write the result to ``prompts``."""
    requests = tables.requests()
    hits = retrieval.retrieve(
        retrieval.of_kind(tables.documents(), "transaction"), requests, with_text=True
    )
    return Outputs(tables.spark, folder).write_table(
        "prompts", prompts.build_request_prompts(requests, hits, template)
    )


def prepare_index_prompts(
    tables: Tables,
    folder: str,
    encoder: Encoder | None = None,
    template: str = prompts.SUMMARY_TEMPLATE,
) -> DataFrame:
    """Write ``index_prompts`` with each request's monthly totals and 20 nearest records from the month index.

    A request without a month defaults to the month nearest to its query text. The index is synced first so that hits
    reference the correct records; only requests and changed months are encoded. Only the requested months are parsed.
    Every request gets a row, whose ``doc_ids`` are record numbers in that month; there are none if the query has no
    tokens or the month has no records.
    """
    sync_month_index(tables, folder, encoder)
    store = Store(tables.spark, folder)
    with scratch_scope(tables.spark):
        queries = embed_requests(store, tables.requests(), encoder)
        nearest_months = IndexSearch(
            store, queries.filter("month_key is null")
        ).months()
        nearest_months = materialize(
            nearest_months.selectExpr("request_id", "month_key as found_month"),
            "found-months",
        )

        def resolve_month(requests: DataFrame) -> DataFrame:
            month = F.coalesce("month_key", "found_month")
            return requests.join(nearest_months, "request_id", "left").withColumn(
                "month_key", month
            )

        requests = materialize(
            resolve_month(tables.requests().select("request_id", *FILE_KEY)),
            "asked-months",
        )
        published, files = read_current_months(
            store, tables, filter_to_indexed_months(store, requests)
        )
        records = month_lines.parse_elements(
            month_lines.union_file_elements(published, validate_files(files))
        )
        records = materialize(
            records.select(*FILE_KEY, "record_no", "record", "amount", "category"),
            "records",
        )

        hits = IndexSearch(store, resolve_month(queries), within_month=True).records()
        hits = materialize(
            hits.selectExpr(
                "request_id", "hit_rank", *FILE_KEY, "bigint(record_no) as doc_id"
            ),
            "hits",
        )
        texts = records.selectExpr(
            *FILE_KEY, "record_no as doc_id", "record as doc_text"
        )
        prompts_df = prompts.build_request_prompts(
            requests, lookup_join(hits, texts, [*FILE_KEY, "doc_id"], "inner"), template
        )
        return Outputs(tables.spark, folder).write_table(
            "index_prompts", prompts.with_month_totals(prompts_df, records)
        )


def load_replies(tables: Tables, folder: str) -> DataFrame:
    """Validate raw model replies, save the latest valid one per account and month, and quarantine invalid ones.

    A summary replaces the stored one for its account and month, unless the stored one has a higher ``reply_id``.
    """
    return _save_replies(tables.replies(), Store(tables.spark, folder))


def upsert_replies(store: Store, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert replies into ``model_summaries`` and ``rejected_replies``, without committing.

    Loads are idempotent and order-independent. Only the partitions for the replies' accounts and months are rewritten.
    Returns the replies with their status, and the summaries now stored in those partitions.
    """
    validated = materialize(replies.validate_replies(raw), "validated-replies")
    rejected = validated.filter("status != 'valid'").select(*raw.columns, "status")

    def upsert(
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        ranges = AccountRanges(store, table)
        partitions = ranges.holding(df)
        return (
            ranges.replace(merge_fn(store.read(table, partitions), df), partitions)
            if partitions
            else store.read(table, partitions)
        )

    saved_summaries, _ = run_concurrently(
        store.spark,
        lambda: upsert(
            MODEL_SUMMARIES,
            replies.get_latest_valid_summaries(validated),
            replies.merge_summaries,
        ),
        lambda: upsert(
            REJECTED_REPLIES,
            rejected,
            lambda existing, incoming: existing.unionByName(incoming).distinct(),
        ),
    )
    return validated, saved_summaries


def summarize_with_model(
    tables: Tables,
    folder: str,
    model: LanguageModel,
    encoder: Encoder | None = None,
    template: str = prompts.SUMMARY_TEMPLATE,
) -> DataFrame:
    """Generate month summaries for the requests: embed the month files, retrieve, prompt, validate and save.

    Each prompt contains the totals over all of the month's records, plus the 20 records nearest to the query text as
    examples. A request without a month defaults to its account's latest. Returns the outcome of each request, with
    status ``no_documents`` if there was nothing to summarise.
    """
    outputs = Outputs(tables.spark, folder)
    records = tables.month_records().select(
        F.xxhash64("file_id", "record_no").alias("doc_id"),
        *FILE_KEY,
        "amount",
        "category",
        F.col("record").alias("doc_text"),
        record_search_text().alias("wording"),
    )
    records = materialize(records, "records")
    latest_months = records.groupBy("account_id").agg(
        F.max("month_key").alias("latest_month")
    )
    requests = lookup_join(
        tables.requests().drop("embedding"), latest_months, ["account_id"], "left"
    ).select(
        "request_id",
        "account_id",
        F.coalesce("month_key", "latest_month").alias("month_key"),
        "query_text",
    )
    requests = materialize(
        embed_text(requests, F.col("query_text"), encoder).drop(
            "query_text", "token_count"
        ),
        "requests",
    )

    requested_records = lookup_join(
        records, requests.select(FILE_KEY).distinct(), FILE_KEY, "left_semi"
    )
    documents = embed_text(requested_records, F.col("wording"), encoder).select(
        "doc_id", *FILE_KEY, "embedding"
    )
    hits = retrieval.attach_document_text(
        knn_join(documents, requests, FILE_KEY, RETRIEVAL_TOP_K), records
    )
    prompts_df = prompts.with_month_totals(
        prompts.build_request_prompts(requests, hits, template), requested_records
    )
    prompts_df = outputs.write_table("summary_prompts", prompts_df)

    prompts_with_docs = prompts_df.filter("doc_count > 0").withColumnRenamed(
        "request_id", "reply_id"
    )
    raw = prompts_with_docs.select(
        "reply_id", *FILE_KEY, generate_reply(model).alias("reply_text")
    )
    outcomes = _save_replies(raw, Store(tables.spark, folder))
    outcomes = outcomes.drop(*FILE_KEY).withColumnRenamed("reply_id", "request_id")
    return prompts_df.join(outcomes, "request_id", "left").fillna(
        {"status": "no_documents", "is_saved": False}
    )


def narrate_months(tables: Tables, folder: str, model: LanguageModel) -> DataFrame:
    """Generate a prose analysis of each request's nearest month, and an overview of its account's analysed months.

    Each month is analysed once, regardless of how many requests match it. Analyses are written to ``month_analyses``
    and overviews to ``account_overviews``.
    """
    outputs = Outputs(tables.spark, folder)
    nearest_months = retrieval.find_nearest_months(
        tables.documents(), tables.requests()
    )
    nearest_months = materialize(
        nearest_months.select("request_id", "account_id", "doc_id", "found_month"),
        "found-months",
    )

    month_docs = retrieval.of_kind(tables.documents(), "month").join(
        nearest_months.select("doc_id").distinct(), "doc_id"
    )
    prompts_df = month_docs.withColumn("data_json", F.coalesce("doc_text", F.lit("[]")))
    prompts_df = prompts_df.withColumn(
        "prompt", prompts.render_template(prompts.ANALYSIS_TEMPLATE)
    )
    generated = prompts_df.select(
        "doc_id", *FILE_KEY, generate_reply(model).alias("analysis")
    )
    analyses = outputs.write_table("month_analyses", generated)

    generated = prompts.build_overview_prompts(analyses).select(
        "account_id", generate_reply(model).alias("overview")
    )
    overviews = outputs.write_table("account_overviews", generated)

    request_analyses = lookup_join(
        nearest_months, analyses.select("doc_id", "analysis"), ["doc_id"], "inner"
    )
    return lookup_join(request_analyses, overviews, ["account_id"], "inner")


def _save_replies(raw: DataFrame, store: Store) -> DataFrame:
    """Upsert and commit replies. Return each with its status and ``is_saved``, true if it is its month's summary."""
    validated, saved_summaries = upsert_replies(store, raw)
    store.commit()
    saved_flags = saved_summaries.selectExpr(
        "reply_id", *FILE_KEY, "'valid' as status", "true as is_saved"
    )
    return validated.join(saved_flags, saved_flags.columns[:-1], "left").fillna(
        False, ["is_saved"]
    )
