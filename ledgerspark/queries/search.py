"""Queries that embed, index and retrieve documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.defaults import EMBEDDING_DIM
from ledgerspark.operators import retrieval
from ledgerspark.operators.approximate_search import approximate_knn_search
from ledgerspark.operators.month_files import FILE_KEY, to_file_documents
from ledgerspark.operators.skew import lookup_join
from ledgerspark.operators.vectors import dense_embedding, filter_valid_vectors
from ledgerspark.plans import month_index
from ledgerspark.plans import search as jobs
from ledgerspark.plans.index_audit import audit_month_index
from ledgerspark.plans.publishing import publish_new_rows
from ledgerspark.plans.reports import prepare_index_prompts
from ledgerspark.queries.common import result, run_job
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize, new_scratch_path


def record_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each published transaction as a vector of hashed token counts."""
    return run_job(jobs.embed_records, spark, data_dir)


def month_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published month that best matches each request's query text."""
    tables = Tables(spark, data_dir)
    matches = retrieval.find_best_text_match(
        to_file_documents(tables.month_files()), tables.requests()
    )
    return result(
        matches, "request_id", "account_id", "file_id", "found_month", "similarity"
    )


def nearest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest month document for each request."""
    tables = Tables(spark, data_dir)
    hits = retrieval.find_nearest_months(tables.documents(), tables.requests())
    return result(
        hits,
        "request_id",
        "account_id",
        "doc_id",
        "found_month",
        "distance",
        "is_asked_month",
    )


def retrieve_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the 20 nearest transaction documents per request, across all months of its account."""
    hits = retrieval.retrieve(*_load_transactions_and_requests(spark, data_dir))
    return result(
        hits, "request_id", "hit_rank", "account_id", "doc_id", "doc_month", "distance"
    )


def retrieve_within_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the 20 nearest transaction documents per request, within the requested month."""
    hits = retrieval.retrieve(
        *_load_transactions_and_requests(spark, data_dir), within_month=True
    )
    return result(
        hits, "request_id", "hit_rank", "account_id", "month_key", "doc_id", "distance"
    )


def retrieval_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well retrieval without a month filter covers the requested month."""
    documents, requests = _load_transactions_and_requests(spark, data_dir)
    hits = retrieval.retrieve(documents, requests.filter("month_key is not null"))
    count_columns = ["hits", "month_hits", "month_docs"]
    coverage = retrieval.compute_month_coverage(documents, requests, hits)
    return result(
        coverage,
        "request_id",
        "account_id",
        "month_key",
        *count_columns,
        "purity",
        "coverage"
    )


def retrieve_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 20 transaction documents per request by approximate k-NN search across all accounts."""
    documents, requests = _load_transactions_and_requests(spark, data_dir)
    hits = approximate_knn_search(
        filter_valid_vectors(documents), filter_valid_vectors(requests)
    )
    return result(hits, "request_id", "hit_rank", "doc_id", "distance")


def vector_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index and return each transaction document's cell assignment."""
    return result(
        run_job(jobs.build_vector_index, spark, data_dir),
        "doc_id",
        "account_id",
        "cell_id",
        "distance",
    )


def vector_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 20 documents per request from a stored index, probing enough cells for 0.9 recall."""
    tables = Tables(spark, data_dir)
    state_dir = new_scratch_path(spark, "vector_index")
    jobs.build_search_index(tables, state_dir, length=EMBEDDING_DIM)
    hits = jobs.search_index(tables, state_dir)
    return result(
        hits, "request_id", "hit_rank", "doc_id", "account_id", "cell_id", "distance"
    )


def month_files_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each request's 20 nearest published transactions and nearest month from its account's stored index."""
    return run_job(month_index.search_month_files, spark, data_dir)


def asked_month_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored index for each request's 20 nearest published transactions in the requested month."""
    tables = Tables(spark, data_dir)
    state_dir = new_scratch_path(spark, "month_index")
    month_index.build_month_index(tables, state_dir)
    return month_index.search_asked_months(tables, state_dir).drop("doc_kind")


def month_index_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt per request with its month's totals and 20 nearest records, using only published months."""
    return run_job(prepare_index_prompts, spark, data_dir)


def search_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new rows, re-embed only the affected months and return all documents in the month index."""
    tables = Tables(spark, data_dir)
    state_dir = new_scratch_path(spark, "month_index")
    month_index.build_month_index(tables, state_dir)
    affected_months = (
        publish_new_rows(tables, state_dir)
        .select(*FILE_KEY, F.lit(True).alias("is_touched"))
        .distinct()
    )
    month_index.update_month_index(tables, state_dir)
    documents = month_index.read_indexed_documents(Store(spark, state_dir))
    joined = lookup_join(
        documents, materialize(affected_months, "touched-months"), FILE_KEY, "left"
    )
    columns = [*FILE_KEY, "record_no", "doc_kind", "is_touched", "token_count"]
    return joined.fillna(False, ["is_touched"]).select(*columns, dense_embedding())


def month_index_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report index staleness per month after publishing new ledger rows without reindexing."""
    tables = Tables(spark, data_dir)
    state_dir = new_scratch_path(spark, "month_index")
    month_index.build_month_index(tables, state_dir)
    publish_new_rows(tables, state_dir)
    return audit_month_index(tables, state_dir)


def _load_transactions_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return retrieval.of_kind(tables.documents(), "transaction"), tables.requests()
