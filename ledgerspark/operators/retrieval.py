"""Document retrieval for account owners' requests. Each search is restricted to the requesting account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.defaults import RETRIEVAL_TOP_K, EMBEDDING_DIM
from ledgerspark.functions.money import ratio_or_zero
from ledgerspark.functions.text import tokens
from ledgerspark.operators.bounded_search import knn_search_with_pruning
from ledgerspark.operators.common import top_n_per_group
from ledgerspark.operators.skew import lookup_join
from ledgerspark.operators.vectors import filter_valid_vectors
from ledgerspark.sources.workspace import materialize


def of_kind(documents: DataFrame, kind: str) -> DataFrame:
    """Filter documents by kind: ``transaction`` or ``month``."""
    return documents.filter(F.col("doc_kind") == kind)


def retrieve(
    documents: DataFrame,
    requests: DataFrame,
    top_k: int = RETRIEVAL_TOP_K,
    *,
    within_month: bool = False,
    with_text: bool = False,
    length: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return each request's exact nearest-neighbour documents, with ``doc_month`` and optionally ``doc_text``.

    With ``within_month``, only documents in the request's ``month_key`` are searched. Invalid vectors are skipped.
    """
    queries = filter_valid_vectors(requests, length).select(
        "request_id", "account_id", "month_key", "embedding"
    )
    candidates = filter_valid_vectors(documents, length).select(
        "doc_id",
        "account_id",
        "embedding",
        F.col("month_key").alias("doc_month"),
        *(["month_key"] if within_month else []),
    )
    candidates = lookup_join(
        candidates,
        requests.select("account_id").distinct(),
        ["account_id"],
        "left_semi",
    )
    scope_keys = ["account_id", "month_key"] if within_month else ["account_id"]
    hits = knn_search_with_pruning(candidates, queries, scope_keys, top_k)
    return attach_document_text(hits, documents) if with_text else hits


def attach_document_text(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``doc_text`` to each hit. Joining after the search means only matched text is shuffled or broadcast."""
    hits = materialize(hits, "hits")
    hit_ids = hits.select("doc_id").distinct()
    texts = lookup_join(
        documents.select("doc_id", "doc_text"), hit_ids, ["doc_id"], "left_semi"
    )
    return lookup_join(hits, texts, ["doc_id"], "inner")


def find_nearest_months(
    documents: DataFrame, requests: DataFrame, length: int = EMBEDDING_DIM
) -> DataFrame:
    """Return the nearest month document for each request, and whether it matches the requested month."""
    hits = retrieve(of_kind(documents, "month"), requests, 1, length=length)
    return hits.withColumn(
        "is_asked_month", F.expr("(doc_month = month_key) is true")
    ).withColumnRenamed("doc_month", "found_month")


def compute_month_coverage(
    documents: DataFrame, requests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Compute precision (``purity``) and recall (``coverage``) for each request that specifies a month.

    A document counts as relevant if it belongs to the requested month.
    """
    month_keys = ["account_id", "month_key"]
    hit_counts = hits.groupBy("request_id").agg(
        F.count("*").alias("hits"),
        F.expr("count_if(doc_month = month_key)").alias("month_hits"),
    )
    doc_counts = documents.groupBy(month_keys).agg(F.count("*").alias("month_docs"))
    month_requests = requests.filter("month_key is not null").select(
        "request_id", *month_keys
    )
    counts = lookup_join(month_requests, doc_counts, month_keys, "left").join(
        hit_counts, "request_id", "left"
    )
    month_hits = F.col("month_hits")
    return counts.fillna(0, ["hits", "month_hits", "month_docs"]).withColumns(
        {
            "purity": ratio_or_zero(month_hits, F.col("hits")),
            "coverage": ratio_or_zero(month_hits, F.col("month_docs")),
        }
    )


def find_best_text_match(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the month file with the highest bag-of-words cosine ``similarity`` to each request's query text.

    Only shared tokens are joined, and queries are deduplicated per account so that each is scored once.
    """
    query_keys = ["account_id", "question"]
    queries = requests.select(
        "request_id",
        "account_id",
        "query_text",
        F.sha2("query_text", 256).alias("question"),
    )
    query_tokens = _count_tokens(
        queries.select(*query_keys, "query_text").distinct(),
        query_keys,
        "query_text",
        "asked",
    )
    candidates = lookup_join(
        documents, queries.select("account_id").distinct(), ["account_id"], "left_semi"
    )
    document_tokens = _count_tokens(
        candidates, ["file_id", "account_id", "month_key"], "doc_text", "found"
    )
    shared_tokens = lookup_join(
        query_tokens,
        materialize(document_tokens, "tokens"),
        ["account_id", "token"],
        "inner",
    )
    dot_products = shared_tokens.groupBy(
        *query_keys, "asked_norm", "file_id", "month_key", "found_norm"
    ).agg(F.expr("double(sum(asked * found))").alias("product"))
    # A single division of integer values gives the same ranking as cosine similarity and preserves exact ties.
    best = top_n_per_group(
        dot_products,
        query_keys,
        [F.expr("product * product / found_norm").desc(), "file_id"],
        1,
        "rank",
    )
    matches = best.selectExpr(
        *query_keys,
        "file_id",
        "month_key as found_month",
        "product / sqrt(double(asked_norm) * found_norm) as similarity",
    )
    result = lookup_join(
        queries.select("request_id", *query_keys),
        materialize(matches, "answers"),
        query_keys,
        "inner",
    )
    return result.drop("question")


def _count_tokens(
    df: DataFrame, keys: list[str], text_col: str, count_col: str
) -> DataFrame:
    """Return each text's term frequencies in ``count_col``, and their squared L2 norm in ``<count_col>_norm``."""
    counts = (
        df.select(*keys, F.explode(tokens(F.col(text_col))).alias("token"))
        .groupBy(*keys, "token")
        .count()
    )
    squared_norm = F.sum(F.col("count") * F.col("count")).over(Window.partitionBy(keys))
    return counts.withColumn(f"{count_col}_norm", squared_norm).withColumnRenamed(
        "count", count_col
    )
