"""Audit that the stored month index contains exactly the published records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.month_files import FILE_KEY, validate_files
from ledgerspark.operators.retrieval import of_kind
from ledgerspark.plans.month_index import POSTINGS, VECTORS, build_search_records
from ledgerspark.plans.state import read_current_months
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import scratch_scope

_COUNT_COLUMNS = (
    "published_records",
    "indexed_records",
    "vectors",
    "unsearchable_records",
)
_STATUS_SQL = """
    case when indexed_records = 0 and published_records > 0 then 'missing'
         when published_records = 0 then 'orphaned'
         when published_records != indexed_records or checksum != 0 then 'stale'
         else 'current' end
"""


def audit_month_index(tables: Tables, folder: str) -> DataFrame:
    """Compare the index with the published records, and write a row per account and month to ``month_index_audit``.

    The ``status`` is ``missing`` if none of a month's records is indexed, ``orphaned`` if none is published, ``stale``
    if any differs in position or text, and ``current`` otherwise. ``vectors`` counts the stored vectors, one per
    distinct text. ``unsearchable_records`` counts postings with no vector, which indicate a corrupt index. If there is
    no index, all months are missing. Months with no records on either side are omitted.

    The audit computes no embeddings and does not rely on the index's own change tracking. Each side is pre-aggregated
    to a count and a checksum per month before the shuffle, so months can be arbitrarily large.
    """
    store = Store(tables.spark, folder)
    with scratch_scope(tables.spark):
        stored_months, files = read_current_months(store, tables)
        postings = store.read(POSTINGS).filter("record_no > 0")
        metric_dfs = [
            _count_and_checksum_records(
                build_search_records(stored_months, validate_files(files)),
                "published_records",
            ),
            _count_and_checksum_records(postings, "indexed_records"),
            _count_vectors(postings, of_kind(store.read(VECTORS), "transaction")),
        ]
        metrics = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        counts = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        monthly_totals = metrics.groupBy(FILE_KEY).agg(
            *counts, F.bit_xor("checksum").alias("checksum")
        )
        report = monthly_totals.select(
            *FILE_KEY, *_COUNT_COLUMNS, F.expr(_STATUS_SQL).alias("status")
        )
        return Outputs(tables.spark, folder).write_table("month_index_audit", report)


def _count_and_checksum_records(records: DataFrame, count_col: str) -> DataFrame:
    """Emit a count and hash per record. Records with the same position and text on both sides cancel out under XOR."""
    return records.select(
        *FILE_KEY,
        F.lit(1).alias(count_col),
        F.xxhash64("record_no", "vector_id").alias("checksum")
    )


def _count_vectors(postings: DataFrame, vectors: DataFrame) -> DataFrame:
    key = [*FILE_KEY, "vector_id"]
    combined = postings.selectExpr(*key, "false as is_vector").union(
        vectors.selectExpr(*key, "true")
    )
    return combined.groupBy(key).agg(
        F.count_if("is_vector").alias("vectors"),
        F.expr("if(any(is_vector), 0, count(*)) as unsearchable_records"),
    )
