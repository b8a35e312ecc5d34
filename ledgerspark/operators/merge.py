"""Merge incoming transactions into stored transactions.

Spark rows are unordered, so arrival order is stored in a column. Incoming rows are numbered after the stored ones.
Deduplication uses an aggregate, so map-side partial aggregation reduces any number of duplicates before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.defaults import HISTORICAL, NEW
from ledgerspark.functions.dates import month_start
from ledgerspark.functions.money import to_cents, sum_amounts
from ledgerspark.functions.text import null_to_empty
from ledgerspark.operators.pages import add_row_number
from ledgerspark.operators.skew import LookupTable, try_range_partition, lookup_join
from ledgerspark.schemas import TRANSACTION_COLUMNS
from ledgerspark.sources.workspace import materialize

_MAX_POSITION = 2**63 - 1


def transaction_key(
    normalize_name: Callable[[Column], Column] = lambda name: name,
) -> list[Column]:
    """Return the transaction deduplication key. Null and empty merchant names match, and null dates match each other."""
    # Amount comes first because Spark sorts fastest on a high-cardinality leading column.
    return [
        F.col("amount"),
        F.col("account_id"),
        F.col("txn_date"),
        normalize_name(null_to_empty(F.col("merchant_clean"))),
    ]


def folded(name: Column) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(F.trim(name))


def keep_first(
    df: DataFrame, key_cols: Sequence[Column], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the earliest row."""
    return _deduplicate(df, key_cols, order_cols, F.min_by)


def keep_last(
    df: DataFrame, key_cols: Sequence[Column], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row."""
    return _deduplicate(df, key_cols, order_cols, F.max_by)


def is_new() -> Column:
    """Return whether a row is tagged as not yet published. The result is never null."""
    return F.col("source_tag").eqNullSafe(NEW)


def tag_source(df: DataFrame, tag: str) -> DataFrame:
    """Set ``source_tag`` to ``tag`` on every row."""
    return df.withColumn("source_tag", F.lit(tag))


def mark_historical(df: DataFrame) -> DataFrame:
    """Retag new rows as historical. Undated rows cannot be published, so they keep their tag."""
    is_publishable = is_new() & F.col("txn_date").isNotNull()
    return df.withColumn(
        "source_tag", F.when(is_publishable, HISTORICAL).otherwise(F.col("source_tag"))
    )


def to_ledger_rows(df: DataFrame, id_col: str, origin: str) -> DataFrame:
    """Convert transactions from another source to new ledger rows, using the source id as ``seq``."""
    return df.select(
        F.col(id_col).alias("seq"),
        *TRANSACTION_COLUMNS,
        F.lit(NEW).alias("source_tag"),
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("row_id"),
    )


def get_unmerged_alerts(master: DataFrame) -> DataFrame:
    """Return the alert master's new rows as ledger rows."""
    return to_ledger_rows(master.filter(is_new()), "alert_seq", "master")


def with_provenance(ledger: DataFrame) -> DataFrame:
    """Fill in ``origin`` and ``row_id`` for rows that originated in the ledger."""
    existing = {
        name: F.col(name) if name in ledger.columns else F.lit(None)
        for name in ("origin", "row_id")
    }
    return ledger.withColumns(
        {
            "origin": F.coalesce(existing["origin"], F.lit("ledger")),
            "row_id": F.coalesce(existing["row_id"], F.col("seq")),
        }
    )


def shift_positions_after(
    df: DataFrame, last_pos: int, position_col: str = "seq"
) -> tuple[DataFrame, int]:
    """Shift positions past ``last_pos``, preserving order. Return the shifted rows and the new last position.

    Gaps are preserved to avoid a sort, unless they would use up most of the remaining position range.
    """
    min_pos, max_pos, row_count = df.agg(
        F.min(position_col), F.max(position_col), F.count("*")
    ).first()
    if min_pos is None:
        return df, last_pos
    if max_pos - min_pos < (_MAX_POSITION - max(last_pos, 0)) // 2:
        return (
            df.withColumn(position_col, F.col(position_col) - min_pos + (last_pos + 1)),
            max_pos - min_pos + last_pos + 1,
        )
    numbered = add_row_number(df, [], [position_col], "_number")
    return (
        numbered.withColumn(position_col, F.col("_number") + last_pos).drop("_number"),
        last_pos + row_count,
    )


def union_in_arrival_order(
    stored: DataFrame, incoming: DataFrame, position_col: str = "seq"
) -> DataFrame:
    """Union stored and incoming rows by column name, numbering the incoming rows after the stored ones."""
    shifted, _ = shift_positions_after(
        incoming, stored.agg(F.max(position_col)).first()[0] or 0, position_col
    )
    return stored.unionByName(shifted, allowMissingColumns=True)


def union_ledger(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Tag all ledger rows as historical and append new rows from ``to_ledger_rows``."""
    return union_in_arrival_order(
        tag_source(with_provenance(ledger), HISTORICAL), incoming
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Apply the ledger merge rule: keep each transaction's latest row and its ``seq``. Names are not normalized."""
    return keep_last(transactions, transaction_key(), ["seq"])


def deduplicate_by_month(transactions: DataFrame) -> tuple[DataFrame, bool]:
    """Return the ``deduplicate_transactions`` result and whether its one shuffle also partitioned by month and account.

    Range partitioning is skipped for small inputs, or when a transaction has so many duplicates that they must be
    aggregated before the shuffle.
    """
    merchant = F.col("merchant_clean")
    key_cols = ["account_id", "merchant_clean", "txn_date", "amount"]
    keyed = transactions.withColumns(
        {"_month": month_start(F.col("txn_date")), "_is_named": merchant.isNotNull()}
    )
    partitioned = try_range_partition(
        keyed.withColumn("merchant_clean", null_to_empty(merchant)),
        ["_month", *key_cols],
    )
    if partitioned is None:
        return deduplicate_transactions(transactions), False
    latest = keep_last(partitioned, [*map(F.col, key_cols), F.col("_month")], ["seq"])
    return (
        latest.withColumn(
            "merchant_clean", F.when(F.col("_is_named"), merchant)
        ).select(transactions.columns),
        True,
    )


def split_replaced(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into (retained, replaced) for a small batch of distinct transactions. Names are not normalized."""
    merchant = null_to_empty(F.col("merchant_clean")).alias("_name")
    join_keys = ["account_id", "txn_date", "amount"]
    incoming_lookup = LookupTable(
        incoming.select(*join_keys, merchant), [*join_keys, "_name"]
    )
    return tuple(
        incoming_lookup.join(stored.select("*", merchant), how).drop("_name")
        for how in ("left_anti", "left_semi")
    )


def merge_alerts(master: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merge alerts into the master. Stored rows take precedence and become historical, so only unseen ones are new."""
    combined = union_in_arrival_order(
        tag_source(master, HISTORICAL), to_master_rows(fetched), "alert_seq"
    )
    return keep_first(combined, transaction_key(folded), ["alert_seq"])


def to_master_rows(fetched: DataFrame) -> DataFrame:
    """Convert alert transactions to new master rows, using ``message_id`` as ``alert_seq``."""
    return tag_source(
        fetched.select(
            F.col("message_id").alias("alert_seq"), *TRANSACTION_COLUMNS, "message_id"
        ),
        NEW,
    )


def find_unseen_alerts(existing: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the first fetched row of each transaction not in ``existing``: the rows ``merge_alerts`` would insert.

    Only existing rows with a fetched account and date are compared.
    """
    join_keys = ["account_id", "txn_date"]
    # Existing rows keep their ids through the join so that salting can spread even duplicates of one transaction.
    candidates = lookup_join(
        existing, fetched.select(join_keys).distinct(), join_keys, "left_semi"
    ).select(TRANSACTION_COLUMNS)
    combined = fetched.withColumn("_is_fetched", F.lit(True)).unionByName(
        candidates.withColumn("_is_fetched", F.lit(False)), allowMissingColumns=True
    )
    deduplicated = keep_first(
        combined, transaction_key(folded), ["_is_fetched", "message_id"]
    )
    return deduplicated.filter("_is_fetched").select(fetched.columns)


def deduplicate_with_counts(transactions: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_transactions``, adding each transaction's ``stored`` and ``incoming`` row counts."""
    counts = F.count_if(~is_new()).alias("stored"), F.count_if(is_new()).alias(
        "incoming"
    )
    return _deduplicate(transactions, transaction_key(), ["seq"], F.max_by, *counts)


def summarize_upsert(merged: DataFrame) -> DataFrame:
    """Summarize ``deduplicate_with_counts`` per account: inserted, updated, unchanged and dropped rows, and net amount."""
    return merged.groupBy("account_id").agg(
        F.expr("count_if(stored = 0)").alias("inserted"),
        F.expr("count_if(stored > 0 and incoming > 0)").alias("updated"),
        F.expr("count_if(incoming = 0)").alias("unchanged"),
        F.expr("sum(stored + incoming - 1)").alias("dropped_rows"),
        sum_amounts(F.col("amount")).alias("net_amount"),
    )


def fingerprint_rows(ledger: DataFrame) -> DataFrame:
    """Compute each row's SHA-256 content hash, the number of rows that share it, and their first ``seq``.

    The free-text merchant name goes last so that distinct transactions never produce the same hash input. Only
    duplicated transactions are joined back.
    """
    txn_date = null_to_empty(F.col("txn_date").cast("string"))
    merchant = folded(null_to_empty(F.col("merchant_clean")))
    content = F.concat_ws(
        "|", "account_id", txn_date, to_cents(F.col("amount")), merchant
    )
    hash_inputs = ledger.select("seq", "account_id", content.alias("content"))
    counts = hash_inputs.groupBy("content").agg(
        F.count("*").alias("copies"), F.min("seq").alias("first_seq")
    )
    return lookup_join(
        hash_inputs,
        materialize(counts.filter("copies > 1"), "repeats"),
        ["content"],
        "left",
    ).selectExpr(
        "seq",
        "account_id",
        "sha2(content, 256) as fingerprint",
        "coalesce(copies, 1) as copies",
        "coalesce(first_seq, seq) as first_seq",
        "coalesce(first_seq, seq) != seq as is_repeat",
    )


def merge_anomaly_log(anomaly_log: DataFrame, findings: DataFrame) -> DataFrame:
    """Upsert findings into the anomaly log, keeping the latest finding per transaction and category."""
    return keep_last(
        anomaly_log.unionByName(findings),
        [*transaction_key(F.trim), F.col("category")],
        ["load_no", "row_id"],
    )


def _deduplicate(
    df: DataFrame,
    key_cols: Sequence[Column],
    order_cols: Sequence[str],
    agg_fn: Callable,
    *extra_aggs: Column
) -> DataFrame:
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    aggregated = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*df.columns), sort_key).alias("_kept"), *extra_aggs
    )
    return aggregated.select("_kept.*", *aggregated.columns[len(key_cols) + 1 :])
