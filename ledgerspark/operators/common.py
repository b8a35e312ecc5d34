"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import month_key, month_start
from ledgerspark.functions.money import to_cents


def filter_dated(ledger: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``txn_date``. Undated rows belong to no month and are never scored."""
    return ledger.filter("txn_date is not null")


def with_month_and_cents(ledger: DataFrame) -> DataFrame:
    """Filter to dated rows and add ``month_start`` and the amount in ``cents``."""
    return filter_dated(ledger).withColumns(
        {
            "month_start": month_start(F.col("txn_date")),
            "cents": to_cents(F.col("amount")),
        }
    )


def with_month_key(ledger: DataFrame) -> DataFrame:
    """Filter to dated rows and add ``month_key``."""
    return filter_dated(ledger).withColumn("month_key", month_key(F.col("txn_date")))


def transaction_count(df: DataFrame) -> Column:
    """Return the number of transactions per row: ``txn_count`` for pre-aggregated input, otherwise 1."""
    return F.col("txn_count") if "txn_count" in df.columns else F.lit(1)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but never inlines a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, so a hot key does not overload one partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )
