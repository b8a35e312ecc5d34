"""Sub-partitioning of stored tables by account range, so that an update rewrites only the affected ranges.

Each range is an ordinary partition folder. ``2025-07`` holds the month's lowest account IDs, and ``2025-07_after_41``
those above 41 up to the next boundary, so an account can be located from folder names alone. A range larger than twice
``spark.ledgerspark.rangeRows`` is split on write, and an account of that size gets its own range.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Container

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.pages import Pages
from ledgerspark.session import RANGE_ROWS, get_setting
from ledgerspark.sources.store import (
    PARTITION_COLUMN,
    Partitioning,
    Store,
    Table,
    get_partition_values,
)

# Partitioning by month and account range, and by account range only.
MONTH_RANGES = Partitioning("month", "month_key")
ACCOUNT_RANGES = Partitioning("accounts", "'all'")

_RANGE_SEPARATOR = "_after_"
_SAMPLES_PER_RANGE = 32
_MIN_ACCOUNT_ID = -(2**63)


def period_of(part: str) -> str:
    """Return the period (the month or other base partition value) from a range name."""
    return part.partition(_RANGE_SEPARATOR)[0]


class AccountRanges:
    """Locates and overwrites a table's range partitions. Read them with ``Store.read``, like any other partition."""

    def __init__(self, store: Store, table: Table):
        self._store, self._table = store, table
        self._period = table.partitioning.expression

    def holding(self, df: DataFrame) -> list[str]:
        """Return the ranges that the rows map to by period and account, including ranges that do not exist yet."""
        return get_partition_values(
            _assign_ranges(df, self._period, self._cuts()), PARTITION_COLUMN
        )

    def of_accounts(self, accounts: DataFrame) -> list[str]:
        """Return the ranges, across all periods, that may contain rows for the given accounts."""
        bounds = self._cuts()
        all_bounds = sorted({bound for ids in bounds.values() for bound in ids})
        if not all_bounds:
            return list(bounds)
        intervals = get_partition_values(
            _assign_ranges(accounts, "''", {"": all_bounds}), PARTITION_COLUMN
        )
        start_ids = [
            int(name.removeprefix(_RANGE_SEPARATOR)) + 1 if name else _MIN_ACCOUNT_ID
            for name in intervals
        ]
        positions = {
            (period, bisect_left(ids, start_id))
            for period, ids in bounds.items()
            for start_id in start_ids
        }
        return sorted(
            (
                f"{period}{_RANGE_SEPARATOR}{bounds[period][index - 1]}"
                if index
                else period
            )
            for period, index in positions
        )

    def replace(
        self,
        df: DataFrame,
        partitions: list[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the given ranges, or the whole table, and return the written rows.

        The rows are sampled first to find ranges to split. If ``df`` is expensive to compute, pass a cheap
        approximation as ``like`` to sample instead.
        """
        bounds = {} if partitions is None else self._cuts()
        retained = (
            set()
            if partitions is None
            else set(self._store.partitions(self._table)).difference(partitions)
        )
        new_bounds = self._further_cuts(df if like is None else like, bounds, retained)
        bounds = {
            period: sorted({*bounds.get(period, ()), *new_bounds[period]})
            for period in {*bounds, *new_bounds}
        }
        return self._store.replace(
            self._table, _assign_ranges(df, self._period, bounds), partitions
        )

    def move(self, df: DataFrame, partitions: Container[str]) -> None:
        """Drop the given ranges and append the rows to their target ranges, which are neither read nor split."""
        self._store.replace(
            self._table, _assign_ranges(df, self._period, self._cuts()), partitions
        )

    def _cuts(self) -> dict[str, list[int]]:
        """Return each period's sorted range boundaries: the account IDs after which a new range starts."""
        bounds = defaultdict(list)
        for period, _, account_id in (
            part.partition(_RANGE_SEPARATOR)
            for part in self._store.partitions(self._table)
        ):
            bounds[period] += [int(account_id)] if account_id else []
        return {period: sorted(ids) for period, ids in bounds.items()}

    def _further_cuts(
        self, df: DataFrame, bounds: dict[str, list[int]], retained: set[str]
    ) -> dict[str, set[int]]:
        """Estimate split points for the oversized ranges being rewritten. They affect only layout, not contents."""
        range_rows = get_setting(self._store.spark, RANGE_ROWS)
        stride = min(_SAMPLES_PER_RANGE, range_rows)
        sample = _assign_ranges(
            df.sample(fraction=stride / range_rows, seed=0), self._period, bounds
        )
        sample = sample.select(PARTITION_COLUMN, "account_id").dropna()
        window = Window.partitionBy(PARTITION_COLUMN).orderBy("account_id")
        is_boundary = (F.row_number().over(window) % stride == 0) & F.lead(
            "account_id", stride
        ).over(window).isNotNull()
        new_bounds = defaultdict(set)
        for (part, account_id, _), count in Counter(
            sample.withColumn("is_cut", is_boundary).filter("is_cut").collect()
        ).items():
            if part not in retained:
                new_bounds[period_of(part)] |= {
                    account_id,
                    max(account_id - (count > 1), _MIN_ACCOUNT_ID),
                }
        return new_bounds


def _assign_ranges(
    df: DataFrame, period_expr: str, bounds: dict[str, list[int]]
) -> DataFrame:
    """Add each row's range name as a column. Only the boundaries are broadcast, about one per partition folder."""
    bounds = {period: ids for period, ids in bounds.items() if ids}
    if not bounds:
        return df.withColumn(PARTITION_COLUMN, F.expr(period_expr))
    lookup = pa.table(
        {
            "_period": list(bounds),
            "_cuts": [
                [{"account_id": bound} for bound in ids] for ids in bounds.values()
            ],
        }
    )
    lookup = df.sparkSession.createDataFrame(lookup).withColumn(
        "_bounds", F.col("_cuts.account_id")
    )
    pages = Pages(("_period",), ("account_id",), lookup, max(map(len, bounds.values())))
    paged = pages.assign(df.withColumn("_period", F.expr(period_expr)), "left")
    range_name = F.concat_ws(
        _RANGE_SEPARATOR, "_period", F.expr("string(get(_bounds, _page - 1))")
    )
    return paged.select(*df.columns, range_name.alias(PARTITION_COLUMN))
