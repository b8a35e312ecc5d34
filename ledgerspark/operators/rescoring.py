"""Incrementally rescore a ledger after a merge, without scanning its full history.

In arrival order, a row's monthly metrics depend on its account and month, and its rolling statistics on the previous
four rows in its category. A new row, even a late-arriving one, therefore needs only its month and ``category_tails``,
whose size does not grow with the history. Existing rows keep their rolling statistics unless an earlier row was
replaced. Only such a gap requires ``month_edges``, which identifies the months after it and supplies the lookback rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.defaults import ROLLING_WINDOW_ROWS
from ledgerspark.operators.anomalies import Thresholds, flag_anomalies, score_by_arrival
from ledgerspark.operators.common import top_n_per_group, with_month_key
from ledgerspark.operators.pages import Pages
from ledgerspark.operators.skew import LookupTable, try_range_partition
from ledgerspark.sources.workspace import materialize

_CATEGORY_KEYS = ["account_id", "category"]
_MONTH_KEYS = ["account_id", "month_key"]
_ROLLING_COLUMNS = ("rolling_mean", "rolling_std", "z_score")


def month_edges(df: DataFrame) -> DataFrame:
    """Return the last four dated rows per account, month and category."""
    return _get_lookback_rows(_select_lookback_columns(df), [*_MONTH_KEYS, "category"])


def get_month_edges_partitioned(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``month_edges`` and whether its single shuffle also range-partitioned it by month and account."""
    partitioned = try_range_partition(
        _select_lookback_columns(df), ["month_key", *_CATEGORY_KEYS]
    )
    if partitioned is None:
        return month_edges(df), False
    return _get_lookback_rows(partitioned, [*_MONTH_KEYS, "category"]), True


def category_tails(df: DataFrame) -> DataFrame:
    """Return the last four dated rows per account and category. Passing ``month_edges`` gives the same result."""
    return _get_lookback_rows(_select_lookback_columns(df), _CATEGORY_KEYS)


def get_month_edge_keys(df: DataFrame) -> DataFrame:
    """Return the account and month of each ``month_edges`` row, using counts to avoid a sort."""
    return _get_lookback_keys(df, [*_MONTH_KEYS, "category"]).select(_MONTH_KEYS)


def get_category_tail_keys(df: DataFrame) -> DataFrame:
    """Return the account of each ``category_tails`` row, using counts to avoid a sort."""
    return _get_lookback_keys(df, _CATEGORY_KEYS).select("account_id")


class IncrementalRescorer:
    """Determine what to rescore when dated ``new_rows`` are appended after their accounts' scored rows.

    ``tails`` holds the category tails of those accounts. If new rows replace existing ones, pass the replaced rows as
    ``removed``, with ``edges`` covering their accounts. ``reopened`` lists each account and ``month_key`` whose scores
    change.
    """

    def __init__(
        self,
        new_rows: DataFrame,
        tails: DataFrame,
        removed: DataFrame | None = None,
        edges: DataFrame | None = None,
    ):
        self._fresh = with_month_key(new_rows)
        self._lead_in = tails
        self._removed = removed
        months = self._fresh.select(_MONTH_KEYS)
        if removed is not None:
            self._gaps = LookupTable(
                removed.groupBy(_CATEGORY_KEYS).agg(F.min("seq").alias("first_gap")),
                _CATEGORY_KEYS,
            )
            gap_edges = materialize(
                self._gaps.join(edges, "inner"), "edges-around-gaps"
            )
            months = months.union(
                gap_edges.filter("seq > first_gap").select(_MONTH_KEYS)
            )
            self._lead_in = tails.union(gap_edges.select(tails.columns)).distinct()
        self.reopened = materialize(months.distinct(), "reopened-months")
        self._reopened = LookupTable(self.reopened, _MONTH_KEYS)

    def unchanged(self, df: DataFrame) -> DataFrame:
        """Filter scored rows or month edges to those outside the reopened months."""
        return self._reopened.join(with_month_key(df), "left_anti").select(df.columns)

    def rows_to_score(self, scored: DataFrame) -> DataFrame:
        """Return all post-merge rows of the reopened months, plus their lookback rows flagged as ``is_lead_in``.

        Applying ``category_tails`` to the result gives the updated tails for these accounts.
        """
        existing = self._reopened.join(with_month_key(scored), "left_semi")
        reusable_stats = F.struct(*_ROLLING_COLUMNS)
        if self._removed is not None:
            existing = self._gaps.join(
                existing.join(self._removed.select("seq"), "seq", "left_anti"), "left"
            )
            reusable_stats = F.when(
                F.expr("first_gap is null or seq < first_gap"), reusable_stats
            )
        rows = existing.select(
            *self._fresh.columns, reusable_stats.alias("still_right")
        )
        rows = rows.unionByName(self._fresh, allowMissingColumns=True).withColumn(
            "is_lead_in", F.lit(False)
        )
        lookback_rows = self.unchanged(self._lead_in).withColumn(
            "is_lead_in", F.lit(True)
        )
        return materialize(
            rows.unionByName(lookback_rows, allowMissingColumns=True), "rows-to-score"
        )


def rescore(
    df: DataFrame,
    budgets: DataFrame,
    thresholds: Thresholds,
    pages: Pages | None = None,
) -> DataFrame:
    """Score the reopened months, given the output of ``IncrementalRescorer.rows_to_score``."""
    scored = score_by_arrival(df, budgets, pages=pages).filter("not is_lead_in")
    rolling_stats = {
        name: F.coalesce(f"still_right.{name}", name) for name in _ROLLING_COLUMNS
    }
    return flag_anomalies(scored.withColumns(rolling_stats), thresholds).drop(
        "still_right", "is_lead_in", "month_key"
    )


def _select_lookback_columns(df: DataFrame) -> DataFrame:
    return with_month_key(df).select(schemas.column_names(schemas.LEAD_IN))


def _get_lookback_rows(df: DataFrame, group_keys: list[str]) -> DataFrame:
    return top_n_per_group(
        df, group_keys, [F.desc("seq")], ROLLING_WINDOW_ROWS - 1, "_from_end"
    ).drop("_from_end")


def _get_lookback_keys(df: DataFrame, group_keys: list[str]) -> DataFrame:
    counts = with_month_key(df).groupBy(group_keys).count()
    return counts.selectExpr(
        *group_keys, f"explode(sequence(1, least(count, {ROLLING_WINDOW_ROWS - 1})))"
    )
