"""Exact ordered window functions over skewed groups of any size, with a single shuffle of the rows.

A standard window sorts an entire account in one task. Here, an account too large for one task is split into
consecutive ranges called *pages*. Each page gets a few carryover rows with the state it needs from the other pages:
their sums and trailing rows. Carryover rows are pre-aggregated, shuffled together with the input rows, and dropped
after the windows are evaluated. When no group is oversized, the plan is a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.skew import SPLITS_PER_TASK, sample_for_skew


@dataclass(frozen=True)
class WindowSum:
    """Spec for a column ``name`` that sums the integer ``value`` over a window partitioned by ``by``.

    The sum covers the whole partition, or only the rows up to the current one if ``running`` is set.
    """

    name: str
    value: Column
    by: tuple[str, ...] = ()
    running: bool = False


@dataclass(frozen=True)
class WindowLags:
    """Spec for lags 1 to ``depth`` of ``column`` over a window partitioned by ``by``."""

    column: str
    depth: int
    by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """The output column names, starting with lag 1."""
        return [f"{self.column}_lag{offset}" for offset in range(1, self.depth + 1)]


@dataclass(frozen=True)
class Pages:
    """Boundaries that split the groups of ``keys`` along ``order``, which must be unique and non-null within a group.

    Results do not depend on the boundaries, so a plan for one table can be reused for rows derived from it.
    For a large table, ``tasks`` scales with its size; a small table is left to adaptive query execution.
    With ``in_ranges``, range partitioning gives each task consecutive groups and pages, at the cost of a sampling pass.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    tasks: int | None = None
    in_ranges: bool = False

    def ranged(self) -> "Pages":
        """Return a copy with range partitioning (``in_ranges``) enabled if the table is large."""
        return replace(self, in_ranges=self.tasks is not None)

    def split(self, df: DataFrame) -> list[tuple[DataFrame, "Pages"]]:
        """Return (rows, page plan) pairs for the unsplit groups and, if there are any, the split groups."""
        if self.cuts is None:
            return [(df, self)]
        skewed_keys = F.broadcast(self.cuts.select(*self.keys))
        regular_rows, skewed_rows = (
            df.join(skewed_keys, list(self.keys), how)
            for how in ("left_anti", "left_semi")
        )
        return [
            (regular_rows, replace(self, cuts=None, most_cuts=0)),
            (skewed_rows, self),
        ]

    def assign(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``_page`` by binary search. Unsplit groups get null with a ``left`` join and are dropped with ``inner``."""
        paged = df.join(F.broadcast(self.cuts), list(self.keys), how).withColumns(
            {
                "_sought": F.struct(*self.order),
                "_page": F.expr("if(_cuts is null, null, 0)"),
            }
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = f"_page + {1 << bit}"
            paged = paged.withColumn(
                "_page",
                F.expr(
                    f"if(try_element_at(_cuts, {candidate}) < _sought, {candidate}, _page)"
                ),
            )
        return paged.drop("_cuts", "_sought")


def plan_pages(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> Pages:
    """Choose up to about ``skew.MAX_SPLITS`` page boundaries for the groups that are too large for one task."""
    key_cols = tuple(key_cols)
    order_cols = tuple(order_cols)
    sample = sample_for_skew(df.select(*key_cols, *order_cols))
    if sample is None:
        return Pages(key_cols, order_cols)
    boundaries = (
        sample.rows.withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
        )
        .filter(F.col("_rank") % sample.stride == 0)
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("_cuts"))
        .filter(F.size("_cuts") >= SPLITS_PER_TASK)
        .toArrow()
    )
    if not boundaries.num_rows:
        return Pages(key_cols, order_cols, tasks=sample.tasks)
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    return Pages(
        key_cols,
        order_cols,
        df.sparkSession.createDataFrame(boundaries),
        max_boundaries,
        sample.tasks,
    )


def apply_paged_windows(
    df: DataFrame,
    pages: Pages,
    sums: Sequence[WindowSum] = (),
    lags: WindowLags | None = None,
) -> DataFrame:
    """Add window sums and lags, partitioned by ``pages.keys`` and ordered by ``pages.order``.

    List sums over finer-grained groups first so that coarser ones can reuse their sort.
    """
    is_paged = pages.cuts is not None
    partition_cols = [*pages.keys, "_page"] if is_paged else list(pages.keys)
    windowed = _with_carryover_rows(df, pages, sums, lags) if is_paged else df
    if pages.in_ranges:
        windowed = windowed.repartitionByRange(pages.tasks, *partition_cols)
    elif pages.tasks:
        windowed = windowed.repartition(pages.tasks, *partition_cols)
    elif len({spec.by for spec in (*sums, lags) if spec}) > 1:
        # Repartition once; otherwise windows with different partition keys would each trigger a shuffle.
        windowed = windowed.repartition(*partition_cols)

    if lags:
        window = Window.partitionBy(*partition_cols, *lags.by).orderBy(*pages.order)
        value = F.coalesce(lags.column, "_earlier") if is_paged else F.col(lags.column)
        windowed = windowed.withColumns(
            {
                name: F.lag(value, n).over(window)
                for n, name in enumerate(lags.names, start=1)
            }
        )
    for group_cols in dict.fromkeys(spec.by for spec in sums):
        group_sums = [spec for spec in sums if spec.by == group_cols]
        window = Window.partitionBy(*partition_cols, *group_cols)
        if any(spec.running for spec in group_sums):
            window = window.orderBy(*pages.order)
        windowed = windowed.withColumns(
            {spec.name: _page_sum(spec, window, is_paged) for spec in group_sums}
        )

    result = windowed.filter("_is_own") if is_paged else windowed
    return result.select(
        *df.columns, *(spec.name for spec in sums), *(lags.names if lags else ())
    )


def add_row_number(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    in_ranges: bool = False,
) -> DataFrame:
    """Add ``row_number`` within groups of any size, or globally without ``key_cols``. See ``Pages`` for ``in_ranges``."""
    if not key_cols:
        return add_row_number(
            df.withColumn("_whole", F.lit(0)),
            ["_whole"],
            order_cols,
            output_col,
            in_ranges,
        ).drop("_whole")
    pages = plan_pages(df, key_cols, order_cols)
    return apply_paged_windows(
        df,
        pages.ranged() if in_ranges else pages,
        [WindowSum(output_col, F.lit(1), running=True)],
    )


def _page_sum(spec: WindowSum, window, is_paged: bool) -> Column:
    """Return the window sum within the page plus the carryover from other pages."""
    frame = window.rowsBetween(
        Window.unboundedPreceding, 0 if spec.running else Window.unboundedFollowing
    )
    if not is_paged:
        return F.sum(spec.value).over(frame)
    local_sum = F.sum(F.when(F.col("_is_own"), spec.value)).over(frame)
    return local_sum + F.zeroifnull(F.max(f"_brought_{spec.name}").over(frame))


def _with_carryover_rows(
    df: DataFrame, pages: Pages, sums: Sequence[WindowSum], lags: WindowLags | None
) -> DataFrame:
    combined = pages.assign(df, "left").withColumn("_is_own", F.lit(True))
    skewed_rows = pages.assign(df, "inner")
    if sums:
        combined = combined.unionByName(
            _compute_carryover_sums(skewed_rows, pages, sums), allowMissingColumns=True
        )
    if lags:
        combined = combined.unionByName(
            _get_lag_carryover_rows(skewed_rows, pages, lags), allowMissingColumns=True
        )
    return combined


def _compute_carryover_sums(
    skewed_rows: DataFrame, pages: Pages, sums: Sequence[WindowSum]
) -> DataFrame:
    """Compute each sum over the other pages (earlier pages for running sums), per page and finest-grained group.

    The resulting rows have null order columns after the union, so they sort first.
    """
    group_cols = [
        *pages.keys,
        "_page",
        *dict.fromkeys(column for spec in sums for column in spec.by),
    ]
    page_sums = skewed_rows.groupBy(group_cols).agg(
        *(F.sum(spec.value).alias(spec.name) for spec in sums)
    )

    def compute_carryover(spec: WindowSum) -> Column:
        group_window = Window.partitionBy(*pages.keys, *spec.by)
        page_window = Window.partitionBy(*pages.keys, *spec.by, "_page")
        total_window = group_window.orderBy("_page") if spec.running else group_window
        return (
            F.sum(spec.name).over(total_window) - F.sum(spec.name).over(page_window)
        ).alias(f"_brought_{spec.name}")

    return page_sums.select(*group_cols, *map(compute_carryover, sums))


def _get_lag_carryover_rows(
    skewed_rows: DataFrame, pages: Pages, lags: WindowLags
) -> DataFrame:
    """Return up to ``lags.depth`` rows preceding each page, per group. They may come from any earlier page."""
    group_cols = [*pages.keys, *lags.by]
    desc_window = Window.partitionBy(*group_cols, "_page").orderBy(
        *map(F.desc, pages.order)
    )
    trailing_rows = skewed_rows.withColumn(
        "_from_end", F.row_number().over(desc_window)
    ).filter(F.col("_from_end") <= lags.depth)
    group_window = Window.partitionBy(*group_cols).orderBy(*pages.order)
    carryover_row = F.struct(*pages.order, F.col(lags.column).alias("_earlier"))
    return (
        trailing_rows.select(
            *group_cols,
            "_page",
            F.lag("_page").over(group_window).alias("_page_before"),
            F.collect_list(carryover_row)
            .over(group_window.rowsBetween(-lags.depth, -1))
            .alias("_lines"),
        )
        .filter("_page_before < _page")
        .select(*group_cols, "_page", F.inline("_lines"))
    )
