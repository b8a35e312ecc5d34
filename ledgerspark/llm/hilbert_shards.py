"""Hilbert curve sharding on metadata columns, so that a filter on any dimension can skip most files.

Uses only the DataFrame API; no Python runs on the executors.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.ranks import with_running_totals
from ledgerspark.sources.workspace import materialize


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within a shard, in curve order).

    Each dimension, of any orderable type, is bucketed into ``2**bits`` cells by its exact quantiles. Rows are sorted
    by Hilbert index and then by the tie breakers, and split into contiguous ranges. Shard row counts differ by at most
    one; with an integer ``weight`` column, each shard's total weight is within one row's weight of the mean. A shard
    boundary can fall inside a cell, so a hot value simply spans several shards.
    The input is scanned three times, so materialize any dimensions that are expensive to compute first.

    Nulls sort first in each dimension, and a null or non-positive weight counts as 1. Duplicate rows get consecutive
    slots. With fewer rows than shards, some shards are empty, and empty input yields empty output. Other columns are
    preserved, and existing ``curve_index``, ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError("need at least one shard, and a curve index of 1 to 63 bits")
    cells = [
        _cell(F.col(name), boundaries)
        for name, boundaries in zip(
            dimensions, _compute_quantile_boundaries(df, dimensions, bits)
        )
    ]
    bucketed = df.select(F.struct("*").alias("row"), F.array(*cells).alias("cell"))
    weighted = with_hilbert_index(bucketed, len(cells), bits).select(
        "row",
        "curve_index",
        (F.greatest(F.col("row")[weight], F.lit(1)) if weight else F.lit(1))
        .cast("bigint")
        .alias("weight"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [
        "curve_index",
        *(F.col("row")[name] for name in tie_breakers),
        "weight",
        "origin",
    ]
    ranked, total_weight = with_running_totals(weighted, sort_keys)
    sharded = ranked.withColumn(
        "shard", _bucket_index(F.col("before"), total_weight, n_shards)
    )
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    passthrough_cols = [
        name
        for name in df.columns
        if name.lower() not in ("curve_index", "shard", "slot")
    ]
    return sharded.join(F.broadcast(first_ranks), "shard").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "curve_index",
        "shard",
        (F.col("rank") - F.col("first_rank")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot. Large shards use multiple tasks."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def compute_shard_stats(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min_`` and ``max_`` statistics for data skipping."""
    min_max_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_aggs)


def with_hilbert_index(df: DataFrame, n_axes: int, bits: int) -> DataFrame:
    """Add the Hilbert ``curve_index`` of each row's ``cell``, an array of coordinates below ``2**bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and axis swaps, interleave
    the bits, and decode the resulting Gray code. The steps run in ``F.aggregate`` because the optimizer would inline
    chained projections into an exponentially large expression given a constant cell or a downstream filter.
    """

    def reflect_or_swap(coords: Column, step: Column) -> Column:
        low_mask, value = step.bit - 1, coords[step.axis]
        reflected = _flip_bits(coords, [0], low_mask)
        swapped = _flip_bits(
            coords, [0, step.axis], coords[0].bitwiseXOR(value).bitwiseAND(low_mask)
        )
        return F.when(value.bitwiseAND(step.bit) != 0, reflected).otherwise(swapped)

    def interleave_bits(coords: Column) -> Column:
        def append_bit(code: Column, step: Column) -> Column:
            return 2 * code + (coords[step.axis].bitwiseAND(step.bit) != 0).cast("int")

        return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)

    def decode_gray(code: Column, shift: Column) -> Column:
        return code.bitwiseXOR(F.call_function("shiftright", code, shift))

    bit_positions = product(reversed(range(bits)), range(n_axes))
    steps = F.array(
        *(
            F.expr(f"struct({1 << level}L as bit, {axis} as axis)")
            for level, axis in bit_positions
        )
    )
    gray_code = F.aggregate(
        steps, F.col("cell").cast("array<bigint>"), reflect_or_swap, interleave_bits
    )
    return df.withColumn(
        "curve_index", F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), gray_code, decode_gray)
    )


def _flip_bits(coords: Column, axes: list[Column | int], mask: Column) -> Column:
    """XOR the coordinates on the given ``axes`` with ``mask``, leaving the others unchanged."""
    return F.transform(
        coords,
        lambda value, axis: F.when(axis.isin(axes), value.bitwiseXOR(mask)).otherwise(
            value
        ),
    )


def _compute_quantile_boundaries(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[list[tuple]]:
    """Return sorted ``(cell, lower bound)`` pairs for each dimension's non-empty cells, at most ``2**bits`` each."""
    names = [f"value_{axis}" for axis in range(len(dimensions))]
    exploded = (
        df.select(*dimensions)
        .toDF(*names)
        .withColumn("axis", F.explode(F.lit(list(range(len(names))))))
    )
    axis_values = [
        F.when(F.col("axis") == axis, F.col(name)).alias(name)
        for axis, name in enumerate(names)
    ]
    counts = materialize(
        exploded.groupBy("axis", *axis_values).agg(F.count("*").alias("weight")),
        "value-counts",
    )
    ranked, total = with_running_totals(counts, ["axis", *names])
    n_rows = total // len(names)
    # Bucket each value by its midpoint rank so that even low-cardinality dimensions span the whole axis.
    mid_rank = (
        F.col("before")
        - F.col("axis").cast("bigint") * n_rows
        + F.shiftright("weight", 1)
    )
    min_aggs = [F.min(name).alias(name) for name in names]
    boundaries = (
        ranked.groupBy("axis", _bucket_index(mid_rank, n_rows, 2**bits).alias("cell"))
        .agg(*min_aggs)
        .collect()
    )
    boundaries.sort(key=lambda row: row.cell)
    return [
        [(row.cell, row[name]) for row in boundaries if row.axis == axis]
        for axis, name in enumerate(names)
    ]


def _cell(value: Column, boundaries: list[tuple]) -> Column:
    """Build a binary search expression for the last cell whose lower bound is at most ``value``."""
    if len(boundaries) < 2:
        return F.lit(boundaries[0][0] if boundaries else 0)
    mid = len(boundaries) // 2
    return F.when(
        value >= F.lit(boundaries[mid][1]), _cell(value, boundaries[mid:])
    ).otherwise(_cell(value, boundaries[:mid]))


def _bucket_index(position: Column, total: int, n_buckets: int) -> Column:
    """Map ``position`` to one of ``n_buckets`` equal-width buckets over ``total``, using exact arithmetic."""
    return F.call_function(
        "div", position.cast("decimal(20,0)") * n_buckets, F.lit(max(total, 1))
    ).cast("int")
