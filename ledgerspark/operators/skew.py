"""Skew-aware joins for data where one account, file or transaction has a large share of the rows.

Sampling only determines how the work is partitioned. Every row is still processed, and results are unaffected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import (
    MAX_BROADCAST_BYTES,
    MAX_TASK_ROWS,
    MIN_TASK_ROWS,
    get_setting,
    get_shuffle_partitions,
    estimate_task_count,
)

# A group larger than an average task is divided into splits, each one eighth of a task.
SPLITS_PER_TASK = 8
# Maximum number of splits per table, which bounds the size of every list of hot keys or split boundaries.
MAX_SPLITS = 2**18
_SAMPLES_PER_SPLIT = 32
_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class SkewSample:
    """A bounded-size sample in which every ``stride`` rows represent one split. ``tasks`` is the total task count."""

    rows: DataFrame
    stride: int
    tasks: int

    def hot_keys(self) -> DataFrame:
        """Return the sampled keys that are too large for one task, with their split count in ``_pieces``."""
        split_counts = self.rows.groupBy(self.rows.columns).agg(
            F.floor(F.count("*") / self.stride).alias("_pieces")
        )
        return split_counts.filter(F.col("_pieces") >= SPLITS_PER_TASK)


def sample_for_skew(df: DataFrame) -> SkewSample | None:
    """Sample rows to detect hot keys. Return None if the input is too small to need skew handling."""
    spark = df.sparkSession
    row_count = df.count()
    min_task_rows = get_setting(spark, MIN_TASK_ROWS)
    if row_count <= 2 * min_task_rows:
        return None
    rows_per_task = max(
        min_task_rows,
        min(
            row_count // get_shuffle_partitions(spark),
            get_setting(spark, MAX_TASK_ROWS),
        ),
    )
    rows_per_split = max(rows_per_task // SPLITS_PER_TASK, row_count // MAX_SPLITS + 1)
    stride = min(_SAMPLES_PER_SPLIT, rows_per_split)
    return SkewSample(
        df.sample(fraction=stride / rows_per_split, seed=0),
        stride,
        estimate_task_count(spark, row_count),
    )


def try_range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Range-partition by ``keys`` into bounded-size partitions. Return None if the input is small or has a hot key."""
    sample = sample_for_skew(df.select(*keys))
    if sample is None or not sample.hot_keys().isEmpty():
        return None
    return df.repartitionByRange(sample.tasks, *keys)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table of scalar columns and numeric arrays fits within the broadcast size limit."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"coalesce(8L * array_size(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = " + ".join(
        [f"{_BYTES_PER_VALUE * len(table.columns)}L", *string_sizes, *array_sizes]
    )
    total_bytes = table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return total_bytes <= get_setting(table.sparkSession, MAX_BROADCAST_BYTES)


class LookupTable:
    """A lookup table with few rows per key, for joins with potentially skewed data. Its size is measured once.

    Small tables are broadcast. Otherwise both sides are shuffled, with hot keys salted and their lookup rows
    replicated for each salt. The table is read more than once, so materialize it first if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self._table, self._on = table, list(on)
        self._is_small = fits_broadcast(table)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        table, on = self._table, self._on
        if self._is_small:
            return df.join(F.broadcast(table), on, how)
        hot_keys = _find_hot_keys(df, on)
        if hot_keys is None:
            return df.join(table, on, how)
        num_salts = F.coalesce("_pieces", F.lit(1))
        row_salt = F.pmod(_row_hash(df), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        salted = df.join(hot_keys, on, "left").select(
            *df.columns, row_salt.alias("_salt")
        )
        replicated = table.join(hot_keys, on, "left").select(
            *table.columns, all_salts.alias("_salt")
        )
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a one-off skew-aware join using a ``LookupTable``."""
    return LookupTable(table, on).join(df, how)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns containing them are cast to string first."""
    unhashable_cols = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    return F.xxhash64(
        *(
            F.col(name).cast("string") if name in unhashable_cols else name
            for name in df.columns
        )
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hot keys and their split counts with a broadcast hint, or None if there are none."""
    sample = sample_for_skew(df.select(keys))
    if sample is None:
        return None
    hot_keys = sample.hot_keys().toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )
