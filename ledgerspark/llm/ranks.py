"""Exact global ranks and running totals without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.sources.workspace import materialize


def with_running_totals(
    df: DataFrame, order_by: list[Column | str]
) -> tuple[DataFrame, int]:
    """Add a zero-based ``rank`` and ``before``, the exclusive running sum of ``weight``. Also return the total weight.

    The rows are range-partitioned and materialized so that a retry cannot move a row to another partition. Only one
    row per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    offset_rows, n_rows, total_weight = [], 0, 0
    for partition_id, count, weight in sorted(
        partitioned.groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
    ):
        offset_rows.append(f"({partition_id}, {n_rows}L, {total_weight}L)")
        n_rows = n_rows + count
        total_weight = total_weight + weight
    offsets = df.sparkSession.sql(
        f"values {', '.join(offset_rows) or '(0, 0L, 0L)'}"
    ).toDF("range", "rank", "before")
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        "rank": F.col("rank") + F.count("*").over(running_window) - 1,
        "before": F.col("before")
        + F.sum("weight").over(running_window)
        - F.col("weight"),
    }
    return (
        partitioned.join(F.broadcast(offsets), "range").withColumns(running_totals),
        total_weight,
    )
