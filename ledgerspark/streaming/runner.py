"""Helpers to stream files from an inbox folder and apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import MAX_BATCH_FILES, get_setting
from ledgerspark.sources.store import Store
from ledgerspark.sources.workspace import scratch_scope


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", get_setting(spark, MAX_BATCH_FILES))
        .parquet(inbox)
    )


def drain_into_store(
    stream: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[Store, DataFrame], None],
) -> None:
    """Process all available data, calling ``process_batch`` to update the store for each micro-batch, then stop.

    Changes are committed atomically with the batch ID, so a batch that Spark replays after a failure is either
    skipped or applied to the same state as on the first attempt. The checkpoint is stored inside the state folder
    to keep the two together.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, folder)
        if batch_id > store.progress.get(name, -1):
            with scratch_scope(batch.sparkSession):
                process_batch(store, batch)
            store.commit(**{name: batch_id})
        else:
            # Upstream stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", f"{folder}/_checkpoints/{name}"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_as_stream(
    df: DataFrame,
    order_expr: str,
    inbox: str,
    job: Callable[[], DataFrame],
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table through a streaming job and return the job's final result.

    Rows are written to the inbox unchanged, in batches of roughly equal size split on the numeric SQL expression
    ``order_expr``. The job runs after each batch, resuming from its checkpoint each time.
    """
    sort_key = F.expr(order_expr)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    ) or []
    for lower, upper in zip([None, *bounds], [*bounds, None]):
        batch = df if lower is None else df.filter(sort_key > lower)
        batch = batch if upper is None else batch.filter(sort_key <= upper)
        batch.write.mode("append").parquet(inbox)
        result = job()
    return result
