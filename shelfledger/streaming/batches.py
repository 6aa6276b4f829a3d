"""Run a streaming query until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], None], checkpoint_path: str
) -> None:
    """Call ``batch_fn`` on each micro-batch not yet committed to ``checkpoint_path``, then return.

    An interrupted batch is replayed on restart, so ``batch_fn`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(lambda batch_df, _: batch_fn(batch_df))
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
