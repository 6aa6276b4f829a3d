"""Count failed and blocked fetches in ten-minute tumbling windows while crawls run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from shelfledger.operators.fetches import is_usable
from shelfledger.sources.partitioned import PartitionedTable
from shelfledger.streaming.batches import process_available_batches
from shelfledger.workspace import materialized

# HTTP statuses that indicate the crawler was blocked: Forbidden and Too Many Requests.
BLOCKING_STATUSES = (403, 429)
OUTCOMES_SCHEMA = "fetch_id BIGINT, window_start TIMESTAMP, failed BOOLEAN, blocked BOOLEAN, hour TIMESTAMP"
WINDOWS_SCHEMA = (
    "window_start TIMESTAMP, n_fetches BIGINT, n_failed BIGINT, n_blocked BIGINT, failed_share DOUBLE, "
    "hour TIMESTAMP"
)


def watch_fetches(fetches: DataFrame, target: str, state_path: str) -> DataFrame:
    """Update the window counts at ``target`` from a stream of fetches, and return them.

    Fetch outcomes are deduplicated and partitioned by hour, and each batch recomputes only the affected
    hours. Late fetches are therefore counted in their event-time window, and duplicates have no effect.
    """
    spark = fetches.sparkSession
    windows_table = PartitionedTable(spark, target, WINDOWS_SCHEMA, "hour").create()
    outcomes_table = PartitionedTable(
        spark, f"{state_path}/outcomes", OUTCOMES_SCHEMA, "hour"
    ).create()

    def update_window_counts(batch_df: DataFrame) -> None:
        with materialized(batch_df.distinct(), "outcomes") as incoming_df:
            outcomes_table.append_new(incoming_df, ["fetch_id"])
            affected_df = outcomes_table.read_partitions(incoming_df)
            if affected_df is not None:
                windows_table.replace(_aggregate_windows(affected_df))

    outcomes_df = fetches.select(
        "fetch_id",
        _floor_to_window_start(col("fetched_at"), minutes=10).alias("window_start"),
        (~is_usable()).alias("failed"),
        col("http_status").isin(*BLOCKING_STATUSES).alias("blocked"),
        _floor_to_window_start(col("fetched_at"), minutes=60).alias("hour"),
    )
    process_available_batches(
        outcomes_df, update_window_counts, f"{state_path}/checkpoint"
    )
    return windows_table.read().drop("hour")


def _aggregate_windows(outcomes_df: DataFrame) -> DataFrame:
    counts_df = outcomes_df.groupBy("hour", "window_start").agg(
        count("*").alias("n_fetches"),
        count_if("failed").alias("n_failed"),
        count_if("blocked").alias("n_blocked"),
    )
    return counts_df.withColumn("failed_share", col("n_failed") / col("n_fetches"))


def _floor_to_window_start(timestamp: Column, minutes: int) -> Column:
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, minutes * 60))
