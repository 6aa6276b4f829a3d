"""Incrementally update each article's current, previous and lowest price as runs are loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, stack, when

from shelfledger.functions.articles import article_bucket
from shelfledger.sources.merged import MergeOnReadTable
from shelfledger.sources.schemas import RUN_COL
from shelfledger.streaming.batches import process_available_batches

PRICE_STATE_SCHEMA = (
    "product_id STRING, last_time TIMESTAMP, current_price DOUBLE, previous_time TIMESTAMP, "
    "previous_price DOUBLE, lowest_price DOUBLE, dropped BOOLEAN, bucket INT"
)


class PriceTable(MergeOnReadTable):
    """Per-article price state: the two latest runs with a price, and the lowest price.

    Nothing else is needed to merge later rows, so the state has a fixed size per article and rows may
    arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PRICE_STATE_SCHEMA, "bucket", _combine)

    def read(self) -> DataFrame:
        return super().read().drop("previous_time", "bucket")


def watch_prices(history: DataFrame, target: str, state_path: str) -> DataFrame:
    """Merge a stream of history rows into the price table at ``target``, and return that table."""
    table = PriceTable(history.sparkSession, target)

    def merge_batch(batch_df: DataFrame) -> None:
        table.merge(
            _summarize_prices(batch_df.withColumn("lowest_price", col("price")))
        )

    prices_df = history.select(
        "product_id", RUN_COL, col("product_price").alias("price")
    ).dropna(subset=["price"])
    process_available_batches(prices_df, merge_batch, f"{state_path}/checkpoint")
    return table.read()


def _combine(states: DataFrame) -> DataFrame:
    unpivoted_prices = stack(
        lit(2), "last_time", "current_price", "previous_time", "previous_price"
    )
    prices_df = states.select(
        "product_id", "lowest_price", unpivoted_prices.alias(RUN_COL, "price")
    )
    return _summarize_prices(prices_df.dropna(subset=["price"]))


def _summarize_prices(prices_df: DataFrame) -> DataFrame:
    run_prices_df = prices_df.groupBy("product_id", RUN_COL).agg(
        F.min("price").alias("price"), F.min("lowest_price").alias("lowest_price")
    )
    recency_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc(RUN_COL))
    )

    def get_nth_latest(rank: int, column: str):
        return F.max(when(col("recency") == rank, col(column)))

    return (
        run_prices_df.withColumn("recency", recency_rank)
        .groupBy("product_id")
        .agg(
            get_nth_latest(1, RUN_COL).alias("last_time"),
            get_nth_latest(1, "price").alias("current_price"),
            get_nth_latest(2, RUN_COL).alias("previous_time"),
            get_nth_latest(2, "price").alias("previous_price"),
            F.min("lowest_price").alias("lowest_price"),
        )
        .withColumn(
            "dropped", (col("current_price") < col("previous_price")).eqNullSafe(True)
        )
        .withColumn("bucket", article_bucket(col("product_id")))
    )
