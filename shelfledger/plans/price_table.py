"""Price table: each article's price history as validity intervals for point-in-time lookups."""

from pyspark.sql import DataFrame

from shelfledger.analytics.price_history import build_price_intervals


def store_price_intervals(history: DataFrame, output_path: str) -> DataFrame:
    """Write the validity intervals to a new Parquet folder and read them back.

    The window function leaves rows sorted by article, so a lookup by ID skips most of each file.
    """
    intervals = build_price_intervals(history)
    intervals.write.parquet(output_path)
    return history.sparkSession.read.schema(intervals.schema).parquet(output_path)
