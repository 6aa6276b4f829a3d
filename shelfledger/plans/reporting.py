"""Logging of per-run job metrics."""

from logging import Logger

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfledger.functions.times import format_utc_timestamp


def log_rows(log: Logger, title: str, metrics: DataFrame) -> None:
    """Log every row of a DataFrame whose first column is the run, newest first.

    The row count scales with the number of runs rather than catalogue size, so a single-partition sort is safe.
    Timestamps are formatted in Spark, which supports years outside Python's ``datetime`` range.
    """
    formatted_timestamps = {
        name: format_utc_timestamp(col(name))
        for name, dtype in metrics.dtypes
        if dtype == "timestamp"
    }
    ordered = metrics.repartition(1).sortWithinPartitions(*map(desc, metrics.columns))
    for row in ordered.withColumns(formatted_timestamps).toLocalIterator():
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
