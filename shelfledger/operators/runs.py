"""Parse run timestamps, identify finished runs and order runs by time."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lag,
    lead,
    regexp_replace,
    row_number,
)

from shelfledger.functions.times import run_time, format_utc_timestamp
from shelfledger.operators.skew import restrict_to
from shelfledger.sources.schemas import RUN_COL


def with_run_time(rows: DataFrame) -> DataFrame:
    """Parse the run column into a timestamp, dropping rows that fail to parse."""
    # Wrapping the expression in a generator blocks predicate pushdown, so it is parsed only once. Otherwise
    # Spark would inline the parsing into the filter and push it below any aggregate that shrinks the table.
    parsed_df = rows.withColumn(RUN_COL, explode(array(run_time(col(RUN_COL)))))
    return parsed_df.filter(col(RUN_COL).isNotNull())


def to_run_timestamp_strings(runs: DataFrame) -> DataFrame:
    """Format each run time as a string with seconds and, if the seconds are zero, also without them."""
    timestamp_str = format_utc_timestamp(col(RUN_COL))
    return (
        runs.select(RUN_COL)
        .distinct()
        .select(
            explode(
                array(timestamp_str, regexp_replace(timestamp_str, ":00$", ""))
            ).alias(RUN_COL)
        )
    )


def filter_by_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter to ``runs`` and apply :func:`with_run_time`. Filtering on the raw strings lets Spark prune the scan."""
    return with_run_time(restrict_to(rows, to_run_timestamp_strings(runs)))


def get_finished_runs(notices: DataFrame) -> DataFrame:
    """Return the distinct timestamp strings of runs reported as finished."""
    return notices.filter(col("outcome") == "finished").select(RUN_COL).distinct()


def filter_latest_run(rows: DataFrame) -> DataFrame:
    """Return the rows from the latest run."""
    return rows.filter(col(RUN_COL) == rows.select(F.max(RUN_COL)).scalar())


def run_time_window() -> WindowSpec:
    """Return an unpartitioned window ordered by run time, for tables with one row per run.

    These tables grow with the number of crawls rather than the catalogue size, so a single task can sort them.
    """
    return Window.orderBy(RUN_COL)


def build_run_calendar(rows: DataFrame) -> DataFrame:
    """Return the distinct runs in ``rows``, with ``run_no``, ``previous_time`` and ``next_time``."""
    runs_df = rows.select(RUN_COL).distinct()
    return runs_df.withColumns(
        {
            "run_no": row_number().over(run_time_window()),
            "previous_time": lag(RUN_COL).over(run_time_window()),
            "next_time": lead(RUN_COL).over(run_time_window()),
        }
    )
