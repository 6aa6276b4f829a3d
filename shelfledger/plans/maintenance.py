"""Maintenance jobs for the history table. Each is safe to interrupt and rerun at any point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, xxhash64

from shelfledger.operators.cleaning import clean_details
from shelfledger.operators.runs import get_finished_runs, with_run_time
from shelfledger.operators.skew import restrict_to
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.schemas import HISTORY_COLUMNS, RUN_COL
from shelfledger.workspace import materialize


def backfill(
    history: HistoryTable,
    raw: DataFrame,
    run_events: DataFrame,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Load finished runs missing from the history, and report every run as ``loaded`` or ``kept``.

    A run is committed by moving its whole partition folder, so an interruption leaves it complete or still missing.
    """
    missing_runs = (
        with_run_time(get_finished_runs(run_events))
        .distinct()
        .subtract(history.read().select(RUN_COL).distinct())
    )
    missing_runs = materialize(missing_runs, "due")
    # Filter on the original timestamp strings so the scan can prune runs that don't need loading.
    run_timestamps = with_run_time(
        raw.select(RUN_COL, col(RUN_COL).alias("stamp")).distinct()
    )
    missing_timestamps = run_timestamps.join(missing_runs, RUN_COL, "left_semi").select(
        col("stamp").alias(RUN_COL)
    )
    history.replace(clean_details(restrict_to(raw, missing_timestamps), site))

    by_run = history.read().groupBy(RUN_COL)
    return (
        by_run.agg(
            count("*").alias("n_rows"), count_distinct("product_id").alias("n_products")
        )
        .join(missing_runs.withColumn("action", lit("loaded")), RUN_COL, "left")
        .fillna({"action": "kept"})
        .select(RUN_COL, "action", "n_rows", "n_products")
    )


def compact(history: HistoryTable) -> None:
    """Deduplicate and rewrite the runs that contain duplicate rows. Other runs' files are untouched.

    Affected runs are detected by 64-bit row hashes, so only their full rows are shuffled. Deduplication
    compares every column, so a hash collision can cause an unnecessary rewrite but never data loss.
    """
    stored = history.read()
    # xxhash64 skips nulls, so include null flags to distinguish the same value in different columns.
    row_hash = xxhash64(*HISTORY_COLUMNS, *map(isnull, HISTORY_COLUMNS))
    duplicates = stored.groupBy(RUN_COL, row_hash).count().filter(col("count") > 1)
    history.rewrite(restrict_to(stored, duplicates.select(RUN_COL)).distinct())
