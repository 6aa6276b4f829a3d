"""Main ETL job: extract details from fetched pages, clean them and load them into the history table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.cleaning import clean_details
from shelfledger.operators.details import (
    COPIES_COL,
    counted_details,
    find_rejected_pages,
)
from shelfledger.operators.extraction import parse_pages
from shelfledger.operators.fetches import filter_listing_pages, count_fetches_by_status
from shelfledger.operators.quality import profile_runs
from shelfledger.operators.runs import get_finished_runs
from shelfledger.operators.skew import restrict_to
from shelfledger.plans.reporting import log_rows
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.quarantine import Quarantine
from shelfledger.sources.schemas import FETCHES_SCHEMA, RUN_EVENTS_SCHEMA
from shelfledger.sources.tables import read_parquet
from shelfledger.workspace import WorkTable, materialize, materialized

log = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    pages_path: str,
    runs_path: str,
    history_path: str,
    quarantine_path: str,
    site: SiteProfile = DEFAULT_SITE,
    replace_runs: bool = False,
) -> DataFrame:
    """Extract, clean and load the fetched pages of every finished run, and return the history.

    Missing or invalid pages are quarantined and never fail the job. Rows are appended
    unless ``replace_runs`` is set, which makes the job idempotent.
    """
    run_events = read_parquet(spark, runs_path, RUN_EVENTS_SCHEMA)
    fetches = restrict_to(
        read_parquet(spark, pages_path, FETCHES_SCHEMA), get_finished_runs(run_events)
    )
    with extracted_and_cleaned(
        fetches, Quarantine(spark, quarantine_path), site
    ) as cleaned:
        return load_clean_rows(cleaned, history_path, replace_runs)


def load_clean_rows(
    cleaned: DataFrame, history_path: str, replace_runs: bool = False
) -> DataFrame:
    """Load cleaned rows into the history table, creating it if needed, and return its contents."""
    history = HistoryTable(cleaned.sparkSession, history_path).create()
    if replace_runs:
        history.replace(cleaned)
    else:
        history.append(cleaned)
    log.info("Load done")
    return history.read()


@contextmanager
def extracted_and_cleaned(
    fetches: DataFrame,
    quarantine: Quarantine,
    site: SiteProfile = DEFAULT_SITE,
    pages: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the cleaned rows of all runs in ``fetches``, valid only inside the ``with`` block.

    Duplicate raw rows are tracked as a count and never expanded. Scratch tables are deleted on exit.
    Pass ``pages`` if ``fetches`` have already been parsed.
    """
    log_listing_statuses(fetches, site)
    with WorkTable(
        parse_pages(fetches, site=site) if pages is None else pages, "extract"
    ) as staging:
        quarantine_rejected_pages(staging.rows, quarantine, site)
        staging.replace(counted_details(staging.rows, site))
        log.info("Detail collection done")
        with materialized(clean_details(staging.rows, site), "clean") as cleaned:
            log_cleaning_stats(staging.rows, cleaned, COPIES_COL)
            yield cleaned


def parse_and_quarantine(
    fetches: DataFrame, quarantine: Quarantine, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Parse each page once, quarantine required pages that are unusable, and return all parsed pages."""
    pages = materialize(parse_pages(fetches, site=site), "pages")
    quarantine_rejected_pages(pages, quarantine, site)
    return pages


def quarantine_rejected_pages(
    pages: DataFrame, quarantine: Quarantine, site: SiteProfile = DEFAULT_SITE
) -> None:
    """Overwrite the quarantine entries of the runs in ``pages`` with their currently rejected pages."""
    quarantine.record(find_rejected_pages(pages, site), runs=pages)
    log.info("Page extraction done; rejected pages are in %s", quarantine.path)


def clean_and_report(raw: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Clean raw rows and log per-run row and article counts before and after cleaning."""
    cleaned = materialize(clean_details(raw, site), "clean")
    log_cleaning_stats(raw, cleaned)
    return cleaned


def log_cleaning_stats(
    raw: DataFrame, cleaned: DataFrame, copies_col: str | None = None
) -> None:
    log_rows(log, "Run profile", profile_runs(raw, cleaned, copies_col))
    log.info("Cleaning done")


def log_listing_statuses(fetches: DataFrame, site: SiteProfile = DEFAULT_SITE) -> None:
    """Log HTTP status counts for listing requests, since a failed listing page loses all its articles."""
    log_rows(
        log,
        "Listing responses",
        count_fetches_by_status(filter_listing_pages(fetches, site)),
    )
