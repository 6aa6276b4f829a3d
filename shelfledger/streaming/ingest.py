"""Load each crawl into the history table when its completion event arrives."""

import logging

from pyspark.sql import DataFrame

from shelfledger.operators.cleaning import merge_clean
from shelfledger.operators.runs import get_finished_runs
from shelfledger.operators.skew import restrict_to
from shelfledger.plans.etl import extracted_and_cleaned
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.folders import Folder
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.quarantine import Quarantine
from shelfledger.sources.schemas import FETCHES_SCHEMA, RUN_COL
from shelfledger.sources.tables import read_parquet
from shelfledger.streaming.batches import process_available_batches
from shelfledger.workspace import materialized

log = logging.getLogger(__name__)


def ingest_finished_runs(
    run_events_df: DataFrame,
    pages_path: str,
    history_path: str,
    quarantine_path: str,
    state_path: str,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Extract, clean and load the finished runs in a stream of run events, and return the history table.

    The job streams events rather than pages because a run's pages link to each other and must be read
    together. A run is added to the ingestion log after its rows are written, so duplicate events are skipped.
    If the job fails between those two steps, the retry merges the run again, which is idempotent.
    """
    spark = run_events_df.sparkSession
    history = HistoryTable(spark, history_path).create()
    quarantine = Quarantine(spark, quarantine_path)
    ingestion_log = Folder(spark, f"{state_path}/ingested")
    ingestion_log.create()

    def ingest_batch(batch_df: DataFrame) -> None:
        new_runs_df = get_finished_runs(batch_df).join(
            read_parquet(spark, ingestion_log.path, f"{RUN_COL} STRING"),
            RUN_COL,
            "left_anti",
        )
        with materialized(new_runs_df, "due") as pending_runs_df:
            if pending_runs_df.isEmpty():
                return
            fetches_df = restrict_to(
                read_parquet(spark, pages_path, FETCHES_SCHEMA), pending_runs_df
            )
            with extracted_and_cleaned(fetches_df, quarantine, site) as clean_df:
                history.merge(clean_df, merge_clean)
            # Runs without pages are not marked as ingested, so a later event can still trigger their load.
            fetches_df.select(RUN_COL).distinct().write.mode("append").parquet(
                ingestion_log.path
            )
            log.info("Load done")

    process_available_batches(run_events_df, ingest_batch, f"{state_path}/checkpoint")
    return history.read()
