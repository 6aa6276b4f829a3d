"""Update the history and quarantine tables when pages are refetched after their run was loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from shelfledger.functions.articles import extract_article_id, is_product_url
from shelfledger.functions.times import run_time
from shelfledger.operators.runs import (
    get_finished_runs,
    to_run_timestamp_strings,
    with_run_time,
)
from shelfledger.operators.skew import hint_sort_merge_join, restrict_to
from shelfledger.plans.etl import extracted_and_cleaned
from shelfledger.plans.parsed_pages import parsed_once
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.partitioned import PartitionedTable
from shelfledger.sources.quarantine import Quarantine
from shelfledger.sources.schemas import PAGE_KEY, RUN_COL
from shelfledger.workspace import materialize, materialized

REPLAY_STATE_SCHEMA = "scrapy_time STRING, n_fetches BIGINT"


def replay_runs(
    fetches: DataFrame,
    run_events: DataFrame,
    history: HistoryTable,
    quarantine: Quarantine,
    state_path: str,
    site: SiteProfile = DEFAULT_SITE,
) -> None:
    """Reload each finished run that has new fetches since the last call. Other runs are untouched.

    A refetched page can link to more pages and change sibling variants' rows, so the whole run is reprocessed,
    though no body is parsed twice. The state table is updated last, so an interrupted call is safe to retry.
    """
    state_table = PartitionedTable(
        fetches.sparkSession, f"{state_path}/replayed", REPLAY_STATE_SCHEMA, RUN_COL
    ).create()
    finished_fetches = restrict_to(fetches, get_finished_runs(run_events))
    fetch_counts = finished_fetches.groupBy(RUN_COL).agg(
        count_distinct("fetch_id").alias("n_fetches")
    )
    with materialized(fetch_counts.subtract(state_table.read()), "due") as pending_runs:
        if pending_runs.isEmpty():
            return
        # Timestamp strings that parse to the same time share a history partition, so replay them together.
        run_times = with_run_time(pending_runs.select(RUN_COL))
        runs = pending_runs.select(RUN_COL).union(to_run_timestamp_strings(run_times))
        replay_fetches = restrict_to(finished_fetches, runs)
        with (
            parsed_once(replay_fetches, runs, f"{state_path}/parsed", site) as pages,
            extracted_and_cleaned(replay_fetches, quarantine, site, pages) as cleaned,
        ):
            history.replace(cleaned)
            history.clear(run_times.subtract(cleaned.select(RUN_COL).distinct()))
        state_table.replace(pending_runs)


def replay_and_compare(
    fetches: DataFrame,
    run_events: DataFrame,
    history: HistoryTable,
    quarantine: Quarantine,
    state_path: str,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Call :func:`replay_runs` and return each quarantined page's reason and history row count, before and after."""

    def take_snapshot(suffix: str) -> tuple[DataFrame, DataFrame]:
        reasons = quarantine.read().withColumnRenamed("reason", f"reason_{suffix}")
        by_article = history.read().groupBy("product_id", col(RUN_COL).alias("time"))
        counts = by_article.agg(count("*").alias(f"n_rows_{suffix}"))
        return materialize(reasons, "reasons"), hint_sort_merge_join(
            materialize(counts, "stored-rows")
        )

    reasons_before, counts_before = take_snapshot("before")
    replay_runs(fetches, run_events, history, quarantine, state_path, site)
    reasons_after, counts_after = take_snapshot("after")

    url = col("url")
    join_keys = ["product_id", "time"]
    key_exprs = {
        "product_id": when(is_product_url(url, site), extract_article_id(url, site)),
        "time": run_time(col(RUN_COL)),
    }
    pages = reasons_before.join(reasons_after, list(PAGE_KEY), "full").withColumns(
        key_exprs
    )
    return (
        pages.join(counts_before, join_keys, "left")
        .join(counts_after, join_keys, "left")
        .drop(*join_keys)
        .fillna(0)
    )
