"""Check that each streaming job matches its batch result regardless of micro-batch boundaries and failures."""

import os
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from shelfledger.queries import cleaning, history, streams
from shelfledger.sources.partitioned import PartitionedTable
from shelfledger.sources.schemas import FETCHES_SCHEMA, RUN_EVENTS_SCHEMA
from shelfledger.sources.tables import TABLE_SCHEMAS, stream_parquet, table_path
from shelfledger.streaming.clean_table import maintain_clean_table
from shelfledger.streaming.fetch_health import watch_fetches
from shelfledger.streaming.fetch_queue import queue_variant_pages
from shelfledger.streaming.ingest import ingest_finished_runs
from shelfledger.streaming.price_watch import watch_prices
from tests import small_shop
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    append_parquet_file,
    stored_rows,
)

JOBS = {
    "clean": (
        maintain_clean_table,
        ["raw_details"],
        cleaning.CLEAN_PRODUCTS_SQL,
        "target",
    ),
    "prices": (watch_prices, ["catalog_history"], streams.PRICE_WATCH_SQL, "target"),
    "queue": (
        queue_variant_pages,
        ["listing_tiles", "swatch_links"],
        streams.FETCH_QUEUE_SQL,
        "target",
    ),
    "queue_state": (
        queue_variant_pages,
        ["listing_tiles", "swatch_links"],
        streams.FETCH_QUEUE_SQL,
        "links",
    ),
    "health": (watch_fetches, ["crawl_pages"], streams.FETCH_HEALTH_SQL, "outcomes"),
}


@contextmanager
def stopping_after_write_to(folder_name: str):
    """Fail the job after it writes the given table but before Spark commits the micro-batch."""

    def inject_failure(write):
        def write_then_fail(table, df):
            write(table, df)
            if table.folder.path.endswith(folder_name):
                raise InterruptedError("stopped by the test")

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            PartitionedTable, "append", inject_failure(PartitionedTable.append)
        )
        patch.setattr(
            PartitionedTable, "replace", inject_failure(PartitionedTable.replace)
        )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.mark.parametrize(("job", "tables", "sql", "stop_at"), JOBS.values(), ids=JOBS)
def test_job_matches_batch_result_across_failures_and_restarts(
    spark, odd_dir, tmp_path, job, tables, sql, stop_at
):
    def write_input_chunk(chunk_index: int) -> None:
        for name in tables:
            append_parquet_file(
                tmp_path / name,
                stored_rows(odd_dir, name)[chunk_index::3],
                TABLE_SCHEMAS[name],
            )

    def run_job():
        input_streams = [
            stream_parquet(spark, str(tmp_path / name), TABLE_SCHEMAS[name], 1)
            for name in tables
        ]
        return job(*input_streams, str(tmp_path / "target"), str(tmp_path / "state"))

    write_input_chunk(0)
    run_job()
    write_input_chunk(1)
    with stopping_after_write_to(stop_at):
        run_job()
    write_input_chunk(2)
    for late_file in tmp_path.glob("*/part-002.parquet"):
        os.utime(late_file, (1, 1))
    run_job()
    assert_same_rows(run_job(), run_duckdb_query(odd_dir, sql))


def ingest(spark, pages_path: str, base_dir):
    run_events_df = stream_parquet(
        spark, str(base_dir / "notices"), RUN_EVENTS_SCHEMA, files_per_batch=1
    )
    return ingest_finished_runs(
        run_events_df,
        pages_path,
        *(str(base_dir / name) for name in ("history", "quarantine", "state"))
    )


def test_finished_runs_are_ingested_exactly_once(spark, tmp_path):
    late_run = "2024-01-01 06:00"
    latest_run = "2024-01-08 06:00"
    aborted_run = "2024-01-15 06:00"
    pages_path = str(tmp_path / "pages")
    append_parquet_file(
        tmp_path / "pages",
        [
            fetch
            for run in (late_run, latest_run, aborted_run)
            for fetch in small_shop.fetches(run)
        ],
        FETCHES_SCHEMA,
    )

    append_parquet_file(
        tmp_path / "notices",
        [
            small_shop.make_run_event(latest_run),
            small_shop.make_run_event(aborted_run, "aborted"),
        ],
        RUN_EVENTS_SCHEMA,
    )
    with stopping_after_write_to("history"):
        ingest(spark, pages_path, tmp_path)
    assert_same_rows(
        ingest(spark, pages_path, tmp_path),
        small_shop.expected_history_rows(latest_run),
    )
    files_before = set(tmp_path.glob("history/*/*.parquet"))

    append_parquet_file(
        tmp_path / "notices",
        [small_shop.make_run_event(latest_run), small_shop.make_run_event(late_run)],
        RUN_EVENTS_SCHEMA,
    )
    assert_same_rows(
        ingest(spark, pages_path, tmp_path),
        small_shop.expected_history_rows(latest_run)
        + small_shop.expected_history_rows(late_run),
    )
    assert files_before < set(tmp_path.glob("history/*/*.parquet"))


def test_mixed_run_timestamp_formats_across_micro_batches_match_batch_result(
    spark, odd_dir, tmp_path
):
    run_events = stored_rows(odd_dir, "crawl_runs")
    for with_seconds in (True, False):
        batch = [
            event
            for event in run_events
            if (event["scrapy_time"].count(":") == 2) == with_seconds
        ]
        append_parquet_file(tmp_path / "notices", batch, RUN_EVENTS_SCHEMA)
    ingested_df = ingest(spark, table_path(odd_dir, "crawl_pages"), tmp_path)
    assert_same_rows(ingested_df, history.etl_end_to_end(spark, odd_dir))
