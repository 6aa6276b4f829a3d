"""End-to-end tests for the ETL job and CLI, using a small hand-verifiable shop dataset."""

import json
import logging
from datetime import date, timedelta

import pytest

from shelfledger.cli import main, named_queries
from shelfledger.operators.details import build_variant_lines, counted_details
from shelfledger.operators.extraction import parse_pages
from shelfledger.plans.etl import clean_and_report, run_etl
from shelfledger.sources.csv_files import read_raw_csv
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.quarantine import Quarantine
from shelfledger.sources.schemas import (
    FETCHES_SCHEMA,
    HISTORY_SCHEMA,
    RUN_EVENTS_SCHEMA,
    NUMBERED_RAW_SCHEMA,
    RAW_SCHEMA,
    COMPETITOR_HISTORY_SCHEMA,
    SWATCHES_SCHEMA,
    TILES_SCHEMA,
)
from shelfledger.workspace import materialize
from tests import small_shop
from tests.helpers import (
    assert_same_rows,
    make_df,
    append_parquet_file,
    collect_records,
)
from tests.odd_tables import product_url

RUN = "2024-01-01 06:00"
ABORTED_RUN = "2024-01-08 06:00"
LATER_RUN = "2024-01-15 06:00"


@pytest.fixture
def paths(spark, tmp_path):
    append_parquet_file(
        tmp_path / "runs",
        [small_shop.make_run_event(RUN)] * 2
        + [small_shop.make_run_event(ABORTED_RUN, "aborted")],
        RUN_EVENTS_SCHEMA,
    )
    return {
        name: str(tmp_path / name)
        for name in ("pages", "runs", "history", "quarantine")
    }


def shell(command: str, *flags: str, **options) -> None:
    main([command, *flags, *(f"--{name}={value}" for name, value in options.items())])


def test_etl_loads_finished_runs_and_logs_counts(spark, tmp_path, paths, caplog):
    append_parquet_file(
        tmp_path / "pages",
        small_shop.fetches(RUN) + small_shop.fetches(ABORTED_RUN),
        FETCHES_SCHEMA,
    )
    with caplog.at_level(logging.INFO, "shelfledger"):
        assert_same_rows(
            run_etl(spark, *paths.values()), small_shop.expected_history_rows(RUN)
        )
    assert "http_status=200, n_fetches=1" in caplog.text
    assert "stage=raw, n_rows=10, n_cols=11, n_products=3" in caplog.text
    assert "stage=clean, n_rows=3, n_cols=14, n_products=3" in caplog.text
    assert Quarantine(spark, paths["quarantine"]).read().isEmpty()


def test_etl_quarantines_invalid_pages_and_loads_valid_pages(spark, tmp_path, paths):
    listing, valid_page, invalid_page, _ = small_shop.fetches(RUN)
    invalid_page["html"] = invalid_page["html"].replace("price-value", "amount")
    append_parquet_file(
        tmp_path / "pages", [listing, valid_page, invalid_page], FETCHES_SCHEMA
    )
    assert_same_rows(
        run_etl(spark, *paths.values()), small_shop.expected_history_rows(RUN)[:1]
    )
    assert_same_rows(
        Quarantine(spark, paths["quarantine"]).read(),
        [
            (RUN, product_url("0100001002"), "no_price"),
            (RUN, product_url("0100001003"), "missing_page"),
        ],
    )


def test_rerun_with_late_fetch_clears_quarantine_and_drops_scratch_tables(
    spark, tmp_path, paths, scratch
):
    *initial_fetches, late_fetch = small_shop.fetches(RUN)
    existing_tables = set(scratch.names())
    for batch, n_rejects in ((initial_fetches, 1), ([late_fetch], 0)):
        append_parquet_file(tmp_path / "pages", batch, FETCHES_SCHEMA)
        history_df = run_etl(spark, *paths.values(), replace_runs=True)
        assert Quarantine(spark, paths["quarantine"]).read().count() == n_rejects
    assert_same_rows(history_df, small_shop.expected_history_rows(RUN))
    assert set(scratch.names()) <= existing_tables


def test_replay_reprocesses_only_runs_with_new_fetches(spark, tmp_path, paths):
    *initial_fetches, late_fetch = small_shop.fetches(RUN)
    append_parquet_file(
        tmp_path / "runs", [small_shop.make_run_event(LATER_RUN)], RUN_EVENTS_SCHEMA
    )

    def append_and_replay(batch: list, output_dir: str):
        append_parquet_file(tmp_path / "pages", batch, FETCHES_SCHEMA)
        shell("replay", **paths, state=tmp_path / "state", out=tmp_path / output_dir)
        return spark.read.parquet(str(tmp_path / output_dir))

    append_and_replay(initial_fetches + small_shop.fetches(LATER_RUN), "first")
    later_run_files = set(tmp_path.glob("history/*01-15*/*.parquet"))
    assert_same_rows(
        append_and_replay([late_fetch], "mended"),
        [(RUN, late_fetch["url"], "missing_page", None, 0, 1)],
    )
    history_files = set(tmp_path.glob("history/*/*.parquet"))
    assert append_and_replay([late_fetch], "repeated").isEmpty()
    assert later_run_files and later_run_files < history_files == set(
        tmp_path.glob("history/*/*.parquet")
    )

    blocked_fetch = {
        **initial_fetches[0],
        "fetch_id": 2**40,
        "html": "<p>Come back later</p>",
    }
    assert_same_rows(
        append_and_replay([blocked_fetch], "emptied"),
        [(RUN, blocked_fetch["url"], None, "no_container", 0, 0)],
    )
    assert_same_rows(
        HistoryTable(spark, paths["history"]).create().read(),
        small_shop.expected_history_rows(LATER_RUN),
    )


def test_invalid_run_timestamps_do_not_fail_job(spark, tmp_path):
    oversized_timestamp = "9" * 300
    year_zero_timestamp = "0000-01-01 06:00"
    *fetches, _ = small_shop.fetches(RUN)
    for i, timestamp in enumerate((oversized_timestamp, year_zero_timestamp, RUN)):
        run_fetches = [
            {**fetch, "fetch_id": fetch["fetch_id"] * 3 + i, "scrapy_time": timestamp}
            for fetch in fetches
        ]
        append_parquet_file(tmp_path / "pages", run_fetches, FETCHES_SCHEMA)
        append_parquet_file(
            tmp_path / "runs",
            [(timestamp, *small_shop.make_run_event(RUN)[1:])],
            RUN_EVENTS_SCHEMA,
        )
    table_paths = {
        name: tmp_path / name for name in ("pages", "runs", "history", "quarantine")
    }
    shell("etl", **table_paths)
    shell("ingest", **table_paths, state=tmp_path / "state")
    assert HistoryTable(spark, table_paths["history"]).read().count() == 4
    rejects_df = Quarantine(spark, table_paths["quarantine"]).read()
    assert_same_rows(
        rejects_df.select("scrapy_time"),
        [(oversized_timestamp,), (year_zero_timestamp,), (RUN,)],
    )


def test_logs_profile_for_every_run(spark, caplog):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(600)]
    with caplog.at_level(logging.INFO, "shelfledger"):
        clean_and_report(
            make_df(
                spark,
                [{"product_id": "1", "scrapy_time": f"{day} 06:00"} for day in days],
                RAW_SCHEMA,
            )
        )
    assert caplog.text.count("Run profile") == 2 * len(days)
    assert f"scrapy_time={days[0]} 06:00:00, stage=clean, n_rows=1" in caplog.text


def test_duplicate_swatches_are_counted_without_join_fanout(spark):
    listing, page, *_ = small_shop.fetches(RUN)
    page["html"] += (
        '<a class="filter-option miniature" data-articlecode="0100001001" data-color="Red"></a>'
        * 4_000
    )
    pages_df = materialize(
        parse_pages(make_df(spark, [listing, page], FETCHES_SCHEMA)), "test"
    )
    assert build_variant_lines(pages_df).count() == 4
    # Each of the 4,001 swatches yields two variant lines, and each line joins to every swatch's color.
    expected = [("Red", 4_001 * 4_000), ("Black/washed out", 4_001)] * 2
    assert_same_rows(counted_details(pages_df).select("color", "copies"), expected)


def test_named_queries_accept_site_and_date_overrides(spark, tmp_path):
    other_site_fetches = [
        {**fetch, "url": fetch["url"].replace("shop.", "other.")}
        for fetch in small_shop.fetches(RUN)
    ]
    append_parquet_file(
        tmp_path / "crawl_pages.parquet", other_site_fetches, FETCHES_SCHEMA
    )
    (tmp_path / "site.json").write_text(
        json.dumps({"url_prefix": "https://other.example/productpage."})
    )
    shell(
        "query",
        name="selector_health",
        data=tmp_path,
        site=tmp_path / "site.json",
        out=tmp_path / "health",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "health")).select("n_pages", "n_found"),
        [(3, 3)] * 5,
    )

    for run in (RUN, LATER_RUN):
        append_parquet_file(
            tmp_path / "catalog_history.parquet",
            small_shop.expected_history_rows(run),
            HISTORY_SCHEMA,
        )
    shell(
        "query",
        "--as-of=2024-01-10",
        name="history_sql",
        data=tmp_path,
        out=tmp_path / "then",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "then")),
        small_shop.expected_history_rows(RUN),
    )
    with pytest.raises(SystemExit, match="no use for cutoff"):
        shell("query", name="model_count", data=tmp_path, cutoff="2024-01-10")


def test_match_command_matches_competitor_articles(spark, tmp_path):
    append_parquet_file(
        tmp_path / "own", small_shop.expected_history_rows(RUN), HISTORY_SCHEMA
    )
    append_parquet_file(
        tmp_path / "rivals",
        [("twin.example", *row) for row in small_shop.expected_history_rows(RUN)],
        COMPETITOR_HISTORY_SCHEMA,
    )
    shell(
        "match",
        history=tmp_path / "own",
        rivals=tmp_path / "rivals",
        out=tmp_path / "matches",
    )
    matches_df = spark.read.parquet(str(tmp_path / "matches"))
    assert_same_rows(
        matches_df.select("shop", "match_type", "price_ratio"),
        [("twin.example", "same", 1.0)],
    )


def test_site_profile_adapts_etl_to_new_markup(spark, tmp_path, paths):
    fetches = small_shop.fetches(RUN)
    for fetch in fetches:
        fetch["html"] = (
            fetch["html"]
            .replace("price-value", "amount")
            .replace("$39.99", "$1,039.99")
        )
    append_parquet_file(tmp_path / "pages", fetches, FETCHES_SCHEMA)
    overrides = {
        "price": ["span", "amount"],
        "read_full_prices": True,
        "search_all_slots": True,
    }
    (tmp_path / "site.json").write_text(json.dumps(overrides))
    shell("etl", site=tmp_path / "site.json", **paths)
    history_df = (
        HistoryTable(spark, paths["history"])
        .read()
        .select("color_id", "product_price", "cotton")
    )
    assert_same_rows(
        history_df, [("001", 19.99, 98.0), ("002", 24.99, 90.0), ("003", 1039.99, 20.0)]
    )


def test_stages_run_separately_and_produce_queryable_history(
    spark, tmp_path, paths, capsys
):
    append_parquet_file(tmp_path / "pages", small_shop.fetches(RUN), FETCHES_SCHEMA)
    csv_path = tmp_path / "csv"
    clean_path = tmp_path / "clean"
    history_path = tmp_path / "catalog_history.parquet"
    shell("extract", pages=paths["pages"], csv=csv_path, quarantine=paths["quarantine"])
    assert read_raw_csv(spark, str(csv_path)).count() == 10
    shell("clean", csv=csv_path, target=clean_path)

    shell("load", rows=clean_path, history=history_path)
    shell("load", rows=clean_path, history=history_path)
    assert_same_rows(
        HistoryTable(spark, history_path).read(),
        small_shop.expected_history_rows(RUN) * 2,
    )
    shell("load", "--replace-runs", rows=clean_path, history=history_path)
    assert_same_rows(
        HistoryTable(spark, history_path).read(), small_shop.expected_history_rows(RUN)
    )

    shell(
        "sql",
        history=history_path,
        statement="SELECT max(product_price) FROM catalog_history",
    )
    assert "39.99" in capsys.readouterr().out
    shell("query", name="article_observations", data=tmp_path, out=tmp_path / "report")
    assert_same_rows(
        collect_records(spark.read.parquet(str(tmp_path / "report"))),
        small_shop.expected_history_rows(RUN),
    )


def test_maintenance_commands_interoperate_on_shared_tables(spark, tmp_path, paths):
    append_parquet_file(tmp_path / "pages", small_shop.fetches(RUN), FETCHES_SCHEMA)
    append_parquet_file(
        tmp_path / "raw",
        [{"row_id": 1, "product_id": "7", "scrapy_time": LATER_RUN}],
        NUMBERED_RAW_SCHEMA,
    )
    append_parquet_file(
        tmp_path / "runs", [small_shop.make_run_event(LATER_RUN)], RUN_EVENTS_SCHEMA
    )
    append_parquet_file(
        tmp_path / "tiles", [{"product_id": "7", "scrapy_time": RUN}], TILES_SCHEMA
    )
    append_parquet_file(
        tmp_path / "swatches",
        [{"from_id": "7", "product_id": "8", "scrapy_time": RUN}],
        SWATCHES_SCHEMA,
    )
    raw_path = tmp_path / "raw"
    history_path = paths["history"]

    def run_watch_command(stream_name: str, **sources) -> None:
        shell(
            f"watch-{stream_name}",
            **sources,
            target=tmp_path / f"{stream_name}-out",
            state=tmp_path / f"{stream_name}-state",
        )

    shell("ingest", **paths, state=tmp_path / "state")
    shell("backfill", raw=raw_path, runs=paths["runs"], history=history_path)
    shell("compact", history=history_path)
    shell("validate", raw=raw_path, target=tmp_path / "validated")
    run_watch_command("prices", history=history_path)
    run_watch_command("fetches", pages=paths["pages"])
    run_watch_command("links", tiles=tmp_path / "tiles", swatches=tmp_path / "swatches")
    run_watch_command("raw", raw=raw_path)
    shell("upsert", rows=tmp_path / "raw-out", catalog=tmp_path / "catalog")

    expected_counts = {
        "history": 4,
        "validated": 1,
        "prices-out": 3,
        "fetches-out": 1,
        "links-out": 1,
        "catalog": 1,
    }
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts

    shell("upsert", rows=tmp_path / "raw-out", catalog=tmp_path / "catalog")
    shell("read", kind="catalog", table=tmp_path / "catalog", out=tmp_path / "current")
    shell("settle", kind="catalog", table=tmp_path / "catalog")
    shell("rejects", quarantine=paths["quarantine"], out=tmp_path / "due")
    expected_counts = {"current": 1, "catalog": 1, "due": 0}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts


def test_sql_command_exits_without_creating_missing_history_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="no history"):
        shell("sql", history=tmp_path / "typo", statement="SELECT 1")
    assert not (tmp_path / "typo").exists()


def test_every_query_is_listed_and_documented(capsys):
    shell("list")
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    assert all(query.__doc__ for query in named_queries().values())


@pytest.mark.parametrize(
    "query", named_queries().values(), ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(result_of, empty_dir, query):
    expected = [("all", 0, 0, 0, 0)] if query.__name__ == "approx_variety" else []
    assert_same_rows(result_of(query, empty_dir), expected)
