"""Tests for physical plan properties that matter at scale but do not show up in small results."""

import re

import pytest
from pyspark.sql.functions import col

from shelfledger.cli import named_queries
from shelfledger.functions.times import truncate_to_period
from shelfledger.operators import listings
from shelfledger.operators.cleaning import clean_details
from shelfledger.operators.details import counted_details, expand_variants
from shelfledger.operators.extraction import parse_pages
from shelfledger.operators.observations import (
    get_latest_observations,
    aggregate_observations,
)
from shelfledger.operators.runs import get_finished_runs
from shelfledger.operators.skew import best_per_key, restrict_to
from shelfledger.plans import maintenance
from shelfledger.queries import cleaning, history, lifecycle, offer, prices, trends
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.schemas import (
    FETCHES_SCHEMA,
    HISTORY_SCHEMA,
    RAW_SCHEMA,
    RUN_COL,
)
from shelfledger.sources.tables import read_parquet, read_table
from shelfledger.workspace import materialize
from tests import small_shop
from tests.helpers import (
    assert_same_rows,
    make_df,
    append_parquet_file,
    get_physical_plan,
)
from tests.odd_tables import product_url

pytestmark = pytest.mark.usefixtures("no_auto_broadcast")

REPORT_MODULES = {module.__name__ for module in (lifecycle, offer, prices, trends)}
REPORTS = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ in REPORT_MODULES
}


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, odd_dir, name):
    plan = get_physical_plan(REPORTS[name](spark, odd_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert "size_model" not in plan


def test_page_html_is_parsed_once_and_never_shuffled(spark, tmp_path):
    for _ in range(2 * spark.sparkContext.defaultParallelism):
        append_parquet_file(
            tmp_path, small_shop.fetches("2024-01-01 06:00"), FETCHES_SCHEMA
        )
    plan = get_physical_plan(
        parse_pages(read_parquet(spark, str(tmp_path), FETCHES_SCHEMA))
    )
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == 1
    (shuffled_columns,) = get_shuffled_columns(plan)
    assert "html" not in shuffled_columns


def test_finished_run_filter_is_pushed_down(spark, odd_dir):
    runs_df = get_finished_runs(read_table(spark, odd_dir, "crawl_runs"))
    plan = get_physical_plan(
        restrict_to(read_table(spark, odd_dir, "crawl_pages"), runs_df)
    )
    assert "PushedFilters: [In(scrapy_time" in plan


def count_executed_scans(df) -> int:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0].count("Scan parquet")


def test_cleaning_scans_once_and_prunes_unused_columns(spark, odd_dir):
    clean_df = clean_details(read_table(spark, odd_dir, "raw_details"))
    assert not re.search(
        "product_safety|row_id|Python|Window", get_physical_plan(clean_df)
    )
    assert count_executed_scans(clean_df) == 1


@pytest.mark.parametrize("report", [prices.price_summary, trends.catalog_trend])
def test_run_summaries_scan_once(spark, odd_dir, report):
    assert count_executed_scans(report(spark, odd_dir)) == 1


def test_latest_observations_per_period_use_one_shuffle(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "catalog_history")
    week = truncate_to_period(col(RUN_COL), "week").alias("week")
    latest_df = get_latest_observations(history_df, week)
    assert len(get_shuffled_columns(get_physical_plan(latest_df))) == 1
    expected_df = best_per_key(
        aggregate_observations(history_df).select("*", week),
        ["product_id", "week"],
        col(RUN_COL),
    )
    assert_same_rows(latest_df, expected_df.select(latest_df.columns))


def test_top_colors_limit_is_applied_before_and_after_shuffle(spark, odd_dir):
    assert (
        len(
            re.findall(
                r"\(\d+\) WindowGroupLimit",
                get_physical_plan(offer.market_report(spark, odd_dir)),
            )
        )
        == 2
    )


def test_run_filter_is_pushed_down_to_listing_tiles_scan(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(listings, "materialize", lambda df, label: df)
    for query in (prices.category_prices, cleaning.listing_style_join):
        plan = get_physical_plan(query(spark, odd_dir))
        assert re.search(
            r"listing_tiles.parquet\]\nPushedFilters: .*In\(scrapy_time", plan
        )


def test_single_run_sql_uses_partition_pruning(spark, odd_dir):
    plan = get_physical_plan(history.history_sql(spark, odd_dir))
    assert re.search(r"PartitionFilters: .*scrapy_time#\d+ = Subquery", plan)


def test_compaction_detects_duplicates_without_shuffling_full_rows(
    spark, tmp_path, monkeypatch
):
    shuffled_columns = []

    def restrict_to_spy(df, runs_df):
        shuffled_columns.extend(get_shuffled_columns(get_physical_plan(runs_df)))
        return restrict_to(df, runs_df)

    monkeypatch.setattr(maintenance, "restrict_to", restrict_to_spy)
    table = HistoryTable(spark, tmp_path).create()
    rows = small_shop.expected_history_rows("2024-01-01 06:00")
    table.append(make_df(spark, rows * 2, HISTORY_SCHEMA))
    maintenance.compact(table)
    assert_same_rows(table.read(), rows)
    assert len(shuffled_columns) == 1 and not re.search(
        "product|color|size|cotton", shuffled_columns[0]
    )


@pytest.fixture
def tiny_partitions(spark):
    """Lower the AQE size thresholds so a small table spans many partitions, like a large one."""
    config_keys = [
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    for key in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "1k")
    yield
    for key in config_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


@pytest.mark.parametrize("follow_links", [counted_details, expand_variants])
def test_variant_linked_from_every_page_triggers_skew_join(
    spark, tiny_partitions, follow_links
):
    listing, hot_variant, *_ = small_shop.fetches("2024-01-01 06:00")
    swatch = '<a class="filter-option miniature" data-articlecode="0100001001">'
    seed_pages = [
        {
            **hot_variant,
            "fetch_id": seed_id,
            "url": product_url(seed_id),
            "html": swatch,
        }
        for seed_id in range(3_000)
    ]
    tiles = "".join(
        f'<article class="hm-product-item" data-articlecode="{seed_id}"></article>'
        for seed_id in range(3_000)
    )
    listing["html"] = f'<ul class="products-listing small">{tiles}</ul>'

    result_df = follow_links(
        materialize(
            parse_pages(
                make_df(spark, [listing, hot_variant, *seed_pages], FETCHES_SCHEMA)
            ),
            "test",
        )
    )
    assert result_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_hot_product_id_triggers_skew_join(spark, tiny_partitions):
    base_row = {"scrapy_time": "2024-01-01 06:00", "product_id": ""}
    rows = [
        {**base_row, "color": str(i), "composition": f"Cotton {i % 90}%"}
        for i in range(3_000)
    ]
    rows += [{**base_row, "product_id": str(i)} for i in range(40)]
    clean_df = clean_details(make_df(spark, rows, RAW_SCHEMA))
    assert sorted(row.cotton for row in clean_df.collect()) == [0] * 40 + [89] * 3_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(clean_df)
