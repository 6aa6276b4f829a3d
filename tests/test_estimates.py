"""Tests that approximate reports stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql.functions import col, lit, timestamp_seconds

from shelfledger.analytics.offer import count_color_families
from shelfledger.analytics.trends import PRICE_PERCENTILES, estimate_distinct_counts
from shelfledger.queries.offer import color_families, model_count
from shelfledger.queries.trends import approx_price_quantiles, approx_variety
from shelfledger.sources.schemas import HISTORY_SCHEMA
from tests.helpers import assert_same_rows, make_df, collect_records, stored_rows


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in stored_rows(data_dir, "catalog_history"):
        for period in ("all", f"{row['scrapy_time']:%Y-%m}"):
            rows_by_period[period].append(row)
    estimates = {
        row["period"]: row for row in collect_records(approx_variety(spark, data_dir))
    }
    assert estimates.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        assert estimates[period]["n_rows"] == len(rows)
        for metric, column in (
            ("n_products", "product_id"),
            ("n_styles", "style_id"),
            ("n_colors", "color"),
        ):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimates[period][metric] - exact_count) <= 0.05 * exact_count


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    history_df = spark.range(600_000).select(
        (col("id") % 300_000).cast("string").alias("product_id"),
        (col("id") % 70_000).cast("string").alias("style_id"),
        lit(None).cast("string").alias("color"),
        timestamp_seconds(col("id") * 20).alias("scrapy_time"),
    )
    total = estimate_distinct_counts(history_df).filter(col("period") == "all").first()
    assert (
        abs(total.n_products / 300_000 - 1) < 0.05
        and abs(total.n_styles / 70_000 - 1) < 0.05
    )
    assert total.n_colors == 0


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    columns = ("scrapy_time", "product_id", "fit", "product_price")
    prices_by_group = defaultdict(list)
    for run_time, _, fit, price in {
        tuple(map(row.get, columns)) for row in stored_rows(data_dir, "catalog_history")
    }:
        if price is not None:
            prices_by_group[run_time.date().replace(day=1), fit].append(price)
    quantiles_by_group = {
        (row["month_start"], row["fit"]): row
        for row in collect_records(approx_price_quantiles(spark, data_dir))
    }
    assert quantiles_by_group.keys() == prices_by_group.keys()
    for group, prices in prices_by_group.items():
        assert quantiles_by_group[group]["n_prices"] == len(prices)
        for name, quantile in PRICE_PERCENTILES.items():
            estimate = quantiles_by_group[group][name]
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices) / len(prices)
                <= quantile + 0.01
            )
            assert (
                sum(price <= estimate for price in prices) / len(prices)
                >= quantile - 0.01
            )


def test_color_families_count_each_product_once(spark, data_dir):
    totals = Counter()
    for row in collect_records(color_families(spark, data_dir)):
        totals[row["scrapy_time"]] += row["n_products"]
    assert totals == {
        row["scrapy_time"]: row["n_products"]
        for row in collect_records(model_count(spark, data_dir))
    }


def test_color_families_report_most_frequent_color(spark):
    run_time = datetime(2025, 1, 1)
    colors = ["navy", "navy", "dark_blue", "mist", None]
    rows = [
        {"product_id": str(i), "color": color, "scrapy_time": run_time}
        for i, color in enumerate(colors)
    ]
    assert_same_rows(
        count_color_families(make_df(spark, rows * 2, HISTORY_SCHEMA)),
        [
            (run_time, "blue", 2, "navy", 3, 0.6),
            (run_time, "other", 1, "mist", 1, 0.2),
            (run_time, "unknown", 0, None, 1, 0.2),
        ],
    )
