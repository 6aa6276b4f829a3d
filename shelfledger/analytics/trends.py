"""Assortment trends by calendar period: exact reports, plus sketch-based estimates for very long histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    left,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from shelfledger.analytics.prices import summarize_runs
from shelfledger.functions.times import truncate_to_period
from shelfledger.operators.skew import best_per_key, restrict_to
from shelfledger.sources.schemas import RUN_COL

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Limits the quantile rank error to 0.1% of the group size.
QUANTILE_ACCURACY = 1_000
PRICE_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def trend_by_period(
    history: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Return the article count, colour count and mean price from the last run of each period."""
    period_starts = [
        struct(
            lit(period).alias("period"),
            truncate_to_period(col(RUN_COL), period).alias("period_start"),
        )
        for period in periods
    ]

    def get_last_run_per_period(runs: DataFrame) -> DataFrame:
        return best_per_key(
            runs.select(inline(array(*period_starts)), "*"),
            ["period", "period_start"],
            col(RUN_COL),
        )

    period_end_rows = restrict_to(
        history,
        get_last_run_per_period(history.select(RUN_COL).distinct()).select(RUN_COL),
    )
    run_stats = summarize_runs(
        period_end_rows, {"n_products": "product_id", "n_colors": "color"}
    )
    return get_last_run_per_period(run_stats.drop("min_price", "max_price"))


def color_shares_by_month(history: DataFrame) -> DataFrame:
    """Return each colour's share of articles in each month and the previous one, including colours that disappeared."""
    monthly = history.withColumn(
        "month_start", truncate_to_period(col(RUN_COL), "month")
    )
    n_articles = count_distinct("product_id")
    month_window = Window.orderBy("month_start")
    month_totals = (
        monthly.groupBy("month_start")
        .agg(n_articles.alias("n_in_month"))
        .withColumn("has_previous", lag("month_start").over(month_window).isNotNull())
        .withColumn("next_month", lead("month_start").over(month_window))
    )
    color_counts = (
        monthly.dropna(subset=["color"])
        .groupBy("month_start", "color")
        .agg(n_articles.alias("n_in_color"))
    )

    # Emit each share twice: once for its own month and once as the next month's previous share.
    exploded = color_counts.join(month_totals, "month_start").withColumn(
        "is_own", explode(lit([True, False]))
    )
    is_own_month = col("is_own")
    share = col("n_in_color") / col("n_in_month")
    target_month = when(is_own_month, col("month_start")).otherwise(col("next_month"))
    return (
        exploded.filter(target_month.isNotNull())
        .groupBy(target_month.alias("month_start"), "color")
        .agg(
            F.max(when(is_own_month, col("n_in_color")).otherwise(0)).alias(
                "n_products"
            ),
            F.max(when(is_own_month, share).otherwise(0.0)).alias("share"),
            F.max(when(~is_own_month, share).when(col("has_previous"), 0.0)).alias(
                "previous_share"
            ),
        )
    )


def estimate_distinct_counts(history: DataFrame) -> DataFrame:
    """Estimate the number of distinct articles, styles and colours per month, with an ``all`` row for the total.

    Only fixed-size HyperLogLog sketches are shuffled, and the total is the union of the monthly sketches.
    """
    count_cols = {
        "n_products": "product_id",
        "n_styles": "style_id",
        "n_colors": "color",
    }
    # The sketch ignores empty strings, so append a character to every value.
    sketches = (
        hll_sketch_agg(concat(column, lit(".")), HLL_LG_CONFIG_K).alias(name)
        for name, column in count_cols.items()
    )
    by_month = history.groupBy(
        truncate_to_period(col(RUN_COL), "month").alias("month_start")
    )
    month_label = left(col("month_start").cast("string"), lit(len("yyyy-MM")))
    monthly_sketches = by_month.agg(count("*").alias("n_rows"), *sketches).select(
        month_label.alias("period"), "n_rows", *count_cols
    )
    total = monthly_sketches.agg(
        lit("all"), zeroifnull(F.sum("n_rows")), *map(hll_union_agg, count_cols)
    )
    return monthly_sketches.union(total).withColumns(
        {name: hll_sketch_estimate(name) for name in count_cols}
    )


def estimate_price_percentiles(history: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of observed prices per month and fit."""
    prices = (
        history.select(RUN_COL, "product_id", "fit", "product_price")
        .dropna(subset=["product_price"])
        .distinct()
    )
    percentiles = percentile_approx(
        "product_price", list(PRICE_PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return prices.groupBy(
        truncate_to_period(col(RUN_COL), "month").alias("month_start"), "fit"
    ).agg(
        count("*").alias("n_prices"),
        *(percentiles[i].alias(name) for i, name in enumerate(PRICE_PERCENTILES)),
    )
