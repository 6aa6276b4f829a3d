"""Forecast the average weekly price of each fit."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, explode, isnotnull, lit

from shelfledger.functions.times import start_of_day, truncate_to_period
from shelfledger.sources.schemas import RUN_COL


def weekly_fit_prices(history: DataFrame) -> DataFrame:
    """Return each fit's mean observed ``price`` per calendar week."""
    prices = history.filter(isnotnull("fit") & (col("product_price") > 0))
    observed = prices.select(RUN_COL, "product_id", "fit", "product_price").distinct()
    by_week = observed.groupBy(
        "fit", truncate_to_period(col(RUN_COL), "week").alias("week_start")
    )
    return by_week.agg(avg("product_price").alias("price"))


def forecast_fit_prices(
    history: DataFrame, first_monday: date, n_weeks: int = 4, smoothing: float = 0.8
) -> DataFrame:
    """Return each fit's ``forecast_price`` for ``n_weeks`` from ``first_monday``, with ``actual_price`` if known.

    Weekly means fluctuate without a persistent trend, so the forecast is their exponentially smoothed level.
    Weights decay with age in calendar weeks, and missing weeks get no weight.
    """
    if first_monday.weekday() != 0:
        raise ValueError(f"{first_monday} is not a Monday.")
    week_starts = [first_monday + timedelta(weeks=offset) for offset in range(n_weeks)]
    start = start_of_day(first_monday)
    end = start_of_day(first_monday + timedelta(weeks=n_weeks))

    age_in_weeks = (
        datediff(F.max("week_start").over(Window.partitionBy("fit")), "week_start") / 7
    )
    levels = (
        weekly_fit_prices(history.filter(col(RUN_COL) < start))
        .withColumn("weight", F.pow(lit(1 - smoothing), age_in_weeks))
        .groupBy("fit")
        .agg(
            (F.sum(col("price") * col("weight")) / F.sum("weight")).alias(
                "forecast_price"
            )
        )
    )
    actual = weekly_fit_prices(
        history.filter((col(RUN_COL) >= start) & (col(RUN_COL) < end))
    )
    return (
        levels.withColumn("week_start", explode(lit(week_starts)))
        .join(actual, ["fit", "week_start"], "left")
        .select(
            "fit", "week_start", col("price").alias("actual_price"), "forecast_price"
        )
    )
