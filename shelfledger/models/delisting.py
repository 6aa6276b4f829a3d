"""Predict which articles the shop is about to delist."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    isnull,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfledger.functions.times import to_utc_date, start_of_day
from shelfledger.operators.observations import article_time_window
from shelfledger.operators.runs import build_run_calendar
from shelfledger.operators.skew import broadcast_if_small
from shelfledger.sources.schemas import RUN_COL
from shelfledger.workspace import materialize

log = logging.getLogger(__name__)

# Bucket boundaries for an article's state: markdown depth and days listed.
MARKDOWN_THRESHOLDS = (0.05, 0.15, 0.25, 0.35, 0.45, 0.55, 0.8)
AGE_THRESHOLDS = (28, 84, 168)
RIDGE_PENALTY = 0.001


def predict_delisting_risk(
    history: DataFrame, cutoff: date, horizon_end: date
) -> DataFrame:
    """Predict the ``risk`` of being delisted by ``horizon_end`` for each article in the last run before ``cutoff``.

    A logistic regression is trained on every earlier observation whose outcome over the same horizon was known
    before the cutoff. Observations are pre-aggregated by state, so training is cheap for any size of history.
    Later rows are only used to derive ``withdrawn``, against which the held-out ROC AUC is logged.
    """
    observations = _build_labeled_observations(
        history.filter(col(RUN_COL) < start_of_day(cutoff)), horizon_end
    )
    # Keep the product id only on observations to be scored, so that the rest aggregate into a few counts.
    current_id = when(col("is_current"), col("product_id")).alias("product_id")
    counts = materialize(
        observations.groupBy(current_id, "state", "label").count(), "sightings"
    )
    training_data = materialize(
        counts.dropna(subset=["label"]).orderBy("state", "label"), "lessons"
    )
    scored = _fit_and_score(counts.dropna(subset=["product_id"]), training_data)

    still_listed = (
        history.filter(col(RUN_COL) >= start_of_day(horizon_end))
        .select("product_id")
        .distinct()
    )
    outcomes = scored.join(
        still_listed.withColumn("remains", lit(True)), "product_id", "left"
    )
    risks = materialize(
        outcomes.select("product_id", isnull("remains").alias("withdrawn"), "risk"),
        "risks",
    )
    if risks.select("withdrawn").distinct().count() == 2:
        labelled = risks.withColumn("label", col("withdrawn").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        log.info(
            "Withdrawals: held-out area under the ROC curve %.3f; chance gives 0.5", auc
        )
    return risks


def _build_labeled_observations(history: DataFrame, horizon_end: date) -> DataFrame:
    """Return each article's ``state`` at each run, with a delisting ``label`` where the outcome is already known."""
    to_current = article_time_window().rowsBetween(Window.unboundedPreceding, 0)
    lifetime = article_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_date = to_utc_date(col(RUN_COL))
    as_of_date = col("today")
    markdown = zeroifnull(
        1
        - last("price", ignorenulls=True).over(to_current)
        / F.max("price").over(to_current)
    )
    age = datediff(run_date, F.min(run_date).over(to_current))
    has_paused = col("run_no") - F.min("run_no").over(to_current) >= count("*").over(
        to_current
    )
    state = struct(
        _bucketize(col("markdown"), MARKDOWN_THRESHOLDS).alias("markdown"),
        _bucketize(col("age"), AGE_THRESHOLDS).alias("age"),
        "has_paused",
    )
    label_date = date_add(run_date, datediff(lit(horizon_end), as_of_date))
    return (
        history.groupBy("product_id", RUN_COL)
        .agg(F.min(when(col("product_price") > 0, col("product_price"))).alias("price"))
        .join(broadcast_if_small(build_run_calendar(history)), RUN_COL)
        .withColumns(
            {
                "markdown": markdown,
                "age": age,
                "has_paused": has_paused,
                "last_day": F.max(run_date).over(lifetime),
            }
        )
        .withColumn("today", to_utc_date(history.select(F.max(RUN_COL)).scalar()))
        .select(
            "product_id",
            state.alias("state"),
            isnull("next_time").alias("is_current"),
            when(
                label_date <= as_of_date, (col("last_day") < label_date).cast("double")
            ).alias("label"),
        )
    )


def _bucketize(value: Column, thresholds: tuple) -> Column:
    return sum((value >= threshold).cast("int") for threshold in thresholds)


def _fit_and_score(current: DataFrame, training_data: DataFrame) -> DataFrame:
    n_examples, n_delisted = (
        training_data.agg(F.sum("count"), F.sum(col("count") * col("label")))
        .fillna(0)
        .first()
    )
    if not 0 < n_delisted < n_examples:
        return current.withColumn("risk", lit((n_delisted + 1) / (n_examples + 2)))
    indicators = [
        *(col("state.markdown") > bucket for bucket in range(len(MARKDOWN_THRESHOLDS))),
        *(col("state.age") > bucket for bucket in range(len(AGE_THRESHOLDS))),
        col("state.has_paused"),
    ]
    features = array_to_vector(array(*indicators).cast("array<double>"))
    regression = LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY)
    model = regression.fit(training_data.withColumn("features", features))
    scored = model.transform(current.withColumn("features", features))
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])
