"""Predict an article's fit from its name and materials, to impute values missing from product pages."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    floor,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    struct,
)

from shelfledger.functions.text import words
from shelfledger.operators.observations import aggregate_observations
from shelfledger.operators.skew import best_per_key, salted_join
from shelfledger.sources.schemas import MATERIALS, RUN_COL
from shelfledger.workspace import materialize

log = logging.getLogger(__name__)

# Votes are scaled to integers so that floating-point summation order cannot affect ties.
VOTE_SCALE = 10**12


def predict_fits(history: DataFrame) -> DataFrame:
    """Return each article's latest ``known_fit`` and the ``predicted_fit`` inferred from other styles.

    An article's features are the words in its name and its percentage of each material. Each feature votes for the
    most common fit among the styles that have it, weighted by the cube of that fit's share, so one discriminative
    word outweighs many weak ones. The article's own style is excluded from these counts (leave-one-out), so every
    prediction is held out. Accuracy is logged alongside the majority-class baseline.
    """
    observed = aggregate_observations(history).select(
        "product_id", RUN_COL, "style_id", "fit", "product_name", *MATERIALS
    )
    latest = best_per_key(observed, ["product_id"], struct(isnotnull("fit"), RUN_COL))
    # Every article gets the empty-string feature, which votes for the most common fit as a fallback.
    material_features = array(
        lit(""), *(concat(lit(f"{name}_"), F.round(name)) for name in MATERIALS)
    )
    examples = latest.select(
        "product_id",
        "style_id",
        col("fit").alias("known_fit"),
        concat(words(col("product_name")), material_features).alias("clues"),
    ).transform(materialize, "examples")

    features = examples.select(
        "product_id", "style_id", "known_fit", explode("clues").alias("clue")
    )
    top_fits = (
        salted_join(
            features,
            _compute_feature_votes(features),
            ["style_id", "clue"],
            ["product_id"],
        )
        .groupBy("product_id", "fit")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("product_id")
        .agg(F.min(struct(-col("votes"), "fit"))["fit"].alias("predicted_fit"))
    )
    predictions = materialize(
        examples.select("product_id", "known_fit").join(top_fits, "product_id", "left"),
        "fits",
    )
    _log_accuracy(predictions)
    return predictions


def find_candidate_fits(features: DataFrame) -> DataFrame:
    """For each style and feature, return the fits that could rank first without that style, with their ``share``.

    Excluding a style only lowers the counts of its own fits, so a style with k fits needs at most the top k + 1
    candidates, however many fits exist. The ``share`` is also computed without the style.
    """
    style_fits = features.select(
        "style_id", "clue", col("known_fit").alias("fit")
    ).distinct()
    # Lists and window partitions stay small, as each holds at most one entry per fit.
    own_fits = style_fits.groupBy("style_id", "clue").agg(
        collect_list("fit").alias("own_fits")
    )
    by_feature = Window.partitionBy("clue")
    counts = (
        style_fits.dropna()
        .groupBy("clue", "fit")
        .agg(count("*").alias("n_with_fit"))
        .withColumn("n_with_clue", F.sum("n_with_fit").over(by_feature))
        .withColumn(
            "rank", row_number().over(by_feature.orderBy(desc("n_with_fit"), "fit"))
        )
    )
    candidate_ranks = own_fits.withColumn(
        "rank", explode(sequence(lit(1), size("own_fits") + 1))
    )
    n_other_styles = col("n_with_fit") - array_contains("own_fits", col("fit")).cast(
        "int"
    )
    share = n_other_styles / (col("n_with_clue") - size("own_fits") + 1)
    candidates = salted_join(
        materialize(candidate_ranks, "clues"), counts, ["clue", "rank"], ["style_id"]
    )
    return candidates.filter(n_other_styles > 0).select(
        "style_id", "clue", "fit", share.alias("share")
    )


def _compute_feature_votes(features: DataFrame) -> DataFrame:
    best = F.min(struct((-col("share")).alias("lack"), "fit"))
    votes = floor(VOTE_SCALE * F.pow(-best["lack"], 3))
    return (
        find_candidate_fits(features)
        .groupBy("style_id", "clue")
        .agg(best["fit"].alias("fit"), votes.alias("votes"))
    )


def _log_accuracy(predictions: DataFrame) -> None:
    by_fit = predictions.dropna(subset=["known_fit"]).groupBy("known_fit")
    counts = by_fit.agg(
        count("*").alias("n"),
        count_if(equal_null("known_fit", "predicted_fit")).alias("right"),
    )
    n_known, n_correct, n_majority = counts.agg(
        F.sum("n"), F.sum("right"), F.max("n")
    ).first()
    if n_known:
        log.info(
            "Fits: held-out accuracy %.3f on %d articles; the commonest fit gives %.3f",
            n_correct / n_known,
            n_known,
            n_majority / n_known,
        )
