"""Regression models that estimate an article's log price from its features."""

import logging
from datetime import date

import numpy as np
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    transform,
    unix_micros,
    when,
)

from shelfledger.functions.text import words
from shelfledger.functions.times import start_of_day
from shelfledger.operators.observations import aggregate_observations
from shelfledger.operators.skew import best_per_key
from shelfledger.sources.schemas import MATERIALS, RUN_COL
from shelfledger.workspace import materialize

log = logging.getLogger(__name__)

# Hash buckets per distinct term, chosen to keep collisions rare. The model size is capped at 32 MB.
COEFFICIENTS_PER_TERM = 64
MAX_COEFFICIENTS = 1 << 22
# Ridge penalty as an equivalent number of examples, so regularization weakens as the history grows.
PRIOR_EXAMPLES = 20.0
# Log-price residuals above this indicate a misparsed price or a markdown and are downweighted in the second fit.
HUBER_THRESHOLD = 0.1


def predict_launch_prices(history: DataFrame, cutoff: date) -> DataFrame:
    """Train on articles launched before ``cutoff`` and predict the launch price of the remaining articles.

    The model is a ridge regression on the name and colour tokens, the fit and the materials. Its
    error on the held-out launches is logged alongside that of a median-price baseline.
    """
    first_priced_df = best_per_key(
        _get_priced_rows(history), ["product_id"], -unix_micros(RUN_COL)
    )
    launches = first_priced_df.select(
        "product_id",
        "product_price",
        F.log("product_price").alias("label"),
        (col(RUN_COL) < start_of_day(cutoff)).alias("is_known"),
        concat(
            _prefix_features("name", words(col("product_name"))),
            _prefix_features("color", words(col("color"))),
            _prefix_features("fit", array("fit")),
        ).alias("terms"),
        *MATERIALS,
    ).transform(materialize, "launches")

    train_df = launches.filter("is_known")
    n_train, min_label, median_label, max_label = train_df.agg(
        count("*"), F.min("label"), percentile_approx("label", 0.5), F.max("label")
    ).first()
    if not n_train:
        log.warning("No launch before %s to learn prices from", cutoff)
        return _select_price_predictions(train_df, col("label"))

    (n_terms,) = (
        train_df.select(explode("terms").alias("term"))
        .agg(approx_count_distinct("term"))
        .first()
    )
    n_coefficients = min(COEFFICIENTS_PER_TERM * n_terms, MAX_COEFFICIENTS)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="words", numFeatures=n_coefficients
    )
    assembler = VectorAssembler(inputCols=["words", *MATERIALS], outputCol="features")
    examples = assembler.transform(hashing_tf.transform(launches))
    regression = LinearRegression(
        solver="l-bfgs", regParam=PRIOR_EXAMPLES / n_train, tol=1e-4
    )
    initial_model = regression.fit(examples.filter("is_known"))
    abs_error = F.abs(col("label") - col("prediction"))
    weight = HUBER_THRESHOLD / greatest(abs_error, lit(HUBER_THRESHOLD))
    weighted_df = initial_model.transform(examples.filter("is_known")).select(
        "features", "label", weight.alias("weight")
    )
    model = regression.setWeightCol("weight").fit(weighted_df)

    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    test_df = model.transform(examples.filter(~col("is_known"))).withColumn(
        "prediction", clipped_prediction
    )
    n_test, model_mae, baseline_mae = test_df.agg(
        count("*"), avg(abs_error), avg(F.abs(col("label") - median_label))
    ).first()
    if n_test:
        log.info(
            "Launch prices: mean absolute log error %.4f on %d held-out articles; the median price gives %.4f",
            model_mae,
            n_test,
            baseline_mae,
        )
    return _select_price_predictions(test_df, col("prediction"))


def fit_price_coefficients(history: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate the effect of each material percentage point and each fit on an article's latest log price.

    This is a closed-form ridge regression with an unpenalized intercept. Each article has a single fit, so
    the fit coefficients can be eliminated from the normal equations using per-fit sums. That leaves five
    unknowns regardless of the number of fits, and each fit's coefficient is recovered by back-substitution.
    """
    examples = best_per_key(
        _get_priced_rows(history).drop("product_name", "color"),
        ["product_id"],
        col(RUN_COL),
    )
    shared_terms = ["intercept", *MATERIALS]
    variables = [lit(1.0), *map(col, MATERIALS), F.log("product_price")]
    indices = [(i, j) for i in range(len(shared_terms)) for j in range(len(variables))]
    cross_products = (
        F.sum(variables[i] * variables[j]).alias(f"sum_{i}_{j}") for i, j in indices
    )
    fit_stats = materialize(examples.groupBy("fit").agg(*cross_products), "fits")

    # The first variable is the constant 1, so row 0 of the cross products holds the count, then the plain sums.
    sums = [col(f"sum_0_{j}") for j in range(len(variables))]
    shrinkage = when(isnotnull("fit"), 1 / (sums[0] + penalty)).otherwise(0.0)
    reduced_sums = (
        F.sum(col(f"sum_{i}_{j}") - sums[i] * sums[j] * shrinkage) for i, j in indices
    )
    n_examples, *entries = fit_stats.agg(F.sum(sums[0]), *reduced_sums).first()
    if not n_examples:
        return history.sparkSession.createDataFrame(
            [], "term STRING, coefficient DOUBLE, n_examples BIGINT"
        )

    augmented_matrix = np.reshape(entries, (len(shared_terms), len(variables)))
    penalty_matrix = np.diag([0.0, *[penalty] * len(MATERIALS)])
    shared_coefs = np.linalg.solve(
        augmented_matrix[:, :-1] + penalty_matrix, augmented_matrix[:, -1]
    ).tolist()
    residual_sum = sums[-1] - sum(
        coefficient * total for coefficient, total in zip(shared_coefs, sums)
    )
    fit_df = fit_stats.dropna(subset=["fit"]).select(
        concat(lit("fit="), "fit"), residual_sum * shrinkage
    )
    shared_df = history.sparkSession.range(1).select(
        inline(arrays_zip(lit(shared_terms), lit(shared_coefs)))
    )
    coefficients_df = shared_df.union(fit_df).toDF("term", "coefficient")
    return coefficients_df.withColumn("n_examples", lit(n_examples).cast("long"))


def _get_priced_rows(history: DataFrame) -> DataFrame:
    priced_df = aggregate_observations(history).filter(col("product_price") > 0)
    return priced_df.select(
        "product_id",
        RUN_COL,
        "product_price",
        "product_name",
        "color",
        "fit",
        *MATERIALS,
    )


def _prefix_features(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat_ws("=", lit(prefix), value))


def _select_price_predictions(launches: DataFrame, log_price: Column) -> DataFrame:
    return launches.select(
        "product_id",
        col("product_price").alias("actual_price"),
        exp(log_price).alias("predicted_price"),
    )
