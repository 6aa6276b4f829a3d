"""Evaluate models on held-out data and check for leakage: changing only that data must not change predictions."""

import logging
import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfledger.functions.times import start_of_day
from shelfledger.models.delisting import predict_delisting_risk
from shelfledger.models.fit import find_candidate_fits, predict_fits
from shelfledger.models.forecast import forecast_fit_prices
from shelfledger.models.pricing import predict_launch_prices
from shelfledger.models.segments import cluster_articles
from shelfledger.queries import models
from shelfledger.sources.schemas import HISTORY_SCHEMA, MATERIALS
from shelfledger.sources.tables import read_table
from tests.helpers import assert_same_rows, run_duckdb_query, make_df, collect_records

pytestmark = pytest.mark.usefixtures("model_log")


@pytest.fixture
def model_log(caplog):
    caplog.set_level(logging.INFO, "shelfledger.models")


@pytest.fixture
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "catalog_history")


def load_priced_observations(data_dir: str):
    return run_duckdb_query(data_dir, models.PRICED_OBSERVATIONS_SQL).to_pandas()


def make_observation(product_id: str, day: str, **overrides) -> dict:
    base_fields = {
        "product_id": product_id,
        "style_id": product_id[0],
        "scrapy_time": datetime.fromisoformat(day),
    }
    return {
        **dict.fromkeys(MATERIALS, 0.0),
        "product_price": 20.0,
        **base_fields,
        **overrides,
    }


def with_prices_tripled_from(history_df, start_date: date):
    factor = when(col("scrapy_time") >= start_of_day(start_date), 3).otherwise(1)
    return history_df.withColumn("product_price", col("product_price") * factor)


def test_launch_price_model_beats_median_baseline_without_leakage(
    spark, sample_dir, history, caplog
):
    launches_pdf = load_priced_observations(sample_dir).drop_duplicates("product_id")
    train_pdf = launches_pdf[launches_pdf.scrapy_time < "2025-03-01"]
    test_pdf = launches_pdf[launches_pdf.scrapy_time >= "2025-03-01"]
    result_df = models.price_model(spark, sample_dir)
    assert_same_rows(
        result_df.drop("predicted_price"),
        list(zip(test_pdf.product_id, test_pdf.product_price)),
    )

    result_pdf = result_df.toPandas()
    log_mae = np.log(result_pdf.predicted_price / result_pdf.actual_price).abs().mean()
    assert (
        log_mae
        <= 0.75
        * np.log(train_pdf.product_price.median() / result_pdf.actual_price)
        .abs()
        .mean()
    )
    assert f"{log_mae:.4f}" in caplog.text

    perturbed_df = predict_launch_prices(
        with_prices_tripled_from(history, date(2025, 3, 1)), date(2025, 3, 1)
    )
    assert_same_rows(perturbed_df.drop("actual_price"), result_df.drop("actual_price"))


def test_launch_price_model_handles_unseen_features_with_one_training_row(spark):
    rows = [
        make_observation("a1", "2025-01-01"),
        make_observation("b1", "2025-03-01", fit="new", cotton=1e6, product_price=5.0),
    ]
    assert_same_rows(
        predict_launch_prices(make_df(spark, rows, HISTORY_SCHEMA), date(2025, 3, 1)),
        [("b1", 5.0, 20.0)],
    )


def test_launch_price_model_learns_high_cardinality_product_names(spark):
    prices = np.exp(np.random.default_rng(0).uniform(2, 5, 4_000)).tolist()
    rows = [
        make_observation(
            f"{day}-{i}", day, product_name=f"name{i}", product_price=price
        )
        for i, price in enumerate(prices)
        for day in ("2025-01-01", "2025-03-01")
    ]
    result_pdf = predict_launch_prices(
        make_df(spark, rows, HISTORY_SCHEMA), date(2025, 3, 1)
    ).toPandas()
    log_mae = np.log(result_pdf.predicted_price / result_pdf.actual_price).abs().mean()
    assert (
        len(result_pdf) == len(prices)
        and log_mae
        < 0.05 * np.log(np.median(prices) / result_pdf.actual_price).abs().mean()
    )


def test_price_coefficients_match_exact_ridge_solution(spark, data_dir):
    train_pdf = load_priced_observations(data_dir).drop_duplicates(
        "product_id", keep="last"
    )
    terms = {
        "intercept": np.ones(len(train_pdf)),
        **{material: train_pdf[material] for material in MATERIALS},
    }
    terms |= {f"fit={fit}": train_pdf.fit == fit for fit in train_pdf.fit.dropna()}
    design_matrix = np.vstack(
        [np.column_stack(list(terms.values())), np.eye(len(terms))[1:]]
    )
    targets = np.concatenate(
        [np.log(train_pdf.product_price), np.zeros(len(terms) - 1)]
    )
    coefficients = np.linalg.lstsq(design_matrix, targets)[0].tolist()
    expected = [
        (term, coefficient, len(train_pdf))
        for term, coefficient in zip(terms, coefficients)
    ]
    assert_same_rows(models.price_drivers(spark, data_dir), expected)


def test_fit_imputation_halves_majority_class_baseline_error(
    spark, sample_dir, history, caplog
):
    rows = collect_records(models.fit_imputation(spark, sample_dir))
    labeled_rows = [row for row in rows if row["known_fit"] is not None]
    fit_counts = Counter(row["known_fit"] for row in labeled_rows)
    assert len(rows) == history.select("product_id").distinct().count()
    assert {row["predicted_fit"] for row in rows} <= fit_counts.keys()
    assert (
        sum(row["known_fit"] != row["predicted_fit"] for row in labeled_rows)
        <= (len(labeled_rows) - max(fit_counts.values())) / 2
    )
    assert "held-out accuracy" in caplog.text


def test_fit_prediction_excludes_labels_from_same_style(spark):
    rows = [
        make_observation("a1", "2025-01-01", product_name="slim_jeans", fit="slim"),
        make_observation("a1", "2025-02-01", product_name="slim_jeans"),
        make_observation("a2", "2025-01-01", product_name="slim_jeans", fit="slim"),
        make_observation("b1", "2025-01-01", cotton=50.0),
    ]
    assert_same_rows(
        predict_fits(make_df(spark, rows, HISTORY_SCHEMA)),
        [("a1", "slim", None), ("a2", "slim", None), ("b1", None, "slim")],
    )
    rows[-1]["fit"] = "loose"
    assert_same_rows(
        predict_fits(make_df(spark, rows, HISTORY_SCHEMA)),
        [("a1", "slim", "loose"), ("a2", "slim", "loose"), ("b1", "loose", "slim")],
    )


def test_feature_shared_by_all_fits_adds_two_candidates_per_style(spark):
    rows = [
        (str(style), f"fit{style % 500}", feature)
        for style in range(2_000)
        for feature in ("jeans", f"w{style % 500}")
    ]
    candidates_df = find_candidate_fits(
        make_df(spark, rows, "style_id STRING, known_fit STRING, clue STRING")
    )
    assert candidates_df.count() == 3 * 2_000


def test_delisting_risk_ranks_withdrawn_articles_higher_without_leakage(
    spark, sample_dir, history, caplog
):
    result_df = models.delisting_risk(spark, sample_dir)
    assert_same_rows(
        result_df.drop("risk"), run_duckdb_query(sample_dir, models.WITHDRAWALS_SQL)
    )

    result_pdf = result_df.toPandas()
    pairwise_diffs = np.subtract.outer(
        result_pdf.risk[result_pdf.withdrawn].to_numpy(),
        result_pdf.risk[~result_pdf.withdrawn].to_numpy(),
    )
    assert result_pdf.risk.between(0, 1).all()
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.65
    assert "area under the ROC curve" in caplog.text

    cutoff = date(2025, 4, 22)
    pre_cutoff_result_df = predict_delisting_risk(
        history.where(col("scrapy_time") < start_of_day(cutoff)),
        cutoff,
        date(2025, 5, 19),
    )
    assert_same_rows(
        pre_cutoff_result_df.drop("withdrawn"), result_df.drop("withdrawn")
    )


def test_delisting_risk_defaults_to_half_without_training_labels(spark):
    rows = [make_observation("a1", "2025-04-21", product_price=None)]
    result_df = predict_delisting_risk(
        make_df(spark, rows, HISTORY_SCHEMA), date(2025, 4, 22), date(2025, 5, 19)
    )
    assert_same_rows(result_df, [("a1", True, 0.5)])


def test_segments_are_compact_and_converged(spark, data_dir):
    priced_pdf = load_priced_observations(data_dir)
    latest_pdf = (
        priced_pdf[priced_pdf.scrapy_time == priced_pdf.scrapy_time.max()]
        .set_index("product_id")
        .sort_index()
    )
    features = latest_pdf[list(MATERIALS)].assign(
        log_price=np.log(latest_pdf.product_price)
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    result_pdf = (
        models.assortment_segments(spark, data_dir)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    assert (
        list(result_pdf.index) == list(latest_pdf.index)
        and result_pdf.segment.between(0, 7).all()
    )

    centroids = features.groupby(result_pdf.segment).mean()
    assigned_distances = np.linalg.norm(
        features.to_numpy() - centroids.loc[result_pdf.segment].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert result_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (features.to_numpy() ** 2).sum() / 2


def test_clustering_warns_when_step_limit_is_reached(history, caplog):
    cluster_articles(history, max_steps=1)
    assert "may not have settled" in caplog.text


def test_identical_articles_form_one_segment(spark):
    rows = [
        make_observation(product_id, "2025-01-01", product_price=19.99)
        for product_id in ("a1", "a2", "b1")
    ]
    assert_same_rows(
        cluster_articles(make_df(spark, rows, HISTORY_SCHEMA)),
        [(row["product_id"], 0, 0.0) for row in rows],
    )


def test_forecast_is_comparable_to_naive_baseline_without_leakage(
    spark, sample_dir, history
):
    weekly_rows = collect_records(
        run_duckdb_query(sample_dir, models.WEEKLY_FIT_PRICES_SQL)
    )
    forecast_start = date(2025, 4, 28)
    weekly_prices = {(row["fit"], row["week"]): row["price"] for row in weekly_rows}
    last_price_by_fit = {
        fit: price
        for (fit, week), price in weekly_prices.items()
        if week < forecast_start
    }
    result_df = models.price_forecast(spark, sample_dir)
    result_pdf = result_df.toPandas()
    assert Counter(result_pdf.fit) == dict.fromkeys(last_price_by_fit, 4)
    observed_prices = [
        weekly_prices.get(key, math.nan)
        for key in zip(result_pdf.fit, result_pdf.week_start)
    ]
    assert list(result_pdf.actual_price) == pytest.approx(observed_prices, nan_ok=True)

    naive_mae = (
        (result_pdf.fit.map(last_price_by_fit) - result_pdf.actual_price).abs().mean()
    )
    forecast_mae = (result_pdf.forecast_price - result_pdf.actual_price).abs().mean()
    assert forecast_mae <= 1.25 * naive_mae + 0.03 * result_pdf.actual_price.mean()
    perturbed_df = forecast_fit_prices(
        with_prices_tripled_from(history, forecast_start), forecast_start
    )
    assert_same_rows(perturbed_df.drop("actual_price"), result_df.drop("actual_price"))


def test_forecast_carries_forward_last_price_for_stale_fit(spark):
    history_df = make_df(
        spark, [make_observation("a1", "2001-01-01", fit="flared")], HISTORY_SCHEMA
    )
    forecast_df = forecast_fit_prices(history_df, date(2025, 4, 28), n_weeks=1)
    assert_same_rows(forecast_df, [("flared", date(2025, 4, 28), None, 20.0)])


@pytest.mark.parametrize(
    "query", [models.fit_imputation, models.delisting_risk, models.price_forecast]
)
def test_edge_case_predictions_are_not_null_or_nan(spark, odd_dir, query):
    predictions = [row[-1] for row in query(spark, odd_dir).collect()]
    assert predictions and all(
        value is not None and value == value for value in predictions
    )
