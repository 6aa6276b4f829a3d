"""Test that the data jobs shuffle, sort and send to Python workers stays small relative to their input."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from shelfledger.cli import named_queries
from shelfledger.operators import reshape
from shelfledger.operators.quality import find_conflicting_fields
from shelfledger.operators.skew import best_per_key
from shelfledger.plans.raw_files import validate_raw
from shelfledger.sources import schemas
from tests import small_shop
from tests.helpers import (
    assert_same_rows,
    make_df,
    append_parquet_file,
    get_physical_plan,
)

RUN_TIMESTAMP = "2024-01-01 06:00"


def test_conflict_check_unpivots_only_articles_with_multiple_rows(spark):
    rows = [{"product_id": str(i), "color": "blue"} for i in range(50)]
    rows += [
        {"product_id": product_id, "color": color}
        for product_id in ("1", None)
        for color in ("blue", None)
    ]
    conflicts_df = find_conflicting_fields(make_df(spark, rows, schemas.HISTORY_SCHEMA))
    plan = get_physical_plan(conflicts_df)
    assert plan.index("Generate") < plan.index("LeftSemi")
    assert_same_rows(
        conflicts_df,
        [(None, "1", "color", 2, True, 3), (None, None, "color", 2, True, 2)],
    )


@contextmanager
def left_unset(spark, name: str):
    """Temporarily unset a Spark config to simulate a session created outside this package."""
    original_value = spark.conf.get(name)
    spark.conf.unset(name)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@pytest.fixture(scope="module")
def heavy_pages(spark, tmp_path_factory) -> str:
    """Write the small shop dataset plus 10 MB per core of unlinked pages with synthetic padding."""
    dataset_dir = tmp_path_factory.mktemp("heavy")
    fetches = small_shop.fetches(RUN_TIMESTAMP)
    padded_fetch = {**fetches[-1], "html": f"<!--{'x' * 400_000}-->"}
    for i in range(25 * spark.sparkContext.defaultParallelism):
        fetches.append(
            {**padded_fetch, "fetch_id": i, "url": small_shop.product_url(i)}
        )
    append_parquet_file(
        dataset_dir / "crawl_pages.parquet", fetches, schemas.FETCHES_SCHEMA
    )
    append_parquet_file(
        dataset_dir / "crawl_runs.parquet",
        [small_shop.make_run_event(RUN_TIMESTAMP)],
        schemas.RUN_EVENTS_SCHEMA,
    )
    return str(dataset_dir)


@pytest.mark.parametrize(
    "name",
    [
        "incremental_ingest",
        "color_join",
        "variant_expand",
        "variant_extract",
        "collect_details",
    ],
)
def test_html_arrow_batches_stay_within_size_limit(
    spark, heavy_pages, monkeypatch, name
):
    df_class = type(spark.range(0))
    n_oversized = spark.sparkContext.accumulator(0)
    original_map_in_arrow = df_class.mapInArrow

    def count_if_oversized(batch):
        n_oversized.add(int(batch.nbytes > 5 << 20))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    with left_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch"):
        assert named_queries()[name](spark, heavy_pages).collect()
    assert n_oversized.value == 0


def test_validation_uses_concurrent_writers_with_default_session_config(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    raw_df = make_df(
        spark,
        [
            {"product_id": product_id, "scrapy_time": RUN_TIMESTAMP}
            for product_id in ("1", None)
        ],
        schemas.RAW_SCHEMA,
    )
    with left_unset(spark, config_key):
        assert_same_rows(
            validate_raw(raw_df, str(tmp_path / "raw")).select("reasons"),
            [(["no_id"],)],
        )
    # Spark falls back to a sort-based write once it reaches the writer limit,
    # so the limit must exceed the two output partitions.
    assert len(writer_limits) == 1 and writer_limits[0] > 2


def test_keep_last_sorts_only_last_rows_per_group(spark, monkeypatch):
    sorted_row_counts = []

    def spy_best_per_key(df, keys, rank):
        sorted_row_counts.append(df.count())
        return best_per_key(df, keys, rank)

    monkeypatch.setattr(reshape, "best_per_key", spy_best_per_key)
    rows = [
        (key, number, f"note {number}")
        for key, n in (("a", 50), ("b", 20), (None, 20))
        for number in range(n)
    ]
    input_df = make_df(
        spark, rows * 2 + [("c", None, None)], "key STRING, number INT, note STRING"
    )
    expected = [
        ("a", 49, "note 49"),
        ("b", 19, "note 19"),
        (None, 19, "note 19"),
        ("c", None, None),
    ]
    assert_same_rows(reshape.keep_last(input_df, ["key"], "number"), expected)
    assert sorted_row_counts == [7]
