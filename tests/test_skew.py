"""Check that plans for hot keys and large join inputs spread work across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from shelfledger.analytics.offer import pair_colors
from shelfledger.operators import skew
from shelfledger.operators.listings import join_style_details, listing_price_gaps
from shelfledger.queries import cleaning, offer, quality
from shelfledger.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("no_auto_broadcast")


@pytest.fixture
def many(spark):
    keys = ["hot"] * 1_000 + [None] * 300 + [f"key{i % 500}" for i in range(1_700)]
    return make_df(
        spark, [(key, row_id) for row_id, key in enumerate(keys)], "key STRING, row INT"
    )


@pytest.fixture
def few(spark):
    return make_df(
        spark,
        [("hot", 1), ("hot", 2), ("key7", 3), (None, 4), ("absent", 5)],
        "key STRING, value INT",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(many, few, how):
    assert_same_rows(
        skew.salted_join(many, few, ["key"], ["row"], how, 100),
        many.join(few, "key", how),
    )


def test_only_hot_keys_are_salted_and_replicated(many, few):
    salted_df, replicated_df = skew.add_salt(
        many, few, skew.hot_keys(many, ["key"], 100), ["row"]
    )
    assert (
        salted_df.dropna()
        .groupBy("key", skew.SALT_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
    assert replicated_df.count() == 2 * 10 + 3


def test_all_hot_keys_are_salted_when_over_broadcast_limit(many, few, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    assert skew.hot_keys(many, ["key"], 2).count() == 501
    joined_df = skew.salted_join(many, few, ["key"], ["row"], "left", 2)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, many.join(few, "key", "left"))


def test_salted_join_rejects_join_type_that_duplicates_replicated_rows(many, few):
    with pytest.raises(ValueError):
        skew.salted_join(many, few, ["key"], ["row"], "full")


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(5, True), (4, False)])
def test_broadcasts_only_within_row_limit(many, few, max_rows, is_broadcast):
    joined_df = many.join(skew.broadcast_if_small(few, max_rows), "key")
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, many.join(few, "key"))


@pytest.mark.parametrize("max_values", [2, 3])
def test_restrict_to_matches_semi_join_on_filter_and_join_paths(many, few, max_values):
    assert_same_rows(
        skew.restrict_to(many, few.select("key"), max_values),
        many.join(few, "key", "left_semi"),
    )


def test_repeat_rows_produces_exact_counts(spark):
    counts = [("once", 1), ("a chunk", 10), (None, 11), ("many", 1_234)]
    repeated_df = skew.repeat_rows(
        make_df(spark, counts, "key STRING, copies BIGINT"),
        "copies",
        copies_per_chunk=10,
    )
    assert collect_sorted_rows(
        repeated_df.groupBy("key").count()
    ) == collect_sorted_rows(counts)


@pytest.mark.parametrize(
    ("operator", "tables", "limit", "sql"),
    [
        (
            join_style_details,
            ["listing_tiles", "raw_details"],
            {"tiles_per_task": 1},
            cleaning.LISTING_STYLE_JOIN_SQL,
        ),
        (
            listing_price_gaps,
            ["listing_tiles", "catalog_history"],
            {"rows_per_task": 2},
            quality.LISTING_PRICE_CHECK_SQL,
        ),
        (
            pair_colors,
            ["catalog_history"],
            {"colors_per_task": 2},
            offer.COLOR_PAIRS_SQL,
        ),
    ],
    ids=["style_join", "price_gaps", "color_pairs"],
)
def test_operators_match_reference_sql_with_hot_keys(
    spark, odd_dir, operator, tables, limit, sql
):
    result_df = operator(
        *(read_table(spark, odd_dir, name) for name in tables), **limit
    )
    assert "BroadcastHashJoin" in get_physical_plan(result_df)
    assert_same_rows(result_df, run_duckdb_query(odd_dir, sql))
