"""Check every report against hand-computed results on a minimal history table.

The history has four runs, with the second duplicated and some weeks that have no run. Article a1 is marked down
and returns to its original price. a2 is missing from one run and changes composition. b1 has two prices and colors
in one run and is later delisted. c1 launches late with no color, fit or composition, and initially no price.
"""

from datetime import date, datetime

import pytest

from shelfledger.queries import history, lifecycle, offer, prices, trends
from shelfledger.sources.schemas import HISTORY_SCHEMA, TILES_SCHEMA
from tests.helpers import assert_same_rows, append_parquet_file

# A Monday, the Sunday of the same week, and two later Mondays.
T1 = datetime(2025, 1, 6)
T2 = datetime(2025, 1, 12, 23)
T3 = datetime(2025, 1, 27)
T4 = datetime(2025, 3, 3)
JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)


def stored(
    run_time: datetime,
    product_id: str,
    color,
    fit,
    price,
    cotton: float,
    spandex: float = 0.0,
) -> tuple:
    return (
        product_id,
        product_id[0],
        product_id[1],
        "jeans",
        color,
        fit,
        price,
        None,
        None,
        cotton,
        0.0,
        spandex,
        0.0,
        run_time,
    )


HISTORY_ROWS = [
    stored(T1, "a1", "blue", "slim", 40.0, 98.0, 2.0),
    stored(T1, "a2", "black", "slim", 40.0, 98.0, 2.0),
    stored(T1, "b1", "blue", "loose", 10.0, 100.0),
    stored(T1, "b1", "red", "loose", 30.0, 80.0),
    *[
        stored(T2, "a1", "blue", "slim", 10.0, 98.0, 2.0),
        stored(T2, "b1", "blue", "loose", 10.0, 100.0),
    ]
    * 2,
    stored(T3, "a1", "blue", "slim", 20.0, 98.0, 2.0),
    stored(T3, "a2", "black", "slim", 30.0, 0.0),
    stored(T3, "c1", None, None, None, 0.0),
    stored(T4, "a1", "blue", "slim", 40.0, 98.0, 2.0),
    stored(T4, "a2", "black", "slim", 0.0, 100.0),
    stored(T4, "c1", None, None, 50.0, 0.0),
]
LISTING_ROWS = [
    *[("list", 0, None, "a1", "men", None, "2025-01-06 00:00")] * 2,
    ("list", 1, None, "b1", "men", None, "2025-01-06 00:00:00"),
    ("list", 2, None, "zz", "men", None, "2025-01-06 00:00"),
    ("list", 3, None, "a1", None, None, "2025-01-06 00:00"),
    ("list", 4, None, None, "men", None, "2025-01-06 00:00"),
    ("list", 0, None, "a1", "men", None, "2025-01-20 00:00"),
    ("list", 0, None, "c1", "men", None, "2025-01-27 00:00"),
]

EXPECTED = {
    offer.model_count: [(T1, 2, 3), (T2, 2, 2), (T3, 2, 3), (T4, 2, 3)],
    offer.color_variety: [(T1, 3, 2.0), (T2, 1, 1.0), (T3, 2, 1.0), (T4, 2, 1.0)],
    offer.top_colors: [
        *[
            (T1, 1, "blue", 2),
            (T1, 2, "black", 1),
            (T1, 3, "red", 1),
            (T2, 1, "blue", 2),
        ],
        *[
            (run, rank, color, 1)
            for run in (T3, T4)
            for rank, color in ((1, "black"), (2, "blue"))
        ],
    ],
    offer.material_mix: [
        *[
            (T1, "cotton", 3, 296 / 3),
            (T2, "cotton", 2, 99.0),
            (T3, "cotton", 1, 98 / 3),
            (T4, "cotton", 2, 66.0),
        ],
        *[
            (T1, "spandex", 2, 4 / 3),
            (T2, "spandex", 1, 1.0),
            (T3, "spandex", 1, 2 / 3),
            (T4, "spandex", 1, 2 / 3),
        ],
        *[
            (run, material, 0, 0.0)
            for run in (T1, T2, T3, T4)
            for material in ("polyester", "elasterell")
        ],
    ],
    offer.market_report: [
        (
            T1.date(),
            2,
            3,
            2,
            2,
            1.5,
            ["blue", "black"],
            296 / 3,
            0.0,
            4 / 3,
            0.0,
            10.0,
            20.0,
            40.0,
        ),
        (
            T3.date(),
            1,
            3,
            2,
            2,
            1.0,
            ["black", "blue"],
            98 / 3,
            0.0,
            2 / 3,
            0.0,
            20.0,
            25.0,
            30.0,
        ),
        (
            T4.date(),
            1,
            3,
            2,
            2,
            1.0,
            ["black", "blue"],
            66.0,
            0.0,
            2 / 3,
            0.0,
            0.0,
            30.0,
            50.0,
        ),
    ],
    offer.color_pairs: [("black", "blue", 1, 1.0), ("blue", "red", 1, 1.0)],
    offer.material_blends: [
        *[(T1, "cotton+spandex", 2, 2 / 3, 40.0), (T1, "cotton", 1, 1 / 3, 10.0)],
        *[(T2, "cotton+spandex", 1, 0.5, 10.0), (T2, "cotton", 1, 0.5, 10.0)],
        *[(T3, "cotton+spandex", 1, 1 / 3, 20.0), (T3, "none", 2, 2 / 3, 30.0)],
        *[
            (T4, "cotton+spandex", 1, 1 / 3, 40.0),
            (T4, "cotton", 1, 1 / 3, 0.0),
            (T4, "none", 1, 1 / 3, 50.0),
        ],
    ],
    prices.price_summary: [
        (T1, 3, 3, 10.0, 30.0, 40.0),
        (T2, 2, 1, 10.0, 10.0, 10.0),
        (T3, 3, 2, 20.0, 25.0, 30.0),
        (T4, 3, 3, 0.0, 30.0, 50.0),
    ],
    prices.price_points: [
        *[
            (T1, 10.0, 1, 1 / 3, 1 / 3),
            (T1, 40.0, 2, 2 / 3, 1.0),
            (T2, 10.0, 2, 1.0, 1.0),
        ],
        *[(T3, 20.0, 1, 0.5, 0.5), (T3, 30.0, 1, 0.5, 1.0)],
        *[
            (T4, 0.0, 1, 1 / 3, 1 / 3),
            (T4, 40.0, 1, 1 / 3, 2 / 3),
            (T4, 50.0, 1, 1 / 3, 1.0),
        ],
    ],
    prices.category_prices: [
        (T1, "men", 3, 2, 17.5, 25.0, 32.5),
        (T1, None, 1, 1, 40.0, 40.0, 40.0),
        (T3, "men", 1, 0, None, None, None),
    ],
    prices.color_price_spread: [
        (T3, "a", 2, 20.0, 30.0, "a1", "a2"),
        (T4, "a", 2, 0.0, 40.0, "a2", "a1"),
    ],
    prices.price_changes: [
        *[
            ("a1", T2, T1, 40.0, 10.0),
            ("a1", T3, T2, 10.0, 20.0),
            ("a1", T4, T3, 20.0, 40.0),
        ],
        *[("a2", T3, T1, 40.0, 30.0), ("a2", T4, T3, 30.0, 0.0)],
    ],
    prices.price_intervals: [
        *[
            ("a1", T1, T2, 40.0, 1),
            ("a1", T2, T3, 10.0, 1),
            ("a1", T3, T4, 20.0, 1),
            ("a1", T4, None, 40.0, 1),
        ],
        *[("a2", T1, T3, 40.0, 1), ("a2", T3, T4, 30.0, 1), ("a2", T4, None, 0.0, 1)],
        *[("b1", T1, None, 10.0, 2), ("c1", T4, None, 50.0, 1)],
    ],
    prices.price_index: [
        (T1, 0, 1.0, 100.0),
        (T2, 2, 0.5, 50.0),
        (T3, 1, 2.0, 100.0),
        (T4, 1, 2.0, 200.0),
    ],
    prices.markdown_episodes: [
        ("a1", T2, T4, 2, 40.0, 10.0, 0.75),
        ("a2", T3, None, 1, 40.0, 30.0, 0.25),
    ],
    trends.catalog_trend: [
        ("week", T1.date(), T2, 2, 1, 10.0),
        ("week", T3.date(), T3, 3, 2, 25.0),
        ("week", T4.date(), T4, 3, 2, 30.0),
        ("month", JANUARY, T3, 3, 2, 25.0),
        ("month", MARCH, T4, 3, 2, 30.0),
    ],
    trends.color_trends: [
        *[
            (JANUARY, "blue", 2, 0.5, None),
            (JANUARY, "black", 1, 0.25, None),
            (JANUARY, "red", 1, 0.25, None),
        ],
        *[
            (MARCH, "blue", 1, 1 / 3, 0.5),
            (MARCH, "black", 1, 1 / 3, 0.25),
            (MARCH, "red", 0, 0.0, 0.25),
        ],
    ],
    lifecycle.snapshot_diff: [
        *[(T2, "a1", T1, "changed", ["product_price"]), (T2, "a2", T1, "removed", [])],
        *[(T3, "a1", T2, "changed", ["product_price"]), (T3, "b1", T2, "removed", [])],
        *[(T3, "a2", T2, "added", []), (T3, "c1", T2, "added", [])],
        *[
            (T4, "a1", T3, "changed", ["product_price"]),
            (T4, "c1", T3, "changed", ["product_price"]),
        ],
        (T4, "a2", T3, "changed", ["product_price", "cotton"]),
    ],
    lifecycle.assortment_churn: [
        (T1, 3, 3, 0, 0, 0),
        (T2, 2, 0, 2, 0, 1),
        (T3, 3, 1, 1, 1, 1),
        (T4, 3, 0, 3, 0, 0),
    ],
    lifecycle.availability_spells: [
        *[
            ("a1", 1, T1, T4, 4, True),
            ("a2", 1, T1, T1, 1, False),
            ("a2", 2, T3, T4, 2, True),
        ],
        *[("b1", 1, T1, T2, 2, False), ("c1", 1, T3, T4, 2, True)],
    ],
    lifecycle.material_changes: [
        ("a2", T4, "cotton", T1, 98.0, 100.0),
        ("a2", T4, "spandex", T1, 2.0, 0.0),
    ],
    history.history_sql: [row for row in HISTORY_ROWS if row[-1] == T3],
}


def write_data_dir(base_dir, history_rows: list) -> str:
    append_parquet_file(
        base_dir / "catalog_history.parquet", history_rows, HISTORY_SCHEMA
    )
    append_parquet_file(base_dir / "listing_tiles.parquet", LISTING_ROWS, TILES_SCHEMA)
    return str(base_dir)


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("by-hand"), HISTORY_ROWS)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(result_of, shop_dir, query):
    assert_same_rows(result_of(query, shop_dir), EXPECTED[query])


def test_cube_distinguishes_nulls_from_subtotals(spark, tmp_path):
    rows = [
        *HISTORY_ROWS[:1],
        *HISTORY_ROWS[2:4],
        stored(T1, "c1", None, None, None, 0.0),
    ]
    expected_cells = [
        ("fit_color", "slim", "blue", 1, 1, 40.0, 40.0),
        ("fit_color", "loose", "blue", 1, 1, 10.0, 10.0),
        ("fit_color", "loose", "red", 1, 1, 30.0, 30.0),
        ("fit", "slim", None, 1, 1, 40.0, 40.0),
        ("fit", "loose", None, 1, 1, 10.0, 30.0),
        ("color", None, "blue", 2, 2, 10.0, 40.0),
        ("color", None, "red", 1, 1, 30.0, 30.0),
        *[
            (level, None, None, 1, 1, None, None)
            for level in ("fit_color", "fit", "color")
        ],
        ("total", None, None, 3, 3, 10.0, 40.0),
    ]
    assert_same_rows(
        offer.assortment_cube(spark, write_data_dir(tmp_path, rows * 2)),
        [(T1, *cell) for cell in expected_cells],
    )


def test_top_colors_returns_top_five_and_breaks_ties_by_name(spark, tmp_path):
    rows = [
        stored(T1, f"a{i}", color, None, None, 0.0)
        for i, color in enumerate("zzgfedcB")
    ]
    expected = [
        (T1, rank, color, 2 if color == "z" else 1)
        for rank, color in enumerate("zBcde", 1)
    ]
    assert_same_rows(offer.top_colors(spark, write_data_dir(tmp_path, rows)), expected)


def test_launch_survival_counts_articles_seen_on_or_after_target_date(spark, tmp_path):
    four_weeks_after_t2 = datetime(2025, 2, 9)
    runs_by_product = {
        "a1": [T1, T4],
        "b1": [T2, four_weeks_after_t2],
        "b2": [T2, T3],
        "b3": [T3, T4],
        "c1": [four_weeks_after_t2, T4],
    }
    rows = [
        stored(run, product_id, None, None, None, 0.0)
        for product_id, runs in runs_by_product.items()
        for run in runs
    ]
    assert_same_rows(
        lifecycle.launch_survival(spark, write_data_dir(tmp_path, rows)),
        [(JANUARY, 4, 3, 2, 2 / 3)],
    )
