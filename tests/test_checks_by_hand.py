"""The checks on crawls and loads and the reshaping steps, on rows worked out by hand."""

from datetime import datetime

import pytest

from shelfledger.queries import cleaning, crawl, extraction, quality, steps
from shelfledger.sources.tables import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, append_parquet_file

RUN_TIMESTAMPS = [f"2025-01-0{day} 06:00" for day in range(1, 6)]
TIMES = [datetime.fromisoformat(stamp) for stamp in RUN_TIMESTAMPS]
S1, S2, S3 = RUN_TIMESTAMPS[:3]
T1, T2, T3, T4, T5 = TIMES


@pytest.fixture
def run(spark, tmp_path):
    def run_on(query, **tables):
        for name, rows in tables.items():
            append_parquet_file(
                tmp_path / query.__name__ / f"{name}.parquet", rows, TABLE_SCHEMAS[name]
            )
        return query(spark, str(tmp_path / query.__name__))

    return run_on


def make_price_row(time: datetime, article: str, price: float | None, **values) -> dict:
    return {
        "scrapy_time": time,
        "product_id": article,
        "style_id": article[0],
        "product_price": price,
        **values,
    }


def tile(stamp: str, pos: int, article: str | None, price: str | None = None) -> dict:
    return {
        "scrapy_time": stamp,
        "url": "list",
        "pos": pos,
        "product_id": article,
        "product_price": price,
    }


def make_raw_rows(*rows: dict) -> list[dict]:
    return [
        {"row_id": number, "scrapy_time": S1, **row} for number, row in enumerate(rows)
    ]


def test_the_misread_price_is_flagged_even_if_it_is_the_commonest(run):
    rows = [
        make_price_row(time, article, 30.0, fit="slim")
        for time in TIMES
        for article in ("p1", "q1", "r1")
    ]
    rows += [
        make_price_row(time, "a1", 24.99 if time == T5 else 0.99, fit="slim")
        for time in TIMES
    ]
    rows += [
        make_price_row(T1, "b1", price) for price in (-20.0, 0.0, 24.99, 24.99, None)
    ]
    rows += [
        make_price_row(T2, "c1", 0.99, fit="wide"),
        make_price_row(T2, "d1", 979.99),
        make_price_row(T3, "p2", 1249.99, fit="slim"),
    ]
    assert_same_rows(
        run(quality.price_outliers, catalog_history=rows),
        [
            *[(time, "a1", 0.99, 24.99, "too_low") for time in TIMES[:4]],
            *[(T1, "b1", price, 24.99, "not_positive") for price in (-20.0, 0.0)],
            (T2, "c1", 0.99, 30.0, "too_low"),
            (T3, "p2", 1249.99, 30.0, "too_high"),
        ],
    )


def test_fetch_report(run):
    fetches = [
        *[(1, "a", "page", S1, 200, T1)] * 2,
        (2, "a", "page", S1, 200, T2),
        (3, "b", "blocked", S1, 403, T3),
        (4, "b", None, S1, 200, T3),
        (5, "b", "page", S2, None, T4),
    ]
    expected = [(S1, 4, 2, 2, 1, 1, T1, T3), (S2, 1, 0, 1, 1, 0, T4, T4)]
    assert_same_rows(run(quality.fetch_report, crawl_pages=fetches), expected)


def test_conflicts_are_between_cleaned_values(run):
    rows = make_raw_rows(
        {"product_id": "a", "color": "Dark Blue", "product_price": "$10"},
        {"product_id": "a", "color": "dark/blue", "product_price": "10.0"},
        {"product_id": "a", "color": "dark blue", "product_price": "$12"},
        {"product_id": "a", "color": None, "product_price": "$12"},
        {"product_id": "a", "color": "red", "scrapy_time": S2},
    )
    expected = [(T1, "a", "color", 2, True, 3), (T1, "a", "product_price", 2, False, 3)]
    assert_same_rows(run(quality.article_conflicts, raw_details=rows), expected)


def test_load_audit(run):
    rows = [make_price_row(T1, "a1", 1.0, color="red"), make_price_row(T1, "a1", None)]
    rows += [make_price_row(time, "a1", 1.0) for time in (T2, T4)] * 2
    notices = [
        *[(stamp, "finished", T5) for stamp in (S1, f"{S1}:00", S2, S3, "2025-01")],
        (RUN_TIMESTAMPS[3], "aborted", T5),
    ]
    assert_same_rows(
        run(quality.history_load_audit, catalog_history=rows, crawl_runs=notices),
        [
            (T1, 2, 2, 1, 1, 1, 2, "stored"),
            (T2, 2, 1, 1, 0, 2, 2, "repeated"),
            (T3, 0, 0, 0, 0, 0, 0, "missing"),
            (T4, 2, 1, 1, 0, 2, 2, "unannounced"),
        ],
    )


def test_listing_prices_meet_the_latest_stored_price_and_never_a_later_one(run):
    rows = [
        make_price_row(T2, "a1", 20.0),
        make_price_row(T2, "a1", 25.0),
        make_price_row(T3, "a1", None),
        make_price_row(T4, "a1", 1249.5),
    ]
    prices = {S1: ["$5"], S2: ["$20.00", "€ 25", "free"], S3: ["$1,249.50", "$20.004"]}
    tiles = [
        tile(stamp, pos, "a1", price)
        for stamp in prices
        for pos, price in enumerate(prices[stamp])
    ]
    assert_same_rows(
        run(quality.listing_price_check, catalog_history=rows, listing_tiles=tiles * 2),
        [
            (T2, "list", 1, "a1", 25.0, T2, 20.0),
            (T3, "list", 0, "a1", 1249.5, T2, 20.0),
        ],
    )


BLOCKS = [
    *[
        (
            "p",
            0,
            "Composition",
            ["Shell: Cotton 98.5%, Wool", "Lining: 40% COTTON, cotton 60%"],
            S1,
        )
    ]
    * 2,
    ("p", 1, "Composition", ["Silk 100%"], S1),
    ("p", 2, "Art. No.", ["1"], S1),
    ("p", 3, "Care", ["wash", "dry", "iron"], S1),
    ("q", 0, "Composition", ["Cotton 51.5%, 2%"], S1),
    ("q", 0, "Care", [], S2),
]


def test_section_materials(run):
    expected = [
        (S1, "shell", "cotton", 2, 75.0),
        (S1, "shell", "wool", 1, None),
        (S1, "lining", "cotton", 1, 60.0),
    ]
    assert_same_rows(run(cleaning.section_materials, attribute_blocks=BLOCKS), expected)


def test_schema_drift(run):
    expected = [
        (S1, "Composition", 2, True),
        (S1, "Art. No.", 1, True),
        (S1, "Care", 1, False),
        (S2, "Care", 1, False),
    ]
    assert_same_rows(
        run(quality.schema_drift, attribute_blocks=BLOCKS),
        [(*row, S1) for row in expected],
    )


def test_blocks_become_lines_that_are_filled_downwards(run):
    shell = "Cotton 98.5%, Wool"
    lining = "40% COTTON, cotton 60%"
    expected = [
        (S1, "p", line, None, text, "1", None, None)
        for line, text in enumerate([shell, lining, lining])
    ]
    assert_same_rows(run(extraction.attribute_pivot, attribute_blocks=BLOCKS), expected)
    aligned = run(steps.schema_align, attribute_blocks=BLOCKS).select(
        "url", "n_lines", "fit", "product_id"
    )
    assert_same_rows(
        aligned, [("p", 3, None, ["1"]), ("q", 1, None, None), ("q", 0, None, None)]
    )
    filled = run(steps.forward_fill, attribute_blocks=BLOCKS).select(
        "url", "pos", "product_id"
    )
    assert_same_rows(filled, [("p", 0, "1"), ("p", 1, "1"), ("q", 0, None)])


def test_unlisted_variants(run):
    tiles = [tile(S1, 0, "a"), tile(S1, 1, "a"), tile(S1, 2, "b"), tile(S2, 0, "x")]
    links = [
        ("a", "x", "red"),
        ("a", "x", None),
        ("b", "x", " White"),
        ("b", "y", None),
    ]
    links += [("a", "b", "red"), ("x", "z", "red")]
    swatches = [
        (source, pos, target, color, S1)
        for pos, (source, target, color) in enumerate(links)
    ]
    found = run(crawl.unlisted_variants, listing_tiles=tiles, swatch_links=swatches * 2)
    assert_same_rows(found, [(S1, "x", 2, " White"), (S1, "y", 1, None)])


def test_a_style_is_heavy_from_a_hundredth_of_the_rows(run):
    styles = [""] * 197 + ["a", "a", "b"] + [None] * 50
    found = run(
        crawl.approx_heavy_styles,
        raw_details=make_raw_rows(*({"style_id": style} for style in styles)),
    )
    assert_same_rows(found, [("", 197, 200), ("a", 2, 200)])


def test_a_tile_gets_every_distinct_detail_of_its_style(run):
    rows = make_raw_rows(
        *({"style_id": "7", "color": color} for color in ("red", "red", None)),
        {"color": "green"},
    )
    tiles = [
        tile(S1, 0, "7001"),
        tile(f"{S1}:00", 1, "8001"),
        tile(S1, 2, None),
        tile(S2, 0, "7001"),
    ]
    joined = run(cleaning.listing_style_join, raw_details=rows, listing_tiles=tiles * 2)
    assert_same_rows(
        joined.select("pos", "style_id", "color_id", "color"),
        [
            (0, "7", "001", "red"),
            (0, "7", "001", None),
            (1, "8", "001", None),
            (2, None, None, None),
        ],
    )


def test_raw_rows_are_filtered_deduplicated_stacked_and_given_their_maxima(run):
    lines = [
        ("a", "Cotton 98%, Spandex 2%"),
        ("a", "Cotton 100%"),
        ("a", "Cotton 100%"),
        ("", None),
        (None, None),
    ]
    rows = make_raw_rows(
        *({"product_id": article, "composition": text} for article, text in lines)
    )
    assert_same_rows(
        run(steps.drop_null_keys, raw_details=rows).select("row_id"),
        [(0,), (1,), (2,), (3,)],
    )
    assert_same_rows(
        run(steps.dedup_rows, raw_details=rows).select("product_id", "composition"),
        list(set(lines)),
    )
    assert_same_rows(
        run(cleaning.dedup_keep_last, raw_details=rows).select("row_id"),
        [(2,), (3,), (4,)],
    )
    assert_same_rows(
        run(steps.material_join, raw_details=rows).select("cotton", "spandex"),
        [(100, 2)] * 3 + [(0, 0), (None, None)],
    )
    stacked = run(
        cleaning.union_batches,
        raw_details=rows[:1],
        listing_tiles=[tile(S1, 4, "b")] * 2,
    )
    expected = [("detail", None, 0, "a"), *[("listing", 4, None, "b")] * 2]
    assert_same_rows(stacked.select("source", "pos", "row_id", "product_id"), expected)
