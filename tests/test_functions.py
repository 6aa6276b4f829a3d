"""Tests for scalar column functions, including edge cases with known parsing quirks."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from shelfledger.functions import articles, colors, materials, prices, text, times
from shelfledger.site import DEFAULT_SITE
from shelfledger.sources.schemas import MATERIALS
from tests.helpers import make_df, collect_records


def stored_price(value):
    return prices.parse_price(prices.price_token(value))


def percentages(value, site=DEFAULT_SITE):
    slots = materials.split_slots(value)
    return array(
        *(
            materials.parse_integer_percent(
                materials.find_material_slot(slots, material, site)
            )
            for material in MATERIALS
        )
    )


def percentages_in_all_slots(value):
    return percentages(value, replace(DEFAULT_SITE, search_all_slots=True))


def week_of_stamp(value):
    return times.truncate_to_period(times.run_time(value), "week")


FUNCTION_CASES = {
    articles.style_id: {
        "0100001002": "0100001",
        "002": "",
        "7": "",
        "": "",
        None: None,
    },
    articles.color_id: {"0100001002": "002", "7": "7", "": "", None: None},
    articles.product_url: {
        "007": "https://shop.example/productpage.007.html",
        None: None,
    },
    articles.is_product_url: {
        "https://shop.example/productpage.007.html": True,
        "https://shop.example/productpage.007.html?x=1": False,
        "https://shop.example/productpage.html": False,
    },
    text.name_token: {
        "\n Relaxed Tapered Pull-on Jeans": "Relaxed Tapered Pull",
        "Flexo® Slim Jeans": "Flexo",
        "Loose Délavé Jeans": "Loose Délavé Jeans",
        "XL": None,
    },
    text.normalize_name: {" Slim/DÉLAVÉ  Jeans": "_slim/délavé__jeans", None: None},
    text.normalize_label: {"Black/Washed out ": "black_washed_out_", "": ""},
    text.size_number: {
        "189cm": "189",
        "73.5cm, 1840cm": "840",
        "189 cm": None,
        "Size 32/34": None,
    },
    text.size_model: {"189cm/6'2, 32/34/R": "32/34", "189cm": None, None: None},
    stored_price: {
        "$9.99": 9.99,
        "$ 9.99": 0.99,
        "$\xa019.99": 19.99,
        "$ 19.99": 19.99,
        "$1,299.00": None,
        "$5": None,
        "€19.99": None,
    },
    prices.parse_price: {
        " -$20 ": -20.0,
        ".99": 0.99,
        "1e3": None,
        "NaN": None,
        "5d": None,
        "5\n": None,
        "": None,
    },
    prices.full_price: {
        "$ 9.99": 9.99,
        "$1,299.00": 1299.0,
        "$5": 5.0,
        "€19.99": 19.99,
        "Sold out": None,
    },
    materials.strip_section_labels: {
        "Pocket lining: Cotton, Shell: x, shell: y": "Cotton, x, shell: y"
    },
    materials.material_name: {
        " Elastane 2.5%": "elastane",
        "80 % Cotton": "cotton",
        "T400 5%": "t 5",
        " 5%": None,
    },
    materials.exact_percent: {" Elastane 2.5%": 2.5, "Cotton": None},
    percentages: {
        "Cotton 90%, Elasterell-P 8%, Spandex 2%": [90, 0, 2, 8],
        "Elasterell-P 60%, Cotton 40%": [40, 0, 0, 0],
        "Lyocell 50%, Polyester 30%, Cotton 20%": [0, 30, 0, 0],
        "Cotton 98.5%, Elastane 1.5%": [98, 0, 0, 0],
        "Recycled cotton 20%": [0, 0, 0, 0],
        "Cotton, Cotton 50%": [0, 0, 0, 0],
        "Cotton 99999999999%": [0, 0, 0, 0],
        None: [0, 0, 0, 0],
    },
    percentages_in_all_slots: {
        "Elasterell-P 50%, Polyester 30%, Cotton 20%": [20, 30, 0, 50],
        None: [0, 0, 0, 0],
    },
    times.run_time: {
        "2024-01-01 06:00": datetime(2024, 1, 1, 6),
        "2024-01-01 06:00:07": datetime(2024, 1, 1, 6, 0, 7),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        "2024-01-01 0": None,
        "2024-01-01 06:00\n": None,
        "2024-01-01 06:00:60": None,
        "2023-02-29 06:00": None,
    },
    week_of_stamp: {
        "2024-12-29 23:59:59": date(2024, 12, 23),
        "2024-12-30 00:00": date(2024, 12, 30),
    },
    colors.color_family: {
        "dark_indigo_rinsed": "blue",
        "_pale_écru_": "white",
        "Black/white stripe": "black",
        "moss_green": "green",
        "tangle": "other",
        None: "unknown",
    },
}


@pytest.mark.parametrize("rule", FUNCTION_CASES, ids=lambda rule: rule.__name__)
def test_column_function_returns_expected_values(spark, rule):
    input_df = make_df(
        spark, [(value,) for value in FUNCTION_CASES[rule]], "value STRING"
    )
    results = collect_records(input_df.withColumn("result", rule(col("value"))))
    assert {row["value"]: row["result"] for row in results} == FUNCTION_CASES[rule]
