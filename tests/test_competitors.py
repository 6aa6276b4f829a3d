"""Tests for competitor analytics, using hand-computed expected rows and a brute-force reference."""

import random
import re
from datetime import date, datetime

from pyspark.sql.functions import lit

from shelfledger.analytics.competitors import (
    COMPOSITIONS_PER_TASK,
    NAME_STOP_WORDS,
    get_latest_model_attributes,
    find_assortment_gaps,
    match_models,
    track_price_gaps,
)
from shelfledger.operators.neighbors import NeighborSearch
from shelfledger.queries.competitors import cross_shop_matching
from shelfledger.sources.schemas import (
    HISTORY_SCHEMA,
    MATERIALS,
    COMPETITOR_HISTORY_SCHEMA,
)
from shelfledger.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_records

MATCH_COLUMNS = [
    "style_id",
    "shop",
    "name_similarity",
    "cloth_distance",
    "rival_style_id",
    "match_type",
]


def article(
    shop,
    style_id,
    name=None,
    cotton=98.0,
    fit="slim_fit",
    price=20.0,
    color="navy",
    day=2,
    month=1,
) -> dict:
    product_fields = {
        "product_id": f"{style_id}-{color}",
        "style_id": style_id,
        "product_name": name,
        "fit": fit,
    }
    offer_fields = {
        "shop": shop,
        "product_price": price,
        "color": color,
        "scrapy_time": datetime(2025, month, day),
    }
    return {
        **dict.fromkeys(MATERIALS, 0.0),
        "cotton": cotton,
        **product_fields,
        **offer_fields,
    }


def make_histories(spark, rows: list[dict]):
    """Split rows into own (no shop) and competitor history DataFrames, duplicating every row."""
    own_rows = [row for row in rows if not row["shop"]]
    competitor_rows = [row for row in rows if row["shop"]]
    return make_df(spark, own_rows * 2, HISTORY_SCHEMA), make_df(
        spark, competitor_rows * 2, COMPETITOR_HISTORY_SCHEMA
    )


def brute_force_best_matches(history_df, competitor_df) -> list[tuple]:
    """Return the expected ``MATCH_COLUMNS`` values for every model and shop by comparing all pairs."""

    def tokenize(text: str | None) -> set[str]:
        return set(re.split(r"[\W_]+", (text or "").lower())) - set(NAME_STOP_WORDS)

    def collect_models(df) -> list[tuple]:
        return [
            (row, tokenize(row["product_name"]), tokenize(row["fit"]))
            for row in collect_records(get_latest_model_attributes(df))
        ]

    competitor_models = collect_models(competitor_df)
    expected = []
    for own, own_tokens, own_fit in collect_models(
        history_df.withColumn("shop", lit(""))
    ):
        candidates_by_shop = {
            competitor["shop"]: [] for competitor, _, _ in competitor_models
        }
        for competitor, competitor_tokens, competitor_fit in competitor_models:
            distance = sum(
                abs(own[material] - competitor[material]) for material in MATERIALS
            )
            is_name_match = (
                own_tokens & competitor_tokens
                and len(own_tokens - competitor_tokens) <= 1
                and len(competitor_tokens - own_tokens) <= 1
            )
            if distance <= 20 and (
                is_name_match or (own_fit and own_fit == competitor_fit)
            ):
                match_type = (
                    "equivalent"
                    if not is_name_match
                    else "same" if own_tokens == competitor_tokens else "similar"
                )
                similarity = len(own_tokens & competitor_tokens) / max(
                    len(own_tokens | competitor_tokens), 1
                )
                candidates_by_shop[competitor["shop"]].append(
                    (similarity, distance, competitor["style_id"], match_type)
                )
        for shop, candidates in candidates_by_shop.items():
            best_match = min(
                candidates,
                key=lambda candidate: (-candidate[0], *candidate[1:]),
                default=(None,) * 4,
            )
            expected.append((own["style_id"], shop, *best_match))
    return expected


def test_latest_model_attributes_do_not_shuffle_by_run(spark, odd_dir):
    plan = get_physical_plan(
        get_latest_model_attributes(read_table(spark, odd_dir, "rival_history"))
    )
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_keys == ["style_id, shop"] * 2


def test_each_attribute_comes_from_latest_run_with_a_value_on_edge_case_rows(spark):
    null_timestamp = {"scrapy_time": None}
    null_composition = dict.fromkeys(MATERIALS)
    rows = [
        article("south", "changed", "a", cotton=99.0, fit="wide", price=5.0, day=1),
        article("south", "changed", "c", cotton=80.0, fit=None, price=30.0)
        | {"spandex": 2.0},
        article("south", "changed", "b", cotton=90.0, fit=None, price=40.0),
        article("south", "changed", None, cotton=0.0, fit=None, price=0.0, day=3),
        article("south", "partly undated", "a", cotton=99.0, price=5.0)
        | null_timestamp,
        article("south", "partly undated", "b", fit=None),
        article("south", "undated", "") | null_timestamp | {"spandex": None},
        article("south", "undated", "a", cotton=0.0) | null_timestamp,
        article("south", "zeros beside") | {"spandex": -1.0},
        *(article("south", "zeros beside", cotton=0.0, day=day) for day in (2, 3)),
        article("south", "zeros later") | {"spandex": None},
        article("south", "zeros later", cotton=0.0, day=3),
        article("south", "", cotton=0.0, price=None),
        article("south", "", price=-1.0, day=3) | null_composition,
        article("south", None, "no style"),
        article(None, "no shop"),
    ]
    models_df = get_latest_model_attributes(
        make_df(spark, rows * 2, COMPETITOR_HISTORY_SCHEMA)
    )
    assert_same_rows(
        models_df.select(
            "style_id", "product_name", "fit", "price", "cotton", "spandex"
        ),
        [
            ("changed", "b", "wide", 30.0, 90.0, 2.0),
            ("partly undated", "b", "slim_fit", 20.0, 98.0, 0.0),
            ("undated", "", "slim_fit", 20.0, 98.0, 0.0),
            ("zeros beside", None, "slim_fit", 20.0, 98.0, 0.0),
            ("zeros later", None, "slim_fit", 20.0, 98.0, None),
            ("", None, "slim_fit", None, 0.0, 0.0),
        ],
    )
    assert get_latest_model_attributes(
        make_df(spark, [], COMPETITOR_HISTORY_SCHEMA)
    ).isEmpty()


def test_matches_by_name_then_composition_and_keeps_unmatched_models(spark):
    rows = [
        article(None, "1", "slim_tapered_jeans", price=25.0),
        article(None, "1", "slim_tapered_jeans", price=30.0, color="dark_black"),
        article(None, "1", None, cotton=0.0, price=None, day=3),
        article(None, "2", "everyday_jeans", cotton=80.0),
        article(None, "3", "slim_tapered_linen", cotton=10.0),
        article(None, "4", "loose_tapered_jeans", fit="loose_fit"),
        article(None, "5", "jeans", fit=None),
        article(
            "south", "1", " Tapered Slim Denim", cotton=95.0, fit="slim", price=50.0
        ),
        article("south", "2", None, price=None, color=None),
    ]
    matches_df = match_models(*make_histories(spark, rows))
    assert_same_rows(
        matches_df.select(
            "style_id",
            "rival_style_id",
            "match_type",
            "name_similarity",
            "price_ratio",
            "color_families",
        ),
        [
            ("1", "1", "same", 1.0, 2.0, ["black", "blue"]),
            ("2", "1", "equivalent", 0.0, 2.5, ["blue"]),
            ("3", None, None, None, None, ["blue"]),
            ("4", "1", "similar", 1 / 3, 2.5, ["blue"]),
            ("5", None, None, None, None, ["blue"]),
        ],
    )


def test_high_name_similarity_matches_agree_with_brute_force(spark, data_dir):
    def collect_models(df) -> list[tuple]:
        return [
            (
                row,
                set(re.split(r"[\W_]+", (row["product_name"] or "").lower()))
                - set(NAME_STOP_WORDS),
            )
            for row in collect_records(get_latest_model_attributes(df))
        ]

    competitor_models = collect_models(read_table(spark, data_dir, "rival_history"))
    candidates_by_key = {}
    for own, own_tokens in collect_models(
        read_table(spark, data_dir, "catalog_history").withColumn("shop", lit(""))
    ):
        for competitor, competitor_tokens in competitor_models:
            distance = sum(
                abs(own[material] - competitor[material]) for material in MATERIALS
            )
            if (
                own_tokens & competitor_tokens
                and len(own_tokens - competitor_tokens) <= 1
                and len(competitor_tokens - own_tokens) <= 1
                and distance <= 20
            ):
                candidate = (
                    -len(own_tokens & competitor_tokens)
                    / len(own_tokens | competitor_tokens),
                    distance,
                    competitor["style_id"],
                )
                candidates_by_key.setdefault(
                    (own["style_id"], competitor["shop"]), []
                ).append(candidate)
    expected = [
        (*key, min(candidates)[2])
        for key, candidates in candidates_by_key.items()
        if min(candidates)[0] <= -0.5
    ]
    matches_df = cross_shop_matching(spark, data_dir).filter("name_similarity >= 0.5")
    assert expected
    assert_same_rows(matches_df.select("style_id", "shop", "rival_style_id"), expected)


def test_all_matches_agree_with_brute_force(spark, data_dir):
    tables = [
        read_table(spark, data_dir, name)
        for name in ("catalog_history", "rival_history")
    ]
    assert_same_rows(
        cross_shop_matching(spark, data_dir).select(*MATCH_COLUMNS),
        brute_force_best_matches(*tables),
    )


def test_name_similarity_outranks_composition_distance_for_any_token_difference(spark):
    # Synthetic product names with up to 40 numbered tokens.
    rng, rows = random.Random(0), []
    for i in range(300):
        n_words = rng.choice([*range(10), 40])
        name = "_".join(
            f"w{word_id}" for word_id in rng.sample(range(n_words + 10), n_words)
        )
        fit = rng.choice(["slim_fit", "Slim", "loose_cut", "w1", None])
        rows.append(
            article(
                rng.choice([None, "north", "south"]),
                str(i),
                name,
                5.0 * rng.randint(10, 20),
                fit,
            )
        )
    rows += [
        article(None, "own", "washed_high_ankle_tapered", fit="wide"),
        article(
            "south", "better-name", "washed_high_raw_cropped", cotton=80.0, fit="wide"
        ),
        article("south", "nearer-cloth", "washed_low_raw_cropped", fit="wide"),
    ]
    tables = make_histories(spark, rows)
    expected = brute_force_best_matches(*tables)
    assert ("own", "south", 1 / 3, 18.0, "better-name", "equivalent") in expected
    assert_same_rows(match_models(*tables).select(*MATCH_COLUMNS), expected)


def test_identical_models_are_searched_once_and_small_groups_skip_grid_index(
    spark, monkeypatch
):
    original_find = NeighborSearch.find
    searched_style_ids = set()

    def spy_find(search, items_df, **kwargs):
        searched_style_ids.update(row.style_id for row in items_df.collect())
        return original_find(search, items_df, **kwargs)

    monkeypatch.setattr(NeighborSearch, "find", spy_find)
    monkeypatch.delattr(NeighborSearch, "_on_grids")
    rows = [
        article(None, style_id, "slim_tapered", price=10.0 * int(style_id))
        for style_id in "124"
    ]
    rows += [
        article("south", style_id, "tapered_slim", price=price)
        for style_id, price in (("a", 20.0), ("b", 5.0))
    ]
    matches_df = match_models(*make_histories(spark, rows)).select(
        "style_id", "rival_style_id", "price_ratio"
    )
    assert_same_rows(matches_df, [("1", "a", 2.0), ("2", "a", 1.0), ("4", "a", 0.5)])
    assert searched_style_ids == {"1", "a"}


def test_search_input_excludes_names_and_edge_case_models_are_still_scored(
    spark, monkeypatch
):
    original_find = NeighborSearch.find
    string_columns = set()

    def spy_find(search, items_df, **kwargs):
        string_columns.update(
            name for name, dtype in items_df.dtypes if "string" in dtype
        )
        return original_find(search, items_df, **kwargs)

    monkeypatch.setattr(NeighborSearch, "find", spy_find)
    rows = [
        *(article(None, style_id, "slim_slim_tapered") for style_id in ("", "1", None)),
        article(None, "2", None),
        article(None, "3", "slim_tapered", cotton=None),
        article(None, "4", "washed_high_ankle_tapered"),
        article("south", "1", "", cotton=97.0),
        article("south", "2", "tapered_slim", cotton=90.0),
        article("south", None, "slim_tapered"),
        article("north", "2", "slim_tapered_ankle"),
    ]
    assert_same_rows(
        match_models(*make_histories(spark, rows)).select(*MATCH_COLUMNS),
        [
            *((style_id, "south", 1.0, 8.0, "2", "same") for style_id in ("", "1")),
            *(
                (style_id, "north", 2 / 3, 0.0, "2", "similar")
                for style_id in ("", "1")
            ),
            ("2", "south", 0.0, 1.0, "1", "equivalent"),
            ("2", "north", 0.0, 0.0, "2", "equivalent"),
            *(("3", shop, None, None, None, None) for shop in ("south", "north")),
            ("4", "south", 0.2, 8.0, "2", "equivalent"),
            ("4", "north", 0.4, 0.0, "2", "equivalent"),
        ],
    )
    assert string_columns == {"style_id", "shop", "group"}


def test_similar_names_are_not_searched_again_by_fit(spark, monkeypatch):
    original_find = NeighborSearch.find
    group_counts = {}

    def spy_find(search, items_df, **kwargs):
        group_counts.update(items_df.groupBy("style_id").count().collect())
        return original_find(search, items_df, **kwargs)

    monkeypatch.setattr(NeighborSearch, "find", spy_find)
    rows = [
        article(None, "near", "washed_tapered"),
        article(None, "near, no fit", "washed_tapered", fit=None),
        article(None, "far", "washed_high_ankle"),
        article(None, "no name"),
        article("south", "a", "washed_tapered"),
    ]
    assert_same_rows(
        match_models(*make_histories(spark, rows)).select(
            "style_id", "name_similarity"
        ),
        [("near", 1.0), ("near, no fit", 1.0), ("far", 0.25), ("no name", 0.0)],
    )
    # Three blocking groups by name, one by fit alone, and one by fit plus "washed" that only the "far" model needs.
    assert group_counts == {
        "near": 4,
        "near, no fit": 3,
        "far": 2,
        "no name": 1,
        "a": 5,
    }


def test_own_shop_compositions_never_trigger_grid_index(spark, monkeypatch):
    monkeypatch.delattr(NeighborSearch, "_on_grids")
    cotton_by_style = {str(i): 70 + i / 1024 for i in range(COMPOSITIONS_PER_TASK + 1)}
    rows = [
        article(None, style_id, cotton=cotton)
        for style_id, cotton in cotton_by_style.items()
    ]
    rows += [article("south", "a", cotton=70.0), article("south", "b", cotton=90.0)]
    matches_df = match_models(*make_histories(spark, rows)).select(
        "style_id", "rival_style_id"
    )
    assert_same_rows(
        matches_df,
        [
            (style_id, "a" if cotton <= 80 else "b")
            for style_id, cotton in cotton_by_style.items()
        ],
    )


def test_price_gaps_count_all_identical_models_without_grid_index(spark, monkeypatch):
    monkeypatch.delattr(NeighborSearch, "_on_grids")
    rows = [
        article(None, style_id, "slim", price=10.0 * int(style_id))
        for style_id in "124"
    ] + [article("south", "a", "slim")]
    run_time = datetime(2025, 1, 2)
    assert_same_rows(
        track_price_gaps(*make_histories(spark, rows)),
        [(run_time, "south", run_time, 3, 1, 1, 1.0)],
    )


def test_price_gaps_compare_each_run_with_latest_competitor_run(spark):
    rows = [
        *(
            article(None, "1", "slim", price=price, day=day)
            for day, price in ((1, 20.0), (8, 20.0), (15, 20.0))
        ),
        *(
            article(None, "2", "slim", price=price, day=8)
            for price in (0.0, 40.0, 50.0)
        ),
        article(None, "3", "wide", price=10.0, day=8),
        article(None, "4", "wide", price=20.0, day=8),
        article(None, "5", "unlike_anything", price=99.0, day=8),
        article("south", "a", "slim", price=30.0, day=8),
        article("south", "b", "wide", price=10.0, day=8),
        article("south", "b", "wide", price=12.0, day=9),
        article("north", "a", "slim", price=5.0, day=20),
    ]
    assert_same_rows(
        track_price_gaps(*make_histories(spark, rows)),
        [
            # The price ratios are 1.5, 0.75, 1 and 0.5.
            (datetime(2025, 1, 8), "south", datetime(2025, 1, 8), 4, 2, 1, 0.875),
            (datetime(2025, 1, 15), "south", datetime(2025, 1, 9), 0, 0, 0, None),
        ],
    )


def test_assortment_gaps_are_segments_with_higher_competitor_share(spark):
    rows = [
        article(None, "1", price=35.0),
        article(None, "1", price=29.99, day=9),
        article(None, "2", price=20.0),
        article(None, "3", price=10.0, color="black"),
        article(None, "4", price=0.0, color="red"),
        article(None, "5", color=None),
        article("north", "1", price=19.99, color="jet"),
        article("south", "1", price=10.0, color="jet"),
        article("south", "2", price=25.0),
        article("south", "3", price=0.99, color="red", cotton=0.0),
        article("south", "3", month=2),
    ]
    assert_same_rows(
        find_assortment_gaps(*make_histories(spark, rows)),
        [
            (date(2025, 1, 1), "black", "cotton", 10.0, 1, 2, 2, 1 / 3, 0.5),
            (date(2025, 1, 1), "red", "none", 0.0, 0, 1, 1, 0.0, 0.25),
        ],
    )
