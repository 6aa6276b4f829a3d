"""Check that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from shelfledger.queries import (
    cleaning,
    crawl,
    extraction,
    history,
    lifecycle,
    offer,
    prices,
    quality,
    steps,
    streams,
    trends,
)
from tests.helpers import assert_same_rows, run_duckdb_query

QUERY_SQL_PAIRS = [
    (extraction.page_lookup, extraction.PAGE_LOOKUP_SQL),
    (extraction.attribute_pivot, extraction.ATTRIBUTE_PIVOT_SQL),
    (cleaning.material_max, cleaning.MATERIAL_MAX_SQL),
    (cleaning.clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    (cleaning.raw_csv_roundtrip, cleaning.RAW_CSV_ROUNDTRIP_SQL),
    (cleaning.composition_split, cleaning.COMPOSITION_SPLIT_SQL),
    (cleaning.section_materials, cleaning.SECTION_MATERIALS_SQL),
    (cleaning.dedup_keep_last, cleaning.DEDUP_KEEP_LAST_SQL),
    (cleaning.union_batches, cleaning.UNION_BATCHES_SQL),
    (cleaning.listing_style_join, cleaning.LISTING_STYLE_JOIN_SQL),
    (history.history_create, history.HISTORY_CREATE_SQL),
    (history.history_append, history.HISTORY_APPEND_SQL),
    (history.history_replace_run, history.HISTORY_REPLACE_RUN_SQL),
    (history.history_sql, history.CATALOG_AS_OF_SQL),
    (history.history_backfill, history.HISTORY_BACKFILL_SQL),
    (history.history_compact, history.HISTORY_COMPACT_SQL),
    (history.article_observations, history.ARTICLE_OBSERVATIONS_SQL),
    (history.catalog_upsert, history.CATALOG_UPSERT_SQL),
    (quality.fetch_report, quality.FETCH_REPORT_SQL),
    (quality.schema_drift, quality.SCHEMA_DRIFT_SQL),
    (quality.raw_validation, quality.RAW_VALIDATION_SQL),
    (quality.run_profile, quality.RUN_PROFILE_SQL),
    (quality.article_conflicts, quality.ARTICLE_CONFLICTS_SQL),
    (quality.history_load_audit, quality.HISTORY_LOAD_AUDIT_SQL),
    (quality.price_outliers, quality.PRICE_OUTLIERS_SQL),
    (quality.listing_price_check, quality.LISTING_PRICE_CHECK_SQL),
    (offer.market_report, offer.MARKET_REPORT_SQL),
    (offer.model_count, offer.MODEL_COUNT_SQL),
    (offer.color_variety, offer.COLOR_VARIETY_SQL),
    (offer.top_colors, offer.TOP_COLORS_SQL),
    (offer.color_pairs, offer.COLOR_PAIRS_SQL),
    (offer.material_mix, offer.MATERIAL_MIX_SQL),
    (offer.material_blends, offer.MATERIAL_BLENDS_SQL),
    (offer.assortment_cube, offer.ASSORTMENT_CUBE_SQL),
    (prices.price_summary, prices.PRICE_SUMMARY_SQL),
    (prices.price_points, prices.PRICE_POINTS_SQL),
    (prices.category_prices, prices.CATEGORY_PRICES_SQL),
    (prices.color_price_spread, prices.COLOR_PRICE_SPREAD_SQL),
    (prices.comparable_articles, prices.COMPARABLE_ARTICLES_SQL),
    (prices.price_changes, prices.PRICE_CHANGES_SQL),
    (prices.price_intervals, prices.PRICE_INTERVALS_SQL),
    (prices.price_index, prices.PRICE_INDEX_SQL),
    (prices.markdown_episodes, prices.MARKDOWN_EPISODES_SQL),
    (lifecycle.snapshot_diff, lifecycle.SNAPSHOT_DIFF_SQL),
    (lifecycle.assortment_churn, lifecycle.ASSORTMENT_CHURN_SQL),
    (lifecycle.availability_spells, lifecycle.AVAILABILITY_SPELLS_SQL),
    (lifecycle.launch_survival, lifecycle.LAUNCH_SURVIVAL_SQL),
    (lifecycle.material_changes, lifecycle.MATERIAL_CHANGES_SQL),
    (trends.catalog_trend, trends.CATALOG_TREND_SQL),
    (trends.color_trends, trends.COLOR_TRENDS_SQL),
    (crawl.unlisted_variants, crawl.UNLISTED_VARIANTS_SQL),
    (crawl.variant_families, crawl.VARIANT_FAMILIES_SQL),
    (crawl.approx_heavy_styles, crawl.HEAVY_STYLES_SQL),
    (streams.stream_clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    (streams.stream_price_watch, streams.PRICE_WATCH_SQL),
    (streams.stream_fetch_queue, streams.FETCH_QUEUE_SQL),
    (streams.stream_fetch_health, streams.FETCH_HEALTH_SQL),
    (steps.product_url, steps.PRODUCT_URL_SQL),
    (steps.name_token, steps.NAME_TOKEN_SQL),
    (steps.price_token, steps.PRICE_TOKEN_SQL),
    (steps.schema_align, extraction.VALUE_LISTS_SQL),
    (steps.zip_columns, steps.ZIP_COLUMNS_SQL),
    (steps.forward_fill, steps.FORWARD_FILL_SQL),
    (steps.strip_part_labels, steps.STRIP_PART_LABELS_SQL),
    (steps.drop_null_keys, steps.DROP_NULL_KEYS_SQL),
    (steps.dedup_rows, steps.DEDUP_ROWS_SQL),
    (steps.article_split, steps.ARTICLE_SPLIT_SQL),
    (steps.normalize_labels, steps.NORMALIZE_LABELS_SQL),
    (steps.price_parse, steps.PRICE_PARSE_SQL),
    (steps.parse_run_time, steps.PARSE_RUN_TIME_SQL),
    (steps.size_features, steps.SIZE_FEATURES_SQL),
    (steps.material_pick, steps.MATERIAL_PICK_SQL),
    (steps.material_percent, steps.MATERIAL_PERCENT_SQL),
    (steps.material_join, steps.MATERIAL_JOIN_SQL),
    (steps.history_project, steps.HISTORY_PROJECT_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(result_of, data_dir, query, sql):
    result = result_of(query, data_dir)
    expected = run_duckdb_query(data_dir, sql)
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
