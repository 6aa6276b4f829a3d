"""Test HTML extraction jobs against a brute-force reference that parses each page into a full element tree."""

import pytest

from shelfledger.functions.markup import Selection, Selector
from shelfledger.operators.elements import select_elements
from shelfledger.operators.fetches import look_up_pages
from shelfledger.queries import extraction, history, quality, steps, streams
from shelfledger.sources.schemas import FETCHES_SCHEMA, NUMBERED_RAW_SCHEMA
from tests import small_shop
from tests.brute_force import crawl_of, parse_html_tree
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    append_parquet_file,
    stored_rows,
)

PAGE_QUERIES = [
    extraction.html_select,
    extraction.listing_extract,
    extraction.listing_extract_by_tile,
    extraction.variant_extract,
    extraction.header_extract,
    extraction.attribute_extract,
    extraction.variant_expand,
    extraction.page_rejects,
    extraction.collect_details,
    quality.selector_health,
    quality.price_parse_audit,
    steps.stamp_run,
    steps.color_join,
]


@pytest.mark.parametrize("query", PAGE_QUERIES, ids=lambda query: query.__name__)
def test_page_query_matches_brute_force(result_of, data_dir, query):
    expected = list(getattr(crawl_of(data_dir), query.__name__)())
    assert expected
    assert_same_rows(result_of(query, data_dir), expected)


def test_selections_within_containers_match_brute_force(spark, data_dir):
    expected = []
    for row in stored_rows(data_dir, "pages"):
        tree = parse_html_tree(row["html"] or "")
        menu_links = [
            link for container in tree.all("ul")[:1] for link in container.all("a")
        ]
        for name, nodes in {
            "headline": tree.all("h1")[:1],
            "menu": menu_links,
            "ad": tree.all("div", "ad"),
        }.items():
            for pos, node in enumerate(nodes):
                expected.append(
                    (row["page_id"], name, pos, node.text, node.attributes.get("href"))
                )
    assert_same_rows(extraction.html_select_within(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job",
    [history.etl_end_to_end, streams.incremental_ingest],
    ids=lambda job: job.__name__,
)
def test_end_to_end_job_loads_cleaned_details_of_finished_runs(
    spark, data_dir, tmp_path, job
):
    finished_runs = {
        row["scrapy_time"]
        for row in stored_rows(data_dir, "crawl_runs")
        if row["outcome"] == "finished"
    }
    raw_rows = [
        (0, *row)
        for row in crawl_of(data_dir).collect_details()
        if row[-1] in finished_runs
    ]
    append_parquet_file(tmp_path / "raw_details.parquet", raw_rows, NUMBERED_RAW_SCHEMA)
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(tmp_path, steps.HISTORY_PROJECT_SQL)
    )


def test_lookup_returns_null_html_for_url_not_fetched_in_run(spark):
    fetches_df = make_df(spark, small_shop.fetches("2024-01-01 06:00"), FETCHES_SCHEMA)
    url = small_shop.LISTING_URL
    requests = [("2024-01-01 06:00", url), ("2024-01-08 06:00", url)]
    assert_same_rows(
        look_up_pages(
            make_df(spark, requests, "scrapy_time STRING, url STRING"), fetches_df
        ).drop("fetch_id"),
        [
            ("2024-01-01 06:00", url, small_shop.LISTING_HTML),
            ("2024-01-08 06:00", url, None),
        ],
    )


def test_parses_html_with_truncated_utf8_sequence(spark):
    # Synthetic page truncated after the first byte of a UTF-8 euro sign.
    pages_df = make_df(spark, [(1, b"<h1>19.99 \xe2")], "page_id INT, html BINARY")
    selections = {"headline": Selection(Selector("h1"), first=True, text=True)}
    result_df = select_elements(
        pages_df.withColumn("html", pages_df.html.cast("string")), selections
    )
    assert_same_rows(result_df.select("headline.text"), [("19.99 \ufffd",)])
