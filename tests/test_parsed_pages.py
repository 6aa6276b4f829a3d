"""Test that parsed pages cached between calls match a full reparse."""

from dataclasses import replace

from shelfledger.operators.extraction import parse_pages
from shelfledger.plans import parsed_pages
from shelfledger.site import DEFAULT_SITE
from shelfledger.sources.schemas import FETCHES_SCHEMA, RUN_COL
from tests import small_shop
from tests.helpers import assert_same_rows, make_df


def test_cached_pages_are_reparsed_only_when_site_profile_changes(
    spark, tmp_path, monkeypatch
):
    parsed_counts = []

    def spy_parse_pages(fetches_df, **options):
        parsed_counts.append(fetches_df.count())
        return parse_pages(fetches_df, **options)

    def count_parsed_pages(rows: list, site=DEFAULT_SITE) -> int:
        parsed_counts.clear()
        fetches_df = make_df(spark, rows, FETCHES_SCHEMA)
        with parsed_pages.parsed_once(
            fetches_df, fetches_df.select(RUN_COL), str(tmp_path), site
        ) as pages_df:
            assert_same_rows(pages_df, parse_pages(fetches_df, site=site))
        return sum(parsed_counts)

    monkeypatch.setattr(parsed_pages, "parse_pages", spy_parse_pages)
    initial_fetches = small_shop.fetches("2024-01-01 06:00")
    newer_fetch = {
        **initial_fetches[1],
        "fetch_id": 2**40,
        "html": initial_fetches[2]["html"],
    }
    failed_fetch = {**initial_fetches[2], "fetch_id": 2**41, "http_status": 503}
    assert count_parsed_pages(initial_fetches) == len(initial_fetches)
    assert count_parsed_pages([*initial_fetches, newer_fetch, failed_fetch]) == 1
    assert count_parsed_pages(
        initial_fetches, replace(DEFAULT_SITE, color_attribute="title")
    ) == len(initial_fetches)
