"""Tests for URL rule matching and classifier generalisation to unseen URLs. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, crc32, lit, regexp_extract

from shelfledger.llm import queries
from shelfledger.llm.url_examples import generate_seed_examples
from shelfledger.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_records,
    stored_rows,
)
from tests.llm.odd_texts import CLASHING_COLUMNS

EXAMPLES_SCHEMA = "url STRING, blocked BOOLEAN"


@pytest.fixture(scope="module")
def undecided(spark):
    return train_url_model(
        make_df(spark, [(None, True), ("https://a.example/", None)], EXAMPLES_SCHEMA)
    )


def pages(spark, urls: list):
    pages_df = make_df(
        spark, [(None, url) for url in urls], "page_id BIGINT, url STRING"
    )
    return pages_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def test_longest_matching_rule_takes_precedence(spark, undecided):
    cases = {
        "https://WWW.Example.ORG/en/17?x#y": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/a\nb://c": ("com", "/de/a\nb://c", "com/de/", "block"),
        "x?ftp://É.telecom/de/": ("É.telecom", "/de/", None, "allow"),
        "http://a.com/fr/"
        + "x" * 600_000: ("a.com", "/fr/" + "x" * 600_000, "com/fr/", "allow"),
        **dict.fromkeys(
            [None, "", "example.org/es/", "http://"], ("", "", None, "allow")
        ),
    }
    classified_df = classify_urls(
        pages(spark, list(cases) * 2), undecided, queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        list(cases.values()) * 2,
    )


def test_rule_ties_prefer_longer_host_then_block(spark, undecided):
    rules = [
        UrlRule("block", "b", "/cd"),
        UrlRule("allow", "a.b"),
        UrlRule("allow", "x"),
        UrlRule("block", "x"),
    ]
    classified_df = classify_urls(
        pages(spark, ["//a.b/cd", "s://a.b/cd", "s://x/"]), undecided, rules
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"),
        [(None, "allow"), ("a.b/", "allow"), ("x/", "block")],
    )
    assert classify_urls(pages(spark, []), undecided).isEmpty()


def test_classifier_is_accurate_on_held_out_hosts(spark):
    examples_df = generate_seed_examples(spark)
    is_held_out = crc32(regexp_extract("url", r"([^./]+)\.example", 1)) % 4 == 0
    model = train_url_model(examples_df.filter(~is_held_out), max_examples=1500)
    predictions = collect_records(
        classify_urls(
            examples_df.filter(is_held_out).withColumn("page_id", col("blocked")), model
        )
    )
    assert (
        sum(row["page_id"] == (row["verdict"] == "block") for row in predictions)
        >= 0.95 * len(predictions)
        > 300
    )


def test_host_and_path_are_separate_features(spark):
    rows = [("s://site.example/promo", True), ("s://promo.example/site", False)]
    classified_df = classify_urls(
        pages(spark, ["s://new/promo", "s://promo/new"]),
        train_url_model(make_df(spark, rows, EXAMPLES_SCHEMA)),
    )
    assert_same_rows(
        classified_df.select("host", "verdict"), [("new", "block"), ("promo", "allow")]
    )


def test_classifies_sample_without_reading_html_or_shuffling(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert "html" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    rows = collect_records(result_df)
    assert len(rows) == len(stored_rows(sample_dir, "pages"))
    model_verdicts = [row["verdict"] for row in rows if row["rule"] is None]
    assert 0 < model_verdicts.count("block") < len(model_verdicts) / 10
