"""Test exact matching of license names and fuzzy matching of license notices."""

import random
import re

import pytest
from pyspark.sql.functions import inline

from shelfledger.llm import queries
from shelfledger.llm.license_templates import NOTICE_TEMPLATES, Template
from shelfledger.llm.licenses import WORDS_PER_CHUNK, WORD_PATTERN, scan_licenses
from tests.helpers import assert_same_rows, append_parquet_file, get_physical_plan
from tests.llm.odd_texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
)

LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TWENTY_WORDS = [f"w{i}" for i in range(20)]


def expected_base(rows: list) -> list[tuple]:
    expected = []
    for doc_id, text in set(rows):
        words = re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words) - n + 1)
        )
        mentions = [
            (start, LICENSE_FAMILIES[ngram])
            for start, ngram in ngrams
            if ngram in LICENSE_FAMILIES
        ]
        starts = [start for start, _ in mentions]
        labels = ",".join(sorted({label for _, label in mentions}))
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return expected


def spans(spark, texts: list[str], *templates):
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), *templates)
    return scanned_df.select("doc_id", inline("spans")).drop("template")


def min_span_edit_distance(words: list[str], template_words: list[str]) -> int:
    """Return the minimum word-level edit distance between the template and any span of `words`."""
    row = [0] * (len(words) + 1)
    for template_word in template_words:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_counts_license_family_mentions_at_any_position(spark, tmp_path):
    rng = random.Random(0)
    words = [
        "MIT",
        "mit",
        "Apache",
        "General",
        "public",
        "License",
        "license.",
        "licensed",
        "é",
        "-",
        "lİcense",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + i, " ".join(rng.choices(words, k=rng.randrange(700)))) for i in range(40)
    ]
    rows += [
        (200 + n, "x " * (WORDS_PER_CHUNK - n) + "General_Public/License")
        for n in range(5)
    ]
    rows += [(300, "MIT license " * 3_000), (301, "mit license"), (301, "mit license")]
    append_parquet_file(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    assert_same_rows(
        queries.license_mentions(spark, str(tmp_path)).drop("labels", "score"),
        expected_base(rows),
    )


def test_merges_adjacent_diagonals_and_scores_spans_by_edit_distance(spark):
    words = TWENTY_WORDS
    variants = [
        ["a", "b", *words, "c"],
        [*words[:7], "new", "words", *words[7:]],
        [*words[:5], *words[6:13], "new", "words", *words[13:]],
        ["a", words[0], "other", *words[2:18], "other", words[19]],
        words[3:],
        words * 2,
        words[:15],
        words[10:] + words[:10],
    ]
    assert_same_rows(
        spans(
            spark, list(map(" ".join, variants)), [Template("test", " ".join(words))]
        ).drop("label"),
        [
            (0, 2, 21, 1.0),
            (1, 0, 21, 0.9),
            (2, 0, 20, 0.85),
            (3, 1, 20, 0.9),
            (4, 0, 16, 0.85),
            (5, 0, 19, 1.0),
            (5, 20, 39, 1.0),
        ],
    )


def test_matches_notices_at_max_edit_distance(spark):
    # The edits to the notices are synthetic test data.
    words_by_label = {
        notice.label: re.findall(WORD_PATTERN, notice.text.lower())
        for notice in NOTICE_TEMPLATES
    }
    with_insertions = [
        *words_by_label["mit"][:24],
        *["x"] * 9,
        *words_by_label["mit"][24:],
    ]
    with_substitutions = [
        "x" if i in (5, 8, 11, 14) else word
        for i, word in enumerate(words_by_label["bsd"])
    ]
    assert_same_rows(
        spans(spark, [" ".join(with_insertions), " ".join(with_substitutions)]),
        [(0, 0, 57, "mit", 1 - 9 / 49), (1, 0, 20, "bsd", 1 - 4 / 21)],
    )


@pytest.mark.parametrize("label", ["mit", "bsd", "unlicense"])
def test_scores_match_exhaustive_span_search(spark, label):
    # The edits to the notices are synthetic test data.
    (notice,) = (notice for notice in NOTICE_TEMPLATES if notice.label == label)
    rng = random.Random(2)
    template_words = re.findall(WORD_PATTERN, notice.text.lower())
    texts = []
    expected = []
    for doc_id in range(200):
        words = list(template_words)
        for _ in range(rng.randint(1, len(template_words) // 5 + 2)):
            position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            words[position : position + n_deleted] = ["x"] * n_inserted
        words = (
            ["y"] * rng.choice([0, WORDS_PER_CHUNK - rng.randrange(60)])
            + words
            + ["z"] * rng.randrange(12)
        )
        texts.append(" ".join(words))
        if (edits := min_span_edit_distance(words, template_words)) <= len(
            template_words
        ) // 5:
            expected.append((doc_id, 1 - edits / len(template_words)))
    assert_same_rows(spans(spark, texts, [notice]).select("doc_id", "score"), expected)


def test_distinguishes_similar_notices(spark):
    rng = random.Random(1)
    comments = (
        "\n * ".join(notice.text.upper().split()) for notice in NOTICE_TEMPLATES
    )
    texts = [
        f"{generate_random_text(rng, 240)} {comment} {generate_random_text(rng, 50)}"
        for comment in comments
    ]
    expected = [
        (doc_id, notice.label, 1.0) for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    ]
    assert_same_rows(
        spans(spark, texts, NOTICE_TEMPLATES).select("doc_id", "label", "score"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_templates_too_long_to_broadcast_or_too_short_to_match(spark):
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(documents(spark, []), [Template("long", "word " * 20_000)])
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(documents(spark, []), [Template("short", "word")])


def test_scans_sample_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir, sample_rows
):
    result_df = queries.license_mentions(spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert (
        not re.search("Python|Pandas|Arrow|RDD", plan)
        and len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    )
    assert_same_rows(result_df.drop("labels", "score"), expected_base(sample_rows))
    labels = {
        label
        for (labels_csv,) in result_df.select("labels").distinct().collect()
        for label in labels_csv.split(",")
    }
    assert {"mit", "apache", "gpl", "cc-by-nc", "all-rights-reserved"} <= labels
