"""Test benchmark decontamination against a brute-force comparison of every item with every document."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import inline, lit

from shelfledger.llm import queries
from shelfledger.llm.decontamination import (
    BenchmarkIndex,
    ContainmentRule,
    drop_contaminated,
    find_benchmark_items,
)
from shelfledger.llm.words import extract_normalized_words
from tests.helpers import assert_same_rows, make_df, get_physical_plan, stored_rows
from tests.llm.odd_texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def expected_matches(rows: list, items: list) -> list[tuple]:
    widths = {
        item: max((n for n in range(1, 6) if shingles(item[1], n)), default=0)
        for item in items
    }
    shingles_by_item = {
        item: shingles(item[1], width) for item, width in widths.items() if width
    }
    matches = []
    for doc_id, text in rows:
        doc_shingles = {width: shingles(text, width) for width in set(widths.values())}
        scores = (
            (item[0], len(ngrams & doc_shingles[widths[item]]) / len(ngrams))
            for item, ngrams in shingles_by_item.items()
        )
        matches += [
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= 0.8
        ]
    return matches


@pytest.mark.parametrize("index_bytes", [1 << 20, 5_000])
def test_finds_full_truncated_and_split_items_of_varying_length(spark, index_bytes):
    rng = random.Random(7)
    items = list(
        enumerate(
            generate_random_text(rng, n_words)
            for n_words in (5, 6, 9, 14, 19, 24, 36, 70, 150, 400) * 2
        )
    )
    rows = []
    for _, text in items * 4:
        words = text.split()
        middle = len(words) // 2
        cutoff = 4 + round(0.8 * (len(words) - 4))
        for parts in (
            [words],
            [words[:cutoff]],
            [words[: cutoff - 1]],
            [words[middle:], words[: middle + 4]],
        ):
            injected = "".join(
                f" “{', '.join(part).upper()}”\n{generate_random_text(rng, rng.randrange(900))}"
                for part in parts
            )
            rows.append(
                (len(rows), generate_random_text(rng, rng.randrange(900)) + injected)
            )

    matches_df = find_benchmark_items(
        documents(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    expected = expected_matches(rows, items)
    assert len(rows) / 2 < len(expected) < len(rows) and any(
        containment == 0.8 for *_, containment in expected
    )
    assert_same_rows(
        [(row.doc_id, *match) for row in matches_df.collect() for match in row.matches],
        expected,
    )


def test_common_prefix_does_not_inflate_candidates_or_miss_matches():
    rng = random.Random(2)
    prefix = generate_random_text(rng, 20)
    items = [
        (item_id, f"{prefix} case{item_id} {generate_random_text(rng, 13)}")
        for item_id in range(500)
    ]
    items += [
        (item_id, "one text that many items have word for word")
        for item_id in range(500, 520)
    ]
    index = BenchmarkIndex(
        pa.table(dict(zip(["item_id", "text"], zip(*items)))), ContainmentRule()
    )
    clean = [
        f"{generate_random_text(rng, 30)} {prefix} {generate_random_text(rng, 30)}"
        for _ in range(100)
    ]
    assert len(list(index.candidates(extract_normalized_words(pa.array(clean))))) < len(
        clean
    )

    truncated = [
        f"{generate_random_text(rng, 50)} {' '.join(text.split()[:n])}"
        for _, text in items[::10]
        for n in (27, 28, 34)
    ]
    results = index.search(pa.array(clean + truncated)).to_pylist()
    expected = expected_matches(list(enumerate(clean + truncated)), items)
    assert any(containment == 0.8 for *_, containment in expected)
    assert_same_rows(
        [
            (doc_id, *match.values())
            for doc_id, matches in enumerate(results)
            for match in matches
        ],
        expected,
    )


def test_handles_edge_case_items_and_documents(spark):
    items = [
        (1, None),
        (2, "?!"),
        *[(3, "Two words")] * 2,
        (None, "no id at all"),
        (4, EDGE_CASE_TEXTS[-1][-200:]),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA).withColumn("doc_id", lit(0))
    matches_df = find_benchmark_items(docs_df, benchmark_df)
    assert matches_df.count() == len(EDGE_CASE_ROWS)
    assert_same_rows(
        matches_df.select("doc_id", inline("matches")),
        expected_matches(EDGE_CASE_ROWS, items),
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.dtypes == docs_df.dtypes
        and clean_df.count() == len(EDGE_CASE_ROWS) - 3
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", get_physical_plan(clean_df))) == 1


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
    assert find_benchmark_items(
        documents(spark, []), make_df(spark, [(1, "a b c")], ITEMS_SCHEMA)
    ).isEmpty()


def test_rejects_invalid_containment_threshold():
    with pytest.raises(ValueError):
        ContainmentRule(min_share=0)


def test_flags_contaminated_sample_documents_without_shuffle(
    spark, sample_dir, sample_rows
):
    items = [
        (row["item_id"], row["text"]) for row in stored_rows(sample_dir, "benchmark")
    ]
    contaminated_ids = {doc_id for doc_id, *_ in expected_matches(sample_rows, items)}
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert contaminated_ids and "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.select("doc_id", "contaminated"),
        [(doc_id, doc_id in contaminated_ids) for doc_id, _ in sample_rows],
    )
