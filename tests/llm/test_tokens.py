"""Test token counts and IDs against full-text encoding with the `tokenizers` library."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfledger.llm import queries
from shelfledger.llm.__main__ import main
from shelfledger.llm.token_counts import WordTokenCounter, count_merges, count_tokens
from shelfledger.llm.token_ids import (
    DocumentEncoder,
    pre_tokenize,
    resolve_tokenizer_path,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    append_parquet_file,
    get_physical_plan,
)
from tests.llm.odd_texts import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u3000\u200b\u0301\x00.,'!<|>1é×日🙂",
    *(
        "the",
        "The",
        "ing",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "İ",
        "Σ",
    ),
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def loaded(kind: type, name: str, *arguments):
    return kind(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), *arguments
    )


def expected_counts(rows: list) -> list[tuple]:
    encode = library(queries.COUNTING_TOKENIZER).encode
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return [
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == count_merges("a", {}) == 0


@settings(max_examples=1500, deadline=None, database=None)
@given(TEXTS)
def test_per_word_token_counts_sum_to_full_text_count(text):
    words = pre_tokenize(pa.array([text.encode()]))
    counts = loaded(WordTokenCounter, queries.COUNTING_TOKENIZER)(
        words.distinct
    ).to_numpy()
    assert counts[words.index].sum() == expected_counts([(0, text)])[0][-1]


@pytest.mark.parametrize(
    "name", [queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = loaded(DocumentEncoder, name, 7)(
        pa.array([text.encode() for text in texts])
    )
    expected = [
        [*library(name).encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_in_edge_case_rows(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    assert_same_rows(counts_df, expected_counts(rows))


def test_counts_sample_tokens_without_shuffle(spark, sample_dir, sample_rows):
    result_df = queries.token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df, [(*row, row[-1] > 1024) for row in expected_counts(sample_rows)]
    )


def test_cli_runs_query(spark, tmp_path):
    append_parquet_file(
        tmp_path / "documents.parquet", [(1, "Hello world")], DOCUMENTS_SCHEMA
    )
    main(["token_counts", str(tmp_path), str(tmp_path / "counts")])
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), [(1, 11, 2, False)])


def test_rejects_unsupported_tokenizer_type(spark, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_df(spark, [], DOCUMENTS_SCHEMA), tokenizer_path)
