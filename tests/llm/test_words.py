"""Tests for vectorised tokenization (checked against a regex reference), batching and the word cache."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.batches import iter_text_slices, rebatch_by_group
from shelfledger.llm.words import (
    WordCache,
    TokenizedTexts,
    split_on_whitespace,
    extract_normalized_words,
)


def decode_words(tokenized: TokenizedTexts) -> list[list[bytes]]:
    return [
        tokenized.distinct.take(indices).to_pylist()
        for indices in np.split(tokenized.index, tokenized.bounds[1:-1])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZé \t\n\x1c\u00a0.").map(str.encode), min_size=2))
def test_words_never_span_two_texts(texts):
    sliced = pa.array(texts, pa.binary())[1:]
    assert decode_words(split_on_whitespace(sliced)) == [
        re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in texts[1:]
    ]


def test_normalization_lowercases_strips_punctuation_and_handles_invalid_utf8():
    # The last text is deliberately truncated in the middle of a multi-byte character.
    texts = ["«ÉTÉ»—“x2”, id*ot *".encode(), b"a*", b"*b", b"ok \xc3"]
    assert decode_words(extract_normalized_words(pa.array(texts), joiners=b"*")) == [
        ["été".encode(), b"x2", b"id*ot"],
        [b"a"],
        [b"b"],
        [b"ok", "\ufffd".encode()],
    ]


def test_slices_cover_every_text_once():
    texts = pa.array([b"", b"x" * 25, b"", b"yy", b"z" * 9, b""])
    assert [
        text
        for row_slice in iter_text_slices(texts, 10)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3, 3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), ["key"])
    ] == [[1, 1, 1], [2, 2, 3, 3], [4]]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=200)
    long_word = b"x" * 300
    for words in ([b"a", b"bb"], [b"ccc", b"a"], [long_word, b"bb"], [b"bb", b"a"]):
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == [b"a", b"bb", b"ccc", long_word, b"a"]
