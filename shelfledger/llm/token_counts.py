"""Token counting for a byte-level BPE vocabulary, without materializing token sequences."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfledger.llm.batches import (
    lengths_to_bounds,
    byte_view,
    apply_text_udf,
    broadcast_lazy,
    struct_array,
)
from shelfledger.llm.token_ids import pre_tokenize, load_tokenizer
from shelfledger.llm.words import WordCache, decode_utf8


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears
    in a text counts as one token. A null or empty text has zero bytes and zero tokens. Rows with a null
    or duplicate id are counted like any other. A word of n bytes takes O(n log n) time.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(tokenizer_json))
    get_word_counter = broadcast_lazy(
        documents.sparkSession, lambda: WordCache(WordTokenCounter(tokenizer_json))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        words = pre_tokenize(texts)
        cumulative_counts = lengths_to_bounds(
            get_word_counter()(words.distinct).to_numpy()[words.index]
        )
        return struct_array(
            n_bytes=np.diff(byte_view(texts)[1]),
            n_tokens=np.diff(cumulative_counts[words.bounds]),
        )

    counts = apply_text_udf(documents, count_batch, "n_bytes BIGINT, n_tokens BIGINT")
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word``, merging the lowest-ranked pair first and the leftmost on ties.

    Symbols are stored in a doubly linked list. A heap entry is stale once either of its symbols has changed.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list and never merges.
    symbols = [*word, None]
    next_index = [*range(1, len(symbols)), 0]
    prev_index = list(range(-1, len(word)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class WordTokenCounter:
    """Counts the tokens in each word. ``tokenizers`` is used only to split words into pre-tokens, which merges never cross."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._parts = load_tokenizer(tokenizer_json).pre_tokenizer.pre_tokenize_str

    def __call__(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._count(word) for word in decode_utf8(words).to_pylist()], pa.int32()
        )

    def _count(self, word: str) -> int:
        segments = self._special.split(word)
        n_tokens = len(segments) - 1
        for segment in segments:
            for pre_token, _ in self._parts(segment):
                n_tokens += len(pre_token) - count_merges(pre_token, self._ranks)
        return n_tokens


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_words = pre_tokenize(
        pa.array([token["content"].encode() for token in special_tokens], pa.binary())
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and len(special_words.index) == len(special_tokens)
        and not any(
            token[option]
            for token in special_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "Counting needs a plain byte-level BPE tokenizer without a normalizer."
        )
