"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once."""

import os
import zlib
from collections.abc import Callable, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfledger.llm.batches import lengths_to_bounds, byte_view, broadcast_lazy
from shelfledger.llm.words import (
    WordCache,
    TokenizedTexts,
    decode_utf8,
    split_before,
    is_whitespace,
    is_letter,
)

TOKEN_IDS_ARROW_TYPE = pa.list_(pa.int32())
WORDS_PER_CALL = 64
PROBE_TEXT = "It's 12 o'clock,  they said.\n\nÉtÉ\t ́a  b... 日本語, x.y \r\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default since each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts where common pre-tokenizers also split: before whitespace, and between a letter and ``.`` or ``,``."""
    data, text_bounds = byte_view(texts)
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = is_space[1:] & ~is_space[:-1]
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3. Never split a whitespace run.
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:] |= is_letter(data[:-1]) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return split_before(data, text_bounds, is_boundary)


class DocumentEncoder:
    """Encodes texts without adding special tokens, and appends ``end_id`` to each.

    If the tokenizer drops whitespace and splits on punctuation, it is run only on uncached words.
    Otherwise it is run on whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._end = pa.array([[end_id]], TOKEN_IDS_ARROW_TYPE)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._memo = (
            WordCache(self._encode_words) if self._reads_word_by_word() else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the bounds of each text's ids."""
        if self._memo:
            words = pre_tokenize(texts)
            id_lists = self._memo(words.distinct)
            index = words.index
            bounds = words.bounds
        else:
            id_lists = pa.array(
                (self._encode([text.as_py()])[0] for text in decode_utf8(texts)),
                TOKEN_IDS_ARROW_TYPE,
            )
            index = np.arange(len(texts))
            bounds = np.arange(len(texts) + 1)
        encoded = pa.concat_arrays([id_lists, self._end]).take(
            np.insert(index, bounds[1:], len(id_lists))
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            bounds + np.arange(len(bounds))
        ].astype(np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _reads_word_by_word(self) -> bool:
        probe = PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        words = pre_tokenize(pa.array([probe.encode()]))
        probe_ids, whitespace_ids = self._encode([probe, " \t\r\n"])
        return (
            not whitespace_ids
            and probe_ids
            == self._encode_words(words.distinct)
            .take(words.index)
            .flatten()
            .to_pylist()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Alphabetic words are joined to save tokenizer calls, then split at end-of-word tokens."""
        strings = pc.ascii_ltrim_whitespace(decode_utf8(words))
        is_alpha = pc.utf8_is_alpha(strings).to_numpy(zero_copy_only=False)
        alpha_batches = map(
            self._encode_together,
            batched(strings.filter(is_alpha).to_numpy(False), WORDS_PER_CALL),
        )
        ids, lengths = map(
            np.concatenate,
            zip(
                *alpha_batches,
                self._encode_apart(strings.filter(~is_alpha).to_numpy(False)),
            ),
        )
        alpha_first_order = np.argsort(~is_alpha, kind="stable")
        return pa.ListArray.from_arrays(lengths_to_bounds(lengths), ids).take(
            np.argsort(alpha_first_order, kind="stable")
        )

    def _encode_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._encode([" ".join(words)])[0], np.int32)
        word_ends = self._ends_word[ids].nonzero()[0]
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._encode_apart(words)
        )

    def _encode_apart(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_word = [
            ids
            for batch in batched(words, WORDS_PER_CALL)
            for ids in self._encode(list(batch))
        ]
        return np.fromiter(chain.from_iterable(ids_per_word), np.int32), np.fromiter(
            map(len, ids_per_word), np.int64
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a getter for a per-worker encoder. The file is read on the driver, so executors need no copy of it."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return broadcast_lazy(spark, lambda: DocumentEncoder(tokenizer_json, end_id))


def compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each slice of ids, serialized as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<u4")
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())],
        np.int64,
    )
