"""Vectorized tokenization with dictionary encoding, so that expensive work runs once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.batches import binary_array, lengths_to_bounds, byte_view

MAX_CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order. Word ``k`` is ``distinct[index[k]]``, at byte ``starts[k]`` of ``data``.

    Text ``i`` spans the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``text_bounds`` holds the matching byte
    offsets.
    """

    distinct: pa.Array
    index: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | _is_between(data, 0x09, 0x0D)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return _is_between(data | np.uint8(0x20), ord("a"), ord("z"))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and lower-case A-Z."""
    data, text_bounds = byte_view(texts)
    return _words_from_mask(_lower_ascii(data), text_bounds, ~is_whitespace(data))


def extract_normalized_words(texts: pa.Array, joiners: bytes = b"") -> TokenizedTexts:
    """Extract lower-cased words without punctuation, keeping any of ``joiners`` between two word characters."""
    data, text_bounds = byte_view(pc.utf8_lower(decode_utf8(texts)))
    in_word = is_letter(data) | _is_between(data, ord("0"), ord("9")) | (data >= 0x80)
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(
        _is_between(data[:-1], 0xE2, 0xE3) & (data[1:] == 0x80)
    )
    in_word[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    for joiner in joiners:
        positions = (
            np.flatnonzero((data[1:-1] == joiner) & in_word[:-2] & in_word[2:]) + 1
        )
        in_word[
            positions[
                ~np.isin(positions, text_bounds) & ~np.isin(positions + 1, text_bounds)
            ]
        ] = True
    return _words_from_mask(data, text_bounds, in_word)


def split_before(
    data: np.ndarray, text_bounds: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split texts before each byte set in ``split_mask``, without dropping any bytes."""
    is_start = np.append(split_mask, True)
    is_start[text_bounds] = True
    offsets = np.flatnonzero(is_start)
    return _encode(binary_array(data, offsets), offsets[:-1], data, text_bounds)


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.large_string(),
        )


def lookup_indices(vocabulary: pa.Array, distinct: pa.Array) -> np.ndarray:
    """Return the index of each of ``distinct`` in the larger ``vocabulary``, or -1. Only ``distinct`` is hashed."""
    distinct_indices = (
        pc.index_in(vocabulary, value_set=distinct).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(distinct_indices >= 0)
    positions = np.full(len(distinct), -1)
    positions[distinct_indices[matched]] = matched
    return positions


class WordCache:
    """Caches the result of ``compute`` for each word. When full, it evicts all but the words of the latest call."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        positions = lookup_indices(self._words, distinct)
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        # Each concatenation needs a larger buffer, so the allocator would never reuse the freed ones.
        pa.default_memory_pool().release_unused()
        values = self._values.take(positions)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = distinct, values
        return values


def _is_between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | _is_between(data, ord("A"), ord("Z")).view(np.uint8) * np.uint8(0x20)


def _words_from_mask(
    data: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray
) -> TokenizedTexts:
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_bounds] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return _encode(
        binary_array(data[in_word], lengths_to_bounds(ends - starts)),
        starts,
        data,
        text_bounds,
    )


def _encode(
    words: pa.Array, starts: np.ndarray, data: np.ndarray, text_bounds: np.ndarray
) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        bounds,
        data,
        text_bounds,
    )
