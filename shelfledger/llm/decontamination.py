"""Benchmark decontamination using size-partitioned MinHash containment search.

An item's containment is the fraction of its distinct word shingles that appear in a document. The MinHash of a
long document would rarely collide with that of a short item, so items are partitioned by size, and for each
partition documents are hashed in segments of a comparable size (based on Zhu et al., LSH Ensemble, 2016).

For an item with n shingles and containment t, and segments of w shingles, a single hash function gives the item
and some segment the same MinHash value with probability at least t * n / (n + w), regardless of where the shingles
occur. Each partition uses enough hash functions to keep the false negative rate below the configured bound.
Every candidate is then verified against the exact shingle sets.

Boilerplate shared by many items, such as a question prefix, would make all of them candidates wherever it appears.
It is excluded from signatures, and t becomes the fraction of the remaining shingles that a matching text must have.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfledger.llm.batches import (
    apply_text_udf,
    broadcast_lazy,
    expand_ranges,
    text_to_binary,
)
from shelfledger.llm.words import TokenizedTexts, extract_normalized_words
from shelfledger.operators.skew import hint_sort_merge_join
from shelfledger.workspace import materialize

MATCHES_SCHEMA = "ARRAY<STRUCT<item_id BIGINT, containment DOUBLE>>"
MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)
MAX_INDEX_BYTES = 16 << 20
SHINGLES_PER_CHUNK = 1 << 16
PREFILTER_SIZE = 1 << 20
BOILERPLATE_ITEM_THRESHOLD = 16


@dataclass(frozen=True)
class ContainmentRule:
    """Shingle width, containment threshold and maximum false negative rate for matching items to documents."""

    shingle_words: int = 5
    min_share: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_share <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"Impossible settings: {self}")


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``: the ``item_id`` and exact ``containment`` of each item found.

    Case and punctuation are ignored. An item shorter than one shingle must appear in full, and an item with no
    words never matches. Null and empty documents have no matches. Documents with a null or duplicate id are
    searched like any other; duplicate items are counted once.

    Items are broadcast in shards of about ``index_bytes`` of text. With a single shard, documents are scanned once
    with no shuffle. Larger benchmarks take one pass per shard, so a task never holds more than one shard.
    """
    return _search(
        documents.select("doc_id", "text"), benchmark, rule, index_bytes
    ).select("row.doc_id", "matches")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_benchmark_items` finds no matches."""
    return (
        _search(documents, benchmark, rule, index_bytes)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _search(
    documents: DataFrame, benchmark: DataFrame, rule: ContainmentRule, index_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``matches``."""
    items = benchmark.select(
        col("item_id").cast("long"), text_to_binary().alias("text")
    )
    n_shards = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / index_bytes
    )

    def search_shard(shard: int) -> Column:
        shard_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard)
            .distinct()
            .toArrow()
        )
        get_index = broadcast_lazy(
            benchmark.sparkSession, lambda: BenchmarkIndex(shard_items, rule)
        )
        return apply_text_udf(
            documents, lambda texts: get_index().search(texts), MATCHES_SCHEMA
        )

    join_key = struct("doc_id", xxhash64(text_to_binary())).alias("key")
    results = documents.select(
        join_key, struct("*").alias("row"), search_shard(0).alias("matches")
    )
    if n_shards > 1:
        shard_results = (
            documents.select(join_key, explode(search_shard(shard)).alias("match"))
            for shard in range(1, n_shards)
        )
        extra_matches = reduce(
            DataFrame.union,
            (materialize(matches, "matches") for matches in shard_results),
        )
        extra_by_key = hint_sort_merge_join(
            extra_matches.distinct()
            .groupBy("key")
            .agg(collect_list("match").alias("further"))
        )
        all_matches = concat("matches", coalesce("further", array()))
        results = results.join(extra_by_key, "key", "left").withColumn(
            "matches", all_matches
        )
    return results.select("row", sort_array("matches").alias("matches"))


class BenchmarkIndex:
    """MinHash index of benchmark items, partitioned by shingle width and item size."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words = extract_normalized_words(items["text"].combine_chunks())
        self._widths = np.minimum(self._words.counts, rule.shingle_words).tolist()
        shingles = {
            item: np.unique(_hash_shingles(word_hashes, self._widths[item]))
            for item, word_hashes in enumerate(
                np.split(_hash_words(self._words), self._words.bounds[1:-1])
            )
            if len(word_hashes)
        }
        items_by_size, thresholds = defaultdict(dict), {}
        for item, filtered_shingles, threshold in _remove_boilerplate_shingles(
            shingles, rule.min_share
        ):
            items_by_size[
                self._widths[item], 1 << len(filtered_shingles).bit_length() - 1
            ][item] = filtered_shingles
            thresholds[item] = threshold
        self._partitions = defaultdict(list)
        for (width, min_size), members in items_by_size.items():
            min_containment = min(map(thresholds.get, members))
            self._partitions[width].append(
                SizePartition(members, min_size, min_containment, rule.miss_probability)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text."""
        words = extract_normalized_words(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, width), candidates in groupby(
            self.candidates(words), key=lambda candidate: candidate[:2]
        ):
            text_shingles = _build_shingle_set(words, text_idx, width)
            for *_, item in candidates:
                item_shingles = _build_shingle_set(self._words, item, width)
                if (
                    containment := len(item_shingles & text_shingles)
                    / len(item_shingles)
                ) >= self._rule.min_share:
                    matches[text_idx].append((self._item_ids[item], containment))
        return pa.array(matches, MATCHES_ARROW_TYPE)

    def candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, shingle width, item) candidates to verify, buffering only one text's at a time."""
        word_hashes = _hash_words(words)
        for width, partitions in self._partitions.items():
            shingles, counts = _hash_shingles(word_hashes, width), np.maximum(
                words.counts - width + 1, 0
            )
            pairs = heapq.merge(
                *(
                    partition.probe(shingles, words.bounds, counts)
                    for partition in partitions
                )
            )
            yield from ((text_idx, width, item) for text_idx, item in pairs)


class SizePartition:
    """Index of items with ``min_size`` up to twice that many shingles, of which a match has ``min_containment``."""

    def __init__(
        self,
        members: dict[int, np.ndarray],
        min_size: int,
        min_containment: float,
        miss_probability: float,
    ):
        self._segment_size = 2 * min_size
        collision_probability = (
            min_containment * min_size / (min_size + self._segment_size)
        )
        n_hashes = math.ceil(
            math.log(miss_probability) / math.log1p(-collision_probability)
        )
        self._multipliers = (
            np.random.default_rng(min_size).integers(
                1 << 32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )
        minhashes = np.stack(
            [
                np.outer(self._multipliers, shingles).min(axis=1)
                for shingles in members.values()
            ]
        )
        keys = (np.arange(n_hashes) << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.repeat(list(members), n_hashes)[order]
        self._sieve = np.zeros(PREFILTER_SIZE, bool)
        self._sieve[minhashes % PREFILTER_SIZE] = True

    def probe(
        self, shingles: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield sorted (text index, item) pairs that share a MinHash. Text i has ``counts[i]`` shingles at ``offsets[i]``."""
        hits = np.unique(
            np.concatenate(
                [np.empty(0, np.int64), *self._hits(shingles, offsets, counts)]
            )
        )
        text_indices, positions = np.divmod(hits, 1 << 32)
        n_items = (
            np.searchsorted(self._keys, self._keys[positions], "right") - positions
        )
        for start, end in pairwise(
            [*np.unique(text_indices, return_index=True)[1], len(text_indices)]
        ):
            items = np.unique(
                self._items[expand_ranges(positions[start:end], n_items[start:end])]
            )
            yield from ((int(text_indices[start]), item) for item in items.tolist())

    def _hits(
        self, shingles: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield collisions packed as ``text_idx << 32 | position``, where ``position`` is that of the first matching key."""
        n_segments = -(-counts // self._segment_size)
        text_indices = np.repeat(np.arange(len(counts)), n_segments)
        starts = (
            offsets[text_indices] + expand_ranges(0, n_segments) * self._segment_size
        )
        last_indices = offsets[text_indices] + counts[text_indices] - 1
        segment_offsets = np.arange(self._segment_size)[:, None]
        chunk_size = -(-SHINGLES_PER_CHUNK // self._segment_size)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(text_indices), chunk_size)
        ):
            segments = shingles.take(
                np.minimum(starts[chunk] + segment_offsets, last_indices[chunk])
            )
            minhashes = np.stack(
                [
                    (segments * multiplier).min(axis=0)
                    for multiplier in self._multipliers
                ]
            )
            hash_idx, segment_idx = self._sieve.take(
                minhashes & (PREFILTER_SIZE - 1)
            ).nonzero()
            keys = hash_idx << 32 | minhashes[hash_idx, segment_idx]
            positions = np.searchsorted(self._keys, keys)
            yield np.unique(
                (text_indices[chunk][segment_idx] << 32 | positions)[
                    self._keys.take(positions, mode="clip") == keys
                ]
            )


def _remove_boilerplate_shingles(
    shingles: dict[int, np.ndarray], min_containment: float
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Yield each item, its shingles with boilerplate removed, and the containment threshold for those shingles.

    The most frequent shingles are removed first, and only while the threshold stays at least half of ``min_containment``.
    """
    unique_shingles, n_items = np.unique(
        np.concatenate([np.empty(0, np.uint32), *shingles.values()]), return_counts=True
    )
    for item, item_shingles in shingles.items():
        frequencies = n_items[np.searchsorted(unique_shingles, item_shingles)]
        n_removed = min(
            int((frequencies >= BOILERPLATE_ITEM_THRESHOLD).sum()),
            int(len(item_shingles) * min_containment / (2 - min_containment) - 1e-9),
        )
        filtered_shingles = item_shingles[
            np.argsort(-frequencies, kind="stable")[n_removed:]
        ]
        yield item, filtered_shingles, (
            min_containment * len(item_shingles) - n_removed
        ) / len(filtered_shingles)


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(False)), np.uint64
    )[words.index]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of each sliding window of ``width`` words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _build_shingle_set(
    words: TokenizedTexts, text_idx: int, width: int
) -> set[tuple[bytes, ...]]:
    tokens = (
        words.distinct.take(
            words.index[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        )
        .to_numpy(False)
        .tolist()
    )
    return set(zip(*(tokens[offset:] for offset in range(width))))
