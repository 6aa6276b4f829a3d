"""Test that sequence packing is valid, matches the brute-force optimum and preserves every token."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, batched, chain

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from shelfledger.llm import queries
from shelfledger.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from shelfledger.llm.packing import (
    CHUNK_SCHEMA,
    CHUNK_COLUMNS,
    assemble_sequences,
    chunk_documents,
    distribute_duplicates,
    pack_documents,
    pack_chunks,
)
from tests.helpers import assert_same_rows, make_df, collect_records
from tests.llm.odd_texts import EDGE_CASE_ROWS, documents


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using a bitmask DP that minimizes (bin count, last bin load) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        candidates = (
            (*best[subset ^ 1 << last], length)
            for last, length in enumerate(lengths)
            if subset >> last & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def expected_chunks(rows: list, encode, capacity: int) -> list[tuple]:
    return [
        (
            doc_id,
            chunk_index,
            chunk_index * capacity,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
        )
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for chunk_index, chunk in enumerate(batched(ids, capacity))
    ]


def count_gapless_sequences(packed_rows: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(1_000):
        capacity = rng.choice([12, 30, 100])
        min_length, max_length = rng.choice(
            [(1, capacity), (capacity // 5, capacity // 2)]
        )
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(1, 11))
        ]
        bins = pack_lengths(lengths, capacity, max_steps=10**6)
        assert (
            sorted(chain.from_iterable(bins)) == sorted(lengths)
            and max(map(sum, bins)) <= capacity
        )
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= len(bins)
            == brute_force_min_bins(lengths, capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert n_improved >= 5


def test_zero_max_steps_falls_back_to_best_fit():
    lengths = [5, 4, 3, 3, 3, 2] * 50
    assert sorted(pack_lengths(lengths, 10, max_steps=0)) == sorted(
        best_fit_decreasing(lengths, 10)
    )
    assert pack_lengths([], 10, max_steps=10) == []


def test_improves_on_best_fit_for_large_batch():
    rng = random.Random(2)
    lengths = [rng.randint(900, 1900) for _ in range(3000)]
    bins = pack_lengths(lengths, 4096, max_steps=200_000)
    assert (
        sorted(chain.from_iterable(bins)) == sorted(lengths)
        and max(map(sum, bins)) <= 4096
    )
    assert len(bins) <= 0.97 * len(best_fit_decreasing(lengths, 4096))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sequences_preserve_all_token_ids_of_edge_case_rows(
    spark, tokenizer_path, ids_of, rows
):
    docs_df = documents(spark, rows)
    packed_df = pack_documents(docs_df, tokenizer_path, capacity=64)
    assert_same_rows(
        packed_df.select(*CHUNK_COLUMNS), expected_chunks(rows, ids_of, 64)
    )

    sequences_df = assemble_sequences(
        packed_df, chunk_documents(docs_df, tokenizer_path, capacity=64, with_ids=True)
    )
    ids_by_sequence = {
        row["sequence_id"]: row["ids"] for row in collect_records(sequences_df)
    }
    packed_rows = collect_records(packed_df)
    assert count_gapless_sequences(packed_rows, 64) == len(ids_by_sequence)
    for row in packed_rows:
        ids = ids_by_sequence[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
        assert zlib.crc32(np.array(ids, "<u4")) == row["ids_crc32"]


def test_duplicate_chunks_are_spread_across_batches_regardless_of_partitioning(spark):
    rows = [(7, 0, 0, 3, 0)] * 1000 + [
        (doc_id, 0, 0, doc_id % 10 + 1, 0) for doc_id in range(2000)
    ]
    chunks_df = make_df(spark, rows, CHUNK_SCHEMA)
    packed_df = pack_chunks(chunks_df, capacity=10, pieces_per_lot=200)
    assert (
        packed_df.groupBy(shiftright("sequence_id", 32))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )
    assert (
        count_gapless_sequences(collect_records(packed_df), 10)
        < 1.06 * sum(row[3] for row in rows) / 10
    )
    assert_same_rows(
        pack_chunks(chunks_df.repartition(5), capacity=10, pieces_per_lot=200),
        packed_df,
    )


def test_packs_sample_into_minimum_number_of_sequences(
    spark, sample_dir, sample_rows, ids_of
):
    packed_rows = collect_records(queries.packed_sequences(spark, sample_dir))
    assert_same_rows(
        [list(row.values())[:5] for row in packed_rows],
        expected_chunks(sample_rows, ids_of, 4096),
    )
    assert count_gapless_sequences(packed_rows, 4096) == math.ceil(
        sum(row["length"] for row in packed_rows) / 4096
    )


@pytest.mark.parametrize("copies", [1, 5, 7, 23, 30_000_000_001])
def test_distributes_duplicates_evenly_without_materializing_them(spark, copies):
    counts_df = make_df(
        spark, [(None, 0, 0, 1, 0, copies)], f"{CHUNK_SCHEMA}, copies BIGINT"
    )
    batch_ids, batch_counts = zip(
        *distribute_duplicates(counts_df, n_lots=7).select("lot", "copies").collect()
    )
    assert len(batch_ids) == len(set(batch_ids) & set(range(7))) == min(copies, 7)
    assert sum(batch_counts) == copies and max(batch_counts) - min(batch_counts) <= 1
