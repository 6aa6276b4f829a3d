"""Pack tokenized documents into as few training sequences as possible, splitting only those that do not fit."""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from shelfledger.llm.batches import (
    lengths_to_bounds,
    group_bounds,
    map_text_batches,
    expand_ranges,
    text_to_binary,
    rebatch_by_group,
)
from shelfledger.llm.bin_completion import pack_lengths
from shelfledger.llm.token_ids import compute_checksums, broadcast_encoder
from shelfledger.operators.skew import hint_sort_merge_join, repartition_by_keys
from shelfledger.workspace import materialize

CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
CHUNK_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
SEQUENCE_LENGTH = 4096
CHUNKS_PER_BUCKET = 8192
MAX_SEARCH_STEPS = 200_000


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and assign ``sequence_id`` and ``offset`` with :func:`pack_chunks`."""
    return pack_chunks(
        chunk_documents(documents, tokenizer_path, capacity, eos_id), capacity
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into chunks of ``capacity`` tokens (the last may be shorter).

    Each chunk has an index (``piece``), its ``start`` offset in the document, ``length``, ``ids_crc32`` and, if
    ``with_ids`` is set, its token ``ids``. Null or empty text yields one chunk containing only the EOS token.
    Rows with a null or duplicate ``doc_id`` are chunked like any other row.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, eos_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = encoder()(batch["text"])
            n_chunks = -(-np.diff(bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = expand_ranges(0, n_chunks)
            chunk_bounds = np.append(
                bounds[doc_indices] + chunk_indices * capacity, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_bounds),
                "ids_crc32": compute_checksums(ids, chunk_bounds),
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": pa.ListArray.from_arrays(chunk_bounds, ids)}
                    if with_ids
                    else {}
                )
            )

    texts = documents.select(col("doc_id").cast("long"), text_to_binary().alias("text"))
    return map_text_batches(
        texts,
        chunk_batches,
        f"{CHUNK_SCHEMA}, ids ARRAY<INT>" if with_ids else CHUNK_SCHEMA,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_lot: int = CHUNKS_PER_BUCKET,
    max_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Chunks are hashed into buckets of about ``pieces_per_lot`` rows, each with a representative mix of lengths,
    and each bucket is packed by bin completion. Bucketing wastes about half a sequence per bucket. ``max_steps``
    only limits the search for a better packing; every chunk is always packed. Duplicate chunks are all kept and
    are spread across buckets. The result does not depend on how the input is partitioned.
    """
    chunk_counts = materialize(
        chunks.groupBy(*CHUNK_COLUMNS).agg(count("*").alias("copies")), "pieces"
    )
    n_buckets = math.ceil(
        (chunk_counts.agg(F.sum("copies")).first()[0] or 1) / pieces_per_lot
    )
    bucketed_counts = repartition_by_keys(
        distribute_duplicates(chunk_counts, n_buckets), ["lot"]
    ).sortWithinPartitions("lot", *CHUNK_COLUMNS)
    bucketed_chunks = bucketed_counts.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).select(*CHUNK_COLUMNS, "lot")

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["lot"]):
            for start, end in pairwise(group_bounds(batch, ["lot"])):
                yield _pack_bucket(batch[start:end], capacity, max_steps)

    placement_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    return bucketed_chunks.mapInArrow(
        pack_buckets,
        StructType([*bucketed_chunks.drop("lot").schema, *placement_fields]),
    )


def distribute_duplicates(chunk_counts: DataFrame, n_lots: int) -> DataFrame:
    """Distribute each distinct chunk's ``copies`` round-robin across buckets (``lot``), starting at its hash bucket.

    Each chunk yields at most one row per bucket regardless of its count, so no single task explodes all its copies.
    """
    bucket_offset = col("turn")
    copies = col("copies")
    n_buckets = lit(n_lots)
    exploded = chunk_counts.withColumn(
        "turn", explode(sequence(lit(0), least(copies, n_buckets) - 1))
    )
    return exploded.select(
        *CHUNK_COLUMNS,
        ((pmod(xxhash64(*CHUNK_COLUMNS), n_buckets) + bucket_offset) % n_buckets).alias(
            "lot"
        ),
        ceil((copies - bucket_offset) / n_buckets).alias("copies"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, chunks_with_ids: DataFrame
) -> DataFrame:
    """Build training sequences, each with its concatenated token ``ids`` and the start ``offsets`` of its chunks."""
    join_key = struct(*CHUNK_COLUMNS).alias("key")
    token_ids = chunks_with_ids.select(join_key, "ids").dropDuplicates(["key"])
    joined = packed_chunks.select(join_key, "sequence_id", "offset").join(
        hint_sort_merge_join(token_ids), "key"
    )
    sequences = joined.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_bucket(
    bucket: pa.RecordBatch, capacity: int, max_steps: int
) -> pa.RecordBatch:
    lengths = bucket["length"].to_numpy()
    bins = pack_lengths(lengths.tolist(), capacity, max_steps)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slots_per_bin = np.fromiter(map(len, bins), np.int64)
    bin_indices = np.repeat(np.arange(len(bins)), slots_per_bin)
    starts = lengths_to_bounds(slot_lengths)[:-1]
    offsets = starts - starts[lengths_to_bounds(slots_per_bin)[bin_indices]]
    # Chunks of equal length are interchangeable, so assign the n-th shortest chunk to the n-th shortest slot.
    chunk_to_slot = np.empty(len(bucket), np.int64)
    chunk_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    sequence_ids = (bucket["lot"].to_numpy() << 32) + bin_indices[chunk_to_slot]
    packed = bucket.drop_columns("lot").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets[chunk_to_slot]))
