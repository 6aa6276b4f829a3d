"""Read and write a tokenized corpus as files of range-coded blocks, in ascending ``doc_id`` order.

Each block holds whole documents, is encoded with a fresh model and has a checksum, so any task can decode and
verify it independently. Blocks are stored as Parquet rows, with one file per shard of the id range. Spark's
commit protocol therefore keeps the output consistent when tasks fail, on any file system Spark can write to.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from shelfledger.llm.batches import lengths_to_bounds, map_text_batches, text_to_binary
from shelfledger.llm.range_coder import CorruptBlockError, decode_block, encode_block
from shelfledger.llm.token_ids import (
    DocumentEncoder,
    compute_checksums,
    broadcast_encoder,
)
from shelfledger.operators.skew import broadcast_if_small

BLOCK_SCHEMA = (
    "shard INT, start_in_shard BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "checksum BIGINT, code BINARY"
)
IDS_PER_BLOCK = 1 << 20
# Rows are large and already compressed. Small row groups bound reader memory and keep files splittable.
WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 1,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Write each row's token ids, terminated by ``end_id``, to the new directory ``path``.

    A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all written, ordered by text
    hash, and null ids sort last. A block is flushed once it reaches ``ids_per_block``; documents are never split,
    so it may exceed that size. Texts are shuffled once, before tokenization, since they are smaller than their ids.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        offset = 0
        for block in _iter_blocks(batches, get_encoder(), ids_per_block):
            doc_ids = pa.array([doc_id for doc_id, _ in block], pa.int64())
            lengths, ids = np.array([len(ids) for _, ids in block]), np.concatenate(
                [ids for _, ids in block]
            )
            yield pa.record_batch(
                {
                    "shard": shard,
                    "start_in_shard": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(block)], doc_ids),
                    "lengths": [lengths],
                    "checksum": [_block_checksum(doc_ids, lengths, ids)],
                    "code": [encode_block(ids)],
                }
            )
            offset += len(ids)

    texts = documents.select(col("doc_id").cast("long"), text_to_binary().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_text_batches(shards, encode_shard, BLOCK_SCHEMA).write.options(
        **WRITER_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens``, ``ids_crc32`` and ``ids``.

    Every block is decoded and verified even if ``with_ids`` is False. A corrupt block fails the job.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            doc_ids = block["doc_ids"].values
            lengths = block["lengths"].values.to_numpy()
            ids = decode_block(block["code"].as_py())
            bounds = lengths_to_bounds(lengths)
            if _block_checksum(doc_ids, lengths, ids) != block["checksum"].as_py():
                raise CorruptBlockError(
                    f"Wrong checksum at id {block['start_in_shard']} of shard {block['shard']}."
                )
            columns = {
                "shard": pa.repeat(block["shard"], len(doc_ids)),
                "doc_id": doc_ids,
                "start": bounds[:-1] + block["start_in_shard"].as_py(),
                "n_tokens": lengths,
                "ids_crc32": compute_checksums(ids, bounds),
            }
            yield pa.record_batch(
                columns
                | ({"ids": pa.ListArray.from_arrays(bounds, ids)} if with_ids else {})
            )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    schema = "shard INT, doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    documents = blocks.mapInArrow(
        decode_blocks, f"{schema}, ids ARRAY<INT>" if with_ids else schema
    )
    with_offsets = documents.join(
        broadcast_if_small(_compute_shard_offsets(blocks)), "shard"
    )
    return with_offsets.withColumn("start", col("start") + col("shard_start")).drop(
        "shard", "shard_start"
    )


def _compute_shard_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each shard's global token offset. The unpartitioned window processes only one row per file."""
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    return shard_sizes.select(
        "shard",
        (F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")).alias(
            "shard_start"
        ),
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, ids_per_block: int
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    block, n_ids = [], 0
    for batch in batches:
        ids, bounds = encoder(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1])
        ):
            block.append((doc_id, token_ids))
            n_ids += len(token_ids)
            if n_ids >= ids_per_block:
                yield block
                block, n_ids = [], 0
    if block:
        yield block


def _block_checksum(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> int:
    metadata = np.concatenate([doc_ids.fill_null(0).to_numpy(), lengths]).astype("<i8")
    return zlib.crc32(ids.astype("<u4"), zlib.crc32(metadata))
