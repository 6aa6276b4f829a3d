"""Filter toxic, near-duplicate and benchmark-contaminated documents, then pack the rest into training sequences.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. The data folder must contain the
``documents``, ``labels`` and ``benchmark`` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfledger.llm.decontamination import drop_contaminated
from shelfledger.llm.packing import pack_documents
from shelfledger.llm.queries import TRAINING_TOKENIZER, fit_toxicity, read_corpus_table
from shelfledger.llm.simhash import drop_near_duplicates
from shelfledger.llm.token_ids import resolve_tokenizer_path
from shelfledger.llm.toxicity import drop_toxic
from shelfledger.session import build_session
from shelfledger.workspace import WorkTable, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into 4096-token sequences and return each document's placement."""
    return pack_documents(docs, resolve_tokenizer_path(TRAINING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    Null and empty texts pass the content filters and count as duplicates of each other, so only one is packed.
    Duplicate rows are packed once. The filters pass extra columns through unchanged, and an empty input table
    produces an empty result.
    """
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with WorkTable(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir),
        "corpus",
    ) as work_table:
        for stage in middle_stages:
            work_table.replace(stage(spark, work_table.rows, sf_dir))
        return materialize(last_stage(spark, work_table.rows, sf_dir), "packed-corpus")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
