"""Test that each pipeline stage drops only the rows it targets. The insults are synthetic test data."""

import random

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, append_parquet_file
from tests.llm.odd_texts import EDGE_CASE_ROWS, documents, generate_random_text
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.llm.test_packing import expected_chunks
from tests.llm.test_toxicity import LABELS_SCHEMA


def write_tables(spark, output_dir, rows: list, items: list, labels: list) -> str:
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    append_parquet_file(output_dir / "benchmark.parquet", items, ITEMS_SCHEMA)
    append_parquet_file(output_dir / "labels.parquet", labels, LABELS_SCHEMA)
    return str(output_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path, ids_of):
    rng = random.Random(0)
    clean_rows = [(doc_id, generate_random_text(rng, 3000)) for doc_id in range(10)]
    item_text = generate_random_text(rng, 20)
    dropped_by_stage = {
        "toxicity": [(20, f"{generate_random_text(rng, 100)} you worthless idiot")],
        "simhash_near_dedup": [
            (21, clean_rows[0][1].replace("a", "A")),
            (22, f"{clean_rows[1][1]} more"),
        ],
        "benchmark_decontamination": [
            (
                23,
                f"{generate_random_text(rng, 5000)} {item_text}. {generate_random_text(rng, 10)}",
            )
        ],
    }
    remaining_rows = clean_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        remaining_rows,
        [(1, item_text)],
        [(doc_id, 0) for doc_id, _ in clean_rows],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        filtered_df = spark.read.parquet(f"{data_dir}/{name}")
        remaining_rows = [
            row for row in remaining_rows if row not in dropped_by_stage[name]
        ]
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df.select("doc_id", "text"), remaining_rows)
        docs_df = filtered_df
    assert_same_rows(
        pack(spark, docs_df, data_dir).drop("sequence_id", "offset"),
        expected_chunks(clean_rows, ids_of, 4096),
    )


@pytest.mark.parametrize(
    ("rows", "n_kept"),
    [(EDGE_CASE_ROWS, len(EDGE_CASE_ROWS) - 5), ([], 0)],
    ids=["odd", "empty"],
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows, n_kept):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [], []))
    assert packed_df.filter("piece = 0").count() == n_kept
