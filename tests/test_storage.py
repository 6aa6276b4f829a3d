"""Tests for table write semantics and recovery from interrupted writes."""

import csv
import itertools
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from shelfledger.cli import main
from shelfledger.plans.current_catalog import CurrentCatalog
from shelfledger.plans.maintenance import backfill, compact
from shelfledger.plans.raw_files import clean_from_csv, validate_raw
from shelfledger.queries.cleaning import CLEAN_PRODUCTS_SQL
from shelfledger.sources import merged
from shelfledger.sources.csv_files import read_raw_csv, write_raw_csv
from shelfledger.sources.folders import Folder
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.schemas import (
    HISTORY_SCHEMA,
    HISTORY_COLUMNS,
    RAW_SCHEMA,
    RAW_COLUMNS,
)
from shelfledger.sources.tables import read_table
from shelfledger.workspace import materialized, create_scratch_folder, shared_root
from tests.helpers import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    append_parquet_file,
    collect_records,
    collect_sorted_rows,
    stored_rows,
)
from tests.small_shop import expected_history_rows

JANUARY, FEBRUARY, MARCH = (
    expected_history_rows(f"2024-{month:02}-01 06:00") for month in (1, 2, 3)
)


@pytest.fixture
def history(spark, tmp_path):
    table = HistoryTable(spark, tmp_path / "shop's 100% history").create()
    table.append(make_df(spark, JANUARY + FEBRUARY * 2, HISTORY_SCHEMA))
    return table


def list_partition_files(history: HistoryTable, run_prefix: str = "") -> set[Path]:
    return set(Path(history.folder.path).glob(f"scrapy_time={run_prefix}*/*.parquet"))


def test_create_is_idempotent_and_drop_preserves_data(spark, history):
    assert_same_rows(history.create().read(), JANUARY + FEBRUARY * 2)
    history.drop()
    assert not spark.catalog.tableExists(history.name)
    assert_same_rows(history.create().read(), JANUARY + FEBRUARY * 2)


def test_create_rejects_name_registered_at_another_location(spark, history, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        HistoryTable(spark, tmp_path / "elsewhere", history.name).create()


def test_append_matches_columns_by_name_and_keeps_existing_files(spark, history):
    files_before = list_partition_files(history)
    df = make_df(spark, JANUARY, HISTORY_SCHEMA)
    history.append(df.select(*reversed(df.columns)))
    assert_same_rows(history.read(), (JANUARY + FEBRUARY) * 2)
    assert files_before < list_partition_files(history)


def test_temporary_files_from_failed_append_are_never_committed(spark, history):
    stale_task_dir = (
        Path(history.folder.path) / "_temporary" / "0" / "task_1_0001_m_000000"
    )
    make_df(spark, MARCH, HISTORY_SCHEMA).write.partitionBy("scrapy_time").parquet(
        str(stale_task_dir)
    )
    history.append(make_df(spark, MARCH, HISTORY_SCHEMA))
    assert_same_rows(history.read(), JANUARY + FEBRUARY * 2 + MARCH)


def test_unpartitioned_table_is_rejected_but_can_be_imported(spark, tmp_path):
    append_parquet_file(tmp_path / "flat", JANUARY, HISTORY_SCHEMA)
    with pytest.raises(ValueError, match="not partitioned"):
        HistoryTable(spark, tmp_path / "flat").create()
    main(
        ["adopt", f"--source={tmp_path / 'flat'}", f"--history={tmp_path / 'history'}"]
    )
    assert_same_rows(HistoryTable(spark, tmp_path / "history").read(), JANUARY)


def test_importing_database_export_preserves_ids_and_nulls(spark, tmp_path):
    csv_line = '0100001002,0100001,002,"",,slim_fit,24.99,,,90.0,0.0,2.0,8.0,"2024-01-01 06:00:00.000000"'
    (tmp_path / "export.csv").write_text(f"{','.join(HISTORY_COLUMNS)}\n{csv_line}\n")
    main(
        [
            "adopt",
            f"--source={tmp_path / 'export.csv'}",
            f"--history={tmp_path / 'history'}",
        ]
    )
    assert_same_rows(
        HistoryTable(spark, tmp_path / "history").read(),
        [(*JANUARY[1][:3], "", None, *JANUARY[1][5:])],
    )


def test_replace_overwrites_only_matching_partitions(spark, history):
    february_files = list_partition_files(history, "2024-02")
    history.replace(make_df(spark, JANUARY[:1] + MARCH, HISTORY_SCHEMA))
    history.replace(make_df(spark, [], HISTORY_SCHEMA))
    assert_same_rows(history.read(), JANUARY[:1] + FEBRUARY * 2 + MARCH)
    assert february_files and list_partition_files(history, "2024-02") == february_files


def test_compaction_rewrites_only_partitions_with_duplicates(history):
    january_files = list_partition_files(history, "2024-01")
    compact(history)
    assert_same_rows(history.read(), JANUARY + FEBRUARY)
    assert january_files and list_partition_files(history, "2024-01") == january_files
    compacted_files = list_partition_files(history)
    compact(history)
    assert list_partition_files(history) == compacted_files


def test_compaction_distinguishes_duplicates_from_near_duplicates(spark, history):
    near_duplicates = [
        {},
        {"color": ""},
        {"fit": ""},
        {"cotton": 0.0},
        {"polyester": 0.0},
    ]
    near_duplicates += [
        {"product_id": "1", "color": color, "fit": fit}
        for color, fit in (("ab", "c"), ("a", "bc"), ("A", "bc"))
    ]
    duplicates = [
        {"product_price": price}
        for price in (None, None, 0.0, -0.0, math.nan, -math.nan)
    ]
    rows = [{**row, "scrapy_time": datetime(2024, 3, 1)} for row in near_duplicates]
    rows += [
        {**row, "scrapy_time": datetime(2024, 4, 1 + i // 2)}
        for i, row in enumerate(duplicates)
    ]
    history.append(make_df(spark, rows, HISTORY_SCHEMA))
    march_files = list_partition_files(history, "2024-03")
    compact(history)
    assert (
        history.read().count()
        == history.read().distinct().count()
        == len(JANUARY + FEBRUARY + near_duplicates) + 3
    )
    assert march_files and list_partition_files(history, "2024-03") == march_files


def test_compacting_empty_history_is_noop(spark, tmp_path):
    history = HistoryTable(spark, tmp_path / "history").create()
    compact(history)
    assert history.read().isEmpty()


def test_partition_lost_in_interrupted_rewrite_is_recovered(
    spark, history, tmp_path, monkeypatch
):
    def fail_during_replace(df):
        next(iter(list_partition_files(history, "2024-02"))).parent.rename(
            tmp_path / "lost"
        )
        raise InterruptedError

    monkeypatch.setattr(history, "replace", fail_during_replace)
    with pytest.raises(InterruptedError):
        compact(history)

    reopened_table = HistoryTable(spark, history.folder.path).create()
    assert_same_rows(reopened_table.read(), JANUARY + FEBRUARY)
    reopened_table.replace(make_df(spark, FEBRUARY[:1], HISTORY_SCHEMA))
    assert_same_rows(reopened_table.create().read(), JANUARY + FEBRUARY[:1])


def test_backfill_is_idempotent(spark, history, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_details")
    run_events_df = read_table(spark, odd_dir, "crawl_runs")
    assert [
        row[1] for row in collect_sorted_rows(backfill(history, raw_df, run_events_df))
    ].count("loaded") == 3
    loaded_files = list_partition_files(history)
    assert {
        row["action"]
        for row in collect_records(backfill(history, raw_df, run_events_df))
    } == {"kept"}
    assert list_partition_files(history) == loaded_files


def test_late_arriving_run_updates_first_seen_without_overwriting_newer_values(
    spark, tmp_path
):
    def make_observation(product_id: str, month: int, price: float | None) -> dict:
        return {
            "product_id": product_id,
            "product_price": price,
            "scrapy_time": datetime(2024, month, 1),
        }

    catalog = CurrentCatalog(spark, tmp_path / "catalog")
    catalog.merge(
        make_df(
            spark,
            [
                make_observation("a", 3, None),
                make_observation("b", 3, 30.0),
                make_observation("c", 3, 5.0),
            ],
            HISTORY_SCHEMA,
        )
    )
    catalog.merge(
        make_df(
            spark,
            [
                make_observation("a", 1, 10.0),
                make_observation("b", 3, 35.0),
                make_observation("d", 1, 7.0),
            ],
            HISTORY_SCHEMA,
        )
    )
    january = datetime(2024, 1, 1)
    march = datetime(2024, 3, 1)
    assert_same_rows(
        catalog.read().select("product_id", "product_price", "first_seen", "last_seen"),
        [
            ("a", None, january, march),
            ("b", 35.0, march, march),
            ("c", 5.0, march, march),
            ("d", 7.0, january, january),
        ],
    )


def test_small_merges_keep_existing_files_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    def upsert_articles(n_articles: int, price: float) -> set[Path]:
        observation = {"product_price": price, "scrapy_time": datetime(2024, 1, 1)}
        rows = [{"product_id": str(i), **observation} for i in range(n_articles)]
        CurrentCatalog(spark, tmp_path).merge(make_df(spark, rows, HISTORY_SCHEMA))
        return set(tmp_path.glob("bucket=*/*.parquet"))

    def count_by_price():
        return CurrentCatalog(spark, tmp_path).read().groupBy("product_price").count()

    monkeypatch.setattr(merged, "MERGES_PER_COMPACTION", 2)
    initial_files = upsert_articles(5_000, 10.0)
    added_files = upsert_articles(40, 20.0) - initial_files
    assert (
        all(map(Path.exists, initial_files))
        and spark.read.parquet(*map(str, added_files)).count() == 40
    )
    assert_same_rows(count_by_price(), [(10.0, 4_960), (20.0, 40)])

    upsert_articles(3_000, 30.0)
    assert (
        not upsert_articles(10, 5.0) & initial_files
        and spark.read.parquet(str(tmp_path)).count() == 5_000
    )
    upsert_articles(1, 1.0)
    assert_same_rows(
        count_by_price(), [(1.0, 1), (5.0, 9), (10.0, 2_000), (30.0, 2_990)]
    )


def test_append_registers_only_new_partitions(spark, history, monkeypatch):
    statements = []
    run_statement = history._sql_in_utc
    monkeypatch.setattr(
        history, "_sql_in_utc", lambda sql: (statements.append(sql), run_statement(sql))
    )
    # This timestamp falls in a DST gap, so it does not exist in the session time zone.
    dst_gap_rows = expected_history_rows("2024-03-10 02:30")
    history.append(make_df(spark, JANUARY + dst_gap_rows, HISTORY_SCHEMA))
    assert [statement.count("PARTITION") for statement in statements] == [1]
    assert_same_rows(history.create().read(), (JANUARY + FEBRUARY) * 2 + dst_gap_rows)
    assert len(statements) == 1


def test_csv_roundtrip_is_lossless(spark, tmp_path):
    # Synthetic values: every string of up to three characters that CSV readers treat specially.
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "#", "\0", "\ufeff", "é"]
    special_strings = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    values = [None, "007", "null", "\\N", "fit", "long, " * 20_000, *special_strings]
    rows = [(value,) * len(RAW_COLUMNS) for value in values] + [RAW_COLUMNS]
    write_raw_csv(make_df(spark, rows, RAW_SCHEMA), str(tmp_path / "csv"))
    assert_same_rows(read_raw_csv(spark, str(tmp_path / "csv")), rows)

    stdlib_rows = []
    for path in (tmp_path / "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += list(csv.DictReader(file))
    assert_same_rows(stdlib_rows, [[value or "" for value in row] for row in rows])


def test_cleaning_restarts_from_csv(spark, odd_dir, tmp_path):
    write_raw_csv(read_table(spark, odd_dir, "raw_details"), str(tmp_path / "csv"))
    clean_df = clean_from_csv(spark, str(tmp_path / "csv"), str(tmp_path / "clean"))
    assert_same_rows(clean_df, run_duckdb_query(odd_dir, CLEAN_PRODUCTS_SQL))


def test_csv_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_raw_csv(make_df(spark, [], RAW_SCHEMA), str(tmp_path))


def test_validation_splits_input_into_valid_and_quarantined_rows(
    spark, odd_dir, tmp_path
):
    quarantined_df = validate_raw(
        read_table(spark, odd_dir, "raw_details"), str(tmp_path / "raw")
    )
    valid_df = spark.read.parquet(str(tmp_path / "raw" / "status=sound"))
    assert all(row["reasons"] for row in collect_records(quarantined_df))
    assert not any(row["reasons"] for row in collect_records(valid_df))
    assert_same_rows(
        valid_df.union(quarantined_df).drop("reasons"),
        stored_rows(odd_dir, "raw_details"),
    )


def test_scratch_tables_use_shared_root_and_are_deleted_on_exit(spark):
    assert create_scratch_folder(spark, "test").startswith(shared_root(spark))
    with materialized(spark.range(3), "test") as df:
        file = Folder(spark, df.inputFiles()[0])
        assert df.count() == 3 and file.exists()
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_preexisting_folder_is_never_removed(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create()
    with pytest.raises(PermissionError):
        folder.remove()
    assert tmp_path.exists()
