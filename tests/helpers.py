"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.sources.tables import TABLE_SCHEMAS, table_path


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null and naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(table_dir: Path, rows: list, schema: str) -> None:
    """Write the rows as a new Parquet part file in the table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return collect_records(pq.read_table(table_path(data_dir, table_name)))


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dicts, converting timestamps to naive UTC."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def collect_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    rows = table if isinstance(table, list) else collect_records(table)
    return sorted(
        (tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows),
        key=_sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
