import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from shelfledger import workspace
from shelfledger.session import build_session
from shelfledger.sources.folders import Folder
from shelfledger.sources.tables import TABLE_SCHEMAS
from tests.helpers import append_parquet_file
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Enlarge the code cache because a single JVM compiles the generated code for all tests.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables for a store with a few hundred products."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables in which nearly every row is an edge case."""
    return _write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return _write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_query(spark):
    pool = ThreadPoolExecutor(max_workers=4)
    yield cache(
        lambda query, input_dir: pool.submit(lambda: query(spark, input_dir).toArrow())
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, start_query):
    """Return a query runner. Small jobs leave most cores idle, so it also submits the test's other queries."""
    cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def get_result(query, input_dir: str):
        for case in cases:
            start_query(case.callspec.params["query"], input_dir)
        return start_query(query, input_dir).result()

    return get_result


@pytest.fixture
def no_auto_broadcast(spark):
    """Disable automatic broadcast joins to get the plans used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def scratch(spark, monkeypatch) -> Folder:
    """Redirect this test's scratch tables to a subdirectory of the shared root, isolated from other applications."""
    scratch_dir = workspace.create_scratch_folder(spark, "test")
    monkeypatch.setattr(workspace, "shared_root", lambda spark: scratch_dir)
    return Folder(spark, scratch_dir)


def _write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        for file_rows in (rows[::2], rows[1::2]):
            append_parquet_file(
                output_dir / f"{name}.parquet", file_rows, TABLE_SCHEMAS[name]
            )
    return str(output_dir)
