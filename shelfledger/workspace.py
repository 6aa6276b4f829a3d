"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.folders import Folder


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    folder = _create_folder(spark, label)
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table so that several steps can read it without recomputation.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column pruning
    for each reader and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits."""
    folder = _create_folder(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


class WorkTable:
    """Materialized state of an iterative job. Only the latest ``rows`` are kept, until the ``with`` block exits."""

    def __init__(self, rows: DataFrame, label: str):
        self._label = label
        self._stored = ExitStack()
        self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Materialize ``rows``, which may be derived from the current state, then delete the old state."""
        exit_stack = ExitStack()
        self.rows = exit_stack.enter_context(materialized(rows, self._label))
        self._stored.close()
        self._stored = exit_stack

    def __enter__(self) -> "WorkTable":
        return self

    def __exit__(self, *exc_info) -> None:
        self._stored.close()


def _create_folder(spark: SparkSession, label: str) -> Folder:
    folder = Folder(
        spark,
        f"{shared_root(spark).rstrip('/')}/shelfledger-{label}-{uuid.uuid4().hex}",
    )
    folder.create()
    return folder


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
