"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. A written table cuts the lineage, outlives any
executor, and has a known size, from which Spark decides whether it can be broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources.files import Location, ManagedFolder

_scratch_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return context.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a work folder under the shared directory."""
    return Location(spark, f"{get_shared_folder(spark)}/newsloom").new_folder(purpose)


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return ``output_folder`` if given, otherwise the URI of a new work folder."""
    return output_folder or create_work_folder(spark, purpose).uri


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Persist ``rows`` as Parquet until the enclosing ``scratch`` block or the application ends."""
    return _persist_to_scratch(rows, create_work_folder(rows.sparkSession, purpose))


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, delete everything materialized in the ``with`` block, e.g. for one micro-batch."""
    folders: list[ManagedFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


class IterationState:
    """Materialized state of an iterative algorithm. Only the latest iteration is retained."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state before deleting the previous one, which it may depend on."""
        previous, self._folder = self._folder, create_work_folder(
            rows.sparkSession, self._purpose
        )
        materialized_df = _persist_to_scratch(rows, self._folder)
        if previous:
            previous.remove()
        return materialized_df


def get_partition_count(materialized_df: DataFrame) -> int:
    """Return a materialized DataFrame's file count (at least 1), which scales with its size."""
    return max(len(materialized_df.inputFiles()), 1)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for reuse within a ``with`` block and delete the files on exit."""
    folder = create_work_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


def _persist_to_scratch(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    tracked_folders = _scratch_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    materialized_df = _write_and_read(rows, folder)
    if tracked_folders is None:
        folder.remove_at_exit()
    return materialized_df


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
