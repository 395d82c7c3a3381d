"""Work folders and intermediate tables on shared storage that survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.session import runs_on_one_machine
from tablewright.storage.files import OwnedFolder, SharedPath

# Folders to delete when the innermost ``temporary_tables`` block exits.
_temporary_folders: ContextVar[list[OwnedFolder]] = ContextVar("temporary_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not runs_on_one_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablewright-"))
    return configured_dir or sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a new folder under the shared checkpoint folder."""
    return SharedPath(spark, shared_folder(spark)).new_folder(f"{prefix}_")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving their order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class StagedResult:
    """An intermediate result on shared storage, with metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: dict
    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the staged files; ``rows`` is unreadable afterwards."""
        self.folder.remove()


def stage(rows: DataFrame, **measures: Column) -> StagedResult:
    """Write ``rows`` to Parquet and read them back, truncating their lineage.

    Unlike a checkpoint, the copy is columnar and has accurate size statistics for join planning.
    ``measures`` are global aggregates computed during the write, without a second pass.
    """
    spark = rows.sparkSession
    folder = create_work_folder(spark, "staged")
    _temporary_folders.get([]).append(folder)
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    observed_df = rows.observe(observation, F.count("*").alias("count"), *metric_exprs)
    observed_df.write.mode("append").parquet(str(folder))
    metrics = observation.get
    staged_df = spark.read.schema(rows.schema).parquet(str(folder))
    return StagedResult(staged_df, metrics.pop("count"), metrics, folder)


@contextmanager
def temporary_tables() -> Iterator[Callable[[StagedResult], StagedResult]]:
    """Delete all tables this thread stages in a ``with`` block when it exits, even on error.

    This includes the tables backing DataFrames returned by other operators, which the caller has
    no handle to. Yields a ``keep`` function that transfers a table to the enclosing scope.
    """
    outer_folders = _temporary_folders.get([])
    folders = []

    def keep(table: StagedResult) -> StagedResult:
        folders.remove(table.folder)
        outer_folders.append(table.folder)
        return table

    token = _temporary_folders.set(folders)
    try:
        yield keep
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()
