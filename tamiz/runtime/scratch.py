"""Materialize intermediate tables to shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tamiz.runtime.filesystem import ManagedFolder, escape_glob, release_shuffle_files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_STEPS_FOLDER_SETTING = "spark.tamiz.stepsFolder"
_ITERATION_FOLDER: ContextVar[str | None] = ContextVar("pass_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a temporary one only on a single machine."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tamiz-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, without creating it."""
    return f"{shared_folder(spark)}/tamiz/{prefix}-{uuid.uuid4().hex}"


def step_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, without creating it. See `discarding_steps` for cleanup."""
    return f"{_ITERATION_FOLDER.get() or _steps_folder(spark)}/{uuid.uuid4().hex}"


def _steps_folder(spark: SparkSession) -> str:
    return (
        spark.conf.get(_STEPS_FOLDER_SETTING, None)
        or f"{shared_folder(spark)}/tamiz/steps"
    )


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet to a new `path` and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and return a DataFrame backed by the stored result.

    Unlike a checkpoint, a Parquet table has a known size and supports column pruning, so
    downstream joins are planned from actual sizes rather than estimates.
    """
    return write_and_read(frame, step_folder(frame.sparkSession))


def materialize_by(frame: DataFrame, partition: str) -> DataFrame:
    """Materialize `frame` partitioned by the `partition` column to enable partition pruning."""
    folder = step_folder(frame.sparkSession)
    frame.write.partitionBy(partition).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(folder))


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `frame` and compute the named aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_counting(
    frame: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `frame` and count the rows matching each named condition in the same pass."""
    return materialize_with_metrics(
        frame, **{name: F.count_if(condition) for name, condition in conditions.items()}
    )


def materialize_and_release_shuffle(frame: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy step, then release its shuffle files to free disk space for later steps."""
    materialized_df = materialize(frame)
    release_shuffle_files(frame.sparkSession)
    return materialized_df


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that the session materialized inside the block.

    Wrap the whole job once and write its results before the block exits. Without this, intermediate
    tables are retained like checkpoints, because a returned DataFrame may still read them.
    """
    folder = ManagedFolder(spark, f"{shared_folder(spark)}/tamiz")
    spark.conf.set(_STEPS_FOLDER_SETTING, folder.path)
    try:
        yield
    finally:
        spark.conf.unset(_STEPS_FOLDER_SETTING)
        folder.remove()


class IterationScratch:
    """Scratch space for a loop where each iteration reads only the previous one. Retains at most two iterations."""

    def __init__(self, spark: SparkSession):
        self._spark, self._previous = spark, None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Start an iteration. Tables materialized in it are deleted when the following iteration completes."""
        folder = ManagedFolder(self._spark, _steps_folder(self._spark))
        token = _ITERATION_FOLDER.set(folder.path)
        try:
            yield
        finally:
            _ITERATION_FOLDER.reset(token)
        if self._previous:
            self._previous.remove()
        self._previous = folder
