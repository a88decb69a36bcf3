"""Append-only output folders with atomic commits.

A job often writes several datasets that must be published together. They go into a new subfolder,
which is committed by creating an empty marker file with its name. An interrupted job therefore exposes
no partial output, and nothing is ever overwritten, renamed or deleted, which also suits object stores.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.runtime import filesystem
from tamiz.runtime.threads import map_concurrently
from tamiz.sources.tables import local_table


class CommitFolder:
    """A folder of numbered commits. Concurrent writers are not supported.

    Read all commits for incremental data, or only the latest if each commit is a full snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def paths(self) -> list[str]:
        """Return the paths of completed commits, oldest first."""
        return [
            f"{self.root}/{name}"
            for name in filesystem.list_names(self.spark, f"{self.root}/_commits")
        ]

    def latest(self) -> str:
        """Return the path of the latest completed commit."""
        if paths := self.paths():
            return paths[-1]
        raise FileNotFoundError(f"Nothing has been committed to {self.root}.")

    def number_of(self, path: str) -> int:
        return int(path.removeprefix(f"{self.root}/").partition("-")[0])

    def next_number(self) -> int:
        paths = self.paths()
        return self.number_of(paths[-1]) + 1 if paths else 0

    @contextmanager
    def commit(self, number: int | None = None, suffix: str = "") -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an error."""
        name = f"{self.next_number() if number is None else number:010d}-{uuid.uuid4().hex[:12]}{suffix}"
        yield f"{self.root}/{name}"
        filesystem.touch(self.spark, f"{self.root}/_commits/{name}")

    def read_all(self, dataset: str, schema: StructType | str) -> DataFrame:
        """Read the named Parquet dataset across all commits."""
        return read_existing(
            self.spark, [f"{path}/{dataset}" for path in self.paths()], schema
        )


def read_existing(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet datasets at `paths`, skipping missing ones. Return an empty DataFrame if none exist."""
    existing_paths = [
        filesystem.escape_glob(path) for path in paths if filesystem.exists(spark, path)
    ]
    return (
        spark.read.schema(schema).parquet(*existing_paths)
        if existing_paths
        else local_table(spark, [], schema)
    )


def write_parts(
    spark: SparkSession, path: str, datasets: Mapping[str, DataFrame]
) -> None:
    """Write the datasets concurrently as Parquet, each to `path/<name>`."""
    map_concurrently(
        spark, lambda name: datasets[name].write.parquet(f"{path}/{name}"), datasets
    )


def write_and_count(df: DataFrame, path: str) -> int:
    """Write `df` as Parquet and return the number of rows written."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]
