"""Merge-on-read upserts on plain Parquet, with a write cost proportional to the size of the change."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tamiz.functions.names import column
from tamiz.operators.joins import lookup_join
from tamiz.sinks.commits import CommitFolder, read_existing, write_parts

_SNAPSHOT_SUFFIX = "-complete"


class KeyedTable:
    """A table with one row per key and last-write-wins upserts. Null is a valid key value.

    Each upsert writes only its own rows. Every `compact_every` upserts, the table is compacted into a full
    snapshot, which caps the number of commits a reader merges. An instance assumes it is the only writer
    and caches the commit list, so upserts do not slow down as the history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 50,
    ):
        self.commits = CommitFolder(spark, root)
        self._stored_schema = StructType([*schema, StructField("_commit", LongType())])
        self._key = list(key)
        self._compact_every = compact_every

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. If `keys` is given, filter to its non-null keys before merging versions."""
        paths = self._live_paths()
        df = self._stored(paths)
        if keys is not None and paths:
            df = lookup_join(
                df, keys.select(*map(column, self._key)).distinct(), self._key, "semi"
            )
        return (self._latest(df) if len(paths) > 1 else df).drop("_commit")

    def next_number(self) -> int:
        """Return the commit number for the next upsert."""
        return self.commits.number_of(self._written[-1]) + 1 if self._written else 0

    def upsert(
        self, df: DataFrame, number: int | None = None, **extra_datasets: DataFrame
    ) -> None:
        """Upsert `df`, which must have unique keys, and write any `extra_datasets` in the same commit."""
        number = self.next_number() if number is None else number
        df = df.withColumn("_commit", F.lit(number).cast("bigint"))
        suffix = ""
        live_paths = self._written
        if len(live_paths) >= self._compact_every:
            df = self._latest(self._stored(live_paths).unionByName(df))
            suffix = _SNAPSHOT_SUFFIX
            live_paths = []
        # Invalidate the cache: a failed commit has an unknown outcome, so the next upsert must list commits again.
        del self._written
        with self.commits.commit(number, suffix) as path:
            write_parts(self.commits.spark, path, {"rows": df, **extra_datasets})
        self._written = [*live_paths, path]

    @cached_property
    def _written(self) -> list[str]:
        return self._live_paths()

    def _live_paths(self) -> list[str]:
        paths = self.commits.paths()
        return paths[
            max(
                (
                    index
                    for index, path in enumerate(paths)
                    if path.endswith(_SNAPSHOT_SUFFIX)
                ),
                default=0,
            ) :
        ]

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        return read_existing(
            self.commits.spark, [f"{path}/rows" for path in paths], self._stored_schema
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*map(column, self._key)).orderBy(F.desc("_commit"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )
