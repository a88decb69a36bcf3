"""Sharded multi-table exports that support reading one table without a full scan.

A schema has thousands of tiny tables, so they are hash-partitioned by name instead of getting a folder
each. Rows are rebalanced into similarly sized partitions, which spreads a large table over many files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tamiz.runtime.session import is_adaptive, shuffle_partitions
from tamiz.sinks.commits import CommitFolder

_SUFFIX = "-shards-"
# Salt each shard: AQE cannot split one map task's output for a partition, and a task may hold only one table.
_PIECES_PER_SHARD = 4


class ShardedCommit(NamedTuple):
    """One version of an export, whose datasets are partitioned by the int column `shard`."""

    path: str
    shards: int

    def writer(
        self, df: DataFrame, table_column: str, id_column: str
    ) -> DataFrameWriter:
        sharded_df = df.withColumn("shard", self._shard_of(F.col(table_column)))
        if is_adaptive(df.sparkSession):
            salt = F.pmod(F.xxhash64(id_column), F.lit(_PIECES_PER_SHARD))
            balanced_df = (
                sharded_df.withColumn("_piece", salt)
                .hint("rebalance", "shard", "_piece")
                .drop("_piece")
            )
        else:
            # Range partitioning is also balanced, but computing its bounds takes an extra pass over the data.
            balanced_df = sharded_df.repartitionByRange("shard", id_column)
        return balanced_df.write.partitionBy("shard")

    def only(
        self, df: DataFrame, table_column: str, table_name: str | None
    ) -> DataFrame:
        """Return the rows where `table_column` equals `table_name`, or all rows if `table_name` is None."""
        if table_name is not None:
            df = df.filter(
                (F.col("shard") == self._shard_of(F.lit(table_name)))
                & (F.col(table_column) == table_name)
            )
        return df.drop("shard")

    def _shard_of(self, table_name: Column) -> Column:
        return F.pmod(F.xxhash64(table_name), F.lit(self.shards)).cast("int")


@contextmanager
def new_export(spark: SparkSession, output: str) -> Iterator[ShardedCommit]:
    """Yield a new export version, which supersedes previous ones in `output` if the block exits without an error."""
    num_shards = shuffle_partitions(spark)
    with CommitFolder(spark, output).commit(suffix=f"{_SUFFIX}{num_shards}") as path:
        yield ShardedCommit(path, num_shards)


def latest_export(spark: SparkSession, output: str) -> ShardedCommit:
    path = CommitFolder(spark, output).latest()
    return ShardedCommit(path, int(path.rpartition(_SUFFIX)[2]))
