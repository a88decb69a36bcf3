"""Unions, skew-resistant joins and duplicate detection."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tamiz.functions.names import column
from tamiz.functions.sizes import estimate_row_bytes
from tamiz.runtime.scratch import materialize, materialize_by, materialize_with_metrics
from tamiz.runtime.session import broadcast_threshold, shuffle_partitions

SLICES_PER_PARTITION = 4
_SLICE = "_salt"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name as a balanced tree; a linear chain would repeatedly re-analyse the earlier plans."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    return union_all(dfs[: len(dfs) // 2]).unionByName(union_all(dfs[len(dfs) // 2 :]))


class LookupTable:
    """The lookup side of a join, materialized once while its in-memory size is estimated for broadcasting.

    Adaptive query execution would find the same size, but only after starting to shuffle the other side.
    """

    def __init__(self, rows: DataFrame):
        self.rows, self.can_broadcast = rows, False
        threshold = broadcast_threshold(rows.sparkSession)
        if threshold > 0:
            self.rows, metrics = materialize_with_metrics(
                rows, bytes=F.sum(estimate_row_bytes(rows.schema))
            )
            self.can_broadcast = (metrics["bytes"] or 0) <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | LookupTable,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `lookup`.

    Broadcasts the lookup if it fits within the session's broadcast threshold, and falls back to
    `salted_join` otherwise. `how` is inner, left, semi or anti.
    """
    lookup = lookup if isinstance(lookup, LookupTable) else LookupTable(lookup)
    if lookup.can_broadcast:
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    return salted_join(rows, lookup.rows, on, how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each hot key of `rows` into salt buckets, in proportion to its frequency.

    Only the rows of `other` with a hot key are replicated, once per bucket. `how` is inner, left,
    semi or anti. Pass a precomputed `count` of rows per key as `key_counts` to save a scan; it may
    omit rare keys.
    """
    return _join_with_salt(rows, other, on, how, key_counts).drop(_SLICE)


def _join_with_salt(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Run a salted join and keep the salt column `_SLICE`: 0 for unsalted keys, 1 or more for hot keys.

    The result is partitioned by `on` and `_SLICE`, so a window over those needs no further shuffle.
    """
    key_hash = F.xxhash64(*map(column, on))
    if key_counts is None:
        counts = rows.groupBy(key_hash.alias("_key_hash")).count()
    else:
        counts = key_counts.select(key_hash.alias("_key_hash"), "count")
    hot_keys = F.broadcast(_hot_keys(counts))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_bucket_counts.withColumn(_SLICE, salt).drop("_key_hash", "_slices")

    num_buckets = F.col("_slices")
    no_salt = F.lit(0).cast("bigint")
    hashed_salt = F.when(
        num_buckets.isNotNull(), F.pmod(_row_salt(rows), num_buckets) + 1
    ).otherwise(no_salt)
    exploded_salt = F.explode(
        F.coalesce(F.sequence(no_salt + 1, num_buckets), F.array(no_salt))
    )
    # Without the hint, Spark would estimate the size of `other` from its compressed files and might still broadcast it.
    return add_salt(rows, hashed_salt).join(
        add_salt(other, exploded_salt).hint(strategy), [*on, _SLICE], how
    )


def _hot_keys(counts: DataFrame) -> DataFrame:
    """Return the hash and bucket count of keys that overflow one of n equal-sized buckets (fewer than n rows)."""
    total_buckets = SLICES_PER_PARTITION * shuffle_partitions(counts.sparkSession)
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    bucket_counts = counts.select(
        "_key_hash", F.ceil(row_fraction * total_buckets).alias("_slices")
    )
    return bucket_counts.filter(F.col("_slices") > 1).limit(total_buckets)


def _row_salt(rows: DataFrame) -> Column:
    """Return a hash that varies among rows with the same key, even exact duplicates in different partitions.

    It does not depend on row order, so a retried task assigns each row to the same bucket.
    """
    scalar_types = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)
    hash_columns = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, scalar_types)
    ]
    return F.xxhash64(F.spark_partition_id(), *hash_columns)


def flag_duplicates(rows: DataFrame, key: Column, flag_column: str) -> DataFrame:
    """Add a boolean `flag_column` that is true for every row that shares its `key` with another row.

    Null keys are never duplicates; wrap the key in a struct to treat nulls as equal. Only keys are
    shuffled to find duplicates, and full rows are not shuffled if the duplicate keys can be broadcast.
    """
    keyed = rows.withColumn("_key", key)
    counts = keyed.filter(F.col("_key").isNotNull()).groupBy("_key").count()
    duplicate_keys = counts.filter(F.col("count") > 1).select(
        "_key", F.lit(True).alias(flag_column)
    )
    return (
        lookup_join(keyed, duplicate_keys, ["_key"], "left")
        .withColumn(flag_column, F.col(flag_column).isNotNull())
        .drop("_key")
    )


def lookup_and_flag_duplicates(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    columns: Sequence[Column | str],
    key: Column,
    key_counts: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join to `lookup` and return `on`, `columns` and `repeated`, which flags duplicates by `on` and `key`.

    `key` may refer to `columns` by name, and null keys are never duplicates. A shuffle join
    co-locates all rows of each unsalted key, so their duplicates are found within the partition
    and those rows are shuffled only once.

    Set `stored` to materialize a result that will be read more than once. The join then runs once
    for both salted and unsalted keys, and keys are counted from its materialized output.
    """
    lookup = LookupTable(lookup)
    projection = [
        on,
        *columns,
        F.when(key.isNotNull(), F.struct(on, key.alias("key"))).alias("_identity"),
    ]

    def flag_by_key_count(joined: DataFrame) -> DataFrame:
        return flag_duplicates(joined, F.col("_identity"), "repeated").drop("_identity")

    if lookup.can_broadcast:
        joined = lookup_join(rows, lookup, [on]).select(*projection)
        return (
            materialize(flag_by_key_count(materialize(joined)))
            if stored
            else flag_by_key_count(joined)
        )
    key_counts = (
        materialize(rows.groupBy(on).count()) if key_counts is None else key_counts
    )
    # In a single join, tasks get both salted and unsalted rows. A shuffle hash join avoids sorting them.
    strategy = "shuffle_hash" if stored else "merge"
    joined = _join_with_salt(
        rows, lookup.rows, [on], key_counts=key_counts, strategy=strategy
    ).select(*projection, _SLICE)
    if stored:
        unsalted, salted = _materialize_unsalted_and_salted(joined, on)
        return unsalted.unionByName(materialize(flag_by_key_count(salted)))
    unsalted = (
        joined.filter(F.col(_SLICE) < 1)
        .withColumn("repeated", _is_duplicate_in_bucket(on))
        .drop(_SLICE, "_identity")
    )
    return unsalted.unionByName(
        flag_by_key_count(materialize(joined.filter(F.col(_SLICE) >= 1).drop(_SLICE)))
    )


def _is_duplicate_in_bucket(*partition_columns: str) -> Column:
    return (
        F.count("_identity").over(
            Window.partitionBy(*partition_columns, _SLICE, "_identity")
        )
        > 1
    )


def _materialize_unsalted_and_salted(
    joined: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize a salted join in one pass; return unsalted rows with `repeated` and salted rows with `_identity`."""
    is_salted = F.col("_cut")
    # With `_cut` first, the window output is already ordered for the partitioned write, which saves a sort.
    flagged = joined.withColumn("_cut", F.col(_SLICE) >= 1).withColumn(
        "repeated", _is_duplicate_in_bucket("_cut", on)
    )
    materialized = materialize_by(
        flagged.withColumn("_identity", F.when(is_salted, F.col("_identity"))).drop(
            _SLICE
        ),
        "_cut",
    )
    return materialized.filter(~is_salted).drop(
        "_cut", "_identity"
    ), materialized.filter(is_salted).drop("_cut", "repeated")
