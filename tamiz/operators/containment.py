"""Exact containment join: find the keys that contain most of each column's values.

Thousands of keys may share a name and the same small integers, and a low-cardinality column matches nearly
all of them, so these pairs are never shuffled. Keys with identical values form an equivalence class, and
values found in the same classes form a value group (`bundle`), so even a huge key reduces to a short list.
Each tile pairs a block of columns with a block of classes in a single task, which computes containment
for each column and emits only the matches the caller selects.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tamiz.operators.cells import COLUMN_KEY
from tamiz.operators.joins import LookupTable, lookup_join
from tamiz.runtime.scratch import materialize
from tamiz.runtime.session import shuffle_partitions
from tamiz.runtime.threads import map_concurrently

KEY = ["parent", "key_name"]
# An equivalence class is identified by its minimum table name.
CLASS = ["class", "key_name"]
# Target number of value groups per block; each column or class adds an overhead of `_ROW_WEIGHT`.
BLOCK_WEIGHT = 2**20
_ROW_WEIGHT = 64
_VALUE = ["key_name", "value"]
_TILE = ["key_name", "column_block", "class_block"]

MatchPicker = Callable[[dict, np.ndarray], Iterator[dict]]


class ContainmentResult(NamedTuple):
    """Result of a containment join.

    `members` has each key's `class` and `size`. `fits` has the column-class matches, with `filas` and `contencion`.
    """

    members: DataFrame
    fits: DataFrame


class MatchSelector(NamedTuple):
    """Selects which of a column's matches to report, within the task that computes them.

    `columns` and `classes` are the candidates to compare, each with `key_name` and any other attributes.
    `picker` takes a block of classes and returns a function. That function takes a column and its
    containment in each class (zero if below the threshold) and yields rows with the `fields` schema,
    which are merged with the column's own fields.
    """

    columns: DataFrame
    classes: DataFrame
    picker: Callable[[pa.Table], MatchPicker]
    fields: str


def find_containments(
    child_values: DataFrame,
    key_values: DataFrame,
    min_containment: float,
    build_selector: Callable[[DataFrame], MatchSelector] | None = None,
) -> ContainmentResult:
    """Find the key classes that contain at least `min_containment` of the rows of a column with the same `key_name`.

    `child_values` has each column's distinct `value`s with their `count`; `key_values` has each key's
    distinct values. Every column can match every class, so the optional `build_selector(members)`
    defines how to reduce the matches.
    """
    members = materialize(_build_equivalence_classes(key_values))
    selector = (
        build_selector(members)
        if build_selector
        else _build_all_matches_selector(child_values, members)
    )
    representatives = members.where(F.col("parent") == F.col("class")).select(*KEY)
    class_values = materialize(lookup_join(key_values, representatives, KEY, "semi"))
    class_values = class_values.withColumnRenamed("parent", "class")
    value_groups = LookupTable(_assign_value_groups(class_values, child_values))

    # Values missing from every key have no value group and only contribute to the column's row count.
    group_entry = F.when(F.col("bundle").isNotNull(), F.struct("bundle", "count"))
    columns = (
        lookup_join(child_values, value_groups, _VALUE, "left")
        .groupBy(*COLUMN_KEY, "key_name", "bundle")
        .agg(F.sum("count").alias("count"))
        .groupBy(*COLUMN_KEY, "key_name")
        .agg(
            F.sum("count").alias("filas"), F.collect_list(group_entry).alias("bundles")
        )
        .where(F.array_size("bundles") > 0)
        .join(selector.columns.hint("merge"), [*COLUMN_KEY, "key_name"])
    )
    classes = (
        lookup_join(class_values, value_groups, _VALUE)
        .select(*CLASS, "bundle")
        .distinct()
        .groupBy(*CLASS)
        .agg(F.collect_list("bundle").alias("bundles"))
        .join(selector.classes.hint("merge"), CLASS)
    )
    columns, classes = map_concurrently(
        members.sparkSession, materialize, [columns, classes]
    )
    return ContainmentResult(
        members,
        materialize(_compute_containment(columns, classes, min_containment, selector)),
    )


def _build_all_matches_selector(
    child_values: DataFrame, members: DataFrame
) -> MatchSelector:
    def build_picker(classes: pa.Table) -> MatchPicker:
        names = classes["class"].to_pylist()
        return lambda _, ratios: (
            {"class": names[i], "contencion": ratios[i]} for i in np.flatnonzero(ratios)
        )

    columns = child_values.select(*COLUMN_KEY, "key_name").distinct()
    return MatchSelector(
        columns,
        members.select(*CLASS).distinct(),
        build_picker,
        "class string, contencion double",
    )


def _assign_value_groups(class_values: DataFrame, child_values: DataFrame) -> DataFrame:
    """Assign each value found on both sides a group ID (`bundle`): a 128-bit hash of the classes that contain it."""
    hash_parts = [
        F.sum(F.shiftright(F.xxhash64(F.lit(seed), "class"), 32)) for seed in range(4)
    ]
    value_groups = class_values.groupBy(*_VALUE).agg(
        F.array(*hash_parts).alias("holders")
    )
    shared_values = value_groups.join(
        child_values.select(*_VALUE).distinct().hint("merge"), _VALUE
    )
    return shared_values.select(
        *_VALUE, F.unhex(F.md5(F.col("holders").cast("string"))).alias("bundle")
    )


def _assign_tiles(
    columns: DataFrame, classes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides into tiles so that each column-class pair with the same `key_name` is in exactly one."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        weight = F.sum(F.array_size("bundles") + _ROW_WEIGHT)
        return df.groupBy("key_name").agg(
            F.ceil(weight / BLOCK_WEIGHT).alias(f"{side}_blocks")
        )

    block_counts = LookupTable(
        count_blocks(columns, "column").join(
            count_blocks(classes, "class").hint("merge"), "key_name"
        )
    )

    def partition_by_tile(
        df: DataFrame, row_hash: Column, side: str, other_side: str
    ) -> DataFrame:
        own_block = F.pmod(row_hash, F.col(f"{side}_blocks")).alias(f"{side}_block")
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        ).alias(f"{other_side}_block")
        tiled = lookup_join(df, block_counts, ["key_name"]).select(
            *df.columns, own_block, other_blocks
        )
        # Tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
        return tiled.repartition(shuffle_partitions(df.sparkSession), *_TILE)

    return (
        partition_by_tile(columns, F.xxhash64(*COLUMN_KEY), "column", "class"),
        partition_by_tile(classes, F.xxhash64("class"), "class", "column"),
    )


def _compute_containment(
    columns: DataFrame,
    classes: DataFrame,
    min_containment: float,
    selector: MatchSelector,
) -> DataFrame:
    """Compute exact containment for the column-class pairs in each tile and return the rows `selector` picks."""
    schema = StructType(
        [*columns.drop("bundles").schema, *StructType.fromDDL(selector.fields)]
    )
    arrow_schema = to_arrow_schema(schema)
    build_picker = selector.picker

    def process_tile(column_block: pa.Table, class_block: pa.Table) -> pa.Table:
        class_groups = class_block["bundles"].combine_chunks()
        column_groups = column_block["bundles"].combine_chunks()
        encoded_groups = class_groups.flatten().dictionary_encode()
        classes_per_group = np.bincount(encoded_groups.indices.to_numpy())
        class_indices = class_groups.value_parent_indices().take(
            pc.sort_indices(encoded_groups.indices)
        )
        inverted_index = pa.LargeListArray.from_arrays(
            np.append(0, classes_per_group.cumsum()), class_indices
        )

        group_ids, counts = column_groups.flatten().flatten()
        group_ids = (
            pc.index_in(group_ids, encoded_groups.dictionary).fill_null(-1).to_numpy()
        )
        counts = counts.to_numpy()
        spans = pairwise(
            np.append(0, column_groups.value_lengths().to_numpy().cumsum())
        )
        pick_matches = build_picker(class_block)
        matches = []
        for column, (start, stop) in zip(
            column_block.drop_columns("bundles").to_pylist(), spans, strict=True
        ):
            shared_idx = start + np.flatnonzero(group_ids[start:stop] >= 0)
            weights = np.repeat(
                counts[shared_idx].astype(float),
                classes_per_group[group_ids[shared_idx]],
            )
            overlap = np.bincount(
                inverted_index.take(group_ids[shared_idx]).flatten().to_numpy(),
                weights,
                len(class_block),
            )
            ratios = overlap / column["filas"]
            matches.extend(
                column | row
                for row in pick_matches(column, ratios * (ratios >= min_containment))
            )
        return pa.Table.from_pylist(matches, arrow_schema)

    columns, classes = _assign_tiles(columns, classes)
    return (
        columns.groupBy(*_TILE)
        .cogroup(classes.groupBy(*_TILE))
        .applyInArrow(process_tile, schema)
    )


def _build_equivalence_classes(key_values: DataFrame) -> DataFrame:
    """Group keys into equivalence classes by the count and 128-bit combined hash of their distinct values."""
    content_hash = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "value")) for seed in range(2)]
    ).alias("content")
    keys = materialize(
        key_values.groupBy(*KEY).agg(F.count("*").alias("size"), content_hash)
    )
    join_keys = ["key_name", "size", "content"]
    return lookup_join(
        keys, keys.groupBy(*join_keys).agg(F.min("parent").alias("class")), join_keys
    ).drop("content")
