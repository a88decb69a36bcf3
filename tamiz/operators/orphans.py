"""Referential integrity checks: orphan rows and the rejections that cascade from them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.figures import or_zero
from tamiz.functions.names import column
from tamiz.operators.constraints import resolve_key_column_ids, get_local_foreign_keys
from tamiz.operators.graphs import find_nearest_sources
from tamiz.operators.joins import LookupTable, lookup_join
from tamiz.operators.keys import has_null, extract_key_values
from tamiz.runtime.scratch import materialize
from tamiz.sources.schema import SourceSchema


class ParentReference(NamedTuple):
    """A foreign key column of a typed table that references the column of the same name in `parent`."""

    column_name: str
    parent: DataFrame
    state_column: str


def find_unloadable_children(
    children: DataFrame, *references: ParentReference
) -> DataFrame:
    """Return the rows whose parent is missing (HUERFANA) or will be rejected as a duplicate (DUPLICADA).

    The other reference states are NULA and OK. Parents are aggregated by key first to avoid join fan-out.
    """
    rows = children
    for reference in references:
        key = column(reference.column_name)
        parent_count = F.col("_parents")
        parents = reference.parent.groupBy(key).agg(F.count("*").alias("_parents"))
        state = (
            F.when(key.isNull(), "NULA")
            .when(parent_count.isNull(), "HUERFANA")
            .when(parent_count > 1, "DUPLICADA")
        )
        rows = lookup_join(rows, parents, [reference.column_name], "left")
        rows = rows.withColumn(reference.state_column, state.otherwise("OK")).drop(
            "_parents"
        )
    state_columns = [reference.state_column for reference in references]
    is_unloadable = F.arrays_overlap(
        F.array(*state_columns), F.lit(["HUERFANA", "DUPLICADA"])
    )
    return rows.filter(is_unloadable).select(
        *map(column, children.columns), *state_columns
    )


def _checkable_foreign_keys(schema: SourceSchema) -> DataFrame:
    """Return the foreign keys whose columns resolve on both sides, with `column_ids`, `tabla_padre` and `parent_ids`."""
    foreign_keys = get_local_foreign_keys(schema)
    referenced_keys = (
        foreign_keys.select(F.col("parent_key").alias("constraint_name"))
        .distinct()
        .hint("merge")
    )
    parent_keys = schema.constraints.select("constraint_name", "tabla").join(
        referenced_keys, "constraint_name", "semi"
    )
    parents = resolve_key_column_ids(schema, parent_keys).toDF(
        "parent_key", "tabla_padre", "parent_ids"
    )
    return materialize(
        lookup_join(
            resolve_key_column_ids(schema, foreign_keys), parents, ["parent_key"]
        )
    )


def _extract_child_and_parent_keys(
    rows: DataFrame, foreign_keys: DataFrame
) -> DataFrame:
    """Extract the null-free key values of child and parent rows in one scan, tagged with their `parent_key`.

    A child row has its foreign key's name in `constraint_name`. A parent row has null there, and
    appears once regardless of how many foreign keys reference its key.
    """
    child_keys = foreign_keys.select(
        "tabla", "constraint_name", "parent_key", "column_ids"
    )
    parent_keys = foreign_keys.select(
        "tabla_padre", F.lit(None), "parent_key", "parent_ids"
    ).distinct()
    return extract_key_values(rows, child_keys.union(parent_keys)).filter(~has_null())


def _is_child_row() -> Column:
    return F.col("constraint_name").isNotNull()


def count_orphans(schema: SourceSchema) -> DataFrame:
    """Count the checked rows, orphan rows and distinct orphan keys for each foreign key.

    Both sides are aggregated to distinct keys before the join.
    """
    foreign_keys = _checkable_foreign_keys(schema)
    key_counts = materialize(
        _extract_child_and_parent_keys(schema.rows, foreign_keys)
        .groupBy("constraint_name", "parent_key", "key")
        .count()
    )
    parent_keys = key_counts.filter(~_is_child_row()).select(
        "parent_key", "key", F.lit(True).alias("found")
    )
    is_orphan = F.col("found").isNull()
    metrics = {
        "filas_revisadas": F.sum("count"),
        "huerfanas": F.sum(F.when(is_orphan, F.col("count"))),
        "claves_huerfanas": F.count_if(is_orphan),
    }
    statistics = (
        lookup_join(
            key_counts.filter(_is_child_row()),
            parent_keys,
            ["parent_key", "key"],
            "left",
        )
        .groupBy("constraint_name")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return foreign_keys.join(
        statistics.hint("merge"), "constraint_name", "left"
    ).select("constraint_name", "tabla", "tabla_padre", *map(or_zero, metrics))


def cascade_orphans(schema: SourceSchema) -> DataFrame:
    """Return every row that cannot be loaded with foreign keys enforced, and its distance `ronda` from an orphan.

    A row is rejected one step after its parent. If several parent rows share a key, the child is
    rejected only once all of them are. Such a key is modelled as an AND gate between the parents and
    their children, which also avoids an edge from every child to every parent.
    """

    def build_node(id_column: str, shared_key: Column | None = None) -> Column:
        return F.struct(
            F.col(id_column).alias("row_id"),
            F.lit(shared_key).cast("string").alias("shared_key"),
        )

    key_values = materialize(
        _extract_child_and_parent_keys(schema.rows, _checkable_foreign_keys(schema))
    )
    child_rows = key_values.filter(_is_child_row())
    parent_rows = key_values.filter(~_is_child_row())
    join_keys = ["parent_key", "key"]
    is_shared_key = F.col("holders") > 1
    parent_lookup = LookupTable(
        parent_rows.groupBy(*join_keys).agg(
            F.min("row_id").alias("first"), F.count("*").alias("holders")
        )
    )
    parent_node = F.when(is_shared_key, build_node("first", F.col("parent_key"))).when(
        ~is_shared_key, build_node("first")
    )
    edges = lookup_join(child_rows, parent_lookup, join_keys, "left").select(
        build_node("row_id").alias("node"), parent_node.alias("parent")
    )
    gate_edges = lookup_join(
        parent_rows, parent_lookup.rows.filter(is_shared_key), join_keys
    ).select(parent_node.alias("node"), build_node("row_id").alias("parent"))
    rejected_rows = (
        find_nearest_sources(edges, gate_edges)
        .filter(F.col("node.shared_key").isNull())
        .select("node.row_id", F.col("steps").cast("int").alias("ronda"))
    )
    return schema.rows.select("row_id", "tabla").join(rejected_rows, "row_id")
