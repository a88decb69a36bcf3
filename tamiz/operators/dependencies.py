"""Derive load order, migration groups and personal data propagation from declared foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.figures import or_zero
from tamiz.operators.constraints import get_dependency_edges
from tamiz.operators.graphs import (
    connected_components,
    longest_path_lengths,
    find_nearest_sources,
)
from tamiz.operators.joins import lookup_join
from tamiz.sources.schema import SourceSchema


def _get_table_nodes(schema: SourceSchema) -> DataFrame:
    return schema.tables.select(F.col("tabla").alias("node"))


def compute_load_order(schema: SourceSchema) -> DataFrame:
    """Compute each table's topological level (`nivel`) so that it loads after all its parents.

    Tables in or downstream of a cycle get a null level and are flagged as `bloqueada`.
    """
    edges = get_dependency_edges(schema)
    parent_counts = edges.groupBy("node").agg(F.count("*").alias("padres"))
    level = F.when(F.col("padres").isNull(), 0).otherwise(F.col("steps")).cast("int")
    return (
        _get_table_nodes(schema)
        .join(parent_counts, "node", "left")
        .join(longest_path_lengths(edges), "node", "left")
        .select(
            F.col("node").alias("tabla"),
            or_zero("padres"),
            level.alias("nivel"),
            level.isNull().alias("bloqueada"),
        )
    )


def find_migration_groups(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Assign each table to its connected component and flag components with mixed catalog destinations."""
    members = (
        _get_table_nodes(schema)
        .join(connected_components(get_dependency_edges(schema)), "node", "left")
        .select(F.col("node").alias("tabla"), F.coalesce("root", "node").alias("grupo"))
    )
    destinations = entries.groupBy("tabla").agg(
        F.min("destino_sugerido").alias("least"),
        F.max("destino_sugerido").alias("greatest"),
    )
    groups = (
        members.join(destinations, "tabla", "left")
        .groupBy("grupo")
        .agg(
            F.count("*").alias("tablas_en_grupo"),
            (~F.min("least").eqNullSafe(F.max("greatest"))).alias("destino_mixto"),
        )
    )
    return lookup_join(members, groups, ["grupo"]).select("tabla", *groups.columns)


def propagate_sensitivity(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Return tables that are sensitive or transitively reference one, with the nearest sensitive table and its distance."""
    sensitive = _get_table_nodes(schema).join(
        entries.filter(F.col("sensible")).select(F.col("tabla").alias("node")),
        "node",
        "semi",
    )
    edges = (
        get_dependency_edges(schema)
        .join(sensitive, "node", "anti")
        .unionByName(sensitive, allowMissingColumns=True)
    )
    return find_nearest_sources(edges).select(
        F.col("node").alias("tabla"),
        F.col("steps").cast("int").alias("distancia"),
        F.col("origin").alias("origen"),
    )
