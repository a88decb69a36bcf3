"""Queries over the inventories written by earlier runs: type mappings, rejection rankings and drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.operators.cells import with_row_count
from tamiz.operators.ordering import number_rows
from tamiz.runtime.scratch import materialize
from tamiz.sources import workbooks
from tamiz.sources.schema import SourceSchema

TYPE_MAPPING_COLUMNS = ["tipo_oracle", "sugerencia_postgres", "sugerencia_mongodb"]


def number_type_mappings(inventories: DataFrame) -> DataFrame:
    """Return each folder's distinct source-to-target type mappings, numbered in sort order with nulls last."""
    mappings = materialize(workbooks.extract_type_mappings(inventories).distinct())
    sort_keys = {
        f"{name}_rank": F.struct(F.isnull(name).alias("missing"), name)
        for name in TYPE_MAPPING_COLUMNS
    }
    numbered = number_rows(
        mappings.withColumns(sort_keys), ["folder"], list(sort_keys), "posicion"
    )
    return numbered.select("folder", "posicion", *TYPE_MAPPING_COLUMNS)


def rank_tables_by_rejections(inventories: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` tables by rejected rows, ranking sensitive and non-sensitive tables separately.

    `parte_acumulada` is the cumulative share of the group's rejected rows up to and including this rank.
    """
    rejected_count = F.col("filas_con_error")
    is_sensitive = F.col("analisis_tecnico.sensible").eqNullSafe("SI").alias("sensible")
    latest = workbooks.get_latest_per_table(
        inventories, is_sensitive, "analisis_tecnico.filas_con_error"
    )
    tables = latest.filter(rejected_count > 0)
    rejected_sum = F.sum(rejected_count.cast("decimal(38,0)"))
    rank_window = Window.partitionBy("sensible").orderBy(rejected_count.desc(), "tabla")
    # Spark also applies this limit before the window's shuffle, so each task sends at most `limit` rows per group.
    top_tables = tables.withColumn("rango", F.row_number().over(rank_window)).filter(
        F.col("rango") <= limit
    )
    return (
        top_tables.withColumn("so_far", rejected_sum.over(rank_window).cast("double"))
        .join(
            tables.groupBy("sensible").agg(rejected_sum.cast("double").alias("total")),
            "sensible",
        )
        .select(
            "sensible",
            "rango",
            "tabla",
            rejected_count,
            (F.col("so_far") / F.col("total")).alias("parte_acumulada"),
        )
    )


def detect_drift(schema: SourceSchema, inventories: DataFrame) -> DataFrame:
    """Compare each table with its latest inventory; `vigente` is true if the row count and columns still match."""
    latest = workbooks.get_latest_per_table(
        inventories,
        "modified_at",
        F.col("analisis_tecnico.total_filas_oracle").alias("filas_antes"),
        F.array_compact("detalle_columnas.columna").alias("before"),
    )
    columns_by_table = schema.columns.groupBy("tabla").agg(
        F.collect_list("columna").alias("today")
    )
    previous = F.col("before")
    current = F.coalesce("today", F.array())
    added, removed = (
        F.array_size(F.array_except(*pair)).cast("bigint")
        for pair in ((current, previous), (previous, current))
    )
    is_unchanged = (
        (F.col("filas_antes") == F.col("filas_ahora")) & (added == 0) & (removed == 0)
    )
    return (
        with_row_count(latest, schema.rows, "filas_ahora")
        .join(columns_by_table, "tabla", "left")
        .select(
            "tabla",
            "modified_at",
            "filas_antes",
            "filas_ahora",
            added.alias("columnas_nuevas"),
            removed.alias("columnas_perdidas"),
            is_unchanged.eqNullSafe(True).alias("vigente"),
        )
    )
