"""Names and layouts of the datasets that make up an inventory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.figures import DEAD_COLUMN, format_percent, format_flag
from tamiz.operators.row_rules import CLEAN, DIRTY, PART_COLUMN
from tamiz.sources.tables import local_table

SUMMARY = "ANALISIS_TECNICO"
COLUMN_DETAIL = "DETALLE_COLUMNAS"
# Placeholder messages for an empty CLEAN or DIRTY dataset.
EMPTY_NOTICES = {
    CLEAN: "Sin registros que cumplan las reglas de integridad",
    DIRTY: "No se detectaron errores de integridad ni caracteres corruptos",
}


def column_count_aggregates() -> list[Column]:
    """Return the `columnas_totales` and `columnas_muertas` aggregate expressions for a column detail sheet."""
    return [
        F.count("*").alias("columnas_totales"),
        F.count_if(F.col("estado_columna") == DEAD_COLUMN).alias("columnas_muertas"),
    ]


def build_summary_sheet(
    tables_df: DataFrame, size_mb: Column, rejected_rows: Column | None = None
) -> DataFrame:
    """Build one summary row per table from `tabla`, `filas`, `sensible` and the `column_count_aggregates` columns.

    The quality index is the percentage of clean rows. If rows were not audited (`rejected_rows`
    is None), it is the percentage of columns not flagged as `DEAD_COLUMN`.
    """
    row_count = F.col("filas")
    column_count = F.col("columnas_totales")
    rejected_count = F.lit(rejected_rows).cast("bigint")
    if rejected_rows is None:
        quality_index = format_percent(
            column_count - F.col("columnas_muertas"), column_count
        )
    else:
        quality_index = format_percent(row_count - rejected_count, row_count)
    return tables_df.select(
        "tabla",
        row_count.alias("total_filas_oracle"),
        F.bround(size_mb, 2).alias("peso_estimado_mb"),
        (row_count - rejected_count).alias("filas_limpias"),
        rejected_count.alias("filas_con_error"),
        column_count,
        "columnas_muertas",
        format_flag(F.col("sensible")).alias("sensible"),
        quality_index.alias("indice_calidad"),
    )


def empty_part_notices(summary_df: DataFrame) -> DataFrame:
    """Return a notice (`tabla`, `parte`, `info`) for each zero `filas_limpias` (CLEAN) or `filas_con_error` (DIRTY)."""
    row_counts = summary_df.select(
        "tabla",
        F.col("filas_limpias").alias(CLEAN),
        F.col("filas_con_error").alias(DIRTY),
    )
    empty_parts = row_counts.unpivot(
        "tabla", [CLEAN, DIRTY], PART_COLUMN, "filas"
    ).filter(F.col("filas") == 0)
    return empty_parts.select(
        "tabla", PART_COLUMN, F.col(PART_COLUMN).alias("info")
    ).replace(EMPTY_NOTICES, subset=["info"])


def build_notice_sheets(
    spark: SparkSession, clean_count: int, dirty_count: int
) -> dict[str, DataFrame]:
    """Build a one-row INFO sheet for each CLEAN or DIRTY dataset whose row count is zero."""
    empty_parts = [
        part
        for part, row_count in ((CLEAN, clean_count), (DIRTY, dirty_count))
        if not row_count
    ]
    return {
        part: local_table(spark, [{"INFO": EMPTY_NOTICES[part]}], "INFO string")
        for part in empty_parts
    }
