"""Query the per-table workbooks from previous audits, as listed in an `inventory_files` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The workbook for a completed table is named INVENTARIO_<table>.xlsx.
PREFIX = "INVENTARIO_"
SUFFIX = ".xlsx"


def filter_inventory_files(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Filter to inventory file names, optionally within one folder, excluding lock files and unrelated files."""
    inventories = files.where(
        F.col("file_name").startswith(PREFIX) & F.col("file_name").endswith(SUFFIX)
    )
    return (
        inventories if folder is None else inventories.where(F.col("folder") == folder)
    )


def table_from_file_name() -> Column:
    """Extract the table name from an inventory's file name, whether or not its sheets are readable."""
    name = F.col("file_name")
    return name.substr(
        F.lit(len(PREFIX) + 1), F.length(name) - len(PREFIX) - len(SUFFIX)
    )


def extract_summary_sheets(workbooks: DataFrame) -> DataFrame:
    """Return `file_name` and the fields of each readable summary sheet."""
    return workbooks.where(F.col("analisis_tecnico").isNotNull()).select(
        "file_name", "analisis_tecnico.*"
    )


def extract_type_mappings(workbooks: DataFrame) -> DataFrame:
    """Return the source type and suggested target types for each column sheet row, in either sheet layout."""
    sheet_row = F.col("line")
    return (
        workbooks.select("folder", F.explode("detalle_columnas").alias("line"))
        .where(sheet_row.isNotNull())
        .select(
            "folder",
            F.coalesce(sheet_row.tipo_oracle, sheet_row.tipo_oracle_pandas).alias(
                "tipo_oracle"
            ),
            "line.sugerencia_postgres",
            "line.sugerencia_mongodb",
        )
    )


def find_unreadable(workbooks: DataFrame) -> DataFrame:
    """Return the workbooks with an unreadable sheet, flagging which sheets are affected."""
    sheet_flags = workbooks.select(
        "file_name",
        F.col("analisis_tecnico").isNull().alias("sin_analisis_tecnico"),
        F.col("detalle_columnas").isNull().alias("sin_detalle_columnas"),
    )
    return sheet_flags.where(
        F.col("sin_analisis_tecnico") | F.col("sin_detalle_columnas")
    )


def get_latest_per_table(
    workbooks: DataFrame, *fields: str | Column, per_folder: bool = False
) -> DataFrame:
    """Return `fields` from the latest workbook for each table named in a summary sheet.

    Ties are broken by the greatest folder, then file name. `archivos` is the table's workbook count.
    This is a plain aggregation, so it also works on a streaming DataFrame.
    """
    table = F.col("analisis_tecnico.tabla")
    keys = ["folder", "tabla"] if per_folder else ["tabla"]
    latest = F.max_by(F.struct(*fields), F.struct("modified_at", "folder", "file_name"))
    return (
        workbooks.where(table.isNotNull())
        .withColumn("tabla", table)
        .groupBy(*keys)
        .agg(latest.alias("latest"), F.count("*").alias("archivos"))
        .select(*keys, "latest.*", "archivos")
    )
