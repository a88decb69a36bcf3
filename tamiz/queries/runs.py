"""End-to-end audit runs that write inventories and reports and return their run logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators.catalog import MASSIVE
from tamiz.plans.inventory_run import run_inventory
from tamiz.plans.table_inventory import audit_table, profile_table, run_lake_inventory
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import (
    APPLICANT_RULES,
    LAKE_TABLES,
    catalog_entries,
    legacy_schema,
    output_folder,
)
from tamiz.sources.tables import read_table

_NORMAL_RUN = f"""{sql.AUDIT_CTES},
figures AS (
    SELECT tabla, sensible, tabla IN (SELECT tabla FROM tbls) AS known, coalesce(n, 0) AS n, total, dead,
        coalesce(dirty, 0) AS dirty
    FROM normal LEFT JOIN sizes USING (tabla)
    LEFT JOIN (SELECT tabla, count(DISTINCT row_id) AS dirty FROM broken GROUP BY 1) USING (tabla)
    LEFT JOIN (
        SELECT tabla, count(*) AS total, count(*) FILTER (filled = 0) AS dead
        FROM (SELECT tabla, count(v) AS filled FROM audited GROUP BY tabla, column_id) GROUP BY 1) USING (tabla)),
routed AS (
    SELECT *, CASE WHEN NOT known THEN 'ERROR' WHEN n BETWEEN 1 AND 1000000 AND total IS NULL THEN 'SIN_COLUMNAS'
        ELSE {sql.size_tier("n")} END AS route, route IN ('POCOS', 'NORMAL') AS done
    FROM figures)"""


def inventory_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a row-level audit of every table in the normal catalog and return each table's status and summary."""
    run_log = run_inventory(
        legacy_schema(spark, folder),
        catalog_entries(spark, folder),
        output_folder(spark, output),
    )
    return run_log.select(
        "tabla",
        "total_filas_oracle",
        "estado",
        "filas_limpias",
        "filas_con_error",
        "columnas_totales",
        "columnas_muertas",
        "sensible",
        "indice_calidad",
        "peso_estimado_mb",
    )


INVENTORY_RUN_SQL = f"""
WITH {_NORMAL_RUN},
weights AS (SELECT tabla, sum(strlen(v)) AS bytes FROM audited GROUP BY 1),
summaries AS (
    SELECT tabla, n - dirty AS filas_limpias, dirty AS filas_con_error, total AS columnas_totales,
        dead AS columnas_muertas, if(sensible, 'SI', 'NO') AS sensible,
        {sql.percent("n - dirty", "n")} AS indice_calidad,
        printf('%.2f', coalesce(bytes, 0) / 1048576)::DOUBLE AS peso_estimado_mb
    FROM routed LEFT JOIN weights USING (tabla) WHERE done)
SELECT * FROM (SELECT tabla, n AS total_filas_oracle, route AS estado FROM routed) LEFT JOIN summaries USING (tabla)
"""


def inventory_run_massive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Profile every table in the massive catalog from null counts and the data dictionary, without storing rows."""
    entries = catalog_entries(spark, folder)
    output = output_folder(spark, output)
    return run_inventory(legacy_schema(spark, folder), entries, output, MASSIVE).select(
        "tabla",
        "total_filas_oracle",
        "estado",
        "peso_estimado_mb",
        "columnas_totales",
        "columnas_muertas",
        "sensible",
        "indice_calidad",
    )


INVENTORY_RUN_MASSIVE_SQL = f"""
WITH {sql.LEGACY_CTES},
routed AS (
    SELECT tabla, sensible, avg_row_len, coalesce(n, 0) AS total_filas_oracle, total, dead,
        CASE WHEN owner_name IS NULL THEN 'ERROR' WHEN n IS NULL THEN 'VACIA' WHEN total IS NULL THEN 'SIN_METADATOS'
            WHEN n < 100 THEN 'POCOS' ELSE 'NORMAL' END AS estado
    FROM catalog_entries LEFT JOIN tbls USING (tabla) LEFT JOIN sizes USING (tabla)
    LEFT JOIN (
        SELECT tabla, count(*) AS total, count(*) FILTER (filled = 0) AS dead
        FROM (SELECT tabla, count(v) AS filled FROM cell GROUP BY tabla, column_id) GROUP BY 1) USING (tabla)
    WHERE catalog_name = 'masivas'),
summaries AS (
    SELECT tabla,
        printf('%.2f', coalesce(avg_row_len, 0)::DOUBLE * total_filas_oracle / 1048576)::DOUBLE AS peso_estimado_mb,
        total AS columnas_totales, dead AS columnas_muertas, if(sensible, 'SI', 'NO') AS sensible,
        {sql.percent("total - dead", "total")} AS indice_calidad
    FROM routed WHERE estado IN ('POCOS', 'NORMAL'))
SELECT * FROM (SELECT tabla, total_filas_oracle, estado FROM routed) LEFT JOIN summaries USING (tabla)
"""


def inventory_run_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted normal run: skip tables that already have a workbook, audit the rest, report on all."""
    run_log = run_inventory(
        legacy_schema(spark, folder),
        catalog_entries(spark, folder),
        output_folder(spark, output),
        earlier_files=read_table(spark, folder, "inventory_files"),
    )
    return run_log.select(
        "tabla",
        F.col("resultado").alias("estado"),
        "total_filas_oracle",
        "filas_con_error",
    )


INVENTORY_RUN_RESUME_SQL = f"""
WITH {_NORMAL_RUN}
SELECT tabla, CASE WHEN file_name IS NOT NULL THEN 'SKIP' WHEN done THEN 'EXITOSO' ELSE route END AS estado,
    if(estado = 'SKIP', analisis_tecnico.total_filas_oracle, n) AS total_filas_oracle,
    CASE estado WHEN 'SKIP' THEN analisis_tecnico.filas_con_error WHEN 'EXITOSO' THEN dirty END AS filas_con_error
FROM routed LEFT JOIN (SELECT * FROM inventory_files WHERE folder = 'normal')
    ON file_name = 'INVENTARIO_' || tabla || '.xlsx'
"""


def table_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the four-part inventory of the applicants table and return its summary."""
    applicants = read_table(spark, folder, "applicants")
    return audit_table(
        applicants,
        "APPLICANTS",
        output_folder(spark, output),
        APPLICANT_RULES,
        sensitive=True,
    )


TABLE_INVENTORY_SQL = f"""
WITH {sql.typed_cells_ctes("applicants")},
kept AS (
    SELECT columna, columna = 'foto' OR coalesce(bool_and(missing), true) AS dead,
        sum(CASE column_type WHEN 'BLOB' THEN 0 WHEN 'VARCHAR' THEN strlen({sql.cleaned("v")}) ELSE 8 END) AS bytes
    FROM fields LEFT JOIN typed USING (tabla, columna) WHERE NOT {sql.HEAVY} GROUP BY 1),
verdicts AS (
    SELECT count(*) OVER (PARTITION BY id_persona) > 1 OR num_doc IS NULL OR apellidos IS NULL
        OR contains(concat(tipo_doc, num_doc, nombres, apellidos, sexo, correo, email_alterno, telefono, direccion,
            municipio, nivel_estudios, sitio_web, fax), '?')
        OR NOT {sql.is_valid_email(sql.cleaned("correo"))} OR NOT {sql.is_valid_email(sql.cleaned("email_alterno"))}
        OR acepta_correo IS NOT NULL AS dirty
    FROM applicants)
SELECT 'APPLICANTS' AS tabla, count(*) AS total_filas_oracle,
    (SELECT printf('%.2f', sum(bytes) / 1048576)::DOUBLE FROM kept) AS peso_estimado_mb,
    count(*) FILTER (dirty IS NOT TRUE) AS filas_limpias, count(*) FILTER (dirty) AS filas_con_error,
    (SELECT count(*) FROM kept) AS columnas_totales, (SELECT count(*) FROM kept WHERE dead) AS columnas_muertas,
    'SI' AS sensible, {sql.percent("filas_limpias", "count(*)")} AS indice_calidad
FROM verdicts
"""


def table_inventory_massive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the two-part inventory of the applications table, without row data, and return its summary."""
    summary = profile_table(
        read_table(spark, folder, "applications"),
        "APPLICATIONS",
        output_folder(spark, output),
    )
    return summary.drop("filas_limpias", "filas_con_error")


TABLE_INVENTORY_MASSIVE_SQL = f"""
WITH {sql.typed_cells_ctes("applications")},
counted AS (
    SELECT count(missing) AS n, n > 0 AND count(v) = 0 AS dead,
        if(column_type = 'VARCHAR', coalesce(sum(strlen(v)), 0), 8 * n) AS bytes
    FROM fields LEFT JOIN typed USING (tabla, columna) GROUP BY columna, column_type)
SELECT 'APPLICATIONS' AS tabla, max(n) AS total_filas_oracle,
    printf('%.2f', sum(bytes) / 1048576)::DOUBLE AS peso_estimado_mb, count(*) AS columnas_totales,
    count(*) FILTER (dead) AS columnas_muertas, 'NO' AS sensible,
    {sql.percent("columnas_totales - columnas_muertas", "columnas_totales")} AS indice_calidad
FROM counted
"""


def lake_inventory_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Audit the lake tables by row, or by metadata if massive; the quality index is an unrounded percentage."""
    run_log = run_lake_inventory(
        spark,
        partial(read_table, spark, folder),
        LAKE_TABLES,
        output_folder(spark, output),
    )
    n_rows = F.col("total_filas_oracle")
    n_cols = F.col("columnas_totales")
    n_null_cols = F.col("columnas_muertas")
    quality = F.when(F.col("nivel") == "MASIVA", (n_cols - n_null_cols) / n_cols).when(
        n_rows > 0, F.col("filas_limpias") / n_rows
    )
    return run_log.select(
        "tabla",
        n_rows.alias("total_filas"),
        "nivel",
        n_cols,
        n_null_cols,
        "filas_con_error",
        (quality * 100).alias("indice_calidad"),
    )


_LAKE_VERDICTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS tabla, count(*) AS n, count(*) FILTER (dirty) AS dirty FROM (
        SELECT count(*) OVER (PARTITION BY #1) > 1 OR contains(whole_row::VARCHAR, '?') AS dirty
        FROM {name} AS whole_row)""" for name in LAKE_TABLES
)
LAKE_INVENTORY_RUN_SQL = f"""
WITH {sql.typed_cells_ctes(*LAKE_TABLES)},
filled AS (
    SELECT tabla, count(v) AS raw, count(*) FILTER (NOT missing) AS audited
    FROM fields LEFT JOIN typed USING (tabla, columna) GROUP BY tabla, columna)
SELECT tabla, n AS total_filas, {sql.size_tier("n")} AS nivel, count(*) AS columnas_totales,
    CASE WHEN n > 0 THEN count(*) FILTER (if(n > 1000000, raw, audited) = 0) END AS columnas_muertas,
    CASE WHEN nivel IN ('POCOS', 'NORMAL') THEN dirty END AS filas_con_error,
    100 * if(nivel = 'MASIVA', 1 - columnas_muertas / columnas_totales, (n - filas_con_error) / n) AS indice_calidad
FROM ({_LAKE_VERDICTS}) JOIN filled USING (tabla) GROUP BY tabla, n, dirty
"""
