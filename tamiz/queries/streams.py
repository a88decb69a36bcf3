"""Streaming queries that run each monitor until all available source files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators.row_rules import DIRTY, PART_COLUMN, REASON_COLUMN
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import (
    APPLICANTS_SCHEMA,
    APPLICATIONS_SCHEMA,
    APPLICATION_RULES,
    legacy_schema,
    output_folder,
)
from tamiz.sources.schema import REPORT_COLUMN_NAMES
from tamiz.sources.tables import stream_table
from tamiz.streaming import monitors


def _stream_applications(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "applications", APPLICATIONS_SCHEMA)


def stream_row_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route incoming applications to CLEAN or DIRTY and return the quarantined rows."""
    stream_df = _stream_applications(spark, folder)
    monitor = monitors.route_rows(
        stream_df, APPLICATION_RULES.mandatory, output_folder(spark, output)
    )
    return (
        monitor.catch_up()
        .filter(F.col(PART_COLUMN) == DIRTY)
        .select("id_tramite", "fecha_carga", "lote", REASON_COLUMN)
    )


STREAM_ROW_QUARANTINE_SQL = f"""
WITH {sql.CHECKED_APPLICATIONS_CTES}
SELECT id_tramite, fecha_carga, lote, concat(
    if(id_persona IS NULL, 'NULO_EN_CAMPO_OBLIGATORIO_id_persona | ', ''),
    if(id_puesto IS NULL, 'NULO_EN_CAMPO_OBLIGATORIO_id_puesto | ', ''),
    if(contains(estado, '?'), 'CARACTER_CORRUPTO_EN_estado | ', ''),
    if(contains(canal, '?'), 'CARACTER_CORRUPTO_EN_canal | ', ''),
    if(contains(correo_aviso, '?'), 'CARACTER_CORRUPTO_EN_correo_aviso | ', ''),
    if(bad_address, 'FORMATO_EMAIL_INVALIDO_EN_correo_aviso | ', '')) AS rejection_reason
FROM checked WHERE incomplete OR corrupt OR bad_address
"""


def stream_duplicate_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find duplicate application IDs in the stream."""
    stream_df = _stream_applications(spark, folder)
    monitor = monitors.track_duplicate_keys(
        stream_df, APPLICATION_RULES.key, "fecha_carga", output_folder(spark, output)
    )
    return monitor.catch_up()


STREAM_DUPLICATE_KEYS_SQL = """
SELECT id_tramite, count(*) AS filas, min(fecha_carga) AS primera_carga, max(fecha_carga) AS ultima_carga
FROM applications GROUP BY 1 HAVING filas > 1
"""


def stream_daily_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the quality index of applications by event date and channel, including late-arriving rows."""
    return monitors.track_daily_quality(
        _stream_applications(spark, folder),
        APPLICATION_RULES.mandatory,
        happened_at="fecha_evento",
        loaded_at="fecha_carga",
        by=["canal"],
        output=output_folder(spark, output),
    ).catch_up()


STREAM_DAILY_QUALITY_SQL = f"""
WITH {sql.CHECKED_APPLICATIONS_CTES}
SELECT fecha_evento::DATE AS dia, canal, count(*) AS filas,
    count(*) FILTER (incomplete OR corrupt OR bad_address) AS con_error,
    count(*) FILTER (fecha_carga > fecha_evento + INTERVAL 24 HOUR) AS tardias,
    100 * (filas - con_error) / filas AS indice
FROM checked GROUP BY 1, 2
"""


def stream_column_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report null counts and all-null columns for the applicants ingested so far."""
    applicants = stream_table(spark, folder, "applicants", APPLICANTS_SCHEMA)
    return monitors.track_column_nulls(
        applicants, output_folder(spark, output)
    ).catch_up()


STREAM_COLUMN_PROFILE_SQL = f"""
WITH {sql.typed_cells_ctes("applicants")}
SELECT columna, count(*) AS filas, count(*) - count(v) AS cantidad_nulos,
    {sql.percent("cantidad_nulos", "filas")} AS porcentaje_nulos,
    if(count(v) = 0, 'MUERTA (BORRAR)', 'ACTIVA') AS estado_columna
FROM typed GROUP BY 1
"""


def stream_schema_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the row count, size tier and all-null column count of each legacy table ingested so far."""
    stream_df = stream_table(spark, folder, "source_rows").withColumnsRenamed(
        REPORT_COLUMN_NAMES
    )
    return monitors.track_schema(
        stream_df, legacy_schema(spark, folder).columns, output_folder(spark, output)
    ).catch_up()


STREAM_SCHEMA_INVENTORY_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, n AS filas, {sql.size_tier("n")} AS nivel, count(filled) AS columnas_totales,
    count(*) FILTER (filled = 0) AS columnas_muertas,
    if(columnas_totales = 0, 0, 100 * (columnas_totales - columnas_muertas) / columnas_totales) AS indice
FROM sizes LEFT JOIN (SELECT tabla, count(v) AS filled FROM cell GROUP BY tabla, column_id) USING (tabla) GROUP BY 1, 2
"""


def stream_log_progress(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the progress of each run from the log lines ingested so far."""
    return monitors.track_runs(
        stream_table(spark, folder, "run_log"), output_folder(spark, output)
    ).catch_up()


STREAM_LOG_PROGRESS_SQL = f"""
WITH furthest AS (
    SELECT log_file, regexp_extract(line_text, 'PROCESANDO ([0-9]{{1,9}})/([0-9]{{1,9}}): (.+)$', ['i', 'n', 't']) AS m
    FROM run_log WHERE regexp_matches(line_text, 'PROCESANDO [0-9]{{1,9}}/[0-9]{{1,9}}: .')
    QUALIFY row_number() OVER (PARTITION BY log_file ORDER BY line_no DESC) = 1),
totals AS (
    SELECT log_file, count(*) AS lineas, count(*) FILTER (contains(line_text, 'ERROR en tabla')) AS errores,
        CASE WHEN bool_or(contains(line_text, 'FALLO CR')) THEN 'FALLIDA'
            WHEN bool_or(contains(line_text, 'RESUMEN FINAL')) THEN 'TERMINADA' ELSE 'EN_CURSO' END AS estado
    FROM run_log GROUP BY 1)
SELECT log_file, lineas, errores, m.i::BIGINT AS posicion, m.n::BIGINT AS total, {sql.trimmed("m.t")} AS tabla_actual,
    estado
FROM totals LEFT JOIN furthest USING (log_file)
"""


def stream_master_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the latest summary for each table from the workbooks ingested so far."""
    files = stream_table(spark, folder, "inventory_files")
    return monitors.track_general_inventory(
        files, output_folder(spark, output)
    ).catch_up()


STREAM_MASTER_INVENTORY_SQL = f"""
WITH {sql.WORKBOOK_CTES}
SELECT folder, tabla, file_name, modified_at, total_filas_oracle, filas_con_error, indice_calidad,
    count(*) OVER (PARTITION BY folder, tabla) AS archivos
FROM (SELECT folder, file_name, modified_at, analisis_tecnico.* FROM books) WHERE tabla IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, tabla ORDER BY modified_at DESC, file_name DESC) = 1
"""
