"""Queries that analyze the logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators import logs
from tamiz.queries import sql_terms as sql
from tamiz.sources.tables import read_table

_TURNS = f"""{sql.LOG_LINES_CTES},
outcomes AS (
    SELECT log_file, turn, moment AS ended, CASE WHEN contains(line_text, 'STATUS: EXITOSO') THEN 'EXITOSO'
        WHEN contains(line_text, 'STATUS: SKIP') THEN 'SKIP' WHEN contains(line_text, 'STATUS: TABLA VAC') THEN 'VACIA'
        WHEN contains(line_text, 'STATUS: SIN') THEN 'SIN_DATOS' WHEN contains(line_text, 'TABLA MASIVA:') THEN 'MASIVA'
        WHEN contains(line_text, 'ERROR en tabla') THEN 'ERROR' END AS outcome
    FROM lines WHERE line_no > turn AND outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_file, turn ORDER BY line_no) = 1),
turns AS (
    SELECT log_file, line_no, opened AS tabla, coalesce(outcome, 'INCOMPLETO') AS resultado, moment AS inicio,
        epoch_ms(ended) - epoch_ms(moment) AS milisegundos
    FROM lines LEFT JOIN outcomes USING (log_file, turn) WHERE opened IS NOT NULL)"""


def log_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run: start and end time, table counts by outcome, and the last table it started."""
    return logs.summarize_runs(read_table(spark, folder, "run_log"))


LOG_RUN_SUMMARY_SQL = rf"""
WITH {sql.LOG_LINES_CTES}
SELECT log_file, count(*) AS lineas, min(moment) AS inicio, max(moment) AS fin, count(opened) AS tablas,
    count(*) FILTER (kind = 2) AS masivas, count(*) FILTER (kind = 3) AS pocos, count(*) FILTER (kind = 4) AS vacias,
    count(*) FILTER (kind = 5) AS exitosas, count(*) FILTER (kind = 6) AS omitidas,
    count(*) FILTER (kind = 7) AS errores, last(current_table ORDER BY line_no) AS ultima_tabla,
    bool_or(contains(line_text, 'RESUMEN FINAL')) AS completa
FROM (
    SELECT *, CASE WHEN opened IS NOT NULL THEN 1
        WHEN regexp_matches(line_text, 'TABLA MASIVA: \S+ \([0-9]+ reg\)') THEN 2
        WHEN regexp_matches(line_text, 'TABLA CON POCOS REGISTROS: \S+ \([0-9]+\)') THEN 3
        WHEN contains(line_text, 'STATUS: TABLA VAC') THEN 4 WHEN contains(line_text, 'STATUS: EXITOSO') THEN 5
        WHEN contains(line_text, 'STATUS: SKIP') THEN 6 WHEN contains(line_text, 'ERROR en tabla') THEN 7 END AS kind
    FROM lines)
GROUP BY 1
"""


def log_table_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and duration of each table attempt in each run."""
    return logs.turns(read_table(spark, folder, "run_log")).drop(
        "registros", "segundos"
    )


LOG_TABLE_DURATIONS_SQL = f"WITH {_TURNS} SELECT * FROM turns"


def log_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose latest non-skipped attempt failed or was interrupted."""
    return logs.tables_to_retry(read_table(spark, folder, "run_log"))


LOG_RETRY_LIST_SQL = f"""
WITH {_TURNS},
attempts AS (
    SELECT *, resultado IN ('ERROR', 'SIN_DATOS', 'INCOMPLETO') AS failed,
        row_number() OVER (PARTITION BY tabla ORDER BY inicio DESC, log_file DESC, line_no DESC) AS age
    FROM turns WHERE resultado <> 'SKIP' AND inicio IS NOT NULL)
SELECT tabla, resultado, log_file, inicio, count(*) OVER same AS intentos,
    coalesce(min(age) FILTER (NOT failed) OVER same - 1, intentos) AS fallos_seguidos
FROM attempts WINDOW same AS (PARTITION BY tabla) QUALIFY age = 1 AND failed
"""


def log_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate table failures across all runs by database error code."""
    return logs.errors_by_code(read_table(spark, folder, "run_log"))


LOG_ERROR_SUMMARY_SQL = f"""
WITH {sql.LOG_LINES_CTES}
SELECT coalesce(nullif(regexp_extract(line_text, 'ORA-[0-9]{{5}}'), ''), 'OTRO') AS codigo, count(*) AS errores,
    count(DISTINCT regexp_extract(line_text, 'ERROR en tabla (.+?): ', 1)) AS tablas,
    count(DISTINCT log_file) AS corridas, min(moment) AS primera, max(moment) AS ultima
FROM lines WHERE regexp_matches(line_text, 'ERROR en tabla (.+?): ') GROUP BY 1
"""
