"""Read this library's run logs in the line format expected by the log analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators.catalog import NORMAL
from tamiz.operators.joins import lookup_join
from tamiz.operators.ordering import number_rows
from tamiz.sinks.commits import CommitFolder

RUN_LOG_FOLDER = "CORRIDAS"
_OUTCOME_SCHEMA = (
    "entry_id bigint, tabla string, estado string, resultado string, error string, total_filas_oracle bigint, "
    "registrado_en timestamp_ntz"
)
_LINES_PER_TABLE = 4


def read_run_log(
    spark: SparkSession, output: str, catalog_name: str = NORMAL
) -> DataFrame:
    """Return the outcomes of all runs in `output` as a `run_log` table, with one log per run.

    This lets the retry list, error summary and massive-table handoff process these runs like text
    logs. Tables are audited together, so all lines of a run share the same timestamp.
    """
    run_timestamp = F.col("registrado_en")
    outcomes = CommitFolder(
        spark, f"{output}/{catalog_name}/{RUN_LOG_FOLDER}"
    ).read_all("parquet", _OUTCOME_SCHEMA)
    totals = outcomes.groupBy(run_timestamp).agg(F.count("*").alias("total"))
    numbered_outcomes = lookup_join(
        number_rows(outcomes, ["registrado_en"], ["entry_id"], "turn"),
        totals,
        ["registrado_en"],
    )
    return (
        numbered_outcomes.select(
            run_timestamp,
            "turn",
            F.posexplode(_table_log_messages()).alias("place", "message"),
        )
        .filter(F.col("message").isNotNull())
        .select(
            F.concat(
                F.lit(f"{catalog_name}_"),
                F.date_format(run_timestamp, "yyyyMMdd_HHmmss_SSSSSS"),
            ).alias("log_file"),
            (F.col("turn") * _LINES_PER_TABLE + F.col("place")).alias("line_no"),
            F.concat_ws(
                " ", F.date_format(run_timestamp, "yyyy-MM-dd HH:mm:ss,SSS"), "message"
            ).alias("line_text"),
        )
    )


def _table_log_messages() -> Column:
    """Build the array of log messages for one table, with nulls for those that do not apply."""
    result = F.col("resultado")
    row_count_column = "total_filas_oracle"
    outcome_message = (
        F.when(
            result == "ERROR",
            F.format_string("[ERROR] ERROR en tabla %s: %s", "tabla", "error"),
        )
        .when(
            result == "MASIVA",
            F.format_string(
                "[WARNING] TABLA MASIVA: %s (%d reg)", "tabla", row_count_column
            ),
        )
        .when(result == "VACIA", "[INFO] STATUS: TABLA VACIA")
        .otherwise(F.concat(F.lit("[INFO] STATUS: "), result))
    )
    is_small = (F.col("estado") == "POCOS") & (result != "SKIP")
    return F.array(
        F.format_string("[INFO] PROCESANDO %d/%d: %s", "turn", "total", "tabla"),
        F.when(
            is_small,
            F.format_string(
                "[INFO] TABLA CON POCOS REGISTROS: %s (%d)", "tabla", row_count_column
            ),
        ),
        outcome_message,
        F.when(F.col("turn") == F.col("total"), "[INFO] RESUMEN FINAL"),
    )
