"""End-to-end catalog audit: count, route, audit, persist, log and report.

All tables in a wave (batch) are audited in a single plan, so the number of Spark jobs does not grow
with the number of tables, and a very large table is spread across all tasks. A run writes the
following under `output/<catalog>`:

    INVENTARIOS/<commit>/      the inventories of one wave
    CORRIDAS/<commit>/         the outcome of every table in one run
    REPORTE_MAESTRO/<commit>/  one version of the master report
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.functions.figures import (
    DEFAULT_TIERS,
    SizeTiers,
    bytes_to_megabytes,
    estimate_size_mb,
    or_zero,
)
from tamiz.operators.catalog import MASSIVE, NORMAL
from tamiz.operators.cells import COLUMN_KEY, count_rows_per_table, prefilter_rows
from tamiz.operators.inventories import TYPE_MAPPING_COLUMNS
from tamiz.operators.joins import union_all
from tamiz.operators.row_rules import (
    CLEAN,
    DIRTY,
    PART_COLUMN,
    REASON_COLUMN,
    with_part_column,
)
from tamiz.operators.schema_profile import audited_null_counts, raw_null_counts
from tamiz.operators.schema_rules import (
    classify_rows,
    get_audited_columns,
    build_schema_rules,
)
from tamiz.operators.table_profile import (
    column_detail_from_declared_types,
    column_detail_from_values,
)
from tamiz.plans.failures import JOB_FAILURES, failing_tables, unreadable_files
from tamiz.plans.master_report import (
    REPORT_FOLDER,
    write_report_from_stats,
    collect_table_stats,
)
from tamiz.plans.run_log import RUN_LOG_FOLDER
from tamiz.plans.waves import ROWS_PER_WAVE, Waves
from tamiz.runtime.scratch import materialize, materialize_with_metrics, write_and_read
from tamiz.runtime.threads import run_concurrently
from tamiz.sinks.commits import CommitFolder, read_existing
from tamiz.sinks.reports import export_table
from tamiz.sinks.sheets import (
    COLUMN_DETAIL,
    SUMMARY,
    column_count_aggregates,
    empty_part_notices,
    build_notice_sheets,
    build_summary_sheet,
)
from tamiz.sources import workbooks
from tamiz.sources.schema import SourceSchema
from tamiz.sources.tables import COLUMN_SHEET_SCHEMA, SUMMARY_SHEET_SCHEMA, local_table

log = logging.getLogger(__name__)

AUDITED_TIERS = ("POCOS", "NORMAL")
_ROWS = "row_id bigint, tabla string, cells array<string>"
_COLUMN_DETAIL = (
    f"tabla string, column_id int, {COLUMN_SHEET_SCHEMA}, nullable_oracle string, porcentaje_nulos string, "
    "estado_columna string"
)
_FAILURE = "tabla string, failure string"
# Maximum number of failures buffered in memory before they are materialized.
_FAILURES_IN_MEMORY = 1000
# Fewer than 1,000 tables can each exceed this fraction of the total row count.
_GIANT_SHARE = 0.001


class Inventories:
    """Reader for a catalog's completed inventories, by part across all tables or by table via `sheets`."""

    def __init__(self, spark: SparkSession, output: str, catalog_name: str = NORMAL):
        self.commits = CommitFolder(spark, f"{output}/{catalog_name}/INVENTARIOS")

    def summaries(self) -> DataFrame:
        """Return one summary row per completed table."""
        return self.commits.read_all(SUMMARY, SUMMARY_SHEET_SCHEMA)

    def column_details(self) -> DataFrame:
        """Return the column profiles of all completed tables.

        The row audit populates `tipo_oracle_pandas`; the metadata-only run populates `tipo_oracle`
        and `nullable_oracle`.
        """
        return self.commits.read_all(COLUMN_DETAIL, _COLUMN_DETAIL)

    def clean_rows(self) -> DataFrame:
        """Return the valid rows; `cells` holds the cleaned values of the `column_details` columns, in order."""
        return self.commits.read_all(f"FILAS/{PART_COLUMN}={CLEAN}", _ROWS)

    def dirty_rows(self) -> DataFrame:
        """Return the rejected rows, with the `clean_rows` schema plus `rejection_reason`."""
        return self.commits.read_all(
            f"FILAS/{PART_COLUMN}={DIRTY}", f"{_ROWS}, {REASON_COLUMN} string"
        )

    def notices(self) -> DataFrame:
        """Return a placeholder notice for each empty CLEAN or DIRTY part."""
        return empty_part_notices(self.summaries())

    def sheets(self, table: str) -> dict[str, DataFrame]:
        """Return a table's inventory by part, with cells expanded to named columns and notices for empty parts."""
        table_filter = F.col("tabla") == table
        summary = self.summaries().where(table_filter)
        detail = self.column_details().where(table_filter).orderBy("column_id")
        if (stats := summary.first()) is None:
            raise KeyError(f"There is no inventory of {table}.")
        sheets = {SUMMARY: summary, COLUMN_DETAIL: detail.drop(*COLUMN_KEY)}
        if stats.filas_con_error is None:
            return sheets
        value_columns = [
            F.get("cells", index).alias(row.columna)
            for index, row in enumerate(detail.collect())
        ]
        sheets[CLEAN] = self.clean_rows().where(table_filter).select(*value_columns)
        sheets[DIRTY] = (
            self.dirty_rows().where(table_filter).select(*value_columns, REASON_COLUMN)
        )
        return sheets | build_notice_sheets(
            summary.sparkSession, stats.filas_limpias, stats.filas_con_error
        )


def run_inventory(
    schema: SourceSchema,
    entries: DataFrame,
    output: str,
    catalog_name: str = NORMAL,
    *,
    earlier_files: DataFrame | None = None,
    tiers: SizeTiers = DEFAULT_TIERS,
    rows_per_wave: int = ROWS_PER_WAVE,
) -> DataFrame:
    """Audit the tables of one catalog that have no inventory yet, then rebuild the master report.

    The massive catalog uses the metadata-only profile, which stores no rows; other catalogs use the
    row audit. A table is finished if `output` has its inventory or `earlier_files` has its workbook.

    Inventories are committed every `rows_per_wave` rows, at a table boundary. Any number of tables
    may fail without blocking the others. Unreadable data files are excluded, and incomplete tables
    are then marked as failed: those with fewer rows than the landing log recorded or, if there is
    no landing log, those with no rows.

    Returns the run log, with one row per entry and per unreadable file. `estado` is the routing
    status (ERROR, VACIA, MASIVA, SIN_COLUMNAS, SIN_METADATOS, POCOS or NORMAL), `resultado` is this
    run's outcome (SKIP, EXITOSO, or the reason no inventory was written), and `error` is the error
    message. The remaining columns are the inventory summary.
    """
    spark = entries.sparkSession
    inventories = Inventories(spark, output, catalog_name)
    earlier = (
        None
        if earlier_files is None
        else workbooks.filter_inventory_files(earlier_files, catalog_name)
    )
    is_pending = F.col("estado").isin(*AUDITED_TIERS) & ~F.col("finished")

    def materialize_plan(
        readable_schema: SourceSchema, is_partial: bool
    ) -> tuple[DataFrame, dict]:
        plan = _build_plan(
            readable_schema,
            entries,
            catalog_name,
            tiers,
            _get_finished_summaries(inventories, earlier),
        )
        plan = _mark_incomplete_as_failed(plan, readable_schema) if is_partial else plan
        pending_rows = F.sum(F.when(is_pending, F.col("filas")))
        return materialize_with_metrics(
            plan,
            pending_rows=pending_rows,
            all_rows=F.sum("filas"),
            most_rows=F.max("filas"),
        )

    try:
        file_errors, (plan, metrics) = {}, materialize_plan(schema, is_partial=False)
    except JOB_FAILURES:
        if not (file_errors := unreadable_files(spark, schema.rows.inputFiles())):
            raise
        schema = schema.without_files(file_errors)
        plan, metrics = materialize_plan(schema, is_partial=True)

    def audit(tables: DataFrame, rows: DataFrame, table_filter: Column) -> None:
        write_inventories = (
            _profile_metadata if catalog_name == MASSIVE else _audit_rows
        )
        with inventories.commits.commit() as path:
            write_inventories(
                schema, tables.where(table_filter), rows.where(table_filter), path
            )

    rows = schema.rows
    if (metrics["most_rows"] or 0) > tiers.massive_above:
        rows = _prune_large_skipped_tables(
            rows, plan.where(~is_pending), metrics["all_rows"]
        )
    failures = _stored(
        spark,
        _audit_in_waves(
            plan.where(is_pending), rows, metrics["pending_rows"], rows_per_wave, audit
        ),
    )
    outcomes = _build_outcomes(
        plan, _get_finished_summaries(inventories, earlier), failures, file_errors
    )
    run_log, _ = run_concurrently(
        spark,
        lambda: export_table(outcomes, f"{output}/{catalog_name}/{RUN_LOG_FOLDER}"),
        lambda: _rebuild_master_report(
            f"{output}/{catalog_name}/{REPORT_FOLDER}", plan, inventories, earlier
        ),
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "RESUMEN FINAL: catalog %s, %s",
            catalog_name,
            dict(run_log.groupBy("resultado").count().collect()),
        )
    return run_log


def _get_finished_summaries(
    inventories: Inventories, earlier: DataFrame | None
) -> DataFrame:
    """Return one summary per finished table. Workbooks are matched by file name, even if unreadable."""
    summaries = inventories.summaries()
    if earlier is None:
        return summaries
    fields = [
        f"analisis_tecnico.{name}" for name in summaries.columns if name != "tabla"
    ]
    workbook_summaries = earlier.select(
        workbooks.table_from_file_name().alias("tabla"), *fields
    )
    return summaries.unionByName(workbook_summaries.join(summaries, "tabla", "anti"))


def _build_plan(
    schema: SourceSchema,
    entries: DataFrame,
    catalog_name: str,
    tiers: SizeTiers,
    finished: DataFrame,
) -> DataFrame:
    """Return table statistics with the status (`estado`), any error reason (`problem`) and a `finished` flag."""

    def flag_tables(tables: DataFrame, flag_name: str) -> DataFrame:
        return tables.select("tabla", F.lit(True).alias(flag_name)).distinct()

    if catalog_name == MASSIVE:
        columns = schema.columns
        no_columns_status = "SIN_METADATOS"
    else:
        columns = get_audited_columns(schema)
        no_columns_status = "SIN_COLUMNAS"
    has_no_auditable_columns = F.col("nivel").isin(*AUDITED_TIERS) & ~F.col(
        "has_columns"
    )
    return (
        collect_table_stats(schema, entries, catalog_name, tiers)
        .join(flag_tables(columns, "has_columns"), "tabla", "left")
        .join(flag_tables(finished, "finished"), "tabla", "left")
        .fillna(False, ["has_columns", "finished"])
        .withColumn(
            "estado",
            F.when(has_no_auditable_columns, no_columns_status).otherwise(
                F.col("nivel")
            ),
        )
        .withColumn(
            "problem",
            F.when(
                F.col("nivel") == "ERROR", "The dictionary does not list this table."
            ),
        )
    )


def _mark_incomplete_as_failed(plan: DataFrame, schema: SourceSchema) -> DataFrame:
    """Mark tables that may have rows in excluded files as ERROR, so they are not misclassified as small or empty."""
    if schema.landing_log is None:
        plan = plan.withColumn("filas_extraidas", F.lit(1))
    else:
        plan = plan.join(
            schema.landing_log.select("tabla", "filas_extraidas"), "tabla", "left"
        )
    is_incomplete = F.col("problem").isNull() & (
        F.col("filas") < F.col("filas_extraidas")
    )
    error_values = {
        "nivel": "ERROR",
        "estado": "ERROR",
        "problem": "Rows of this table may lie in an unreadable file.",
    }
    updates = {
        name: F.when(is_incomplete, value).otherwise(F.col(name))
        for name, value in error_values.items()
    }
    return plan.withColumns(updates).drop("filas_extraidas")


def _prune_large_skipped_tables(
    rows: DataFrame, skipped: DataFrame, all_rows: int
) -> DataFrame:
    """Filter out large `skipped` tables by name, so predicate pushdown can skip their files.

    Rows of the remaining skipped tables are dropped right after the scan.
    """
    large_tables = skipped.where(F.col("filas") > _GIANT_SHARE * all_rows).select(
        "tabla"
    )
    return rows.where(
        ~F.col("tabla").isin([name for (name,) in large_tables.collect()])
    )


def _audit_in_waves(
    pending: DataFrame,
    rows: DataFrame,
    pending_rows: int | None,
    rows_per_wave: int,
    audit: Callable[[DataFrame, DataFrame, Column], None],
) -> Iterator[tuple[str, str]]:
    """Run `audit` on each wave of `pending` tables, yielding `(table, error)` for each failure."""
    if not pending_rows:
        return
    waves = Waves(pending, F.col("tabla"), pending_rows, rows_per_wave)
    rows = prefilter_rows(rows, pending)
    try:
        rows_by_wave = waves.staged(rows)
    except JOB_FAILURES:
        log.warning(
            "Some rows cannot be read, so each wave will scan the source for its own."
        )
        rows_by_wave = waves.filtered(rows)
    for tables, wave_rows in zip(waves.filtered(pending), rows_by_wave, strict=True):
        yield from failing_tables(tables, partial(audit, tables, wave_rows))


def _stored(spark: SparkSession, failures: Iterable[tuple[str, str]]) -> DataFrame:
    records = ({"tabla": name, "failure": message} for name, message in failures)
    batches = [
        materialize(local_table(spark, batch, _FAILURE))
        for batch in batched(records, _FAILURES_IN_MEMORY)
    ]
    return union_all([local_table(spark, [], _FAILURE), *batches])


def _audit_rows(
    schema: SourceSchema, tables: DataFrame, rows: DataFrame, path: str
) -> None:
    """Write the four-part inventories of `tables`, profiling columns on the written rows, which are much narrower."""
    classified = with_part_column(
        classify_rows(rows, build_schema_rules(schema, tables), counts=tables)
    )
    # Sorting by table enables data skipping on read without a partition directory per table.
    classified.sortWithinPartitions(PART_COLUMN, "tabla").write.partitionBy(
        PART_COLUMN
    ).parquet(f"{path}/FILAS")
    written_rows = read_existing(
        rows.sparkSession, [f"{path}/FILAS"], classified.schema
    )

    audited_position = F.row_number().over(
        Window.partitionBy("tabla").orderBy("column_id")
    )
    row_counts = tables.select("tabla", "filas").distinct()
    columns = (
        get_audited_columns(schema)
        .join(row_counts, "tabla")
        .withColumn("place", audited_position)
    )
    null_counts = audited_null_counts(written_rows, columns, stored_at="place")
    detail = write_and_read(
        column_detail_from_values(null_counts, *COLUMN_KEY, "bytes"),
        f"{path}/{COLUMN_DETAIL}",
    )

    totals = detail.groupBy("tabla").agg(
        *column_count_aggregates(), F.sum("bytes").alias("bytes")
    )
    rejected_counts = count_rows_per_table(
        written_rows.where(F.col(PART_COLUMN) == DIRTY), "rejected"
    )
    stats = tables.join(totals, "tabla").join(rejected_counts, "tabla", "left")
    build_summary_sheet(
        stats, bytes_to_megabytes(F.col("bytes")), or_zero("rejected")
    ).write.parquet(f"{path}/{SUMMARY}")


def _profile_metadata(
    schema: SourceSchema, tables: DataFrame, rows: DataFrame, path: str
) -> None:
    """Write the two-part inventories of `tables` from the data dictionary and Spark or source-side null counts."""
    null_counts = raw_null_counts(
        rows,
        schema.columns.join(
            tables.select("tabla", "filas", "nulos").distinct(), "tabla"
        ),
    )
    null_counts = null_counts.withColumn(
        "cantidad_nulos",
        F.coalesce(F.get("nulos", F.col("column_id") - 1), "cantidad_nulos"),
    )
    detail = write_and_read(
        column_detail_from_declared_types(null_counts, *COLUMN_KEY),
        f"{path}/{COLUMN_DETAIL}",
    )
    stats = tables.join(
        detail.groupBy("tabla").agg(*column_count_aggregates()), "tabla"
    )
    size_mb = estimate_size_mb(F.col("avg_row_len"), F.col("filas"))
    build_summary_sheet(stats, size_mb).write.parquet(f"{path}/{SUMMARY}")


def _build_outcomes(
    plan: DataFrame,
    summaries: DataFrame,
    failures: DataFrame,
    file_errors: Mapping[str, str],
) -> DataFrame:
    status = F.when(F.col("failure").isNotNull(), "ERROR").otherwise(F.col("estado"))
    result = (
        F.when(F.col("finished"), "SKIP")
        .when(status.isin(*AUDITED_TIERS), "EXITOSO")
        .otherwise(status)
    )
    error = F.when(result == "ERROR", F.coalesce("failure", "problem"))
    row_count = F.when(F.col("finished"), F.col("total_filas_oracle")).otherwise(
        F.col("filas")
    )
    return (
        plan.select("entry_id", "tabla", "filas", "estado", "problem", "finished")
        .join(summaries, "tabla", "left")
        .join(failures, "tabla", "left")
        .unionByName(
            _stored(plan.sparkSession, file_errors.items()), allowMissingColumns=True
        )
        .withColumns(
            {
                "estado": status,
                "resultado": result,
                "error": error,
                "total_filas_oracle": row_count,
            }
        )
        .select(
            "entry_id",
            "tabla",
            "estado",
            "resultado",
            "error",
            *summaries.drop("tabla").columns,
        )
        .withColumn("registrado_en", F.localtimestamp())
    )


def _rebuild_master_report(
    folder: str, plan: DataFrame, inventories: Inventories, earlier: DataFrame | None
) -> None:
    """Rebuild the master report from all existing and new inventories, covering every table in the catalog."""
    summaries = inventories.summaries().select(
        F.concat(F.lit(workbooks.PREFIX), "tabla").alias("file_name"), "*"
    )
    source_type = F.coalesce("tipo_oracle", "tipo_oracle_pandas")
    mappings = (
        inventories.column_details()
        .withColumn("tipo_oracle", source_type)
        .select(*TYPE_MAPPING_COLUMNS)
    )
    unreadable = None
    if earlier is not None:
        summaries = summaries.unionByName(workbooks.extract_summary_sheets(earlier))
        mappings = mappings.unionByName(
            workbooks.extract_type_mappings(earlier).drop("folder")
        )
        unreadable = workbooks.find_unreadable(earlier)
    write_report_from_stats(folder, plan, summaries, mappings, unreadable)
