"""Build inventories for a single typed table or a data lake of tables with different schemas."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tamiz.functions.figures import DEFAULT_TIERS, SizeTiers, bytes_to_megabytes
from tamiz.functions.names import column
from tamiz.operators.row_rules import (
    CLEAN,
    DIRTY,
    REASON_COLUMN,
    TableRules,
    classify,
    with_part_column,
)
from tamiz.operators.sanitize import prepare_for_audit, drop_heavy_columns
from tamiz.operators.table_profile import (
    audited_column_detail,
    column_detail_from_declared_types,
    null_count_aggregates,
    unpivot_null_counts,
)
from tamiz.plans.failures import JOB_FAILURES, failure_text
from tamiz.plans.run_log import RUN_LOG_FOLDER
from tamiz.runtime.filesystem import exists, escape_glob
from tamiz.runtime.threads import map_concurrently
from tamiz.sinks.commits import CommitFolder, read_existing, write_parts
from tamiz.sinks.reports import export_table
from tamiz.sinks.sheets import (
    COLUMN_DETAIL,
    SUMMARY,
    column_count_aggregates,
    build_notice_sheets,
    build_summary_sheet,
)
from tamiz.sources.tables import SUMMARY_SHEET_SCHEMA, local_table
from tamiz.sources.workbooks import PREFIX

log = logging.getLogger(__name__)

_BYTES_PER_FIXED_WIDTH_VALUE = 8
_TOTALS_SCHEMA = "filas bigint, nulos array<bigint>"
# Partition column for CLEAN and DIRTY rows, named to avoid collisions with any audited table's columns.
_PART_FOLDER = "parte_del_inventario"


def inventory_folder(spark: SparkSession, output: str, name: str) -> CommitFolder:
    """Return the commit folder for a table's inventories; the latest commit is the current inventory."""
    return CommitFolder(spark, f"{output}/{PREFIX}{name}")


def read_inventory(spark: SparkSession, output: str, name: str) -> dict[str, DataFrame]:
    """Read a table's current inventory by part. CLEAN omits the reason column, and notices replace empty parts."""
    path = inventory_folder(spark, output, name).latest()
    part_folders = [(sheet, sheet) for sheet in (SUMMARY, COLUMN_DETAIL)]
    part_folders += [
        (part, folder)
        for part in (CLEAN, DIRTY)
        for folder in (f"FILAS/{_PART_FOLDER}={part}", f"{part}_INFO")
    ]
    parts = {
        part: spark.read.parquet(escape_glob(f"{path}/{folder}"))
        for part, folder in part_folders
        if exists(spark, f"{path}/{folder}")
    }
    return {
        part: df.drop(REASON_COLUMN) if part == CLEAN else df
        for part, df in parts.items()
    }


def _logical_bytes(schema: StructType) -> Column:
    """Sum each column's size in bytes: strings and binary by length, nested types as JSON, others as 8 bytes each."""

    def byte_size(field: StructField) -> Column:
        if isinstance(field.dataType, (StringType, BinaryType)):
            return F.zeroifnull(F.octet_length(column(field.name)))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return F.zeroifnull(F.octet_length(F.to_json(column(field.name))))
        return F.lit(_BYTES_PER_FIXED_WIDTH_VALUE)

    return F.array(*[F.sum(byte_size(field)) for field in schema]).alias("bytes")


def _build_summary(
    detail: DataFrame, name: str, sensitive: bool, metrics: dict
) -> DataFrame:
    stats = detail.agg(*column_count_aggregates()).withColumns(
        {
            "tabla": F.lit(name),
            "filas": F.lit(metrics["filas"]).cast("bigint"),
            "sensible": F.lit(sensitive),
        }
    )
    rejected_count = F.lit(metrics["rejected"]) if "rejected" in metrics else None
    return build_summary_sheet(
        stats,
        bytes_to_megabytes(F.lit(sum(filter(None, metrics["bytes"])))),
        rejected_count,
    )


def audit_table(
    table: DataFrame, name: str, output: str, rules: TableRules, sensitive: bool = False
) -> DataFrame:
    """Write the four-part inventory of a table to `output/INVENTARIO_<name>` and return its summary.

    A single write produces both CLEAN and DIRTY and collects null counts and sizes as observed
    metrics. An empty part gets a one-row notice. Use `read_inventory` to read the parts.
    """
    spark = table.sparkSession
    prepared = prepare_for_audit(table, rules.heavy_words)
    if not prepared.columns:
        raise ValueError(
            f"Every column of {name} is heavy, which leaves nothing to audit."
        )
    observation = Observation()
    rejected_count = F.count_if(F.col(REASON_COLUMN) != "").alias("rejected")
    classified = classify(table, rules).observe(
        observation,
        *null_count_aggregates(prepared.schema),
        _logical_bytes(prepared.schema),
        rejected_count,
    )

    with inventory_folder(spark, output, name).commit() as path:
        with_part_column(classified, _PART_FOLDER).write.partitionBy(
            _PART_FOLDER
        ).parquet(f"{path}/FILAS")
        metrics = observation.get
        detail = audited_column_detail(
            unpivot_null_counts(
                local_table(spark, [metrics], _TOTALS_SCHEMA), prepared.schema.fields
            )
        )
        sheets = {
            COLUMN_DETAIL: detail,
            SUMMARY: _build_summary(detail, name, sensitive, metrics),
        }
        notices = build_notice_sheets(
            spark, metrics["filas"] - metrics["rejected"], metrics["rejected"]
        )
        write_parts(
            spark,
            path,
            sheets | {f"{part}_INFO": notice for part, notice in notices.items()},
        )
    return read_existing(spark, [f"{path}/{SUMMARY}"], SUMMARY_SHEET_SCHEMA)


def profile_table(
    table: DataFrame, name: str, output: str, sensitive: bool = False
) -> DataFrame:
    """Write the two-part inventory of a table too large for a row audit, using one aggregation and storing no rows."""
    spark = table.sparkSession
    metrics = (
        table.agg(
            *null_count_aggregates(table.schema, nan_is_null=False),
            _logical_bytes(table.schema),
        )
        .first()
        .asDict()
    )
    detail = column_detail_from_declared_types(
        unpivot_null_counts(
            local_table(spark, [metrics], _TOTALS_SCHEMA), table.schema.fields
        )
    )
    with inventory_folder(spark, output, name).commit() as path:
        write_parts(
            spark,
            path,
            {
                COLUMN_DETAIL: detail,
                SUMMARY: _build_summary(detail, name, sensitive, metrics),
            },
        )
    return read_existing(spark, [f"{path}/{SUMMARY}"], SUMMARY_SHEET_SCHEMA)


def first_column_as_key(name: str, table: DataFrame) -> TableRules:
    """Return default rules for a lake table, which declares none: use the first column as the key and drop no columns."""
    return TableRules(key=table.columns[:1], heavy_words=())


def run_lake_inventory(
    spark: SparkSession,
    load_table: Callable[[str], DataFrame],
    table_names: Sequence[str],
    output: str,
    rules_for: Callable[[str, DataFrame], TableRules] = first_column_as_key,
    tiers: SizeTiers = DEFAULT_TIERS,
) -> DataFrame:
    """Load the named tables with `load_table` and build their inventories concurrently, skipping finished ones.

    Massive tables use `profile_table`; other non-empty tables use `audit_table`. Returns the run log,
    with each table's size tier (`nivel`), outcome (`resultado`: SKIP, EXITOSO, VACIA, SIN_COLUMNAS or
    ERROR), `error` if any, and summary.
    """

    def process_table(name: str) -> dict:
        if inventory_folder(spark, output, name).paths():
            return {"resultado": "SKIP"}
        table = load_table(name)
        row_count = table.count()
        rules = rules_for(name, table)
        if row_count > tiers.massive_above:
            profile_table(table, name, output)
        elif row_count and drop_heavy_columns(table, rules.heavy_words).columns:
            audit_table(table, name, output, rules)
        else:
            return {
                "resultado": "SIN_COLUMNAS" if row_count else "VACIA",
                "rows": row_count,
                "columns": len(table.columns),
            }
        return {"resultado": "EXITOSO"}

    def try_process_table(name: str) -> dict:
        try:
            return {"tabla": name, **process_table(name)}
        except (*JOB_FAILURES, ValueError) as error:
            log.error("ERROR en tabla %s: %s", name, failure_text(error))
            return {"tabla": name, "resultado": "ERROR", "error": failure_text(error)}

    records = map_concurrently(spark, try_process_table, table_names)
    outcomes = local_table(
        spark,
        records,
        "tabla string, resultado string, error string, rows bigint, columns bigint",
    )
    summary_paths = [
        f"{path}/{SUMMARY}"
        for name in table_names
        for path in inventory_folder(spark, output, name).paths()[-1:]
    ]
    total_rows = F.coalesce("total_filas_oracle", "rows")
    count_columns = {
        "total_filas_oracle": total_rows,
        "columnas_totales": F.coalesce("columnas_totales", "columns"),
    }
    run_log = outcomes.join(
        read_existing(spark, summary_paths, SUMMARY_SHEET_SCHEMA), "tabla", "left"
    )
    run_log = run_log.withColumns(
        {**count_columns, "nivel": tiers.of(total_rows)}
    ).drop("rows", "columns")
    return export_table(run_log, f"{output}/{RUN_LOG_FOLDER}")
