"""Read and write the seven-part master report, which consolidates a catalog's inventories."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.figures import DEFAULT_TIERS, SizeTiers
from tamiz.operators.catalog import MASSIVE, filter_by_catalog
from tamiz.operators.cells import with_row_count
from tamiz.operators.constraints import (
    SUMMARY_COLUMNS,
    format_constraint_summary,
    count_tables_by_constraint,
    with_declared_constraints,
)
from tamiz.operators.inventories import TYPE_MAPPING_COLUMNS
from tamiz.plans.catalogs import resolve_owner
from tamiz.runtime.filesystem import list_names, escape_glob
from tamiz.runtime.scratch import materialize
from tamiz.runtime.threads import map_concurrently
from tamiz.sinks.commits import CommitFolder, write_and_count
from tamiz.sources import workbooks
from tamiz.sources.schema import SourceSchema
from tamiz.sources.tables import SUMMARY_SHEET_SCHEMA, local_table

log = logging.getLogger(__name__)

REPORT_FOLDER = "REPORTE_MAESTRO"
GENERAL_INVENTORY = "INVENTARIO_GENERAL"
TYPE_CATALOG = "CATALOGO_TIPOS_DATOS"
CONSTRAINT_DETAIL = "DETALLE_CONSTRAINTS"
INTEGRITY_SUMMARY = "RESUMEN_INTEGRIDAD"
# Size tier -> the report part that lists its tables.
SIZE_LISTS = {
    "VACIA": "TABLAS_VACIAS",
    "MASIVA": "TABLAS_MASIVAS",
    "POCOS": "TABLAS_POCOS_REGISTROS",
}
PARTS = (
    GENERAL_INVENTORY,
    TYPE_CATALOG,
    CONSTRAINT_DETAIL,
    INTEGRITY_SUMMARY,
    *SIZE_LISTS.values(),
)
# Notes on how the report was generated, stored separately from its parts.
UNREADABLE_NOTE = "notas/ilegibles"
EXCLUDED_NOTE = "notas/excluidos"
CONTENTS_NOTE = "notas/contenido"


@dataclass(frozen=True)
class MasterReport:
    """A persisted version of a report. Its parts are stored with uppercase column names."""

    spark: SparkSession
    path: str

    @classmethod
    def current(cls, spark: SparkSession, folder: str) -> "MasterReport":
        """Return the latest committed version of the report in `folder`."""
        return cls(spark, CommitFolder(spark, folder).latest())

    def part_names(self) -> list[str]:
        """Return the names of the parts in this version, in report order."""
        existing_names = list_names(self.spark, self.path)
        return [name for name in PARTS if name in existing_names]

    def part(self, name: str) -> DataFrame:
        """Read a report part or note as stored."""
        return self.spark.read.parquet(escape_glob(f"{self.path}/{name}"))

    def general_inventory(self) -> DataFrame:
        """Return each inventory's `file_name` and summary, or an empty DataFrame if the part is missing."""
        if GENERAL_INVENTORY not in self.part_names():
            return local_table(
                self.spark, [], f"file_name string, {SUMMARY_SHEET_SCHEMA}"
            )
        part = self.part(GENERAL_INVENTORY)
        return part.toDF(*map(str.lower, part.columns))


def collect_table_stats(
    schema: SourceSchema,
    entries: DataFrame,
    catalog_name: str,
    tiers: SizeTiers = DEFAULT_TIERS,
) -> DataFrame:
    """Return each catalog table with its row count (`filas`), `avg_row_len`, constraints and size tier (`nivel`).

    Tables missing from the data dictionary get the ERROR tier; the massive catalog has no upper limit.
    A table whose rows were not extracted uses the `filas` and `nulos` counted at the source, and is
    classified as MASIVA outside the massive catalog. Raises ValueError if the catalog belongs to a
    different schema owner.
    """
    resolve_owner(filter_by_catalog(entries, catalog_name), schema.owner)
    catalog = filter_by_catalog(entries, catalog_name).select(
        "entry_id", "tabla", "sensible", "not_null"
    )
    known_tables = schema.tables.select(
        "tabla", "avg_row_len", F.lit(True).alias("known")
    )
    if catalog_name == MASSIVE:
        tier = tiers.without_limit(F.col("filas"))
    else:
        tier = F.when(F.col("nulos").isNotNull(), "MASIVA").otherwise(
            tiers.of(F.col("filas"))
        )
    return (
        with_declared_constraints(_with_row_counts(catalog, schema), schema)
        .join(known_tables, "tabla", "left")
        .withColumn("nivel", F.when(F.col("known"), tier).otherwise("ERROR"))
        .drop("known")
    )


def _with_row_counts(tables: DataFrame, schema: SourceSchema) -> DataFrame:
    landed_counts = with_row_count(tables, schema.rows)
    if schema.landing_log is None:
        return landed_counts.withColumn("nulos", F.lit(None).cast("array<bigint>"))
    source_counts = schema.landing_log.filter(F.col("nulos").isNotNull()).select(
        "tabla", "filas_origen", "nulos"
    )
    joined = landed_counts.join(source_counts, "tabla", "left")
    return joined.withColumn("filas", F.coalesce("filas_origen", "filas")).drop(
        "filas_origen"
    )


def write_report(
    folder: str,
    summaries: DataFrame,
    type_mappings: DataFrame,
    sizes: DataFrame,
    constraints: DataFrame | None = None,
    notes: Mapping[str, DataFrame] | None = None,
) -> MasterReport:
    """Write a new report version to `folder`, superseding the previous one once committed.

    `sizes` must have `nivel`, `nombre` and `registros` columns. The size lists and the type catalog
    are always written; the other parts are omitted when they have no data.
    """
    spark = summaries.sparkSession
    parts = {
        TYPE_CATALOG: type_mappings.select(*TYPE_MAPPING_COLUMNS)
        .distinct()
        .orderBy(*map(F.asc_nulls_last, TYPE_MAPPING_COLUMNS))
    }
    if not summaries.isEmpty():
        parts[GENERAL_INVENTORY] = summaries.orderBy("tabla", "file_name")
    if constraints is not None and not constraints.isEmpty():
        detail = format_constraint_summary(constraints).select(
            *SUMMARY_COLUMNS, "tabla"
        )
        parts[CONSTRAINT_DETAIL] = detail.toDF("pk", "fk", "unique", "check", "tabla")
        parts[INTEGRITY_SUMMARY] = count_tables_by_constraint(constraints)
    parts = {
        name: part.toDF(*map(str.upper, part.columns)) for name, part in parts.items()
    }
    for tier, name in SIZE_LISTS.items():
        parts[name] = sizes.filter(F.col("nivel") == tier).select("nombre", "registros")
    parts.update(notes or {})

    with CommitFolder(spark, folder).commit() as path:
        row_counts = map_concurrently(
            spark, lambda name: write_and_count(parts[name], f"{path}/{name}"), parts
        )
        counts_by_part = dict(zip(parts, row_counts, strict=True))
        contents = [
            {"parte": name, "filas": counts_by_part[name]}
            for name in PARTS
            if name in counts_by_part
        ]
        local_table(spark, contents, "parte string, filas bigint").write.parquet(
            f"{path}/{CONTENTS_NOTE}"
        )
    log.info("Report written to %s: %s", path, counts_by_part)
    for note in notes or {}:
        if counts_by_part[note]:
            log.warning(
                "%d inventories are listed in %s/%s", counts_by_part[note], path, note
            )
    return MasterReport(spark, path)


def write_report_from_stats(
    folder: str,
    table_stats: DataFrame,
    summaries: DataFrame,
    type_mappings: DataFrame,
    unreadable: DataFrame | None,
) -> MasterReport:
    """Call `write_report` with the sizes and constraints from a materialized `collect_table_stats` result."""
    sizes = table_stats.select(
        "nivel", F.col("tabla").alias("nombre"), F.col("filas").alias("registros")
    )
    notes = {} if unreadable is None else {UNREADABLE_NOTE: unreadable}
    return write_report(folder, summaries, type_mappings, sizes, table_stats, notes)


def consolidate(
    schema: SourceSchema,
    entries: DataFrame,
    files: DataFrame,
    catalog_name: str,
    output: str,
    tiers: SizeTiers = DEFAULT_TIERS,
) -> MasterReport:
    """Consolidate the workbooks in a catalog's folder into `output/<catalog>/REPORTE_MAESTRO`.

    Each catalog has its own report, so runs for different catalogs cannot overwrite each other. A
    workbook with an unreadable sheet is listed in the notes, and its other sheet is still included.
    """
    inventories = workbooks.filter_inventory_files(files, catalog_name)
    return write_report_from_stats(
        f"{output}/{catalog_name}/{REPORT_FOLDER}",
        materialize(collect_table_stats(schema, entries, catalog_name, tiers)),
        workbooks.extract_summary_sheets(inventories),
        workbooks.extract_type_mappings(inventories),
        workbooks.find_unreadable(inventories),
    )
