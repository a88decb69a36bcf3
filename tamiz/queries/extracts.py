"""Extraction queries: sanitized and filtered extracts, CSV exports and the incremental load."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.sanitize import sanitize_table
from tamiz.plans.incremental_load import IncrementalLoad, LoadRules
from tamiz.plans.paged_extract import PagedExtract
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import APPLICATION_RULES, legacy_schema, output_folder
from tamiz.sinks.csv_chunks import export_csv
from tamiz.sources.slices import filter_by_time_range, filter_by_batches
from tamiz.sources.tables import read_table

APPLICATION_LOAD = LoadRules(
    key=APPLICATION_RULES.key,
    batch_column="lote",
    version_order=("fecha_evento", "fecha_carga", "estado", "id_persona", "id_puesto"),
    mandatory=APPLICATION_RULES.mandatory,
)
MAX_BATCHES_PER_LOAD = 120

_CLEANED_VACANCY = ", ".join(
    f"{sql.cleaned(name)} AS {name}"
    for name in (
        "titulo",
        "cod_ocupacion",
        "correo_contacto",
        "municipio",
        "url_aviso",
        "descripcion",
        "telex",
    )
)


def safe_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vacancies with binary columns nulled, dates formatted as strings and illegal characters removed."""
    return sanitize_table(read_table(spark, folder, "vacancies"))


SAFE_EXTRACT_SQL = f"""
SELECT * REPLACE ({_CLEANED_VACANCY}, NULL::BLOB AS logo,
    strftime(fecha_apertura, '%Y-%m-%d 00:00:00') AS fecha_apertura,
    strftime(fecha_cierre, '%Y-%m-%d %H:%M:%S.%f') AS fecha_cierre)
FROM vacancies
"""


def read_by_date(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Read the applications with an event time from `start` (inclusive) to `end` (exclusive)."""
    return filter_by_time_range(
        read_table(spark, folder, "applications"), "fecha_evento", start, end
    )


READ_BY_DATE_SQL = """
SELECT * FROM applications WHERE fecha_evento >= TIMESTAMP '2025-01-01' AND fecha_evento < TIMESTAMP '2025-04-01'
"""


def read_by_batch(spark: SparkSession, folder: str, batch: int = 202506) -> DataFrame:
    """Read the applications in a single load batch."""
    return filter_by_batches(read_table(spark, folder, "applications"), "lote", batch)


READ_BY_BATCH_SQL = "SELECT * FROM applications WHERE lote = 202506"


def paged_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each legacy table in pages of 1,000 rows, and return the page index."""
    extractor = PagedExtract(spark, output_folder(spark, output))
    extractor.extract(legacy_schema(spark, folder).rows)
    return extractor.index().drop("archivos")


PAGED_EXTRACT_SQL = """
SELECT tabla, pagina, count(*) AS filas, min(row_id) AS primer_row_id, max(row_id) AS ultimo_row_id
FROM (
    SELECT table_name AS tabla, row_id,
        (row_number() OVER (PARTITION BY table_name ORDER BY row_id) + 999) // 1000 AS pagina
    FROM source_rows)
GROUP BY ALL
"""


def csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the applications as numbered CSV files of 5,000 rows, and return their manifest."""
    applications = read_table(spark, folder, "applications")
    return export_csv(
        applications, output_folder(spark, output), separator=";", rows_per_file=5000
    ).manifest()


def csv_export_readback(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the vacancies as CSV, verify the files against the manifest, and read them back."""
    vacancies = read_table(spark, folder, "vacancies").drop("logo")
    export = export_csv(vacancies, output_folder(spark, output), separator=";")
    export.verify()
    return export.rows()


CSV_EXPORT_READBACK_SQL = (
    f"SELECT * EXCLUDE (logo) REPLACE ({_CLEANED_VACANCY}) FROM vacancies"
)


def incremental_load_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the older and then the newer half of the application batches, and return the latest version per ID."""
    loader = IncrementalLoad(
        read_table(spark, folder, "applications"),
        APPLICATION_LOAD,
        output_folder(spark, output),
    )
    batches = [
        batch
        for (batch,) in loader.pending_batches()
        .orderBy(APPLICATION_LOAD.batch_column)
        .collect()
    ]
    loader.load(
        *batches,
        batches_per_load=min(math.ceil(len(batches) / 2), MAX_BATCHES_PER_LOAD),
    )
    return loader.target().select(
        "id_tramite",
        "id_persona",
        "id_puesto",
        "estado",
        "fecha_evento",
        "fecha_carga",
        "versiones",
    )


INCREMENTAL_LOAD_MERGE_SQL = f"""
WITH {sql.CHECKED_APPLICATIONS_CTES}
SELECT id_tramite, id_persona, id_puesto, estado, fecha_evento, fecha_carga,
    count(*) OVER (PARTITION BY id_tramite) AS versiones
FROM checked WHERE id_tramite IS NOT NULL AND NOT (incomplete OR corrupt OR bad_address)
QUALIFY row_number() OVER (PARTITION BY id_tramite ORDER BY fecha_evento DESC NULLS LAST, fecha_carga DESC NULLS LAST,
    estado DESC NULLS LAST, id_persona DESC, id_puesto DESC) = 1
"""
