"""Schema owners, typed tables and validation rules for the audited data sources."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.catalog import filter_by_catalog
from tamiz.operators.row_rules import TableRules
from tamiz.runtime.scratch import new_folder
from tamiz.runtime.threads import map_concurrently
from tamiz.sources.schema import SourceSchema
from tamiz.sources.tables import read_table

log = logging.getLogger(__name__)

OWNER_SETTING = "spark.tamiz.owner"
LEGACY_OWNER = "LEGADO"
TYPED_OWNER = "EMPLEO"
TYPED_TABLES = ("applicants", "vacancies", "applications")
LAKE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)

APPLICANT_RULES = TableRules(key=("id_persona",), mandatory=("num_doc", "apellidos"))
VACANCY_RULES = TableRules(key=("id_puesto",), mandatory=("titulo", "id_empleador"))
APPLICATION_RULES = TableRules(
    key=("id_tramite",), mandatory=("id_persona", "id_puesto")
)

# Streaming reads need an explicit schema: there are no files to infer it from before the stream starts.
APPLICATIONS_SCHEMA = (
    "id_tramite bigint, id_persona bigint, id_puesto bigint, estado string, canal string, puntaje double, "
    "correo_aviso string, comentario string, fecha_evento timestamp_ntz, fecha_carga timestamp_ntz, lote int"
)
APPLICANTS_SCHEMA = (
    "id_persona bigint, tipo_doc string, num_doc string, nombres string, apellidos string, fecha_nacimiento date, "
    "sexo string, correo string, email_alterno string, acepta_correo int, telefono string, direccion string, "
    "municipio string, cod_region int, nivel_estudios string, anios_experiencia int, "
    "salario_esperado decimal(12,2), puntaje double, activo boolean, sitio_web string, foto binary, "
    "observaciones string, hoja_vida_xml string, mandatario string, fax string, cod_antiguo bigint, "
    "fecha_registro timestamp_ntz, fecha_baja timestamp_ntz, "
) + ", ".join(f"resp_{number:02d} int" for number in range(1, 31))


def audited_owner(spark: SparkSession) -> str:
    """Return the schema owner to audit: `spark.tamiz.owner` if set, otherwise `LEGACY_OWNER`."""
    return spark.conf.get(OWNER_SETTING, LEGACY_OWNER)


def legacy_schema(spark: SparkSession, folder: str) -> SourceSchema:
    return SourceSchema.from_folder(spark, folder, audited_owner(spark))


def catalog_entries(
    spark: SparkSession, folder: str, catalog_name: str | None = None
) -> DataFrame:
    """Read the catalog entries, optionally filtered by `catalog_name`."""
    entries = read_table(spark, folder, "catalog_entries")
    return entries if catalog_name is None else filter_by_catalog(entries, catalog_name)


def read_tables(
    spark: SparkSession, folder: str, table_names: tuple[str, ...]
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, inferring their schemas concurrently."""
    tables = map_concurrently(
        spark, lambda name: read_table(spark, folder, name), table_names
    )
    return dict(zip(table_names, tables, strict=True))


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the output path for an analysis: `output` if given, otherwise a new shared scratch subfolder."""
    output = output or new_folder(spark, "output")
    log.info("Writing to %s", output)
    return output
