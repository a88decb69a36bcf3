"""Derive, merge and validate the catalogs of tables to audit, and build audit plans from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.names import is_heavy_name
from tamiz.functions.text import trim_white_space
from tamiz.operators.cells import with_row_count
from tamiz.operators.constraints import get_audited_key_columns
from tamiz.operators.joins import lookup_join
from tamiz.operators.ordering import number_rows
from tamiz.sources import workbooks
from tamiz.sources.schema import SourceSchema

# Catalog names for the row audit and the metadata-only run, also used as their output folder names.
NORMAL, MASSIVE = "normal", "masivas"
# Tables with relationships go to the relational target, the others to the document store.
POSTGRESQL, MONGODB = "POSTGRESQL", "MONGODB"
# The three text lists: all tables, tables with relationships, and tables with personal data.
LISTING = "tablas"
RELATED = "relaciones"
SENSITIVE = "sensibles"
DESCRIPTION_PREFIX = "Inventario tecnico de la tabla "
SETTING_COLUMNS = ["destino_sugerido", "sensible"]


def filter_by_catalog(entries: DataFrame, *catalog_names: str) -> DataFrame:
    return entries.filter(F.col("catalog_name").isin(*catalog_names))


def get_tables_for_destination(entries: DataFrame, destination: str) -> DataFrame:
    """Return the distinct tables that at least one entry assigns to `destination`."""
    return (
        entries.filter(F.col("destino_sugerido") == destination)
        .select("tabla")
        .distinct()
    )


def select_preferred_entries(
    entries: DataFrame, preferred: str, fallback: str
) -> DataFrame:
    """Return one entry per table, from the `preferred` catalog if present and otherwise from `fallback`."""
    rank = F.struct(F.col("catalog_name") != preferred, "entry_id")
    top_entry = F.min_by(F.struct(*entries.drop("tabla").columns), rank).alias("entry")
    return (
        filter_by_catalog(entries, preferred, fallback)
        .groupBy("tabla")
        .agg(top_entry)
        .select("tabla", "entry.*")
    )


def default_description() -> Column:
    return F.concat(F.lit(DESCRIPTION_PREFIX), "tabla")


def _parse_table_name(line: Column) -> Column:
    """Parse the table name from a pasted line; return null for headers, separators and lines without a name."""
    text = trim_white_space(line)
    is_header_or_separator = text.startswith("---") | F.upper(text).startswith(
        "TABLE_NAME"
    )
    return F.when(
        ~is_header_or_separator,
        F.nullif(trim_white_space(F.substring_index(text, "|", 1)), F.lit("")),
    )


def get_listed_tables(table_lists: DataFrame) -> DataFrame:
    """Return one row per listed table, with its `first_line` and the settings derived from the other two lists."""
    list_name = F.col("list_name")
    line = F.col("line_text")
    table_name = F.when(list_name == LISTING, _parse_table_name(line)).otherwise(line)
    return (
        table_lists.groupBy(table_name.alias("tabla"))
        .agg(
            F.min(F.when(list_name == LISTING, F.col("line_id"))).alias("first_line"),
            F.when(F.bool_or(list_name == RELATED), POSTGRESQL)
            .otherwise(MONGODB)
            .alias("destino_sugerido"),
            F.bool_or(list_name == SENSITIVE).alias("sensible"),
        )
        .dropna(subset=["tabla", "first_line"])
    )


def merge_listing(catalog: DataFrame, table_lists: DataFrame) -> DataFrame:
    """Merge the listed tables into a catalog, recording the action taken for each entry in `accion`.

    Manual settings take precedence; the listing only adds tables and fills null settings.
    """
    derived = get_listed_tables(table_lists).select(
        "tabla", "first_line", F.struct(*SETTING_COLUMNS).alias("derived")
    )
    is_new = F.col("entry_id").isNull()
    action = (
        F.when(is_new, "NUEVA")
        .when(F.col("first_line").isNull(), "NO_LISTADA")
        .when(
            F.col("destino_sugerido").isNull() | F.col("sensible").isNull(),
            "COMPLETADA",
        )
        .otherwise("IGUAL")
    )
    return (
        catalog.join(derived, "tabla", "full")
        .withColumn("accion", action)
        .withColumns(
            {name: F.coalesce(name, f"derived.{name}") for name in SETTING_COLUMNS}
        )
        .withColumn(
            "descripcion",
            F.when(is_new, default_description()).otherwise(F.col("descripcion")),
        )
        .drop("derived")
    )


def build_audit_plan(
    schema: SourceSchema, entries: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each entry's catalog position, actual row count, key column and whether its audit is pending."""
    entry_key = ["catalog_name", "tabla"]
    numbered = number_rows(
        entries.select(*entry_key, "entry_id"),
        ["catalog_name"],
        ["entry_id"],
        "posicion",
    )
    totals = entries.groupBy("catalog_name").agg(F.count("*").alias("total"))
    completed = workbooks.filter_inventory_files(files).select(
        "folder", workbooks.table_from_file_name(), "file_name"
    )
    return (
        with_row_count(
            lookup_join(numbered, totals, ["catalog_name"]), schema.rows, "total_filas"
        )
        .join(get_audited_key_columns(schema), "tabla", "left")
        .join(completed.toDF(*entry_key, "file_name"), entry_key, "left")
        .select(
            *entry_key,
            "posicion",
            "total",
            "total_filas",
            "pk",
            F.col("file_name").isNull().alias("pendiente"),
        )
    )


def coverage(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Report where each table appears (data dictionary, data, either catalog) and flag inconsistencies."""
    occurrences = (
        filter_by_catalog(entries, NORMAL, MASSIVE)
        .select("tabla", F.concat(F.lit("en_"), "catalog_name").alias("place"))
        .union(schema.tables.select("tabla", F.lit("en_diccionario")))
        .union(schema.rows.select("tabla", F.lit("con_filas")))
    )
    sources = ("en_diccionario", "con_filas", "en_normal", "en_masivas")
    finding = (
        F.when(~F.col("en_diccionario"), "NO_EXISTE")
        .when(~F.col("en_normal") & ~F.col("en_masivas"), "SIN_CATALOGO")
        .when(F.col("en_normal") & F.col("en_masivas"), "EN_AMBOS")
        .otherwise("OK")
    )
    presence = occurrences.groupBy("tabla").agg(
        *[F.bool_or(F.col("place") == source).alias(source) for source in sources]
    )
    return presence.withColumn("hallazgo", finding)


def find_invalid_settings(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Find settings that a run would silently ignore or replace with a default."""
    entry_key = ["catalog_name", "tabla"]
    entry_checks = F.array(
        F.when(F.col("owner_name").isNull(), "TABLA_DESCONOCIDA"),
        F.when(
            ~F.col("destino_sugerido").isin(POSTGRESQL, MONGODB).eqNullSafe(True),
            "DESTINO_INVALIDO",
        ),
        F.when(F.col("sensible").isNull(), "SENSIBLE_SIN_VALOR"),
    )
    entry_issues = entries.join(schema.tables, "tabla", "left").select(
        *entry_key,
        F.explode(entry_checks).alias("problema"),
        F.lit("").alias("detalle"),
    )
    column_check = F.when(F.col("column_id").isNull(), "COLUMNA_DESCONOCIDA").when(
        is_heavy_name(F.col("columna")), "COLUMNA_PESADA"
    )
    column_issues = (
        entries.select(
            *entry_key, F.explode(F.array_compact("not_null")).alias("columna")
        )
        .join(schema.columns, ["tabla", "columna"], "left")
        .select(
            *entry_key,
            column_check.alias("problema"),
            F.col("columna").alias("detalle"),
        )
    )
    return (
        entry_issues.unionByName(column_issues)
        .filter(F.col("problema").isNotNull())
        .distinct()
    )
