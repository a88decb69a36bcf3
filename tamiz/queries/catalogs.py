"""Queries that build, validate and maintain the catalogs, and compute the sizes of their tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import catalog, sizing
from tamiz.plans.catalogs import (
    StoredCatalog,
    register_massive_tables,
    build_catalog,
    refresh_catalog,
)
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import (
    audited_owner,
    catalog_entries,
    legacy_schema,
    output_folder,
)
from tamiz.sources.tables import read_table

_LISTED = f"""
listed AS (
    SELECT tabla, min(line_id) AS first_line,
        if(tabla IN (SELECT line_text FROM table_lists WHERE list_name = 'relaciones'), 'POSTGRESQL', 'MONGODB')
            AS destination,
        tabla IN (SELECT line_text FROM table_lists WHERE list_name = 'sensibles') AS is_sensitive
    FROM (
        SELECT line_id, {sql.trimmed("line_text")} AS line, {sql.trimmed("split_part(line, '|', 1)")} AS tabla
        FROM table_lists WHERE list_name = 'tablas')
    WHERE tabla <> '' AND NOT starts_with(line, '---') AND NOT starts_with(upper(line), 'TABLE_NAME') GROUP BY 1)"""


def _get_or_create_catalog(
    spark: SparkSession, folder: str, name: str, output: str | None
) -> StoredCatalog:
    """Return the catalog stored in `output`, initializing it from the data folder if it does not exist."""
    stored_catalog = StoredCatalog(
        spark, output_folder(spark, output), audited_owner(spark), name
    )
    if not stored_catalog.versions.paths():
        stored_catalog.replace(catalog_entries(spark, folder, name))
    return stored_catalog


def catalog_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and store a catalog from the raw table list, with a destination and a sensitivity flag per table."""
    stored_catalog = StoredCatalog(
        spark, output_folder(spark, output), audited_owner(spark)
    )
    return build_catalog(
        read_table(spark, folder, "table_lists"), stored_catalog
    ).select(
        "tabla",
        F.col("entry_id").alias("posicion"),
        "esquema_origen",
        "descripcion",
        *catalog.SETTING_COLUMNS,
    )


CATALOG_BUILD_SQL = f"""
WITH {_LISTED}
SELECT tabla, row_number() OVER (ORDER BY first_line) AS posicion, 'LEGADO' AS esquema_origen,
    'Inventario tecnico de la tabla ' || tabla AS descripcion, destination AS destino_sugerido, is_sensitive AS sensible
FROM listed
"""


def catalog_refresh_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the table list into a stored copy of the normal catalog, preserving manual overrides."""
    stored_catalog = _get_or_create_catalog(spark, folder, catalog.NORMAL, output)
    merged = refresh_catalog(read_table(spark, folder, "table_lists"), stored_catalog)
    return merged.select("tabla", *catalog.SETTING_COLUMNS, "accion")


CATALOG_REFRESH_MERGE_SQL = f"""
WITH {_LISTED}
SELECT tabla, coalesce(kept.destino_sugerido, destination) AS destino_sugerido,
    coalesce(kept.sensible, is_sensitive) AS sensible,
    CASE WHEN entry_id IS NULL THEN 'NUEVA' WHEN first_line IS NULL THEN 'NO_LISTADA'
        WHEN kept.destino_sugerido IS NULL OR kept.sensible IS NULL THEN 'COMPLETADA' ELSE 'IGUAL' END AS accion
FROM listed FULL JOIN (SELECT * FROM catalog_entries WHERE catalog_name = 'normal') AS kept USING (tabla)
"""


def massive_catalog_from_logs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add the tables that previous runs skipped as massive to a stored copy of the massive catalog."""
    stored_catalog = _get_or_create_catalog(spark, folder, catalog.MASSIVE, output)
    return register_massive_tables(
        read_table(spark, folder, "run_log"),
        catalog_entries(spark, folder),
        stored_catalog,
    )


MASSIVE_CATALOG_FROM_LOGS_SQL = r"""
WITH flagged AS (
    SELECT m.t AS tabla, count(*) AS avisos, max(m.n::BIGINT) AS registros_max
    FROM (SELECT regexp_extract(line_text, 'TABLA MASIVA: (\S+) \(([0-9]{1,18}) reg\)', ['t', 'n']) AS m FROM run_log)
    WHERE m.t <> '' GROUP BY 1)
SELECT tabla, avisos, registros_max, big.entry_id IS NOT NULL AS ya_listada,
    if(ya_listada, big.destino_sugerido, usual.destino_sugerido) AS destino_sugerido,
    if(ya_listada, big.sensible, usual.sensible) AS sensible
FROM flagged
LEFT JOIN (SELECT * FROM catalog_entries WHERE catalog_name = 'masivas') AS big USING (tabla)
LEFT JOIN (SELECT * FROM catalog_entries WHERE catalog_name = 'normal') AS usual USING (tabla)
"""


def catalog_work_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog entry with its position, row count, key column and pending status."""
    inventory_files = read_table(spark, folder, "inventory_files")
    return catalog.build_audit_plan(
        legacy_schema(spark, folder), catalog_entries(spark, folder), inventory_files
    )


CATALOG_WORK_PLAN_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT catalog_name, tabla, row_number() OVER (PARTITION BY catalog_name ORDER BY entry_id) AS posicion,
    count(*) OVER (PARTITION BY catalog_name) AS total, coalesce(n, 0) AS total_filas, pk_columns[-1] AS pk,
    NOT EXISTS (
        SELECT 1 FROM inventory_files WHERE folder = catalog_name AND file_name = 'INVENTARIO_' || e.tabla || '.xlsx'
    ) AS pendiente
FROM catalog_entries AS e LEFT JOIN sizes USING (tabla) LEFT JOIN pks USING (tabla)
"""


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Flag tables that are missing from the catalogs, are listed in both, or are listed but no longer exist."""
    return catalog.coverage(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )


CATALOG_COVERAGE_SQL = f"""
WITH {sql.LEGACY_CTES},
seen AS (
    SELECT tabla, tabla IN (SELECT tabla FROM tbls) AS en_diccionario, tabla IN (SELECT tabla FROM sizes) AS con_filas,
        tabla IN (SELECT tabla FROM catalog_entries WHERE catalog_name = 'normal') AS en_normal,
        tabla IN (SELECT tabla FROM catalog_entries WHERE catalog_name = 'masivas') AS en_masivas
    FROM (SELECT tabla FROM tbls UNION SELECT tabla FROM sizes
        UNION SELECT tabla FROM catalog_entries WHERE catalog_name IN ('normal', 'masivas')))
SELECT *, CASE WHEN NOT en_diccionario THEN 'NO_EXISTE' WHEN NOT (en_normal OR en_masivas) THEN 'SIN_CATALOGO'
    WHEN en_normal AND en_masivas THEN 'EN_AMBOS' ELSE 'OK' END AS hallazgo
FROM seen
"""


def catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog settings that a run would ignore or replace with a default."""
    return catalog.find_invalid_settings(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )


CATALOG_VALIDATION_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT catalog_name, tabla, 'TABLA_DESCONOCIDA' AS problema, '' AS detalle
FROM catalog_entries ANTI JOIN tbls USING (tabla)
UNION SELECT catalog_name, tabla, 'DESTINO_INVALIDO', ''
FROM catalog_entries WHERE coalesce(destino_sugerido, '') NOT IN ('POSTGRESQL', 'MONGODB')
UNION SELECT catalog_name, tabla, 'SENSIBLE_SIN_VALOR', '' FROM catalog_entries WHERE sensible IS NULL
UNION SELECT catalog_name, tabla, if(column_id IS NULL, 'COLUMNA_DESCONOCIDA', 'COLUMNA_PESADA'), columna
FROM (SELECT catalog_name, tabla, unnest(not_null) AS columna FROM catalog_entries)
LEFT JOIN cols USING (tabla, columna) WHERE columna IS NOT NULL AND (column_id IS NULL OR {sql.HEAVY})
"""


def size_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count, size tier and logical size of each legacy table."""
    return sizing.compute_table_sizes(legacy_schema(spark, folder))


SIZE_TIERS_SQL = f"""
WITH {sql.LEGACY_CTES},
weights AS (
    SELECT table_name AS tabla, sum(strlen(v)) AS b FROM (SELECT *, unnest(cells) AS v FROM source_rows) GROUP BY 1)
SELECT tabla AS nombre, coalesce(n, 0) AS registros, {sql.size_tier("registros")} AS nivel,
    coalesce(b, 0)::BIGINT AS bytes, bytes / 1048576 AS peso_mb
FROM tbls FULL JOIN sizes USING (tabla) LEFT JOIN weights USING (tabla)
"""


def size_from_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate table count, row count and size in MB per owner and size tier, using only the data dictionary."""
    return sizing.estimate_sizes_from_statistics(
        read_table(spark, folder, "dict_tables")
    )


SIZE_FROM_STATISTICS_SQL = f"""
SELECT owner_name, coalesce({sql.size_tier("num_rows")}, 'SIN_ESTADISTICAS') AS nivel, count(*) AS tablas,
    coalesce(sum(num_rows), 0)::BIGINT AS filas, coalesce(sum(avg_row_len::HUGEINT * num_rows), 0) / 1048576 AS peso_mb
FROM dict_tables GROUP BY 1, 2
"""


def stale_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose row count statistic is missing or differs from the actual count by more than 10%."""
    return sizing.find_stale_statistics(legacy_schema(spark, folder))


STALE_STATISTICS_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, num_rows, coalesce(n, 0) AS filas_reales, num_rows - filas_reales AS diferencia,
    {sql.size_tier("num_rows")} <> {sql.size_tier("filas_reales")} AS cambia_nivel, last_analyzed
FROM tbls LEFT JOIN sizes USING (tabla) WHERE num_rows IS NULL OR 10 * abs(diferencia::HUGEINT) > filas_reales
"""


def migration_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the migration volume (tables, rows and MB) by destination and sensitivity, with subtotals."""
    return sizing.volume_by_destination(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )


MIGRATION_VOLUME_SQL = f"""
WITH {sql.LEGACY_CTES},
chosen AS (
    SELECT tabla, coalesce(destino_sugerido, 'SIN_DESTINO') AS destino, if(sensible, 'SI', 'NO') AS sensible
    FROM catalog_entries WHERE catalog_name IN ('normal', 'masivas')
    QUALIFY row_number() OVER (PARTITION BY tabla ORDER BY catalog_name DESC) = 1)
SELECT destino, sensible, count(*) AS tablas, count(*) FILTER (n IS NULL) AS vacias,
    coalesce(sum(n), 0)::BIGINT AS filas, coalesce(sum(n::HUGEINT * avg_row_len), 0) / 1048576 AS peso_mb
FROM chosen LEFT JOIN sizes USING (tabla) LEFT JOIN tbls USING (tabla)
GROUP BY ROLLUP (destino, sensible) HAVING count(*) > 0
"""
