"""Column profiles: nulls, suggested types, cardinality and statistics, for typed tables and the whole schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import schema_profile, table_profile
from tamiz.operators.catalog import MASSIVE, NORMAL
from tamiz.operators.cells import (
    COLUMN_KEY,
    count_rows_per_table,
    prefilter_rows,
    with_row_count,
)
from tamiz.operators.sanitize import prepare_for_audit
from tamiz.operators.schema_rules import get_audited_columns
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import (
    LAKE_TABLES,
    TYPED_OWNER,
    TYPED_TABLES,
    catalog_entries,
    legacy_schema,
    output_folder,
    read_tables,
)
from tamiz.sinks.reports import export_report
from tamiz.sources.schema import SourceSchema
from tamiz.sources.tables import read_table

MEASURES = {
    "applicants": ("anios_experiencia", "salario_esperado", "puntaje"),
    "vacancies": ("salario", "plazas"),
    "applications": ("puntaje",),
}


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the columns of the applicants table: inferred type, suggested types, null counts and all-null status."""
    prepared_df = prepare_for_audit(read_table(spark, folder, "applicants"))
    return table_profile.audited_column_detail(
        table_profile.count_nulls(prepared_df).where(F.col("filas") > 0)
    )


COLUMN_PROFILE_SQL = f"""
WITH {sql.typed_cells_ctes("applicants")},
counted AS (
    SELECT columna, column_type, count(*) AS n, count(*) FILTER (missing OR columna = 'foto') AS nulls
    FROM fields JOIN typed USING (tabla, columna) WHERE NOT {sql.HEAVY} GROUP BY 1, 2)
SELECT columna,
    CASE WHEN nulls = n THEN 'object' WHEN column_type IN ('INTEGER', 'BIGINT') AND nulls = 0 THEN 'int64'
        WHEN regexp_matches(column_type, 'INT|DECIMAL|DOUBLE') THEN 'float64'
        WHEN column_type = 'BOOLEAN' AND nulls = 0 THEN 'bool' ELSE 'object' END AS tipo_oracle_pandas,
    {sql.value_type_suggestions("tipo_oracle_pandas")},
    nulls AS cantidad_nulos, {sql.percent("nulls", "n")} AS porcentaje_nulos,
    if(nulls = n, 'MUERTA (BORRAR)', 'ACTIVA') AS estado_columna
FROM counted
"""


def schema_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the columns of every table in the normal catalog, inferring types from their values."""
    schema = legacy_schema(spark, folder)
    catalog = catalog_entries(spark, folder, NORMAL)
    columns = (
        get_audited_columns(schema)
        .join(catalog, "tabla", "semi")
        .join(count_rows_per_table(schema.rows), "tabla")
    )
    null_counts = schema_profile.audited_null_counts(
        prefilter_rows(schema.rows, catalog), columns
    )
    return table_profile.column_detail_from_values(null_counts, *COLUMN_KEY).drop(
        "porcentaje_nulos"
    )


SCHEMA_COLUMN_PROFILE_SQL = f"""
WITH {sql.AUDIT_CTES}
SELECT tabla, column_id, columna,
    CASE WHEN count(v) = 0 THEN 'object'
        WHEN data_type IN ('NUMBER', 'INTEGER') AND bool_and(regexp_full_match(coalesce(v, ''), '-?[0-9]{{1,18}}'))
            THEN 'int64'
        WHEN {sql.NUMERIC} THEN 'float64' ELSE 'object' END AS tipo_oracle_pandas,
    {sql.value_type_suggestions("tipo_oracle_pandas")},
    count(*) - count(v) AS cantidad_nulos, if(count(v) = 0, 'MUERTA (BORRAR)', 'ACTIVA') AS estado_columna
FROM audited GROUP BY tabla, column_id, columna, data_type
"""


def massive_column_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the columns of every table in the massive catalog, suggesting target types from the declared types."""
    schema = legacy_schema(spark, folder)
    catalog = catalog_entries(spark, folder, MASSIVE)
    columns = with_row_count(schema.columns.join(catalog, "tabla", "semi"), schema.rows)
    null_counts = schema_profile.raw_null_counts(
        prefilter_rows(schema.rows, catalog), columns
    )
    return table_profile.column_detail_from_declared_types(null_counts, *COLUMN_KEY)


MASSIVE_COLUMN_DETAIL_SQL = f"""
WITH {sql.LEGACY_CTES},
counted AS (SELECT tabla, column_id, count(*) AS n, count(*) - count(v) AS nulls FROM cell GROUP BY ALL)
SELECT tabla, column_id, columna, data_type AS tipo_oracle, {sql.POSTGRES_TYPE} AS sugerencia_postgres,
    CASE sugerencia_postgres
        WHEN 'NUMERIC' THEN if({sql.BASE_TYPE} = 'NUMBER', 'NumberLong / Decimal128', 'Decimal128')
        WHEN 'BIGINT' THEN 'NumberLong' WHEN 'TIMESTAMP' THEN 'ISODate' WHEN 'BYTEA' THEN 'BinData'
        ELSE 'String' END AS sugerencia_mongodb,
    nullable AS nullable_oracle, coalesce(nulls, 0) AS cantidad_nulos,
    coalesce({sql.percent("nulls", "n")}, 'N/A') AS porcentaje_nulos,
    if(nulls = n, 'MUERTA (BORRAR)', 'ACTIVA') AS estado_columna
FROM cols LEFT JOIN counted USING (tabla, column_id)
WHERE tabla IN (SELECT tabla FROM catalog_entries WHERE catalog_name = 'masivas')
"""


def wide_table_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column of the typed tables and check the data dictionary's NOT NULL constraints."""
    columns = SourceSchema.from_folder(spark, folder, TYPED_OWNER).columns
    return table_profile.check_not_null_constraints(
        read_tables(spark, folder, TYPED_TABLES), columns
    )


WIDE_TABLE_NULL_COUNTS_SQL = f"""
WITH {sql.typed_cells_ctes(*TYPED_TABLES)},
counted AS (
    SELECT upper(tabla) AS tabla, upper(columna) AS columna, posicion, count(missing) AS filas,
        count(missing) - count(v) AS cantidad_nulos
    FROM fields LEFT JOIN typed USING (tabla, columna) GROUP BY ALL)
SELECT counted.*, data_type AS tipo_oracle, nullable AS nullable_oracle,
    coalesce(nullable = 'N' AND cantidad_nulos > 0, false) AS incumple
FROM counted LEFT JOIN dict_columns ON owner_name = 'EMPLEO' AND table_name = tabla AND column_name = columna
"""


def lake_type_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest PostgreSQL and MongoDB types for each lake table column based on its data type and null count."""
    null_counts = table_profile.count_nulls_by_table(
        read_tables(spark, folder, LAKE_TABLES)
    )
    return table_profile.column_detail_from_values(
        null_counts, "tabla", "posicion"
    ).select(
        "tabla",
        "columna",
        "posicion",
        "cantidad_nulos",
        F.col("tipo_oracle_pandas").alias("tipo"),
        "sugerencia_postgres",
        "sugerencia_mongodb",
    )


LAKE_TYPE_SUGGESTIONS_SQL = f"""
WITH {sql.typed_cells_ctes(*LAKE_TABLES)}
SELECT tabla, columna, posicion, count(*) FILTER (missing) AS cantidad_nulos,
    CASE WHEN cantidad_nulos = count(missing) THEN 'object'
        WHEN column_type IN ('INTEGER', 'BIGINT') AND cantidad_nulos = 0 THEN 'int64'
        WHEN column_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') THEN 'float64'
        WHEN starts_with(column_type, 'TIMESTAMP') THEN 'datetime64' ELSE 'object' END AS tipo,
    {sql.value_type_suggestions("tipo")}
FROM fields LEFT JOIN typed USING (tabla, columna) GROUP BY tabla, columna, posicion, column_type
"""


def profile_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the null counts, cardinality and string lengths of the typed tables as CSV and JSON."""
    profile = table_profile.profile_values(read_tables(spark, folder, TYPED_TABLES))
    return export_report(profile, output_folder(spark, output))


PROFILE_EXPORT_SQL = f"""
WITH {sql.typed_cells_ctes(*TYPED_TABLES)}
SELECT tabla, columna, count(missing) AS filas, count(*) FILTER (missing) AS nulos,
    count(DISTINCT if(column_type = 'DOUBLE' AND v = '-0.0', '0.0', v)) FILTER (NOT missing) AS distintos,
    min(length(v)) FILTER (column_type = 'VARCHAR') AS longitud_min,
    max(length(v)) FILTER (column_type = 'VARCHAR') AS longitud_max,
    avg(length(v)) FILTER (column_type = 'VARCHAR') AS longitud_media
FROM fields LEFT JOIN typed USING (tabla, columna) GROUP BY 1, 2
"""


def numeric_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of the typed tables' measures."""
    tables = read_tables(spark, folder, TYPED_TABLES)
    return table_profile.describe_numeric_columns(
        {name: tables[name].select(*MEASURES[name]) for name in MEASURES}
    )


NUMERIC_STATISTICS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS tabla, '{measure}' AS columna, count(*) AS n, avg(x) AS media, stddev_samp(x) AS desviacion,
    min(x) AS minimo, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS maximo
FROM (SELECT {measure}::DOUBLE AS x FROM {table}) WHERE isfinite(x)
""" for table, measures in MEASURES.items() for measure in measures)


def schema_column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact cardinality and string length statistics of every legacy column."""
    return schema_profile.column_statistics(legacy_schema(spark, folder))


SCHEMA_COLUMN_STATISTICS_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, column_id, columna, count(v) AS no_nulos, count(DISTINCT v) AS distintos, min(length(v)) AS longitud_min,
    max(length(v)) AS longitud_max, avg(length(v)) AS longitud_media, max(strlen(v)) AS bytes_max
FROM cols LEFT JOIN cell USING (tabla, column_id, columna) GROUP BY ALL
"""


def top_values_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent values of every short text column."""
    return schema_profile.top_values(legacy_schema(spark, folder))


TOP_VALUES_PER_COLUMN_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, column_id, row_number() OVER (PARTITION BY tabla, column_id ORDER BY count(*) DESC, v)::INT AS rango,
    v AS valor, count(*) AS filas, count(*) / sum(count(*)) OVER (PARTITION BY tabla, column_id) AS proporcion
FROM cell WHERE v IS NOT NULL AND data_type IN ('CHAR', 'NCHAR', 'VARCHAR2', 'NVARCHAR2')
GROUP BY tabla, column_id, v QUALIFY rango <= 5
"""


def narrowest_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest target type for each NUMBER, VARCHAR2 or NVARCHAR2 column."""
    return schema_profile.narrowest_types(legacy_schema(spark, folder))


NARROWEST_COLUMN_TYPES_SQL = rf"""
WITH {sql.LEGACY_CTES}
SELECT tabla, column_id, columna, count(*) AS celdas,
    count(*) FILTER (regexp_full_match(v, '-?(0|[1-9][0-9]{{0,17}})')) AS enteros,
    count(*) FILTER (regexp_full_match(v, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) AS numeros,
    count({sql.parse_strict_timestamp("v", "%Y-%m-%d")}) AS fechas,
    CASE celdas WHEN enteros THEN 'BIGINT' WHEN numeros THEN 'NUMERIC' WHEN fechas THEN 'DATE' ELSE 'VARCHAR' END
        AS tipo_sugerido
FROM cell WHERE v IS NOT NULL AND data_type IN ('NUMBER', 'VARCHAR2', 'NVARCHAR2') GROUP BY 1, 2, 3
"""


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every populated legacy column without shuffling the values."""
    return schema_profile.estimate_cardinality(legacy_schema(spark, folder))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of every numeric legacy column."""
    return schema_profile.estimate_quantiles(legacy_schema(spark, folder))


def frequent_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find key values that appear in at least 0.5% of applications."""
    keys = read_table(spark, folder, "applications").select(
        "id_tramite", "id_persona", "id_puesto"
    )
    return table_profile.find_frequent_values(keys, min_share=0.005)
