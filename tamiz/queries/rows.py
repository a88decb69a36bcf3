"""Row-level audit queries: clean rows, rejection reasons and additional data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators import content_checks, schema_rules
from tamiz.operators.catalog import MASSIVE, NORMAL
from tamiz.operators.repair import propose_spellings
from tamiz.operators.row_rules import (
    compute_batch_quality,
    classify,
    select_clean_rows,
    select_rejected_rows,
)
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import (
    APPLICATION_RULES,
    VACANCY_RULES,
    catalog_entries,
    legacy_schema,
)
from tamiz.sinks import sheets
from tamiz.sources.tables import read_table


def dirty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected vacancies with all their rejection reasons."""
    return select_rejected_rows(
        classify(read_table(spark, folder, "vacancies"), VACANCY_RULES)
    )


_VACANCY_TEXTS = (
    "titulo",
    "cod_ocupacion",
    "correo_contacto",
    "municipio",
    "url_aviso",
    "telex",
)
_CLEANED_VACANCY = ", ".join(
    f"{sql.cleaned(name)} AS {name}" for name in _VACANCY_TEXTS
)
_CORRUPT_VACANCY = ", ".join(
    f"if({name} LIKE '%?%', 'CARACTER_CORRUPTO_EN_{name} | ', '')"
    for name in _VACANCY_TEXTS
)
DIRTY_ROWS_SQL = f"""
SELECT *, concat(
    if(count(*) OVER (PARTITION BY id_puesto) > 1, 'DUPLICADO_EN_PK_id_puesto | ', ''),
    if(titulo IS NULL, 'NULO_EN_CAMPO_OBLIGATORIO_titulo | ', ''),
    if(id_empleador IS NULL, 'NULO_EN_CAMPO_OBLIGATORIO_id_empleador | ', ''),
    {_CORRUPT_VACANCY},
    if(NOT {sql.is_valid_email("correo_contacto")}, 'FORMATO_EMAIL_INVALIDO_EN_correo_contacto | ', '')) AS rejection_reason
FROM (SELECT * EXCLUDE (descripcion) REPLACE (NULL::BLOB AS logo, {_CLEANED_VACANCY}) FROM vacancies)
QUALIFY rejection_reason <> ''
"""


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return applications that pass every rule, with their text sanitized."""
    return select_clean_rows(
        classify(read_table(spark, folder, "applications"), APPLICATION_RULES)
    )


CLEAN_ROWS_SQL = f"""
WITH {sql.CHECKED_APPLICATIONS_CTES}
SELECT * EXCLUDE (repeated, incomplete, corrupt, bad_address) FROM checked
WHERE NOT (repeated OR incomplete OR corrupt OR bad_address)
"""


def quality_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute violation counts per rule and the quality index for each load batch of applications."""
    return compute_batch_quality(
        read_table(spark, folder, "applications"), APPLICATION_RULES, "lote"
    )


QUALITY_BY_BATCH_SQL = f"""
WITH {sql.CHECKED_APPLICATIONS_CTES}
SELECT *, CASE WHEN lote IS NOT NULL THEN lag(indice) OVER (ORDER BY lote NULLS LAST) END AS indice_anterior
FROM (
    SELECT lote, count(*) AS filas, count(*) FILTER (repeated) AS duplicadas, count(*) FILTER (incomplete) AS con_nulo,
        count(*) FILTER (corrupt) AS corruptas, count(*) FILTER (bad_address) AS correo_invalido,
        count(*) FILTER (NOT (repeated OR incomplete OR corrupt OR bad_address)) AS limpias,
        100 * limpias / filas AS indice
    FROM checked GROUP BY 1)
"""


def _classified(
    spark: SparkSession, folder: str, with_cells: bool = False
) -> DataFrame:
    schema = legacy_schema(spark, folder)
    rules = schema_rules.build_schema_rules(
        schema, catalog_entries(spark, folder, NORMAL)
    )
    return schema_rules.classify_rows(schema.rows, rules, with_cells)


def schema_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows in the normal catalog that pass every rule, with the sanitized values of their audited columns."""
    return select_clean_rows(_classified(spark, folder, with_cells=True))


SCHEMA_CLEAN_ROWS_SQL = f"""
WITH {sql.AUDIT_CTES}
SELECT row_id, tabla, list(v ORDER BY column_id) AS cells FROM audited ANTI JOIN broken USING (row_id) GROUP BY 1, 2
"""


def empty_part_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inventory notice for each table in the normal catalog with no clean rows or no rejected rows."""
    return sheets.empty_part_notices(
        schema_rules.count_clean_and_rejected(_classified(spark, folder))
    )


EMPTY_PART_NOTICES_SQL = f"""
WITH {sql.AUDIT_CTES}
SELECT tabla, 'CLEAN' AS parte, 'Sin registros que cumplan las reglas de integridad' AS info
FROM audited GROUP BY 1 HAVING bool_and(row_id IN (SELECT row_id FROM broken))
UNION SELECT tabla, 'DIRTY', 'No se detectaron errores de integridad ni caracteres corruptos'
FROM audited ANTI JOIN broken USING (tabla)
"""


def schema_dirty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected rows from every table in the normal catalog, with all their rejection reasons."""
    return select_rejected_rows(_classified(spark, folder))


SCHEMA_DIRTY_ROWS_SQL = f"""
WITH {sql.AUDIT_CTES}
SELECT row_id, tabla,
    string_agg(regla || if(rule > 2, '_EN_', '_') || columna || ' | ', '' ORDER BY rule, place) AS rejection_reason
FROM broken GROUP BY 1, 2
"""


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows in the normal catalog by table, rule and column."""
    schema = legacy_schema(spark, folder)
    rules = schema_rules.build_schema_rules(
        schema, catalog_entries(spark, folder, NORMAL)
    )
    return schema_rules.count_rejections(schema.rows, rules)


REJECTION_REASON_COUNTS_SQL = f"""
WITH {sql.AUDIT_CTES}
SELECT tabla, regla, columna, count(DISTINCT row_id) AS filas FROM broken GROUP BY ALL
"""


def sampled_quality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the row quality of each massive table from a random sample of 1,000 rows."""
    return schema_rules.estimate_quality(
        legacy_schema(spark, folder), catalog_entries(spark, folder, MASSIVE)
    )


def skipped_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the heavy and binary columns skipped by the row audit, flagging those in a primary key."""
    return schema_rules.get_skipped_columns(legacy_schema(spark, folder))


SKIPPED_COLUMNS_REPORT_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, column_id, columna, if({sql.HEAVY}, 'PESADA', 'BINARIA') AS motivo,
    [word FOR word IN {sql.HEAVY_WORDS} IF contains(upper(columna), word)][1] AS palabra,
    coalesce(list_contains(pk_columns, columna), false) AS es_clave
FROM cols LEFT JOIN pks USING (tabla) WHERE {sql.HEAVY} OR {sql.IS_BINARY}
"""


def mandatory_column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find mandatory columns that contain nulls or blank strings."""
    return content_checks.find_mandatory_violations(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )


MANDATORY_COLUMN_VIOLATIONS_SQL = rf"""
WITH {sql.LEGACY_CTES},
counted AS (
    SELECT tabla, column_id, columna, nullable, count(*) AS filas, count(*) - count(v) AS nulos,
        count(*) FILTER (NOT regexp_matches(v, '[^\x00-\x20\x{{fffd}}]')) AS en_blanco
    FROM cell GROUP BY ALL)
SELECT * FROM (
    SELECT tabla, column_id, columna, nullable = 'N' AS por_diccionario,
        EXISTS (
            SELECT 1 FROM catalog_entries AS e WHERE e.tabla = counted.tabla AND list_contains(not_null, columna)
        ) AS por_catalogo,
        filas, nulos, en_blanco
    FROM counted WHERE nulos > 0 OR en_blanco > 0)
WHERE por_diccionario OR por_catalogo
"""


def row_width_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables with extracted rows whose cell count differs from the data dictionary's column count."""
    return content_checks.find_row_length_mismatches(legacy_schema(spark, folder))


ROW_WIDTH_MISMATCHES_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, columnas, count(*) AS filas, count(*) FILTER (len(cells) < columnas) AS cortas,
    count(*) FILTER (len(cells) > columnas) AS largas
FROM source_rows JOIN (SELECT tabla, max(column_id) AS columnas FROM cols GROUP BY 1) ON tabla = table_name
GROUP BY 1, 2 HAVING cortas + largas > 0
"""


def illegal_character_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count illegal characters stripped during extraction and values containing `?`, per affected column."""
    return content_checks.find_encoding_errors(legacy_schema(spark, folder))


ILLEGAL_CHARACTER_REPORT_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, column_id, columna, count(v) AS celdas,
    count(*) FILTER (regexp_matches(v, {sql.ILLEGAL_CHARS_PATTERN})) AS celdas_afectadas,
    sum(len(regexp_extract_all(v, {sql.ILLEGAL_CHARS_PATTERN})))::BIGINT AS caracteres_quitados,
    count(*) FILTER (v <> '' AND {sql.cleaned("v")} = '') AS celdas_vaciadas,
    count(*) FILTER (contains(v, '?')) AS celdas_con_interrogacion
FROM cell WHERE NOT {sql.IS_BINARY} GROUP BY 1, 2, 3 HAVING celdas_afectadas > 0 OR celdas_con_interrogacion > 0
"""


def invalid_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count malformed timestamps and out-of-range years in each date column."""
    return content_checks.find_invalid_dates(legacy_schema(spark, folder))


INVALID_DATE_REPORT_SQL = f"""
WITH {sql.LEGACY_CTES},
dates AS (
    SELECT *, year({sql.parse_strict_timestamp("v[:19]", "%Y-%m-%d %H:%M:%S")}) BETWEEN 1900 AND 2100 AS plausible
    FROM cell WHERE v IS NOT NULL AND (data_type = 'DATE' OR starts_with(data_type, 'TIMESTAMP')))
SELECT tabla, column_id, columna, count(*) AS celdas, count(*) FILTER (plausible IS NULL) AS mal_formadas,
    count(*) FILTER (NOT plausible) AS fuera_de_rango,
    min(v[:19]) FILTER (plausible) AS minima, max(v[:19]) FILTER (plausible) AS maxima
FROM dates GROUP BY ALL
"""


def sensitive_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find email columns and report whether the column name or catalog entry identifies them as sensitive."""
    return content_checks.find_email_columns(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )


SENSITIVE_DATA_SCAN_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, column_id, columna, count(v) AS celdas, count(*) FILTER ({sql.is_valid_email(sql.cleaned("v"))}) AS correos,
    {sql.IS_EMAIL_COLUMN} AS nombre_delata, tabla NOT IN (SELECT tabla FROM catalog_entries WHERE sensible) AS sin_marcar
FROM cell GROUP BY 1, 2, 3 HAVING correos > 0 AND correos >= celdas / 2
"""


def corrupt_text_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for applicant names, towns and education levels with corrupted accented characters."""
    applicants = read_table(spark, folder, "applicants")
    return propose_spellings(
        applicants.select("nombres", "apellidos", "municipio", "nivel_estudios")
    )


CORRUPT_TEXT_REPAIR_SQL = """
WITH counted AS (
    SELECT columna, valor, count(*) AS filas
    FROM (SELECT nombres, apellidos, municipio, nivel_estudios FROM applicants)
    UNPIVOT (valor FOR columna IN (COLUMNS(*))) GROUP BY ALL),
damaged AS (SELECT * FROM counted WHERE contains(valor, '?')),
fits AS (
    SELECT d.columna, d.valor, count(*) AS found, first(c.valor ORDER BY c.filas DESC, c.valor) AS propuesta
    FROM damaged AS d JOIN counted AS c ON c.columna = d.columna AND length(c.valor) = length(d.valor)
    WHERE NOT contains(c.valor, '?') AND NOT contains(c.valor, chr(65533)) AND list_bool_and([
        if(d.valor[i] = '?', unicode(c.valor[i]) > 127, c.valor[i] = d.valor[i]) FOR i IN range(1, length(d.valor) + 1)
    ])
    GROUP BY ALL)
SELECT columna, valor, filas, coalesce(found, 0) AS candidatos, propuesta
FROM damaged LEFT JOIN fits USING (columna, valor)
"""
