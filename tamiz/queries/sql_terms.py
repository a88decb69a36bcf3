"""DuckDB expressions and common table expressions (CTEs) shared by the reference SQL queries.

These reimplement the logic independently and import nothing from the library, so that a bug
in the library is not masked by the same bug in the reference SQL.
"""

ILLEGAL_CHARS_PATTERN = r"'[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffd}]'"
IS_BINARY = "data_type IN ('BLOB', 'RAW', 'LONG RAW')"
NUMERIC = "data_type IN ('NUMBER', 'INTEGER', 'FLOAT', 'BINARY_FLOAT', 'BINARY_DOUBLE')"
HEAVY_WORDS = (
    "['DESCRIPCION', 'COMENTARIO', 'OBSERVACION', 'XML', 'DATA', 'IMG', 'FILE']"
)
HEAVY = "regexp_matches(upper(columna), 'DESCRIPCION|COMENTARIO|OBSERVACION|XML|DATA|IMG|FILE')"
IS_EMAIL_COLUMN = "regexp_matches(upper(columna), 'EMAIL|CORREO')"
BASE_TYPE = "upper(split_part(data_type, '(', 1))"
POSTGRES_TYPE = f"""CASE
    WHEN {BASE_TYPE} IN ('NUMBER', 'FLOAT', 'BINARY_FLOAT', 'BINARY_DOUBLE') THEN 'NUMERIC'
    WHEN {BASE_TYPE} = 'INTEGER' THEN 'BIGINT'
    WHEN {BASE_TYPE} IN ('CHAR', 'NCHAR') THEN 'CHAR'
    WHEN {BASE_TYPE} IN ('CLOB', 'NCLOB', 'LONG') THEN 'TEXT'
    WHEN {BASE_TYPE} IN ('DATE', 'TIMESTAMP') THEN 'TIMESTAMP'
    WHEN {BASE_TYPE} IN ('BLOB', 'RAW') THEN 'BYTEA' ELSE 'VARCHAR' END"""


def cleaned(expr: str) -> str:
    return f"regexp_replace({expr}, {ILLEGAL_CHARS_PATTERN}, '', 'g')"


def trimmed(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')"
    )


def is_valid_email(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}\n?')"


def percent(numerator: str, denominator: str) -> str:
    return f"printf('%.2f%%', ({numerator})::DOUBLE / nullif({denominator}, 0) * 100)"


def size_tier(row_count: str) -> str:
    return f"""CASE WHEN {row_count} <= 0 THEN 'VACIA' WHEN {row_count} < 100 THEN 'POCOS'
        WHEN {row_count} <= 1000000 THEN 'NORMAL' WHEN {row_count} > 1000000 THEN 'MASIVA' END"""


def parse_strict_timestamp(expr: str, fmt: str) -> str:
    """Build SQL that parses `expr` as a timestamp, yielding null unless it exactly matches strftime format `fmt`."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) >= 1 THEN {parsed} END"


def value_type_suggestions(value_type: str) -> str:
    return f"""
    CASE {value_type} WHEN 'int64' THEN 'BIGINT' WHEN 'float64' THEN 'NUMERIC' WHEN 'object' THEN 'TEXT / VARCHAR'
        WHEN 'datetime64' THEN 'TIMESTAMP' ELSE 'VARCHAR' END AS sugerencia_postgres,
    CASE {value_type} WHEN 'int64' THEN 'INT8 / NumberLong' WHEN 'float64' THEN 'DOUBLE / Decimal128'
        WHEN 'object' THEN 'STRING / Object' WHEN 'datetime64' THEN 'DATE / ISODate'
        ELSE 'MIXED / String' END AS sugerencia_mongodb"""


def typed_cells_ctes(*tables: str) -> str:
    """Build CTEs `fields` (column metadata) and `typed` (unpivoted string values; `missing` flags null and NaN)."""
    fields_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS tabla, column_name AS columna, column_type, row_number() OVER ()::INT AS posicion
        FROM (DESCRIBE {name})"""
        for name in tables
    )
    values_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS tabla, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {name})
        UNPIVOT INCLUDE NULLS (v FOR columna IN (COLUMNS(*)))""" for name in tables
    )
    return f"""
fields AS ({fields_sql}),
typed AS (
    SELECT tabla, columna, v, v IS NULL OR (column_type IN ('DOUBLE', 'FLOAT') AND v LIKE '%nan') AS missing
    FROM ({values_sql}) JOIN fields USING (tabla, columna))"""


# The legacy schema's tables, columns, constraints and row counts, plus every cell that maps to a declared column.
LEGACY_CTES = """
tbls AS (SELECT table_name AS tabla, * FROM dict_tables WHERE owner_name = 'LEGADO'),
cols AS (
    SELECT table_name AS tabla, column_id, column_name AS columna, data_type, nullable
    FROM dict_columns WHERE owner_name = 'LEGADO'),
cons AS (SELECT table_name AS tabla, * FROM dict_constraints WHERE owner_name = 'LEGADO'),
cons_cols AS (
    SELECT constraint_name, column_name AS columna, col_position
    FROM dict_constraint_columns WHERE owner_name = 'LEGADO'),
pks AS (
    SELECT tabla, list(columna ORDER BY col_position NULLS FIRST, columna) AS pk_columns
    FROM (SELECT tabla, max(constraint_name) AS constraint_name FROM cons WHERE constraint_type = 'P' GROUP BY 1)
    JOIN cons_cols USING (constraint_name) GROUP BY 1),
sizes AS (SELECT table_name AS tabla, count(*) AS n FROM source_rows GROUP BY 1),
cell AS (SELECT row_id, cols.*, cells[column_id] AS v FROM source_rows JOIN cols ON table_name = tabla)"""

# Sanitized cells used by the row audit, plus one row per cell and violated rule in the normal catalog.
AUDIT_CTES = f"""{LEGACY_CTES},
normal AS (SELECT * FROM catalog_entries WHERE catalog_name = 'normal'),
kept AS (
    SELECT * REPLACE (CASE WHEN NOT {IS_BINARY} THEN {cleaned("v")} END AS v) FROM cell WHERE NOT {HEAVY}),
audited AS (SELECT kept.*, not_null FROM kept JOIN normal USING (tabla)),
broken AS (
    SELECT row_id, tabla, columna, 1 AS rule, 1 AS place, 'DUPLICADO_EN_PK' AS regla
    FROM audited JOIN pks USING (tabla) WHERE columna = pk_columns[-1]
    QUALIFY count(*) OVER (PARTITION BY tabla, v) > 1
    UNION ALL
    SELECT row_id, tabla, columna, 2, place, 'NULO_EN_CAMPO_OBLIGATORIO'
    FROM (SELECT *, generate_subscripts(not_null, 1) AS place FROM audited WHERE v IS NULL)
    WHERE not_null[place] = columna
    UNION ALL
    SELECT row_id, tabla, columna, 3, column_id, 'CARACTER_CORRUPTO' FROM audited WHERE contains(v, '?')
    UNION ALL
    SELECT row_id, tabla, columna, 4, column_id, 'FORMATO_EMAIL_INVALIDO'
    FROM audited WHERE {IS_EMAIL_COLUMN} AND NOT {is_valid_email("v")})"""

# Inventory workbooks (INVENTARIO_*.xlsx) and their distinct type mappings.
WORKBOOK_CTES = """
books AS (
    SELECT * FROM inventory_files WHERE starts_with(file_name, 'INVENTARIO_') AND ends_with(file_name, '.xlsx')),
mappings AS (
    SELECT DISTINCT folder, coalesce(d.tipo_oracle, d.tipo_oracle_pandas) AS tipo_oracle,
        d.sugerencia_postgres, d.sugerencia_mongodb
    FROM (SELECT folder, unnest(detalle_columnas) AS d FROM books) WHERE d IS NOT NULL)"""

# Applications with sanitized text and one violation flag per rule.
CHECKED_APPLICATIONS_CTES = f"""
checked AS (
    SELECT *, count(*) OVER (PARTITION BY id_tramite) > 1 AS repeated,
        id_persona IS NULL OR id_puesto IS NULL AS incomplete,
        contains(concat(estado, canal, correo_aviso), '?') AS corrupt,
        coalesce(NOT {is_valid_email("correo_aviso")}, false) AS bad_address
    FROM (
        SELECT * EXCLUDE (comentario) REPLACE (
            {cleaned("estado")} AS estado, {cleaned("canal")} AS canal, {cleaned("correo_aviso")} AS correo_aviso)
        FROM applications))"""

# Log lines with their timestamp, the table they start (if any), and the forward-filled table and its start line.
LOG_LINES_CTES = f"""
lines AS (
    SELECT *, last_value(opened IGNORE NULLS) OVER so_far AS current_table,
        max(CASE WHEN opened IS NOT NULL THEN line_no END) OVER so_far AS turn
    FROM (
        SELECT *, {parse_strict_timestamp("line_text[:23]", "%Y-%m-%d %H:%M:%S,%g")} AS moment,
            {trimmed("nullif(regexp_extract(line_text, 'PROCESANDO [0-9]+/[0-9]+: (.+)$', 1), '')")} AS opened
        FROM run_log)
    WINDOW so_far AS (PARTITION BY log_file ORDER BY line_no))"""
