"""Key constraint and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators import keys, orphans
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import (
    APPLICATION_RULES,
    TYPED_TABLES,
    legacy_schema,
    read_tables,
)
from tamiz.sources.tables import read_table

PLACEHOLDER_ADDRESS = "sin.correo@example.org"

# CTEs for each row's key value per table constraint, and the foreign keys with both child and parent columns.
_KEYS = f"""{sql.LEGACY_CTES},
layouts AS (
    SELECT constraint_name, tabla, constraint_type, r_owner, r_constraint_name,
        list(column_id ORDER BY col_position NULLS FIRST, columna) AS ids
    FROM cons JOIN cons_cols USING (constraint_name) LEFT JOIN cols USING (tabla, columna) GROUP BY ALL),
keyed AS (
    SELECT constraint_name, row_id, to_json(parts)::VARCHAR AS k, list_count(parts) AS filled, len(ids) AS width
    FROM (SELECT *, [cells[i] FOR i IN ids] AS parts FROM layouts JOIN source_rows ON table_name = tabla)),
fks AS (
    SELECT c.constraint_name, c.tabla, p.tabla AS tabla_padre, p.constraint_name AS parent_key
    FROM layouts AS c JOIN layouts AS p ON p.constraint_name = c.r_constraint_name
    WHERE c.constraint_type = 'R' AND c.r_owner = 'LEGADO'),
parents AS (
    SELECT fks.constraint_name, tabla, c.row_id, c.k, p.row_id AS parent
    FROM fks JOIN keyed AS c USING (constraint_name)
    LEFT JOIN keyed AS p ON p.constraint_name = parent_key AND p.k = c.k WHERE c.filled = c.width)"""


def declared_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each declared primary key and unique constraint across all of its columns."""
    return keys.check_declared_keys(legacy_schema(spark, folder))


DECLARED_KEY_VIOLATIONS_SQL = f"""
WITH {_KEYS},
marked AS (
    SELECT *, count(*) OVER (PARTITION BY constraint_name, k) > 1 AND (constraint_type = 'P' OR filled > 0) AS repeated
    FROM layouts LEFT JOIN keyed USING (constraint_name) WHERE constraint_type IN ('P', 'U'))
SELECT constraint_name, tabla, constraint_type, count(row_id) AS filas,
    count(*) FILTER (filled < width) AS filas_con_nulo, count(DISTINCT k) FILTER (repeated) AS claves_repetidas,
    count(*) FILTER (repeated) AS filas_repetidas,
    filas_repetidas = 0 AND (constraint_type = 'U' OR filas_con_nulo = 0) AS valida
FROM marked GROUP BY 1, 2, 3
"""


def false_key_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the audit wrongly rejects because it checks only the last column of a composite key."""
    return keys.count_false_duplicates(legacy_schema(spark, folder))


FALSE_KEY_REJECTIONS_SQL = f"""
WITH {sql.LEGACY_CTES},
parts AS (
    SELECT tabla, row_id, list({sql.cleaned("cells[column_id]")} ORDER BY place) AS k
    FROM (SELECT tabla, unnest(pk_columns) AS columna, generate_subscripts(pk_columns, 1) AS place FROM pks)
    LEFT JOIN cols USING (tabla, columna) JOIN source_rows ON table_name = tabla GROUP BY 1, 2 HAVING count(*) > 1),
marked AS (
    SELECT tabla, count(*) OVER (PARTITION BY tabla, k[-1]) > 1 AS rejected,
        count(*) OVER (PARTITION BY tabla, k) > 1 AS repeated
    FROM parts)
SELECT tabla, count(*) AS filas, count(*) FILTER (rejected) AS rechazadas, count(*) FILTER (repeated) AS repetidas,
    count(*) FILTER (rejected AND NOT repeated) AS falsas
FROM marked GROUP BY 1
"""


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate key columns in tables with no declared primary key."""
    return keys.key_candidates(legacy_schema(spark, folder))


CANDIDATE_KEYS_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT tabla, column_id, columna, count(*) AS filas FROM cell
WHERE tabla NOT IN (SELECT tabla FROM cons WHERE constraint_type = 'P')
    AND data_type NOT IN ('CLOB', 'NCLOB', 'BLOB', 'LONG', 'LONG RAW', 'XMLTYPE')
GROUP BY ALL HAVING filas >= 2 AND count(DISTINCT v) = filas
"""


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate application IDs and classify each group as exact duplicates or conflicting rows."""
    return keys.find_duplicate_key_groups(
        read_table(spark, folder, "applications"), APPLICATION_RULES.key, "fecha_carga"
    )


DUPLICATE_KEY_GROUPS_SQL = """
SELECT id_tramite, sum(n)::BIGINT AS filas, count(*) AS versiones, if(versiones = 1, 'COPIA', 'CONFLICTO') AS tipo,
    min(fecha_carga) AS primera_carga, max(fecha_carga) AS ultima_carga
FROM (SELECT *, count(*) AS n FROM applications GROUP BY ALL) GROUP BY 1 HAVING filas > 1
"""


def duplicate_person_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster applicants registered under multiple IDs, matching on document number or email address."""
    applicants = read_table(spark, folder, "applicants")
    return keys.cluster_duplicate_people(
        applicants, "id_persona", "num_doc", "correo", [PLACEHOLDER_ADDRESS]
    )


DUPLICATE_PERSON_CLUSTERS_SQL = f"""
WITH RECURSIVE
people AS (
    SELECT id_persona, trim({sql.cleaned("num_doc")}, ' ') AS doc, trim({sql.cleaned("correo")}, ' ') AS mail
    FROM applicants WHERE id_persona IS NOT NULL),
traits AS (
    SELECT id_persona, 'doc ' || doc AS trait FROM people WHERE doc <> ''
    UNION SELECT id_persona, 'mail ' || lower(mail) FROM people
    WHERE {sql.is_valid_email("mail")} AND lower(mail) <> '{PLACEHOLDER_ADDRESS}'),
reached (id_persona, other) AS (
    SELECT id_persona, id_persona FROM traits
    UNION SELECT reached.id_persona, b.id_persona
    FROM reached JOIN traits AS a ON a.id_persona = other JOIN traits AS b USING (trait))
SELECT id_persona, min(other) AS grupo, count(*) AS ids_en_grupo FROM reached GROUP BY 1 HAVING count(*) > 1
"""


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with no matching parent for each declared foreign key."""
    return orphans.count_orphans(legacy_schema(spark, folder))


FOREIGN_KEY_ORPHANS_SQL = f"""
WITH {_KEYS}
SELECT constraint_name, tabla, tabla_padre, count(DISTINCT row_id) AS filas_revisadas,
    count(row_id) FILTER (parent IS NULL) AS huerfanas, count(DISTINCT k) FILTER (parent IS NULL) AS claves_huerfanas
FROM fks LEFT JOIN parents USING (constraint_name, tabla) GROUP BY ALL
"""


def orphan_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that enforcing foreign keys would reject: orphans and their transitive dependents."""
    return orphans.cascade_orphans(legacy_schema(spark, folder))


ORPHAN_CASCADE_SQL = f"""
WITH RECURSIVE {_KEYS},
removed (row_id, tabla, ronda) USING KEY (row_id) AS (
    SELECT DISTINCT row_id, tabla, 0 FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT DISTINCT p.row_id, p.tabla, max(gone.ronda) + 1
    FROM parents AS p LEFT JOIN recurring.removed AS gone ON gone.row_id = p.parent
    WHERE p.row_id NOT IN (SELECT row_id FROM recurring.removed)
    GROUP BY p.row_id, p.tabla, p.constraint_name HAVING count(gone.ronda) = count(*))
SELECT * FROM removed
"""


def application_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find applications whose applicant or vacancy is missing or will be rejected as a duplicate."""
    tables = read_tables(spark, folder, TYPED_TABLES)
    return orphans.find_unloadable_children(
        tables["applications"].select("id_tramite", "id_persona", "id_puesto"),
        orphans.ParentReference("id_persona", tables["applicants"], "estado_persona"),
        orphans.ParentReference("id_puesto", tables["vacancies"], "estado_puesto"),
    )


APPLICATION_ORPHANS_SQL = """
SELECT id_tramite, id_persona, id_puesto,
    if(id_persona IS NULL, 'NULA', ['HUERFANA', 'OK', 'DUPLICADA'][least(persons, 2) + 1]) AS estado_persona,
    if(id_puesto IS NULL, 'NULA', ['HUERFANA', 'OK', 'DUPLICADA'][least(posts, 2) + 1]) AS estado_puesto
FROM (
    SELECT *, (SELECT count(*) FROM applicants AS p WHERE p.id_persona = a.id_persona) AS persons,
        (SELECT count(*) FROM vacancies AS v WHERE v.id_puesto = a.id_puesto) AS posts
    FROM applications AS a)
WHERE estado_persona IN ('HUERFANA', 'DUPLICADA') OR estado_puesto IN ('HUERFANA', 'DUPLICADA')
"""
