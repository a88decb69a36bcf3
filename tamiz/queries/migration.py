"""Migration preparation queries: target DDL, load order and duplicate table detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.operators import copies, dependencies, targets
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import catalog_entries, legacy_schema, output_folder
from tamiz.sinks.documents import export_documents, read_documents
from tamiz.sinks.load_files import export_load_files, read_load_files, read_quarantine
from tamiz.sinks.reports import export_script

_LINKS = f"""{sql.LEGACY_CTES},
links AS (
    SELECT DISTINCT c.tabla AS child, p.tabla AS parent
    FROM cons AS c JOIN cons AS p ON p.constraint_name = c.r_constraint_name
    WHERE c.constraint_type = 'R' AND c.r_owner = 'LEGADO' AND c.tabla <> p.tabla
        AND c.tabla IN (SELECT tabla FROM tbls) AND p.tabla IN (SELECT tabla FROM tbls))"""


def target_ddl(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the CREATE TABLE script for the tables migrating to PostgreSQL, and return its statements."""
    statements = targets.create_table_statements(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )
    return export_script(statements, "ddl", output_folder(spark, output))


TARGET_DDL_SQL = f"""
WITH {sql.LEGACY_CTES},
bodies AS (
    SELECT tabla, count(*) AS columnas,
        string_agg('"' || replace(columna, '"', '""') || '" ' || {sql.POSTGRES_TYPE}
            || if(nullable = 'N', ' NOT NULL', ''), ', ' ORDER BY column_id) AS body
    FROM cols WHERE tabla IN (SELECT tabla FROM catalog_entries WHERE destino_sugerido = 'POSTGRESQL') GROUP BY 1)
SELECT tabla, columnas, concat('CREATE TABLE "', replace(tabla, '"', '""'), '" (', body,
    ', PRIMARY KEY ("' || array_to_string([replace(c, '"', '""') FOR c IN pk_columns], '", "') || '")', ');') AS ddl
FROM bodies LEFT JOIN pks USING (tabla)
"""


def relational_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write load files for the tables migrating to PostgreSQL, and return both exported and quarantined rows."""
    output = output_folder(spark, output)
    export_load_files(
        targets.prepare_relational_rows(
            legacy_schema(spark, folder), catalog_entries(spark, folder)
        ),
        output,
    )
    quarantined_rows = read_quarantine(spark, output).drop("cells")
    return quarantined_rows.unionByName(
        read_load_files(spark, output), allowMissingColumns=True
    )


RELATIONAL_EXPORT_SQL = rf"""
WITH {sql.LEGACY_CTES},
exported AS (
    SELECT * REPLACE ({sql.cleaned("v")} AS v), list_contains(pk_columns, columna) AS in_key
    FROM cell LEFT JOIN pks USING (tabla)
    WHERE tabla IN (SELECT tabla FROM catalog_entries WHERE destino_sugerido = 'POSTGRESQL')),
checked AS (
    SELECT *, CASE WHEN v IS NULL THEN if(in_key OR nullable = 'N', 'NULO', NULL) WHEN NOT CASE {sql.POSTGRES_TYPE}
        WHEN 'NUMERIC' THEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'BIGINT' THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'TIMESTAMP' THEN {sql.parse_strict_timestamp("v[:19]", "%Y-%m-%d %H:%M:%S")} IS NOT NULL END THEN 'TIPO' END AS failure
    FROM exported),
whole AS (
    SELECT row_id, tabla, arg_min(failure, column_id) FILTER (failure IS NOT NULL) AS failure,
        arg_min(columna, column_id) FILTER (failure IS NOT NULL) AS columna, list(v ORDER BY column_id) AS texts,
        count(pk_columns) > 0 AS has_key, list(v ORDER BY column_id) FILTER (in_key) AS key
    FROM checked GROUP BY row_id, tabla),
judged AS (
    SELECT *, coalesce(failure, if(has_key AND count(*) OVER (PARTITION BY tabla, failure, key) > 1, 'DUPLICADO', NULL))
        AS motivo FROM whole)
SELECT row_id, tabla, motivo, columna, if(motivo IS NULL, texts, NULL) AS valores FROM judged
"""


def document_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the rows of the tables migrating to MongoDB as JSON, and return the fields of each written document."""
    output = output_folder(spark, output)
    export_documents(
        targets.prepare_document_fields(
            legacy_schema(spark, folder), catalog_entries(spark, folder)
        ),
        output,
    )
    return read_documents(spark, output).select(
        F.col("_id").alias("row_id"),
        "coleccion",
        F.map_keys("documento").alias("campos"),
        F.map_values("documento").alias("valores"),
    )


DOCUMENT_EXPORT_SQL = f"""
WITH {sql.LEGACY_CTES},
filled AS (
    SELECT row_id, list(columna ORDER BY column_id) AS names, list({sql.cleaned("v")} ORDER BY column_id) AS texts
    FROM cell WHERE v IS NOT NULL AND NOT {sql.IS_BINARY} GROUP BY 1)
SELECT row_id, table_name AS coleccion, coalesce(names, []) AS campos, coalesce(texts, []) AS valores
FROM source_rows LEFT JOIN filled USING (row_id)
WHERE table_name IN (SELECT tabla FROM catalog_entries WHERE destino_sugerido = 'MONGODB')
"""


def column_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find column names that map to different PostgreSQL types in different tables."""
    return targets.find_type_conflicts(legacy_schema(spark, folder).columns)


COLUMN_TYPE_CONFLICTS_SQL = f"""
WITH {sql.LEGACY_CTES}
SELECT columna, sum(n)::BIGINT AS tablas, list(target ORDER BY target) AS tipos,
    first(target ORDER BY n DESC, target) AS tipo_mayoritario, tablas - max(n) AS discrepantes
FROM (SELECT columna, {sql.POSTGRES_TYPE} AS target, count(*) AS n FROM cols GROUP BY ALL)
GROUP BY 1 HAVING count(*) > 1
"""


def foreign_key_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each table's level in the topological load order (parents first), flagging those blocked by a cycle."""
    return dependencies.compute_load_order(legacy_schema(spark, folder))


FOREIGN_KEY_LOAD_ORDER_SQL = f"""
WITH RECURSIVE {_LINKS},
above (child, parent) AS (
    SELECT * FROM links UNION SELECT above.child, links.parent FROM above JOIN links ON links.child = above.parent),
blocked AS (SELECT child FROM above WHERE parent IN (SELECT child FROM above WHERE child = parent)),
chains (tabla, steps) AS (
    SELECT tabla, 0 FROM tbls WHERE tabla NOT IN (FROM blocked)
    UNION SELECT child, steps + 1 FROM chains JOIN links ON parent = tabla WHERE child NOT IN (FROM blocked))
SELECT tabla, (SELECT count(*) FROM links WHERE child = tbls.tabla) AS padres, nivel, nivel IS NULL AS bloqueada
FROM tbls LEFT JOIN (SELECT tabla, max(steps) AS nivel FROM chains GROUP BY 1) USING (tabla)
"""


def foreign_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tables connected by foreign keys, and flag groups that the catalogs split across destinations."""
    return dependencies.find_migration_groups(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )


FOREIGN_KEY_GROUPS_SQL = f"""
WITH RECURSIVE {_LINKS},
both_ways AS (SELECT child AS a, parent AS b FROM links UNION SELECT parent, child FROM links),
reached (tabla, other) AS (
    SELECT tabla, tabla FROM tbls UNION SELECT tabla, b FROM reached JOIN both_ways ON a = other)
SELECT reached.tabla, min(other) AS grupo, count(DISTINCT other) AS tablas_en_grupo,
    count(DISTINCT destino_sugerido) > 1 AS destino_mixto
FROM reached LEFT JOIN catalog_entries ON catalog_entries.tabla = other GROUP BY 1
"""


def sensitivity_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables with a foreign key path to personal data, and the number of hops."""
    return dependencies.propagate_sensitivity(
        legacy_schema(spark, folder), catalog_entries(spark, folder)
    )


SENSITIVITY_PROPAGATION_SQL = f"""
WITH RECURSIVE {_LINKS},
reached (tabla, distancia, origen) USING KEY (tabla) AS (
    SELECT tabla, 0, tabla FROM tbls WHERE tabla IN (SELECT tabla FROM catalog_entries WHERE sensible)
    UNION ALL
    SELECT child, min(distancia) + 1, min(origen) FROM reached JOIN links ON parent = tabla
    WHERE child NOT IN (SELECT tabla FROM recurring.reached) GROUP BY 1)
SELECT * FROM reached
"""


def identical_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables that are exact duplicates of one another."""
    return copies.find_duplicate_tables(legacy_schema(spark, folder))


IDENTICAL_TABLES_SQL = f"""
WITH {sql.LEGACY_CTES},
contents AS (
    SELECT table_name AS tabla, count(*) AS filas, list_sort(list(to_json(cells)::VARCHAR)) AS content
    FROM source_rows GROUP BY 1),
layouts AS (SELECT tabla, list(columna ORDER BY column_id) AS layout FROM cols GROUP BY 1)
SELECT unnest(list(tabla)) AS tabla, min(tabla) AS representante, count(*) AS tablas_en_grupo, filas
FROM contents JOIN layouts USING (tabla) GROUP BY layout, content, filas HAVING count(*) > 1
"""


def backup_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each backup table with its original, row by row."""
    return copies.compare_backups(legacy_schema(spark, folder))


BACKUP_TABLE_DIFF_SQL = f"""
WITH {sql.LEGACY_CTES},
pairs AS (
    SELECT tabla AS copia, left(tabla, -7) AS original FROM tbls
    WHERE regexp_matches(tabla, '_BK[0-9]{{4}}$') AND left(tabla, -7) IN (SELECT tabla FROM tbls)),
common AS (
    SELECT copia, list(o.column_id ORDER BY o.columna) AS o_ids, list(c.column_id ORDER BY o.columna) AS c_ids
    FROM pairs JOIN cols AS o ON o.tabla = original JOIN cols AS c ON c.tabla = copia AND c.columna = o.columna
    GROUP BY 1),
sides AS (SELECT * FROM pairs LEFT JOIN common USING (copia)),
counted AS (
    SELECT copia, count(*) FILTER (side = 'o') AS a, count(*) FILTER (side = 'c') AS b FROM (
        SELECT copia, 'o' AS side, [cells[i] FOR i IN o_ids] AS k FROM sides JOIN source_rows ON table_name = original
        UNION ALL SELECT copia, 'c', [cells[i] FOR i IN c_ids] FROM sides JOIN source_rows ON table_name = copia)
    GROUP BY copia, k)
SELECT copia, original, coalesce(len(o_ids), 0) AS columnas_comunes, coalesce(sum(least(a, b)), 0)::BIGINT AS en_ambas,
    coalesce(sum(a), 0)::BIGINT - en_ambas AS solo_original, coalesce(sum(b), 0)::BIGINT - en_ambas AS solo_copia
FROM sides LEFT JOIN counted USING (copia) GROUP BY 1, 2, 3
"""


def similar_table_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of tables whose sets of column names have a Jaccard similarity of at least 0.8."""
    return copies.find_similar_schemas(legacy_schema(spark, folder).columns)


SIMILAR_TABLE_LAYOUTS_SQL = f"""
WITH {sql.LEGACY_CTES},
wide AS (SELECT tabla, columna, count(*) OVER (PARTITION BY tabla) AS width FROM cols QUALIFY width >= 5)
SELECT a.tabla AS tabla_a, b.tabla AS tabla_b, count(*) AS comunes, comunes / (a.width + b.width - comunes) AS similitud
FROM wide AS a JOIN wide AS b ON a.columna = b.columna AND a.tabla < b.tabla
GROUP BY a.tabla, b.tabla, a.width, b.width HAVING 5 * comunes >= 4 * (a.width + b.width - comunes)
"""
