"""Read primary and foreign keys from the data dictionary and build constraint summaries for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join
from tamiz.sources.schema import REPORT_COLUMN_NAMES, SourceSchema

PRIMARY = "P"
FOREIGN = "R"
UNIQUE = "U"
CHECK = "C"

# Constraint type -> its column in the per-table summary, and its label and description in the totals.
CONSTRAINT_KINDS = {
    PRIMARY: ("pk_column", "PRIMARY KEY (PK)", "Identificadores únicos de tabla"),
    FOREIGN: ("fk_column", "FOREIGN KEY (FK)", "Relaciones de integridad referencial"),
    UNIQUE: ("unique_column", "UNIQUE", "Restricciones de unicidad"),
    CHECK: ("check_column", "CHECK", "Validaciones de dominio de datos"),
}
SUMMARY_COLUMNS = [name for name, _, _ in CONSTRAINT_KINDS.values()]


def get_constraints_by_type(schema: SourceSchema, *types: str) -> DataFrame:
    return schema.constraints.filter(F.col("constraint_type").isin(*types))


def _collect_in_key_order(field: str) -> Column:
    """Collect `field` for a constraint's columns into a small array, sorted by position (nulls first), then name."""
    return F.sort_array(
        F.collect_list(F.struct("col_position", "columna", F.col(field).alias("item")))
    )["item"]


def get_primary_key_constraints(schema: SourceSchema) -> DataFrame:
    """Return the primary key `constraint_name` for each `tabla`, taking the maximum if there are several."""
    return (
        get_constraints_by_type(schema, PRIMARY)
        .groupBy("tabla")
        .agg(F.max("constraint_name").alias("constraint_name"))
    )


def get_primary_keys(schema: SourceSchema) -> DataFrame:
    """Return each `tabla` with the `key_columns` of its primary key, in key order."""
    pk_columns = get_primary_key_constraints(schema).join(
        schema.constraint_columns, "constraint_name"
    )
    return pk_columns.groupBy("tabla").agg(
        _collect_in_key_order("columna").alias("key_columns")
    )


def get_audited_key_columns(schema: SourceSchema) -> DataFrame:
    """Return each `tabla` with its last primary key column (`pk`), which is the one the row audit checks."""
    return get_primary_keys(schema).select(
        "tabla", F.element_at("key_columns", -1).alias("pk")
    )


def resolve_key_column_ids(schema: SourceSchema, constraints: DataFrame) -> DataFrame:
    """Add `column_ids` in key order to `constraints`, dropping constraints that have no columns.

    The ID is null for columns missing from the data dictionary.
    """
    # Force sort-merge joins: the dictionary compresses so well that Spark's size estimate would broadcast millions of rows.
    key_columns = constraints.join(
        schema.constraint_columns.drop("owner_name").hint("merge"), "constraint_name"
    )
    columns = schema.columns.select("tabla", "columna", "column_id").hint("merge")
    resolved = key_columns.join(columns, ["tabla", "columna"], "left")
    return resolved.groupBy(*constraints.columns).agg(
        _collect_in_key_order("column_id").alias("column_ids")
    )


def get_local_foreign_keys(schema: SourceSchema) -> DataFrame:
    """Return `constraint_name`, `tabla` and `parent_key` for foreign keys that reference the same owner."""
    local_fks = get_constraints_by_type(schema, FOREIGN).filter(
        F.col("r_owner") == schema.owner
    )
    return local_fks.select(
        "constraint_name", "tabla", F.col("r_constraint_name").alias("parent_key")
    )


def get_dependency_edges(schema: SourceSchema) -> DataFrame:
    """Return distinct edges from each table (`node`) to a table it references (`parent`), excluding self-references."""
    tables = schema.tables.select("tabla")
    parents = schema.constraints.join(tables, "tabla", "semi").select(
        F.col("constraint_name").alias("parent_key"), F.col("tabla").alias("parent")
    )
    edges = lookup_join(
        get_local_foreign_keys(schema).join(tables, "tabla", "semi"),
        parents,
        ["parent_key"],
    )
    return (
        edges.filter(F.col("tabla") != F.col("parent"))
        .select(F.col("tabla").alias("node"), "parent")
        .distinct()
    )


def with_constraint_summary(
    tables: DataFrame, constraints: DataFrame, constraint_columns: DataFrame
) -> DataFrame:
    """Add one constrained column name per constraint type to `tables` (`owner_name`, `tabla`), or null if none.

    If there are several, use the last column of the constraint whose name sorts last. The join key
    includes the owner, so a constraint with the same name in another schema never matches.
    """
    joined = constraints.join(
        constraint_columns, ["owner_name", "constraint_name"]
    ).withColumnsRenamed(REPORT_COLUMN_NAMES)
    sort_key = F.struct("constraint_name", "col_position", "columna")
    aggregations = [
        F.max(F.when(F.col("constraint_type") == constraint_type, sort_key))[
            "columna"
        ].alias(name)
        for constraint_type, (name, _, _) in CONSTRAINT_KINDS.items()
    ]
    summary = joined.groupBy("owner_name", "tabla").agg(*aggregations)
    return tables.join(summary, ["owner_name", "tabla"], "left")


def format_constraint_summary(summary: DataFrame) -> DataFrame:
    """Format a constraint summary for reports, filling missing constraint types with N/A."""
    return summary.fillna("N/A", SUMMARY_COLUMNS)


def with_declared_constraints(tables: DataFrame, schema: SourceSchema) -> DataFrame:
    """Apply `with_constraint_summary` to `tables` that belong to a single owner."""
    with_owner = tables.withColumn("owner_name", F.lit(schema.owner))
    return with_constraint_summary(
        with_owner, schema.constraints, schema.constraint_columns
    ).drop("owner_name")


def count_tables_by_constraint(summary: DataFrame, *group_by: str) -> DataFrame:
    """Count the tables with each constraint type in a constraint summary, returning four rows per group."""
    totals = [
        F.struct(
            F.lit(label).alias("tipo_restriccion"),
            F.count(name).alias("total_encontradas"),
            F.lit(description).alias("descripcion"),
        )
        for name, label, description in CONSTRAINT_KINDS.values()
    ]
    return (
        summary.groupBy(*group_by)
        .agg(F.array(*totals).alias("totals"))
        .select(*group_by, F.inline("totals"))
    )
