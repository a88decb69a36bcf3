"""Data preparation for the target systems: PostgreSQL tables and MongoDB documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import is_full_match, strip_illegal
from tamiz.functions.times import leading_time
from tamiz.functions.type_maps import is_binary_type, to_postgres_type
from tamiz.operators.catalog import MONGODB, POSTGRESQL, get_tables_for_destination
from tamiz.operators.cells import cell_at, collect_in_column_order, prefilter_rows
from tamiz.operators.constraints import get_primary_keys
from tamiz.operators.joins import lookup_and_flag_duplicates, lookup_join
from tamiz.sources.schema import SourceSchema


def _quote_identifier(name: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))


def create_table_statements(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Generate the `ddl` for every table targeting PostgreSQL, including NOT NULL and primary key constraints."""
    definition = F.concat_ws(
        " ",
        _quote_identifier(F.col("columna")),
        to_postgres_type(F.col("data_type")),
        F.when(F.col("nullable") == "N", "NOT NULL"),
    )
    tables = (
        schema.columns.join(
            get_tables_for_destination(entries, POSTGRESQL), "tabla", "semi"
        )
        .groupBy("tabla")
        .agg(
            F.count("*").alias("columnas"),
            collect_in_column_order(definition.alias("definition")).alias("layout"),
        )
    )
    pk_clause = F.concat(
        F.lit("PRIMARY KEY ("),
        F.array_join(F.transform("key_columns", _quote_identifier), ", "),
        F.lit(")"),
    )
    body = F.concat_ws(", ", "layout.definition", pk_clause)
    statement = F.format_string(
        "CREATE TABLE %s (%s);", _quote_identifier(F.col("tabla")), body
    )
    return tables.join(get_primary_keys(schema), "tabla", "left").select(
        "tabla", "columnas", statement.alias("ddl")
    )


def _rejection_reason(value: Column, target: Column) -> Column:
    """Return NULO or TIPO if the `target` column would reject the cleaned `value`, otherwise null."""
    matches_type = (
        F.when(target.type == "NUMERIC", is_full_match(value, r"-?[0-9]+(?:\.[0-9]+)?"))
        .when(
            target.type == "BIGINT",
            is_full_match(value, r"-?[0-9]+") & value.try_cast("bigint").isNotNull(),
        )
        .when(target.type == "TIMESTAMP", leading_time(value).isNotNull())
    )
    return F.when(value.isNull(), F.when(target.mandatory, "NULO")).when(
        ~matches_type, "TIPO"
    )


def prepare_relational_rows(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Return the cleaned `cells` and any rejection reason for each row of the tables targeting PostgreSQL.

    `motivo` and `columna` identify the first column with a missing mandatory value (NULO) or a type
    mismatch (TIPO). Of the remaining rows, all that share the same full primary key are marked
    DUPLICADO. The rest can be loaded and have a null `motivo`. Lengths are not checked.

    The result is materialized, so reading it again does not rerun the validation.
    """
    tables = get_tables_for_destination(entries, POSTGRESQL)
    is_key = F.array_contains("key_columns", F.col("columna")).eqNullSafe(True)
    target_fields = [
        to_postgres_type(F.col("data_type")).alias("type"),
        (is_key | (F.col("nullable") == "N")).alias("mandatory"),
    ]
    # A key column missing from the dictionary is null in every row, so it cannot affect duplicate detection.
    key_ids = F.when(
        F.count("key_columns") > 0,
        F.sort_array(F.collect_list(F.when(is_key, F.col("column_id")))),
    )
    layouts = (
        schema.columns.join(tables, "tabla", "semi")
        .join(get_primary_keys(schema), "tabla", "left")
        .groupBy("tabla")
        .agg(
            collect_in_column_order("columna", *target_fields).alias("layout"),
            key_ids.alias("key_ids"),
        )
    )

    def clean_cell(column_id: Column) -> Column:
        return strip_illegal(cell_at(column_id))

    def validate_cell(value: Column, target: Column) -> Column:
        return F.struct(
            _rejection_reason(value, target).alias("motivo"),
            target.columna.alias("columna"),
        )

    # Validate the already cleaned array, because inside a lambda Spark would clean the cell again for every check.
    failure = F.get(
        F.filter(
            F.zip_with("cleaned", "layout", validate_cell),
            lambda check: check.motivo.isNotNull(),
        ),
        0,
    )
    columns = [
        "row_id",
        F.transform("layout.column_id", clean_cell).alias("cleaned"),
        failure.alias("failure"),
    ]
    key = F.when(F.col("failure").isNull(), F.transform("key_ids", clean_cell))
    rows = prefilter_rows(schema.rows, tables)
    return lookup_and_flag_duplicates(
        rows, layouts, "tabla", columns, key, stored=True
    ).select(
        "row_id",
        "tabla",
        F.when(F.col("repeated"), "DUPLICADO")
        .otherwise(F.col("failure.motivo"))
        .alias("motivo"),
        "failure.columna",
        F.col("cleaned").alias("cells"),
    )


def prepare_document_fields(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Return field names (`campos`) and cleaned values (`valores`) for each row of the tables targeting MongoDB.

    Null cells and binary columns are omitted.
    """
    exported_columns = schema.columns.filter(~is_binary_type(F.col("data_type")))
    layouts = exported_columns.groupBy("tabla").agg(
        collect_in_column_order("columna").alias("layout")
    )
    collections = get_tables_for_destination(entries, MONGODB).join(
        layouts, "tabla", "left"
    )
    non_null_fields = F.filter(
        F.coalesce("layout", F.array()),
        lambda field: cell_at(field.column_id).isNotNull(),
    )
    return (
        lookup_join(schema.rows, collections, ["tabla"])
        .withColumn("filled", non_null_fields)
        .select(
            "row_id",
            F.col("tabla").alias("coleccion"),
            F.col("filled.columna").alias("campos"),
            F.transform(
                "filled", lambda field: strip_illegal(cell_at(field.column_id))
            ).alias("valores"),
        )
    )


def find_type_conflicts(columns: DataFrame) -> DataFrame:
    """Find column names that map to multiple PostgreSQL types, and count the tables that differ from the majority."""
    table_count = F.col("count")
    type_counts = columns.groupBy(
        "columna", to_postgres_type(F.col("data_type")).alias("target")
    ).count()
    return (
        type_counts.groupBy("columna")
        .agg(
            F.sum(table_count).alias("tablas"),
            # The list is bounded: at most one element per target type in the type map.
            F.sort_array(F.collect_list("target")).alias("tipos"),
            F.min_by("target", F.struct(-table_count, "target")).alias(
                "tipo_mayoritario"
            ),
            (F.sum(table_count) - F.max(table_count)).alias("discrepantes"),
        )
        .filter(F.col("discrepantes") > 0)
    )
