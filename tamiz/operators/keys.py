"""Uniqueness checks: key constraint violations, candidate keys and duplicate analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.figures import or_zero
from tamiz.functions.names import column
from tamiz.functions.text import is_email, strip_illegal
from tamiz.functions.type_maps import LARGE_OBJECT_TYPES
from tamiz.operators.cells import (
    COLUMN_KEY,
    cell_at,
    prefilter_cells,
    with_column_names,
    count_rows_per_table,
    prefilter_rows,
)
from tamiz.operators.constraints import (
    PRIMARY,
    UNIQUE,
    resolve_key_column_ids,
    get_constraints_by_type,
    get_primary_key_constraints,
)
from tamiz.operators.graphs import connected_components
from tamiz.operators.joins import flag_duplicates, lookup_join
from tamiz.runtime.scratch import materialize
from tamiz.sources.schema import SourceSchema


def extract_key_values(rows: DataFrame, key_definitions: DataFrame) -> DataFrame:
    """Return each row once per key of its table in `key_definitions`, with the raw key values in the array `key`."""
    keyed = lookup_join(rows, key_definitions, ["tabla"]).withColumn(
        "key", F.transform("column_ids", cell_at)
    )
    return keyed.drop("cells", "column_ids")


def has_null(key: str = "key") -> Column:
    return F.exists(key, F.isnull)


def check_declared_keys(schema: SourceSchema) -> DataFrame:
    """Validate each primary and unique key by counting nulls and duplicates over all of its columns.

    As in the database, a unique constraint ignores rows in which every key column is null.
    """
    constraint_fields = ["constraint_name", "tabla", "constraint_type"]
    keys = resolve_key_column_ids(
        schema,
        get_constraints_by_type(schema, PRIMARY, UNIQUE).select(*constraint_fields),
    )
    row_count = F.col("count")
    is_unique_key = F.col("constraint_type") == UNIQUE
    is_duplicate = (row_count > 1) & ~(is_unique_key & F.forall("key", F.isnull))
    metrics = {
        "filas": F.sum(row_count),
        "filas_con_nulo": F.sum(F.when(has_null(), row_count)),
        "claves_repetidas": F.count_if(is_duplicate),
        "filas_repetidas": F.sum(F.when(is_duplicate, row_count)),
    }
    statistics = (
        extract_key_values(schema.rows, keys)
        .groupBy("constraint_name", "constraint_type", "key")
        .count()
        .groupBy("constraint_name")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    is_valid = (F.col("claves_repetidas") == 0) & (
        is_unique_key | (F.col("filas_con_nulo") == 0)
    )
    checked = keys.join(statistics, "constraint_name", "left").select(
        *constraint_fields, *map(or_zero, metrics)
    )
    return checked.withColumn("valida", is_valid)


def count_false_duplicates(schema: SourceSchema) -> DataFrame:
    """Count the rows that the row audit rejects despite a unique key, per table with a composite primary key.

    The audit compares only the key's last column. `rechazadas` counts duplicate rows by that column,
    `repetidas` counts duplicate rows by the full key, and `falsas` is the difference.
    """
    composite_keys = resolve_key_column_ids(
        schema, get_primary_key_constraints(schema)
    ).filter(F.array_size("column_ids") > 1)
    row_count = F.col("count")
    duplicate_count = F.sum(F.when(row_count > 1, row_count).otherwise(0))
    return (
        extract_key_values(schema.rows, composite_keys)
        .groupBy("tabla", F.transform("key", strip_illegal).alias("cleaned"))
        .count()
        .groupBy("tabla", F.element_at("cleaned", -1))
        .agg(F.sum(row_count).alias("count"), duplicate_count.alias("repetidas"))
        .groupBy("tabla")
        .agg(
            F.sum(row_count).alias("filas"),
            duplicate_count.alias("rechazadas"),
            F.sum("repetidas").alias("repetidas"),
        )
        .withColumn("falsas", F.col("rechazadas") - F.col("repetidas"))
    )


def key_candidates(schema: SourceSchema) -> DataFrame:
    """Return the unique, non-null columns of tables that have at least two rows and no primary key."""
    tables = count_rows_per_table(schema.rows).filter(F.col("filas") > 1)
    tables_without_pk = materialize(
        tables.join(get_constraints_by_type(schema, PRIMARY), "tabla", "anti")
    )
    # The prefilters allow a few false positives, which the join to `tables_without_pk` removes.
    eligible_columns = prefilter_rows(schema.columns, tables_without_pk).filter(
        ~F.col("data_type").isin(*LARGE_OBJECT_TYPES)
    )
    unique_columns = (
        prefilter_cells(
            prefilter_rows(schema.rows, tables_without_pk),
            eligible_columns,
            by_value=True,
        )
        .groupBy(*COLUMN_KEY)
        .agg(F.count_distinct("value").alias("filas"))
        # The table list grows with the schema, but its compressed files would make it look small enough to broadcast.
        .join(tables_without_pk.hint("merge"), ["tabla", "filas"])
    )
    return with_column_names(unique_columns, eligible_columns)


def find_duplicate_key_groups(
    df: DataFrame, key_columns: Sequence[str], loaded_at_column: str
) -> DataFrame:
    """Count the rows and distinct `versiones` of each duplicate key, labelled COPIA if identical or CONFLICTO if not.

    Duplicates are detected on the key alone, so only those rows are compared across all columns.
    """
    duplicates = flag_duplicates(
        df, F.struct(*map(column, key_columns)), "_repeated"
    ).filter(F.col("_repeated"))
    versions = duplicates.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return (
        versions.groupBy(*map(column, key_columns))
        .agg(
            F.sum("_copies").alias("filas"),
            F.count("*").alias("versiones"),
            F.when(F.count("*") == 1, "COPIA").otherwise("CONFLICTO").alias("tipo"),
            F.min(column(loaded_at_column)).alias("primera_carga"),
            F.max(column(loaded_at_column)).alias("ultima_carga"),
        )
        .filter(F.col("filas") > 1)
    )


def cluster_duplicate_people(
    people: DataFrame,
    id_column: str,
    document_column: str,
    email_column: str,
    placeholder_emails: Sequence[str] = (),
) -> DataFrame:
    """Return the ids transitively linked by a shared document or email, with their cluster's minimum id and size.

    Each id is linked only to the minimum id with the same value, so a value shared by n ids produces
    n edges rather than one per pair. The lower-case addresses in `placeholder_emails` are ignored.
    """
    document, email = (
        F.trim(strip_illegal(column(name))) for name in (document_column, email_column)
    )
    match_keys = F.array(
        F.nullif(document, F.lit("")),
        F.when(
            is_email(email) & ~F.lower(email).isin(list(placeholder_emails)),
            F.lower(email),
        ),
    )
    person_keys = people.select(
        column(id_column).alias("node"), F.posexplode(match_keys).alias("kind", "trait")
    ).dropna()
    id_ranges = person_keys.groupBy("kind", "trait").agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    shared_keys = id_ranges.filter(F.col("parent") != F.col("last")).drop("last")
    members = connected_components(
        lookup_join(person_keys, shared_keys, ["kind", "trait"])
    )
    cluster_sizes = members.groupBy("root").agg(F.count("*").alias("ids_en_grupo"))
    return lookup_join(members, cluster_sizes, ["root"]).select(
        F.col("node").alias(id_column), F.col("root").alias("grupo"), "ids_en_grupo"
    )
