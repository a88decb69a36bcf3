"""Column profiles of typed tables: nulls, suggested types, cardinality and descriptive statistics."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tamiz.functions.figures import classify_column_state, or_zero, format_percent
from tamiz.functions.literals import array_literal
from tamiz.functions.names import column
from tamiz.functions.type_maps import (
    infer_value_type,
    suggest_targets_for_declared_type,
    suggest_targets_for_value_type,
    get_non_null_value_type,
)
from tamiz.operators.joins import union_all
from tamiz.operators.ordering import running_total
from tamiz.operators.row_rules import is_missing
from tamiz.runtime.scratch import materialize
from tamiz.sources.tables import local_table

# Wider aggregations than this lose whole-stage code generation (spark.sql.codegen.maxFields).
COLUMNS_PER_SCAN = 90
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_FIELD_SCHEMA = (
    "columna string, posicion int, data_type string, value_type string, nullable string"
)

# Maps Spark types to data dictionary types, for tables that have no dictionary.
DICTIONARY_TYPES = {
    StringType: "VARCHAR2",
    IntegralType: "INTEGER",
    DecimalType: "NUMBER",
    FloatType: "BINARY_FLOAT",
    DoubleType: "BINARY_DOUBLE",
    DateType: "DATE",
    TimestampType: "TIMESTAMP",
    TimestampNTZType: "TIMESTAMP",
    BinaryType: "BLOB",
}


def _dictionary_type(data_type: DataType) -> str:
    matches = (
        name
        for spark_type, name in DICTIONARY_TYPES.items()
        if isinstance(data_type, spark_type)
    )
    return next(matches, data_type.simpleString().upper())


def null_count_aggregates(
    fields: Iterable[StructField], nan_is_null: bool = True
) -> list[Column]:
    """Build aggregates for the row count (`filas`) and an array with one null count per field (`nulos`)."""
    null_checks = [
        is_missing(field) if nan_is_null else column(field.name).isNull()
        for field in fields
    ]
    return [
        F.count("*").alias("filas"),
        F.array(*map(F.count_if, null_checks)).alias("nulos"),
    ]


def unpivot_null_counts(
    totals: DataFrame, fields: Sequence[StructField], first_position: int = 1
) -> DataFrame:
    """Unpivot a row of `null_count_aggregates` into one row per column.

    The output has `columna`, `posicion`, `filas`, `cantidad_nulos`, `nullable`, the equivalent
    dictionary type (`data_type`) and the type of the values assuming no nulls (`value_type`).
    """
    field_metadata = [
        {
            "columna": field.name,
            "posicion": position,
            "data_type": _dictionary_type(field.dataType),
            "value_type": get_non_null_value_type(field.dataType),
            "nullable": "Y" if field.nullable else "N",
        }
        for position, field in enumerate(fields, first_position)
    ]
    field = array_literal(field_metadata, f"struct<{_FIELD_SCHEMA}>")[
        F.col("place")
    ].alias("field")
    counts = totals.select(
        "filas", F.posexplode("nulos").alias("place", "cantidad_nulos")
    )
    return counts.select(field, "filas", "cantidad_nulos").select(
        "field.*", "filas", "cantidad_nulos"
    )


def count_nulls(
    df: DataFrame, nan_is_null: bool = True, columns_per_scan: int = COLUMNS_PER_SCAN
) -> DataFrame:
    """Return `unpivot_null_counts` rows for a table of any width; each scan reads only its own chunk of columns."""
    fields = df.schema.fields
    chunks = [
        (start, fields[start : start + columns_per_scan])
        for start in range(0, len(fields), columns_per_scan)
    ]
    return union_all(
        unpivot_null_counts(
            df.agg(*null_count_aggregates(chunk, nan_is_null)), chunk, start + 1
        )
        for start, chunk in chunks
    )


def count_nulls_by_table(
    tables: Mapping[str, DataFrame], nan_is_null: bool = True
) -> DataFrame:
    """Union the `count_nulls` results of several tables, with the table name in `tabla`."""
    return union_all(
        count_nulls(df, nan_is_null).withColumn("tabla", F.lit(name))
        for name, df in tables.items()
    )


def null_metric_columns(row_count: Column) -> list[Column]:
    """Return `cantidad_nulos`, plus `porcentaje_nulos` and `estado_columna` computed relative to `row_count`."""
    null_count = F.col("cantidad_nulos")
    return [
        null_count,
        F.coalesce(format_percent(null_count, row_count), F.lit("N/A")).alias(
            "porcentaje_nulos"
        ),
        classify_column_state(null_count, row_count).alias("estado_columna"),
    ]


def column_detail_from_values(counts: DataFrame, *keys: str) -> DataFrame:
    """Build the row audit's column detail sheet, suggesting target types from the observed values."""
    value_type = infer_value_type(
        F.col("value_type"), F.col("cantidad_nulos"), F.col("filas")
    )
    return counts.withColumn("tipo_oracle_pandas", value_type).select(
        *keys,
        "columna",
        "tipo_oracle_pandas",
        *suggest_targets_for_value_type(F.col("tipo_oracle_pandas")),
        *null_metric_columns(F.col("filas")),
    )


def audited_column_detail(counts: DataFrame) -> DataFrame:
    """Apply `column_detail_from_values` to a typed table, treating datetimes as strings as the row audit does."""
    return column_detail_from_values(
        counts.replace("datetime64", "object", "value_type")
    )


def column_detail_from_declared_types(counts: DataFrame, *keys: str) -> DataFrame:
    """Build the metadata-only column detail sheet, suggesting target types from the declared types.

    Empty tables are included, but their columns are not classified as all-null.
    """
    return counts.select(
        *keys,
        "columna",
        F.col("data_type").alias("tipo_oracle"),
        *suggest_targets_for_declared_type(F.col("data_type")),
        F.col("nullable").alias("nullable_oracle"),
        *null_metric_columns(F.nullifzero("filas")),
    )


def check_not_null_constraints(
    tables: Mapping[str, DataFrame], columns: DataFrame
) -> DataFrame:
    """Count nulls (excluding NaN) per column and flag violations of the dictionary's NOT NULL constraints.

    Table and column names are upper-cased for the dictionary lookup, to match how the database stores them.
    """
    counts = count_nulls_by_table(tables, nan_is_null=False).select(
        F.upper("tabla").alias("tabla"),
        F.upper("columna").alias("columna"),
        "posicion",
        "filas",
        "cantidad_nulos",
    )
    declared = columns.where(
        F.col("tabla").isin([name.upper() for name in tables])
    ).select(
        "tabla",
        "columna",
        F.col("data_type").alias("tipo_oracle"),
        F.col("nullable").alias("nullable_oracle"),
    )
    violates_not_null = F.col("nullable_oracle").eqNullSafe("N") & (
        F.col("cantidad_nulos") > 0
    )
    return counts.join(declared, ["tabla", "columna"], "left").withColumn(
        "incumple", violates_not_null
    )


def _comparable_text(field: StructField) -> Column:
    """Convert a column to canonical strings that match exactly when the values do; null and NaN become null."""
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = F.when(value == 0, 0.0).when(~F.isnan(value), value)
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    return value.cast("string")


def profile_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and string lengths for every column of `tables`.

    All columns share one aggregation by value, which partitions evenly regardless of data skew.
    """
    values = union_all(
        df.select(
            F.lit(name).alias("tabla"),
            F.posexplode(F.array(*map(_comparable_text, df.schema))).alias(
                "place", "value"
            ),
        )
        for name, df in tables.items()
    )
    frequency = F.col("count")
    length = F.length("value").cast("bigint")
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), frequency))
    length_aggregates = {
        "longitud_min": F.min(length),
        "longitud_max": F.max(length),
        "longitud_media": F.sum(length * frequency) / non_null_count,
    }
    statistics = (
        values.groupBy("tabla", "place", "value")
        .count()
        .groupBy("tabla", "place")
        .agg(
            F.sum(frequency).alias("filas"),
            F.sum(F.when(F.col("value").isNull(), frequency)).alias("nulos"),
            F.count("value").alias("distintos"),
            *[aggregate.alias(name) for name, aggregate in length_aggregates.items()],
        )
    )
    fields = [
        {
            "tabla": name,
            "place": index,
            "columna": field.name,
            "is_text": isinstance(field.dataType, StringType),
        }
        for name, df in tables.items()
        for index, field in enumerate(df.schema)
    ]
    columns = local_table(
        values.sparkSession,
        fields,
        "tabla string, place int, columna string, is_text boolean",
    )
    return columns.join(statistics, ["tabla", "place"], "left").select(
        "tabla",
        "columna",
        *map(or_zero, ("filas", "nulos", "distintos")),
        *[
            F.when(F.col("is_text"), F.col(name)).alias(name)
            for name in length_aggregates
        ],
    )


def describe_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for every column of `tables`.

    Null, NaN and infinite values are ignored. Spark's `percentile` would collect a column's values
    in one task, so each distinct value is instead ranked with a distributed running total.
    """
    keys, value = ["tabla", "columna"], F.col("value")
    values = union_all(
        df.select(*[column(measure).cast("double") for measure in df.columns])
        .unpivot([], None, "columna", "value")
        .withColumn("tabla", F.lit(name))
        for name, df in tables.items()
    ).where(F.abs(value) < float("inf"))
    counts = materialize(values.groupBy(*keys, "value").count())
    freq = F.col("count")
    # Safe to broadcast: one row per measure, so the size is bounded by the input schemas.
    means = counts.groupBy(*keys).agg(
        F.sum(freq).alias("n"), (F.sum(value * freq) / F.sum(freq)).alias("media")
    )
    ranked = running_total(counts, keys, ["value"], freq, "up_to").join(
        F.broadcast(means), keys
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("up_to") > position, value))

    def percentile(fraction: float) -> Column:
        position = fraction * (F.col("n") - 1)
        weight = position - F.floor(position)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    statistics = ranked.groupBy(*keys, "n", "media").agg(
        F.sqrt(
            F.try_divide(F.sum(freq * (value - F.col("media")) ** 2), F.col("n") - 1)
        ).alias("desviacion"),
        F.min(value).alias("minimo"),
        *[percentile(fraction).alias(name) for name, fraction in QUARTILES.items()],
        F.max(value).alias("maximo"),
    )
    measures = [
        {"tabla": name, "columna": measure}
        for name, df in tables.items()
        for measure in df.columns
    ]
    all_measures = local_table(
        values.sparkSession, measures, "tabla string, columna string"
    )
    return all_measures.join(statistics, keys, "left").fillna(0, ["n"])


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of the rows; the columns must share a type.

    A fixed-size sketch selects candidates and a second pass counts only those, so the long tail of
    rare values is never shuffled. The sketch may return false positives but no false negatives.
    """
    sketch = df.stat.freqItems(df.columns, support=min_share / 2).toDF(*df.columns)
    candidates = sketch.unpivot([], None, "columna", "values").select(
        "columna", F.explode("values").alias("valor")
    )
    return (
        df.unpivot([], None, "columna", "valor")
        # Safe to broadcast: at most 2 / min_share candidates per column.
        .join(F.broadcast(candidates), ["columna", "valor"], "semi")
        .groupBy("columna", "valor")
        .agg(F.count("*").alias("filas_aprox"))
        .where(F.col("filas_aprox") / df.agg(F.count("*")).scalar() >= min_share)
    )
