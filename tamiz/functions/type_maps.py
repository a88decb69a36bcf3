"""Mappings from a column's declared or inferred type to suggested PostgreSQL and MongoDB types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tamiz.functions.literals import map_literal

# Type families in the source data dictionary.
BINARY_TYPES = ("BLOB", "RAW", "LONG RAW")
INTEGER_TYPES = ("NUMBER", "INTEGER")
NUMBER_TYPES = (*INTEGER_TYPES, "FLOAT", "BINARY_FLOAT", "BINARY_DOUBLE")
SHORT_TEXT_TYPES = ("CHAR", "NCHAR", "VARCHAR2", "NVARCHAR2")
LARGE_OBJECT_TYPES = ("CLOB", "NCLOB", "BLOB", "LONG", "LONG RAW", "XMLTYPE")

# Declared base type -> (PostgreSQL type, MongoDB type).
DECLARED_TYPE_TARGETS = {
    "NUMBER": ("NUMERIC", "NumberLong / Decimal128"),
    "INTEGER": ("BIGINT", "NumberLong"),
    "FLOAT": ("NUMERIC", "Decimal128"),
    "BINARY_FLOAT": ("NUMERIC", "Decimal128"),
    "BINARY_DOUBLE": ("NUMERIC", "Decimal128"),
    "VARCHAR2": ("VARCHAR", "String"),
    "NVARCHAR2": ("VARCHAR", "String"),
    "CHAR": ("CHAR", "String"),
    "NCHAR": ("CHAR", "String"),
    "CLOB": ("TEXT", "String"),
    "NCLOB": ("TEXT", "String"),
    "LONG": ("TEXT", "String"),
    "DATE": ("TIMESTAMP", "ISODate"),
    "TIMESTAMP": ("TIMESTAMP", "ISODate"),
    "BLOB": ("BYTEA", "BinData"),
    "RAW": ("BYTEA", "BinData"),
}
DEFAULT_DECLARED_TYPE_TARGETS = ("VARCHAR", "String")

# Inferred value type -> (PostgreSQL type, MongoDB type).
VALUE_TYPE_TARGETS = {
    "int64": ("BIGINT", "INT8 / NumberLong"),
    "float64": ("NUMERIC", "DOUBLE / Decimal128"),
    "datetime64": ("TIMESTAMP", "DATE / ISODate"),
    "object": ("TEXT / VARCHAR", "STRING / Object"),
}
DEFAULT_VALUE_TYPE_TARGETS = ("VARCHAR", "MIXED / String")


def _suggest_target_types(
    key: Column, targets: Mapping[str, tuple[str, str]], defaults: tuple[str, str]
) -> list[Column]:
    def lookup_target(target_index: int) -> Column:
        mapping = map_literal(
            {name: pair[target_index] for name, pair in targets.items()}
        )
        return F.coalesce(F.try_element_at(mapping, key), F.lit(defaults[target_index]))

    return [
        lookup_target(0).alias("sugerencia_postgres"),
        lookup_target(1).alias("sugerencia_mongodb"),
    ]


def suggest_targets_for_declared_type(data_type: Column) -> list[Column]:
    """Return `sugerencia_postgres` and `sugerencia_mongodb` for the base type (the name before any parenthesis)."""
    base_type = F.upper(F.substring_index(data_type, "(", 1))
    return _suggest_target_types(
        base_type, DECLARED_TYPE_TARGETS, DEFAULT_DECLARED_TYPE_TARGETS
    )


def suggest_targets_for_value_type(value_type: Column) -> list[Column]:
    """Return `sugerencia_postgres` and `sugerencia_mongodb` for the result of `infer_value_type`."""
    return _suggest_target_types(
        value_type, VALUE_TYPE_TARGETS, DEFAULT_VALUE_TYPE_TARGETS
    )


def to_postgres_type(data_type: Column) -> Column:
    return suggest_targets_for_declared_type(data_type)[0]


def is_binary_type(data_type: Column) -> Column:
    return data_type.isin(*BINARY_TYPES)


def is_number_type(data_type: Column) -> Column:
    return data_type.isin(*NUMBER_TYPES)


def is_time_type(data_type: Column) -> Column:
    return (data_type == "DATE") | data_type.startswith("TIMESTAMP")


def get_non_null_value_type(spark_type: DataType) -> str:
    """Map a Spark type to its value type, assuming the column has no nulls."""
    if isinstance(spark_type, IntegralType):
        return "int64"
    if isinstance(spark_type, NumericType):
        return "float64"
    if isinstance(spark_type, BooleanType):
        return "bool"
    if isinstance(spark_type, (TimestampType, TimestampNTZType)):
        return "datetime64"
    return "object"


def infer_value_type(
    non_null_type: Column, null_count: Column, row_count: Column
) -> Column:
    """Infer a column's value type, widening the non-nullable int64 and bool types when nulls are present."""
    return (
        F.when(null_count == row_count, "object")
        .when((null_count > 0) & (non_null_type == "int64"), "float64")
        .when((null_count > 0) & (non_null_type == "bool"), "object")
        .otherwise(non_null_type)
    )
