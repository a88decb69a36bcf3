"""The four row-level data quality rules, applied to a single typed table.

A row is DIRTY if it has a duplicate key, a missing mandatory value, a corrupted character or a
malformed email address; otherwise it is CLEAN.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tamiz.functions.names import (
    EMAIL_COLUMN_KEYWORDS,
    HEAVY_COLUMN_KEYWORDS,
    column,
    name_contains,
)
from tamiz.functions.text import is_corrupt, is_email, strip_illegal
from tamiz.operators.joins import flag_duplicates
from tamiz.operators.sanitize import prepare_for_audit

CLEAN, DIRTY = "CLEAN", "DIRTY"
PART_COLUMN = "parte"
REASON_COLUMN = "rejection_reason"
REASON_TERMINATOR = " | "
_DUPLICATE_FLAG = "_repeated_key"


class Rule(Enum):
    """The rules in reporting order. A rejection reason is the rule's value followed by the column name."""

    DUPLICADO_EN_PK = "DUPLICADO_EN_PK_"
    NULO_EN_CAMPO_OBLIGATORIO = "NULO_EN_CAMPO_OBLIGATORIO_"
    CARACTER_CORRUPTO = "CARACTER_CORRUPTO_EN_"
    FORMATO_EMAIL_INVALIDO = "FORMATO_EMAIL_INVALIDO_EN_"


@dataclass(frozen=True)
class TableRules:
    """Audit configuration for a table; the remaining rules are inferred from column names and types.

    `key` may be composite. A key or mandatory column is not checked if it is absent from the table
    or dropped as a heavy column. Column names must match exactly.
    """

    key: Sequence[str] = ()
    mandatory: Sequence[str] = ()
    heavy_words: Sequence[str] = HEAVY_COLUMN_KEYWORDS


class _Check(NamedTuple):
    rule: Rule
    column_name: str
    fails: Column


def is_missing(field: StructField) -> Column:
    """Check whether a value is null or NaN. Empty strings do not count as missing."""
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def _contains_string_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_string_type(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_string_type(data_type.keyType) or _contains_string_type(
            data_type.valueType
        )
    if isinstance(data_type, StructType):
        return any(_contains_string_type(field.dataType) for field in data_type)
    return isinstance(data_type, StringType)


def _clean_column(field: StructField) -> Column:
    return (
        strip_illegal(column(field.name))
        if isinstance(field.dataType, StringType)
        else column(field.name)
    )


def _build_checks(schema: StructType, rules: TableRules) -> Iterator[_Check]:
    """Yield the checks for raw rows. Null and corruption checks skip cleaning, which cannot affect their results."""
    yield _Check(Rule.DUPLICADO_EN_PK, "+".join(rules.key), F.col(_DUPLICATE_FLAG))
    for name in rules.mandatory:
        if name in schema.names:
            yield _Check(Rule.NULO_EN_CAMPO_OBLIGATORIO, name, is_missing(schema[name]))
    for field in schema:
        if _contains_string_type(field.dataType):
            yield _Check(
                Rule.CARACTER_CORRUPTO,
                field.name,
                is_corrupt(column(field.name).cast("string")),
            )
    for field in schema:
        if name_contains(field.name, EMAIL_COLUMN_KEYWORDS):
            yield _Check(
                Rule.FORMATO_EMAIL_INVALIDO,
                field.name,
                ~is_email(_clean_column(field).cast("string")),
            )


def _flag_duplicate_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    if key_columns and set(key_columns) <= set(rows.columns):
        return flag_duplicates(
            rows,
            F.struct(*[_clean_column(rows.schema[name]) for name in key_columns]),
            _DUPLICATE_FLAG,
        )
    return rows.withColumn(_DUPLICATE_FLAG, F.lit(False))


def classify(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return the rows from `prepare_for_audit` with cleaned text and a `rejection_reason` (empty for clean rows).

    Without a key, every rule is stateless, so `df` may be a streaming DataFrame.
    """
    if REASON_COLUMN in map(str.lower, df.columns):
        raise ValueError(
            f"The table already has a column {REASON_COLUMN}; rename or drop it before the audit."
        )
    prepared = prepare_for_audit(df, rules.heavy_words)
    rows = _flag_duplicate_keys(prepared, rules.key)
    reasons = [
        F.when(check.fails, check.rule.value + check.column_name + REASON_TERMINATOR)
        for check in _build_checks(rows.schema, rules)
    ]
    cleaned_columns = [
        _clean_column(field).alias(field.name) for field in prepared.schema
    ]
    return rows.select(*cleaned_columns, F.concat_ws("", *reasons).alias(REASON_COLUMN))


def select_clean_rows(classified: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, without the reason column."""
    return classified.filter(F.col(REASON_COLUMN) == "").drop(REASON_COLUMN)


def select_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reasons."""
    return classified.filter(F.col(REASON_COLUMN) != "")


def with_part_column(
    classified: DataFrame, column_name: str = PART_COLUMN
) -> DataFrame:
    """Add `column_name` (CLEAN or DIRTY) so both outputs can be written in one pass; clean rows get a null reason."""
    is_dirty = F.col(REASON_COLUMN) != ""
    return classified.withColumns(
        {
            column_name: F.when(is_dirty, DIRTY).otherwise(CLEAN),
            REASON_COLUMN: F.when(is_dirty, F.col(REASON_COLUMN)),
        }
    )


def compute_batch_quality(
    df: DataFrame, rules: TableRules, batch_column: str
) -> DataFrame:
    """Return each load batch's failing row count per rule, its quality index and the previous batch's index.

    Duplicate keys are detected across the whole table. Rows with a null batch form their own group.
    """
    rows = prepare_for_audit(df, rules.heavy_words)
    batch = column(batch_column)
    checks = list(_build_checks(rows.schema, rules))

    def violates(rule: Rule) -> Column:
        return reduce(
            or_, [check.fails for check in checks if check.rule is rule], F.lit(False)
        ).eqNullSafe(True)

    # Evaluate these before duplicate detection, so that any shuffle carries the flags instead of the text.
    flags = {
        "con_nulo": violates(Rule.NULO_EN_CAMPO_OBLIGATORIO),
        "corruptas": violates(Rule.CARACTER_CORRUPTO),
        "correo_invalido": violates(Rule.FORMATO_EMAIL_INVALIDO),
    }
    required_columns = {batch_column, *rules.key}
    projected = rows.withColumns(flags).select(
        *[column(name) for name in rows.columns if name in required_columns], *flags
    )
    flag_columns = ["duplicadas", *flags]
    batch_metrics = (
        _flag_duplicate_keys(projected, rules.key)
        .withColumnRenamed(_DUPLICATE_FLAG, "duplicadas")
        .groupBy(batch)
        .agg(
            F.count("*").alias("filas"),
            *[F.count_if(name).alias(name) for name in flag_columns],
            F.count_if(~reduce(or_, map(F.col, flag_columns))).alias("limpias"),
        )
        .withColumn("indice", 100.0 * F.col("limpias") / F.col("filas"))
    )
    # This window processes only one row per load batch, regardless of batch size.
    batch_window = Window.partitionBy(batch.isNull()).orderBy(batch)
    return batch_metrics.withColumn(
        "indice_anterior", F.lag("indice").over(batch_window)
    )
