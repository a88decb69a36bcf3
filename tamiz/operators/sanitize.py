"""Schema-driven sanitization of typed tables for audit and export."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tamiz.functions.names import HEAVY_COLUMN_KEYWORDS, column, name_contains
from tamiz.functions.text import strip_illegal
from tamiz.functions.times import date_as_text, timestamp_as_text

log = logging.getLogger(__name__)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def _convert_columns(
    df: DataFrame, convert: Callable[[Column], Column], *types: type[DataType]
) -> DataFrame:
    return df.withColumns(
        {name: convert(column(name)) for name in columns_of_type(df, *types)}
    )


def clean_text(df: DataFrame) -> DataFrame:
    """Remove illegal characters from every string column."""
    return _convert_columns(df, strip_illegal, StringType)


def nullify_binary_columns(df: DataFrame) -> DataFrame:
    """Replace binary columns with nulls, which also prunes them from the scan."""
    return _convert_columns(df, lambda _: F.lit(None).cast("binary"), BinaryType)


def format_temporal_columns(df: DataFrame) -> DataFrame:
    """Format dates and timestamps as strings, so that no target rejects or shifts an out-of-range year."""
    return _convert_columns(
        _convert_columns(df, date_as_text, DateType),
        timestamp_as_text,
        TimestampType,
        TimestampNTZType,
    )


def drop_heavy_columns(
    df: DataFrame, heavy_keywords: Sequence[str] = HEAVY_COLUMN_KEYWORDS
) -> DataFrame:
    """Drop columns whose names suggest long text or attachments, so they are pruned from the scan."""
    return df.drop(
        *[name for name in df.columns if name_contains(name, heavy_keywords)]
    )


def sanitize_table(df: DataFrame) -> DataFrame:
    """Nullify binary columns, format temporal columns and strip illegal characters, keeping all rows and columns."""
    if binary_columns := columns_of_type(df, BinaryType):
        log.warning("Binary columns are not transferred: %s", ", ".join(binary_columns))
    return format_temporal_columns(clean_text(nullify_binary_columns(df)))


def prepare_for_audit(
    df: DataFrame, heavy_keywords: Sequence[str] = HEAVY_COLUMN_KEYWORDS
) -> DataFrame:
    """Prepare a table for the row audit by dropping heavy columns and nullifying binary columns."""
    return nullify_binary_columns(drop_heavy_columns(df, heavy_keywords))
