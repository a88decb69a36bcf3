"""Helpers for quoting column names and classifying audited columns by name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that identify long free-text or attachment columns, which the row-level audit skips.
HEAVY_COLUMN_KEYWORDS = (
    "DESCRIPCION",
    "COMENTARIO",
    "OBSERVACION",
    "XML",
    "DATA",
    "IMG",
    "FILE",
)
# Keywords that identify email address columns.
EMAIL_COLUMN_KEYWORDS = ("EMAIL", "CORREO")


def quote_identifier(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return F.col(quote_identifier(name))


def name_contains(name: str, keywords: Sequence[str]) -> bool:
    """Check whether a DataFrame column name contains any of the uppercase `keywords`."""
    return any(keyword in name.upper() for keyword in keywords)


def find_first_keyword(name: Column, keywords: Sequence[str]) -> Column:
    """Return the first of the uppercase `keywords` found in a data dictionary column name, or null."""
    upper_name = F.upper(name)
    return F.coalesce(
        *[F.when(upper_name.contains(keyword), keyword) for keyword in keywords]
    )


def is_heavy_name(name: Column) -> Column:
    return F.upper(name).rlike("|".join(HEAVY_COLUMN_KEYWORDS))


def is_email_name(name: Column) -> Column:
    return F.upper(name).rlike("|".join(EMAIL_COLUMN_KEYWORDS))
