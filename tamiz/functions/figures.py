"""Metrics and status labels for inventory reports: size tiers, percentages and flags."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MEGABYTE = 1024 * 1024
DEAD_COLUMN = "MUERTA (BORRAR)"
ACTIVE_COLUMN = "ACTIVA"


@dataclass(frozen=True)
class SizeTiers:
    """Row count thresholds for classifying a table as small or as too large for a row-level audit."""

    few_below: int = 100
    massive_above: int = 1_000_000

    def of(self, row_count: Column) -> Column:
        """Return the size tier (VACIA, POCOS, NORMAL or MASIVA), or null if the row count is null."""
        return F.when(row_count > self.massive_above, "MASIVA").otherwise(
            self.without_limit(row_count)
        )

    def without_limit(self, row_count: Column) -> Column:
        """Return the size tier for runs with no table size limit: VACIA, POCOS or NORMAL."""
        return (
            F.when(row_count <= 0, "VACIA")
            .when(row_count < self.few_below, "POCOS")
            .when(row_count.isNotNull(), "NORMAL")
        )


DEFAULT_TIERS = SizeTiers()


def format_percent(count: Column, total: Column) -> Column:
    """Format `count / total` as a percentage such as `12.35%`, or return null when `total` is zero.

    `format_number` rounds half-even on the double's exact value, so 1 of 800 is `0.12%`, whereas
    `format_string` would print `0.13%`. Dividing before multiplying matters for the same reason.
    """
    return F.when(
        total > 0, F.concat(F.format_number(count / total * 100, 2), F.lit("%"))
    )


def bytes_to_megabytes(size_in_bytes: Column) -> Column:
    return size_in_bytes / BYTES_PER_MEGABYTE


def estimate_size_mb(average_row_length: Column, row_count: Column) -> Column:
    """Estimate a table's size in MB from its average row length. Returns zero if either input is null."""
    return F.coalesce(
        bytes_to_megabytes(average_row_length.cast("double") * row_count), F.lit(0.0)
    )


def classify_column_state(null_count: Column, row_count: Column) -> Column:
    """Classify a column as dead if all its values are null, otherwise as active."""
    return F.when(null_count == row_count, DEAD_COLUMN).otherwise(ACTIVE_COLUMN)


def format_flag(flag: Column) -> Column:
    """Format a boolean as SI if true, or NO if false or null."""
    return F.when(flag, "SI").otherwise("NO")


def or_zero(name: str) -> Column:
    """Return the count column `name` with nulls, such as those from an outer join, replaced by zero."""
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
