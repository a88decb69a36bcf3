"""Explode landed rows into cells to compute statistics for all columns of all tables in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import LookupTable, lookup_join

COLUMN_KEY = ["tabla", "column_id"]
# Size of the bitmap filter in 64-bit words, regardless of how many keys it contains.
_FILTER_WORDS = 2**19


def cell_at(column_id: Column) -> Column:
    """Return a landed row's value at `column_id`, or null if the row is too short or the column is unknown."""
    return F.get("cells", column_id - 1)


def collect_in_column_order(*fields: str | Column) -> Column:
    """Collect `column_id` and `fields` into a sorted array with one struct per table column."""
    return F.sort_array(F.collect_list(F.struct("column_id", *fields)))


def count_rows_per_table(rows: DataFrame, name: str = "filas") -> DataFrame:
    """Count the rows of each non-empty table without reading its cells."""
    return rows.groupBy("tabla").agg(F.count("*").alias(name))


def with_row_count(
    tables: DataFrame, rows: DataFrame, name: str = "filas"
) -> DataFrame:
    """Add each table's row count, using zero for empty tables."""
    return tables.join(count_rows_per_table(rows, name), "tabla", "left").fillna(
        0, [name]
    )


def prefilter_rows(
    rows: DataFrame, tables: DataFrame, on: Sequence[str] = ("tabla",)
) -> DataFrame:
    """Prefilter `rows` to `tables` without shuffling them. Join to `tables` downstream to drop false positives.

    Table names are broadcast as a hash bitmap, so the query plan is the same for any number of tables.
    The false positive rate is about 3% for a million names. Pass `COLUMN_KEY` as `on` to filter
    cells by column instead.
    """
    word_index = F.shiftrightunsigned(F.xxhash64(*on), 6) % _FILTER_WORDS
    mask = F.expr(f"shiftleft(1L, int(xxhash64({', '.join(on)}) & 63))")
    bitmap = tables.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "semi",
    )


def explode_non_null_cells(rows: DataFrame) -> DataFrame:
    """Return `row_id`, `tabla`, `column_id` and `value` for every non-null cell.

    This needs no data dictionary join, so rows are never shuffled. Aggregate first, then join the result.
    """
    cells = rows.select(
        "row_id", "tabla", F.posexplode("cells").alias("place", "value")
    )
    return cells.filter(F.col("value").isNotNull()).select(
        "row_id", "tabla", (F.col("place") + 1).alias("column_id"), "value"
    )


def prefilter_cells(
    rows: DataFrame, columns: DataFrame, by_value: bool = False
) -> DataFrame:
    """Return a superset of the non-null cells in `columns` without shuffling the rows.

    Join the aggregated result to `columns` to drop any extra columns. Their cells are skipped if the
    column list can be broadcast. Otherwise, aggregating them is cheaper than a shuffle join of every
    row to the list. Callers that group by value would shuffle all the extra values, so `by_value`
    applies the `prefilter_rows` bitmap to drop nearly all of them.
    """
    lookup = LookupTable(_collect_columns_per_table(columns))
    if lookup.can_broadcast:
        return _extract_cells(rows, lookup)
    cells = explode_non_null_cells(rows)
    return (
        prefilter_rows(
            cells, lookup.rows.select("tabla", F.inline("wanted")), COLUMN_KEY
        )
        if by_value
        else cells
    )


def select_non_null_cells(
    rows: DataFrame, columns: DataFrame, *attributes: str
) -> DataFrame:
    """Return only the non-null cells in `columns`, each with the given column `attributes`."""
    return _extract_cells(rows, _collect_columns_per_table(columns, *attributes))


def _collect_columns_per_table(columns: DataFrame, *attributes: str) -> DataFrame:
    return columns.groupBy("tabla").agg(
        collect_in_column_order(*attributes).alias("wanted")
    )


def _extract_cells(
    rows: DataFrame, columns_per_table: DataFrame | LookupTable
) -> DataFrame:
    cells = lookup_join(rows, columns_per_table, ["tabla"]).select(
        "row_id", "tabla", "cells", F.inline("wanted")
    )
    return (
        cells.withColumn("value", cell_at(F.col("column_id")))
        .drop("cells")
        .filter(F.col("value").isNotNull())
    )


def with_column_names(
    statistics: DataFrame, columns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return `tabla`, `column_id` and `columna` followed by per-column `statistics`; "left" keeps all `columns`."""
    return columns.select(*COLUMN_KEY, "columna").join(statistics, COLUMN_KEY, how)
