"""Read a subset of a large table. Filters compare the stored column directly to allow predicate pushdown."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.names import column


def filter_by_time_range(
    df: DataFrame, time_column: str, start: date, end: date
) -> DataFrame:
    """Return rows from `start` (inclusive) to `end` (exclusive), so that adjacent ranges never overlap."""
    time_type = df.schema[time_column].dataType
    lower, upper = (F.lit(bound.isoformat()).cast(time_type) for bound in (start, end))
    return df.filter((column(time_column) >= lower) & (column(time_column) < upper))


def filter_by_batches(
    df: DataFrame, batch_column: str, *batch_ids: object
) -> DataFrame:
    """Return rows in the given load batches. `None` matches rows with a null batch ID."""
    in_batches = column(batch_column).isin(
        [batch_id for batch_id in batch_ids if batch_id is not None]
    )
    return df.filter(
        in_batches | column(batch_column).isNull() if None in batch_ids else in_batches
    )
