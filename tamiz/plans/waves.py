"""Split a large job into waves (batches of bounded size), so an interruption loses at most one wave."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.ordering import running_total, with_range
from tamiz.runtime.scratch import materialize, materialize_by

# Limits the work lost to an interruption: about 100 GB of typical rows.
ROWS_PER_WAVE = 1_000_000_000
_WAVE_COLUMN = "wave"


class Waves:
    """Range-partition `total_rows` rows by `key` into waves of about `rows_per_wave` rows.

    `units` lists the groups that must not be split, such as tables or pages, each with its first
    key and row count (`filas`).
    """

    def __init__(
        self, units: DataFrame, key: Column, total_rows: int, rows_per_wave: int
    ):
        if rows_per_wave < 1:
            raise ValueError("A wave needs at least one row.")
        self._key, self._cuts = key, []
        if total_rows > rows_per_wave:
            row_counts = materialize(
                units.groupBy(key.alias("key")).agg(F.max("filas").alias("filas"))
            )
            cumulative_counts = running_total(
                row_counts, [], ["key"], F.col("filas"), "up_to"
            )
            wave_id = F.floor((F.col("up_to") - F.col("filas")) / rows_per_wave)
            lower_bounds = cumulative_counts.groupBy(wave_id).agg(
                F.min("key").alias("key")
            )
            self._cuts = json.loads(
                lower_bounds.agg(
                    F.to_json(F.sort_array(F.collect_list("key")))
                ).first()[0]
            )[1:]

    def filtered(self, rows: DataFrame) -> list[DataFrame]:
        """Return one filtered DataFrame per wave; each performs a full scan of `rows`."""
        return self._shares(with_range(rows, self._key, self._cuts, _WAVE_COLUMN))

    def staged(self, rows: DataFrame) -> list[DataFrame]:
        """Return the same splits as `filtered`, scanning `rows` only once by staging them partitioned by wave."""
        if not self._cuts:
            return [rows]
        return self._shares(
            materialize_by(
                with_range(rows, self._key, self._cuts, _WAVE_COLUMN), _WAVE_COLUMN
            )
        )

    def _shares(self, rows_with_wave: DataFrame) -> list[DataFrame]:
        return [
            rows_with_wave.filter(F.col(_WAVE_COLUMN) == wave_id).drop(_WAVE_COLUMN)
            for wave_id in range(len(self._cuts) + 1)
        ]
