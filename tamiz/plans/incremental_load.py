"""Incremental batch loading into a target table that keeps the latest version of each key."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.names import column
from tamiz.operators.row_rules import (
    TableRules,
    classify,
    select_clean_rows,
    select_rejected_rows,
)
from tamiz.runtime.scratch import materialize_by
from tamiz.sinks.keyed_table import KeyedTable
from tamiz.sources.slices import filter_by_batches

log = logging.getLogger(__name__)

# Maximum number of loads staged by a single scan of the source.
LOADS_PER_SCAN = 100
_LOAD, _PLACE = "load_number", "batch_place"


@dataclass(frozen=True)
class LoadRules:
    """Key, versioning and validation settings for an incremental load.

    The latest version is the highest by `version_order`, with nulls lowest; `payload` lists additional
    columns to keep, which also break ties. Key columns are required in addition to those in `mandatory`.
    """

    key: Sequence[str]
    batch_column: str
    version_order: Sequence[str]
    payload: Sequence[str] = ()
    mandatory: Sequence[str] = ()


class IncrementalLoad:
    """Loads each batch of `source` exactly once into the target at `output`.

    Each load commits its upserts, quarantined rows and batch ids atomically, so it can be safely
    interrupted at any point. A batch must be complete before it is loaded.
    """

    def __init__(self, source: DataFrame, rules: LoadRules, output: str):
        self._source = source
        self._rules = rules
        target_schema = self._latest_versions(
            self._accepted(self._classify(source))
        ).schema
        self._target = KeyedTable(source.sparkSession, output, target_schema, rules.key)

    def target(self) -> DataFrame:
        """Return the latest version of each key, with its count of accepted rows as `versiones`."""
        return self._target.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected rows from all loads, with their rejection reasons."""
        return self._target.commits.read_all(
            "quarantine", self._classify(self._source).schema
        )

    def loaded_batches(self) -> DataFrame:
        return self._target.commits.read_all(
            "batches", self._batches(self._source).schema
        )

    def pending_batches(self) -> DataFrame:
        """Return the source batches not yet loaded; rows with a null batch id count as one batch."""
        return self._batches(self._source).subtract(self.loaded_batches())

    def load_pending(self, batches_per_load: int = 1) -> None:
        """Load all pending batches, oldest first, with `batches_per_load` batches per commit."""
        pending = self.pending_batches().orderBy(column(self._rules.batch_column))
        self.load(
            *(batch for (batch,) in pending.collect()),
            batches_per_load=batches_per_load,
        )

    def load(self, *batches: object, batches_per_load: int | None = None) -> None:
        """Load the given batches, in a single commit by default, skipping any that are already loaded."""
        loaded_rows = filter_by_batches(
            self.loaded_batches(), self._rules.batch_column, *batches
        ).collect()
        already_loaded = {batch for (batch,) in loaded_rows}
        if pending := [
            batch for batch in dict.fromkeys(batches) if batch not in already_loaded
        ]:
            load_size = batches_per_load or len(pending)
            for scan_batches in batched(pending, load_size * LOADS_PER_SCAN):
                self._load_from_one_scan(scan_batches, load_size)

    def _load_from_one_scan(
        self, batches: Sequence[object], batches_per_load: int
    ) -> None:
        """Read and classify the rows of `batches` once, stage them partitioned by load, then commit each load."""
        batch_column = self._rules.batch_column
        # Classification cleans strings and could alter a batch id, so track each row's batch by its index in this list.
        batch_ids = F.array(
            *[
                F.lit(batch).cast(self._source.schema[batch_column].dataType)
                for batch in batches
            ]
        )
        batch_index = F.coalesce(
            F.array_position(batch_ids, column(batch_column)) - 1,
            F.lit([*batches, None].index(None)),
        ).cast("int")
        df = filter_by_batches(self._source, batch_column, *batches).withColumn(
            _PLACE, batch_index
        )
        df = materialize_by(
            self._classify(df).withColumn(
                _LOAD, F.floor(F.col(_PLACE) / batches_per_load)
            ),
            _LOAD,
        )
        for load_number, load_batches in enumerate(batched(batches, batches_per_load)):
            classified = df.filter(F.col(_LOAD) == load_number)
            versions = self._accepted(classified)
            self._target.upsert(
                self._latest_versions(
                    versions.unionByName(self._target.read(keys=versions))
                ),
                quarantine=select_rejected_rows(classified).drop(_LOAD, _PLACE),
                batches=classified.select(
                    F.get(batch_ids, F.col(_PLACE)).alias(batch_column)
                ).distinct(),
            )
            log.info("Loaded batches %s.", load_batches)

    def _batches(self, df: DataFrame) -> DataFrame:
        return df.select(column(self._rules.batch_column)).distinct()

    def _classify(self, df: DataFrame) -> DataFrame:
        return classify(
            df, TableRules(mandatory=(*self._rules.key, *self._rules.mandatory))
        )

    def _accepted(self, classified: DataFrame) -> DataFrame:
        target_columns = (
            *self._rules.key,
            *self._rules.version_order,
            *self._rules.payload,
        )
        return select_clean_rows(classified).select(
            *map(column, target_columns), F.lit(1).alias("versiones")
        )

    def _latest_versions(self, versions: DataFrame) -> DataFrame:
        """Return each key's latest version and row count; both aggregates are associative and ignore batch order."""
        key = list(map(column, self._rules.key))
        version = F.struct(
            *map(column, (*self._rules.version_order, *self._rules.payload))
        )
        latest = versions.groupBy(*key).agg(
            F.max(version).alias("_latest"), F.sum("versiones").alias("versiones")
        )
        return latest.select(*key, "_latest.*", "versiones")
