"""Access the landed rows and data dictionary of one schema owner in the source database."""

import copy
from collections.abc import Callable, Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.sinks.commits import CommitFolder, read_existing
from tamiz.sources.tables import read_files, read_table

LANDING_LOG_FOLDER = "EXTRACCIONES"
# `nulos` holds null counts by `column_id` for tables that were only counted at the source, not extracted.
LANDING_LOG_SCHEMA = (
    "tabla string, estado string, filas_origen bigint, columnas bigint, columnas_omitidas bigint, error string, "
    "nulos array<bigint>, filas_extraidas bigint"
)
REPORT_COLUMN_NAMES = {"table_name": "tabla", "column_name": "columna"}


class SourceSchema:
    """Lazily loaded rows and data dictionary of the audited schema owner.

    Rows from all tables share one DataFrame, so a job over thousands of tables with different schemas
    is a single Spark plan. `table_name` and `column_name` are renamed to `tabla` and `columna` to
    match the reports. `loader` takes a table name from `tables.DECLARED_SCHEMAS` and returns its DataFrame.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        owner: str,
        landing_commits: CommitFolder | None = None,
    ):
        self._load = loader
        self._landings = landing_commits
        self.owner = owner

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, owner: str
    ) -> "SourceSchema":
        return cls(
            partial(read_table, spark, folder),
            owner,
            CommitFolder(spark, f"{folder}/{LANDING_LOG_FOLDER}"),
        )

    def without_files(self, excluded_files: Collection[str]) -> "SourceSchema":
        """Return a copy of this source without the rows from `excluded_files`."""
        source = copy.copy(self)
        files = [file for file in self.rows.inputFiles() if file not in excluded_files]
        source.rows = read_files(
            self.rows.sparkSession, files, "source_rows"
        ).withColumnsRenamed(REPORT_COLUMN_NAMES)
        return source

    @cached_property
    def landing_log(self) -> DataFrame | None:
        """The per-table log of the latest landing run, or None if the data was ingested another way."""
        paths = self._landings.paths() if self._landings else []
        return (
            read_existing(
                self._landings.spark, [f"{paths[-1]}/parquet"], LANDING_LOG_SCHEMA
            )
            if paths
            else None
        )

    def _owned(self, name: str) -> DataFrame:
        return (
            self._load(name)
            .filter(F.col("owner_name") == self.owner)
            .withColumnsRenamed(REPORT_COLUMN_NAMES)
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Source rows with `row_id`, `tabla` and `cells`, where cell i is the string value of `column_id` i."""
        return self._load("source_rows").withColumnsRenamed(REPORT_COLUMN_NAMES)

    @cached_property
    def tables(self) -> DataFrame:
        return self._owned("dict_tables")

    @cached_property
    def columns(self) -> DataFrame:
        return self._owned("dict_columns")

    @cached_property
    def constraints(self) -> DataFrame:
        return self._owned("dict_constraints")

    @cached_property
    def constraint_columns(self) -> DataFrame:
        return self._owned("dict_constraint_columns")
