"""Extract every table in numbered pages, so an interrupted extraction can be resumed."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tamiz.operators.ordering import number_rows
from tamiz.plans.waves import ROWS_PER_WAVE, Waves
from tamiz.runtime.scratch import write_and_read
from tamiz.sinks.commits import CommitFolder, read_existing

_PAGE_KEY = ["tabla", "pagina"]
_ROWS_SCHEMA = "row_id bigint, tabla string, cells array<string>, pagina bigint"
_INDEX_SCHEMA = "tabla string, pagina bigint, filas bigint, primer_row_id bigint, ultimo_row_id bigint, archivos array<string>"


class PagedExtract:
    """Paginated extract of an immutable set of landed rows, with an index mapping each page to its files."""

    def __init__(self, spark: SparkSession, output: str, page_size: int = 1000):
        self._commits = CommitFolder(spark, f"{output}/paginas_de_{page_size}")
        self._page_size = int(page_size)

    def index(self) -> DataFrame:
        """Return one row per written page, with its row count, first and last `row_id`, and files."""
        return self._commits.read_all("INDICE", _INDEX_SCHEMA)

    def read_page(self, table: str, page: int) -> DataFrame:
        """Read one page, scanning only the files that contain it."""
        page_filter = (F.col("tabla") == table) & (F.col("pagina") == page)
        entry = self.index().filter(page_filter).first()
        paths = (
            [f"{self._commits.root}/{name}" for name in entry.archivos] if entry else []
        )
        return read_existing(self._commits.spark, paths, _ROWS_SCHEMA).filter(
            page_filter
        )

    def extract(self, rows: DataFrame, rows_per_wave: int = ROWS_PER_WAVE) -> None:
        """Write the remaining pages of `rows`, committing every `rows_per_wave` rows.

        Waves end on page boundaries, possibly mid-table. They are ordered by table and `row_id`,
        so extraction resumes after the last written row.
        """
        last_page = _last_page(self.index()) if self._commits.paths() else None
        if last_page:
            is_later_in_table = (F.col("tabla") == last_page.tabla) & (
                F.col("row_id") > last_page.ultimo_row_id
            )
            rows = rows.filter(is_later_in_table | (F.col("tabla") > last_page.tabla))
        for wave in self._waves(rows, rows_per_wave):
            last_page = self._write(self._paginate(wave, last_page))

    def _waves(self, rows: DataFrame, rows_per_wave: int) -> list[DataFrame]:
        total_rows = rows.count()
        if total_rows <= rows_per_wave:
            return [rows] if total_rows else []
        pages = self._paginate(rows, None).groupBy(*_PAGE_KEY)
        page_starts = pages.agg(
            F.min("row_id").alias("row_id"), F.count("*").alias("filas")
        )
        return Waves(
            page_starts, F.struct("tabla", "row_id"), total_rows, rows_per_wave
        ).staged(rows)

    def _paginate(self, rows: DataFrame, last_page: Row | None) -> DataFrame:
        """Add the page number (`pagina`) to rows that start immediately after `last_page`."""
        page_number = F.expr(f"(place - 1) div {self._page_size} + 1")
        if last_page:
            page_number += F.when(
                F.col("tabla") == last_page.tabla, last_page.pagina
            ).otherwise(0)
        numbered = number_rows(rows, ["tabla"], ["row_id"], "place")
        return numbered.select("row_id", "tabla", "cells", page_number.alias("pagina"))

    def _write(self, pages: DataFrame) -> Row:
        """Commit `pages` with their index and return the last page's index entry."""
        with self._commits.commit() as path:
            index = (
                write_and_read(pages, f"{path}/FILAS")
                .groupBy(*_PAGE_KEY)
                .agg(
                    F.count("*").alias("filas"),
                    F.min("row_id").alias("primer_row_id"),
                    F.max("row_id").alias("ultimo_row_id"),
                    F.collect_set(
                        F.substring_index("_metadata.file_path", "/", -3)
                    ).alias("archivos"),
                )
            )
            return _last_page(write_and_read(index, f"{path}/INDICE"))


def _last_page(index: DataFrame) -> Row | None:
    return (
        index.select(*_PAGE_KEY, "ultimo_row_id")
        .orderBy(*map(F.desc, _PAGE_KEY))
        .first()
    )
