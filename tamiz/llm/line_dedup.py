"""Cross-document line deduplication, backed by an LSM-style index of sorted runs of line hashes.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's dedup key is the
line with ASCII whitespace trimmed and A-Z lowercased. A key of at least `min_length` characters is owned
by the first document that contains it. The owner keeps every occurrence, and other documents drop theirs.
Rows with the same `doc_id` count as one document, and rows with a null `doc_id` are not deduplicated.

The implementation is pure Spark SQL and tolerates skew. Even a line found in a third of all documents is
pre-aggregated to one row per task before any shuffle by line, and the only other join is keyed on both
line and document.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.documents import (
    ASCII_WHITESPACE,
    ROW_KEY,
    annotate_documents,
    select_keyed_texts,
    sanitize_text,
)
from tamiz.operators.joins import union_all
from tamiz.runtime.scratch import materialize_by, step_folder
from tamiz.runtime.session import shuffle_partitions
from tamiz.sinks.commits import CommitFolder, read_existing

MIN_LENGTH = 10
# Two halves of a 128-bit hash, since a 64-bit hash would collide at a trillion lines.
_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high bigint, low bigint, doc_id bigint"


class IndexRun(NamedTuple):
    """A sorted run of the hashes added by batches `first_batch` to `last_batch`, each with its owning document."""

    path: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int


class LineIndex:
    """Index of previously seen lines, persisted in `folder` across batches, jobs and sessions.

    Each batch adds a level-0 run, and `fanout` runs at one level are compacted into one at the next,
    so a batch joins against a logarithmic number of runs. All runs are bucketed and sorted identically
    by hash, so only the batch is shuffled. Each run is committed atomically, so an interrupted job leaves
    the index intact. The index requires a single writer at a time and a constant `min_length`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        """`buckets` applies only to a new index and defaults to the number of shuffle partitions."""
        if fanout < 2:
            raise ValueError("It takes at least two runs to merge.")
        self.spark = spark
        self.min_length = min_length
        self.fanout = fanout
        self._commits = CommitFolder(spark, folder)
        runs = self.runs()
        self.buckets = runs[0].buckets if runs else buckets or shuffle_partitions(spark)

    def deduplicate(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Drop lines seen in an earlier batch or under a smaller `doc_id`; see `drop_repeated_lines` for the output.

        Batch ids must increase, as they do in `foreachBatch`. Replaying a batch is idempotent: it returns
        the same result and does not modify the index.
        """
        lines = _hash_lines(docs, self.min_length)
        return _keep_owned_lines(docs, lines, self.owners([self.add(lines, batch_id)]))

    def add(self, lines: DataFrame, batch_id: int) -> IndexRun:
        """Write the unseen hashes in `lines` as a new run, then compact any full levels."""
        history = self._history()
        active_runs = self.runs()
        if committed_runs := [
            run for run in history if (run.level, run.first_batch) == (0, batch_id)
        ]:
            return committed_runs[0]
        if active_runs and batch_id < active_runs[-1].last_batch:
            raise ValueError(
                f"Batch {batch_id} comes after batch {active_runs[-1].last_batch}."
            )
        new_hashes = (
            lines.groupBy(*_HASH_COLUMNS)
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self.buckets, *_HASH_COLUMNS)
        )
        for run in active_runs:
            new_hashes = new_hashes.join(
                self.open(run).select(*_HASH_COLUMNS).hint("merge"),
                _HASH_COLUMNS,
                "anti",
            )
        new_run = self._write(new_hashes, 0, batch_id, batch_id)
        self._compact()
        return new_run

    def runs(self) -> list[IndexRun]:
        """Return the runs not superseded by compaction, oldest first. Their hashes are disjoint."""
        active_runs = []
        for run in sorted(
            self._history(), key=lambda run: (run.first_batch, -run.level)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def owners(self, runs: Sequence[IndexRun]) -> DataFrame:
        """Return each hash in `runs` with the `doc_id` that owns it."""
        return read_existing(self.spark, [run.path for run in runs], _RUN_SCHEMA)

    def open(self, run: IndexRun) -> DataFrame:
        """Read a run as a table whose bucketing and sort order are known to Spark."""
        layout = (
            f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS"
        )
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {layout} LOCATION {{at}}",
                at=run.path,
            )
            return self.spark.table(name)

    def _history(self) -> list[IndexRun]:
        suffix_pattern = re.compile(r"-level(\d+)-batches(\d+)to(\d+)-buckets(\d+)$")
        return [
            IndexRun(path, *map(int, suffix_pattern.search(path).groups()))
            for path in self._commits.paths()
        ]

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self.fanout
        ):
            merged = union_all(self.owners([run]) for run in level_runs).repartition(
                self.buckets, *_HASH_COLUMNS
            )
            level += 1
            self._write(
                merged, level, level_runs[0].first_batch, level_runs[-1].last_batch
            )

    def _write(
        self, hashes: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> IndexRun:
        suffix = (
            f"-level{level}-batches{first_batch}to{last_batch}-buckets{self.buckets}"
        )
        with self._commits.commit(suffix=suffix) as path, self._table_name() as name:
            writer = hashes.write.bucketBy(self.buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            )
            writer.saveAsTable(name, format="parquet", path=path)
        return IndexRun(path, level, first_batch, last_batch, self.buckets)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing requires a catalog entry. The table is external, so dropping it keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex | None = None, n_batches: int = 3
) -> DataFrame:
    """Remove duplicate lines from each row's `text`, adding `n_lines` (the original count) and `n_dropped`.

    `docs` is added to `index` (a new one by default) in `n_batches` ascending `doc_id` ranges, so the
    smallest id keeps a line regardless of the batch count. The texts are read twice and shuffled once.
    Duplicate rows are preserved, and empty input gives empty output. Other columns pass through
    unless their names collide with an output column.
    """
    spark = docs.sparkSession
    index = index or LineIndex(spark, step_folder(spark), fanout=2)
    first_batch = max((run.last_batch + 1 for run in index.runs()), default=0)
    percentiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = (
        docs.agg(
            F.percentile_approx(F.col("doc_id").cast("bigint"), percentiles)
        ).first()[0]
        or []
    )
    batch_col = sum(
        ((F.col("doc_id") > bound).cast("int") for bound in upper_bounds[:-1]),
        F.lit(first_batch),
    )

    lines = materialize_by(
        _hash_lines(docs, index.min_length).withColumn("batch", batch_col), "batch"
    )
    batch_ids = range(first_batch, first_batch + len(upper_bounds))
    runs = [
        index.add(lines.filter(F.col("batch") == batch_id), batch_id)
        for batch_id in batch_ids
    ]
    return _keep_owned_lines(docs, lines, index.owners(runs))


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the `ROW_KEY`, `line_no` and hash of each line whose key has at least `min_length` characters."""
    lines = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    lines = lines.select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.char_length(stripped) == F.octet_length(stripped)
    key = F.when(is_ascii, F.lower(stripped)).otherwise(
        F.translate(stripped, ascii_uppercase, ascii_lowercase)
    )
    return (
        lines.filter(F.char_length(stripped) >= min_length)
        .withColumn("key", key)
        .select(
            *ROW_KEY,
            "line_no",
            *[F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS],
        )
    )


def _keep_owned_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    """Remove from each document the `lines` that it does not own."""
    duplicates = lines.join(owners.hint("merge"), [*_HASH_COLUMNS, "doc_id"], "anti")

    def build_columns(dropped: Column) -> dict[str, Column]:
        def rebuild_text(all_lines: Column) -> Column:
            retained_line_nos = F.array_except(
                F.sequence(F.lit(0), F.array_size(all_lines) - 1), dropped.line_nos
            )
            return F.array_join(
                F.transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
            )

        # Bind the lines to a lambda argument so the text is split once, not once per retained line.
        deduplicated_text = F.transform(F.array(_split_lines()), rebuild_text)[0]
        return {
            "text": F.when(dropped.isNull(), sanitize_text()).otherwise(
                deduplicated_text
            ),
            "n_lines": F.array_size(_split_lines()).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(dropped.line_nos), F.lit(0)).cast(
                "bigint"
            ),
        }

    return annotate_documents(
        docs,
        duplicates.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("line_nos")),
        build_columns,
    )
