"""Read text files as numbered lines, splitting large files across tasks."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.functions.text import regexp_extract_or_null
from tamiz.operators.joins import lookup_join
from tamiz.runtime.filesystem import SCHEME_AND_HOST, absolute_path, list_nonempty_files
from tamiz.runtime.scratch import materialize
from tamiz.runtime.session import FILE_SETTINGS_LOCK, overriding, shuffle_partitions

log = logging.getLogger(__name__)

# File and directory names that Spark's readers skip.
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.|_[^/=]*(?:/|$))|\._COPYING_$")
# Spark's default open cost of 4 MB per file would limit each task to 32 small log files.
_OPEN_COST = "128k"


def read_lines(spark: SparkSession, path: str, **file_columns: Column) -> DataFrame:
    """Read a file, or a directory recursively, as `file_path`, `line_no` (1-based) and `line_text`.

    Empty lines are counted, and invalid UTF-8 bytes become U+FFFD. To avoid sorting, lines are numbered
    within each file split and then offset by the line count of the preceding splits. They are materialized
    between the two steps: a second scan could split the files differently if executors were added or removed.
    `file_columns` are expressions over `file_path`, evaluated once per split rather than once per line.
    """
    with FILE_SETTINGS_LOCK, overriding(spark, _small_file_settings(spark)):
        lines = materialize(
            spark.read.text(path, recursiveFileLookup=True).select(
                "_metadata.file_path",
                "_metadata.file_block_start",
                F.monotonically_increasing_id().alias("arrival"),
                F.make_valid_utf8("value").alias("line_text"),
            )
        )
    split_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("arrival").alias("last_arrival"))
        .select(*split_keys, (cumulative_lines - F.col("last_arrival")).alias("shift"))
        .withColumns(file_columns)
    )
    return lookup_join(lines, offsets, split_keys).select(
        "file_path",
        (F.col("arrival") + F.col("shift")).alias("line_no"),
        "line_text",
        *file_columns
    )


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack many directories and small files into each task, omitting any already set."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        ),
        "spark.sql.files.openCostInBytes": _OPEN_COST,
    }
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _glob_base_path(spark: SparkSession, path: str) -> str:
    """Return the absolute `path` up to the first segment that contains a glob pattern."""
    return re.sub(r"/[^/]*[*?\[{].*", "", absolute_path(spark, path)).rstrip("/")


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List non-empty files under `path` that Spark skips because a path segment starts with a dot or underscore."""
    root = _glob_base_path(spark, path)

    def strip_root(file: str) -> str:
        return file.removeprefix(root) or file[file.rindex("/") :]

    hidden = list_nonempty_files(
        spark, path, lambda file: bool(_HIDDEN_PATH_PATTERN.search(strip_root(file)))
    )
    return sorted(strip_root(file)[1:] for file in hidden)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as a `run_log` table with `log_file`, `line_no` and `line_text`.

    `log_file` is the path relative to `path`, or the partition value for a file directly inside a
    `log_file=<name>` directory. Logs a warning for each file returned by `list_hidden_files`.
    """
    for name in list_hidden_files(spark, path):
        log.warning(
            "The log %s is not read, because its name marks it as hidden.", name
        )
    segments = F.split(
        _unescape(F.regexp_replace("file_path", SCHEME_AND_HOST, "")), "/"
    )
    relative_start = F.least(
        F.lit(_glob_base_path(spark, path).count("/") + 2), F.array_size(segments)
    )
    rel_path = F.array_join(
        F.slice(segments, relative_start, F.array_size(segments)), "/"
    )
    log_file = F.coalesce(
        _unescape(regexp_extract_or_null(rel_path, r"\Alog_file=([^/]+)/[^/]+\z")),
        rel_path,
    )
    return read_lines(spark, path, log_file=log_file).select(
        "log_file", "line_no", "line_text"
    )


def read_table_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read a text file as the `table_lists` rows for `list_name`."""
    return read_lines(spark, path).select(
        F.col("line_no").alias("line_id"),
        F.lit(list_name).alias("list_name"),
        "line_text",
    )
