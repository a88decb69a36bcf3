"""Ingest a folder of raw run logs into a table."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.logs import parse_lines
from tamiz.runtime.scratch import write_and_read
from tamiz.sinks.commits import CommitFolder
from tamiz.sources.tables import table_path
from tamiz.sources.text_files import read_logs


def ingest_logs(spark: SparkSession, log_folder: str, output: str) -> DataFrame:
    """Commit the log files under `log_folder` to `output` and return their parsed lines.

    The commit contains `run_log`, the numbered raw lines read by the other log jobs, and
    `parsed_log`, the lines parsed into timestamp, level, message and current table.
    """
    with CommitFolder(spark, output).commit() as path:
        lines = write_and_read(
            read_logs(spark, log_folder), table_path(path, "run_log")
        )
        return write_and_read(parse_lines(lines), table_path(path, "parsed_log"))
