"""Compute checksums for text files of any size.

Partial SHA-256 digests cannot be combined, and Spark's built-in function needs the whole file in one row.
Each file is therefore streamed through a single task, which holds one batch of lines in memory at a time.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.runtime.filesystem import escape_glob
from tamiz.runtime.scratch import materialize
from tamiz.runtime.session import FILE_SETTINGS_LOCK, overriding

# Prevent Spark from splitting a file or packing several files into one partition.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path`, `sha256` and `modified` time of each non-hidden, non-empty file under `folder`.

    The checksum is null if the lines read do not cover the whole file, as when Spark strips a byte order mark.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values.to_numpy(False) for values in batch.columns))
        )
        for (path, size, modified), file_rows in groupby(rows, itemgetter(0, 1, 2)):
            digest = hashlib.sha256()
            remaining_bytes = int(size)
            for *_, line in file_rows:
                # The last line may have no trailing newline.
                data = (line + b"\n")[:remaining_bytes]
                digest.update(data)
                remaining_bytes -= len(data)
            checksum = pa.array(
                [None if remaining_bytes else digest.hexdigest()], pa.string()
            )
            yield pa.record_batch(
                {"path": [path], "sha256": checksum, "modified": [modified]}
            )

    lines_df = spark.read.text(
        escape_glob(folder), lineSep="\n", recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
        F.col("value").cast("binary"),
    )
    checksums_df = lines_df.mapInArrow(
        hash_files, "path string, sha256 string, modified bigint"
    )
    with FILE_SETTINGS_LOCK, overriding(spark, _ONE_TASK_PER_FILE | _SMALL_BATCHES):
        return materialize(
            checksums_df.withColumn("modified", F.timestamp_micros("modified"))
        )
