"""File system operations that the DataFrame API does not provide.

These use the Hadoop FileSystem API, so they support any path Spark can write to (local, HDFS,
object stores). This is the only module that accesses the JVM directly.
"""

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

SCHEME_AND_HOST = r"^[^/]*:(?://[^/]*)?"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path without scheme or host."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_nonempty_files(
    spark: SparkSession, pattern: str, is_wanted: Callable[[str], bool]
) -> list[str]:
    """List the absolute paths of non-empty files at or below the glob `pattern`, filtered by `is_wanted`."""
    try:
        return list(_list_files_by_depth(spark, pattern, is_wanted))
    except IllegalArgumentException:
        # Hadoop globbing fails on names that contain a colon.
        return list(filter(is_wanted, _list_files_recursively(spark, pattern)))


def _list_files_by_depth(
    spark: SparkSession, pattern: str, is_wanted: Callable[[str], bool]
) -> Iterator[str]:
    """Fetch paths from the JVM in one batch per directory level, inspecting only those that pass `is_wanted`."""
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    fs, glob_path = _resolve_path(spark, pattern)
    while statuses := fs.globStatus(glob_path):
        hadoop_paths = spark.sparkContext._gateway.new_array(
            java.lang.Object, len(statuses)
        )
        java.lang.System.arraycopy(
            hadoop.fs.FileUtil.stat2Paths(statuses), 0, hadoop_paths, 0, len(statuses)
        )
        listing = hadoop.util.StringUtils.join(
            "\0", java.util.Arrays.asList(hadoop_paths)
        )
        for index, uri in enumerate(listing.split("\0")):
            path = re.sub(SCHEME_AND_HOST, "", uri)
            if (
                is_wanted(path)
                and statuses[index].isFile()
                and statuses[index].getLen()
            ):
                yield path
        glob_path = hadoop.fs.Path(glob_path, "*")


def _list_files_recursively(spark: SparkSession, pattern: str) -> Iterator[str]:
    fs, glob_path = _resolve_path(spark, pattern)
    for match in fs.globStatus(glob_path) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            if (status := files.next()).getLen():
                yield status.getPath().toUri().getPath()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist."""
    fs, source_path = _resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}.")


class ManagedFolder:
    """A uniquely named temporary folder created in `parent`. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark can clean up unreferenced shuffle files.

    Spark detects them through garbage collection, which an idle JVM runs only every 30 minutes.
    """
    spark._jvm.System.gc()


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of `df` in bytes, without running a job.

    Sources of unknown size, such as a database table, count as larger than any limit.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
