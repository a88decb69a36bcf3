"""Export a table as numbered CSV files with a manifest, and read such exports back."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from tamiz.functions.literals import array_literal
from tamiz.operators.sanitize import clean_text, columns_of_type
from tamiz.runtime.filesystem import escape_glob
from tamiz.runtime.scratch import materialize
from tamiz.runtime.session import shuffle_partitions
from tamiz.sinks.commits import CommitFolder
from tamiz.sources.checksums import file_checksums

MANIFEST_SCHEMA = "fragmento bigint, archivo string, filas bigint, columnas int, sha256 string, escrito_en timestamp_ntz"
_CHUNK_COLUMN = "fragmento"
_ROWS_PER_PARTITION_ID = 2**33
# A null marker that never occurs in sanitized text. Readers need it to distinguish "" from null.
_NULL_SENTINEL = "\N{REPLACEMENT CHARACTER}"


class ExportMismatch(Exception):
    """Raised when the files of an export do not match its manifest."""


def csv_options(separator: str) -> dict[str, str | bool]:
    """Return CSV options for a lossless round trip: no trimming, doubled quotes and microsecond precision."""
    return {
        "sep": separator,
        "header": True,
        "encoding": "UTF-8",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }


@dataclass(frozen=True)
class CsvExport:
    """A CSV export with data in `datos/fragmento=<n>/*.csv` and one JSON line per file in `manifiesto`."""

    spark: SparkSession
    path: str
    schema: StructType
    separator: str

    @classmethod
    def latest(
        cls, spark: SparkSession, output: str, schema: StructType, separator: str = ","
    ) -> "CsvExport":
        """Return the latest export in `output`, to be read with the given schema."""
        return cls(spark, CommitFolder(spark, output).latest(), schema, separator)

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).json(
            escape_glob(f"{self.path}/manifiesto")
        )

    def rows(self) -> DataFrame:
        """Read the exported rows with their schema, failing on malformed records."""
        reader = self.spark.read.options(
            **csv_options(self.separator), nullValue=_NULL_SENTINEL, multiLine=True
        )
        return reader.csv(
            escape_glob(f"{self.path}/datos"),
            self.schema,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )

    def describe_files(self) -> DataFrame:
        """Build a manifest from the current files. Each file is streamed through a task, so there is no size limit."""

        def get_relative_path(path_column: str) -> Column:
            return F.substring_index(path_column, "/", -2).alias("archivo")

        checksums = file_checksums(self.spark, f"{self.path}/datos").select(
            get_relative_path("path"), "sha256", "modified"
        )
        row_counts = (
            self.rows().groupBy(get_relative_path("_metadata.file_path")).count()
        )
        return checksums.join(row_counts, "archivo", "left").select(
            F.regexp_extract("archivo", f"{_CHUNK_COLUMN}=([0-9]+)/", 1)
            .try_cast("bigint")
            .alias("fragmento"),
            "archivo",
            F.coalesce("count", F.lit(0)).alias("filas"),
            F.lit(len(self.schema)).alias("columnas"),
            "sha256",
            F.col("modified").cast("timestamp_ntz").alias("escrito_en"),
        )

    def verify(self) -> None:
        """Raise `ExportMismatch` if a file is missing, unlisted, or differs in checksum or row count."""
        file_stats = F.struct("sha256", "filas")
        expected_df = self.manifest().select("archivo", file_stats.alias("listed"))
        actual_df = (
            self.describe_files()
            .fillna("unknown", "sha256")
            .select("archivo", file_stats.alias("found"))
        )
        mismatches = expected_df.join(actual_df, "archivo", "full").filter(
            ~F.col("listed").eqNullSafe(F.col("found"))
        )
        count, example = mismatches.agg(F.count("*"), F.min("archivo")).first()
        if count:
            raise ExportMismatch(
                f"{count} file(s) in {self.path} differ from the manifest, such as {example}."
            )


def export_csv(
    df: DataFrame, output: str, separator: str = ",", rows_per_file: int = 500_000
) -> CsvExport:
    """Sanitize text and write `df` as CSV files of exactly `rows_per_file` rows, plus one for any remainder.

    Null is written as an empty field and an empty string as `""`. Single-column tables use U+FFFD
    for null instead, because readers skip empty lines.
    """
    if unsupported_columns := columns_of_type(
        df, BinaryType, ArrayType, MapType, StructType
    ):
        raise ValueError(
            f"CSV cannot hold these columns; drop or encode them first: {', '.join(unsupported_columns)}"
        )
    if _CHUNK_COLUMN in map(str.lower, df.columns):
        raise ValueError(
            f"The column name {_CHUNK_COLUMN} is reserved for the number of the file."
        )
    spark = df.sparkSession
    chunked_df = _with_chunk_number(clean_text(df), rows_per_file).repartition(
        shuffle_partitions(spark), _CHUNK_COLUMN
    )
    options = {
        **csv_options(separator),
        "nullValue": _NULL_SENTINEL if len(df.columns) == 1 else "",
    }
    with CommitFolder(spark, output).commit() as path:
        chunked_df.write.options(**options, maxRecordsPerFile=0).partitionBy(
            _CHUNK_COLUMN
        ).csv(f"{path}/datos")
        export = CsvExport(spark, path, df.schema, separator)
        export.describe_files().write.json(f"{path}/manifiesto")
    return export


def _with_chunk_number(df: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Assign chunk numbers without sorting. Materializing first keeps the numbers stable across retries."""
    materialized_df = materialize(
        df.withColumns(
            {
                "_split": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID,
            }
        )
    )
    # Collects only one row count per partition of the write above.
    row_counts = dict(materialized_df.groupBy("_split").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    indexed_df = materialized_df.withColumn(
        "_place", F.col("_place") + array_literal(offsets, "bigint")[F.col("_split")]
    )
    return indexed_df.withColumn(
        _CHUNK_COLUMN, F.expr(f"_place div {int(rows_per_chunk)} + 1")
    ).drop("_split", "_place")
