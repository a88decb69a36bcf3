"""Load files for the relational target, and a quarantine for the rows it would reject.

A load file has one JSON line per row, with its table, `row_id` and `valores` in column order. JSON distinguishes
null from an empty string, preserves every character, and can be parsed with PostgreSQL's JSON functions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.runtime.filesystem import escape_glob
from tamiz.runtime.threads import run_concurrently
from tamiz.sinks.shards import latest_export, new_export

_LOADABLE_SCHEMA = "row_id bigint, tabla string, valores array<string>, shard int"
_QUARANTINE_SCHEMA = "row_id bigint, tabla string, motivo string, columna string, cells array<string>, shard int"


def export_load_files(df: DataFrame, output: str) -> None:
    """Split the materialized `prepare_relational_rows` result into load files and quarantine, superseding prior exports."""
    spark = df.sparkSession
    is_rejected = F.col("motivo").isNotNull()
    valid_df = df.filter(~is_rejected).select(
        "row_id", "tabla", F.col("cells").alias("valores")
    )
    with new_export(spark, output) as export:
        run_concurrently(
            spark,
            lambda: export.writer(valid_df, "tabla", "row_id").json(
                f"{export.path}/CARGA"
            ),
            lambda: export.writer(df.filter(is_rejected), "tabla", "row_id").parquet(
                f"{export.path}/CUARENTENA"
            ),
        )


def read_load_files(
    spark: SparkSession, output: str, table: str | None = None
) -> DataFrame:
    """Read the loadable rows from the latest export. Filtering by `table` scans only its shard."""
    export = latest_export(spark, output)
    df = spark.read.json(
        escape_glob(f"{export.path}/CARGA"), _LOADABLE_SCHEMA, mode="FAILFAST"
    )
    return export.only(df, "tabla", table)


def read_quarantine(
    spark: SparkSession, output: str, table: str | None = None
) -> DataFrame:
    """Read the latest export's rejected rows, with their reason (`motivo`), failing `columna` and sanitized `cells`."""
    export = latest_export(spark, output)
    return export.only(
        spark.read.schema(_QUARANTINE_SCHEMA).parquet(
            escape_glob(f"{export.path}/CUARENTENA")
        ),
        "tabla",
        table,
    )
