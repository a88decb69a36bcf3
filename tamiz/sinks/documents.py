"""Export rows as JSON documents that can be read by collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.runtime.filesystem import escape_glob
from tamiz.sinks.shards import latest_export, new_export

DOCUMENT_SCHEMA = (
    "_id bigint, coleccion string, documento map<string,string>, shard int"
)


def export_documents(fields_df: DataFrame, output: str) -> None:
    """Write the result of `prepare_document_fields` as JSON Lines, superseding any previous export in `output`."""
    documents_df = fields_df.select(
        F.col("row_id").alias("_id"),
        "coleccion",
        F.map_from_arrays("campos", "valores").alias("documento"),
    )
    with new_export(fields_df.sparkSession, output) as export:
        export.writer(documents_df, "coleccion", "_id").json(export.path)


def read_documents(
    spark: SparkSession, output: str, collection: str | None = None
) -> DataFrame:
    """Read `_id`, `coleccion` and `documento` from the latest export. Filtering by `collection` scans only its shard."""
    export = latest_export(spark, output)
    return export.only(
        spark.read.json(escape_glob(export.path), DOCUMENT_SCHEMA, mode="FAILFAST"),
        "coleccion",
        collection,
    )
