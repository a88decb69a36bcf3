"""Read tables from a data folder, each stored as `<name>.parquet` (a single file or a folder of files)."""

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tamiz.runtime.filesystem import escape_glob

SUMMARY_SHEET_SCHEMA = (
    "tabla string, total_filas_oracle bigint, peso_estimado_mb double, filas_limpias bigint, "
    "filas_con_error bigint, columnas_totales bigint, columnas_muertas bigint, sensible string, "
    "indice_calidad string"
)
COLUMN_SHEET_SCHEMA = (
    "columna string, tipo_oracle string, tipo_oracle_pandas string, sugerencia_postgres string, "
    "sugerencia_mongodb string, cantidad_nulos bigint"
)

DECLARED_SCHEMAS = {
    "source_rows": "row_id bigint, table_name string, cells array<string>",
    "dict_tables": (
        "table_name string, owner_name string, num_rows bigint, avg_row_len bigint, last_analyzed timestamp_ntz"
    ),
    "dict_columns": (
        "table_name string, owner_name string, column_id int, column_name string, data_type string, "
        "data_length int, data_precision int, data_scale int, nullable string"
    ),
    "dict_constraints": (
        "constraint_name string, owner_name string, table_name string, constraint_type string, "
        "r_owner string, r_constraint_name string"
    ),
    "dict_constraint_columns": "constraint_name string, owner_name string, column_name string, col_position int",
    "table_lists": "line_id bigint, list_name string, line_text string",
    "catalog_entries": (
        "entry_id bigint, catalog_name string, tabla string, descripcion string, destino_sugerido string, "
        "sensible boolean, not_null array<string>"
    ),
    "run_log": "log_file string, line_no bigint, line_text string",
    "inventory_files": (
        "file_name string, folder string, modified_at timestamp_ntz, "
        f"analisis_tecnico struct<{SUMMARY_SHEET_SCHEMA}>, detalle_columnas array<struct<{COLUMN_SHEET_SCHEMA}>>"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its schema from `DECLARED_SCHEMAS`, or infer the schema if none is declared."""
    path = escape_glob(table_path(folder, name))
    if name not in DECLARED_SCHEMAS:
        return spark.read.parquet(path)
    schema = StructType.fromDDL(DECLARED_SCHEMAS[name])
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_files(spark: SparkSession, files: Sequence[str], name: str) -> DataFrame:
    """Read specific files of a table in `DECLARED_SCHEMAS`, given as URIs from `DataFrame.inputFiles`."""
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
        *[escape_glob(unquote(file)) for file in files]
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | None = None,
    bytes_per_batch: int = 64 * 1024**3,
) -> DataFrame:
    """Read a table's files as a stream, splitting any backlog into micro-batches of bounded size.

    `schema` is required for tables that are not in `DECLARED_SCHEMAS`.
    """
    # The file source requires a folder unless it is given a glob pattern, which can also match a single file.
    pattern = (
        escape_glob(table_path(folder, name)).removesuffix("parquet") + "{parquet}"
    )
    reader = spark.readStream.schema(schema or DECLARED_SCHEMAS[name])
    # The default maxFileAge would skip late-arriving files dated over a week before the newest file.
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    ).parquet(pattern)


def local_table(
    spark: SparkSession,
    records: Sequence[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, using a literal to avoid starting a Python worker."""
    array_type = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    rows = F.from_json(F.lit(json.dumps(records)), array_type)
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .where(F.lit(bool(records)))
    )
