"""Table sizes: measured from the data, estimated from dictionary statistics, and aggregated by destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.figures import (
    DEFAULT_TIERS,
    SizeTiers,
    bytes_to_megabytes,
    estimate_size_mb,
    or_zero,
    format_flag,
)
from tamiz.operators.catalog import MASSIVE, NORMAL, select_preferred_entries
from tamiz.operators.cells import with_row_count
from tamiz.sources.schema import SourceSchema


def compute_table_sizes(
    schema: SourceSchema, tiers: SizeTiers = DEFAULT_TIERS
) -> DataFrame:
    """Compute the row count, size tier and logical size of every table that is in the dictionary or has rows."""
    row_sizes = schema.rows.select(
        "tabla",
        F.lit(1).alias("rows"),
        F.octet_length(F.concat_ws("", "cells")).alias("bytes"),
    )
    declared_tables = schema.tables.select(
        "tabla", F.lit(0).alias("rows"), F.lit(0).alias("bytes")
    )
    return (
        row_sizes.unionByName(declared_tables)
        .groupBy(F.col("tabla").alias("nombre"))
        .agg(
            F.sum("rows").alias("registros"),
            tiers.of(F.sum("rows")).alias("nivel"),
            F.sum("bytes").alias("bytes"),
            bytes_to_megabytes(F.sum("bytes")).alias("peso_mb"),
        )
    )


def estimate_sizes_from_statistics(
    dict_tables: DataFrame, tiers: SizeTiers = DEFAULT_TIERS
) -> DataFrame:
    """Estimate table count, row count and size in MB per owner and tier, without scanning any table."""
    row_count = F.col("num_rows")
    tier = F.coalesce(tiers.of(row_count), F.lit("SIN_ESTADISTICAS")).alias("nivel")
    return dict_tables.groupBy("owner_name", tier).agg(
        F.count("*").alias("tablas"),
        F.sum(or_zero("num_rows")).alias("filas"),
        F.sum(estimate_size_mb(F.col("avg_row_len"), row_count)).alias("peso_mb"),
    )


def find_stale_statistics(
    schema: SourceSchema, tiers: SizeTiers = DEFAULT_TIERS
) -> DataFrame:
    """Return the tables whose recorded row count is missing or differs from the actual count by more than 10%."""
    recorded = F.col("num_rows")
    actual = F.col("filas_reales")
    tolerance = F.expr("filas_reales div 10")
    return (
        with_row_count(schema.tables, schema.rows, "filas_reales")
        .filter(
            recorded.isNull()
            | ~recorded.between(actual - tolerance, actual + tolerance)
        )
        .select(
            "tabla",
            recorded,
            actual,
            F.try_subtract(recorded, actual).alias("diferencia"),
            (tiers.of(recorded) != tiers.of(actual)).alias("cambia_nivel"),
            "last_analyzed",
        )
    )


def volume_by_destination(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Roll up table count, row count and MB by destination and sensitivity, with subtotals and a grand total."""
    tables = select_preferred_entries(entries, NORMAL, MASSIVE).select(
        "tabla",
        F.coalesce("destino_sugerido", F.lit("SIN_DESTINO")).alias("destino"),
        format_flag(F.col("sensible")).alias("sensible"),
    )
    return (
        with_row_count(tables, schema.rows)
        .join(schema.tables, "tabla", "left")
        .rollup("destino", "sensible")
        .agg(
            F.count("*").alias("tablas"),
            F.count_if(F.col("filas") == 0).alias("vacias"),
            F.sum("filas").alias("filas"),
            F.sum(estimate_size_mb(F.col("avg_row_len"), F.col("filas"))).alias(
                "peso_mb"
            ),
        )
    )
