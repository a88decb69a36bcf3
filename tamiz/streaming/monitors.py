"""Streaming monitors that incrementally update stored results as rows, log lines or inventories arrive.

The aggregates are independent of arrival order and are combined map-side before they reach the
state store, so a hot key costs one update per task. No watermark is set: duplicates and late rows
are counted however late they arrive. State therefore grows with the number of keys, so
`track_duplicate_keys`, which has up to one key per row, keeps its state on disk in RocksDB.

Restarting a monitor with the same `output` resumes from its checkpoint and counts each row exactly once.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tamiz.functions.figures import DEFAULT_TIERS, SizeTiers
from tamiz.functions.names import column
from tamiz.functions.times import seconds_between
from tamiz.operators.logs import run_progress
from tamiz.operators.row_rules import (
    PART_COLUMN,
    REASON_COLUMN,
    TableRules,
    classify,
    with_part_column,
)
from tamiz.operators.table_profile import (
    null_count_aggregates,
    null_metric_columns,
    unpivot_null_counts,
)
from tamiz.runtime.session import overriding
from tamiz.sinks.keyed_table import KeyedTable
from tamiz.sources import workbooks
from tamiz.sources.tables import local_table

SECONDS_PER_HOUR = 3600
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Monitor:
    """A configured streaming job that is ready to start; `read` returns its current output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Callable[[], AbstractContextManager] = nullcontext

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: object) -> StreamingQuery:
        """Start the query. It copies the session config at startup, so overrides are only needed until then."""
        with self.settings():
            return self.writer.trigger(**trigger).start()


def _use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB within the context, unless the session already configures a state store provider."""
    return overriding(
        spark,
        {STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, None) or ROCKSDB},
    )


def _build_upsert_monitor(
    agg_df: DataFrame,
    key: Sequence[str],
    output: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Monitor:
    """Build a monitor that applies `transform` to each micro-batch's updated groups of `agg_df` and upserts them."""
    spark = agg_df.sparkSession
    table = KeyedTable(
        spark,
        f"{output}/table",
        transform(local_table(spark, [], agg_df.schema)).schema,
        key,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_number():
            table.upsert(transform(batch_df), batch_id)
        else:
            # This batch was committed before a restart. It must still be executed to advance the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = agg_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return Monitor(writer.foreachBatch(upsert_batch), table.read)


def _classify_stream(df: DataFrame, mandatory: Sequence[str]) -> DataFrame:
    return classify(df, TableRules(mandatory=mandatory))


def route_rows(df: DataFrame, mandatory: Sequence[str], output: str) -> Monitor:
    """Append each row to partition `parte=CLEAN` or, with rejection reasons, `parte=DIRTY`. Keys are not checked."""
    routed_df = with_part_column(_classify_stream(df, mandatory))
    writer = routed_df.writeStream.format("parquet").partitionBy(PART_COLUMN)
    return Monitor(
        writer.options(
            path=f"{output}/table", checkpointLocation=f"{output}/checkpoint"
        ),
        lambda: df.sparkSession.read.schema(routed_df.schema).parquet(
            f"{output}/table"
        ),
    )


def track_duplicate_keys(
    df: DataFrame, key: Sequence[str], loaded_at: str, output: str
) -> Monitor:
    """Track duplicate keys with their row counts and first and last load times."""
    key_stats = df.groupBy(*map(column, key)).agg(
        F.count("*").alias("filas"),
        F.min(column(loaded_at)).alias("primera_carga"),
        F.max(column(loaded_at)).alias("ultima_carga"),
    )
    monitor = _build_upsert_monitor(key_stats.filter(F.col("filas") > 1), key, output)
    return replace(monitor, settings=partial(_use_rocksdb_state_store, df.sparkSession))


def track_daily_quality(
    df: DataFrame,
    mandatory: Sequence[str],
    happened_at: str,
    loaded_at: str,
    by: Sequence[str],
    output: str,
    late_after_hours: int = 24,
) -> Monitor:
    """Track total, rejected and late row counts and the quality index, grouped by event date and `by`."""
    delay = seconds_between(column(happened_at), column(loaded_at))
    daily_stats = (
        _classify_stream(df, mandatory)
        .groupBy(column(happened_at).cast("date").alias("dia"), *map(column, by))
        .agg(
            F.count("*").alias("filas"),
            F.count_if(F.col(REASON_COLUMN) != "").alias("con_error"),
            F.count_if(delay > late_after_hours * SECONDS_PER_HOUR).alias("tardias"),
        )
        .withColumn(
            "indice", 100.0 * (F.col("filas") - F.col("con_error")) / F.col("filas")
        )
    )
    return _build_upsert_monitor(daily_stats, ["dia", *by], output)


def track_column_nulls(df: DataFrame, output: str) -> Monitor:
    """Track each column's null count (excluding NaN) and whether it is all null. State is one row of counters."""

    def profile_nulls(totals: DataFrame) -> DataFrame:
        counts = unpivot_null_counts(
            totals.filter(F.col("filas") > 0), df.schema.fields
        )
        return counts.select("columna", "filas", *null_metric_columns(F.col("filas")))

    return _build_upsert_monitor(
        df.agg(*null_count_aggregates(df.schema, nan_is_null=False)),
        ["columna"],
        output,
        profile_nulls,
    )


def track_schema(
    df: DataFrame, columns_df: DataFrame, output: str, tiers: SizeTiers = DEFAULT_TIERS
) -> Monitor:
    """Track each table's row count, size tier and all-null columns. `df` streams landed rows; `columns_df` is static.

    The state per table is its row count and the set of positions with a non-null value, bounded by its column count.
    Position 0 is a sentinel used to count rows.
    """
    non_null = df.select(
        "tabla", F.posexplode(F.array_prepend("cells", "")).alias("column_id", "value")
    ).dropna()
    table_stats = non_null.groupBy("tabla").agg(
        F.count_if(F.col("column_id") == 0).alias("filas"),
        F.collect_set("column_id").alias("filled"),
    )
    declared_columns = columns_df.groupBy("tabla").agg(
        F.collect_list("column_id").alias("declared")
    )

    def summarize(batch_df: DataFrame) -> DataFrame:
        declared = F.coalesce("declared", F.array())
        total = F.array_size(declared)
        all_null_count = F.array_size(F.array_except(declared, "filled"))
        return batch_df.join(declared_columns, "tabla", "left").select(
            "tabla",
            "filas",
            tiers.of(F.col("filas")).alias("nivel"),
            total.cast("bigint").alias("columnas_totales"),
            all_null_count.cast("bigint").alias("columnas_muertas"),
            F.when(total > 0, 100.0 * (total - all_null_count) / total)
            .otherwise(0.0)
            .alias("indice"),
        )

    return _build_upsert_monitor(table_stats, ["tabla"], output, summarize)


def track_runs(lines: DataFrame, output: str) -> Monitor:
    """Track the progress of each run from its log lines, which may arrive out of order."""
    return _build_upsert_monitor(run_progress(lines), ["log_file"], output)


def track_general_inventory(files: DataFrame, output: str) -> Monitor:
    """Track the latest summary per folder and table, skipping non-inventory and unreadable files."""
    metrics = [
        f"analisis_tecnico.{name}"
        for name in ("total_filas_oracle", "filas_con_error", "indice_calidad")
    ]
    inventories = workbooks.filter_inventory_files(files)
    latest = workbooks.get_latest_per_table(
        inventories, "file_name", "modified_at", *metrics, per_folder=True
    )
    return _build_upsert_monitor(latest, ["folder", "tabla"], output)
