"""Helpers for running NumPy code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.documents import sanitize_text

# Intermediate arrays use roughly 30x as much memory as the input text.
BATCH_BYTES = 2 * 1024**2
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batch size to avoid further splitting, unless the session already sets a limit.

    By default, document batches use tens of megabytes of off-heap memory in both the JVM and the Python worker.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, BATCH_BYTES * 15 // 16)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since idle workers stay alive alongside other worker types."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Iterate over contiguous row slices, each with at most `BATCH_BYTES` of text excluding its first row."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = (np.flatnonzero(np.diff(end_offsets // BATCH_BYTES)) + 1).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices, len(texts)])
        if stop > start
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply `func(texts, *extra_cols)` as a batched Arrow UDF of type `return_type`, treating null text as empty."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_text_batches(columns[0]):
                yield func(*(column[row_slice] for column in columns))
        release_memory()

    configure_arrow_batch_size(SparkSession.active())
    return process_batches(F.struct(sanitize_text(text), *extra_cols))


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, object]], schema: str
) -> DataFrame:
    """Apply `func` to Arrow batches of `rows` and return a DataFrame with the given schema.

    `func` must return a mapping of column names to arrays. The input `text` column must not contain nulls.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_batches(batch["text"]):
                yield pa.record_batch(dict(func(batch[row_slice])))
        release_memory()

    configure_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def cache_per_worker[Tool](
    spark: SparkSession, build: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that lazily calls `build()` once per Python worker and caches the result.

    The closure of `build` is broadcast instead of being sent with every task. The resulting instance,
    including any internal caches, is reused across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_create() -> Tool:
        cache = broadcast_state.value
        if "tool" not in cache:
            cache["tool"] = cloudpickle.loads(cache["build"])()
        return cache["tool"]

    return get_or_create
