"""Create a SparkSession and read the settings used to size jobs."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for wide tables easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run has several hundred small stages, many of which can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression is slow for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Hold while overriding file partitioning settings, so that threads do not restore each other's values.
FILE_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `master` defaults to the one set by spark-submit.

    This helper is optional: the library works with any SparkSession.
    """
    builder = SparkSession.builder.appName("tamiz").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`. On exit, restore the previous values and unset keys that had none."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_adaptive(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) is enabled."""
    return spark.conf.get("spark.sql.adaptive.enabled").strip().lower() == "true"


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes. A non-positive value means auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
