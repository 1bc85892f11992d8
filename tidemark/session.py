"""Spark session creation and configuration helpers."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE splits skewed join partitions and sizes the output files of date-partitioned tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams rerun the same plans every micro-batch; the default codegen cache cannot hold them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing each expression's call site doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value followed by the active overrides.
_changed: dict[tuple[SparkSession, str], list[str | int | None]] = {}
_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    These settings do not affect results; the library also works with an existing session.
    """
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("tidemark")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 1),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting in bytes."""
    raw_value = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block.

    Overrides from multiple threads may overlap in any order; the last to exit restores the original
    value. Concurrent queries see the override, so use it only for settings that do not affect
    results.
    """
    with _settings_lock:
        values = _changed.setdefault((spark, name), [spark.conf.get(name, None)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            del values[values.index(value, 1)]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _changed[spark, name]
