"""Read highly compressed files in splits small enough for a task to sort in memory.

A snapshot takes about 17 bytes in Parquet but over 200 in a sort or hash table. Spark's default
128 MB split would therefore expand to over a gigabyte in memory and spill to disk.
"""

from collections.abc import Callable
from functools import lru_cache
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import get_size_setting_bytes

SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


def read_with_split_size(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame], max_bytes: int
) -> DataFrame:
    """Open a batch or stream using ``read_fn``, with the split size capped at ``max_bytes``.

    The split size comes from the session that opens the files. To leave the caller's configuration
    unchanged, a cloned session opens them and shares the result through a global temporary view.
    """
    if get_size_setting_bytes(spark, SPLIT_SIZE_CONF) <= max_bytes:
        return read_fn(spark)
    settings = spark.conf.getAll | {SPLIT_SIZE_CONF: str(max_bytes)}
    df = read_fn(_clone_session(spark, frozenset(settings.items())))
    # Dropping the view would also unpersist data that the caller has cached.
    if df.storageLevel != StorageLevel.NONE:
        return read_fn(spark)
    view_name = f"splits_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - set(session.conf.getAll.items()):
        session.conf.set(key, value)
    return session
