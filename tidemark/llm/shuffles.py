"""Shuffle file cleanup to free disk space between pipeline steps."""

from pyspark.sql import DataFrame

from tidemark.distributed.checkpoints import checkpoint


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and immediately delete the shuffle files used to compute it.

    Spark otherwise retains these files until garbage collection. The cleanup API is JVM-only.
    """
    checkpointed = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed
