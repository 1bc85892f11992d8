"""Fault injection helpers that simulate job crashes and loss of executor caches."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tidemark.sources.versions import VersionLog
from tidemark.streaming.base import StreamJob


@contextmanager
def stopped_before_commit(number: int) -> Iterator[None]:
    """Fail the enclosed job after it writes its files but before its ``number``-th commit."""
    original_commit = VersionLog.commit
    commit_counter = itertools.count(1)

    def commit_or_fail(*args):
        if next(commit_counter) == number:
            raise OSError("stopped midway")
        original_commit(*args)

    with patch.object(VersionLog, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped midway"):
            yield


@contextmanager
def stopped_after_batch() -> Iterator[None]:
    """Fail the enclosed stream after it applies a micro-batch but before Spark commits it."""
    original_start = StreamJob.start

    def start_with_fault(job, *args):
        original_apply = job.apply

        def apply_and_fail(*batch_args):
            original_apply(*batch_args)
            raise OSError("stopped midway")

        job.apply = apply_and_fail
        return original_start(job, *args)

    with patch.object(StreamJob, "start", start_with_fault):
        with pytest.raises(Exception, match="stopped midway"):
            yield


@contextmanager
def losing_cached_data(spark: SparkSession) -> Iterator[None]:
    """Clear the cache after each commit to force recomputation once the tables have changed."""
    original_commit = VersionLog.commit

    def commit_and_clear_cache(*args):
        original_commit(*args)
        spark.catalog.clearCache()

    with patch.object(VersionLog, "commit", commit_and_clear_cache):
        yield
