from unittest.mock import patch

import pytest

from tests.compare import values
from tests.rows import ALICE, BOB, day, poll, series
from tidemark.streaming.following import StoreDashboardPipeline


def test_logs_each_stage_once_across_compaction_and_restart(spark, frames, folder):
    late = poll(wallet=BOB, run_at=day(2))
    failed = poll(None, run_at=day(3))
    renamed = poll(symbol="gld", run_at=day(4), queried_at=day(4))
    history = frames.snapshots(series(1, 2))
    calls = frames.calls(renamed + late + failed + late)
    inputs = history, calls, frames.watchlist(ALICE, BOB)

    job = StoreDashboardPipeline(spark, folder)
    job.run(history, calls.limit(0), inputs[-1])
    with patch.object(job.log, "put", side_effect=OSError("stopped midway")):
        with pytest.raises(OSError, match="stopped midway"):
            job.run(*inputs)
    assert set(job.store.file_counts().values()) == {1}

    log_df = StoreDashboardPipeline(spark, folder).run(*inputs)
    assert values(log_df, *log_df.columns) == [
        (0, None, 2, 2, 1, 1, day(1)),
        (1, day(2), 1, 3, 2, 1, day(1)),
        (2, day(3), 0, 3, 2, 1, day(1)),
        (3, day(4), 1, 4, 2, 2, day(4)),
    ]
