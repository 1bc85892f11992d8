import pytest

from tests.compare import assert_same, executed_plan, records, values
from tests.faults import stopped_before_commit
from tests.rows import ALICE, BOB, series
from tidemark.jobs.publishing import CLOSES, REPORTS, ReportSet
from tidemark.sources.inputs import read_input


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Publish a report set and reopen it in a new Spark session."""
    path = str(tmp_path_factory.mktemp("it's published"))
    ReportSet(spark, path).publish(
        read_input(spark, awkward_dir, "balances"), buckets=4
    )
    return ReportSet(spark.newSession(), path)


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_closes_matches_full_history_without_shuffle(
    spark, awkward_dir, published, name
):
    expected = records(REPORTS[name](read_input(spark, awkward_dir, "balances")))
    assert_same(records(published.read(name)), expected)
    plan = executed_plan(REPORTS[name](published.read(CLOSES)))
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_wallet_filter_prunes_to_one_bucket(published):
    plan = executed_plan(REPORTS["weekly_report"](published.read(CLOSES), wallet=ALICE))
    assert "SelectedBucketsCount: 1 out of 4" in plan
    assert not published.spark.catalog.listTables(pattern="tidemark_*")


def test_publish_scans_history_once_and_is_atomic(spark, frames, folder):
    rows_read = spark.sparkContext.accumulator(0)
    history = frames.snapshots(series(1, 2, every=7))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def get_table_wallets():
        return set(
            values(ReportSet(spark, folder).control_figures(), "table_name", "wallet")
        )

    with pytest.raises(FileNotFoundError):
        get_table_wallets()
    ReportSet(spark, folder).publish(
        history.mapInArrow(count_rows, history.schema), buckets=1
    )
    assert rows_read.value == 2

    new_history = frames.snapshots(series(1, 2, every=7, wallet=BOB))
    with stopped_before_commit(1):
        ReportSet(spark, folder).publish(new_history, buckets=2)
    assert get_table_wallets() == {(name, ALICE) for name in (CLOSES, *REPORTS)}
    ReportSet(spark, folder).publish(new_history, buckets=2)
    assert get_table_wallets() == {(name, BOB) for name in (CLOSES, *REPORTS)}
