"""Tests that an incoming batch joins to stored rows with matching keys without shuffling other stored rows."""

import pytest

from brimwatch import tables
from brimwatch.operators import skew
from brimwatch.plans import incremental
from brimwatch.sources.arrivals import join_stored_values, checkpoint_incoming
from brimwatch.sources.batches import BatchStore
from brimwatch.sources.folders import read_input
from tests.support import (
    nth_day,
    make_df,
    job_count,
    make_reading,
    record_scans,
    settings,
)

AMOUNTS = tables.Table(
    "amounts",
    "name string, date date, amount bigint",
    key=("name", "date"),
    period="date",
)
NO_AQE_OR_AUTO_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def store(spark, output_dir):
    """Return a store with two batches, where the second updates one row from the first."""
    batch_store = BatchStore(spark, output_dir)
    for rows in (
        [("a", nth_day(0), 1), ("b", nth_day(0), 2), ("a", nth_day(1), 3)],
        [("a", nth_day(0), 4)],
    ):
        with batch_store.batch() as batch:
            batch.write(AMOUNTS, make_df(spark, AMOUNTS, rows))
    return batch_store


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_key_size_determines_join_strategy_without_changing_result(
    spark, store, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    incoming_df = make_df(
        spark,
        AMOUNTS,
        [("a", nth_day(0), 5), ("c", nth_day(0), 6), ("a", nth_day(2), 7)],
    )
    with settings(spark, NO_AQE_OR_AUTO_BROADCAST), store.batch() as batch:
        joined_df = join_stored_values(batch, AMOUNTS, incoming_df)
        assert set(map(tuple, joined_df.collect())) == {
            ("a", nth_day(0), 5, 4),
            ("c", nth_day(0), 6, None),
            ("a", nth_day(2), 7, None),
        }
        assert {path.split("/")[-2] for path in joined_df.inputFiles()} == {
            f"period={nth_day(0)}"
        }
        joined_df.explain()
    plan_above, _, plan_below = capsys.readouterr().out.partition("LeftSemi")
    assert (
        join in plan_above.splitlines()[-1]
        and "Window" in plan_above
        and "Window" not in plan_below
    )
    assert ("Exchange hashpartitioning" in plan_below) == (join == "SortMergeJoin")


def test_partial_key_matches_rows_across_all_periods(spark, store):
    with store.batch() as batch:
        stored_df = checkpoint_incoming(
            make_df(spark, AMOUNTS, [("a", nth_day(9), 0)] * 2), ["name"]
        ).stored(batch, AMOUNTS)
        assert sorted(map(tuple, stored_df.collect())) == [
            ("a", nth_day(0), 4),
            ("a", nth_day(1), 3),
        ]


def test_empty_batch_reads_no_stored_files(spark, store):
    with store.batch() as batch:
        joined_df = join_stored_values(
            batch, AMOUNTS, make_df(spark, AMOUNTS, []).distinct()
        )
        assert joined_df.collect() == [] and joined_df.inputFiles() == []


def test_checkpoint_collects_key_and_period_stats_without_extra_job(spark):
    df = make_df(
        spark, AMOUNTS, [("a", nth_day(0), 1), ("b", nth_day(0), 2), ("a", None, 3)]
    )
    jobs_before = job_count(spark)
    assert sorted(checkpoint_incoming(df, AMOUNTS.key, AMOUNTS).periods) == [
        str(nth_day(0)),
        "unknown",
    ]
    assert job_count(spark) - jobs_before == 1


def test_merge_reports_scans_input_once_and_writes_only_changes(
    spark, data, output_dir
):
    store = BatchStore(spark, output_dir)
    first = [
        make_reading("c", 0, 1.0, reading_id=5),
        make_reading("c", 1, 1.0, reading_id=6),
    ]
    second = [
        make_reading("c", day, 2.0, reading_id=reading_id)
        for day, reading_id in enumerate([4, 7, 1])
    ]
    for reports, changed_ids in ((first, [5, 6]), (second, [1, 7])):
        incoming_df = read_input(
            spark, data(capacity_readings=reports), tables.CAPACITY_READINGS
        )
        with record_scans(spark) as scans, store.batch() as batch:
            incremental.merge_reports(batch, incoming_df)
            assert (
                sorted(
                    row.reading_id
                    for row in batch.changes(incremental.DAILY_READINGS).collect()
                )
                == changed_ids
            )
        assert sum("capacity_readings" in scan for scan in scans) == 1
