"""Tests that spikes computed from stored upper-tail values match a full rebuild without rereading old sample files."""

import os
import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brimwatch import tables
from brimwatch.plans import incremental, workload_sql
from brimwatch.plans.vm_day_store import DISK_TAILS, SPIKE_THRESHOLD_STATE
from brimwatch.policy import DEFAULT_POLICY, Policy
from brimwatch.sources.batches import BatchStore
from tests.support import (
    DAY,
    START,
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    record_scans,
    run_sql,
    sample,
    to_arrow,
    write_tables,
)


class IncrementalStoreHarness:
    """Manage a directory of sample files, updating and verifying the incremental store after each change."""

    def __init__(self, spark, base_dir, policy=DEFAULT_POLICY):
        self.store = BatchStore(spark, str(base_dir / "store"))
        self._folder = base_dir
        self._policy = policy
        self._files, self._clock = {}, 1_400_000_000
        for name in ("vm_samples.parquet", "expected"):
            (base_dir / name).mkdir(parents=True)

    def _path(self, name):
        return Path(self._folder, "vm_samples.parquet", f"{name}.parquet")

    def deliver(self, name, rows):
        """Add or replace a file, verify the upsert against a full rebuild, and return each VM's threshold state."""
        self._files[name], self._clock = rows, self._clock + 60
        pq.write_table(to_arrow(tables.VM_SAMPLES, rows), self._path(name))
        os.utime(self._path(name), (self._clock, self._clock))
        spark = self.store.spark
        all_rows = [row for file_rows in self._files.values() for row in file_rows]
        vm_days_df = incremental.upsert_vm_daily_metrics(
            spark, str(self._folder), self.store.root, self._policy, batches=1
        )
        expected_dir = write_tables(self._folder / "expected", vm_samples=all_rows)
        assert_same_rows(
            collect_dicts(vm_days_df),
            run_sql(expected_dir, workload_sql.VM_DAYS_WITH_ARRIVAL),
        )
        return collect_by_key(self.store.read(SPIKE_THRESHOLD_STATE), "vm_id")

    @contextmanager
    def locked(self, name):
        """Temporarily corrupt a file so that reading it fails, preserving its size and timestamps."""
        path = self._path(name)
        original_bytes = path.read_bytes()
        original_stat = path.stat()

        def overwrite(content):
            path.write_bytes(content)
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

        overwrite(bytes(len(original_bytes)))
        yield
        overwrite(original_bytes)


def make_write_samples(vm_id, days, count, rate_fn):
    """Generate `count` samples for a VM on each of `days`, with write rates from `rate_fn`."""
    rng = random.Random(f"{vm_id} {days}")
    return [
        sample(vm_id, START + day * DAY, disk_write_kbps=rate_fn(rng))
        for day in days
        for _ in range(count)
    ]


def steady(rng):
    return rng.uniform(100, 200)


def test_typical_batch_skips_files_for_other_days_and_scans_history_once(
    spark, tmp_path
):
    def make_fleet_samples(days, count=100):
        return [
            *make_write_samples("steady", days, count, steady),
            *make_write_samples(
                "rising",
                days,
                count,
                lambda rng: rng.uniform(100, 200) * (1 + max(days)),
            ),
            *make_write_samples(
                "tied",
                days,
                count,
                lambda rng: float(rng.randrange(4) + 4 * (rng.random() < 0.05)),
            ),
            *make_write_samples("constant", days, count, lambda _: 5.0),
            *make_write_samples("silent", days, 2, lambda _: None),
        ]

    feed = IncrementalStoreHarness(spark, tmp_path)
    thresholds = feed.deliver("old", make_fleet_samples(range(10)))
    assert (thresholds["steady"].value_count, thresholds["steady"].tail_count) == (
        1_000,
        2 * 51 + 32,
    )
    assert feed.store.read(DISK_TAILS).filter("vm_id = 'constant'").count() == 10
    with feed.locked("old"):
        feed.deliver("yesterday", make_fleet_samples([10]))
        with record_scans(spark) as scans:
            feed.deliver(
                "today",
                make_fleet_samples([10, 11], 20)
                + make_write_samples("newcomer", [11], 5, steady),
            )
    assert (
        sum(
            "vm_samples.parquet" in scan and "network_rx_kbps" in scan for scan in scans
        )
        == 1
    )


def test_batch_samples_are_not_staged_and_rescanned(spark, tmp_path):
    feed = IncrementalStoreHarness(spark, tmp_path)
    feed.deliver("old", make_write_samples("vm", range(3), 50, steady))
    with record_scans(spark) as scans:
        feed.deliver("new", make_write_samples("vm", [2, 3], 50, steady))
    staging_scans = [scan for scan in scans if "/staged-" in scan]
    assert len(staging_scans) == 2 and not any(
        "sample_time" in scan for scan in staging_scans
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("limit", [20, 1_000], ids=["heavy VM", "ordinary VMs"])
def test_upsert_counts_duplicates_and_drops_samples_with_null_keys(
    spark, tmp_path, limit
):
    valid_rows = make_write_samples(
        "busy", range(2), 15, steady
    ) * 2 + make_write_samples("calm", [0], 5, steady)
    valid_rows += make_write_samples("silent", [0], 2, lambda _: None)
    null_key_rows = [
        sample(None),
        sample("calm", trace_type=None),
        sample("calm", None, received_at=START),
    ] * 30
    input_dirs = [tmp_path / f"{name}_{limit}" for name in ("sound", "odd")]
    for input_dir, rows in zip(input_dirs, (valid_rows, valid_rows + null_key_rows)):
        input_dir.mkdir()
        write_tables(input_dir, vm_samples=rows)
    vm_days_df = incremental.upsert_vm_daily_metrics(
        spark, str(input_dirs[1]), policy=Policy(max_group_values=limit), batches=1
    )
    assert_same_rows(
        collect_dicts(vm_days_df),
        run_sql(str(input_dirs[0]), workload_sql.VM_DAYS_WITH_ARRIVAL),
    )


def test_upsert_updates_vm_days_stored_without_sample_count_column(spark, tmp_path):
    feed = IncrementalStoreHarness(spark, tmp_path, Policy(max_group_values=60))
    feed.deliver("old", make_write_samples("vm", range(2), 25, steady))
    for path in Path(feed.store.root, "current_vm_days").rglob("*.parquet"):
        pq.write_table(pq.read_table(path).drop_columns("sample_count"), path)
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    feed.deliver("late", make_write_samples("vm", [1], 40, steady))


def falling_load(feed):
    initial_state = feed.deliver(
        "busy",
        make_write_samples("falling", range(4), 100, steady)
        + make_write_samples("other", range(4), 100, steady),
    )
    with feed.locked("busy"):
        updated_state = feed.deliver(
            "calm", make_write_samples("falling", [4], 800, lambda rng: rng.random())
        )
    assert (
        updated_state["falling"].floor_kbps
        == initial_state["falling"].floor_kbps
        < updated_state["falling"].threshold_kbps
    )
    refilled_state = feed.deliver(
        "calmer", make_write_samples("falling", [5], 9_000, lambda rng: rng.random())
    )
    assert (
        refilled_state["falling"].floor_kbps
        < refilled_state["falling"].threshold_kbps
        < 2
        and refilled_state["other"] == initial_state["other"]
    )


def replaced_files(feed):
    early_rows = make_write_samples("vm", range(4), 100, steady)
    peak_rows = make_write_samples("vm", [4], 300, lambda rng: rng.uniform(900, 999))
    assert (
        feed.deliver("faulty", make_write_samples("vm", [0], 3, lambda _: -1.0)) == {}
    )
    feed.deliver("early", early_rows)
    state_before = feed.deliver("peaks", peak_rows)
    tail_row_count = feed.store.read(DISK_TAILS).count()
    assert (
        feed.deliver("peaks", peak_rows) == state_before
        and feed.store.read(DISK_TAILS).count() == tail_row_count
    )
    corrected_state = feed.deliver(
        "peaks", [row | {"disk_write_kbps": 1.0} for row in peak_rows]
    )
    assert corrected_state["vm"].threshold_kbps < 201 < state_before["vm"].floor_kbps


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("story", "policy"),
    [
        (falling_load, DEFAULT_POLICY),
        (replaced_files, DEFAULT_POLICY),
        (falling_load, Policy(max_group_values=1_000)),
    ],
    ids=["refill", "replaced files", "heavy VM"],
)
def test_stored_tail_is_refilled_when_it_has_too_few_values(
    spark, tmp_path, story, policy
):
    story(
        IncrementalStoreHarness(
            spark, tmp_path / f"{story.__name__}_{policy.max_group_values}", policy
        )
    )
