"""Tests that redelivered samples are deduplicated in tasks of bounded size, regardless of batch size or key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.streaming import samples
from tests.support import (
    DAY,
    START,
    add_part_file,
    collect_dicts,
    make_df,
    collect_records,
    sample,
    settings,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(samples, "_SAMPLES_PER_TASK", 500)


def make_alerts(spark, sample_id_expr, partitions):
    ids_df = spark.range(12_000, numPartitions=partitions).selectExpr(
        f"{sample_id_expr} AS sample_id"
    )
    return ids_df.selectExpr(
        "sample_id",
        "string(sample_id % 7) AS vm_id",
        "timestamp_ntz '2013-03-01' AS sample_time",
        "double(sample_id) AS disk_total_kbps",
        "0d AS threshold_kbps",
    )


def steps(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from steps(plan.children().apply(i))


def collect_rows_and_exchanges(spark, df):
    """Collect `df` and return its rows and the Exchange nodes of its executed plan."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return rows, [node for node in steps(plan) if node.nodeName() == "Exchange"]


def test_large_input_splits_are_repartitioned_before_deduplication(spark):
    deduped_df = samples._deduplicate_samples(
        samples.SPIKE_ALERTS, make_alerts(spark, "id % 11900", partitions=2)
    )
    rows, [exchange] = collect_rows_and_exchanges(
        spark, deduped_df.withColumn("task", F.spark_partition_id())
    )
    assert sorted(row.sample_id for row in rows) == list(range(11_900))
    assert not {node.nodeName() for node in steps(exchange)} & {
        "HashAggregate",
        "ObjectHashAggregate",
        "Sort",
    }
    assert max(Counter(row.task for row in rows).values()) < 600


def test_hot_key_is_deduplicated_before_shuffle(spark):
    deduped_df = samples._deduplicate_samples(
        samples.SPIKE_ALERTS, make_alerts(spark, "if(id % 3 = 0, id, 0)", partitions=6)
    )
    rows, exchanges = collect_rows_and_exchanges(spark, deduped_df)
    assert sorted(row.sample_id for row in rows) == list(range(0, 12_000, 3))
    assert (
        sum(node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges)
        == 3_999 + 6
    )


@pytest.mark.parametrize("copies", [0, 2, 600])
def test_deduplicates_rows_with_null_keys(spark, copies):
    rows = [
        (None, None, START, 1.0, None),
        (None, "vm", START, 2.0, None),
        (1, None, START, 3.0, None),
    ]
    deduped_df = samples._deduplicate_samples(
        samples.SPIKE_ALERTS, make_df(spark, samples.SPIKE_ALERTS.schema, rows * copies)
    )
    assert sorted(row.disk_total_kbps for row in collect_records(deduped_df)) == (
        [1.0, 2.0, 3.0] if copies else []
    )


def test_deduplicates_rare_and_hot_keys_across_restarts(spark, tmp_path, output_dir):
    unique_rows = [sample(at=START + i % 3 * DAY) for i in range(40)]
    for batch in (
        unique_rows[:30] + unique_rows[:5] + unique_rows[:1] * 600,
        unique_rows[20:] + [unique_rows[0], unique_rows[-1]] * 600,
    ):
        add_part_file(tmp_path, tables.VM_SAMPLES, batch)
        stored_df = samples.stream_dedupe_samples(spark, str(tmp_path), output_dir)
    assert collect_dicts(stored_df.orderBy("sample_id")) == [
        row | {"missed_its_day": False} for row in unique_rows
    ]
