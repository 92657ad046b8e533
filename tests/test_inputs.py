"""Tests for reading input tables and for the session's shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from brimwatch import tables
from brimwatch.errors import MissingTableError, QualityError
from brimwatch.session import (
    checkpoint,
    run_concurrently,
    new_output_path,
    get_shared_folder,
    materialize,
    temporary_stages,
)
from brimwatch.sources import blocks, files
from brimwatch.sources.folders import read_input
from tests.support import nth_day, settings, write_files


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    lines = [
        "Unnamed: 0,planned_used_tb,cluster_name,plan_date",
        '0,1.5e1,"a,""b""",2013-08-12',
        "1,nan, padded ,2013-08-13",
        "2,,容量,2013-08-14",
    ]
    plans_df = read_input(
        spark, write_files(tmp_path, {"demand_plans.csv": lines}), tables.DEMAND_PLANS
    )
    expected = [
        ('a,"b"', nth_day(0), 15),
        (" padded ", nth_day(1), None),
        ("容量", nth_day(2), None),
    ]
    assert list(map(tuple, plans_df.collect())) == expected


@pytest.mark.parametrize("name", ['a,"b"', "two\nlines"])
def test_large_csv_is_split_even_with_multiline_fields(
    spark, tmp_path, monkeypatch, name
):
    escaped_name = name.replace('"', '""')
    lines = [
        "cluster_name,plan_date,planned_used_tb",
        *["plain,2013-08-12,1"] * 3_000,
        f'"{escaped_name}",2013-08-12,2',
    ]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        plans_df = read_input(
            spark,
            write_files(tmp_path, {"demand_plans.csv": lines}),
            tables.DEMAND_PLANS,
        )
        rows = plans_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows}) >= min(
        5, spark.sparkContext.defaultParallelism
    )
    assert sorted(row.cluster_name for row in rows) == sorted(
        ["plain"] * 3_000 + [name]
    )


def test_csv_missing_required_columns_is_rejected(spark, tmp_path):
    folder = write_files(tmp_path, {"vm_placements.csv": ["vm_id", "a"]})
    with pytest.raises(QualityError, match="trace_type.*cluster_name"):
        read_input(spark, folder, tables.VM_PLACEMENTS)


def test_csv_with_type_mismatches_is_rejected(spark, tmp_path):
    lines = [
        "cluster_name,plan_date,planned_used_tb",
        "a,2013-02-30,much",
        "b,,more",
        "c,2013-02-28,",
    ]
    with pytest.raises(
        QualityError, match=r"plan_date .* date \(1\).*planned_used_tb .* double \(2\)"
    ):
        read_input(
            spark,
            write_files(tmp_path, {"demand_plans.csv": lines}),
            tables.DEMAND_PLANS,
            verify=True,
        )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="cluster_specs.parquet"):
        read_input(spark, str(tmp_path), tables.CLUSTER_SPECS)


def test_output_paths_are_unique_and_under_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_output_path(spark)
    assert new_output_path(spark) != new_output_path(spark)


def test_non_local_master_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("partitions", [1, 5])
def test_checkpoint_preserves_partition_count(spark, partitions):
    checkpointed_df = checkpoint(spark.range(100, numPartitions=partitions))
    assert (checkpointed_df.rdd.getNumPartitions(), checkpointed_df.count()) == (
        partitions,
        100,
    )


def test_temporary_stages_cleans_up_only_its_own_temp_tables(spark, output_dir):
    existing_df = materialize(spark.range(3))
    with temporary_stages(spark):
        temp_df = materialize(existing_df)
        persistent_df = materialize(existing_df, output_dir)
        checkpointed_df = checkpoint(temp_df)
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())
    assert [
        df.count()
        for df in (
            existing_df,
            persistent_df,
            checkpointed_df,
            materialize(checkpointed_df),
        )
    ] == [3] * 4


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]
