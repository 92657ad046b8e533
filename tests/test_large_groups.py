"""Tests that operators distributing a large group across tasks exactly match the single-task result."""

import random
from collections import Counter
from itertools import accumulate as running

import numpy as np
import pytest
from pyspark.sql import functions as F

from brimwatch.operators import skew
from brimwatch.operators.quantiles import large_group_quantiles, compute_global_quantile
from brimwatch.operators.running import with_running_aggregates, with_row_number
from brimwatch.policy import Policy
from tests.support import collect_by_key, make_df, collect_records, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _make_groups():
    rng = random.Random(1)
    return {
        "one": [3.5],
        "two": [1.0, 1e9],
        "constant": [0.1] * 300,
        "ties": [float(rng.randrange(3)) for _ in range(301)],
        "signs": [rng.gauss(0, 1) for _ in range(500)] + [0.0, -0.0],
        "every magnitude": [
            rng.choice([-1, 1]) * 10.0 ** rng.randrange(-300, 300) for _ in range(400)
        ],
        "crowded": [
            1000 + rng.random() * 10.0 ** -rng.randrange(1, 12) for _ in range(800)
        ],
        "gap at the rank": [1.0] * 95 + [1e6] * 5,
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("quantile", "max_rows"), [(0.95, 1000), (0.95, 3), (0.25, 3), (0, 3), (1, 1000)]
)
def test_large_group_quantiles_are_exact(spark, quantile, max_rows):
    groups = _make_groups()
    rows = [
        (name, value, -value if value > 0 else None)
        for name, values in groups.items()
        for value in values
    ]
    df = make_df(
        spark, "name string, x double, y double", [*rows, ("unknown", None, None)]
    )
    actual = collect_by_key(
        large_group_quantiles(
            df, ["name"], {"of_x": "x", "of_y": "y"}, quantile, max_rows
        ),
        "name",
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].of_x == pytest.approx(
            np.quantile(values, quantile), rel=1e-14, abs=0
        )
        assert actual[name].of_y == pytest.approx(
            np.quantile([-v for v in values if v > 0], quantile), rel=1e-14, abs=0
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("max_rows", [2, 1000])
@pytest.mark.parametrize(
    ("values", "expected"),
    [([4.0, None, 1.0, 2.0, 3.0], 3.25), ([None] * 3, None), ([], None)],
)
def test_global_quantile_ignores_nulls(spark, values, expected, max_rows):
    assert (
        compute_global_quantile(
            make_df(spark, "x double", zip(values)), "x", 0.75, max_rows
        )
        == expected
    )


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), index, *[rng.randrange(-50, 50)] * 2)
        for index in range(2000)
    ]
    df = make_df(
        spark,
        "name string, turn bigint, total bigint, peak bigint",
        rng.sample(rows, len(rows)),
    )
    with settings(spark, NO_PARTITION_COALESCING):
        actual = collect_by_key(
            with_running_aggregates(
                df, ["name"], [F.desc("turn")], {"total": F.sum, "peak": F.max}
            ),
            "turn",
        )
    for name in ("hot", "cold", None):
        _, indices, values, _ = zip(*(row for row in reversed(rows) if row[0] == name))
        assert [actual[index].total for index in indices] == list(running(values))
        assert [actual[index].peak for index in indices] == list(running(values, max))


def test_global_row_numbers_follow_code_point_order(spark):
    names = [*map(str, range(500)), "a", "Z", "é", "\U0001f600", chr(0xFFFD), ""]
    with settings(spark, NO_PARTITION_COALESCING):
        actual = collect_by_key(
            with_row_number(
                make_df(spark, "name string", zip(names)), "place", ["name"]
            ),
            "place",
        )
    assert [
        actual[row_number].name for row_number in range(1, len(names) + 1)
    ] == sorted(names)


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_LISTED_KEYS": 1}, {"MAX_LISTED_KEYS": 1, "MAX_BROADCAST_BYTES": 1}],
)
def test_skewed_keys_are_split_regardless_of_key_count(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(skew, name, value)
    df = make_df(spark, "name string", zip("abbcccddddeeeee"))

    def concat_names(subset_df):
        return subset_df and "".join(
            sorted(row.name for row in collect_records(subset_df))
        )

    assert list(map(concat_names, skew.split_skewed_keys(df, "name", 2))) == [
        "abb",
        "cccddddeeeee",
    ]
    assert list(map(concat_names, skew.split_skewed_keys(df, "name", 5))) == [
        "abbcccddddeeeee",
        None,
    ]
    lookup_df = make_df(spark, "name string", zip("bcez"))
    policy = Policy(max_group_rows=2)
    joined_names = [
        concat_names(skew.lookup_join(df, lookup_df, ["name"], how, policy))
        for how in ("left_semi", "left_anti")
    ]
    assert joined_names == ["bbccceeeee", "adddd"]


def test_few_large_strings_exceed_broadcast_limit(spark):
    def make_text_df(megabytes):
        return spark.range(megabytes).selectExpr(
            "repeat('x', 1048576) AS text", "string(NULL) AS remark"
        )

    assert [
        skew.fits_broadcast(make_text_df(megabytes)) for megabytes in (0, 63, 65)
    ] == [True, True, False]


def test_lookup_join_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(30_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS found")
    with settings(
        spark, {**NO_PARTITION_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = skew.lookup_join(
            skewed_df, lookup_df, ["key"], policy=Policy(max_group_rows=1_000)
        )
        actual = collect_records(joined_df.withColumn("task", F.spark_partition_id()))
    assert len(actual) == 30_000 and all(row.found == -row.key for row in actual)
    assert max(Counter(row.task for row in actual if row.key == 0).values()) < 3_000


@pytest.mark.parametrize(
    ("listed", "expected"), [(10, [1, 2, 4, 128]), (2, [4, 4, 4, 128])]
)
def test_salt_count_scales_with_rows_per_key(spark, monkeypatch, listed, expected):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)
    df = make_df(
        spark, "name string", zip("a" * 10 + "b" * 11 + "c" * 35 + "d" * 1_000)
    )
    salt_counts_df = df.select(
        "name", skew.compute_salt_count(df, ["name"], max_rows=10).alias("salts")
    ).distinct()
    assert [
        row.salts for row in collect_records(salt_counts_df.orderBy("name"))
    ] == expected
