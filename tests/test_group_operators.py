"""Tests comparing medians, ranks, clipping and joins with brute force on small and split groups."""

import random
import statistics
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from hearthline.operators.clipping import sigma_clip_limits
from hearthline.operators.joins import LookupTable, with_shard
from hearthline.operators.medians import approx_monthly_medians, group_medians
from hearthline.operators.panel import Panel
from hearthline.operators.ranks import with_rank
from hearthline.plans.marts import peer_metros
from hearthline.settings import Settings
from tests.support import (
    force_large_data_paths,
    make_df,
    month,
    get_physical_plan,
    collect_sorted,
)

RNG = random.Random(3)
GROUPS = {
    "spread": [RNG.lognormvariate(12, 1) for _ in range(1000)],
    "all equal": [5.0] * 400,
    "two far values": [1e4] * 200 + [1e6] * 200,
    "crowded": [2e5 + RNG.random() for _ in range(501)],
    "hot value": [7.0] * 300 + [RNG.uniform(6.99, 7.01) for _ in range(300)],
    "signed": [0.0] * 20 + [RNG.gauss(0, 1) for _ in range(300)],
    "extreme": [1e-300, 1e300, -1e300, 3.0] * 30,
    "small": [1.0, 2.0, 3.0, 4.0],
    None: [RNG.random() for _ in range(99)],
}


@pytest.fixture
def values(spark):
    rows = [
        (name, n, value)
        for name, group in GROUPS.items()
        for n, value in enumerate(group)
    ]
    return make_df(spark, rows, "name string, number long, value double")


@pytest.fixture(params=[50, 10_000], ids=["split groups", "whole groups"])
def group_limit(spark, request):
    with force_large_data_paths(spark, request.param):
        yield


def test_medians_are_exact(values, group_limit):
    medians = {
        row[0]: row[1:] for row in group_medians(values, ["name"], "value").collect()
    }
    assert medians == {
        key: (len(group), statistics.median(group)) for key, group in GROUPS.items()
    }


def test_approximate_medians_are_within_relative_value_tolerance(values, group_limit):
    panel = Panel(values.withColumn("cells", array("value")), (month(0),))
    medians = approx_monthly_medians(panel, ["name"]).collect()
    assert len(medians) == len(GROUPS)
    for row in medians:
        group = GROUPS[row.name]
        assert row.group_size == len(group)
        assert row.median_value == pytest.approx(
            statistics.median_low(group), rel=0.008
        )
        assert min(group) <= row.median_value <= max(group)


def test_ties_share_a_rank_and_leave_gaps(values, group_limit):
    ranked_rows = with_rank(values, ["name"], col("value")).collect()
    sorted_groups = {name: sorted(group) for name, group in GROUPS.items()}
    assert len(ranked_rows) == sum(map(len, GROUPS.values()))
    for row in ranked_rows:
        group = sorted_groups[row.name]
        assert (row.rank, row.group_size) == (
            bisect_left(group, row.value) + 1,
            len(group),
        )


def test_peer_metros_skip_nulls_and_break_ties_by_name(spark):
    counts = [("A", 2), ("A", 1), ("C", 2), ("B", 2), ("D", 0), (None, 9)]
    counts_df = make_df(spark, counts, "metro string, zips long")
    assert collect_sorted(peer_metros(counts_df, Settings(peer_metros=2))) == [
        ("A", 3),
        ("B", 2),
    ]
    assert collect_sorted(peer_metros(counts_df, Settings()), "metro") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_sigma_clipping_matches_reference_implementation(spark, group_limit):
    rng = np.random.default_rng(5)
    groups = {
        "heavy tails": rng.standard_t(3, 900),
        "eats into the core": np.r_[
            rng.normal(size=500), [1e6] * 9, [1e4] * 20, [100.0] * 20
        ],
        "all equal": np.full(50, 0.1),
        "equal but one": np.r_[np.zeros(99), 1.0],
    }
    rows = [(name, [value, None]) for name, group in groups.items() for value in group]
    rows += [("no values", [None, None])] * 10
    panel = Panel(
        make_df(spark, rows, "name string, cells array<double>"), (month(0), month(1))
    )

    limits = {
        row[0]: row[1:] for row in sigma_clip_limits(panel, "name", 4.0).collect()
    }
    assert limits.keys() == groups.keys()
    for name, group in groups.items():
        inliers, iterations = group, 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        bounds = inliers.mean() - 4 * inliers.std(), inliers.mean() + 4 * inliers.std()
        assert limits[name] == pytest.approx(
            (len(group), len(inliers), iterations, *bounds)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, values, how):
    labels = [("spread", 1), ("small", 2), ("unused", 3), (None, 4)]
    lookup_df = make_df(spark, labels, "name string, label long")
    with force_large_data_paths(spark, 50, broadcast=False):
        lookup = LookupTable(lookup_df)
        assert not lookup.is_small
        salted_df = lookup.join(values, ["name"], how)
    assert collect_sorted(salted_df) == collect_sorted(
        values.join(lookup_df, "name", how)
    )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_join_key_hash_collisions_do_not_cause_false_matches(spark, match_nulls):
    # Nulls are skipped in hashing, so the first two keys collide.
    rows = [(None, "x", 1), ("x", None, 2), ("x", "x", 3)]
    df = make_df(spark, rows, "a string, b string, label long")
    joined_df = LookupTable(df).join(
        df.drop("label"), ["a", "b"], match_nulls=match_nulls
    )
    assert collect_sorted(joined_df) == (rows if match_nulls else rows[2:])


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark, values):
    large_rows_df = spark.range(40).selectExpr("repeat(string(id), 2000000) AS name")
    assert not LookupTable(large_rows_df).is_small
    small_lookup = LookupTable(values.select("name").distinct())
    assert "BroadcastHashJoin" in get_physical_plan(small_lookup.join(values, ["name"]))


def test_with_shard_splits_only_large_groups(values):
    shard_sizes = Counter(
        collect_sorted(with_shard(values, ["name"], 100), "name", "shard")
    )
    assert max(shard_sizes.values()) < 150
    assert shard_sizes["small", 0] == 4
