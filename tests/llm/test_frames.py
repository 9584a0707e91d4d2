import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from hearthline.llm.calibration import fit_calibration
from hearthline.llm.components import connected_components
from hearthline.llm.frames import (
    lookup_join,
    sparse_lookup_join,
    materialized_step_conf,
    with_running_total,
)
from hearthline.llm.key_filter import KeyFilter
from hearthline.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, configured
from tests.llm import brute_force
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    sorted_tuples,
    with_clashing_columns,
)


def test_running_totals_continue_across_range_partitions(spark):
    amounts = [random.Random(i).randrange(9) for i in range(500)]
    df = make_df(spark, enumerate(amounts), "key long, amount long")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_running_total(df, ["key"], col("amount"), "before").collect()
    assert [row.before for row in sorted(totals)] == list(
        accumulate(amounts, initial=0)
    )[:-1]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_lookup_join_is_null_safe_and_preserves_columns(spark, broadcast_bytes):
    df = with_clashing_columns(
        make_df(spark, [(None,)] * 30 + [(1,), (2,)], "key long")
    )
    lookup_df = make_df(spark, [(None, "none"), (1, "one")], "key long, name string")
    with configured(
        spark, {MAX_BROADCAST_BYTES: broadcast_bytes, MAX_GROUP_ROWS: "50"}
    ):
        joined = lookup_join(df, lookup_df, ["key"]).collect()
    assert sorted(row.name for row in joined) == ["none"] * 30 + ["one"]
    assert preserves_clashing_columns(joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_broadcast_join(spark, how):
    keys = [None] * 30 + [7] * 30 + list(range(-300, 300))
    df = with_clashing_columns(make_df(spark, zip(keys), "key long"))
    lookup_df = make_df(
        spark, [(key, str(key)) for key in (None, *range(200))], "key int, name string"
    )
    expected = lookup_join(df, lookup_df, ["key"], how)
    with configured(spark, {MAX_BROADCAST_BYTES: "4096", MAX_GROUP_ROWS: "50"}):
        joined = sparse_lookup_join(df, lookup_df, ["key"], how)
    assert joined.columns == expected.columns
    assert sorted_tuples(joined.collect()) == sorted_tuples(expected.collect())


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, rejected = KeyFilter.of(spark.range(20_000)).split(spark.range(120_000))
    assert candidates.where("id < 20000").count() == 20_000
    assert 97_000 < rejected.count() == 120_000 - candidates.count()


def test_key_filter_stays_within_broadcast_limit(spark):
    with configured(spark, {MAX_BROADCAST_BYTES: "8192"}):
        assert KeyFilter.of(spark.range(20_000)).bitmaps.count() == 2
        assert KeyFilter.of(spark.range(40_000)) is None
        assert KeyFilter.of(spark.range(0)) is None


def test_materialized_step_conf_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with materialized_step_conf(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("task_links", [10, 1000])
def test_connected_components_handles_long_path_star_and_self_loops(spark, task_links):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 250)),
        (7, 7),
        (400, 400),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    edges_df = make_df(spark, edges * 2, "a long, b long", partitions=8)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(connected_components(edges_df, task_links).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_calibration_recovers_training_label_rates(spark):
    examples = [(0, i < 100) for i in range(1000)] + [(1, i < 800) for i in range(1000)]
    df = make_df(spark, examples, "signal long, label boolean")
    model = fit_calibration(df, ["signal"], "label")
    probabilities = dict(df.select("signal", model.probability()).distinct().collect())
    assert probabilities == pytest.approx({0: 0.1, 1: 0.8}, abs=0.01)
