import re
from collections import Counter

import pytest

from hearthline.llm import queries
from hearthline.llm.mixing import named_weights, plan_mix
from tests.llm import brute_force
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    sorted_tuples,
    read_sample_rows,
    with_clashing_columns,
)

CORPUS_SCHEMA = "doc_id long, text string, source string"


def make_corpus(docs_per_source):
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return [(i, "w " * 10, source) for i, source in enumerate(sources)]


def test_sample_corpus_mix_is_close_to_targets(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir).toPandas().set_index("doc_id")
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert dict(report["size"]) == {
        i: len(re.findall(brute_force.WORD_PATTERN, texts[i])) for i in texts
    }
    source_totals = report.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= report[
        "size"
    ].max()
    assert (report.taken <= 2 * report["size"]).all()


def test_redistributes_source_shortfall_by_weight(spark):
    """`Z` and the null source (weight 5 each) cap at 200 and 1800 of 6000 words; the rest splits 2:1."""
    docs = make_corpus({"Z": 10, "a": 150, "é": 150, None: 90})
    report = (
        queries.plan_default_mix(make_df(spark, docs, CORPUS_SCHEMA)).report().collect()
    )
    targets = {"Z": 200, "a": 8000 / 3, "é": 4000 / 3, None: 1800}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    sampled_words = {
        source: sum(r.taken for r in report if r.source == source) for source in targets
    }
    assert sampled_words == pytest.approx(targets, abs=10)
    assert {row.taken for row in report if row.source == "a"} == {10, 20}

    repartitioned_report = (
        queries.plan_default_mix(make_df(spark, docs[::-1], CORPUS_SCHEMA, 5))
        .report()
        .collect()
    )
    assert sorted_tuples(repartitioned_report) == sorted_tuples(report)


def test_every_prefix_of_mix_matches_source_weights(spark):
    docs_df = with_clashing_columns(
        make_df(spark, make_corpus({"a": 200, "b": 200, "c": 200}), CORPUS_SCHEMA)
    )
    mixed = (
        plan_mix(docs_df, named_weights({"a": 3, "b": 1}), budget_share=0.4)
        .apply(docs_df)
        .collect()
    )
    assert Counter(row.source for row in mixed) == {"a": 180, "b": 60}
    assert all(
        abs(sum(r.source == "b" for r in mixed[:n]) - n / 4) <= 1 for n in range(240)
    )
    assert [row.doc_id for row in mixed if row.source == "a"] != list(range(180))
    assert preserves_clashing_columns(mixed)


def test_edge_case_rows(spark):
    docs = [
        (1, None, "a"),
        (2, " \n", "b"),
        (3, "x y", None),
        (3, "x y", None),
        (None, "z", None),
    ]
    docs_df = make_df(spark, [*docs, (4, "w " * 500_000, "c")], CORPUS_SCHEMA)
    report_df = plan_mix(
        docs_df, named_weights(dict.fromkeys(["a", "b", "c", None], 1)), 9, 2
    ).report()
    expected = [(1, 0), (2, 0), (3, 4), (3, 4), (None, 2), (4, 1_000_000)]
    assert sorted_tuples(
        report_df.select("doc_id", "taken").collect()
    ) == sorted_tuples(expected)


def test_empty_input(spark):
    assert (
        queries.plan_default_mix(make_df(spark, [], CORPUS_SCHEMA)).report().collect()
        == []
    )
