import random

import pytest
from pyspark.sql.functions import col

from hearthline.llm import queries
from hearthline.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, toxic int"
# Made-up words stand in for insults.
INSULTS = ["grobnak", "zwuxle", "plorfing", "vexhound"]
VOCABULARY = random_text(0, 400).split()


def make_comment(seed, num_insults, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(VOCABULARY, k=num_words) + rng.choices(INSULTS, k=num_insults)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_comment(i, 2 * (i % 5 == 0), 10 + i), int(i % 5 == 0))
        for i in range(500)
    ]
    return fit_toxicity_model(
        make_df(spark, [*rows, (1, None, 0), (None, "zwuxle", None)], LABELLED_SCHEMA)
    )


def test_held_out_auc_on_sample_corpus(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    clean, toxic = (
        [r.score for r in rows if r.held_out and labels.get(r.doc_id) == y]
        for y in (0, 1)
    )
    assert (
        sum(pos > neg for pos in toxic for neg in clean) / (len(toxic) * len(clean))
        > 0.75
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_classifies_unseen_comments(spark, model):
    docs = [(i, make_comment(-i, 3 * (i % 2))) for i in range(1, 200)]
    rows = score_toxicity(make_df(spark, docs), model).collect()
    assert all((row.score >= 0.7) == row.doc_id % 2 for row in rows)


def test_compression_features_detect_unseen_insult_variants(spark, model):
    docs = [(1, f"{make_comment(-1, 0)} VEXHOUNDS! Plorfingly, grobnaks")]
    assert score_toxicity(make_df(spark, docs), model).first().score >= 0.7


def test_insults_with_shared_prefix_match_only_as_whole_words(spark):
    variants = sorted({f"grobnak{suffix}" for suffix in random_text(1, 3000).split()})
    rows = [(i, " ".join(variants if i % 2 else VOCABULARY), i % 2) for i in range(12)]
    dictionaries = fit_toxicity_model(
        make_df(spark, rows, LABELLED_SCHEMA)
    ).dictionaries
    docs = [
        (0, " ".join(variants)),
        (1, " ".join(["grobnak", *(word[1:] for word in variants)])),
    ]
    features_df = make_df(spark, docs).select(
        "doc_id", dictionaries.evidence(col("text"))
    )
    assert {doc_id: counts[-1] for doc_id, counts in features_df.collect()} == {
        0: len(variants),
        1: 0,
    }


def test_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "123 ...",
        "x" * 500_000,
        make_comment(1, 0, 200_000),
        make_comment(1, 9, 200_000),
    ]
    docs = [*enumerate(texts), (None, None), (0, None)]
    rows = score_toxicity(with_clashing_columns(make_df(spark, docs)), model).collect()
    assert [row.doc_id for row in rows if row.score >= 0.7] == [5]
    assert len({row.score for row in rows if row.doc_id in (None, 0, 1, 2)}) == 1
    assert len(rows) == len(docs)
    assert preserves_clashing_columns(rows)


def test_empty_input_and_empty_training_set(spark, model):
    assert score_toxicity(make_df(spark, []), model).collect() == []
    untrained_model = fit_toxicity_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        score_toxicity(make_df(spark, [(1, "text")]), untrained_model).first().score
        == 0.5
    )
