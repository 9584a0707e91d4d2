import random

from pyspark.sql.functions import col, count_if, lit, named_struct

from hearthline.llm import queries
from hearthline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hearthline.llm.odd_sketches import SimilarityConfig
from tests.llm import brute_force
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    sorted_tuples,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicates(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert sorted_tuples(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_finds_non_hub_matches_in_skewed_buckets(spark):
    """Documents match only within their pair, but share every bucket with many other pairs."""
    base_texts = [
        apply_random_edits(random_text(0, 200), 14, seed) for seed in range(60)
    ]
    docs = list(
        enumerate(
            base_texts
            + [
                apply_random_edits(text, 10, -1 - i)
                for i, text in enumerate(base_texts)
            ]
        )
    )
    similarity = SimilarityConfig(shingle_words=2, bands=12, band_samples=1)
    actual = near_duplicate_groups(
        make_df(spark, docs), similarity, tile_rows=16
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force.near_duplicates(docs, 2))
    assert sum(row.kept for row in actual) > 20


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(1, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "p q r s",
    ]
    docs = list(
        enumerate(
            [
                *texts,
                "p q r s t",
                "x y",
                "x y",
                long_text,
                apply_random_edits(long_text, 500, 1),
            ]
        )
    )
    docs += [docs[3], docs[8]]
    docs_df = with_clashing_columns(make_df(spark, [*docs, (None, "one")]))
    actual = near_duplicate_groups(docs_df, SimilarityConfig(shingle_words=2)).collect()
    expected = [*brute_force.near_duplicates(docs, 2), (None, 1, None, True)]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert {row.doc_id for row in actual if not row.kept} == {4, 8, 14}


def test_deduplicates_large_group_and_preserves_columns(spark):
    docs = [
        (i, apply_random_edits(random_text(2, 300), 1, i)) for i in range(5, 400)
    ] + [(400, random_text(3, 300))]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_df(spark, docs))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [5, 400]
    assert preserves_clashing_columns(deduplicated)


def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(spark):
    similarity = SimilarityConfig(shingle_words=1)
    texts = [random_text(seed, 180) for seed in range(500)]
    pairs = [
        (n, text, apply_random_edits(text, n, 1)) for text in texts for n in (20, 70)
    ]
    sketches = (similarity.sketch(col(name)).alias(name) for name in "ab")
    sketches_df = make_df(spark, pairs, "edits long, a string, b string").select(
        "edits", *sketches
    )
    accepted_count = count_if(similarity.is_plausible(col("a"), col("b")))
    assert dict(sketches_df.groupBy("edits").agg(accepted_count).collect()) == {
        20: 500,
        70: 0,
    }


def test_whole_sketches_have_no_false_negatives_at_threshold(spark):
    similarity = SimilarityConfig(shingle_words=1)
    pairs = [
        (4 * n - shortfall, 5 * n, shortfall)
        for n in range(1, 300)
        for shortfall in (0, n // 4)
    ]
    rows = [
        (*(" ".join(map(str, range(n))) for n in sizes), *sizes, shortfall)
        for *sizes, shortfall in pairs
    ]
    pairs_df = make_df(
        spark, rows, "a string, b string, size_a long, size_b long, short long"
    )
    sketches = (
        named_struct(
            lit("n_shingles"),
            f"size_{x}",
            lit("whole"),
            similarity.whole_sketch(col(x)),
        )
        for x in "ab"
    )
    results = pairs_df.select("short", similarity.is_possible(*sketches)).collect()
    assert all(is_possible for shortfall, is_possible in results if shortfall == 0)
    assert not any(is_possible for shortfall, is_possible in results if shortfall > 25)


def test_empty_input(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []
