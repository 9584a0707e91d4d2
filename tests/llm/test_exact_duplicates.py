import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from hearthline.cross_checks import get_cross_check_sql
from hearthline.llm import queries
from hearthline.llm.exact_duplicates import DuplicateIndex, drop_exact_duplicates
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    sorted_tuples,
    random_text,
    with_clashing_columns,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends a file of documents to a folder and returns that folder."""

    def write_docs(*docs):
        make_df(spark, docs, partitions=1).write.mode("append").parquet(
            f"{tmp_path}/in box"
        )
        return f"{tmp_path}/in box"

    return write_docs


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_cross_check_sql(queries.exact_duplicates)).fetchall()
    assert sorted_tuples(
        queries.exact_duplicates(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_recovers_state_after_failure_and_restart(spark, land, output_dir, monkeypatch):
    source = land((5, "First"), (6, "other"))
    assert DuplicateIndex(spark, source, output_dir).catch_up().hits().count() == 0

    land((1, "FIRST"), (9, "first"), (7, "new"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DuplicateIndex, "_compare_texts", None)
        DuplicateIndex(spark, source, output_dir).catch_up()
    index = DuplicateIndex(spark, source, output_dir).catch_up()
    assert sorted_tuples(index.hits().select("doc_id", "first_id").collect()) == [
        (1, 5),
        (9, 5),
    ]
    groups = index.groups().select("doc_id", "keep_id", "group_size").collect()
    assert sorted_tuples(groups) == [
        (1, 9, 3),
        (5, 9, 3),
        (6, 6, 1),
        (7, 7, 1),
        (9, 9, 3),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, land):
    land((1, "aa"), (2, "bb"))
    source = land((3, "AA"), (4, "bb"), (5, "cc"))
    index = DuplicateIndex(
        spark, source, digest=lambda t: length(t).cast("string"), batch_bytes=1
    )
    groups = index.catch_up().groups().select("doc_id", "keep_id").collect()
    assert dict(groups) == {1: 3, 2: 4, 3: 3, 4: 4, 5: 5}


def test_streams_only_unfiltered_scans_in_place(spark, land):
    scan = spark.read.parquet(land((1, "a"), (2, "a"), (3, "a")))
    unfiltered, filtered = map(drop_exact_duplicates, (scan, scan.where("doc_id < 3")))
    assert (unfiltered.collect(), filtered.collect()) == ([(3, "a")], [(2, "a")])
    assert set(scan.inputFiles()) <= set(unfiltered.inputFiles())


def test_deduplicates_edge_case_rows(spark):
    long_text = random_text(1, 500_000)
    texts = [
        None,
        "",
        "É a",
        "é A",
        "é a",
        "x ",
        "x",
        long_text,
        long_text.upper(),
        f"{long_text}.",
    ]
    docs = [*enumerate(texts), (6, "x"), (None, "x"), (None, "alone")]
    deduplicated = drop_exact_duplicates(
        with_clashing_columns(make_df(spark, docs))
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == [*"1245689", "None"]
    assert preserves_clashing_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_df(spark, [])).collect() == []
