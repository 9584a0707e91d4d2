"""Test that operators return the same rows when their lookup tables are too large to broadcast."""

import pytest

from hearthline.llm import queries
from hearthline.llm.exact_duplicates import drop_exact_duplicates
from hearthline.llm.key_filter import KeyFilter
from hearthline.llm.near_duplicates import drop_near_duplicates
from hearthline.llm.repeated_spans import remove_repeated_spans
from hearthline.session import MAX_BROADCAST_BYTES, configured
from tests.llm.support import make_df, random_text

# The last 100 texts are duplicates of the first 100.
TEXTS = [random_text(i % 300, 40) for i in range(400)]


@pytest.fixture(autouse=True)
def only_filters_are_broadcast(spark, monkeypatch):
    original_split, used_filters = KeyFilter.split, []

    def split_spy(key_filter, df):
        used_filters.append(key_filter)
        return original_split(key_filter, df)

    monkeypatch.setattr(KeyFilter, "split", split_spy)
    with configured(spark, {MAX_BROADCAST_BYTES: "4096"}):
        yield
    assert used_filters


@pytest.mark.parametrize(
    ("drop", "kept"),
    [(drop_exact_duplicates, range(100, 400)), (drop_near_duplicates, range(300))],
)
def test_keeps_one_row_per_duplicate_pair(spark, drop, kept):
    rows = drop(make_df(spark, enumerate(TEXTS))).collect()
    assert sorted(rows) == [(doc_id, TEXTS[doc_id]) for doc_id in kept]


def test_removes_repeated_spans_only_from_later_duplicates(spark):
    result_df = remove_repeated_spans(make_df(spark, enumerate(TEXTS))).select(
        "doc_id", "remaining"
    )
    assert [row.remaining.decode() for row in sorted(result_df.collect())] == TEXTS[
        :300
    ] + [""] * 100


def test_marks_only_earlier_duplicates_as_revisits(spark, tmp_path):
    pages = [
        (page_id, f"https://example.com/{page_id}", text)
        for page_id, text in enumerate(TEXTS)
    ]
    pages_df = make_df(spark, pages, "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    records_df = queries.archived_pages(spark, str(tmp_path)).select(
        "page_id", "refers_to"
    )
    assert sorted(records_df.collect()) == [
        (n, n + 300 if n < 100 else None) for n in range(400)
    ]
