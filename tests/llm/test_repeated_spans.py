import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import queries
from hearthline.llm.block_sort import count_smaller, pack_columns, unpack_columns
from hearthline.llm.difference_cover import find_repeated_prefixes
from hearthline.llm.repeated_spans import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def results_by_doc_id(rows):
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.remaining))
        for row in rows
    }


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force.remove_repeated_bytes(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 100
    )
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert len(rows) == len(expected)
    for doc_id, *stats in rows:
        ranges, remaining = expected[doc_id]
        num_removed = sum(end - start for start, end in ranges)
        assert stats == [
            num_removed + len(remaining),
            num_removed,
            len(ranges),
            hashlib.sha256(remaining).hexdigest(),
        ]


@pytest.mark.parametrize("length", [13, 44, 130])
def test_suffix_array_repeats_match_brute_force(spark, length):
    """Use slightly mutated substrings of one two-symbol text to produce many long near matches."""
    rng = random.Random(length)
    strings = []
    seen = set()
    expected = set()
    source = bytes(rng.choices(b"\0\xff", k=700))
    for index in range(80):
        data = bytearray(source[rng.randrange(400) :][: rng.randint(1, 300)])
        data[rng.randrange(len(data))] ^= 0xFF
        strings.append((index % 7, 1000 * index, bytes(data)))
        for start in range(len(data) - length + 1):
            if (window := bytes(data[start : start + length])) in seen:
                expected.add(1000 * index + start)
            seen.add(window)
    runs_df = find_repeated_prefixes(
        make_df(spark, strings, "block long, position long, data binary"), length, 300
    )
    actual = [
        run.position + run.offset + i
        for run in runs_df.collect()
        for i in range(run.suffixes)
    ]
    assert sorted(actual) == sorted(expected)


def test_edge_case_rows(spark):
    passage = random_text(1, 40)[:100]
    long_text = random_text(2, 40_000)
    texts = [
        None,
        "",
        passage,
        passage[:99],
        f"x{passage}y",
        passage[:50],
        passage[50:],
        "é" * 101,
    ]
    texts += ["ab" * 70_000, long_text, f"{long_text[65_000:66_000]} ü {long_text[7:]}"]
    docs = [(-5 + 3 * i, text) for i, text in enumerate(texts)]
    docs_df = with_clashing_columns(
        make_df(spark, [*docs, docs[2], docs[4], (None, long_text[:150])])
    )
    actual = remove_repeated_spans(docs_df, task_bytes=20_000).collect()
    expected = brute_force.remove_repeated_bytes([*docs, (-9, long_text[:150])], 100)
    expected[None] = expected.pop(-9)
    assert all(
        results_by_doc_id([row])[row.doc_id] == expected[row.doc_id] for row in actual
    )
    assert len(actual) == len(docs) + 3
    assert preserves_clashing_columns(actual)


def test_multiple_suffix_arrays_match_brute_force(spark):
    docs = [
        (
            i,
            f"{random_text(i, 9)} {random_text(-1 - i % 3, 30)} {random_text(i + 99, 5)}",
        )
        for i in range(40)
    ]
    actual = remove_repeated_spans(
        make_df(spark, docs), length=20, array_bytes=5000
    ).collect()
    assert results_by_doc_id(actual) == brute_force.remove_repeated_bytes(docs, 20)


def test_empty_input(spark):
    assert remove_repeated_spans(make_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 255, 2**40, 2**64 - 1])] * 4), max_size=60
    )
)
def test_pack_unpack_round_trip_preserves_lexicographic_order(records):
    columns = list(np.array(records, np.uint64).reshape(-1, 4).T)
    packed_blocks = pack_columns(columns, [8] * 4, [0, len(records) // 3, len(records)])
    ranks = count_smaller(unpack_columns(packed_blocks, [8] * 4)[0])
    assert ranks.tolist() == [
        sum(other < record for other in records) for record in records
    ]
