"""All addresses, numbers and credentials in this file are synthetic test data."""

import hashlib

import pytest

from hearthline.llm import queries
from hearthline.llm.pii import detect_pii, fit_pii_detector, redact
from hearthline.llm.pii_candidates import VALIDATED_KINDS
from hearthline.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def detector(spark):
    return fit_pii_detector(generate_synthetic_examples(spark))


def test_sample_corpus_matches_brute_force_and_clean_texts_are_not_flagged(
    spark, sample_dir
):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_validated_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in VALIDATED_KINDS
        )
        assert row.spans.startswith(serialized_spans)
        assert ("secret" in row.spans) == ('token = "' in texts[row.doc_id].lower())
        assert (
            row.spans == serialized_spans
            or sum(map(str.isdigit, texts[row.doc_id])) >= 7
        )


def test_validated_spans_use_leftmost_match_without_retrying(spark, detector):
    texts = [
        "é😀 a@b.c_d@e.f x@y @z.example a@@b.c\nq.r+s@mail.example.org.",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 0000255.0.0.1 1.2.3.256",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 9 4111111111111111, 4111  1111 1111 1111",
        "+1 (555) 555-0100 +1 555 +49 30 555 0100 0100 0100, +1 555 555 0100 10.0.0.1",
    ]
    for row in detect_pii(make_df(spark, enumerate(texts)), detector).collect():
        actual = {
            (s.kind, s.start, s.end) for s in row.spans if s.kind in VALIDATED_KINDS
        }
        assert actual == set(brute_force.find_validated_spans(row.text))


def test_context_disambiguates_similar_candidates(spark, detector):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    cases = {
        f'export token = "{key}" now': 'export token = "[SECRET]" now',
        f"fixed in commit {key} today": None,
        "please call 5550104477 later": "please call [CONTACT] later",
        "see order #5550104477 there": None,
        "paid with 9807 9157 6280 4490 twice": "paid with [ACCOUNT] twice",
        "write to jo.doe [at] example [dot] com soon": "write to [CONTACT] soon",
        "mail jo@example.com from 10.0.0.1.": "mail [EMAIL] from [IP].",
        "Version 2.0, released 2021-03-14, pi is 3.14159265": None,
    }
    redacted = redact(detect_pii(make_df(spark, enumerate(cases)), detector)).collect()
    assert [row.text for row in sorted(redacted)] == [
        expected or text for text, expected in cases.items()
    ]


def test_recall_and_precision_on_held_out_examples(spark, detector):
    held_out_df = (
        generate_synthetic_examples(spark, 23_000)
        .where("doc_id >= 20000")
        .withColumnRenamed("spans", "truth")
    )
    expected, predicted = set(), set()
    for row in detect_pii(held_out_df, detector).collect():
        expected |= {(row.doc_id, i) for s in row.truth for i in range(s.start, s.end)}
        predicted |= {(row.doc_id, i) for s in row.spans for i in range(s.start, s.end)}
    assert len(predicted & expected) / len(expected) > 0.98
    assert len(predicted & expected) / len(predicted) > 0.95


def test_edge_case_rows(spark, detector):
    long_text = (
        f"{'a' * 300_000}@ {'1' * 300_000} {random_text(1, 100_000)} jo@example.com"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "x@y.zz"),
        (4, "x@y.zz"),
        (4, "no"),
        (None, "x@y.zz"),
    ]
    detected_df = detect_pii(with_clashing_columns(make_df(spark, docs)), detector)
    rows = redact(detected_df).collect()
    assert sorted(str(row.text)[-7:] for row in rows) == [
        "",
        "None",
        *["[EMAIL]"] * 4,
        "no",
    ]
    assert preserves_clashing_columns(rows)


def test_empty_input_and_empty_training_set(spark, detector):
    assert detect_pii(make_df(spark, []), detector).collect() == []
    untrained_detector = fit_pii_detector(generate_synthetic_examples(spark, 0))
    detected_df = detect_pii(
        make_df(spark, [(1, "x@y.zz, call 555-010-4477")]), untrained_detector
    )
    assert [span.kind for span in detected_df.first().spans] == ["email"]
