"""Extract candidate PII spans and build features from their format and context."""

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.llm.frames import DOCUMENT_KEY, with_document_key

# Spans of these kinds pass strict format validation and are always treated as PII.
VALIDATED_KINDS = ("email", "ip", "card", "phone")
# Spans of these kinds are only candidates: card-like numbers, loosely formatted phone numbers and
# email addresses, IPv6 addresses, national ID numbers, and keys or tokens.
PROPOSED_KINDS = ("account", "contact", "host", "identity", "secret")

_CANDIDATE_SCHEMA = "kind string, start long, end long, value string, before string, after string, luhn boolean"
_CONTEXT_CHARS = 32
_BATCH_ROWS = 10_000
_MAX_DIGIT_GROUPS = 6

# Candidates never span lines, and only lines that match this pattern are scanned.
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
# The domain is optional so that a word without one is consumed once, not retried at every letter.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_GROUP_PATTERN = re.compile(r"[+(]?([0-9]+)")
_GROUP_SEPARATOR_PATTERN = re.compile(r"\)?[ ./-]?")
_LOOSE_PATTERNS = {
    "contact": re.compile(
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+"
    ),
    "host": re.compile(r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
    "secret": re.compile(r"[A-Za-z0-9_-]{20,}"),
}

# Each pattern's match count within a candidate becomes a feature.
_COUNT_PATTERNS = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    "[0-9]+",
    " ",
    r"\.",
    "-",
    "/",
    ":",
    "_",
)
_SHAPE_PATTERNS = (
    r"^\+",
    r"^\(",
    r"^[^(]*\)",
    "^0",
    "(^|[^0-9])(19|20)[0-9]{2}([^0-9]|$)",
    "::",
)
# Patterns for the text immediately before and after a candidate.
_LEFT_CONTEXT_PATTERNS = (
    r"[\p{L}0-9]$",
    r"[0-9]\)? $",
    r"[0-9]\)?[./:-]$",
    r"""["']$""",
    "[#/]$",
    "[:=] *.?$",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^[\p{L}0-9]",
    r"^\)? \(?[0-9]",
    r"^\)?[.,/:-][0-9]",
    r"^\)",
)
# Keywords that precede contact details, an account, a credential, or a non-PII number.
_KEYWORD_PATTERNS = (
    "phone|tel|call|mobile|fax|contact|mail",
    "card|visa|account|iban|ssn|social",
    "token|key|secret|password|bearer|auth",
    "order|invoice|isbn|version|build|commit|sha|checksum|time|date|total|population|tracking",
)


def extract_candidates(docs: DataFrame) -> DataFrame:
    """Return each candidate's document key, `kind`, `start`, `end` and `features`.

    Candidate spans may overlap.
    """
    texts = with_document_key(docs).select(*DOCUMENT_KEY, "text")
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_CANDIDATE_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefiltered = batch.filter(
                pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
            )
            rows = zip(*(column.to_pylist() for column in prefiltered.columns))
            candidate_rows = (
                (*key, *candidate)
                for *key, text in rows
                for candidate in _find_candidates_in_text(text)
            )
            while output_rows := list(islice(candidate_rows, _BATCH_ROWS)):
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    candidates = texts.mapInArrow(scan_batches, schema)
    return candidates.select(
        *DOCUMENT_KEY, "kind", "start", "end", _build_features().alias("features")
    )


def _build_features() -> Column:
    value = col("value")
    before = col("before")
    after = col("after")
    group_lengths = transform(regexp_extract_all(value, lit("[0-9]+"), 0), length)
    features = [
        *(col("kind") == kind for kind in PROPOSED_KINDS),
        col("luhn"),
        length(value),
        size(array_distinct(split(value, ""))),
        array_min(group_lengths),
        array_max(group_lengths),
        *(try_element_at(group_lengths, lit(index)) for index in (1, -1)),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        *(before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(after.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
        *(
            before.rlike(rf"(?i)(?<!\p{{L}})({keywords})(?!\p{{L}})")
            for keywords in _KEYWORD_PATTERNS
        ),
    ]
    return array(*(coalesce(feature.cast("int"), lit(0)) for feature in features))


def _find_candidates_in_text(text: str) -> Iterator[tuple]:
    offset = 0
    for line in text.split("\n"):
        if re.search(_PREFILTER_PATTERN, line):
            for kind, start, end in (
                *_find_validated_spans(line),
                *_find_number_spans(line),
                *_find_loose_spans(line),
            ):
                value = line[start:end]
                context = (
                    line[max(0, start - _CONTEXT_CHARS) : start],
                    line[end : end + _CONTEXT_CHARS],
                )
                yield kind, offset + start, offset + end, value, *context, _is_card(
                    value
                )
        offset += len(line) + 1


def _find_validated_spans(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    if "@" in line:
        yield from (
            ("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(line)
            if match[1]
        )
    validators = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in validators:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid(match[0])
        )


def _find_number_spans(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield every sequence of adjacent digit groups with 7 to 19 digits in total."""
    groups = list(_DIGIT_GROUP_PATTERN.finditer(line))
    for index, first_group in enumerate(groups):
        lengths, end = [], first_group.start()
        for group in groups[index : index + _MAX_DIGIT_GROUPS]:
            if not _GROUP_SEPARATOR_PATTERN.fullmatch(line, end, group.start()):
                break
            lengths = [*lengths, len(group[1])]
            end = group.end()
            if lengths == [3, 2, 4]:
                yield "identity", first_group.start(), end
            elif 7 <= sum(lengths) <= 19:
                is_account = sum(lengths) >= 13 and not first_group[0].startswith("+")
                yield "account" if is_account else "contact", first_group.start(), end


def _find_loose_spans(line: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _LOOSE_PATTERNS.items():
        yield from ((kind, *match.span()) for match in pattern.finditer(line))


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]
