import csv
import io
import math
import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from hearthline.functions.csv_records import (
    is_plain_decimal,
    iso_date,
    plain_decimal,
    split_record,
)
from hearthline.functions.dates import month_range, shift_month
from hearthline.functions.numeric import finite, growth_rate, midpoint, abs_change_ratio
from hearthline.functions.text import folder_name, metro_key, pad_code, strip_literal
from tests.support import make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = make_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_finite_nulls_out_nan_infinity_and_values_at_or_below_floor(apply):
    values = [None, math.nan, math.inf, -math.inf, -1.0, 10_000.0, 10_000.01]
    assert apply(finite, values, "double") == [None] * 4 + values[4:]
    assert apply(lambda value: finite(value, 10_000), values, "double") == [
        None
    ] * 6 + [10_000.01]


def test_growth_from_zero_is_null(apply):
    assert apply(lambda prior: growth_rate(lit(3.0), prior), [2.0, 0.0], "double") == [
        0.5,
        None,
    ]


def test_swing_threshold_flags_sixty_percent_increase_but_not_decrease(apply):
    over_limit = apply(
        lambda value: abs_change_ratio(value, lit(1e5)) > 0.6, [1.6e5, 4e4], "double"
    )
    assert over_limit == [True, False]


def test_midpoint_does_not_overflow(apply):
    assert apply(lambda value: midpoint(value, value), [1.7e308], "double") == [1.7e308]


def test_pad_code_zero_pads_without_truncating(apply):
    assert apply(pad_code, [1001, 30044, 1234567], "long") == [
        "01001",
        "30044",
        "1234567",
    ]


def test_strip_literal_removes_every_occurrence(apply):
    names = ["Pike County", "X County County", None]
    assert apply(lambda name: strip_literal(name, " County"), names) == [
        "Pike",
        "X",
        None,
    ]


def test_metro_key_ignores_ascii_case_and_surrounding_spaces_only(apply):
    names = ["Alder-Birch, AB-CD", " alder ,x, ab ", "ÉLAN, AB", "No comma"]
    assert apply(metro_key, names) == ["alder,ab", "alder,ab", "Élan,ab", None]


def test_folder_names_are_short_path_safe_and_unique(apply):
    names = [
        "KV",
        "KV ",
        "KV\n",
        "",
        "_hidden",
        "a/b=%é+",
        "é" * 300,
        "x" * 300,
        "x" * 301,
    ]
    folders = apply(folder_name, names)
    assert folders[0] == "KV" and len(set(folders)) == len(names)
    assert all(re.fullmatch("[A-Za-z0-9-]{1,50}", folder) for folder in folders)


def test_plain_decimal_round_trips_without_precision_loss(apply):
    values = [0.0, -1.5, 1e7, 12345678.9, 1 / 3e9, 2e23, 1.7976931348623157e308, 5e-324]
    values += [
        random.Random(power).random() * 10.0**power for power in range(-300, 300)
    ]
    formatted = apply(plain_decimal, values, "double")
    assert list(map(float, formatted)) == values
    assert all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) for text in formatted)


def test_split_record_parses_csv_writer_output(apply):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a1 ,"\n\\é', k=rng.randrange(4)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(300)
    ]
    records.append(['say "so"' * 5000, *["1.5"] * 20_000])

    def serialize_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert apply(split_record, map(serialize_record, records)) == records


def test_split_record_returns_null_for_malformed_quoting(apply):
    # The malformed lines are synthetic test cases.
    assert apply(split_record, ['a,"b', 'a"b', '"a"b', ' "a"', None]) == [None] * 5


def test_split_record_matches_csv_grammar_on_all_short_lines(apply):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a,"', repeat=length)
    ]
    field_pattern = r'"(?:[^"]|"")*"|[^",]*'
    record_re = re.compile(f"(?:{field_pattern})(?:,(?:{field_pattern}))*")
    expected = [
        next(csv.reader([line])) if record_re.fullmatch(line) else None
        for line in lines
    ]
    assert apply(split_record, lines) == expected


def test_is_plain_decimal_rejects_other_number_formats(apply):
    assert all(apply(is_plain_decimal, ["0", "-12", "3.25"]))
    assert not any(
        apply(is_plain_decimal, ["", "1e5", "+1", ".5", "1.", " 1", "1\n", "١"])
    )


def test_iso_date_parses_only_strict_valid_dates(apply):
    date_strings = ["2012-01-31", "2012-02-30", "2012-1-31", "2012-01-31 ", "1/31/2012"]
    assert apply(iso_date, date_strings) == [date(2012, 1, 31), None, None, None, None]


def test_shift_month_returns_month_end():
    assert shift_month(date(2023, 2, 28), 12) == date(2024, 2, 29)
    assert shift_month(date(2024, 1, 31), -1) == date(2023, 12, 31)


def test_month_range_fills_gaps_and_rejects_duplicate_months():
    first, last = date(2020, 1, 31), date(2020, 3, 31)
    assert month_range([last, first]) == (first, date(2020, 2, 29), last)
    with pytest.raises(ValueError, match="2020-01"):
        month_range([first, date(2020, 1, 15)])
