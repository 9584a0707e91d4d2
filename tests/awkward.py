"""Synthetic input tables with every kind of dirty data, at far higher rates than real inputs."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from hearthline.functions.dates import shift_month
from tests.support import (
    FOCUS_METRO,
    feed_table,
    lines_table,
    market_table,
    update,
    zip_row,
    zip_table,
)

FIRST_MONTH = date(2010, 1, 31)
MONTHS = 199

EDGE_CASE_VALUES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    10_000.0,
    10_000.01,
    9e7,
)
INVALID_NUMBERS = ("1e5", " 1", "1.", ".5", "+1", "NaN", "١", '"1,234"', '"1\n"')
STATES = ("KV", "KV", "KV", "BC", "BC", "KV ", "kv", "", "01", "a/b=%é", "ALL", None)
METROS = (
    FOCUS_METRO,
    FOCUS_METRO,
    FOCUS_METRO,
    "Kelvarra Falls, BC",
    " Kelvarra, KV",
    'Río "Old" Town-Ash, BC-KV',
    "ALDER -Birch, ab ",
    "No comma",
    "",
    None,
)
COUNTIES = (
    "Dunmarrow County",
    "Dunmarrow County",
    "Saint Orlevan County",
    "Dunmarrow",
    " Old County Line County ",
    'Line\r\nbreak\\, "quoted"',
    "",
    None,
)
MARKETS = (
    "Whole Nation",
    "Kelvarra, KV",
    "kelvarra, KV ",
    "Kelvarra Falls, BC",
    'RÍo "Old" Town, BC',
    "alder, AB",
    "No comma",
    "Flat, ZZ",
)


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    zips = _make_zip_rows(rng)
    return {
        "zip_values": zip_table(zips, FIRST_MONTH, MONTHS),
        "zip_values_prior": zip_table(
            _make_prior_zip_rows(zips, rng), FIRST_MONTH, MONTHS - 1
        ),
        "metro_sale_prices": _make_market_table(
            rng, MARKETS, date(2018, 8, 31), 95, 300_000
        ),
        "metro_list_prices": _make_market_table(
            rng, MARKETS[:-2], date(2018, 3, 31), 101, 300_000
        ),
        "metro_price_cuts": _make_market_table(
            rng, (*MARKETS, "Extra, XX"), date(2018, 3, 31), 101, 0.2
        ),
        "value_feed": _make_feed_table(rng, [row["region_name"] for row in zips[:25]]),
        "download_lines": _make_lines_table(),
    }


def _random_walk(
    rng: random.Random, level: float, num_months: int, volatility: float = 0.01
) -> list:
    values = []
    for _ in range(num_months):
        level *= math.exp(rng.gauss(0.002, volatility))
        values.append(rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.04 else level)
    return values


def _make_zip_rows(rng: random.Random) -> list[dict]:
    rows = []
    for zip_code in rng.sample([*range(1, 40), *range(99_980, 100_020)], 70):
        values = _random_walk(
            rng, rng.uniform(60_000, 400_000), rng.choice((MONTHS,) * 4 + (150,))
        )
        leading_nulls = rng.choice((0, 0, 0, 40, 190))
        values[:leading_nulls] = [None] * leading_nulls
        rows.append(
            zip_row(zip_code, values, *map(rng.choice, (STATES, METROS, COUNTIES)))
        )
    for zip_code, county in enumerate(COUNTIES, start=400):
        rows.append(
            zip_row(zip_code, _random_walk(rng, 200_000, MONTHS), county=county)
        )
    duplicate_series = _random_walk(rng, 150_000, MONTHS)
    swing_series = [
        100_000.0,
        160_000.0,
        100_000.0,
        40_000.0,
        *[150_000.0] * (MONTHS - 4),
    ]
    return [
        *rows,
        *(
            zip_row(zip_code, duplicate_series)
            for zip_code in (*range(500, 507), 1_000_000)
        ),
        zip_row(600, swing_series),
        zip_row(601, [], state="ZZ", metro="Empty, ZZ"),
        zip_row(602, [50_000.0] * MONTHS, state="FF", metro="Flat, ZZ"),
    ]


def _make_prior_zip_rows(zips: list[dict], rng: random.Random) -> list[dict]:
    def maybe_revise(value):
        return (
            rng.choice((*EDGE_CASE_VALUES, 123_456.0)) if rng.random() < 0.05 else value
        )

    rows = [
        {**row, "values": [maybe_revise(value) for value in row["values"]]}
        for row in zips[3:]
    ]
    for row in rng.sample(rows, 20):
        row[rng.choice(("state", "metro", "county_name"))] = rng.choice(
            (None, "", "KV")
        )
    return [*rows, zip_row(700, [20_000.0], None, None, None)]


def _make_market_table(
    rng: random.Random, names, first_month: date, num_months: int, level: float
) -> pa.Table:
    series = {name: _random_walk(rng, level, num_months, 0.02) for name in names}
    if "Flat, ZZ" in series:
        series["Flat, ZZ"] = [level] * num_months
    series["alder, AB"][: num_months - 18] = [None] * (num_months - 18)
    return market_table(series, first_month)


def _make_feed_table(rng: random.Random, zip_codes: list[int]) -> pa.Table:
    updates = []
    for update_id in rng.sample(range(10_000), 600):
        # The base timestamp falls in an hour that daylight saving time skips in North America.
        published_at = datetime(2027, 3, 14, 2, 30) + timedelta(
            hours=rng.randrange(-12, 12) * 360
        )
        delay = rng.choice((-0.5, 0, 1800, 86_400, 86_400.000001, 75 * 86_400))
        key = rng.choice([*zip_codes, 800, 801]), shift_month(
            date(2026, 7, 31), rng.randrange(-3, 6)
        )
        edge_case_keys = (
            (zip_codes[0], date(2026, 8, 31)),
            (key[0], FIRST_MONTH),
            (key[0], date(1999, 12, 15)),
        )
        updates.append(
            update(
                update_id,
                *rng.choice((key, key, key, *edge_case_keys)),
                rng.choice(
                    (*EDGE_CASE_VALUES, *[200_000.0] * 4, *[rng.uniform(1e5, 4e5)] * 8)
                ),
                published_at,
                published_at + timedelta(seconds=delay),
                state=rng.choice(STATES),
                metro=rng.choice(METROS),
                county_name=rng.choice(COUNTIES),
            )
        )
    return feed_table([*updates, *rng.sample(updates, 40), *updates[:1] * 200])


def _make_lines_table() -> pa.Table:
    header = "RegionName,State,Metro,2010-06-30,2020-06-30"
    valid_line = '501,KV,"A, ""B""",20000.5,30000'
    zip_files = {
        "good.csv": [
            header,
            valid_line,
            valid_line,
            '1234567,,"",,"40000"',
            " 7 , KV,x,-5,10000",
            '8,KV,"two\nlines",50000,',
            *(f"9,KV,m,{invalid_number},60000" for invalid_number in INVALID_NUMBERS),
            ",KV,m,70000,70000",
            '"",KV,m,70000,70000',
            '9,KV,"open,1,2',
            '9,KV,in"side,1,2',
            '9,KV,"closed"early,1,2',
            "9,KV,m,1",
            "9,KV,m,1,2,",
            "",
            None,
            header,
        ],
        "reordered.csv": [
            '"2020-06-30",StateName,RegionName,CountyName',
            "80000,BC,42,Ash County",
        ],
        "repeated.csv": ["RegionName,2020-06-30,2020-06-30", "1,90000,11"],
        "no_region.csv": ["State,2020-06-30", "KV,95000"],
        "stray.csv": ["RegionName,2020-02-30,2020-06-30", "1,2,96000"],
        "spaced.csv": ["RegionName, 2020-06-30", "1,2"],
        "no_months.csv": ["RegionName,State", "1,KV"],
        "no_data.csv": [header],
        "null_header.csv": [None, valid_line],
        "empty_header.csv": ["", valid_line],
        "broken_header.csv": ['RegionName,"2020-06-30', "1,2"],
    }
    metro_files = {
        "metro.csv": ["RegionName,StateName,2020-06-30", '"A,B",AB,0.25', "Z,,99000"]
    }
    lines = [lines_table(zip_files), lines_table(metro_files, "price_cut")]
    headerless = lines_table({"headless.csv": [header, valid_line]}).slice(1)
    return pa.concat_tables([*lines, headerless, lines[0].slice(0, 8)])
