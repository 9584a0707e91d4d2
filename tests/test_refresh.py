"""Test the command-line batch run, covering its outputs and handling of malformed input."""

import gzip
import re
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from hearthline.cli import main
from hearthline.plans import archive, refresh
from hearthline.settings import DEFAULTS
from hearthline.sources.store import Store
from hearthline.sources.text_files import read_download_lines
from hearthline.sources.wide import LayoutError
from tests.support import (
    assert_matches_sql,
    lines_table,
    month,
    get_physical_plan,
    collect_sorted,
)

MARKET_CSV = 'RegionName,RegionType,StateName,2020-01-31\n"Alder, BC",msa,BC,0.5\n'
CSV_INPUTS = {
    "zip_values": (
        "RegionName,State,Metro,CountyName,2020-01-31,2020-02-29\n"
        '30044,BC,"Alder-Birch, BC",Ash County,100000,200000\n'
        '501,BC,"Alder-Birch, BC",Elm County,100000,110000\n'
        "7,KV,,,100000,9000\n"
    ),
    "metro_sale_prices": MARKET_CSV,
    "metro_list_prices": MARKET_CSV,
    "metro_price_cuts": MARKET_CSV,
    "core_counties": "county_name,county_label\nAsh County,The Ash\n",
}
FOCUS = {
    "focus_state": "BC",
    "focus_metro_prefix": "Alder",
    "focus_market": "Alder, BC",
}
SETTINGS = replace(DEFAULTS, spot_months=(month(0),), **FOCUS)


@pytest.fixture
def csv_dir(tmp_path) -> str:
    for name, text in CSV_INPUTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


@pytest.fixture
def long_histories_dir(csv_dir) -> str:
    """Write 24 months for 20 zips in descending order. Only zip 7 changes, doubling in month 13."""
    lines = [["RegionName,State,Metro,CountyName", *map(month, range(24))]]
    for code in reversed(range(20)):
        lines.append(
            [
                code,
                "BC,Alder,Ash County",
                *[1e5] * 12,
                *[2e5 if code == 7 else 1e5] * 12,
            ]
        )
    text = "".join(",".join(map(str, line)) + "\n" for line in lines)
    Path(csv_dir, "zip_values.csv").write_text(text)
    return csv_dir


def build_cli_args(job: str, input_dir: str, output_dir: str) -> list[str]:
    overrides = [f"--set={name}={value}" for name, value in FOCUS.items()]
    path_args = ["--input", input_dir, "--output", output_dir]
    return [job, *path_args, "--set=spot_months=2020-01-31", *overrides]


def test_download_without_month_columns_is_rejected_before_any_write(
    spark, csv_dir, output_dir
):
    Path(csv_dir, "metro_price_cuts.csv").write_text("RegionName,StateName\nAlder,BC\n")
    with pytest.raises(LayoutError, match="no month"):
        refresh.full_refresh(spark, csv_dir, output_dir)
    assert not Path(output_dir).exists()


def test_cli_writes_result_when_job_does_not_write_output(spark, csv_dir, output_dir):
    assert main(build_cli_args("floor_audit", csv_dir, output_dir)) == 0
    Store(spark, output_dir).create_views()
    assert collect_sorted(spark.sql("SELECT * FROM floor_audit")) == [(6, 1, 1 / 6)]


def test_cli_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        main([*build_cli_args("floor_audit", "in", "out"), "--set", "flor=1"])
    assert "value_floor" in capsys.readouterr().err


def test_month_setting_must_be_month_end():
    with pytest.raises(ValueError, match="last day"):
        replace(DEFAULTS, boom_base_month=month(0).replace(day=1))


def test_reingesting_files_replaces_only_their_rows(spark, inputs, output_dir):
    header = "RegionName,2020-01-31"
    # The value "x" and the header "Notes" are deliberately malformed test data.
    first = {
        "a.csv": [header, "1,10", "2,x"],
        "b.csv": [header, "3,30"],
        "c.csv": [header, "4,40"],
    }
    second = {"a.csv": [header, "1,11"], "c.csv": ["Notes"]}
    third = {"d.csv": [header, "Alder,0.5"]}
    for lines in (
        lines_table(first),
        lines_table(second),
        lines_table(third, "price_cut"),
    ):
        ingested_df = archive.ingest_downloads(
            spark, inputs(download_lines=lines), output_dir
        )
    store = Store(spark, output_dir)
    assert collect_sorted(ingested_df, "series", "region", "amount") == [
        ("home_value", "00001", 11),
        ("home_value", "00003", 30),
        ("price_cut", "Alder", 0.5),
    ]
    assert store.table(archive.QUARANTINE_TABLE).read().isEmpty()
    rejected_df = store.table(archive.REFUSED_TABLE).read()
    assert collect_sorted(rejected_df, "file_name", "status") == [
        ("c.csv", "no_region")
    ]


def test_reingesting_file_preserves_partitions_from_other_loads(
    spark, inputs, output_dir
):
    values_table = Store(spark, output_dir).table(archive.VALUES_TABLE)
    path_sets = []
    for name, amount in (("a.csv", 1), ("b.csv", 2), ("a.csv", 3)):
        lines = lines_table(
            {name: ["RegionName,2020-01-31", f"1,{amount}"]}, series="é" * 300
        )
        ingested_df = archive.ingest_downloads(
            spark, inputs(download_lines=lines), output_dir
        )
        path_sets.append(set(values_table.paths()))
    assert collect_sorted(ingested_df, "series", "amount") == [
        ("é" * 300, 2),
        ("é" * 300, 3),
    ]
    assert path_sets[1] & path_sets[2] == path_sets[1] - path_sets[0] != set()


def test_only_duplicate_lines_are_shuffled(spark, awkward_dir):
    lines_df = read_download_lines(spark, awkward_dir)
    deduplicated_df = archive.deduplicate_lines(lines_df)
    plan = get_physical_plan(deduplicated_df).partition("\n\n")[0]
    assert re.findall(r"LeftAnti|LeftSemi|\bExchange", plan) == [
        "LeftAnti",
        "Exchange",
        "LeftSemi",
    ]
    assert deduplicated_df.count() == lines_df.distinct().count() < lines_df.count()


def test_raw_file_ingestion_matches_lines_table_ingestion(spark, sample_dir, tmp_path):
    lines_pdf = pd.read_parquet(
        f"{sample_dir}/download_lines.parquet"
    ).drop_duplicates()
    (tmp_path / "downloads").mkdir()
    for name, rows in lines_pdf.groupby("file_name"):
        sorted_lines = rows.set_index("line_no").line_text.reindex(
            range(1, rows.line_no.max() + 1)
        )
        (tmp_path / "downloads" / name).write_text(
            "\n".join(sorted_lines.fillna("")), "utf-8"
        )
    ingested_df = archive.ingest_downloads(spark, str(tmp_path))
    assert_matches_sql(archive.ingest_downloads, ingested_df, sample_dir)
