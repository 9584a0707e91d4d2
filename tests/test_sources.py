import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from hearthline.files import StoragePath
from hearthline.plans.long_tables import to_long
from hearthline.scratch import (
    materialize,
    materialize_step,
    create_scratch_folder,
    scratch_scope,
)
from hearthline.session import run_concurrently
from hearthline.sources.inputs import read_download
from hearthline.sources.store import Store
from hearthline.sources.text_files import read_download_lines
from hearthline.sources.wide import LayoutError, month_columns, read_wide_csv
from tests.support import read_csv_records, make_df, collect_sorted, session_conf


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (["region_name", "state"], "no month"),
        (["state", "2020-01-31"], "no region"),
        (["region_name", "2020-01-31", "Notes"], "Notes"),
        (["region_name", "m2020_02_30"], "m2020_02_30"),
        (["region_name", "2020-01-31", "m2020_01_31"], "twice"),
    ],
)
def test_schema_drift_is_rejected(names, complaint):
    with pytest.raises(LayoutError, match=complaint):
        month_columns(names)


def test_wide_csv_derives_schema_from_header(spark, tmp_path):
    path = tmp_path / "download.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [
                [
                    "2020-03-31",
                    "RegionName",
                    "State",
                    "Metro",
                    "CountyName",
                    "2020-01-31",
                ],
                ["2.5", "01001", "KV", 'A, "B"', "", ""],
                ["NaN", "501", "KV", "", "", ""],
            ]
        )
    wide_df = read_wide_csv(spark, str(path))
    assert dict(wide_df.dtypes)["2020-01-31"] == "double"
    assert collect_sorted(to_long(wide_df)) == [
        ("01001", "KV", 'A, "B"', None, date(2020, 3, 31), 2.5)
    ]


@pytest.mark.parametrize("file", ["Zips 2026.csv", "Zips 2026.csv/one.csv"])
def test_download_reads_identically_from_file_or_directory(spark, tmp_path, file):
    def write_and_read(text: str, **options):
        catalog = {"zip_values": {"path": "Zips 2026.csv", **options}}
        (tmp_path / "inputs.json").write_text(json.dumps(catalog))
        (tmp_path / file).parent.mkdir(exist_ok=True)
        (tmp_path / file).write_text(f"RegionName,Metro,2020-01-31\n{text}")
        return read_download(spark, str(tmp_path))

    assert collect_sorted(write_and_read('"1","",""\n')) == [("1", None, None)]
    assert collect_sorted(write_and_read('1,"two\nlines",""\n', multiline=True)) == [
        ("1", "two\nlines", None)
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        write_and_read('1,"two\nlines",5\n').collect()
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        large_df = write_and_read("1,A,5\n" * 1000)
        assert large_df.select(spark_partition_id()).distinct().count() > 5
        assert large_df.count() == 1000


def test_wide_csv_rejects_duplicate_month_columns(spark, tmp_path):
    (tmp_path / "download.csv").write_text("RegionName,2020-01-31,2020-01-31\n1,2,3\n")
    with pytest.raises(LayoutError):
        read_wide_csv(spark, str(tmp_path / "download.csv"))


def test_wide_csv_raises_on_malformed_number_instead_of_returning_null(spark, tmp_path):
    # The value "12x" is deliberately malformed test data.
    (tmp_path / "download.csv").write_text("RegionName,2020-01-31\n1,12x\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_wide_csv(spark, str(tmp_path / "download.csv")).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    lines = [str(number) if number % 7 else "" for number in range(1, 500)]
    (downloads_dir / "home_value_20260516_01.csv").write_text("\n".join(lines))
    (downloads_dir / "price_cut_20260416.csv").write_bytes(b"a\r\nb\r\n")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        rows = collect_sorted(read_download_lines(spark, str(tmp_path)))
    assert [(row[1], row[4]) for row in rows] == [
        *enumerate(lines, 1),
        (1, "a"),
        (2, "b"),
    ]
    assert rows[-1][:4] == ("price_cut_20260416.csv", 2, "price_cut", date(2026, 4, 16))

    (downloads_dir / "notes.csv").write_text("a")
    with pytest.raises(PySparkException, match="notes.csv is not named"):
        read_download_lines(spark, str(tmp_path))


def test_extract_round_trip_is_lossless(spark, output_dir):
    texts = [None, "", " a ", "01001", 'a,"b"', "back\\", "two\r\nlines", "#é", "null"]
    records = [
        (text, 0.1 + index / 3e9, date(2020, 1, 31)) for index, text in enumerate(texts)
    ]
    df = make_df(spark, records, "text string, value double, month date")
    Store(spark, output_dir).extract("sample").replace(df)
    assert collect_sorted(
        Store(spark, output_dir).extract("sample").read()
    ) == collect_sorted(df)


def test_extract_path_is_stable_after_failure_between_renames(
    spark, output_dir, monkeypatch
):
    def open_extract():
        return Store(spark, output_dir).extract("sample")

    def fail_before_publish(source, target, original_rename=StoragePath.rename):
        if target.path.endswith("current"):
            raise InterruptedError
        original_rename(source, target)

    open_extract().replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "rename", fail_before_publish)
        open_extract().replace(spark.range(2))
    assert open_extract().read().count() == 2

    open_extract().replace(spark.range(5, 6))
    assert open_extract().paths() == [f"{output_dir}/extracts/sample/current"]
    assert read_csv_records(open_extract()) == (["id"], [["5"]])
    assert [Path(path).name for path in open_extract().superseded()] == [
        "000001-full",
        "000002-full",
    ]


def test_empty_extract_preserves_header(spark, output_dir):
    extract = Store(spark, output_dir).extract("sample")
    assert extract.replace(spark.range(0)).dtypes == [("id", "bigint")]
    assert read_csv_records(extract) == (["id"], [])


def test_failed_write_preserves_existing_rows(spark, output_dir):
    table = Store(spark, output_dir).table("sample")
    table.replace(spark.range(2))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert collect_sorted(table.read()) == [(0,), (1,)]
    assert collect_sorted(table.replace(spark.range(1))) == [(0,)]


def test_appended_rows_persist_until_next_overwrite(spark, output_dir):
    table = Store(spark, output_dir).table("sample")
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.replace(table.read().where("id > 0"))
    assert collect_sorted(table.read()) == [(1,)]


def test_prunes_only_old_versions_written_by_current_run(spark, output_dir):
    Store(spark, output_dir).table("sample").replace(spark.range(1))
    table = Store(spark, output_dir).table("sample")
    for _ in range(3):
        table.replace(spark.range(1))
    assert table.folder.names() == ["000001-full", "000003-full", "000004-full"]


def test_expire_removes_only_overwritten_partitions(spark, output_dir):
    store = Store(spark, output_dir)
    table = store.parted_table("sample", col("id") % 3)
    table.replace_parts([], spark.range(6))
    table.replace_parts(["0", "1"], spark.range(9, 10))
    assert [Path(path).name for path in store.superseded()] == ["part=0", "part=1"]
    store.expire()
    assert store.superseded() == []
    assert collect_sorted(store.table("sample").read()) == [(2,), (5,), (9,)]


def test_reading_missing_table_raises_file_not_found(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="sample"):
        Store(spark, output_dir).table("sample").read()


def test_intermediate_results_stay_in_checkpoint_dir_until_scope_exits(spark, tmp_path):
    with session_conf(spark, {"spark.checkpoint.dir": tmp_path}):
        with scratch_scope():
            run_concurrently(spark, lambda: materialize(spark.range(3)))
            materialized_df = materialize_step(
                spark, lambda: materialize(spark.range(3)).where("id > 0")
            )
            assert materialized_df.count() == len(list(tmp_path.iterdir())) == 2
        assert not list(tmp_path.iterdir())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
