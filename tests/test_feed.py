"""Tests for release feed ingestion: batching, late and duplicate updates, and failure recovery."""

import os
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline.plans import feed
from hearthline.plans.feed import (
    IncrementalGrowthTable,
    IncrementalValueTable,
    normalize_feed_columns,
)
from hearthline.plans.staging import build_staged_panel
from hearthline.session import MAX_BATCH_BYTES, MAX_BROADCAST_BYTES
from hearthline.settings import DEFAULTS
from hearthline.sources.inputs import FEED_SCHEMA
from hearthline.sources.store import PartitionedTable, Store, Table
from hearthline.streaming import intake, views
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    feed_table,
    month,
    collect_sorted,
    session_conf,
    count_shuffled_rows,
    update,
    write_inputs,
    zip_row,
    zip_table,
)

OLDER = datetime(2026, 9, 1)
NEWER = datetime(2026, 10, 1)
NEW_BATCH = [update(1, 1, month(0), None, NEWER), update(2, 1, month(2), 4e5, NEWER)]
LATE_BATCH = [update(3, 1, month(0), 5e4, OLDER), update(4, 1, month(2), None, OLDER)]


@pytest.fixture(autouse=True)
def consolidate_early(monkeypatch):
    monkeypatch.setattr("hearthline.sources.store._MAX_APPENDS", 2)


@pytest.fixture
def download(spark):
    return spark.createDataFrame(zip_table([zip_row(1, [1e5, 2e5]), zip_row(2, [3e5])]))


def make_batch(spark, updates):
    return normalize_feed_columns(
        spark.createDataFrame(feed_table(updates), FEED_SCHEMA)
    )


def test_late_stale_updates_do_not_restore_or_delete_rows(spark, download):
    target = IncrementalValueTable(Store(spark))
    target.load(download)
    expected = [
        ("00001", month(1), 2e5),
        ("00001", month(2), 4e5),
        ("00002", month(0), 3e5),
    ]
    for updates in (NEW_BATCH, LATE_BATCH, NEW_BATCH):
        target.apply(make_batch(spark, updates))
        assert (
            collect_sorted(target.table.read(), "zip_code", "month", "home_value")
            == expected
        )
        assert (
            collect_sorted(target.table.compact(), "zip_code", "month", "home_value")
            == expected
        )


def test_changes_over_broadcast_limit_do_not_shuffle_unchanged_rows(spark):
    target = IncrementalValueTable(Store(spark))
    codes = range(200)
    target.load(
        spark.createDataFrame(zip_table([zip_row(code, [1e5] * 50) for code in codes]))
    )
    revised = {code: 2e5 if code % 2 else None for code in codes}
    target.apply(
        make_batch(
            spark,
            [update(code, code, month(7), revised[code], NEWER) for code in codes],
        )
    )
    values = (
        (code, i, revised[code] if i == 7 else 1e5) for code in codes for i in range(50)
    )
    expected = [(f"{code:05d}", month(i), value) for code, i, value in values if value]
    with session_conf(spark, {MAX_BROADCAST_BYTES: 4096}):
        merged_df = target.table.read()
        assert collect_sorted(merged_df, "zip_code", "month", "home_value") == expected
        assert 0 < count_shuffled_rows(merged_df) < len(expected) / 10


@pytest.fixture
def revised_growth(spark):
    """Yield a growth table of 60 zips over 50 months with too many changed keys to broadcast."""
    # The duplicate zip and the null zip code are synthetic test cases.
    zips = zip_table([zip_row(code, [1e5] * 50) for code in [*range(58), 7, None]])
    target = IncrementalGrowthTable(
        Store(spark),
        build_staged_panel(spark.createDataFrame(zips), DEFAULTS),
        DEFAULTS,
    )
    target.load()
    values = {code: 2e5 if code % 2 else None for code in range(58)}
    updates = [
        update(code, code, month(47), value, NEWER) for code, value in values.items()
    ]
    target.apply(make_batch(spark, updates))
    with session_conf(spark, {MAX_BROADCAST_BYTES: 4096}):
        yield target.table


def test_compacting_many_changes_scans_the_table_once(revised_growth, rows_read):
    expected = collect_sorted(revised_growth.read())
    change_count = revised_growth.changes.read().count()
    main_reads = rows_read("live_zip_growth")
    change_reads = rows_read("live_zip_growth_changes")
    compacted_df = revised_growth.compact()
    assert 3000 <= main_reads.value < 3300 and change_reads.value == 4 * change_count
    assert (
        collect_sorted(compacted_df)
        == collect_sorted(revised_growth.compact())
        == expected
    )
    codes = [row[0] for row in expected]
    assert [codes.count(code) for code in ("00006", "00007", None)] == [
        49,
        2 * 47 + 3,
        50,
    ]


def test_interrupted_compaction_leaves_the_table_unchanged(revised_growth, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    original_rows = collect_sorted(revised_growth.main.read())
    expected = collect_sorted(revised_growth.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_commit)
        revised_growth.compact()
    assert collect_sorted(revised_growth.main.read()) == original_rows
    revised_growth.compact()
    revised_growth.main.expire()
    assert collect_sorted(revised_growth.main.read()) == expected


@pytest.mark.parametrize("stored", [[None, None], [1e5, None], [None, 1e5]])
def test_compaction_handles_changes_matching_no_rows_or_all_rows(spark, stored):
    target = IncrementalValueTable(Store(spark))
    codes = range(60)
    target.load(
        spark.createDataFrame(zip_table([zip_row(code, stored) for code in codes]))
    )
    target.apply(
        make_batch(spark, [update(code, code, month(1), 2e5, NEWER) for code in codes])
    )
    with session_conf(spark, {MAX_BROADCAST_BYTES: 4096}):
        compacted_rows = collect_sorted(
            target.table.compact(), "zip_code", "month", "home_value"
        )
    values = [(month(i), value) for i, value in enumerate([stored[0], 2e5]) if value]
    assert compacted_rows == [
        (f"{code:05d}", *value) for code in codes for value in values
    ]


def test_deleting_first_value_rebases_only_the_affected_zip(spark, download):
    target = IncrementalGrowthTable(
        Store(spark), build_staged_panel(download, DEFAULTS), DEFAULTS
    )
    target.load()
    expected = [("00001", month(1), 1), ("00001", month(2), 2), ("00002", month(0), 1)]
    for updates in (NEW_BATCH, LATE_BATCH, NEW_BATCH):
        target.apply(make_batch(spark, updates))
        assert (
            collect_sorted(target.table.read(), "zip_code", "month", "index_vs_start")
            == expected
        )
    assert set(collect_sorted(target.table.changes.read(), "zip_code")) == {("00001",)}


def test_changed_months_and_latest_updates_share_one_scan(spark, download, rows_read):
    target = IncrementalGrowthTable(
        Store(spark), build_staged_panel(download, DEFAULTS), DEFAULTS
    )
    target.load()
    update_reads = rows_read("live_zip_growth_updates")
    target.apply(make_batch(spark, NEW_BATCH))
    # The other scans measure the size of the affected zips, broadcast them, and find the deletes.
    assert update_reads.value == 4 * len(NEW_BATCH)


def test_batch_does_not_rewrite_rows_for_earlier_updates(spark):
    zips_df = spark.createDataFrame(zip_table([zip_row(1, [1e5] * 60)]))
    target = IncrementalGrowthTable(
        Store(spark), build_staged_panel(zips_df, DEFAULTS), DEFAULTS
    )
    target.load()
    # The duplicate deliveries and the updates with a null zip are synthetic test cases.
    for i in (5, 30):
        updates = [
            update(i, 1, month(i), 2e5, NEWER),
            update(-i, None, month(i), 3e5, NEWER),
        ]
        target.apply(make_batch(spark, updates * 2))
    assert target.table.changes.read().count() == 2 * 13
    revised_df = target.table.read().where("home_value > 1e5")
    assert collect_sorted(revised_df, "zip_code", "month") == [
        ("00001", month(5)),
        ("00001", month(30)),
    ]


@pytest.mark.parametrize("at, value", [(5, 3e5), (5, None), (10, 3e5)])
def test_change_to_early_month_rewrites_only_the_affected_year(
    spark, inputs, at, value
):
    values = [None if i == 10 else 1e5 + i for i in range(60)]
    zips = zip_table([zip_row(1, values)])
    updates = [update(1, 1, month(at), value, NEWER)]
    target = IncrementalGrowthTable(
        Store(spark),
        build_staged_panel(spark.createDataFrame(zips), DEFAULTS),
        DEFAULTS,
    )
    target.load()
    target.apply(make_batch(spark, updates))
    input_dir = inputs(
        zip_values=zips, zip_values_prior=zips, value_feed=feed_table(updates)
    )
    assert_matches_sql(feed.incremental_zip_growth, target.table.read(), input_dir)
    assert target.table.changes.read().count() == 13


@pytest.mark.parametrize("job", [feed.upsert_value_feed, feed.incremental_zip_growth])
def test_rerun_with_different_batch_count_is_idempotent(
    spark, awkward_dir, output_dir, job
):
    for num_batches in (1, 5):
        result_df = job(
            spark, awkward_dir, output_dir, replace(DEFAULTS, batches=num_batches)
        )
        assert_matches_sql(job, result_df, awkward_dir)


@pytest.fixture
def landing(tmp_path):
    """Return a factory that sets up an input directory and a writer for the streamed table.

    The table is split into four chunks. The writer saves each requested chunk as a Parquet
    file, giving higher-numbered chunks older modification times.
    """
    tables = make_edge_case_tables()

    def prepare_source(table_name: str):
        source_table = tables.pop(table_name)
        input_dir = write_inputs(tmp_path / "input", **tables)
        source_dir = Path(input_dir, f"{table_name}.parquet")
        source_dir.mkdir()

        def write_chunks(*chunk_ids: int) -> None:
            for chunk_id in chunk_ids:
                chunk = source_table.take(list(range(chunk_id, len(source_table), 4)))
                pq.write_table(chunk, source_dir / f"{chunk_id}.parquet")
                mtime = (NEWER - timedelta(days=75 * chunk_id)).timestamp()
                os.utime(source_dir / f"{chunk_id}.parquet", (mtime, mtime))

        return input_dir, write_chunks

    return prepare_source


@pytest.mark.parametrize(
    "job",
    [
        intake.stream_feed_intake,
        intake.stream_yoy_growth,
        views.stream_current_values,
        views.stream_metro_monthly,
        views.stream_swing_alerts,
        views.stream_release_monitor,
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, landing, output_dir, monkeypatch, job
):
    input_dir, write_chunks = landing("value_feed")
    write_chunks(0)
    assert_matches_sql(job, job(spark, input_dir, output_dir), input_dir)

    def fail_after(write):
        def write_then_fail(*args):
            write(*args)
            raise InterruptedError

        return write_then_fail

    write_chunks(1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_after(Table.append))
        patch.setattr(
            PartitionedTable,
            "replace_parts",
            fail_after(PartitionedTable.replace_parts),
        )
        job(spark, input_dir, output_dir)
    assert_matches_sql(job, job(spark, input_dir, output_dir), input_dir)


@pytest.mark.parametrize(
    "job",
    [
        views.stream_current_values,
        views.stream_metro_monthly,
        views.stream_swing_alerts,
    ],
)
def test_small_batch_reads_and_writes_only_the_affected_partition(
    spark, inputs, output_dir, monkeypatch, job
):
    zips = zip_table([zip_row(code, [1e5]) for code in range(200)])
    input_dir = inputs(zip_values=zips, zip_values_prior=zips)
    source_dir = Path(input_dir, "value_feed.parquet")
    source_dir.mkdir()
    history = [update(n, n % 200, month(1 + n // 200), 2e5, OLDER) for n in range(2000)]
    pq.write_table(feed_table(history), source_dir / "history.parquet")
    job(spark, input_dir, output_dir)
    existing_paths = set(Path(output_dir).rglob("part=*"))
    reads = []
    original_load = PartitionedTable._load

    def record_reads(table, folders, schema):
        reads.append({Path(folder).name for folder in folders})
        return original_load(table, folders, schema)

    monkeypatch.setattr(PartitionedTable, "_load", record_reads)
    pq.write_table(
        feed_table([update(-1, 7, month(10), 9e5, NEWER)]), source_dir / "small.parquet"
    )
    assert_matches_sql(job, job(spark, input_dir, output_dir), input_dir)
    written_partitions = {
        path.name for path in set(Path(output_dir).rglob("part=*")) - existing_paths
    }
    *batch_reads, _result_read = reads
    assert len(written_partitions) == 1 and len(existing_paths) >= 20
    assert batch_reads and all(
        partitions == written_partitions for partitions in batch_reads
    )


def test_batches_respect_byte_limit_and_clean_up_temp_tables(spark, landing, tmp_path):
    input_dir, write_chunks = landing("value_feed")
    write_chunks(0, 1, 2, 3)
    with session_conf(
        spark, {MAX_BATCH_BYTES: 1, "spark.checkpoint.dir": tmp_path / "shared"}
    ):
        views.stream_metro_monthly(
            spark, input_dir, f"{tmp_path}/out", replace(DEFAULTS, batches=1)
        )
    assert len(list(tmp_path.glob("out/checkpoints/*/commits/[0-9]*"))) == 4
    assert not list(tmp_path.glob("shared/*"))


def test_alerts_are_recomputed_against_a_new_download(spark, inputs, output_dir):
    input_dir = inputs(value_feed=feed_table([update(1, 1, month(1), 2e5, OLDER)]))
    for baseline_value, expected_alerts in ((1e5, 1), (2e5, 0)):
        inputs(zip_values=zip_table([zip_row(1, [baseline_value])]))
        assert (
            views.stream_swing_alerts(spark, input_dir, output_dir).count()
            == expected_alerts
        )


@pytest.mark.parametrize("file", ["zip_values.csv", "zip_values.csv/first.csv"])
def test_staging_streams_csv_downloads(spark, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text(
        "RegionName,State,Metro,CountyName,2020-01-31\n501,KV,,,200000\n"
    )
    staged_df = intake.stream_staged_values(spark, str(tmp_path))
    assert collect_sorted(staged_df) == [
        ("00501", "KV", None, None, month(0), 2e5, True, None)
    ]


def test_staging_ingests_month_column_added_by_a_later_file(
    spark, tmp_path, output_dir
):
    source_dir = tmp_path / "zip_values.parquet"
    source_dir.mkdir()
    for code in (1, 2):
        pq.write_table(
            zip_table([zip_row(code, [2e5] * code)]), source_dir / f"{code}.parquet"
        )
        staged_df = intake.stream_staged_values(spark, str(tmp_path), output_dir)
    expected = [("00001", month(0)), ("00002", month(0)), ("00002", month(1))]
    assert collect_sorted(staged_df, "zip_code", "month") == expected


def test_single_file_source_is_replayed_once_and_rejected_if_modified(
    spark, inputs, output_dir
):
    input_dir = inputs(
        zip_values=zip_table([zip_row(code, [2e5]) for code in range(6)])
    )
    for _ in range(2):
        assert intake.stream_staged_values(spark, input_dir, output_dir).count() == 6
    commit_files = Path(output_dir, "checkpoints", "staged_values", "commits").glob(
        "[0-9]*"
    )
    assert len(list(commit_files)) == DEFAULTS.batches

    inputs(zip_values=zip_table([zip_row(7, [2e5])]))
    with pytest.raises(ValueError, match="changed"):
        intake.stream_staged_values(spark, input_dir, output_dir)
