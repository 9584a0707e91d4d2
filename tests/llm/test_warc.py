import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from hearthline.llm import queries
from hearthline.llm.warc import (
    MANIFEST_FILE,
    read_archive,
    resolve_revisits,
    write_archive,
)
from tests.llm.support import (
    make_df,
    sorted_tuples,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_PAGES = [
    (i, f"https://example.com/{i * 7 % 200}", random_text(i % 150, 100))
    for i in range(200)
]


def expected_summary(page_id, html):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    )


def read_files(directory):
    return {
        path.name: path.read_bytes()
        for path in directory.iterdir()
        if path.suffix != ".crc"
    }


def test_sample_pages_round_trip(spark, sample_dir):
    pages = sorted(read_sample_rows(sample_dir, "pages", "page_id", "html"))
    last_id_by_html = {html: page_id for page_id, html in pages}
    record_types = [
        (
            ("response", None)
            if last_id_by_html[html] == i
            else ("revisit", last_id_by_html[html])
        )
        for i, html in pages
    ]
    expected = [
        (*expected_summary(*page), *record_type)
        for page, record_type in zip(pages, record_types)
    ]
    assert sorted_tuples(
        queries.archived_pages(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_edge_case_pages_and_revisits(spark, tmp_path):
    # Synthetic payload that looks like a WARC record header.
    fake_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: y", fake_header),
        (-4, "ü", fake_header),
        (None, "n", fake_header),
    ]
    pages += [
        (5, "long", random_text(1, 1_500_000)),
        (6, "twice", "x"),
        (6, "twice", "x"),
    ]
    archive_dir = str(tmp_path / "an archive é")
    write_archive(
        with_clashing_columns(make_df(spark, pages, PAGES_SCHEMA)), archive_dir
    )
    records_df = read_archive(spark, archive_dir)

    responses_df = records_df.where("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    assert [
        (i, url, bytes(payload).decode())
        for i, url, payload in sorted(responses_df.collect())
    ] == [
        (2, "about:blank", ""),
        (3, "a%20b%0D%0AX:%20y", fake_header),
        *pages[5:],
    ]
    resolved = resolve_revisits(records_df)
    resolved = resolved.select(
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    ).collect()
    revisit_targets = {1: 2, -4: 3, None: 3}
    expected = [
        (*expected_summary(i, html), revisit_targets.get(i)) for i, _, html in pages
    ]
    assert sorted_tuples(resolved) == sorted_tuples(expected)


def test_files_roll_over_by_size_and_do_not_depend_on_partitioning(spark, tmp_path):
    manifest = write_archive(
        make_df(spark, SAMPLE_PAGES, PAGES_SCHEMA), f"{tmp_path}/a", file_bytes=20_000
    )
    write_archive(
        make_df(spark, SAMPLE_PAGES[::-1], PAGES_SCHEMA, 7),
        f"{tmp_path}/b",
        file_bytes=20_000,
    )
    files = read_files(tmp_path / "a")
    assert files == read_files(tmp_path / "b")
    assert files.keys() == {MANIFEST_FILE, *(entry["file"] for entry in manifest)}
    assert len(manifest) > 5
    assert all(abs(entry["bytes"] - 20_000) < 1_000 for entry in manifest[:-1])
    assert all(
        hashlib.sha256(files[e["file"]]).hexdigest() == e["sha256"] for e in manifest
    )
    urls = [row.url for row in read_archive(spark, f"{tmp_path}/a").collect()]
    assert urls == sorted(url for _, url, _ in SAMPLE_PAGES)


def test_archive_is_committed_only_when_manifest_exists(spark, tmp_path):
    pages_df = make_df(spark, SAMPLE_PAGES, PAGES_SCHEMA)
    archive_dir = str(tmp_path)
    write_archive(pages_df, archive_dir, min_revisit_bytes=10_000)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)
    assert (
        read_archive(spark, archive_dir).where("record_type = 'revisit'").count() == 0
    )

    (tmp_path / MANIFEST_FILE).unlink()
    write_archive(pages_df, archive_dir)
    type_counts_df = read_archive(spark, archive_dir).groupBy("record_type").count()
    assert dict(type_counts_df.collect()) == {"response": 150, "revisit": 50}


def test_rejects_corrupt_record(spark, tmp_path):
    (entry,) = write_archive(
        make_df(spark, [(1, "u", "payload")], PAGES_SCHEMA), str(tmp_path)
    )
    # Deliberately corrupt the payload.
    path = tmp_path / entry["file"]
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"\npay", b"\nday"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_archive(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none") == []
    assert resolve_revisits(read_archive(spark, f"{tmp_path}/none")).collect() == []
