"""Write web pages to deterministic, sharded WARC archives and read them back.

Each record is a separate gzip member. Records are sorted by URL and split into files by cumulative
compressed size, so file boundaries don't depend on partitioning or task retries. Each task writes
to a temporary file, then renames it to a name that includes its digest. Writing the manifest
commits the archive, and readers open only the files listed there.
"""

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    format_string,
    length,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.files import StoragePath
from hearthline.llm.frames import (
    lookup_join,
    sparse_lookup_join,
    materialized_step_conf,
    with_running_total,
)
from hearthline.llm.warc_records import (
    RECORD_SCHEMA,
    CorruptArchiveError,
    parse_records,
    serialize_record,
)
from hearthline.scratch import materialize, scratch_scope

MANIFEST_FILE = "manifest.json"

_UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ENTRY_SCHEMA = "file string, records long, bytes long, sha256 string, first_key string"
_GZIP_WBITS = 31
_BATCH_BYTES = 1 << 23


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    file_bytes: int = 1 << 25,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _UNKNOWN_TIME,
    compression_level: int = 4,
) -> list[dict]:
    """Write a record for each row of `page_id`, `url` and `html`, and return the manifest.

    A new file starts whenever the cumulative compressed size passes a multiple of `file_bytes`.
    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest (id, URL)
    is written as a response record, and its duplicates as revisit records that refer to it.

    Null html becomes an empty payload, a null or empty URL becomes `about:blank`, and a null id
    compares lowest. Spaces and control characters in a URL are percent-encoded. Duplicate rows
    produce duplicate records, and empty input produces an empty manifest. Records are never split
    across files, and extra columns are ignored.

    Raises `FileExistsError` if `archive_dir` already has a manifest. An interrupted write can be
    retried in the same directory.
    """
    spark = pages.sparkSession
    archive_path = StoragePath(spark, archive_dir)
    if (archive_path / MANIFEST_FILE).exists():
        raise FileExistsError(f"{archive_dir} already holds an archive")
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    with materialized_step_conf(spark), scratch_scope():
        members = materialize(
            _compress_records(
                _with_originals(pages, min_revisit_bytes), warc_date, compression_level
            )
        )
        entries = _write_files(
            _with_shard(members, file_bytes), archive_path.uri()
        ).collect()
    manifest = sorted(
        (entry.asDict() for entry in entries), key=itemgetter("first_key")
    )
    temp_path = archive_path / _temporary_name()
    temp_path.create(json.dumps(manifest, indent=1))
    temp_path.rename(archive_path / MANIFEST_FILE)
    return manifest


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a committed archive as `RECORD_SCHEMA` rows. Revisit records have a null payload.

    Each file is streamed by one task, which fails if a record is corrupt or missing.
    """
    archive_path = StoragePath(spark, archive_dir)
    manifest = json.loads((archive_path / MANIFEST_FILE).read_text())
    uri = archive_path.uri()
    files = [(entry["file"], entry["records"]) for entry in manifest]
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_index,) in _iter_rows(batches):
            for records in _batch_records(_read_file(uri, *files[file_index])):
                yield pa.RecordBatch.from_pylist(records, schema)

    file_indices = spark.range(0, len(files), numPartitions=max(1, len(files)))
    return file_indices.mapInArrow(read_files, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop the payloads and add `refers_to`, the page id of each revisit's original response."""
    headers = materialize(records.drop("payload"))
    responses = (
        headers.where("record_type = 'response'")
        .select("record_id", "page_id")
        .distinct()
    )
    responses = responses.toDF("refers_to_record", "refers_to")
    revisits = lookup_join(
        headers.where("record_type = 'revisit'"),
        responses,
        ["refers_to_record"],
        "left",
    )
    return headers.where("record_type != 'revisit'").unionByName(
        revisits, allowMissingColumns=True
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and, for revisits, the `original` page it duplicates."""
    hashed = pages.select(
        struct(col("page_id").cast("long").alias("id"), "url").alias("page"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    by_hash = hashed.where(length("payload") >= min_bytes).groupBy("content")
    originals = by_hash.agg(F.max("page").alias("original"), count("*").alias("copies"))
    originals = materialize(originals.where("copies > 1").drop("copies"))
    joined = sparse_lookup_join(hashed, originals, ["content"], "left")
    return joined.selectExpr("page", "payload", "nullif(original, page) AS original")


def _compress_records(pages: DataFrame, warc_date: str, level: int) -> DataFrame:
    """Serialize and compress each record, returning its sort `key`, gzip `member` and `size`."""

    def compress_record(page: dict, payload: bytes, original: dict | None) -> bytes:
        original = original and tuple(original.values())
        record = serialize_record(tuple(page.values()), payload, warc_date, original)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        return compressor.compress(record) + compressor.flush()

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                compress_record(*row) for row in _iter_rows([batch.drop_columns("key")])
            ]
            yield pa.record_batch(
                {"key": batch["key"], "member": pa.array(members, pa.binary())}
            )

    sort_key = format_string(
        "%s %020d %016x", "page.url", "page.id", xxhash64("payload")
    )
    members = pages.withColumn("key", sort_key).mapInArrow(
        compress_batches, "key string, member binary"
    )
    return members.withColumn("size", length("member"))


def _with_shard(members: DataFrame, file_bytes: int) -> DataFrame:
    """Assign a shard id and repartition by it. Only keys and sizes are sorted to find boundaries."""
    offsets = with_running_total(
        members.select("key", "size"), ["key"], col("size"), "offset"
    )
    first_keys = offsets.groupBy(expr(f"offset DIV {file_bytes}")).agg(
        F.min("key").alias("key")
    )
    boundaries = sorted({row.key for row in first_keys.collect()})

    @arrow_udf("long")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) - 1 for key in keys.to_pylist()], pa.int64()
        )

    sharded = members.select(assign_shard("key").alias("shard"), "key", "member")
    return sharded.repartitionById(max(1, len(boundaries)), col("shard").cast("int"))


def _write_files(sharded: DataFrame, uri: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), key=itemgetter(0)):
            yield pa.RecordBatch.from_pylist([_write_file(uri, shard, rows)], schema)

    return sharded.sortWithinPartitions("shard", "key").mapInArrow(
        write_partition, _ENTRY_SCHEMA
    )


def _write_file(uri: str, shard: int, rows: Iterable[tuple[int, str, bytes]]) -> dict:
    """Write one shard and return its manifest entry.

    The write is idempotent: every task attempt produces the same file name and bytes.
    """
    filesystem, archive_dir = FileSystem.from_uri(uri)
    filesystem.create_dir(archive_dir)
    temp_path = f"{archive_dir}/{_temporary_name()}"
    digest = hashlib.sha256()
    entry = {"records": 0}
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for _, key, member in rows:
            stream.write(member)
            digest.update(member)
            entry.setdefault("first_key", key)
            entry["records"] += 1
        entry["bytes"] = stream.tell()
    file_name = f"pages-{shard:07d}-{digest.hexdigest()[:16]}.warc.gz"
    filesystem.move(temp_path, f"{archive_dir}/{file_name}")
    return {"file": file_name, "sha256": digest.hexdigest(), **entry}


def _read_file(uri: str, file_name: str, expected_count: int) -> Iterator[dict]:
    filesystem, archive_dir = FileSystem.from_uri(uri)
    record_count = 0
    with filesystem.open_input_stream(
        f"{archive_dir}/{file_name}", compression=None
    ) as compressed:
        for record in parse_records(gzip.GzipFile(fileobj=compressed)):
            record_count += 1
            yield record
    if record_count != expected_count:
        raise CorruptArchiveError(
            f"{file_name} has {record_count} records instead of {expected_count}"
        )


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += (
            len(record["payload"] or b"")
            + len(record["url"])
            + len(record["record_id"])
        )
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _temporary_name() -> str:
    return f".{uuid.uuid4().hex}.tmp"
