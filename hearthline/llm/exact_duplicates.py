"""Incremental exact deduplication of documents using stateful streaming.

For every digest, RocksDB stores the id and locator (file and row) of the first document seen with
it. State never expires and never holds document text. When a digest repeats, both texts are fetched
by their locators and compared in full, so a hash collision never drops a document.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    now,
    octet_length,
    pmod,
    sha2,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from hearthline.files import StoragePath
from hearthline.llm.frames import (
    lookup_join,
    sparse_lookup_join,
    explode_range,
    materialized_step_conf,
)
from hearthline.operators.joins import hint_shuffle_join
from hearthline.scratch import materialize, scratch_scope
from hearthline.session import configured
from hearthline.sources.store import Store, Table
from hearthline.streaming.arrivals import run_available_now

_LOCATOR_COLUMNS = ["_file", "_row"]
_ARRIVAL_SCHEMA = (
    "doc_id long, digest string, _file string, _row long, landed_at timestamp"
)
_MATCH_SCHEMA = (
    "doc_id long, first_id long, _file string, _row long, colliding_text string"
)
_DUPLICATES_PER_TASK = 1000
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Batches are large and infrequent, so executors need not keep state stores loaded between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def fold_ascii_case(text: Column) -> Column:
    """Lowercase only A-Z, treating null as an empty string."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == length(text)
    folded = when(is_ascii, lower(text)).otherwise(
        translate(text, upper, upper.lower())
    )
    return coalesce(folded, lit(""))


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of `text` as lowercase hex."""
    return sha2(text, 256)


class DuplicateIndex:
    """Index of exact duplicate documents in `source`, a Parquet file or append-only directory.

    Texts are compared after applying `normalize`. Files must not change once they have landed.
    With a `state_dir`, a later run resumes where this one stopped and reads only new files.

    Every row counts as a separate document, even if it is repeated or has no id.
    By default, null text equals empty text. Texts are compared in full regardless of length, other
    columns are ignored regardless of their names, and empty input produces empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        normalize: Callable[[Column], Column] = fold_ascii_case,
        digest: Callable[[Column], Column] = sha256,
        batch_bytes: int = 1 << 36,
    ):
        self.spark = spark
        self.source = source
        self.batch_bytes = batch_bytes
        self.normalize, self.digest = normalize, digest
        self.store = Store(spark, state_dir)
        self._schema = spark.read.parquet(source).schema
        self._ledger = self.store.folder / "arrivals"
        self._hits = self.store.folder / "hits"

    def catch_up(self) -> "DuplicateIndex":
        """Ingest the files that have landed since the last call."""
        # A file stream can't read a single file path, so use a glob that matches only that file.
        is_dir = StoragePath(self.spark, self.source).is_folder()
        source = self.source if is_dir else re.sub(r"(.)$", r"[\1]", self.source)
        arrivals = self._stream(source, self._schema).select(
            col("doc_id").cast("long"),
            self.digest(self.normalize(col("text"))).alias("digest"),
            *_row_locator_columns(),
            col("_metadata.file_modification_time").alias("landed_at"),
        )
        run_available_now(
            arrivals.writeStream.option("path", self._ledger.path),
            self.store,
            "arrivals",
        )

        ledger = self._stream(self._ledger.path, _ARRIVAL_SCHEMA)
        ledger = ledger.selectExpr("*", "_metadata.file_path AS ledger_file")
        # Order by batch timestamp first so that a digest's first document never changes. Also
        # grouping by file tells each batch which ledger files it covers.
        first_seen = F.min(
            struct(now().alias("seen_at"), "landed_at", *_LOCATOR_COLUMNS, "doc_id")
        )
        state = ledger.groupingSets(
            [["digest"], ["ledger_file"]], "digest", "ledger_file"
        ).agg(first_seen.alias("first"), count("*").alias("copies"))
        with configured(self.spark, _ROCKSDB_STATE_CONF):
            writer = state.writeStream.outputMode("update").foreachBatch(
                self._check_hits
            )
            run_available_now(writer, self.store, "digests")
        return self

    def hits(self) -> DataFrame:
        """Return documents whose digest was seen before, with the `first_id` that had it.

        `colliding_text` is null for a true duplicate and holds the text for a hash collision.
        """
        batches = (Table(self._hits / name) for name in self._hits.names())
        paths = [path for batch in batches for path in batch.paths()]
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(*paths)

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text `digest` per document.

        Each group keeps exactly one document: the largest id, or on a tie the last by file and row.
        """
        return self._judged().drop(*_LOCATOR_COLUMNS)

    def survivors(self) -> DataFrame:
        """Return the rows ingested so far, deduplicated according to `groups`."""
        duplicates = materialize(
            self._judged().where("NOT kept").select(*_LOCATOR_COLUMNS)
        )
        docs = self._documents(self._arrivals().select("_file"))
        return sparse_lookup_join(
            docs, duplicates, _LOCATOR_COLUMNS, "left_anti"
        ).select("doc.*")

    def _stream(self, path: str, schema: StructType | str) -> DataFrame:
        options = {"maxBytesPerTrigger": self.batch_bytes, "maxFileAge": "36500d"}
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def _arrivals(self) -> DataFrame:
        return self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(self._ledger.path)

    def _documents(self, files: DataFrame) -> DataFrame:
        docs = _filter_to_files(
            self.spark.read.schema(self._schema).parquet(self.source), files
        )
        return docs.select(struct("*").alias("doc"), *_row_locator_columns())

    def _check_hits(self, updates: DataFrame, batch_id: int) -> None:
        with scratch_scope(), materialized_step_conf(self.spark):
            updates = materialize(updates)
            arrivals = _filter_to_files(
                self._arrivals(), updates.select("ledger_file").dropna()
            )
            repeated_digests = updates.where("digest IS NOT NULL AND copies > 1").drop(
                "ledger_file"
            )
            matches = lookup_join(arrivals, repeated_digests, ["digest"])
            matches = materialize(
                matches.where("_file != first._file OR _row != first._row")
            )
            Table(self._hits / str(batch_id)).replace(self._compare_texts(matches))

    def _compare_texts(self, matches: DataFrame) -> DataFrame:
        """Compare each match with its digest's first text, salting the join to bound task size."""
        num_tasks = ceil(col("copies") / _DUPLICATES_PER_TASK).alias("tasks")
        first_locators = matches.select(
            "digest", num_tasks, "first._file", "first._row", lit(True)
        ).distinct()
        match_locators = matches.select(
            "digest", num_tasks, *_LOCATOR_COLUMNS, lit(False).alias("is_first")
        )
        locators = materialize(match_locators.union(first_locators))
        docs = self._documents(locators.select("_file")).select(
            "doc.doc_id", "doc.text", *_LOCATOR_COLUMNS
        )
        texts = sparse_lookup_join(docs, locators, _LOCATOR_COLUMNS).withColumns(
            {"doc_id": col("doc_id").cast("long"), "text": self.normalize(col("text"))}
        )
        texts = materialize(texts)
        if texts.count() != locators.count():
            raise FileNotFoundError(
                f"files in {self.source} changed after they were taken in"
            )

        first_texts = texts.where("is_first").select(
            "digest",
            explode_range(col("tasks")).alias("task"),
            col("doc_id").alias("first_id"),
            col("text").alias("first_text"),
        )
        match_texts = texts.where("NOT is_first").withColumn(
            "task", pmod(F.hash(*_LOCATOR_COLUMNS), "tasks")
        )
        return match_texts.join(
            hint_shuffle_join(first_texts), ["digest", "task"]
        ).selectExpr(
            "doc_id",
            "first_id",
            *_LOCATOR_COLUMNS,
            "nullif(text, first_text) AS colliding_text",
        )

    def _judged(self) -> DataFrame:
        collisions = self.hits().select(*_LOCATOR_COLUMNS, "colliding_text").dropna()
        docs = lookup_join(self._arrivals(), collisions, _LOCATOR_COLUMNS, "left")
        group_keys = ["digest", "colliding_text"]
        sort_key = struct("doc_id", *_LOCATOR_COLUMNS)
        groups = docs.groupBy(*group_keys).agg(
            F.max(sort_key).alias("last"), count("*").alias("size")
        )
        docs = lookup_join(
            docs, materialize(groups.where("size > 1")), group_keys, "left"
        )
        max_sort_key = coalesce("last", sort_key)
        return docs.select(
            "doc_id",
            max_sort_key["doc_id"].alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (max_sort_key == sort_key).alias("kept"),
            "digest",
            *_LOCATOR_COLUMNS,
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame of documents using `DuplicateIndex.survivors`."""
    return (
        DuplicateIndex(docs.sparkSession, _ensure_parquet_dir(docs))
        .catch_up()
        .survivors()
    )


def _ensure_parquet_dir(docs: DataFrame) -> str:
    """Return the source directory if `docs` is a plain Parquet scan, or else write a new one."""
    reader = docs.sparkSession.read.schema(docs.schema)
    for file in docs.inputFiles()[:1]:
        parent_uri = unquote(file).rpartition("/")[0]
        for directory in (parent_uri, parent_uri.removeprefix("file://")):
            if docs.sameSemantics(reader.parquet(directory)):
                return directory
    staging_table = Store(docs.sparkSession).table("documents")
    staging_table.replace(docs)
    return staging_table.paths()[0]


def _row_locator_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    ]


def _filter_to_files(scan: DataFrame, files: DataFrame) -> DataFrame:
    """Prune a scan to the paths in the single-column `files`, so that no other file is opened."""
    paths = [path for (path,) in files.distinct().collect()]
    return scan.where(col("_metadata.file_path").isin(paths))
