"""Output storage: named Parquet tables and CSV extracts with atomic commits.

Spark's overwrite mode empties a folder before writing, so a job that fails midway leaves neither
the old data nor the new. Here every write goes to a new versioned folder and becomes visible only
once it has a commit marker. The latest marker lists the folders that make up the dataset:

    zip_growth/000001-full/    superseded
    zip_growth/000002-full/    current
    zip_growth/000003-added/   also current: appended rows
    zip_growth/000004-full/    uncommitted, so ignored
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.files import StoragePath
from hearthline.scratch import create_scratch_folder
from hearthline.session import configured
from hearthline.sources import csv_format

log = logging.getLogger(__name__)

PUBLISHED_FOLDER = "current"

_MARKER_FILE = "_COMMITTED"
_MAX_APPENDS = 32
# A task falls back to sorting by partition at this many open files, so two partitions need no sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class _Commit:
    """Commit metadata: the write ID, and the dataset's folders and schema as of that write."""

    write: str
    folders: list[str]
    schema: dict


class Table:
    """A single-writer Parquet dataset. `own` tracks the folders written by this run."""

    file_format = "parquet"
    write_options: ClassVar[dict] = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
    }
    # Each appended folder has its own partitions, which partition discovery treats as a conflict.
    read_options: ClassVar[dict] = {"ignoreInvalidPartitionPaths": True}

    def __init__(self, folder: StoragePath, own: set[str] | None = None):
        self.folder = folder
        self._own = set() if own is None else own

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest() is not None

    def paths(self) -> list[str]:
        """Return the folder paths of the current version, for external readers."""
        return list(map(self._path, self._current()))

    def version(self) -> int:
        """Return the version number, which increases with every write."""
        return max(map(_parse_write_number, self._writes()), default=0)

    def read(self) -> DataFrame:
        """Read the current version using the schema recorded in its commit."""
        commit = self._newest()
        if commit is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return self._load(commit.folders, StructType.fromJson(commit.schema))

    def replace(
        self, df: DataFrame, partition_by: str | None = None, **options
    ) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from it, and read the result back.

        The previous version is retained for active readers. Older folders are deleted if this
        run wrote them; those from earlier runs are left to the storage retention policy.
        `options` are passed to Spark's writer.
        """
        write = self._write(df, "full", partition_by, **options)
        self._commit(write, [write], df.schema)
        return self._load([write], df.schema)

    def replace_with_records(self, records: Sequence[tuple], schema: str) -> DataFrame:
        """Overwrite the table with a few in-memory records, such as model weights."""
        spark = self.folder.spark
        spark_schema = StructType.fromDDL(schema)
        row_dicts = [dict(zip(spark_schema.names, record)) for record in records]
        df = spark.createDataFrame(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
        )
        return self.replace(df.coalesce(1))

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append `df` and read back only the appended rows."""
        write = self._write(df, "added")
        self._commit(write, [*self._current(), write], df.schema)
        return self._load([write], df.schema)

    def consolidate(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the table into one folder with `compact_fn` once too many appends accumulate."""
        if len(self._current()) > _MAX_APPENDS:
            self.replace(compact_fn(self.read()))

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.replace(self.read().limit(0))

    def superseded(self) -> list[str]:
        """Return the paths of folders that hold no current rows and can be deleted."""
        return list(map(self._path, self._superseded()))

    def expire(self) -> None:
        """Delete the superseded folders that this run wrote."""
        for folder in self._superseded() if self._own else ():
            if _parse_write_id(folder) in self._own:
                (self.folder / folder).remove()

    def _write(
        self,
        df: DataFrame,
        kind: str,
        partition_by: str | list | None = None,
        **options,
    ) -> str:
        write = f"{self.version() + 1:06d}-{kind}"
        target_path = f"{self.folder.path}/{write}"
        options = {**self.write_options, **options}
        df.write.save(target_path, self.file_format, "error", partition_by, **options)
        self.expire()
        self._own.add(write)
        return write

    def _commit(self, write: str, folders: list[str], schema: StructType) -> None:
        temp_marker = self.folder / f"{write}/{_MARKER_FILE}.tmp"
        temp_marker.create(
            json.dumps(asdict(_Commit(write, folders, schema.jsonValue())))
        )
        temp_marker.rename(self.folder / f"{write}/{_MARKER_FILE}")
        log.info("stored %s/%s", self.folder.path, write)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        paths = list(map(self._path, folders))
        df = self.folder.spark.read.load(
            paths, self.file_format, schema, **self.read_options
        )
        return df if df.columns == schema.names else df.select(schema.names)

    def _path(self, folder: str) -> str:
        return f"{self.folder.path}/{folder}"

    def _writes(self) -> list[str]:
        return [
            name for name in self.folder.names() if re.fullmatch("[0-9]+-[a-z]+", name)
        ]

    def _newest(self) -> _Commit | None:
        newest_first = map(
            self._path, sorted(self._writes(), key=_parse_write_number, reverse=True)
        )
        return next(filter(None, map(self._commit_at, newest_first)), None)

    def _commit_at(self, path: str) -> _Commit | None:
        marker = StoragePath(self.folder.spark, f"{path}/{_MARKER_FILE}")
        return _Commit(**json.loads(marker.read_text())) if marker.exists() else None

    def _current(self) -> list[str]:
        return commit.folders if (commit := self._newest()) else []

    def _superseded(self) -> list[str]:
        commit = self._newest()
        if commit is None:
            return []
        active_folders = set(commit.folders)
        partly_active_writes = (
            set(map(_parse_write_id, active_folders)) - active_folders
        )
        older_writes = {
            write
            for write in self._writes()
            if _parse_write_number(write) < _parse_write_number(commit.write)
        }
        partition_folders = (
            folder
            for write in older_writes & partly_active_writes
            for folder in self._parts_in(write)
        )
        return sorted(
            (older_writes - partly_active_writes).union(partition_folders)
            - active_folders
        )

    def _parts_in(self, write: str) -> list[str]:
        names = (self.folder / write).names()
        return [f"{write}/{name}" for name in names if name.startswith("part=")]


class TableTransaction:
    """A multi-step overwrite of a Parquet table, invisible to readers until `commit`."""

    def __init__(self, table: Table):
        self._table = table
        self._folders: list[str] = []

    def add_unflagged(
        self, df: DataFrame, flag_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` on `flag_col` in one scan and add the unflagged rows to the transaction.

        Returns the flagged and unflagged rows still to be added; the latter is always empty.
        """
        table = self._table
        with configured(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            write = table._write(
                df.withColumnRenamed(flag_col, "part"), "parts", "part"
            )
        partition_folders = table._parts_in(write)
        flagged_folders = [
            folder for folder in partition_folders if _parse_partition(folder) == "true"
        ]
        self._folders += [
            folder for folder in partition_folders if folder not in flagged_folders
        ]
        flagged_df = table._load(flagged_folders, df.drop(flag_col).schema)
        return flagged_df, flagged_df.limit(0)

    def commit(self, remaining_df: DataFrame) -> DataFrame:
        """Overwrite the table with the rows added so far plus `remaining_df`, and read it back."""
        write = self._table._write(remaining_df, "added" if self._folders else "full")
        self._table._commit(write, [*self._folders, write], remaining_df.schema)
        return self._table.read()


class PartitionedTable(Table):
    """A table whose partitions can be read and overwritten independently of one another.

    `part` is the partition key expression. Values are short strings of letters, digits or dashes.
    """

    read_options: ClassVar[dict] = {"recursiveFileLookup": True}

    def __init__(self, folder: StoragePath, part: Column, own: set[str] | None = None):
        super().__init__(folder, own)
        self.part = part.cast("string")

    def parts(self) -> list[str]:
        """Return the partition values that have rows."""
        return list(map(_parse_partition, self._current()))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def read_parts(self, partitions: Collection[str], like: DataFrame) -> DataFrame:
        """Read the given partitions with the schema of `like`, skipping any that don't exist."""
        requested = set(partitions)
        return self._load(
            [
                folder
                for folder in self._current()
                if _parse_partition(folder) in requested
            ],
            like.schema,
        )

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, **subpartitions: Column
    ) -> DataFrame:
        """Atomically overwrite `partitions` and any others in `df`; read back only the new rows."""
        partition_cols = {"part": self.part, **subpartitions}
        write = self._write(
            df.withColumns(partition_cols), "parts", list(partition_cols)
        )
        new_folders = self._parts_in(write)
        replaced_partitions = {*partitions, *map(_parse_partition, new_folders)}
        retained_folders = [
            folder
            for folder in self._current()
            if _parse_partition(folder) not in replaced_partitions
        ]
        self._commit(write, retained_folders + new_folders, df.schema)
        return self._load(new_folders, df.schema)


class CsvExtract(Table):
    """A CSV dataset. Every file has a header, and reading files in name order preserves row order.

    The latest write is renamed to `current` to give external tools a stable path. The previous
    write is renamed back to its versioned name.
    """

    file_format = "csv"
    # Multiline CSV files are not splittable, so cap the number of records per file.
    write_options = {**csv_format.WRITE_OPTIONS, "maxRecordsPerFile": 1_000_000}
    read_options = csv_format.READ_BACK_OPTIONS

    def append(self, df: DataFrame) -> DataFrame:
        raise TypeError("an extract is one folder, so it can only be replaced")

    def _commit(self, write: str, folders: list[str], schema: StructType) -> None:
        super()._commit(write, folders, schema)
        published_folder = self.folder / PUBLISHED_FOLDER
        if previous_commit := self._commit_at(published_folder.path):
            published_folder.rename(self.folder / previous_commit.write)
        (self.folder / write).rename(published_folder)

    def _path(self, folder: str) -> str:
        return super()._path(
            folder if (self.folder / folder).exists() else PUBLISHED_FOLDER
        )

    def _writes(self) -> list[str]:
        published_commit = self._commit_at(super()._path(PUBLISHED_FOLDER))
        return super()._writes() + (
            [published_commit.write] if published_commit else []
        )


class Store:
    """Per-run access to the datasets under `output_dir`, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            StoragePath(spark, output_dir)
            if output_dir
            else create_scratch_folder(spark)
        )
        self._own: dict[str, set[str]] = {}

    def table(self, name: str) -> Table:
        return self._open(Table, f"tables/{name}")

    def parted_table(self, name: str, part: Column) -> PartitionedTable:
        return self._open(PartitionedTable, f"tables/{name}", part)

    def extract(self, name: str) -> CsvExtract:
        return self._open(CsvExtract, f"extracts/{name}")

    def create_views(self) -> None:
        """Register the current version of every stored table as a temp view of the same name."""
        for name in (self.folder / "tables").names():
            if self.table(name).exists():
                self.table(name).read().createOrReplaceTempView(name)

    def superseded(self) -> list[str]:
        """Return the superseded folder paths of all tables and extracts."""
        return [path for dataset in self._datasets() for path in dataset.superseded()]

    def expire(self) -> None:
        """Delete the superseded folders that were written through this store."""
        for dataset in self._datasets():
            dataset.expire()

    def _datasets(self) -> list[Table]:
        tables = map(self.table, (self.folder / "tables").names())
        return [*tables, *map(self.extract, (self.folder / "extracts").names())]

    def _open(self, kind: type, path: str, *args):
        return kind(self.folder / path, *args, own=self._own.setdefault(path, set()))


def _parse_write_number(write: str) -> int:
    return int(write.partition("-")[0])


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition(folder: str) -> str:
    return folder.partition("/part=")[2]
