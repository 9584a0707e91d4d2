"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthline.files import StoragePath

_SCOPE: ContextVar[list[StoragePath]] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession) -> StoragePath:
    """A new folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends or, outside any, until the application does.
    """
    folder = (
        StoragePath(spark, _get_scratch_root(spark)) / f"hearthline-{uuid.uuid4().hex}"
    )
    folder.create_temporary_folder()
    _SCOPE.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit."""
    folders: list[StoragePath] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, **write_options) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to a scratch table."""
    return _write(df, create_scratch_folder(df.sparkSession), write_options)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], **write_options
) -> DataFrame:
    """Materialize the result of `step`, then delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write(step(), folder, write_options)


def _write(df: DataFrame, folder: StoragePath, options: dict) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
