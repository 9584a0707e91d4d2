"""Read an input table as a streaming file source."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from hearthline.files import StoragePath
from hearthline.plans.feed import normalize_feed_columns
from hearthline.scratch import scratch_scope
from hearthline.session import max_batch_bytes
from hearthline.settings import Settings
from hearthline.sources.inputs import VALUE_FEED, InputTable, locate_table, read_feed
from hearthline.sources.small_scans import estimate_task_count
from hearthline.sources.store import Store


def read_file_stream(
    store: Store, source: InputTable, df: DataFrame, order: str, min_batches: int
) -> DataFrame:
    """Stream the files of `df`, reading existing files in about `min_batches` or more batches.

    No micro-batch exceeds the session's byte limit by more than one file. A folder is monitored in
    place. A single-file table can't grow, so it is replayed: range-partitioned once by `order`
    into files under the output folder.
    """
    spark = store.spark
    location = StoragePath(store.spark, source.path)
    if not location.is_folder():
        replay = store.table(f"{source.name}_replay")
        if not replay.exists():
            num_files = min_batches * estimate_task_count(
                spark, location.size() / min_batches
            )
            replay.replace(df.repartitionByRange(num_files, order))
        elif location.modified() > replay.folder.modified():
            error_message = (
                "changed since it was streamed; deliver new rows to a folder"
            )
            raise ValueError(f"{source.path} {error_message}")
        source = InputTable(source.name, *replay.paths())
    batch_bytes = min(
        StoragePath(spark, source.path).size() // min_batches + 1,
        max_batch_bytes(spark),
    )
    # By default Spark would skip a late file that is a week older than the newest it has seen.
    options = {
        **source.options,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
    raw_df = spark.read.csv(source.path, **source.options) if source.is_csv else df
    schema = df.toDF(*raw_df.columns).schema
    stream = spark.readStream.load(source.path, source.file_format, schema, **options)
    return stream.toDF(*df.columns)


def run_available_now(writer: DataStreamWriter, store: Store, job: str) -> None:
    """Run a streaming query until it has processed all available input."""
    checkpoint = (store.folder / f"checkpoints/{job}").path
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def consume_feed(
    store: Store,
    input_dir: str,
    job: str,
    handler: Callable[[DataFrame], None],
    settings: Settings,
) -> None:
    """Pass each new micro-batch of feed updates to `handler`, which must be idempotent.

    `handler` maintains a table named `job`; if the feed is empty it gets an empty batch to create
    it. A `published_on` column is added because Parquet data skipping works on dates but not on
    TIMESTAMP_NTZ. Scratch tables are released after each batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        with scratch_scope():
            handler(
                normalize_feed_columns(batch_df).withColumn(
                    "published_on", col("published_at").cast("date")
                )
            )

    source = locate_table(store.spark, input_dir, VALUE_FEED)
    feed = read_feed(store.spark, input_dir)
    stream = read_file_stream(store, source, feed, "received_at", settings.batches)
    run_available_now(stream.writeStream.foreachBatch(process_batch), store, job)
    if not store.table(job).exists():
        process_batch(feed.limit(0))
