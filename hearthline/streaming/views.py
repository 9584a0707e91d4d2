"""Materialized views maintained incrementally from the feed, including revisions and withdrawals.

A revision can invalidate an earlier result and arrive arbitrarily late, so these jobs can't use
watermarked aggregates. Each keeps a compacted log of updates, partitioned the same way as its
table, and a batch reads and overwrites only the affected partitions. Reprocessing a batch after a
restart is idempotent.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)

from hearthline.functions.dates import truncate_to_hour, seconds_between
from hearthline.functions.numeric import finite, abs_change_ratio
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.history import (
    REVISED_MONTHS,
    earlier_month,
    earlier_value,
    explode_observations,
)
from hearthline.operators.joins import hint_shuffle_join
from hearthline.operators.medians import MEDIAN, group_medians
from hearthline.operators.panel import CELLS
from hearthline.operators.versions import latest_per_key
from hearthline.plans.feed import (
    build_revised_histories,
    staged_winners,
    winning_updates,
)
from hearthline.plans.staging import read_staged_panel
from hearthline.session import configured, zip_buckets
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import compute_fingerprint
from hearthline.sources.store import PartitionedTable, Store
from hearthline.streaming.arrivals import consume_feed


@dataclass(frozen=True)
class FeedView:
    """A materialized view in which each partition depends only on that partition's updates.

    `part` is the partition expression. `condense` compacts updates to the rows still needed, and
    must give the same result when applied to its own output or to a union of its outputs.
    `compute` derives the table's rows from the compacted rows of the given partitions.
    """

    store: Store
    name: str
    part: Column
    condense: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame, Sequence[str]], DataFrame]

    @property
    def table(self) -> PartitionedTable:
        return self.store.parted_table(self.name, self.part)

    @property
    def log(self) -> PartitionedTable:
        return self.store.parted_table(f"{self.name}_log", self.part)

    def follow(self, input_dir: str, settings: Settings) -> DataFrame:
        """Bring the stored table up to date with the feed and return it."""
        consume_feed(self.store, input_dir, self.name, self.apply, settings)
        return self.table.read()

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch into the log and recompute the affected partitions."""
        partitions = self.log.parts_of(updates)
        batch = self.condense(updates)
        with _small_partition_conf(self.store.spark):
            merged = self.condense(
                self.log.read_parts(partitions, like=batch).union(batch)
            )
            log_df = _overwrite_partitions(self.log, partitions, merged)
            _overwrite_partitions(
                self.table, partitions, self.compute(log_df, partitions)
            )

    def rebuild(self) -> None:
        """Recompute every partition after an input other than the feed has changed."""
        if partitions := self.log.parts():
            _overwrite_partitions(
                self.table, partitions, self.compute(self.log.read(), partitions)
            )


def stream_current_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each zip's latest valid feed value, falling back to a prior month on withdrawal."""

    def get_latest_values(
        latest_updates: DataFrame, _partitions: Sequence[str]
    ) -> DataFrame:
        valid = _filter_valid_values(latest_updates, settings).select(
            "zip_code", "month", "home_value", "update_id", "state", "metro", "county"
        )
        return latest_per_key(valid, ["zip_code"], ["month"])

    store = Store(spark, output_dir)
    view = FeedView(
        store, "current_values", _zip_bucket(store), winning_updates, get_latest_values
    )
    return view.follow(input_dir, settings)


def stream_metro_monthly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each metro's monthly count, mean and exact median of the valid feed values.

    A revision can change a zip's metro but not its month, so the view is refreshed by month.
    """
    group_keys = ["metro", "month"]

    def compute_metrics(
        latest_updates: DataFrame, _partitions: Sequence[str]
    ) -> DataFrame:
        values = _filter_valid_values(latest_updates, settings).where(
            col("metro").isNotNull()
        )
        means = values.groupBy(group_keys).agg(avg("home_value").alias("mean_value"))
        return (
            group_medians(values, group_keys, "home_value")
            .join(hint_shuffle_join(means), group_keys)
            .select(*group_keys, col(GROUP_SIZE).alias("zips"), "mean_value", MEDIAN)
        )

    store = Store(spark, output_dir)
    view = FeedView(
        store, "metro_monthly", _month_key("month"), winning_updates, compute_metrics
    )
    return view.follow(input_dir, settings)


def stream_swing_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the open alerts: changes above the swing limit that involve a feed value.

    The staged download is stored with the same partitioning as the alerts. When a run detects a
    new download, it stores that download and re-evaluates all updates.
    """
    store = Store(spark, output_dir)
    staged = read_staged_panel(spark, input_dir, settings)
    bucket = _zip_bucket(store)
    histories = staged.rows.select("zip_code", CELLS)
    snapshot = store.parted_table("swing_alerts_download", bucket)

    def compute_alerts(
        latest_updates: DataFrame, partitions: Sequence[str]
    ) -> DataFrame:
        change = abs_change_ratio(col("home_value"), earlier_value(1))
        has_feed_value = arrays_overlap(
            REVISED_MONTHS, array("month", earlier_month(1))
        )
        revised = build_revised_histories(
            staged.with_rows(snapshot.read_parts(partitions, histories)), latest_updates
        )
        return (
            explode_observations(revised, "home_value")
            .where((change > settings.swing_limit) & has_feed_value)
            .select(
                "zip_code",
                "month",
                "home_value",
                earlier_month(1).alias("previous_month"),
                earlier_value(1).alias("previous_value"),
                change.alias("mom_change"),
            )
        )

    compact_updates = partial(staged_winners, settings=settings)
    view = FeedView(store, "swing_alerts", bucket, compact_updates, compute_alerts)
    fingerprint_table = store.table("swing_alerts_basis")
    fingerprint = compute_fingerprint(histories)
    if (
        not fingerprint_table.exists()
        or fingerprint_table.read().first().download != fingerprint
    ):
        _overwrite_partitions(snapshot, snapshot.parts(), histories)
        view.rebuild()
        fingerprint_table.replace_with_records([(fingerprint,)], "download string")
    return view.follow(input_dir, settings)


def stream_release_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain counts of updates, withdrawals and late arrivals per publication hour."""

    def deduplicate(updates: DataFrame) -> DataFrame:
        columns = ("update_id", "home_value", "published_at", "received_at")
        return updates.select("published_on", *columns).distinct()

    def compute_metrics(log_df: DataFrame, _partitions: Sequence[str]) -> DataFrame:
        delay = seconds_between(col("received_at"), col("published_at"))
        grouped_by_hour = log_df.groupBy(
            "published_on", truncate_to_hour(col("published_at")).alias("hour_start")
        )
        return grouped_by_hour.agg(
            count("*").alias("updates"),
            count_if(col("home_value").isNull()).alias("withdrawals"),
            count_if(delay > settings.late_after_hours * 3600).alias("late_updates"),
            floor(F.max(delay)).cast("long").alias("max_delay_seconds"),
        )

    store = Store(spark, output_dir)
    view = FeedView(
        store,
        "release_monitor",
        _month_key("published_on"),
        deduplicate,
        compute_metrics,
    )
    return view.follow(input_dir, settings).drop("published_on")


def _filter_valid_values(updates: DataFrame, settings: Settings) -> DataFrame:
    return updates.where(finite(col("home_value"), settings.value_floor).isNotNull())


def _month_key(date_column: str) -> Column:
    return year(date_column) * 100 + month(date_column)


def _zip_bucket(store: Store) -> Column:
    """Return a zip's hash bucket. The bucket count is fixed when an output folder is first used."""
    metadata_table = store.table("zip_buckets")
    if not metadata_table.exists():
        metadata_table.replace_with_records(
            [(zip_buckets(store.spark),)], "buckets int"
        )
    return pmod(xxhash64("zip_code"), lit(metadata_table.read().first().buckets))


def _small_partition_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune Spark for many small partitions, where per-file overhead dominates.

    By default Spark would write them all in one task, and start a task to list each of them.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    return configured(spark, conf)


def _overwrite_partitions(
    table: PartitionedTable, partitions: Sequence[str], df: DataFrame
) -> DataFrame:
    """Overwrite partitions, rebalancing so that small ones get one file and large ones several."""
    rebalanced = (
        df.withColumn("_part", table.part).hint("rebalance", "_part").drop("_part")
    )
    return table.replace_parts(partitions, rebalanced)
