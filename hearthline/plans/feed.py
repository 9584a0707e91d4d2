"""Batch jobs for the release feed, which inserts, updates and deletes individual monthly values.

The most recently published update per zip and month takes precedence, even with late or duplicate
deliveries. This makes the merge idempotent and independent of how the feed is split into batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from hearthline.functions.dates import MONTHS_PER_YEAR, date_array, seconds_between
from hearthline.functions.numeric import finite
from hearthline.functions.text import pad_code
from hearthline.operators import history
from hearthline.operators.groups import GROUP_SIZE
from hearthline.operators.joins import broadcast_if_small, hint_shuffle_join
from hearthline.operators.key_filter import RowSplitter, anti_join_keys
from hearthline.operators.medians import MEDIAN, group_medians
from hearthline.operators.panel import CELLS, Panel
from hearthline.operators.versions import latest_per_key, build_validity_periods
from hearthline.plans.long_tables import ZIP_LONG_COLUMNS, to_long
from hearthline.plans.marts import GROWTH_METRICS, build_growth_mart, with_growth
from hearthline.plans.staging import read_staged_panel
from hearthline.scratch import materialize
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.inputs import read_download, read_feed
from hearthline.sources.store import TableTransaction, Store

VALUE_KEY = ("zip_code", "month")
PUBLICATION_ORDER = ("published_at", "update_id")
_GROWTH_COLUMNS = (*VALUE_KEY, "home_value", *GROWTH_METRICS)


def normalize_feed_columns(feed: DataFrame) -> DataFrame:
    """Rename feed columns to match the long table and pad the zip codes."""
    renamed_df = feed.withColumnsRenamed(
        {"county_name": "county", "month_end": "month"}
    )
    return renamed_df.withColumn("zip_code", pad_code(col("region_name"))).drop(
        "region_name"
    )


def winning_updates(updates: DataFrame, **merged: Column) -> DataFrame:
    """Deduplicate to the latest published update per zip and month, which may be a delete.

    Columns named in `merged` are instead aggregated over all updates for that key.
    """
    return latest_per_key(updates, VALUE_KEY, PUBLICATION_ORDER, **merged)


def staged_winners(updates: DataFrame, settings: Settings) -> DataFrame:
    """Return `winning_updates` without geography columns, nulling values staging would drop."""
    value = finite(col("home_value"), settings.value_floor).alias("home_value")
    return winning_updates(updates.select(*VALUE_KEY, *PUBLICATION_ORDER, value))


def build_revised_histories(
    staged: Panel, latest_updates: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Apply the output of `staged_winners` to the staged history of each updated zip.

    A zip has at most one deduplicated update per month, so its group stays small regardless of
    how often it was updated. Any `extra_aggs` are computed over that group and added as columns.
    """
    revision = history.make_revision(col("month"), col("home_value"))
    revisions_by_zip = latest_updates.groupBy("zip_code").agg(
        collect_list(revision).alias("revisions"), *extra_aggs
    )
    joined_df = revisions_by_zip.join(
        hint_shuffle_join(staged.rows.select("zip_code", CELLS)), "zip_code", "left"
    )
    return history.apply_history_revisions(
        history.build_histories(staged.with_rows(joined_df)), "revisions"
    )


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into `num_batches` batches of equal time spans, in order of arrival."""
    arrival_seconds = seconds_between(
        col("received_at"), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    start, end = updates.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    if start == end:
        return [updates]
    batch_index = least(
        floor((arrival_seconds - start) * num_batches / (end - start)),
        lit(num_batches - 1),
    )
    return [updates.where(batch_index == i) for i in range(num_batches)]


class MonthlyValueTable:
    """A merge-on-read table keyed by zip and month; write cost scales with the number of changes.

    Changes are appended to a change log and merged with the main table on read. The last change
    per key by `order` takes precedence, and a null `home_value` is a tombstone that deletes the
    row. `compact` merges the changes into the main table for readers that query it directly.
    """

    def __init__(self, store: Store, name: str, order: Sequence[str]):
        self.main = store.table(name)
        self.changes = store.table(f"{name}_changes")
        self.order = order

    def load(self, df: DataFrame) -> None:
        """Clear the change log and overwrite the main table with `df`."""
        self.changes.clear()
        self.main.replace(df)

    def apply(self, changes: DataFrame) -> None:
        """Append to the change log. Rows must have the table's columns and the `order` columns."""
        self.changes.append(changes)
        self.changes.consolidate(self._latest)

    def read(self, divide: RowSplitter | None = None) -> DataFrame:
        """Read the table with all changes applied. `divide` is passed to `anti_join_keys`."""
        main_df = self.main.read()
        if not self.changes.exists():
            return main_df
        changes = self.changes.read()
        unchanged_df = anti_join_keys(main_df, changes.select(*VALUE_KEY), divide)
        upserts = self._latest(changes).where(col("home_value").isNotNull())
        return upserts.select(main_df.columns).unionByName(unchanged_df)

    def compact(self) -> DataFrame:
        """Rewrite the main table, retaining the change log so stale late arrivals are ignored.

        A single scan finds the rows that a change may affect and copies all other rows.
        """
        transaction = TableTransaction(self.main)
        return transaction.commit(self.read(divide=transaction.add_unflagged))

    def _latest(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, VALUE_KEY, self.order)


class IncrementalValueTable:
    """The long table of home values, updated incrementally from the feed."""

    def __init__(self, store: Store):
        self.table = MonthlyValueTable(store, "live_zip_values", PUBLICATION_ORDER)

    def load(self, wide: DataFrame) -> None:
        """Fully reload the table from a zip download."""
        self.table.load(to_long(wide))

    def apply(self, updates: DataFrame) -> None:
        """Upsert the latest update per key, or delete the row if it has no finite value."""
        latest_updates = winning_updates(
            updates.select(*ZIP_LONG_COLUMNS, *PUBLICATION_ORDER)
        )
        self.table.apply(
            latest_updates.withColumn("home_value", finite(col("home_value")))
        )


class IncrementalGrowthTable:
    """The growth metrics for one download, updated incrementally from the feed.

    A changed value affects only its own row and the zip's next twelve rows, or all of the zip's
    rows if it is the first observation. Only affected rows are recomputed and written.
    """

    def __init__(self, store: Store, staged: Panel, settings: Settings):
        self.table = MonthlyValueTable(
            store, "live_zip_growth", ["revision", "home_value"]
        )
        self.updates = store.table("live_zip_growth_updates")
        self.staged = staged
        self.settings = settings

    def load(self) -> None:
        """Clear stored updates and fully reload the growth metrics from the download."""
        self.updates.clear()
        self.table.load(build_growth_mart(self.staged).select(*_GROWTH_COLUMNS))

    def apply(self, updates: DataFrame) -> None:
        """Recompute the metrics affected by a batch of updates."""
        revision = lit(self.updates.version() + 1)
        versioned_updates = staged_winners(updates, self.settings).withColumn(
            "revision", revision
        )
        batch = self.updates.append(versioned_updates)
        affected_zips = broadcast_if_small(batch.select("zip_code").distinct())
        stored_updates = self.updates.read().join(
            affected_zips, "zip_code", "left_semi"
        )
        latest_updates = winning_updates(stored_updates, revision=F.max("revision"))

        base_panel = self.staged.with_rows(
            self.staged.rows.join(affected_zips, "zip_code", "left_semi")
        )
        changed_month = when(col("revision") == revision, col("month"))
        revised_histories = build_revised_histories(
            base_panel, latest_updates, collect_list(changed_month).alias("changed")
        )
        affected_df = history.get_affected_observations(
            revised_histories, "home_value", "changed", MONTHS_PER_YEAR
        )
        recomputed_df = with_growth(affected_df).select(*_GROWTH_COLUMNS)
        # If a newer value supersedes a delete, that month's recomputed row overrides the tombstone.
        tombstones = batch.where(col("home_value").isNull()).select(*VALUE_KEY)
        changes = recomputed_df.unionByName(tombstones, allowMissingColumns=True)
        self.table.apply(changes.withColumn("revision", revision))
        self.updates.consolidate(winning_updates)


def upsert_value_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the download's long table and merge the feed into it in batches."""
    value_table = IncrementalValueTable(Store(spark, output_dir))
    value_table.load(read_download(spark, input_dir))
    for batch in split_by_arrival_time(
        normalize_feed_columns(read_feed(spark, input_dir)), settings.batches
    ):
        value_table.apply(batch)
    return value_table.table.compact()


def incremental_zip_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the download's growth metrics and update them from the feed in batches."""
    staged = read_staged_panel(spark, input_dir, settings)
    growth_table = IncrementalGrowthTable(Store(spark, output_dir), staged, settings)
    growth_table.load()
    for batch in split_by_arrival_time(
        normalize_feed_columns(read_feed(spark, input_dir)), settings.batches
    ):
        growth_table.apply(batch)
    return growth_table.table.compact()


def value_version_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every published version of each zip's monthly value, with its validity period."""
    updates = normalize_feed_columns(read_feed(spark, input_dir))
    publications = updates.groupBy(*VALUE_KEY, "published_at").agg(
        finite(max_by("home_value", "update_id")).alias("home_value")
    )
    versions = build_validity_periods(
        materialize(publications), VALUE_KEY, "home_value", "published_at"
    )
    return Store(spark, output_dir).table("value_version_history").replace(versions)


def medians_as_known(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute point-in-time national medians from the data received before each as-of date."""
    updates = normalize_feed_columns(read_feed(spark, input_dir))
    staged = read_staged_panel(spark, input_dir, settings)
    exploded_dates = explode(date_array(settings.as_of_dates))
    cutoff = col("as_of")
    dated_updates = updates.withColumn("arrived_on", col("received_at").cast("date"))
    columns = ["as_of", "month", "home_value"]

    updates_as_of = dated_updates.withColumn("as_of", exploded_dates).where(
        col("arrived_on") < cutoff
    )
    latest_value = finite(
        max_by("home_value", struct(*PUBLICATION_ORDER)), settings.value_floor
    )
    feed_values = (
        updates_as_of.groupBy("as_of", *VALUE_KEY)
        .agg(latest_value.alias("home_value"))
        .dropna()
    )

    # A downloaded value is valid until the first update for its zip and month arrives.
    first_update_dates = materialize(
        dated_updates.groupBy(*VALUE_KEY)
        .agg(F.min("arrived_on").alias("day"))
        .groupBy("zip_code")
        .agg(
            map_from_entries(collect_list(struct("month", "day"))).alias("replaced_on")
        )
    )
    download_values = (
        staged.with_rows(
            staged.rows.join(hint_shuffle_join(first_update_dates), "zip_code", "left")
        )
        .long("home_value")
        .withColumn("until", try_element_at("replaced_on", col("month")))
        .withColumn("as_of", exploded_dates)
        .where(col("until").isNull() | (col("until") >= cutoff))
    )
    values = download_values.select(columns).union(
        materialize(feed_values.select(columns))
    )
    max_zip_count = staged.rows.count() + first_update_dates.count()
    medians = group_medians(
        values, ["as_of", "month"], "home_value", size_bound=max_zip_count
    )
    return medians.withColumnsRenamed({GROUP_SIZE: "zips", MEDIAN: "nation_median"})
