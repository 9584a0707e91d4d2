"""Deduplication and validity periods (SCD Type 2) for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, struct

from hearthline.operators.groups import GROUP_SIZE, apply_by_group_size
from hearthline.operators.joins import hint_shuffle_join
from hearthline.operators.ranks import RANK, rank_by_ranges
from hearthline.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` for each key.

    Columns named in `aggregates` are instead aggregated over all rows for the key.

    Partial aggregation runs before the shuffle, so a hot key sends only one row per task. Applying
    this to subsets and then to the union of their results gives the same output.
    """
    payload_cols = [name for name in df.columns if name not in (*keys, *aggregates)]
    latest = max_by(struct(*payload_cols), struct(*order)).alias("_latest")
    aggregated_df = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(*keys, "_latest.*", *aggregates).select(df.columns)


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], value: str, time_col: str
) -> DataFrame:
    """Collapse observations, unique by key and `time_col`, into periods of constant `value`.

    Returns the keys, `version_no`, the value, `valid_from` and `valid_to`, which is null for the
    current period. Values are compared with null-safe equality.
    """
    is_period_start = (col(RANK) == 1) | ~col(value).eqNullSafe(col("_previous"))

    def build_with_window(
        observations_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(time_col)
        row_number = F.row_number().over(window).cast("long")
        numbered_df = observations_df.withColumns(
            {RANK: row_number, "_previous": lag(value).over(window)}
        )
        starts_df = numbered_df.where(is_period_start).drop("_previous")
        return starts_df.withColumns(
            {RANK: row_number, "valid_to": lead(time_col).over(window)}
        )

    def build_with_joins(
        observations_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        def with_shifted_column(
            source_df: DataFrame, source_col: str, offset: int, output_col: str
        ) -> DataFrame:
            """Compute a lag or lead for large groups by self-joining on the offset rank."""
            projected_df = materialize(source_df.select(*group_keys, value, time_col))
            ranked_df = materialize(
                rank_by_ranges(projected_df, group_keys, col(time_col)).drop(GROUP_SIZE)
            )
            shifted_df = ranked_df.select(
                *group_keys,
                (col(RANK) - offset).alias(RANK),
                col(source_col).alias(output_col)
            )
            return ranked_df.join(
                hint_shuffle_join(shifted_df), [*group_keys, RANK], "left"
            )

        starts_df = with_shifted_column(observations_df, value, -1, "_previous").where(
            is_period_start
        )
        return with_shifted_column(starts_df, time_col, 1, "valid_to")

    periods_df = apply_by_group_size(
        df.select(*keys, value, time_col), keys, build_with_window, build_with_joins
    )
    renamed_df = periods_df.withColumnsRenamed(
        {RANK: "version_no", time_col: "valid_from"}
    )
    return renamed_df.select(*keys, "version_no", value, "valid_from", "valid_to")
