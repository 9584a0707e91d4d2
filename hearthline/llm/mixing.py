"""Mix sources to target weights using weighted fair queueing.

Each source is a shuffled queue of documents, repeated up to `max_epochs` times. A document's
virtual finish time is its queue's cumulative word count, including the document itself, divided by
the source's weight. Sorting by that time interleaves the sources so that every prefix of the mix
has the target proportions. When a source is exhausted, its share is redistributed by weight.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    regexp_count,
    sort_array,
    when,
    xxhash64,
)

from hearthline.llm.frames import (
    lookup_join,
    explode_range,
    create_broadcast_df,
    materialized_step_conf,
    unique_column_name,
    with_running_total,
)
from hearthline.scratch import materialize, materialize_step

# Adds a `weight` column to a DataFrame of `source` and `source_size`.
Weighting = Callable[[DataFrame], DataFrame]

_ENTRY_COLUMNS = ["doc_id", "source"]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name, excluding unlisted sources from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        records = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_broadcast_df(
            sources.sparkSession, records, "source string, weight double"
        )
        return lookup_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumn("is_null", col("source").isNull())
        ranked = with_running_total(keyed, ["is_null", "source"], lit(1), "turn")
        weight = lit([float(weight) for weight in pattern])[col("turn") % len(pattern)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """The documents selected for a mix, with their repeat counts and order.

    `sizes` holds each document's `size`. `targets` holds each source's `source_size`, `weight` and
    `target`. `schedule` holds each selected document's `positions`: the word offset of each of its
    copies in the mix.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, and the words `taken`."""
        joined = lookup_join(self.sizes, self.targets, ["source"])
        joined = lookup_join(joined, self.schedule, _ENTRY_COLUMNS, "left")
        selected_words = col("size") * coalesce(array_size("positions"), lit(0))
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words.alias("taken"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows of `docs` in mix order, once per scheduled copy."""
        position_col = unique_column_name(docs, "_positions")
        selected = lookup_join(
            docs,
            self.schedule.withColumnRenamed("positions", position_col),
            _ENTRY_COLUMNS,
        )
        return (
            selected.withColumn(position_col, explode(position_col))
            .orderBy(position_col)
            .drop(position_col)
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the word count of `docs`. Requires a `source` column.

    Documents are never split, so a source can miss its target by about one document. A null source
    is treated like any other. Documents without words are never selected. Rows with the same id
    and source, including nulls, form one queue entry and are selected together. Ties in finish
    time are broken by source and id, so the plan is deterministic given the rows and `seed`.
    Texts are never truncated, extra columns are ignored, and empty input gives an empty mix.
    """
    spark = docs.sparkSession
    with materialized_step_conf(spark):
        sizes = materialize(
            docs.select(*_ENTRY_COLUMNS, word_count(col("text")).alias("size"))
        )
        sources = materialize(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        targets = materialize(_with_targets(weighting(sources), budget, max_epochs))
        schedule = materialize_step(
            spark,
            lambda: _select_to_budget(
                _compute_finish_times(sizes, targets, max_epochs, seed), budget
            ),
        )
    return MixPlan(sizes, targets, schedule)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    The level (words per unit of weight) rises until the budget is met or the sources are exhausted.
    """
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        has_capacity = capacity > weight * level
        exhausted_words, active_weight = sources.agg(
            F.sum(when(~has_capacity, capacity).otherwise(0)),
            F.sum(when(has_capacity, weight)),
        ).first()
        next_level = (
            (budget - exhausted_words) / active_weight if active_weight else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(capacity, weight * level))
        level = next_level


def _compute_finish_times(
    sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    entries = (
        sizes.where("size > 0")
        .groupBy(*_ENTRY_COLUMNS)
        .agg(F.sum("size").alias("size"))
    )
    entries = entries.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    queued = with_running_total(
        entries, ["source", "draw", "doc_id"], col("size"), "before"
    )
    queue_starts = queued.groupBy("source").agg(F.min("before").alias("queue_start"))
    queues = materialize(
        lookup_join(queue_starts, targets.where("weight > 0"), ["source"])
    )
    copies = lookup_join(queued, queues, ["source"]).withColumn(
        "epoch", explode_range(max_epochs)
    )
    finish_expr = (
        "(epoch * source_size + before - queue_start + size) / weight AS finish"
    )
    return copies.selectExpr(*_ENTRY_COLUMNS, "size", finish_expr)


def _select_to_budget(copies: DataFrame, budget: float) -> DataFrame:
    """Select copies in finish time order while each brings the running total closer to `budget`."""
    scheduled = with_running_total(
        copies, ["finish", "source", "doc_id"], col("size"), "position"
    )
    selected = scheduled.where(col("position") + col("size") / 2 < budget)
    return selected.groupBy(*_ENTRY_COLUMNS).agg(
        sort_array(collect_list("position")).alias("positions")
    )
