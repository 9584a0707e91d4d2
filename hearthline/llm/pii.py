"""Detect and redact personally identifiable information (PII).

Candidate generators favour recall and produce many false positives. Candidates that pass strict
format validation are always accepted. Boosted trees score the rest on format and context features,
and a per-kind threshold is applied to the calibrated probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from hearthline.llm.boosting import BoostedTrees, fit_boosted_trees
from hearthline.llm.calibration import fit_calibration, aggregate_label_counts
from hearthline.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    lookup_join,
    materialized_step_conf,
    with_document_key,
)
from hearthline.llm.pii_candidates import (
    PROPOSED_KINDS,
    VALIDATED_KINDS,
    extract_candidates,
)
from hearthline.models.linear import LinearModel
from hearthline.scratch import materialize, materialize_step, scratch_scope


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, a calibration model for their `margin`, and per-kind probability thresholds."""

    trees: BoostedTrees
    calibration: LinearModel
    thresholds: Mapping[str, float]


def fit_pii_detector(
    examples: DataFrame, false_negative_cost: float = 2.0, max_fit_rows: int = 50_000
) -> PiiDetector:
    """Train a detector on documents whose `spans` give the `start` and `end` of all their PII.

    The trees are fitted on at most `max_fit_rows` distinct candidates sampled from two thirds of
    the documents. The held-out third is used to fit the calibration and to tune thresholds for
    minimum cost, with a false negative costing `false_negative_cost` times a false positive.
    A proposed kind without examples is never selected.
    """
    with scratch_scope():
        labels = with_document_key(examples).select(
            *DOCUMENT_KEY, explode("spans").alias("span")
        )
        labels = labels.select(
            *DOCUMENT_KEY, "span.start", "span.end", lit(True).alias("label")
        )
        candidates = extract_candidates(examples).where(
            col("kind").isin(*PROPOSED_KINDS)
        )
        join_keys = [*DOCUMENT_KEY, "start", "end"]
        labelled = lookup_join(
            candidates, materialize(labels.distinct()), join_keys, "left"
        )
        labelled = materialize(labelled.fillna({"label": False}))

        is_held_out = pmod("_text_hash", lit(3)) == 0
        trees = fit_boosted_trees(labelled.where(~is_held_out), max_fit_rows)
        held_out = materialize(
            labelled.where(is_held_out).select("kind", "label", _rounded_margin(trees))
        )
        calibration = fit_calibration(held_out, ["margin"], "label")
        return PiiDetector(
            trees,
            calibration,
            _tune_thresholds(held_out, calibration, false_negative_cost),
        )


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `spans`: the `start`, `end`, `kind` and `probability` of each detection, sorted by start.

    Offsets are in code points and `end` is exclusive. Validated spans are always kept, even when
    kinds overlap; a proposed span is dropped if another detection contains it. Null or empty texts
    have no spans. Each result depends only on the row's full text, so duplicate rows get the same
    spans. Empty input gives empty output. An existing `spans` column is overwritten; all others
    are preserved.
    """

    def detect_spans() -> DataFrame:
        candidates = extract_candidates(docs.select("doc_id", "text"))
        scored = candidates.select(
            *DOCUMENT_KEY, "kind", "start", "end", _rounded_margin(detector.trees)
        )
        return _select_spans(materialize(scored), detector)

    with materialized_step_conf(docs.sparkSession):
        annotated = join_on_document_key(
            docs, materialize_step(docs.sparkSession, detect_spans)
        )
    return annotated.withColumn("spans", coalesce("spans", array()))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with its kind, e.g. `[EMAIL]`, merging overlaps."""

    def redact_text(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if spans else text

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", redact_batch("text", "spans"))


def _rounded_margin(trees: BoostedTrees) -> Column:
    return F.round(trees.margin(col("features")), 1).alias("margin")


def _tune_thresholds(
    held_out: DataFrame, calibration: LinearModel, false_negative_cost: float
) -> dict[str, float]:
    """Return the lowest-cost threshold per kind, searching in steps of 1%.

    Ties are broken by distance to the theoretical optimum, `1 / (1 + false_negative_cost)`.
    """
    scored = held_out.withColumn("percent", floor(100 * calibration.probability()))
    label_counts = aggregate_label_counts(scored, ["kind", "percent"], "label")
    threshold_grid = label_counts.withColumn("cut", explode(sequence(lit(1), lit(99))))
    error_cost = expr(
        f"sum(IF(percent >= cut, rows - positives, {false_negative_cost} * positives))"
    )
    costs = threshold_grid.groupBy("kind", "cut").agg(error_cost.alias("cost"))
    sort_key = struct(
        "cost", F.abs(col("cut") - 100 / (1 + false_negative_cost)), "cut"
    )
    return dict(costs.groupBy("kind").agg(min_by("cut", sort_key) / 100).collect())


def _select_spans(scored: DataFrame, detector: PiiDetector) -> DataFrame:
    is_validated = col("kind").isin(*VALIDATED_KINDS)
    probability = when(is_validated, 1.0).otherwise(detector.calibration.probability())
    threshold = when(is_validated, 0.0)
    for kind, min_probability in detector.thresholds.items():
        threshold = threshold.when(col("kind") == kind, min_probability)
    selected = scored.withColumn("probability", probability).where(
        col("probability") >= threshold
    )

    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "start", desc("end"), ~is_validated, "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = selected.distinct().withColumn(
        "covered_to", coalesce(max_prev_end, lit(0))
    )
    outermost = with_coverage.where(is_validated | (col("end") > col("covered_to")))
    spans = sort_array(collect_list(struct("start", "end", "kind", "probability")))
    return outermost.groupBy(*DOCUMENT_KEY).agg(spans.alias("spans"))
