"""Exact substring deduplication using a suffix array (Lee et al., 2022).

Two lossless optimizations keep the suffix array small. Identical text chunks are indexed only once,
and windows with a unique anchor are skipped, since they cannot have duplicates.
"""

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from hearthline.llm.anchors import build_anchored_chunks
from hearthline.llm.difference_cover import MIN_LENGTH, find_repeated_prefixes
from hearthline.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    lookup_join,
    sparse_lookup_join,
    materialized_step_conf,
    with_document_key,
    with_running_total,
)
from hearthline.operators.joins import hint_shuffle_join
from hearthline.scratch import materialize, materialize_step


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    task_bytes: int = 1 << 19,
    array_bytes: int = 1 << 33,
) -> DataFrame:
    """Add `removed`, each text's duplicate UTF-8 byte ranges, and `remaining`, the other bytes.

    A byte is removed if it is in a `length`-byte window that also occurs earlier, either in a
    document with a smaller id or in the same document. Matches are computed on the original input
    and may overlap, but never cross documents. Ranges are maximal and sorted, and may start or end
    inside a multi-byte character.

    Null text is treated as empty. Null ids sort first, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Empty input returns no rows. Existing `removed` and `remaining` columns are overwritten; all
    other columns are preserved.

    Each task sorts about `task_bytes` suffixes at a time. If the candidate text exceeds
    `array_bytes`, windows are hash-partitioned by anchor into several suffix arrays that are built
    sequentially. This does not affect the result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")

    def find_repeated_windows(window_ranges: DataFrame) -> DataFrame:
        strings = materialize_step(
            spark,
            lambda: _extract_range_strings(texts, window_ranges, length, task_bytes),
        )
        runs = find_repeated_prefixes(strings, length, task_bytes)
        return runs.selectExpr(
            *DOCUMENT_KEY, "start + offset AS start", "suffixes AS windows"
        )

    def find_ranges_to_remove() -> DataFrame:
        window_ranges = materialize_step(
            spark, lambda: _classify_window_ranges(texts, length, array_bytes)
        )
        duplicate_dfs = [
            window_ranges.where("array IS NULL").select(
                *DOCUMENT_KEY, "start", "windows"
            )
        ]
        for (array_id,) in window_ranges.select("array").dropna().distinct().collect():
            candidates = window_ranges.where(col("array") == array_id)
            duplicate_dfs.append(
                materialize_step(spark, partial(find_repeated_windows, candidates))
            )
        return _to_byte_ranges(reduce(DataFrame.union, duplicate_dfs), length)

    with materialized_step_conf(spark):
        annotated_docs = join_on_document_key(
            docs, materialize_step(spark, find_ranges_to_remove)
        )
    annotated_docs = annotated_docs.withColumn("removed", coalesce("removed", array()))
    data = coalesce("text", lit("")).cast("binary")
    return annotated_docs.withColumn(
        "remaining", _remove_byte_ranges(data, col("removed"))
    )


def _classify_window_ranges(
    texts: DataFrame, length: int, array_bytes: int
) -> DataFrame:
    """Return the window ranges that are known duplicates or suffix array candidates.

    `array` is the suffix array a candidate is assigned to, or null for a later copy of a chunk.
    """
    chunks = build_anchored_chunks(texts, length).withColumn(
        "chunk", monotonically_increasing_id()
    )
    chunks = materialize(chunks)
    location = struct(*DOCUMENT_KEY, "start")
    digest_stats = chunks.groupBy("digest").agg(
        F.min(location).alias("first"), count("*").alias("count")
    )
    duplicate_digests = materialize(digest_stats.where("count > 1").drop("count"))
    duplicate_chunks = chunks.join(
        hint_shuffle_join(duplicate_digests), "digest"
    ).where(location != col("first"))
    duplicate_chunks = materialize(
        duplicate_chunks.select("chunk", *DOCUMENT_KEY, "start", "windows")
    )

    distinct_chunks = chunks.select("chunk", "anchors", "run_ends")
    distinct_chunks = lookup_join(
        distinct_chunks, duplicate_chunks.select("chunk"), ["chunk"], "left_anti"
    )
    runs = distinct_chunks.select(
        "*", posexplode("anchors").alias("run", "anchor")
    ).selectExpr(
        "anchor",
        "chunk",
        "coalesce(get(run_ends, run - 1), 0) AS first",
        "run_ends[run] AS end",
    )
    shared_anchors = materialize(
        runs.groupBy("anchor").count().where("count > 1").drop("count")
    )
    candidates = materialize(
        runs.join(hint_shuffle_join(shared_anchors), "anchor", "left_semi")
    )

    num_arrays = math.ceil(
        (candidates.selectExpr("sum(end - first)").first()[0] or 1) / array_bytes
    )
    candidates = candidates.withColumn(
        "array", pmod(xxhash64("anchor"), lit(num_arrays))
    )
    chunk_ranges = _merge_spans(
        candidates, ["chunk", "array"], F.min("anchor").alias("anchor")
    )
    doc_ranges = chunk_ranges.join(
        hint_shuffle_join(chunks.select("chunk", *DOCUMENT_KEY, "start")), "chunk"
    )
    doc_ranges = doc_ranges.selectExpr(
        *DOCUMENT_KEY,
        "start + first AS start",
        "end - first AS windows",
        "array",
        "anchor",
    )
    return doc_ranges.distinct().unionByName(
        duplicate_chunks.drop("chunk"), allowMissingColumns=True
    )


def _extract_range_strings(
    texts: DataFrame, window_ranges: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Extract the byte string that each window range covers.

    Similar strings are assigned to the same block, where their suffixes are deduplicated.
    """
    range_bytes = col("windows") + length - 1
    positioned_ranges = with_running_total(
        window_ranges, [*DOCUMENT_KEY, "start"], range_bytes, "position"
    )
    positioned_ranges = with_running_total(
        positioned_ranges, ["anchor", "position"], range_bytes, "block"
    )
    range_specs = struct(
        expr(f"block DIV {block_bytes} AS block"), "position", "start", "windows"
    )
    range_specs = materialize(
        positioned_ranges.groupBy(*DOCUMENT_KEY).agg(
            collect_list(range_specs).alias("wanted")
        )
    )
    df = with_document_key(texts).select(
        *DOCUMENT_KEY, col("text").cast("binary").alias("data")
    )
    df = sparse_lookup_join(df, range_specs, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "data", inline("wanted")
    )
    data = substring("data", (col("start") + 1).cast("int"), range_bytes.cast("int"))
    return df.withColumn("data", data).drop("windows")


def _to_byte_ranges(window_ranges: DataFrame, length: int) -> DataFrame:
    """Convert window ranges to a sorted array of merged byte ranges per document."""
    spans = window_ranges.selectExpr(
        *DOCUMENT_KEY, "start AS first", f"start + windows + {length - 1} AS end"
    )
    ranges = collect_list(struct(col("first").alias("start"), "end"))
    merged_spans = _merge_spans(spans, DOCUMENT_KEY)
    return merged_spans.groupBy(*DOCUMENT_KEY).agg(sort_array(ranges).alias("removed"))


def _merge_spans(spans: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Merge adjacent or overlapping [`first`, `end`) spans that have the same `keys`."""
    window_spec = Window.partitionBy(*keys).orderBy("first", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", col("first") > prev_max_end)
    with_group_ids = with_gap_flags.withColumn(
        "gaps", count_if("after_gap").over(window_spec)
    )
    bounds = F.min("first").alias("first"), F.max("end").alias("end")
    return with_group_ids.groupBy(*keys, "gaps").agg(*bounds, *extra_aggs).drop("gaps")


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    def remove_ranges(text: bytes, spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    @arrow_udf("binary")
    def remove_ranges_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_ranges, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    # Most texts have nothing to remove, so avoid sending them to the Python worker.
    is_unchanged = size(ranges) == 0
    return when(is_unchanged, data).otherwise(
        remove_ranges_udf(when(is_unchanged, b"").otherwise(data), ranges)
    )
