"""Content-defined chunking of texts, using minimizers as anchors.

A window is a fixed-length substring starting at any byte. Its anchor is the minimum hash of the
n-grams inside it, so equal windows have equal anchors, and adjacent windows usually share one.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    substring,
)
from pyspark.sql.types import StructType

from hearthline.llm.arrays import (
    byte_ngrams,
    changes,
    to_flat_bytes,
    concat_ranges,
    iter_slice_bounds,
)
from hearthline.llm.frames import DOCUMENT_KEY, with_document_key

_CHUNK_SCHEMA = (
    "start long, windows long, digest binary, anchors array<long>, run_ends array<int>"
)
_SEGMENT_WINDOWS = 1 << 16
_RUNS_PER_CHUNK = 19
_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_anchored_chunks(docs: DataFrame, window_size: int) -> DataFrame:
    """Group all sliding windows of `window_size` bytes into chunks of consecutive windows.

    Each chunk has its document key, the `start` of its first window, its number of `windows` and a
    `digest` of their bytes. The windows form runs with one anchor each, which end at `run_ends`.
    """
    texts = with_document_key(docs).where(octet_length("text") >= window_size)
    texts = texts.select(*DOCUMENT_KEY, col("text").cast("binary").alias("data"))
    starts = sequence(lit(0), length("data") - window_size, lit(_SEGMENT_WINDOWS))
    segment = substring("data", col("start") + 1, _SEGMENT_WINDOWS + window_size - 1)
    segments = texts.withColumn("start", explode(starts)).withColumn("data", segment)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = iter_slice_bounds(batch["data"], _SEGMENT_WINDOWS)
            yield pa.concat_batches(
                [
                    _chunk_segments(batch[start:end], window_size)
                    for start, end in bounds
                ]
            )

    schema = StructType(
        [*texts.select(*DOCUMENT_KEY).schema, *StructType.fromDDL(_CHUNK_SCHEMA)]
    )
    return segments.mapInArrow(chunk_batches, schema)


def _chunk_segments(segments: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    data, offsets = to_flat_bytes(segments["data"])
    anchors, is_anchor_at_end = _compute_anchors(
        byte_ngrams(data, np.uint64) * _HASH_MULTIPLIER, window_size
    )
    last_windows = offsets[1:] - window_size
    is_valid_window = np.ones(len(anchors), bool)
    is_valid_window[
        concat_ranges(
            last_windows[:-1] + 1, np.full(len(segments) - 1, window_size - 1)
        )
    ] = False

    # Also start a new run when the anchor recurs, so that no run contains duplicate windows.
    is_new_anchor = changes(anchors) & is_valid_window
    is_run_start = is_new_anchor | (is_anchor_at_end & is_valid_window)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)

    # Align chunks to run boundaries: an anchor split across two chunks would look like a duplicate.
    starts = np.union1d(
        offsets[:-1],
        run_starts[
            is_new_anchor[run_starts] & (anchors[run_starts] % _RUNS_PER_CHUNK == 0)
        ],
    )
    segment_ids = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.r_[starts[1:], len(anchors)], last_windows[segment_ids] + 1)
    run_offsets = np.r_[np.searchsorted(run_starts, starts), len(run_starts)]
    chunk_ids = np.repeat(np.arange(len(starts)), np.diff(run_offsets))
    run_ends = (
        np.minimum(np.r_[run_starts[1:], len(anchors)], ends[chunk_ids])
        - starts[chunk_ids]
    )

    spans = zip(starts.tolist(), (ends + window_size - 1).tolist())
    return pa.record_batch(
        {
            **{name: segments[name].take(segment_ids) for name in DOCUMENT_KEY},
            "start": segments["start"].to_numpy()[segment_ids]
            + starts
            - offsets[segment_ids],
            "windows": ends - starts,
            "digest": [
                hashlib.sha256(data[start:end]).digest()[:20] for start, end in spans
            ],
            "anchors": pa.ListArray.from_arrays(
                run_offsets, anchors[run_starts].view(np.int64)
            ),
            "run_ends": pa.ListArray.from_arrays(
                run_offsets, run_ends.astype(np.int32)
            ),
        }
    )


def _compute_anchors(
    ngram_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it equals the hash of the window's last n-gram."""
    hashes = ngram_hashes ^ (ngram_hashes >> np.uint64(32))
    ngram_size = _GRAM_BYTES
    while ngram_size < window_size // 2:
        step = min(ngram_size, window_size // 2 - ngram_size)
        hashes = (
            hashes[:-step] * (_HASH_MULTIPLIER + np.uint64(2 * ngram_size))
            + hashes[step:]
        )
        ngram_size += step
    min_hashes = hashes
    ngrams_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        ngrams_covered += step
    return min_hashes, min_hashes == hashes[ngrams_per_window - 1 :]
