"""Distributed sample sort for billions of short integer records, shuffled in packed batches.

Records are derived from blocks of data, and their labels are returned to those blocks. Each block
sorts and deduplicates its records locally, then range-partitions them by sampled splitters, so
even a hot key reaches its range only once per block. Labels are returned in the order the records
were sent, so record positions don't need to be shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hearthline.llm.arrays import changes, sizes_to_offsets

Columns = Sequence[np.ndarray]

_PARTS_SCHEMA = "block long, range long, data binary"
_SAMPLES_PER_RANGE = 32
# Maximum range size as a multiple of the target. The probability of exceeding it is below 1e-60.
_HEADROOM = 8


def byte_width(upper_bound: int) -> int:
    """Return the number of bytes needed to store any unsigned integer below `upper_bound`."""
    return max(1, ((int(upper_bound) - 1).bit_length() + 7) // 8)


def pack_columns(
    columns: Columns, widths: Sequence[int], offsets: Sequence[int]
) -> list[bytes]:
    """Compress the records between adjacent `offsets`, keeping `widths[i]` bytes of `columns[i]`.

    Bytes are grouped into planes by significance, which roughly halves the size of sorted records.
    """
    byte_views = (
        np.ascontiguousarray(column)[:, None].view(np.uint8) for column in columns
    )
    planes = np.vstack(
        [plane for view, width in zip(byte_views, widths) for plane in view.T[:width]]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(planes[:, start:end].tobytes()) for start, end in pairwise(offsets)
    ]


def unpack_columns(
    parts: Sequence[bytes], widths: Sequence[int]
) -> tuple[Columns, np.ndarray]:
    """Decode `pack_columns` output into columns (smallest unsigned types that fit) and offsets."""
    decompressed = map(zstandard.ZstdDecompressor().decompress, parts)
    matrices = [
        np.frombuffer(part, np.uint8).reshape(sum(widths), -1) for part in decompressed
    ]
    columns = []
    for planes in np.split(np.hstack(matrices), np.cumsum(widths)[:-1]):
        column = np.zeros(
            (planes.shape[1], 1 << (len(planes) - 1).bit_length()), np.uint8
        )
        for byte_index, plane in enumerate(planes):
            column[:, byte_index] = plane
        columns.append(column.view(f"<u{column.shape[1]}").ravel())
    return columns, sizes_to_offsets([matrix.shape[1] for matrix in matrices])


def pack_numbers(values: np.ndarray, width: int) -> bytes:
    """Compress a single column into one buffer with `pack_columns`."""
    return pack_columns([values], [width], [0, len(values)])[0]


def unpack_numbers(data: bytes, width: int) -> np.ndarray:
    """Decompress a single column. Inverse of `pack_numbers`."""
    (values,), _ = unpack_columns([data], [width])
    return values


def sort_records(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and a mask, in sorted order, of where each distinct record starts.

    Leading columns are combined into one 64-bit sort key. Ties are re-sorted only if they differ
    in later columns.
    """
    count, columns = len(columns[0]), list(columns)
    order = np.arange(count)
    is_group_start = np.zeros(count, bool)
    unresolved = np.arange(count)
    while len(unresolved):
        row_indices = order[unresolved]
        key = np.cumsum(is_group_start[unresolved], dtype=np.uint64)
        values = columns[0][row_indices]
        if _max_bit_length(key) + _max_bit_length(values) > 64:
            values = np.unique(values, return_inverse=True)[1]
        while columns and _max_bit_length(key) + _max_bit_length(values) <= 64:
            key = key << np.uint64(_max_bit_length(values)) | values.astype(np.uint64)
            columns.pop(0)
            values = columns[0][row_indices] if columns else None
        key_order = np.argsort(key)
        row_indices = row_indices[key_order]
        is_new_key = changes(key[key_order])
        order[unresolved], is_group_start[unresolved] = row_indices, is_new_key

        group_ids = np.cumsum(is_new_key)
        needs_tiebreak = np.zeros(len(row_indices) + 1, bool)
        for column in columns:
            needs_tiebreak[group_ids[changes(column[row_indices]) & ~is_new_key]] = True
        unresolved = unresolved[needs_tiebreak[group_ids]]
    return order, is_group_start


def count_smaller(columns: Columns) -> np.ndarray:
    """Return each record's zero-based rank: the number of lexicographically smaller records."""
    order, is_group_start = sort_records(columns)
    ranks = np.empty_like(order)
    ranks[order] = np.maximum.accumulate(np.arange(len(order)) * is_group_start)
    return ranks


@dataclass(frozen=True)
class BlockSort:
    """Distributed sort of the records derived from `blocks`, whose rows each have a `block` id.

    `places` returns a block's record positions, `columns` builds the records at given positions,
    and `smaller` ranks records like `count_smaller`. `range_records` is the target range size.
    """

    blocks: DataFrame
    places: Callable[[dict], np.ndarray]
    columns: Callable[[dict, np.ndarray], Columns]
    widths: Sequence[int]
    range_records: int
    smaller: Callable[[Columns], np.ndarray] = count_smaller

    def names(self) -> tuple[DataFrame, int]:
        """Label records with order-preserving ids. Return the labels and their byte width."""
        splitters = self.splitters()
        stride = _HEADROOM * self.range_records

        def assign_ids(range_id: int, _: Columns, ranks: np.ndarray) -> np.ndarray:
            dense_ranks = sizes_to_offsets(np.bincount(ranks) > 0)
            if dense_ranks[-1] > stride:
                raise RuntimeError(
                    "a range holds far more records than its sample suggested"
                )
            return range_id * stride + dense_ranks[ranks]

        width = byte_width((len(splitters[0]) + 1) * stride)
        return self.labels(splitters, assign_ids, width), width

    def splitters(self) -> Columns:
        """Return range boundaries: evenly spaced records from a sorted random sample."""
        get_positions = self.places
        build_columns = self.columns
        widths = self.widths
        sample_fraction = min(1, _SAMPLES_PER_RANGE / self.range_records)

        def sample_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                positions = get_positions(block)
                rng = np.random.default_rng(block["block"])
                sampled = positions[rng.random(len(positions)) < sample_fraction]
                packed = pack_columns(
                    build_columns(block, sampled), widths, [0, len(sampled)]
                )
                yield pa.record_batch({"data": packed})

        sample_rows = self.blocks.mapInArrow(sample_records, "data binary").collect()
        sample, _ = unpack_columns(
            [row.data for row in sample_rows] or [zstandard.compress(b"")], widths
        )
        step = min(_SAMPLES_PER_RANGE, self.range_records)
        splitter_indices = np.argsort(self.smaller(sample))[step::step]
        return [column[splitter_indices] for column in sample]

    def labels(
        self,
        splitters: Columns,
        label_fn: Callable[[int, Columns, np.ndarray], np.ndarray],
        width: int,
    ) -> DataFrame:
        """Apply `label_fn` to each range's ranked records. Decode the result with `read_labels`."""
        get_positions = self.places
        build_columns = self.columns
        widths = self.widths
        rank_records = self.smaller

        def partition_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                records = [
                    *map(
                        np.concatenate,
                        zip(splitters, build_columns(block, get_positions(block))),
                    )
                ]
                splitter_ranks, record_ranks = np.split(
                    rank_records(records), [len(splitters[0])]
                )
                first_indices = np.full(len(records[0]), len(records[0]))
                np.minimum.at(
                    first_indices,
                    record_ranks,
                    np.arange(len(splitter_ranks), len(first_indices)),
                )
                has_record = first_indices < len(first_indices)
                dense_ranks, first_indices = (
                    sizes_to_offsets(has_record),
                    first_indices[has_record],
                )
                offsets = np.r_[0, dense_ranks[splitter_ranks], len(first_indices)]
                packed_records = pack_columns(
                    [column[first_indices] for column in records],
                    widths,
                    np.unique(offsets),
                )
                # Map positions to deduplicated records. This passes through in its own range.
                inverse_index = pack_numbers(
                    dense_ranks[record_ranks], byte_width(len(first_indices))
                )
                range_ids = np.r_[-1 - block["block"], np.flatnonzero(np.diff(offsets))]
                key_columns = {
                    "block": np.full(len(range_ids), block["block"]),
                    "range": range_ids,
                }
                yield pa.record_batch(
                    {**key_columns, "data": [inverse_index, *packed_records]}
                )

        def label_range(parts: pa.Table) -> pa.Table:
            range_id = parts["range"][0].as_py()
            if range_id < 0:
                return parts
            records, offsets = unpack_columns(parts["data"].to_pylist(), widths)
            packed_labels = pack_columns(
                [label_fn(range_id, records, rank_records(records))], [width], offsets
            )
            return parts.set_column(2, "data", [packed_labels])

        return (
            self.blocks.mapInArrow(partition_records, _PARTS_SCHEMA)
            .groupBy("range")
            .applyInArrow(label_range, _PARTS_SCHEMA)
        )


def read_labels(parts: pa.Table, width: int) -> np.ndarray:
    """Decode one block's rows from `BlockSort.labels` into a label per record position.

    Records are deduplicated within a block, so duplicates share the first occurrence's label.
    """
    inverse_index, *packed_labels = parts.sort_by("range")["data"].to_pylist()
    if not packed_labels:
        return np.empty(0, np.uint64)
    (labels,), _ = unpack_columns(packed_labels, [width])
    return labels[unpack_numbers(inverse_index, byte_width(len(labels)))]


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts one at a time, as they are too large to convert a batch at once."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max()).bit_length()
