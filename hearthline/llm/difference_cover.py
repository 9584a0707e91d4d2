"""Distributed suffix array using the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders).

The triples at positions 1 and 2 modulo 3 are sorted and ranked, the strings of their ranks are
sorted recursively, and then all suffixes are merged: any two reach sampled positions after a
common shift of 0, 1 or 2 symbols. Adjacent suffixes in the result that share a prefix are repeats.

Only the first `length` symbols of a suffix matter for finding repeats, so suffixes are sorted to
exactly that depth. Each recursion level therefore needs a third of the depth of the one above, and
the number of levels does not depend on the text.

Strings are stored in blocks. Each block holds their `sizes` and their concatenated `symbols`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthline.llm.arrays import (
    changes,
    to_flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from hearthline.llm.block_sort import (
    BlockSort,
    Columns,
    byte_width,
    iter_rows,
    pack_numbers,
    read_labels,
    sort_records,
    unpack_numbers,
)
from hearthline.scratch import materialize_step

MIN_LENGTH = 13

_PositionSelector = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]
_COVER = np.array([1, 2])
_BLOCK_SCHEMA = "block long, sizes binary, symbols binary"
# Parquet is read and written in batches of rows, and each block is a multi-megabyte row.
_BLOCK_WRITE_OPTIONS = {"maxRecordsPerFile": 8, "compression": "zstd"}


def find_repeated_prefixes(
    strings: DataFrame, length: int, task_records: int
) -> DataFrame:
    """Return the runs of suffixes whose first `length` bytes also occur at an earlier position.

    Each row of `strings` has its bytes in `data`, its assigned `block` and a start `position`.
    Suffix positions count up from that start and must be unique. The result has every column except
    `data`, plus the `offset` of each run's first suffix and the number of `suffixes` in the run.
    """
    spark = strings.sparkSession
    position_width = byte_width(
        strings.selectExpr("max(position + length(data))").first()[0] or 1
    )
    grouped = strings.select("block", "position", "data").groupBy("block")
    level = _TextLevel(
        grouped.applyInArrow(_strings_to_block, f"{_BLOCK_SCHEMA}, positions binary"),
        1,
        task_records,
    )
    suffix_sort = _sort_suffixes(_materialize_level(spark, lambda: level), length)

    def to_global_positions(block: dict, positions: np.ndarray) -> np.ndarray:
        shifts = (
            np.frombuffer(block["positions"], np.int64)
            - sizes_to_offsets(_read_sizes(block))[:-1]
        )
        return (positions + np.repeat(shifts, _read_sizes(block))[positions]).view(
            np.uint64
        )

    def find_first_occurrences(
        _: int, suffixes: Columns, ranks: np.ndarray
    ) -> np.ndarray:
        suffix_array = np.argsort(ranks)
        differs_from_previous = changes(ranks[suffix_array])
        starts = suffixes[-1][suffix_array]
        first_positions = np.minimum.reduceat(
            starts, np.flatnonzero(differs_from_previous)
        )
        labels = np.empty_like(starts)
        labels[suffix_array] = first_positions[np.cumsum(differs_from_previous) - 1]
        return labels

    def find_repeat_runs(label_parts: pa.Table, metadata: pa.Table) -> pa.Table:
        metadata = metadata.sort_by("position")
        counts = np.maximum(0, metadata["_size"].to_numpy() - length + 1)
        offsets = sizes_to_offsets(counts)
        first_positions = read_labels(label_parts, position_width).astype(np.int64)
        is_repeat = first_positions < concat_ranges(
            metadata["position"].to_numpy(), counts
        )
        run_bounds = np.union1d(np.flatnonzero(changes(is_repeat)), offsets)
        run_starts = run_bounds[:-1][is_repeat[run_bounds[:-1]]]
        run_lengths = np.diff(run_bounds)[is_repeat[run_bounds[:-1]]]
        string_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        runs = metadata.drop_columns("_size").take(string_indices)
        runs = runs.append_column(
            "offset", pa.array(run_starts - offsets[string_indices])
        )
        return runs.append_column("suffixes", pa.array(run_lengths))

    get_suffix_columns = suffix_sort.columns
    sort_with_positions = replace(
        suffix_sort,
        columns=lambda block, positions: [
            *get_suffix_columns(block, positions),
            to_global_positions(block, positions),
        ],
        widths=[*suffix_sort.widths, position_width],
        smaller=lambda suffixes: _count_smaller_suffixes(suffixes[:-1]),
    )
    labels = sort_with_positions.labels(
        sort_with_positions.splitters(), find_first_occurrences, position_width
    )
    metadata_df = strings.selectExpr("*", "length(data) AS _size").drop("data")
    schema = (
        StructType([*strings.drop("data").schema])
        .add("offset", "long")
        .add("suffixes", "long")
    )
    by_block = labels.groupBy("block").cogroup(metadata_df.groupBy("block"))
    return by_block.applyInArrow(find_repeat_runs, schema)


@dataclass(frozen=True)
class _TextLevel:
    """One recursion level's blocks: `width` bytes per symbol, `rank_width` per sample rank."""

    blocks: DataFrame
    width: int
    task_records: int
    rank_width: int = 0


def _sort_suffixes(level: _TextLevel, length: int) -> BlockSort:
    """Sort suffixes by their first `length` symbols, skipping shorter suffixes."""
    spark = level.blocks.sparkSession
    if length >= MIN_LENGTH:
        return _merge_suffixes(
            _materialize_level(spark, lambda: _with_sample_ranks(level, length)), length
        )
    # Base case: at most four triples, which may overlap, cover the whole depth.
    triples = _materialize_level(spark, lambda: _rank_triples(level, _all_positions))
    return _sort_symbols(
        triples, [*range(0, length - 3, 3), length - 3], _all_positions
    )


def _with_sample_ranks(level: _TextLevel, length: int) -> _TextLevel:
    """Add the `ranks` of the sampled suffixes, sorted deeply enough to merge to depth `length`."""
    reduced = _rank_triples(level, _sampled_positions)
    if level.width > 1:
        reduced = _materialize_level(level.blocks.sparkSession, lambda: reduced)
    labels, width = _sort_suffixes(reduced, _sample_depth(length) // 3).names()

    def add_ranks(label_parts: pa.Table, block: pa.Table) -> pa.Table:
        return block.append_column(
            "ranks", [[pack_numbers(read_labels(label_parts, width), width)]]
        )

    by_block = labels.groupBy("block").cogroup(level.blocks.groupBy("block"))
    ranked = by_block.applyInArrow(
        add_ranks, StructType([*level.blocks.schema]).add("ranks", "binary")
    )
    return replace(level, blocks=ranked, rank_width=width)


def _rank_triples(level: _TextLevel, select_positions: _PositionSelector) -> _TextLevel:
    """Build strings of the selected triples' ranks. A byte triple's packed value is its rank."""

    def pack_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            positions, sizes = select_positions(_read_sizes(block), 3)
            symbols = unpack_numbers(block["symbols"], 1).astype(np.uint32)
            packed = (
                symbols[positions] << 16
                | symbols[positions + 1] << 8
                | symbols[positions + 2]
            )
            yield from _build_block(block["block"], sizes, packed, 3).to_batches()

    if level.width == 1:
        return _TextLevel(
            level.blocks.mapInArrow(pack_triples, _BLOCK_SCHEMA), 3, level.task_records
        )
    labels, width = _sort_symbols(level, [0, 1, 2], select_positions).names()

    def build_rank_block(label_parts: pa.Table, blocks: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        _, sizes = select_positions(_read_sizes(block), 3)
        return _build_block(
            block["block"], sizes, read_labels(label_parts, width), width
        )

    by_block = labels.groupBy("block").cogroup(
        level.blocks.select("block", "sizes").groupBy("block")
    )
    return _TextLevel(
        by_block.applyInArrow(build_rank_block, _BLOCK_SCHEMA),
        width,
        level.task_records,
    )


def _sort_symbols(
    level: _TextLevel, offsets: list[int], select_positions: _PositionSelector
) -> BlockSort:
    """Sort the selected positions by the symbols at the given relative `offsets`."""
    width = level.width

    def get_positions(block: dict) -> np.ndarray:
        return select_positions(_read_sizes(block), offsets[-1] + 1)[0]

    def get_columns(block: dict, positions: np.ndarray) -> Columns:
        symbols = unpack_numbers(block["symbols"], width)
        return [symbols[offset:][positions] for offset in offsets]

    return BlockSort(
        level.blocks,
        get_positions,
        get_columns,
        [width] * len(offsets),
        level.task_records,
    )


def _merge_suffixes(level: _TextLevel, length: int) -> BlockSort:
    """Sort all suffixes using the ranks of the sampled ones.

    A suffix is represented by its position modulo 3, its first two symbols, the ranks at the two
    sampled positions among its first three, and the trailing symbols that those ranks don't cover.
    """
    width = level.width
    rank_width = level.rank_width
    depth = _sample_depth(length)

    def get_positions(block: dict) -> np.ndarray:
        return _all_positions(_read_sizes(block), length)[0]

    def get_columns(block: dict, positions: np.ndarray) -> Columns:
        sizes = _read_sizes(block)
        symbols = unpack_numbers(block["symbols"], width)
        ranks = unpack_numbers(block["ranks"], rank_width)
        rank_at = np.zeros(len(symbols), ranks.dtype)
        rank_at[_sampled_positions(sizes, depth)[0]] = ranks
        residues = (concat_ranges(np.zeros_like(sizes), sizes)[positions] % 3).astype(
            np.uint8
        )
        first_rank = rank_at[positions + (residues == 0)]
        second_rank = rank_at[positions + 1 + (residues != 1)]
        trailing = (symbols[offset:][positions] for offset in range(depth, length))
        return [
            residues,
            symbols[positions],
            symbols[1:][positions],
            first_rank,
            second_rank,
            *trailing,
        ]

    widths = [1, width, width, rank_width, rank_width, *[width] * (length - depth)]
    return BlockSort(
        level.blocks,
        get_positions,
        get_columns,
        widths,
        level.task_records,
        _count_smaller_suffixes,
    )


def _count_smaller_suffixes(suffixes: Columns) -> np.ndarray:
    """Count smaller suffixes by sorting each pair of residue classes on their shared key."""
    residues, first_symbol, second_symbol, first_rank, second_rank, *trailing = suffixes
    smaller_counts = np.zeros(len(residues), np.int64)
    for shift, residue_a, residue_b in ((0, 1, 2), (1, 0, 1), (2, 2, 0)):
        indices = np.flatnonzero((residues == residue_a) | (residues == residue_b))
        ranks = (
            first_rank,
            np.where(residues == 0, first_rank, second_rank),
            second_rank,
        )[shift]
        order, is_group_start = sort_records(
            [
                key[indices]
                for key in (*(first_symbol, second_symbol)[:shift], ranks, *trailing)
            ]
        )
        indices = indices[order]
        pair_ranks = np.maximum.accumulate(np.arange(len(indices)) * is_group_start)
        # Each class is `residue_a` in exactly one sort, so same-class suffixes are counted once.
        in_class_a = residues[indices] == residue_a
        smaller_counts[indices] += np.where(
            in_class_a, pair_ranks, sizes_to_offsets(in_class_a)[pair_ranks]
        )
    return smaller_counts


def _sample_depth(length: int) -> int:
    """Return the largest multiple of 3 symbols that fits in `length` after a shift of two."""
    return (length - 2) // 3 * 3


def _all_positions(sizes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions with at least `span` symbols left, and their count per string."""
    counts = np.maximum(0, sizes - span + 1)
    return concat_ranges(sizes_to_offsets(sizes)[:-1], counts), counts


def _sampled_positions(sizes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `_all_positions`, but restricted to the cover: per string, 1 and then 2 modulo 3."""
    counts = np.maximum(0, (sizes[:, None] - span - _COVER) // 3 + 1).ravel()
    return (
        concat_ranges((sizes_to_offsets(sizes)[:-1, None] + _COVER).ravel(), counts, 3),
        counts,
    )


def _strings_to_block(strings: pa.Table) -> pa.Table:
    strings = strings.sort_by("position")
    symbols, offsets = to_flat_bytes(strings["data"].combine_chunks())
    block = _build_block(strings["block"][0].as_py(), np.diff(offsets), symbols, 1)
    return block.append_column(
        "positions", [[strings["position"].to_numpy().tobytes()]]
    )


def _build_block(
    block_id: int, sizes: np.ndarray, symbols: np.ndarray, width: int
) -> pa.Table:
    row = {
        "block": block_id,
        "sizes": sizes.tobytes(),
        "symbols": pack_numbers(symbols, width),
    }
    return pa.Table.from_pylist([row])


def _read_sizes(block: dict) -> np.ndarray:
    return np.frombuffer(block["sizes"], np.int64)


def _materialize_level(
    spark: SparkSession, build_level: Callable[[], _TextLevel]
) -> _TextLevel:
    """Materialize the result of `build_level` and free the deeper levels it depended on."""
    levels = []

    def build_blocks() -> DataFrame:
        levels.append(build_level())
        return levels[0].blocks

    blocks = materialize_step(spark, build_blocks, **_BLOCK_WRITE_OPTIONS)
    return replace(levels[0], blocks=blocks)
