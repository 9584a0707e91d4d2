"""A Bloom filter for pre-filtering joins against a table too large to broadcast."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    explode,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from hearthline.operators.joins import fits_broadcast, hint_shuffle_join
from hearthline.scratch import materialize
from hearthline.session import max_broadcast_bytes

# The size of the bitmaps produced by `bitmap_construct_agg`.
_BLOCK_BITS = 32_768
_NUM_PROBES = 3
# The false positive rate is about 2% at the target bits per key and about 50% at the minimum.
_BITS_PER_KEY = 10
_MIN_BITS_PER_KEY = 2

# Splits a DataFrame into rows where the named column is true and the rest, dropping that column.
RowSplitter = Callable[[DataFrame, str], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter. Each key sets a few bits in one of `blocks` bitmaps in `bitmaps`."""

    keys: Sequence[str]
    blocks: int
    bitmaps: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, num_keys: int | None = None) -> "KeyFilter | None":
        """Build a filter within the broadcast limit, or return None if the keys would saturate it.

        The keys are counted first unless `num_keys` is given.
        """
        num_keys = keys_df.count() if num_keys is None else num_keys
        max_blocks = 8 * max_broadcast_bytes(keys_df.sparkSession) // _BLOCK_BITS
        num_blocks = min(max_blocks, math.ceil(num_keys * _BITS_PER_KEY / _BLOCK_BITS))
        if num_blocks * _BLOCK_BITS <= num_keys * _MIN_BITS_PER_KEY:
            return None
        block, positions = _probe_positions(keys_df.columns, num_blocks)
        probes = keys_df.select(
            block.alias("_block"), array(*positions).alias("positions")
        )
        # Aggregating before the shuffle would make every task send a full-size filter.
        bits = probes.repartition("_block").withColumn("position", explode("positions"))
        bitmaps = bits.groupBy("_block").agg(
            bitmap_construct_agg("position").alias("_bitmap")
        )
        words = bitmaps.withColumn("_bitmap", _bitmap_to_longs(col("_bitmap")))
        return cls(keys_df.columns, num_blocks, materialize(words))

    def split(
        self, df: DataFrame, splitter: RowSplitter | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key definitely isn't.

        Null is treated as a regular key. Key columns must have the types used to build the filter.
        Each output scans the full input unless `splitter` splits it another way.
        """
        block, positions = _probe_positions(self.keys, self.blocks)
        joined = df.join(broadcast(self.bitmaps), block == col("_block"), "left")
        may_match = sum(
            _get_bit(col("_bitmap"), position) for position in positions
        ).eqNullSafe(_NUM_PROBES)
        if splitter:
            flagged = joined.withColumn("_passes", may_match).drop(
                *self.bitmaps.columns
            )
            return splitter(flagged, "_passes")
        return tuple(
            joined.where(cond).drop(*self.bitmaps.columns)
            for cond in (may_match, ~may_match)
        )


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, splitter: RowSplitter | None = None
) -> DataFrame:
    """Anti join `df` with `keys_df`. Both should be materialized, and `df` must have no hot keys.

    If `keys_df` is too large to broadcast, only rows that pass its Bloom filter are shuffled. If the
    filter would also be too large, all rows are shuffled. `splitter` is passed to `KeyFilter.split`.
    """
    observation = Observation()
    if fits_broadcast(keys_df.observe(observation, count("*").alias("keys"))):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    cast_keys = (col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    key_filter = KeyFilter.of(keys_df.select(*cast_keys), observation.get["keys"])
    if key_filter is None:
        return df.join(hint_shuffle_join(keys_df), keys_df.columns, "left_anti")
    candidates, unmatched = key_filter.split(df, splitter)
    return candidates.join(
        hint_shuffle_join(keys_df), keys_df.columns, "left_anti"
    ).unionByName(unmatched)


def _probe_positions(
    keys: Sequence[str], num_blocks: int
) -> tuple[Column, list[Column]]:
    key_hash = xxhash64(*keys)
    probes = (xxhash64(key_hash, lit(probe)) for probe in range(_NUM_PROBES))
    return pmod(key_hash, lit(num_blocks)), [
        pmod(probe, lit(_BLOCK_BITS)) for probe in probes
    ]


def _bitmap_to_longs(bitmap: Column) -> Column:
    """Convert a bitmap to longs. An array is probed in place, while binary is copied per row."""
    starts = sequence(lit(1), lit(_BLOCK_BITS // 8), lit(8))
    return transform(
        starts,
        lambda start: conv(F.hex(substring(bitmap, start, 8)), 16, -10).cast("long"),
    )


def _get_bit(words: Column, position: Column) -> Column:
    position = position.cast("int")
    # Words are big-endian: the first byte is the most significant.
    return getbit(get(words, shiftright(position, 6)), (position % 64).bitwiseXOR(56))
