"""Joins that choose a strategy from measured sizes and salt hot keys to handle skew.

No join relies on Spark's size estimates. They count an array as one element and assume `explode`
adds no rows, so a multi-gigabyte panel can appear small enough to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
)

from hearthline.scratch import materialize
from hearthline.session import max_broadcast_bytes, max_group_histories

SHARD = "shard"

# Only the most frequent keys are salted, which bounds the size of the broadcast hot key list. Any
# other key accounts for less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SHARDS = 4096
_WORD_BYTES = 8
# Per-row overhead of a hash table entry.
_ENTRY_BYTES = 64


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the data is never broadcast."""
    return df.hint("merge")


def broadcast_monthly(df: DataFrame) -> DataFrame:
    """Broadcast a join side that has a fixed number of narrow rows per month."""
    return broadcast(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a join side if it fits, otherwise shuffle. The other side must have no hot keys."""
    return broadcast(df) if fits_broadcast(df) else hint_shuffle_join(df)


def fits_broadcast(df: DataFrame, fixed_bytes: Mapping[str, int] | None = None) -> bool:
    """Return whether the uncompressed size of `df` is within the session's broadcast limit.

    Columns whose size per row is given in `fixed_bytes` aren't read.
    """
    sizes = {
        field.name: _estimate_bytes(col(field.name), field.dataType)
        for field in df.schema
    }
    row_bytes = sum({**sizes, **(fixed_bytes or {})}.values(), _ENTRY_BYTES)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes(
        df.sparkSession
    )


class LookupTable:
    """A table with one row per key, for joining to data whose join keys may be skewed.

    Its size is measured once. A small table is broadcast; otherwise the join shuffles, with hot
    keys salted across several tasks. Materialize the table first if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, fixed_bytes: Mapping[str, int] | None = None):
        self.table = table
        self.is_small = fits_broadcast(table, fixed_bytes)

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join `df`, the left side, to the table. `how` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return _broadcast_join(df, self.table, keys, how, match_nulls)
        hot_keys = _find_hot_keys(df, keys, max_group_histories(df.sparkSession))
        shard_ids = explode(sequence(lit(0), coalesce("_shards", lit(1)) - 1))
        table = _broadcast_join(self.table, hot_keys, keys, "left", match_nulls)
        table = table.withColumn(SHARD, shard_ids).drop("_shards")
        joined = _shuffle_join(
            _salt_hot_keys(df, hot_keys, keys), table, [*keys, SHARD], how, match_nulls
        )
        return joined.drop(SHARD)


def with_shard(df: DataFrame, keys: Sequence[str], shard_size: int) -> DataFrame:
    """Add a `shard` column that splits oversized groups into parts of about `shard_size` rows."""
    return _salt_hot_keys(df, _find_hot_keys(df, keys, shard_size), keys)


def row_salt(df: DataFrame, num_shards: Column | int) -> Column:
    """Return a salt in [0, `num_shards`), hashed from the row to be stable across task retries."""
    return pmod(xxhash64(*df.columns), num_shards)


def _find_hot_keys(df: DataFrame, keys: Sequence[str], shard_size: int) -> DataFrame:
    num_shards = col("_shards")
    shard_counts = df.groupBy(*keys).agg(ceil(count("*") / shard_size).alias("_shards"))
    hot_keys = (
        shard_counts.where(num_shards > 1)
        .orderBy(num_shards.desc())
        .limit(_MAX_HOT_KEYS)
    )
    return materialize(
        hot_keys.withColumn("_shards", least(num_shards, lit(_MAX_SHARDS)))
    )


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    shard = when(col("_shards").isNull(), 0).otherwise(row_salt(df, col("_shards")))
    joined = _broadcast_join(df, hot_keys, keys, "left", match_nulls=True)
    return joined.withColumn(SHARD, shard).drop("_shards")


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    aliases = {key: f"_their_{key}" for key in keys}
    conditions = (
        f"{key} {'<=>' if match_nulls else '='} {aliases[key]}" for key in keys
    )
    joined = left.join(
        hint_shuffle_join(right.withColumnsRenamed(aliases)),
        expr(" AND ".join(conditions)),
        how,
    )
    return joined.drop(*aliases.values())


def _broadcast_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    """Broadcast join on a hash of the keys, then compare the keys to rule out hash collisions.

    On a multi-core executor, Spark probes a broadcast table about 20x faster with a single long key
    than with any other key. Comparing with BETWEEN keeps the original keys out of the probe key.
    """
    aliases = {key: f"_their_{key}" for key in keys}
    dtypes = dict(left.dtypes)
    right_keys = ", ".join(f"CAST({aliases[key]} AS {dtypes[key]})" for key in keys)
    conditions = [f"xxhash64({', '.join(keys)}) = xxhash64({right_keys})"]
    for key, right_key in aliases.items():
        or_both_null = (
            f" OR coalesce({key}, {right_key}) IS NULL" if match_nulls else ""
        )
        conditions.append(f"({key} BETWEEN {right_key} AND {right_key}{or_both_null})")
    renamed = broadcast(right.withColumnsRenamed(aliases))
    return left.join(renamed, expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def _estimate_bytes(column: Column, dtype: DataType) -> Column:
    fixed_width_types = (NumericType, BooleanType, DatetimeType)
    if isinstance(dtype, fixed_width_types):
        return lit(_WORD_BYTES)
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, fixed_width_types
    ):
        payload_bytes = array_size(column) * _WORD_BYTES
    else:
        payload_bytes = octet_length(column.cast("string"))
    return coalesce(payload_bytes, lit(0)).cast("long") + _WORD_BYTES
