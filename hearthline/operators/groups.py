"""Per-group algorithm selection based on group size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from hearthline.operators.joins import LookupTable
from hearthline.scratch import materialize
from hearthline.session import max_group_rows

GROUP_SIZE = "group_size"

GroupTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_fn: GroupTransform,
    large_fn: GroupTransform,
    max_rows: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply `small_fn` to groups that fit in one task and `large_fn` to the rest, then union them.

    Unless `sizes` is given, groups are counted first, which reads only the key columns. Each
    transform receives its rows and the names of their key columns, which it must preserve.
    `large_fn` may receive a numeric surrogate key, which is far cheaper to hash than place names.
    """
    max_rows = max_rows or max_group_rows(df.sparkSession)
    if sizes is None:
        sizes = df.groupBy(*keys).agg(count("*").alias(GROUP_SIZE))
    min_size, max_size = sizes.agg(F.min(GROUP_SIZE), F.max(GROUP_SIZE)).first()
    if max_size is None or max_size <= max_rows:
        return small_fn(df, keys)
    all_large = min_size > max_rows
    if all_large and not any(dtype == "string" for _, dtype in sizes.dtypes):
        return large_fn(df, keys)

    id_col = "_".join(["_number_of", *keys])
    large_keys = sizes.where(col(GROUP_SIZE) > max_rows).select(*keys)
    lookup = LookupTable(
        materialize(large_keys.withColumn(id_col, monotonically_increasing_id()))
    )
    result_by_id = large_fn(
        lookup.join(df, keys, match_nulls=True).drop(*keys), [id_col]
    )
    large_result = lookup.join(result_by_id, [id_col]).select(
        *keys, *result_by_id.drop(id_col).columns
    )
    if all_large:
        return large_result
    return small_fn(
        lookup.join(df, keys, "left_anti", match_nulls=True), keys
    ).unionByName(large_result)
