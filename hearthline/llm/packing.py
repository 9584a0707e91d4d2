"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each sequence starts with the longest remaining piece, and a subset-sum search over the other
lengths fills it as tightly as possible. Only lengths matter, so the search runs on their histogram,
whose size is bounded by the capacity, and reuses each combination as often as the counts allow. The
packing plan is therefore global, while pieces are assigned to slots by a distributed sort.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    substring,
)

from hearthline.llm.frames import (
    explode_range,
    with_safe_column_names,
    create_broadcast_df,
    materialized_step_conf,
    with_running_total,
)
from hearthline.llm.tokens import TOKEN_ID_DTYPE, token_ids
from hearthline.scratch import materialize

_SLOTS_SCHEMA = (
    "_length long, _first_rank long, _end_rank long, _first_sequence long, _sequences long, "
    "_first_offset long"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into pieces: `doc_id`, `piece`, `start`, `length` and `ids` as bytes.

    A document is split only if it exceeds `capacity` tokens, and only its first piece may be
    shorter than that. A null or empty text yields one piece containing just `eos_id`. Every row
    yields its own pieces, even if its id is null or duplicated.
    """
    encoded = docs.select(
        "doc_id", token_ids(col("text"), tokenizer_file, eos_id).alias("ids")
    )
    with_counts = encoded.withColumn(
        "tokens", expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}")
    )
    pieces = with_counts.withColumn(
        "piece", explode_range(ceil(col("tokens") / capacity))
    )
    end = (col("tokens") - 1) % capacity + 1 + col("piece") * capacity
    start = greatest(end - capacity, lit(0))
    byte_offset, byte_length = (
        (count * TOKEN_ID_DTYPE.itemsize).cast("int") for count in (start, end - start)
    )
    return pieces.select(
        "doc_id",
        col("piece").cast("int"),
        start.alias("start"),
        (end - start).alias("length"),
        substring("ids", byte_offset + 1, byte_length).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Requires `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned slots in `doc_id`, `piece` order. Raises ValueError unless all lengths are between 1
    and `capacity`. Empty input gives empty output. Existing `sequence_id` and `offset` columns are
    overwritten; all others are preserved.
    """
    spark = pieces.sparkSession
    sort_cols = ["length", "doc_id", "piece"]
    pieces, restore_names = with_safe_column_names(
        pieces.drop("sequence_id", "offset"), sort_cols
    )
    with materialized_step_conf(spark):
        pieces = materialize(pieces)
        counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
        if not all(length in range(1, capacity + 1) for length in counts):
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        ranked = with_running_total(pieces, sort_cols, lit(1), "_rank")
    slots = create_broadcast_df(spark, _plan_slots(counts, capacity), _SLOTS_SCHEMA)
    assigned = ranked.join(
        slots, expr("length = _length AND _rank BETWEEN _first_rank AND _end_rank - 1")
    )
    position_cols = {
        "sequence_id": expr("_first_sequence + (_rank - _first_rank) % _sequences"),
        "offset": expr("_first_offset + (_rank - _first_rank) DIV _sequences * length"),
    }
    return restore_names(
        assigned.withColumns(position_cols).drop("_rank", *slots.columns)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`: binary `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_bin_packing(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Run `pack_bins_greedily` at several slack tolerances and return the plan with fewest bins.

    Requiring exact fits can exhaust the short pieces that the last bins need, so allowing some
    slack may save bins (Fleszar and Hindi, 2002).
    """
    tolerances = [0, *(1 << power for power in range((capacity // 32).bit_length()))]
    plans = (list(pack_bins_greedily(counts, capacity, slack)) for slack in tolerances)
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def pack_bins_greedily(
    counts: Mapping[int, int], capacity: int, slack: int = 0
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each pattern of lengths and the number of bins using it."""
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = _best_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest, slack
        )
        pattern[longest] += 1
        num_bins = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= copies * num_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _best_subset_sum(
    sorted_counts: Mapping[int, int], capacity: int, slack: int
) -> Counter:
    """Return the lengths with the largest sum up to `capacity`, stopping early within `slack`.

    `sorted_counts` must be ordered by descending length, so shorter lengths are used only if
    needed. Bit `n` of `reachable` is set if a subset of the lengths tried so far sums to `n`.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length in dropwhile(capacity.__lt__, sorted_counts):
        for _ in range(min(sorted_counts[length], capacity // length)):
            history.append((length, reachable))
            reachable = (reachable | reachable << length) & mask
        if reachable.bit_length() > capacity - slack:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Return `_SLOTS_SCHEMA` rows with the piece rank range for each length in each bin pattern."""
    next_rank, num_pieces = {}, 0
    for length in sorted(counts):
        next_rank[length], num_pieces = num_pieces, num_pieces + counts[length]
    slots, first_sequence = [], 0
    for pattern, num_bins in plan_bin_packing(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * num_bins
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    num_bins,
                    offset,
                )
            )
            offset += copies * length
        first_sequence += num_bins
    return slots
