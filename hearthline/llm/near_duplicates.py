"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified exactly.

Documents with identical shingle sets form one node. Within each LSH bucket, every node is first
compared with a single hub, which connects even a very large cluster in linear time. Nodes still in
different components are then compared in tiles of bounded size, so no candidate is skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from hearthline.llm.components import connected_components
from hearthline.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    explode_range,
    materialized_step_conf,
    with_document_key,
)
from hearthline.llm.odd_sketches import SimilarityConfig
from hearthline.operators.joins import hint_shuffle_join
from hearthline.scratch import materialize, materialize_step


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 1000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest `doc_id` in a connected component of near duplicates, and that
    document is marked `kept`. Null texts and texts without words match nothing. Rows with a null id
    also match nothing, and are kept with a null component. Duplicate rows get the same result.
    Texts are never truncated, extra columns are ignored, and empty input gives empty output.
    """
    return _assign_groups(docs, similarity, tile_rows).drop("_text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 1000,
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` marks as `kept`."""
    duplicate_keys = (
        _assign_groups(docs, similarity, tile_rows)
        .where("NOT kept")
        .select(*DOCUMENT_KEY)
    )
    return join_on_document_key(docs, duplicate_keys.distinct(), "left_anti")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    docs = docs.select("doc_id", "text")

    def build_groups() -> DataFrame:
        sketches = with_document_key(docs).withColumn(
            "sketch", similarity.sketch(col("text"))
        )
        sketches = materialize(sketches.select(*DOCUMENT_KEY, "sketch.*"))
        nodes = materialize(_distinct_shingle_sets(sketches))
        components = _find_components(docs, nodes, similarity, tile_rows)
        min_ids = materialize(_min_doc_ids(nodes, components))
        joined = sketches.drop("buckets", "parity").join(
            hint_shuffle_join(min_ids), "set_digest", "left"
        )
        component_id = when(
            col("doc_id").isNotNull(), coalesce("smallest_id", "doc_id")
        )
        return joined.select(
            *DOCUMENT_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    with materialized_step_conf(docs.sparkSession):
        return materialize_step(docs.sparkSession, build_groups)


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping the smallest document key and assigning a `node` id."""
    first_doc = F.min(struct(*DOCUMENT_KEY, "n_shingles", "buckets", "parity")).alias(
        "first"
    )
    shingle_sets = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_digest")
        .agg(first_doc)
    )
    return shingle_sets.select(
        "set_digest", "first.*", monotonically_increasing_id().alias("node")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return the `component` of every `node` connected to a node with a smaller id."""
    members = materialize_step(docs.sparkSession, lambda: _shared_buckets(nodes))
    candidates = nodes.join(
        hint_shuffle_join(members.select("node").distinct()), "node"
    ).select(
        *DOCUMENT_KEY, "node", "buckets", struct("n_shingles", "parity").alias("sketch")
    )
    candidates = materialize(candidates)
    sketches = candidates.select("node", "sketch")
    texts = join_on_document_key(
        docs, candidates.select(*DOCUMENT_KEY, "node"), "inner"
    )
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        is_match = similarity.is_confirmed(col("text"), col("other_text"))
        return (
            _join_pair_endpoints(pairs, texts).where(is_match).select("node", "other")
        )

    hub_pairs = (
        members.where("node != hub").selectExpr("node", "hub AS other").distinct()
    )
    is_plausible = similarity.is_plausible(col("sketch"), col("other_sketch"))
    hub_components = connected_components(
        verify_pairs(_join_pair_endpoints(hub_pairs, sketches).where(is_plausible))
    )

    unresolved = materialize(_unresolved_members(members, hub_components))
    sketched_members = _with_whole_sketches(unresolved, candidates, texts, similarity)
    edges = materialize(
        verify_pairs(
            _remaining_candidate_pairs(sketched_members, similarity, tile_rows)
        )
    )
    return (
        hub_components
        if edges.isEmpty()
        else connected_components(hub_components.union(edges))
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with the bucket's smallest node as `hub`."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    return entries.join(
        hint_shuffle_join(materialize(buckets.where("size > 1").drop("size"))), "bucket"
    )


def _join_pair_endpoints(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a (`node`, value) DataFrame to both endpoints of each pair, `node` and `other`."""
    _, value_col = node_values.columns
    joined = pairs.select("node", "other").join(hint_shuffle_join(node_values), "node")
    return joined.join(
        hint_shuffle_join(node_values.toDF("other", f"other_{value_col}")), "other"
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    `is_outsider` flags members that are not in their bucket's largest component.
    """
    assigned = members.join(hint_shuffle_join(components), "node", "left")
    assigned = materialize(
        assigned.selectExpr("bucket", "node", "coalesce(component, node) component")
    )
    component_sizes = assigned.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        max_by("component", "count").alias("largest"),
    )
    unresolved = assigned.join(
        hint_shuffle_join(materialize(buckets.where("outsiders > 0"))), "bucket"
    )
    return unresolved.withColumn("is_outsider", expr("component != largest")).drop(
        "largest"
    )


def _with_whole_sketches(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Add each member's `sketch`, extended with its `buckets` and its full-set sketch `whole`."""
    member_texts = texts.join(
        hint_shuffle_join(members.select("node").distinct()), "node"
    )
    whole_sketches = member_texts.select(
        "node", similarity.whole_sketch(col("text")).alias("whole")
    )
    sketch = struct("sketch.*", "buckets", "whole").alias("sketch")
    sketches = materialize(
        whole_sketches.join(hint_shuffle_join(candidates), "node").select(
            "node", sketch
        )
    )
    return materialize(members.join(hint_shuffle_join(sketches), "node"))


def _remaining_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return pairs that could still merge two components, each from its first shared bucket only.

    In a cluster of texts just below the threshold, every pair passes the sampled sketch filter.
    The full-set sketches prune those pairs before they are emitted and their texts are joined in.
    """
    left = col("sketch")
    right = col("other_sketch")
    band_keys = (
        (left["buckets"][band], right["buckets"][band])
        for band in range(similarity.bands)
    )
    first_shared = coalesce(
        *(when(key == other_key, key) for key, other_key in band_keys)
    )
    is_candidate = (first_shared == col("bucket")) & similarity.is_plausible(
        left, right
    )
    # The `when` stops Catalyst from moving the most expensive predicate ahead of the others.
    could_match = when(is_candidate, similarity.is_possible(left, right))
    return _tiled_pairs(members, tile_rows).where(could_match).select("node", "other")


def _tiled_pairs(members: DataFrame, tile_rows: int) -> DataFrame:
    """Pair each `is_outsider` node with every member of its bucket in a different component.

    The join is split into tiles of about `tile_rows` by `tile_rows` pairs.
    """
    row_tiles, col_tiles = (
        ceil(col(count_col) / tile_rows) for count_col in ("outsiders", "size")
    )
    outsiders = members.where("is_outsider").select(
        "bucket",
        pmod(xxhash64("node"), row_tiles).alias("tile_row"),
        explode_range(col_tiles).alias("tile_column"),
        "node",
        "component",
        "sketch",
    )
    all_members = members.select(
        "bucket",
        explode_range(row_tiles).alias("tile_row"),
        pmod(xxhash64("node"), col_tiles).alias("tile_column"),
        col("node").alias("other"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("component", "sketch", "is_outsider")
        ),
    )
    pairs = outsiders.join(
        hint_shuffle_join(all_members), ["bucket", "tile_row", "tile_column"]
    )
    return pairs.where(
        "component != other_component AND (node < other OR NOT other_is_outsider)"
    )


def _min_doc_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each `set_digest` to `smallest_id`, the minimum `doc_id` in its component."""
    assigned = nodes.join(hint_shuffle_join(components), "node", "left").selectExpr(
        "set_digest", "doc_id", "coalesce(component, node) AS component"
    )
    assigned = materialize(assigned)
    min_ids = materialize(
        assigned.groupBy("component").agg(F.min("doc_id").alias("smallest_id"))
    )
    return assigned.join(hint_shuffle_join(min_ids), "component").select(
        "set_digest", "smallest_id"
    )
