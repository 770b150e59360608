"""Group near-duplicate documents using bottom-k MinHash sketches (Broder 1997).

1. Collapse documents with identical shingle sets into one ``node``.
2. Build an inverted index over the sketch values. Nodes on the same posting list overlap.
3. Pick the most representative node of each posting list as its leader. Compare the other nodes (its followers) with
   it, first using the estimate from their union sketch and then exactly. This links a cluster of any size with linear
   work.
4. Followers of the same leader that are still in different components may be similar to each other. Compare them
   exactly, in blocks of bounded size, so that no edge is missed. Two kinds of pair are skipped: pairs within the
   largest component, and pairs where both nodes have too many unique shingles, such as pages sharing a template.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sectionminer.llm.batches import (
    ddl_to_arrow_schema,
    to_record_batch,
    with_computed_columns,
)
from sectionminer.llm.documents import row_key, temp_column_name, sanitize_text
from sectionminer.llm.shingles import (
    SimilarityConfig,
    to_list_array,
    compare_texts,
    shingle_sets,
    sketch_texts,
    find_spanning_edges,
)
from sectionminer.operators.graphs import connected_components
from sectionminer.runtime import (
    broadcast_if_small,
    checkpoint,
    coalesce_by_size,
    prepare_lookup_table,
    with_unique_ids,
)

# Target number of shingles per block in step 4. Each text adds a fixed overhead, which bounds the texts per block.
BLOCK_SHINGLES = 300_000
_SHINGLES_PER_TEXT = 200

# The low bits of a block id are flags that encode its kind. Two blocks that share a flag need not be compared.
_DISTINCTIVE, _IN_CORE = 1, 2
_N_KINDS = 4

_EDGE_SCHEMA = "node bigint, neighbour bigint"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether the two ids match) for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component of similar texts. Texts are split on ASCII
    whitespace, with A to Z lowercased. Null texts and texts without words have no shingles and match nothing. Duplicate
    rows produce duplicate results, and rows that share an id are linked only by their texts. A row with a null id is
    assigned a component as usual but is never ``kept``. Other columns are ignored, and empty input gives empty output.
    """
    assigned_df = _assign_components(docs, similarity, block_shingles)
    component_id = when(~col("first.lacks_id"), col("first.id"))
    is_kept = coalesce(col("doc_id") == component_id, lit(False))
    return assigned_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, unchanged, per ``near_duplicate_groups`` component: the one with the smallest ``doc_id``.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """
    assigned_df = _assign_components(docs, similarity, BLOCK_SHINGLES)
    key_col = temp_column_name()
    key_counts_df = assigned_df.groupBy(
        col("key").alias(key_col), (col("key") == col("first")).alias("is_first")
    ).count()
    duplicate_keys_df = prepare_lookup_table(
        key_counts_df.filter(~col("is_first") | (col("count") > 1)).drop("count")
    )
    keyed_df = docs.withColumn(key_col, row_key())
    deduped_df = keyed_df.join(duplicate_keys_df, key_col, "left_anti")
    repeated_first_keys_df = duplicate_keys_df.filter("is_first")
    if not repeated_first_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(repeated_first_keys_df, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped_df.drop(key_col)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``key``, plus the smallest key in its component as ``first``."""
    keyed_df = docs.select(
        "doc_id", row_key().alias("key"), sanitize_text().alias("text")
    )
    sketch = partial(sketch_texts, similarity)
    sketched_df = with_computed_columns(
        keyed_df,
        sketch,
        [col("text")],
        "n_shingles bigint, digest binary, sketch array<bigint>",
    )
    rows_df = checkpoint(sketched_df.drop("text"))
    by_shingle_set = rows_df.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "sketch"
    )
    nodes = coalesce_by_size(
        with_unique_ids(by_shingle_set.agg(F.min("key").alias("key")), "node")
    )

    pairs = _materialize(_find_candidate_pairs(nodes, similarity))
    paired_nodes = nodes.join(
        pairs.select(explode(array("leader", "node")).alias("node")).distinct(), "node"
    )
    texts = keyed_df.join(
        broadcast_if_small(
            _materialize(paired_nodes.select("key", "node", "n_shingles"))
        ),
        "key",
    )
    texts = _materialize(
        texts.select("node", "n_shingles", "text").dropDuplicates(["node"])
    )

    components = _materialize(
        connected_components(
            _verify_pairs(
                _filter_by_sketch(pairs, nodes, similarity), texts, similarity
            )
        )
    )
    cross_edges = _find_cross_component_edges(
        pairs, components, texts, similarity, block_shingles
    )
    merged_df = _materialize(
        connected_components(cross_edges).toDF("component", "merged")
    )
    members_df = components.join(nodes.select("node", "digest", "key"), "node", "right")
    members_df = members_df.withColumn("component", coalesce("component", "node")).join(
        merged_df, "component", "left"
    )
    members_df = _materialize(
        members_df.select(
            "digest", "key", coalesce("merged", "component").alias("component")
        )
    )

    min_keys_df = _materialize(
        members_df.groupBy("component").agg(F.min("key").alias("first"))
    )
    assigned_df = rows_df.join(
        members_df.join(min_keys_df, "component").select("digest", "first"),
        "digest",
        "left",
    )
    return assigned_df.select(
        "doc_id", "n_shingles", "key", coalesce("first", "key").alias("first")
    )


def _materialize(df: DataFrame) -> DataFrame:
    return coalesce_by_size(checkpoint(df))


def _min_overlap(n_values: Column, similarity: SimilarityConfig) -> Column:
    return ceil(
        n_values * similarity.least_shared_values() / similarity.sketch_size
    ).cast("int")


def _find_candidate_pairs(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every posting list that it appears on.

    Uses prefix filtering: two sketches with enough overlap must share one of their rarest values, so a node is indexed
    under those values only. This keeps documents off the posting lists of a common passage that is only a small part of
    their text.
    """
    postings = nodes.select(
        "node", F.size("sketch").alias("n_values"), explode("sketch").alias("value")
    )
    list_lengths = _materialize(
        postings.groupBy("value")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    sorted_lists = sort_array(collect_list(struct("length", "value"))).alias("lists")
    shared_df = (
        postings.join(list_lengths, "value")
        .groupBy("node", "n_values")
        .agg(sorted_lists, F.sum("length").alias("overlaps"))
    )
    prefix_length = F.size("lists") - _min_overlap(col("n_values"), similarity) + 1
    prefix_postings = _materialize(
        shared_df.filter(prefix_length > 0).select(
            "node",
            (col("overlaps") / col("n_values")).alias("typicality"),
            explode(F.slice("lists.value", 1, prefix_length)).alias("value"),
        )
    )
    leaders = _materialize(
        prefix_postings.groupBy("value").agg(
            F.max(struct("typicality", "node"))["node"].alias("leader")
        )
    )
    return (
        prefix_postings.join(leaders, "value")
        .filter(col("node") != col("leader"))
        .select("leader", "node")
        .distinct()
    )


def _join_both_sides(pairs: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Join column ``name`` of ``table`` to each pair, as ``own`` for the node and ``other`` for the leader."""
    lookup_df = table.select("node", name)
    return pairs.join(lookup_df.toDF("node", "own"), "node").join(
        lookup_df.toDF("leader", "other"), "leader"
    )


def _filter_by_sketch(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs where enough of the union sketch, a sample of the shingle sets' union, appears in both sketches."""
    union_sketch = F.slice(
        sort_array(array_union("own", "other")), 1, similarity.sketch_size
    )
    n_shared = F.size(array_intersect(array_intersect("own", "other"), union_sketch))
    has_min_overlap = n_shared >= _min_overlap(F.size(union_sketch), similarity)
    return (
        _join_both_sides(pairs, nodes, "sketch")
        .filter(has_min_overlap)
        .select("leader", "node")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    compare = partial(compare_texts, similarity)
    inputs = [col("own"), col("other")]
    compared_df = with_computed_columns(
        _join_both_sides(pairs, texts, "text"), compare, inputs, "similar boolean"
    )
    return compared_df.filter("similar").select(
        "node", col("leader").alias("neighbour")
    )


def _find_cross_component_edges(
    pairs: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components that contain followers of the same leader.

    A leader's largest component is its core. If the followers outside the core span several blocks, that leader's
    followers are first pruned with ``_find_candidate_nodes``.
    """
    followers = pairs.join(texts.drop("text"), "node").join(components, "node", "left")
    followers = followers.withColumns(
        {"component": coalesce("component", "node"), "is_distinctive": lit(False)}
    )
    blocks = _materialize(_assign_blocks(_materialize(followers), block_shingles))
    is_oversized = col("n_blocks")[0] > 1
    oversized_df = blocks.filter(is_oversized)
    if not oversized_df.isEmpty():
        candidates_df = oversized_df.drop("is_distinctive").join(
            _find_candidate_nodes(oversized_df, texts, similarity), "node"
        )
        remaining_df = blocks.filter(~is_oversized).unionByName(candidates_df)
        blocks = _assign_blocks(
            _materialize(remaining_df.select(*followers.columns)), block_shingles
        )
    arrow_schema = ddl_to_arrow_schema(_EDGE_SCHEMA)

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        probes = np.flatnonzero(block_pair["is_probe"].to_numpy())
        edges = find_spanning_edges(
            similarity,
            block_pair["text"].combine_chunks(),
            block_pair["component"].to_numpy(),
            probes,
        )
        return pa.table(
            to_record_batch(np.array(edges, np.int64).reshape(-1, 2).T, arrow_schema)
        )

    return (
        _meetings(blocks, texts)
        .groupBy("leader", "pair")
        .applyInArrow(compare_blocks, _EDGE_SCHEMA)
    )


def _assign_blocks(followers: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a ``block`` to the followers of each leader whose followers span more than one component.

    ``n_blocks`` holds the leader's number of blocks of each kind.
    """
    weight = col("n_shingles") + _SHINGLES_PER_TEXT
    distinctive_flag = col("is_distinctive").cast("int")
    component_weights = followers.groupBy("leader", "component").agg(
        F.sum(weight * (1 - distinctive_flag)).alias("common"),
        F.sum(weight * distinctive_flag).alias("distinctive"),
    )
    core = F.max(
        struct(col("common") + col("distinctive"), "component", "common", "distinctive")
    )
    non_core_weights = [F.sum(name) - core[name] for name in ("common", "distinctive")]
    n_blocks = [
        ceil(total / block_shingles)
        for total in (*non_core_weights, core["common"], core["distinctive"])
    ]
    layout_df = component_weights.groupBy("leader").agg(
        core["component"].alias("core"),
        array(*n_blocks).alias("n_blocks"),
        (count("*") > 1).alias("has_strays"),
    )
    kind = _DISTINCTIVE * distinctive_flag + _IN_CORE * (
        col("component") == col("core")
    ).cast("int")
    block = pmod(xxhash64("node"), col("n_blocks")[kind]) * _N_KINDS + kind
    return followers.join(
        _materialize(layout_df.filter("has_strays").drop("has_strays")), "leader"
    ).withColumn("block", block)


def _meetings(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each follower's text once for every block ``pair`` in which its block must be compared."""
    block = col("block")
    kind = col("partner_kind").cast("bigint")
    partner = col("partner")
    return (
        blocks.select("*", posexplode("n_blocks").alias("partner_kind", "n_partners"))
        .filter((col("n_partners") > 0) & (block.bitwiseAND(kind) == 0))
        .join(texts.select("node", "text"), "node")
        .withColumn(
            "partner",
            explode(sequence(kind, col("n_partners") * _N_KINDS - 1, lit(_N_KINDS))),
        )
        .select(
            "leader",
            sort_array(array(block, partner)),
            "component",
            "text",
            block <= partner,
        )
        .toDF("leader", "pair", "component", "text", "is_probe")
    )


def _find_candidate_nodes(
    followers: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly match a node in one of them.

    A node ``is_distinctive`` if it shares too few shingles to match a node of its own size or larger, so the smaller of
    two similar nodes is never distinctive. Both bounds are exact and take linear work. They prune large groups of
    documents that share a template but are not near duplicates.
    """

    def compute_shingles(text_slice: pa.Array) -> list[pa.Array]:
        return [to_list_array(shingle_sets(text_slice, similarity.shingle_words))]

    members_df = followers.select("node", "component").distinct().join(texts, "node")
    sets_df = _materialize(
        with_computed_columns(
            members_df, compute_shingles, [col("text")], "shingles array<bigint>"
        ).drop("text")
    )
    shingles_df = sets_df.select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_flags_df = shingles_df.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_counts_df = (
        shingles_df.join(_materialize(shared_flags_df.filter("is_shared")), "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    n_shared = col("count")
    size = col("n_shingles")
    candidates_df = shared_counts_df.filter(similarity.holds(n_shared, size, n_shared))
    return candidates_df.select(
        "node", (~similarity.holds(n_shared, size, size)).alias("is_distinctive")
    )
