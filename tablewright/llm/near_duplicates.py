"""Near-duplicate detection: circulant MinHash, LSH banding, exact Jaccard, connected components.

No step enumerates all candidate pairs in a bucket.

1. Texts with identical shingle sets are collapsed into one *node*.
2. Each shared bucket is assigned to the *cluster* of its most central node, the leader. Any two
   nodes that share a bucket are then in one cluster, and a group of duplicates is not processed
   once per band.
3. Clusters are split into blocks of bounded size. One task runs exact comparisons on a block plus
   the leader and returns a spanning forest. This resolves small clusters and groups of highly
   similar texts.
4. If a multi-block cluster is still disconnected, nodes that share too few shingles with other
   components to reach the threshold are pruned. The remaining nodes outside the leader's
   component are compared with all the others, two blocks per task.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tablewright.llm.batches import map_batches, map_bytes, iter_rows
from tablewright.llm.minhash import (
    CirculantMinHash,
    SimilarityConfig,
    label_connected_components,
    shingle_set,
)
from tablewright.llm.rows import discard, materialise, bloom_filter_rows, row_key
from tablewright.operators.recursion import connected_components
from tablewright.operators.skew import salted_join, repartition_fixed
from tablewright.storage.scratch import StagedResult, temporary_tables

# Approximate limits on the number of shingles and nodes per block.
BLOCK_SHINGLES = 500_000
BLOCK_NODES = 1_000


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept``, which is true when ``doc_id`` equals ``component_id``.

    A null or blank text has no shingles and no edges. Rows with duplicate ids are matched
    independently by text, and all rows that have their component's id are kept. A component's id
    is null only if all its ids are null. Other columns are ignored. ``block_shingles`` bounds
    per-task memory and does not affect the candidate edges found by banding.
    """
    return _assign_components(docs, similarity, block_shingles).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows without words.

    All columns are preserved. Ties on the smallest id are broken deterministically by content.
    """
    is_representative = F.col("key") == F.col("first")
    duplicate_keys = materialise(
        _assign_components(docs, similarity, BLOCK_SHINGLES)
        .where("n_shingles > 0")
        .groupBy("key", is_representative.alias("stays"))
        .count()
        .where("count > 1 OR NOT stays"),
        repeated=F.count_if("stays"),
    )
    keyed = docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed.join(duplicate_keys.rows, "key", "left_anti")
    if duplicate_keys.measures["repeated"]:
        tied_rows = keyed.join(duplicate_keys.rows.where("stays"), "key", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key").agg(F.min_by("row", F.to_json("row")))
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and component representative key (``first``)."""
    texts = docs.select(row_key(docs).alias("key"), "text")
    first_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    with temporary_tables() as keep:
        signatures = materialise(_compute_signatures(texts, similarity)).rows
        nodes = materialise(
            signatures.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(first_key.alias("key"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        ).rows
        components = _find_components(nodes, texts, similarity, block_shingles)
        labelled = _with_component(
            nodes.select("node", "digest", "key"), components.rows
        )
        representatives = _with_group_aggregates(
            labelled, "component", first=first_key
        ).select("digest", "first")
        members = salted_join(
            signatures.drop("buckets"), representatives, ["digest"], "left"
        ).select("key", "n_shingles", F.coalesce("first", "key").alias("first"))
        return keep(materialise(members)).rows


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def setup():
        minhash = CirculantMinHash(similarity)

        def compute_signature(text: bytes) -> tuple:
            shingles = shingle_set(text, similarity.shingle_words)
            if not len(shingles):
                return 0, None, None
            return len(shingles), xxh3_128_digest(shingles), minhash.buckets(shingles)

        return compute_signature

    fields = "n_shingles bigint, digest binary, buckets array<bigint>"
    return map_bytes(texts, "text", setup, fields)


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> StagedResult:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    with temporary_tables() as keep:
        clusters = _with_group_aggregates(
            _build_candidate_clusters(nodes),
            "leader",
            blocks=_count_blocks(F.lit(True), block_shingles),
            smallest=F.min("n_shingles"),
        )
        members = keep(materialise(clusters, most_blocks=F.max("blocks")))
    candidates = materialise(
        nodes.select("node", "key").join(members.rows, "node", "left_semi")
    )
    node_texts = materialise(
        bloom_filter_rows(texts, candidates.rows, "key")
        .dropDuplicates(["key"])
        .join(candidates.rows, "key")
        .select("node", "text")
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    components = _compute_connected_components(
        _find_similarity_edges(members.rows, tiles, node_texts.rows, similarity)
    )

    if (members.measures["most_blocks"] or 0) > 1:
        multi_block_members = _with_component(
            members.rows.where("blocks > 1"), components.rows
        )
        remaining_candidates = _prune_candidates(
            multi_block_members, node_texts.rows, similarity
        )
        cross_block_edges = _links_across_blocks(
            remaining_candidates, node_texts.rows, similarity, block_shingles
        )
        components = _compute_connected_components(
            components.rows.union(cross_block_edges)
        )
    discard(members, candidates, node_texts)
    return components


def _build_candidate_clusters(nodes: DataFrame) -> DataFrame:
    """Return one row per distinct (``leader``, ``node``) pair across all shared buckets."""
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialise(
        node_buckets.groupBy("bucket").count().where("count > 1")
    ).rows
    neighbours = salted_join(
        bloom_filter_rows(node_buckets, shared_buckets, "bucket"),
        shared_buckets,
        ["bucket"],
        "inner",
        identity=["node"],
    ).withColumn("centrality", F.sum("count").over(Window.partitionBy("node")))
    leader = F.max_by("node", F.struct("centrality", "node"))
    with_leader = _with_group_aggregates(neighbours, "bucket", leader=leader)
    return with_leader.select("leader", "node", "n_shingles").distinct()


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of disconnected clusters that could still match another component.

    A match requires a minimum overlap, and only shingles that occur in multiple components can
    contribute to it. Texts that share only boilerplate or a template fall below that minimum.
    """
    disconnected = _with_group_aggregates(
        members,
        "leader",
        main=F.max(F.when(F.col("node") == F.col("leader"), F.col("component"))),
        is_split=F.min("component") != F.max("component"),
    ).where("is_split")

    def setup():
        return lambda text: (
            shingle_set(text, similarity.shingle_words).view(np.int64),
        )

    candidate_texts = texts.join(
        disconnected.select("node", "component").distinct(), "node"
    )
    shingle_sets = materialise(
        map_bytes(candidate_texts, "text", setup, "shingles array<bigint>")
    )
    shingles = shingle_sets.rows.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialise(
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("crosses"))
        .where("crosses")
    )
    overlap_counts = materialise(
        salted_join(
            shingles, shared_shingles.rows, ["shingle"], "left_semi", identity=["node"]
        )
        .groupBy("node")
        .count()
    )
    discard(shingle_sets, shared_shingles)
    overlap = F.col("count")
    size = F.col("n_shingles")
    min_union_size = F.greatest(size, size + F.col("smallest") - overlap)
    return (
        disconnected.join(overlap_counts.rows, "node")
        .where(100 * overlap >= similarity.percent * min_union_size)
        .select(
            "leader",
            "node",
            "n_shingles",
            F.expr("component != main").alias("is_outside"),
        )
    )


def _links_across_blocks(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compare each outer block with itself, later outer blocks and all inner blocks.

    Inner blocks hold the nodes in the leader's component; outer blocks hold the rest.
    """
    is_outside = F.col("is_outside")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    with_block_counts = _with_group_aggregates(
        members,
        "leader",
        outer=_count_blocks(is_outside, block_shingles),
        inner=_count_blocks(~is_outside, block_shingles),
    )
    block = F.when(is_outside, _assign_block(n_outer)).otherwise(
        n_outer + _assign_block(n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles = F.transform(
        paired_blocks, lambda other_block: F.sort_array(F.array(block, other_block))
    )
    return _find_similarity_edges(
        with_block_counts.where(n_outer > 0), tiles, texts, similarity
    )


def _find_similarity_edges(
    members: DataFrame, tiles: Column, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Partition members by tile and link each to the smallest node connected to it in that tile."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            shingle_sets = {
                node: shingle_set(text, similarity.shingle_words)
                for _, _, node, text in tile_rows
            }
            nodes = np.array(list(shingle_sets))
            roots = nodes[
                label_connected_components(
                    list(shingle_sets.values()), similarity.percent
                )
            ]
            if (is_linked := roots != nodes).any():
                yield pa.record_batch(
                    {"node": nodes[is_linked], "component": roots[is_linked]}
                )

    tiled = members.join(texts, "node").select(
        "leader", F.explode(tiles).alias("tile"), "node", F.col("text").cast("binary")
    )
    ordered = repartition_fixed(tiled, ["leader", "tile"]).sortWithinPartitions(
        "leader", "tile", "node"
    )
    return map_batches(ordered, verify_candidates, "node bigint, component bigint")


def _compute_connected_components(edges: DataFrame) -> StagedResult:
    with temporary_tables() as keep:
        components = connected_components(materialise(edges).rows, "node", "component")
        return keep(
            materialise(components.select("node", F.col("group_id").alias("component")))
        )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _with_group_aggregates(
    rows: DataFrame, group_key: str, **totals: Column
) -> DataFrame:
    """Add group aggregates to each row without a window, which puts a group in one partition."""
    rows = materialise(rows).rows
    aggregated = rows.groupBy(group_key).agg(
        *[agg_expr.alias(name) for name, agg_expr in totals.items()]
    )
    return salted_join(rows, aggregated, [group_key], "inner", identity=["node"])


def _count_blocks(condition: Column, block_shingles: int) -> Column:
    """Build an aggregate for the number of blocks needed by the rows matching ``condition``."""
    weight = F.least(F.col("n_shingles") / block_shingles + 1 / BLOCK_NODES, F.lit(1))
    return F.ceil(
        F.sum(F.when(condition, weight).otherwise(0).cast("decimal(8,6)"))
    ).cast("int")


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.hash("node"), blocks)
