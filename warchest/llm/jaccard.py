"""Similarity self-join of documents on word n-gram Jaccard similarity, using MinHash LSH.

1. Exact duplicates collapse into one node, which gets one hash per band.
2. A shuffle on those hashes finds buckets with multiple nodes. Each bucket is identified by its anchor: the node with
   the most collisions. Buckets with the same anchor form a neighbourhood, so near-duplicates are shuffled once rather
   than once per band.
3. Each node is verified against its best anchor. Nodes similar enough to the same anchor form a core. Jaccard distance
   is a metric, so nodes in a core are known to be linked, and large near-duplicate groups cost one comparison per node.
4. The remaining candidates are verified in tiles: pairs of size-bounded blocks within a neighbourhood. Each candidate
   pair is assigned to the first band it collides in, so it is counted exactly once.
5. Each tile emits a count and one edge per node instead of all pairs. The connected components are the clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
)

from warchest.llm.batches import make_text_udf
from warchest.llm.crowds import split_hot_keys
from warchest.llm.expressions import valid_text_or_empty
from warchest.llm.frames import join_on_key, hash_key, temp_column_name
from warchest.llm.ngrams import (
    LSHBanding,
    intersection_union_sizes,
    jaccard_similarities,
)
from warchest.operators.graphs import connected_components
from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate
from warchest.sources.files import materialize

BLOCK_TEXTS = 1024
BLOCK_BYTES = 4 << 20

_TEXT = "coalesce(text, '')"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two texts are linked if their word ``n``-gram Jaccard similarity is at least ``threshold``.

    Words are split on ASCII whitespace and lowercased. Pairs below the threshold are never linked. A pair exactly at
    the threshold is found with probability at least ``recall``, and the false negative rate drops sharply above it.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    @property
    def banding(self) -> LSHBanding:
        return LSHBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_links``, the number of other rows each row is linked to, and ``class_id``, its cluster ID.

    A cluster is a connected component of the link graph, identified by its smallest ``doc_id``, if any. A text with
    fewer than ``n`` words is a single n-gram, so null, empty and blank texts are duplicates of each other. Long texts
    are compared in full, and duplicate rows are linked like any identical texts. Empty input returns no rows. Existing
    columns with the output names are overwritten.
    """
    nodes = _build_minhash_nodes(docs, similarity)
    # Triangle inequality: two texts within half the maximum distance of a third are within that distance of each other.
    core_similarity = (1 + similarity.threshold) / 2
    clustered = _cluster_texts(
        _deduplicate_hot_keys(docs, nodes), nodes, similarity, core_similarity
    )
    return join_on_key(
        docs, hash_key(_TEXT), clustered.select("key", "class_id", "n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_join`` cluster, unchanged. Break ties by hash."""
    key_col = temp_column_name()
    nodes = _build_minhash_nodes(docs, similarity)
    docs = _deduplicate_hot_keys(docs, nodes)
    # Link counts are not needed here, and every text linked to an anchor belongs to that anchor's cluster.
    clustered = _cluster_texts(
        docs, nodes, similarity, core_similarity=similarity.threshold
    )
    representatives = clustered.filter("is_head").select(col("row").alias(key_col))
    retained = docs.withColumn(key_col, hash_key("doc_id", _TEXT)).join(
        representatives, key_col, "left_semi"
    )
    return _first_row_per_key(retained, col(key_col)).drop(key_col)


def _deduplicate_hot_keys(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep only the first row of each text frequent enough to cause skew. ``nodes`` already has the full counts."""
    regular, hot = split_hot_keys(docs, hash_key(_TEXT), nodes)
    return (
        regular
        if hot is None
        else regular.union(
            _first_row_per_key(hot, hash_key(_TEXT), asc_nulls_last("doc_id"))
        )
    )


def _first_row_per_key(df: DataFrame, key: Column, *order: Column) -> DataFrame:
    """Return the first row per ``key`` by ``order``. Each task deduplicates locally before the shuffle."""
    rank_col = temp_column_name()
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(*order or [key]))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def _cluster_texts(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    core_similarity: float,
) -> DataFrame:
    """Return one row per distinct text with its ``key``, the key of its first ``row``, its link count and cluster."""
    texts = docs.select(
        hash_key("doc_id", _TEXT).alias("row"), valid_text_or_empty().alias("text")
    )
    members = materialize(
        _find_bucket_members(nodes).join(texts, "row").dropDuplicates(["row"]),
        "minhash-members",
    )
    cores = materialize(
        _assign_cores(members, similarity.n, core_similarity), "minhash-cores"
    )
    core_links = balanced_join(
        cores, aggregate(cores, ["core"], core_rows="sum(copies)"), ["core"]
    )
    core_links = core_links.selectExpr(
        "node", "core_rows - copies AS links", "core AS leader"
    )
    verified = materialize(
        core_links.union(_find_cross_core_links(members, cores, similarity)),
        "minhash-links",
    )

    linked = aggregate(verified, ["node"], links="sum(links)", leader="min(leader)")
    linked = materialize(
        _with_components(linked, verified).join(nodes.select("node", "first"), "node"),
        "linked",
    )
    representatives = aggregate(linked, ["component"], head="min(first)")
    linked = balanced_join(linked.drop("first"), representatives, ["component"])
    clustered = nodes.join(linked, "node", "left").selectExpr(
        "key",
        "first.row",
        "coalesce(head, first).doc_id AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(head, first).row = first.row AS is_head",
    )
    return materialize(clustered, "minhash-classes")


def _build_minhash_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = similarity.banding
    band_hashes_udf = make_text_udf(
        lambda texts: banding.band_hashes(texts, similarity.n), "ARRAY<BIGINT>"
    )
    hashed = docs.select(
        hash_key(_TEXT).alias("key"),
        struct(
            isnull("doc_id").alias("unnamed"),
            "doc_id",
            hash_key("doc_id", _TEXT).alias("row"),
        ).alias("place"),
        octet_length(expr(_TEXT)).alias("bytes"),
        band_hashes_udf(valid_text_or_empty()).alias("buckets"),
    )
    nodes = aggregate(
        hashed,
        ["key"],
        first="min(place)",
        copies="count(*)",
        bytes="max(bytes)",
        buckets="first(buckets)",
    )
    return materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "minhash-nodes"
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their per-band anchors, ``neighbourhoods`` and best anchor."""
    entries = nodes.selectExpr("node", "posexplode(buckets) AS (band, bucket)")
    buckets = aggregate(entries, ["bucket"], others="count(*) - 1").filter("others > 0")
    shared = balanced_join(entries, buckets, ["bucket"])
    shared = materialize(
        shared.selectExpr("*", "sum(others) OVER (PARTITION BY node) AS company"),
        "minhash-buckets",
    )
    anchored = balanced_join(
        shared,
        aggregate(shared, ["bucket"], anchor="max(struct(company, node))"),
        ["bucket"],
    )
    anchors_by_band = "map_from_entries(collect_list(struct(band, anchor.node)))"
    members = aggregate(
        anchored, ["node"], met=anchors_by_band, best_anchor="max(anchor).node"
    )
    members = members.join(
        nodes.selectExpr(
            "node", "first.row", "copies", "bytes", "size(buckets) AS bands"
        ),
        "node",
    )
    return members.selectExpr(
        "* EXCEPT (met, bands)",
        "transform(sequence(0, bands - 1), band -> coalesce(try_element_at(met, band), node)) AS anchors",
        "array_distinct(map_values(met)) AS neighbourhoods",
    )


def _assign_cores(members: DataFrame, n: int, core_similarity: float) -> DataFrame:
    """Set each member's ``core`` to its best anchor if their similarity reaches ``core_similarity``, else to itself."""

    @arrow_udf("double")
    def jaccard_udf(texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        return pa.array(jaccard_similarities(texts, anchor_texts, n), pa.float64())

    anchors = members.selectExpr("node AS best_anchor", "text AS anchor_text")
    pairs = balanced_join(
        members.filter("node != best_anchor"), anchors, ["best_anchor"]
    )
    matches = pairs.filter(
        jaccard_udf("text", "anchor_text") >= core_similarity
    ).select("node", "best_anchor")
    cores = members.select("node", "copies", "bytes", "neighbourhoods").join(
        matches, "node", "left"
    )
    return cores.selectExpr(
        "* EXCEPT (best_anchor)", "coalesce(best_anchor, node) AS core"
    )


def _find_cross_core_links(
    members: DataFrame, cores: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between nodes in different cores, tile by tile.

    The largest core in each neighbourhood gets dedicated blocks, which are never compared with each other.
    """

    def block_count_sql(count: str, size: str) -> str:
        return f"least({count}, ceil(greatest(({count}) / {BLOCK_TEXTS}, ({size}) / {BLOCK_BYTES})))"

    memberships = cores.selectExpr(
        "node", "core", "bytes", "explode(neighbourhoods) AS anchor"
    )
    core_sizes = aggregate(
        memberships, ["anchor", "core"], texts="count(*)", bytes="sum(bytes)"
    )
    sizes = aggregate(
        core_sizes,
        ["anchor"],
        main="max(struct(texts, bytes, core))",
        texts="sum(texts)",
        bytes="sum(bytes)",
    )
    layouts = sizes.filter("texts > main.texts").selectExpr(
        "anchor",
        "main.core AS main_core",
        f"{block_count_sql('texts - main.texts', 'bytes - main.bytes')} AS open_blocks",
        f"{block_count_sql('main.texts', 'main.bytes')} AS core_blocks",
    )
    memberships = balanced_join(memberships, layouts, ["anchor"]).selectExpr(
        *("node", "core", "anchor"),
        "if(core = main_core, open_blocks + pmod(hash(node), core_blocks), pmod(hash(node), open_blocks)) AS block",
        "if(core = main_core, open_blocks, open_blocks + core_blocks) AS blocks_to_meet",
    )
    tile_rows = memberships.join(
        members.select("node", "copies", "anchors", "text"), "node"
    )
    tile_rows = tile_rows.selectExpr(
        "*", "explode(sequence(0L, blocks_to_meet - 1)) AS other"
    )
    tile_rows = tile_rows.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    tiles = tile_rows.groupBy("anchor", "low", "high")
    return tiles.applyInArrow(
        lambda tile: _compute_tile_links(tile, similarity),
        "node BIGINT, links BIGINT, leader BIGINT",
    )


def _compute_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked node in ``tile`` with its linked row count and the smallest node ID in its component."""
    nodes, first_indices = np.unique(tile["node"].to_numpy(), return_index=True)
    tile = tile.take(first_indices)
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    blocks, cores, copies = (
        tile[name].to_numpy() for name in ("block", "core", "copies")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    anchors = (
        tile["anchors"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    collisions = anchors[left, None] == anchors[right]
    candidates = collisions.any(axis=2) & (
        anchors[left[:, None], collisions.argmax(axis=2)] == anchor
    )
    candidates &= cores[left, None] != cores[right]
    if low == high:
        candidates &= left[:, None] < right
    intersections, unions = intersection_union_sizes(
        tile["text"].combine_chunks(), left, right, similarity.n
    )
    rows, columns = np.nonzero(
        candidates & (intersections / unions >= similarity.threshold)
    )
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])

    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return pa.table(
        {"node": nodes, "links": link_counts, "leader": nodes[labels]}
    ).filter(link_counts > 0)


def _with_components(linked: DataFrame, verified: DataFrame) -> DataFrame:
    """Add each node's connected ``component``. Contracting nodes into their smallest leader first leaves few edges."""
    edges = verified.selectExpr("node", "leader AS other").join(
        linked.selectExpr("node", "leader AS src"), "node"
    )
    edges = balanced_join(
        edges, linked.selectExpr("node AS other", "leader AS dst"), ["other"]
    )
    components = connected_components(edges).withColumnRenamed("node", "leader")
    linked = balanced_join(linked, components, ["leader"], "left")
    return linked.selectExpr(
        "node", "links", "coalesce(component, leader) AS component"
    )
