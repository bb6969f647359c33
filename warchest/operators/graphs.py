"""Graph algorithms implemented as joins and aggregations over edge tables with ``src`` and ``dst`` columns.

High-degree nodes are never processed in a single task: their messages are combined map-side and skewed joins are split.
Intermediate graphs are written to shared storage to truncate lineage and tolerate executor loss.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from warchest.operators.joins import balanced_join
from warchest.operators.rows import aggregate, union_all
from warchest.sources.files import IterationMaterializer, materialize

# Number of iterations planned as one query. They share one shuffle of the edges and one write of the result.
CHECKPOINT_INTERVAL = 8


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another node. The component ID is one of its node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its first neighbour in a new
    pseudo-random order. The graph shrinks by a constant factor per iteration, so even long chains converge quickly.
    """
    materializer = IterationMaterializer("edges")
    leader_dfs = []
    edges_df = materializer.advance(_to_undirected(edges_df))
    while not edges_df.isEmpty():
        leaders_df = materialize(
            _elect_leaders(edges_df, seed=len(leader_dfs)), "leaders"
        )
        leader_dfs.append(leaders_df)
        edges_df = materializer.advance(
            _to_undirected(
                _relabel(_relabel(edges_df, "src", leaders_df), "dst", leaders_df)
            )
        )
    components_df = leader_dfs.pop() if leader_dfs else edges_df.toDF("node", "leader")
    for leaders_df in reversed(leader_dfs):
        components_df = _relabel(leaders_df, "leader", components_df)
    return components_df.selectExpr("node", "leader AS component")


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalised to sum to 1.

    Edges must be distinct, have a positive ``weight`` and contain no self-loops.

    Dangling nodes distribute their score uniformly. This only rescales the solution of
    ``score = 1 + damping * received``, so no global sum is needed until the end. Scores converge from below, and their
    relative error is bounded by the largest increase in the last iteration, which is the convergence criterion.
    """
    totals_df = aggregate(edges_df, ["src"], paid="sum(weight)")
    transitions_df = balanced_join(edges_df, totals_df, ["src"]).selectExpr(
        "src", "dst", "double(weight) / double(paid) AS share"
    )
    nodes_df = edges_df.selectExpr("explode(array(src, dst)) AS src").distinct()
    # Zero-weight self-loops keep every node in the result and make its previous score available.
    links_df = materialize(
        union_all(
            [transitions_df, nodes_df.selectExpr("src", "src AS dst", "0D AS share")]
        ),
        "links",
    )

    scores_df = links_df.filter("src = dst").selectExpr("src AS node", "1D AS score")
    materializer = IterationMaterializer("scores")
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            scores_df = aggregate(
                balanced_join(
                    links_df,
                    scores_df.selectExpr("node AS src", "score AS handed_on"),
                    ["src"],
                ),
                ["dst AS node"],
                score=f"1 + {damping}D * sum(share * handed_on)",
                previous="max(if(src = dst, handed_on, NULL))",
            )
        scores_df = materializer.advance(scores_df)
        max_delta, total_score = aggregate(
            scores_df, [], rise="max(score - previous)", mass="sum(score)"
        ).first()
        if max_delta is None or max_delta <= tolerance:
            return scores_df.select(
                "node", (scores_df.score / (total_score or 1.0)).alias("score")
            )


def find_nearest_sources(edges_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each ``node`` reachable from ``sources_df``.

    Ties are broken by the smallest ``source``. Labels propagate along the edges until none improves. At each checkpoint,
    settled nodes are removed and the remaining paths are compressed, so a long chain takes a logarithmic number of
    iterations on a small table.
    """
    labels_df = materialize(
        sources_df.distinct().selectExpr("node", "0L AS hops", "node AS source"),
        "labels",
    )
    edges_df = edges_df.filter("src != dst").selectExpr("src", "dst", "1L AS length")
    settled_dfs = []
    link_materializer = IterationMaterializer("links")
    edge_materializer = IterationMaterializer("edges")
    for depth in itertools.count(CHECKPOINT_INTERVAL, CHECKPOINT_INTERVAL):
        # Zero-length self-loops let each node retain its best label so far.
        nodes_df = union_all(
            [edges_df.select("dst"), labels_df.selectExpr("node AS dst")]
        ).distinct()
        links_df = link_materializer.advance(
            union_all(
                [edges_df, nodes_df.selectExpr("dst AS src", "dst", "0L AS length")]
            )
        )
        labels_df = labels_df.selectExpr("node", "hops", "source", "true AS improved")
        for _ in range(CHECKPOINT_INTERVAL):
            labels_df = _propagate_labels(links_df, labels_df)
        labels_df = materialize(labels_df, "labels")
        if labels_df.filter("improved").isEmpty():
            return union_all([*settled_dfs, labels_df]).selectExpr(
                "node", "int(hops) AS hops", "source"
            )
        settled_dfs.append(labels_df.filter(f"hops < {depth}"))
        edges_df = _compress_paths(
            edge_materializer.advance(_unsettled_edges(links_df, labels_df, depth))
        )
        labels_df = labels_df.filter(f"hops >= {depth}")


def _propagate_labels(links_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Run one propagation step. Only labels that ``improved`` in the previous step are sent to neighbours."""
    messages_df = balanced_join(
        links_df, labels_df.withColumnRenamed("node", "src"), ["src"]
    ).filter("improved OR length = 0")
    label_expr = "named_struct('hops', hops + length, 'source', source)"
    best_df = aggregate(
        messages_df,
        ["dst AS node"],
        best=f"min({label_expr})",
        own=f"min(if(length = 0, {label_expr}, NULL))",
    )
    return best_df.selectExpr("node", "best.*", "best IS DISTINCT FROM own AS improved")


def _unsettled_edges(
    links_df: DataFrame, labels_df: DataFrame, depth: int
) -> DataFrame:
    """Return the edges between nodes at ``depth`` or beyond. ``sole`` flags an unlabelled node's only incoming edge."""
    edges_df = links_df.filter("length > 0")
    for endpoint in ("dst", "src"):
        edges_df = balanced_join(
            edges_df,
            labels_df.selectExpr(f"node AS {endpoint}", f"hops AS {endpoint}_hops"),
            [endpoint],
            "left",
        )
        edges_df = edges_df.filter(f"coalesce({endpoint}_hops, {depth}) >= {depth}")
    flags_df = aggregate(edges_df, ["dst"], sole="count(*) = 1 AND count(dst_hops) = 0")
    return balanced_join(edges_df, flags_df, ["dst"]).select(
        "src", "dst", "length", "sole"
    )


def _compress_paths(edges_df: DataFrame, num_iterations: int = 3) -> DataFrame:
    """Shorten chains by pointer jumping over nodes with a ``sole`` incoming edge, preserving distances."""
    for _ in range(num_iterations):
        predecessors_df = edges_df.filter("sole").selectExpr(
            "dst AS src", "src AS start", "length AS lead_in"
        )
        edges_df = balanced_join(edges_df, predecessors_df, ["src"], "left").selectExpr(
            "coalesce(start, src) AS src",
            "dst",
            "length + coalesce(lead_in, 0) AS length",
            "sole",
        )
    # Edge lengths in an unreachable cycle would otherwise double indefinitely.
    return edges_df.filter(f"src != dst AND length < {2**31}").drop("sole")


def _to_undirected(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    rank_structs = ", ".join(
        f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in ("src", "dst")
    )
    endpoints_df = edges_df.selectExpr(
        "explode(array(src, dst)) AS node", f"least({rank_structs}) AS first"
    )
    leaders_df = aggregate(endpoints_df, ["node"], leader="min(first).node")
    return _relabel(_relabel(leaders_df, "leader", leaders_df), "leader", leaders_df)


def _relabel(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined_df = balanced_join(
        df,
        leaders_df.selectExpr(f"node AS {column}", "leader AS _leader"),
        [column],
        "left",
    )
    relabel_expr = f"coalesce(_leader, {column}) AS {column}"
    return joined_df.selectExpr(
        *(relabel_expr if name == column else name for name in df.columns)
    )
