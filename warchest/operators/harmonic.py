"""Harmonic interpolation on a graph: each unknown node gets the mean of its neighbours' values (Zhu et al., 2003).

This is a linear system in the graph Laplacian. Long chains are first eliminated exactly, a third of their nodes per
iteration. Relay nodes, an independent set such as one side of a bipartite graph, are also eliminated. The remaining
core is solved with the conjugate gradient method. The solver also computes the expected length of a random walk to a
known node (the hitting time), which converts the residual into a guaranteed error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from warchest.operators.graphs import CHECKPOINT_INTERVAL, find_nearest_sources
from warchest.operators.joins import shuffled_join
from warchest.operators.rows import aggregate, union_all, with_columns
from warchest.sources.files import IterationMaterializer, materialize

# A single task processes all arcs of a relay, so nodes with more unknown neighbours than this stay in the core.
RELAY_NEIGHBOURS = 1024

_UNKNOWNS = ("value", "walk")


def compute_harmonic_values(
    edges_df: DataFrame, anchors_df: DataFrame, tolerance: float
) -> DataFrame:
    """Compute the ``value`` of each anchor and each ``node`` connected to one, within ``tolerance`` of the exact solution.

    ``edges_df`` has one row per undirected edge (``src``, ``dst``). ``anchors_df`` has one row per ``node`` with a
    known value. Bipartite graphs are solved fastest with the larger side as ``dst``.
    """
    nodes_df = materialize(_assign_node_ids(edges_df, anchors_df), "nodes")
    edges_df = edges_df.select("src", "dst")
    for endpoint, other_endpoint in (("dst", "src"), ("src", "dst")):
        node_ids_df = nodes_df.selectExpr(f"node AS {endpoint}", "number")
        edges_df = shuffled_join(edges_df, node_ids_df, [endpoint]).selectExpr(
            f"number AS {endpoint}", other_endpoint
        )
    known_df = nodes_df.filter("value IS NOT NULL").selectExpr(
        "number AS node", "value"
    )
    values_df = _interpolate_values(
        materialize(edges_df, "numbered-edges"), known_df, tolerance
    ).withColumnRenamed("node", "number")
    return shuffled_join(values_df, nodes_df.drop("value"), ["number"]).select(
        "node", "value"
    )


def _assign_node_ids(edges_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its known ``value`` and a surrogate key, ``number``, to use in shuffles.

    The key is negative for nodes that never appear as ``src``.
    """
    endpoints_df = edges_df.selectExpr(
        "stack(2, src, true, dst, false) AS (node, leads)"
    )
    nodes_df = aggregate(
        union_all([endpoints_df, anchors_df]),
        ["node"],
        leads="max(leads)",
        value="max(value)",
    )
    nodes_df = nodes_df.selectExpr("*", "monotonically_increasing_id() AS serial")
    return nodes_df.selectExpr(
        "node", "value", "if(leads, serial, -1 - serial) AS number"
    )


def _interpolate_values(
    edges_df: DataFrame, anchors_df: DataFrame, tolerance: float
) -> DataFrame:
    """Implement ``compute_harmonic_values`` for nodes that already have numeric IDs."""
    arcs_df = edges_df.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    arcs_df = materialize(
        shuffled_join(
            arcs_df, anchors_df.selectExpr("node AS src"), ["src"], "left_anti"
        ),
        "free-arcs",
    )
    reachable_df, depth = _find_reachable_nodes(arcs_df, anchors_df)
    arcs_df = shuffled_join(
        arcs_df, reachable_df.toDF("src"), ["src"], "left_semi"
    ).selectExpr("*", "1D AS weight")

    arc_materializer = IterationMaterializer("arcs")
    eliminated_dfs = []
    while depth > CHECKPOINT_INTERVAL:
        shares_df = materialize(
            _select_low_degree_nodes(arcs_df, seed=len(eliminated_dfs)), "eliminated"
        )
        arcs_df = arc_materializer.advance(_eliminate_nodes(arcs_df, shares_df))
        depth = depth * 2 // 3
        eliminated_dfs.append(shares_df)

    values_df = union_all(
        [anchors_df, _solve_reduced_system(arcs_df, anchors_df, tolerance)]
    )
    value_materializer = IterationMaterializer("values")
    for shares_df in reversed(eliminated_dfs):
        neighbours_df = shuffled_join(
            shares_df, values_df.withColumnRenamed("node", "dst"), ["dst"]
        )
        values_df = value_materializer.advance(
            union_all(
                [
                    values_df,
                    aggregate(
                        neighbours_df, ["src AS node"], value="sum(share * value)"
                    ),
                ]
            )
        )
    return values_df


def _find_reachable_nodes(
    arcs_df: DataFrame, anchors_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return each ``node`` that can reach an anchor, and the maximum hops needed. No arc may start at an anchor.

    Most nodes are near an anchor, and the breadth-first search prunes a node's arcs as soon as it is visited.
    """
    frontier_df = anchors_df.select("node")
    visited_dfs = []
    materializer = IterationMaterializer("unexplored-arcs")
    for depth in range(CHECKPOINT_INTERVAL):
        incoming_df = shuffled_join(
            arcs_df, frontier_df.toDF("dst"), ["dst"], "left_semi"
        )
        frontier_df = materialize(
            incoming_df.selectExpr("src AS node").distinct(), "frontier"
        )
        visited_dfs.append(frontier_df)
        if frontier_df.isEmpty():
            return union_all(visited_dfs), depth
        arcs_df = materializer.advance(
            shuffled_join(arcs_df, frontier_df.toDF("src"), ["src"], "left_anti")
        )
    distant_df = find_nearest_sources(
        arcs_df.selectExpr("dst AS src", "src AS dst"), frontier_df
    ).filter("hops > 0")
    extra_hops = aggregate(distant_df, [], hops="coalesce(max(hops), 0)").first().hops
    return (
        union_all([*visited_dfs, distant_df.select("node")]),
        CHECKPOINT_INTERVAL + extra_hops,
    )


def _select_low_degree_nodes(arcs_df: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of nodes with at most three neighbours.

    Returns their arcs, with each neighbour's normalised weight as ``share``.
    """
    low_degree_df = aggregate(
        arcs_df, ["src"], degree="sum(weight)", neighbours="count(*)"
    ).filter("neighbours <= 3")
    candidates_df = shuffled_join(arcs_df, low_degree_df, ["src"])
    candidates_df = shuffled_join(
        candidates_df,
        low_degree_df.selectExpr("src AS dst", "true AS also_thin"),
        ["dst"],
        "left",
    )
    rank = f"named_struct('draw', xxhash64({seed}, {{0}}), 'node', {{0}})".format
    is_outranked = f"count_if(also_thin AND {rank('dst')} < {rank('src')}) OVER (PARTITION BY src) > 0"
    selected_df = candidates_df.selectExpr("*", f"{is_outranked} AS outranked").filter(
        "NOT outranked"
    )
    return selected_df.selectExpr("src", "dst", "weight / degree AS share")


def _eliminate_nodes(arcs_df: DataFrame, shares_df: DataFrame) -> DataFrame:
    """Remove the selected nodes and redirect their incoming arcs to their neighbours, preserving all other values."""
    remaining_df = shuffled_join(arcs_df, shares_df.select("src"), ["src"], "left_anti")
    redirected_df = shuffled_join(
        remaining_df,
        shares_df.selectExpr("src AS dst", "dst AS beyond", "share"),
        ["dst"],
        "left",
    )
    merged_df = aggregate(
        redirected_df,
        ["src", "coalesce(beyond, dst) AS dst"],
        weight="sum(weight * coalesce(share, 1))",
    )
    return merged_df.filter("src != dst")


def _solve_reduced_system(
    arcs_df: DataFrame, anchors_df: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for the ``value`` of each ``node`` with outgoing arcs.

    Nodes with a lower ID than all their unknown neighbours are relays, subject to ``RELAY_NEIGHBOURS``. The core is
    solved using the Schur complement, which is never materialised: a relay implicitly connects each pair of its
    core neighbours.
    """
    anchored_df = materialize(
        shuffled_join(arcs_df, anchors_df.toDF("dst", "value"), ["dst"], "left"),
        "anchored-arcs",
    )
    nodes_df = aggregate(
        anchored_df,
        ["src"],
        degree="sum(weight)",
        pull="coalesce(sum(weight * value), 0)",
        neighbours="count_if(value IS NULL)",
        lowest="every(value IS NOT NULL OR src < dst)",
    )
    nodes_df = materialize(nodes_df, "free-nodes")
    is_relay = f"lowest AND neighbours <= {RELAY_NEIGHBOURS}"
    relays_df = nodes_df.filter(is_relay)
    core_df = nodes_df.filter(f"NOT ({is_relay})")
    inner_arcs_df = shuffled_join(
        anchored_df.filter("value IS NULL"),
        core_df.selectExpr("src AS dst"),
        ["dst"],
        "left_semi",
    )
    inner_arcs_df = materialize(
        shuffled_join(inner_arcs_df.drop("value"), nodes_df, ["src"]), "inner-arcs"
    )
    relay_arcs_df = inner_arcs_df.filter(is_relay)
    core_arcs_df = inner_arcs_df.filter(f"NOT ({is_relay})")

    corrections_df = relay_arcs_df.selectExpr(
        "dst AS src",
        "-weight * weight / degree AS degree",
        "weight * pull / degree AS pull",
    )
    sum_exprs = {
        "degree": "sum(degree)",
        "value_gap": "sum(pull)",
        "walk_gap": "sum(degree)",
    }
    state_df = materialize(
        aggregate(union_all([core_df, corrections_df]), ["src"], **sum_exprs), "core"
    )
    solution_df = _run_conjugate_gradient(
        state_df, core_arcs_df, relay_arcs_df.filter("neighbours > 1"), tolerance
    )
    weighted_df = shuffled_join(
        relay_arcs_df, solution_df.toDF("dst", "value"), ["dst"]
    ).selectExpr("src", "weight * value AS pull")
    return union_all(
        [
            solution_df,
            aggregate(
                union_all([relays_df, weighted_df]),
                ["src AS node"],
                value="sum(pull) / max(degree)",
            ),
        ]
    )


def _run_conjugate_gradient(
    state_df: DataFrame,
    core_arcs_df: DataFrame,
    relay_arcs_df: DataFrame,
    tolerance: float,
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradient with one global reduction per step (Chronopoulos and Gear, 1989)."""
    state_df = with_columns(
        state_df,
        **{
            f"{name}{suffix}": "0D"
            for name in _UNKNOWNS
            for suffix in ("", "_heading", "_effect")
        },
    )
    materializer = IterationMaterializer("gradients")
    prev_scalars = dict.fromkeys(_UNKNOWNS, (0.0, 0.0))
    while True:
        state_df = materializer.advance(
            _apply_laplacian(state_df, core_arcs_df, relay_arcs_df)
        )
        stats = aggregate(
            state_df,
            [],
            longest_walk="coalesce(max(walk), 0)",
            **{
                f"{name}_worst": f"coalesce(max(abs({name}_gap) / degree), 0)"
                for name in _UNKNOWNS
            },
            **{
                f"{name}_norm": f"sum({name}_gap * {name}_gap / degree)"
                for name in _UNKNOWNS
            },
            **{
                f"{name}_energy": f"sum({name}_response * {name}_gap / degree)"
                for name in _UNKNOWNS
            },
        ).first()
        if (
            stats.walk_worst < 1
            and stats.value_worst * stats.longest_walk
            <= tolerance * (1 - stats.walk_worst)
        ):
            return state_df.selectExpr("src AS node", "value")
        for name in _UNKNOWNS:
            norm, (prev_norm, prev_alpha) = stats[f"{name}_norm"], prev_scalars[name]
            beta = norm / prev_norm if prev_alpha else 0.0
            curvature = stats[f"{name}_energy"] - (
                beta * norm / prev_alpha if beta else 0.0
            )
            alpha = norm / curvature if curvature > 0 else 0.0
            state_df, prev_scalars[name] = _apply_cg_step(
                state_df, name, beta, alpha
            ), (norm, alpha)


def _apply_laplacian(
    state_df: DataFrame, core_arcs_df: DataFrame, relay_arcs_df: DataFrame
) -> DataFrame:
    """Apply the Laplacian to each preconditioned residual (``*_gap / degree``), storing it in ``*_response``."""
    residuals_df = state_df.selectExpr(
        "src AS dst", *(f"{name}_gap / degree AS {name}" for name in _UNKNOWNS)
    )
    direct_df = shuffled_join(core_arcs_df, residuals_df, ["dst"]).select(
        "src", "weight", *_UNKNOWNS
    )
    format_relay_expr = "(sum(weight * {0}) OVER (PARTITION BY src) - weight * {0}) / degree AS {0}".format
    relayed_df = shuffled_join(relay_arcs_df, residuals_df, ["dst"]).selectExpr(
        "dst", "weight", *map(format_relay_expr, _UNKNOWNS)
    )
    sum_exprs = {f"{name}_received": f"sum(weight * {name})" for name in _UNKNOWNS}
    received_df = aggregate(
        union_all([direct_df, relayed_df.withColumnRenamed("dst", "src")]),
        ["src"],
        **sum_exprs,
    )
    laplacian_exprs = {
        f"{name}_response": f"{name}_gap - coalesce({name}_received, 0)"
        for name in _UNKNOWNS
    }
    return with_columns(
        state_df.join(received_df.hint("merge"), "src", "left"), **laplacian_exprs
    ).drop(*sum_exprs)


def _apply_cg_step(
    state_df: DataFrame, name: str, beta: float, alpha: float
) -> DataFrame:
    direction = f"{name}_heading"
    matvec = f"{name}_effect"
    residual = f"{name}_gap"
    direction_updates = {
        direction: f"{residual} / degree + {beta}D * {direction}",
        matvec: f"{name}_response + {beta}D * {matvec}",
    }
    solution_updates = {
        name: f"{name} + {alpha}D * {direction}",
        residual: f"{residual} - {alpha}D * {matvec}",
    }
    return with_columns(with_columns(state_df, **direction_updates), **solution_updates)
