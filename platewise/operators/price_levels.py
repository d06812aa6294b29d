"""Estimate each venue's purchase price level, controlling for its ingredient mix.

The model is ln(price) = venue effect + ingredient effect, fitted by least squares. Venues and
ingredients are the nodes of a graph. A venue's quotes for an ingredient form an edge with a
``weight`` and a target difference (``gap``) between the levels of its endpoints.

An iterative solver alone would need one iteration per venue along a path. Low-degree nodes are therefore
eliminated exactly first, using the star-mesh transform, which shrinks path and ladder graphs by a
constant fraction per round and fully eliminates small markets. The remaining system is solved with the
conjugate gradient method, collecting five scalars to the driver per iteration, and the eliminated nodes
are then recovered by back-substitution.
"""

from pyspark.sql import DataFrame

from platewise.functions.columns import double, aliased_columns
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.components import with_component
from platewise.scaling.joins import skew_safe_join

_VENUE_NODE_SQL = "concat('venue ', venue_id)"
# Maximum degree of a node eligible for elimination. At most 28 edges between its neighbours replace its own.
_THIN_ARCS = 8
_ITERATION_AGGREGATES = {
    "imbalance": "max(abs(residual / diagonal))",
    "residual_norm": "sum(residual * residual / diagonal)",
    "image_norm": "sum(image * image / diagonal)",
    "overlap": "sum(residual * image / diagonal)",
    "curvature": "sum(direction * image)",
}


def venue_price_levels(quotes: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Return each venue's ``price_level``, where 1.1 means 10% above its market's geometric mean.

    A market is a set of venues connected through shared ingredients; levels are comparable only within one.
    The fit converges once no scaled residual exceeds ``tolerance``. If rounding error prevents
    convergence, a ``RuntimeError`` reports the best residual reached.
    """
    with Steps(quotes.sparkSession) as steps:
        quote_stats = quotes.groupBy("venue_id", "ingredient").agg(
            *aliased_columns(n="count(*)", gap="avg(ln(price_per_g))")
        )
        quote_stats = steps.store(quote_stats)
        ingredient_stats = quote_stats.groupBy("ingredient").agg(
            *aliased_columns(
                n_venues="count(*)",
                first_venue="min(venue_id)",
                usual="sum(n * gap) / sum(n)",
            )
        )
        # An ingredient listed by only one venue carries no information about that venue's effect.
        shared = steps.store(
            skew_safe_join(quote_stats, ingredient_stats, ["ingredient"]).where(
                "n_venues > 1"
            )
        )
        edges = shared.selectExpr(
            _VENUE_NODE_SQL, "concat('name ', ingredient)", "double(n)", "gap - usual"
        )

        venues = quote_stats.groupBy("venue_id").agg(
            *aliased_columns(n_quotes="sum(n)")
        )
        venues = with_component(
            venues,
            "venue_id",
            shared.selectExpr("venue_id", "first_venue"),
            "market_id",
        )
        fitted = skew_safe_join(
            venues,
            _solve_levels(_symmetrize_edges(edges), tolerance, steps),
            {_VENUE_NODE_SQL: "node"},
        )
        fitted = fitted.fillna({"level": 0.0})
        market_means = fitted.groupBy("market_id").agg(
            *aliased_columns(centre="avg(level)")
        )
        columns = (
            "venue_id",
            "n_quotes",
            "market_id",
            "exp(level - centre) AS price_level",
        )
        return stored_copy(
            skew_safe_join(fitted, market_means, ["market_id"]).selectExpr(*columns)
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "stack(2, a, b, weight, gap, b, a, weight, -gap) AS (node, other, weight, gap)"
    )
    return edges.toDF("a", "b", "weight", "gap").selectExpr(both_directions)


def _solve_levels(edges: DataFrame, tolerance: float, steps: Steps) -> DataFrame:
    """Solve for each node's ``level``. The last node of a fully eliminated market has no row and is treated as 0."""
    edges, eliminated = steps.store(edges), []
    # O(log n) rounds suffice for graphs that shrink geometrically. Wide banded ones shrink only at the ends, so CG is faster.
    for seed in range(4 * edges.count().bit_length()):
        if (
            low_degree_nodes := steps.store(_select_low_degree_nodes(edges, seed))
        ).isEmpty():
            break
        eliminated.append(low_degree_nodes)
        edges = steps.store(_eliminate_nodes(edges, low_degree_nodes), replacing=edges)
    levels = steps.store(_solve_conjugate_gradient(edges, tolerance, steps))
    for low_degree_nodes in reversed(eliminated):
        neighbour_levels = skew_safe_join(
            low_degree_nodes.selectExpr("node", "inline(arcs)"),
            levels,
            {"other": "node"},
        ).groupBy("node")
        recovered = neighbour_levels.agg(
            *aliased_columns(
                level="sum(weight * (coalesce(level, 0) + gap)) / sum(weight)"
            )
        )
        levels = steps.store(levels.union(recovered), replacing=levels)
    return levels


def _select_low_degree_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree nodes with their ``arcs``. Lowest degree wins; a seeded hash breaks ties."""
    candidates = edges.groupBy("node").agg(
        *aliased_columns(
            turn=f"struct(count(*) AS n, xxhash64({seed}, node) AS lot, node)"
        )
    )
    candidates = candidates.where(f"turn.n <= {_THIN_ARCS}")
    incident_edges = skew_safe_join(
        skew_safe_join(edges, candidates, ["node"], "inner"),
        candidates.toDF("node", "other_turn"),
        {"other": "node"},
    )
    nodes = incident_edges.groupBy("node").agg(
        *aliased_columns(
            arcs="sort_array(collect_list(struct(other, weight, gap)))",
            n_before="count_if(other_turn < turn)",
        )
    )
    return nodes.where("n_before = 0").drop("n_before")


def _eliminate_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Apply the star-mesh transform, replacing each of ``nodes`` with direct edges between its neighbours."""
    remaining_edges = skew_safe_join(
        skew_safe_join(edges, nodes, ["node"], "anti"), nodes, {"other": "node"}, "anti"
    )
    fill_edges = (
        nodes.selectExpr(
            "arcs", "aggregate(arcs, 0D, (total, arc) -> total + arc.weight) AS total"
        )
        .selectExpr("*", "posexplode(arcs) AS (n_before, second)")
        .selectExpr("total", "second", "explode(slice(arcs, 1, n_before)) AS first")
        .selectExpr(
            "first.other",
            "second.other",
            "first.weight * second.weight / total",
            "second.gap - first.gap",
        )
    )
    parallel_edges = remaining_edges.union(_symmetrize_edges(fill_edges)).groupBy(
        "node", "other"
    )
    return parallel_edges.agg(
        *aliased_columns(weight="sum(weight)", gap="sum(weight * gap) / sum(weight)")
    )


def _solve_conjugate_gradient(
    edges: DataFrame, tolerance: float, steps: Steps
) -> DataFrame:
    """Solve the graph's Laplacian system using conjugate gradient with a Jacobi (diagonal) preconditioner."""
    initial_columns = aliased_columns(
        diagonal="sum(weight)",
        residual="sum(weight * gap)",
        level="0D",
        direction="0D",
        image="0D",
    )
    state = steps.store(edges.groupBy("node").agg(*initial_columns))
    alpha = 0.0
    beta = 0.0
    best_residual = float("inf")
    # In exact arithmetic, one iteration per node would always suffice.
    for _ in range(4 * state.count() + 1):
        residual = f"(residual - {double(alpha)} * image)"
        updated = state.selectExpr(
            "node",
            "diagonal",
            f"{residual} AS residual",
            f"level + {double(alpha)} * direction AS level",
            f"{residual} / diagonal + {double(beta)} * direction AS direction",
        )
        neighbour_directions = skew_safe_join(
            edges, updated.select("node", "direction"), {"other": "node"}
        ).groupBy("node")
        with_neighbour_sums = updated.join(
            neighbour_directions.agg(*aliased_columns(pull="sum(weight * direction)")),
            "node",
        )
        state = steps.store(
            with_neighbour_sums.selectExpr(
                *updated.columns, "diagonal * direction - pull AS image"
            ),
            replacing=state,
        )

        stats = state.select(*aliased_columns(**_ITERATION_AGGREGATES)).first()
        best_residual = min(best_residual, stats["imbalance"] or 0)
        if best_residual <= tolerance:
            return state.select("node", "level")
        if not (stats["curvature"] or 0) > 0:
            break
        alpha = stats["residual_norm"] / stats["curvature"]
        # Derive the next residual norm from these sums to avoid a second aggregation per iteration.
        next_norm = (
            stats["residual_norm"]
            - 2 * alpha * stats["overlap"]
            + alpha**2 * stats["image_norm"]
        )
        beta = max(next_norm, 0) / stats["residual_norm"]
    raise RuntimeError(
        f"The price levels came within {best_residual:.1e} of balance, but not within {tolerance:.1e}."
    )
