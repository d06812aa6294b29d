"""K-means clustering of dishes by selling price, cost and carbon footprint.

Each iteration of Lloyd's algorithm scans all dishes, so good initialization matters. The initial
centroids come from the best of several k-means runs on a coarse, fixed-size grid weighted by dish count.
They then typically converge in two or three iterations.
"""

import numpy as np
from pyspark.sql import DataFrame

from platewise.functions.columns import double, aliased_columns
from platewise.models.fit import FitResult, log_scale, steady
from platewise.scaling.checkpoints import checkpoint_if_needed
from platewise.schema import DISH_KEY

_FEATURE_COLUMNS = ["selling_price", "total_cost", "co2e_kg"]
_SCALED_COLUMNS = ["price_score", "cost_score", "co2e_score"]

# The grid spans +/-6 standard deviations in steps of 0.25, giving at most 49 ** 3 cells.
_GRID_REACH, _GRID_STEPS = 6, 4


def dish_segments(
    analysis: DataFrame,
    n_segments: int = 6,
    min_stable_fraction: float = 0.99,
    max_iter: int = 100,
) -> FitResult:
    """Assign a 1-based ``segment`` to every dish whose price, cost and footprint are all positive.

    The three features are log-transformed and standardized. Clustering converges once ``min_stable_fraction``
    of the dishes are nearest to their own segment's mean; ``RuntimeError`` is raised if that takes more than
    ``max_iter`` iterations. The report contains each segment's size and centroid.
    """
    all_positive = " AND ".join(f"{name} > 0" for name in _FEATURE_COLUMNS)
    points = _standardize_features(
        checkpoint_if_needed(
            analysis.where(all_positive).selectExpr(*DISH_KEY, *_FEATURE_COLUMNS)
        )
    )
    centroids = _refine_centroids(
        points,
        _init_centroids(points, n_segments),
        n_segments,
        min_stable_fraction,
        max_iter,
    )

    assignments = points.selectExpr("*", f"{_nearest_centroid(centroids)} AS segment")
    centroid_aggs = {
        **{column: f"avg({column})" for column in _SCALED_COLUMNS},
        **{name: f"expm1(avg(log1p({name})))" for name in _FEATURE_COLUMNS},
    }
    return FitResult(
        assignments.drop(*_SCALED_COLUMNS),
        assignments.groupBy("segment").agg(
            *aliased_columns(n_dishes="count(*)", **centroid_aggs)
        ),
    )


def _standardize_features(dishes: DataFrame) -> DataFrame:
    log_exprs = [log_scale(name) for name in _FEATURE_COLUMNS]
    moments = dishes.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0D))"
            for x in log_exprs
        )
    )
    z_scores = [
        f"({x} - {double(steady(mean))}) / {double(steady(stddev))}" if stddev else "0D"
        for x, (mean, stddev) in zip(log_exprs, moments.first())
    ]
    return dishes.selectExpr(
        "*",
        *(
            f"{z_score} AS {column}"
            for z_score, column in zip(z_scores, _SCALED_COLUMNS)
        ),
    )


def _squared_distances(centroids: list[tuple]) -> str:
    """Return SQL for the array of squared distances from a point to each centroid."""
    squared_diffs = [
        [
            f"pow({column} - {double(value)}, 2)"
            for column, value in zip(_SCALED_COLUMNS, centroid)
        ]
        for centroid in centroids
    ]
    return f"array({', '.join(map(' + '.join, squared_diffs))})"


def _nearest_centroid(centroids: list[tuple]) -> str:
    return f"array_position({_squared_distances(centroids)}, array_min({_squared_distances(centroids)}))"


def _init_centroids(points: DataFrame, n_segments: int, n_init: int = 8) -> list[tuple]:
    """Return the best centroids from ``n_init`` k-means++ runs on the grid cells, weighted by dish count."""
    cell_exprs = {
        column: f"rint(greatest(least({column}, {_GRID_REACH}), -{_GRID_REACH}) * {_GRID_STEPS}) / {_GRID_STEPS}"
        for column in _SCALED_COLUMNS
    }
    cell_counts = sorted(
        points.groupBy(*aliased_columns(**cell_exprs)).count().collect()
    )
    grid = np.array(cell_counts or [(0, 0, 0, 1)], dtype=float)
    cells, weights = grid[:, :-1], grid[:, -1]

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centroids = rng.choice(cells, 1, p=weights / weights.sum())
        while len(centroids) < min(n_segments, len(cells)):
            sampling_weights = weights * compute_sq_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(40):
            membership = (
                compute_sq_distances(centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            ) * weights
            membership = membership[membership.any(axis=1)]
            centroids = membership @ cells / membership.sum(axis=1, keepdims=True)
        return centroids

    best_centroids = min(
        map(run_kmeans, range(n_init)),
        key=lambda centroids: weights @ compute_sq_distances(centroids).min(axis=1),
    )
    return sorted(tuple(map(steady, centroid)) for centroid in best_centroids)


def _refine_centroids(
    points: DataFrame,
    centroids: list[tuple],
    n_segments: int,
    min_stable_fraction: float,
    max_iter: int,
) -> list[tuple]:
    """Run Lloyd's algorithm on all points, reinitializing any empty segment from the farthest point."""
    for _ in range(max_iter):
        segment_rows = sorted(
            points.groupBy(*aliased_columns(segment=_nearest_centroid(centroids)))
            .avg(*_SCALED_COLUMNS)
            .collect()
        )
        if not segment_rows:
            return centroids
        means = [tuple(map(steady, row[1:])) for row in segment_rows]
        if len(means) < n_segments:
            farthest_point = _find_farthest_point(points, centroids)
            if farthest_point is not None:
                centroids = [*means, farthest_point]
                continue
        active_centroids = [centroids[row["segment"] - 1] for row in segment_rows]
        stable_fraction = points.selectExpr(
            f"avg(int({_nearest_centroid(active_centroids)} = {_nearest_centroid(means)}))"
        ).first()[0]
        if stable_fraction >= min_stable_fraction:
            return active_centroids
        centroids = means
    raise RuntimeError(f"The segments did not settle within {max_iter} passes.")


def _find_farthest_point(points: DataFrame, centroids: list[tuple]) -> tuple | None:
    """Return the point farthest from its centroid, to seed an empty segment.

    Only segments with more than one distinct point are considered. Return None if there are none.
    """
    point_expr = f"struct({', '.join(_SCALED_COLUMNS)})"
    segments = points.groupBy(
        *aliased_columns(segment=_nearest_centroid(centroids))
    ).agg(
        *aliased_columns(
            mixed=f"min({point_expr}) <> max({point_expr})",
            farthest=f"max(struct(array_min({_squared_distances(centroids)}), {point_expr} AS point))",
        )
    )
    farthest_point = (
        segments.where("mixed").selectExpr("max(farthest).point").first()[0]
    )
    return None if farthest_point is None else tuple(farthest_point)
