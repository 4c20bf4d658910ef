"""Deterministic k-means whose result does not depend on how the input is partitioned.

Centres are initialized with k-means++, using hashes of the ids in place of random numbers. Coordinates are integers,
so their sums are order-independent. Each iteration is a single partial aggregation over all rows, shared by several
independent runs; only centres are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    from_json,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

Centres = list[list[float]]

# A run has converged once at most this fraction of rows changes cluster in an iteration.
_CONVERGENCE_TOLERANCE = 0.005


def _array_literal(values: list, depth: int) -> Column:
    return from_json(lit(json.dumps(values)), "array<" * depth + "double" + ">" * depth)


def _nearest_centre(centres: Column) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to the nearest centre and its ``cluster`` index."""

    def compute_distance(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with("point", centre, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.alias("cluster"))

    return array_min(transform(centres, compute_distance))


def assign_cluster(centres: Centres) -> Column:
    """Return the index of the centre nearest to the ``point`` column."""
    return _nearest_centre(_array_literal(centres, 2)).cluster


def _init_k_means_plus_plus(
    points: DataFrame, k: int, n_init: int, seed: int
) -> list[Centres]:
    """Sample each centre with probability proportional to its squared distance from the nearest earlier centre."""
    run_centres: list[Centres] = [[] for _ in range(n_init)]
    for step in range(k):
        df = points.select(
            "id",
            "point",
            posexplode(_array_literal(run_centres, 3)).alias("start", "centres"),
        )
        weight = coalesce(_nearest_centre(F.col("centres")).distance, lit(1.0))
        uniform = (
            shiftrightunsigned(xxhash64("id", "start", lit(step), lit(seed)), 11) + 1
        ) / 2**53
        # Weighted sampling: an exponential variate is the minimum with probability proportional to its rate.
        sampled = (
            df.filter(weight > 0)
            .groupBy("start")
            .agg(F.min(struct(-log(uniform) / weight, "point")).point)
        )
        for run, point in sampled.collect():
            run_centres[run].append(point)
    return run_centres


def k_means(
    points: DataFrame, k: int, dimensions: int, n_init: int = 4, seed: int = 0
) -> Centres:
    """Return the centres of ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    ``points`` must be non-empty, with columns ``id`` and ``point`` (an array of integers). Of the ``n_init`` runs,
    the one with the lowest inertia (sum of squared distances) is returned.
    """
    active = {
        run: (centres, centres)
        for run, centres in enumerate(_init_k_means_plus_plus(points, k, n_init, seed))
    }
    results, is_first_pass = [], True
    while active:
        run_ids = list(active)
        df = points.select(
            "point",
            posexplode(_array_literal(list(active.values()), 4)).alias("start", "pair"),
        )
        prev_cluster, new_cluster = (
            _nearest_centre(F.col("pair")[i]).cluster for i in range(2)
        )
        sums = [F.sum(F.col("point")[axis]) for axis in range(dimensions)]
        transitions_by_run = defaultdict(list)
        for position, *transition in (
            df.groupBy("start", prev_cluster, new_cluster)
            .agg(F.count("*"), *sums)
            .collect()
        ):
            transitions_by_run[run_ids[position]].append(transition)
        for run, transitions in transitions_by_run.items():
            prev_centres, centres = active.pop(run)
            totals = [
                [sum(col) for col in zip(*(t[2:] for t in transitions if t[1] == n))]
                for n in range(len(centres))
            ]
            n_reassigned = sum(
                count for source, target, count, *_ in transitions if source != target
            )
            if not all(totals):
                # Fall back to the previous centres, which had no empty cluster. Used only if every run ends this way.
                results.append((True, 0.0, prev_centres))
            elif not is_first_pass and n_reassigned <= _CONVERGENCE_TOLERANCE * sum(
                total[0] for total in totals
            ):
                # Score by inertia, omitting a constant term shared by all runs.
                results.append(
                    (
                        False,
                        -sum(
                            s * s / count
                            for count, *coord_sums in totals
                            for s in coord_sums
                        ),
                        prev_centres,
                    )
                )
            else:
                active[run] = centres, [
                    [s / count for s in coord_sums] for count, *coord_sums in totals
                ]
        is_first_pass = False
    return min(results)[2]
