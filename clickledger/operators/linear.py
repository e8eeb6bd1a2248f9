"""Iterative solver for ``x = b + W x``, with the sparse matrix ``W`` stored as an edge table.

Each multiplication by ``W`` is a join and an aggregation. Fixed-point iteration converges slowly
when the spectral radius of ``W`` is close to 1, so every few steps the iterates are replaced by
the linear combination that minimizes the residual (reduced rank extrapolation). Only a small Gram
matrix is collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.keyed import with_shuffle_hint, union_by_name
from clickledger.operators.skew import HotKeys
from clickledger.session import materialize, release, materialize_and_release

STEPS_PER_PASS = 8
MAX_PASSES = 2000

# Accept an extrapolation only if its residual is below this fraction of the last iterate's.
# Weaker extrapolations can undo the progress of a pass, which fixed-point iteration never does.
REQUIRED_GAIN = 0.5


def solve(constants: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Solve for the ``value`` of each ``node``: its constant plus its weighted incoming values.

    ``constants`` has one ``node, constant`` row per node. An edge ``src, dst, weight`` adds
    ``weight`` times the value of ``src`` to ``dst``. Constants and weights must be non-negative,
    and the weight matrix must have a spectral radius below 1. ``tolerance`` bounds each node's
    estimated relative error, so small values are as accurate as large ones, and nodes with no
    inflow are exactly 0.
    """
    state = constants.select(
        "node", F.lit(0.0).alias("value"), F.col("constant").alias("r0")
    )
    (inflow,) = constants.agg(F.sum("constant")).first()
    if not inflow:
        return state.drop("r0")
    # Self-loops with no weight preserve each node's value and earlier residuals across the joins.
    self_loops = constants.select(
        F.col("node"), F.col("node").alias("dst"), F.lit(True).alias("loop")
    )
    edges_with_loops = materialize(
        union_by_name(
            edges.select(F.col("src").alias("node"), "dst", "weight"), self_loops
        )
    )
    hubs = HotKeys.of(edges_with_loops, "node")
    iterates = state
    for _ in range(MAX_PASSES):
        for step in range(STEPS_PER_PASS):
            state = _propagate(state, edges_with_loops, hubs, step)
        iterates = materialize_and_release(iterates, state)
        state = _extrapolate(iterates)
        if _estimated_error(state, inflow) <= tolerance:
            release(edges_with_loops)
            return state.select("node", (F.col("value") + F.col("r0")).alias("value"))
    raise RuntimeError(f"no solution within {tolerance} after {MAX_PASSES} passes")


def _propagate(
    state: DataFrame, edges: DataFrame, hubs: HotKeys, step: int
) -> DataFrame:
    """Add a column for the next iterate's residual: ``W`` times the previous residual."""
    state_cols = [name for name in state.columns if name != "node"]
    return (
        hubs.join(edges, with_shuffle_hint(state))
        .groupBy(F.col("dst").alias("node"))
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE loop) AS {name}")
                for name in state_cols
            ),
            F.expr(f"coalesce(sum(weight * r{step}), 0) AS r{step + 1}"),
        )
    )


def _extrapolate(state: DataFrame) -> DataFrame:
    """Replace the iterates of a pass with the linear combination that minimizes the residual."""
    residuals = [F.col(f"r{step}") for step in range(STEPS_PER_PASS + 1)]
    weights = _optimal_weights(_inner_products(state, len(residuals)))
    # Iterate k is the initial value plus the first k residuals.
    value = F.col("value") + sum(
        r * float(weights[k + 1 :].sum()) for k, r in enumerate(residuals)
    )
    residual = sum(r * float(weight) for r, weight in zip(residuals, weights))
    return state.select("node", value.alias("value"), residual.alias("r0"))


def _inner_products(state: DataFrame, num_residuals: int) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(num_residuals), 2))
    sums = state.selectExpr(*(f"sum(r{i} * r{j})" for i, j in pairs)).first()
    gram = np.zeros((num_residuals, num_residuals))
    for (i, j), product in zip(pairs, sums):
        gram[i, j] = gram[j, i] = product
    return gram


def _optimal_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram))
    last_iterate = np.eye(len(norms))[-1]
    if not norms.all():
        return last_iterate
    cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    return (
        weights
        if weights @ gram @ weights < (REQUIRED_GAIN * norms[-1]) ** 2
        else last_iterate
    )


def _estimated_error(state: DataFrame, inflow: float) -> float:
    """Return the maximum relative residual, scaled by the graph's amplification of its inflow."""
    relative_residual = F.try_divide(F.abs("r0"), F.abs("value") + F.abs("r0"))
    max_residual, total_value = state.agg(
        F.max(relative_residual), F.sum("value")
    ).first()
    return max_residual * max(1.0, total_value / inflow)
