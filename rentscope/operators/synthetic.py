"""Penalized synthetic control (Abadie and L'Hour, 2021) for many treated entities at once.

Each treated entity gets the non-negative donor weights, summing to 1, that minimize

    |path - synthetic path|^2 + penalty * sum(weight * |path - donor's path|^2).

The penalty makes the solution unique and favours donors that individually resemble the entity. It
also reduces donor selection to a search: the donor that would improve the fit most is the one
nearest to the query point ``path + (path - synthetic path) / penalty``, stored as ``probe``.
Alternating a nearest neighbour join with a small per-entity solve therefore reaches the global
optimum without a cross join of entities and donors.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentscope.functions.numeric import nan_to_null
from rentscope.operators.neighbours import NeighbourSearch
from rentscope.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Donors fetched per entity in each search, and the multiplier on the required search radius.
# Both affect the number of searches, not the result.
DONORS_PER_SEARCH = 48
SEARCH_MARGIN = 1.1

_TOLERANCE = 1e-9

_SOLVER_STATE_SCHEMA = pa.schema(
    {
        "entity": pa.int64(),
        "path": pa.list_(pa.float64()),
        "probe": pa.list_(pa.float64()),
        "donors": pa.list_(pa.int64()),
        "locations": pa.list_(pa.float64()),
        "weights": pa.list_(pa.float64()),
        "loss": pa.float64(),
        "radius": pa.float64(),
        "settled": pa.bool_(),
    }
)


def solve_donor_weights(
    offsets: np.ndarray, penalty: float, steps_per_donor: int = 10
) -> np.ndarray:
    """Find optimal weights for donors at ``offsets`` from a path, using an active-set method.

    Raises ``ArithmeticError`` if it does not converge within ``steps_per_donor`` steps per donor.
    """
    sq_distances = (offsets**2).sum(axis=1)
    weights = np.zeros(len(offsets))
    weights[sq_distances.argmin()] = 1.0
    if sq_distances.min() == 0:
        return weights
    # A small ridge term keeps the system non-singular when donors are affinely dependent.
    gram = (
        offsets @ offsets.T + _TOLERANCE * np.diag(sq_distances)
    ) / sq_distances.min()
    cost = penalty * sq_distances / sq_distances.min() / 2
    for _ in range(steps_per_donor * len(weights) + 1):
        gradient = gram @ weights + cost
        if (
            weights[gradient.argmin()] > 0
            or gradient.min() >= gradient @ weights - _TOLERANCE
        ):
            return weights
        active = np.union1d(np.flatnonzero(weights), [gradient.argmin()])
        while True:
            kkt_matrix = np.pad(
                gram[np.ix_(active, active)], (0, 1), constant_values=1.0
            )
            kkt_matrix[-1, -1] = 0.0
            target = np.linalg.solve(kkt_matrix, np.append(-cost[active], 1.0))[:-1]
            if target.min() >= 0:
                weights[active] = target
                break
            infeasible = np.flatnonzero(target < 0)
            step_sizes = weights[active[infeasible]] / (
                weights[active[infeasible]] - target[infeasible]
            )
            weights[active] += step_sizes.min() * (target - weights[active])
            weights[active[infeasible[step_sizes.argmin()]]] = 0.0
            active = np.delete(active, infeasible[step_sizes.argmin()])
    raise ArithmeticError(
        f"a blend still improves after {steps_per_donor} steps per donor"
    )


def _update_solver_state(state: dict, penalty: float) -> dict:
    """Refit an entity's weights on its current and new donors, and update its query point."""
    path = np.array(state["path"], dtype=float)
    is_observed = ~np.isnan(path)
    donors, first_indices = np.unique(state["donors"], return_index=True)
    donor_paths = np.reshape(state["locations"], (-1, len(path)))[first_indices]
    weights = solve_donor_weights((donor_paths - path)[:, is_observed], penalty)
    is_active = weights > 0
    donors = donors[is_active]
    donor_paths = donor_paths[is_active]
    weights = weights[is_active]
    residual = path - weights @ donor_paths
    weighted_sq_distance = weights @ ((donor_paths - path)[:, is_observed] ** 2).sum(
        axis=1
    )
    loss = (
        residual[is_observed] @ residual[is_observed] + penalty * weighted_sq_distance
    )
    query_point = path + residual / penalty
    # Only a donor closer to the query point than the active donors can reduce the loss. None
    # remain if the previous search already covered that entire radius.
    required_radius = np.linalg.norm(
        (donor_paths - query_point)[:, is_observed], axis=1
    ).max()
    query_shift = query_point - np.array(state["probe"], dtype=float)
    is_covered = (
        np.linalg.norm(query_shift[is_observed]) + required_radius <= state["radius"]
    )
    return {
        **state,
        "probe": query_point,
        "donors": donors,
        "locations": donor_paths.ravel(),
        "weights": weights,
        "loss": loss,
        "radius": SEARCH_MARGIN * required_radius,
        "settled": bool(is_covered or loss >= state["loss"] * (1 - _TOLERANCE)),
    }


def _update_solver_batches(
    batches: Iterator[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        updated_states = [
            _update_solver_state(state, penalty) for state in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(updated_states, _SOLVER_STATE_SCHEMA)


def _add_nearest_donors(
    state_df: DataFrame, search: NeighbourSearch, path_cols: Sequence[str]
) -> DataFrame:
    """Append the donors nearest to each query point and cap ``radius`` at the distance searched."""
    coordinates = (
        nan_to_null(F.get("probe", index)).alias(name)
        for index, name in enumerate(path_cols)
    )
    neighbours_df = (
        search.nearest(
            state_df.select("entity", "radius", *coordinates), "entity", within="radius"
        )
        .groupBy("entity")
        .agg(
            F.expr("collect_list(struct(donor, location)) AS found"),
            F.expr(f"IF(count(*) = {search.k}, max(distance), NULL) AS cut_off"),
        )
    )
    updated_cols = {
        "donors": F.concat("donors", "found.donor"),
        "locations": F.concat("locations", F.flatten("found.location")),
        "radius": F.least("radius", "cut_off"),
    }
    return (
        state_df.join(neighbours_df, "entity")
        .withColumns(updated_cols)
        .drop("found", "cut_off")
    )


def donor_weights(
    treated_df: DataFrame,
    donors_df: DataFrame,
    entity_col: str,
    path_cols: Sequence[str],
    penalty: float,
    donors_per_search: int = DONORS_PER_SEARCH,
    max_searches: int = 100,
) -> DataFrame:
    """Return one row per treated entity and selected ``donor``, with the donor's ``weight``.

    Both inputs need the integer ID ``entity_col`` and the ``path_cols``. A treated entity is fitted
    on its observed values and needs at least one; donors must have no missing values. Raises
    ``ArithmeticError`` if any entity has not converged after ``max_searches`` searches.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    search = NeighbourSearch(
        donors_df.withColumnRenamed(entity_col, "donor"),
        "donor",
        path_cols,
        donors_per_search,
    )
    initial_state_df = treated_df.select(
        F.col(entity_col).cast("long").alias("entity"),
        F.array(*path_cols).alias("path"),
        F.array(*path_cols).alias("probe"),
        F.array().cast("array<long>").alias("donors"),
        F.array().cast("array<double>").alias("locations"),
        F.lit(math.inf).alias("loss"),
        F.lit(math.inf).alias("radius"),
    )
    pending_df = materialize(initial_state_df)
    converged_dfs = []
    for _ in range(max_searches):
        updated_df = _add_nearest_donors(pending_df, search, path_cols).mapInArrow(
            partial(_update_solver_batches, penalty=penalty),
            from_arrow_schema(_SOLVER_STATE_SCHEMA),
        )
        state_df = materialize(updated_df)
        converged_dfs.append(state_df.where("settled"))
        pending_df = state_df.where("NOT settled").drop("weights", "settled")
        if pending_df.isEmpty():
            donor_weights = F.inline(F.arrays_zip("donors", "weights"))
            weights_df = reduce(DataFrame.union, converged_dfs).select(
                "entity", donor_weights
            )
            return weights_df.toDF(entity_col, "donor", "weight")
    raise ArithmeticError(f"some blends still improve after {max_searches} searches")
