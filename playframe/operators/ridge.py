"""Distributed ridge regression. Coefficients are stored in a DataFrame, so there can be any number of unknowns."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    monotonically_increasing_id,
    size,
    stack,
    struct,
)

from playframe.functions.numbers import horizontal_sum
from playframe.operators.columns import alias_columns
from playframe.operators.skew import repeated_join
from playframe.storage.parquet import materialize, materialize_measured

# A search direction with this many unknowns takes about 100 MB as a broadcast table.
_MAX_BROADCAST_UNKNOWNS = 2_000_000
_TERMS_PER_TASK = 1_000_000

# Maps the solver state to each term's contribution (`image`, keyed by `_unknown`) to the product of
# the normal matrix and the search direction.
_ContributionsFn = Callable[[DataFrame], DataFrame]


def solve_ridge(
    terms: DataFrame,
    observation: Sequence[str],
    unknown: Sequence[str],
    penalty: float,
    tolerance: float,
    max_iterations: int = 5_000,
) -> DataFrame:
    """Return the `coefficient` and total `weight` of each unknown, using preconditioned conjugate gradients.

    `terms` is a sparse design matrix with one row per observation and unknown, identified by the given key
    columns. Each row holds the unknown's `factor` and the observation's `weight` and `target`. An observation
    has few terms; an unknown may have any number. The coefficients minimise

        sum of weight * (target - sum of factor * coefficient)^2 + penalty * sum of coefficient^2

    Every eigenvalue of the normal matrix is at least `penalty`, so the residual norm divided by `penalty`
    bounds the error. The solver stops once this bound guarantees that every coefficient is within `tolerance`.
    """
    weighted_factor = col("weight") * col("factor")
    direction = col("direction")
    initial_aggs = alias_columns(
        weight=F.sum("weight"),
        diagonal=F.sum(weighted_factor * col("factor")) + penalty,
        residual=F.sum(weighted_factor * col("target")),
    )
    indexed_df = (
        terms.groupBy(*unknown)
        .agg(*initial_aggs)
        .withColumn("_unknown", monotonically_increasing_id())
    )
    state, metrics = materialize_measured(indexed_df, unknowns=count("*"))
    state = state.withColumns(
        {"coefficient": lit(0.0), "direction": col("residual") / col("diagonal")}
    )

    design = terms.select(*dict.fromkeys([*observation, *unknown]), "weight", "factor")
    if 0 < metrics["unknowns"] <= _MAX_BROADCAST_UNKNOWNS:
        matvec_context = nullcontext(
            _broadcast_contributions(design, observation, unknown, state)
        )
    else:
        matvec_context = _shuffle_contributions(design, observation, unknown)
    with matvec_context as compute_contributions:
        for _ in range(max_iterations):
            matvec_df = (
                compute_contributions(state)
                .groupBy("_unknown")
                .agg(F.sum("image").alias("image"))
            )
            regularised_df = state.join(matvec_df, "_unknown").withColumn(
                "image", col("image") + penalty * direction
            )
            state, residual_norm = _conjugate_gradient_step(
                *materialize_measured(regularised_df, **_inner_products())
            )
            if residual_norm <= tolerance * penalty:
                return state.select(*unknown, "weight", "coefficient")
    raise RuntimeError(
        f"The regression did not converge in {max_iterations} iterations"
    )


def _broadcast_contributions(
    design: DataFrame,
    observation: Sequence[str],
    unknown: Sequence[str],
    unknown_ids_df: DataFrame,
) -> _ContributionsFn:
    """Build a contributions function that broadcasts the search direction, for a small number of unknowns.

    Observations are materialized once in wide format, with their terms as columns. Each prediction is then a
    row-wise sum, so an iteration does not sort, buffer or shuffle the terms.
    """
    packed_df = (
        design.join(
            broadcast(unknown_ids_df.select(*unknown, "_unknown")), list(unknown)
        )
        .repartition(math.ceil(design.count() / _TERMS_PER_TASK), *observation)
        .groupBy(*observation)
        .agg(
            *alias_columns(
                weight=F.max("weight"),
                unknowns=collect_list(struct("_unknown", "factor")),
            )
        )
    )
    packed_df, metrics = materialize_measured(
        packed_df.drop(*observation), width=F.max(size("unknowns"))
    )
    term_indices = range(metrics["width"])
    terms = [get("unknowns", i) for i in term_indices]
    wide_df = materialize(
        packed_df.select(
            "weight",
            *(terms[i]["_unknown"].alias(f"unknown{i}") for i in term_indices),
            *(terms[i]["factor"].alias(f"factor{i}") for i in term_indices),
        )
    )
    prediction = horizontal_sum(
        *(col(f"factor{i}") * col(f"direction{i}") for i in term_indices)
    )
    stack_args = [
        expr
        for i in term_indices
        for expr in (col(f"unknown{i}"), col(f"factor{i}") * col("pull"))
    ]

    def compute_contributions(state: DataFrame) -> DataFrame:
        joined_df = wide_df
        direction_df = broadcast(state.select("_unknown", "direction"))
        for i in term_indices:
            joined_df = joined_df.join(
                direction_df.toDF(f"unknown{i}", f"direction{i}"), f"unknown{i}", "left"
            )
        weighted_df = joined_df.withColumn("pull", col("weight") * prediction)
        return weighted_df.select(
            stack(lit(len(term_indices)), *stack_args).alias("_unknown", "image")
        )

    return compute_contributions


@contextmanager
def _shuffle_contributions(
    design: DataFrame, observation: Sequence[str], unknown: Sequence[str]
) -> Iterator[_ContributionsFn]:
    """Yield a contributions function for many unknowns, which joins them to the terms and reshuffles by observation."""
    prediction = F.sum(col("factor") * col("direction")).over(
        Window.partitionBy(*observation)
    )
    contribution = (col("weight") * col("factor") * prediction).alias("image")
    with repeated_join(design, unknown, spread_by=observation) as join:
        yield lambda state: join(
            state.select(*unknown, "_unknown", "direction")
        ).select("_unknown", contribution)


def _inner_products() -> dict[str, Column]:
    """Return all inner products needed for the step size and next direction, so an iteration takes a single pass."""
    residual = col("residual")
    matvec = col("image")
    products = residual * residual, residual * matvec, matvec * matvec
    return {
        "curvature": F.sum(col("direction") * matvec),
        "plain": array(*map(F.sum, products)),
        "scaled": array(*(F.sum(product / col("diagonal")) for product in products)),
    }


def _conjugate_gradient_step(
    state: DataFrame, products: Mapping
) -> tuple[DataFrame, float]:
    """Take the optimal step along the search direction, and return the updated state and residual norm."""
    if not products["curvature"]:
        return state, 0.0
    step_size = products["scaled"][0] / products["curvature"]
    norm_sq, scaled_norm_sq = (
        rr - 2 * step_size * ri + step_size**2 * ii
        for rr, ri, ii in (products["plain"], products["scaled"])
    )
    next_residual = col("residual") - step_size * col("image")
    updates = {
        "coefficient": col("coefficient") + step_size * col("direction"),
        "residual": next_residual,
        "direction": next_residual / col("diagonal")
        + scaled_norm_sq / products["scaled"][0] * col("direction"),
    }
    return state.withColumns(updates).drop("image"), math.sqrt(abs(norm_sq))
