"""Estimate inspector severity, controlling for vendor quality.

A reject (1) or pass (0) is modelled as the overall rate plus a vendor effect plus an inspector
effect, fitted by ridge regression. Given the inspector effects, vendor effects have a closed form.
Substituting it leaves a linear system in the inspector effects, solved by conjugate gradient.
All vectors are DataFrames; only three scalars per iteration are collected to the driver.
"""

import math
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, pmod, sequence

from lotwatch.functions.codes import is_rejected
from lotwatch.operators.joins import HotKeys
from lotwatch.scratch import materialize, release
from lotwatch.session import get_shuffle_partitions

_FACTOR_COLUMNS = ["vendor", "inspector"]
# The solver has stalled when this many consecutive iterations fail to halve the error.
_MAX_STALLED_ITERATIONS = 25


class _VendorInspectorCounts:
    """Inspection (``n``) and ``rejects`` counts by vendor and inspector, cached for repeated joins.

    One copy is partitioned and cached per join key, so each iteration shuffles only the vectors.
    Lost partitions are reloaded from the materialized table.
    """

    def __init__(self, inspections: DataFrame, penalty: float) -> None:
        self.rows = materialize(
            inspections.dropna(subset=_FACTOR_COLUMNS)
            .groupBy(*_FACTOR_COLUMNS)
            .agg(count("*").alias("n"), count_if(is_rejected()).alias("rejects"))
        )
        self.penalty = penalty
        self.salts = {
            join_key: HotKeys.of(self.rows, [join_key]).salts([join_key])
            for join_key in _FACTOR_COLUMNS
        }
        self.placed = {
            join_key: self.rows.withColumn(
                "salt", pmod(F.hash(*_FACTOR_COLUMNS), n_salts)
            )
            .repartition(
                get_shuffle_partitions(inspections.sparkSession), join_key, "salt"
            )
            .sortWithinPartitions(join_key, "salt")
            .persist()
            for join_key, n_salts in self.salts.items()
        }

    def close(self) -> None:
        for cached_df in self.placed.values():
            cached_df.unpersist()
        release(self.rows)

    def with_values(self, values: DataFrame, join_key: str) -> DataFrame:
        salted_values = values.withColumn(
            "salt", explode(sequence(lit(0), self.salts[join_key] - 1))
        )
        return self.placed[join_key].join(
            salted_values.hint("merge"), [join_key, "salt"], "left"
        )

    def absorbed(self, excess: DataFrame) -> DataFrame:
        """Return the portion of each inspector's ``excess`` that is explained by vendor effects."""
        effect = F.sum("excess") / (F.sum("n") + self.penalty)
        vendor_effects = excess.groupBy("vendor").agg(effect.alias("vendor_effect"))
        return (
            self.with_values(vendor_effects, "vendor")
            .groupBy("inspector")
            .agg(F.sum(col("n") * col("vendor_effect")).alias("absorbed"))
        )


def _solve_conjugate_gradient(
    counts: _VendorInspectorCounts, state: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for the ``effect`` that drives each inspector's ``residual`` to zero.

    Uses the preconditioned conjugate gradient method of Chronopoulos and Gear (1989), which needs
    one matrix-vector product and one reduction per iteration. ``probe`` is the preconditioned
    residual (the update with vendor effects held fixed); ``response`` is its matrix-vector product.
    """
    precond_residual = col("residual") / (col("inspections") + counts.penalty)
    initial_columns = dict.fromkeys(
        ("effect", "direction", "direction_response"), lit(0.0)
    )
    checkpoint = state
    state = state.withColumns(initial_columns)
    prev_norm_sq, step_size = math.inf, 1.0
    target_norm_sq, stalled_iterations = math.inf, 0
    while stalled_iterations < _MAX_STALLED_ITERATIONS:
        joined = counts.with_values(
            state.select("inspector", precond_residual.alias("probe")), "inspector"
        )
        excess = joined.withColumn("excess", col("n") * col("probe"))
        state = materialize(
            state.join(counts.absorbed(excess), "inspector")
            .withColumn("response", col("residual") - col("absorbed"))
            .drop("absorbed")
        )
        release(checkpoint)
        checkpoint = state
        norm_sq, curvature, max_update = state.agg(
            F.sum(precond_residual * col("residual")),
            F.sum(precond_residual * col("response")),
            F.max(F.abs(precond_residual)),
        ).first()
        if max_update is None or max_update <= tolerance:
            return state

        target_norm_sq, stalled_iterations = (
            (norm_sq / 2, 0)
            if norm_sq < target_norm_sq
            else (target_norm_sq, stalled_iterations + 1)
        )
        momentum = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        curvature -= momentum * norm_sq / step_size
        if not (norm_sq > 0 and curvature > 0):
            break
        step_size = norm_sq / curvature
        direction = precond_residual + momentum * col("direction")
        direction_response = col("response") + momentum * col("direction_response")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_response": direction_response,
                "effect": col("effect") + step_size * direction,
                "residual": col("residual") - step_size * direction_response,
            }
        )
    raise ArithmeticError(
        f"the fit stalled with a change of {max_update} still to make"
    )


def estimate_inspector_severity(
    inspections: DataFrame, penalty: float = 50.0, tolerance: float = 1e-12
) -> DataFrame:
    """Return each inspector's raw reject rate and the rate adjusted to an average vendor."""
    with closing(_VendorInspectorCounts(inspections, penalty)) as counts:
        return _compute_adjusted_rates(counts, tolerance)


def _compute_adjusted_rates(
    counts: _VendorInspectorCounts, tolerance: float
) -> DataFrame:
    overall_rate = counts.rows.agg(F.sum("rejects") / F.sum("n")).first()[0] or 0.0
    excess = counts.rows.withColumn("excess", col("rejects") - overall_rate * col("n"))
    inspector_stats = materialize(
        excess.groupBy("inspector")
        .agg(
            F.sum("n").alias("inspections"),
            (F.sum("rejects") / F.sum("n")).alias("raw_rate"),
            F.sum("excess").alias("excess"),
        )
        .join(counts.absorbed(excess), "inspector")
        .withColumn("residual", col("excess") - col("absorbed"))
        .drop("excess", "absorbed")
    )
    solution = _solve_conjugate_gradient(counts, inspector_stats, tolerance)
    adjusted_rate = (overall_rate + col("effect")).alias("adjusted_rate")
    return solution.select("inspector", "inspections", "raw_rate", adjusted_rate)
