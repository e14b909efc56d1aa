"""Estimate the additive effects of origin and airline on flight delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    reverse,
    split,
)

from apronlake.operators.frames import join_lookup, filter_not_null
from apronlake.sources.scratch import IterationStore, checkpoint

# Convergence tolerance on the error bound of each effect. Failing to converge raises an error.
TOLERANCE_MINUTES = 1e-4
MAX_ITERATIONS = 1000

_FACTORS = {"origin": "origin_icao", "airline": "airline_icao"}


def origin_airline_effects(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Fit ``delay = overall mean + origin effect + airline effect`` by ridge regression.

    Unlike a plain average, an origin's effect controls for the airlines that serve it.
    ``penalty`` times the sum of squared effects is added to the squared error, which shrinks
    effects estimated from few flights towards zero.

    Flights are aggregated into one weighted row per route, which gives the same solution. The
    effects stay in a DataFrame throughout, so the fit scales to any number of codes.
    """
    route_codes = [
        concat(lit(f"{factor}:"), column) for factor, column in _FACTORS.items()
    ]
    route_totals = checkpoint(
        filter_not_null(flights, *_FACTORS.values(), "delay_minutes")
        .groupBy(*_FACTORS.values())
        .agg(count("*").alias("flights"), F.sum("delay_minutes").alias("delay_sum"))
        .select(array(*route_codes).alias("codes"), "flights", "delay_sum")
    )
    code_totals = (
        route_totals.withColumn("code", explode("codes"))
        .groupBy("code")
        .agg(F.sum("flights").alias("flights"), F.sum("delay_sum").alias("delay_sum"))
    )
    mean_delay, code_count = code_totals.agg(
        F.sum("delay_sum") / F.sum("flights"), count("*")
    ).first()
    overall_mean = lit(mean_delay).cast("double")
    excess_delay = col("delay_sum") - col("flights") * overall_mean
    route_totals, code_totals = (
        df.withColumn("excess", excess_delay) for df in (route_totals, code_totals)
    )

    factor_and_icao = split("code", ":", 2)
    return _solve_conjugate_gradient(route_totals, code_totals, penalty).select(
        factor_and_icao[0].alias("factor"),
        factor_and_icao[1].alias("icao"),
        "flights",
        overall_mean.alias("overall_mean_minutes"),
        col("effect").alias("effect_minutes"),
    )


def _solve_conjugate_gradient(
    route_totals: DataFrame, code_totals: DataFrame, penalty: float
) -> DataFrame:
    """Solve the normal equations by conjugate gradient with a Jacobi (diagonal) preconditioner.

    Every eigenvalue of the system is at least ``penalty``, so the error in each effect is bounded
    by the residual norm divided by ``penalty``.
    """
    code_pairs = route_totals.select(
        explode(array("codes", reverse("codes"))).alias("ends"), "flights"
    )
    edges = code_pairs.selectExpr("ends[0] AS code", "ends[1] AS other", "flights")
    state = code_totals.withColumn("diagonal", col("flights") + penalty).selectExpr(
        "*", "0D AS effect", "excess AS residual", "excess / diagonal AS direction"
    )
    iteration_store = IterationStore(code_totals.sparkSession, "effects")
    for _ in range(MAX_ITERATIONS):
        state = iteration_store.save(_add_matrix_vector_product(state, edges))
        residual_norm, residual_sq_scaled, curvature, cross_term, matvec_sq_scaled = (
            state.selectExpr(
                "zeroifnull(sqrt(sum(residual * residual)))",
                "sum(residual * residual / diagonal)",
                "sum(direction * image)",
                "sum(residual * image / diagonal)",
                "sum(image * image / diagonal)",
            ).first()
        )
        if residual_norm / penalty <= TOLERANCE_MINUTES:
            return state
        alpha = residual_sq_scaled / curvature
        beta = (
            residual_sq_scaled - 2 * alpha * cross_term + alpha**2 * matvec_sq_scaled
        ) / residual_sq_scaled
        residual = col("residual") - alpha * col("image")
        state = state.withColumns(
            {
                "effect": col("effect") + alpha * col("direction"),
                "residual": residual,
                "direction": residual / col("diagonal") + beta * col("direction"),
            }
        )
    raise RuntimeError(f"the effects did not settle in {MAX_ITERATIONS} iterations")


def _add_matrix_vector_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Multiply the normal-equation matrix by ``direction`` and store the product in ``image``."""
    off_diagonal_sums = (
        join_lookup(edges, state.selectExpr("code AS other", "direction"), ["other"])
        .groupBy("code")
        .agg(F.sum(col("flights") * col("direction")).alias("pull"))
    )
    matvec = col("diagonal") * col("direction") + col("pull")
    return (
        state.join(off_diagonal_sums, "code").withColumn("image", matvec).drop("pull")
    )
