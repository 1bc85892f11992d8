"""Money-weighted return: the constant rate implied by a balance series and its cash flows.

Cash flows split a series into sub-periods (``spells``). Each starts with principal S, lasts n days,
earns interest I, and ends r days before the series does. At the daily log rate x, the cash flows
reproduce the last close exactly if expected and earned interest match, both compounded to the end::

    earned(x) = sum of I * e^(r*x)        expected(x) = sum of S * (e^(n*x) - 1) * e^(r*x)

Unlike the usual sum over signed cash flows, this avoids catastrophic cancellation. It can still
have several roots, so to find the smallest the solver iterates up from 0 in steps that cannot
overshoot a root. It runs as a Spark expression over each series' sub-periods (at most one per day).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.growth import annualise
from tidemark.functions.periods import days_between
from tidemark.operators.closes import BY_TOKEN, daily_series_window
from tidemark.operators.performance import classify_steps

CONVERGENCE_TOLERANCE = 1e-13


def money_weighted_return(snapshots: DataFrame) -> DataFrame:
    """Compute the annual return of each series that earned interest and never closed below 0."""
    is_flow = F.col("is_flow")
    subperiods = (
        classify_steps(snapshots)
        .withColumn(
            "earlier_flows",
            F.count_if(is_flow).over(daily_series_window()) - is_flow.cast("int"),
        )
        .groupBy(*BY_TOKEN, "earlier_flows")
        .agg(
            F.min_by("previous", "day").cast("double").alias("principal"),
            F.sum("days").alias("length"),
            F.sum(F.when(~is_flow, F.col("change"))).cast("double").alias("interest"),
            F.max("day").alias("end_day"),
            F.count_if(is_flow).alias("flows"),
            F.bool_or((F.col("previous") < 0) | (F.col("balance") < 0)).alias(
                "went_negative"
            ),
        )
        .fillna({"interest": 0.0})
    )
    subperiod = F.when(
        F.col("principal") > 0, F.struct("principal", "length", "interest", "end_day")
    )
    series = (
        subperiods.groupBy(*BY_TOKEN)
        .agg(
            F.sum("length").cast("int").alias("days"),
            F.sum("flows").alias("flow_steps"),
            F.max("end_day").alias("last_day"),
            F.sort_array(F.collect_list(subperiod)).alias("spells"),
            ((F.max("interest") > 0) & ~F.bool_or("went_negative")).alias("qualifies"),
        )
        .filter("qualifies")
        .withColumn("spells", F.transform("spells", _with_days_left))
    )
    rate = _solve_smallest_rate(F.col("spells"), F.col("days"))
    return series.select(
        *BY_TOKEN, "days", "flow_steps", annualise(rate, 1).alias("apy")
    )


def _with_days_left(spell: Column) -> Column:
    return spell.withField(
        "days_left", days_between(spell["end_day"], F.col("last_day"))
    )


def _solve_smallest_rate(subperiods: Column, days: Column) -> Column:
    """Find the smallest root. Takes about five iterations, more for long series at high rates."""

    def build_state(rate: Column, step: Column) -> Column:
        return F.struct(rate.alias("rate"), step.alias("step"))

    def iterate(state: Column, _: Column) -> Column:
        rate = state["rate"] + state["step"]
        has_converged = (rate > 0) & (state["step"] <= rate * CONVERGENCE_TOLERANCE)
        return F.when(has_converged, state).otherwise(
            build_state(rate, _compute_safe_step_size(subperiods, rate, days))
        )

    def get_converged_rate(state: Column) -> Column:
        convergence_error = F.raise_error("a money-weighted return did not settle")
        rate = state["rate"] + state["step"]
        return F.when(
            state["step"] <= state["rate"] * CONVERGENCE_TOLERANCE, rate
        ).otherwise(convergence_error)

    iterations = F.sequence(F.lit(0), 100 + days)
    initial_state = build_state(F.lit(0.0), F.lit(0.0))
    return F.aggregate(iterations, initial_state, iterate, get_converged_rate)


def _compute_safe_step_size(subperiods: Column, rate: Column, days: Column) -> Column:
    """Compute how much ``rate`` can increase without ``expected`` exceeding ``earned``.

    ``earned`` is convex, so it stays above its tangent. Within a step of 1 / (2 * days),
    ``expected`` stays below its tangent plus 1.5 * days * slope * step^2. The step ends where those
    two bounds intersect, which near a simple root is the Newton step.
    """

    def build_totals(
        residual: Column, expected_slope: Column, earned_slope: Column
    ) -> Column:
        return F.struct(
            residual.alias("gap"),
            expected_slope.alias("expected"),
            earned_slope.alias("earned"),
        )

    def accumulate(acc: Column, spell: Column) -> Column:
        length = spell["length"]
        days_left = spell["days_left"]
        growth = F.expm1(rate * length)
        compound_factor = F.exp(rate * days_left)
        return build_totals(
            acc["gap"]
            + compound_factor * (spell["interest"] - spell["principal"] * growth),
            acc["expected"]
            + compound_factor
            * spell["principal"]
            * (length + (length + days_left) * growth),
            acc["earned"] + compound_factor * spell["interest"] * days_left,
        )

    def compute_step(totals: Column) -> Column:
        residual = F.greatest(totals["gap"], F.lit(0.0))
        slope = totals["expected"] - totals["earned"]
        curvature = 1.5 * days * totals["expected"]
        intersection = F.try_divide(
            2 * residual, slope + F.sqrt(slope * slope + 4 * curvature * residual)
        )
        return F.least(F.coalesce(intersection, F.lit(0.0)), 1 / (2 * days))

    zero = F.lit(0.0)
    return F.aggregate(
        subperiods, build_totals(zero, zero, zero), accumulate, compute_step
    )
