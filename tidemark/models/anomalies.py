"""Anomaly scoring for snapshots that are more likely feed faults than real balances.

Baseline statistics are estimated from each series' own steps: how often its balance really moves,
and how regularly and how fast it accrues interest. A snapshot that matches a fault pattern is then
scored by how unlikely the series is to produce that pattern by chance:

``wrong_decimals``
    The decimals value is rare for the contract.
``false_zero``
    The balance is 0 for at most ``MAX_FAULT_LENGTH`` readings, between two readings that agree.
    Trailing zeros in a series remain suspect until the run exceeds that length.
``spike``
    The balance is an outlier between two readings that agree, or is the latest reading and many
    times too high.
``stale``
    The balance repeats or falls below the previous reading in a series that should have grown.

A reading is the snapshot that takes precedence at a timestamp; its duplicates are scored against
the same neighbours. Each snapshot is compared with the last trusted reading, which excludes short
runs of zeros and spikes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.newest import RECENCY_ORDER
from tidemark.distributed.timelines import BORROWED, Timeline, apply_over_timelines
from tidemark.functions.amounts import AMOUNT
from tidemark.functions.growth import MAX_DAILY_INTEREST
from tidemark.functions.periods import DAY, to_micros
from tidemark.operators.closes import BY_TOKEN

# Relative change thresholds: readings agree within AGREEMENT and are outliers beyond FAR_OFF.
AGREEMENT, FAR_OFF = 0.02, 0.1
# Prior probability that a snapshot is a transient fault.
FAULT_PRIOR = 0.001
# Expected growth should be visible once it reaches this many of the token's smallest units.
MIN_VISIBLE_UNITS = 2
# A longer run of consecutive zeros is treated as a real withdrawal.
MAX_FAULT_LENGTH = 2
FLAG_THRESHOLD = 0.5


def snapshot_anomaly_scores(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot with an ``expected_balance``, a ``score`` in [0, 1] and an ``anomaly``.

    ``anomaly`` is the most likely fault type if the score is above 0.5, and null otherwise.
    """
    readings = snapshots.select(*BY_TOKEN, *RECENCY_ORDER, "decimals", "balance")
    with_stats = apply_over_timelines(
        readings, BY_TOKEN, MAX_FAULT_LENGTH + 1, _steps_with_series_stats
    )
    decimals_lookup = LookupJoin(
        checkpoint(_decimals_frequency(snapshots)), ["token_address", "decimals"]
    )
    faults = [
        F.struct(
            F.coalesce(score, F.lit(0.0)).alias("score"), F.lit(name).alias("anomaly")
        )
        for name, score in _fault_scores().items()
    ]
    score = F.col("likeliest.score")
    daily_rate = F.coalesce(F.try_divide("calm_growth", "calm_days"), F.lit(0.0))
    return (
        decimals_lookup.join(with_stats, spread_by="id")
        .withColumn(
            "expected_gain", F.col("previous") * F.expm1(daily_rate * F.col("days"))
        )
        .withColumn("likeliest", F.greatest(*faults))
        .select(
            *RECENCY_ORDER[::-1],
            *BY_TOKEN,
            "balance",
            (F.col("previous") + F.col("expected_gain")).alias("expected_balance"),
            score,
            F.when(score > FLAG_THRESHOLD, F.col("likeliest.anomaly")).alias("anomaly"),
        )
    )


def _steps_with_series_stats(timeline: Timeline) -> DataFrame:
    steps = _growth_steps(timeline)
    aggregates = _series_aggregates()
    if not timeline.is_cut:
        series_window = Window.partitionBy(*BY_TOKEN)
        return steps.withColumns(
            {name: agg.over(series_window) for name, agg in aggregates.items()}
        )
    stats = steps.groupBy(*BY_TOKEN).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    # Safe to broadcast: there are fewer skewed series than tasks.
    return steps.join(F.broadcast(stats), list(BY_TOKEN))


def _growth_steps(timeline: Timeline) -> DataFrame:
    """Compute each snapshot's ``growth`` since the last trusted reading.

    ``growth_across`` skips the snapshot and compares the following reading with the trusted one.
    """
    level = F.col("level")
    is_reading = F.col("reading").isNotNull()
    is_last_at_timestamp = (
        ~F.lead("queried_at").over(timeline.in_order).eqNullSafe(F.col("queried_at"))
    )
    max_offset = MAX_FAULT_LENGTH + 1

    def get_neighbours(direction: str, count: int) -> Column:
        nearest = (
            F.expr(f"{direction}(reading, {n + 1}) IGNORE NULLS") for n in range(count)
        )
        return F.array(*(reading.over(timeline.in_order) for reading in nearest))

    before, after = F.col("before"), F.col("after")
    zeros_before = _leading_zeros(before)
    zeros_after = _leading_zeros(after)
    zero_run_length = F.when(level == 0, zeros_before + 1 + zeros_after)

    def skip_short_zero_run(neighbours: Column, zeros: Column) -> Column:
        return F.get(
            neighbours,
            F.when(
                F.coalesce(zero_run_length, zeros) <= MAX_FAULT_LENGTH, zeros
            ).otherwise(0),
        )

    follows_spike = (
        F.abs(_growth_rate(before[0]["level"], before[1]["level"])) > FAR_OFF
    ) & (F.abs(_growth_rate(level, before[1]["level"])) <= AGREEMENT)
    trusted = F.coalesce(
        F.when(follows_spike, before[1]),
        skip_short_zero_run(before, zeros_before),
        before[0],
    )
    previous = F.col("trusted.level")
    following = skip_short_zero_run(after, zeros_after)["level"]
    elapsed_micros = F.unix_micros("queried_at") - F.unix_micros("trusted.queried_at")
    return (
        timeline.rows.withColumn("level", F.col("balance").cast("double"))
        .withColumn(
            "reading", F.when(is_last_at_timestamp, F.struct("queried_at", "level"))
        )
        .withColumns(
            {
                "before": get_neighbours("lag", max_offset),
                "after": get_neighbours("lead", max_offset + 1),
            }
        )
        # For a duplicate, the next reading has the same timestamp, so skip it.
        .withColumn("after", F.slice("after", 2 - is_reading.cast("int"), max_offset))
        .withColumn("trusted", trusted)
        .filter(~F.col(BORROWED))
        .select(
            *BY_TOKEN,
            *RECENCY_ORDER,
            "decimals",
            "balance",
            is_reading.alias("is_reading"),
            previous.alias("previous"),
            (elapsed_micros / to_micros(DAY)).alias("days"),
            _growth_rate(level, previous).alias("growth"),
            _growth_rate(following, previous).alias("growth_across"),
        )
    )


def _growth_rate(value: Column, baseline: Column) -> Column:
    return F.try_divide(value - baseline, F.abs(baseline))


def _leading_zeros(readings: Column) -> Column:
    indices = range(MAX_FAULT_LENGTH + 1)
    nonzero_indices = (
        F.when(~readings[i]["level"].eqNullSafe(0.0), i) for i in indices
    )
    return F.coalesce(*nonzero_indices, F.lit(len(indices)))


def _series_aggregates() -> dict[str, Column]:
    """Return per-series aggregates: step counts by type, and growth over flat or accruing steps."""
    growth, days = F.col("growth"), F.col("days")
    is_step = F.col("is_reading") & growth.isNotNull()
    is_accrual = is_step & (growth > 0) & (growth <= days * float(MAX_DAILY_INTEREST))
    is_stable = is_accrual | (is_step & (growth == 0))
    is_persistent = F.abs(F.col("growth_across")) > AGREEMENT
    drops_to_zero = is_step & (F.col("balance") == 0)
    return {
        "steps": F.count_if(is_step),
        "moves": F.count_if(is_step & (F.abs(growth) > FAR_OFF) & is_persistent),
        "emptyings": F.count_if(drops_to_zero & is_persistent),
        "brief_zeros": F.count_if(drops_to_zero & ~is_persistent),
        "accruals": F.count_if(is_accrual),
        "calm_steps": F.count_if(is_stable),
        "calm_growth": F.sum(F.when(is_stable, F.log1p(growth))),
        "calm_days": F.sum(F.when(is_stable, days)),
    }


def _decimals_frequency(snapshots: DataFrame) -> DataFrame:
    """Compute each ``decimals`` value's frequency per contract, scaled so the most common is 1."""
    counts = snapshots.groupBy("token_address", "decimals").count()
    max_count = F.max("count").over(Window.partitionBy("token_address"))
    return counts.select(
        "token_address", "decimals", (F.col("count") / max_count).alias("usage")
    )


def _fault_scores() -> dict[str, Column]:
    growth = F.col("growth")
    growth_across = F.col("growth_across")
    decimals_freq = F.col("usage")
    is_zero = F.col("balance") == 0
    neighbours_agree = F.abs(growth_across) <= AGREEMENT

    # A real reversal needs two consecutive moves, with the second restoring the original balance.
    move_rate = (F.col("moves") + 1) / (F.col("steps") + 2)
    is_outlier = F.abs(growth) > FAR_OFF
    transient_score = F.when(
        is_outlier & neighbours_agree, _fault_posterior(move_rate**2 * AGREEMENT)
    )

    # With no following reading, a zero is scored from the outcomes of the series' earlier zeros,
    # and an increase by its size: about one move in n multiplies a balance by n.
    is_trailing_outlier = is_outlier & growth_across.isNull()
    fault_weight = F.col("brief_zeros") + 2
    real_weight = 2 * F.col("emptyings") + 1
    trailing_zero_score = F.when(
        is_trailing_outlier, fault_weight / (fault_weight + real_weight)
    )
    trailing_spike_score = F.when(
        is_trailing_outlier, _fault_posterior(move_rate / (1 + F.abs(growth)))
    )

    smallest_unit = F.pow(
        10.0, -F.least(F.col("decimals").cast("int"), F.lit(AMOUNT.scale))
    )
    should_have_grown = F.col("expected_gain") >= MIN_VISIBLE_UNITS * smallest_unit
    is_transient_dip = (
        growth.between(-AGREEMENT, 0) & neighbours_agree & (growth_across >= 0)
    )
    is_stale = should_have_grown & ((growth == 0) | is_transient_dip)
    return {
        "wrong_decimals": 1 - decimals_freq,
        "false_zero": F.when(
            is_zero, F.coalesce(transient_score, trailing_zero_score) * decimals_freq
        ),
        "spike": F.when(
            ~is_zero, F.coalesce(transient_score, trailing_spike_score) * decimals_freq
        ),
        "stale": F.when(is_stale, F.col("accruals") / (F.col("calm_steps") + 2)),
    }


def _fault_posterior(chance_probability: Column) -> Column:
    """Return a pattern's posterior fault probability, given how likely it is to occur by chance."""
    return FAULT_PRIOR / (FAULT_PRIOR + chance_probability)
