"""Period-over-period analysis of panel data. Periods are integers, and only finite values are counted."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import is_at_most_fraction, is_finite, safe_divide
from tallystar.operators.percentiles import medians
from tallystar.operators.ranks import rank_rows
from tallystar.sources.scratch import condensed, materialize


def pair_consecutive_periods(
    panel: DataFrame, member: str, period: str, value: str
) -> DataFrame:
    """Return each member's value ``now`` and ``before``, for every two consecutive periods that both have one.

    Each row is emitted for both of its pairs, so the panel is scanned once and no task needs a member's full history.
    """
    stacked = F.expr(
        f"stack(2, bigint({period}), NULL, {value}, bigint({period}) + 1, {value}, NULL)"
    )
    grouped = panel.select(member, stacked.alias(period, "before", "now")).groupBy(
        member, period
    )
    complete_pairs = grouped.agg(
        F.max("before").alias("before"), F.max("now").alias("now")
    ).dropna(subset=["before", "now"])
    return complete_pairs.withColumn(
        period, F.col(period).try_cast(panel.schema[period].dataType)
    )


@condensed
def shocks(
    panel: DataFrame, member: str, period: str, value: str, heavy_loss: Fraction
) -> DataFrame:
    """Return ``members``, ``median_growth`` and ``heavy_losses`` per period, for members with a positive prior value.

    A heavy loss is a drop of at least the fraction `heavy_loss`. A period is a ``crash`` if most members have one.
    """
    pairs = pair_consecutive_periods(
        panel.where(is_finite(value)), member, period, value
    ).where("before > 0")
    is_heavy_loss = is_at_most_fraction("now", 1 - heavy_loss, "before")
    growth_df = materialize(
        pairs.select(
            period,
            (safe_divide("now", "before") - 1).alias("growth"),
            is_heavy_loss.alias("heavy"),
        )
    )
    loss_counts = growth_df.groupBy(period).agg(
        F.count("*").alias("members"), F.count_if("heavy").alias("heavy_losses")
    )
    period_stats = loss_counts.join(
        medians(growth_df, "growth", [period], "median_growth"), period, "left"
    )
    return period_stats.withColumn("crash", F.expr("2 * heavy_losses > members"))


def tier_transitions(
    panel: DataFrame, member: str, period: str, value: str, tiers: int
) -> DataFrame:
    """Count ``members`` per period, ``from_tier`` and ``to_tier``, with their ``share`` of the source tier's total.

    Tiers are 1-based and derived from the fraction of the period's values that are strictly lower, so ties share a tier.
    """
    ranked = rank_rows(
        panel.where(is_finite(value)).select(member, period, value), value, [period]
    )
    tiered = ranked.withColumn("tier", F.expr(f"int(1 + {tiers} * below DIV n)"))
    transitions = pair_consecutive_periods(
        tiered, member, period, "tier"
    ).withColumnsRenamed({"before": "from_tier", "now": "to_tier"})
    counts = transitions.groupBy(period, "from_tier", "to_tier").agg(
        F.count("*").alias("members")
    )
    return counts.withColumn(
        "share",
        safe_divide(
            "members", F.sum("members").over(Window.partitionBy(period, "from_tier"))
        ),
    )
