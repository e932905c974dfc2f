"""Per-period wealth distribution analysis on household panel data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numeric import clamp, is_finite
from tallystar.operators import (
    histograms,
    inequality,
    panels,
    pareto,
    percentiles,
    profiles,
)
from tallystar.operators.joins import lookup_join, measured
from tallystar.operators.ordered import first_per_group, top_per_group
from tallystar.operators.ranks import MEDIAN, rank_values, summarize_ranks
from tallystar.operators.regression import fit_linear_regression
from tallystar.plans.inputs import read_table
from tallystar.sources.scratch import materialize
from tallystar.sources.snapshots import save_result

# Minimum wealth guaranteed by welfare, and the threshold above which wealth counts as investable capital.
WELFARE_FLOOR = 5.0
CAPITAL_THRESHOLD = 20.0

# Absolute spending bias above which a household is classified as a spender (positive) or a saver (negative).
NOTABLE_BIAS = 0.1

# Minimum fraction of wealth lost in one period that counts as a heavy loss.
HEAVY_LOSS = Fraction(1, 5)

PERCENTS = (5, 10, 25, 50, 75, 80, 90, 95, 99)

_PERIOD = ["period_no"]


def wealth_inequality_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save the Gini coefficient, mean-to-median ratio and top 1% wealth share for each period."""
    panel = _read_wealth_panel(spark, data_dir)
    summary = inequality.inequality_summary(panel, "wealth", _PERIOD).join(
        panel.groupBy(_PERIOD).count(), _PERIOD
    )
    result = summary.selectExpr(
        "period_no",
        "n",
        "count - n AS rejected",
        "gini",
        "mean",
        "median",
        "mean_to_median",
        "top_share_by_threshold AS top1_share",
    )
    return save_result("wealth_inequality_study", result, output)


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lorenz curve: the cumulative wealth share at each household rank, poorest first."""
    curve = inequality.lorenz_curve(
        _read_wealth_panel(spark, data_dir), "wealth", "household_id", _PERIOD
    )
    return curve.withColumnRenamed("value_share", "wealth_share")


def top_share_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wealth share of exactly the top 1% of households by rank."""
    return inequality.top_share_by_rank(
        _read_wealth_panel(spark, data_dir), "wealth", 0.01, _PERIOD
    ).selectExpr(
        "period_no",
        "n",
        "top_n",
        "cutoff",
        "top_total AS top_wealth",
        "100 * top_share AS top_share_pct",
    )


def top_decile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wealth share of all households at or above the 90th percentile."""
    return inequality.top_share_by_threshold(
        _read_wealth_panel(spark, data_dir), "wealth", 0.9, _PERIOD
    )


def quintile_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wealth share of each household quintile, numbered from poorest to richest."""
    shares = inequality.ntile_shares(
        _read_wealth_panel(spark, data_dir), "wealth", 5, _PERIOD
    )
    return shares.withColumnsRenamed(
        {"slice": "quintile", "members": "households", "total": "total_wealth"}
    )


def richest_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return households strictly above their period's 80th percentile of wealth."""
    return percentiles.filter_by_percentile(
        _read_wealth_panel(spark, data_dir).drop("spending_bias"),
        "wealth",
        ">",
        0.8,
        _PERIOD,
    )


def pareto_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Pareto distribution to the top wealth quintile."""
    return pareto.fit_pareto_tail(
        _read_wealth_panel(spark, data_dir), "wealth", 0.8, _PERIOD
    )


def pareto_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the empirical and fitted Pareto survival functions at 200 wealth levels in the top quintile."""
    curve = pareto.pareto_survival_curve(
        _read_wealth_panel(spark, data_dir), "wealth", 0.8, _PERIOD, points=200
    )
    return curve.withColumnRenamed("level", "wealth_level")


def wealth_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion, minimum and maximum of wealth."""
    return profiles.compute_moments(
        _read_wealth_panel(spark, data_dir), "wealth", _PERIOD
    )


def wealth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact wealth percentiles."""
    return percentiles.percentiles(
        _read_wealth_panel(spark, data_dir), "wealth", PERCENTS, _PERIOD
    )


def approx_wealth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate wealth percentiles in a single pass, with a relative rank error of at most 0.1%."""
    return percentiles.approx_percentiles(
        _read_wealth_panel(spark, data_dir),
        "wealth",
        PERCENTS,
        _PERIOD,
        rank_error=0.001,
    )


def wealth_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full empirical CDF of wealth, and its complement (CCDF) for log-log tail plots."""
    return profiles.compute_ecdf(
        _read_wealth_panel(spark, data_dir), "wealth", "household_id", _PERIOD
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for wealth, with whiskers at the 5th and 95th percentiles."""
    return percentiles.compute_box_plot_stats(
        _read_wealth_panel(spark, data_dir), "wealth", _PERIOD, reach=0.05
    )


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of log wealth to show whether a heavy tail is forming."""
    histogram = histograms.log_histogram(
        _read_wealth_panel(spark, data_dir), "wealth", 100, _PERIOD
    )
    return histogram.withColumnRenamed("count", "households").drop("cumulative")


def trimmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a wealth histogram excluding the top 1%, which would otherwise force all other rows into one bin."""
    histogram = histograms.trimmed_histogram(
        _read_wealth_panel(spark, data_dir), "wealth", 0.99, 60, 30, _PERIOD
    )
    return histogram.withColumnRenamed("count", "households").drop(
        "density", "cumulative"
    )


def saver_spender_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median wealth for the bottom (saver) and top (spender) deciles of spending bias."""
    valid_df = _read_wealth_panel(spark, data_dir).where(is_finite("wealth"))
    cohorts = percentiles.select_tail_cohorts(
        valid_df, "spending_bias", 0.1, ("saver", "spender"), _PERIOD
    )
    group_cols = ["period_no", "cohort", "threshold"]
    cohort_wealth = materialize(cohorts.select(*group_cols, "wealth"))
    mean_expr = F.expr("sum(value * copies) / max(n)")
    summary = summarize_ranks(
        rank_values(cohort_wealth, "wealth", group_cols),
        group_cols,
        mean_wealth=mean_expr,
        median_wealth=MEDIAN.value(),
    )
    return summary.withColumnRenamed("n", "households")


def saver_spender_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wealth history of the first three households by ID in each of the saver and spender cohorts.

    The cohorts are the bottom and top deciles of each household's earliest finite spending bias.
    """
    panel = _read_wealth_panel(spark, data_dir)
    first_records = first_per_group(
        panel.where(is_finite("spending_bias")), _PERIOD, ["household_id"]
    )
    initial_biases = materialize(first_records.select("household_id", "spending_bias"))
    cohorts = percentiles.select_tail_cohorts(
        initial_biases, "spending_bias", 0.1, ("saver", "spender")
    )
    sample_households = measured(
        top_per_group(cohorts, 3, ["household_id"], ["cohort"]).select(
            "household_id", "cohort"
        )
    )
    histories = lookup_join(
        panel.where(is_finite("wealth")), sample_households, "household_id"
    )
    return histories.select("cohort", "household_id", "period_no", "wealth")


def wealth_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median period-over-period growth and summarize wealth losses of 20% or more.

    A period counts as a crash if most households had such a loss.
    """
    shock_stats = panels.shocks(
        _read_wealth_panel(spark, data_dir),
        "household_id",
        "period_no",
        "wealth",
        HEAVY_LOSS,
    )
    return shock_stats.withColumnRenamed("members", "households")


def wealth_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-to-period transitions between wealth quintiles to measure rank persistence."""
    transitions = panels.tier_transitions(
        _read_wealth_panel(spark, data_dir),
        "household_id",
        "period_no",
        "wealth",
        tiers=5,
    )
    return transitions.withColumnsRenamed(
        {"from_tier": "from_fifth", "to_tier": "to_fifth", "members": "households"}
    )


def spending_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear regression of wealth on spending bias."""
    return fit_linear_regression(
        _read_wealth_panel(spark, data_dir), "spending_bias", "wealth", _PERIOD
    )


def household_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the welfare floor to each household's wealth and split it into living funds and investable capital."""
    return (
        _read_wealth_panel(spark, data_dir)
        .where(is_finite("wealth"))
        .select(
            "household_id",
            "period_no",
            clamp("wealth", WELFARE_FLOOR).alias("after_welfare"),
            clamp("wealth", WELFARE_FLOOR, CAPITAL_THRESHOLD).alias("living_means"),
            clamp(F.col("wealth") - CAPITAL_THRESHOLD, 0.0).alias("capital"),
        )
    )


def wealth_floor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wealth by period and spending type.

    Includes the number of households at or below the welfare floor, total capital, and the floored and
    winsorized means, which limit the effect of outliers.
    """
    bias = F.col("spending_bias")
    spending_type = (
        F.when(bias.isNull() | F.isnan(bias), "unknown")
        .when(bias > NOTABLE_BIAS, "spender")
        .when(bias < -NOTABLE_BIAS, "saver")
        .otherwise("average")
    )
    return (
        percentiles.winsorize(
            _read_wealth_panel(spark, data_dir),
            "wealth",
            "clipped",
            0.05,
            0.95,
            _PERIOD,
        )
        .groupBy("period_no", spending_type.alias("spending_type"))
        .agg(
            F.count("*").alias("households"),
            F.count_if(F.col("wealth") <= WELFARE_FLOOR).alias("at_floor"),
            F.avg(clamp("wealth", WELFARE_FLOOR)).alias("mean_floored"),
            F.sum(clamp(F.col("wealth") - CAPITAL_THRESHOLD, 0.0)).alias("capital"),
            F.avg("clipped").alias("mean_clipped"),
        )
    )


def _read_wealth_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wealth_panel")
