"""Statistics for series of readings: distribution profiles, goodness of fit and estimator convergence."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.distributions import (
    Beta,
    Binomial,
    Cauchy,
    Exponential,
    Normal,
)
from tallystar.functions.numeric import is_finite
from tallystar.operators import model_checks, ordered, percentiles, profiles, stability
from tallystar.operators.cauchy_fit import fit_cauchy
from tallystar.operators.constraints import normalize_missing
from tallystar.operators.grids import build_group_grids
from tallystar.operators.histograms import histogram
from tallystar.operators.regression import compute_correlation
from tallystar.plans.inputs import read_table
from tallystar.sources.snapshots import save_result

# Expected distribution for each series.
RESONANCE = Cauchy(peak=0.0, full_width=2.0)
MODELS = {"exponential": Exponential(mean=2.0), "normal": Normal(), "beta": Beta(2, 5)}

# Readings outside this range count toward the tail mass.
CORE_RANGE = (-20.0, 20.0)
SAMPLE_SIZES = (100, 500, 1_000, 5_000, 10_000, 50_000)
READINGS_PER_EXPERIMENT = 100

_SERIES = ["series"]
_RECORDED = ["draw_id"]
_IN_CIRCLE = "x * x + y * y <= 1"


def hit_rate_convergence_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the convergence of the Monte Carlo estimate of pi, based on the quarter-circle hit rate."""
    points_df = _points(spark, data_dir)
    result_df = stability.compute_proportion_convergence(
        points_df, F.expr(_IN_CIRCLE), _RECORDED, target=math.pi, scale=4.0
    )
    return save_result("hit_rate_convergence_study", result_df, output)


def circle_hit_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dispersion of circle hit counts across complete experiments against a binomial model."""
    experiments_df = (
        _points(spark, data_dir)
        .groupBy("experiment_id")
        .agg(F.count("*").alias("points"), F.count_if(F.expr(_IN_CIRCLE)).alias("hits"))
    )
    complete_df = experiments_df.where(F.col("points") == READINGS_PER_EXPERIMENT)
    return model_checks.dispersion_check(
        complete_df, "hits", Binomial(READINGS_PER_EXPERIMENT, math.pi / 4)
    )


def coordinate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the x-y correlation per uniform experiment, which should be near 0 for independent draws."""
    return compute_correlation(_points(spark, data_dir), "x", "y", ["experiment_id"])


def point_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert uniform points to polar coordinates and derive the radial bin, Gaussian weight and log radius."""
    return _points(spark, data_dir).selectExpr(
        "draw_id",
        "sqrt(x * x + y * y) AS radius",
        "atan2(y, x) * 180 / pi() AS degrees",
        "IF(radius <= 1, ceil(radius * 10), NULL) AS ring",
        "abs(1 - radius) AS gap_to_circle",
        "exp(-pow(radius, 2) / 2) AS weight",
        "ln(radius) AS ln_radius",
        "log10(radius) AS log10_radius",
    )


def heavy_tail_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute moments, median and tail mass per series to show where heavy tails make the mean unreliable."""
    profile_df = profiles.compute_heavy_tail_profile(
        _read_draws(spark, data_dir), "x", *CORE_RANGE, _SERIES
    )
    result_df = profile_df.selectExpr(
        "series",
        "n",
        "skipped",
        "mean",
        "variance",
        "std_dev",
        "minimum AS min_x",
        "maximum AS max_x",
        "median",
        "n_inside",
        "n_outside",
        "outside_share",
    )
    return save_result("heavy_tail_study", result_df, output)


def extreme_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of readings with ``abs(x) >= 3`` per experiment to detect miscalibrated batches."""
    return profiles.compute_tail_mass(
        _read_draws(spark, data_dir), "x", -3.0, 3.0, ["series", "experiment_id"]
    )


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null for downstream tools that support only one missing-value representation."""
    return normalize_missing(_read_draws(spark, data_dir))


def series_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100-bin histogram over the range of each series."""
    histogram_df = histogram(_read_draws(spark, data_dir), "x", 100, _SERIES)
    return histogram_df.withColumnRenamed("count", "readings").drop("cumulative")


def series_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 20 chart ticks per series for the linear value axis and the logarithmic count axis."""
    return build_group_grids(_read_draws(spark, data_dir), "x", 20, _SERIES)


def thinned_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' empirical CDF and complementary CDF, downsampled to every 500th point."""
    return profiles.compute_ecdf(
        _read_draws(spark, data_dir), "x", "draw_id", _SERIES, step=500
    )


def thinned_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to every 100th finite reading in ``draw_id`` order, for plotting drift."""
    finite_df = (
        _read_draws(spark, data_dir)
        .select("series", "draw_id", "x")
        .where(is_finite("x"))
    )
    return ordered.take_every_nth_row(finite_df, 100, _RECORDED, _SERIES)


def pit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a probability integral transform (PIT) histogram per modelled series; a good fit is uniform."""
    calibration_df = model_checks.pit_calibration(
        _read_draws(spark, data_dir), "x", "series", MODELS, 50
    )
    return calibration_df.selectExpr("series", "bin", "count AS readings", "density")


def model_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' Kolmogorov-Smirnov distance to its model and flag misfits at the 5% significance level."""
    models = MODELS | {"resonance": RESONANCE, "uniform": Beta(1, 1)}
    distances_df = model_checks.kolmogorov_distance(
        _read_draws(spark, data_dir), "x", "series", models
    )
    return distances_df.withColumn(
        "misfit", F.col("distance") * F.sqrt("n") > math.sqrt(math.log(2 / 0.05) / 2)
    )


def quantile_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reading to the same quantile of a Cauchy, an exponential and a normal distribution."""
    targets = {
        "as_cauchy": RESONANCE,
        "as_exponential": MODELS["exponential"],
        "as_normal": MODELS["normal"],
    }
    draws_df = _read_draws(spark, data_dir).select("draw_id", "series", "x")
    return model_checks.quantile_map(draws_df, "x", targets, _SERIES).drop("x")


def continuous_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the resonance readings with their Cauchy model, using 300 bins over ``CORE_RANGE``."""
    resonance_df = _read_draws(spark, data_dir).where("series = 'resonance'")
    comparison_df = model_checks.compare_continuous_model(
        resonance_df, "x", RESONANCE, 300, CORE_RANGE
    )
    return comparison_df.withColumnRenamed("count", "readings").drop(
        "lower_edge", "upper_edge"
    )


def resonance_peak_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Cauchy peak and full width of each series by maximum likelihood."""
    return fit_cauchy(_read_draws(spark, data_dir), "x", _SERIES)


def running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean of each series. It does not converge for heavy-tailed data such as Cauchy draws."""
    return ordered.running_mean(_read_draws(spark, data_dir), "x", _RECORDED, _SERIES)


def checkpoint_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' running median at up to 200 checkpoints. It converges even when the mean does not."""
    return percentiles.checkpoint_medians(
        _read_draws(spark, data_dir), "x", _RECORDED, _SERIES, points=200
    )


def error_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series' standard error of the mean scales as ``1 / sqrt(sample_size)``."""
    return stability.compute_error_scaling(
        _read_draws(spark, data_dir), "x", _RECORDED, SAMPLE_SIZES, _SERIES
    )


def _read_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_draws")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_draws(spark, data_dir).where(
        (F.col("series") == "uniform") & is_finite("x") & is_finite("y")
    )
