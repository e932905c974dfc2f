"""Bayesian estimates of whether an applicant is a strong fit for a role type, based on application outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.labels import map_lookup
from tallystar.functions.odds import total_probability
from tallystar.operators import beliefs
from tallystar.operators.beliefs import BeliefModel, Outcome
from tallystar.operators.mixture_fit import fit_two_class_mixture
from tallystar.plans.inputs import read_table, stream_table
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.snapshots import save_result
from tallystar.streaming.monitors import live_beliefs

# Prior probability of a strong fit per role type, and the likelihood of each outcome with and without a fit.
PRIORS = {"A": 0.20, "B": 0.10, "C": 0.08}
REJECTION = Outcome("rejections", "rejection", if_true=0.55, if_false=0.92)
INTERVIEW = Outcome("interviews", None, if_true=0.45, if_false=0.08)
MODEL = BeliefModel((REJECTION, INTERVIEW))

# Target probability of getting at least one interview.
TARGET_CHANCE = 0.8

SEARCH = ["applicant_id", "role_type"]

_OUTCOMES = "application_outcomes"


def job_search_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each search's posterior probability of a strong fit and the number of further applications needed."""
    result = (
        _compute_final_beliefs(spark, data_dir)
        .withColumn("applications_needed", _applications_needed())
        .drop("prior")
    )
    return save_result("job_search_study", result, output)


def discouraged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches whose posterior probability of a strong fit is less than half the prior."""
    return (
        _compute_final_beliefs(spark, data_dir)
        .where("belief < prior / 2")
        .select(*SEARCH, "prior", "belief", "belief_drop")
    )


def next_outcome_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's posterior after one more rejection or interview, and the probability of each outcome."""
    scenarios = beliefs.next_outcome_scenarios(
        _compute_final_beliefs(spark, data_dir), MODEL
    )
    return scenarios.select(*SEARCH, "belief", "next_outcome", "chance", "belief_after")


def applications_needed_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applications needed to reach `TARGET_CHANCE` at each role type's average interview rate."""
    by_role = _compute_final_beliefs(spark, data_dir).groupBy("role_type")
    role_stats = by_role.agg(
        F.count("*").alias("searches"), F.avg("interview_rate").alias("interview_rate")
    )
    return role_stats.withColumn("applications_needed", _applications_needed())


def interview_chance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's probability of at least one interview for 1 to 20 further applications."""
    return beliefs.success_curve(
        _compute_final_beliefs(spark, data_dir), "interview_rate", 20, TARGET_CHANCE
    ).selectExpr(
        *SEARCH,
        "attempts AS applications",
        "interview_rate",
        "chance",
        "reaches_target",
    )


def belief_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's prior probability of a strong fit and its posterior after every outcome."""
    events = _add_prior(read_table(spark, data_dir, _OUTCOMES))
    return beliefs.belief_trajectory(
        events, MODEL, SEARCH, ["occurred_at", "event_id"]
    ).drop("occurred_at")


def outcome_likelihood_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the priors and rejection likelihoods to the outcomes in 20 iterations, starting from the assumed values."""
    fit = fit_two_class_mixture(
        _compute_final_beliefs(spark, data_dir),
        "role_type",
        REJECTION.tally,
        INTERVIEW.tally,
        priors=PRIORS,
        hit_if_true=REJECTION.if_true,
        hit_if_false=REJECTION.if_false,
        iterations=20,
    )
    return fit.withColumnsRenamed(
        {
            "entities": "searches",
            "hit_if_true": "p_reject_fit",
            "hit_if_false": "p_reject_unfit",
        }
    )


def belief_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the outcomes into a table of each search's current posterior probability of a strong fit."""
    location = output or new_scratch_path(spark, "belief-stream")
    events = _add_prior(stream_table(spark, data_dir, _OUTCOMES))
    return live_beliefs(
        events, MODEL, SEARCH, "event_id", "occurred_at", location
    ).catch_up()


def _add_prior(events: DataFrame) -> DataFrame:
    return events.where(F.col("role_type").isin(*PRIORS)).withColumn(
        "prior", map_lookup("role_type", PRIORS)
    )


def _compute_final_beliefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's final posterior and the expected interview rate it implies."""
    events = (
        read_table(spark, data_dir, _OUTCOMES)
        .select("event_id", *SEARCH, "outcome")
        .distinct()
    )
    posteriors = beliefs.final_beliefs(_add_prior(events), MODEL, SEARCH)
    return posteriors.withColumn(
        "interview_rate",
        total_probability("belief", INTERVIEW.if_true, INTERVIEW.if_false),
    )


def _applications_needed() -> Column:
    return beliefs.attempts_to_target("interview_rate", TARGET_CHANCE).cast("int")
