"""Jobs that analyse recorded coin-flip bets under martingale strategies, which double the stake after each loss."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.labels import map_lookup
from tallystar.functions.numeric import safe_divide
from tallystar.operators import ledgers
from tallystar.operators.histograms import frequency_table, histogram
from tallystar.operators.ordered import with_lag
from tallystar.operators.stability import compute_proportion_convergence
from tallystar.plans.inputs import read_table, stream_table
from tallystar.sources.scratch import new_scratch_path, materialize, scratch_scope
from tallystar.sources.snapshots import save_result
from tallystar.streaming.shortfalls import live_shortfall_alerts

BANKROLL = Decimal("1000.00")
BASE_STAKE = Decimal("0.10")
SESSION = ["strategy", "bettor_id"]
BETS = ledgers.LedgerSpec(
    SESSION, step="step_no", required="stake", change="net_change", opening=BANKROLL
)

_RUIN_TERMS = {"failures": "ruined", "failure_rate": "ruin_rate"}

# Padding added to each measure's maximum to get the upper bound of its histogram.
_HEADROOM = {"ruin_steps": 100.0, "survivor_balance": 50.0}


def first_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each session's first bet whose stake exceeds the available balance, if any."""
    outcomes_df = ledgers.find_first_shortfall(_read_bets(spark, data_dir), BETS)
    return outcomes_df.withColumnRenamed("amount_required", "stake_required").drop(
        "last_step"
    )


@scratch_scope()
def betting_strategy_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each strategy's ruin rate, time to ruin and final balances. Also saves a ``sessions`` table."""
    sessions_df = materialize(first_shortfall(spark, data_dir))
    result_df = ledgers.summarize_cohort_outcomes(
        sessions_df, ["strategy"], "ruined", "steps_completed", "final_balance"
    )
    column_renames = _RUIN_TERMS | {
        "members": "sessions",
        "mean_steps_failed": "mean_steps_ruined",
    }
    return save_result(
        "betting_strategy_study",
        result_df.withColumnsRenamed(column_renames),
        output,
        sessions=sessions_df,
    )


def ruin_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each strategy's survival curve by bet number, treating sessions that stop before ruin as censored."""
    outcomes_df = ledgers.find_first_shortfall(_read_bets(spark, data_dir), BETS)
    return ledgers.survival_curve(outcomes_df, ["strategy"]).withColumnRenamed(
        "step_no", "bet_no"
    )


@scratch_scope()
def martingale_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest both martingale rules on each bettor's recorded flips, so they are compared on identical outcomes.

    The classic rule always bets on heads. The modified rule bets on the side that has landed less often so far.
    A ``by_rule`` summary is saved with the result.
    """
    is_heads = F.col("landed") == "heads"
    flips_df = ledgers.with_prior_lead(
        _flips(spark, data_dir), ["bettor_id"], "step_no", is_heads, ranged=True
    )
    win_conditions = {"classic": F.col("hit"), "modified": F.expr("hit = (lead <= 0)")}
    backtest_df = ledgers.backtest_martingale(
        flips_df.withColumns(win_conditions),
        ["bettor_id"],
        "step_no",
        [*win_conditions],
        BANKROLL,
        BASE_STAKE,
    )
    backtest_df = materialize(backtest_df.withColumnRenamed("played", "flips_played"))
    by_rule_df = ledgers.summarize_cohort_outcomes(
        backtest_df, ["rule"], "ruined", "flips_played", "final_balance"
    )
    column_renames = _RUIN_TERMS | {
        "members": "bettors",
        "mean_steps_failed": "mean_flips_ruined",
    }
    return save_result(
        "martingale_backtest",
        backtest_df,
        output,
        by_rule=by_rule_df.withColumnsRenamed(column_renames),
    )


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's balance before and after every bet, including bets placed on credit."""
    balances_df = ledgers.running_balances(_read_bets(spark, data_dir), BETS)
    return balances_df.select(*SESSION, "step_no", "balance_before", "balance")


def cohort_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance histories of each strategy's first five surviving and first three ruined sessions."""
    return ledgers.sample_balance_histories(
        _read_bets(spark, data_dir), BETS, ["strategy"], survivors=5, ruined=3
    )


def session_outcome_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of time to ruin and survivors' final balances, using the same bins for all strategies."""
    outcomes_df = first_shortfall(spark, data_dir).selectExpr(
        "IF(ruined, 'ruin_steps', 'survivor_balance') AS measure",
        "strategy",
        "IF(ruined, double(steps_completed), double(final_balance)) AS value",
    )
    outcomes_df = materialize(outcomes_df.where("value >= 0"))
    bounds_df = outcomes_df.groupBy("measure").agg(
        F.lit(0.0).alias("low"),
        (F.max("value") + map_lookup("measure", _HEADROOM)).alias("high"),
    )
    return histogram(
        outcomes_df, "value", 39, ["measure", "strategy"], bounds_df
    ).selectExpr(
        "measure", "strategy", "bin", "lower_edge", "count AS sessions", "density"
    )


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loss streak, its martingale exposure, and whether that plus the next stake exceeds the bankroll."""
    return ledgers.find_loss_streaks(
        _read_bets(spark, data_dir), ["bettor_id"], "step_no", "net_change", BANKROLL
    )


def streak_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency of each loss streak length with the geometric distribution for a fair coin."""
    length_counts_df = frequency_table(
        loss_streaks(spark, data_dir), "losses"
    ).withColumnRenamed("count", "streaks")
    return length_counts_df.withColumn("fair_frequency", F.pow(0.5, "losses"))


def doubling_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each strategy's bettors double their stake after a loss."""
    lag_columns = {"last_stake": "stake", "last_change": "net_change"}
    bets_df = with_lag(
        _read_bets(spark, data_dir).select(BETS.columns),
        lag_columns,
        ["step_no"],
        SESSION,
        distinct=True,
    )
    return (
        bets_df.where("last_change < 0")
        .groupBy("strategy")
        .agg(
            F.count("*").alias("bets_after_loss"),
            F.expr("count_if(stake = 2 * last_stake) AS doubled"),
        )
        .withColumn("doubled_share", safe_divide("doubled", "bets_after_loss"))
    )


def lagging_side_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the gambler's fallacy by computing the heads rate when heads is ahead, behind or tied."""
    flips_df = ledgers.with_prior_lead(
        _flips(spark, data_dir), SESSION, "step_no", F.col("landed") == "heads"
    )
    lead_category = F.expr(
        "CASE WHEN lead > 0 THEN 'heads_ahead' WHEN lead < 0 THEN 'tails_ahead' ELSE 'level' END AS tally"
    )
    counts_df = flips_df.groupBy("strategy", lead_category).agg(
        F.count("*").alias("flips"), F.count_if("hit").alias("heads")
    )
    return counts_df.withColumn("heads_rate", safe_divide("heads", "flips"))


def heads_rate_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the convergence of each bettor's running heads rate to 0.5."""
    is_heads = F.col("landed") == "heads"
    return compute_proportion_convergence(
        _flips(spark, data_dir),
        is_heads,
        ["step_no"],
        0.5,
        by=["bettor_id"],
        distinct=True,
    )


def shortfall_alert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the bets as a stream and return an alert for each session in which a stake exceeded the balance."""
    output_path = output or new_scratch_path(spark, "shortfall-stream")
    alerts_df = live_shortfall_alerts(
        stream_table(spark, data_dir, "bet_ledger"), BETS, output_path
    ).catch_up()
    return alerts_df.withColumnsRenamed(
        {"amount_required": "stake_required", "final_balance": "balance"}
    )


def _read_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bet_ledger")


def _flips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_bets(spark, data_dir).where(F.col("landed").isin("heads", "tails"))
