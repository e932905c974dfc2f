"""Running balances, ruin analysis and streaks over ledgers of gains and losses. Duplicate rows count once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import MONEY_TOTAL, ColumnOrName, column, safe_divide
from tallystar.operators.groups import null_safe_join
from tallystar.operators.joins import join_group_aggregates
from tallystar.operators.ordered import with_running_sums, top_per_group
from tallystar.operators.percentiles import medians
from tallystar.operators.ranges import RANGE_COL, RangePartitioner
from tallystar.sources.scratch import materialize

# After this many doublings even one cent exceeds any monetary amount, and the power of two still fits in a long.
_MAX_DOUBLINGS = 61

# Running counts tracked by a backtest: all bets, settled bets (known outcome) and winning bets.
_COUNT_COLUMNS = ("_number", "_settled", "_wins")


@dataclass(frozen=True)
class LedgerSpec:
    """Column mapping for reading a table as a ledger.

    Each `step` of a `session` needs a balance of at least `required` and then adds `change` to the balance.
    `opening` is the balance before the first step, or the name of a column that holds it per session.
    """

    session: Sequence[str]
    step: str
    required: str
    change: str
    opening: Decimal | str

    @property
    def columns(self) -> list[str]:
        opening_cols = [self.opening] if isinstance(self.opening, str) else []
        return [*self.session, self.step, self.required, self.change, *opening_cols]

    @property
    def opening_balance(self) -> Column:
        return (
            F.col(self.opening)
            if isinstance(self.opening, str)
            else F.lit(self.opening)
        )


def running_balances(df: DataFrame, ledger: LedgerSpec) -> DataFrame:
    """Return each step with its running ``steps_done`` count and exact ``balance_before`` and closing ``balance``."""
    amounts = {"steps_done": F.lit(1), "balance": ledger.change}
    cumulative = with_running_sums(
        df.select(ledger.columns), amounts, [ledger.step], ledger.session, distinct=True
    )
    balance = ledger.opening_balance + F.col("balance")
    return cumulative.withColumns(
        {
            "balance": balance.cast(MONEY_TOTAL),
            "balance_before": (balance - F.zeroifnull(ledger.change)).cast(MONEY_TOTAL),
        }
    )


def find_first_shortfall(df: DataFrame, ledger: LedgerSpec) -> DataFrame:
    """Find the first step in each session whose opening balance is strictly below the required amount.

    A session with a shortfall is marked ``ruined``, and ``steps_completed`` and ``final_balance`` cover only the
    preceding steps. For a surviving session they cover all steps through ``last_step``; the balance after that
    step is not checked.
    """
    shortfall_step = F.when(
        F.col("balance_before") < F.col(ledger.required), F.col(ledger.step)
    )
    return (
        running_balances(df, ledger)
        .withColumn("_short", shortfall_step)
        .groupBy(*ledger.session)
        .agg(
            F.min("_short").isNotNull().alias("ruined"),
            F.min("_short").alias("shortfall_step"),
            F.min_by(ledger.required, "_short").alias("amount_required"),
            F.coalesce(F.min_by("steps_done", "_short") - 1, F.max("steps_done")).alias(
                "steps_completed"
            ),
            F.coalesce(
                F.min_by("balance_before", "_short"), F.max_by("balance", ledger.step)
            ).alias("final_balance"),
            F.max(ledger.step).alias("last_step"),
        )
    )


def survival_curve(outcomes: DataFrame, cohort: Sequence[str]) -> DataFrame:
    """Estimate each cohort's Kaplan-Meier ``survival`` through ``step_no`` from `find_first_shortfall` output.

    A session is either ``ruined`` at its shortfall step or censored (``stopped``) after its last step.
    ``at_risk`` counts the sessions that reached the step. N steps allow at most sqrt(2N) distinct session
    lengths, which bounds the size of the window partitions.
    """
    event_counts = outcomes.groupBy(
        *cohort, F.expr("steps_completed + int(ruined) AS step_no")
    ).agg(
        F.count_if("ruined").alias("ruined"),
        F.count_if(~F.col("ruined")).alias("stopped"),
    )
    cohort_window = Window.partitionBy(*cohort)
    at_risk = F.sum(F.col("ruined") + F.col("stopped")).over(
        cohort_window.orderBy(F.desc("step_no"))
    )
    life_table = event_counts.select(
        *cohort, "step_no", at_risk.alias("at_risk"), "ruined", "stopped"
    )
    return life_table.withColumn(
        "survival",
        F.product(1 - safe_divide("ruined", "at_risk")).over(
            cohort_window.orderBy("step_no")
        ),
    )


def backtest_martingale(
    bets: DataFrame,
    by: Sequence[str],
    step: str,
    won: str | Sequence[str],
    bankroll: Decimal,
    base_stake: Decimal,
) -> DataFrame:
    """Backtest a martingale on each sequence of recorded bets: start at `base_stake` and double after each loss.

    Play stops, marked ``ruined``, before any stake that exceeds the balance. Also returns the bets ``played``,
    ``wins``, ``final_balance`` and ``peak_balance``. If `won` is a list of columns, each is backtested separately
    and identified by ``rule``. Bets that still have `RANGE_COL` from `with_prior_lead` are not shuffled again.

    Bets are not replayed sequentially. A win recovers all losses since the previous win and nets `base_stake`, so
    the cumulative win count determines the balance and the longest affordable run of bets. Ruin occurs in the
    first run that exceeds that length.
    """
    is_single_rule = isinstance(won, str)
    bankroll_units = int(bankroll // base_stake)
    game_keys = ["_rule", *by]
    candidate_runs = materialize(
        _find_candidate_runs(
            bets, by, step, [won] if is_single_rule else won, bankroll_units
        )
    )
    runs = _merge_runs_across_ranges(candidate_runs, game_keys)
    max_bets = _max_affordable_bets(bankroll_units, "_earlier")
    ruined = F.col("_length") > max_bets
    bets_placed = F.least("_length", max_bets)
    recovered = F.col("_won") & ~ruined
    wins = F.col("_earlier") + recovered.cast("int")
    lost_units = F.when(recovered, 0).otherwise(F.pow(2, bets_placed).cast("long") - 1)
    outcome = F.struct(
        ruined.alias("ruined"),
        (F.col("_before") + bets_placed).alias("played"),
        wins.alias("wins"),
        ((wins - lost_units) * base_stake + bankroll)
        .cast(MONEY_TOTAL)
        .alias("final_balance"),
        (wins * base_stake + bankroll).cast(MONEY_TOTAL).alias("peak_balance"),
    )
    final_outcome = F.coalesce(
        F.min_by(outcome, F.when(ruined, F.col("_earlier"))),
        F.max_by(outcome, "_earlier"),
    )
    outcomes = (
        runs.groupBy(*game_keys)
        .agg(final_outcome.alias("_ending"))
        .select(*game_keys, "_ending.*")
    )
    return (
        outcomes.drop("_rule")
        if is_single_rule
        else outcomes.withColumnRenamed("_rule", "rule")
    )


def _max_affordable_bets(bankroll_units: int, wins_col: str) -> Column:
    """Return the most consecutive bets a balance of n base stakes covers: the largest k with 2^k - 1 <= n."""
    return F.expr(f"length(bin({bankroll_units} + {wins_col} + 1)) - 1")


def _find_candidate_runs(
    bets: DataFrame,
    by: Sequence[str],
    step: str,
    rules: Sequence[str],
    bankroll_units: int,
) -> DataFrame:
    """Find the few runs in each range that could end a game. A run is a losing streak plus its closing win, if any.

    Candidates are runs at range boundaries, which may extend into an adjacent range, and runs too long to afford
    given only the wins within the range. Each has the range-local `_COUNT_COLUMNS` at its end and, with the
    ``_before`` suffix, at its start. All rules share one sort.
    """
    if RANGE_COL not in bets.columns:
        bets = RangePartitioner.plan(bets, [step], by).label(bets)
    range_window = RangePartitioner(by, [step]).window
    running_window, preceding_window = (
        range_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, -1)
    )

    running_cols = {"_last": F.lead(F.lit(False), default=True).over(range_window)}
    run_start_cols = {}
    stack_args = []
    for i, rule in enumerate(rules):
        won, starts_run_col = F.col(rule), f"_opens_{i}"
        running_cols[starts_run_col] = won.isNotNull() & F.coalesce(
            F.last(won, ignorenulls=True).over(preceding_window), F.lit(True)
        )
        stack_args.append(F.lit(rule))
        for name, condition in zip(_COUNT_COLUMNS, [F.lit(True), won.isNotNull(), won]):
            count_col = f"{name}_{i}"
            before_col = f"{name}_before_{i}"
            running_cols[count_col] = F.count_if(condition).over(running_window)
            run_start_cols[before_col] = F.max(
                F.when(F.col(starts_run_col), F.col(count_col) - condition.cast("int"))
            ).over(running_window)
            stack_args += [count_col, before_col]

    output_cols = [
        name + suffix for name in _COUNT_COLUMNS for suffix in ("", "_before")
    ]
    per_rule = F.stack(F.lit(len(rules)), *stack_args).alias("_rule", *output_cols)
    with_counts = (
        bets.withColumns(running_cols)
        .withColumns(run_start_cols)
        .withColumnRenamed(RANGE_COL, "_part")
    )
    ends_in_win = F.expr("_wins > _wins_before")
    may_span_ranges = F.expr("_part > 0 AND _wins_before = 0")
    too_long = F.expr("_settled - _settled_before") > _max_affordable_bets(
        bankroll_units, "_wins_before"
    )
    return with_counts.select(*by, "_part", "_last", per_rule).where(
        F.col("_last") | ends_in_win & (may_span_ranges | too_long)
    )


def _merge_runs_across_ranges(
    candidate_runs: DataFrame, game_keys: Sequence[str]
) -> DataFrame:
    """Merge candidate runs across ranges, with each run's prior bet (``_before``) and win (``_earlier``) counts."""
    range_totals = {
        f"{name}_ranges": F.expr(f"IF(_last, {name}, 0)") for name in _COUNT_COLUMNS
    }
    global_counts = {
        name
        + suffix: F.col(name + suffix)
        + F.col(f"{name}_ranges")
        - range_totals[f"{name}_ranges"]
        for name in _COUNT_COLUMNS
        for suffix in ("", "_before")
    }
    return (
        with_running_sums(candidate_runs, range_totals, ["_part", "_number"], game_keys)
        .withColumns(global_counts)
        .groupBy(*game_keys, F.col("_wins_before").alias("_earlier"))
        .agg(
            F.expr("min(_number_before) AS _before"),
            F.expr("max(_settled) - min(_settled_before) AS _length"),
            F.expr("max(_wins > _wins_before) AS _won"),
        )
    )


def sample_balance_histories(
    df: DataFrame,
    ledger: LedgerSpec,
    cohort: Sequence[str],
    survivors: int,
    ruined: int,
) -> DataFrame:
    """Return the ``balance`` history from step 0 for each cohort's first few surviving and ruined sessions."""
    outcomes = find_first_shortfall(df, ledger).select(
        *ledger.session, "ruined", "steps_completed"
    )
    top_sessions = top_per_group(
        outcomes, max(survivors, ruined), ledger.session, [*cohort, "ruined"]
    )
    sampled_sessions = materialize(
        top_sessions.where(f"rank <= IF(ruined, {ruined}, {survivors})").drop("rank")
    )

    steps = join_group_aggregates(
        df, sampled_sessions.select(*ledger.session), ledger.session, "left_semi"
    )
    # The first step also emits a step 0 row with the opening balance.
    points = F.expr(
        "inline(slice(array(struct(steps_done, balance), struct(0L AS steps_done, balance_before AS balance)),"
        " 1, IF(steps_done = 1, 2, 1)))"
    )
    histories = running_balances(steps, ledger).select(*ledger.session, points)
    completed = join_group_aggregates(
        histories, sampled_sessions, ledger.session
    ).where("steps_done <= steps_completed")
    return completed.select(*ledger.session, "ruined", "steps_done", "balance")


def summarize_cohort_outcomes(
    df: DataFrame,
    cohort: Sequence[str],
    failed: ColumnOrName,
    steps: str,
    final_value: str,
) -> DataFrame:
    """Summarize failures, steps to failure and final values per cohort, given one row per entity.

    The mean of an empty subgroup is 0.
    """
    failed = F.coalesce(column(failed), F.lit(False))

    def mean_if(value: str, condition: Column) -> Column:
        filtered = F.when(condition, F.col(value))
        return F.zeroifnull(safe_divide(F.sum(filtered), F.count(filtered)))

    summary = df.groupBy(*cohort).agg(
        F.count("*").alias("members"),
        F.count_if(failed).alias("failures"),
        F.count_if(~failed).alias("survivors"),
        safe_divide(F.count_if(failed), F.count("*")).alias("failure_rate"),
        mean_if(steps, failed).alias("mean_steps_failed"),
        mean_if(final_value, F.lit(True)).alias("mean_final"),
        mean_if(final_value, ~failed).alias("mean_final_survivors"),
    )
    return null_safe_join(
        summary, medians(df, final_value, cohort, "median_final"), cohort, "left"
    )


def find_loss_streaks(
    df: DataFrame, by: Sequence[str], step: str, change: str, budget: Decimal
) -> DataFrame:
    """Find each maximal losing streak and its cost under a martingale starting at its first loss (``base``).

    ``exposure`` is the total lost, ``next_stake`` is the following bet, and ``over_budget`` is true if their sum
    exceeds `budget`. Steps with a null `change` neither extend nor end a streak.
    """
    settled = df.select(*by, step, change).dropna(subset=change)
    is_loss = F.col(change) < 0
    streaks = (
        with_running_sums(
            settled, {"_run": (~is_loss).cast("int")}, [step], by, distinct=True
        )
        .where(is_loss)
        .groupBy(*by, "_run")
        .agg(
            F.min(step).alias("first_step"),
            F.max(step).alias("last_step"),
            F.count("*").alias("losses"),
            (-F.min_by(change, step)).alias("base"),
        )
    )
    required_funds = F.expr(
        f"base * (shiftleft(2L, int(least(losses, {_MAX_DOUBLINGS}))) - 1)"
    )
    return streaks.drop("_run").withColumns(
        {
            "exposure": F.expr("base * (pow(2, losses) - 1)"),
            "next_stake": F.expr("base * pow(2, losses)"),
            "over_budget": required_funds > budget,
        }
    )


def with_prior_lead(
    df: DataFrame, by: Sequence[str], step: str, hit: Column, *, ranged: bool = False
) -> DataFrame:
    """Return each step with its ``hit`` flag and ``lead``: hits minus misses over strictly earlier steps.

    With `ranged`, the output keeps the `RANGE_COL` used for sorting, so a later window over it needs no shuffle.
    """
    delta = F.expr("IF(hit, 1, -1)")
    steps = df.select(*by, step, hit.alias("hit"))
    if ranged:
        # Placeholder: `with_running_sums` populates this column and preserves all input columns.
        steps = steps.withColumn(RANGE_COL, F.lit(0))
    cumulative = with_running_sums(steps, {"lead": delta}, [step], by, distinct=True)
    return cumulative.withColumn("lead", F.col("lead") - delta)
