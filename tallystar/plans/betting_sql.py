"""DuckDB reference queries for the betting jobs."""

from tallystar.plans.common_sql import histogram

_BETS = "(SELECT DISTINCT * FROM bet_ledger)"
_FLIPS = f"(FROM {_BETS} WHERE landed IN ('heads', 'tails'))"
_SESSION_WINDOW = (
    "WINDOW session AS (PARTITION BY strategy, bettor_id ORDER BY step_no)"
)

_SESSION_STEPS = f"""(
    SELECT *, min(step_no) FILTER (balance_before < stake) OVER (PARTITION BY strategy, bettor_id) AS shortfall_step,
           coalesce(step_no < shortfall_step, true) AS completed
    FROM (SELECT *, row_number() OVER session AS steps_done,
                 1000 + sum(coalesce(net_change, 0)) OVER session AS balance,
                 balance - coalesce(net_change, 0) AS balance_before
          FROM {_BETS} {_SESSION_WINDOW})
)"""

FIRST_SHORTFALL = f"""
SELECT strategy, bettor_id, shortfall_step IS NOT NULL AS ruined, shortfall_step,
       max(stake) FILTER (step_no = shortfall_step) AS stake_required, count(*) FILTER (completed) AS steps_completed,
       1000 + coalesce(sum(net_change) FILTER (completed), 0) AS final_balance
FROM {_SESSION_STEPS} GROUP BY ALL
"""

BETTING_STRATEGY_STUDY = f"""
SELECT strategy, count(*) AS sessions, count(*) FILTER (s.ruined) AS ruined,
       count(*) FILTER (NOT s.ruined) AS survivors,
       avg(s.ruined::INT) AS ruin_rate, coalesce(avg(steps_completed) FILTER (s.ruined), 0) AS mean_steps_ruined,
       avg(final_balance) AS mean_final, coalesce(avg(final_balance) FILTER (NOT s.ruined), 0) AS mean_final_survivors,
       median(final_balance::DOUBLE) AS median_final
FROM ({FIRST_SHORTFALL}) AS s GROUP BY strategy
"""

RUIN_SURVIVAL_CURVE = f"""
WITH ends AS (
    SELECT strategy, coalesce(max(steps_done) FILTER (step_no = shortfall_step), count(*)) AS bet_no,
           shortfall_step IS NOT NULL AS lost
    FROM {_SESSION_STEPS} GROUP BY strategy, bettor_id, shortfall_step
), counted AS (
    SELECT strategy, mark.bet_no, count(*) AS at_risk, count(*) FILTER (ends.bet_no = mark.bet_no AND lost) AS ruined,
           count(*) FILTER (ends.bet_no = mark.bet_no AND NOT lost) AS stopped
    FROM (SELECT DISTINCT strategy, bet_no FROM ends) AS mark JOIN ends USING (strategy)
    WHERE ends.bet_no >= mark.bet_no GROUP BY ALL
)
SELECT *, product(1 - ruined / at_risk) OVER (PARTITION BY strategy ORDER BY bet_no) AS survival FROM counted
"""

# Amounts are in units of the base stake of 0.10.
MARTINGALE_BACKTEST = f"""
WITH called AS (
    SELECT rule, bettor_id, row_number() OVER turn AS number,
           landed = IF(rule = 'modified' AND sum(IF(landed = 'heads', 1, -1)) OVER earlier > 0, 'tails', 'heads') AS won
    FROM {_FLIPS}, (VALUES ('classic'), ('modified')) AS rules(rule)
    WINDOW turn AS (PARTITION BY rule, bettor_id ORDER BY step_no),
           earlier AS (PARTITION BY rule, bettor_id ORDER BY step_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
), staked AS (
    SELECT *, pow(2, least(40, number - 1 - coalesce(max(number) FILTER (won) OVER earlier, 0)))::BIGINT AS stake,
           IF(won, stake, -stake) AS change
    FROM called
    WINDOW earlier AS (PARTITION BY rule, bettor_id ORDER BY number ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
), booked AS (
    SELECT *, (10000 + sum(change) OVER (PARTITION BY rule, bettor_id ORDER BY number))::BIGINT AS balance FROM staked
), judged AS (
    SELECT *, bool_and(stake <= balance - change) OVER (PARTITION BY rule, bettor_id ORDER BY number) AS played
    FROM booked
)
SELECT rule, bettor_id, NOT bool_and(played) AS ruined, count(*) FILTER (played) AS flips_played,
       count(*) FILTER (played AND won) AS wins,
       (0.1 * arg_max(balance, number) FILTER (played))::DECIMAL(38, 2) AS final_balance,
       (0.1 * greatest(10000, max(balance) FILTER (played)))::DECIMAL(38, 2) AS peak_balance
FROM judged GROUP BY rule, bettor_id
"""

RUNNING_BALANCES = f"""
SELECT strategy, bettor_id, step_no, balance_before, balance FROM {_SESSION_STEPS}
"""

COHORT_EXAMPLES = f"""
WITH chosen AS (
    SELECT strategy, bettor_id, ruined FROM ({FIRST_SHORTFALL})
    QUALIFY row_number() OVER (PARTITION BY strategy, ruined ORDER BY bettor_id) <= IF(ruined, 3, 5)
)
SELECT chosen.*, steps_done, balance FROM chosen JOIN {_SESSION_STEPS} USING (strategy, bettor_id) WHERE completed
UNION ALL
SELECT *, 0, 1000 FROM chosen
"""

_SESSION_OUTCOMES = f"""(
    SELECT 'ruin_steps' AS measure, strategy, steps_completed::DOUBLE AS x FROM ({FIRST_SHORTFALL}) WHERE ruined
    UNION ALL
    SELECT 'survivor_balance', strategy, final_balance FROM ({FIRST_SHORTFALL}) WHERE NOT ruined AND final_balance >= 0
)"""

_SHARED_BOUNDS = f"""(
    SELECT DISTINCT measure, strategy, 0 AS lo, 39 AS bins,
           max(x) OVER (PARTITION BY measure) + IF(measure = 'ruin_steps', 100, 50) AS hi
    FROM {_SESSION_OUTCOMES}
)"""

SESSION_OUTCOME_HISTOGRAMS = f"""
SELECT measure, strategy, bin, lower_edge, hits AS sessions, density
FROM {histogram("measure, strategy", _SESSION_OUTCOMES, _SHARED_BOUNDS)}
"""

LOSS_STREAKS = f"""
WITH settled AS (
    SELECT *, row_number() OVER (PARTITION BY bettor_id ORDER BY step_no)
              - row_number() OVER (PARTITION BY bettor_id, net_change < 0 ORDER BY step_no) AS island
    FROM {_BETS} WHERE net_change IS NOT NULL
)
SELECT bettor_id, min(step_no) AS first_step, max(step_no) AS last_step, count(*) AS losses,
       -first(net_change ORDER BY step_no) AS base, base * (pow(2, losses) - 1) AS exposure,
       base * pow(2, losses) AS next_stake, exposure + next_stake > 1000 AS over_budget
FROM settled WHERE net_change < 0 GROUP BY bettor_id, island
"""

STREAK_LENGTH_CHECK = f"""
WITH runs AS ({LOSS_STREAKS})
SELECT losses, count(bettor_id) AS streaks, count(bettor_id) / max(n) AS frequency, pow(0.5, losses) AS fair_frequency
FROM (SELECT count(*) AS n, unnest(generate_series(min(losses), max(losses))) AS losses FROM runs)
LEFT JOIN runs USING (losses) GROUP BY losses
"""

DOUBLING_DISCIPLINE = f"""
SELECT strategy, count(*) AS bets_after_loss, count(*) FILTER (stake = 2 * last_stake::DECIMAL(28, 2)) AS doubled,
       doubled / bets_after_loss AS doubled_share
FROM (SELECT *, lag(stake) OVER session AS last_stake FROM {_BETS} {_SESSION_WINDOW} QUALIFY lag(net_change) OVER session < 0)
GROUP BY strategy
"""

LAGGING_SIDE_CHECK = f"""
WITH tallied AS (
    SELECT *, count(*) FILTER (landed = 'heads') OVER earlier - count(*) FILTER (landed = 'tails') OVER earlier AS ahead
    FROM {_FLIPS}
    WINDOW earlier AS (PARTITION BY strategy, bettor_id ORDER BY step_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
)
SELECT strategy, ['tails_ahead', 'level', 'heads_ahead'][sign(ahead) + 2] AS tally, count(*) AS flips,
       count(*) FILTER (landed = 'heads') AS heads, heads / flips AS heads_rate
FROM tallied GROUP BY strategy, tally
"""

HEADS_RATE_CONVERGENCE = f"""
SELECT bettor_id, step_no, count(*) OVER so_far AS k, count(*) FILTER (landed = 'heads') OVER so_far AS hits,
       hits / k AS estimate, abs(estimate - 0.5) AS abs_error, 2 * abs_error AS rel_error, 1 / sqrt(k) AS band
FROM {_FLIPS} WINDOW so_far AS (PARTITION BY bettor_id ORDER BY step_no)
"""

SHORTFALL_ALERT_STREAM = f"""
SELECT strategy, bettor_id, shortfall_step, stake_required, final_balance AS balance
FROM ({FIRST_SHORTFALL}) WHERE ruined
"""
