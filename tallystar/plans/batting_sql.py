"""DuckDB reference queries for the batting jobs."""

_SEASON_TOTALS = """(
    SELECT league_id, player_id, season, sum(hits) AS h, sum(at_bats) AS n
    FROM (SELECT DISTINCT * FROM batting_lines) WHERE at_bats > 0 AND hits >= 0 AND hits <= at_bats GROUP BY ALL
)"""


def _build_reversals_query(pair_condition: str) -> str:
    return f"""
SELECT league_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS shared_seasons,
       count(*) FILTER (a.h * b.n > b.h * a.n) AS wins_a, count(*) FILTER (a.h * b.n < b.h * a.n) AS wins_b,
       sum(a.h) / sum(a.n) AS pooled_a, sum(b.h) / sum(b.n) AS pooled_b,
       wins_a = shared_seasons AND sum(a.h) * sum(b.n) < sum(b.h) * sum(a.n)
           OR wins_b = shared_seasons AND sum(a.h) * sum(b.n) > sum(b.h) * sum(a.n) AS reversal
FROM {_SEASON_TOTALS} AS a JOIN {_SEASON_TOTALS} AS b USING (league_id, season)
WHERE {pair_condition} GROUP BY league_id, a.player_id, b.player_id HAVING count(*) >= 2
"""


SIMPSON_PARADOX_STUDY = _build_reversals_query("a.player_id < b.player_id")

REVERSALS_AGAINST_REGULARS = _build_reversals_query(
    f"""a.player_id <> b.player_id AND a.player_id = (
    SELECT player_id FROM {_SEASON_TOTALS} AS own WHERE own.league_id = a.league_id
    GROUP BY player_id ORDER BY sum(own.n) DESC, player_id LIMIT 1
)"""
)

_SEASON_COMPARISON = f"""
SELECT m.*, a.n::BIGINT AS at_bats_a, a.h / a.n AS rate_a, b.n::BIGINT AS at_bats_b, b.h / b.n AS rate_b,
       IF(a.h * b.n > b.h * a.n, player_a, player_b) AS winner
FROM meetings AS m
LEFT JOIN {_SEASON_TOTALS} AS a ON a.league_id = m.league_id AND a.season = m.season AND a.player_id = player_a
LEFT JOIN {_SEASON_TOTALS} AS b ON b.league_id = m.league_id AND b.season = m.season AND b.player_id = player_b
"""

STRATUM_WINNERS = f"""
WITH meetings AS (
    SELECT DISTINCT league_id, least(a.player_id, b.player_id) AS player_a,
           greatest(a.player_id, b.player_id) AS player_b, a.season
    FROM {_SEASON_TOTALS} AS a JOIN {_SEASON_TOTALS} AS b USING (league_id) WHERE a.player_id <> b.player_id
){_SEASON_COMPARISON}"""

NAMED_PAIR_REVERSALS = f"""
SELECT pair_id, found.*
FROM player_pairs JOIN ({_build_reversals_query("a.player_id <> b.player_id")}) AS found USING (league_id, player_a, player_b)
"""

NAMED_PAIR_WINNERS = f"""
WITH meetings AS (
    SELECT DISTINCT pair_id, league_id, player_a, player_b, season
    FROM player_pairs JOIN {_SEASON_TOTALS} USING (league_id) WHERE player_id IN (player_a, player_b)
    QUALIFY count(DISTINCT player_id) OVER (PARTITION BY pair_id) = 2
){_SEASON_COMPARISON}"""

POOLED_AND_EQUAL_WEIGHT_RATES = f"""
SELECT league_id, player_id, count(*) AS seasons, sum(h)::BIGINT AS hits, sum(n)::BIGINT AS at_bats,
       hits / at_bats AS pooled_rate, avg(h / n) AS equal_weight_rate,
       printf('.%03d', 1000 * hits // at_bats) AS pooled_label
FROM {_SEASON_TOTALS} GROUP BY league_id, player_id
"""

LEAGUE_AVERAGES = f"""
SELECT league_id, count(DISTINCT season) AS seasons, sum(h)::BIGINT AS hits, sum(n)::BIGINT AS at_bats,
       hits / at_bats AS pooled_rate
FROM {_SEASON_TOTALS} GROUP BY league_id
"""

MIX_DECOMPOSITION = f"""
SELECT league_id, player_id, season, n::BIGINT AS at_bats, h / n AS rate, n / sum(n) OVER career AS weight,
       (sum(n) OVER (career ORDER BY season) - n) / sum(n) OVER career AS start_offset, weight * rate AS contribution
FROM {_SEASON_TOTALS} WINDOW career AS (PARTITION BY league_id, player_id)
"""
