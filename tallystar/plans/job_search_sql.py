"""DuckDB SQL equivalents of the job search analyses."""

_EVENTS = """(
    SELECT DISTINCT event_id, applicant_id, role_type, outcome, occurred_at,
           CASE role_type WHEN 'A' THEN 0.20 WHEN 'B' THEN 0.10 ELSE 0.08 END::DOUBLE AS prior
    FROM application_outcomes WHERE role_type IN ('A', 'B', 'C')
)"""

_POSTERIOR_BELIEF = "1 / (1 + (1 - prior) / prior * exp(rejections * ln(0.92 / 0.55) + interviews * ln(0.08 / 0.45)))"

_SEARCHES = f"""(
    SELECT applicant_id, role_type, prior, count(*) FILTER (outcome = 'rejection') AS rejections,
           count(*) FILTER (outcome <> 'rejection') AS interviews, max(occurred_at) AS last_event_at,
           {_POSTERIOR_BELIEF} AS belief, prior - belief AS belief_drop, 0.45 * belief + 0.08 * (1 - belief) AS interview_rate
    FROM {_EVENTS} GROUP BY applicant_id, role_type, prior
)"""

_APPLICATIONS_NEEDED = (
    "list_min([n FOR n IN range(1, 50) IF 1 - pow(1 - interview_rate, n) >= 0.8])::INT"
)

JOB_SEARCH_STUDY = f"""
SELECT * EXCLUDE (prior, last_event_at), {_APPLICATIONS_NEEDED} AS applications_needed FROM {_SEARCHES}
"""

DISCOURAGED_SEARCHES = f"""
SELECT applicant_id, role_type, prior, belief, belief_drop FROM {_SEARCHES} WHERE belief < prior / 2
"""

NEXT_OUTCOME_SCENARIOS = f"""
SELECT applicant_id, role_type, belief, 'interviews' AS next_outcome, interview_rate AS chance,
       0.45 * belief / chance AS belief_after
FROM {_SEARCHES}
UNION ALL
SELECT applicant_id, role_type, belief, 'rejections', 1 - interview_rate AS chance, 0.55 * belief / chance
FROM {_SEARCHES}
"""

APPLICATIONS_NEEDED_BY_ROLE = f"""
SELECT *, {_APPLICATIONS_NEEDED} AS applications_needed
FROM (SELECT role_type, count(*) AS searches, avg(interview_rate) AS interview_rate FROM {_SEARCHES} GROUP BY ALL)
"""

INTERVIEW_CHANCE_CURVE = f"""
SELECT *, 1 - pow(1 - interview_rate, applications) AS chance, chance >= 0.8 AS reaches_target
FROM (SELECT applicant_id, role_type, unnest(range(1, 21))::INT AS applications, interview_rate FROM {_SEARCHES})
"""

BELIEF_TRAJECTORY = f"""
WITH steps AS (
    SELECT *, count(*) FILTER (outcome = 'rejection') OVER so_far AS rejections,
           count(*) FILTER (outcome <> 'rejection') OVER so_far AS interviews
    FROM {_EVENTS} WHERE outcome IS NOT NULL
    WINDOW so_far AS (PARTITION BY applicant_id, role_type ORDER BY occurred_at, event_id)
)
SELECT applicant_id, role_type, rejections + interviews AS step_no, event_id, {_POSTERIOR_BELIEF} AS belief FROM steps
UNION ALL
SELECT applicant_id, role_type, 0, NULL, prior FROM {_SEARCHES}
"""

BELIEF_STREAM = f"""
SELECT applicant_id, role_type, rejections + interviews AS outcomes, belief, last_event_at FROM {_SEARCHES}
"""
