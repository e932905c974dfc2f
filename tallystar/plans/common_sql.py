"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

CALENDAR = """(
    SELECT strftime(day, '%Y%m%d')::INT AS date_sk, day::DATE AS full_date,
           day(day)::TINYINT AS day_num, month(day)::TINYINT AS month_num,
           ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober',
            'November', 'Dezember'][month(day)] AS month_name,
           quarter(day)::TINYINT AS quarter_num, year(day)::SMALLINT AS year_num,
           isodow(day)::TINYINT AS day_of_week,
           ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag',
            'Sonntag'][isodow(day)] AS day_name,
           isodow(day) > 5 AS is_weekend, day::DATE = last_day(day) AS is_month_end
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS days(day)
)"""

CONTRACT_PRODUCT_JOIN = "fact_contracts JOIN dim_product USING (product_sk)"
SIGNING_YEAR = "(signing_date_sk // 10000)::INT"
PERCENTILE_LEVELS = "unnest([5, 10, 25, 50, 75, 80, 90, 95, 99]) AS percents(percent)"


def percentile(values: str, percent: int | str) -> str:
    """Return SQL for a percentile of a sorted list, interpolated at the exact position (n - 1) * percent / 100."""
    scaled_index = f"((len({values}) - 1) * {percent})"
    lower = f"{values}[{scaled_index} // 100 + 1]::DOUBLE"
    upper = f"{values}[({scaled_index} + 99) // 100 + 1]::DOUBLE"
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % 100 / 100))"


def gini(values: str) -> str:
    """Return SQL for the Gini coefficient of a sorted list."""
    weighted_sum = f"list_sum(list_transform({values}, lambda x, i: i * x::DOUBLE))"
    total = f"nullif(list_sum({values})::DOUBLE, 0)"
    return f"(2 * {weighted_sum} / (len({values}) * {total}) - (len({values}) + 1) / len({values}))"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)))"


def percent(part: str, total: str, precision: int = 5) -> str:
    """Return SQL for 100 * part / total, rounded to two decimal places using integer arithmetic."""
    basis_points = rounded_quotient(
        f"(({part}) * 1000000)::HUGEINT", f"(({total}) * 100)::HUGEINT"
    )
    return f"TRY_CAST({basis_points}::DECIMAL(36, 0) * 0.01 AS DECIMAL({precision}, 2))"


def histogram(keys: str, values: str, bounds: str) -> str:
    """Return SQL for a histogram per group, including empty bins.

    `values` must have the group keys and ``x``; `bounds` must have the group keys, ``lo``, ``hi`` and ``bins``.
    """
    join_condition = " AND ".join(
        f"v.{key} IS NOT DISTINCT FROM e.{key}" for key in keys.split(", ")
    )
    return f"""(
    WITH widened AS (
        SELECT {keys}, bins, IF(lo = hi, lo - 0.5, lo)::DOUBLE AS low, IF(lo = hi, hi + 0.5, hi)::DOUBLE AS high,
               (high - low) / bins AS width, unnest(range(bins))::INT AS bin
        FROM {bounds}
    ), edges AS (
        SELECT *, low + bin * width AS lower_edge, IF(bin = bins - 1, high, low + (bin + 1) * width) AS upper_edge
        FROM widened
    ), counted AS (
        SELECT e.*, count(x) AS hits
        FROM edges AS e LEFT JOIN {values} AS v
          ON {join_condition} AND x >= lower_edge AND x < IF(bin = e.bins - 1, nextafter(high, 'inf'), upper_edge)
        GROUP BY ALL
    )
    SELECT *, sum(hits) OVER (PARTITION BY {keys}) AS n, hits / nullif(n * width, 0) AS density,
           sum(hits) OVER (PARTITION BY {keys} ORDER BY bin) / n AS cumulative
    FROM counted QUALIFY n > 0
)"""
