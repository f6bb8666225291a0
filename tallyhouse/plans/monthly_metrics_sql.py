"""DuckDB reference queries for the monthly array reports, run against the raw tables."""


def _month_days_sql(key: str, through: str) -> str:
    """Build SQL that joins daily hits to a date spine of each key's active months to ``through``."""
    return f"""
WITH hits AS (
    SELECT {key}, event_time::DATE AS day, count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events WHERE {key} IS NOT NULL AND day <= DATE '{through}' GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(
        month_start, least(last_day(month_start), DATE '{through}'), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT {key}, date_trunc('month', day)::DATE AS month_start FROM hits)
)
SELECT * FROM calendar LEFT JOIN hits USING ({key}, day)
"""


def _first_days_totals_sql(ds: str) -> str:
    sum_exprs = ", ".join(
        f"coalesce(sum(hits) FILTER (day(day) = {n}), 0)::BIGINT AS num_hits_{ordinal}_day"
        for n, ordinal in enumerate(("first", "second", "third"), start=1)
    )
    return f"""
SELECT DATE '{ds}' AS ds, month_start, {sum_exprs} FROM ({_month_days_sql("user_id", ds)})
WHERE month_start = date_trunc('month', DATE '{ds}') GROUP BY month_start
"""


ARRAY_METRICS_UPSERT = f"""
SELECT user_id, month_start, 'site_hits' AS metric_name,
    list(coalesce(hits, 0)::DOUBLE ORDER BY day) AS metric_array
FROM ({_month_days_sql("user_id", "2023-01-03")}) GROUP BY ALL
"""

ARRAY_METRICS_DAILY_TOTALS = f"""
SELECT 'site_hits' AS metric_name, day AS adjusted_date, sum(coalesce(hits, 0))::DOUBLE AS value
FROM ({_month_days_sql("user_id", "2023-04-05")}) GROUP BY day
"""

ARRAY_METRICS_LENGTH_CHECK = f"""
SELECT month_start, count(DISTINCT day)::INT AS array_length, count(DISTINCT user_id) AS row_count
FROM ({_month_days_sql("user_id", "2023-04-05")}) GROUP BY month_start
"""

MONTHLY_USER_SITE_HITS_STEP = f"""
SELECT user_id, list(hits ORDER BY day) AS hit_array, month_start,
    min(day) FILTER (hits > 0) AS first_found_date, DATE '2023-03-03' AS date_partition
FROM ({_month_days_sql("user_id", "2023-03-03")}) WHERE month_start = '2023-03-01' GROUP BY ALL
"""

MONTHLY_USER_SITE_HITS_JOB = f"{_first_days_totals_sql('2023-01-01')} UNION ALL {_first_days_totals_sql('2023-03-03')}"

HOST_ACTIVITY_REDUCED = f"""
SELECT month_start, host, list(coalesce(hits, 0) ORDER BY day) AS hit_array,
    list(coalesce(visitors, 0) ORDER BY day) AS unique_visitors
FROM ({_month_days_sql("host", "2023-04-05")}) GROUP BY ALL
"""

EXACT_MONTHLY_VISITORS = """
SELECT host, date_trunc('month', event_time)::DATE AS month_start, count(*) AS num_hits,
    count(DISTINCT user_id) AS visitors
FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""
