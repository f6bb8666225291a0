"""DuckDB reference queries that compute the expected growth reports from the raw tables."""

# One row per user per day since their first activity, with the cumulative list of active dates.
USER_DAYS = """
WITH visits AS (
    SELECT DISTINCT user_id, event_time::DATE AS visited FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), histories AS (
    SELECT user_id, date, list(visited ORDER BY visited) AS dates_active,
        min(visited) AS first_active_date, max(visited) AS last_active_date,
        max(visited) = date AS active, date - max(visited) FILTER (visited < date) AS gap,
        sum(if(date - visited < 32, 2 ** (31 - (date - visited)), 0))::BIGINT AS datelist_int
    FROM (
        SELECT *, unnest(generate_series(visited, DATE '2023-04-05', INTERVAL 1 DAY))::DATE AS date
        FROM visits
    ) GROUP BY user_id, date
), user_days AS (
    SELECT *,
        CASE WHEN date = first_active_date THEN 'New'
            WHEN active THEN if(gap = 1, 'Retained', 'Resurrected')
            ELSE if(gap = 1, 'Churned', 'Stale') END AS daily_active_state,
        CASE WHEN date = first_active_date THEN 'New' WHEN gap <= 7 THEN 'Retained'
            WHEN active THEN 'Resurrected'
            ELSE if(gap = 8, 'Churned', 'Stale') END AS weekly_active_state
    FROM histories
)"""

_STATES = """user_id::VARCHAR AS user_id, first_active_date, last_active_date,
    daily_active_state, weekly_active_state"""

_RETENTION = """(date - first_active_date)::INT AS days_since_first_active, count(*) AS num_users,
    count(*) FILTER (active) AS active_users, avg(active::INT) AS pct_active"""

GROWTH_ACCOUNTING_STEP = f"""{USER_DAYS}
SELECT {_STATES}, dates_active, date FROM user_days WHERE date = '2023-03-10'
"""

GROWTH_ACCOUNTING_BACKFILL = f"{USER_DAYS} SELECT {_STATES}, date FROM user_days"

DAILY_MODELS_CATCH_UP = f"""{USER_DAYS}
SELECT user_id, date, len(dates_active)::INT AS num_active_dates, datelist_int, daily_active_state
FROM user_days WHERE date BETWEEN '2023-03-29' AND '2023-03-31'
"""

RETENTION_CURVE = f"{USER_DAYS} SELECT {_RETENTION} FROM user_days GROUP BY 1"

RETENTION_BY_COHORT = f"""{USER_DAYS}
SELECT first_active_date, {_RETENTION} FROM user_days GROUP BY 1, 2
"""

ACTIVE_USERS_DAILY = f"""{USER_DAYS}
SELECT date, count(*) FILTER (active) AS daily_active,
    count(*) FILTER (date - last_active_date < 7) AS weekly_active,
    count(*) FILTER (date - last_active_date < 32) AS monthly_active
FROM user_days GROUP BY date
"""
