"""Expected results of the activity reports, as DuckDB SQL over the raw tables."""

_BROWSER_EVENTS = "web_events JOIN devices USING (device_id)"


def _aggregate_per_key_sql(
    measures: str, day: str, *keys: str, events: str = "web_events"
) -> str:
    """Build a query that aggregates each key's distinct active dates up to ``day``.

    ``measures`` can reference ``active`` (the date) and ``age`` (days before ``day``).
    """
    return f"""
SELECT {", ".join(keys)}, {measures}, DATE '{day}' AS date FROM (
    SELECT DISTINCT {", ".join(keys)}, event_time::DATE AS active, DATE '{day}' - active AS age
    FROM {events} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
) WHERE age >= 0 GROUP BY {", ".join(keys)}
"""


_DATES = "list(active ORDER BY active)"
_BITMASK = "sum(if(age <= 31, 2 ** (31 - age), 0))::BIGINT AS datelist_int"

USERS_CUMULATED_STEP = _aggregate_per_key_sql(
    f"{_DATES} AS dates_active", "2023-03-31", "user_id"
)

HOSTS_CUMULATED = _aggregate_per_key_sql(
    f"{_DATES} AS host_activity_datelist", "2023-04-05", "host"
)


def _aggregate_per_browser_sql(measures: str) -> str:
    return _aggregate_per_key_sql(
        measures, "2023-04-05", "user_id", "browser_type", events=_BROWSER_EVENTS
    )


USER_DEVICES_CUMULATED = _aggregate_per_browser_sql(
    f"{_DATES} AS device_activity_datelist"
)

USER_DEVICE_DATELIST_INT = _aggregate_per_browser_sql(_BITMASK)

USER_BROWSER_MAPS = f"""
SELECT user_id, date,
    map_from_entries(list((browser_type, dates) ORDER BY browser_type))
        AS device_activity_datelist,
    map_from_entries(list((browser_type, datelist_int) ORDER BY browser_type)) AS datelist_int
FROM ({_aggregate_per_browser_sql(f"{_DATES} AS dates, {_BITMASK}")}) GROUP BY user_id, date
"""

USER_DATELIST_INT = _aggregate_per_key_sql(
    f"{_BITMASK}, format('{{:032b}}', datelist_int) AS datelist_bits",
    "2023-03-31",
    "user_id",
)

_FLAGS = """(count(*) FILTER (age < 32))::INT AS l32, (count(*) FILTER (age < 7))::INT AS l7,
    min(age) < 32 AS monthly_active, min(age) < 7 AS weekly_active,
    bool_or(age BETWEEN 7 AND 13) AS weekly_active_previous_week, min(age) = 0 AS daily_active"""

USER_ACTIVITY_FLAGS = f"""
SELECT * EXCLUDE (date) FROM ({_aggregate_per_key_sql(_FLAGS, "2023-03-31", "user_id")})
"""
