"""Expected results of the event log reports, as DuckDB SQL over the raw tables."""

EVENTS_DEVICE_ENRICH = """
SELECT user_id, device_id, upper(replace(browser_type, 'ß', 'SS')) AS browser_type, os_type,
    device_type, ifnull(referrer, 'unknow') AS referrer, host, url, event_time
FROM web_events JOIN devices USING (device_id) WHERE user_id IS NOT NULL
"""

EVENTS_SQL_REPORT = """
SELECT user_id, device_id, browser_type, os_type, device_type, referrer, host, url, event_time
FROM web_events JOIN devices USING (device_id)
WHERE user_id IS NOT NULL AND event_time >= '2023-01-01' AND event_time < '2023-01-02'
"""

EVENTS_PARTITIONED_LOAD = """
SELECT url, referrer, browser_type AS browser_family, os_type AS os_family,
    device_type AS device_family, host, event_time, event_time::DATE AS event_date,
    year(event_time)::INT AS event_year
FROM web_events LEFT JOIN devices USING (device_id)
"""

EVENTS_FIRST_ROWS = """
SELECT (row_number() OVER (ORDER BY event_time, url, referrer, user_id, device_id, host))::INT
    AS position, *
FROM web_events QUALIFY position <= 5
"""

# The order of events within a date and host is unspecified, so only these columns are deterministic.
SORT_POSITIONS = """
SELECT row_number() OVER (ORDER BY event_time::DATE NULLS FIRST, host NULLS FIRST) AS position,
    event_time::DATE AS event_date, host
FROM web_events
"""
