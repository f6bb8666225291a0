"""Expected results of the data quality reports, as DuckDB SQL over the raw tables."""

_REQUIRED_COLUMNS = {
    "web_events": ("host", "url", "event_time"),
    "devices": ("device_id", "browser_type", "os_type", "device_type"),
}
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', 'not_null', count(*), count(*) - count({column}) FROM {table}"
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

EVENTS_CONTRACT_CHECK = f"""
SELECT *, violations = 0 AS passed FROM (
    SELECT 'devices' AS table_name, 'device_id' AS column_name, 'unique' AS rule,
        count(*) AS checked_rows, count(device_id) - count(DISTINCT device_id) AS violations
    FROM devices
    UNION ALL {_NULL_COUNTS}
)
"""

ORPHAN_KEYS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'event_device' AS relation, device_id::VARCHAR AS missing_key
    FROM web_events ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'detail_game', game_id::VARCHAR FROM game_details ANTI JOIN games USING (game_id)
    UNION ALL
    SELECT 'detail_match', match_id FROM match_details ANTI JOIN matches USING (match_id)
) WHERE missing_key IS NOT NULL GROUP BY ALL
"""

EVENT_LOG_HEALTH = """
SELECT *, median(num_events) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        AS usual_events,
    num_events > 2 * usual_events OR 2 * num_events < usual_events AS is_unusual
FROM (
    SELECT date, count(event_time) AS num_events,
        1 - count(user_id) / nullif(num_events, 0) AS anonymous_share,
        1 - count(host || url) / nullif(num_events, 0) AS incomplete_share
    FROM (
        SELECT unnest(generate_series(
            min(event_time)::DATE, greatest(max(event_time), '2023-04-05'), INTERVAL 1 DAY))::DATE
        FROM web_events
    ) calendar(date) LEFT JOIN web_events ON event_time::DATE = date
    GROUP BY date
)
UNION ALL
SELECT NULL, count(*), 1 - count(user_id) / count(*), 1, NULL, NULL
FROM web_events WHERE event_time IS NULL HAVING count(*) > 0
"""
