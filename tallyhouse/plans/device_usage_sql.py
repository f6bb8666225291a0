"""Expected results of the device usage reports, as DuckDB SQL over the raw tables."""

USER_DEVICE_ACTIVITY = """
SELECT user_id, device_id, count(*) AS event_counts,
    list_sort(list_distinct(list(host))) AS host_array, '2023-01-01' AS ds
FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id, device_id
"""

USER_DEVICE_ROLLUP = """
SELECT user_id, count(*) AS total_hits, max(device_hits) AS max_device_hits,
    list_sort(list_distinct(list(device_id))) AS devices
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, device_id) AS device_hits FROM web_events)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

DEVICE_USER_ROLLUP = """
SELECT device_id, device_type, list_sort(list(DISTINCT user_id)) AS users
FROM web_events JOIN devices USING (device_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""
