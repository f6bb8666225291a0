"""DuckDB reference queries for the traffic reports, run against the raw tables."""

_CHANNEL = """CASE WHEN contains(referrer, 'worklynk') THEN 'Worklynk'
    WHEN contains(referrer, 't.ch') THEN 'Chirp'
    WHEN contains(referrer, 'seekwell') THEN 'Seekwell'
    WHEN contains(referrer, 'wrkl') THEN 'Worklynk'
    WHEN regexp_matches(referrer, 'quillforge|brindlecamp') THEN 'On Site'
    ELSE referrer END"""

# Self-join daily hits to pair each day with every day of the same (referrer, url) series.
_DAY_PAIRS = f"""
WITH daily AS (
    SELECT *, row_number() OVER (PARTITION BY referrer, url ORDER BY event_date) AS place FROM (
        SELECT {_CHANNEL} AS referrer, url, event_time::DATE AS event_date, count(*) AS num_hits
        FROM web_events JOIN devices USING (device_id)
        WHERE referrer IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3
    )
), day_pairs AS (
    SELECT this.*, other.num_hits AS hits, this.place - other.place AS rows_back,
        this.event_date - other.event_date AS days_back,
        last_day(this.event_date) = last_day(other.event_date) AS same_month
    FROM daily this JOIN daily other
        ON this.referrer = other.referrer AND this.url IS NOT DISTINCT FROM other.url
)"""

DEVICE_HITS_DASHBOARD = """
WITH hits AS (
    SELECT ifnull(os_type, 'unknown') AS os_type, ifnull(device_type, 'unknown') AS device_type,
        ifnull(browser_type, 'unknown') AS browser_type, '(overall)' AS overall
    FROM web_events JOIN devices USING (device_id)
)
SELECT *, count(*) AS number_of_hits FROM (
    SELECT 'os_type__device_type__browser' AS aggregation_level, * EXCLUDE (overall) FROM hits
    UNION ALL SELECT 'os_type', os_type, overall, overall FROM hits
    UNION ALL SELECT 'device_type', overall, device_type, overall FROM hits
    UNION ALL SELECT 'browser_type', overall, overall, browser_type FROM hits
) GROUP BY ALL
"""

_FUNNEL = """
WITH moments AS (
    SELECT DISTINCT user_id, event_time, url FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), outlook AS (
    SELECT url, count(*) OVER later AS followers,
        count(*) FILTER (url = '/api/v1/user') OVER later AS goals
    FROM moments WINDOW later AS (
        PARTITION BY user_id, event_time::DATE ORDER BY epoch_us(event_time)
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT url, count(*) AS num_visits, avg(sign(goals)) AS conversion_rate
FROM outlook WHERE followers >= {followers} GROUP BY url HAVING num_visits > 100 AND max(goals) > 0
"""
FUNNEL_CONVERSION = _FUNNEL.format(followers=1)
FUNNEL_CONVERSION_WITH_EXITS = _FUNNEL.format(followers=0)

REFERRER_CHANNELS = f"""
SELECT {_CHANNEL} AS channel, count(*) AS num_hits, count(DISTINCT user_id) AS num_users
FROM web_events GROUP BY 1
"""

TRAFFIC_TREND = f"""{_DAY_PAIRS}
SELECT referrer, url, event_date, num_hits,
    (sum(hits) FILTER (rows_back BETWEEN 0 AND 6))::BIGINT AS weekly_rolling_count,
    (sum(hits) FILTER (rows_back BETWEEN 6 AND 13))::BIGINT AS previous_weekly_rolling_count,
    (sum(hits) FILTER (rows_back >= 0))::BIGINT AS rolling_cumulative_sum,
    num_hits / sum(hits) FILTER (same_month) AS pct_of_month,
    num_hits / sum(hits) AS pct_of_total
FROM day_pairs GROUP BY 1, 2, 3, 4 HAVING sum(hits) > 500
"""

TRAFFIC_TREND_CALENDAR = f"""{_DAY_PAIRS}
SELECT referrer, url, event_date, num_hits,
    sum(if(days_back BETWEEN 0 AND 6, hits, 0))::BIGINT AS week_hits,
    sum(if(days_back BETWEEN 7 AND 13, hits, 0))::BIGINT AS previous_week_hits,
    week_hits / greatest(previous_week_hits, 1) AS week_ratio
FROM day_pairs GROUP BY 1, 2, 3, 4 HAVING sum(hits) > 500
"""

HOST_CALENDAR_HITS = """
SELECT calendar.*, count(event_time) AS num_hits, num_hits > 0 AS is_active
FROM (
    SELECT host, DATE '2022-12-20' + unnest(range(107))::INT AS date
    FROM (SELECT DISTINCT host FROM web_events WHERE host IS NOT NULL)
) calendar LEFT JOIN web_events ON web_events.host = calendar.host AND event_time::DATE = date
GROUP BY 1, 2
"""
