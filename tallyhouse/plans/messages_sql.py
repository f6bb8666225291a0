"""DuckDB reference queries that compute the expected traffic message reports from raw tables."""


def sessionize_sql(hits_table: str) -> str:
    """Build a SQL query that sessionizes a table of hits."""
    return f"""
    SELECT ip, host, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS num_events FROM (
        SELECT *, count(*) FILTER (pause > 300000) OVER (PARTITION BY ip, host ORDER BY ms) AS run
        FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY ip, host ORDER BY ms) AS pause FROM {hits_table})
    ) GROUP BY ip, host, run"""


# CTEs for parseable messages, hits (with event times in epoch milliseconds) and sessions.
TRAFFIC = f"""
WITH records AS (
    SELECT message_id, received_at, body ->> 'ip' AS ip, body ->> 'referrer' AS referrer,
        body ->> 'host' AS host, body ->> 'url' AS url, body ->> 'event_time' AS event_time,
        try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS parsed,
        if(strftime(parsed, '%Y-%m-%dT%H:%M:%S.%gZ') = event_time AND year(parsed) > 0,
            epoch_ms(parsed), NULL) AS ms
    FROM (SELECT *, if(json_valid(payload), payload, 'null') AS body FROM traffic_messages)
    WHERE json_type(body) = 'OBJECT'
), hits AS (
    SELECT *, floor(ms / 300000)::BIGINT * 300000 AS window_ms,
        (max(ms) OVER (ORDER BY message_id) >= window_ms + 315000) IS TRUE AS late
    FROM records WHERE ms IS NOT NULL
), sessions AS ({sessionize_sql("hits")})"""

# Extends TRAFFIC with the integer value and geolocation of each distinct IP address.
LOCATED_TRAFFIC = rf"""{TRAFFIC}, numbered AS (
    SELECT ip, if(list_max(part) <= 255,
        (part[1] << 24) + (part[2] << 16) + (part[3] << 8) + part[4], NULL) AS ip_number
    FROM (
        SELECT DISTINCT ip,
            if(ip SIMILAR TO '(\d\d?\d?\.){{3}}\d\d?\d?', split(ip, '.'), NULL)::BIGINT[] AS part
        FROM records
    )
), addresses AS (
    SELECT DISTINCT ON (ip) ip AS address, ip_number,
        if(ip_from IS NULL, NULL, ifnull(country_code, '')) AS country,
        if(ip_from IS NULL, NULL, ifnull(region_name, '')) AS state,
        if(ip_from IS NULL, NULL, ifnull(city_name, '')) AS city,
        if(ip_from IS NULL, '{{}}',
            json_object('country', country, 'state', state, 'city', city)::VARCHAR) AS geodata
    FROM numbered LEFT JOIN ip_ranges ON ip_number BETWEEN ip_from AND ip_to
    ORDER BY ip_from DESC
)"""


def millis_to_timestamp_sql(epoch_millis: str) -> str:
    """Build a SQL expression that converts epoch milliseconds to a timestamp."""
    return f"make_timestamptz(({epoch_millis}) * 1000)"


IP_GEOLOCATION = f"""{LOCATED_TRAFFIC}
SELECT ip, count(*) AS num_messages, ip_number, country, state, city, geodata
FROM records JOIN addresses ON ip = address GROUP BY ALL
"""

LATE_MESSAGE_AUDIT = f"""{TRAFFIC}
SELECT {millis_to_timestamp_sql("window_ms")} AS window_start, count(*) AS num_hits,
    count(*) FILTER (late) AS late_hits, max(epoch_us(received_at) // 1000 - ms) AS max_delay_ms
FROM hits GROUP BY window_ms
"""

SESSION_STATS_BY_HOST = f"""{TRAFFIC}
SELECT host, count(*) AS num_sessions, sum(num_events)::BIGINT AS num_events,
    sum(num_events) / count(*) AS avg_events_per_session
FROM sessions GROUP BY host
"""

SESSION_DURATIONS = (
    f"{TRAFFIC} SELECT host, list(last_ms - first_ms) FROM sessions GROUP BY host"
)
