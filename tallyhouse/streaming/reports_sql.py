"""DuckDB SQL that computes the expected contents of the streaming sinks from the raw tables."""

from tallyhouse.plans.messages_sql import (
    LOCATED_TRAFFIC,
    TRAFFIC,
    millis_to_timestamp_sql,
    sessionize_sql,
)

_WINDOW_START = f"{millis_to_timestamp_sql('window_ms')} AS window_start"


def _build_replay_sql(event_time_expr: str = "ms", in_backlog: str = "false") -> str:
    """Build CTEs that replay hits in eight-hour deliveries and flag late ones in ``judged``.

    The watermark is the maximum ``event_time_expr`` over all earlier deliveries, minus 15 seconds.
    The backlog is delivery 0.
    """
    return f"""{TRAFFIC}, spans AS (
    SELECT message_id, {in_backlog} AS in_backlog, floor(epoch(received_at) / 28800) AS span
    FROM traffic_messages
), deliveries AS (
    SELECT message_id, if(in_backlog, 0,
        count(*) FILTER (message_id = opener AND NOT in_backlog) OVER (ORDER BY message_id)
    ) AS delivery
    FROM (SELECT *, min(message_id) OVER (PARTITION BY in_backlog, span) AS opener FROM spans)
), clocks AS (
    SELECT delivery, max(max({event_time_expr})) OVER earlier - 15000 AS clock
    FROM hits JOIN deliveries USING (message_id) GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, (window_ms + 300000 <= clock) IS TRUE AS window_closed,
        ((floor(ms / 60000) + 1) * 60000 <= clock) IS TRUE AS minute_closed
    FROM hits JOIN deliveries USING (message_id) JOIN clocks USING (delivery)
)"""


STREAM_INGEST_GEODATA = f"""{LOCATED_TRAFFIC}
SELECT message_id, ip, {millis_to_timestamp_sql("ms")} AS event_timestamp, referrer, host, url, geodata,
    country, state, city
FROM records JOIN addresses ON ip IS NOT DISTINCT FROM address
"""

STREAM_REPUBLISH_JSON = f"""{LOCATED_TRAFFIC}
SELECT ip, if(ms IS NULL, NULL, event_time) AS event_timestamp, referrer, host, url, geodata,
    country
FROM records JOIN addresses ON ip IS NOT DISTINCT FROM address
"""

STREAM_HITS_BY_HOST = f"""{TRAFFIC}
SELECT {_WINDOW_START}, host, count(host) AS num_hits FROM hits GROUP BY ALL
"""

STREAM_HITS_BY_REFERRER = f"""{TRAFFIC}
SELECT {_WINDOW_START}, host, referrer, count(host) AS num_hits FROM hits GROUP BY ALL
"""

STREAM_HITS_BY_COUNTRY = f"""{LOCATED_TRAFFIC}
SELECT {_WINDOW_START}, country, count(*) AS num_hits
FROM hits JOIN addresses ON ip IS NOT DISTINCT FROM address GROUP BY ALL
"""

STREAM_SESSIONS = f"""{TRAFFIC}
SELECT ip, host, {millis_to_timestamp_sql("first_ms")} AS session_start,
    {millis_to_timestamp_sql("last_ms + 300000")} AS session_end, num_events
FROM sessions
"""

STREAM_RESTART_RECOVERY = f"""{TRAFFIC}
SELECT host, count(*) AS sink_rows, count(*) AS distinct_messages,
    count(ms) FILTER (host IS NOT NULL) AS window_hits
FROM records GROUP BY host
"""

EVENTS_AROUND_COMPACTION = f"""{TRAFFIC}
SELECT received_at::DATE AS received_date,
    count(*) FILTER (received_at < '2023-03-31 06:00:00+00') AS compacted_rows,
    count(*) AS row_count, count(DISTINCT message_id) AS distinct_messages
FROM records GROUP BY ALL
"""

STREAM_USERS_CUMULATED = """
SELECT user_id, list_sort(list(DISTINCT event_time::DATE)) AS dates_active,
    min(event_time)::DATE AS first_active_date, max(event_time)::DATE AS last_active_date,
    count(*) AS num_hits
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
"""

STREAM_LATE_DROP = f"""{_build_replay_sql()}
SELECT {_WINDOW_START}, host, count(*) AS num_hits
FROM judged WHERE host IS NOT NULL AND NOT window_closed GROUP BY ALL
"""

STREAM_BOUNDED_CLOCK = f"""{_build_replay_sql("least(ms, epoch_ms(received_at) + 5000)")}
SELECT {_WINDOW_START}, host, count(*) AS num_hits
FROM judged WHERE host IS NOT NULL AND NOT window_closed GROUP BY ALL
"""

STREAM_BACKLOG_TO_LIVE = f"""{_build_replay_sql(in_backlog="received_at < '2023-03-30 20:02:30+00'")}
SELECT {_WINDOW_START}, host, count(host) AS num_hits
FROM judged WHERE NOT window_closed GROUP BY ALL
"""

STREAM_SESSIONS_LIVE = f"""{_build_replay_sql()}, let_in AS (FROM judged WHERE NOT minute_closed)
SELECT ip, host, {millis_to_timestamp_sql("first_ms")} AS session_start,
    {millis_to_timestamp_sql("last_ms + 300000")} AS session_end, num_events
FROM ({sessionize_sql("let_in")})
"""

STREAM_LIVE_TOTALS = f"""{_build_replay_sql()}
SELECT job, count(*) AS arrived, count(*) FILTER (NOT closed) AS "stored",
    count(*) FILTER (closed) AS dropped, dropped / arrived AS dropped_share
FROM (
    SELECT 'processed_events_aggregated' AS job, window_closed AS closed FROM judged
    UNION ALL SELECT 'sessions', minute_closed FROM judged
) GROUP BY job
"""

# Lower and upper bounds for a live count. The exact value depends on micro-batch boundaries.
LIVE_COUNT_BOUNDS = f"""{TRAFFIC}
SELECT {_WINDOW_START}, host, count(*) FILTER (NOT late) AS on_time, count(*) AS arrived
FROM hits WHERE host IS NOT NULL GROUP BY ALL
"""

# The same bounds for a run that starts with a backlog. No backlog message may be dropped.
HANDOVER_COUNT_BOUNDS = f"""{TRAFFIC}, phased AS (
    SELECT *, received_at < TIMESTAMPTZ '2023-03-30 20:02:30+00' AS in_backlog FROM hits
)
SELECT {_WINDOW_START}, host, count(host) FILTER (in_backlog OR NOT late AND NOT coalesce(
        (SELECT max(ms) FROM phased WHERE in_backlog) >= window_ms + 315000, false)) AS on_time,
    count(host) AS arrived
FROM phased GROUP BY 1, 2
"""

# Every hit, with a flag for whether the live session job may drop it as late.
LIVE_SESSION_HITS = f"""{TRAFFIC}
SELECT ip, host, {millis_to_timestamp_sql("ms")} AS time, max(ms) OVER (ORDER BY message_id) >= ms + 15000 AS late
FROM hits
"""

STREAM_DROP_REDELIVERIES = f"""{TRAFFIC}
SELECT message_id, hits.received_at, ip, {millis_to_timestamp_sql("ms")} AS event_timestamp, referrer, host, url
FROM hits JOIN traffic_messages USING (message_id)
QUALIFY message_id = min(message_id) OVER (PARTITION BY payload)
"""

STREAM_VISITOR_SESSION_STATS = f"""{TRAFFIC}
SELECT *, num_events / num_sessions AS avg_events_per_session,
    sum(num_events) OVER whole / sum(num_sessions) OVER whole AS site_avg_events_per_session
FROM (
    SELECT CASE WHEN host LIKE '%brindlecamp%' THEN 'brindlecamp'
            WHEN host LIKE '%quillforge%' THEN 'quillforge' ELSE 'other' END AS site,
        ip, count(*) AS num_sessions, sum(num_events)::BIGINT AS num_events
    FROM sessions GROUP BY ALL
) WINDOW whole AS (PARTITION BY site)
"""
