"""Expected results of the experiment and KPI reports, as DuckDB SQL over the raw tables."""

from tallyhouse.plans.growth_sql import USER_DAYS

_BUCKET = "(('0x' || md5('button_color_v3:' || user_id)[:8])::BIGINT % 10000)::INT"
_VARIANT = f"if({_BUCKET} < 5000, 'control', 'test')"
_REVENUE = "ifnull(sum(value) FILTER (event_type = 'purchase' AND isfinite(value)), 0)"

_EXPOSED = f"""
SELECT {_VARIANT} AS variant,
    sign(count(*) FILTER (url = '/signup' AND event_time > exposed_at)) AS signup,
    count(DISTINCT event_time::DATE) FILTER (event_time::DATE > exposed_at::DATE) AS active_days
FROM web_events JOIN (
    SELECT user_id, min(event_time) AS exposed_at FROM web_events
    WHERE url = '/tasks' AND event_time IS NOT NULL GROUP BY user_id
) USING (user_id) GROUP BY user_id
"""


def _compare_variants_sql(units_sql: str, metric: str, pooled: bool = False) -> str:
    control, test = (
        f"({metric}) FILTER (variant = '{variant}')" for variant in ("control", "test")
    )
    control_variance, test_variance = (
        f"var_pop({metric})" if pooled else f"var_samp{sample}"
        for sample in (control, test)
    )
    return f"""
SELECT '{metric}' AS metric, count{control} AS control_users, count{test} AS test_users,
    avg{control} AS control_mean, avg{test} AS test_mean,
    test_mean / nullif(control_mean, 0) - 1 AS lift,
    (test_mean - control_mean) / nullif(
        sqrt({control_variance} / control_users + {test_variance} / test_users), 0) AS statistic
FROM ({units_sql})
"""


EXPERIMENT_ASSIGNMENT = f"""
SELECT DISTINCT user_id, 'button_color_v3' AS experiment, {_BUCKET} AS bucket,
    {_VARIANT} AS variant, if(variant = 'test', 'Red', 'blue') AS button_color
FROM web_events WHERE user_id IS NOT NULL
"""

EXPERIMENT_CONVERSION = f"""
SELECT variant, count(*) AS exposed_users, sum(signup)::BIGINT AS converted_users,
    avg(signup) AS conversion_rate
FROM ({_EXPOSED}) GROUP BY variant
"""

EXPERIMENT_SAMPLE_RATIO = f"""
SELECT variant, count(signup) AS num_units, 0.5::DOUBLE AS planned_share,
    num_units / nullif(sum(num_units) OVER (), 0) AS actual_share,
    (2 * actual_share - 1) * sqrt(sum(num_units) OVER ()) AS statistic,
    abs(statistic) > 3.29 AS is_mismatched
FROM (VALUES ('control'), ('test')) planned(variant) LEFT JOIN ({_EXPOSED}) USING (variant)
GROUP BY variant
"""

EXPERIMENT_LIFT = f"""
{_compare_variants_sql(_EXPOSED, "signup", pooled=True)} UNION ALL {_compare_variants_sql(_EXPOSED, "active_days")}
"""

EXPERIMENT_REVENUE_LIFT = _compare_variants_sql(
    f"""SELECT {_VARIANT} AS variant, {_REVENUE} AS revenue
    FROM events WHERE user_id IS NOT NULL GROUP BY user_id""",
    "revenue",
)

EXPERIMENT_DAILY_GROWTH = f"""{USER_DAYS}
SELECT {_VARIANT} AS variant, date,
    count(*) FILTER (daily_active_state = 'New') AS new_users,
    count(*) FILTER (daily_active_state = 'Retained') AS retained_users,
    count(*) FILTER (daily_active_state = 'Resurrected') AS resurrected_users,
    count(*) FILTER (daily_active_state = 'Churned') AS churned_users,
    new_users + resurrected_users - churned_users AS net_growth
FROM user_days GROUP BY 1, 2
"""

KPI_SUMMARY = f"""
WITH user_weeks AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week_start, {_REVENUE} AS spent, count(*) AS n
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT user_id, unnest(generate_series(min(week_start),
        (SELECT max(week_start) FROM user_weeks), INTERVAL 7 DAY))::DATE AS week_start
    FROM user_weeks GROUP BY user_id
), states AS (
    SELECT *, n IS NOT NULL AS active,
        lag(n IS NOT NULL) OVER (PARTITION BY user_id ORDER BY week_start) AS was_active
    FROM calendar LEFT JOIN user_weeks USING (user_id, week_start)
)
SELECT week_start, ifnull(sum(spent), 0) AS revenue, ifnull(sum(n), 0)::BIGINT AS num_events,
    count(n) AS active_users, avg(n) AS events_per_user,
    count(*) FILTER (was_active IS NULL) AS new_users,
    count(*) FILTER (active AND NOT was_active) AS resurrected_users,
    count(*) FILTER (was_active AND NOT active) AS churned_users,
    new_users + resurrected_users - churned_users AS net_growth
FROM states GROUP BY week_start
"""
