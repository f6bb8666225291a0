"""Compare every SQL-expressible report against DuckDB, on both typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import (
    activity,
    activity_sql,
    actors,
    actors_sql,
    data_quality,
    data_quality_sql,
    device_usage,
    device_usage_sql,
    event_log,
    event_log_sql,
    experiments,
    experiments_sql,
    games,
    games_sql,
    graph,
    graph_sql,
    graph_upkeep,
    growth,
    growth_sql,
    matches,
    matches_sql,
    messages,
    messages_sql,
    monthly_metrics,
    monthly_metrics_sql,
    players,
    players_sql,
    traffic,
    traffic_sql,
)
from tallyhouse.streaming import reports, reports_sql
from tests.support import assert_matches_sql, physical_plan

REFERENCE_SQL = {
    players.players_cumulative_step: players_sql.PLAYERS_CUMULATIVE_STEP,
    players.players_cumulative_backfill: players_sql.PLAYERS_CUMULATIVE_BACKFILL,
    players.players_scd_job: players_sql.PLAYERS_SCD_JOB,
    players.players_scd_backfill: players_sql.PLAYERS_SCD_BACKFILL,
    players.players_scd_incremental: players_sql.PLAYERS_SCD_INCREMENTAL,
    players.player_history_unnest: players_sql.PLAYER_HISTORY_UNNEST,
    players.player_improvement_ratio: players_sql.PLAYER_IMPROVEMENT_RATIO,
    players.player_state_changes: players_sql.PLAYER_STATE_CHANGES,
    players.player_attribute_scd: players_sql.PLAYER_ATTRIBUTE_SCD,
    actors.actors_cumulative_step: actors_sql.ACTORS_CUMULATIVE_STEP,
    actors.actors_scd_backfill: actors_sql.ACTORS_SCD_BACKFILL,
    actors.actors_scd_incremental: actors_sql.ACTORS_SCD_INCREMENTAL,
    graph.team_vertex_job: graph_sql.TEAM_VERTEX_JOB,
    graph.game_vertices: graph_sql.GAME_VERTICES,
    graph.player_vertices: graph_sql.PLAYER_VERTICES,
    graph.player_game_edges: graph_sql.PLAYER_GAME_EDGES,
    graph.player_team_edges: graph_sql.PLAYER_TEAM_EDGES,
    graph.player_player_edges: graph_sql.PLAYER_PLAYER_EDGES,
    graph.property_graph_load: graph_sql.PROPERTY_GRAPH_LOAD,
    graph_upkeep.property_graph_upkeep: graph_sql.PROPERTY_GRAPH_UPKEEP,
    graph.graph_player_max_points: graph_sql.GRAPH_PLAYER_MAX_POINTS,
    graph.graph_neighbor_metrics: graph_sql.GRAPH_NEIGHBOR_METRICS,
    graph.teammate_components: graph_sql.TEAMMATE_COMPONENTS,
    graph.player_separation: graph_sql.PLAYER_SEPARATION,
    games.game_details_duplicates: games_sql.GAME_DETAILS_DUPLICATES,
    games.game_details_dedupe: games_sql.GAME_DETAILS_DEDUPE,
    games.fct_game_details_load: games_sql.FCT_GAME_DETAILS_LOAD,
    games.player_bail_rate: games_sql.PLAYER_BAIL_RATE,
    games.game_grouping_totals: games_sql.GAME_GROUPING_TOTALS,
    games.game_leaders: games_sql.GAME_LEADERS,
    games.team_best_stretch: games_sql.TEAM_BEST_STRETCH,
    games.player_scoring_streak: games_sql.PLAYER_SCORING_STREAK,
    games.points_by_scoring_class: games_sql.POINTS_BY_SCORING_CLASS,
    activity.users_cumulated_step: activity_sql.USERS_CUMULATED_STEP,
    activity.hosts_cumulated: activity_sql.HOSTS_CUMULATED,
    activity.user_devices_cumulated: activity_sql.USER_DEVICES_CUMULATED,
    activity.user_datelist_int: activity_sql.USER_DATELIST_INT,
    activity.user_device_datelist_int: activity_sql.USER_DEVICE_DATELIST_INT,
    activity.user_browser_maps: activity_sql.USER_BROWSER_MAPS,
    activity.user_activity_flags: activity_sql.USER_ACTIVITY_FLAGS,
    growth.growth_accounting_step: growth_sql.GROWTH_ACCOUNTING_STEP,
    growth.growth_accounting_backfill: growth_sql.GROWTH_ACCOUNTING_BACKFILL,
    growth.daily_models_catch_up: growth_sql.DAILY_MODELS_CATCH_UP,
    growth.retention_by_cohort: growth_sql.RETENTION_BY_COHORT,
    growth.retention_curve: growth_sql.RETENTION_CURVE,
    growth.active_users_daily: growth_sql.ACTIVE_USERS_DAILY,
    monthly_metrics.array_metrics_upsert: monthly_metrics_sql.ARRAY_METRICS_UPSERT,
    monthly_metrics.array_metrics_length_check: monthly_metrics_sql.ARRAY_METRICS_LENGTH_CHECK,
    monthly_metrics.array_metrics_daily_totals: monthly_metrics_sql.ARRAY_METRICS_DAILY_TOTALS,
    monthly_metrics.monthly_user_site_hits_step: monthly_metrics_sql.MONTHLY_USER_SITE_HITS_STEP,
    monthly_metrics.monthly_user_site_hits_job: monthly_metrics_sql.MONTHLY_USER_SITE_HITS_JOB,
    monthly_metrics.host_activity_reduced: monthly_metrics_sql.HOST_ACTIVITY_REDUCED,
    traffic.device_hits_dashboard: traffic_sql.DEVICE_HITS_DASHBOARD,
    traffic.funnel_conversion: traffic_sql.FUNNEL_CONVERSION,
    traffic.funnel_conversion_with_exits: traffic_sql.FUNNEL_CONVERSION_WITH_EXITS,
    traffic.referrer_channels: traffic_sql.REFERRER_CHANNELS,
    traffic.traffic_trend: traffic_sql.TRAFFIC_TREND,
    traffic.traffic_trend_calendar: traffic_sql.TRAFFIC_TREND_CALENDAR,
    traffic.host_calendar_hits: traffic_sql.HOST_CALENDAR_HITS,
    event_log.events_device_enrich: event_log_sql.EVENTS_DEVICE_ENRICH,
    event_log.events_sql_report: event_log_sql.EVENTS_SQL_REPORT,
    event_log.events_partitioned_load: event_log_sql.EVENTS_PARTITIONED_LOAD,
    event_log.events_first_rows: event_log_sql.EVENTS_FIRST_ROWS,
    data_quality.events_contract_check: data_quality_sql.EVENTS_CONTRACT_CHECK,
    data_quality.orphan_keys: data_quality_sql.ORPHAN_KEYS,
    data_quality.event_log_health: data_quality_sql.EVENT_LOG_HEALTH,
    device_usage.user_device_activity: device_usage_sql.USER_DEVICE_ACTIVITY,
    device_usage.user_device_rollup: device_usage_sql.USER_DEVICE_ROLLUP,
    device_usage.device_user_rollup: device_usage_sql.DEVICE_USER_ROLLUP,
    matches.matches_bucketed_load: matches_sql.MATCHES_BUCKETED_LOAD,
    matches.matches_day_details: matches_sql.MATCHES_DAY_DETAILS,
    matches.match_star_aggregate: matches_sql.MATCH_STAR_AGGREGATE,
    matches.match_leaderboards: matches_sql.MATCH_LEADERBOARDS,
    matches.match_medals_by_map: matches_sql.MATCH_MEDALS_BY_MAP,
    matches.match_dashboard_extract: matches_sql.MATCH_DASHBOARD_EXTRACT,
    experiments.experiment_assignment: experiments_sql.EXPERIMENT_ASSIGNMENT,
    experiments.experiment_conversion: experiments_sql.EXPERIMENT_CONVERSION,
    experiments.experiment_sample_ratio: experiments_sql.EXPERIMENT_SAMPLE_RATIO,
    experiments.experiment_lift: experiments_sql.EXPERIMENT_LIFT,
    experiments.experiment_revenue_lift: experiments_sql.EXPERIMENT_REVENUE_LIFT,
    experiments.experiment_daily_growth: experiments_sql.EXPERIMENT_DAILY_GROWTH,
    experiments.kpi_summary: experiments_sql.KPI_SUMMARY,
    messages.ip_geolocation: messages_sql.IP_GEOLOCATION,
    messages.late_message_audit: messages_sql.LATE_MESSAGE_AUDIT,
    messages.session_stats_by_host: messages_sql.SESSION_STATS_BY_HOST,
    reports.stream_ingest_geodata: reports_sql.STREAM_INGEST_GEODATA,
    reports.stream_republish_json: reports_sql.STREAM_REPUBLISH_JSON,
    reports.stream_hits_by_host: reports_sql.STREAM_HITS_BY_HOST,
    reports.stream_hits_by_referrer: reports_sql.STREAM_HITS_BY_REFERRER,
    reports.stream_hits_by_country: reports_sql.STREAM_HITS_BY_COUNTRY,
    reports.stream_sessions: reports_sql.STREAM_SESSIONS,
    reports.stream_bounded_clock: reports_sql.STREAM_BOUNDED_CLOCK,
    reports.stream_live_totals: reports_sql.STREAM_LIVE_TOTALS,
    reports.stream_restart_recovery: reports_sql.STREAM_RESTART_RECOVERY,
    reports.stream_users_cumulated: reports_sql.STREAM_USERS_CUMULATED,
    reports.stream_drop_redeliveries: reports_sql.STREAM_DROP_REDELIVERIES,
    reports.stream_visitor_session_stats: reports_sql.STREAM_VISITOR_SESSION_STATS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected report. They run concurrently as most just wait on small jobs."""

    def run_report(report):
        result = report(spark, data_dir)
        return result.toArrow(), physical_plan(result)

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_reports = [test.callspec.params["report"] for test in module_tests]
    pool = ThreadPoolExecutor(4)
    yield {report: pool.submit(run_report, report) for report in selected_reports}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(report, results, data_dir):
    actual, plan = results[report].result()
    assert actual.num_rows > 0
    assert_matches_sql(actual, REFERENCE_SQL[report], data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
