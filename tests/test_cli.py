"""Tests for running jobs and reports through the CLI."""

import pytest

from tallyhouse import cli
from tallyhouse.scratch import get_shared_folder
from tallyhouse.sources.folders import Folder
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def run(spark, data_dir):
    def run_command(*args: object) -> None:
        cli.run(
            spark, cli.build_parser().parse_args([*map(str, args), "--data", data_dir])
        )

    return run_command


def test_jobs_share_warehouse_across_commands(spark, run, tmp_path):
    warehouse_args = ("--warehouse", tmp_path, "--database", "from_commands")
    run("seed_hosts", *warehouse_args, "--day", "2023-01-01")
    run("advance_hosts", *warehouse_args, "--day", "2023-01-02")
    partitions = spark.sql("SHOW PARTITIONS from_commands.hosts_cumulated")
    assert_rows(partitions, [("date=2023-01-01",), ("date=2023-01-02",)])


def test_sql_report_runs_custom_statement_for_given_date(
    spark, run, data_dir, tmp_path
):
    statement = "SELECT url FROM {web_events} WHERE date(event_time) = :run_date"
    output_path = tmp_path / "result"
    run(
        "events_sql_report",
        "--statement",
        statement,
        "--day",
        "2023-03-12",
        "--output",
        output_path,
    )
    expected_sql = "SELECT url FROM web_events WHERE event_time::DATE = '2023-03-12'"
    assert_matches_sql(spark.read.parquet(str(output_path)), expected_sql, data_dir)


def test_report_keeps_scratch_warehouse_only_when_requested(spark, run, tmp_path):
    def list_folders_and_databases() -> tuple[set, set]:
        databases = {database.name for database in spark.catalog.listDatabases()}
        return Folder(spark, get_shared_folder(spark)).names(), databases

    before = list_folders_and_databases()
    run("team_vertex_job", "--output", tmp_path / "teams")
    assert list_folders_and_databases() == before
    assert spark.read.parquet(str(tmp_path / "teams")).count() >= 30
    run("team_vertex_job", "--keep-scratch")
    assert all(
        current > previous
        for current, previous in zip(list_folders_and_databases(), before, strict=True)
    )


def test_loads_experiment_from_config_file(run, tmp_path, capsys):
    config_path = tmp_path / "design.toml"
    config_path.write_text(
        'name = "banner"\nshares.everyone = 1\ndefaults.text = "Hello"\n'
    )
    run("experiment_assignment", "--experiment", config_path)
    assert "everyone|Hello" in capsys.readouterr().out


def test_job_requires_period_argument(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("advance_players", "--warehouse", tmp_path)
    assert "--season" in capsys.readouterr().err
