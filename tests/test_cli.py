"""End-to-end tests for the CLI commands, from input files to output files."""

import json
from datetime import datetime, timedelta

import pandas as pd
import pytest

from isotherm.cli import main
from tests.odd_tables import write_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@`` to the test's temp directory, and return its stdout."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "2016.csv").write_text(
        "MESS_DATUM,164,7\n2016-05-06 07:00:00,1.5,err\n2016-05-06 08:00:00,2.5,4.0\n"
    )

    def run_command(command_line):
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def read_csv_rows(folder):
    return pd.concat(filter(len, map(pd.read_csv, folder.rglob("*.csv"))))


def test_run_command_renders_charts_from_csv_files(run, tmp_path):
    run("run @in @out")
    for station_id in (164, 7):
        assert (
            tmp_path / f"out/charts/{station_id}/2016/temperature_metrics.png"
        ).exists()


def test_pipeline_stages_run_individually(run, tmp_path):
    run("validate @in @checked")
    assert list(read_csv_rows(tmp_path / "checked/report")["bad_cells"]) == [1]
    run("ingest @in @topic")
    assert run("process @topic @store @offsets.json") == "Appended 2 rows\n"
    assert (
        sum(json.loads((tmp_path / "offsets.json").read_text())["temperature"].values())
        == 3
    )
    assert run("charts @store @charts") == "Drew 2 charts\n"

    run("backup @store @backup")
    assert "same" in run("verify @store @backup")
    assert run("restore @rebuilt @backup") == "Restored 2 rows\n"
    assert sorted(read_csv_rows(tmp_path / "rebuilt")["average_temperature"]) == [
        2.0,
        4.0,
    ]
    run("compact @store")
    assert "poll-" in run("superseded @store")
    run("upsert @topic @rebuilt @set_aside")
    assert sorted(
        read_csv_rows(tmp_path / "rebuilt/generations")["average_temperature"]
    ) == [2.0, 4.0]


def test_correct_command_writes_monthly_averages(run, tmp_path):
    run("correct @in @state @out")
    assert sorted(read_csv_rows(tmp_path / "out")["average_temperature"]) == [2.0, 4.0]


def test_services_process_backlog_and_exit_with_once_flag(run, tmp_path):
    run("watch @in @topic @watcher --once")
    run("serve latest @topic @service --once")
    latest_readings = pd.read_parquet(tmp_path / "service/latest/update-0")
    assert sorted(latest_readings["temperature"]) == [2.5, 4.0]


def test_session_and_alert_services_use_archived_readings(run, tmp_path):
    start = datetime(2015, 5, 1)
    timestamps = [start + timedelta(hours=hour) for hour in range(30)]
    write_table(
        tmp_path, "readings", [(n, 164, t, n % 3, t) for n, t in enumerate(timestamps)]
    )
    run("serve sessions @readings.parquet @tracker --once")
    assert list(
        pd.read_parquet(tmp_path / "tracker/sessions/update-0")["readings"]
    ) == [30]

    run("ingest @in @topic")
    run("alert @topic @readings.parquet @alerter --once")
    assert list(
        pd.read_parquet(tmp_path / "alerter/alerts/batch-0")["temperature"]
    ) == [2.5]


def test_query_command_runs_named_query_and_rejects_unknown_name(
    run, tmp_path, odd_dir
):
    assert "stations_per_year" in run("queries")
    run(f"query stations_per_year {odd_dir} @out")
    assert sorted(pd.read_parquet(tmp_path / "out")["year"]) == [2016, 2017, 2019, 2020]
    with pytest.raises(SystemExit):
        run(f"query no_such_query {odd_dir} @out")
