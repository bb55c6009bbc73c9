import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, make_quote, nth_sunday
from tickloom.cli import COMMANDS, main
from tickloom.tables import QUOTE_FEED


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def quotes(tmp_path):
    closes = [10, 12, 11, 9, 14, 20, 7, 8, 30, 2]
    rows = [
        make_quote(10 * t + n, f"T{t}", nth_sunday(n), close + t * n)
        for t in range(4)
        for n, close in enumerate(closes)
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(make_arrow_table(QUOTE_FEED, rows), landing_dir / "quotes.parquet")
    return landing_dir


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: tickloom {command}" in capsys.readouterr().out


def test_end_to_end_from_quotes_to_predictions(spark, run, store, quotes, tmp_path):
    assert "weekly_performance" in run("setup", store.root)
    assert "accepted=40" in run(
        "ingest",
        store.root,
        "--quotes",
        quotes,
        "--run-date",
        nth_sunday(10),
        "--backfill",
    )
    assert "accepted=40" in run(
        "weekly", store.root, "--run-date", nth_sunday(10), "--lookback", "all"
    )
    feature = "spread=high - low"
    assert "version 1" in run(
        "train", store.root, "--trees", 3, "--skip-validation", "--feature", feature
    )
    assert (
        run(
            "tune", store.root, "--trees", 2, "--max-depth", 2, "--min-leaf", 1, 2
        ).count("test_accuracy")
        == 1
    )
    run("promote", store.root, 1)
    run("score", store.root, "--tickers", "T0", "T1", "--output", tmp_path / "scores")
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 2
    assert "Production" in run("sql", store.root, "SELECT stage FROM model_versions")
    assert "model_versions" in run("superseded", store.root)
    assert run("runs", store.root).count("FINISHED") == 3
    assert "fetch_market_data" in run("health", store.root)


def test_stream_processes_all_available_input(spark, run, store, quotes, tmp_path):
    run("stream", store.root, "ingest", "--inbox", quotes)
    run("compact", store.root, "market_data", "--grain", "week", "--buckets", 2)
    assert (
        spark.read.text(run("export", store.root, tmp_path / "export").strip()).count()
        == 40
    )


def test_job_without_input_exits_with_error(run, store, quotes):
    run("weekly", store.root, status=1)
    run(
        "schedule",
        store.root,
        "--quotes",
        quotes,
        "--first",
        "2030-01-04",
        "--run-date",
        "2030-01-05",
        status=1,
    )


def test_plan_runs_by_name(run, small_data):
    assert "market_rows" in run("plan", "table_counts", small_data)
