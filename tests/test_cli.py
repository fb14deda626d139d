"""End-to-end CLI tests, from an empty landing zone through to every published table."""

import json
from pathlib import Path

import pytest

from sojourn import cli
from sojourn.plans.catalog import JOBS
from tests.helpers import assert_same_rows, to_tuples, write_text

DAILY = {
    "time": ["2024-03-01"],
    "temperature_2m_max": [21.5],
    "temperature_2m_min": [9],
    "precipitation_sum": [0],
}


@pytest.fixture
def sojourn(run, capsys):
    """Provide a function that runs a CLI command on the test directories and returns its stdout."""

    def run_command(*args: str, status: int = 0) -> str:
        zone_args = ["--landing", run.landing, "--curated", run.curated]
        needs_zones = args[0] in ("job", "stream", "refresh", "rebuild")
        assert (
            cli.main([*args, *(zone_args if needs_zones else [])], run.spark) == status
        )
        return capsys.readouterr().out

    return run_command


def test_all_jobs_run_in_catalog_order(run, sojourn):
    payload = json.dumps({"daily": DAILY}).replace('"', '""')
    csv_by_feed = {
        "reviews": "Review,Rating\nA very good riad,5\n",
        "tourism_stats": "provinces;2019\nFès;1 000\n",
        "weather_payloads": "fetch_id,destination,fetched_at,payload\n"
        f'1,Fes,2024-03-02,"{payload}"',
    }
    for feed, text in csv_by_feed.items():
        write_text(f"{run.landing}/{feed}/a.csv", text)
    for name in JOBS:
        assert " rows\n" in sojourn(
            "job", name, *(["--rows", "300"] if "generate" in name else [])
        )
    for name in ("current_weather", "reservations_by_month"):
        rows_before = to_tuples(run.table(name).read())
        sojourn("compact", name, "--curated", run.curated)
        assert [write.full for write in run.table(name).writes()] == [True]
        assert_same_rows(to_tuples(run.table(name).read()), rows_before)
    current_listing = sojourn("tables", "--curated", run.curated)
    assert "demand_forecast/000002-full" in current_listing
    assert f"\t{run.curated}/demand_forecast\n" in current_listing
    assert "reviews_sentiment/000001-full" not in current_listing
    superseded_listing = sojourn("tables", "--curated", run.curated, "--superseded")
    assert "reviews_sentiment/000001-full" in superseded_listing


def test_failed_refresh_returns_nonzero_exit_status(run, sojourn):
    write_text(f"{run.landing}/reviews/a.csv", "Review,Rating\nA very good riad,5\n")
    stdout = sojourn("refresh", "--run-id", "monday", status=1)
    assert "reservations: failed\nclient_segments: blocked\nreviews: built" in stdout
    assert "reviews_sentiment: kept" in sojourn(
        "refresh", "--run-id", "monday", status=1
    )


def test_accepts_custom_scorer(run, sojourn):
    write_text(f"{run.landing}/reviews/a.csv", "Review,Rating\n-0.500000000,5\n")
    sojourn("job", "publish_reviews")
    assert "negative" in sojourn(
        "job", "publish_external_sentiment", "--scorer", "builtins:float"
    )


def test_query_prints_or_writes_results_without_overwriting(run, sojourn, tmp_path):
    write_text(f"{run.landing}/reviews/a.csv", "Review,Rating\nA very good riad,5\n")
    sojourn("stream", "review_sentiment")
    query_args = ("query", "sentiment_distribution", "--data", run.curated)
    assert "positive" in sojourn(*query_args)
    sojourn(*query_args, "--csv", "--output", str(tmp_path / "out"))
    [output_file] = Path(tmp_path, "out").glob("*.csv")
    assert output_file.read_text() == "sentiment,n_reviews\npositive,1\n"
    with pytest.raises(Exception, match="already exists"):
        sojourn(*query_args, "--output", str(tmp_path / "out"))


def test_csv_files_are_profiled_with_inferred_types(sojourn, tmp_path):
    write_text(
        tmp_path / "new" / "a.csv",
        f"day;price;note\n2024-01-01;9.5;{'long ' * 50}end\n",
    )
    stdout = sojourn("profile", str(tmp_path / "new"), "--csv", ";")
    assert all(word in stdout for word in ("date", "double", "string", "long end"))
