"""Test the CLI end to end, from landing directory ingestion to query results."""

import json

import pytest

from tapehouse.cli import main


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Return the path to a warehouse loaded with one synthetic batch."""
    root = tmp_path_factory.mktemp("cli")
    validity = {"valid_from": "2026-01-01"}
    series_key = {"asset_id": "a", "source_id": "feed"}
    metadata = {"symbol": "A", "name": "A Inc", "class": "stock", "region": "US"}
    batch = {
        "sources": [{"source_id": "feed", "name": "Feed"} | validity],
        "assets": [series_key | metadata | validity],
        "time_series": [
            series_key
            | {"timestamp": f"2026-05-0{day}", "indicators": {"close": close}}
            for day, close in enumerate([100, 105, 103, 110], start=1)
        ],
    }
    (root / "landing" / "payload_files").mkdir(parents=True)
    (root / "landing" / "payload_files" / "batch.json").write_text(json.dumps(batch))
    assert main([f"{root}/warehouse", "refresh", f"{root}/landing"]) == 0
    return f"{root}/warehouse"


@pytest.fixture
def ask(folder, capsys):
    def run_command(command: str, column: str) -> list:
        assert main([folder, *command.split()]) == 0
        return [
            json.loads(line)[column] for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("sources --limit 5", "source_id", ["feed"]),
        ("source feed", "name", ["Feed"]),
        ("assets --as-of 2026-02-01", "asset_id", ["a"]),
        (
            "points a feed --start 2026-05-02 --limit 1",
            "ts",
            ["2026-05-02T00:00:00.000000Z"],
        ),
        ("details --series a feed", "indicator_fields", [["close"]]),
        ("summary --end 2026-05-02", "max", [105]),
        ("trend --series a feed --max-points 3", "last", [103]),
        ("forecast", "forecast_next_value", [pytest.approx(111.5)]),
        ("risk --series nothing feed", "risk", ["unknown"]),
        ("run riskiest_assets", "symbol", ["A"]),
        ("run series_summary --set end=2026-05-02 --set indicator=close", "count", [2]),
        ("run daily_price_panel --set last_day=2026-05-05", "price", [100, 110, 110]),
    ],
)
def test_query_commands_return_expected_values(ask, command, column, expected):
    assert ask(command, column) == expected


def test_asset_is_visible_only_before_deactivation(ask, folder):
    assert ask("deactivate a 2026-06-01T00:00:00Z", "outcome") == ["inserted"]
    assert ask("asset a --as-of 2026-05-20", "name") == ["A Inc"]
    assert ask("history a", "status") == ["active", "inactive"]
    assert main([folder, "asset", "a", "--as-of", "2026-06-02"]) == 1


def test_price_files_can_be_loaded_with_options_or_streamed(spark, tmp_path, capsys):
    def run_command(*argv: str) -> list[dict]:
        assert main([f"{tmp_path}/warehouse", *argv]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    (tmp_path / "price_files").mkdir()
    lines = [
        "Date,Open,High,Low,Close,Volume",
        "2026-01-02,1,1,1,1,1",
        "2026-01-05,2,2,2,2,2",
    ]
    (tmp_path / "price_files" / "x.csv").write_text("\n".join(lines))
    assert (
        run_command("load-bars", str(tmp_path), "--limit", "1", "--region", "EU")[0][
            "new_bars"
        ]
        == 1
    )
    assert run_command("stream", str(tmp_path), "bars") == []
    assert run_command("details")[0]["count"] == 2
    assert run_command("asset", "asset-x")[0]["region"] == "EU"


def test_watch_updates_live_table_from_point_feed(ask, tmp_path):
    (tmp_path / "point_feed").mkdir()
    submission = {
        "submission_id": 1,
        "received_at": "2026-05-05T00:00:00",
        "ts": "2026-05-05T00:00:00",
    }
    submission |= {"asset_id": "a", "source_id": "feed", "indicators": '{"close":90}'}
    (tmp_path / "point_feed" / "points.json").write_text(json.dumps(submission))
    assert ask(f"watch {tmp_path} risk", "last_return") == [pytest.approx(-20 / 110)]
    assert ask(f"watch {tmp_path} risk", "value_count") == [5]


def test_compact_runs_integrity_checks_on_output(ask, tmp_path):
    assert ask(f"compact {tmp_path}/copy", "violations") == [0] * 17


def test_invalid_arguments_exit_with_usage_error(folder, capsys):
    unknown_option = [folder, "run", "risk_signal", "--set", "colour=red"]
    for argv in (
        [folder, "assets", "--limit", "0"],
        [f"{folder}-typo", "assets"],
        unknown_option,
    ):
        with pytest.raises(SystemExit, match="2"):
            main(argv)
    assert "doesn't exist" in capsys.readouterr().err


def test_job_reports_missing_input_table(folder, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([folder, "run", "lookup_assets"])
    assert "catalog_lookups.parquet" in capsys.readouterr().err
