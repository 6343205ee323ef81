from __future__ import annotations

from pathlib import Path

import pytest

from tests import odd_tables
from tests.compare import assert_tables_equal, run_sql
from wickline.cli import main
from wickline.plans.feature_table import read_features
from wickline.plans.predict import alert_table
from wickline.plans.routines import add_tickers
from wickline.queries import AS_OF, ingest_sql, streams_sql, universe_sql
from wickline.schemas import BAR
from wickline.settings import Boosting, Strategy
from wickline.sources.workspace import Workspace
from wickline.streaming import feed

NOW = ("--now", "2024-03-15T15:00:00-04:00")
ALWAYS_BUY = ("--trees", "2", "--margin-bp", "-9000")


@pytest.fixture
def run(odd, workspace):
    """Return a CLI runner for the workspace that passes the edge-case input tables unless `inputs` is false."""

    def run_command(command: str, *options: str, inputs: bool = True) -> None:
        main(
            [
                command,
                "--workspace",
                workspace.root,
                *(("--inputs", odd.folder) if inputs else ()),
                *options,
            ]
        )

    return run_command


def stored(workspace: Workspace, *extra_exprs: str):
    return workspace.store.read().selectExpr(*BAR, *extra_exprs)


JOBS = {
    "backfill": (
        (
            *NOW,
            "--intervals",
            "OneMinute",
            "ThreeMinutes",
            "FiveMinutes",
            "FifteenMinutes",
        ),
        lambda workspace: stored(workspace, "payload_id").where(
            "payload_id IS NOT NULL"
        ),
        ingest_sql.CANDLE_BACKFILL,
    ),
    "update": (
        NOW,
        lambda workspace: stored(
            workspace, "if(payload_id IS NULL, 'stored', 'fetched') AS origin"
        ),
        ingest_sql.CANDLE_UPDATE,
    ),
    "correct": (
        (),
        lambda workspace: workspace.table("corrections").read(),
        ingest_sql.CANDLE_UPSERT_CORRECTIONS,
    ),
    "download": (
        (),
        lambda workspace: stored(workspace, "request_id"),
        ingest_sql.SERIES_DOWNLOAD_OVERWRITE,
    ),
    "stream-ingest": (
        (),
        lambda workspace: stored(workspace, "payload_id"),
        streams_sql.STREAM_CANDLE_INGEST,
    ),
}


def test_catalog_ingests_holdings_cli_tickers_and_symbol_documents(
    odd, workspace, run, tmp_path
):
    def read_catalog() -> dict[str, str]:
        return dict(workspace.catalog.read().select("requested", "symbol").collect())

    run("sync-catalog", "--symbols", "AA, HOT,,Z")
    assert read_catalog() == {"AA": "AAB", "HOT": "HOT"}
    run("portfolio")
    portfolio_csv = Path(workspace.path("watchlists"), "portfolio.csv").read_text()
    held_symbols = run_sql(universe_sql.PORTFOLIO_WATCHLIST_EXPORT, odd.folder)[
        "symbol"
    ].to_pylist()
    assert all(symbol in portfolio_csv.replace('""', '"') for symbol in held_symbols)
    run("sync-catalog", "--folder", workspace.path("watchlists"))
    assert read_catalog()["NEW"] == "NEW"
    (folder := tmp_path / "symbols").mkdir()
    (folder / "typed.json").write_text('{"symbol": "FILED", "symbolId": 77}')
    run("import-symbols", "--folder", str(folder), inputs=False)
    assert read_catalog()["typed"] == "FILED"


def test_add_tickers_is_idempotent_and_reports_each_outcome(spark, odd, workspace, run):
    tickers = "HOT, NEW,Z"
    intervals = ["OneMinute", "FiveMinutes"]
    run("load")
    watchlists = spark.createDataFrame(
        [("typed", tickers)], "list_name string, list_text string"
    )
    outcomes = add_tickers(
        workspace,
        odd,
        watchlists,
        AS_OF,
        intervals,
        Strategy(boosting=Boosting(trees=2)),
    )
    assert sorted(
        outcomes.selectExpr(
            "token", "bar_interval", "outcome", "bars > 0", "ts IS NOT NULL"
        ).collect()
    ) == [
        ("HOT", "FiveMinutes", "kept", True, False),
        ("HOT", "OneMinute", "kept", True, True),
        ("NEW", "FiveMinutes", "no_data", False, False),
        ("NEW", "OneMinute", "loaded", True, True),
        ("Z", "FiveMinutes", "unknown", False, False),
        ("Z", "OneMinute", "unknown", False, False),
    ]
    tables = (workspace.catalog, workspace.store, workspace.table("report"))
    snapshots = [table.read() for table in tables]
    run("add", "--symbols", tickers, *NOW, "--intervals", *intervals, "--trees", "2")
    for table, snapshot in zip(tables, snapshots):
        assert_tables_equal(table.read(), snapshot, tolerance=0)


def test_fetches_downloads_and_predicts_single_series(spark, workspace, run, tmp_path):
    options = (
        "--symbol-id",
        str(2**40),
        "--symbol",
        "NAMED",
        "--interval",
        "OneMinute",
        "--now",
        "2024-03-09T00:00Z",
    )
    run("fetch", *options, "--output", str(tmp_path / "fetched"))
    assert (
        spark.read.parquet(str(tmp_path / "fetched")).count() == 260
        and not workspace.store.exists()
    )
    run("download", *options)
    assert workspace.store.read().groupBy("symbol").count().collect() == [
        ("NAMED", 260)
    ]
    run("predict-requests", *options, *ALWAYS_BUY)
    assert workspace.table("request_bands").read().groupBy(
        "symbol_id", "buy"
    ).count().collect() == [(2**40, True, 9)]
    with pytest.raises(ValueError, match="--symbol-id"):
        run("download", "--symbol", "NAMED")


def test_export_import_and_compaction_preserve_bars(spark, workspace, run, tmp_path):
    bars = workspace.store.replace(
        spark.createDataFrame(
            odd_tables.to_arrow("candles", odd_tables.make_oscillating_bars("A", 9))
        )
    )
    run("export-candles", "--folder", str(tmp_path / "files"), inputs=False)
    workspace.store.replace(bars.limit(2))
    run("import-candles", "--folder", str(tmp_path / "files"), inputs=False)
    run("compact", inputs=False)
    assert_tables_equal(workspace.store.versions().select(*BAR), bars.select(*BAR))


@pytest.mark.parametrize("name", ["alert", "stream-alert-loop"])
def test_generates_alert_from_stored_bars(workspace, run, name):
    run("load")
    run(name, *ALWAYS_BUY, inputs=name != "alert")
    assert [alert.symbol for alert in alert_table(workspace).read().collect()] == [
        "A_B.TO"
    ]


def test_daily_jobs_are_idempotent_and_record_skipped_series(spark, odd, tmp_path):
    workspace = Workspace(
        spark, str(tmp_path / "work"), {"report": str(tmp_path / "elsewhere")}
    )
    path_args = [
        "--workspace",
        workspace.root,
        "--inputs",
        odd.folder,
        "--location",
        "report",
        workspace.path("report"),
    ]
    main(["load", *path_args])
    reports = []
    for _ in range(2):
        main(["update-and-report", *path_args, *NOW, "--trees", "5"])
        main(
            [
                "update-and-alert",
                *path_args,
                *NOW,
                "--trees",
                "5",
                "--margin-bp",
                "-9000",
            ]
        )
        reports.append(workspace.table("report").read())
    assert_tables_equal(*reports, tolerance=0)
    assert (tmp_path / "elsewhere").exists()
    assert [alert.symbol for alert in alert_table(workspace).read().collect()] == [
        "A_B.TO"
    ]

    skipped = {
        (row.symbol, row.bar_interval): row.reason
        for row in workspace.rejected("report").read().collect()
    }
    assert (skipped["HOT", "FiveMinutes"], skipped["OLD", "OneMinute"]) == (
        "too_short",
        "no_metadata",
    )
    assert ("HOT", "OneMinute") not in skipped
    assert (
        dict(workspace.rejected("hourly_bands").read().collect())["HOT"] == "too_short"
    )


def test_failed_onboarding_preserves_completed_stages(spark, odd, workspace, tmp_path):
    (tmp_path / "blocked").write_text("a file where the report should go")
    args = [
        "onboard",
        "--workspace",
        workspace.root,
        "--inputs",
        odd.folder,
        *NOW,
        "--trees",
        "5",
    ]
    with pytest.raises(Exception, match="blocked"):
        main([*args, "--location", "report", str(tmp_path / "blocked")])
    loaded = workspace.store.read()
    assert {"HOT", "NEW", "A_B.TO"} < {
        row.symbol for row in loaded.select("symbol").distinct().collect()
    }
    main(args)
    assert_tables_equal(workspace.store.read(), loaded)
    assert not workspace.table("report").read().isEmpty()


def test_search_prints_results_and_query_writes_parquet(spark, odd, tmp_path, capsys):
    main(["search", "aa", "--inputs", odd.folder])
    assert "AAAC" in capsys.readouterr().out
    main(
        [
            "query",
            "watchlist_tokens",
            "--inputs",
            odd.folder,
            "--output",
            str(tmp_path / "tokens"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "tokens")).columns == [
        "list_name",
        "pos",
        "token",
    ]


def test_rejects_unknown_interval(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "backfill",
                "--workspace",
                "unused",
                "--inputs",
                "unused",
                "--intervals",
                "Hourly",
            ]
        )
    assert "invalid choice" in capsys.readouterr().err
