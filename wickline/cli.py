"""Command-line interface. Run jobs as ``wickline COMMAND --workspace FOLDER --inputs FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.intervals import DURATIONS, ONE_MINUTE, choose_intervals
from wickline.functions.times import timestamp_literal
from wickline.operators.bars import series_from_bars
from wickline.operators.rollups import hourly_series_from_bars
from wickline.operators.series import Series
from wickline.operators.symbols import search_symbols
from wickline.plans import (
    feature_table,
    ingest,
    model_table,
    predict,
    routines,
    universe,
)
from wickline.queries import baselines, features, history, models, predictions, streams
from wickline.queries import ingest as ingest_queries
from wickline.queries import universe as universe_queries
from wickline.schemas import INPUT_TABLES
from wickline.session import build_session
from wickline.settings import Boosting, Strategy
from wickline.sources import candle_csv
from wickline.sources.inputs import Inputs
from wickline.sources.text_files import read_whole_files
from wickline.sources.workspace import Workspace
from wickline.streaming import features as feature_streams
from wickline.streaming import feed, hours

QUERIES = {
    name: function
    for module in (
        universe_queries,
        ingest_queries,
        history,
        features,
        baselines,
        models,
        predictions,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "--workspace": {
        "required": True,
        "help": "the folder in which jobs keep their tables",
    },
    "--location": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "PATH"),
        "help": "keep one table, such as store, catalog, report or alerts, outside the workspace",
    },
    "--inputs": {"required": True, "help": "the folder of input tables"},
    "--folder": {"required": True, "help": "the folder of files to read or write"},
    "--symbols": {"help": "tickers separated by commas"},
    "--symbol-id": {
        "type": int,
        "help": "the broker's id of one series, in place of the input table of requests",
    },
    "--symbol": {"help": "the ticker to store that series under"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the current time with an offset; the clock's by default",
    },
    "--interval": {
        "choices": DURATIONS,
        "default": ONE_MINUTE,
        "metavar": "NAME",
        "help": "the bars' interval",
    },
    "--intervals": {
        "choices": DURATIONS,
        "default": [ONE_MINUTE],
        "nargs": "+",
        "metavar": "NAME",
    },
    "--trees": {"type": int, "default": Boosting.trees, "help": "trees per model"},
    "--margin-bp": {
        "type": int,
        "default": Strategy.margin_bp,
        "help": "the signal margin in basis points",
    },
    "--every": {
        "help": "run continuously, with a batch this often, like '1 minute'; by default catch up and stop"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most landed files that one batch takes",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; by default its first rows are shown"
    },
    "prefix": {"help": "the beginning of a ticker"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": ", ".join(QUERIES)},
}
_JOB_OPTIONS = ("--workspace", "--inputs")
_FILE_OPTIONS = ("--workspace", "--folder")
_MODEL_OPTIONS = ("--trees", "--margin-bp")
_REQUEST_OPTIONS = (*_JOB_OPTIONS, "--symbol-id", "--symbol", "--interval", "--now")
_STREAM_OPTIONS = (*_JOB_OPTIONS, "--every", "--files-per-batch")


@dataclass(frozen=True)
class _Run:
    """Resolves the parsed options of a CLI invocation into job inputs and settings."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def workspace(self) -> Workspace:
        return Workspace(
            self.spark, self.options.workspace, dict(self.options.location)
        )

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.inputs)

    @property
    def now(self) -> datetime:
        return self.options.now or datetime.now(UTC)

    @property
    def strategy(self) -> Strategy:
        return Strategy(
            boosting=Boosting(trees=self.options.trees),
            margin_bp=self.options.margin_bp,
        )

    @property
    def catalog(self) -> DataFrame:
        return self.workspace.catalog.read()

    @property
    def responses(self) -> DataFrame:
        return self.inputs["candle_payloads"]

    @property
    def requests(self) -> DataFrame:
        """A single fetch request if ``--symbol-id`` is set, otherwise the ``fetch_requests`` input table."""
        if self.options.symbol_id is None:
            if self.options.symbol:
                raise ValueError("--symbol needs --symbol-id")
            return self.inputs["fetch_requests"]
        request_row = (
            0,
            self.options.symbol_id,
            self.options.symbol,
            self.options.interval,
            None,
        )
        request_df = self.spark.createDataFrame(
            [request_row], INPUT_TABLES["fetch_requests"]
        )
        return request_df.withColumn("requested_at", timestamp_literal(self.now))

    @property
    def watchlists(self) -> DataFrame:
        if self.options.folder:
            return universe.read_watchlists(self.spark, self.options.folder)
        return self.spark.createDataFrame(
            [("typed", self.options.symbols)], INPUT_TABLES["watchlists"]
        )

    def series(self) -> Series:
        return series_from_bars(self.workspace.store.read())

    def stream(self, table: str) -> DataFrame:
        return self.inputs.stream(table, self.options.files_per_batch)


_COMMANDS: dict[Callable[[_Run], DataFrame | StreamingQuery], tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command(*_JOB_OPTIONS, "--now", "--intervals", *_MODEL_OPTIONS)
def onboard(run: _Run) -> DataFrame:
    """Run the initial pipeline, from account holdings to the band report."""
    return routines.onboard(
        run.workspace, run.inputs, run.now, run.options.intervals, run.strategy
    )


@_register_command(
    *_JOB_OPTIONS, "--folder|--symbols", "--now", "--intervals", *_MODEL_OPTIONS
)
def add(run: _Run) -> DataFrame:
    """Add tickers from --symbols or watchlists to the catalog and store, then overwrite the band report."""
    return routines.add_tickers(
        run.workspace,
        run.inputs,
        run.watchlists,
        run.now,
        run.options.intervals,
        run.strategy,
    )


@_register_command(*_JOB_OPTIONS, "--now", *_MODEL_OPTIONS)
def update_and_report(run: _Run) -> DataFrame:
    """Update the store, then overwrite the band report."""
    return routines.update_and_report(
        run.workspace, run.catalog, run.responses, run.now, run.strategy
    )


@_register_command(*_JOB_OPTIONS, "--now", "--interval", *_MODEL_OPTIONS)
def update_and_alert(run: _Run) -> DataFrame:
    """Update the store, then raise hourly buy alerts."""
    interval = run.options.interval
    return routines.update_and_alert(
        run.workspace, run.catalog, run.responses, run.now, interval, run.strategy
    )


@_register_command(*_JOB_OPTIONS)
def load(run: _Run) -> DataFrame:
    """Load the input candle history and symbol catalog into the workspace."""
    run.workspace.catalog.replace(run.inputs["symbol_catalog"])
    return ingest.load_history(run.workspace, run.inputs["candles"])


@_register_command(*_JOB_OPTIONS)
def portfolio(run: _Run) -> DataFrame:
    """Save the portfolio's symbols as a watchlist."""
    return universe.export_portfolio(
        run.workspace, run.inputs["account_payloads"], run.inputs["position_payloads"]
    )


@_register_command("--inputs", "prefix", "--output")
def search(run: _Run) -> DataFrame:
    """List the instruments whose ticker begins with a prefix."""
    prefix_df = run.spark.createDataFrame([(run.options.prefix,)], "requested string")
    return search_symbols(prefix_df, run.inputs["symbol_directory"])


@_register_command(*_JOB_OPTIONS, "--folder|--symbols")
def sync_catalog(run: _Run) -> DataFrame:
    """Sync tickers from --symbols or a folder of watchlists to the catalog."""
    return universe.sync_catalog(
        run.workspace, run.watchlists, run.inputs["symbol_directory"]
    )


@_register_command(*_FILE_OPTIONS)
def import_symbols(run: _Run) -> DataFrame:
    """Import a folder of symbol JSON documents into the catalog."""
    documents_df = read_whole_files(
        run.spark, run.options.folder, "file_name", "json_text"
    )
    return universe.import_symbol_documents(run.workspace, documents_df)


@_register_command(*_FILE_OPTIONS)
def import_candles(run: _Run) -> DataFrame:
    """Import a folder of candle CSV files, overwriting the corresponding series."""
    imported = ingest.import_candle_files(
        run.workspace, candle_csv.read_folder_lines(run.spark, run.options.folder)
    )
    return ingest.store_imported_candles(run.workspace, imported)


@_register_command(*_FILE_OPTIONS)
def export_candles(run: _Run) -> DataFrame:
    """Export the store as one CSV file per series."""
    return candle_csv.write_candle_files(run.workspace.store.read(), run.options.folder)


@_register_command(*_JOB_OPTIONS, "--now", "--intervals")
def backfill(run: _Run) -> DataFrame:
    """Backfill history for catalog symbols that have no series yet."""
    return ingest.backfill(
        run.workspace,
        run.catalog,
        run.responses,
        choose_intervals(run.options.intervals),
        run.now,
    )


@_register_command(*_JOB_OPTIONS, "--now")
def update(run: _Run) -> DataFrame:
    """Incrementally update every stored series to the current time."""
    return ingest.update(run.workspace, run.catalog, run.responses, run.now)


@_register_command(*_JOB_OPTIONS)
def correct(run: _Run) -> DataFrame:
    """Apply the broker's corrections to stored candles, regardless of age."""
    return ingest.apply_corrections(run.workspace, run.catalog, run.responses)


@_register_command(*_REQUEST_OPTIONS, "--output")
def fetch(run: _Run) -> DataFrame:
    """Fetch recent candles for each requested series without modifying the store."""
    return ingest.fetch_ranges(run.workspace, run.requests, run.responses)


@_register_command(*_REQUEST_OPTIONS)
def download(run: _Run) -> DataFrame:
    """Overwrite each requested series with a fresh download."""
    return ingest.download_series(run.workspace, run.requests, run.responses)


@_register_command("--workspace")
def compact(run: _Run) -> DataFrame:
    """Compact the store's changed partitions and print the superseded folders."""
    bars_df = run.workspace.store.compact()
    print(*run.workspace.store.superseded(), sep="\n")
    return bars_df


@_register_command("--workspace")
def refresh_features(run: _Run) -> DataFrame:
    """Refresh the saved feature table from the store."""
    return feature_table.refresh_features(run.workspace)


@_register_command("--workspace", *_MODEL_OPTIONS)
def train(run: _Run) -> DataFrame:
    """Train and save models for every series whose training rows changed."""
    return model_table.refresh_models(run.workspace, run.strategy).drop(
        "model", "feature_use"
    )


@_register_command("--workspace")
def forecast(run: _Run) -> DataFrame:
    """Forecast each series' next bar with its saved models."""
    return model_table.forecast_next_bars(
        run.workspace, model_table.newest_rows(run.series())
    )


@_register_command("--workspace", *_MODEL_OPTIONS)
def report(run: _Run) -> DataFrame:
    """Regenerate and overwrite the band report."""
    return predict.write_band_report(
        run.workspace, run.series(), run.catalog, run.strategy
    )


@_register_command("--workspace", "--interval", *_MODEL_OPTIONS)
def alert(run: _Run) -> DataFrame:
    """Raise hourly buy alerts."""
    hourly_series = hourly_series_from_bars(
        run.workspace.store.read(), run.options.interval
    )
    return predict.raise_hourly_alerts(run.workspace, hourly_series, run.strategy)


@_register_command(*_REQUEST_OPTIONS, *_MODEL_OPTIONS)
def predict_requests(run: _Run) -> DataFrame:
    """Predict bands for user requests without using the store or catalog."""
    return predict.predict_requests(
        run.workspace, run.requests, run.responses, strategy=run.strategy
    )


@_register_command(*_STREAM_OPTIONS)
def stream_ingest(run: _Run) -> StreamingQuery:
    """Ingest broker responses into the store as they arrive."""
    return feed.ingest_candles(
        run.workspace, run.stream("candle_payloads"), run.catalog, run.options.every
    )


@_register_command(*_STREAM_OPTIONS)
def stream_freshness(run: _Run) -> StreamingQuery:
    """Track feed freshness for each series."""
    return feed.track_freshness(
        run.workspace, run.stream("candle_payloads"), run.options.every
    )


@_register_command(*_STREAM_OPTIONS, "--interval", *_MODEL_OPTIONS)
def stream_alert_loop(run: _Run) -> StreamingQuery:
    """Ingest, retrain and raise hourly alerts as responses arrive."""
    responses_df = run.stream("candle_payloads")
    options = run.options
    return feed.run_alert_loop(
        run.workspace,
        responses_df,
        run.catalog,
        options.every,
        options.interval,
        run.strategy,
    )


@_register_command(*_STREAM_OPTIONS)
def stream_live_hours(run: _Run) -> StreamingQuery:
    """Maintain hourly bars, updating them when candles are revised."""
    return hours.maintain_live_hours(
        run.workspace, run.stream("candles"), run.options.every
    )


@_register_command(*_STREAM_OPTIONS)
def stream_closed_hours(run: _Run) -> StreamingQuery:
    """Append each hourly bar once it has closed."""
    return hours.emit_closed_hours(
        run.workspace, run.stream("candles"), run.options.every
    )


@_register_command(*_STREAM_OPTIONS)
def stream_indicators(run: _Run) -> StreamingQuery:
    """Compute and append indicators for each incoming candle."""
    return feature_streams.emit_indicators(
        run.workspace, run.stream("candles"), run.options.every
    )


@_register_command(*_STREAM_OPTIONS, "--margin-bp")
def stream_bands(run: _Run) -> StreamingQuery:
    """Check each incoming candle against the band predicted by the saved models."""
    strategy = Strategy(margin_bp=run.options.margin_bp)
    return feature_streams.check_bands(
        run.workspace, run.stream("candles"), run.options.every, strategy
    )


@_register_command("name", "--inputs", "--output")
def query(run: _Run) -> DataFrame:
    """Run a predefined query on the input tables."""
    return QUERIES[run.options.name](run.spark, run.options.inputs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline")
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark option",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=handler, output=None)
        for option in options:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option.split("|"):
                    exclusive_group.add_argument(
                        alternative, help=_OPTIONS[alternative]["help"]
                    )
            else:
                subparser.add_argument(option, **_OPTIONS[option])
        if "--workspace" in options:
            subparser.add_argument("--location", **_OPTIONS["--location"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(dict(options.conf))
    result = options.function(_Run(spark, options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
