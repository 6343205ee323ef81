"""Queries for technical indicators and the model features built from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import indicators, profiles
from wickline.operators.features import (
    feature_rows,
    is_latest_row,
    trailing_features,
    filter_trainable_series,
    with_split,
)
from wickline.operators.rollups import hourly_series_from_candles
from wickline.operators.smoothing import with_smoothed_indicators
from wickline.operators.symbols import listed_tickers
from wickline.plans.feature_table import refresh_features
from wickline.plans.ingest import ingest_new_responses, update
from wickline.queries import AS_OF, load_stored_series, workspace_with_store
from wickline.schemas import LABELS, SERIES
from wickline.session import meanwhile
from wickline.settings import IndicatorSettings
from wickline.sources.inputs import Inputs

_CLOSE_COLUMNS = (*SERIES, "ts", "close_px")
_SCREEN_COLUMNS = (
    "sma_50",
    "sma_200",
    "ema_50",
    "ema_200",
    "upper_bb",
    "lower_bb",
    "rsi",
    "macd",
    "macd_signal",
)


def _trailing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.with_trailing_indicators(load_stored_series(spark, folder)).rows()


def simple_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple moving averages of the close over windows of 10 to 200 bars."""
    return _trailing_indicators(spark, folder).select(
        *_CLOSE_COLUMNS, *IndicatorSettings().sma_columns
    )


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-bar moving average of the close, with bands two standard deviations above and below."""
    return _trailing_indicators(spark, folder).select(
        *_CLOSE_COLUMNS, "std_20", "middle_bb", "upper_bb", "lower_bb"
    )


def relative_strength_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute close-to-close changes and the strict and zero-filled variants of the 14-bar RSI."""
    return _trailing_indicators(spark, folder).select(
        *_CLOSE_COLUMNS, "delta", "gain", "loss", "rsi", "rsi_filled"
    )


def exponential_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans from 10 to 200, over each series' full history."""
    return (
        with_smoothed_indicators(load_stored_series(spark, folder))
        .rows()
        .select(*_CLOSE_COLUMNS, *IndicatorSettings().ema_columns)
    )


def macd_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    smoothed = with_smoothed_indicators(
        load_stored_series(spark, folder), IndicatorSettings(ema_spans=())
    )
    return smoothed.rows().select(*_CLOSE_COLUMNS, "macd", "macd_signal", "macd_hist")


def feature_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model input for every series: 23 features, labelled with the next row's high and low."""
    return feature_rows(load_stored_series(spark, folder)).drop("row_no", "series_rows")


def hourly_feature_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model input for hourly bars rolled up from minute candles."""
    hourly_series = hourly_series_from_candles(Inputs(spark, folder)["candles"])
    return feature_rows(hourly_series, IndicatorSettings(rsi_zero_filled=True)).drop(
        "row_no", "series_rows"
    )


def feature_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` feature rows of each series."""
    preview = feature_rows(load_stored_series(spark, folder)).where(
        F.col("row_no") <= rows
    )
    return preview.withColumn("row_no", F.col("row_no").cast("int")).drop("series_rows")


def feature_frame_refresh(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the rows inserted or relabelled in a saved feature table after a candle update."""
    inputs = Inputs(spark, folder)
    workspace = workspace_with_store(inputs)
    with meanwhile(
        spark, lambda: ingest_new_responses(workspace, inputs["candle_payloads"])
    ):
        refresh_features(workspace)
    update(workspace, inputs["symbol_catalog"], inputs["candle_payloads"], now)
    changes = refresh_features(workspace)
    return changes.where(F.col("outcome").isin("inserted", "relabelled"))


def train_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled row to a training fold or the holdout set of its series."""
    split_rows = with_split(
        trailing_features(load_stored_series(spark, folder)).rows()
    ).where(~is_latest_row())
    return split_rows.select(*SERIES, "ts", *LABELS, "row_no", "split", "fold")


def series_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stored series is ready for prediction, with the reason if it is not."""
    return profiles.readiness(
        load_stored_series(spark, folder), Inputs(spark, folder)["symbol_catalog"]
    )


def holdout_range_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each series' drift outside its training price range, which makes its signals unreliable."""
    return profiles.range_drift(trailing_features(load_stored_series(spark, folder)))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each feature per series, comparing training and holdout rows."""
    return profiles.feature_quantiles(
        filter_trainable_series(feature_rows(load_stored_series(spark, folder))),
        IndicatorSettings().features,
    )


def watchlist_indicator_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest complete indicator row for every series on each watchlist."""
    tickers = listed_tickers(Inputs(spark, folder)["watchlists"])
    watchlist_series = load_stored_series(spark, folder).among(tickers.select("symbol"))
    latest_features = feature_rows(watchlist_series).where(is_latest_row())
    return latest_features.join(tickers, "symbol").select(
        "list_name", *_CLOSE_COLUMNS, *_SCREEN_COLUMNS
    )
