"""Backtest trading on the buy and sell signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import add_seconds
from wickline.operators.series import Series
from wickline.schemas import SERIES
from wickline.session import materialize


def backtest(bands: DataFrame, bars: DataFrame) -> DataFrame:
    """Simulate trading each series on the signals in ``bands`` and compare the result with buy-and-hold.

    A signal is known only after its target bar ends, so it executes at that bar's close, provided the close is
    positive. A buy opens a position, a sell closes it, and a row with both signals does neither. Any position still
    open is closed at the last price. Transaction costs and short selling are not modelled.
    """
    prices = bars.selectExpr(*SERIES, "ts AS target_ts", "close_px AS price").where(
        "price > 0"
    )
    signals = materialize(
        bands.join(prices, [*SERIES, "target_ts"]).select(
            *SERIES, "ts", "buy", "price", "sell"
        )
    )
    series_stats = signals.groupBy(*SERIES).agg(
        F.count("*").alias("priced_rows"),
        F.max("ts").alias("last_ts"),
        F.min_by("price", "ts").alias("first_price"),
        F.max_by("price", "ts").alias("last_price"),
    )
    final_sells = series_stats.select(
        *SERIES, add_seconds("last_ts", 1), F.lit(False), "last_price"
    )
    orders = signals.where("buy != sell").drop("sell").union(final_sells)
    # Only an order that changes side affects the position, so fills alternate between buy and sell, buy first.
    fills = (
        _with_previous_value(orders, "buy")
        .where("buy != coalesce(previous, false)")
        .drop("previous")
    )
    trades = (
        _with_previous_value(materialize(fills), "price")
        .where("NOT buy")
        .groupBy(*SERIES)
    )
    trade_stats = trades.agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("price") > F.col("previous")).alias("wins"),
        F.product(F.col("price") / F.col("previous")).alias("strategy_ratio"),
    )
    results = series_stats.join(trade_stats, list(SERIES), "left").fillna(
        {"trades": 0, "wins": 0, "strategy_ratio": 1.0}
    )
    hold_ratio = "last_price / first_price AS hold_ratio"
    return results.selectExpr(
        *SERIES, "priced_rows", "trades", "wins", "strategy_ratio", hold_ratio
    )


def _with_previous_value(df: DataFrame, column: str) -> DataFrame:
    def add_lag(series_df: DataFrame, window: str) -> DataFrame:
        return series_df.selectExpr("*", f"lag({column}) OVER ({window}) AS previous")

    return Series.of(df, SERIES).windowed(add_lag, before=1).rows()
