"""Derive buy and sell signals, alerts and evaluation metrics from a predicted price band.

Predictions are read from the ``pred_high`` and ``pred_low`` columns, so any forecast can be used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.text import alert_payload
from wickline.operators.features import (
    HOLDOUT,
    TRAIN,
    in_split,
    is_last_labelled,
    unpivot_targets,
    filter_trainable_series,
)
from wickline.operators.series import Series
from wickline.schemas import SERIES
from wickline.settings import Strategy

SWEEP_MARGINS_BP = (25, 50, 100, 200, 500)
HORIZONS = (1, 5, 20)


def with_naive_forecast(df: DataFrame) -> DataFrame:
    """Add the baseline forecast, which predicts that the next bar repeats the current high and low."""
    return df.withColumns({"pred_high": F.col("high_px"), "pred_low": F.col("low_px")})


def with_signal_flags(
    df: DataFrame, margin_bp: int | str = Strategy.margin_bp
) -> DataFrame:
    """Flag ``sell`` if the next high breaches the band by more than the margin, and ``buy`` if the next low does.

    Both flags can be true. ``margin_bp`` is a number of basis points, or the name of a column containing them.
    """
    return df.selectExpr(
        "*",
        f"next_high > pred_high * ((10000 + {margin_bp}) / 10000) AS sell",
        f"next_low < pred_low * ((10000 - {margin_bp}) / 10000) AS buy",
    )


def explode_signals(flagged: DataFrame) -> DataFrame:
    """Return one row per triggered flag, with its ``side`` and that side's ``actual`` and ``predicted`` price."""
    unpivoted = unpivot_targets(
        flagged,
        side=("'sell'", "'buy'"),
        fires=("sell", "buy"),
        predicted=("pred_high", "pred_low"),
    )
    return (
        unpivoted.where("fires")
        .withColumnRenamed("label", "actual")
        .drop("target", "fires")
    )


def baseline_signals(features: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Return the signals generated by the naive forecast on the holdout split."""
    holdout = filter_trainable_series(features, strategy).where(in_split(HOLDOUT))
    return explode_signals(
        with_signal_flags(with_naive_forecast(holdout), strategy.margin_bp)
    )


def latest_checks(flagged: DataFrame, margin_bp: int = Strategy.margin_bp) -> DataFrame:
    """Return each series' last labelled row. Only buy signals set ``alert`` and get a chat ``payload``."""
    payload = F.when(F.col("buy"), alert_payload("symbol", margin_bp))
    return flagged.where(is_last_labelled()).withColumns(
        {"alert": F.col("buy"), "payload": payload}
    )


def sweep_margins(
    df: DataFrame, margins_bp: Sequence[int] = SWEEP_MARGINS_BP
) -> DataFrame:
    """Count the rows and series that would trigger a signal, per interval and margin."""
    flagged = with_signal_flags(
        df.withColumn("margin_bp", F.explode(F.lit(list(margins_bp)))), "margin_bp"
    )
    counts = {
        "holdout_rows": F.count("*"),
        "sells": F.count_if("sell"),
        "buys": F.count_if("buy"),
        "both_sides": F.count_if(F.col("sell") & F.col("buy")),
    }
    per_series = flagged.groupBy(*SERIES, "margin_bp").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return per_series.groupBy("bar_interval", "margin_bp").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.count_if(F.col("sells") + F.col("buys") > 0).alias("signalling_series"),
    )


def compute_forward_returns(
    features: Series,
    strategy: Strategy = Strategy(),
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Summarize the forward returns of baseline signals per horizon, entering at the close of the breaching bar."""

    def add_forward_closes(df: DataFrame, window: str) -> DataFrame:
        entry_expr, *exit_exprs = (
            f"lead(close_px, {1 + horizon}) OVER ({window})"
            for horizon in (0, *horizons)
        )
        return df.selectExpr(
            "*", f"{entry_expr} AS entry", f"array({', '.join(exit_exprs)}) AS exits"
        )

    df = features.windowed(add_forward_closes, after=1 + max(horizons)).rows()
    exits = F.explode(F.map_from_arrays(F.lit(list(horizons)), "exits")).alias(
        "horizon", "exit"
    )
    trades = baseline_signals(df, strategy).select(
        "bar_interval", "side", "entry", exits
    )
    entry_px, exit_px = F.col("entry"), F.col("exit")
    is_win = F.when(F.col("side") == "buy", exit_px > entry_px).otherwise(
        exit_px < entry_px
    )
    grouped = trades.where(exit_px.isNotNull() & (entry_px > 0)).groupBy(
        "bar_interval", "side", "horizon"
    )
    return grouped.agg(
        F.count("*").alias("signals"),
        F.count_if(is_win).alias("wins"),
        F.avg(exit_px / entry_px).alias("mean_ratio"),
    )


def forecast_errors(
    df: DataFrame, keys: Sequence[str] = SERIES, **baselines: tuple[str, str]
) -> DataFrame:
    """Compute holdout MAE and RMSE, and the unweighted mean MAE of the training folds, per series and target.

    Each keyword gives the (high, low) columns of a baseline forecast, whose holdout MAE is added under that name.
    """
    model_keys = [*keys, "target"]
    forecasts = {"mae": ("pred_high", "pred_low"), **baselines}
    per_fold = unpivot_targets(
        df.where(F.col("split").isNotNull()), **forecasts
    ).groupBy(*model_keys, "split", "fold")
    per_fold = per_fold.agg(
        F.count("*").alias("rows"),
        F.avg((F.col("label") - F.col("mae")) ** 2).alias("mse"),
        *[F.avg(F.abs(F.col("label") - F.col(name))).alias(name) for name in forecasts],
    )

    def holdout_metric(column: str) -> Column:
        return F.max(F.when(in_split(HOLDOUT), F.col(column)))

    return per_fold.groupBy(*model_keys).agg(
        holdout_metric("rows").alias("holdout_rows"),
        holdout_metric("mae").alias("mae"),
        F.sqrt(holdout_metric("mse")).alias("rmse"),
        F.avg(F.when(in_split(TRAIN), F.col("mae"))).alias("avg_mae_cv"),
        *[holdout_metric(name).alias(name) for name in baselines],
    )
