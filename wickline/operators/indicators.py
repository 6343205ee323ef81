"""Rolling-window indicators implemented as native window expressions.

Spark re-aggregates a sliding frame for every row, outside whole-stage codegen. It is several times faster to
project the recent closes into columns with ``lag`` and use plain arithmetic. A value is null unless every bar
in its window exists and has a close. Intermediate expressions use NaN instead of null: it propagates the same
way, and without null checks the generated code stays small enough for the JVM to compile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from wickline.operators.series import Series
from wickline.settings import IndicatorSettings

_NAN = "double('NaN')"


def with_trailing_indicators(
    series: Series, settings: IndicatorSettings = IndicatorSettings()
) -> Series:
    """Add simple moving averages, Bollinger bands and RSI. Spark prunes any columns that are not selected.

    ``warmed_up`` uses a running count to flag whether all averages and bands are defined, without computing them.
    """
    # Long moving averages are built from lagged partial sums, whose length is the GCD of the spans.
    stride = math.gcd(*settings.sma_spans)
    max_span = max(*settings.sma_spans, settings.bollinger_span)
    close_cols = [
        f"_close_{lag}"
        for lag in range(max(stride, settings.bollinger_span, settings.rsi_span + 1))
    ]
    sum_cols = [f"_sum_{index}" for index in range(max(settings.sma_spans) // stride)]

    def add_indicators(df: DataFrame, window: str) -> DataFrame:
        lagged = df.selectExpr(
            "*", f"coalesce(close_px, {_NAN}) AS {close_cols[0]}"
        ).selectExpr(
            "*",
            *_lag_expressions(close_cols, 1, window),
            f"count(close_px) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _closes",
            f"row_number() OVER ({window}) AS _bars",
        )
        indicators = lagged.selectExpr(
            *df.columns,
            *_bollinger_bands(
                close_cols[: settings.bollinger_span], settings.bollinger_deviations
            ),
            *_relative_strength(close_cols[: settings.rsi_span + 1]),
            f"{_total(close_cols[:stride])} AS {sum_cols[0]}",
            "_closes",
        )
        warmed_up = f"_closes - lag(_closes, {max_span}, 0) OVER ({window}) = {max_span} AS warmed_up"
        return indicators.selectExpr(
            "*", *_lag_expressions(sum_cols, stride, window), warmed_up
        ).selectExpr(
            f"* EXCEPT (_closes, {', '.join(sum_cols)})",
            *[
                f"nanvl({_total(sum_cols[: span // stride])}, NULL) / {span} AS sma_{span}"
                for span in settings.sma_spans
            ],
        )

    return series.windowed(add_indicators, before=settings.lookback)


def _lag_expressions(names: Sequence[str], stride: int, window: str) -> list[str]:
    """Build expressions that define each ``names[i]`` after the first as ``names[0]`` lagged by ``i * stride`` rows."""
    lags = enumerate(names[1:], start=1)
    return [
        f"lag({names[0]}, {index * stride}, {_NAN}) OVER ({window}) AS {name}"
        for index, name in lags
    ]


def _total(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _bollinger_bands(close_cols: Sequence[str], num_std: float) -> list[str]:
    """Build expressions for the sample standard deviation ``std_N``, ``middle_bb``, ``upper_bb`` and ``lower_bb``.

    Shifting by the latest close avoids catastrophic cancellation and makes ``std_N`` exactly 0 for equal closes.
    """
    span, (latest_close, *prior_closes) = len(close_cols), close_cols
    offsets = [f"({close} - {latest_close})" for close in prior_closes]
    sum_squares = _total(f"{offset} * {offset}" for offset in offsets)
    return [
        f"nanvl(sqrt(({sum_squares} - pow({_total(offsets)}, 2) / {span}) / {span - 1}), NULL) AS std_{span}",
        f"nanvl({latest_close} + {_total(offsets)} / {span}, NULL) AS middle_bb",
        f"middle_bb + {num_std}D * std_{span} AS upper_bb",
        f"middle_bb - {num_std}D * std_{span} AS lower_bb",
    ]


def _relative_strength(close_cols: Sequence[str]) -> list[str]:
    """Build expressions for ``delta``, ``gain``, ``loss`` and the simple-average RSI, which is null for a flat price.

    ``rsi`` requires every price change in its window. ``rsi_filled`` treats missing changes as zero.
    """

    def build_rsi(deltas: Sequence[str]) -> str:
        doubled_gains = _total(f"({delta} + abs({delta}))" for delta in deltas)
        return f"50 * try_divide({doubled_gains}, {_total(f'abs({delta})' for delta in deltas)})"

    deltas = [f"({later} - {earlier})" for later, earlier in pairwise(close_cols)]
    return [
        f"nanvl({deltas[0]}, NULL) AS delta",
        "if(delta <= 0, 0, delta) AS gain",
        "if(delta >= 0, 0, -delta) AS loss",
        f"nanvl({build_rsi(deltas)}, NULL) AS rsi",
        f"if(_bars >= {len(deltas)}, {build_rsi([f'nanvl({delta}, 0D)' for delta in deltas])}, NULL) AS rsi_filled",
    ]
