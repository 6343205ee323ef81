"""Settings for indicator spans, model hyperparameters, the train/test split and the signal margin."""

from __future__ import annotations

from dataclasses import dataclass

from wickline.schemas import VALUES


@dataclass(frozen=True)
class IndicatorSettings:
    """Technical indicator parameters. Spans count bars rather than elapsed time, so nights and weekends are ignored."""

    sma_spans: tuple[int, ...] = (10, 30, 50, 100, 200)
    ema_spans: tuple[int, ...] = (10, 30, 50, 100, 200)
    bollinger_span: int = 20
    bollinger_deviations: float = 2.0
    rsi_span: int = 14
    rsi_zero_filled: bool = False
    macd_fast_span: int = 12
    macd_slow_span: int = 26
    macd_signal_span: int = 9

    def __post_init__(self) -> None:
        macd_spans = (self.macd_fast_span, self.macd_slow_span, self.macd_signal_span)
        spans = (
            *self.sma_spans,
            *self.ema_spans,
            self.bollinger_span,
            self.rsi_span,
            *macd_spans,
        )
        if not self.sma_spans or min(spans) < 2:
            raise ValueError(
                "there must be a simple average, and every span must be at least 2"
            )

    @property
    def sma_columns(self) -> tuple[str, ...]:
        return tuple(f"sma_{span}" for span in self.sma_spans)

    @property
    def ema_columns(self) -> tuple[str, ...]:
        return tuple(f"ema_{span}" for span in self.ema_spans)

    @property
    def features(self) -> tuple[str, ...]:
        """The model's feature columns: OHLCV, VWAP and the indicators."""
        other_indicators = (
            "middle_bb",
            "upper_bb",
            "lower_bb",
            "rsi",
            "macd",
            "macd_signal",
            "macd_hist",
        )
        return (*VALUES, *self.sma_columns, *self.ema_columns, *other_indicators)

    @property
    def lookback(self) -> int:
        """The number of preceding bars required by the largest rolling window."""
        return max(max(self.sma_spans) - 1, self.bollinger_span - 1, self.rsi_span)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting with squared-error loss, initialized to the mean label.

    Each feature is binned at 255 quantiles, and each split evaluates all thresholds on all rows. There is no
    sampling, so training is deterministic without a seed.
    """

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.3
    l2_penalty: float = 1.0

    def __post_init__(self) -> None:
        if min(self.trees, self.depth) < 1:
            raise ValueError("trees and depth must be at least 1")
        if not 0 < self.learning_rate <= 1 or self.l2_penalty <= 0:
            raise ValueError("learning_rate must lie in (0, 1] and l2_penalty above 0")


@dataclass(frozen=True)
class Strategy:
    """Settings for generating signals from bars. Fitting a series requires at least one training row per fold."""

    indicators: IndicatorSettings = IndicatorSettings()
    boosting: Boosting = Boosting()
    train_percent: int = 85
    folds: int = 5
    margin_bp: int = 100
