"""Price band prediction, using independent models for the next bar's high and low.

Trees trained on absolute prices cannot extrapolate beyond the training range, so a series that trends out of
that range is flagged on nearly every bar. :func:`predict_pooled_bands` avoids this by training on relative prices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.scoring import TARGETS, score, score_test_rows
from wickline.models.training import fit_models
from wickline.operators.features import (
    HOLDOUT,
    TRAIN,
    feature_rows,
    in_split,
    is_last_labelled,
    trailing_features,
    filter_trainable_series,
    with_split,
)
from wickline.operators.series import Series
from wickline.operators.signals import with_signal_flags
from wickline.session import materialize
from wickline.settings import IndicatorSettings, Strategy

_RETAINED_PRICE_COLUMNS = ("high_px", "low_px", "close_px")
_NON_PRICE_FEATURES = ("volume", "rsi")

# A callable compatible with :func:`fit_band_models`. Jobs pass one that also reports failed fits.
FitFn = Callable[..., DataFrame]


def pack_features(
    rows: DataFrame,
    indicators: IndicatorSettings = IndicatorSettings(),
    relative: bool = False,
) -> DataFrame:
    """Pack the feature columns into a ``features`` struct, dividing prices by the close if ``relative``.

    Single precision halves the shuffle size and keeps floating-point noise in the indicators from affecting splits.
    """

    def build_feature_expr(name: str) -> str:
        divisor = " / close_px" if relative and name not in _NON_PRICE_FEATURES else ""
        return f"float({name}{divisor}) AS {name}"

    features_struct = F.expr(
        f"struct({', '.join(map(build_feature_expr, indicators.features))})"
    )
    return rows.withColumn("features", features_struct).drop(
        *set(indicators.features).difference(_RETAINED_PRICE_COLUMNS)
    )


def build_model_input(
    series: Series, strategy: Strategy = Strategy(), bands_only: bool = False
) -> DataFrame:
    """Materialize features and split assignments of every series long enough to train, for both fitting and scoring.

    If ``bands_only`` is set, drop the columns used only by validation and forecasting.
    """
    rows = filter_trainable_series(feature_rows(series, strategy.indicators), strategy)
    unused_columns = (
        (*_RETAINED_PRICE_COLUMNS, "train_rows", "fold") if bands_only else ()
    )
    return materialize(pack_features(rows, strategy.indicators).drop(*unused_columns))


def fit_band_models(
    rows: DataFrame,
    keys: Sequence[str],
    strategy: Strategy = Strategy(),
    tested: DataFrame | None = None,
) -> DataFrame:
    """Fit one model per key and ``target``, using only the training split.

    If test rows are passed as ``tested``, the fits run eagerly and are materialized for :func:`score_test_rows`.
    """
    fit_results = fit_models(
        rows.where(in_split(TRAIN)), keys, strategy.boosting, TARGETS, tested
    )
    return fit_results if tested is None else materialize(fit_results)


def predict_holdout_bands(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Return the holdout rows with predicted bands and signal flags. The predicted low may exceed the predicted high."""
    return with_signal_flags(
        score(rows.where(in_split(HOLDOUT)), models, keys), strategy.margin_bp
    )


def fit_predict_holdout_bands(
    rows: DataFrame, keys: Sequence[str], strategy: Strategy = Strategy()
) -> DataFrame:
    """Like :func:`predict_holdout_bands`, but fit single-use models so that scoring can run in the training tasks."""
    test_rows = rows.where(in_split(HOLDOUT))
    return with_signal_flags(
        score_test_rows(
            test_rows, fit_band_models(rows, keys, strategy, test_rows), keys
        ),
        strategy.margin_bp,
    )


def predict_bands(
    series: Series, strategy: Strategy = Strategy(), latest: bool = False
) -> DataFrame:
    """Train on each series' earlier rows and predict bands and flags for its holdout rows (only the last if ``latest``)."""
    rows = build_model_input(series, strategy)
    return fit_predict_holdout_bands(
        rows.where(in_split(TRAIN) | is_last_labelled()) if latest else rows,
        series.keys,
        strategy,
    )


def predict_pooled_bands(
    series: Series, strategy: Strategy = Strategy(), fit_fn: FitFn = fit_band_models
) -> DataFrame:
    """Predict bands with one model pair per interval, trained on all its series using prices relative to the close."""
    interval_keys = ["bar_interval"]
    close = F.col("close_px")
    rows = with_split(feature_rows(series, strategy.indicators), strategy).where(
        close > 0
    )
    rows = materialize(pack_features(rows, strategy.indicators, relative=True))
    normalized = rows.withColumns({target: F.col(target) / close for target in TARGETS})
    models = fit_fn(normalized, interval_keys, strategy).where(
        F.col("train_rows") >= strategy.folds
    )
    scored = score(rows.where(in_split(HOLDOUT)), models, interval_keys)
    rescaled = scored.withColumns(
        {column: F.col(column) * close for column in ("pred_high", "pred_low")}
    )
    return with_signal_flags(rescaled, strategy.margin_bp)


def predict_longest_series_bands(
    series: Series, strategy: Strategy = Strategy()
) -> DataFrame:
    """Run :func:`predict_bands` on the series with the most feature rows, breaking ties by ascending key order."""
    row_counts = (
        trailing_features(series, strategy.indicators)
        .rows()
        .groupBy(*series.keys)
        .count()
    )
    longest_series = (
        row_counts.orderBy(F.desc("count"), *series.keys).limit(1).select(*series.keys)
    )
    return predict_bands(series.among(materialize(longest_series)), strategy)
