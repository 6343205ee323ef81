"""Build model features: complete indicator rows, labelled from the next complete row and split chronologically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import integer_divide
from wickline.functions.rows import all_present
from wickline.operators.indicators import with_trailing_indicators
from wickline.operators.series import Series
from wickline.operators.smoothing import with_smoothed_indicators
from wickline.schemas import VALUES
from wickline.settings import IndicatorSettings, Strategy

TRAIN = "train"
HOLDOUT = "holdout"


def labelled_bars(
    series: Series, settings: IndicatorSettings = IndicatorSettings()
) -> Series:
    """Add trailing indicators, a ``complete`` flag and a ``next_item`` label struct to every bar.

    Exponential moving averages are defined wherever the close is, so they do not affect completeness.
    This lets all window operations share one shuffle before the rows leave the JVM.
    """
    rsi_col = "rsi_filled" if settings.rsi_zero_filled else "rsi"
    derived_cols = {
        "rsi": F.expr(rsi_col),
        "complete": all_present([*VALUES, rsi_col]) & F.expr("warmed_up"),
    }
    intermediate_cols = (
        f"std_{settings.bollinger_span}",
        "delta",
        "gain",
        "loss",
        "rsi_filled",
        "warmed_up",
    )
    return (
        with_trailing_indicators(series, settings)
        .map(lambda df: df.withColumns(derived_cols).drop(*intermediate_cols))
        .ranked(
            "complete",
            "struct(ts AS target_ts, high_px AS next_high, low_px AS next_low)",
        )
    )


def trailing_features(
    series: Series, settings: IndicatorSettings = IndicatorSettings()
) -> Series:
    """Return the rows of :func:`feature_rows` without the exponential indicators, for JVM-only processing."""
    complete_bars = labelled_bars(series, settings).only_ranked("complete")
    return complete_bars.map(
        lambda df: df.selectExpr("* EXCEPT (next_item)", "next_item.*")
    )


def feature_rows(
    series: Series, settings: IndicatorSettings = IndicatorSettings()
) -> DataFrame:
    """Return one feature row per complete bar, numbered by ``row_no`` from 1 to ``series_rows``.

    Warm-up bars and bars with a missing value or a flat price are filtered out. Labels come from the
    next complete bar and are null on the last row of each series.
    """
    complete_df = (
        with_smoothed_indicators(labelled_bars(series, settings), settings)
        .rows()
        .where("complete")
    )
    return complete_df.selectExpr(
        *series.keys, "ts", *settings.features, "next_item.*", "row_no", "series_rows"
    )


def is_latest_row() -> Column:
    """Return a predicate matching the latest feature row of each series, which has no label yet."""
    return F.expr("row_no = series_rows")


def is_last_labelled() -> Column:
    return F.expr("row_no = series_rows - 1")


def train_row_count(
    labelled_row_count: Column, strategy: Strategy = Strategy()
) -> Column:
    return integer_divide(labelled_row_count * strategy.train_percent, 100)


def with_split(features: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Add the series' ``train_rows``, each labelled row's ``split`` and each training row's ``fold``.

    The earliest rows form the training set and the rest are held out. Folds are contiguous in time, with
    remainder rows assigned to the first folds. A series with fewer training rows than folds has no folds.
    """
    fold_size = f"(train_rows div {strategy.folds})"
    remainder = f"train_rows % {strategy.folds}"
    fold_index = f"greatest((row_no - 1) div ({fold_size} + 1), (row_no - 1 - {remainder}) div {fold_size})"
    return features.withColumn(
        "train_rows", train_row_count(F.expr("series_rows - 1"), strategy)
    ).selectExpr(
        "*",
        f"CASE WHEN row_no <= train_rows THEN '{TRAIN}' WHEN row_no < series_rows THEN '{HOLDOUT}' END AS split",
        f"if(row_no <= train_rows AND {fold_size} > 0, int({fold_index}) + 1, NULL) AS fold",
    )


def filter_trainable_series(
    features: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Apply :func:`with_split` and keep only series with at least one training row per fold."""
    return with_split(features, strategy).where(f"train_rows >= {strategy.folds}")


def in_split(name: str) -> Column:
    return F.expr(f"split = '{name}'")


def unpivot_targets(rows: DataFrame, **pairs: tuple[str, str]) -> DataFrame:
    """Unpivot each row into one row per target, with its name in ``target`` and its value in ``label``.

    Each keyword argument adds a column from the matching expression in its (high, low) pair.
    """

    def build_target_struct(index: int, target: str) -> str:
        extra_fields = "".join(
            f", {pair[index]} AS {name}" for name, pair in pairs.items()
        )
        return f"struct('{target}' AS target, {target} AS label{extra_fields})"

    return rows.selectExpr(
        "*",
        f"inline(array({build_target_struct(0, 'next_high')}, {build_target_struct(1, 'next_low')}))",
    )
