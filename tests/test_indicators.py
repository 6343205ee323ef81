from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_tables_equal, to_pandas
from tests.odd_tables import (
    MINUTE,
    START,
    make_bar,
    numbered,
    to_arrow,
    make_oscillating_bars,
)
from wickline.operators import smoothing
from wickline.operators.bars import deduplicate_bars, series_from_candles
from wickline.operators.features import feature_rows, with_split
from wickline.operators.indicators import with_trailing_indicators
from wickline.operators.rollups import roll_up_hours
from wickline.operators.signals import latest_checks, with_signal_flags
from wickline.schemas import SERIES, VALUES
from wickline.session import BLOCK_ROWS
from wickline.settings import IndicatorSettings

NAN = np.nan
SHORT_SPANS = IndicatorSettings(
    sma_spans=(2, 3),
    ema_spans=(3, 4),
    bollinger_span=3,
    rsi_span=3,
    macd_fast_span=3,
    macd_slow_span=7,
    macd_signal_span=3,
)


@pytest.fixture
def candles(spark):
    return lambda rows: spark.createDataFrame(to_arrow("candles", numbered(rows)))


def make_bars_from_closes(symbol: str, closes: list) -> list[dict]:
    return [
        make_bar(symbol, START + index * MINUTE, close)
        for index, close in enumerate(closes)
    ]


@pytest.mark.parametrize("block_rows", [1000, 1])
def test_indicators_match_hand_computed_values(candles, configure, block_rows):
    configure(BLOCK_ROWS, block_rows)
    closes = {"mixed": [10, 11, 12, 11, 13], "gap": [10, None, 20]}
    closes |= {"up": [1, 2, 3, 4], "down": [4, 3, 2, 1], "flat": [0.1] * 4}
    series = series_from_candles(
        candles(
            [row for item in closes.items() for row in make_bars_from_closes(*item)]
        )
    )
    series = smoothing.with_smoothed_indicators(
        with_trailing_indicators(series, SHORT_SPANS), SHORT_SPANS
    )
    result = to_pandas(series.rows()).set_index("symbol")
    expected = {
        ("mixed", "sma_2"): [NAN, 10.5, 11.5, 11.5, 12],
        ("mixed", "ema_3"): [10, 10.5, 11.25, 11.125, 12.0625],
        ("mixed", "std_3"): [NAN, NAN, 1, 0.577350, 1],
        ("mixed", "rsi"): [NAN, NAN, NAN, 66.666667, 75],
        ("mixed", "rsi_filled"): [NAN, NAN, 100, 66.666667, 75],
        ("mixed", "macd"): [0, 0.25, 0.5625, 0.359375, 0.73828125],
        ("mixed", "macd_signal"): [0, 0.125, 0.34375, 0.3515625, 0.544921875],
        ("gap", "ema_4"): [10, 10, 15.263158],
        ("gap", "sma_2"): [NAN, NAN, NAN],
        ("up", "rsi"): [NAN, NAN, NAN, 100],
        ("down", "rsi"): [NAN, NAN, NAN, 0],
        ("flat", "rsi"): [NAN] * 4,
        ("flat", "std_3"): [NAN, NAN, 0, 0],
    }
    for key, values in expected.items():
        np.testing.assert_allclose(result.loc[key], values, rtol=1e-6, err_msg=str(key))


def features_in_pandas(bars: pd.DataFrame) -> pd.DataFrame:
    pdf = bars.set_index("start_ts").sort_index()[list(VALUES)]
    close = pdf.close_px

    def compute_ema(values: pd.Series, span: int) -> pd.Series:
        return values.ewm(span=span, adjust=False).mean()

    def apply_rolling(values: pd.Series, span: int, agg_fn) -> pd.Series:
        return values.rolling(span).apply(agg_fn, raw=True)

    middle = apply_rolling(close, 20, np.mean)
    offset = 2 * apply_rolling(close, 20, lambda values: values.std(ddof=1))
    macd_line = compute_ema(close, 12) - compute_ema(close, 26)
    deltas = close.diff()
    pdf = pdf.assign(
        **{
            f"sma_{span}": apply_rolling(close, span, np.mean)
            for span in IndicatorSettings.sma_spans
        },
        **{
            f"ema_{span}": compute_ema(close, span)
            for span in IndicatorSettings.ema_spans
        },
        middle_bb=middle,
        upper_bb=middle + offset,
        lower_bb=middle - offset,
        rsi=50
        + 50
        * apply_rolling(deltas, 14, np.sum)
        / apply_rolling(deltas.abs(), 14, np.sum),
        macd=macd_line,
        macd_signal=compute_ema(macd_line, 9),
        macd_hist=macd_line - compute_ema(macd_line, 9),
    ).dropna()
    return pdf.assign(next_high=pdf.high_px.shift(-1), next_low=pdf.low_px.shift(-1))


def test_features_match_pandas_with_blocks_smaller_than_window(odd, configure):
    configure(BLOCK_ROWS, 37)
    actual = to_pandas(feature_rows(series_from_candles(odd["candles"]))).set_index(
        [*SERIES, "ts"]
    )
    bars = to_pandas(deduplicate_bars(odd["candles"]))
    expected = bars.groupby(list(SERIES)).apply(
        features_in_pandas, include_groups=False
    )
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        actual[expected.columns], expected, rtol=1e-10, atol=1e-10
    )


def stepwise_average(values: list[float], span: int) -> list[float]:
    ema = NAN
    weight = 1.0
    alpha = 2 / (span + 1)
    ema_values = []
    for value in values:
        weight *= 1 - alpha
        if not np.isnan(value):
            ema = (
                value
                if np.isnan(ema)
                else (weight * ema + alpha * value) / (weight + alpha)
            )
            weight = 1.0
        ema_values.append(ema)
    return ema_values


def test_irregular_series_features_are_independent_of_block_and_batch_size(
    candles, configure
):
    def make_irregular_bars(seed: int) -> list[dict]:
        rng = np.random.default_rng(seed)
        minutes = np.cumsum(
            rng.choice([1, 1, 1, 900, 50_000], size=rng.integers(1, 60))
        )
        closes = rng.choice(
            [NAN, 1.5, 1.5, 2.25, 40.0], size=len(minutes), p=rng.dirichlet([1] * 5)
        )
        return [
            make_bar(f"S{seed}", START + int(minute) * MINUTE, close)
            for minute, close in zip(minutes, closes)
        ]

    rows = [row for seed in range(150) for row in make_irregular_bars(seed)]
    candles_df = candles(rows)
    baseline = feature_rows(series_from_candles(candles_df), SHORT_SPANS).toArrow()
    closes_by_symbol = (
        pd.DataFrame(rows).set_index(["symbol", "start_ts"]).close_px.groupby("symbol")
    )
    for span in SHORT_SPANS.ema_spans:
        actual = baseline.to_pandas().set_index(["symbol", "ts"])[f"ema_{span}"]
        np.testing.assert_allclose(
            actual,
            closes_by_symbol.transform(stepwise_average, span)[actual.index],
            rtol=1e-12,
        )

    configure(BLOCK_ROWS, 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_tables_equal(
        feature_rows(series_from_candles(candles_df), SHORT_SPANS),
        baseline,
        tolerance=1e-12,
    )


def test_features_are_independent_of_input_order_future_bars_and_other_series(candles):
    def compute_features(rows: list[dict]):
        return feature_rows(series_from_candles(candles(rows))).select(
            "symbol", "row_no", *IndicatorSettings().features
        )

    extended_bars = (make_oscillating_bars("A", 260) + make_oscillating_bars("B", 230))[
        ::-1
    ]
    assert_tables_equal(
        compute_features(extended_bars).where("symbol = 'A' AND row_no <= 21"),
        compute_features(make_oscillating_bars("A", 220)),
        tolerance=0,
    )


def test_labels_skip_bar_dropped_for_flat_price(candles):
    rows = make_oscillating_bars("A", 300)
    for row in rows[230:245]:
        row["close_px"] = 50.0
    features = to_pandas(feature_rows(series_from_candles(candles(rows)))).set_index(
        "ts"
    )
    assert len(features) == 100
    assert features.loc[rows[243]["start_ts"], "target_ts"] == rows[245]["start_ts"]
    assert features.loc[rows[243]["start_ts"], "next_high"] == rows[245]["high_px"]
    assert features.next_low.isna().tolist() == [False] * 99 + [True]


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.just(NAN) | st.floats(0, 1000), min_size=1, max_size=5),
        min_size=1,
        max_size=5,
    )
)
def test_chained_block_transitions_match_single_pass_state(blocks):
    spans = IndicatorSettings(ema_spans=(5, 200))
    state = initial_state = np.array([NAN] * 5 + [0])
    for block in blocks:
        state = smoothing._apply_transition(
            smoothing._block_transition(np.array(block), spans), state, spans
        )
    np.testing.assert_allclose(
        state,
        smoothing._compute_states(np.concatenate(blocks), initial_state, spans)[:, -1],
        atol=1e-9,
    )


def test_assigns_splits_and_folds_for_each_series_length(spark):
    numbered_rows = spark.range(1, 120).selectExpr(
        "id AS series_rows", "explode(sequence(1, id)) AS row_no"
    )
    for size, rows in to_pandas(with_split(numbered_rows)).groupby("series_rows"):
        train_size = 85 * (size - 1) // 100
        assert rows.split.tolist() == ["train"] * train_size + ["holdout"] * (
            size - 1 - train_size
        ) + [None]
        folds = np.array_split(np.arange(train_size), 5) if train_size >= 5 else []
        assert rows.fold.dropna().tolist() == [
            fold for fold, indices in enumerate(folds, 1) for _ in indices
        ]


def test_hourly_rollup_buckets_by_end_time_and_skips_nulls(candles):
    def make_bar_ending_at(minutes: int, **overrides) -> dict:
        return make_bar("A", START + (minutes - 1) * MINUTE, 5.0, **overrides)

    rows = [
        make_bar_ending_at(29),
        make_bar_ending_at(30, open_px=None, vwap=10.0, volume=1),
        make_bar_ending_at(31, open_px=3.0, vwap=20.0, volume=9),
    ]
    hourly_bars = to_pandas(
        roll_up_hours(
            candles(
                [
                    *rows,
                    make_bar_ending_at(151, volume=None),
                    make_bar_ending_at(211, vwap=None),
                ]
            )
        )
    )
    assert hourly_bars.ts.dt.hour.tolist() == [14, 15, 17]
    values = hourly_bars[["bars", "open_px", "vwap", "volume"]].values.tolist()
    assert values == [[1, 5, 5, 100], [2, 3, 15, 10], [1, 5, 5, 0]]


def test_signal_thresholds_are_exclusive_and_only_latest_buy_triggers_alert(spark):
    labels = [
        ("A", 1, 102.0, 98.0),
        ("A", 2, 101.0, 99.0),
        ("B", 2, 102.0, 100.0),
        ("C", 2, 100.0, 98.9),
    ]
    df = spark.createDataFrame(labels, ["symbol", "row_no", "next_high", "next_low"])
    flagged = with_signal_flags(
        df.selectExpr("*", "100D AS pred_high", "100D AS pred_low", "3 AS series_rows")
    )
    flags = to_pandas(flagged)[["sell", "buy"]].values.tolist()
    assert flags == [[True, True], [False, False], [True, False], [False, True]]
    checks = to_pandas(latest_checks(flagged))
    assert (
        checks.alert.tolist() == checks.payload.notna().tolist() == [False, False, True]
    )


def test_block_transition_matches_single_pass_when_initial_state_fully_decays():
    spans = IndicatorSettings()
    closes = np.linspace(5, 50, 50_000)
    initial_state = np.array([1e9] * 8 + [3])
    final_state = smoothing._apply_transition(
        smoothing._block_transition(closes, spans), initial_state, spans
    )
    np.testing.assert_allclose(
        final_state,
        smoothing._compute_states(closes, initial_state, spans)[:, -1],
        rtol=1e-10,
    )
