"""Test validation, saved models and pooled models against individually fitted models."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, to_pandas
from tests.odd_tables import numbered, to_arrow, make_oscillating_bars
from wickline.models import bands
from wickline.models.model import Model
from wickline.models.scoring import TARGETS, score, score_test_rows
from wickline.operators.bars import series_from_candles
from wickline.plans import predict
from wickline.schemas import SERIES
from wickline.session import BLOCK_ROWS, FIT_ROWS, materialize
from wickline.settings import Boosting, Strategy

STRATEGY = Strategy(boosting=Boosting(trees=20))
HOT = ("HOT", "OneMinute")


@pytest.fixture(scope="module")
def rows(odd):
    return bands.build_model_input(series_from_candles(odd["candles"]), STRATEGY)


@pytest.fixture(scope="module")
def models(rows):
    return materialize(bands.fit_band_models(rows, SERIES, STRATEGY))


@pytest.fixture(scope="module")
def hot(rows) -> pd.DataFrame:
    return rows.where("symbol = 'HOT'").toArrow().to_pandas().sort_values("ts")


def load_high_model(rows, condition: str) -> Model:
    fitted_models = bands.fit_band_models(
        rows.where(f"symbol = 'HOT' AND {condition}"), SERIES, STRATEGY
    )
    return Model.from_bytes(fitted_models.where("target = 'next_high'").first().model)


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pd.DataFrame(pdf.features.tolist()).to_numpy(np.float32).T


def compute_high_abs_errors(model: Model, pdf: pd.DataFrame) -> pd.Series:
    return (pdf.next_high - model.predict(to_feature_matrix(pdf))).abs()


def test_training_requires_206_bars_and_ignores_holdout_labels(rows, models):
    assert set(to_pandas(models.select("symbol")).symbol) & {"JUST", "SHORT"} == {
        "JUST"
    }
    masked_df = rows.withColumns(
        {label: F.expr(f"if(split = 'train', {label}, 0)") for label in TARGETS}
    )
    columns = [*SERIES, "target", "model"]
    assert_tables_equal(
        bands.fit_band_models(masked_df, SERIES, STRATEGY).select(columns),
        models.select(columns),
    )


def test_blockwise_scoring_matches_deserialized_model(rows, models, hot, configure):
    configure(BLOCK_ROWS, 7)
    scored = to_pandas(
        bands.predict_holdout_bands(rows, models.where("symbol <> 'DAY'"), SERIES)
    )
    assert len(scored) == rows.where("split = 'holdout' AND symbol <> 'DAY'").count()
    expected = load_high_model(rows, "true").predict(
        to_feature_matrix(hot[hot.split == "holdout"])
    )
    assert scored[scored.symbol == "HOT"].pred_high.tolist() == expected.tolist()


def test_fit_predict_matches_saved_models_without_shuffling_models(
    rows, models, capsys
):
    actual = bands.fit_predict_holdout_bands(rows, SERIES, STRATEGY)
    expected = bands.predict_holdout_bands(rows, models, SERIES)
    actual.explain()
    assert "CoGroups" not in capsys.readouterr().out
    assert_tables_equal(actual.select(expected.columns), expected, tolerance=0)


def test_high_and_low_predictions_are_grouped_by_series_key_only(rows, capsys):
    bands.fit_predict_holdout_bands(rows, SERIES, STRATEGY).explain("formatted")
    group_key_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("Keys")
    ]
    assert group_key_lines and all(
        line.startswith(f"Keys [{len(SERIES)}]") for line in group_key_lines
    )


def test_latest_bands_match_last_holdout_predictions(odd, rows, models):
    expected = bands.predict_holdout_bands(rows, models, SERIES).where(
        "row_no = series_rows - 1"
    )
    latest = bands.predict_bands(
        series_from_candles(odd["candles"]), STRATEGY, latest=True
    )
    assert_tables_equal(latest.select(expected.columns), expected, tolerance=0)


def test_scoring_rejects_mismatched_feature_schema(rows, models):
    missing_vwap_df = rows.withColumn("features", F.col("features").dropFields("vwap"))
    with pytest.raises(Exception, match="trained on other features"):
        bands.predict_holdout_bands(missing_vwap_df, models, SERIES).count()


def test_fit_time_predictions_match_model_scoring_above_and_below_fit_row_limit(
    rows, configure
):
    strategy = Strategy(boosting=Boosting(trees=2, depth=2))
    test_df = rows.where("row_no % 3 = 0 AND symbol <> 'DAY'")
    models = materialize(bands.fit_band_models(rows, SERIES, strategy))
    expected = score(test_df, models, SERIES).toArrow()
    configure(FIT_ROWS, models.agg(F.max("train_rows")).first()[0] - 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    fit_results = bands.fit_band_models(rows, SERIES, strategy, test_df)
    assert all(fit_results.selectExpr("count(model)", "count(predictions)").first())
    assert_tables_equal(
        score_test_rows(test_df, fit_results, SERIES).select(expected.column_names),
        expected,
        tolerance=0,
    )


def test_pooled_model_is_robust_to_single_outlier_close(spark):
    history = numbered(
        [row for symbol in "ABC" for row in make_oscillating_bars(symbol, 500)]
    )
    history[204]["close_px"] = 0.0001
    pooled = to_pandas(
        bands.predict_pooled_bands(
            series_from_candles(spark.createDataFrame(to_arrow("candles", history)))
        )
    )
    assert (pooled.pred_high / pooled.next_high - 1).abs().median() < 0.01
    assert pooled.buy.mean() < 0.25


def test_pooled_models_outperform_per_series_models_on_trending_prices(spark):
    trending_bars = make_oscillating_bars("UP", 500)
    for index, row in enumerate(trending_bars):
        row |= {
            column: row[column] * 1.01**index
            for column in ("low_px", "high_px", "open_px", "close_px", "vwap")
        }
    other_bars = [
        *make_oscillating_bars("BRIEF", 203),
        *make_oscillating_bars("ALONE", 204, "FiveMinutes"),
    ]
    trending_bars[-3]["close_px"] = 0.0
    series = series_from_candles(
        spark.createDataFrame(to_arrow("candles", numbered(trending_bars + other_bars)))
    )

    def median_relative_error(pdf: pd.DataFrame) -> float:
        return (pdf.pred_high / pdf.next_high - 1).abs().median()

    pooled = to_pandas(bands.predict_pooled_bands(series, STRATEGY))
    assert pooled.groupby("symbol").size().to_dict() == {"BRIEF": 1, "UP": 44}
    assert (
        median_relative_error(pooled)
        < 0.02
        < 0.1
        < median_relative_error(to_pandas(bands.predict_bands(series, STRATEGY)))
    )


def test_longest_series_bands_match_between_distributed_and_single_task_training(
    odd, configure
):
    strategy = Strategy(boosting=Boosting(trees=3, depth=3))
    expected = (
        bands.predict_bands(series_from_candles(odd["candles"]), strategy)
        .where("symbol = 'HOT'")
        .toArrow()
    )
    configure(BLOCK_ROWS, 100)
    configure(FIT_ROWS, 100)
    assert_tables_equal(
        bands.predict_longest_series_bands(
            series_from_candles(odd["candles"]), strategy
        ),
        expected,
    )
