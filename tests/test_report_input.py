"""Test which intermediate columns the band report materializes."""

from __future__ import annotations

from tests.compare import assert_tables_equal
from tests.odd_tables import numbered, to_arrow, make_oscillating_bars
from wickline.models import bands
from wickline.operators.bars import series_from_candles
from wickline.plans.predict import write_band_report
from wickline.schemas import BAND
from wickline.session import materialize
from wickline.settings import Boosting, Strategy


def test_report_materializes_features_without_fold_or_price_columns(
    spark, workspace, monkeypatch
):
    series = series_from_candles(
        spark.createDataFrame(
            to_arrow("candles", numbered(make_oscillating_bars("A", 230)))
        )
    )
    catalog = spark.createDataFrame(
        [("A", None)], "requested string, description string"
    )
    strategy = Strategy(boosting=Boosting(trees=2))
    materialized_columns = set()
    expected = bands.predict_bands(series, strategy).select(*BAND)

    monkeypatch.setattr(
        bands,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or materialize(df),
    )
    assert_tables_equal(
        write_band_report(workspace, series, catalog, strategy).select(*BAND), expected
    )
    assert "features" in materialized_columns and not materialized_columns & {
        "high_px",
        "low_px",
        "close_px",
        "fold",
    }
