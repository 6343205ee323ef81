"""Test that approximate counts and quantiles are within tolerance of the exact values."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import run_sql, to_pandas
from wickline.queries import features, features_sql, history
from wickline.queries.shared_sql import BARS, TRADING_DAY
from wickline.schemas import SERIES


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd) -> str:
    return odd.folder if request.param == "odd" else str(data_dir / "sf0.01")


def assert_near_rank(
    estimate: float, values: np.ndarray, quantile: float, error: float, slack: float = 0
) -> None:
    assert (values < estimate - slack).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate + slack).sum() >= max(
        (quantile - error) * len(values) - 1, 1
    )


def test_approx_active_symbols_within_tolerance(spark, folder):
    sql = f"""
    SELECT bar_interval, {TRADING_DAY} AS trading_day, count(*) AS stored_rows, count(DISTINCT symbol) AS symbols
    FROM candles WHERE start_ts IS NOT NULL GROUP BY 1, 2"""
    estimated = to_pandas(history.approx_active_symbols(spark, folder))
    exact = to_pandas(run_sql(sql, folder))
    assert estimated.drop(columns="symbols").equals(exact.drop(columns="symbols"))
    assert (
        (estimated.symbols - exact.symbols).abs() <= np.maximum(0.05 * exact.symbols, 1)
    ).all()


def test_approx_move_quantiles_within_rank_error(spark, folder):
    sql = f"""
    WITH {BARS},
    prices AS (SELECT *, unnest(['high', 'low']) AS price, unnest([high_px, low_px]) AS px FROM bars),
    pairs AS (SELECT *, lag(px) OVER (PARTITION BY symbol, bar_interval, price ORDER BY start_ts) AS before FROM prices)
    SELECT bar_interval, price, px / before AS move FROM pairs WHERE px > 0 AND before > 0"""
    moves = run_sql(sql, folder).to_pandas().groupby(["bar_interval", "price"]).move
    estimates = to_pandas(history.approx_move_quantiles(spark, folder))
    assert len(estimates) == 7 * len(moves)
    for row in estimates.itertuples():
        values = moves.get_group((row.bar_interval, row.price)).to_numpy()
        assert row.moves == len(values)
        assert_near_rank(row.ratio, values, row.pct / 100, error=0.001)


def test_approx_feature_quantiles_within_rank_error(spark, folder):
    features_pdf = run_sql(
        f"WITH {features_sql.SPLIT} FROM split_rows WHERE train_rows >= 5", folder
    ).to_pandas()
    groups = dict(list(features_pdf.groupby([*SERIES, "split"])))
    estimates = to_pandas(features.approx_feature_quantiles(spark, folder))
    assert len(estimates) == 23 * len(groups)
    for row in estimates.itertuples():
        values = groups[row.symbol, row.bar_interval, row.split][row.feature].to_numpy()
        assert row.row_count == len(values)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_rank(estimate, values, quantile, error=0.01, slack=1e-9)
