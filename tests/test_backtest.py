from __future__ import annotations

import math
import random

import pyarrow as pa

from tests.compare import assert_tables_equal
from tests.odd_tables import MINUTE, START
from wickline.operators.backtest import backtest
from wickline.session import BLOCK_ROWS


def reference_backtest(rows: list[dict]) -> dict:
    entry_price, trade_ratios = None, []
    for row in rows:
        if row["buy"] and not row["sell"] and not entry_price:
            entry_price = row["close_px"]
        if entry_price and (row["sell"] and not row["buy"] or row is rows[-1]):
            trade_ratios.append(row["close_px"] / entry_price)
            entry_price = None
    counts = {
        "priced_rows": len(rows),
        "trades": len(trade_ratios),
        "wins": sum(ratio > 1 for ratio in trade_ratios),
    }
    hold_ratio = rows[-1]["close_px"] / rows[0]["close_px"]
    return counts | {
        "strategy_ratio": 1.0 * math.prod(trade_ratios),
        "hold_ratio": hold_ratio,
    }


def test_single_and_multi_block_series_match_reference_backtest(spark, configure):
    rng, rows, expected = random.Random(0), [], []
    for index, length in enumerate([*range(6)] * 20 + [300]):
        series_key = {"symbol": f"S{index}", "bar_interval": "OneMinute"}
        series_rows = [
            series_key
            | {"ts": START + step * MINUTE, "target_ts": START + (step + 1) * MINUTE}
            | {
                "buy": rng.random() < 0.4,
                "sell": rng.random() < 0.4,
                "close_px": float(rng.randint(-1, 5)),
            }
            for step in range(length)
        ]
        rows += series_rows
        if priced_rows := [row for row in series_rows if row["close_px"] > 0]:
            expected.append(series_key | reference_backtest(priced_rows))
    configure(BLOCK_ROWS, 20)
    input_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    bars = input_df.selectExpr("symbol", "bar_interval", "target_ts AS ts", "close_px")
    assert_tables_equal(
        backtest(input_df.drop("close_px"), bars), pa.Table.from_pylist(expected)
    )
