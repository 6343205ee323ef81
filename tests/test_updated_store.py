"""Tests for the store's merge-on-read behavior after an update."""

from __future__ import annotations

import pytest

from tests.odd_tables import (
    MINUTE,
    START,
    make_bar,
    element,
    numbered,
    response,
    to_arrow,
)
from wickline.plans.ingest import load_history, update


@pytest.mark.parametrize("last_is_instant", [False, True])
def test_merges_on_read_only_when_update_can_overwrite_stored_bar(
    spark, workspace, capsys, last_is_instant
):
    start_times = [START + minutes * MINUTE for minutes in range(4)]
    stored_bars = [
        make_bar("A", start_times[0], 5.0),
        make_bar(
            "A", start_times[1], 5.0, end_ts=start_times[1 if last_is_instant else 2]
        ),
    ]
    load_history(
        workspace, spark.createDataFrame(to_arrow("candles", numbered(stored_bars)))
    )

    # Synthetic broker response for this test.
    body = {"candles": [element(make_bar("A", start, 7.0)) for start in start_times]}
    payload = response(1, body, symbol_id=9, bar_interval="OneMinute")
    responses = spark.createDataFrame(to_arrow("candle_payloads", [payload]))
    catalog = spark.createDataFrame([("A", 9)], "requested string, symbol_id bigint")
    update(workspace, catalog, responses, START + 10 * MINUTE)

    bars = workspace.store.read()
    assert [row.close_px for row in bars.orderBy("start_ts").collect()] == [
        5,
        7 if last_is_instant else 5,
        7,
        7,
    ]
    bars.explain()
    assert ("Join" in capsys.readouterr().out) == last_is_instant
