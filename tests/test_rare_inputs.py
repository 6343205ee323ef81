"""Test edge-case inputs against hand-written expected results."""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import functions as F

from tests.odd_tables import MINUTE, START, make_bar, element, response, to_arrow
from wickline.functions.numbers import parse_whole_number
from wickline.operators.rollups import roll_up_calendar, roll_up_hours
from wickline.sources.candle_responses import flatten_candles, with_validation_verdict


def test_validates_responses_without_recommended_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    valid_body = json.dumps({"candles": [element(make_bar("A", START, 5.0))]})
    # These synthetic suffixes try to make a body with trailing content parse as a single JSON object.
    bodies = [
        valid_body.replace('"low"', '"x":1,"x":2,"low"'),
        f'{valid_body},{{"end_of_text":true}}] junk',
        f"{valid_body},{{}}] junk",
    ]
    responses = session.createDataFrame(
        to_arrow("candle_payloads", [response(*entry) for entry in enumerate(bodies)])
    )
    flattened = flatten_candles(with_validation_verdict(responses)).select(
        "payload_id", "verdict", "close_px"
    )
    assert sorted(flattened.collect()) == [
        (0, "accepted", 5.0),
        (1, "malformed", None),
        (2, "malformed", None),
    ]


def test_volume_sum_handles_intermediate_int64_overflow(spark):
    orderings = enumerate(permutations([2**63 - 1, 10, -20]))
    rows = [
        make_bar(str(key), START + n * MINUTE, 1.0, volume=volume)
        for key, volumes in orderings
        for n, volume in enumerate(volumes)
    ]
    bars = spark.createDataFrame(to_arrow("candles", rows)).coalesce(1)
    for roll_up in (roll_up_hours, roll_up_calendar):
        assert [row.volume for row in roll_up(bars).collect()] == [2**63 - 11] * 6


def test_parse_whole_number_rejects_any_nonzero_fraction(spark):
    expected = dict.fromkeys(
        [
            "1e-30",
            "1200.0000000000000000001",
            "-0.00000000000000000001",
            "1201e-2",
            "1.25e1",
        ]
    )
    expected |= {
        "1200e-2": 12,
        "0e-30": 0,
        "-.5e1": -5,
        "0012.50e1": 125,
        "7.": 7,
        "1200." + "0" * 50: 1200,
    }
    df = spark.createDataFrame(zip(expected), "text string")
    assert (
        dict(df.select("text", parse_whole_number(F.col("text"))).collect()) == expected
    )
