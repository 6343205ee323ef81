"""Query plan and scalability checks that results on small datasets cannot verify."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_tables_equal
from tests.odd_tables import (
    HOT_KEY_BAR_COUNT,
    MINUTE,
    START,
    make_bar,
    numbered,
    to_arrow,
    make_oscillating_bars,
)
from wickline import session
from wickline.models.bands import build_model_input
from wickline.operators import quality
from wickline.operators.bars import (
    deduplicate_bars,
    newest_bars,
    recent_bars,
    series_marks,
    series_from_candles,
)
from wickline.plans.feature_table import refresh_features
from wickline.plans.ingest import load_history, store_imported_candles
from wickline.queries import baselines, features, history, universe
from wickline.session import BLOCK_ROWS
from wickline.sources import table
from wickline.sources.candle_responses import (
    flatten_candles,
    with_validation_verdict,
    select_latest_versions,
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_short_series_features_use_one_shuffle_and_one_python_pass(spark, odd, capsys):
    operators = parse_plan_operators(
        get_query_plan(features.feature_frame(spark, odd.folder), capsys)
    )
    assert [
        operators.count(name)
        for name in ("Scan", "Exchange", "Sort", "Window", "ArrowEvalPython")
    ] == [1, 1, 1, 4, 1]


def test_query_without_ema_stays_in_jvm_and_prunes_unused_indicators(
    spark, odd, capsys
):
    plan = get_query_plan(baselines.baseline_error_metrics(spark, odd.folder), capsys)
    assert "Arrow" not in plan and "stddev" not in plan
    assert parse_plan_operators(plan).count("Exchange") == 1


def test_window_partitions_are_bounded_by_block_size_plus_overlap(odd, configure):
    def add_row_number(df: DataFrame, window: str) -> DataFrame:
        return df.selectExpr("*", f"row_number() OVER ({window}) AS place")

    configure(BLOCK_ROWS, 50)
    df = (
        series_from_candles(odd["candles"])
        .windowed(add_row_number, before=7, after=3)
        .rows()
    )
    hot_key_df = df.where("symbol = 'HOT' AND bar_interval = 'OneMinute'")
    assert tuple(hot_key_df.selectExpr("count(*)", "max(place)").first()) == (
        HOT_KEY_BAR_COUNT,
        10 + 7,
    )


def test_recent_bars_preserve_latest_bars_and_high_water_marks(spark):
    rng = random.Random(0)

    def make_random_bar(symbol: str) -> dict:
        start, end = (START + rng.randrange(8) * MINUTE for _ in range(2))
        return make_bar(symbol, start, rng.random(), end_ts=end)

    random_bars = [make_random_bar(f"S{rng.randrange(300)}") for _ in range(1500)]
    candles = spark.createDataFrame(
        to_arrow("candles", numbered(make_oscillating_bars("LONG", 2000) + random_bars))
    )
    recent_df = recent_bars(candles)
    deduplicated_df = deduplicate_bars(candles)
    assert recent_df.where("symbol = 'LONG'").count() < 20
    for summarize in (newest_bars, series_marks):
        assert_tables_equal(summarize(recent_df), summarize(deduplicated_df))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd, capsys):
    assert "EqualTo(bar_interval,OneMinute)" in get_query_plan(
        history.hourly_bars(spark, odd.folder), capsys
    )
    read_schema = re.search(
        "ReadSchema: (.*)",
        get_query_plan(features.simple_moving_averages(spark, odd.folder), capsys),
    )[1]
    assert "close_px" in read_schema and "volume" not in read_schema


def test_responses_are_parsed_once_and_partially_deduplicated_before_shuffle(
    odd, capsys
):
    plan = get_query_plan(
        select_latest_versions(
            flatten_candles(with_validation_verdict(odd["candle_payloads"]))
        ),
        capsys,
    )
    assert plan.count("parseJson") == 1
    assert "row_number(), 1, Partial" in plan


def test_prefix_search_uses_equi_join(spark, odd, capsys):
    operators = parse_plan_operators(
        get_query_plan(universe.symbol_prefix_search(spark, odd.folder), capsys)
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_intraday_rollup_shuffles_once_and_sizes_partitions_by_bucket_count(
    spark, odd, configure, capsys
):
    expected = history.intraday_interval_rollup(spark, odd.folder).toArrow()
    configure(BLOCK_ROWS, 500)
    rollup_df = history.intraday_interval_rollup(spark, odd.folder)
    assert (
        parse_plan_operators(get_query_plan(rollup_df, capsys)).count("Exchange") == 1
    )
    assert rollup_df.rdd.getNumPartitions() >= len(expected) / 500
    assert_tables_equal(rollup_df, expected)


def test_audit_aggregates_bars_in_partitions_sized_by_row_count(
    odd, configure, monkeypatch, capsys
):
    expected = quality.audit_candles(odd["candles"]).toArrow()
    plans = []
    configure(BLOCK_ROWS, 200)
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df: plans.append(get_query_plan(df, capsys)) or df,
    )
    assert_tables_equal(quality.audit_candles(odd["candles"]), expected)
    (num_partitions,) = re.findall(
        r"_stretch#\d+, (\d+)\), REPARTITION_BY_NUM", plans[0]
    )
    assert int(num_partitions) >= sum(expected["bars"].to_pylist()) / 200


@pytest.mark.parametrize("load", [load_history, store_imported_candles])
def test_history_load_uses_one_shuffle(odd, workspace, monkeypatch, capsys, load):
    shuffle_counts = []

    def spy_write_parquet(
        df: DataFrame, path: str, partitioning: tuple[str, ...]
    ) -> None:
        if partitioning:
            shuffle_counts.append(
                parse_plan_operators(get_query_plan(df, capsys)).count("Exchange")
            )
        session.write_parquet(df, path, partitioning)

    monkeypatch.setattr(table, "write_parquet", spy_write_parquet)
    expected = deduplicate_bars(odd["candles"])
    input_df = odd["candles"].selectExpr("*", "row_id AS line_no")
    assert_tables_equal(load(workspace, input_df).select(expected.columns), expected)
    assert shuffle_counts == [1]


@pytest.fixture
def feature_writes(monkeypatch) -> list[int]:
    """Record the number of shuffles in the plan of each feature write."""
    shuffle_counts = []
    original_write = session.write_parquet

    def spy_write_parquet(df: DataFrame, *args: object) -> None:
        if "sma_10" in df.columns:
            shuffle_counts.append(
                df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            )
        original_write(df, *args)

    for module in (session, table):
        monkeypatch.setattr(module, "write_parquet", spy_write_parquet)
    return shuffle_counts


def test_initial_feature_refresh_writes_once_and_shuffles_only_bars(
    odd, workspace, feature_writes
):
    workspace.store.replace(deduplicate_bars(odd["candles"]))
    assert {row.outcome for row in refresh_features(workspace).collect()} == {
        "inserted"
    }
    assert feature_writes == [1]
