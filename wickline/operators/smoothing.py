"""Exponential moving averages (EMA) and MACD over the full history of each series.

No window function can express the recurrence, so only the close prices are streamed through an Arrow UDF.
Each segment of bars resumes from the *state* of the preceding bars: every EMA, the MACD signal, and the
number of missing closes since the last valid one. Each block of a long series applies an affine transition
to that state. The transitions are computed in parallel, then applied in order within each series to give
every block its exact start state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.series import BLOCK, Series
from wickline.settings import IndicatorSettings

START_STATE = "start_state"


def with_smoothed_indicators(
    series: Series,
    settings: IndicatorSettings = IndicatorSettings(),
    start_states: DataFrame | None = None,
) -> Series:
    """Add ``ema_N`` for each span, ``macd``, ``macd_signal`` and ``macd_hist``.

    Each EMA is seeded with the first close and forward-filled over missing ones. A series with a row in
    ``start_states`` instead resumes from its ``start_state``, the :func:`smoothing_state` of its previous bar.
    """
    keys = list(series.keys)
    block_keys = [*series.keys, BLOCK]
    short = _smooth(
        _join_start_states(series.short, keys, start_states), keys, settings
    )
    if series.long is None:
        return replace(series, short=short)
    seeded_blocks = _join_start_states(
        series.long,
        block_keys,
        _block_start_states(series.long, keys, start_states, settings),
    )
    return replace(
        series, short=short, long=_smooth(seeded_blocks, block_keys, settings)
    )


def smoothing_state(settings: IndicatorSettings) -> Column:
    """Return a smoothed row's state as an array column, from which the next row can resume."""
    return F.array(*_state_columns(settings))


def _state_columns(settings: IndicatorSettings) -> tuple[str, ...]:
    return (
        *settings.ema_columns,
        "macd_fast",
        "macd_slow",
        "macd_signal",
        "missing_closes",
    )


def _spans(settings: IndicatorSettings) -> tuple[int, ...]:
    return (*settings.ema_spans, settings.macd_fast_span, settings.macd_slow_span)


def _to_state_array(
    saved_state: list | None, settings: IndicatorSettings
) -> np.ndarray:
    return np.array(
        saved_state or [None] * (len(_state_columns(settings)) - 1) + [0], dtype=float
    )


def _join_start_states(
    df: DataFrame, keys: list[str], start_states: DataFrame | None
) -> DataFrame:
    if start_states is None:
        return df.selectExpr("*", f"CAST(NULL AS array<double>) AS {START_STATE}")
    return df.join(start_states, keys, "left")


def _smooth(
    df: DataFrame, keys: Sequence[str], settings: IndicatorSettings
) -> DataFrame:
    """Evaluate the EMA recurrence over each key's rows in time order.

    The UDF reads a window's row number, so it receives that window's output in order, and it validates that
    order. Marking it nondeterministic prevents Spark from pushing later filters below it.
    """
    state_cols = _state_columns(settings)

    @F.arrow_udf(", ".join(f"{name} double" for name in state_cols))
    def running_averages(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        state, last_row_number = None, 0
        for row_numbers, closes, saved_states in batches:
            row_numbers = row_numbers.to_numpy()
            closes = closes.to_numpy(zero_copy_only=False)
            if not (
                (row_numbers == 1)
                | (np.diff(row_numbers, prepend=last_row_number) == 1)
            ).all():
                raise RuntimeError("the bars of a series did not arrive in order")
            segments, last_row_number = [], row_numbers[-1]
            for start, end in pairwise(
                np.union1d(np.flatnonzero(row_numbers == 1), [0, len(row_numbers)])
            ):
                if row_numbers[start] == 1:
                    state = _to_state_array(
                        json.loads(saved_states[start].as_py() or "null"), settings
                    )
                segments.append(_compute_states(closes[start:end], state, settings))
                state = segments[-1][:, -1]
            yield pa.StructArray.from_arrays(
                [pa.array(values, from_pandas=True) for values in np.hstack(segments)],
                state_cols,
            )

    # Serialize the start state as JSON, because Spark is slow to convert a mostly null array column to Arrow.
    start_state_json = F.expr(f"if(_place = 1, to_json({START_STATE}), NULL)")
    states = running_averages.asNondeterministic()(
        "_place", "close_px", start_state_json
    )
    numbered = df.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*keys).orderBy("ts"))
    )
    smoothed = numbered.withColumn("_state", states).selectExpr(
        f"* EXCEPT (_place, _state, {START_STATE})", "_state.*"
    )
    return smoothed.selectExpr(
        "*",
        "macd_fast - macd_slow AS macd",
        "macd_fast - macd_slow - macd_signal AS macd_hist",
    )


def _block_start_states(
    df: DataFrame,
    keys: list[str],
    start_states: DataFrame | None,
    settings: IndicatorSettings,
) -> DataFrame:
    """Return one row per block with the state before its first bar."""
    block_keys = [*keys, BLOCK]

    def summarize_block(block: pa.Table) -> pa.Table:
        transition = _block_transition(
            block.sort_by("ts")["close_px"].to_numpy(), settings
        )
        return (
            block.select(block_keys)
            .slice(0, 1)
            .append_column("effect", pa.array([transition]))
        )

    def propagate_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(BLOCK)
        states = [_to_state_array(summaries[START_STATE][0].as_py(), settings)]
        for transition in summaries["effect"].to_numpy()[:-1]:
            states.append(_apply_transition(transition, states[-1], settings))
        return summaries.select(block_keys).append_column(START_STATE, pa.array(states))

    block_schema = df.select(*block_keys).schema.toDDL()
    by_block = df.select(*block_keys, "ts", "close_px").groupBy(*block_keys)
    transitions = _join_start_states(
        by_block.applyInArrow(summarize_block, f"{block_schema}, effect array<double>"),
        keys,
        start_states,
    )
    return transitions.groupBy(*keys).applyInArrow(
        propagate_states, f"{block_schema}, {START_STATE} array<double>"
    )


def _compute_ema(
    values: np.ndarray, span: int, initial_ema: float, missing_count: float
) -> np.ndarray:
    """Return the EMA at each value, resuming from ``initial_ema`` after a gap of ``missing_count`` values."""
    values, first_idx = values.copy(), _first_valid_index(values)
    if not np.isnan(initial_ema) and values[first_idx] != initial_ema:
        alpha = 2 / (span + 1)
        prior_weight = (1 - alpha) ** (missing_count + first_idx + 1)
        values[first_idx] = (prior_weight * initial_ema + alpha * values[first_idx]) / (
            prior_weight + alpha
        )
    ema = pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()
    return np.where(np.isnan(ema), initial_ema, ema)


def _first_valid_index(values: np.ndarray) -> int:
    """Return the index of the first non-NaN value, or the last index if all values are NaN."""
    is_valid = ~np.isnan(values)
    return int(is_valid.argmax()) if is_valid.any() else len(values) - 1


def _compute_states(
    closes: np.ndarray, start_state: np.ndarray, settings: IndicatorSettings
) -> np.ndarray:
    """Return the state after each close, with one row per state column."""
    *initial_emas, initial_signal, missing_count = start_state
    emas = [
        _compute_ema(closes, span, initial_ema, missing_count)
        for span, initial_ema in zip(_spans(settings), initial_emas)
    ]
    signal = _compute_ema(
        emas[-2] - emas[-1], settings.macd_signal_span, initial_signal, 0
    )
    indices = np.arange(len(closes))
    last_valid_idx = np.maximum.accumulate(
        np.where(np.isnan(closes), -1 - missing_count, indices)
    )
    return np.array([*emas, signal, indices - last_valid_idx])


def _block_transition(closes: np.ndarray, settings: IndicatorSettings) -> np.ndarray:
    """Encode a block's state transition: its first valid close (index and value), then an affine map for the rest.

    That close is handled separately because its weight depends on the number of missing closes before the block.
    """
    first_idx = _first_valid_index(closes)
    state_size = len(_state_columns(settings))
    remaining = closes[first_idx + 1 :]
    max_span = max(*_spans(settings), settings.macd_signal_span)

    def final_state(values: np.ndarray, start_state: np.ndarray) -> np.ndarray:
        return (
            _compute_states(values, start_state, settings)[:, -1]
            if len(values)
            else start_state
        )

    # Skip computing the matrix when the start state's weight decays to almost zero, as it does over a full block.
    offset = final_state(remaining, np.zeros(state_size))
    matrix = np.zeros((state_size, state_size))
    if (1 - 2 / (max_span + 1)) ** np.count_nonzero(~np.isnan(remaining)) > 1e-100:
        matrix[:-1] = np.column_stack(
            [
                final_state(remaining * 0, basis_vector)[:-1]
                for basis_vector in np.eye(state_size)
            ]
        )
    return np.concatenate([[first_idx, closes[first_idx]], offset, matrix.ravel()])


def _apply_transition(
    transition: np.ndarray, state: np.ndarray, settings: IndicatorSettings
) -> np.ndarray:
    (first_idx, first_close), offset, matrix = np.split(transition, [2, 2 + len(state)])
    state = _compute_states(
        np.append(np.full(int(first_idx), np.nan), first_close), state, settings
    )[:, -1]
    return (
        state
        if np.isnan(first_close)
        else matrix.reshape(len(state), -1) @ state + offset
    )
