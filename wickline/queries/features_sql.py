"""DuckDB reference SQL for the indicator and feature queries. EMAs are computed recursively, one bar at a time."""

from wickline.queries.shared_sql import (
    BARS,
    TOKENS,
    UPDATED_STORE,
    VALUES,
    hourly_bars_cte,
)

_SPANS = (10, 30, 50, 100, 200)
_SMAS = ", ".join(f"sma_{span}" for span in _SPANS)
_EMAS = ", ".join(f"ema_{span}" for span in _SPANS)
_CLOSE_COLUMNS = "symbol, bar_interval, ts, close_px"

SERIES_WINDOW = "PARTITION BY symbol, bar_interval ORDER BY ts"
FEATURES = f"{VALUES}, {_SMAS}, {_EMAS}, middle_bb, upper_bb, lower_bb, rsi, macd, macd_signal, macd_hist"
LABELS = "target_ts, next_high, next_low"


def _rolling_aggregate(aggregate: str, span: int) -> str:
    return f"{aggregate} OVER ({SERIES_WINDOW} ROWS {span - 1} PRECEDING)"


def _rolling_close_aggregate(function: str, span: int) -> str:
    return f"CASE WHEN {_rolling_aggregate('count(close_px)', span)} = {span} THEN {_rolling_aggregate(f'{function}(close_px)', span)} END"


def _next_ema(span: int) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - {alpha}, before.missing + 1)"
    updated_ema = (
        f"({decay} * before.ema_{span} + {alpha} * close_px) / ({decay} + {alpha})"
    )
    return f"coalesce({updated_ema}, before.ema_{span}, close_px)"


def trailing_indicators_cte(source_sql: str) -> str:
    """Build the ``windowed`` CTE, which adds trailing indicators to the rows of ``source_sql``."""
    return f"""
changes AS MATERIALIZED (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS bar_no, close_px - lag(close_px) OVER ({SERIES_WINDOW}) AS delta,
           if(delta < 0, 0, delta) AS gain, if(delta > 0, 0, abs(delta)) AS loss
    FROM ({source_sql})
),
windowed AS (
    SELECT *, {", ".join(f"{_rolling_close_aggregate('avg', span)} AS sma_{span}" for span in _SPANS)},
           {_rolling_close_aggregate("avg", 20)} AS middle_bb,
           if({_rolling_close_aggregate("min", 20)} = {_rolling_close_aggregate("max", 20)}, 0, {_rolling_close_aggregate("stddev_samp", 20)}) AS std_20,
           middle_bb + 2 * std_20 AS upper_bb, middle_bb - 2 * std_20 AS lower_bb,
           100 * {_rolling_aggregate("sum(gain)", 14)} / nullif({_rolling_aggregate("sum(gain + loss)", 14)}, 0) AS strength,
           if({_rolling_aggregate("count(delta)", 14)} = 14, strength, NULL) AS rsi, if(bar_no >= 14, strength, NULL) AS rsi_filled
    FROM changes
)"""


def indicators(source_sql: str) -> str:
    """Build the ``indicators`` CTE, which adds EMAs and MACD to ``windowed``. Requires ``WITH RECURSIVE``."""
    spans = (*_SPANS, 12, 26)
    macd_line = f"({_next_ema(12)} - {_next_ema(26)})"
    return f"""{trailing_indicators_cte(source_sql)},
smoothed AS (
    SELECT DISTINCT symbol, bar_interval, 0::BIGINT AS bar_no, 0 AS missing,
           {", ".join(f"NULL::DOUBLE AS ema_{span}" for span in spans)}, NULL::DOUBLE AS macd_signal
    FROM changes
    UNION ALL
    SELECT bar.symbol, bar.bar_interval, bar.bar_no, if(close_px IS NULL, before.missing + 1, 0),
           {", ".join(map(_next_ema, spans))}, coalesce(0.8 * before.macd_signal + 0.2 * {macd_line}, {macd_line})
    FROM smoothed AS before JOIN changes AS bar
      ON bar.symbol = before.symbol AND bar.bar_interval = before.bar_interval AND bar.bar_no = before.bar_no + 1
),
indicators AS (
    SELECT *, ema_12 - ema_26 AS macd, macd - macd_signal AS macd_hist
    FROM windowed JOIN smoothed USING (symbol, bar_interval, bar_no)
)"""


def labelled(source_sql: str) -> str:
    """Build a query that drops rows containing nulls from ``source_sql`` and adds the label columns."""
    return f"""
    SELECT *, lead(ts) OVER series AS target_ts, lead(high_px) OVER series AS next_high,
           lead(low_px) OVER series AS next_low
    FROM ({source_sql}) WHERE COLUMNS(*) IS NOT NULL WINDOW series AS ({SERIES_WINDOW})"""


def build_feature_frame_sql(ctes: str, bars_table: str) -> str:
    features_sql = labelled(
        f"SELECT symbol, bar_interval, ts, {FEATURES} FROM indicators"
    )
    return f"WITH RECURSIVE {ctes}, {indicators(f'SELECT *, start_ts AS ts FROM {bars_table}')} {features_sql}"


_STORED_BARS = "SELECT *, start_ts AS ts FROM bars"
_WITH_TRAILING = f"WITH {BARS}, {trailing_indicators_cte(_STORED_BARS)}"
_WITH_INDICATORS = f"WITH RECURSIVE {BARS}, {indicators(_STORED_BARS)}"

SIMPLE_MOVING_AVERAGES = (
    f"{_WITH_TRAILING} SELECT {_CLOSE_COLUMNS}, {_SMAS} FROM windowed"
)

BOLLINGER_BANDS = f"{_WITH_TRAILING} SELECT {_CLOSE_COLUMNS}, std_20, middle_bb, upper_bb, lower_bb FROM windowed"

RELATIVE_STRENGTH_INDEX = f"{_WITH_TRAILING} SELECT {_CLOSE_COLUMNS}, delta, gain, loss, rsi, rsi_filled FROM windowed"

EXPONENTIAL_MOVING_AVERAGES = (
    f"{_WITH_INDICATORS} SELECT {_CLOSE_COLUMNS}, {_EMAS} FROM indicators"
)

MACD_LINES = f"{_WITH_INDICATORS} SELECT {_CLOSE_COLUMNS}, macd, macd_signal, macd_hist FROM indicators"

FEATURE_FRAME = build_feature_frame_sql(BARS, "bars")

HOURLY_FEATURE_FRAME = f"""
WITH RECURSIVE {BARS}, {hourly_bars_cte("bars")}, {indicators("SELECT *, 'OneHour' AS bar_interval FROM hours")},
filled AS (SELECT * REPLACE (rsi_filled AS rsi) FROM indicators)
SELECT * EXCLUDE (bar_interval) FROM ({labelled(f"SELECT symbol, bar_interval, ts, {FEATURES} FROM filled")})
"""

FEATURE_PREVIEW = f"""
SELECT *, (row_number() OVER ({SERIES_WINDOW}))::INT AS row_no FROM ({FEATURE_FRAME}) QUALIFY row_no <= 5
"""

FEATURE_FRAME_REFRESH = f"""
SELECT fresh.*, if(saved.ts IS NULL, 'inserted', 'relabelled') AS outcome
FROM ({build_feature_frame_sql(UPDATED_STORE, "updated")}) AS fresh
LEFT JOIN ({FEATURE_FRAME}) AS saved USING (symbol, bar_interval, ts)
WHERE saved.ts IS NULL OR saved.target_ts IS DISTINCT FROM fresh.target_ts
"""

SPLIT = f"""
numbered AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS row_no,
           85 * count(target_ts) OVER (PARTITION BY symbol, bar_interval) // 100 AS train_rows,
           if(row_no <= train_rows, 'train', 'holdout') AS split
    FROM ({FEATURE_FRAME})
),
split_rows AS (
    SELECT *, CASE WHEN split = 'train' AND train_rows >= 5
                   THEN ntile(5) OVER (PARTITION BY symbol, bar_interval, split ORDER BY ts) END::INT AS fold
    FROM numbered WHERE target_ts IS NOT NULL
),
targets AS (
    SELECT *, unnest(['next_high', 'next_low']) AS target, unnest([next_high, next_low]) AS actual,
           unnest([high_px, low_px]) AS unchanged
    FROM split_rows WHERE train_rows >= 5
)"""

TRAIN_HOLDOUT_SPLIT = f"WITH {SPLIT} SELECT symbol, bar_interval, ts, {LABELS}, row_no, split, fold FROM split_rows"

SERIES_READINESS = f"""
WITH {BARS},
counts AS (
    SELECT symbol, bar_interval, coalesce(bar_count, 0) AS bars, coalesce(feature_count, 0) AS feature_rows
    FROM (SELECT DISTINCT symbol, bar_interval FROM candles)
    NATURAL LEFT JOIN (SELECT symbol, bar_interval, count(*) AS bar_count FROM bars GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT symbol, bar_interval, count(*) AS feature_count FROM ({FEATURE_FRAME}) GROUP BY ALL)
)
SELECT *, greatest(feature_rows - 1, 0) AS labelled_rows, 85 * labelled_rows // 100 AS train_rows,
       labelled_rows - train_rows AS holdout_rows,
       CASE WHEN symbol NOT IN (SELECT requested FROM symbol_catalog) THEN 'no_metadata'
            WHEN train_rows < 5 THEN 'too_short' ELSE 'ok' END AS status
FROM counts
"""

HOLDOUT_RANGE_DRIFT = f"""
WITH {SPLIT},
ranges AS (
    SELECT symbol, bar_interval, target, min(actual) AS train_min, max(actual) AS train_max
    FROM targets WHERE split = 'train' GROUP BY ALL
)
SELECT ranges.*, count(*) AS holdout_rows, count(*) FILTER (actual < train_min) AS below,
       count(*) FILTER (actual > train_max) AS above, (below + above) / holdout_rows AS outside_share
FROM ranges NATURAL JOIN targets WHERE split = 'holdout' GROUP BY 1, 2, 3, 4, 5
"""

WATCHLIST_INDICATOR_SCREEN = f"""
WITH {TOKENS}
SELECT list_name, {_CLOSE_COLUMNS}, sma_50, sma_200, ema_50, ema_200, upper_bb, lower_bb, rsi, macd, macd_signal
FROM (SELECT DISTINCT list_name, token FROM tokens) JOIN ({FEATURE_FRAME}) ON symbol = token
WHERE target_ts IS NULL
"""
