"""DuckDB SQL for the history and rollup queries."""

from wickline.queries.shared_sql import (
    BAR,
    BARS,
    DETAILS,
    TRADING_DAY,
    ohlcv_aggregates,
    floor_time,
    hourly_bars_cte,
)

SERIES_METADATA = f"""
WITH {BARS},
extents AS (
    SELECT symbol, bar_interval, count(*) AS bars, min(start_ts) AS first_start, max(end_ts) AS last_end
    FROM bars GROUP BY ALL
)
SELECT extents.*, requested IS NOT NULL AS has_metadata, symbol_id, {DETAILS}
FROM extents LEFT JOIN symbol_catalog ON requested = extents.symbol
"""

LATEST_CANDLES = f"""
WITH {BARS}
SELECT {BAR}, close_px - lag(close_px) OVER (PARTITION BY symbol, bar_interval ORDER BY start_ts) AS close_change
FROM bars QUALIFY start_ts = max(start_ts) OVER (PARTITION BY symbol, bar_interval)
"""

CANDLE_QUALITY_AUDIT = f"""
WITH {BARS},
judged AS (
    SELECT row_id, start_ts < max(start_ts) OVER (PARTITION BY symbol, bar_interval ORDER BY row_id) AS late,
           row_id IN (SELECT row_id FROM bars) AS wins
    FROM timed
)
SELECT symbol, bar_interval, count(*) AS stored_rows, count(*) FILTER (wins IS NULL) AS untimed_rows,
       count(*) FILTER (NOT wins) AS superseded_rows, count(*) FILTER (wins) AS bars,
       count(*) FILTER (late) AS late_rows,
       count(*) FILTER (wins AND low_px + high_px + open_px + close_px + volume + vwap IS NULL) AS incomplete_bars,
       count(*) FILTER (wins AND (end_ts <= start_ts OR volume < 0
                                  OR low_px <= 0 OR high_px <= 0 OR open_px <= 0 OR close_px <= 0
                                  OR low_px > high_px OR open_px < low_px OR open_px > high_px
                                  OR close_px < low_px OR close_px > high_px)) AS impossible_bars
FROM versions LEFT JOIN judged USING (row_id) GROUP BY ALL
"""

CANDLE_GAP_REPORT = f"""
WITH {BARS},
pauses AS (
    SELECT symbol, bar_interval, {TRADING_DAY} AS trading_day,
           epoch_us(start_ts) - epoch_us(lag(end_ts) OVER day) AS pause
    FROM bars WINDOW day AS (PARTITION BY symbol, bar_interval, {TRADING_DAY} ORDER BY start_ts)
)
SELECT symbol, bar_interval, trading_day, count(*) AS bars, count(*) FILTER (pause > 0) AS gaps,
       (sum(pause // 1000000) FILTER (pause > 0))::BIGINT AS missing_s, max(pause // 1000000) AS longest_s
FROM pauses GROUP BY ALL HAVING gaps > 0
"""

HOURLY_BARS = f"WITH {BARS}, {hourly_bars_cte('bars')} FROM hours"

INTRADAY_INTERVAL_ROLLUP = f"""
WITH {BARS},
buckets AS (
    SELECT symbol, wider.bar_interval, duration_s, {floor_time("start_ts", "duration_s")} AS bucket,
           {ohlcv_aggregates("start_ts")}
    FROM bars, bar_intervals AS wider
    WHERE bars.bar_interval = 'OneMinute' AND duration_s > 60 AND duration_s < 86400 GROUP BY 1, 2, 3, 4
)
SELECT {BAR}, bars FROM (SELECT *, bucket AS start_ts, bucket + to_seconds(duration_s) AS end_ts FROM buckets)
"""

CALENDAR_ROLLUP = f"""
WITH {BARS},
periods (bar_interval, period) AS (
    VALUES ('OneMinute', 'day'), ('OneDay', 'week'), ('OneDay', 'month'), ('OneDay', 'year')
)
SELECT symbol, period, date_trunc(period, {TRADING_DAY})::DATE AS period_start, {ohlcv_aggregates("start_ts")}
FROM bars JOIN periods USING (bar_interval) GROUP BY 1, 2, 3
"""

ROLLUP_RECONCILIATION = f"""
WITH {BARS},
derived AS (
    SELECT symbol, bar_interval, start_ts, [low_px, high_px, open_px, close_px] AS prices, volume AS total
    FROM ({INTRADAY_INTERVAL_ROLLUP})
)
SELECT symbol, bar_interval, count(*) AS bars, count(prices) AS compared,
       count(prices) FILTER (prices IS DISTINCT FROM [low_px, high_px, open_px, close_px]) AS price_mismatches,
       count(prices) FILTER (total IS DISTINCT FROM volume) AS volume_mismatches
FROM bars JOIN bar_intervals USING (bar_interval) LEFT JOIN derived USING (symbol, bar_interval, start_ts)
WHERE duration_s > 60 AND duration_s < 86400 GROUP BY 1, 2
"""
