"""DuckDB SQL for the candle file, broker response and store queries."""

from wickline.queries.shared_sql import (
    BAR,
    BARS,
    BROKER_FIELDS,
    CANDLE,
    FEED,
    NOW,
    SERIES_IDS,
    UPDATED_STORE,
    VALUES,
    finite,
    parse_timestamp,
    whole,
)

_FILES = rf"""
files AS (
    SELECT file_name, csv_text, regexp_split_to_array(csv_text, '\r?\n') AS lines,
           string_split(lines[1], ',') AS names,
           regexp_extract(file_name, '^(.+)_([^_]*)\.csv$', ['symbol', 'bar_interval']) AS parts
    FROM candle_files
),
checked AS (
    SELECT *, parts.symbol <> '' AND parts.bar_interval IN (SELECT bar_interval FROM bar_intervals) AS fits,
           list_sort([name FOR name IN names IF name IN {BROKER_FIELDS}]) = list_sort({BROKER_FIELDS}) AS headed
    FROM files
)"""


def _cell(field_name: str) -> str:
    return f"trim(cells[list_position(names, '{field_name}')], ' ')"


def _price(field_name: str) -> str:
    return finite(f"TRY_CAST({_cell(field_name)} AS DOUBLE)")


def _served_candles_cte(lookback_bars: int) -> str:
    return f"""
served AS (
    FROM fetch_requests JOIN bar_intervals USING (bar_interval) JOIN feed USING (symbol_id, bar_interval)
    WHERE start_ts < requested_at AND epoch_us(start_ts) >= epoch_us(requested_at) - duration_s * {lookback_bars} * 1000000
)"""


def _format_new_york_time(ts_expr: str) -> str:
    local_ts = f"timezone('America/New_York', {ts_expr})"
    hours_behind_utc = f"date_diff('hour', {local_ts}, timezone('UTC', {ts_expr}))"
    return f"strftime({local_ts}, '%Y-%m-%dT%H:%M:%S.%f') || printf('-%02d:00', {hours_behind_utc})"


CANDLE_CSV_IMPORT = f"""
WITH {_FILES},
lines AS (
    SELECT parts.*, names, generate_subscripts(lines, 1)::INT AS line_no, string_split(unnest(lines), ',') AS cells
    FROM checked WHERE fits AND headed
)
SELECT symbol, bar_interval, line_no, {parse_timestamp(_cell("start"))} AS start_ts, {parse_timestamp(_cell("end"))} AS end_ts,
       {_price("low")} AS low_px, {_price("high")} AS high_px, {_price("open")} AS open_px,
       {_price("close")} AS close_px, {whole(_cell("volume"))} AS volume, {_price("VWAP")} AS vwap
FROM lines WHERE line_no > 1 AND len(cells) = len(names) AND start_ts IS NOT NULL AND end_ts IS NOT NULL
"""

CANDLE_FILE_INVENTORY = f"""
WITH {_FILES}
SELECT file_name, if(fits, parts.symbol, NULL) AS symbol, if(fits, parts.bar_interval, NULL) AS bar_interval,
       CASE WHEN NOT fits THEN 'bad_name' WHEN csv_text = '' THEN 'empty' WHEN NOT headed THEN 'bad_header'
            WHEN len(filled) = 0 THEN 'no_rows' ELSE 'ok' END AS status,
       len(filled) AS data_lines, string_split(filled[-1], ',')[2] AS last_end
FROM (SELECT *, [line FOR line IN lines[2:] IF line <> ''] AS filled FROM checked)
"""

CANDLE_CSV_EXPORT = f"""
WITH {BARS}
SELECT symbol, bar_interval, symbol || '_' || bar_interval || '.csv' AS file_name,
       1 + row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY start_ts) AS line_no, {CANDLE}
FROM bars
"""

PAYLOAD_SCHEMA_GATE = f"WITH {FEED} SELECT payload_id, symbol_id, bar_interval, verdict, elements FROM verdicts"

PAYLOAD_CANDLES_FLATTEN = f"WITH {FEED} SELECT * EXCLUDE (verdict) FROM received"

FEED_LATEST_CANDLES = f"WITH {FEED} FROM feed"

BACKFILL_REQUEST_PLAN = f"""
SELECT symbol, bar_interval, symbol_id,
       to_timestamp(greatest(epoch({NOW}) - 100000 * duration_s, epoch(TIMESTAMP '1900-01-01'))) AS range_start,
       {NOW} AS range_end,
       strftime(timezone('UTC', range_start), '%Y-%m-%dT%H:%M:%S+00:00') AS start_text,
       strftime(timezone('UTC', range_end), '%Y-%m-%dT%H:%M:%S+00:00') AS end_text
FROM (FROM (SELECT symbol, min(symbol_id) AS symbol_id FROM symbol_catalog GROUP BY symbol), bar_intervals)
ANTI JOIN candles USING (symbol, bar_interval)
WHERE symbol IS NOT NULL AND symbol_id IS NOT NULL
"""

UPDATE_REQUEST_PLAN = f"""
WITH {BARS}, {SERIES_IDS}
SELECT symbol, bar_interval, symbol_id, max(end_ts) AS range_start, {NOW} AS range_end,
       {_format_new_york_time("range_start")} AS start_text, {_format_new_york_time("range_end")} AS end_text
FROM bars JOIN series_ids USING (symbol, bar_interval) WHERE symbol_id IS NOT NULL GROUP BY 1, 2, 3
"""

CANDLE_STORE_COMPACT = f"WITH {BARS} SELECT {BAR}, row_id FROM bars"

CANDLE_BACKFILL = f"""
WITH {FEED}
SELECT {BAR} FROM ({BACKFILL_REQUEST_PLAN}) JOIN feed USING (symbol_id, bar_interval)
WHERE bar_interval IN ('OneMinute', 'ThreeMinutes', 'FiveMinutes', 'FifteenMinutes')
  AND start_ts >= range_start AND start_ts < range_end
"""

CANDLE_UPDATE = f"WITH {UPDATED_STORE} FROM updated"

CANDLE_UPSERT_CORRECTIONS = f"""
WITH {BARS}, {FEED}, {SERIES_IDS},
stored AS (
    SELECT symbol, bar_interval, start_ts, row(end_ts, {VALUES}) AS content, close_px AS old_close_px,
           volume AS old_volume
    FROM bars
)
SELECT {BAR}, if(content IS NULL, 'inserted', 'updated') AS outcome, old_close_px, old_volume
FROM feed JOIN series_ids USING (symbol_id, bar_interval) LEFT JOIN stored USING (symbol, bar_interval, start_ts)
WHERE content IS DISTINCT FROM row(end_ts, {VALUES})
"""

CANDLE_MERGE_DISTINCT = f"""
WITH {BARS}, {FEED}, {SERIES_IDS}
SELECT {BAR} FROM versions
UNION SELECT {BAR} FROM received JOIN series_ids USING (symbol_id, bar_interval) WHERE verdict = 'accepted'
"""

CANDLE_RANGE_FETCH = f"WITH {FEED}, {_served_candles_cte(2000)} SELECT request_id, symbol_id, bar_interval, {CANDLE} FROM served"

SERIES_DOWNLOAD_OVERWRITE = f"""
WITH {BARS}, {FEED}, {_served_candles_cte(20000)},
downloads AS (
    SELECT {BAR}, request_id FROM served WHERE symbol <> ''
    QUALIFY request_id = max(request_id) OVER (PARTITION BY symbol, bar_interval)
)
FROM downloads UNION ALL SELECT {BAR}, NULL FROM bars ANTI JOIN downloads USING (symbol, bar_interval)
"""
