"""Common table expressions and SQL helpers shared by the DuckDB queries."""

VALUES = "low_px, high_px, open_px, close_px, volume, vwap"
CANDLE = f"start_ts, end_ts, {VALUES}"
BAR = f"symbol, bar_interval, {CANDLE}"
DETAILS = (
    "description, security_type, listing_exchange, is_tradable, is_quotable, currency"
)
NOW = "TIMESTAMPTZ '2024-03-15 19:00:00+00'"
BROKER_FIELDS = "['start', 'end', 'low', 'high', 'open', 'close', 'volume', 'VWAP']"
TRADING_DAY = "timezone('America/New_York', start_ts)::DATE"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def whole(expr: str) -> str:
    decimal_expr = f"TRY_CAST({expr} AS DECIMAL(38, 18))"
    return (
        f"CASE WHEN {decimal_expr} % 1 = 0 THEN TRY_CAST({decimal_expr} AS BIGINT) END"
    )


def json_typed(expr: str, key: str, *types: str) -> str:
    """Return SQL that extracts a JSON field as a string, or NULL if its type is not in ``types``."""
    return f"(CASE WHEN json_type({expr}, '$.{key}') IN {[*types]} THEN json_extract_string({expr}, '$.{key}') END)"


def json_number(expr: str, key: str) -> str:
    return json_typed(expr, key, "DOUBLE", "BIGINT", "UBIGINT")


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def json_array(expr: str, key: str) -> str:
    return f"CASE WHEN json_type({expr}, '$.{key}') = 'ARRAY' THEN json_extract({expr}, '$.{key}[*]') END"


def ohlcv_aggregates(order_by: str) -> str:
    return f"""min(low_px) AS low_px, max(high_px) AS high_px,
        first(open_px ORDER BY {order_by}) FILTER (open_px IS NOT NULL) AS open_px,
        last(close_px ORDER BY {order_by}) FILTER (close_px IS NOT NULL) AS close_px,
        coalesce(sum(volume), 0)::BIGINT AS volume, avg(vwap) AS vwap, count(*) AS bars"""


def floor_time(ts_expr: str, seconds: int | str) -> str:
    return f"to_timestamp(floor(epoch({ts_expr}) / {seconds}) * {seconds})"


def hourly_bars_cte(source_table: str) -> str:
    return f"""
hours AS (
    FROM (SELECT symbol, {floor_time("end_ts", 3600)} AS ts, {ohlcv_aggregates("end_ts, start_ts")}
          FROM {source_table} WHERE bar_interval = 'OneMinute' GROUP BY 1, 2)
    WHERE COLUMNS(*) IS NOT NULL
)"""


RESPONSE_BODY = f"CASE WHEN http_status = 200 THEN {json_object('json_text')} END"

BARS = f"""
versions AS (
    SELECT * REPLACE ({finite("low_px")} AS low_px, {finite("high_px")} AS high_px, {finite("open_px")} AS open_px,
                      {finite("close_px")} AS close_px, {finite("vwap")} AS vwap)
    FROM candles
),
timed AS (FROM versions WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL),
bars AS (FROM timed QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, bar_interval, start_ts))"""

TOKENS = r"""
pieces AS (
    SELECT list_name, generate_subscripts(string_split(list_text, ','), 1)::INT - 1 AS pos,
           unnest(string_split(list_text, ',')) AS piece
    FROM watchlists
),
tokens AS (
    SELECT list_name, pos, regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS token
    FROM pieces WHERE token <> ''
)"""

FEED = f"""
responses AS (
    SELECT *, {RESPONSE_BODY} AS body, {json_array("body", "candles")} AS items
    FROM (SELECT DISTINCT * FROM candle_payloads)
),
verdicts AS (
    SELECT *, coalesce(len(items), 0)::INT AS elements,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN body IS NULL THEN 'malformed'
                WHEN elements = 0 THEN 'no_candles'
                WHEN NOT list_has_all(flatten([json_keys(item) FOR item IN items]), {BROKER_FIELDS})
                    THEN 'missing_column'
                ELSE 'accepted' END AS verdict
    FROM responses
),
received AS (
    SELECT payload_id, pos, symbol_id, bar_interval, fetched_at,
           {parse_timestamp(json_typed("item", "start", "VARCHAR"))} AS start_ts,
           {parse_timestamp(json_typed("item", "end", "VARCHAR"))} AS end_ts,
           {finite(json_number("item", "low") + "::DOUBLE")} AS low_px,
           {finite(json_number("item", "high") + "::DOUBLE")} AS high_px,
           {finite(json_number("item", "open") + "::DOUBLE")} AS open_px,
           {finite(json_number("item", "close") + "::DOUBLE")} AS close_px,
           {whole(json_number("item", "volume"))} AS volume,
           {finite(json_number("item", "VWAP") + "::DOUBLE")} AS vwap,
           verdict
    FROM (SELECT payload_id, symbol_id, bar_interval, fetched_at, verdict,
                 generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS item FROM verdicts)
),
feed AS (
    SELECT symbol_id, bar_interval, {CANDLE}, payload_id
    FROM received WHERE verdict = 'accepted' AND start_ts IS NOT NULL AND end_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol_id, bar_interval, start_ts
                               ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
)"""

SERIES_IDS = """
series_ids AS (
    SELECT DISTINCT candles.symbol, bar_interval, symbol_id
    FROM candles JOIN symbol_catalog ON requested = candles.symbol
)"""

UPDATED_STORE = f"""{BARS}, {FEED}, {SERIES_IDS},
marks AS (SELECT symbol, bar_interval, max(end_ts) AS mark FROM bars GROUP BY ALL),
fetched AS (
    SELECT {BAR} FROM marks JOIN series_ids USING (symbol, bar_interval) JOIN feed USING (symbol_id, bar_interval)
    WHERE start_ts >= mark AND start_ts < {NOW}
),
updated AS (
    SELECT *, 'fetched' AS origin FROM fetched
    UNION ALL SELECT {BAR}, 'stored' FROM bars ANTI JOIN fetched USING (symbol, bar_interval, start_ts)
)"""
