"""Column groups and the declared schemas of the input tables."""

SERIES = ("symbol", "bar_interval")
FEED = ("symbol_id", "bar_interval")
PRICES = ("low_px", "high_px", "open_px", "close_px")
VALUES = (*PRICES, "volume", "vwap")
CANDLE = ("start_ts", "end_ts", *VALUES)
BAR = (*SERIES, *CANDLE)
BAR_KEY = (*SERIES, "start_ts")

LABELS = ("target_ts", "next_high", "next_low")
BAND = ("ts", *LABELS, "pred_high", "pred_low", "sell", "buy")

DETAILS = (
    "description",
    "security_type",
    "listing_exchange",
    "is_tradable",
    "is_quotable",
    "currency",
)
INSTRUMENT = ("symbol_id", "symbol", *DETAILS)

# Maps each candle column to the broker's field name, used in both JSON responses and CSV headers.
CANDLE_FIELDS = {
    "start_ts": "start",
    "end_ts": "end",
    "low_px": "low",
    "high_px": "high",
    "open_px": "open",
    "close_px": "close",
    "volume": "volume",
    "vwap": "VWAP",
}

SERIES_DDL = "symbol string, bar_interval string"
FEED_DDL = "symbol_id bigint, bar_interval string"
VALUES_DDL = "low_px double, high_px double, open_px double, close_px double, volume bigint, vwap double"
CANDLE_DDL = f"start_ts timestamp, end_ts timestamp, {VALUES_DDL}"
BAR_DDL = f"{SERIES_DDL}, {CANDLE_DDL}"
INSTRUMENT_DDL = (
    "symbol_id bigint, symbol string, description string, security_type string, listing_exchange string, "
    "is_tradable boolean, is_quotable boolean, currency string"
)
_RESPONSE_DDL = "fetched_at timestamp, http_status int, json_text string"

INPUT_TABLES = {
    "candles": f"row_id bigint, {BAR_DDL}",
    "candle_payloads": f"payload_id bigint, symbol_id bigint, bar_interval string, {_RESPONSE_DDL}",
    "candle_files": "file_name string, csv_text string",
    "history_files": "file_name string, csv_text string",
    "symbol_directory": INSTRUMENT_DDL,
    "symbol_catalog": f"requested string, {INSTRUMENT_DDL}",
    "symbol_documents": "file_name string, json_text string",
    "search_payloads": f"payload_id bigint, requested string, {_RESPONSE_DDL}",
    "watchlists": "list_name string, list_text string",
    "account_payloads": f"payload_id bigint, {_RESPONSE_DDL}",
    "position_payloads": f"payload_id bigint, account_number string, {_RESPONSE_DDL}",
    "fetch_requests": f"request_id bigint, symbol_id bigint, {SERIES_DDL}, requested_at timestamp",
    "bar_intervals": "bar_interval string, duration_s bigint",
}
