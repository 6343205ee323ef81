"""Small input tables covering edge cases. All tickers, accounts and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wickline.functions.intervals import DURATIONS
from wickline.schemas import CANDLE_FIELDS, INPUT_TABLES

# A Friday morning in New York, two days before daylight saving time starts.
START = datetime(2024, 3, 8, 14, 30, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOT_KEY_BAR_COUNT = 700

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in INPUT_TABLES[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write(name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(name, rows), path)


def make_bar(
    symbol: str,
    start: datetime,
    close: float | None,
    interval: str = "OneMinute",
    **changes: object,
) -> dict:
    price = 10.0 if close is None else close
    timestamps = {
        "start_ts": start,
        "end_ts": start + timedelta(seconds=DURATIONS.get(interval, 60)),
    }
    prices = {
        "low_px": price * 0.995,
        "high_px": price * 1.005,
        "open_px": price,
        "close_px": close,
    }
    return {
        "symbol": symbol,
        "bar_interval": interval,
        **timestamps,
        **prices,
        "volume": 100,
        "vwap": price,
    } | changes


def make_oscillating_bars(
    symbol: str,
    count: int,
    interval: str = "OneMinute",
    step: timedelta = MINUTE,
    start: datetime = START,
) -> list[dict]:
    """Generate bars whose price follows a noisy sine wave, giving models a learnable signal."""
    rng = random.Random(symbol)
    closes = (
        round(50 + 8 * math.sin(index / 4) + rng.gauss(0, 0.3), 2)
        for index in range(count)
    )
    return [
        make_bar(symbol, start + index * step, close, interval, volume=100 + index % 7)
        for index, close in enumerate(closes)
    ]


def numbered(rows: list[dict]) -> list[dict]:
    return [row | {"row_id": 2**40 + 3 * index} for index, row in enumerate(rows)]


def element(row: dict, tz: timezone = timezone(timedelta(hours=-5))) -> dict:
    """Convert a bar to the broker API's candle format."""
    values = {field: row[column] for column, field in CANDLE_FIELDS.items()}
    return values | {
        field: values[field].astimezone(tz).isoformat() for field in ("start", "end")
    }


def response(
    payload_id: int,
    body: object,
    status: int | None = 200,
    minute: int = 0,
    **columns: object,
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetched_at = START + timedelta(days=6, minutes=minute)
    return {
        "payload_id": payload_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "json_text": text,
        **columns,
    }


def _make_sparse_bars(count: int) -> list[dict]:
    """Generate one-minute bars 50 minutes apart, so they resample to a long hourly series."""
    return make_oscillating_bars(
        "A_B.TO", count, step=50 * MINUTE, start=START - timedelta(days=8)
    )


def candles() -> list[dict]:
    hot_key_bars = make_oscillating_bars("HOT", HOT_KEY_BAR_COUNT)
    for row in hot_key_bars[:3] + hot_key_bars[40:160]:
        row["close_px"] = None
    hot_key_bars[170]["close_px"] = math.nan
    for row in hot_key_bars[430:500]:
        row["close_px"] = 50.1
    (
        hot_key_bars[520]["high_px"],
        hot_key_bars[521]["volume"],
        hot_key_bars[522]["vwap"],
    ) = (math.inf, None, -math.inf)
    hot_key_bars[540] |= {"low_px": 0.0, "close_px": 0.0, "volume": -5}
    hot_key_bars[541] |= {"low_px": 99.0, "volume": 2**40}
    late_bars = [hot_key_bars.pop(600), hot_key_bars.pop(300)]
    revised_bars = [
        hot_key_bars[560] | {"close_px": 55.5},
        hot_key_bars[561] | {"open_px": None},
        hot_key_bars[562] | {"end_ts": hot_key_bars[562]["end_ts"] + 75 * MINUTE},
        hot_key_bars[563] | {"end_ts": hot_key_bars[563]["start_ts"]},
        hot_key_bars[564] | {"end_ts": None},
    ]
    return numbered(
        [
            *hot_key_bars[:450],
            *_make_sparse_bars(300),
            *make_oscillating_bars(
                "DAY",
                230,
                "OneDay",
                timedelta(days=1),
                datetime(2023, 6, 1, 4, tzinfo=UTC),
            ),
            *hot_key_bars[450:],
            *late_bars,
            *[hot_key_bars[400]] * 300,
            *revised_bars,
            *make_oscillating_bars("HOT", 30, "FiveMinutes", 5 * MINUTE),
            *make_oscillating_bars("SHORT", 205),
            *make_oscillating_bars("JUST", 206),
            *make_oscillating_bars('_é "x"/%20+*', 215),
            make_bar(
                "ONE",
                START,
                None,
                low_px=None,
                high_px=None,
                open_px=None,
                volume=None,
                vwap=None,
            ),
            make_bar("ONE", START, 5.0, "Fortnight"),
            make_bar(
                "OLD", datetime(1969, 12, 31, 23, 58, 30, 500_000, tzinfo=UTC), 1e-7
            ),
            make_bar("OLD", datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC), 0.1 + 0.2),
            make_bar("NOTIME", START, 5.0, start_ts=None),
        ]
    )


def candle_payloads() -> list[dict]:
    hot_key_bars = [
        element(row) for row in make_oscillating_bars("HOT", HOT_KEY_BAR_COUNT + 40)
    ]
    new_symbol_bars = [element(row, UTC) for row in make_oscillating_bars("NEW", 260)]
    latest_bars = hot_key_bars[HOT_KEY_BAR_COUNT:]
    valid_json = json.dumps({"candles": latest_bars[:1]})
    invalid_fields = {
        "low": "1.5",
        "high": True,
        "open": [1],
        "close": None,
        "volume": 12.5,
        "extra": 1,
    }
    bodies = [
        (1, {"candles": hot_key_bars[HOT_KEY_BAR_COUNT - 5 :]}),
        (
            1,
            {
                "candles": [
                    hot_key_bars[380] | {"close": 51.25},
                    latest_bars[3] | {"close": 1.0},
                    latest_bars[3] | {"close": 52.0},
                ]
            },
        ),
        (
            1,
            {
                "candles": [
                    latest_bars[30] | invalid_fields,
                    7,
                    None,
                    [],
                    latest_bars[31] | {"start": "2024-03-09 10:00:00"},
                ]
            },
        ),
        (
            1,
            {
                "candles": [
                    latest_bars[32] | {"volume": 1200.0},
                    latest_bars[33] | {"volume": 2**63},
                    latest_bars[34] | {"end": 5},
                ]
            },
        ),
        (
            1,
            {
                "candles": [
                    latest_bars[35] | {"start": "2024-02-30T10:00:00Z"},
                    dict(reversed(latest_bars[36].items())),
                ]
            },
        ),
        (
            1,
            {
                "candles": [
                    element(make_bar("HOT", datetime(2024, 3, 15, 19, tzinfo=UTC), 9.0))
                ]
            },
        ),
        (1, valid_json.replace("VWAP", "vwap")),
        (1, valid_json[:-5]),
        (1, f"{valid_json} and more"),
        (1, f"{valid_json},{valid_json}"),
        (1, f"[{valid_json}]"),
        (1, "<html>busy</html>"),
        (1, ""),
        (1, None),
        (1, "null"),
        (1, {"candles": []}),
        (1, {"candles": "[]"}),
        (1, {"Candles": latest_bars[:1]}),
        (2, {"candles": [element(row) for row in _make_sparse_bars(320)[295:]]}),
        (
            4,
            {
                "candles": [
                    element(row) for row in make_oscillating_bars("SHORT", 207)[205:]
                ]
            },
        ),
        (2**40, f"\n {json.dumps({'candles': new_symbol_bars})} \n"),
        (7, {"candles": new_symbol_bars[:3]}),
        (404, {"candles": new_symbol_bars[:3]}),
    ]
    minute_interval = {"bar_interval": "OneMinute"}
    rows = [
        response(index, body, minute=index, symbol_id=symbol_id, **minute_interval)
        for index, (symbol_id, body) in enumerate(bodies)
    ]
    stale_body = {"candles": [latest_bars[0] | {"close": 2.0}]}
    return [
        *rows,
        response(
            100, valid_json, status=500, minute=90, symbol_id=1, **minute_interval
        ),
        response(101, valid_json, status=None, symbol_id=3, bar_interval="OneDay"),
        response(102, stale_body, minute=-10, symbol_id=1, **minute_interval),
        rows[0],
    ]


def candle_files() -> list[dict]:
    header = ",".join(CANDLE_FIELDS.values())
    timestamps = "2024-03-08T09:30:00.000000-05:00,2024-03-08T14:31:00Z"
    lines = [
        ",".join(map(str, element(row).values()))
        for row in make_oscillating_bars("HOT", 230)
    ]
    dirty_lines = [
        f"{timestamps},1,2,1.5,1e1,1200.0, 7 ",
        "",
        header,
        f"{timestamps},NaN,inf,1d,,12.5,0x10",
        f"{timestamps},1,2,3,4,9223372036854775808,.5",
        f" {timestamps} ,-1,+2,3.,1..2,9223372036854775807,1 2",
        "2024-03-08T09:30:00,2024-03-08T09:31:00,1,2,3,4,5,6",
        f"{timestamps},1,2,3,4,5,6,7",
        f"{timestamps},1,2",
    ]
    file_contents = {
        "HOT_OneMinute.csv": "\n".join([header, *lines, ""]),
        "A_B.TO_OneDay.csv": "\r\n".join([header, *dirty_lines]),
        "S&P 100%_OneDay.csv": f"note,VWAP,volume,close,open,high,low,start,end\nx,1,2,3,4,5,6,{timestamps}\n\n",
        "EMPTY_OneDay.csv": "",
        "BLANK_OneDay.csv": "\n",
        "HEAD_OneDay.csv": f"{header}\r\n",
        "LACKS_OneDay.csv": f"start,end,low,high,open,close,volume\n{timestamps},1,2,3,4,5\n",
        "TWICE_OneDay.csv": f"{header},low\n{timestamps},1,2,3,4,5,6,7\nalone\n",
        "HOT_Hourly.csv": f"{header}\n{lines[0]}\n",
        "_OneDay.csv": f"{header}\n{lines[0]}\n",
        "HOT_OneDay.csv.bak": "",
    }
    return [
        {"file_name": name, "csv_text": text} for name, text in file_contents.items()
    ]


def history_files() -> list[dict]:
    lines = [
        CANDLE_FIELDS.values(),
        *(element(row).values() for row in make_oscillating_bars("JUST", 220)),
    ]
    return [
        {
            "file_name": "JUST_OneMinute.csv",
            "csv_text": "\n".join(",".join(map(str, line)) for line in lines),
        }
    ]


def _make_instrument(
    symbol_id: int | None, symbol: str | None, **changes: object
) -> dict:
    details = {
        "description": f"{symbol} Inc.",
        "security_type": "Stock",
        "listing_exchange": "X",
        "currency": "USD",
    }
    return {
        "symbol_id": symbol_id,
        "symbol": symbol,
        "is_tradable": True,
        "is_quotable": False,
        **details,
    } | changes


def symbol_directory() -> list[dict]:
    tickers = {
        1: "HOT",
        2: "A_B.TO",
        3: "DAY",
        4: "SHORTER",
        7: "NOTIME",
        2**40: "NEW",
        2**40 + 1: "NEW",
    }
    tickers |= {
        10: "A",
        11: "AAB",
        12: "AAAC",
        13: "AAＡ",
        14: "AA\U0001f600",
        15: "AXB",
        16: "",
        17: None,
        18: "É",
    }
    return [
        *map(_make_instrument, tickers, tickers.values()),
        _make_instrument(5, "JUST", description=None),
    ]


def symbol_catalog() -> list[dict]:
    records = {
        "HOT": _make_instrument(1, "HOT"),
        "A_B.TO": _make_instrument(2, "A_B.TO", currency=None),
        "DAY": _make_instrument(None, "DAY"),
        "SHORT": _make_instrument(4, "SHORT"),
        "JUST": _make_instrument(5, "JUST", description=None),
        "NOTIME": _make_instrument(7, "NOTIME"),
        "NE": _make_instrument(2**40, "NEW"),
        "N": _make_instrument(2**40 + 1, "NEW"),
        "GONE": _make_instrument(99, "GONE"),
        "": _make_instrument(17, None),
    }
    return [record | {"requested": requested} for requested, record in records.items()]


def _make_symbol_document(symbol_id: object, symbol: object, **changes: object) -> dict:
    return {
        "symbol": symbol,
        "symbolId": symbol_id,
        "description": ' Café, "Q" ',
        "isTradable": True,
    } | changes


def symbol_documents() -> list[dict]:
    valid_json = json.dumps(
        _make_symbol_document(2**40, "HOT", extra={"symbol": "X"}), indent=4
    )
    file_contents = {
        "HOT.json": valid_json,
        "h o+t%.json": valid_json,
        "TYPES.json": json.dumps(
            _make_symbol_document(
                3, "T", description=5, isTradable="true", isQuotable=0, currency=None
            )
        ),
        "TEXTID.json": json.dumps(_make_symbol_document("3", "T")),
        "NUMBER.json": json.dumps(_make_symbol_document(3, 4)),
        "ARRAY.json": f"[{valid_json}]",
        "CUT.json": valid_json[:-3],
        "TWO.json": valid_json + valid_json,
        "EMPTY.json": "",
        "HOT.JSON": valid_json,
    }
    return [
        {"file_name": name, "json_text": text} for name, text in file_contents.items()
    ]


def search_payloads() -> list[dict]:
    hits = {
        "symbols": [_make_symbol_document(12, "AAAC"), _make_symbol_document(10, "A")]
    }
    rows = [
        response(1, hits, minute=5, requested="A"),
        response(
            2, {"symbols": [_make_symbol_document(10, "A")]}, minute=1, requested="A"
        ),
        response(3, {"symbols": []}, minute=9, requested="A"),
        response(4, hits, status=429, requested="aa"),
        response(5, {"symbols": [5, _make_symbol_document(15, "AXB")]}, requested="a_"),
        response(6, {"symbols": [{}]}, requested="é"),
        response(7, {"symbols": [_make_symbol_document(1.5, True)]}, requested=""),
        response(8, json.dumps(hits)[:-1], requested="%"),
    ]
    return [*rows, rows[0]]


def watchlists() -> list[dict]:
    texts = {
        "mine & yours": " HOT,\tA_B.TO\r\n,,HOT, DAY ,hot,NE,AA,A B,'A',\u0085",
        "second": "A, JUST, SHORT, NOTIME, HOT, Z\n",
        "blank": " ,\n",
        "empty": "",
        "missing": None,
    }
    return [{"list_name": name, "list_text": text} for name, text in texts.items()]


def account_payloads() -> list[dict]:
    def make_accounts_body(*account_numbers: object) -> dict:
        return {
            "accounts": [
                {"type": "Cash", "number": number} for number in account_numbers
            ]
        }

    rows = [
        response(
            1, make_accounts_body("007", "7", "", None, 8, "failed", "none", "unasked")
        ),
        response(2, {"accounts": [{"number": "007"}, {}, "9"]}),
        response(3, make_accounts_body("hidden"), status=401),
        response(4, json.dumps(make_accounts_body("cut"))[:-2]),
        response(5, make_accounts_body()),
    ]
    return [*rows, rows[0]]


def position_payloads() -> list[dict]:
    def make_positions_body(*symbols: object) -> dict:
        return {
            "positions": [{"symbol": symbol, "openQuantity": 1} for symbol in symbols]
        }

    rows = [
        response(
            1,
            make_positions_body("HOT", "HOT", "", None, 5, "NEW", "A_B"),
            minute=5,
            account_number="007",
        ),
        response(2, make_positions_body("STALE"), minute=1, account_number="007"),
        response(3, make_positions_body("HOT", " JUST,SHORT"), account_number="7"),
        response(4, make_positions_body("DAY"), account_number="failed"),
        response(5, make_positions_body("DAY"), status=500, account_number="failed"),
        response(6, make_positions_body(), account_number="none"),
        response(7, make_positions_body("DAY"), account_number="hidden"),
    ]
    return [*rows, rows[0]]


def fetch_requests() -> list[dict]:
    requested_at = START + 1000 * MINUTE
    requests = [
        (2**40, "NEW", "OneMinute", requested_at),
        (2**40, "new", "OneMinute", requested_at + MINUTE),
        (2**40, "SHORT", "OneMinute", START + 100 * MINUTE),
        (2**40, "SHORT", "OneMinute", START + 20 * MINUTE),
        (2**40, "SHORT", "OneMinute", START),
        (2**40, "", "OneMinute", START + 2050 * MINUTE),
        (2**40, "EDGE", "OneMinute", START + 20_259 * MINUTE),
        (2**40, "EDGE", "OneMinute", START + 20_260 * MINUTE),
        (1, None, "OneMinute", requested_at),
        (None, "HOT", "OneMinute", requested_at),
        (1, "HOT", "oneminute", requested_at),
        (1, "HOT", None, requested_at),
        (1, "HOT", "OneYear", requested_at),
    ]
    columns = ("symbol_id", "symbol", "bar_interval", "requested_at")
    return [
        dict(zip(columns, request), request_id=index)
        for index, request in enumerate(requests)
    ]


def bar_intervals() -> list[dict]:
    return [
        {"bar_interval": name, "duration_s": seconds}
        for name, seconds in DURATIONS.items()
    ]


def build_tables() -> dict[str, list[dict]]:
    """Build the rows for each input table by calling the function with the same name."""
    return {name: globals()[name]() for name in INPUT_TABLES}
