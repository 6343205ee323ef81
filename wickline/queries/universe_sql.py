"""DuckDB SQL for the account, watchlist and catalog queries."""

from wickline.queries.shared_sql import (
    BARS,
    DETAILS,
    RESPONSE_BODY,
    TOKENS,
    json_array,
    json_number,
    json_object,
    json_typed,
    whole,
)

_RECORD = f"""{whole(json_number("record", "symbolId"))} AS symbol_id,
    {json_typed("record", "symbol", "VARCHAR")} AS symbol,
    {json_typed("record", "description", "VARCHAR")} AS description,
    {json_typed("record", "securityType", "VARCHAR")} AS security_type,
    {json_typed("record", "listingExchange", "VARCHAR")} AS listing_exchange,
    {json_typed("record", "isTradable", "BOOLEAN")}::BOOLEAN AS is_tradable,
    {json_typed("record", "isQuotable", "BOOLEAN")}::BOOLEAN AS is_quotable,
    {json_typed("record", "currency", "VARCHAR")} AS currency"""

_FIRST_HITS = """
first_hits AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS hits
    FROM (SELECT DISTINCT token FROM tokens) JOIN symbol_directory ON starts_with(symbol, token)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(symbol), symbol, symbol_id) = 1
)"""

ACCOUNT_POSITIONS_LISTING = f"""
WITH accounts AS (
    SELECT DISTINCT {json_typed("account", "number", "VARCHAR")} AS account_number
    FROM (SELECT unnest({json_array(RESPONSE_BODY, "accounts")}) AS account FROM account_payloads)
    WHERE account_number <> ''
),
snapshots AS (
    SELECT account_number, {json_array(RESPONSE_BODY, "positions")} AS items FROM position_payloads
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY fetched_at DESC, payload_id DESC) = 1
),
positions AS (
    SELECT account_number, generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS item FROM snapshots
)
SELECT account_number, pos, {json_typed("item", "symbol", "VARCHAR")} AS symbol, items IS NOT NULL AS fetched
FROM accounts LEFT JOIN snapshots USING (account_number) LEFT JOIN positions USING (account_number)
"""

PORTFOLIO_WATCHLIST_EXPORT = f"""
SELECT symbol, count(DISTINCT account_number) AS accounts
FROM ({ACCOUNT_POSITIONS_LISTING}) WHERE symbol <> '' GROUP BY symbol
"""

WATCHLIST_TOKENS = f"WITH {TOKENS} FROM tokens"

WATCHLIST_RESOLUTION = f"""
WITH {TOKENS}, {_FIRST_HITS}
SELECT token, lists, coalesce(hits, 0) AS hits, symbol, symbol_id,
       CASE WHEN symbol IS NULL THEN 'none' WHEN symbol = token THEN 'exact' ELSE 'prefix' END AS resolution
FROM (SELECT token, count(DISTINCT list_name) AS lists FROM tokens GROUP BY token) LEFT JOIN first_hits USING (token)
"""

WATCHLIST_COVERAGE = f"""
WITH {TOKENS}, {BARS},
marks AS (SELECT symbol AS stored, bar_interval, max(end_ts) AS mark FROM bars GROUP BY ALL)
SELECT list_name, count(DISTINCT token) AS tickers, count(DISTINCT requested) AS in_catalog,
       count(DISTINCT stored) AS in_store, count(stored) AS series_count, min(mark) AS oldest_mark
FROM watchlists
LEFT JOIN (SELECT DISTINCT list_name, token FROM tokens) USING (list_name)
LEFT JOIN symbol_catalog ON requested = token
LEFT JOIN marks ON stored = token
GROUP BY list_name
"""

SYMBOL_PREFIX_SEARCH = """
FROM (SELECT DISTINCT upper(requested) AS prefix FROM search_payloads WHERE requested <> '')
JOIN symbol_directory ON starts_with(symbol, prefix)
"""

SEARCH_FIRST_HITS = f"""
SELECT requested, payload_id, {_RECORD}
FROM (SELECT *, ({json_array(RESPONSE_BODY, "symbols")})[1] AS record FROM search_payloads)
WHERE json_type(record) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY requested ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

SYMBOL_CATALOG_SYNC = f"""
WITH {TOKENS}, {_FIRST_HITS}
SELECT token AS requested, symbol_id, symbol, {DETAILS},
       if(token IN (SELECT requested FROM symbol_catalog), 'replaced', 'inserted') AS outcome
FROM first_hits
UNION ALL SELECT *, 'kept' FROM symbol_catalog WHERE requested NOT IN (SELECT token FROM first_hits)
"""

SYMBOL_DOCUMENTS_IMPORT = f"""
WITH records AS (
    SELECT file_name[:-6] AS requested, {_RECORD}
    FROM (SELECT file_name, {json_object("json_text")} AS record FROM symbol_documents)
    WHERE ends_with(file_name, '.json')
)
SELECT *, if(requested IN (SELECT requested FROM symbol_catalog), 'replaced', 'inserted') AS outcome
FROM records WHERE symbol IS NOT NULL AND symbol_id IS NOT NULL
"""

CATALOG_DRIFT_AUDIT = f"""
WITH saved AS (SELECT *, row({DETAILS}) AS details FROM symbol_catalog),
listed AS (SELECT *, row({DETAILS}) AS details FROM symbol_directory)
SELECT requested, saved.symbol, saved.symbol_id,
       CASE WHEN saved.symbol IS NULL OR saved.symbol_id IS NULL THEN 'no_key'
            WHEN listed.symbol_id IS NULL THEN 'retired'
            WHEN saved.symbol IS DISTINCT FROM listed.symbol THEN 'renamed'
            WHEN saved.details IS DISTINCT FROM listed.details THEN 'outdated'
            ELSE 'current' END AS verdict,
       listed.symbol AS listed_symbol, coalesce(saved.symbol <> requested, false) AS misfiled
FROM saved LEFT JOIN listed ON saved.symbol_id = listed.symbol_id
"""
