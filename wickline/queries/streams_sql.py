"""DuckDB SQL for the expected output of each streaming query after all input has been processed."""

from wickline.queries.features_sql import LABELS, build_feature_frame_sql
from wickline.queries.history_sql import HOURLY_BARS
from wickline.queries.shared_sql import BAR, BARS, FEED, SERIES_IDS, hourly_bars_cte


def _accepted_bars_cte(event_time_col: str) -> str:
    return f"""{BARS},
accepted AS (
    FROM timed
    QUALIFY coalesce({event_time_col} > max({event_time_col}) OVER (PARTITION BY symbol, bar_interval ORDER BY row_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)"""


STREAM_CANDLE_INGEST = f"""
WITH {BARS}, {FEED}, {SERIES_IDS},
fetched AS (SELECT {BAR}, payload_id FROM feed JOIN series_ids USING (symbol_id, bar_interval))
FROM fetched UNION ALL SELECT {BAR}, NULL FROM bars ANTI JOIN fetched USING (symbol, bar_interval, start_ts)
"""

STREAM_FEED_FRESHNESS = f"""
WITH {FEED},
ends AS (SELECT payload_id, max(end_ts) AS end_ts FROM received WHERE verdict = 'accepted' GROUP BY ALL)
SELECT symbol_id, bar_interval, count(*) AS responses, count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict IN ('http_error', 'malformed')) AS failed,
       max(fetched_at) AS last_fetched_at, max(end_ts) AS last_end
FROM verdicts LEFT JOIN ends USING (payload_id) GROUP BY ALL
"""

STREAM_HOURLY_BARS = HOURLY_BARS

STREAM_CLOSED_HOURS = f"""
WITH {_accepted_bars_cte("end_ts")}, {hourly_bars_cte("accepted")}
FROM hours
WHERE EXISTS (FROM accepted WHERE symbol = hours.symbol AND bar_interval = 'OneMinute' AND end_ts >= ts + to_hours(1))
"""

STREAM_INDICATORS = f"SELECT * EXCLUDE ({LABELS}) FROM ({build_feature_frame_sql(_accepted_bars_cte('start_ts'), 'accepted')})"
