"""DuckDB reference SQL for the naive forecast queries."""

from wickline.queries.features_sql import HOURLY_FEATURE_FRAME, SPLIT

_SIGNALS = """
signals AS (
    SELECT *, if(target = 'next_high', 'sell', 'buy') AS side FROM targets
    WHERE split = 'holdout' AND if(side = 'sell', actual > unchanged * 1.01, actual < unchanged * 0.99)
)"""

BASELINE_BAND_SIGNALS = f"""
WITH {SPLIT}, {_SIGNALS}
SELECT symbol, bar_interval, ts, side, target_ts, actual, unchanged AS predicted, close_px, rsi, upper_bb, lower_bb
FROM signals
"""

BASELINE_HOURLY_ALERTS = f"""
SELECT symbol, ts, target_ts, next_low, low_px AS pred_low, next_low < low_px * 0.99 AS alert,
       CASE WHEN alert THEN json_object('embeds', [json_object(
           'title', 'Alert for ' || symbol,
           'description', 'The actual low value is less than 99% of the predicted value for ' || symbol || '.',
           'color', 16711680)])::VARCHAR END AS payload
FROM ({HOURLY_FEATURE_FRAME}) WHERE target_ts IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY symbol) >= 6 AND ts = max(ts) OVER (PARTITION BY symbol)
"""

BASELINE_ERROR_METRICS = f"""
WITH {SPLIT},
folds AS (
    SELECT symbol, bar_interval, target, fold, avg(abs(actual - unchanged)) AS fold_mae
    FROM targets WHERE split = 'train' GROUP BY ALL
),
holdout AS (
    SELECT symbol, bar_interval, target, count(*) AS holdout_rows, avg(abs(actual - unchanged)) AS mae,
           sqrt(avg(pow(actual - unchanged, 2))) AS rmse
    FROM targets WHERE split = 'holdout' GROUP BY ALL
)
SELECT holdout.*, avg(fold_mae) AS avg_mae_cv FROM holdout NATURAL JOIN folds GROUP BY ALL
"""

BREACH_THRESHOLD_SWEEP = f"""
WITH {SPLIT},
flags AS (
    SELECT *, next_high > high_px * ((10000 + margin_bp) / 10000) AS sell,
           next_low < low_px * ((10000 - margin_bp) / 10000) AS buy
    FROM split_rows, (SELECT unnest([25, 50, 100, 200, 500]) AS margin_bp)
    WHERE split = 'holdout' AND train_rows >= 5
)
SELECT bar_interval, margin_bp, count(*) AS holdout_rows, count(*) FILTER (sell) AS sells,
       count(*) FILTER (buy) AS buys, count(*) FILTER (sell AND buy) AS both_sides,
       count(DISTINCT symbol) FILTER (sell OR buy) AS signalling_series
FROM flags GROUP BY ALL
"""

SIGNAL_FOLLOW_THROUGH = f"""
WITH {SPLIT}, {_SIGNALS},
trades AS (
    SELECT symbol, bar_interval, side, horizon, row_no + 1 AS entry_no, row_no + 1 + horizon AS exit_no
    FROM signals, (SELECT unnest([1, 5, 20]) AS horizon)
)
SELECT bar_interval, side, horizon, count(*) AS signals,
       count(*) FILTER (if(side = 'buy', exit_px > entry_px, exit_px < entry_px)) AS wins,
       avg(exit_px / entry_px) AS mean_ratio
FROM trades
NATURAL JOIN (SELECT symbol, bar_interval, row_no AS entry_no, close_px AS entry_px FROM numbered)
NATURAL JOIN (SELECT symbol, bar_interval, row_no AS exit_no, close_px AS exit_px FROM numbered)
WHERE entry_px > 0 GROUP BY ALL
"""
