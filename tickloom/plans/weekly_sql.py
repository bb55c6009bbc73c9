"""DuckDB SQL queries for the expected results of the weekly plans."""

from tickloom.plans.common_sql import (
    FEED_QUOTES,
    HAS_PRICES,
    STORED_OHLCV,
    to_decimal_sql,
    weekly_candles_sql,
    merged_bars_sql,
    week_ending_sql,
    latest_quotes_sql,
    rsi_sql,
)

_WEEK_COLUMNS = "ticker, week_start, week_end, open, high, low, close, volume"
_STORED_RSI = to_decimal_sql("rsi", "DECIMAL(5,2)")


def weeks_per_run_sql(run_dates_sql: str, daily_table: str = "market_data") -> str:
    """Build SQL for each run's weekly rows, using its lookback window or all bars if the window is empty."""
    bars_sql = f"""
        SELECT run_date, {daily_table}.*
        FROM (SELECT run_date,
                     EXISTS (SELECT 1 FROM {daily_table} WHERE date BETWEEN run_date - 180 AND run_date) AS has_bars
              FROM ({run_dates_sql}))
        JOIN {daily_table} ON date BETWEEN run_date - 180 AND run_date OR NOT has_bars"""
    keys = "ticker, run_date"
    return f"SELECT {_WEEK_COLUMNS}, {_STORED_RSI} AS rsi, signal, run_date FROM ({rsi_sql(weekly_candles_sql(bars_sql, keys), keys=keys)})"


WEEKS_AFTER_SUNDAY_RUN = f"""
    WITH fresh AS ({weeks_per_run_sql("SELECT DATE '2022-01-02' AS run_date")})
    SELECT {_WEEK_COLUMNS}, rsi, signal FROM fresh
    UNION ALL
    SELECT {_WEEK_COLUMNS}, rsi, signal FROM rsi_weekly ANTI JOIN fresh USING (ticker, week_start)"""

SIGNALS_AFTER_REBUILD = f"""
    WITH fresh AS ({weeks_per_run_sql("SELECT DATE '2025-01-05' AS run_date")})
    SELECT ticker, run_date AS signal_date, signal, rsi, close AS price, CAST(0.8 AS DECIMAL(5,4)) AS confidence,
           CAST(NULL AS VARCHAR) AS model_version
    FROM fresh WHERE week_start = (SELECT max(week_start) FROM fresh) AND signal <> 'NEUTRAL'"""

WEEKS_AFTER_CATCH_UP = f"""
    SELECT ticker, week_start, close, rsi, signal, run_date
    FROM ({weeks_per_run_sql("SELECT DATE '2021-11-14' + 7 * CAST(range AS INTEGER) AS run_date FROM range(8)")})
    QUALIFY run_date = max(run_date) OVER (PARTITION BY ticker, week_start)"""

WEEKS_AFTER_STAGED_UPDATES = f"""
    WITH typed AS (
        SELECT update_id, ticker, week_start, week_end, {STORED_OHLCV}, {_STORED_RSI} AS rsi, signal,
               coalesce(isnan(weekly_updates.rsi), true) AS rsi_is_missing
        FROM weekly_updates),
    winners AS (
        SELECT * FROM typed
        WHERE length(ticker) <= 10 AND week_start IS NOT NULL AND week_end IS NOT NULL AND {HAS_PRICES}
          AND volume IS NOT NULL AND (rsi_is_missing OR rsi IS NOT NULL) AND coalesce(length(signal), 0) <= 10
        QUALIFY row_number() OVER (PARTITION BY ticker, week_start ORDER BY update_id DESC) = 1)
    SELECT {_WEEK_COLUMNS}, rsi, signal, CASE WHEN id IS NULL THEN TIMESTAMP '2022-01-03' ELSE created_at END AS created_at,
           TIMESTAMP '2022-01-03' AS updated_at
    FROM winners LEFT JOIN (SELECT ticker, week_start, id, created_at FROM rsi_weekly) USING (ticker, week_start)
    UNION ALL
    SELECT {_WEEK_COLUMNS}, rsi, signal, created_at, updated_at FROM rsi_weekly ANTI JOIN winners USING (ticker, week_start)"""

SIGNALS_AFTER_EMISSION = """
    SELECT ticker, signal_date, signal, rsi, price, confidence, model_version, false AS appended FROM trading_signals
    UNION ALL
    SELECT ticker, DATE '2021-12-27', signal, rsi, close, CAST(0.8 AS DECIMAL(5,4)), NULL, true FROM rsi_weekly
    WHERE week_start = (SELECT max(week_start) FROM rsi_weekly) AND signal IN ('BUY', 'SELL') AND rsi IS NOT NULL"""

REFRESHED_WEEKS = f"""
    WITH merged AS ({merged_bars_sql(latest_quotes_sql(f"{FEED_QUOTES} WHERE fetched_at >= TIMESTAMP '2022-01-05'"))}),
    touched AS (
        SELECT ticker, min({week_ending_sql("date")}) AS since
        FROM merged ANTI JOIN market_data USING (ticker, date, close) GROUP BY ticker)
    SELECT ticker, week_start, close, rsi, signal
    FROM ({rsi_sql(weekly_candles_sql("SELECT * FROM merged"))}) JOIN touched USING (ticker) WHERE week_start >= since"""
