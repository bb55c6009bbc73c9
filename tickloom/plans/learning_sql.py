"""DuckDB reference queries for the learning plan outputs that do not depend on a fitted model."""

from tickloom.plans.common_sql import (
    CLASSES,
    EXAMPLES,
    FEED_QUOTES,
    LABEL_CODE,
    SCORABLE_WEEKS,
    IN_WATCHLIST,
    to_decimal_sql,
    weekly_candles_sql,
    latest_quotes_sql,
    rsi_sql,
)

CLASS_BALANCE = f"""
    SELECT signal, {LABEL_CODE} AS label, count(*) AS examples, count(DISTINCT ticker) AS tickers,
           count(*) / sum(count(*)) OVER () AS share, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM ({EXAMPLES}) GROUP BY signal"""

EXAMPLE_LABELS = f"SELECT ticker, week_start, signal FROM ({EXAMPLES})"

FORECAST_CASES = f"""
    WITH cases AS (
        SELECT now.ticker, now.week_start, CAST(date_trunc('quarter', now.week_start) AS DATE) AS quarter_start,
               later.signal AS next_signal
        FROM ({SCORABLE_WEEKS}) now
        JOIN rsi_weekly later ON later.ticker = now.ticker AND later.week_start = now.week_start + 7
        WHERE later.signal IN {CLASSES})
    SELECT * FROM (
        SELECT ticker, week_start, quarter_start,
               (SELECT count(*) FROM cases past WHERE past.week_start + 7 < due.quarter_start) AS train_rows,
               next_signal
        FROM cases due WHERE year(week_start) = 2021)
    WHERE train_rows > 0"""

_RECENT_BARS = latest_quotes_sql(
    f"{FEED_QUOTES} WHERE {IN_WATCHLIST} AND date BETWEEN DATE '2021-07-13' AND DATE '2022-01-08'"
)

NEWEST_WEEKS_FROM_QUOTES = f"""
    WITH scorable AS (
        SELECT * FROM ({rsi_sql(weekly_candles_sql(_RECENT_BARS))})
        WINDOW four AS (PARTITION BY ticker ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
        QUALIFY avg(volume) OVER four <> 0)
    SELECT ticker, week_start, close, {to_decimal_sql("rsi", "DECIMAL(5,2)")} AS rsi, signal AS actual_signal
    FROM scorable QUALIFY week_start = max(week_start) OVER (PARTITION BY ticker)"""
