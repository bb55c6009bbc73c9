"""DuckDB reference queries for the report plans."""

from tickloom.plans.common_sql import (
    CLASSES,
    CSV_LINES,
    HAS_PRICES,
    STORED_OHLCV,
    IN_WATCHLIST,
    to_decimal_sql,
    signal_sql,
)
from tickloom.plans.ingest_sql import JSON_BATCHES, JSON_RECORDS, QUOTE_REJECT_REASON

LATEST_SIGNALS = """
    SELECT ticker, signal, rsi, price, confidence, signal_date FROM trading_signals
    WINDOW newest_first AS (PARTITION BY ticker ORDER BY signal_date DESC, created_at DESC NULLS LAST, id DESC)
    QUALIFY row_number() OVER newest_first = 1"""

WEEKLY_PERFORMANCE = """
    SELECT ticker, week_start, close, rsi, signal,
           lag(close) OVER (PARTITION BY ticker ORDER BY week_start) AS prev_close,
           (close - prev_close) / nullif(prev_close, 0) * 100 AS week_return_pct
    FROM rsi_weekly"""

PORTFOLIO_BACKTEST = """
    WITH weeks AS (
        SELECT * FROM rsi_weekly WHERE close > 0
        QUALIFY row_number() OVER (PARTITION BY ticker, week_start ORDER BY id DESC) = 1),
    moves AS (
        SELECT weeks.week_start, calls.signal = 'BUY' AS held,
               weeks.close / lag(weeks.close) OVER (PARTITION BY weeks.ticker ORDER BY weeks.week_start) - 1 AS change
        FROM weeks ASOF LEFT JOIN (SELECT * FROM weeks WHERE signal IN ('BUY', 'SELL')) calls
            ON calls.ticker = weeks.ticker AND weeks.week_start > calls.week_start),
    means AS (
        SELECT week_start, count(*) AS tickers, count(*) FILTER (held) AS positions,
               coalesce(avg(change) FILTER (held), 0) AS strategy_return, avg(change) AS benchmark_return
        FROM moves WHERE change IS NOT NULL GROUP BY week_start),
    curves AS (
        SELECT *, product(1 + strategy_return) OVER (ORDER BY week_start) AS strategy_equity,
               product(1 + benchmark_return) OVER (ORDER BY week_start) AS benchmark_equity
        FROM means)
    SELECT *, 1 - strategy_equity / greatest(max(strategy_equity) OVER (ORDER BY week_start), 1) AS drawdown
    FROM curves"""

RECENT_BARS = f"""
    SELECT ticker, date, open, high, low, close, volume,
           CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS position
    FROM market_data WHERE {IN_WATCHLIST} QUALIFY position <= 10"""

RSI_HISTORY = f"""
    SELECT ticker,
           CAST(row_number() OVER (PARTITION BY ticker ORDER BY week_end DESC, week_start DESC) AS INTEGER) AS position,
           week_end, rsi, signal
    FROM rsi_weekly WHERE {IN_WATCHLIST}"""

THRESHOLD_SWEEP = f"""
    SELECT ticker, buy_below, sell_above, count(*) FILTER (label = 'BUY') AS buy_weeks,
           count(*) FILTER (label = 'NEUTRAL') AS neutral_weeks, count(*) FILTER (label = 'SELL') AS sell_weeks,
           count(*) FILTER (label IS DISTINCT FROM signal) AS changed_weeks
    FROM (SELECT *, {signal_sql("rsi", "buy_below", "sell_above")} AS label
          FROM rsi_weekly, unnest([30, 37, 40]) buys(buy_below), unnest([70, 77, 80]) sells(sell_above))
    GROUP BY ALL"""

FORWARD_RETURNS = """
    WITH priced AS (
        SELECT id, ticker, signal_date, signal,
               (SELECT arg_max(close, date) FROM market_data m
                WHERE m.ticker = s.ticker AND date BETWEEN signal_date - 6 AND signal_date) AS base_close,
               (SELECT arg_max(close, date) FROM market_data m
                WHERE m.ticker = s.ticker AND date BETWEEN signal_date + 22 AND signal_date + 28) AS later_close
        FROM trading_signals s)
    SELECT *, (later_close - base_close) / nullif(base_close, 0) * 100 AS return_pct,
           CASE signal WHEN 'BUY' THEN return_pct > 0 WHEN 'SELL' THEN return_pct < 0 END AS hit
    FROM priced"""

SIGNAL_STREAKS = f"""
    WITH islands AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY week_start)
                  - row_number() OVER (PARTITION BY ticker, signal ORDER BY week_start) AS island
        FROM rsi_weekly WHERE signal IN {CLASSES})
    SELECT ticker, min(week_start) AS first_week, max(week_start) AS last_week, signal, count(*) AS weeks,
           arg_min(close, week_start) AS first_close, arg_max(close, week_start) AS last_close,
           lead(signal) OVER (PARTITION BY ticker ORDER BY min(week_start)) AS next_signal
    FROM islands GROUP BY ticker, signal, island"""

MARKET_BREADTH = f"""
    SELECT week_start, count(*) AS tickers, count(*) FILTER (signal = 'BUY') AS buy_count,
           count(*) FILTER (signal = 'NEUTRAL') AS neutral_count, count(*) FILTER (signal = 'SELL') AS sell_count,
           count(*) FILTER (signal IS NULL OR signal NOT IN {CLASSES}) AS other_count, avg(rsi) AS mean_rsi,
           count(*) FILTER (close > prev_close) AS risers, count(*) FILTER (close < prev_close) AS fallers
    FROM ({WEEKLY_PERFORMANCE}) GROUP BY week_start"""

BAR_GAPS = """
    WITH steps AS (
        SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date AS next_date
        FROM market_data),
    missing AS (SELECT *, prev_date + CAST(unnest(range(1, next_date - prev_date)) AS INTEGER) AS day FROM steps)
    SELECT ticker, prev_date, next_date, CAST(count(*) FILTER (isodow(day) <= 5) AS INTEGER) AS missing_weekdays,
           CAST(count(*) FILTER (isodow(day) = 1 AND day + 6 < next_date) AS INTEGER) AS empty_weeks
    FROM missing GROUP BY ALL HAVING missing_weekdays > 0"""

QUOTE_REVISIONS = """
    WITH deliveries AS (
        SELECT *, close <> lag(close) OVER (PARTITION BY ticker, date ORDER BY quote_id) AS revised
        FROM (SELECT DISTINCT * FROM quote_feed) WHERE ticker IS NOT NULL AND date IS NOT NULL AND isfinite(close))
    SELECT ticker, date, count(*) AS deliveries, count(*) FILTER (revised) AS revisions,
           arg_min(close, quote_id) AS first_close, arg_max(close, quote_id) AS last_close,
           CAST(CAST(arg_max(fetched_at, quote_id) FILTER (revised IS NOT false) AS DATE) - date AS INTEGER)
               AS settled_days
    FROM deliveries GROUP BY ticker, date"""

RECONCILED_CLOSES = f"""
    WITH csv AS (
        SELECT ticker, date, {to_decimal_sql("close")} AS csv_close FROM ({CSV_LINES})
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND csv_close IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id DESC, line_no DESC) = 1),
    feed AS (
        SELECT ticker, date, {to_decimal_sql("close")} AS feed_close FROM quote_feed WHERE feed_close IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY quote_id DESC) = 1)
    SELECT *, CASE WHEN feed_close IS NULL THEN 'csv_only' WHEN feed_close = csv_close THEN 'equal' ELSE 'differs' END
                  AS outcome
    FROM csv LEFT JOIN feed USING (ticker, date)"""

TABLE_COUNTS = """
    SELECT (SELECT count(*) FROM market_data) AS market_rows,
           (SELECT count(*) FROM rsi_weekly) AS rsi_rows,
           (SELECT count(*) FROM model_predictions) AS prediction_rows,
           (SELECT count(DISTINCT ticker) FROM market_data) AS market_tickers,
           (SELECT count(DISTINCT ticker) FROM rsi_weekly) AS rsi_tickers,
           (SELECT count(DISTINCT ticker) FROM model_predictions) AS prediction_tickers"""

SERIES_COVERAGE = f"""
    WITH sightings AS (
        SELECT ticker FROM watchlist
        UNION ALL BY NAME SELECT ticker, date FROM market_data
        UNION ALL BY NAME SELECT ticker, week_start FROM rsi_weekly)
    SELECT ticker, {IN_WATCHLIST} AS watched, count(date) AS bars, min(date) AS first_date, max(date) AS last_date,
           count(week_start) AS weeks, max(week_start) AS last_week,
           coalesce(last_week = (SELECT max(week_start) FROM rsi_weekly), false) AS in_latest_week
    FROM sightings GROUP BY ticker"""

JOB_HEALTH = """
    SELECT job_name, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
           count(DISTINCT day) AS run_days, run_days - count(DISTINCT day) FILTER (status = 'SUCCESS') AS open_days,
           CAST(coalesce(sum(records_processed) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS records,
           avg(execution_time_seconds) AS mean_seconds, max(day) FILTER (status = 'SUCCESS') AS last_success,
           last(status ORDER BY day, id) AS last_status
    FROM (SELECT *, CAST(run_date AS DATE) AS day FROM job_runs) GROUP BY job_name"""

EXACT_FEED_SUMMARY = """
    SELECT coalesce(month, 'all') AS period, count(*) AS deliveries, count(DISTINCT ticker) AS tickers,
           count(DISTINCT (ticker, date)) AS bars
    FROM (SELECT *, strftime(fetched_at, '%Y-%m') AS month FROM quote_feed)
    WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ROLLUP (month)"""

ROUND_TRIPS = """
    WITH buys AS (
        SELECT ticker, week_start, close,
               (SELECT min(week_start) FROM rsi_weekly later
                WHERE later.ticker = w.ticker AND later.week_start > w.week_start AND signal = 'SELL') AS exit_week
        FROM rsi_weekly w WHERE signal = 'BUY')
    SELECT buys.ticker, buys.week_start AS entry_week, buys.close AS entry_close, exit_week, exits.close AS exit_close,
           (exit_close - entry_close) / nullif(entry_close, 0) * 100 AS return_pct
    FROM buys LEFT JOIN rsi_weekly exits ON exits.ticker = buys.ticker AND exits.week_start = exit_week
    QUALIFY entry_week = min(entry_week) OVER (PARTITION BY buys.ticker, exit_week)"""

BAR_ANOMALIES = """
    WITH bars AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM market_data)
    SELECT ticker, date, anomaly, prev_close, open, high, low, close, volume FROM (
        SELECT *, 'price_not_positive' AS anomaly FROM bars WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
        UNION ALL SELECT *, 'high_below_low' FROM bars WHERE high < low
        UNION ALL SELECT *, 'outside_range' FROM bars
                  WHERE high >= low AND (least(open, close) < low OR greatest(open, close) > high)
        UNION ALL SELECT *, 'negative_volume' FROM bars WHERE volume < 0
        UNION ALL SELECT *, 'suspected_split' FROM bars
                  WHERE close > 0 AND prev_close > 0 AND (close >= 1.8 * prev_close OR prev_close >= 1.8 * close))"""

INPUT_REJECTS = rf"""
    WITH quotes AS (
        SELECT 'quote_feed' AS input, ticker, date, {STORED_OHLCV} FROM quote_feed
        UNION ALL SELECT 'vendor_files', ticker, date, {STORED_OHLCV} FROM ({CSV_LINES})
        UNION ALL SELECT 'record_batches', ticker, date, {STORED_OHLCV} FROM ({JSON_RECORDS})),
    reasons AS (
        SELECT input, 'record' AS unit, {QUOTE_REJECT_REASON} AS reason FROM quotes
        UNION ALL
        SELECT 'vendor_files', 'file',
               CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
                    WHEN NOT regexp_matches(coalesce(body, ''), '\S') THEN 'empty'
                    WHEN NOT list_has_all(string_split(regexp_extract(body, '[^\r\n]*\S[^\r\n]*'), ','),
                                          ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) THEN 'missing_columns' END
        FROM (SELECT DISTINCT * FROM vendor_files)
        UNION ALL
        SELECT 'record_batches', 'file', 'unreadable_payload' FROM ({JSON_BATCHES}) WHERE NOT readable
        UNION ALL
        SELECT 'weekly_updates', 'record',
               CASE WHEN ticker IS NULL OR length(ticker) > 10 THEN 'ticker' WHEN week_start IS NULL THEN 'week_start'
                    WHEN week_end IS NULL THEN 'week_end' WHEN NOT ({HAS_PRICES}) THEN 'price'
                    WHEN volume IS NULL THEN 'volume'
                    WHEN NOT isnan(rsi) AND {to_decimal_sql("rsi", "DECIMAL(5,2)")} IS NULL THEN 'rsi'
                    WHEN length(signal) > 10 THEN 'signal' END
        FROM (SELECT * REPLACE ({STORED_OHLCV}) FROM weekly_updates))
    SELECT *, count(*) AS rejects FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""
