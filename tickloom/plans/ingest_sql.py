"""DuckDB reference queries for the ingest plans."""

from tickloom.plans.common_sql import (
    CSV_LINES,
    FEED_QUOTES,
    HAS_PRICES,
    STORED_OHLCV,
    IN_WATCHLIST,
    merged_bars_sql,
    valid_quotes_sql,
    latest_quotes_sql,
)

_BAR_COLUMNS = "ticker, date, open, high, low, close, volume"
_LAST_WEEK = "date BETWEEN DATE '2021-12-30' AND DATE '2022-01-05'"
_SINCE_2020 = "date BETWEEN DATE '2020-01-01' AND DATE '2022-01-05'"

STORE_OBJECT_COUNTS = """
    SELECT 'market_data' AS object_name, 'table' AS kind, count(*) AS row_count FROM market_data
    UNION ALL SELECT 'rsi_weekly', 'table', count(*) FROM rsi_weekly
    UNION ALL SELECT 'trading_signals', 'table', count(*) FROM trading_signals
    UNION ALL SELECT 'model_predictions', 'table', count(*) FROM model_predictions
    UNION ALL SELECT 'job_runs', 'table', count(*) FROM job_runs
    UNION ALL SELECT 'latest_signals', 'view', count(DISTINCT ticker) FROM trading_signals
    UNION ALL SELECT 'weekly_performance', 'view', count(*) FROM rsi_weekly"""

BARS_AFTER_DAILY_INGEST = f"""
    SELECT {_BAR_COLUMNS}, source IS NOT NULL AS written
    FROM ({merged_bars_sql(latest_quotes_sql(f"{FEED_QUOTES} WHERE {IN_WATCHLIST} AND {_LAST_WEEK}"))})"""

BARS_AFTER_BACKFILL = f"""
    SELECT {_BAR_COLUMNS}, source IS NOT NULL AS written
    FROM ({merged_bars_sql(latest_quotes_sql(f"{FEED_QUOTES} WHERE {IN_WATCHLIST} AND {_SINCE_2020}"))})"""

_FEED_OR_CSV = f"""
    {FEED_QUOTES} WHERE {IN_WATCHLIST} AND {_LAST_WEEK}
    UNION ALL
    SELECT 'csv', file_id, line_no, {_BAR_COLUMNS}
    FROM ({CSV_LINES}) ANTI JOIN (SELECT ticker FROM quote_feed WHERE {_LAST_WEEK}) USING (ticker)
    WHERE {IN_WATCHLIST} AND {_LAST_WEEK}"""

BARS_AFTER_FALLBACK_INGEST = f"""
    SELECT {_BAR_COLUMNS}, coalesce(source, 'stored') AS source FROM ({merged_bars_sql(latest_quotes_sql(_FEED_OR_CSV))})"""

BARS_AFTER_FEED_MERGE = f"""
    SELECT bars.ticker, bars.date, bars.open, bars.high, bars.low, bars.close, bars.volume,
           CASE WHEN source IS NULL THEN bars.created_at ELSE TIMESTAMP '2022-01-11' END AS created_at,
           CASE WHEN source IS NULL THEN 'kept' WHEN earlier.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM ({merged_bars_sql(latest_quotes_sql(FEED_QUOTES))}) bars LEFT JOIN market_data earlier USING (ticker, date)"""

INGEST_OUTCOMES = f"""
    WITH runs AS (
        SELECT day,
               EXISTS (SELECT 1 FROM quote_feed WHERE {IN_WATCHLIST} AND date >= day - 7 AND date < day) AS has_quotes,
               (SELECT count(*) FROM ({valid_quotes_sql(FEED_QUOTES)})
                WHERE {IN_WATCHLIST} AND date >= day - 7 AND date < day) AS valid_quotes
        FROM (VALUES (DATE '2022-01-05'), (DATE '2022-01-06'), (DATE '2022-02-01')) days(day))
    SELECT 'fetch_market_data' AS job_name, CAST(day AS TIMESTAMP) AS run_date,
           CASE WHEN has_quotes THEN 'SUCCESS' ELSE 'FAILED' END AS status,
           CASE WHEN has_quotes THEN CAST(valid_quotes AS INTEGER) END AS records_processed
    FROM runs"""

JSON_BATCHES = """
    SELECT batch_id, json_extract(document, '$[*]') AS records,
           coalesce(json_type(document) = 'ARRAY', false)
               AND list_filter(records, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT') = [] AS readable
    FROM (SELECT DISTINCT batch_id, CASE WHEN json_valid(payload) THEN payload END AS document FROM record_batches)"""

JSON_RECORDS = rf"""
    WITH records AS (
        SELECT batch_id, CAST(generate_subscripts(records, 1) AS INTEGER) AS position, unnest(records) AS record
        FROM ({JSON_BATCHES}) WHERE readable)
    SELECT batch_id, position, record ->> 'ticker' AS ticker,
           TRY_CAST(regexp_extract(record ->> 'date', '^\d\d\d\d-\d\d-\d\d') AS DATE) AS date,
           TRY_CAST(record ->> 'open' AS DOUBLE) AS open, TRY_CAST(record ->> 'high' AS DOUBLE) AS high,
           TRY_CAST(record ->> 'low' AS DOUBLE) AS low, TRY_CAST(record ->> 'close' AS DOUBLE) AS close,
           TRY_CAST(trunc(TRY_CAST(record ->> 'volume' AS DECIMAL(38,18))) AS BIGINT) AS volume
    FROM records"""

BARS_AFTER_JSON_LOAD = f"""
    SELECT {_BAR_COLUMNS}, batch_id FROM ({merged_bars_sql(latest_quotes_sql(JSON_RECORDS, "batch_id DESC, position DESC"))})"""

QUOTE_REJECT_REASON = f"""
    CASE WHEN ticker IS NULL OR length(ticker) > 10 THEN 'ticker' WHEN date IS NULL THEN 'date'
         WHEN NOT ({HAS_PRICES}) THEN 'price' WHEN volume IS NULL THEN 'volume' END"""

CONFORMED_QUOTES = f"""
    SELECT *, {QUOTE_REJECT_REASON} AS reject_reason
    FROM (SELECT quote_id, ticker, date, {STORED_OHLCV} FROM quote_feed)"""

CSV_QUOTES = CSV_LINES

EXPORTED_BARS = f"SELECT {_BAR_COLUMNS} FROM market_data"

YEARLY_TOTALS = """
    SELECT CAST(year(date) AS INTEGER) AS bar_year, count(*) AS bars, count(DISTINCT ticker) AS tickers,
           min(date) AS first_date, max(date) AS last_date, CAST(sum(close) AS DECIMAL(20,2)) AS close_sum,
           CAST(sum(volume) AS DECIMAL(38,0)) AS volume_sum
    FROM market_data GROUP BY ALL"""

DOWNLOAD_REQUESTS = """
    WITH requests AS (
        SELECT *, CASE WHEN backfill THEN DATE '2020-01-01' ELSE DATE '2021-12-30' END AS first_day,
               DATE '2022-01-06' AS run_day
        FROM (SELECT DISTINCT ticker, ticker NOT IN (SELECT ticker FROM market_data) AS backfill FROM watchlist))
    SELECT ticker, backfill, CAST(first_day AS VARCHAR) AS start_date, CAST(run_day AS VARCHAR) AS end_date,
           CAST(epoch(first_day) AS BIGINT) AS start_epoch, CAST(epoch(run_day) AS BIGINT) AS end_epoch
    FROM requests"""

SOURCE_COVERAGE = f"""
    WITH counts AS (
        SELECT ticker,
               (SELECT count(*) FROM quote_feed q WHERE q.ticker = w.ticker AND {_LAST_WEEK}) AS feed_rows,
               (SELECT count(*) FROM ({CSV_LINES}) c WHERE c.ticker = w.ticker AND {_LAST_WEEK}) AS csv_rows
        FROM (SELECT DISTINCT ticker FROM watchlist) w)
    SELECT *, CASE WHEN feed_rows > 0 THEN 'feed' WHEN csv_rows > 0 THEN 'csv' ELSE 'none' END AS source FROM counts"""
