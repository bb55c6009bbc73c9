"""DuckDB reference queries for the indicator plans."""

from tickloom.plans.common_sql import (
    EXAMPLES,
    FEATURE_LIST,
    LABEL_CODE,
    SCORABLE_WEEKS,
    weekly_candles_sql,
    week_ending_sql,
    rsi_sql,
)

WEEKLY_CANDLES = weekly_candles_sql()

RAW_WEEKLY_CANDLES = f"""
    WITH bars AS (
        SELECT * FROM quote_feed WHERE ticker IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY quote_id DESC) = 1),
    weeks AS (
        SELECT ticker, {week_ending_sql("date")} AS week_start,
               arg_min(open, date) FILTER (isfinite(open)) AS open, max(high) FILTER (isfinite(high)) AS high,
               min(low) FILTER (isfinite(low)) AS low, arg_max(close, date) FILTER (isfinite(close)) AS close,
               coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume
        FROM bars GROUP BY ALL)
    SELECT * FROM weeks WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""

WEEKLY_RSI = f"SELECT * EXCLUDE (bars) FROM ({rsi_sql(weekly_candles_sql())})"

_ADJUSTED_CLOSES = f"""
    WITH splits AS (
        SELECT * FROM corporate_actions WHERE effective_date <= DATE '2022-01-06' AND split_ratio BETWEEN 0.001 AND 1000
        QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY action_id DESC) = 1),
    last_bars AS (
        SELECT ticker, date, {week_ending_sql("date")} AS week_start, close FROM market_data
        QUALIFY row_number() OVER (PARTITION BY ticker, week_start ORDER BY date DESC, id DESC) = 1)
    SELECT last_bars.ticker, week_start, close, coalesce(product(split_ratio), 1) AS split_factor,
           CAST(close AS DOUBLE) / split_factor AS adjusted_close
    FROM last_bars LEFT JOIN splits ON splits.ticker = last_bars.ticker AND effective_date > date
    GROUP BY last_bars.ticker, week_start, close"""

SPLIT_ADJUSTED_RSI = f"""
    SELECT * EXCLUDE (avg_gain, avg_loss) FROM ({rsi_sql(_ADJUSTED_CLOSES, price="adjusted_close")})"""

DAILY_RSI = f"""
    SELECT ticker, date, close, rsi, signal FROM ({rsi_sql("SELECT * FROM market_data", time="date")})"""

_CLOSES_BY_PERIOD = f"SELECT ticker, week_start, close, unnest([7, 14, 21]) AS period FROM ({weekly_candles_sql()})"

RSI_BY_PERIOD = f"""
    SELECT ticker, week_start, period, rsi, signal
    FROM ({rsi_sql(_CLOSES_BY_PERIOD, keys="ticker, period", period="period")})"""

_BARS_AS_OF_RUN_DATE = "SELECT * FROM market_data WHERE date <= DATE '2022-01-02'"

LOOKBACK_DRIFT = f"""
    SELECT ticker, week_start, whole.rsi AS rsi_full, recent.rsi AS rsi_lookback, whole.signal AS signal_full,
           recent.signal AS signal_lookback, whole.signal = recent.signal AS same_signal
    FROM ({rsi_sql(weekly_candles_sql(_BARS_AS_OF_RUN_DATE))}) whole
    JOIN ({rsi_sql(weekly_candles_sql(f"{_BARS_AS_OF_RUN_DATE} AND date >= DATE '2021-07-06'"))}) recent USING (ticker, week_start)
    QUALIFY week_start = max(week_start) OVER (PARTITION BY ticker)"""

WEEKLY_MACD = """
    WITH RECURSIVE
    numbered AS MATERIALIZED (
        SELECT ticker, week_start, CAST(close AS DOUBLE) AS close,
               row_number() OVER (PARTITION BY ticker ORDER BY week_start) AS row_no
        FROM rsi_weekly),
    lines(ticker, week_start, row_no, ema_fast, ema_slow, macd_signal) AS (
        SELECT ticker, week_start, row_no, close, close, CAST(0 AS DOUBLE) FROM numbered WHERE row_no = 1
        UNION ALL
        SELECT n.ticker, n.week_start, n.row_no,
               ema_fast + 2 / 13 * (close - ema_fast) AS fast, ema_slow + 2 / 27 * (close - ema_slow) AS slow,
               0.8 * macd_signal + 0.2 * (fast - slow)
        FROM lines JOIN numbered n ON n.ticker = lines.ticker AND n.row_no = lines.row_no + 1)
    SELECT ticker, week_start, ema_fast, ema_slow, ema_fast - ema_slow AS macd, macd_signal FROM lines"""

MAX_DRAWDOWNS = """
    SELECT ticker, count(*) AS bars, min(close) <= 0 AS failed,
           CASE WHEN NOT failed THEN max((peak - close) / peak) END AS max_drawdown
    FROM (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM market_data) GROUP BY ticker"""

TRAINING_FEATURES = (
    f"SELECT ticker, week_start, {FEATURE_LIST}, signal FROM ({SCORABLE_WEEKS})"
)

LATEST_FEATURES = f"""
    SELECT ticker, week_start, close, rsi, {FEATURE_LIST}, signal AS actual_signal FROM ({SCORABLE_WEEKS})
    QUALIFY week_start = max(week_start) OVER (PARTITION BY ticker)"""

FEATURE_MATRIX = f"""
    SELECT ticker, week_start, coalesce((high - low) / nullif(close, 0), 0) AS range_ratio,
           coalesce((close - band_middle) / (2 * band_unit), 0) AS band_position,
           [{FEATURE_LIST}, range_ratio, band_position] AS features, {LABEL_CODE} AS label
    FROM ({EXAMPLES})"""
