"""DuckDB fragments shared by the `_sql` modules. These are direct reference implementations, not meant to scale."""

CLASSES = "('BUY', 'NEUTRAL', 'SELL')"


def to_decimal_sql(value: str, data_type: str = "DECIMAL(10,2)") -> str:
    """Build SQL that casts a double to a decimal via its shortest string form, giving null if it does not fit."""
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS {data_type})"


def signal_sql(rsi: str, buy_below: object = 37, sell_above: object = 77) -> str:
    """Build SQL that classifies an RSI value as BUY, SELL or NEUTRAL using the given thresholds."""
    return f"CASE WHEN {rsi} < {buy_below} THEN 'BUY' WHEN {rsi} > {sell_above} THEN 'SELL' ELSE 'NEUTRAL' END"


def json_number_sql(json_expr: str, key_expr: str) -> str:
    """Build SQL that extracts the number at `key_expr` (a SQL expression) from a JSON object, or null if none."""
    return f"""(
        SELECT max(CAST(entry.value AS DOUBLE)) FROM {json_entries_sql(json_expr)} entry
        WHERE entry.key = {key_expr} AND entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'))"""


def max_json_number_sql(json_expr: str) -> str:
    """Build SQL that returns the largest numeric value in a JSON object, or null if there is none."""
    return json_number_sql(json_expr, "entry.key")


def json_entries_sql(json_expr: str) -> str:
    """Build SQL that expands a JSON object into one row per entry. Any other input yields no rows."""
    return f"json_each(CASE WHEN json_valid({json_expr}) THEN CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END END)"


STORED_OHLCV = f"""
    {to_decimal_sql("open")} AS open, {to_decimal_sql("high")} AS high, {to_decimal_sql("low")} AS low,
    {to_decimal_sql("close")} AS close, TRY_CAST(trunc(volume) AS BIGINT) AS volume"""

HAS_PRICES = (
    "open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"
)

FEED_QUOTES = """
    SELECT 'feed' AS source, quote_id AS source_id, 1 AS position, ticker, date, open, high, low, close, volume
    FROM quote_feed"""

IN_WATCHLIST = "ticker IN (SELECT ticker FROM watchlist)"


def valid_quotes_sql(quotes_query: str) -> str:
    """Build SQL that casts quotes to the daily table's types and keeps those that satisfy its constraints."""
    return f"""
        SELECT * FROM (SELECT * REPLACE ({STORED_OHLCV}) FROM ({quotes_query}))
        WHERE length(ticker) <= 10 AND date IS NOT NULL AND {HAS_PRICES} AND volume IS NOT NULL"""


def latest_quotes_sql(
    quotes_query: str, order_by: str = "source_id DESC, position DESC"
) -> str:
    """Build SQL that deduplicates quotes, keeping the latest valid one per ticker and date."""
    return f"""
        SELECT * FROM ({valid_quotes_sql(quotes_query)})
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {order_by}) = 1"""


def merged_bars_sql(source_query: str) -> str:
    """Build SQL for the daily table after upserting `source_query`. Columns missing from one side are null-filled."""
    return f"""
        WITH winners AS ({source_query})
        SELECT * FROM winners
        UNION ALL BY NAME
        SELECT * FROM market_data ANTI JOIN winners USING (ticker, date)"""


def week_ending_sql(date_expr: str) -> str:
    """Build SQL that returns the week-ending Sunday for a date."""
    return f"({date_expr} + CAST(7 - isodow({date_expr}) AS INTEGER))"


def weekly_candles_sql(
    bars_query: str = "SELECT * FROM market_data", keys: str = "ticker"
) -> str:
    """Build SQL that aggregates daily bars into weekly candles."""
    return f"""
        SELECT {keys}, {week_ending_sql("date")} AS week_start, {week_ending_sql("date")} AS week_end,
               arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
               TRY_CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS INTEGER) AS bars
        FROM ({bars_query}) GROUP BY ALL"""


RSI_OF_AVERAGES = (
    "100 - 100 / (1 + avg_gain / CASE WHEN avg_loss = 0 THEN 1e-10 ELSE avg_loss END)"
)


def rsi_sql(
    series_query: str,
    time: str = "week_start",
    keys: str = "ticker",
    period: str = "14",
    price: str = "close",
) -> str:
    """Build SQL that adds the average gain and loss, RSI and signal to `series_query` using a recursive CTE."""
    return f"""
        WITH RECURSIVE
        numbered AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY {keys}) AS series_no, row_number() OVER series AS row_no,
                   CAST({price} AS DOUBLE) - CAST(lag({price}) OVER series AS DOUBLE) AS change
            FROM ({series_query}) WINDOW series AS (PARTITION BY {keys} ORDER BY {time})),
        averages(series_no, row_no, avg_gain, avg_loss) AS (
            SELECT series_no, row_no, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM numbered WHERE row_no = 1
            UNION ALL
            SELECT n.series_no, n.row_no,
                   (({period} - 1) * avg_gain + greatest(change, 0)) / {period},
                   (({period} - 1) * avg_loss + greatest(-change, 0)) / {period}
            FROM averages a JOIN numbered n ON n.series_no = a.series_no AND n.row_no = a.row_no + 1)
        SELECT * EXCLUDE (series_no, row_no, change), {RSI_OF_AVERAGES} AS rsi, {signal_sql("rsi")} AS signal
        FROM numbered JOIN averages USING (series_no, row_no)"""


def _csv_number_sql(column_name: str) -> str:
    field_expr = f"fields[list_position(header, '{column_name}')]"
    return f"""CASE WHEN regexp_full_match({field_expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST({field_expr} AS DOUBLE)) THEN TRY_CAST({field_expr} AS DOUBLE) END"""


CSV_LINES = rf"""
    WITH files AS (
        SELECT file_id, ticker,
               list_filter(regexp_split_to_array(body, '\r?\n|\r$'), lambda line: regexp_matches(line, '\S')) AS lines
        FROM (SELECT DISTINCT * FROM vendor_files) WHERE http_status = 200),
    lines AS (
        SELECT file_id, ticker, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS fields,
               CAST(generate_subscripts(lines[2:], 1) AS INTEGER) AS line_no
        FROM files)
    SELECT file_id, line_no, ticker,
           TRY_CAST(regexp_extract(fields[list_position(header, 'Date')], '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS date,
           {_csv_number_sql("Open")} AS open, {_csv_number_sql("High")} AS high, {_csv_number_sql("Low")} AS low,
           {_csv_number_sql("Close")} AS close, {_csv_number_sql("Volume")} AS volume
    FROM lines WHERE list_has_all(header, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume'])"""

SCORABLE_WEEKS = """
    SELECT *, CAST(rsi AS DOUBLE) / 100 AS rsi_normalized,
           volume / nullif(avg(volume) OVER four, 0) AS volume_ratio,
           coalesce(close / nullif(avg(close) OVER ten, 0), 1) AS price_vs_ma10,
           coalesce(stddev_samp(close) OVER four / nullif(avg(close) OVER four, 0), 0.02) AS volatility,
           CAST(rsi - lag(rsi) OVER series AS DOUBLE) AS rsi_momentum,
           avg(close) OVER twenty AS band_middle,
           CASE WHEN min(close) OVER twenty < max(close) OVER twenty
                THEN stddev_samp(close) OVER twenty END AS band_unit
    FROM rsi_weekly WHERE rsi IS NOT NULL
    WINDOW series AS (PARTITION BY ticker ORDER BY week_start),
           four AS (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
           ten AS (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           twenty AS (series ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY volume_ratio IS NOT NULL"""

EXAMPLES = f"SELECT * FROM ({SCORABLE_WEEKS}) WHERE signal IN {CLASSES}"

FEATURE_LIST = "rsi_normalized, volume_ratio, price_vs_ma10, volatility, rsi_momentum"

LABEL_CODE = (
    "CASE signal WHEN 'BUY' THEN 0 WHEN 'NEUTRAL' THEN 1 WHEN 'SELL' THEN 2 END"
)
