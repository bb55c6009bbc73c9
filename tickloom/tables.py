"""Schemas for all inputs and stored tables. Readers in this library never use schema inference."""

from dataclasses import dataclass

PRICE = "decimal(10,2)"
RSI = "decimal(5,2)"
TIMESTAMP = "timestamp_ntz"

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("ticker", "date", *OHLCV)
CANDLE_COLUMNS = ("ticker", "week_start", "week_end", *OHLCV)
WEEKLY_COLUMNS = (*CANDLE_COLUMNS, "rsi", "signal")
AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


@dataclass(frozen=True)
class Field:
    """A column definition with constraints that Parquet cannot enforce. `width` is the maximum length in code points."""

    name: str
    type: str
    required: bool = True
    width: int | None = None


def nullable_field(name: str, data_type: str, width: int | None = None) -> Field:
    """Create a nullable column definition."""
    return Field(name, data_type, required=False, width=width)


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        key: Primary key columns. A table without a key is append-only.
        time_column: The date column used for partitioning, if any.
        grain: Partition granularity for a new table: week, month, quarter or year.
        kept_on_update: Columns that keep their stored value when a merge updates the row.
        provenance: Additional lineage columns, returned to readers only on request.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    grain: str = "month"
    kept_on_update: tuple[str, ...] = ("id",)
    provenance: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return to_ddl(self.fields)


_ID = Field("id", "bigint")
_TICKER = Field("ticker", "string", width=10)
_CREATED_AT = nullable_field("created_at", TIMESTAMP)
_RAW_OHLCV_FIELDS = tuple(nullable_field(name, "double") for name in OHLCV)
_STORED_OHLCV_FIELDS = (
    *(Field(name, PRICE) for name in PRICE_COLUMNS),
    Field("volume", "bigint"),
)
_WEEK_KEY_FIELDS = (_TICKER, Field("week_start", "date"))
_CANDLE_FIELDS = (*_WEEK_KEY_FIELDS, Field("week_end", "date"), *_STORED_OHLCV_FIELDS)
_UNROUNDED_RSI_FIELDS = (
    *_WEEK_KEY_FIELDS,
    Field("close", PRICE),
    Field("rsi", "double"),
    Field("signal", "string"),
)

# Raw inputs. The first column of each gives the arrival order; rows with the same value are duplicates.

QUOTE_FEED = TableSpec(
    "quote_feed",
    (
        Field("quote_id", "bigint"),
        nullable_field("ticker", "string"),
        nullable_field("date", "date"),
        *_RAW_OHLCV_FIELDS,
        Field("fetched_at", TIMESTAMP),
    ),
)

VENDOR_FILES = TableSpec(
    "vendor_files",
    (
        Field("file_id", "bigint"),
        nullable_field("ticker", "string"),
        nullable_field("http_status", "int"),
        nullable_field("body", "string"),
        Field("fetched_at", TIMESTAMP),
    ),
)

RECORD_BATCHES = TableSpec(
    "record_batches",
    (
        Field("batch_id", "bigint"),
        nullable_field("payload", "string"),
        Field("created_at", TIMESTAMP),
    ),
)

WEEKLY_UPDATES = TableSpec(
    "weekly_updates",
    (
        Field("update_id", "bigint"),
        nullable_field("ticker", "string"),
        nullable_field("week_start", "date"),
        nullable_field("week_end", "date"),
        *_RAW_OHLCV_FIELDS,
        nullable_field("rsi", "double"),
        nullable_field("signal", "string"),
    ),
)

CORPORATE_ACTIONS = TableSpec(
    "corporate_actions",
    (
        Field("action_id", "bigint"),
        nullable_field("ticker", "string"),
        nullable_field("effective_date", "date"),
        nullable_field("split_ratio", "double"),
    ),
)

# Tickers configured for ingestion.

WATCHLIST = TableSpec(
    "watchlist", (Field("ticker", "string"), nullable_field("added_on", "date"))
)

# The five core tables.

MARKET_DATA = TableSpec(
    "market_data",
    (_ID, _TICKER, Field("date", "date"), *_STORED_OHLCV_FIELDS, _CREATED_AT),
    key=("ticker", "date"),
    time_column="date",
    provenance=(
        nullable_field("source", "string"),
        nullable_field("source_id", "bigint"),
        nullable_field("run_date", "date"),
    ),
)

RSI_WEEKLY = TableSpec(
    "rsi_weekly",
    (
        _ID,
        *_CANDLE_FIELDS,
        nullable_field("rsi", RSI),
        nullable_field("signal", "string", width=10),
        _CREATED_AT,
        nullable_field("updated_at", TIMESTAMP),
    ),
    key=("ticker", "week_start"),
    time_column="week_start",
    grain="quarter",
    kept_on_update=("id", "created_at"),
    provenance=(nullable_field("run_date", "date"),),
)

TRADING_SIGNALS = TableSpec(
    "trading_signals",
    (
        _ID,
        _TICKER,
        Field("signal_date", "date"),
        Field("signal", "string", width=10),
        Field("rsi", RSI),
        Field("price", PRICE),
        nullable_field("confidence", "decimal(5,4)"),
        nullable_field("model_version", "string", width=50),
        _CREATED_AT,
    ),
    provenance=(nullable_field("week_start", "date"),),
)

MODEL_PREDICTIONS = TableSpec(
    "model_predictions",
    (
        _ID,
        _TICKER,
        Field("prediction_date", TIMESTAMP),
        Field("features", "string"),
        Field("prediction", "string", width=10),
        Field("probabilities", "string"),
        Field("model_name", "string", width=100),
        Field("model_version", "string", width=50),
        _CREATED_AT,
    ),
    provenance=(nullable_field("actual_signal", "string"),),
)

JOB_RUNS = TableSpec(
    "job_runs",
    (
        _ID,
        Field("job_name", "string", width=100),
        Field("run_date", TIMESTAMP),
        Field("status", "string", width=20),
        nullable_field("records_processed", "int"),
        nullable_field("error_message", "string"),
        nullable_field("execution_time_seconds", "int"),
        _CREATED_AT,
    ),
    provenance=(nullable_field("exact_records", "bigint"),),
)

CORE_TABLES = (MARKET_DATA, RSI_WEEKLY, TRADING_SIGNALS, MODEL_PREDICTIONS, JOB_RUNS)

# All quotes that passed validation, not just the latest for each bar.

VALID_QUOTES = TableSpec(
    "valid_quotes",
    (
        Field("quote_id", "bigint"),
        _TICKER,
        Field("date", "date"),
        *_STORED_OHLCV_FIELDS,
    ),
)

# Rows, files or tickers rejected by a job, stored as JSON with the rejection reason.

QUARANTINE = TableSpec(
    "quarantine",
    (
        Field("origin", "string"),
        Field("reason", "string"),
        Field("record", "string"),
        _CREATED_AT,
    ),
)

# Model tracking.

TRAINING_RUNS = TableSpec(
    "training_runs",
    (
        Field("run_id", "string"),
        Field("experiment", "string"),
        nullable_field("run_name", "string"),
        Field("start_time", TIMESTAMP),
        Field("status", "string"),
        nullable_field("model_path", "string"),
        nullable_field("params", "array<struct<key:string,value:string>>"),
        nullable_field("metrics", "array<struct<key:string,value:double>>"),
    ),
    key=("run_id",),
)

MODEL_VERSIONS = TableSpec(
    "model_versions",
    (
        Field("name", "string"),
        Field("version", "int"),
        nullable_field("stage", "string"),
        nullable_field("run_id", "string"),
        nullable_field("model_path", "string"),
    ),
    key=("name", "version"),
    provenance=(nullable_field("registered_at", TIMESTAMP),),
)

_RUN_ENTRY_FIELDS = (
    Field("run_id", "string"),
    Field("experiment", "string"),
    Field("key", "string"),
)

RUN_PARAMS = TableSpec(
    "run_params",
    (
        *_RUN_ENTRY_FIELDS,
        nullable_field("value", "string"),
        Field("times_logged", "int"),
    ),
    key=("run_id", "key"),
)

RUN_METRICS = TableSpec(
    "run_metrics",
    (
        *_RUN_ENTRY_FIELDS,
        nullable_field("value", "double"),
        Field("times_logged", "int"),
    ),
    key=("run_id", "key"),
)

RUN_CONFUSION = TableSpec(
    "run_confusion",
    (
        Field("run_id", "string"),
        Field("actual", "string"),
        Field("predicted", "string"),
        Field("pairs", "bigint"),
    ),
)

# Tables updated by corrections and streaming queries. Their RSI uses the full history and is not rounded to two decimal places.

RSI_CURRENT = TableSpec(
    "rsi_current",
    _UNROUNDED_RSI_FIELDS,
    key=("ticker", "week_start"),
    time_column="week_start",
    grain="quarter",
    provenance=(
        nullable_field("avg_gain", "double"),
        nullable_field("avg_loss", "double"),
    ),
)

RSI_PROVISIONAL = TableSpec(
    "rsi_provisional",
    (Field("quote_id", "bigint"), *_UNROUNDED_RSI_FIELDS),
    key=("quote_id",),
    time_column="week_start",
    grain="week",
)

CURRENT_SIGNALS = TableSpec("current_signals", TRADING_SIGNALS.fields, key=("ticker",))

CLOSED_CANDLES = TableSpec("closed_candles", _CANDLE_FIELDS)

CLOSED_RSI = TableSpec("closed_rsi", _UNROUNDED_RSI_FIELDS)

SIGNAL_ALERTS = TableSpec(
    "signal_alerts",
    (
        *_WEEK_KEY_FIELDS,
        Field("signal", "string"),
        nullable_field("prev_signal", "string"),
        nullable_field("rsi", RSI),
        Field("close", PRICE),
    ),
)

# Streaming state: the most recent weeks per ticker, persisted between micro-batches.

RSI_STATE = TableSpec(
    "carried_rsi",
    (
        *_WEEK_KEY_FIELDS,
        Field("close", PRICE),
        Field("avg_gain", "double"),
        Field("avg_loss", "double"),
    ),
)

SIGNAL_STATE = TableSpec(
    "carried_signals", (*_WEEK_KEY_FIELDS, Field("signal", "string"))
)

WEEKLY_STATE = TableSpec(
    "carried_weeks",
    (*_CANDLE_FIELDS, Field("rsi", RSI), nullable_field("signal", "string")),
)

STORED_TABLES = (
    *CORE_TABLES,
    VALID_QUOTES,
    QUARANTINE,
    TRAINING_RUNS,
    MODEL_VERSIONS,
    RUN_PARAMS,
    RUN_METRICS,
    RUN_CONFUSION,
    RSI_CURRENT,
    RSI_PROVISIONAL,
    CURRENT_SIGNALS,
    CLOSED_CANDLES,
    CLOSED_RSI,
    SIGNAL_ALERTS,
    RSI_STATE,
    SIGNAL_STATE,
    WEEKLY_STATE,
)
