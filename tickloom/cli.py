"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickloom import tables
from tickloom.errors import JobError
from tickloom.functions.dates import LOOKBACK_DAYS, utc_now
from tickloom.functions.rsi import DEFAULT_RULE, RsiRule
from tickloom.jobs.corrections import apply_corrections, keeping_rsi_complete
from tickloom.jobs.full_run import STAGES, run_all
from tickloom.jobs.ingest import ingest_quotes, load_record_batches
from tickloom.jobs.promotion import retrain
from tickloom.jobs.runlog import RETRY_PAUSE
from tickloom.jobs.schedule import run_schedule
from tickloom.jobs.scoring import score_weeks
from tickloom.jobs.setup import create_store, count_rows_by_object
from tickloom.jobs.training import train_model, tune_forest
from tickloom.jobs.weekly import catch_up, run_weekly, run_weekly_on_database
from tickloom.ml.evaluation import confusion_table
from tickloom.ml.forest import DEFAULT_FOREST, ForestSettings
from tickloom.ml.registry import DEFAULT_MODEL_NAME, promote
from tickloom.ml.tracking import run_summaries
from tickloom.operators.filters import Tickers
from tickloom.plans import indicators, ingest, learning, models, reports, weekly
from tickloom.reports.operations import job_health
from tickloom.session import build_session
from tickloom.sources.datasets import read_table
from tickloom.sources.jdbc import Database
from tickloom.sources.json_records import export_bars, read_json_folder
from tickloom.sources.quote_files import read_landed_quotes
from tickloom.sources.quotes import feed_to_quotes
from tickloom.sources.vendor_csv import read_csv_folder
from tickloom.store import Store
from tickloom.store.table import GRAINS
from tickloom.streaming.candles import start_closed_candles, start_closed_rsi
from tickloom.streaming.quotes import (
    start_corrected_rsi,
    start_provisional_rsi,
    start_quote_ingest,
)
from tickloom.streaming.runtime import read_arrivals
from tickloom.streaming.scoring import start_scoring
from tickloom.streaming.signals import start_current_signals, start_signal_alerts

log = logging.getLogger("tickloom")

Argument = tuple[tuple[str, ...], dict]
Command = Callable[[SparkSession, Namespace], object]

COMMANDS: dict[str, tuple[Command, tuple[Argument, ...]]] = {}

TABLES = {spec.name: spec for spec in tables.STORED_TABLES}

# Maps each stream name to its input table spec and start function.
STREAMS = {
    "ingest": (tables.QUOTE_FEED, start_quote_ingest),
    "corrected-rsi": (tables.QUOTE_FEED, start_corrected_rsi),
    "provisional-rsi": (tables.QUOTE_FEED, start_provisional_rsi),
    "candles": (tables.MARKET_DATA, start_closed_candles),
    "rsi": (tables.MARKET_DATA, start_closed_rsi),
    "alerts": (tables.RSI_WEEKLY, start_signal_alerts),
    "scoring": (tables.RSI_WEEKLY, start_scoring),
    "current-signals": (tables.TRADING_SIGNALS, start_current_signals),
}

PLANS = {
    name: plan
    for module in (indicators, ingest, learning, models, reports, weekly)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its result. On missing input or invalid settings, log the error and return 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.run(
            spark or build_session(settings=dict(options.conf)), options
        )
    except (JobError, AnalysisException, ValueError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.show, truncate=False)
    elif result:
        print(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Daily quotes in, RSI signals and predictions out."
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for flags, kwargs in arguments:
            subparser.add_argument(*flags, **kwargs)
    subparsers.choices["plan"].epilog = "\n".join(
        f"{name:<32}{PLANS[name].__doc__.splitlines()[0]}" for name in PLANS
    )
    return parser


def _register_command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _argument(*flags: str, **kwargs) -> Argument:
    return flags, kwargs


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _days_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_STORE_ARG = _argument("store", help="root folder of the store")
_RUN_DATE_ARG = _argument(
    "--run-date",
    type=date.fromisoformat,
    default=utc_now().date(),
    help="default: today in UTC",
)
_QUOTES_ARG = _argument(
    "--quotes", required=True, help="landing folder of the feed's Parquet files"
)
_MODEL_ARG = _argument(
    "--model", default=DEFAULT_MODEL_NAME, help="name in the model registry"
)
_OUTPUT_ARGS = (
    _argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    ),
    _argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    ),
)
_TICKER_ARGS = (
    _argument("--tickers", nargs="+", help="default: the watchlist, or else all"),
    _argument("--watchlist", help="Parquet table with a ticker column"),
)
_RULE_ARGS = (
    _argument("--period", type=int, default=DEFAULT_RULE.period),
    _argument("--buy-below", type=float, default=DEFAULT_RULE.buy_below),
    _argument("--sell-above", type=float, default=DEFAULT_RULE.sell_above),
)
_LOOKBACK_ARG = _argument(
    "--lookback", type=_days_or_all, default=LOOKBACK_DAYS, metavar="DAYS|all"
)
_RETRY_PAUSE_ARG = _argument(
    "--retry-pause",
    type=_seconds,
    default=RETRY_PAUSE,
    metavar="SECONDS",
    help="default: 5 minutes",
)
_PARTITIONS_ARG = _argument(
    "--partitions",
    type=int,
    default=DEFAULT_FOREST.partitions,
    help="the least to fit in",
)
_FOREST_ARGS = (
    _argument("--trees", type=int, default=DEFAULT_FOREST.trees),
    _argument("--max-depth", type=int, default=DEFAULT_FOREST.max_depth),
    _argument("--min-leaf", type=int, default=DEFAULT_FOREST.min_leaf),
    _PARTITIONS_ARG,
)


@_register_command(
    "setup",
    _STORE_ARG,
    _argument("--from-dataset", help="dataset folder whose core tables to take over"),
    *_OUTPUT_ARGS,
)
def _setup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create any core tables missing from the store."""
    store = Store(spark, options.store)
    source = options.from_dataset
    create_store(
        store,
        (
            {spec: read_table(spark, source, spec) for spec in tables.CORE_TABLES}
            if source
            else None
        ),
    )
    return count_rows_by_object(store)


@_register_command(
    "ingest",
    _STORE_ARG,
    _QUOTES_ARG,
    _RUN_DATE_ARG,
    *_TICKER_ARGS,
    _argument(
        "--backfill",
        action="store_true",
        help="load all history since 2020, not only the last week",
    ),
    _argument(
        "--fallback-csv",
        help="folder of TICKER.csv files for tickers on which the feed is silent",
    ),
    _RETRY_PAUSE_ARG,
)
def _ingest(spark: SparkSession, options: Namespace) -> object:
    """Merge the last week's quotes into the daily table."""
    store = Store(spark, options.store)
    downloads = (
        read_csv_folder(spark, options.fallback_csv) if options.fallback_csv else None
    )
    settings = {
        "downloads": downloads,
        "backfill": options.backfill,
        "pause": options.retry_pause,
    }
    return ingest_quotes(
        store,
        options.quotes,
        _resolve_tickers(spark, options),
        options.run_date,
        **settings,
    )


@_register_command(
    "schedule",
    _STORE_ARG,
    _QUOTES_ARG,
    _argument(
        "--first", type=date.fromisoformat, required=True, help="the first day to run"
    ),
    _RUN_DATE_ARG,
    *_TICKER_ARGS,
    _RETRY_PAUSE_ARG,
)
def _schedule(spark: SparkSession, options: Namespace) -> str:
    """Run the weekday and Sunday jobs for each day through the run date, continuing after failures."""
    store = Store(spark, options.store)
    tickers = _resolve_tickers(spark, options)
    outcomes = run_schedule(
        store,
        options.quotes,
        tickers,
        options.first,
        options.run_date,
        options.retry_pause,
    )
    report = "\n".join(
        f"{run_date} {outcome!r}" for run_date, outcome in outcomes.items()
    )
    if any(isinstance(outcome, Exception) for outcome in outcomes.values()):
        raise JobError(f"some runs failed:\n{report}")
    return report


@_register_command(
    "load-json",
    _STORE_ARG,
    _argument(
        "--batches", required=True, help="folder of .json files with one array each"
    ),
)
def _load_json(spark: SparkSession, options: Namespace) -> object:
    """Merge JSON record batches into the daily table."""
    return load_record_batches(
        Store(spark, options.store), read_json_folder(spark, options.batches)
    )


@_register_command(
    "weekly",
    _STORE_ARG,
    _RUN_DATE_ARG,
    _LOOKBACK_ARG,
    *_RULE_ARGS,
    _argument(
        "--missed",
        type=int,
        default=0,
        metavar="WEEKS",
        help="also catch up on this many earlier runs",
    ),
    _RETRY_PAUSE_ARG,
)
def _weekly(spark: SparkSession, options: Namespace) -> object:
    """Compute weekly candles, RSI and signals."""
    store = Store(spark, options.store)
    settings = _build_weekly_settings(options)
    if options.missed <= 0:
        return run_weekly(store, options.run_date, **settings)
    return catch_up(
        store,
        [
            options.run_date - timedelta(weeks=offset)
            for offset in range(options.missed + 1)
        ],
        **settings,
    )


@_register_command(
    "weekly-db",
    _STORE_ARG,
    _argument(
        "--url",
        required=True,
        help="JDBC URL of the database with the daily and weekly tables",
    ),
    _argument("--connections", type=int, default=Database.connections),
    _RUN_DATE_ARG,
    _LOOKBACK_ARG,
    *_RULE_ARGS,
    _RETRY_PAUSE_ARG,
)
def _weekly_db(spark: SparkSession, options: Namespace) -> object:
    """Update the weekly table of a relational database from its daily table."""
    store = Store(spark, options.store)
    database = Database(spark, options.url, connections=options.connections)
    return run_weekly_on_database(
        store, database, options.run_date, **_build_weekly_settings(options)
    )


@_register_command("correct", _STORE_ARG, _QUOTES_ARG, *_RULE_ARGS)
def _correct(spark: SparkSession, options: Namespace) -> object:
    """Merge late-arriving and corrected quotes for any date, and refresh the affected full-history RSI."""
    store = Store(spark, options.store)
    landed_quotes = read_landed_quotes(spark, options.quotes)
    store.quarantine((tables.QUOTE_FEED.name, landed_quotes.skipped))
    with keeping_rsi_complete(store, _build_rsi_rule(options)):
        return apply_corrections(
            store, feed_to_quotes(landed_quotes.feed), _build_rsi_rule(options)
        )


@_register_command(
    "train",
    _STORE_ARG,
    _MODEL_ARG,
    *_FOREST_ARGS,
    _argument(
        "--feature",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=SQL",
        help="a custom feature",
    ),
    _argument(
        "--skip-validation",
        action="store_true",
        help="leave out the five cross-validation fits",
    ),
    *_OUTPUT_ARGS,
)
def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and register the classifier, and show its metrics and confusion matrix."""
    store = Store(spark, options.store)
    result = train_model(
        store,
        store[tables.RSI_WEEKLY].read(),
        name=options.model,
        settings=_build_forest_settings(options),
        custom=dict(options.feature),
        validate=not options.skip_validation,
    )
    metric_lines = (f"{name:<28}{value}" for name, value in result.run.metrics.items())
    print(
        f"registered {options.model} version {result.version}", *metric_lines, sep="\n"
    )
    confusion_df = store[tables.RUN_CONFUSION].read()
    return confusion_table(
        confusion_df.filter(confusion_df.run_id == result.run.run_id), by=[]
    )


@_register_command(
    "tune",
    _STORE_ARG,
    _MODEL_ARG,
    _argument("--trees", type=int, nargs="+", default=[DEFAULT_FOREST.trees]),
    _argument("--max-depth", type=int, nargs="+", default=[5, 10]),
    _argument("--min-leaf", type=int, nargs="+", default=[5, 20]),
    _PARTITIONS_ARG,
)
def _tune(spark: SparkSession, options: Namespace) -> str:
    """Grid-search random forest hyperparameters with cross-validation, and register the best model."""
    store = Store(spark, options.store)
    param_combinations = product(options.trees, options.max_depth, options.min_leaf)
    grid = [
        ForestSettings(*params, partitions=options.partitions)
        for params in param_combinations
    ]
    runs = tune_forest(store, store[tables.RSI_WEEKLY].read(), grid, options.model)
    return "\n".join(f"{settings} {run.metrics}" for settings, run in runs.items())


@_register_command("retrain", _STORE_ARG, _RUN_DATE_ARG, _MODEL_ARG, *_FOREST_ARGS)
def _retrain(spark: SparkSession, options: Namespace) -> object:
    """Train a challenger model, and promote it if it outperforms the Production model."""
    store = Store(spark, options.store)
    weekly_df = store[tables.RSI_WEEKLY].read()
    return retrain(
        store,
        weekly_df,
        options.run_date,
        name=options.model,
        settings=_build_forest_settings(options),
    )


@_register_command("promote", _STORE_ARG, _argument("version", type=int), _MODEL_ARG)
def _promote(spark: SparkSession, options: Namespace) -> None:
    """Promote a model version to Production."""
    promote(Store(spark, options.store), options.model, options.version)


@_register_command(
    "score",
    _STORE_ARG,
    _MODEL_ARG,
    _argument("--version", type=int, help="default: Production, else the highest"),
    _argument(
        "--weeks",
        type=int,
        default=1,
        help="how many of each ticker's newest weeks to score",
    ),
    *_TICKER_ARGS,
    *_OUTPUT_ARGS,
)
def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score the latest weeks and log the predictions."""
    store = Store(spark, options.store)
    weekly_df = store[tables.RSI_WEEKLY].read()
    tickers = _resolve_tickers(spark, options)
    return score_weeks(
        store,
        weekly_df,
        name=options.model,
        version=options.version,
        tickers=tickers,
        weeks=options.weeks,
    )


@_register_command(
    "run-all",
    _STORE_ARG,
    _QUOTES_ARG,
    _RUN_DATE_ARG,
    _argument("--stages", nargs="+", choices=STAGES, default=STAGES),
    *_TICKER_ARGS,
    _LOOKBACK_ARG,
    _MODEL_ARG,
    *_FOREST_ARGS,
    *_OUTPUT_ARGS,
)
def _run_all(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Backfill, compute weekly RSI, train and score."""
    store = Store(spark, options.store)
    return run_all(
        store,
        options.quotes,
        _resolve_tickers(spark, options),
        options.run_date,
        stages=options.stages,
        lookback_days=options.lookback,
        name=options.model,
        settings=_build_forest_settings(options),
    )


@_register_command(
    "stream",
    _STORE_ARG,
    _argument("name", choices=STREAMS),
    _argument("--inbox", required=True, help="folder in which Parquet files arrive"),
    _argument(
        "--interval",
        help="such as '5 minutes'; without it the stream stops once it has caught up",
    ),
    _argument("--files-per-batch", type=int),
)
def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming query."""
    spec, start_query = STREAMS[options.name]
    stream_df = read_arrivals(spark, options.inbox, spec, options.files_per_batch)
    start_query(
        Store(spark, options.store), stream_df, interval=options.interval
    ).awaitTermination()


@_register_command("sql", _STORE_ARG, _argument("statement"), *_OUTPUT_ARGS)
def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query the store's tables and views by name."""
    Store(spark, options.store).publish(*tables.STORED_TABLES)
    return spark.sql(options.statement)


@_register_command("export", _STORE_ARG, _argument("folder"))
def _export(spark: SparkSession, options: Namespace) -> str:
    """Export the daily table as JSON Lines, and print the output path."""
    return export_bars(
        Store(spark, options.store)[tables.MARKET_DATA].read(), options.folder
    )


@_register_command("health", _STORE_ARG, *_OUTPUT_ARGS)
def _health(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show each job's attempts, failures, record counts and dates that need a rerun."""
    return job_health(
        Store(spark, options.store)[tables.JOB_RUNS].read(provenance=True)
    )


@_register_command("runs", _STORE_ARG, *_OUTPUT_ARGS)
def _runs(spark: SparkSession, options: Namespace) -> DataFrame:
    """List training runs, including failed runs, newest first."""
    store = Store(spark, options.store)
    summaries = run_summaries(
        store[tables.TRAINING_RUNS].read(), store[tables.MODEL_VERSIONS].read()
    )
    return summaries.orderBy("start_time", ascending=False)


@_register_command(
    "compact",
    _STORE_ARG,
    _argument("table", choices=TABLES, metavar="table"),
    _argument("--grain", choices=GRAINS, help="the span of a partition from now on"),
    _argument("--buckets", type=int, help="the number of ticker buckets from now on"),
)
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's files, optionally changing its partitioning."""
    Store(spark, options.store)[TABLES[options.table]].compact(
        options.grain, options.buckets
    )


@_register_command("superseded", _STORE_ARG)
def _superseded(spark: SparkSession, options: Namespace) -> str:
    """List the directories superseded by later writes, for a retention job to delete."""
    store = Store(spark, options.store)
    return "\n".join(
        path
        for spec in tables.STORED_TABLES
        for path in store[spec].folder.superseded()
    )


@_register_command(
    "plan",
    _argument("name", choices=sorted(PLANS), metavar="name"),
    _argument("dataset"),
    *_OUTPUT_ARGS,
)
def _plan(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined plan on a directory of Parquet tables without modifying them."""
    return PLANS[options.name](spark, options.dataset)


def _build_weekly_settings(options: Namespace) -> dict[str, object]:
    return {
        "lookback_days": options.lookback,
        "rule": _build_rsi_rule(options),
        "pause": options.retry_pause,
    }


def _resolve_tickers(spark: SparkSession, options: Namespace) -> Tickers:
    if options.tickers or not options.watchlist:
        return options.tickers
    return spark.read.schema(tables.WATCHLIST.schema).parquet(options.watchlist)


def _build_rsi_rule(options: Namespace) -> RsiRule:
    return RsiRule(options.period, options.buy_below, options.sell_above)


def _build_forest_settings(options: Namespace) -> ForestSettings:
    return ForestSettings(
        options.trees,
        options.max_depth,
        options.min_leaf,
        partitions=options.partitions,
    )
