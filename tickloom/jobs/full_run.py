"""End-to-end pipeline from raw quotes to predictions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tickloom.functions.dates import LOOKBACK_DAYS
from tickloom.jobs.ingest import ingest_quotes
from tickloom.jobs.scoring import score_weeks
from tickloom.jobs.training import train_model
from tickloom.jobs.weekly import run_weekly
from tickloom.ml.forest import DEFAULT_FOREST, ForestSettings
from tickloom.ml.registry import DEFAULT_MODEL_NAME
from tickloom.operators.filters import Tickers
from tickloom.store import Store
from tickloom.tables import RSI_WEEKLY

STAGES = ("ingest", "weekly", "train", "score")


def run_all(
    store: Store,
    feed: DataFrame | str,
    tickers: Tickers,
    run_date: date,
    *,
    stages: Collection[str] = STAGES,
    lookback_days: int | None = LOOKBACK_DAYS,
    name: str = DEFAULT_MODEL_NAME,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame | None:
    """Backfill, compute weekly RSI, train and score. Return the predictions if the scoring stage ran.

    A failed stage aborts the pipeline. Stages share data only through the store, so each can be rerun independently.
    """
    unknown_stages = set(stages) - set(STAGES)
    if unknown_stages:
        raise ValueError(f"unknown stages: {sorted(unknown_stages)}")
    if "ingest" in stages:
        ingest_quotes(store, feed, tickers, run_date, backfill=True)
    if "weekly" in stages:
        run_weekly(store, run_date, lookback_days=lookback_days)
    if "train" in stages:
        train_model(store, store[RSI_WEEKLY].read(), name=name, settings=settings)
    return (
        score_weeks(store, store[RSI_WEEKLY].read(), name=name)
        if "score" in stages
        else None
    )
