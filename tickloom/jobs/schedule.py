"""Replay the weekday and Sunday job schedule over a date range."""

import logging
from datetime import date, timedelta

from tickloom.jobs.ingest import ingest_quotes
from tickloom.jobs.runlog import RETRY_PAUSE
from tickloom.jobs.weekly import WeeklyResult, run_weekly
from tickloom.operators.filters import Tickers
from tickloom.store import LoadResult, Store

log = logging.getLogger(__name__)

_SATURDAY, _SUNDAY = 5, 6


def run_schedule(
    store: Store,
    landing_dir: str,
    tickers: Tickers,
    start_date: date,
    end_date: date,
    pause: timedelta = RETRY_PAUSE,
) -> dict[date, LoadResult | WeeklyResult | Exception]:
    """Run the ingest on weekdays and the weekly job on Sundays, from `start_date` to `end_date` inclusive.

    Each ingest uses only the quotes in `landing_dir` fetched on or before its run date. If a run fails after all
    retries, its exception is returned in place of its result. Later runs still proceed, since their ranges overlap it.
    """
    outcomes = {}
    for run_date in (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ):
        try:
            if run_date.weekday() < _SATURDAY:
                outcomes[run_date] = ingest_quotes(
                    store,
                    landing_dir,
                    tickers,
                    run_date,
                    as_fetched_then=True,
                    pause=pause,
                )
            elif run_date.weekday() == _SUNDAY:
                outcomes[run_date] = run_weekly(store, run_date, pause=pause)
        except Exception as error:
            log.error("the run for %s failed: %s", run_date, error)
            outcomes[run_date] = error
    return outcomes
