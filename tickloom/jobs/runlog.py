"""Job run logging: one row per attempt, with its actual status and duration."""

import logging
import time
import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import TypeVar

from tickloom.errors import JobError
from tickloom.session import create_local_df
from tickloom.store import Store
from tickloom.tables import JOB_RUNS, to_ddl

log = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"

RETRY_PAUSE = timedelta(minutes=5)

Result = TypeVar("Result")

_ENTRY_FIELDS = tuple(
    field for field in JOB_RUNS.fields if field.name not in ("id", "created_at")
)
_ENTRY_SCHEMA = to_ddl(_ENTRY_FIELDS + JOB_RUNS.provenance)
_INT_MAX = 2**31 - 1


def make_idempotency_tag(job_name: str) -> str:
    """Generate a unique tag for a job run's writes. All attempts share it, so retries do not append duplicates."""
    return f"{job_name}-{uuid.uuid4().hex}"


def run_logged(
    store: Store,
    job_name: str,
    run_date: date,
    run_attempt: Callable[[], Result],
    records: Callable[[Result], int],
    retries: int = 0,
    pause: timedelta = RETRY_PAUSE,
) -> Result:
    """Call `run_attempt`, log the outcome, and return its result or re-raise its exception.

    Failures are retried up to `retries` times, waiting `pause` between attempts. A `JobError` is not retried because it
    would recur. `records` extracts the row count from the result. The count is logged as `exact_records`, and also as
    `records_processed` if it fits in that 32-bit column.
    """
    run_timestamp = datetime.combine(run_date, datetime.min.time())

    def log_attempt(
        start_time: float,
        status: str,
        count: int | None = None,
        error: str | None = None,
    ) -> None:
        int32_count = count if (count or 0) <= _INT_MAX else None
        entry = (
            job_name,
            run_timestamp,
            status,
            int32_count,
            error,
            round(time.monotonic() - start_time),
            count,
        )
        store[JOB_RUNS].append(create_local_df(store.spark, [entry], _ENTRY_SCHEMA))

    while True:
        start_time = time.monotonic()
        try:
            result = run_attempt()
        except Exception as error:
            log_attempt(start_time, FAILED, error=f"{type(error).__name__}: {error}")
            if isinstance(error, JobError) or retries <= 0:
                raise
            log.warning(
                "%s for %s failed and will be retried in %s: %s",
                job_name,
                run_date,
                pause,
                error,
            )
            time.sleep(pause.total_seconds())
            retries -= 1
        else:
            count = records(result)
            log.info("%s for %s processed %d rows", job_name, run_date, count)
            log_attempt(start_time, SUCCESS, count)
            return result
