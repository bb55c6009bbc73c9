"""Spark session setup and helpers for caching, checkpointing and concurrent job submission."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

Wait = Callable[[], object]

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Jobs run many short queries. These settings keep generated code cached and speed up plan construction.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add tickloom to the PYTHONPATH of local Python workers, so they can import it when it is not installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tickloom-{purpose}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory to avoid recomputation if an executor is lost."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse within a `with` block. An already cached DataFrame is not unpersisted on exit."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def caches() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches any DataFrame until the `with` block exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(cached(df))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, such as a log entry. Arrow avoids the need for a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Submit Spark jobs for independent items concurrently, and return the results in input order.

    If `max_workers` is 1, items run sequentially and processing stops at the first failure.
    """
    if max_workers == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession,
    func: Callable[[Item, Wait | None], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Process items that can start concurrently but must finish in order, up to `max_workers` at a time.

    For every item but the first, `func` receives a callable that blocks on the previous item and re-raises its error.
    No further items are submitted once a failure is detected.
    """
    futures = []
    with ThreadPoolExecutor(max_workers) as pool:
        for item in items:
            if len(futures) >= max_workers:
                futures[-max_workers].result()
            if any(
                future.done() and future.exception()
                for future in futures[-max_workers:]
            ):
                break
            wait_for_previous = futures[-1].result if futures else None
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(func), item, wait_for_previous
                )
            )
        return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, and return their results in input order."""
    return run_concurrently(spark, lambda step: step(), steps)
