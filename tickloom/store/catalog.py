"""Catalog of the tables under one root path: loads data, quarantines invalid rows and registers SQL views."""

import logging
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickloom.functions.payloads import json_object
from tickloom.operators.conform import REJECT_REASON, accepted, rejected
from tickloom.operators.merge import ReplaceRule
from tickloom.operators.ordering import last_per_key, sort_series
from tickloom.operators.signals import latest_signals, weekly_performance
from tickloom.session import run_steps_concurrently, new_scratch_path
from tickloom.store.folders import qualify_path
from tickloom.store.table import Table
from tickloom.tables import QUARANTINE, RSI_WEEKLY, TRADING_SIGNALS, TableSpec

log = logging.getLogger(__name__)

# A table or input name, paired with its rejected rows and their reject reasons.
Problem = tuple[str, DataFrame]

VIEWS = {
    "latest_signals": (TRADING_SIGNALS, latest_signals),
    "weekly_performance": (
        RSI_WEEKLY,
        lambda weekly: sort_series(weekly_performance(weekly), newest_first=True),
    ),
}

# For each session in this process, maps each published table name to the root of its backing store.
_published_by_session: WeakKeyDictionary[SparkSession, dict[str, str]] = (
    WeakKeyDictionary()
)
_publish_lock = threading.RLock()


@dataclass(frozen=True)
class LoadResult:
    """Counts of accepted and quarantined input rows for a load, including duplicates."""

    accepted: int
    rejected: int

    @property
    def total(self) -> int:
        return self.accepted + self.rejected


class Store:
    """The tables, models and stream checkpoints under `root`, which may be on any file system Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # Paths saved in the registry must not depend on the working directory.
        self.root = qualify_path(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch folder, for a trial run."""
        return cls(spark, new_scratch_path(spark, "store"))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            self.path(spec.name),
            spec,
            on_change=lambda: self._refresh(spec),
        )

    def path(self, *segments: str) -> str:
        """Build a path under the store root."""
        return "/".join([self.root, *segments])

    def merge(
        self,
        spec: TableSpec,
        validated_df: DataFrame,
        *,
        last_by: Sequence[str] = (),
        now: datetime | None = None,
        replaces: ReplaceRule | None = None,
        tag: str | None = None,
        problems: Sequence[Problem] = (),
    ) -> LoadResult:
        """Upsert the rows with no reject reason, and quarantine the rest along with any additional `problems`.

        If `last_by` is given, valid rows are deduplicated by key, keeping the last when ordered by those columns.
        Invalid rows never replace anything. The upsert is idempotent, as is the quarantine write given the same `tag`.

        `validated_df` is evaluated up to three times. Cache it unless it is a plain Parquet scan, which is faster
        to repeat.
        """
        table = self[spec]
        is_valid = col(REJECT_REASON).isNull()
        partition_counts = dict(
            validated_df.groupBy(when(is_valid, table.partition())).count().collect()
        )
        rejected_count = partition_counts.pop(None, 0)
        accepted_count = sum(partition_counts.values())
        partitions = list(partition_counts)
        log.info(
            "%s: %d rows are valid and %d are not",
            spec.name,
            accepted_count,
            rejected_count,
        )
        if rejected_count:
            problems = [*problems, (spec.name, rejected(validated_df))]
        updates = (
            last_per_key(accepted(validated_df), spec.key, last_by)
            if last_by
            else accepted(validated_df)
        )
        run_steps_concurrently(
            self.spark,
            lambda: table.upsert(updates, now, replaces, partitions),
            lambda: self.quarantine(*problems, now=now, tag=tag),
        )
        return LoadResult(accepted_count, rejected_count)

    def add(
        self,
        spec: TableSpec,
        validated_df: DataFrame,
        *,
        now: datetime | None = None,
        tag: str | None = None,
    ) -> LoadResult:
        """Append the valid rows and quarantine the rest. The counts cover only the rows written by this call."""
        counts = run_steps_concurrently(
            self.spark,
            lambda: self[spec].append(accepted(validated_df), now, tag),
            lambda: self.quarantine(
                (spec.name, rejected(validated_df)), now=now, tag=tag
            ),
        )
        return LoadResult(*counts)

    def quarantine(
        self, *problems: Problem, now: datetime | None = None, tag: str | None = None
    ) -> int:
        """Quarantine each rejected row as JSON with its reject reason, and return the number of rows written."""
        if not problems:
            return 0
        entries = []
        for origin, rejected_df in problems:
            record = json_object(
                **{
                    name: col(name)
                    for name in rejected_df.columns
                    if name != REJECT_REASON
                }
            )
            entries.append(
                rejected_df.select(lit(origin), REJECT_REASON, record).toDF(
                    "origin", "reason", "record"
                )
            )
        count = self[QUARANTINE].append(
            reduce(DataFrame.union, entries).hint("rebalance"), now, tag
        )
        if count:
            log.warning(
                "quarantined %d entries of %s",
                count,
                ", ".join(sorted({origin for origin, _ in problems})),
            )
        return count

    def publish(self, *specs: TableSpec) -> None:
        """Register tables and their derived views as temporary views in this session.

        The views refresh after every write this Spark application makes to the store, from any session. To see
        writes from another application, publish again.
        """
        with _publish_lock:
            for spec in specs:
                df = self[spec].read()
                df.createOrReplaceTempView(spec.name)
                for view_name, (source_spec, build_view) in VIEWS.items():
                    if source_spec.name == spec.name:
                        build_view(df).createOrReplaceTempView(view_name)
                _published_by_session.setdefault(self.spark, {})[spec.name] = self.root

    def _refresh(self, spec: TableSpec) -> None:
        with _publish_lock:
            for session, roots in list(_published_by_session.items()):
                if (
                    roots.get(spec.name) == self.root
                    and session.sparkContext is self.spark.sparkContext
                ):
                    Store(session, self.root).publish(spec)
