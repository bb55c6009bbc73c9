"""A stored table with partition-pruned reads, appends and upserts, plus generated ids and audit columns."""

from collections.abc import Callable, Collection
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftleft,
    shiftright,
    trunc,
    when,
    xxhash64,
)

from tickloom.errors import ConcurrentWriteError
from tickloom.functions.dates import ALL_DAYS, DateRange, timestamp_literal, utc_now
from tickloom.operators.conform import to_stored_types
from tickloom.operators.merge import ReplaceRule, filter_upsert_rows, upsert_rows
from tickloom.session import checkpoint_rows, create_local_df
from tickloom.store.folders import (
    PERIOD,
    UNPARTITIONED,
    PartitionLayout,
    WriteMode,
    OutputFolder,
    Commit,
)
from tickloom.tables import AUDIT_TIMESTAMP_COLUMNS, TableSpec, to_ddl

# Maximum attempts for a write that conflicts with concurrent commits.
MAX_WRITE_ATTEMPTS = 20

GRAINS = ("week", "month", "quarter", "year")


class Table:
    """A Parquet table with atomic writes and snapshot reads: later writes do not affect an existing DataFrame.

    On a commit conflict, a write is retried against the latest version. A write may carry a `tag` as an idempotency
    key, such as a micro-batch id; a second write with the same tag is a no-op. A partition is named by the start date
    of its period and, if the table is bucketed by ticker, by its bucket: `2021-12-01` or `2021-12-01.7`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_change: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = OutputFolder(spark, path)
        self._fields = (*spec.fields, *spec.provenance)
        self._on_change = on_change

    def partition(self) -> Column:
        """Return an expression for each row's partition name. Rows with a null date go to the earliest period."""
        return self._partition(self._layout(self.folder.latest()))

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits."""
        return self.folder.latest().number

    def add_tag(self, tag: str) -> None:
        """Record a tag without changing any rows."""
        self.append(create_local_df(self.spark, [], self.spec.schema), tag=tag)

    def has_tag(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self.folder.has_tag(tag)

    def last_id(self) -> int:
        """Return the id high-water mark: no stored id exceeds it, and all future ids will."""
        return self.folder.latest().last_id

    def read(
        self, date_range: DateRange = ALL_DAYS, provenance: bool = False
    ) -> DataFrame:
        """Read the rows in `date_range`, pruning partitions outside it."""
        latest = self.folder.latest()
        if date_range == ALL_DAYS:
            df = self._scan(latest, latest.parts)
        else:
            starts = {
                name: date.fromisoformat(name.partition(".")[0])
                for name in latest.parts
            }
            first = max(
                (
                    start
                    for start in starts.values()
                    if start <= (date_range.first or date.min)
                ),
                default=date.min,
            )
            partitions = [
                name
                for name, start in starts.items()
                if first <= start <= (date_range.last or date.max)
            ]
            df = self._scan(latest, partitions).filter(
                date_range.covers(self.spec.time_column)
            )
        return df if provenance else df.select(*self.spec.columns)

    def read_newest_period(self) -> DataFrame:
        """Read the latest period, which contains the maximum date."""
        latest_partition = max(self.folder.latest().parts, default=str(date.min))
        return self.read(
            DateRange(first=date.fromisoformat(latest_partition.partition(".")[0]))
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the tickers and dates in `df` map to, including provenance columns."""
        latest = self.folder.latest()
        return self._scan(
            latest,
            _collect_distinct_partitions(df, self._partition(self._layout(latest))),
        )

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the tickers in `df` hash to, across all periods, including provenance columns."""
        latest = self.folder.latest()
        buckets = self._layout(latest).buckets
        bucket_ids = (
            set(_collect_distinct_partitions(df, _bucket(buckets)))
            if buckets > 1
            else {""}
        )
        return self._scan(
            latest,
            [name for name in latest.parts if name.partition(".")[2] in bucket_ids],
        )

    def overwrite(
        self, df: DataFrame, now: datetime | None = None, tag: str | None = None
    ) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        return self._retried(
            lambda commit: self._write(
                self._complete(df, now), WriteMode.OVERWRITE, commit, tag
            )
        )

    def append(
        self, df: DataFrame, now: datetime | None = None, tag: str | None = None
    ) -> int:
        """Append `df` and return the number of rows written."""
        return self._retried(
            lambda commit: self._write(
                self._complete(df, now), WriteMode.APPEND, commit, tag
            )
        )

    def upsert(
        self,
        batch: DataFrame,
        now: datetime | None = None,
        replaces: ReplaceRule | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Upsert by key, rewriting only the partitions in which `batch` inserts or updates rows.

        `batch` must have one row per key. Pass its `partitions`, if already known, to avoid an extra scan.
        """
        batch, layout = self._complete(batch, now), self._layout(self.folder.latest())
        if partitions is None:
            partitions = (
                _collect_distinct_partitions(batch, self._partition(layout))
                if layout
                else [UNPARTITIONED]
            )

        def merge(base_commit: Commit) -> int:
            if self._layout(base_commit) != layout:
                raise ConcurrentWriteError(
                    f"another job changed the layout of {self.folder.path}"
                )
            df, affected = batch, set(partitions)
            if replaces and affected & base_commit.parts.keys():
                df = checkpoint_rows(
                    filter_upsert_rows(
                        self._scan(base_commit, affected), df, self.spec.key, replaces
                    )
                )
                affected = set(
                    _collect_distinct_partitions(df, self._partition(layout))
                )
            if not affected:
                return 0
            if affected & base_commit.parts.keys():
                df = upsert_rows(
                    self._scan(base_commit, affected),
                    df,
                    self.spec.key,
                    self.spec.kept_on_update,
                )
            # Shard the write: a merge usually affects one or two partitions, which would leave most cores idle.
            shards = self.spark.sparkContext.defaultParallelism // len(affected)
            return self._write(df, WriteMode.REPLACE, base_commit, shards=shards)

        self._retried(merge)

    def compact(self, grain: str | None = None, buckets: int | None = None) -> None:
        """Rewrite the table to compact small files. Run this periodically on tables that receive many small writes.

        A table with a time column can be repartitioned with a new `grain` or number of ticker `buckets`, which later
        writes inherit. Smaller partitions make sparse merges cheaper and full scans more expensive.
        """
        if grain not in (None, *GRAINS) or (buckets is not None and buckets < 1):
            raise ValueError(f"a layout needs one of {GRAINS} and at least one bucket")

        def rewrite(base_commit: Commit) -> int:
            df = self._scan(base_commit, base_commit.parts)
            layout = self._layout(base_commit)
            if layout is None:
                return self._write(
                    df.hint("rebalance"), WriteMode.OVERWRITE, base_commit
                )
            layout = PartitionLayout(grain or layout.grain, buckets or layout.buckets)
            return self._write(df, WriteMode.OVERWRITE, base_commit, layout=layout)

        self._retried(rewrite)

    def require_buckets(self, buckets: int) -> None:
        """Rebucket the table if it has fewer than `buckets` ticker buckets."""
        if self._layout(self.folder.latest()).buckets < buckets:
            self.compact(buckets=buckets)

    def _layout(self, commit: Commit) -> PartitionLayout | None:
        return commit.layout or (
            PartitionLayout(self.spec.grain) if self.spec.time_column else None
        )

    def _partition(self, layout: PartitionLayout | None) -> Column:
        if layout is None:
            return lit(UNPARTITIONED)
        period = coalesce(
            trunc(self.spec.time_column, layout.grain).cast("string"),
            lit(str(date.min)),
        )
        return (
            period
            if layout.buckets == 1
            else concat_ws(".", period, _bucket(layout.buckets))
        )

    def _scan(self, commit: Commit, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{folder}"
            for name in sorted(partitions)
            for folder in commit.parts.get(name, ())
        ]
        schema = to_ddl(self._fields)
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _complete(self, df: DataFrame, now: datetime | None) -> DataFrame:
        """Conform `df` to the table schema. Ids stay null until they are assigned in the write tasks."""
        input_columns = set(df.columns)
        audit_timestamp = timestamp_literal(now or utc_now())
        defaults = {
            field.name: (
                audit_timestamp
                if field.name in AUDIT_TIMESTAMP_COLUMNS
                else lit(None).cast(field.type)
            )
            for field in self._fields
            if field.name not in input_columns
            and (field.name == "id" or not field.required)
        }
        return (
            to_stored_types(df, self.spec)
            .withColumns(defaults)
            .select(*(field.name for field in self._fields))
        )

    def _retried(self, attempt_write: Callable[[Commit], int]) -> int:
        for _ in range(MAX_WRITE_ATTEMPTS - 1):
            with suppress(ConcurrentWriteError):
                return attempt_write(self.folder.latest())
        return attempt_write(self.folder.latest())

    def _write(
        self,
        df: DataFrame,
        mode: WriteMode,
        base_commit: Commit,
        tag: str | None = None,
        shards: int = 1,
        layout: PartitionLayout | None = None,
    ) -> int:
        if tag is not None and self.has_tag(tag):
            return 0
        layout = layout or self._layout(base_commit)
        if layout:
            # Rebalancing splits large partitions across tasks and coalesces small ones. Sorting by key lets readers
            # use Parquet statistics for data skipping on ticker.
            shard = pmod(F.hash("ticker"), lit(max(shards, 1)))
            sharded_df = df.withColumns(
                {PERIOD: self._partition(layout), "_shard": shard}
            )
            df = sharded_df.hint("rebalance", PERIOD, "_shard").drop("_shard")
            df = df.sortWithinPartitions(PERIOD, *self.spec.key)

        last_id = lit(base_commit.last_id)
        if "id" in self.spec.columns:
            # Assign ids after the last shuffle so that a retried task can only reuse its own ids.
            df = df.withColumn("_place", monotonically_increasing_id())
            df = df.withColumn(
                "id", coalesce("id", last_id + _compact_id(col("_place")) + 1)
            ).drop("_place")
            last_id = greatest(last_id, F.max("id"))
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"), last_id.alias("last_id"))

        def write_files(path: str) -> int:
            df.write.parquet(path, partitionBy=PERIOD if layout else None)
            return observation.get["last_id"]

        self.folder.write(base_commit, mode, write_files, tag, layout)
        if self._on_change:
            self._on_change()
        return observation.get["rows"]


def _bucket(buckets: int) -> Column:
    return pmod(xxhash64("ticker"), lit(buckets)).cast("string")


def _collect_distinct_partitions(df: DataFrame, partition: Column) -> list[str]:
    """Collect the distinct partition or bucket names. Their cardinality is bounded by the calendar and the layout."""
    # A grouping key benefits from codegen, whereas `collect_set` would interpret the expression for every row.
    return [name for (name,) in df.select(partition).distinct().collect()]


def _compact_id(monotonic_id: Column) -> Column:
    """Reduce the per-task stride of Spark's monotonic ids from 2^33 to 2^24, so the id space lasts 512 times as long.

    Bit layout, high to low: index of the 2^24-row block within the task, 20-bit task index, 24-bit offset in the block.
    """
    task_index = shiftright(monotonic_id, 33)
    row_index = monotonic_id % 2**33
    packed_id = (
        shiftleft(shiftright(row_index, 24), 44)
        + shiftleft(task_index, 24)
        + row_index % 2**24
    )
    return when(task_index < 2**20, packed_id).otherwise(
        raise_error("a write with ids can have at most 2^20 tasks")
    )
