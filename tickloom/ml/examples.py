"""Labelled examples, class balancing, and an exact stratified split that avoids a global sort."""

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickloom.errors import NoDataError
from tickloom.functions.labels import SIGNALS, is_known_signal, encode_label
from tickloom.operators.features import (
    FEATURES,
    CustomFeatures,
    compute_weekly_features,
)
from tickloom.operators.ordering import SLICE, with_row_number_per_key
from tickloom.session import cached, checkpoint_rows

SEED = 42
PARTITIONS = 4
TEST_FRACTION = Fraction(1, 5)
FOLDS = 5

TRAIN, TEST = "train", "test"

# MLlib uses about 1 KB per row when training 100 trees, and sends one set of histograms per partition.
_MAX_ROWS_PER_PARTITION = 250_000

_MAX_CONCURRENT_FITS = 6

# The fraction of cluster capacity reserved by each fit running in this process.
_reserved_capacity: list[Fraction] = []
_capacity_changed = threading.Condition()
_admission_lock = threading.Lock()


@dataclass(frozen=True)
class TrainingSet:
    """Examples with a train/test split, checkpointed for reuse across fits."""

    rows: DataFrame
    features: tuple[str, ...]
    sizes: Mapping[str, int]
    folds: int

    @property
    def classes(self) -> list[str]:
        return list(self.sizes)

    @property
    def test_size(self) -> int:
        return sum(compute_holdout_sizes(self.sizes).values())

    @property
    def train_size(self) -> int:
        return sum(self.sizes.values()) - self.test_size

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == TEST)


def build_labelled_examples(
    weekly: DataFrame, custom: CustomFeatures = None
) -> DataFrame:
    """Return the features and signal of each scorable week whose signal is one of the three classes."""
    features = compute_weekly_features(weekly, custom).filter(is_known_signal())
    return features.select("ticker", "week_start", *FEATURES, *(custom or ()), "signal")


def build_feature_matrix(
    examples: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a plain `features` array and an encoded `label`, for training outside MLlib."""
    return examples.withColumns({"features": array(*features), "label": encode_label()})


def count_by_class(examples: DataFrame, target: str = "signal") -> dict[str, int]:
    """Return the row count per class, omitting classes with no rows."""
    counts = examples.agg(
        *(count_if(col(target) == signal) for signal in SIGNALS)
    ).first()
    return {signal: count for signal, count in zip(SIGNALS, counts) if count}


def balanced_weight(sizes: Mapping[str, int], target: str = "signal") -> Column:
    """Return the sample weight that balances the classes: total rows / (number of classes * rows in the class)."""
    total = sum(sizes.values())
    return _lookup_by_class(
        {signal: total / (len(sizes) * size) for signal, size in sizes.items()}, target
    )


def summarize_class_balance(examples: DataFrame) -> DataFrame:
    """Return each class's encoded label, example count, ticker count, share of examples and balanced weight."""
    class_counts = examples.groupBy("signal").agg(
        F.count("*").alias("examples"), count_distinct("ticker").alias("tickers")
    )
    # Aggregate the three class rows into one to get the total without a second pass over the examples.
    totals = class_counts.agg(
        F.sum("examples").alias("total"), collect_list(struct("*")).alias("classes")
    )
    return totals.select(
        "total", F.size("classes").alias("present"), inline("classes")
    ).select(
        "signal",
        encode_label().alias("label"),
        "examples",
        "tickers",
        (col("examples") / col("total")).alias("share"),
        (col("total") / (col("present") * col("examples"))).alias("weight"),
    )


def compute_holdout_sizes(
    sizes: Mapping[str, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[str, int]:
    """Return the number of test rows per class, allocated proportionally by the largest remainder method."""
    total = sum(sizes.values())
    test_size = math.ceil(total * test_fraction)
    holdout_sizes = {
        signal: test_size * size // total for signal, size in sizes.items()
    }
    by_remainder = sorted(
        sizes, key=lambda signal: -(test_size * sizes[signal] % total)
    )
    for signal in by_remainder[: test_size - sum(holdout_sizes.values())]:
        holdout_sizes[signal] += 1
    return holdout_sizes


def stratified_split(
    examples: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add `split`, with exact per-class test sizes, and `fold`, assigned round-robin to each class's training rows.

    Each class is ordered by a seeded hash of ticker and week, so the result does not depend on input order or
    partitioning. The hash's leading bits split each class into slices, which keeps the ranking distributed.
    `examples` is read three times, or twice if its class `sizes` are given, so cache or checkpoint it.
    """
    sizes = sizes or count_by_class(examples)
    holdout_sizes = compute_holdout_sizes(sizes, test_fraction)
    # Continue the round-robin from one class to the next, so that total fold sizes are balanced too.
    fold_offsets, n_assigned = {}, 0
    for signal, size in sizes.items():
        fold_offsets[signal] = n_assigned
        n_assigned += size - holdout_sizes[signal]

    slice_bits = max(4, (sum(sizes.values()) // _MAX_ROWS_PER_PARTITION).bit_length())
    hashed = examples.withColumn("_draw", xxhash64(lit(seed), "ticker", "week_start"))
    sliced = hashed.withColumn(SLICE, shiftright("_draw", 64 - slice_bits))
    numbered = with_row_number_per_key(
        sliced, ["signal"], ["_draw", "ticker", "week_start"], "_number"
    )
    training_index = col("_number") - _lookup_by_class(holdout_sizes) - 1
    return numbered.select(
        *examples.columns,
        when(training_index < 0, TEST).otherwise(TRAIN).alias("split"),
        when(
            training_index >= 0,
            (training_index + _lookup_by_class(fold_offsets)) % folds,
        )
        .cast("int")
        .alias("fold"),
    )


def prepare_training_set(
    weekly: DataFrame,
    custom: CustomFeatures = None,
    folds: int = FOLDS,
    seed: int = SEED,
    partitions: int = PARTITIONS,
) -> TrainingSet:
    """Build, split and checkpoint labelled examples from a weekly table.

    Raises:
        NoDataError: if there are no labelled examples.
    """
    with cached(build_labelled_examples(weekly, custom)) as examples:
        sizes = count_by_class(examples)
        if not sizes:
            raise NoDataError("the weekly table holds no labelled example")
        split = stratified_split(examples, folds=folds, seed=seed, sizes=sizes)
        checkpointed = checkpoint_deterministically(
            split, partitions, sum(sizes.values())
        )
    return TrainingSet(checkpointed, (*FEATURES, *(custom or ())), sizes, folds)


def checkpoint_deterministically(
    rows: DataFrame, partitions: int = PARTITIONS, size: int | None = None
) -> DataFrame:
    """Checkpoint weekly rows in a deterministic order, with one partition per 250,000 rows and at least `partitions`.

    MLlib draws bootstrap samples by row position, so this makes a fit reproducible across clusters and input layouts,
    and when a lost partition is re-read. Triggers a count unless `size` is given.
    """
    key_cols = ("ticker", "week_start")
    required_partitions = math.ceil(
        (rows.count() if size is None else size) / _MAX_ROWS_PER_PARTITION
    )
    return checkpoint_rows(
        rows.repartition(
            max(partitions, required_partitions), *key_cols
        ).sortWithinPartitions(*key_cols)
    )


def get_fit_parallelism(spark: SparkSession, size: int) -> int:
    """Return how many fits of `size` rows each can run concurrently. This does not affect the fitted models.

    Every running fit caches its own copy of the rows. Once each core has a full partition, an additional fit has no
    idle core to use and only makes those copies spill to disk.
    """
    row_capacity = spark.sparkContext.defaultParallelism * _MAX_ROWS_PER_PARTITION
    return max(1, min(_MAX_CONCURRENT_FITS, row_capacity // max(size, 1)))


@contextmanager
def room_for_fit(spark: SparkSession, size: int) -> Iterator[None]:
    """Block until there is capacity for a fit on `size` rows, and reserve it for the duration of the context.

    This enforces `get_fit_parallelism` across concurrent jobs. The fit at the head of the queue blocks the others,
    so that small fits cannot starve a large one.
    """
    required_capacity = Fraction(1, get_fit_parallelism(spark, size))
    with _admission_lock, _capacity_changed:
        _capacity_changed.wait_for(
            lambda: sum(_reserved_capacity) + required_capacity <= 1
        )
        _reserved_capacity.append(required_capacity)
    try:
        yield
    finally:
        with _capacity_changed:
            _reserved_capacity.remove(required_capacity)
            _capacity_changed.notify()


def _lookup_by_class(values: Mapping[str, float], target: str = "signal") -> Column:
    return coalesce(
        *(when(col(target) == signal, values.get(signal, 0)) for signal in SIGNALS)
    )
