"""Operational reports for monitoring jobs and tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    try_divide,
    when,
    year,
)

from tickloom.jobs.runlog import FAILED, SUCCESS
from tickloom.operators.signals import max_week_start


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with `NAME_rows` and `NAME_tickers` counts for each named table."""
    summaries = [
        df.agg(
            lit(name).alias("name"),
            count("*").alias("rows"),
            count_distinct("ticker").alias("tickers"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, summaries).agg(
        *(
            F.max(when(col("name") == name, col(metric))).alias(f"{name}_{metric}")
            for metric in ("rows", "tickers")
            for name in tables
        )
    )


def yearly_totals(bars: DataFrame) -> DataFrame:
    """Compute exact control totals by calendar year, for reconciling two copies of the daily table."""
    return bars.groupBy(year("date").alias("bar_year")).agg(
        count("*").alias("bars"),
        count_distinct("ticker").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("close").alias("close_sum"),
        F.sum(col("volume").cast("decimal(28,0)")).alias("volume_sum"),
    )


def series_coverage(
    watchlist: DataFrame, bars: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Report daily and weekly coverage for every known ticker. Only those with `in_latest_week` can get a signal."""
    combined = (
        watchlist.select("ticker", lit(True).alias("listed"))
        .unionByName(bars.select("ticker", "date"), allowMissingColumns=True)
        .unionByName(weekly.select("ticker", "week_start"), allowMissingColumns=True)
    )
    coverage = combined.groupBy("ticker").agg(
        (count("listed") > 0).alias("watched"),
        count("date").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("week_start").alias("weeks"),
        F.max("week_start").alias("last_week"),
    )
    return coverage.withColumn(
        "in_latest_week",
        coalesce(col("last_week") == max_week_start(weekly), lit(False)),
    )


def job_health(runs: DataFrame) -> DataFrame:
    """Report each job's attempts, failures, record count, duration and `open_days` (run dates with no success).

    Read a store's run log with its provenance columns, which hold counts that overflow `records_processed`.
    """
    record_count = coalesce(
        *(
            name
            for name in ("exact_records", "records_processed")
            if name in runs.columns
        )
    )
    succeeded = col("status") == SUCCESS
    daily_stats = runs.groupBy(
        "job_name", col("run_date").cast("date").alias("day")
    ).agg(
        count("*").alias("attempts"),
        count_if(col("status") == FAILED).alias("failures"),
        bool_or(succeeded).alias("done"),
        F.sum(when(succeeded, record_count)).alias("records"),
        F.sum("execution_time_seconds").alias("seconds"),
        count("execution_time_seconds").alias("timed"),
        max_by("status", "id").alias("status"),
    )
    return daily_stats.groupBy("job_name").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        count("*").alias("run_days"),
        count_if(~col("done")).alias("open_days"),
        coalesce(F.sum("records"), lit(0)).alias("records"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_seconds"),
        F.max(when(col("done"), col("day"))).alias("last_success"),
        max_by("status", "day").alias("last_status"),
    )
