"""Incremental updates of full-history RSI for late-arriving and corrected bars.

A changed close affects all later RSI values for its ticker. Earlier values and other tickers are unaffected.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, unix_date

from tickloom.functions.dates import week_ending
from tickloom.functions.rsi import DEFAULT_RULE, RsiRule
from tickloom.operators.candles import weekly_closes
from tickloom.operators.conform import accepted, to_stored_types, with_reject_reason
from tickloom.operators.filters import filter_by_tickers
from tickloom.operators.indicators import resume_rsi, with_rsi
from tickloom.operators.merge import upsert_rows
from tickloom.operators.ordering import last_per_key
from tickloom.session import cached, checkpoint_rows
from tickloom.sources.quotes import ARRIVAL_ORDER
from tickloom.store import LoadResult, Store
from tickloom.tables import MARKET_DATA, RSI_CURRENT

_CLOSE_COLUMNS = ["ticker", "date", "close"]


def apply_corrections(
    store: Store, quotes: DataFrame, rule: RsiRule = DEFAULT_RULE
) -> LoadResult:
    """Merge quotes into the daily table and upsert only the affected weeks into `rsi_current`.

    A quote that matches the stored close triggers no recomputation. RSI is written first: once the bars are merged,
    a restarted job could no longer detect which ones had changed.
    """
    daily_table = store[MARKET_DATA]
    with cached(with_reject_reason(quotes, MARKET_DATA)) as validated_df:
        latest_df = last_per_key(
            accepted(validated_df), MARKET_DATA.key, ARRIVAL_ORDER
        ).select(*_CLOSE_COLUMNS)
        existing_df = daily_table.read_partitions_of(accepted(validated_df))
        changed_df = checkpoint_rows(
            to_stored_types(latest_df, MARKET_DATA).join(
                existing_df, _CLOSE_COLUMNS, "left_anti"
            )
        )
        refresh_start_df = changed_df.groupBy("ticker").agg(
            week_ending(F.min("date")).alias("since")
        )
        closes = corrected_closes(daily_table.read_buckets_of(changed_df), changed_df)
        _write_weeks_since(
            store, with_rsi(closes.join(refresh_start_df, "ticker"), "week_start", rule)
        )
        return store.merge(MARKET_DATA, validated_df, last_by=ARRIVAL_ORDER)


def corrected_closes(bars: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return weekly closes with the bars in `changed_df` applied, aggregating only the affected tickers."""
    # Sort each changed bar just after the existing bar for its date, so it takes precedence without a join.
    sort_key = 2 * unix_date("date")
    existing_df = filter_by_tickers(bars, changed_df).select(
        *_CLOSE_COLUMNS, sort_key.alias("order")
    )
    return weekly_closes(
        existing_df.union(changed_df.select(*_CLOSE_COLUMNS, sort_key + 1)),
        order="order",
    )


def refresh_weeks(
    store: Store, changed_df: DataFrame, rule: RsiRule = DEFAULT_RULE
) -> None:
    """Incrementally refresh `rsi_current` after merging bars for the tickers and dates in `changed_df`.

    Only daily partitions that cover the affected weeks are read. Each ticker's RSI resumes from the averages stored
    for the week preceding its earliest change, and its other closes come from `rsi_current`. That table must have
    been complete before the merge; see `keeping_rsi_complete`.
    """
    with cached(
        changed_df.select("ticker", week_ending("date").alias("week_start")).distinct()
    ) as affected_weeks:
        week_bounds = affected_weeks.withColumn(
            "date", explode(array(date_sub("week_start", 6), "week_start"))
        )
        # Aggregate before the join to shuffle one row per ticker and week instead of every bar.
        partition_closes = weekly_closes(
            store[MARKET_DATA].read_partitions_of(week_bounds)
        )
        updated_closes = partition_closes.join(
            affected_weeks, list(RSI_CURRENT.key), "left_semi"
        )

        refresh_start_df = affected_weeks.groupBy("ticker").agg(
            F.min("week_start").alias("since")
        )
        existing_df = (
            store[RSI_CURRENT]
            .read_buckets_of(affected_weeks)
            .drop("rsi", "signal")
            .join(refresh_start_df, "ticker")
        )
        is_unaffected = col("week_start") < col("since")
        seed_df = last_per_key(
            existing_df.filter(is_unaffected), ["ticker"], by=["week_start"]
        )
        closes = upsert_rows(
            existing_df.filter(~is_unaffected).select(*updated_closes.columns),
            updated_closes,
            RSI_CURRENT.key,
        )
        series_df = seed_df.unionByName(
            closes.join(refresh_start_df, "ticker"), allowMissingColumns=True
        )
        _write_weeks_since(store, resume_rsi(series_df, "week_start", rule))


@contextmanager
def keeping_rsi_complete(store: Store, rule: RsiRule = DEFAULT_RULE) -> Iterator[None]:
    """Wrap a daily table write that incrementally refreshes `rsi_current`, keeping the two tables in sync.

    An incremental refresh requires `rsi_current` to be complete already. On exit, it is tagged with the daily table's
    version and the rule. On entry, it is rebuilt if another job has since written bars or the rule has changed.
    """
    daily_table = store[MARKET_DATA]
    rsi_table = store[RSI_CURRENT]

    def build_tag() -> str:
        return f"bars-{daily_table.version()}-rule-{rule.period}-{rule.buy_below:g}-{rule.sell_above:g}"

    if daily_table.exists() and not rsi_table.has_tag(build_tag()):
        rsi_table.overwrite(
            with_rsi(weekly_closes(daily_table.read()), "week_start", rule),
            tag=build_tag(),
        )
    yield
    rsi_table.add_tag(build_tag())


def _write_weeks_since(store: Store, weekly_df: DataFrame) -> None:
    """Upsert each ticker's weeks on or after its `since` date into `rsi_current`."""
    with cached(weekly_df.filter(col("week_start") >= col("since"))) as refreshed_df:
        store[RSI_CURRENT].upsert(refreshed_df)
