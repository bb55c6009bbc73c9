"""Row-level expressions for the Relative Strength Index (Wilder, 1978) and the RSI signal rule."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnan, lit, when

from tickloom.functions.labels import BUY, NEUTRAL, SELL

# Epsilon that replaces a zero average loss to avoid division by zero. A gains-only series gets an RSI just under 100.
ZERO_LOSS = 1e-10


@dataclass(frozen=True)
class RsiRule:
    """RSI strategy parameters: the smoothing period and the oversold and overbought thresholds."""

    period: int = 14
    buy_below: float = 37
    sell_above: float = 77

    def __post_init__(self) -> None:
        if self.period < 2:
            raise ValueError("the period must be at least 2")
        if self.buy_below > self.sell_above:
            raise ValueError("the buy threshold must not exceed the sell threshold")

    def signal(self, rsi: Column) -> Column:
        return classify_signal(rsi, self.buy_below, self.sell_above)


DEFAULT_RULE = RsiRule()


def gain_and_loss(change: Column) -> tuple[Column, Column]:
    """Split a price change into a non-negative gain and loss. A null change returns (0, 0)."""
    return greatest(change, lit(0.0)), greatest(-change, lit(0.0))


def rsi_from_averages(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute RSI (0 to 100) from the average gain and loss. The result is 0 until the first gain."""
    return 100 - 100 / (
        1 + avg_gain / when(avg_loss == 0, ZERO_LOSS).otherwise(avg_loss)
    )


def classify_signal(
    rsi: Column, buy_below: float | Column, sell_above: float | Column
) -> Column:
    """Return BUY if `rsi < buy_below`, SELL if `rsi > sell_above`, else NEUTRAL (including for null and NaN)."""
    return (
        when(rsi < buy_below, BUY)
        .when((rsi > sell_above) & ~isnan(rsi), SELL)
        .otherwise(NEUTRAL)
    )
