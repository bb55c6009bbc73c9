"""The three signal classes and their label encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

# Each class is encoded as its index. The order is fixed so models trained on different data share one encoding.
BUY, NEUTRAL, SELL = SIGNALS = ("BUY", "NEUTRAL", "SELL")

PROBABILITY_COLUMNS = {signal: f"prob_{signal.lower()}" for signal in SIGNALS}


def is_known_signal(column: str = "signal") -> Column:
    """Check for an exact match with a signal class. Legacy rows also contain labels such as 'HOLD' and 'buy'."""
    return col(column).isin(*SIGNALS)


def is_actionable(column: str = "signal") -> Column:
    """Check whether the signal is BUY or SELL."""
    return col(column).isin(BUY, SELL)


def encode_label(column: str = "signal") -> Column:
    """Encode BUY as 0, NEUTRAL as 1, SELL as 2, and any other value as null."""
    return coalesce(
        *(when(col(column) == signal, index) for index, signal in enumerate(SIGNALS))
    )


def decode_label(label_index: Column) -> Column:
    """Map a label index back to its signal class."""
    return get(lit(list(SIGNALS)), label_index.cast("int"))
