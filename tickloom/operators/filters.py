"""Row filters shared across jobs. All support predicate pushdown to the Parquet or JDBC scan."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import BUY, CANCEL, LIMIT, MARKET, SELL


def is_type(*order_types: str) -> Column:
    """Check whether a tick's order type exactly matches one of ``order_types``."""
    return F.col("order_type").isin(*order_types)


def is_side(*sides: str) -> Column:
    """Check whether a tick's side exactly matches one of ``sides``."""
    return F.col("side").isin(*sides)


def side_sign() -> Column:
    """Return 1 for a BUY, -1 for a SELL, and null otherwise."""
    return F.when(is_side(BUY), 1).when(is_side(SELL), -1)


def exclude_cancels(ticks: DataFrame) -> DataFrame:
    """Drop CANCEL ticks, which do not contribute to candles. Unknown order types are kept."""
    return ticks.where(~is_type(CANCEL))


def filter_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of ``columns`` are greater than zero."""
    for name in columns:
        df = df.where(F.col(name) > 0)
    return df


def filter_valid_orders(ticks: DataFrame) -> DataFrame:
    """Keep ticks that are valid for an order book: known side and type, positive price and size."""
    orders = ticks.where(is_side(BUY, SELL) & is_type(LIMIT, MARKET, CANCEL))
    return filter_positive(orders, "price", "size")


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Keep rows that exactly match ``symbol``, or all rows if it is ``None``."""
    return df if symbol is None else df.where(F.col("symbol") == symbol)


def as_utc(timestamp: datetime | None) -> datetime:
    """Return a timezone-aware ``timestamp``. Naive values are taken as UTC; ``None`` means now."""
    timestamp = timestamp or datetime.now(UTC)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def cutoff(lookback_min: int, as_of: datetime | None) -> datetime:
    """Return the inclusive start of the lookback window."""
    return as_utc(as_of) - timedelta(minutes=lookback_min)


def filter_by_lookback(
    df: DataFrame, time_col: str, lookback_min: int, as_of: datetime | None = None
) -> DataFrame:
    """Keep rows at or after the cutoff, including those after ``as_of`` to allow for clock skew."""
    return df.where(F.col(time_col) >= F.lit(cutoff(lookback_min, as_of)))
