"""Price conversions. Comparisons use fixed-point integers (units of 0.0001) to keep ties exact."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickloom.schemas import PRICE

UNITS_PER_PRICE = 10**PRICE.scale


def to_units(price: Column) -> Column:
    """Convert a price to integer units of 0.0001."""
    return (price * UNITS_PER_PRICE).cast("long")


def from_units(units: Column, data_type: DecimalType = PRICE) -> Column:
    """Convert integer units back to a decimal price; the inverse of :func:`to_units`."""
    return (units.cast("decimal(30,0)") * F.lit(Decimal(1) / UNITS_PER_PRICE)).cast(
        data_type
    )


def round_price(price: Column) -> Column:
    """Round a double's decimal form half away from zero; null on NaN, infinity or overflow."""
    return price.try_cast(PRICE)


def relative_change(before: Column, after: Column) -> Column:
    """Return ``(after - before) / before`` as a double; equal fractions give equal doubles."""
    return F.try_divide(to_units(after) - to_units(before), to_units(before))
