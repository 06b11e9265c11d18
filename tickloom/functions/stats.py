"""Statistics computed from exact integer sums.

Counts, sums and sums of squares can be added and subtracted without rounding error, so a large
outlier has no effect once it leaves a window, and identical values have a standard deviation of
exactly zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of approximate quantiles is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_HALF_BITS = 31
_TIE_TOLERANCE = 1e-9


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal."""
    return value.cast("decimal(38,0)")


def exact_square(value: Column) -> Column:
    """Return the exact square of an integer."""
    return to_wide_decimal(value) * to_wide_decimal(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator), F.lit(0.0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``; 0 if no row matches."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def approx_quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return named approximate quantiles that share one mergeable, bounded-size sketch."""
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def scaled_sum_squared_deviations(
    count: Column, total: Column, sum_squares: Column
) -> Column:
    """Return ``count`` times the sum of squared deviations from the mean, computed exactly."""
    return to_wide_decimal(count) * to_wide_decimal(sum_squares) - exact_square(total)


class SampleMoments:
    """Sample statistics of 32-bit integers, derived from four columns of summed :meth:`terms`.

    The high and low bits of each square are summed separately, so windows and shuffles use plain
    64-bit integers. Slower decimal arithmetic is only used for rare rows that could overflow or tie.
    """

    def __init__(self, count: str):
        self.names = (
            count,
            f"{count}_sum",
            f"{count}_high_squares",
            f"{count}_low_squares",
        )

    def terms(self, value: Column) -> dict[str, Column]:
        """Return one value's contribution to each of the four aggregate columns."""
        square = value.cast("long") * value
        halves = F.shiftright(square, _HALF_BITS), square.bitwiseAND(2**_HALF_BITS - 1)
        return dict(zip(self.names, (F.lit(1), value, *halves), strict=True))

    def mean(self) -> Column:
        count, total, _, _ = self._columns()
        return F.try_divide(total, count)

    def stddev(self) -> Column:
        """Return the sample standard deviation; null for fewer than two values."""
        count, total, high, low = self._columns()
        fits_in_long = (high == 0) & (count.cast("double") * low < 2.0**62)
        fast_path = F.when(fits_in_long, (count * low - total * total).cast("double"))
        variance_numerator = fast_path.otherwise(self._scatter().cast("double"))
        return F.sqrt(
            F.try_divide(variance_numerator, count.cast("double") * (count - 1))
        )

    def zscore(self, value: Column) -> Column:
        """Return the sample z-score of ``value``; null if all values are equal."""
        count, total, _, _ = self._columns()
        # Split the mean into integer and fractional parts to avoid cancellation on large values.
        mean_int = F.call_function("div", total, count)
        mean_frac = (total % count) / count
        return F.when(
            count > 1, F.try_divide(value - mean_int - mean_frac, self.stddev())
        )

    def excess(
        self, value: Column, zscore: Column, threshold: Column | float
    ) -> Column:
        """Return a number with the sign of ``abs(zscore) - threshold``; resolve near ties exactly."""
        count, total, _, _ = self._columns()
        decimal_threshold = F.lit(threshold).try_cast("decimal(9,3)")
        scaled_deviation = to_wide_decimal(count) * value - total
        lhs = F.try_multiply(
            F.try_multiply(scaled_deviation, scaled_deviation), (count - 1) * 10**6
        )
        rhs = F.try_multiply(
            self._scatter(), exact_square(decimal_threshold * 10**3) * count
        )
        exact_sign = F.when(
            decimal_threshold == threshold, F.signum(F.try_subtract(lhs, rhs))
        )
        approx_excess = F.abs(zscore) - threshold
        return F.when(
            F.abs(approx_excess) < _TIE_TOLERANCE, F.coalesce(exact_sign, approx_excess)
        ).otherwise(approx_excess)

    def _scatter(self) -> Column:
        count, total, high, low = self._columns()
        return scaled_sum_squared_deviations(
            count, total, to_wide_decimal(high) * 2**_HALF_BITS + low
        )

    def _columns(self) -> list[Column]:
        return [F.col(name) for name in self.names]
