"""Expressions on day vectors: arrays with one slot per period and null for missing readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.energy import is_finite, is_valid_reading
from meterflow.schema import PERIOD_COLUMNS


def period_array() -> Column:
    """Combine the period columns of a wide row into an array."""
    return F.expr(f"array({', '.join(PERIOD_COLUMNS)})")


def nullify_invalid(vector: Column) -> Column:
    """Replace invalid values with null. Most vectors have none, so a min/max check skips them."""
    all_valid = (F.array_min(vector) >= 0) & is_finite(F.array_max(vector))
    cleaned = F.transform(vector, lambda kwh: F.when(is_valid_reading(kwh), kwh))
    return F.when(all_valid, vector).otherwise(cleaned)


def slot_count(vector: Column | str) -> Column:
    """Count the non-null elements."""
    return F.size(F.array_compact(vector))


def slot_sum(vector: Column | str) -> Column:
    """Return the sum of the non-null elements, or 0 if there are none."""
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, kwh: acc + F.coalesce(kwh, F.lit(0.0))
    )


def slot_mean(vector: Column | str) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(slot_sum(vector), slot_count(vector))


def non_null_periods(vector: Column | str) -> Column:
    """Return the 1-based period numbers of the non-null elements, in ascending order."""
    return F.array_compact(
        F.transform(vector, lambda kwh, i: F.when(kwh.isNotNull(), i + 1))
    )


def slot_mask(vector: Column | str) -> Column:
    """Return a bitmask with bit n set when period n is non-null."""
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    bits = F.transform(
        non_null_periods(vector), lambda n: F.call_function("shiftleft", one, n)
    )
    return F.aggregate(bits, zero, lambda mask, bit: mask + bit)


def period_mask(period: str = "trading_period") -> Column:
    """Aggregate a group's periods into a bitmask, equivalent to `slot_mask` of its day vector."""
    return F.expr(f"bit_or(shiftleft(1L, {period}))")


def has_duplicate_periods() -> Column:
    """Return an aggregate that is true when a group has more rows than distinct periods."""
    return F.count("*") > F.bit_count(F.zeroifnull(period_mask()))


def slot_diffs(vector: Column | str, prepend: Column | None = None) -> Column:
    """Return each element minus the previous one, or null where either is null.

    `prepend` is the value that precedes the first element.
    """
    fill_value = F.lit(None).cast("double") if prepend is None else prepend
    lagged = F.slice(F.array_prepend(vector, fill_value), 1, F.size(vector))
    return F.zip_with(vector, lagged, lambda current, previous: current - previous)


def euclidean_norm(vector: Column | str) -> Column:
    """Return the L2 norm of the vector, ignoring nulls."""
    return F.sqrt(slot_sum(F.transform(vector, lambda value: value * value)))


def slot_quantile(sorted_values: Column | str, quantile: float) -> Column:
    """Return a quantile (lower interpolation) of a sorted array without nulls, or null if empty."""
    return F.get(
        sorted_values, F.floor((F.size(sorted_values) - 1) * quantile).cast("int")
    )
