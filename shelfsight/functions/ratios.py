"""Growth, days of supply and the stock health rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock health ratings, from slowest to fastest moving stock:
# overstocked (90 days or more), healthy (60 to under 90), low (30 to under 60), running out.
OVERSTOCKED = "🥶"
HEALTHY = "😊"
LOW = "😥"
RUNNING_OUT = "🥵"
# Lower edges of the overstocked, healthy and low bands, in days of supply.
BAND_EDGES = (90, 60, 30)
# Days in the month the days-of-supply formula assumes.
DAYS_PER_MONTH = 30


def as_double(c: Column) -> Column:
    return c.cast("double")


def growth(current: Column, prior: Column, nan: bool = False) -> Column:
    """current / prior - 1 as a fraction; null when prior is null or zero.

    No sign correction is applied for a negative prior total. With
    ``nan=True`` an undefined growth is NaN instead of null (NaN then spreads
    through any later sum, which is why null is the default).
    """
    value = F.try_divide(as_double(current), as_double(prior)) - F.lit(1.0)
    return undefined_as_nan(value) if nan else value


def undefined_as_nan(value: Column) -> Column:
    """Null replaced by NaN, for consumers that expect NaN as the "undefined" marker."""
    return F.coalesce(value, F.lit(float("nan")))


def days_of_supply(stock: Column, average: Column) -> Column:
    """stock / average monthly demand * 30, rounded half away from zero.

    Null when an operand is null or the average is zero: with no demand the
    number of days is not defined.
    """
    return F.round(F.try_divide(as_double(stock), as_double(average)) * F.lit(float(DAYS_PER_MONTH)), 0)


def stock_status(days: Column, average: Column, stock: Column) -> Column:
    """Band days of supply into a rating.

    Stock held with no demand at all (average 0, stock not null and >= 0) is
    overstocked rather than running out. Null or negative days read as running out.
    """
    over, healthy, low = BAND_EDGES
    return (F.when((average == 0) & stock.isNotNull() & (stock >= 0), F.lit(OVERSTOCKED))
            .when(days >= over, F.lit(OVERSTOCKED))
            .when(days >= healthy, F.lit(HEALTHY))
            .when(days >= low, F.lit(LOW))
            .otherwise(F.lit(RUNNING_OUT)))
