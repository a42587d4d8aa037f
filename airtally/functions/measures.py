"""Viewing minutes and completion rates, exact to two decimal places.

Both are published as doubles but rounded and summed as integer hundredths. Floating-point
rounding would mishandle ties such as 1.005, and a floating-point sum would depend on how the
rows are partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions import ColumnOrName, as_column
from airtally.functions.clock import seconds_between
from airtally.policy import RateBasis


def _round_half_away_from_zero(quotient: Column) -> Column:
    """Round a quotient of two integers. Below 10**15, floating-point error cannot affect ties."""
    return (quotient + F.signum(quotient) * 0.5).cast("long")


def _to_minute_hundredths(seconds: Column) -> Column:
    """Convert seconds to hundredths of a minute. The 5/3 factor never produces a rounding tie."""
    return F.rint(seconds * 5 / 3)


def viewing_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from `start` to `end` to two decimals, preserving nulls and negatives."""
    return _to_minute_hundredths(seconds_between(start, end)) / 100


def completion_rate(
    seconds: ColumnOrName,
    length: ColumnOrName,
    basis: RateBasis = "rounded",
    on_unknown: float | None = None,
) -> Column:
    """Return the percentage watched of a program of `length` minutes, capped at 100.

    Args:
        basis: Whether the numerator is the published (`rounded`) or the `exact` minutes.
        on_unknown: Fallback rate when an input is null or the length is zero. If None, the rate
            is null in those cases and also for negative lengths.
    """
    seconds = as_column(seconds)
    length = as_column(length).cast("long")
    if basis == "rounded":
        quotient = _to_minute_hundredths(seconds) * 100 / length
    else:
        quotient = seconds * 500 / (length * 3)
    is_valid = seconds.isNotNull() & (length > 0 if on_unknown is None else length != 0)
    rate = F.least(_round_half_away_from_zero(quotient) / 100, F.lit(100.0))
    return F.when(is_valid, rate).otherwise(on_unknown)


def hundredths(measure: ColumnOrName) -> Column:
    """Convert a two-decimal measure to integer hundredths."""
    return F.rint(as_column(measure) * 100).cast("long")


def exact_sum(measure: ColumnOrName) -> Column:
    """Aggregate a two-decimal measure to its exact sum, or null if there are no values."""
    return F.sum(hundredths(measure)) / 100


def exact_mean(measure: ColumnOrName) -> Column:
    """Aggregate a two-decimal measure to its unrounded mean, or null if there are no values."""
    return F.try_divide(F.sum(hundredths(measure)), F.count(measure) * 100)


def play_seconds() -> Column:
    """Return the duration of a staged event in seconds."""
    return seconds_between("start_time_ts", "end_time_ts")


def event_day() -> Column:
    """Return the reporting date of a staged event, which is its start date."""
    return F.to_date("start_time_ts").alias("event_day")
