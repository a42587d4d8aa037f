"""Daily partitioning and partition pruning, so that a load reads only the days it affects."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions import ColumnOrName
from airtally.functions.clock import DAY, period_number

# Predicate on an epoch day (days since 1970) that returns whether to read that day's partition.
DayFilter = Callable[[int], bool]


class IntervalColumns(NamedTuple):
    """The names of the columns that hold a row's start and end timestamps."""

    start: str
    end: str

    def filing_day(self) -> Column:
        """Return the partition value: the start day, or null for rare rows ending after the next day."""
        start_day = period_number(self.start, DAY)
        end_day = period_number(self.end, DAY)
        return F.when(end_day <= start_day + 1, start_day)


def build_overlap_day_filter(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> DayFilter:
    """Build a filter for the day partitions whose rows may overlap an interval in `df`.

    A late row adds only its own day range, not the gap between it and the other rows. At most one
    row per day is collected to the driver.
    """
    day_ranges_df = df.groupBy(period_number(start, DAY)).agg(
        F.max(period_number(end, DAY))
    )
    day_ranges = day_ranges_df.toDF("first", "last").dropna().collect()
    return lambda day: any(
        start_day - 1 <= day <= end_day for start_day, end_day in day_ranges
    )
