"""Wall-clock timestamp arithmetic that is independent of the session time zone.

`unix_timestamp` and `date_trunc` convert through the session time zone, which shifts timestamps
that fall in a DST gap, so the library uses these helpers instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(F.expr(_EPOCH), ts)


def add_seconds(ts: ColumnOrName, seconds: int) -> Column:
    """Add `seconds` to a timestamp."""
    return as_column(ts) + F.expr(f"INTERVAL '{seconds}' SECOND")


def period_number(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the `seconds`-long period containing `ts`, counted from the epoch."""
    if seconds == DAY:
        return F.unix_date(F.to_date(ts)).cast("long")
    return F.floor(epoch_seconds(ts) / seconds)


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return F.expr(_EPOCH) + period_number(ts, seconds) * F.expr(
        f"INTERVAL '{seconds}' SECOND"
    )


def to_utc(ts: ColumnOrName, zone: str) -> Column:
    """Convert a local time in `zone` to UTC, using the earlier offset in DST gaps and overlaps."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
