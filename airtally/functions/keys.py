"""Row hashes and surrogate keys for dimension tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions import ColumnOrName, as_column


def row_hash(*columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the `|`-delimited values, skipping nulls.

    The hash is published for downstream consumers. `(x, null)` and `(null, x)` collide, so
    change detection compares the values directly.
    """
    return F.md5(
        F.concat_ws("|", *(as_column(column).cast("string") for column in columns))
    )


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Build a deterministic key, length-prefixing each value to keep the encoding unambiguous."""
    values = (as_column(column).cast("string") for column in columns)
    parts = (
        F.concat_ws(":", F.length(value).cast("string"), value) for value in values
    )
    return F.md5(F.concat_ws("|", *parts))
