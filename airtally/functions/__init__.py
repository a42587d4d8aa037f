"""Column expressions that use only Spark built-ins and never raise on malformed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given a Column or its name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value
