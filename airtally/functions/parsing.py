"""Strict parsers for string columns in raw tables. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions import ColumnOrName, as_column

_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)? *\z"
_LENGTH_PATTERN = r"^ *([+-]?\d+)(?:\.\d+)? *\z"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")

# A quoted or unquoted CSV field. Possessive quantifiers keep matching linear and avoid stack
# overflows on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    text = as_column(text)
    return F.when(text != "", text)


def has_text(text: ColumnOrName) -> Column:
    """Return whether the string contains a non-space character, or false if it is null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def parse_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd[( |T)HH:mm:ss[.fraction]]` as a `timestamp_ntz`, truncated to seconds.

    The regex rejects looser formats that a cast would accept, such as time zone suffixes,
    and the cast rejects invalid dates and times.
    """
    text = as_column(text)
    truncated = F.substring(F.trim(text), 1, _TIMESTAMP_LENGTH)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), truncated.try_cast("timestamp_ntz"))


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date from any format that `parse_time` accepts."""
    return parse_time(text).cast("date")


def parse_length(text: ColumnOrName) -> Column:
    """Parse a program length in minutes as a signed 32-bit integer, truncating any fraction."""
    return F.regexp_extract(text, _LENGTH_PATTERN, 1).try_cast("int")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields. Return null if a quoted field is unclosed or has trailing text.

    `from_csv` parses such lines leniently, which would accept malformed records.
    """

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    line = as_column(line)
    terminated = F.concat(line, F.lit(","))
    well_formed = terminated.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z")
    fields = F.regexp_extract_all(terminated, F.lit(rf"\G({_CSV_FIELD_PATTERN}),"))
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(well_formed, F.transform(fields, unquote))
