"""Schemas for every table that the library reads or loads."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
NUMERIC = DecimalType(18, 2)


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def string_schema(*column_names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return layout(**dict.fromkeys(column_names, STRING))


# Schemas of the delivered CSV files, with columns in header order.
VIEWING_EVENTS = string_schema(
    "event_id",
    "user_id",
    "content_id",
    "tenant",
    "event_type",
    "start_time",
    "end_time",
    "device_type",
)
BROADCAST_SCHEDULE = string_schema(
    "schedule_id",
    "tenant",
    "channel_id",
    "program_id",
    "broadcast_start",
    "broadcast_end",
)
PROGRAM_METADATA = string_schema(
    "program_id",
    "title",
    "genre",
    "duration_minutes",
    "production_year",
    "valid_from",
    "valid_to",
)
PROGRAM_SNAPSHOTS = string_schema(
    "program_id", "program_title", "genre", "program_duration_minutes", "snapshot_date"
)

DELIVERED_SCHEMAS = {
    "viewing_events": VIEWING_EVENTS,
    "broadcast_schedule": BROADCAST_SCHEDULE,
    "program_metadata": PROGRAM_METADATA,
    "program_snapshots": PROGRAM_SNAPSHOTS,
}

# Warehouse tables for validated plays and facts. Both are keyed by event_id.
WAREHOUSE_VALID_EVENTS = layout(
    string_schema(
        "event_id", "user_id", "content_id", "tenant", "event_type", "device_type"
    ),
    start_time_ts=TIMESTAMP,
    end_time_ts=TIMESTAMP,
    is_valid=BOOLEAN,
    validation_reason=STRING,
)
WAREHOUSE_ENRICHED_EVENTS = layout(
    string_schema(
        "event_id", "user_id", "content_id", "tenant", "device_type", "event_type"
    ),
    start_time_ts=TIMESTAMP,
    end_time_ts=TIMESTAMP,
    schedule_matched=BOOLEAN,
    program_id=STRING,
    title=STRING,
    genre=STRING,
    program_duration_minutes=NUMERIC,
    valid_from_ts=TIMESTAMP,
    valid_to_ts=TIMESTAMP,
    viewing_duration_minutes=NUMERIC,
    completion_rate=NUMERIC,
)

# The stored raw tables. `load_date` is the date of the nightly run that ingested the row.
STORED_SCHEMAS = {
    "viewing_events": layout(VIEWING_EVENTS, load_date=DATE),
    "broadcast_schedule": layout(BROADCAST_SCHEDULE, load_date=DATE),
    "program_metadata": PROGRAM_METADATA,
    "program_snapshots": layout(PROGRAM_SNAPSHOTS, load_date=DATE),
    "event_csv_lines": layout(
        file_name=STRING, line_no=LONG, delivered_at=TIMESTAMP, line_text=STRING
    ),
    "summary_files": layout(run_id=LONG, file_name=STRING, file_text=STRING),
    "archived_events": WAREHOUSE_VALID_EVENTS,
    "archived_facts": WAREHOUSE_ENRICHED_EVENTS,
    "partner_events": layout(VIEWING_EVENTS, load_date=DATE),
    "account_reviews": layout(
        review_id=LONG, user_id=STRING, reviewed_on=DATE, verdict=STRING
    ),
}
