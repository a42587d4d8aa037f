"""Data quality monitoring for incoming data and diagnostics for rejected events."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import HOUR, period_start, seconds_between
from airtally.functions.measures import event_day, exact_sum
from airtally.operators.audits import audit_not_null, audit_primary_key
from airtally.operators.gate import Thresholds
from airtally.operators.ordering import join_asof_bidirectional
from airtally.operators.staging import nullify_empty
from airtally.operators.validation import NO_SCHEDULE_MATCH, REASON_CODES
from airtally.workspace import store

# Maps each raw table to its non-null key column and whether that key must also be unique.
SOURCE_KEYS = {
    "viewing_events": ("event_id", True),
    "broadcast_schedule": ("schedule_id", True),
    "program_metadata": ("program_id", False),
    "program_snapshots": ("program_id", False),
}


def _has_reason_code(code: str) -> Column:
    return F.col("validation_reason").contains(code)


def _event_count_aggs() -> list[Column]:
    return [
        F.expr("count(*) AS events"),
        F.expr("count_if(NOT is_valid) AS invalid_events"),
    ]


def summarize_daily_quality(
    validated: DataFrame, max_invalid_ratio: float = Thresholds.invalid_ratio
) -> DataFrame:
    """Count events and failures by reason per day and tenant, with the quality gate result."""
    reason_aggs = (
        F.count_if(_has_reason_code(code)).alias(code.lower()) for code in REASON_CODES
    )
    counts = validated.groupBy(event_day(), "tenant").agg(
        *_event_count_aggs(), *reason_aggs
    )
    with_ratio = counts.selectExpr("*", "invalid_events / events AS invalid_ratio")
    return with_ratio.withColumn("passed", F.col("invalid_ratio") <= max_invalid_ratio)


def count_hourly_events(validated: DataFrame) -> DataFrame:
    """Count total and invalid events per tenant and hour."""
    hour_start = period_start("start_time_ts", HOUR).alias("hour_start")
    return validated.groupBy("tenant", hour_start).agg(*_event_count_aggs())


def with_alarm(
    counts: DataFrame, max_invalid_ratio: float = Thresholds.invalid_ratio
) -> DataFrame:
    """Add `invalid_ratio` to event counts, and an `alarm` flag set when it exceeds the maximum."""
    with_ratio = counts.selectExpr("*", "invalid_events / events AS invalid_ratio")
    return with_ratio.withColumn("alarm", F.col("invalid_ratio") > max_invalid_ratio)


def diagnose_orphans(validated: DataFrame, schedule: DataFrame) -> DataFrame:
    """Classify each linear event with no matching slot by finding its program's nearest airing.

    `cause` is NO_START, NEVER_AIRED, TOO_EARLY or TOO_LATE. `offset_seconds` is the offset from
    the nearest slot boundary, negative when early. Ties are broken by earliest slot start, then
    smallest id. An orphan falls outside every slot, so the preceding boundary is always a slot
    end and the following boundary a slot start.
    """
    event_cols = ["event_id", "tenant", "content_id", "start_time_ts"]
    orphans = store(
        validated.filter(_has_reason_code(NO_SCHEDULE_MATCH)).select(*event_cols),
        "orphans",
    )
    boundaries = schedule.filter("broadcast_start_ts <= broadcast_end_ts").selectExpr(
        "tenant",
        "program_id AS content_id",
        "explode(array(broadcast_start_ts, broadcast_end_ts)) AS start_time_ts",
        "struct(broadcast_start_ts, isnull(schedule_id) AS unnamed, schedule_id) AS mark",
    )
    seconds_late = seconds_between("before.time", "start_time_ts")
    seconds_early = seconds_between("start_time_ts", "after.time")
    is_next_closer = F.isnull("before") | (seconds_early < seconds_late)
    nearest = F.when(is_next_closer, F.col("after")).otherwise(F.col("before"))
    offset = seconds_between(nearest["time"], "start_time_ts")
    cause = (
        F.when(F.isnull("start_time_ts"), "NO_START")
        .when(nearest.isNull(), "NEVER_AIRED")
        .when(offset < 0, "TOO_EARLY")
        .otherwise("TOO_LATE")
    )
    return join_asof_bidirectional(
        orphans, boundaries, ["tenant", "content_id"], "start_time_ts"
    ).select(
        *event_cols,
        cause.alias("cause"),
        nearest["mark"]["schedule_id"].alias("nearest_schedule_id"),
        offset.alias("offset_seconds"),
    )


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Count each tenant's staged events by the lag in days from start date to load date."""
    lag_days = F.datediff("load_date", "start_day").alias("lag_days")
    dated_events = events.withColumn("start_day", event_day()).dropna(
        subset="start_day"
    )
    counts = dated_events.groupBy("tenant", lag_days).agg(F.count("*").alias("events"))
    tenant_window = Window.partitionBy("tenant")
    cumulative_share = F.sum("events").over(tenant_window.orderBy("lag_days")) / F.sum(
        "events"
    ).over(tenant_window)
    return counts.withColumn("cumulative_share", cumulative_share)


def _select_string_columns(df: DataFrame) -> DataFrame:
    return nullify_empty(
        df.select(*(name for name, dtype in df.dtypes if dtype == "string"))
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null and duplicate keys in raw tables. Table names must be in `SOURCE_KEYS`."""

    def find_table_violations(table_name: str) -> DataFrame:
        key, must_be_unique = SOURCE_KEYS[table_name]
        df = _select_string_columns(tables[table_name])
        candidates = df if must_be_unique else audit_not_null(df, [key])
        return audit_primary_key(candidates, key).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(find_table_violations, tables))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for every string column.

    Each table is scanned once, and all metrics are derived from the counts per distinct value.
    """

    def unpivot_table(table_name: str) -> DataFrame:
        df = _select_string_columns(tables[table_name])
        unpivoted = df.unpivot([], df.columns, "column_name", "value")
        return unpivoted.select(F.lit(table_name).alias("table_name"), "*")

    column_key = ["table_name", "column_name"]
    value_counts = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy(*column_key, "value")
        .count()
    )
    metrics = (
        "sum(count) AS row_count",
        "sum(if(value IS NULL, count, 0)) AS null_count",
        "sum(if(trim(value) = '', count, 0)) AS blank_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
        "(min(struct(-count, value)) FILTER (WHERE value IS NOT NULL)).value AS top_value",
        "max(if(value IS NULL, 0, count)) AS top_count",
    )
    # Add a zero-count row per column so that the columns of empty tables are still reported.
    placeholder_rows = [
        F.struct(
            F.lit(table_name), F.lit(column_name), F.lit(None).cast("string"), F.lit(0)
        )
        for table_name, df in tables.items()
        for column_name, dtype in df.dtypes
        if dtype == "string"
    ]
    padded_counts = value_counts.union(
        value_counts.sparkSession.tvf.inline(F.array(*placeholder_rows))
    )
    return padded_counts.groupBy(*column_key).agg(*map(F.expr, metrics))


def reconcile(job: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the events that differ between two enriched datasets, with the first `difference`.

    Both datasets are unioned and aggregated together, which takes one shuffle and no join.
    """
    columns = ["event_id", "viewing_duration_minutes", "completion_rate"]
    sides = {"job": job, "warehouse": warehouse}
    combined = reduce(
        DataFrame.union,
        (df.select(*columns, F.lit(side).alias("side")) for side, df in sides.items()),
    )

    def get_side_value(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    by_event = combined.dropna(subset="event_id").groupBy("event_id")
    metrics = by_event.agg(
        *(
            F.count(get_side_value(side, "side")).alias(f"{side}_rows")
            for side in sides
        ),
        *(
            exact_sum(get_side_value(side, "viewing_duration_minutes")).alias(
                f"{side}_minutes"
            )
            for side in sides
        ),
        *(
            F.max(get_side_value(side, "completion_rate")).alias(f"{side}_rate")
            for side in sides
        ),
    )
    difference_sql = """CASE
        WHEN warehouse_rows = 0 THEN 'ONLY_JOB'
        WHEN job_rows = 0 THEN 'ONLY_WAREHOUSE'
        WHEN job_rows != warehouse_rows THEN 'ROW_COUNT'
        WHEN job_minutes IS DISTINCT FROM warehouse_minutes THEN 'MINUTES'
        WHEN job_rate IS DISTINCT FROM warehouse_rate THEN 'RATE' END AS difference"""
    compared = metrics.selectExpr("event_id", difference_sql, "* EXCEPT (event_id)")
    return compared.filter("difference IS NOT NULL")
