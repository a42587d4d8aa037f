"""Data quality issues in the program catalog and the viewing events they affect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.measures import event_day, exact_sum
from airtally.operators.dimension import TRACKED_COLUMNS
from airtally.operators.joins import skew_safe_join
from airtally.operators.staging import filter_plausible_validity


def _get_valid_versions(programs: DataFrame) -> DataFrame:
    plausible_versions = filter_plausible_validity(programs)
    return plausible_versions.filter(
        "program_id IS NOT NULL AND valid_from <= valid_to"
    )


def find_coverage_gaps(enriched: DataFrame, programs: DataFrame) -> DataFrame:
    """Aggregate the events with no matching program version by `content_id` and `cause`."""
    by_program = filter_plausible_validity(programs).groupBy(
        F.col("program_id").alias("content_id")
    )
    validity_ranges = by_program.agg(
        F.min("valid_from").alias("known_from"), F.max("valid_to").alias("known_to")
    )
    unmatched = enriched.filter("program_id IS NULL").withColumn(
        "event_day", event_day()
    )
    cause = F.expr("""CASE
        WHEN content_id IS NULL THEN 'NO_CONTENT_ID'
        WHEN event_day IS NULL THEN 'NO_START'
        WHEN known_from IS NULL THEN 'UNKNOWN_PROGRAM'
        WHEN event_day < known_from THEN 'BEFORE_FIRST'
        WHEN event_day > known_to THEN 'AFTER_LAST'
        ELSE 'BETWEEN_VERSIONS' END AS cause""")
    joined = skew_safe_join(unmatched, validity_ranges, ["content_id"], "left")
    return joined.groupBy("content_id", cause).agg(
        F.count("*").alias("events"),
        exact_sum("viewing_duration_minutes").alias("total_viewing_minutes"),
        F.min("event_day").alias("first_day"),
        F.max("event_day").alias("last_day"),
    )


def find_version_conflicts(programs: DataFrame) -> DataFrame:
    """Return the date ranges in which a program has no version (GAP) or several (OVERLAP).

    Enrichment leaves events in a gap without metadata and duplicates events in an overlap. Only
    dates on which the version count changes are processed, with one row per date.
    """
    boundaries = _get_valid_versions(programs).selectExpr(
        "program_id",
        "stack(2, valid_from, 1, date_add(valid_to, 1), -1) AS (from_day, step)",
    )
    changes = boundaries.groupBy("program_id", "from_day").agg(
        F.sum("step").alias("change")
    )
    program_window = Window.partitionBy("program_id").orderBy("from_day")
    date_ranges = changes.filter("change != 0").withColumns(
        {
            "to_day": F.date_sub(F.lead("from_day").over(program_window), 1),
            "versions": F.sum("change").over(program_window),
        }
    )
    problem_sql = "if(versions = 0, 'GAP', 'OVERLAP') AS problem"
    conflicts = date_ranges.filter("versions != 1 AND to_day IS NOT NULL")
    return conflicts.selectExpr(
        "program_id", "from_day", "to_day", problem_sql, "versions"
    )


def detect_snapshot_drift(dimension: DataFrame, programs: DataFrame) -> DataFrame:
    """Return the date ranges and fields in which the dimension and versioned metadata differ."""
    catalog_versions = _get_valid_versions(programs).selectExpr(
        "program_id",
        "struct(title, genre, program_duration_minutes, valid_from, valid_to) listed",
    )
    dates_overlap = F.expr(
        "listed.valid_from <= valid_to AND valid_from <= listed.valid_to"
    )
    pairs = skew_safe_join(
        dimension, catalog_versions.distinct(), ["program_id"], where=dates_overlap
    )
    compared = pairs.selectExpr(
        "program_id",
        "greatest(valid_from, listed.valid_from) AS from_day",
        "least(valid_to, listed.valid_to) AS to_day",
        "program_title IS DISTINCT FROM listed.title AS title_differs",
        "genre IS DISTINCT FROM listed.genre AS genre_differs",
        "program_duration_minutes IS DISTINCT FROM listed.program_duration_minutes length_differs",
    )
    return compared.filter(
        "title_differs OR genre_differs OR length_differs"
    ).distinct()


def _build_bitemporal_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per program, snapshot date and load date.

    The `next` column holds the following snapshot date and its earliest load date.
    """
    snapshot_loads = (
        snapshots.dropna(subset=["program_id", "snapshot_date"])
        .groupBy("program_id", "snapshot_date", F.col("load_date").alias("known_on"))
        .agg(F.max(F.struct(*TRACKED_COLUMNS)).alias("values"))
    )
    program_window = Window.partitionBy("program_id").orderBy(
        F.unix_date("snapshot_date").desc()
    )
    later_days_window = program_window.rangeBetween(Window.unboundedPreceding, -1)
    return snapshot_loads.withColumn(
        "next", F.min(F.struct("snapshot_date", "known_on")).over(later_days_window)
    )


def find_restated_events(valid: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the events whose title, genre or length was restated after their load date.

    Events with the same program, start date and load date share one point-in-time lookup. A
    snapshot is a candidate only until the next one is both effective and loaded, which leaves
    about one candidate per lookup key.
    """
    lookup_key = ["content_id", "event_day", "load_date"]
    events = valid.select(
        "event_id", "content_id", "start_time_ts", event_day(), "load_date"
    )
    is_candidate = F.expr(
        """snapshot_date <= event_day
        AND (next IS NULL OR next.snapshot_date > event_day OR next.known_on > load_date)"""
    )
    candidates = skew_safe_join(
        events.select(*lookup_key).distinct(),
        _build_bitemporal_snapshots(snapshots),
        {"content_id": "program_id"},
        where=is_candidate,
    )
    latest_sql = "max(struct(snapshot_date, values))"
    versions = candidates.groupBy(*lookup_key).agg(
        F.expr(f"({latest_sql} FILTER (WHERE known_on <= load_date)).values AS old"),
        F.expr(f"{latest_sql}.values AS new"),
    )
    has_changed = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}" for name in TRACKED_COLUMNS
    )
    version_exprs = (
        f"{side}.{name} AS {side}_{label}"
        for name, label in zip(
            TRACKED_COLUMNS, ("title", "genre", "length"), strict=True
        )
        for side in ("old", "new")
    )
    restated = skew_safe_join(events, versions.filter(has_changed), lookup_key)
    return restated.selectExpr(
        "event_id", "content_id", "start_time_ts", "load_date", *version_exprs
    )
