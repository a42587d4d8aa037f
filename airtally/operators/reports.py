"""Run summary and data quality dashboard metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import event_day, exact_sum, viewing_minutes
from airtally.operators.enrichment import with_versions

# The keys of the JSON summary.
COUNT_COLUMNS = ("total_events_processed", "valid_events", "invalid_events")
TOP_PROGRAMS_COLUMN = "top_3_programs_by_viewing_duration"

UNKNOWN_PROGRAM = "UNKNOWN_PROGRAM"


def validation_counts(validated: DataFrame) -> DataFrame:
    """Return one row with the total, valid and invalid event counts."""
    counts = F.count("*"), F.count_if("is_valid"), F.count_if(~F.col("is_valid"))
    return validated.agg(
        *(count.alias(name) for name, count in zip(COUNT_COLUMNS, counts, strict=True))
    )


def program_minutes(enriched: DataFrame) -> DataFrame:
    """Sum viewing minutes per program. Events with no program version are grouped under null."""
    total = exact_sum("viewing_duration_minutes").alias("total_viewing_minutes")
    return enriched.groupBy("program_id").agg(total)


def _aggregate_top_programs(enriched: DataFrame, k: int) -> DataFrame:
    """Return one row with the `k` most watched programs as a sorted array."""
    sort_key = F.expr(
        "struct(isnull(total_viewing_minutes), -total_viewing_minutes,"
        " isnull(program_id), program_id) AS place"
    )
    entry = F.struct("program_id", "total_viewing_minutes").alias("entry")
    top_k = program_minutes(enriched).select(sort_key, entry).orderBy("place").limit(k)
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", "entry")))
    return top_k.agg(sorted_entries["entry"].alias(TOP_PROGRAMS_COLUMN))


def explode_top_programs(summary: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per top program, with its `top_rank` and the summary's other columns."""
    other_cols = [name for name in summary.columns if name != TOP_PROGRAMS_COLUMN]
    entries = summary.select(
        *other_cols, F.posexplode_outer(TOP_PROGRAMS_COLUMN).alias("position", "entry")
    )
    ranked = entries.selectExpr("position + 1 AS top_rank", "entry.*", *other_cols)
    return ranked if keep_empty else ranked.dropna(subset="top_rank")


def top_programs(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` programs by viewing minutes. Ties go to the smaller id; nulls sort last."""
    return explode_top_programs(_aggregate_top_programs(enriched, k))


def validation_summary(validated: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return the one-row run summary: the event counts and the three most watched programs."""
    return validation_counts(validated).withColumn(
        TOP_PROGRAMS_COLUMN, _aggregate_top_programs(enriched, 3).scalar()
    )


def daily_program_totals(validated: DataFrame) -> DataFrame:
    """Aggregate `events` and `viewing_duration_minutes` by validation result, content and day.

    Program versions change at midnight, so these totals can be joined to them instead of the
    individual events. `start_time_ts` is midnight at the start of the day.
    """
    day_start = event_day().cast("timestamp_ntz").alias("start_time_ts")
    total_minutes = exact_sum(viewing_minutes("start_time_ts", "end_time_ts"))
    return validated.groupBy("is_valid", "content_id", day_start).agg(
        F.count("*").alias("events"), total_minutes.alias("viewing_duration_minutes")
    )


def summary_from_totals(totals: DataFrame, programs: DataFrame) -> DataFrame:
    """Build the standard policy's `validation_summary` from daily totals and program versions."""
    count_exprs = "events", "if(is_valid, events, 0)", "if(is_valid, 0, events)"
    counts = (
        f"coalesce(sum({expr}), 0) AS {name}"
        for name, expr in zip(COUNT_COLUMNS, count_exprs)
    )
    enriched = with_versions(totals.filter("is_valid"), programs)
    return totals.selectExpr(*counts).withColumn(
        TOP_PROGRAMS_COLUMN, _aggregate_top_programs(enriched, 3).scalar()
    )


def invalid_ratio() -> Column:
    """Return the fraction of invalid events in a summary, or null if there are no events."""
    total = F.col("total_events_processed")
    return F.when(total > 0, F.col("invalid_events") / total)


def quality_kpis(summary: DataFrame) -> DataFrame:
    """Add `valid_percent` (0 if there are no events) and `valid_minus_invalid`."""
    total, valid, invalid = map(F.col, COUNT_COLUMNS)
    valid_percent = F.when(total > 0, valid * 100.0 / total).when(total <= 0, 0.0)
    return summary.withColumns(
        {
            "valid_percent": valid_percent,
            "valid_minus_invalid": F.try_subtract(valid, invalid),
        }
    )


def top_programs_table(summary: DataFrame) -> DataFrame:
    """Explode each summary's top programs into rows with a `program_label` for charting."""
    label = F.coalesce("program_id", F.lit(UNKNOWN_PROGRAM))
    return explode_top_programs(summary).withColumn("program_label", label)


def events_by_tenant(enriched: DataFrame) -> DataFrame:
    """Count enriched rows per non-null tenant, sorted by descending count."""
    counts = (
        enriched.dropna(subset="tenant")
        .groupBy("tenant")
        .agg(F.count("*").alias("events"))
    )
    return counts.orderBy(F.desc("events"), "tenant")


def dashboard_metrics(summary: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return all dashboard metrics in long format: `(panel, place, label, figure)`."""
    kpis = quality_kpis(summary).selectExpr(
        "'kpi' AS panel",
        """stack(5,
            1, 'total_events', double(total_events_processed),
            2, 'valid_events', double(valid_events),
            3, 'invalid_events', double(invalid_events),
            4, 'valid_minus_invalid', double(valid_minus_invalid),
            5, 'valid_percent', valid_percent) AS (place, label, figure)""",
    )
    program_metrics = top_programs_table(summary).selectExpr(
        "'top_programs'", "top_rank", "program_label", "total_viewing_minutes"
    )
    # Enriched events are valid, so the collected array is bounded by the number of allowed tenants.
    sorted_tenant_counts = events_by_tenant(enriched).selectExpr(
        "sort_array(collect_list(struct(-events, tenant, events))) AS bars"
    )
    tenant_metrics = sorted_tenant_counts.selectExpr(
        "posexplode(bars) AS (position, bar)"
    ).selectExpr(
        "'events_by_tenant'", "position + 1", "bar.tenant", "double(bar.events)"
    )
    return kpis.union(program_metrics).union(tenant_metrics)
