"""Queries that stage, validate, enrich, correct and reprocess viewing events."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.errors import GateFailure
from airtally.functions.measures import exact_sum
from airtally.jobs import backfill, ingest
from airtally.jobs.corrections import CorrectedEvents
from airtally.jobs.daily import DailyRun
from airtally.jobs.deliveries import DeliveryRun
from airtally.jobs.layout import (
    ENRICHED_EVENTS,
    EVENT_DATASETS,
    INVALID_EVENTS,
    CsvDelivery,
    OutputPaths,
)
from airtally.operators import corrections
from airtally.operators.joins import skew_safe_join
from airtally.operators.staging import has_plausible_validity
from airtally.plans.datasets import (
    ENRICHED_COLUMNS,
    EVENT_COLUMNS,
    Datasets,
    cast_to_string,
)
from airtally.policy import LEGACY, STANDARD, Policy
from airtally.sources import tables
from airtally.sources.csv_files import read_csv, write_csv
from airtally.sources.event_days import is_among
from airtally.sources.replay import deliver_as_csv
from airtally.workspace import checkpoint, new_scratch_dir

RAW_EVENT_COLUMNS = schemas.VIEWING_EVENTS.names


def check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered table is empty."""
    datasets = Datasets(spark, data_dir)
    return tables.check_inputs(
        **{table: datasets.raw(table) for table in schemas.DELIVERED_SCHEMAS}
    )


def stage_viewing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw events' timestamps and register the result as the `stg_viewing_events` view."""
    staged_df = Datasets(spark, data_dir).events().drop("load_date")
    return tables.materialize(staged_df, "stg_viewing_events", "view")


def stage_broadcast_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all broadcast slots with parsed timestamps."""
    schedule_df = Datasets(spark, data_dir).schedule()
    return schedule_df.drop("broadcast_start", "broadcast_end", "load_date")


def stage_program_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog snapshots with parsed durations and snapshot dates."""
    return Datasets(spark, data_dir).snapshots()


def stage_program_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged program versions, flagging whether their validity bounds are plausible."""
    programs_df = (
        Datasets(spark, data_dir).programs().drop("valid_from_ts", "valid_to_ts")
    )
    flagged_df = programs_df.withColumn("is_plausible", has_plausible_validity())
    return cast_to_string(flagged_df, "valid_from", "valid_to")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its schedule match flag, validation result and failure reasons."""
    validated_df = Datasets(spark, data_dir).validated()
    return validated_df.select(*EVENT_COLUMNS, "validation_reason", "is_valid")


def ingest_validate_enrich(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Run the ingest job on a CSV export of the raw tables and return the enriched events."""
    delivery_dir = deliver_as_csv(spark, data_dir, *ingest.INPUTS)
    output_dir = new_scratch_dir(spark, "ingest")
    outputs = ingest.run_ingest(
        spark, delivery_dir, output_dir, policy=policy, multiline=True
    )
    return spark.read.parquet(outputs.parquet(ENRICHED_EVENTS)).select(
        *ENRICHED_COLUMNS
    )


def ingest_legacy_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job with the legacy script's rules, for comparison with its outputs."""
    return ingest_validate_enrich(spark, data_dir, LEGACY)


def daily_run(
    spark: SparkSession, data_dir: str, pause_after: str = "overlaps"
) -> DataFrame:
    """Run the daily pipeline through `pause_after`, resume it, and return its output manifest."""
    delivery = CsvDelivery(
        deliver_as_csv(spark, data_dir, *schemas.DELIVERED_SCHEMAS), multiline=True
    )
    run = DailyRun(
        spark, delivery, OutputPaths(new_scratch_dir(spark, "daily")), run_id="backfill"
    )
    with suppress(GateFailure):
        run.run(stop_after=pause_after)
        run.run()
    return run.manifest()


def daily_delivery_run(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2025, 3, 12), date(2025, 3, 13)),
) -> DataFrame:
    """Replay the tables as incremental deliveries to one output location and report each outcome.

    Each of `cutoff_dates` is the last load date of a delivery. A final delivery contains the rest.
    """
    outputs = OutputPaths(new_scratch_dir(spark, "store"))
    outcomes = []
    delivery_number_col = sum(
        ((F.col("load_date") > cutoff).cast("int") for cutoff in cutoff_dates), F.lit(1)
    )
    for delivery_number in range(1, len(cutoff_dates) + 2):
        delivery_dir = deliver_as_csv(
            spark,
            data_dir,
            *schemas.DELIVERED_SCHEMAS,
            loads=delivery_number_col == delivery_number,
        )
        run = DeliveryRun(
            spark,
            CsvDelivery(delivery_dir, multiline=True),
            outputs,
            f"delivery-{delivery_number}",
        )
        with suppress(GateFailure):
            run.run()
        outcomes.append(run.outcome())
    return reduce(DataFrame.union, outcomes)


def export_invalid_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the invalid events to CSV for manual review, then read the export back."""
    schema = schemas.layout(schemas.VIEWING_EVENTS, validation_reason=schemas.STRING)
    invalid_df = Datasets(spark, data_dir).validated().filter("NOT is_valid")
    path = OutputPaths(new_scratch_dir(spark, "export")).csv(INVALID_EVENTS)
    write_csv(invalid_df.select(*schema.names), path)
    return read_csv(spark, path, schema, multiline=True)


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event correction files line by line and quarantine rejected lines."""
    parsed_df = corrections.parse_event_lines(
        Datasets(spark, data_dir).raw("event_csv_lines")
    )
    rejected_df = corrections.rejected_lines(parsed_df.filter("status != 'OK'"))
    tables.write_parquet(rejected_df, new_scratch_dir(spark, "quarantine"))
    return parsed_df.select("file_name", "line_no", "status", *RAW_EVENT_COLUMNS)


def upsert_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated events, upsert the corrections, and report each row's merge outcome."""
    datasets = Datasets(spark, data_dir)
    corrected_events = CorrectedEvents(spark, new_scratch_dir(spark, "corrections"))
    corrected_events.initialize(datasets.raw("viewing_events"))
    before_df = corrected_events.table.read()
    corrected_events.apply(datasets.raw("event_csv_lines"))
    merged_df = corrections.with_merge_outcome(
        corrected_events.table.read(schema=before_df.schema), before_df
    )
    return merged_df.select(*RAW_EVENT_COLUMNS, "outcome")


def _read_daily_totals(run: backfill.PublishedRun) -> DataFrame:
    """Snapshot the `valid`, `invalid` and `enriched` row counts and `minutes` per event day."""
    valid_df, invalid_df, enriched_df = map(run.dataset, EVENT_DATASETS)
    validated_df = valid_df.union(invalid_df).select("event_day", "is_valid")
    combined_df = validated_df.unionByName(
        enriched_df.select("event_day", "viewing_duration_minutes"), True
    )
    totals_df = combined_df.groupBy("event_day").agg(
        F.expr("count_if(is_valid) AS valid"),
        F.expr("count_if(NOT is_valid) AS invalid"),
        F.expr("count_if(is_valid IS NULL) AS enriched"),
        exact_sum("viewing_duration_minutes").alias("minutes"),
    )
    return checkpoint(totals_df)


def rerun_day_partitions(
    spark: SparkSession, data_dir: str, first_run_date: date = date(2025, 4, 6)
) -> DataFrame:
    """Ingest as of `first_run_date`, then backfill the partitions with late-arriving valid events.

    Returns each day's enriched row count before and after, and its total viewing minutes.
    """
    events_df, schedule_df, metadata_df = map(
        Datasets(spark, data_dir).raw, ingest.INPUTS
    )
    outputs = OutputPaths(new_scratch_dir(spark, "rerun"))
    is_on_time = F.col("load_date") <= first_run_date
    ingest.ingest(
        events_df.filter(is_on_time).drop("load_date"),
        schedule_df,
        metadata_df,
        outputs,
    )
    run = backfill.PublishedRun(outputs, schedule_df, metadata_df)
    before_df = _read_daily_totals(run).selectExpr(
        "event_day", "enriched AS first_run_rows"
    )
    affected_days = backfill.touched_days(events_df.filter(~is_on_time), schedule_df)
    run.add(events_df.filter(~is_on_time), f"after-{first_run_date}", affected_days)
    after_df = _read_daily_totals(run).selectExpr(
        "event_day", "enriched AS row_count", "minutes AS total_viewing_minutes"
    )
    report_df = skew_safe_join(
        after_df, before_df, ["event_day"], "left", nulls_match=True
    )
    report_df = report_df.filter("row_count > 0").fillna(0, "first_run_rows")
    return report_df.withColumn(
        "was_rerun", is_among(F.col("event_day"), affected_days)
    )


def republish_corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, apply corrections to its output in place, and compare daily totals.

    Only partitions that contain a correction or a superseded row are reprocessed.
    """
    datasets = Datasets(spark, data_dir)
    delivery_dir = deliver_as_csv(spark, data_dir, *ingest.INPUTS)
    outputs = ingest.run_ingest(
        spark, delivery_dir, new_scratch_dir(spark, "ingest"), multiline=True
    )
    run = backfill.PublishedRun(outputs, *map(datasets.raw, ingest.INPUTS[1:]))
    before_df = _read_daily_totals(run).selectExpr("event_day", "struct(*) AS old")
    affected_days = run.correct(datasets.raw("event_csv_lines"))
    after_df = _read_daily_totals(run).selectExpr("event_day", "struct(*) AS new")
    grouped_by_day = before_df.unionByName(after_df, True).groupBy("event_day")
    report_df = grouped_by_day.agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    ).selectExpr(
        "event_day",
        "coalesce(old.valid, 0) AS valid_before",
        "coalesce(old.invalid, 0) AS invalid_before",
        "coalesce(new.valid, 0) AS valid_after",
        "coalesce(new.invalid, 0) AS invalid_after",
        "coalesce(new.enriched, 0) AS enriched_after",
        "old.minutes AS minutes_before",
        "new.minutes AS minutes_after",
    )
    return report_df.withColumn(
        "was_rerun", is_among(F.col("event_day"), affected_days)
    )


def replay_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events with no slot at load time, then release those whose slot arrived later."""
    datasets = Datasets(spark, data_dir)
    quarantine = backfill.Quarantine(spark, new_scratch_dir(spark, "quarantine"))
    quarantine.admit(datasets.raw("viewing_events"), datasets.raw("broadcast_schedule"))
    return quarantine.replay(datasets.raw("broadcast_schedule")).selectExpr(
        "event_id",
        "tenant",
        "content_id",
        "start_time_ts",
        "load_date AS quarantined_on",
        "matched_on AS released_on",
        "datediff(matched_on, load_date) AS days_held",
    )
