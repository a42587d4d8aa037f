"""Main ingestion job: validate daily viewing events, enrich the valid ones and write a summary."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.layout import (
    EVENT_DATASETS,
    CsvDelivery,
    OutputPaths,
    reading_inputs,
    require_non_empty,
)
from airtally.operators.day_lots import DAY_VERSIONS, daily_plays, in_day_lots
from airtally.operators.enrichment import enrich_events, filter_usable_versions
from airtally.operators.matching import airtime
from airtally.operators.reports import validation_summary
from airtally.operators.staging import (
    stage_events,
    stage_programs,
    stage_schedule,
    apply_with_compact_times,
)
from airtally.operators.validation import (
    match_and_validate,
    match_schedule,
    get_policy_rules,
    split_valid,
    validate_events,
)
from airtally.policy import STANDARD, Policy
from airtally.session import cached, run_concurrently
from airtally.sources.csv_files import write_csv
from airtally.sources.event_days import write_by_day
from airtally.sources.summaries import write_summary

INPUTS = ("viewing_events", "broadcast_schedule", "program_metadata")


def validate(
    events: DataFrame, schedule: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Stage the raw events and schedule, and return every event with its validation result."""
    airtime_df = airtime(stage_schedule(schedule, policy.zone))
    return match_and_validate(stage_events(events, policy.zone), airtime_df, policy)


def enrich(
    validated_df: DataFrame, metadata: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Enrich valid events with their program version from the raw metadata and derived metrics."""
    return enrich_events(
        validated_df.filter("is_valid"), stage_programs(metadata), policy
    )


@contextmanager
def event_datasets(
    events: DataFrame,
    schedule: DataFrame,
    metadata: DataFrame,
    policy: Policy = STANDARD,
) -> Iterator[dict[str, DataFrame]]:
    """Build the valid, invalid and enriched datasets from raw tables and yield them by name.

    All three are grouped by `event_day` in one shared shuffle, and their common input stays cached
    for writes inside the context. Validation results and raw timestamps in the standard format are
    added after the shuffle, so they are never shuffled.
    """
    staged_df = stage_events(events, policy.zone)
    daily_plays_df = daily_plays(staged_df)
    versions_df = filter_usable_versions(stage_programs(metadata), policy)
    airtime_df = airtime(stage_schedule(schedule, policy.zone))
    matched_df = apply_with_compact_times(
        staged_df,
        lambda df: in_day_lots(
            match_schedule(df, airtime_df, policy), daily_plays_df, versions_df
        ),
    )
    validated_df = validate_events(matched_df, get_policy_rules(policy))
    with cached(
        validated_df.selectExpr("* EXCEPT (event_day)", "event_day")
    ) as cached_df:
        valid_df, invalid_df = split_valid(cached_df)
        datasets = (
            valid_df,
            invalid_df,
            enrich_events(valid_df, F.col(DAY_VERSIONS), policy),
        )
        yield {
            name: df.drop(DAY_VERSIONS) for name, df in zip(EVENT_DATASETS, datasets)
        }


def ingest(
    events: DataFrame,
    schedule: DataFrame,
    metadata: DataFrame,
    outputs: OutputPaths,
    csv_copies: bool = False,
    policy: Policy = STANDARD,
) -> None:
    """Overwrite the valid, invalid and enriched datasets and the summary from raw tables.

    The datasets are partitioned by `event_day` so that individual days can be reprocessed. The
    summary is computed from the written datasets and is saved last.
    """
    spark = events.sparkSession

    def write_dataset(name: str, df: DataFrame) -> DataFrame:
        written_df = write_by_day(df, outputs.parquet(name))
        if csv_copies:
            write_csv(written_df, outputs.csv(name))
        return written_df

    with reading_inputs(), event_datasets(
        events, schedule, metadata, policy
    ) as datasets:
        write_tasks = (partial(write_dataset, *dataset) for dataset in datasets.items())
        valid_df, invalid_df, enriched_df = run_concurrently(spark, *write_tasks)
    write_summary(
        validation_summary(valid_df.union(invalid_df), enriched_df), outputs.summary
    )


def require_versions(metadata: DataFrame, policy: Policy) -> None:
    """Raise `InputError` if the raw metadata has no program version usable under the policy."""
    require_non_empty(
        program_metadata=metadata,
        plausible_program_versions=filter_usable_versions(
            stage_programs(metadata), policy
        ),
    )


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    csv_copies: bool = False,
    policy: Policy = STANDARD,
    multiline: bool = False,
) -> OutputPaths:
    """Ingest the three CSV inputs in `data_dir` into `output_dir`.

    Raises `InputError` before overwriting anything if an input is missing, malformed or
    empty, or if no program version is usable under the policy.
    """
    delivery = CsvDelivery(data_dir, multiline)
    outputs = OutputPaths(output_dir)
    events, schedule, metadata = delivery.verify(spark, *INPUTS)
    require_non_empty(viewing_events=events, broadcast_schedule=schedule)
    require_versions(metadata, policy)
    ingest(events, schedule, metadata, outputs, csv_copies, policy)
    return outputs
