"""Incremental schedule storage and overlap detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.layout import SCHEDULE_OVERLAPS
from airtally.operators.joins import skew_safe_join
from airtally.operators.matching import SLOT_INTERVAL
from airtally.operators.overlaps import CHANNEL_KEY, schedule_overlaps
from airtally.sources.days import IntervalColumns, build_overlap_day_filter
from airtally.sources.versioned import AppendLog


class StoredSchedule:
    """Append-only logs of the staged `slots` and the `overlaps` introduced by each load."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.slots = AppendLog(
            spark, f"{base_dir}/slots", IntervalColumns(*SLOT_INTERVAL)
        )
        self.overlaps = AppendLog(spark, f"{base_dir}/{SCHEDULE_OVERLAPS}")

    def add_slots(self, staged_df: DataFrame, version: int) -> DataFrame:
        """Append and return a load's slots.

        Slots with a null start or end time are dropped, as they can never match or overlap.
        """
        return self.slots.append(staged_df.dropna(subset=SLOT_INTERVAL), version)

    def report_overlaps(self, new_slots_df: DataFrame, version: int) -> None:
        """Append the overlaps among the new slots and between new and previously loaded slots."""
        channel_ranges_df = new_slots_df.groupBy(*CHANNEL_KEY).agg(
            F.min("broadcast_start_ts").alias("reach_from"),
            F.max("broadcast_end_ts").alias("reach_to"),
        )
        overlaps_range = F.expr(
            "reach_from < broadcast_end_ts AND broadcast_start_ts < reach_to"
        )
        existing_df = self.slots.read(
            version,
            new_slots_df.schema,
            build_overlap_day_filter(new_slots_df, *SLOT_INTERVAL),
        )
        candidates_df = skew_safe_join(
            existing_df, channel_ranges_df, CHANNEL_KEY, "left_semi", overlaps_range
        )
        self.overlaps.append(schedule_overlaps(new_slots_df, candidates_df), version)
