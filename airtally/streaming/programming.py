"""Streaming jobs for the broadcast schedule and the program catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.dimension import RefreshedDimension
from airtally.jobs.schedule import StoredSchedule
from airtally.operators.matching import (
    AIRED_PROGRAM_KEY,
    EVENT_SLOT_JOIN_KEYS,
    SLOT_INTERVAL,
    event_slot_pairs,
    prefilter_events_by_schedule,
    filter_linear_events,
)
from airtally.operators.overlaps import CHANNEL_KEY
from airtally.operators.staging import stage_events, stage_schedule
from airtally.session import cached, run_concurrently
from airtally.sources.days import IntervalColumns, build_overlap_day_filter
from airtally.sources.versioned import AppendLog
from airtally.streaming.base import StreamingJob


class ProgramDimension(StreamingJob):
    """Maintain the compacted program dimension from catalog snapshots arriving in any order."""

    streamed = ("program_snapshots",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.dimension = RefreshedDimension(spark, folder)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.dimension.load(batch_df, version)

    def result(self) -> DataFrame:
        return self.dimension.table.read()


class ScheduleConflicts(StreamingJob):
    """Report each pair of overlapping slots in the batch where the second slot arrives."""

    streamed = ("broadcast_schedule",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.schedule = StoredSchedule(spark, folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stage_schedule(stream)
            .select(*CHANNEL_KEY, "schedule_id", *SLOT_INTERVAL)
            .dropna()
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.schedule.report_overlaps(
            self.schedule.add_slots(batch_df, version), version
        )

    def result(self) -> DataFrame:
        return self.schedule.overlaps.read()


class ScheduleMatching(StreamingJob):
    """Join a stream of linear events to a stream of slots, where either side may arrive first.

    New events are joined to all slots seen so far, and new slots to events from earlier batches,
    so each pair is emitted once. Both reads are pruned to the days that the batch overlaps.
    """

    streamed = ("viewing_events", "broadcast_schedule")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.matches = AppendLog(spark, f"{folder}/schedule_matches")
        self._plays = AppendLog(
            spark, f"{folder}/plays", IntervalColumns("start_time_ts", "start_time_ts")
        )
        self._slots = AppendLog(
            spark, f"{folder}/slots", IntervalColumns(*SLOT_INTERVAL)
        )

    def transform(self, events: DataFrame, schedule: DataFrame) -> DataFrame:
        play_struct = F.struct(
            "event_id", "event_type", *EVENT_SLOT_JOIN_KEYS, "start_time_ts"
        ).alias("play")
        slot_struct = F.struct(
            "schedule_id", "channel_id", *AIRED_PROGRAM_KEY, *SLOT_INTERVAL
        ).alias("slot")
        plays = (
            stage_events(filter_linear_events(events))
            .dropna(subset="start_time_ts")
            .select(play_struct)
        )
        slots = (
            stage_schedule(schedule).dropna(subset=SLOT_INTERVAL).select(slot_struct)
        )
        return plays.unionByName(slots, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            new_plays, new_slots = run_concurrently(
                self.spark,
                lambda: self._plays.append(
                    batch_df.dropna(subset="play").select("play.*"), version
                ),
                lambda: self._slots.append(
                    batch_df.dropna(subset="slot").select("slot.*"), version
                ),
            )
        play_day_filter = build_overlap_day_filter(
            new_plays, "start_time_ts", "start_time_ts"
        )
        slot_day_filter = build_overlap_day_filter(new_slots, *SLOT_INTERVAL)
        slots = self._slots.read(version + 1, new_slots.schema, play_day_filter)
        prior_plays = prefilter_events_by_schedule(
            self._plays.read(version, new_plays.schema, slot_day_filter), new_slots
        )
        new_play_matches = event_slot_pairs(new_plays, slots)
        new_slot_matches = event_slot_pairs(prior_plays, new_slots)
        self.matches.append(new_play_matches.union(new_slot_matches), version)

    def result(self) -> DataFrame:
        return self.matches.read()
