"""Upsert correction files into a table with one row per event."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import corrections
from airtally.session import cached
from airtally.sources.versioned import AppendLog, MergeTable


class CorrectedEvents:
    """An events table tracking each row's latest correction line, plus a log of rejected lines."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = MergeTable(spark, f"{base_dir}/events", ["event_id"])
        self.rejected = AppendLog(spark, f"{base_dir}/rejected_lines")

    def initialize(self, raw_events: DataFrame) -> None:
        """Write each event's most recently loaded row as version 0, unless the table exists."""
        if self.table.next_version() == 0:
            self.table.replace(corrections.latest_loaded(raw_events))

    def apply(self, lines: DataFrame, version: int | None = None) -> None:
        """Upsert complete files, passed as numbered lines, and quarantine the invalid lines.

        Files may be replayed or arrive out of order: an older line never overwrites a newer one.
        """
        version = self.table.next_version() if version is None else version
        with cached(corrections.parse_event_lines(lines)) as parsed:
            self.rejected.append(corrections.rejected_lines(parsed), version)
            latest = corrections.latest_corrections(parsed)
            existing = self.table.read(version, latest.schema)
            self.table.merge(corrections.newer_than_stored(latest, existing), version)
