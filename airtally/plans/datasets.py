"""Input datasets for queries, derived lazily from a directory of raw tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.analytics.channels import attribute_channels
from airtally.jobs import ingest
from airtally.operators import staging
from airtally.operators.dimension import build_change_history
from airtally.operators.matching import filter_linear_events
from airtally.operators.validation import validate_fields
from airtally.sources.tables import read_raw_parquet

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "content_id",
    "tenant",
    "event_type",
    "device_type",
    "start_time_ts",
    "end_time_ts",
    "has_schedule_match",
)
ENRICHED_COLUMNS = (
    *EVENT_COLUMNS,
    "program_id",
    "title",
    "genre",
    "program_duration_minutes",
    "viewing_duration_minutes",
    "completion_rate",
)


@dataclass
class Datasets:
    """The raw tables in `data_dir` and the datasets derived from them under the standard policy."""

    spark: SparkSession
    data_dir: str
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def raw(self, table: str) -> DataFrame:
        """Return a raw table, memoized so its files are listed and checked only once."""
        if table not in self._opened:
            self._opened[table] = read_raw_parquet(self.spark, self.data_dir, table)
        return self._opened[table]

    def events(self) -> DataFrame:
        """Return the staged viewing events."""
        return staging.stage_events(self.raw("viewing_events"))

    def partner_events(self) -> DataFrame:
        """Return the staged events reported by partner apps and set-top boxes."""
        return staging.stage_events(self.raw("partner_events"))

    def schedule(self) -> DataFrame:
        """Return the staged broadcast slots."""
        return staging.stage_schedule(self.raw("broadcast_schedule"))

    def programs(self) -> DataFrame:
        """Return the staged program versions."""
        return staging.stage_programs(self.raw("program_metadata"))

    def snapshots(self) -> DataFrame:
        """Return the staged catalog snapshots."""
        return staging.stage_snapshots(self.raw("program_snapshots"))

    def dimension(self) -> DataFrame:
        """Return the compact SCD Type 2 program dimension."""
        return build_change_history(self.snapshots())

    def validated(self) -> DataFrame:
        """Return all events with their validation results."""
        return ingest.validate(
            self.raw("viewing_events"), self.raw("broadcast_schedule")
        )

    def valid(self) -> DataFrame:
        """Return the events that pass validation."""
        return self.validated().filter("is_valid")

    def enriched(self) -> DataFrame:
        """Return the valid events enriched with program versions and viewing metrics."""
        return ingest.enrich(self.validated(), self.raw("program_metadata"))

    def attributed(self) -> DataFrame:
        """Join valid linear events to their slots. The join itself enforces the schedule rule."""
        linear_df = staging.stage_events(
            filter_linear_events(self.raw("viewing_events"))
        )
        return attribute_channels(
            validate_fields(linear_df).filter("is_valid"), self.schedule()
        )


def cast_to_string(df: DataFrame, *columns: str) -> DataFrame:
    """Cast dates or timestamps to string, as many clients cannot represent the 9999 end date."""
    return df.withColumns({column: F.col(column).cast("string") for column in columns})
