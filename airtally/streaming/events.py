"""Streaming jobs that clean and route viewing events."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.clock import DAY, add_seconds
from airtally.jobs.corrections import CorrectedEvents
from airtally.jobs.layout import ENRICHED_EVENTS, INVALID_EVENTS, VALID_EVENTS
from airtally.operators.enrichment import enrich_events
from airtally.operators.joins import skew_safe_join
from airtally.operators.reports import validation_counts
from airtally.operators.staging import nullify_empty, stage_events, stage_programs
from airtally.operators.validation import split_valid
from airtally.session import cached, run_concurrently
from airtally.sources.versioned import AppendLog
from airtally.streaming.base import StreamingJob, ValidatingJob
from airtally.workspace import store

ROUTES = ("on_time_events", "late_events", "undated_events")


class Ingestion(ValidatingJob):
    """Validate and enrich incoming events, and record validation counts for each batch."""

    standing = ("broadcast_schedule", "program_metadata")

    def __init__(
        self, spark: SparkSession, folder: str, schedule: DataFrame, metadata: DataFrame
    ):
        super().__init__(spark, folder, schedule)
        self._programs = store(stage_programs(metadata), "programs")
        self.valid = AppendLog(spark, f"{folder}/{VALID_EVENTS}")
        self.invalid = AppendLog(spark, f"{folder}/{INVALID_EVENTS}")
        self.enriched = AppendLog(spark, f"{folder}/{ENRICHED_EVENTS}")
        self.counts = AppendLog(spark, f"{folder}/batch_counts")

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        with cached(self.validated(batch_df)) as validated_df:
            valid_df, invalid_df = split_valid(validated_df)
            counts_df = validation_counts(validated_df).withColumn(
                "batch", F.lit(version)
            )
            run_concurrently(
                self.spark,
                partial(self.valid.append, valid_df, version),
                partial(self.invalid.append, invalid_df, version),
                partial(
                    self.enriched.append,
                    enrich_events(valid_df, self._programs),
                    version,
                ),
                partial(self.counts.append, counts_df, version),
            )

    def result(self) -> DataFrame:
        return self.enriched.read()


class Deduplication(StreamingJob):
    """Deduplicate raw events, emitting each one in the first batch that contains it.

    Previously seen rows need point lookups, so they are kept in the state store. `dropDuplicates`
    would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side first. A row is new when its earliest and latest batch timestamps are equal.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = AppendLog(spark, f"{folder}/distinct_events")

    def transform(self, stream: DataFrame) -> DataFrame:
        columns = schemas.VIEWING_EVENTS.names
        timestamped_df = nullify_empty(stream).withColumn(
            "batch_time", F.current_timestamp()
        )
        return timestamped_df.groupBy(*columns).agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new")
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.events.append(batch_df.filter("is_new").drop("is_new"), version)

    def result(self) -> DataFrame:
        return self.events.read()


class LateEventRouting(StreamingJob):
    """Route each event to the on-time, late or undated output. Loads must arrive in order.

    A load's cutoff is the latest start time across all earlier loads, minus `grace_seconds`. Unlike
    a watermark, it advances per load rather than per batch, and late events are kept for backfill.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_seconds: int = DAY):
        super().__init__(spark, folder)
        self.grace_seconds = grace_seconds
        self.routes = {route: AppendLog(spark, f"{folder}/{route}") for route in ROUTES}
        self._loads = AppendLog(spark, f"{folder}/latest_starts")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stage_events(stream)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        on_time, late, undated = ROUTES
        route = (
            F.when(F.isnull("start_time_ts"), undated)
            .when(F.expr("start_time_ts < cutoff"), late)
            .otherwise(on_time)
        )
        with cached(batch_df):
            # Broadcast the cutoffs (one row per day). A shuffle would send each load to one task.
            cutoffs = F.broadcast(self._cutoffs(batch_df, version))
            events = skew_safe_join(batch_df, cutoffs, ["load_date"], "left")
            writes = (
                partial(output.append, events.filter(route == name), version)
                for name, output in self.routes.items()
            )
            run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        """Return each load's cutoff and its event count per output."""
        route_dfs = (
            output.read().select("load_date", "cutoff", F.lit(name).alias("route"))
            for name, output in self.routes.items()
        )
        counts = (F.count_if(F.col("route") == name).alias(name) for name in ROUTES)
        return (
            reduce(DataFrame.union, route_dfs)
            .groupBy("load_date", "cutoff")
            .agg(*counts)
        )

    def _cutoffs(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Record this batch's latest start times and return the cutoff for every load date seen."""
        latest_start = F.max("start_time_ts").alias("start_time_ts")
        batch_starts = self._loads.append(
            batch_df.groupBy("load_date").agg(latest_start), version
        )
        all_starts = self._loads.read(version + 1, batch_starts.schema)
        loads = all_starts.groupBy("load_date").agg(latest_start)
        prior_loads_window = Window.orderBy("load_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = add_seconds(
            F.max("start_time_ts").over(prior_loads_window), -self.grace_seconds
        )
        return loads.select("load_date", cutoff.alias("cutoff"))


class Corrections(StreamingJob):
    """Apply redelivered event files to a table seeded from `raw_events`. Each must arrive whole."""

    streamed = ("event_csv_lines",)
    standing = ("viewing_events",)

    def __init__(self, spark: SparkSession, folder: str, raw_events: DataFrame):
        super().__init__(spark, folder)
        self.events = CorrectedEvents(spark, folder)
        self.events.initialize(raw_events)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.events.apply(batch_df, version)

    def result(self) -> DataFrame:
        return self.events.table.read().select(*schemas.VIEWING_EVENTS.names)
