"""Incremental daily pipeline: each delivery adds only new rows to the stored datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.errors import InputError
from airtally.functions.measures import exact_sum
from airtally.jobs import layout, reporting
from airtally.jobs.dimension import RefreshedDimension
from airtally.jobs.ingest import enrich, require_versions
from airtally.jobs.layout import OutputPaths
from airtally.jobs.runs import ResumableRun
from airtally.jobs.schedule import StoredSchedule
from airtally.operators.gate import quality_gate
from airtally.operators.matching import airtime, filter_linear_events
from airtally.operators.reports import validation_summary
from airtally.operators.staging import (
    stage_events,
    stage_schedule,
    apply_with_compact_times,
)
from airtally.operators.validation import match_and_validate, split_valid
from airtally.session import cached, run_concurrently
from airtally.sources import files
from airtally.sources.days import build_overlap_day_filter
from airtally.sources.summaries import read_summary, write_summary
from airtally.sources.tables import write_parquet
from airtally.sources.versioned import AppendLog


class VersionedStore:
    """Datasets accumulated across deliveries. Run n writes version n of every dataset."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.valid = AppendLog(spark, f"{base_dir}/{layout.VALID_EVENTS}")
        self.invalid = AppendLog(spark, f"{base_dir}/{layout.INVALID_EVENTS}")
        self.enriched = AppendLog(spark, f"{base_dir}/{layout.ENRICHED_EVENTS}")
        self.schedule = StoredSchedule(spark, base_dir)
        self.dimension = RefreshedDimension(spark, base_dir)


@dataclass(frozen=True)
class DeliveryRun(ResumableRun):
    """Load one delivery into the `VersionedStore` in the output directory and write its reports.

    A delivery contains the full `program_metadata` plus any new events, slots and snapshots. Its
    events are validated against all slots loaded so far; earlier events are not revalidated.
    The `run_id` identifies the delivery, so reruns are idempotent. A failed quality gate does not
    block later runs, but a run that stopped before writing all its data does.
    """

    @cached_property
    def store(self) -> VersionedStore:
        """The versioned datasets shared by all runs."""
        return VersionedStore(self.spark, self.outputs.folder)

    @property
    def reports(self) -> OutputPaths:
        """The output paths for this run's summary, dashboard metrics and quality gate results."""
        return OutputPaths(f"{self.outputs.folder}/reports/{self.run_id}")

    @cached_property
    def number(self) -> int:
        """This run's 1-based sequence number in the store, allocated on first access."""
        markers = files.matching(self.spark, f"{self.outputs.folder}/_runs/*/number/*")
        run_numbers = {
            marker.split("/")[-3]: int(marker.split("/")[-1]) for marker in markers
        }
        if self.run_id in run_numbers:
            return run_numbers[self.run_id]
        if run_numbers and self.store.dimension.table.next_version() <= len(
            run_numbers
        ):
            raise InputError(
                f"the run {max(run_numbers, key=run_numbers.get)} must be finished first"
            )
        files.make_dirs(self.spark, f"{self._run_folder}/number/{len(run_numbers) + 1}")
        return len(run_numbers) + 1

    def outcome(self) -> DataFrame:
        """Return one row of event counts for this run and store metrics as of this run.

        Call after the quality gate has run.
        """
        enriched = self.store.enriched.read(self.number + 1)
        gate_results = self.spark.read.parquet(
            self.reports.parquet(layout.QUALITY_GATE)
        )
        failed_expr = (
            "array_join(sort_array(collect_list(if(passed, NULL, check_name))), ',')"
        )
        summary = read_summary(self.spark, self.reports.summary)
        version_count = self.store.dimension.table.read(self.number + 1).agg(
            F.count("*")
        )
        totals = F.count("*").alias("rows"), exact_sum(
            "viewing_duration_minutes"
        ).alias("minutes")
        checks = gate_results.selectExpr(
            "map_from_entries(collect_list(struct(check_name, observed))) AS observed",
            f"nullif({failed_expr}, '') AS failed_checks",
        )
        metrics = {
            "own": summary.selectExpr(
                "struct(total_events_processed, invalid_events)"
            ).scalar(),
            "stored": enriched.agg(F.struct(*totals)).scalar(),
            "dimension_versions": version_count.scalar(),
        }
        return checks.withColumns(metrics).selectExpr(
            f"{self.number} AS run_number",
            "own.total_events_processed AS delivered_events",
            "own.invalid_events",
            "stored.rows AS enriched_rows",
            "stored.minutes AS total_viewing_minutes",
            "bigint(observed['severe_overlaps']) AS severe_overlaps",
            "dimension_versions",
            "observed['metadata_completeness'] AS metadata_completeness",
            "failed_checks",
        )

    def _check_inputs(self) -> None:
        self.delivery.verify(self.spark, *schemas.DELIVERED_SCHEMAS)
        require_versions(self._input("program_metadata"), self.policy)

    def _tasks(self) -> dict[str, Callable[[], None]]:
        return {
            "overlaps": self._add_slots,
            "ingest": self._add_events,
            "dimension": self._add_snapshots,
            "dashboard": self._store_dashboard,
            "gate": self._check_gate,
        }

    def _input(self, table: str) -> DataFrame:
        return self.delivery.read(self.spark, table)

    def _slots(self) -> DataFrame:
        return stage_schedule(self._input("broadcast_schedule"), self.policy.zone)

    def _add_slots(self) -> None:
        schedule = self.store.schedule
        schedule.report_overlaps(
            schedule.add_slots(self._slots(), self.number), self.number
        )

    def _add_events(self) -> None:
        store = self.store
        events = stage_events(self._input("viewing_events"), self.policy.zone)
        day_filter = build_overlap_day_filter(
            filter_linear_events(events), "start_time_ts", "start_time_ts"
        )
        slots = store.schedule.slots.read(
            self.number + 1, self._slots().schema, day_filter
        )
        with cached(
            match_and_validate(events, airtime(slots), self.policy)
        ) as validated:
            valid, invalid = split_valid(validated)
            metadata = self._input("program_metadata")
            enriched = apply_with_compact_times(
                valid, lambda df: enrich(df, metadata, self.policy)
            )
            valid, invalid, enriched = run_concurrently(
                self.spark,
                partial(store.valid.append, valid, self.number),
                partial(store.invalid.append, invalid, self.number),
                partial(store.enriched.append, enriched, self.number),
            )
        write_summary(
            validation_summary(valid.union(invalid), enriched), self.reports.summary
        )

    def _add_snapshots(self) -> None:
        self.store.dimension.load(self._input("program_snapshots"), self.number)

    def _store_dashboard(self) -> None:
        enriched_dir = self.store.enriched.folder(self.number)
        metrics = reporting.build_dashboard(
            self.spark, self.reports.summary, enriched_dir
        )
        write_parquet(metrics, self.reports.parquet(layout.DASHBOARD))

    def _check_gate(self) -> None:
        checks = quality_gate(
            read_summary(self.spark, self.reports.summary),
            self.store.schedule.overlaps.read(self.number + 1),
            self.store.dimension.table.read(self.number + 1),
            self.thresholds,
        )
        reporting.record_gate_result(checks, self.reports)
