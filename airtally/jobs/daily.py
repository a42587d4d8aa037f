"""Resumable daily pipeline with retries: ingest, overlap report, dimension and quality gate."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally import schemas
from airtally.jobs import layout, reporting
from airtally.jobs.dimension import rebuild_dimension
from airtally.jobs.ingest import INPUTS, ingest, require_versions
from airtally.jobs.layout import require_non_empty
from airtally.jobs.runs import ResumableRun
from airtally.sources.summaries import read_summary

# Tasks in execution order, mapped to the datasets they write.
TASK_DATASETS = {
    "ingest": (
        layout.VALID_EVENTS,
        layout.INVALID_EVENTS,
        layout.ENRICHED_EVENTS,
        layout.VALIDATION_SUMMARY,
    ),
    "overlaps": (layout.SCHEDULE_OVERLAPS,),
    "dimension": (layout.PROGRAM_DIMENSION,),
    "gate": (layout.QUALITY_GATE,),
}


@dataclass(frozen=True)
class DailyRun(ResumableRun):
    """Full refresh of every dataset from a complete CSV delivery, followed by the quality gate.

    For incremental deliveries, see `DeliveryRun`.
    """

    csv_copies: bool = False

    def manifest(self) -> DataFrame:
        """Return each dataset's task and row count, with the run status. Call after the gate."""
        counts = (
            self._read(dataset).agg(
                F.lit(dataset).alias("dataset"),
                F.lit(task).alias("task"),
                F.count("*").alias("row_count"),
            )
            for task, datasets in TASK_DATASETS.items()
            for dataset in datasets
        )
        gate_results = self._read(layout.QUALITY_GATE)
        status = gate_results.selectExpr("if(bool_and(passed), 'SUCCEEDED', 'FAILED')")
        return reduce(DataFrame.union, counts).withColumn("run_status", status.scalar())

    def _read(self, dataset: str) -> DataFrame:
        if dataset == layout.VALIDATION_SUMMARY:
            return read_summary(self.spark, self.outputs.summary)
        return self.spark.read.parquet(self.outputs.parquet(dataset))

    def _check_inputs(self) -> None:
        tables = dict(
            zip(
                schemas.DELIVERED_SCHEMAS,
                self.delivery.verify(self.spark, *schemas.DELIVERED_SCHEMAS),
            )
        )
        require_non_empty(**tables)
        require_versions(tables["program_metadata"], self.policy)

    def _tasks(self) -> dict[str, Callable[[], None]]:
        tasks = (
            self._ingest,
            self._report_overlaps,
            self._build_dimension,
            self._check_gate,
        )
        return dict(zip(TASK_DATASETS, tasks, strict=True))

    def _input(self, table: str) -> DataFrame:
        return self.delivery.read(self.spark, table)

    def _ingest(self) -> None:
        ingest(*map(self._input, INPUTS), self.outputs, self.csv_copies, self.policy)

    def _report_overlaps(self) -> None:
        reporting.report_overlaps(self._input("broadcast_schedule"), self.outputs)

    def _build_dimension(self) -> None:
        rebuild_dimension(self._input("program_snapshots"), self.outputs)

    def _check_gate(self) -> None:
        reporting.run_quality_gate(self.spark, self.outputs, self.thresholds)
