"""Shared orchestration for the daily pipelines: input validation, retries, resuming and alerts."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.errors import GateFailure, InputError
from airtally.jobs.layout import CsvDelivery, OutputPaths, reading_inputs
from airtally.operators.gate import Thresholds
from airtally.policy import STANDARD, Policy
from airtally.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumableRun(ABC):
    """A resumable sequence of tasks over a CSV delivery.

    Completion markers are written under `_runs/<run_id>` in the output directory, so rerunning the
    same ID skips completed tasks. Tasks overwrite their output, so retries never duplicate rows.
    """

    spark: SparkSession
    delivery: CsvDelivery
    outputs: OutputPaths
    run_id: str
    policy: Policy = STANDARD
    thresholds: Thresholds = field(default_factory=Thresholds)
    retries: int = 2
    retry_delay_seconds: float = 300

    @abstractmethod
    def _check_inputs(self) -> None:
        """Raise `InputError` if any input in the delivery is invalid."""

    @abstractmethod
    def _tasks(self) -> dict[str, Callable[[], None]]:
        """Return the tasks keyed by name, in execution order."""

    def run(self, stop_after: str | None = None) -> None:
        """Validate the inputs, then run pending tasks, up to and including `stop_after` if given.

        If a task exhausts its retries, an alert is recorded and the error is re-raised so that no
        downstream task runs. Input errors and quality gate failures are not retried.
        """
        tasks = {"inputs": self._check_inputs, **self._tasks()}
        if stop_after is not None and stop_after not in tasks:
            raise ValueError(f"there is no task {stop_after!r}")
        for name, task in tasks.items():
            marker_path = f"{self._run_folder}/finished/{name}"
            if not files.exists(self.spark, marker_path):
                self._attempt(name, task)
                # Always revalidate the inputs, as they may have been replaced before a resume.
                if name != "inputs":
                    files.make_dirs(self.spark, marker_path)
            if name == stop_after:
                return

    def alerts(self) -> DataFrame:
        """Read the alerts recorded for this run. At least one alert must exist."""
        schema = "task string, failed_checks array<string>, message string, raised_at timestamp"
        return self.spark.read.schema(schema).json(f"{self._run_folder}/alerts")

    @property
    def _run_folder(self) -> str:
        return f"{self.outputs.folder}/_runs/{self.run_id}"

    def _attempt(self, name: str, task: Callable[[], None]) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                with reading_inputs():
                    task()
                return
            except Exception as error:
                if isinstance(error, InputError | GateFailure) or not retries_left:
                    self._alert(name, error)
                    raise
                log.warning("task %s failed and will be tried again: %s", name, error)
                sleep(self.retry_delay_seconds)

    def _alert(self, task_name: str, error: Exception) -> None:
        log.error("task %s of run %s failed: %s", task_name, self.run_id, error)
        failed_checks = (
            list(error.failed_checks) if isinstance(error, GateFailure) else []
        )
        alert_df = self.spark.range(0, 1, numPartitions=1).select(
            F.lit(task_name).alias("task"),
            F.lit(failed_checks).cast("array<string>").alias("failed_checks"),
            F.lit(str(error)).alias("message"),
            F.current_timestamp().alias("raised_at"),
        )
        alert_df.write.mode("append").json(f"{self._run_folder}/alerts")
