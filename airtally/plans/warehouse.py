"""Queries that build, load and audit the warehouse."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.analytics.quality import reconcile
from airtally.jobs import ingest
from airtally.jobs.layout import (
    ENRICHED_EVENTS,
    PROGRAM_DIMENSION,
    SCHEDULE_OVERLAPS,
    VALID_EVENTS,
    CsvDelivery,
    OutputPaths,
)
from airtally.jobs.reporting import run_audit_suite
from airtally.jobs.warehouse import (
    FACTS,
    RAW_KEYS,
    TOP_PROGRAMS,
    Warehouse,
    publish_views,
)
from airtally.operators.audits import audit_version_window, run_audits
from airtally.operators.enrichment import enrich_all_events, filter_fact_events
from airtally.operators.matching import SLOT_INTERVAL, airtime
from airtally.operators.staging import convert_to_utc
from airtally.plans.datasets import ENRICHED_COLUMNS, Datasets, cast_to_string
from airtally.policy import WAREHOUSE
from airtally.sources.replay import deliver_as_csv
from airtally.sources.tables import materialize
from airtally.workspace import new_scratch_dir, store


def _register_raw_tables(spark: SparkSession, data_dir: str) -> str:
    """Register the raw tables as temporary views and return the view name prefix."""
    datasets = Datasets(spark, data_dir)
    prefix = "raw_"
    for table in ingest.INPUTS:
        materialize(datasets.raw(table), prefix + table, "view")
    return prefix


def _create_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return publish_views(spark, _register_raw_tables(spark, data_dir))


@contextmanager
def _temporary_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a warehouse and drop its database on exit. DataFrames read from it remain valid."""
    warehouse = Warehouse(
        spark, f"airtally_{uuid4().hex}", new_scratch_dir(spark, "warehouse")
    )
    try:
        yield warehouse
    finally:
        spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")


def _build_warehouse_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    with _temporary_warehouse(spark) as warehouse:
        warehouse.build_facts(_register_raw_tables(spark, data_dir))
        return warehouse.table(table_name)


def _audit_archived_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    datasets = Datasets(spark, data_dir)
    output_paths = OutputPaths(new_scratch_dir(spark, "audits"))
    return run_audit_suite(
        datasets.raw("archived_events"), datasets.raw("archived_facts"), output_paths
    )


def warehouse_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `int_validated_events` view: all events in UTC, validated without the schedule."""
    view_df = _create_views(spark, data_dir)["int_validated_events"]
    return view_df.select(
        "event_id", "tenant", "start_time_ts", "end_time_ts", "validation_reason"
    )


def warehouse_schedule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `int_schedule_matches` view: IDs of linear events that start within a slot."""
    return _create_views(spark, data_dir)["int_schedule_matches"]


def warehouse_enrich_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `int_enriched_events` view: valid and invalid events under the warehouse policy."""
    view_df = _create_views(spark, data_dir)["int_enriched_events"]
    return view_df.select(*ENRICHED_COLUMNS, "validation_reason")


def warehouse_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the raw tables, and return its viewing facts."""
    return _build_warehouse_table(spark, data_dir, FACTS).select(*ENRICHED_COLUMNS)


def warehouse_top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the raw tables, and return its three most watched programs."""
    return _build_warehouse_table(spark, data_dir, TOP_PROGRAMS)


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main job's datasets into the keyed warehouse tables and return `enriched_events`."""
    datasets = Datasets(spark, data_dir)
    valid_df = store(
        datasets.valid().drop("start_time", "end_time", "validation_reasons"),
        VALID_EVENTS,
    )
    with _temporary_warehouse(spark) as warehouse:
        warehouse.load(
            valid_df, ingest.enrich(valid_df, datasets.raw("program_metadata"))
        )
        return cast_to_string(
            warehouse.table(ENRICHED_EVENTS), "valid_from_ts", "valid_to_ts"
        )


def warehouse_import_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tables from CSV, build the derived tables, and audit the stored data.

    Reports the total rows and key constraint rejections per table, and the checked and failing
    rows per test. `TEST_5_STRICT` also flags plays on a program version's last day.
    """
    delivery = CsvDelivery(
        deliver_as_csv(spark, data_dir, *schemas.DELIVERED_SCHEMAS), multiline=True
    )
    keyed_tables = (*RAW_KEYS, VALID_EVENTS, ENRICHED_EVENTS)
    unkeyed_tables = (
        "program_metadata",
        "program_snapshots",
        SCHEDULE_OVERLAPS,
        PROGRAM_DIMENSION,
    )
    tests_by_table = {
        VALID_EVENTS: ["TEST_1", "TEST_2", "TEST_3", "TEST_4"],
        ENRICHED_EVENTS: ["TEST_5", "TEST_5_STRICT", "TEST_6", "TEST_7"],
    }

    def count_rows(df: DataFrame, count_column: str, *items: str) -> DataFrame:
        count_df = df.agg(F.count("*").alias(count_column))
        return count_df.withColumn("item", F.explode(F.lit(list(items))))

    with _temporary_warehouse(spark) as warehouse:
        warehouse.import_delivery(delivery)
        warehouse.build_from_imports()
        results_df = warehouse.audit()
        get_table = warehouse.table
        strict_findings_df = run_audits(
            get_table(ENRICHED_EVENTS), [audit_version_window("half_open")]
        )
        count_dfs = [
            *(
                count_rows(get_table(n), "row_count", n, *tests_by_table.get(n, ()))
                for n in keyed_tables + unkeyed_tables
            ),
            *(
                count_rows(get_table(f"rejected_{name}"), "flagged_rows", name)
                for name in keyed_tables
            ),
            results_df.selectExpr(
                "replace(test_name, '_FAIL') item", "offending_rows flagged_rows"
            ),
            count_rows(strict_findings_df, "flagged_rows", "TEST_5_STRICT"),
        ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    ).fillna(0)
    return combined_df.groupBy("item").agg(
        *(F.sum(n).alias(n) for n in ("row_count", "flagged_rows"))
    )


def warehouse_audit_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived plays and facts that fail any of the seven audits."""
    findings_df, _ = _audit_archived_tables(spark, data_dir)
    return findings_df


def warehouse_audit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail status and failing row count for each of the seven audits."""
    _, results_df = _audit_archived_tables(spark, data_dir)
    return results_df


def reconcile_job_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the main job and the warehouse count or measure differently."""
    datasets = Datasets(spark, data_dir)
    events_df = convert_to_utc(
        datasets.events(), ["start_time_ts", "end_time_ts"], WAREHOUSE.zone
    )
    airtime_df = airtime(
        convert_to_utc(datasets.schedule(), SLOT_INTERVAL, WAREHOUSE.zone)
    )
    facts_df = filter_fact_events(
        enrich_all_events(events_df, airtime_df, datasets.programs(), WAREHOUSE)
    )
    return reconcile(datasets.enriched(), facts_df)
