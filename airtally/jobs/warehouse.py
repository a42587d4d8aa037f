"""Build the warehouse views and fact tables, and load tables with primary key checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.jobs import ingest
from airtally.jobs.layout import (
    AUDIT_FINDINGS,
    AUDIT_RESULTS,
    ENRICHED_EVENTS,
    PROGRAM_DIMENSION,
    SCHEDULE_OVERLAPS,
    VALID_EVENTS,
    CsvDelivery,
)
from airtally.operators import matching, staging
from airtally.operators.audits import audit_results, audit_warehouse
from airtally.operators.dimension import build_change_history
from airtally.operators.enrichment import enrich_events, filter_fact_events
from airtally.operators.merge import check_primary_key, conform_to_schema
from airtally.operators.overlaps import schedule_overlaps
from airtally.operators.reports import top_programs
from airtally.operators.validation import validate_fields
from airtally.policy import STANDARD, WAREHOUSE, VersionBounds
from airtally.session import cached, run_concurrently
from airtally.sources.tables import materialize, read_table
from airtally.workspace import store

FACTS = "fct_enriched_events"
TOP_PROGRAMS = "agg_top_programs"

# Primary key column for each raw table that has one.
RAW_KEYS = {"viewing_events": "event_id", "broadcast_schedule": "schedule_id"}

# Maps column names in the ingestion job's datasets to their warehouse names.
_COLUMN_RENAMES = {"has_schedule_match": "schedule_matched"}


def publish_views(
    spark: SparkSession, raw_prefix: str = "raw."
) -> dict[str, DataFrame]:
    """Create the staging and intermediate views in dependency order and return them by name.

    The raw tables are read from the catalog as `<raw_prefix><table>`.
    """
    views = {}

    def read_raw(table: str) -> DataFrame:
        return read_table(
            spark, raw_prefix + table, schemas.DELIVERED_SCHEMAS[table].names
        )

    def create_view(name: str, df: DataFrame) -> DataFrame:
        views[name] = materialize(df, name, "view")
        return views[name]

    events_df = staging.stage_events(read_raw("viewing_events"), WAREHOUSE.zone)
    slots_df = staging.stage_schedule(read_raw("broadcast_schedule"), WAREHOUSE.zone)
    events_df = create_view("stg_viewing_events_utc", events_df)
    slots_df = create_view("stg_broadcast_schedule_utc", slots_df)
    programs_df = create_view(
        "stg_program_metadata", staging.stage_programs(read_raw("program_metadata"))
    )
    validated_df = create_view(
        "int_validated_events", validate_fields(events_df, WAREHOUSE)
    )
    matched_ids_df = matching.schedule_matches(
        events_df, matching.airtime(slots_df), WAREHOUSE.slot_bounds
    )
    flagged_df = matching.flag_matched_ids(
        validated_df, create_view("int_schedule_matches", matched_ids_df)
    )
    create_view(
        "int_enriched_events", enrich_events(flagged_df, programs_df, WAREHOUSE)
    )
    return views


class Warehouse:
    """Manages the tables in a catalog database, creating the database if it does not exist.

    If `location` is set, tables are created under it as external tables, so their files remain
    when the catalog entries are dropped.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            {"database": database},
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from the warehouse database."""
        return self.spark.table(f"{self.database}.{name}")

    def build_facts(self, raw_prefix: str = "raw.") -> None:
        """Publish the views, then rebuild the fact table and its top programs aggregate."""
        enriched_df = publish_views(self.spark, raw_prefix)["int_enriched_events"]
        facts_df = self._rebuild(FACTS, filter_fact_events(enriched_df))
        self._rebuild(TOP_PROGRAMS, top_programs(facts_df))

    def load(self, valid_df: DataFrame, enriched_df: DataFrame) -> None:
        """Rebuild the valid and enriched event tables from the ingestion job's datasets.

        Rows that violate the primary key are written to `rejected_<table>` with a `broken_rule`.
        """
        run_concurrently(
            self.spark,
            partial(self._load, VALID_EVENTS, valid_df, schemas.WAREHOUSE_VALID_EVENTS),
            partial(
                self._load,
                ENRICHED_EVENTS,
                enriched_df,
                schemas.WAREHOUSE_ENRICHED_EVENTS,
            ),
        )

    def import_delivery(self, delivery: CsvDelivery) -> None:
        """Rebuild the four raw tables from CSV files, enforcing the primary keys in `RAW_KEYS`."""
        raw_tables = zip(
            schemas.DELIVERED_SCHEMAS,
            delivery.verify(self.spark, *schemas.DELIVERED_SCHEMAS),
        )
        import_tasks = (
            (
                partial(self._load, name, df, df.schema, RAW_KEYS[name])
                if name in RAW_KEYS
                else partial(self._rebuild, name, df)
            )
            for name, df in (
                (name, staging.nullify_empty(raw_df)) for name, raw_df in raw_tables
            )
        )
        run_concurrently(self.spark, *import_tasks)

    def build_from_imports(self) -> None:
        """Rebuild the valid and enriched events, overlaps and dimension from imported tables."""

        def build_events() -> None:
            events, schedule, metadata = map(self._raw, ingest.INPUTS)
            valid_df = ingest.validate(events, schedule).filter("is_valid")
            valid_df = store(
                valid_df.drop("start_time", "end_time", "validation_reasons"),
                VALID_EVENTS,
            )
            self.load(valid_df, ingest.enrich(valid_df, metadata))

        run_concurrently(
            self.spark, build_events, self.build_overlaps, self.build_dimension
        )

    def build_overlaps(self, source_table: str | None = None) -> DataFrame:
        """Rebuild the overlap report from a raw schedule table (default: the imported one)."""
        slots_df = staging.stage_schedule(self._raw("broadcast_schedule", source_table))
        return self._rebuild(SCHEDULE_OVERLAPS, schedule_overlaps(slots_df))

    def build_dimension(self, source_table: str | None = None) -> DataFrame:
        """Rebuild the program dimension from a raw snapshot table (default: the imported one)."""
        snapshots_df = staging.stage_snapshots(
            self._raw("program_snapshots", source_table)
        )
        return self._rebuild(PROGRAM_DIMENSION, build_change_history(snapshots_df))

    def audit(
        self,
        validated_table: str | None = None,
        fact_table: str | None = None,
        version_bounds: VersionBounds = STANDARD.version_bounds,
    ) -> DataFrame:
        """Audit two catalog tables as stored, defaulting to those written by `load`.

        Writes all failing rows to `audit_findings`. Returns `audit_results`, with one row per test.
        """
        tables = (
            read_table(
                self.spark, table or f"{self.database}.{default_table}", schema.names
            )
            for table, default_table, schema in (
                (validated_table, VALID_EVENTS, schemas.WAREHOUSE_VALID_EVENTS),
                (fact_table, ENRICHED_EVENTS, schemas.WAREHOUSE_ENRICHED_EVENTS),
            )
        )
        findings_df = self._rebuild(
            AUDIT_FINDINGS, audit_warehouse(*tables, version_bounds)
        )
        return self._rebuild(AUDIT_RESULTS, audit_results(findings_df))

    def _raw(self, table: str, source_table: str | None = None) -> DataFrame:
        name = source_table or f"{self.database}.{table}"
        return read_table(self.spark, name, schemas.DELIVERED_SCHEMAS[table].names)

    def _load(
        self,
        name: str,
        df: DataFrame,
        schema: StructType,
        primary_key: str = "event_id",
    ) -> None:
        with cached(conform_to_schema(df, schema, _COLUMN_RENAMES)) as conformed_df:
            checked_df = check_primary_key(conformed_df, primary_key)
            self._rebuild(
                name, checked_df.filter("broken_rule IS NULL").drop("broken_rule")
            )
            self._rebuild(
                f"rejected_{name}", checked_df.filter("broken_rule IS NOT NULL")
            )

    def _rebuild(self, name: str, df: DataFrame) -> DataFrame:
        path = self.location and f"{self.location}/{name}"
        return materialize(df, f"{self.database}.{name}", "table", path)
