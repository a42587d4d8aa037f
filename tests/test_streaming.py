"""Tests that streams match batch results despite out-of-order rows and a replayed micro-batch."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airtally import cli
from airtally.plans.definitions import build_sql_definition
from airtally.sources.replay import LandingZone
from airtally.sources.tables import read_raw_parquet
from airtally.streaming import audience, events, programming
from airtally.workspace import new_scratch_dir
from tests.support import DAY, assert_matches_sql, at, database, raw, rows

EVENTS = "viewing_events"
SCHEDULE = "broadcast_schedule"

JOBS = {
    "stream_validate_enrich": events.Ingestion,
    "stream_deduplicate_events": events.Deduplication,
    "stream_late_event_routing": events.LateEventRouting,
    "stream_event_corrections": events.Corrections,
    "stream_hourly_quality": audience.HourlyQuality,
    "stream_trending_programs": audience.TrendingPrograms,
    "stream_viewing_sessions": audience.Sessionization,
    "stream_program_dimension": programming.ProgramDimension,
    "stream_schedule_conflicts": programming.ScheduleConflicts,
    "stream_schedule_matching": programming.ScheduleMatching,
}


def make_out_of_order_batches(job_class):
    """Return a column assigning rows to three batches, as out of order as the job supports."""
    if job_class is events.Corrections:
        return F.expr("pmod(xxhash64(file_name, 1), 3)")
    if job_class is events.LateEventRouting:
        return F.expr(
            """CASE WHEN load_date < DATE '2025-03-11' THEN 0
            WHEN load_date = DATE '2025-03-11' THEN pmod(hash(event_id), 2) ELSE 2 END"""
        )
    return F.floor(F.rand(1) * 3)


def run_with_a_crash(spark, data_dir, name):
    """Fail the job after its second batch is written but before Spark commits it, then restart."""
    job_class = JOBS[name]

    class CrashingJob(job_class):
        def write_batch(self, batch, version):
            super().write_batch(batch, version)
            raise OSError("the machine is gone")

    stream_dfs = {
        table: read_raw_parquet(spark, data_dir, table) for table in job_class.streamed
    }
    static_dfs = [
        read_raw_parquet(spark, data_dir, table) for table in job_class.standing
    ]
    landing = LandingZone(
        spark, stream_dfs, lambda _: make_out_of_order_batches(job_class)
    )
    output_dir = new_scratch_dir(spark, "job")

    def run_next_batch(job_factory):
        assert landing.deliver_next()
        job = job_factory(spark, output_dir, *static_dfs)
        job.drain(*job.read_landing(landing.path))
        return job

    run_next_batch(job_class)
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        run_next_batch(CrashingJob)
    return run_next_batch(job_class)


@pytest.fixture(scope="module")
def recovered(spark, awkward_dir):
    """Yield a crash-recovery future per job, run concurrently as each leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_with_a_crash, spark, awkward_dir, name) for name in JOBS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_recovered_stream_matches_sql_definition(recovered, awkward_dir, name):
    with database(awkward_dir) as connection:
        columns = connection.sql(build_sql_definition(name)).columns
    result = recovered[name].result().result()
    exprs = (
        f"string({c}) AS {c}" if c in ("valid_from", "valid_to") else c for c in columns
    )
    assert_matches_sql(
        result.selectExpr(*exprs).toArrow(), build_sql_definition(name), awkward_dir
    )


def test_streamed_events_are_counted_and_stored_exactly_once(
    spark, recovered, awkward_dir
):
    job = recovered["stream_validate_enrich"].result()
    counts = rows(job.counts.read(), "batch", "total_events_processed", "valid_events")
    assert [batch for batch, _, _ in counts] == [1, 2, 3]
    total, valid = (sum(row[column] for row in counts) for column in (1, 2))
    assert total == read_raw_parquet(spark, awkward_dir, EVENTS).count()
    assert (job.valid.read().count(), job.invalid.read().count()) == (
        valid,
        total - valid,
    )


def test_late_event_merges_two_existing_sessions(spark, tmp_path):
    schedule = raw(spark, SCHEDULE, {})
    out_dir = str(tmp_path / "out")
    schedule.write.parquet(str(tmp_path / f"{SCHEDULE}.parquet"))
    args = [
        "--data-dir",
        str(tmp_path),
        "--landing-dir",
        str(tmp_path),
        "--output-dir",
        out_dir,
    ]
    job = audience.Sessionization(spark, out_dir, schedule)

    def ingest_events(*spans):
        records = (
            {"start_time": f"{DAY} {a}:00", "end_time": f"{DAY} {b}:00"}
            for a, b in spans
        )
        raw(spark, EVENTS, *records).write.mode("append").parquet(
            str(tmp_path / EVENTS)
        )
        assert cli.main(["stream", "sessions", *args]) == 0
        return rows(job.result(), "session_start", "session_end", "events", "programs")

    assert (
        len(ingest_events(("08:00", "08:10"), ("18:00", "18:30"), ("19:40", "20:00")))
        == 3
    )
    assert ingest_events(("19:00", "19:10")) == [
        (at("08:00"), at("08:10"), 1, 1),
        (at("18:00"), at("20:00"), 3, 1),
    ]


def test_micro_batches_respect_file_limit_and_use_adaptive_execution(spark, tmp_path):
    aqe_settings = []

    class SpyJob(audience.HourlyQuality):
        def write_batch(self, batch, version):
            aqe_settings.append(
                batch.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    for _ in range(2):
        raw(spark, EVENTS, {}).coalesce(1).write.mode("append").parquet(
            str(tmp_path / EVENTS)
        )
    job = SpyJob(spark, str(tmp_path / "out"), raw(spark, SCHEDULE, {}))
    job.drain(*job.read_landing(str(tmp_path), files_per_batch=1))
    assert aqe_settings == ["true", "true"]


def test_late_event_routing_preserves_input_partitioning(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = events.LateEventRouting(session, str(tmp_path))
    job.write_batch(job.transform(raw(session, EVENTS, *[{}] * 40).repartition(4)), 1)
    stored = (
        job.routes["on_time_events"].read().select(F.input_file_name().alias("file"))
    )
    assert stored.count() == 40 and stored.distinct().count() == 4
