"""Base classes for streaming jobs: landing zone source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally import schemas
from airtally.operators.matching import airtime
from airtally.operators.staging import stage_events, stage_schedule
from airtally.operators.validation import match_and_validate
from airtally.workspace import store

# Use the RocksDB state store, because state that is never evicted outgrows the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a read before every write and only feeds a progress metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _streaming_session(spark: SparkSession) -> SparkSession:
    """Clone the session with state store settings, leaving the caller's session unchanged."""
    settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    session = spark.newSession()
    for key, value in {**_STATE_STORE_CONF, **settings}.items():
        session.conf.set(key, value)
    return session


class StreamingJob(ABC):
    """A streaming job that stores its outputs and checkpoint in one directory.

    Micro-batch n is written as version n + 1 of each output and reads previous results only from
    earlier versions. Writes are therefore idempotent: a batch replayed after a restart writes the
    same rows to the same location. Version 0 is reserved for a table's initial load.

    Attributes:
        streamed: The raw tables read as streams, in argument order.
        standing: The raw tables passed to the constructor as static DataFrames, in argument order.
    """

    streamed: tuple[str, ...] = ("viewing_events",)
    standing: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read_landing(
        self, path: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Open a Parquet stream on `<path>/<table>` for each input, using its declared schema."""
        reader = _streaming_session(self.spark).readStream.option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return [
            reader.schema(schemas.STORED_SCHEMAS[table]).parquet(f"{path}/{table}")
            for table in self.streamed
        ]

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Write the outputs for one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at an interval like "1 minute"."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.write_batch(batch_df, batch_id + 1)
            )
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def drain(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until it finishes."""
        self.start(*streams).awaitTermination()


class ValidatingJob(StreamingJob):
    """A streaming job that validates raw events against a static raw schedule."""

    standing = ("broadcast_schedule",)

    def __init__(self, spark: SparkSession, folder: str, schedule: DataFrame):
        super().__init__(spark, folder)
        self._on_air = store(airtime(stage_schedule(schedule)), "airtime")

    def validated(self, events: DataFrame) -> DataFrame:
        """Stage a stream or batch of raw events and add their validation results."""
        return match_and_validate(stage_events(events), self._on_air)
