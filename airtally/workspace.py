"""Intermediate results, kept in the folder that the cluster names in `spark.checkpoint.dir`.

That folder is shared by all machines, so nothing stored here is lost with an executor.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtally.errors import JobError
from airtally.sources import files

# Materializes a DataFrame and returns one backed by the stored data.
Store = Callable[[DataFrame], DataFrame]

# Dictionary encoding and high compression are not worth the write time for temporary tables.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise JobError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results reused by several branches."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write(df: DataFrame, path: str, **options: str) -> DataFrame:
    files.zstd_parquet_writer(df).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet to get column pruning and accurate size statistics."""
    return _write(df, new_scratch_dir(df.sparkSession, label))


@contextmanager
def temporary_store(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a `Store` whose directory is deleted on exit. Read its results only in the block."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark), label) as temp_dir:
        yield lambda df: _write(
            df, f"{temp_dir}/{uuid4().hex}", **_FAST_PARQUET_OPTIONS
        )


def checkpoint_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with `store` and count its rows in the same pass."""
    observation = Observation()
    stored_df = store(df.observe(observation, F.count("*").alias("rows")), label)
    return stored_df, observation.get["rows"]
