"""Parquet datasets and catalog tables."""

from collections.abc import Sequence
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.errors import InputError
from airtally.sources.files import zstd_parquet_writer

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _select_declared_columns(
    df: DataFrame, name: str, columns: Sequence[str]
) -> DataFrame:
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise InputError(
            f"{name} lacks the declared columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(*(f"`{column}`" for column in columns))


def read_raw_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table's declared columns from the file or directory `<data_dir>/<name>.parquet`."""
    path = f"{data_dir}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(
            f"cannot read {name} in {data_dir}: {error.getMessage()}"
        ) from error
    return _select_declared_columns(df, name, schemas.STORED_SCHEMAS[name].names)


def read_table(spark: SparkSession, name: str, columns: Sequence[str]) -> DataFrame:
    """Read the declared columns of a catalog table or view."""
    try:
        df = spark.table(name)
    except AnalysisException as error:
        raise InputError(
            f"cannot read the table {name}: {error.getMessage()}"
        ) from error
    return _select_declared_columns(df, name, columns)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def check_inputs(**input_dfs: DataFrame) -> DataFrame:
    """Return one `(input, is_empty)` row per DataFrame.

    Only the first row of each is fetched. All its columns are read, so that a CSV source validates
    its entire header against the declared schema.
    """
    checks = (
        F.struct(
            F.lit(name).alias("input"),
            df.selectExpr("xxhash64(*)").limit(1).scalar().isNull().alias("is_empty"),
        )
        for name, df in input_dfs.items()
    )
    single_row_df = next(iter(input_dfs.values())).sparkSession.range(
        0, 1, numPartitions=1
    )
    return single_row_df.select(F.array(*checks).alias("checks")).select(
        F.inline("checks")
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at `path` and return a DataFrame that reads it back."""
    zstd_parquet_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_column: str, rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    output_df = df.hint("rebalance", partition_column) if rebalance else df
    writer = (
        zstd_parquet_writer(output_df).mode("overwrite").partitionBy(partition_column)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def materialize(
    df: DataFrame, name: str, kind: Literal["view", "table"], path: str | None = None
) -> DataFrame:
    """Create or replace a temporary view or catalog table (external if `path` is set) and return it."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        options = {"path": path} if path else {}
        zstd_parquet_writer(df).saveAsTable(name, "parquet", "overwrite", **options)
    else:
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    return df.sparkSession.table(name)
