"""DataFrame and Column helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would recompute it in every lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(**columns: Column) -> Column:
    """Evaluate columns once per input row in a `select` that precedes an `explode`.

    Codegen defers a projected column until its first use, which would evaluate it for every
    exploded row. Wrapping it in a single-row generator forces evaluation before the explode.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan under `combine`, in `log n` passes of doubling stride."""
    num_passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), pass_index)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return F.aggregate(F.sequence(F.lit(0), num_passes - 1), values, apply_pass)


def document_key() -> Column:
    """Build a composite key that sorts by `doc_id` and disambiguates null or duplicate IDs."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def hash_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Sample at most `max_rows` rows by key hash, independent of partitioning and row order.

    A prefilter keeps about twice that many rows, so the final merge does not grow with the table.
    """
    normalised_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash < fraction).orderBy(normalised_hash).limit(max_rows)
    )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files when it ends instead of waiting for garbage collection.

    Use for steps that materialise their results: peak disk usage is then that of the largest step
    rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
