"""Cluster viewers into segments by their share of viewing time per genre."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally import schemas
from airtally.functions.measures import hundredths
from airtally.operators.joins import skew_safe_join
from airtally.operators.ordering import with_global_row_number
from airtally.sources.tables import write_parquet
from airtally.workspace import new_scratch_dir, store

NUM_SEGMENTS = 8


def _cluster(genre_time: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Run k-means on sparse genre profiles and return each viewer's `total` time and `segment`."""
    spark = genre_time.sparkSession
    genre_index = with_global_row_number(genre_time.select("genre").distinct(), "genre")
    num_genres = genre_index.count()
    if not num_genres:
        return genre_time.selectExpr("user_id", "time AS total", "0 AS segment")
    entries = F.expr(
        "sort_array(collect_list(struct(int(position - 1) AS axis, time))) AS entries"
    )
    viewer_genres = (
        skew_safe_join(genre_time, genre_index, ["genre"])
        .groupBy("user_id")
        .agg(F.sum("time").alias("total"), entries)
    )
    # No built-in function creates a sparse vector, so write its Parquet struct and read it back.
    sparse_vector = f"""named_struct('type', 0Y, 'size', {num_genres}, 'indices', entries.axis,
        'values', transform(entries.time, time -> time / total)) AS features"""
    path = new_scratch_dir(spark, "tastes")
    viewer_genres.selectExpr("user_id", "total", sparse_vector).write.parquet(path)
    schema = schemas.layout(
        viewer_genres.select("user_id", "total").schema, features=VectorUDT()
    )
    profiles = spark.read.schema(schema).parquet(path)
    model = KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        profiles
    )
    return model.transform(profiles).drop("features")


def segment_viewers(
    enriched: DataFrame,
    output_dir: str,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
) -> DataFrame:
    """Return each viewer's segment and squared distance from the segment centroid.

    A viewer's profile is each genre's share of their viewing minutes. Segment sizes and centroids
    (mean profiles) are written to `<output_dir>/segments`, one row per segment and genre.
    """
    plays = enriched.dropna(subset=["user_id", "genre"]).filter(
        "viewing_duration_minutes > 0"
    )
    viewing_time = F.sum(hundredths("viewing_duration_minutes")).alias("time")
    genre_time = store(plays.groupBy("user_id", "genre").agg(viewing_time), "watched")
    viewers = _cluster(genre_time, num_segments, seed)
    share = F.col("time") / F.col("total")
    profiles = skew_safe_join(genre_time, viewers, ["user_id"]).withColumn(
        "share", share
    )

    sizes = viewers.groupBy("segment").agg(F.count("*").alias("viewers"))
    share_sums = profiles.groupBy("segment", "genre").agg(
        F.sum("share").alias("shares")
    )
    centroids = skew_safe_join(share_sums, sizes, ["segment"]).selectExpr(
        "segment", "viewers", "genre", "shares / viewers AS mean_share"
    )
    centroids = write_parquet(centroids, f"{output_dir}/segments")

    # |x - m|^2 = |m|^2 + sum(x * (x - 2m)), so the sum needs only the genres that a viewer watched.
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(mean_share * mean_share) AS norm")
    )
    viewer_terms = (
        skew_safe_join(profiles, centroids, ["segment", "genre"])
        .groupBy("user_id", "total", "segment")
        .agg(F.expr("sum(share * (share - 2 * mean_share)) AS excess"))
    )
    return skew_safe_join(viewer_terms, squared_norms, ["segment"]).selectExpr(
        "user_id",
        "total / 100 AS total_viewing_minutes",
        "segment",
        "greatest(norm + excess, 0) AS squared_distance",
    )
