"""Naive Bayes genre classification from a program's title and duration.

The model is stored as a table of (word, genre) weights, so its vocabulary scales with the catalog.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.models.evaluation import write_predictions_and_metrics
from airtally.operators.dimension import current_metadata
from airtally.operators.joins import skew_safe_join
from airtally.sources.tables import write_parquet
from airtally.workspace import store

# Dirichlet smoothing: the pseudo-count of catalog-wide words added to each genre's word counts.
_SMOOTHING = 20


def _tokenize_programs(programs_df: DataFrame) -> DataFrame:
    """Explode programs to one row per distinct title word, with the duration as an extra token."""
    title_tokens_sql = (
        r"regexp_extract_all(lower(coalesce(program_title, '')), r'[\p{L}\p{M}]+', 0)"
    )
    duration_token_sql = "array(concat(program_duration_minutes, ' min'))"
    tokens = F.expr(
        f"array_compact(array_union({title_tokens_sql}, {duration_token_sql}))"
    )
    return programs_df.withColumn("word", F.explode(tokens))


def train(programs_df: DataFrame, model_dir: str) -> None:
    """Compute and save the genre priors and a weight for each observed (word, genre) pair."""
    counts_df = store(
        _tokenize_programs(programs_df).groupBy("word", "genre").count(), "word_counts"
    )
    total_words = counts_df.agg(F.sum("count")).scalar()
    word_totals_df = counts_df.groupBy("word").agg(F.sum("count").alias("uses"))
    genre_totals_df = counts_df.groupBy("genre").agg(
        F.sum("count").alias("genre_words")
    )
    joined_df = skew_safe_join(
        skew_safe_join(counts_df, word_totals_df, ["word"]), genre_totals_df, ["genre"]
    )
    weights_df = joined_df.select(
        "word",
        F.col("genre").alias("predicted_genre"),
        F.log1p(F.col("count") / (_SMOOTHING * F.col("uses") / total_words)).alias(
            "evidence"
        ),
        F.log1p(F.col("genre_words") / _SMOOTHING).alias("cost_per_word"),
    )
    prior = (F.col("count") / programs_df.agg(F.count("*")).scalar()).alias("prior")
    genre_counts_df = programs_df.groupBy(
        F.col("genre").alias("predicted_genre")
    ).count()
    write_parquet(weights_df, f"{model_dir}/weights")
    write_parquet(
        genre_counts_df.select("predicted_genre", prior), f"{model_dir}/priors"
    )


def score(programs_df: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_genre` and `confidence`, using the most common genre if no word is known."""
    weights_df = programs_df.sparkSession.read.parquet(f"{model_dir}/weights")
    priors_df = programs_df.sparkSession.read.parquet(f"{model_dir}/priors")
    in_vocab_df = skew_safe_join(
        _tokenize_programs(programs_df), weights_df, ["word"], "left_semi"
    )
    program_window = Window.partitionBy("program_id")
    words_df = in_vocab_df.select(
        "program_id", "word", F.count("*").over(program_window).alias("words")
    )
    by_program_genre = skew_safe_join(words_df, weights_df, ["word"]).groupBy(
        "program_id", "predicted_genre"
    )
    log_likelihoods_df = by_program_genre.agg(
        F.expr("sum(evidence) - max(words * cost_per_word) AS fit")
    )
    unnormalized_posterior = F.col("prior") * F.exp(
        F.col("fit") - F.max("fit").over(program_window)
    )
    top_genre_df = (
        skew_safe_join(log_likelihoods_df, priors_df, ["predicted_genre"])
        .withColumn("odds", unnormalized_posterior)
        .withColumn(
            "confidence", F.round(F.col("odds") / F.sum("odds").over(program_window), 9)
        )
        .groupBy("program_id")
        .agg(F.expr("max(struct(confidence, predicted_genre)) AS best"))
    )
    fallback_prediction = priors_df.selectExpr(
        "max(struct(prior AS confidence, predicted_genre))"
    ).scalar()
    scored_df = skew_safe_join(programs_df, top_genre_df, ["program_id"], "left")
    return scored_df.withColumn("best", F.coalesce("best", fallback_prediction)).select(
        *programs_df.columns, "best.predicted_genre", "best.confidence"
    )


def infer_genres(dimension_df: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Predict a genre for each program that has none or was first listed on or after the cutoff."""
    first_listed = F.min("valid_from").over(Window.partitionBy("program_id"))
    current_df = dimension_df.withColumn("first_listed", first_listed).filter(
        "is_current"
    )
    programs_df = store(current_df, "programs")
    is_training = F.isnotnull("genre") & (F.col("first_listed") < cutoff)
    train(current_metadata(programs_df.filter(is_training)), f"{output_dir}/model")
    scored_df = score(
        current_metadata(programs_df.filter(~is_training)), f"{output_dir}/model"
    )

    def compute_metrics(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "count(genre) AS held_out_rows",
            "avg(int(genre = predicted_genre)) AS accuracy",
        )

    predictions_df = scored_df.select(
        "program_id", "genre", "predicted_genre", "confidence"
    )
    return write_predictions_and_metrics(predictions_df, compute_metrics, output_dir)
