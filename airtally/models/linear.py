"""A linear model with numeric, categorical and target-encoded (user, program, channel) features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import skew_safe_join
from airtally.sources.tables import write_parquet
from airtally.workspace import checkpoint

_GROUP_STATS_SCHEMA = "group_key bigint, total double, examples bigint"
_GLOBAL_GROUP = "everyone"
# A group is a hot key if it has over 1/N of the examples, so each grouping has fewer than N of them.
_LARGE_GROUPS = 1000
_SALT_BUCKETS = 1 << 14


def _group_key(name: str, columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(name), *columns)


def _join_group_stats(
    df: DataFrame, key: Column, stats_df: DataFrame, hot_stats_df: DataFrame
) -> DataFrame:
    """Left-join the `total` and `examples` of the group `key`, leaving nulls for unseen groups.

    To avoid skew, stats for the few hot keys are broadcast and their rows are shuffled by the salt
    column `_lot`. Stats are unique and evenly distributed, so a shuffle hash join avoids sorting.
    """
    hot_stats_df = hot_stats_df.selectExpr(
        "group_key AS _large_key", "total AS _total", "examples AS _examples"
    )
    with_hot_stats_df = df.join(
        F.broadcast(hot_stats_df), key == F.col("_large_key"), "left"
    )
    join_key = F.when(F.isnull("_large_key"), key).otherwise(F.col("_lot"))
    joined_df = with_hot_stats_df.withColumn("group_key", join_key).join(
        stats_df.hint("shuffle_hash"), "group_key", "left"
    )
    coalesced_stats = {
        name: F.coalesce(f"_{name}", name) for name in ("total", "examples")
    }
    return joined_df.withColumns(coalesced_stats).drop(
        "group_key", *hot_stats_df.columns
    )


@dataclass(frozen=True)
class LinearModel:
    """A model's feature specification. Fitted state is saved to a directory, not on this object.

    Attributes:
        is_classifier: Predict the probability of a 0/1 `label` instead of its value.
        numbers: Numeric features, as SQL expressions. They may reference the names in `groups`.
        categories: Low-cardinality categorical features, as SQL expressions.
        groups: Target-encoded feature names mapped to their grouping columns. The mean labels are
            joined in from a table, so they scale to any number of users or programs.
        prior_weight: Weight, in examples, of the global mean used to smooth each group's mean.
        hashed_inputs: Size of the vector that numeric and categorical features are hashed into.
    """

    is_classifier: bool
    numbers: Sequence[str]
    categories: Sequence[str] = ()
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)
    prior_weight: float = 10.0
    hashed_inputs: int = 512

    def train(self, train_df: DataFrame, model_dir: str) -> None:
        """Fit the model on rows with a numeric `label` and save it to `model_dir`."""
        if self.groups:
            stats_df = write_parquet(
                self._track_records(train_df), f"{model_dir}/track_records"
            )
            train_df = self._with_group_means(
                train_df, stats_df, own_label_counted=True
            )
        # One low-weight row per label keeps the fit defined for empty or single-class input.
        prior_df = train_df.sparkSession.sql(
            "VALUES (0D, 1e-3), (1D, 1e-3) AS prior(label, weight)"
        )
        weighted_df = train_df.withColumn("weight", F.lit(1.0)).unionByName(
            prior_df, True
        )
        if self.is_classifier:
            estimator = LogisticRegression(
                regParam=1e-3, maxIter=30, tol=1e-4, weightCol="weight"
            )
        else:
            estimator = LinearRegression(
                regParam=1e-3, solver="normal", weightCol="weight"
            )
        features_df = self._with_features(weighted_df).select(
            "features", "label", "weight"
        )
        estimator.fit(checkpoint(features_df)).write().overwrite().save(
            f"{model_dir}/weights"
        )

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add the saved model's prediction as `estimate`. Unseen groups use the global mean."""
        input_df = df
        if self.groups:
            stats_df = df.sparkSession.read.schema(_GROUP_STATS_SCHEMA).parquet(
                f"{model_dir}/track_records"
            )
            input_df = self._with_group_means(df, stats_df, own_label_counted=False)
        if self.is_classifier:
            model_cls = LogisticRegressionModel
            estimate = vector_to_array(F.col("probability"))[1]
        else:
            model_cls = LinearRegressionModel
            estimate = F.col("prediction")
        scored_df = model_cls.load(f"{model_dir}/weights").transform(
            self._with_features(input_df)
        )
        return scored_df.select(*df.columns, estimate.alias("estimate"))

    def _track_records(self, train_df: DataFrame) -> DataFrame:
        keys = (
            _group_key(*group) for group in {**self.groups, _GLOBAL_GROUP: ()}.items()
        )
        labels_df = train_df.select(
            F.explode(F.array(*keys)).alias("group_key"), "label"
        )
        return labels_df.groupBy("group_key").agg(
            F.sum("label").cast("double").alias("total"), F.count("*").alias("examples")
        )

    def _with_group_means(
        self, df: DataFrame, stats_df: DataFrame, own_label_counted: bool
    ) -> DataFrame:
        """Add smoothed group means, using leave-one-out on training rows to avoid target leakage."""
        global_stats_df = stats_df.filter(
            F.col("group_key") == _group_key(_GLOBAL_GROUP, ())
        )
        global_mean, global_count = global_stats_df.selectExpr(
            "max(total / examples)", "max(examples)"
        ).first()
        hot_stats_df = stats_df.filter(
            F.col("examples") > (global_count or 0) // _LARGE_GROUPS
        )
        total = F.expr("coalesce(total, 0)") + (global_mean or 0.0) * self.prior_weight
        count = F.expr("coalesce(examples, 0)") + self.prior_weight
        mean = (
            (total - F.col("label")) / (count - 1)
            if own_label_counted
            else total / count
        )
        df = df.withColumn("_lot", F.pmod(F.xxhash64(*df.columns), _SALT_BUCKETS))
        for name, columns in self.groups.items():
            joined_df = _join_group_stats(
                df, _group_key(name, columns), stats_df, hot_stats_df
            )
            df = joined_df.withColumn(name, mean).drop(*stats_df.columns)
        return df.drop("_lot")

    def _with_features(self, df: DataFrame) -> DataFrame:
        feature_exprs = [f"double({expr})" for expr in self.numbers]
        feature_exprs += [f"string({expr})" for expr in self.categories]
        input_cols = {
            f"input_{index}": F.expr(expr) for index, expr in enumerate(feature_exprs)
        }
        hasher = FeatureHasher(
            inputCols=list(input_cols),
            outputCol="features",
            numFeatures=self.hashed_inputs,
        )
        return hasher.transform(df.withColumns(input_cols))
