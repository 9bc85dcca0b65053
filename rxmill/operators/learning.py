"""Training and scoring of regression and clustering models with MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmill.jvm import drop_training_summary
from rxmill.session import run_concurrently
from rxmill.sources.scratch import checkpoint, checkpoint_and_aggregate


def _apply_model(model: Model, df: DataFrame) -> DataFrame:
    drop_training_summary(df.sparkSession, model)
    return model.transform(df)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    No SQL function builds a vector, but Spark can parse one from JSON, which avoids a UDF.
    """
    type_field = F.lit(0).alias("type")
    size_field = F.lit(size).alias("size")
    fields = F.struct(
        type_field, size_field, indices.alias("indices"), values.alias("values")
    )
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


@dataclass(frozen=True)
class _LinearModel:
    """A regularised linear model over categorical and numeric features.

    Each category seen in training, including null, gets its own coefficient; unseen categories have
    no effect. Training rows with identical features are first aggregated into weighted samples, so
    the table is read once regardless of how many passes the optimiser makes.

    Attributes:
        categories: Categorical feature columns, which are one-hot encoded.
        numbers: Numeric feature columns; nulls are treated as 0.
        shrinkage: L2 regularisation strength. It does not scale with the number of training rows,
            so it has less effect on frequent values.
    """

    label: str
    categories: Sequence[str]
    numbers: Sequence[str] = ()
    shrinkage: float = 0.0

    @property
    def inputs(self) -> list[str]:
        """The names of all feature columns."""
        return [*self.categories, *self.numbers]

    def _with_features(
        self, samples: DataFrame, scoring_df: DataFrame
    ) -> list[DataFrame]:
        """Fit the feature pipeline on ``samples`` and add ``features`` to both DataFrames."""
        categorical = {
            f"_{name}": F.struct(name).cast("string") for name in self.categories
        }
        numeric = {
            f"_{name}": F.zeroifnull(F.col(name).cast("double"))
            for name in self.numbers
        }
        index_cols, one_hot_cols = (
            [name + suffix for name in categorical] for suffix in ("_index", "_flags")
        )
        indexer = StringIndexer(stringOrderType="alphabetAsc", handleInvalid="keep")
        stages = [
            indexer.setParams(inputCols=list(categorical), outputCols=index_cols),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=[*one_hot_cols, *numeric], outputCol="features"),
        ]
        prepared_dfs = [
            df.withColumns(categorical | numeric) for df in (samples, scoring_df)
        ]
        return list(
            map(Pipeline(stages=stages).fit(prepared_dfs[0]).transform, prepared_dfs)
        )


class RiskModel(_LinearModel):
    """Logistic regression on a binary (0 or 1) label."""

    def fit_and_score(self, training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        """Fit on ``training_df`` and add the positive-class ``probability`` to ``scoring_df``.

        If either class is missing from the training data, every row gets the smoothed base rate.
        """
        groups = training_df.groupBy(self.label, *self.inputs)
        samples = checkpoint(groups.agg(F.count("*").alias("weight")))
        totals = F.sum("weight"), F.sum(F.col("weight") * F.col(self.label))
        row_count, positives = samples.agg(*map(F.zeroifnull, totals)).first()
        if positives in (0, row_count):
            return scoring_df.withColumn(
                "probability", F.lit((positives + 1) / (row_count + 2))
            )

        samples, scoring_features = self._with_features(samples, scoring_df)
        model = LogisticRegression(
            labelCol=self.label,
            weightCol="weight",
            probabilityCol="_chances",
            regParam=self.shrinkage / row_count,
            standardization=False,
            tol=1e-4,
        ).fit(samples)
        scored = _apply_model(model, scoring_features)
        return scored.select(
            *scoring_df.columns, vector_to_array("_chances")[1].alias("probability")
        )


class TrendModel(_LinearModel):
    """Linear regression on a log-scale label, fitted to the median of each feature combination.

    Medians make the fit robust to outliers. Each combination is weighted by its row count.
    """

    def _medians(self, training_df: DataFrame) -> DataFrame:
        """Compute exact medians to three decimals from value counts, without sorting raw rows."""
        counts = training_df.groupBy(
            *self.inputs, F.round(self.label, 3).alias(self.label)
        ).count()
        window = Window.partitionBy(*self.inputs)
        return (
            counts.withColumn("weight", F.sum("count").over(window))
            .withColumn("reached", F.sum("count").over(window.orderBy(self.label)))
            .where(F.col("reached") * 2 >= F.col("weight"))
            .groupBy(*self.inputs, "weight")
            .agg(F.min(self.label).alias(self.label))
        )

    def fit_and_score(self, training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        """Fit on ``training_df`` and add a ``prediction`` column to ``scoring_df``.

        If the training data is empty, the prediction is 0.
        """
        samples, row_count = checkpoint_and_aggregate(
            self._medians(training_df), F.sum("weight")
        )
        if not row_count:
            return scoring_df.withColumn("prediction", F.lit(0.0))

        samples, scoring_features = self._with_features(samples, scoring_df)
        model = LinearRegression(
            solver="l-bfgs",
            labelCol=self.label,
            weightCol="weight",
            regParam=self.shrinkage / row_count,
            standardization=False,
            tol=1e-4,
        ).fit(samples)
        scored = _apply_model(model, scoring_features)
        return scored.select(*scoring_df.columns, "prediction")


def with_cluster(
    df: DataFrame, features_col: str, max_clusters: int, num_runs: int = 4
) -> DataFrame:
    """Add a 0-based k-means ``cluster`` to each row, based on the vector in ``features_col``.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` models is kept. The
    number of clusters is capped at the number of distinct points.
    """
    df, distinct_points = checkpoint_and_aggregate(
        df, F.count_distinct(F.xxhash64(features_col))
    )
    k = min(max_clusters, distinct_points)
    if k < 2:
        return df.withColumn("cluster", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        # MLlib fails with too few initial centres; each initialisation step finds at least one.
        kmeans = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            featuresCol=features_col,
            predictionCol="cluster",
        )
        return kmeans.fit(df)

    models = run_concurrently(df.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _apply_model(best_model, df)
