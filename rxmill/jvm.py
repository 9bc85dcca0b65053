"""Helpers for features that PySpark exposes only through its private Py4J gateway.

No other module uses the gateway, so this is the one to check when upgrading Spark.
"""

from py4j.java_gateway import JavaObject
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_checkpoint_dir(df: DataFrame) -> str:
    """Return the directory that stores the result of ``DataFrame.checkpoint``."""
    return df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def drop_training_summary(spark: SparkSession, model: Model) -> None:
    """Drop a freshly fitted model's training summary.

    The summary would be sent to every task, and it references the session, which Spark cannot
    serialize once anything in the application has used an ``Observation``.
    """
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
