"""Model jobs: a buzzer classifier trained on reviewed accounts, and behaviour clusters.

Both use Spark ML pipelines over the per-account features of ``operators.features``:
a vector assembler (which records the feature names), standard scaling, and the model.
The trained pipeline is saved together with the feature definitions.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.operators.features import FEATURES, account_features
from buzzlens.plans.audience import consensus_labels
from buzzlens.session import checkpoint_dir
from buzzlens.sources.tables import read_table

# Reviewed accounts whose SHA-256 (hex) of the username starts with one of these are
# held out from training, for measuring the model.
HOLDOUT_PREFIXES = ("0", "1", "2")


def is_holdout(username) -> F.Column:
    return F.substring(F.sha2(F.col(username) if isinstance(username, str) else username, 256), 1, 1).isin(
        list(HOLDOUT_PREFIXES)
    )


def labelled_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(features of every account, consensus labels where a majority exists)."""
    feats = account_features(read_table(spark, tables_dir, "tweets"))
    labels = consensus_labels(read_table(spark, tables_dir, "account_labels")).where(F.col("label").isNotNull())
    return feats, labels.select("username", F.col("label").cast("double").alias("label"))


def _pipeline(estimator) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            estimator,
        ]
    )


# Ridge penalty of the logistic regression on standardized features.
RIDGE = 0.01


def train_classifier(features: DataFrame, labels: DataFrame, ridge: float = RIDGE) -> PipelineModel:
    """Logistic regression on the non-holdout labelled accounts (holdout never fitted)."""
    train = features.join(labels, "username").where(~is_holdout("username"))
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=ridge, elasticNetParam=0.0, maxIter=100)
    return _pipeline(lr).fit(train)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the pipeline and, beside it, the feature definitions it was trained on."""
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spec = [{"name": k, "definition": v} for k, v in FEATURES.items()]
    spark.createDataFrame([(json.dumps(spec),)], "features string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "features")
    )


def buzzer_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score in [0, 1] of every account: the model's probability of being a buzzer."""
    feats, labels = labelled_features(spark, tables_dir)
    feats = feats.persist()
    model = train_classifier(feats, labels)
    save_model(spark, model, model_dir or os.path.join(checkpoint_dir(spark), f"buzzer-model-{uuid.uuid4().hex[:12]}"))
    scored = model.transform(feats)
    return scored.select("username", vector_to_array("probability")[1].alias("score"))


def activity_clusters(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of accounts over their standardized behaviour features."""
    feats = account_features(read_table(spark, tables_dir, "tweets")).persist()
    model = _pipeline(KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")).fit(feats)
    return model.transform(feats).select(
        "username",
        F.col("cluster").cast("int").alias("cluster"),
        "log_rows",
        "night_share",
        "copy_share",
        "reply_share",
    )
