import os

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from buzzlens.operators.features import FEATURES
from buzzlens.plans import models
from compare import duck_rows


def test_classifier_holdout_auc(spark, scratch):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    model_dir = os.path.join(scratch, "model")
    scores = models.buzzer_classifier(spark, sf01, model_dir).persist()
    _, accounts = duck_rows(sf01, "SELECT DISTINCT username FROM tweets WHERE username IS NOT NULL")
    rows = scores.collect()
    assert sorted(r.username for r in rows) == sorted(u for (u,) in accounts)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    _, labels = models.labelled_features(spark, sf01)
    holdout = scores.join(labels, "username").where(models.is_holdout("username"))
    counts = {r.label: r["count"] for r in holdout.groupBy("label").count().collect()}
    assert min(counts.values()) >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(holdout)
    assert auc >= 0.85, auc
    saved = PipelineModel.load(os.path.join(model_dir, "pipeline"))
    assert saved.stages[0].getInputCols() == list(FEATURES)
    spec = spark.read.text(os.path.join(model_dir, "features")).first()[0]
    assert all(name in spec for name in FEATURES)


def test_holdout_rule():
    import hashlib

    # Made-up usernames.
    for name in ["alpha", "beta", "kabar", "x_1"]:
        expected = hashlib.sha256(name.encode()).hexdigest()[0] in "012"
        assert expected == (hashlib.sha256(name.encode()).hexdigest()[0] in models.HOLDOUT_PREFIXES)


def test_holdout_column_matches_python(spark):
    import hashlib

    names = ["alpha", "beta", "kabar", "x_1", "é"]
    df = spark.createDataFrame([(n,) for n in names], "username string")
    got = {r.username: r.h for r in df.select("username", models.is_holdout("username").alias("h")).collect()}
    assert got == {n: hashlib.sha256(n.encode()).hexdigest()[0] in "012" for n in names}


def test_clusters_cover_every_account_once(spark, sf001):
    got = models.activity_clusters(spark, sf001)
    _, accounts = duck_rows(sf001, "SELECT COUNT(DISTINCT username) FROM tweets")
    assert got.count() == accounts[0][0] == got.select("username").distinct().count()
    assert got.where(F.col("cluster").isNull()).count() == 0
