"""Predict upload invalidation risk from the submitting lab and declared file metadata."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from strandgate.runtime import materialize, scratch_table

FEATURES = ("lab", "file_format", "file_format_type", "content_type", "assembly")

_LABEL = "CASE upload_status WHEN 'invalidated' THEN 1D WHEN 'validated' THEN 0D END"
_NUM_HASHED_FEATURES = 1 << 14
# L2 penalty in units of training examples: a feature value needs a few dozen examples to
# noticeably affect the risk, regardless of the training set size.
_PRIOR_WEIGHT = 10.0


def score_uploads(catalog: DataFrame, train_before: datetime) -> DataFrame:
    """Return uuid, subset, label and risk for pending entries and the test set.

    Trains a logistic regression on labeled entries created before ``train_before``; later
    labeled entries form the 'test' subset. Training data is aggregated to one weighted row per
    label and feature combination, so the cost of fitting doesn't grow with the catalog.
    """
    # Prefix non-null values so that no string collides with the null placeholder.
    feature_exprs = [f"nvl(concat('=', {name}), 'null') AS {name}" for name in FEATURES]
    entries = catalog.withColumn(
        "is_early", col("created_at") < lit(train_before)
    ).selectExpr(
        "uuid", "upload_status", "is_early", f"{_LABEL} AS label", *feature_exprs
    )
    train_df = scratch_table(
        entries.where("is_early AND label IS NOT NULL")
        .groupBy("label", *FEATURES)
        .count()
    )
    scored = entries.where(
        "upload_status = 'pending' OR (label IS NOT NULL AND NOT is_early)"
    ).selectExpr("*", "nvl2(label, 'test', 'pending') AS subset")

    total, failed = train_df.selectExpr(
        "nvl(sum(count), 0)", "nvl(sum(count * label), 0)"
    ).first()
    if failed in (0, total):
        risk = lit(failed / total if total else 0.5)
    else:
        hasher = FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_WEIGHT / total,
            standardization=False,
            tol=1e-5,
        )
        # Use a new session: it is serialized with the model, which fails once it has observed a job.
        train_df = catalog.sparkSession.newSession().read.parquet(
            *train_df.inputFiles()
        )
        scored = estimator.fit(hasher.transform(train_df)).transform(
            hasher.transform(scored)
        )
        risk = vector_to_array(col("probability"))[1]
    return materialize(scored.select("uuid", "subset", "label", risk.alias("risk")))


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of test set metrics: entry count, failure rate, mean risk and ROC AUC."""
    test_df = scored.where("subset = 'test'")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
    return test_df.select(
        count("*").alias("test_entries"),
        avg("label").alias("failure_share"),
        avg("risk").alias("mean_risk"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
