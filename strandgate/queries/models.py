"""Prediction queries. Each also publishes its holdout evaluation metrics as ``test_quality``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strandgate.models import file_format, upload_risk
from strandgate.sources.output import Output
from strandgate.sources.tables import Inputs

DEFAULT_TRAIN_BEFORE = datetime(2025, 4, 1, tzinfo=UTC)


def predict_invalid_uploads(
    spark: SparkSession, folder: str, train_before: datetime = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Predict each pending upload's failure risk so high-risk uploads can be validated first."""
    scored = upload_risk.score_uploads(
        Inputs(spark, folder)["file_catalog"], train_before
    )
    Output.fresh(spark, "upload-risk").publish(
        {"test_quality": upload_risk.quality(scored)}
    )
    return scored.drop("label")


def predict_file_format(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each staged file's format to flag mismatches with the declared format."""
    predictions = file_format.predict_families(Inputs(spark, folder).staged())
    Output.fresh(spark, "file-format").publish(
        {"test_quality": file_format.quality(predictions)}
    )
    return predictions
