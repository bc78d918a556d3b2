"""Classify a file's format from patterns in its lines."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandgate import formats
from strandgate.functions.sql import array_of, exprs, is_in
from strandgate.runtime import materialize
from strandgate.sources.filesets import StagedFiles

FAMILIES = ("other", "interval", "tsv", "csv", "fasta", "fastq", "vcf", "yaml")

# Each feature is the fraction of a file's lines that match the predicate.
_LINE_FEATURES = {
    "fasta header": "startswith(line_text, '>')",
    "read name": "startswith(line_text, '@')",
    "read separator": "startswith(line_text, '+')",
    "matrix comment": "startswith(line_text, '%')",
    "comment": "startswith(line_text, '#')",
    "variant header": "startswith(line_text, '##') OR startswith(line_text, '#CHROM')",
    "tabs": "has_tab",
    "commas": "NOT has_tab AND contains(line_text, ',')",
    "key and value": "NOT has_tab AND contains(line_text, ': ')",
    "bases": "NOT has_tab AND line_text RLIKE '^[ACGTNacgtn]{8}'",
    "numbers": r"NOT has_tab AND line_text RLIKE r'^[0-9. ]++$'",
    "labels": r"has_tab AND line_text RLIKE r'^(?:[A-Za-z]\w*+\t){2}[A-Za-z]'",
    "interval": r"line_text RLIKE r'^\S++\s++\d++\s++\d++(?:\s|$)'",
    "fragment": r"has_tab AND line_text RLIKE r'^\S++\t\d++\t\d++\t[ACGT]{8}'",
    "variant": r"has_tab AND line_text RLIKE r'^\S++\t\d++\t\S++\t[ACGTNacgtn]++\t'",
}
_DECLARED_FAMILY = f"""CASE
    WHEN {is_in('file_format', formats.INTERVAL_FORMATS)} THEN 'interval'
    WHEN {is_in('file_format', FAMILIES[2:])} THEN file_format
    ELSE 'other'
END"""
# Hold out a quarter of the files for testing. Hashing the path keeps the split stable across runs.
_TRAIN_TEST_SPLIT = (
    "IF(left(md5(file_path), 1) IN ('0', '1', '2', '3'), 'test', 'train')"
)


def predict_families(staged: StagedFiles) -> DataFrame:
    """Return the declared and predicted format family of each file that has lines.

    Mismatches are flagged as ``suspect``. A decision tree is fitted on the 'train' subset, using
    features from line content only, never file paths.
    """
    feature_exprs = ", ".join(
        f"count_if({predicate}) / count(*)" for predicate in _LINE_FEATURES.values()
    )
    families = array_of(FAMILIES)
    declared = staged.files.selectExpr(
        "file_id",
        f"{_TRAIN_TEST_SPLIT} AS subset",
        f"{_DECLARED_FAMILY} AS declared_family",
    )
    features_df = materialize(
        staged.content.selectExpr("*", r"contains(line_text, '\t') AS has_tab")
        .groupBy("file_id")
        .agg(array_to_vector(expr(f"array({feature_exprs})")).alias("features"))
        .join(declared, "file_id")
    )
    train_df = features_df.where("subset = 'train'").selectExpr(
        "features", f"double(array_position({families}, declared_family) - 1) AS label"
    )
    if train_df.isEmpty():
        predictions = features_df.selectExpr("*", "0 AS prediction")
    else:
        classifier = DecisionTreeClassifier(
            maxDepth=8, impurity="entropy", minInstancesPerNode=2, seed=1
        )
        predictions = classifier.fit(train_df).transform(features_df)
    return predictions.selectExpr(
        "file_id",
        "subset",
        "declared_family",
        f"{families}[int(prediction)] AS predicted_family",
    ).selectExpr("*", "predicted_family <> declared_family AS suspect")


def quality(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy per declared family, plus an overall row with a null family."""
    return (
        predictions.where("subset = 'test'")
        .rollup("declared_family")
        .agg(*exprs("count(*) AS test_files", "avg(IF(suspect, 0D, 1D)) AS accuracy"))
    )
