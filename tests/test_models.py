import random
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import expr

from strandgate.models import file_format, upload_risk
from strandgate.queries.models import DEFAULT_TRAIN_BEFORE as CUT
from strandgate.sources.filesets import StagedFiles
from strandgate.runtime import materialize_with_count
from strandgate.sources.tables import Inputs
from tests.brute_force import InMemoryTables, group_by
from tests.support import assert_same_rows, make_df


def area_under_roc(scored):
    positives, negatives = (
        [risk for risk, label in scored if label == target] for target in (1, 0)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_risk_model_is_calibrated_and_matches_lab_baseline_auc(spark, data_dir):
    folder = data_dir / "sf0.1"
    entries = {entry.uuid: entry for entry in InMemoryTables(folder).file_catalog}
    labelled = [
        e for e in entries.values() if e.upload_status in ("validated", "invalidated")
    ]
    training = [
        (e.lab, e.upload_status == "invalidated")
        for e in labelled
        if e.created_at < CUT
    ]
    base_rate = mean(label for _, label in training)
    failure_rate_by_lab = {
        lab: mean(p[1] for p in pairs)
        for lab, pairs in group_by(training, lambda p: p[0]).items()
    }

    catalog, _ = materialize_with_count(Inputs(spark, folder)["file_catalog"])
    scored = upload_risk.score_uploads(catalog, CUT)
    test_rows = scored.where("subset = 'test'").collect()
    auc = area_under_roc([(row.risk, row.label) for row in test_rows])
    baseline_auc = area_under_roc(
        [
            (failure_rate_by_lab.get(entries[r.uuid].lab, base_rate), r.label)
            for r in test_rows
        ]
    )
    assert len(test_rows) == len(labelled) - len(training)
    assert abs(mean(row.risk for row in test_rows) - base_rate) < 0.05
    assert auc >= baseline_auc - 0.03
    assert upload_risk.quality(scored).first().area_under_roc == pytest.approx(
        auc, abs=1e-4
    )


def test_labels_after_cutoff_do_not_leak_into_risk_model(spark):
    def compute_risks(holdout_status):
        rng = random.Random(1)
        entries = [
            dict(
                uuid=str(n),
                lab=rng.choice(["a", "b", None]),
                upload_status=(
                    rng.choice(["validated", "invalidated"])
                    if n < 0
                    else holdout_status
                ),
                created_at=CUT + timedelta(days=n),
            )
            for n in range(-40, 20)
        ]
        scored = upload_risk.score_uploads(make_df(spark, "file_catalog", entries), CUT)
        return {row.uuid: row.risk for row in scored.collect()}

    assert compute_risks("validated") == pytest.approx(compute_risks("invalidated"))


def test_risk_model_returns_default_score_without_training_data(spark):
    entries = [dict(uuid="a", upload_status="pending", created_at=CUT)]
    scored = upload_risk.score_uploads(make_df(spark, "file_catalog", entries), CUT)
    assert_same_rows(scored, [("a", "pending", None, 0.5)])


def test_format_model_is_accurate_on_held_out_files(sample_result):
    test_rows = [
        row
        for row in sample_result("predict_file_format").to_pylist()
        if row["subset"] == "test"
    ]
    assert len(test_rows) >= 100
    assert (
        mean(row["declared_family"] == row["predicted_family"] for row in test_rows)
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_format_model(spark, sample, sample_result):
    files = Inputs(spark, sample).staged()
    relabelled = files.files.withColumn(
        "file_format", expr("IF(md5(file_path) < '4', 'vcf', file_format)")
    )
    predictions = file_format.predict_families(StagedFiles(relabelled, files.content))
    columns = ["file_id", "predicted_family"]
    assert_same_rows(
        predictions.select(columns),
        sample_result("predict_file_format").select(columns),
    )


def test_format_model_predicts_other_without_training_data(spark, sample):
    predictions = file_format.predict_families(
        Inputs(spark, sample).staged().where("md5(file_path) < '4'")
    )
    assert_same_rows(predictions.select("predicted_family").distinct(), [("other",)])
