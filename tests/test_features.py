"""Feature sets, encoders, splits and score metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from leadflow.operators.split import class_quotas, stratified_split
from leadflow.plans import features
from tests.oracle import assert_same

CASES = [
    (features.serving_features, features.SERVING_FEATURES_SQL),
    (features.baseline_features, features.BASELINE_FEATURES_SQL),
    (features.risk_factors, features.RISK_FACTORS_SQL),
    (features.decide_confidence, features.DECIDE_CONFIDENCE_SQL),
    (features.impute_response_median, features.IMPUTE_RESPONSE_MEDIAN_SQL),
    (features.label_code_vocabulary, features.LABEL_CODE_VOCABULARY_SQL),
    (features.apply_label_codes, features.APPLY_LABEL_CODES_SQL),
    (features.prepare_score_requests, features.PREPARE_SCORE_REQUESTS_SQL),
    (features.binary_metrics, features.BINARY_METRICS_SQL),
    (features.confusion_matrix, features.CONFUSION_MATRIX_SQL),
    (features.roc_auc, features.ROC_AUC_SQL),
    (features.classification_report, features.CLASSIFICATION_REPORT_SQL),
    (features.score_lift_by_decile, features.SCORE_LIFT_BY_DECILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_quotas_largest_remainder():
    assert class_quotas({0: 7, 1: 8}, 0.2) == {0: 1, 1: 2}
    assert class_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    assert class_quotas({0: 3, 1: 3}, 0.2) == {0: 1, 1: 1}  # ceil(1.2) = 2, tie to label 0 first
    assert class_quotas({0: 10}, 0.2) == {0: 2}


def test_split_is_exact_and_repeatable(spark, sf001):
    leads = spark.read.parquet(f"{sf001}/crm_leads.parquet")
    a = stratified_split(leads).select("lead_id", "converted", "split")
    b = stratified_split(leads.repartition(7, "city")).select("lead_id", "converted", "split")
    pa = a.toPandas().set_index("lead_id").sort_index()
    pb = b.toPandas().set_index("lead_id").sort_index()
    assert pa.equals(pb)
    n = leads.where("converted IS NOT NULL").count()
    assert len(pa) == n
    sizes = pa.groupby("converted").size().to_dict()
    quotas = class_quotas(sizes, 0.2)
    test = pa[pa.split == "test"].groupby("converted").size().to_dict()
    assert test == quotas and sum(test.values()) == math.ceil(0.2 * n - 1e-9)


def test_class_balance(spark, sf001):
    out = features.class_balance(spark, sf001)
    totals = {r.split: r for r in out.where(F.col("label").isNull()).collect()}
    assert totals["all"].rows == totals["train"].rows + totals["test"].rows
    assert abs(totals["all"].positive_rate - totals["test"].positive_rate) < 1.0


def test_impute_and_standardize(spark, sf001):
    out = features.impute_and_standardize(spark, sf001)
    stats = out.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"),
                                       F.count("value").alias("n")).collect()
    assert len(stats) == 18
    for r in stats:
        assert abs(r.m) < 1e-9 and (abs(r.s - 1) < 1e-9 or r.s == 0)


def test_wide_table_and_correlation(spark, sf001):
    wide = features.wide_features(spark.read.parquet(f"{sf001}/crm_leads.parquet"))
    assert "lead_id" not in wide.columns and "source_referral" in wide.columns
    assert {"lead_dayofweek", "form_tier", "counselor_number", "engagement_ratio"} <= set(wide.columns)
    top = features.target_correlation(spark, sf001).collect()
    assert len(top) == 15 and top[0].position == 1
    assert all(abs(a.abs_correlation or 0) >= abs(b.abs_correlation or 0) for a, b in zip(top, top[1:]))
    # The shortcut for indicators equals correlating the built 0/1 columns.
    direct = {r.feature: r.correlation for r in features.numeric_correlations(wide).collect()}
    for r in top:
        want = direct[r.feature]
        assert (want is None and r.correlation is None) or abs(want - r.correlation) < 1e-9
