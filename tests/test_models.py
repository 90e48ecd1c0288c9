"""The served scorer, the baselines and the scoring jobs."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from leadflow.plans import modeling
from leadflow.plans.features import baseline_split_rows


def test_served_model_job(spark, sf001):
    out = modeling.train_lead_scorer(spark, sf001).first()
    leads = spark.read.parquet(f"{sf001}/crm_leads.parquet").where("converted IS NOT NULL")
    share = leads.agg(F.avg("converted")).first()[0]
    assert out.n_train + out.n_test == leads.count()
    assert out.accuracy > max(share, 1 - share)
    assert out.roc_auc > 0.75
    imp = modeling.feature_importances(spark, sf001).collect()
    assert len(imp) == 10 and [r.position for r in imp] == list(range(1, 11))


def test_baselines_beat_majority(spark, sf001):
    out = {r.model: r for r in modeling.compare_baseline_models(spark, sf001).collect()}
    rows = baseline_split_rows(spark, sf001).where("split = 'test'")
    share = rows.agg(F.avg("converted")).first()[0]
    for name in ("logistic_regression", "random_forest"):
        assert out[name].accuracy > max(share, 1 - share)
        assert out[name].roc_auc > 0.7
