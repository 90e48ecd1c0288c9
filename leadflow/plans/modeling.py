"""Model training and evaluation jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.models import baselines, scorer
from leadflow.models.inputs import spread_for_training
from leadflow.models.store import load_or_fit
from leadflow.operators import metrics
from leadflow.plans.features import baseline_split_rows
from leadflow.session import new_run_dir
from leadflow.sources.tables import leads, table_path


def lead_scorer(spark: SparkSession, data_dir: str,
                params: scorer.BoostingParams = scorer.BoostingParams()):
    """The served model for a data folder's stored leads (fitted once, then loaded)."""
    return scorer.fitted_scorer(spark, table_path(data_dir, "crm_leads"), leads(spark, data_dir),
                                params)


def _print_report(title: str, scored: DataFrame) -> None:
    print(f"== {title}")
    for r in metrics.confusion_matrix(scored).orderBy("actual", "predicted").collect():
        print(f"actual {r.actual} predicted {r.predicted}: {r['count']}")
    for r in metrics.classification_report(scored).collect():
        print(f"{r.label:>12} precision={r.precision} recall={r.recall} f1={r.f1} support={r.support}")


def train_lead_scorer(spark: SparkSession, data_dir: str,
                      params: scorer.BoostingParams = scorer.BoostingParams()) -> DataFrame:
    """Train (or load) the served model and evaluate it on the stratified hold-out.

    The model, with its feature order, vocabularies and median, is saved
    under the shared folder; the per-class report and the top inputs are
    printed.
    """
    model = lead_scorer(spark, data_dir, params)
    rows = scorer.training_rows(leads(spark, data_dir), params.seed).checkpoint(eager=True)
    test = rows.where(F.col("split") == "test")
    scored = scorer.score(model, test).select(
        F.col("label").cast("int").alias("actual"), F.col("raw_probability").alias("score"),
        F.when(F.col("raw_probability") > 0.5, 1).otherwise(0).alias("predicted"), "lead_id")
    scored = scored.checkpoint(eager=True)
    n_train = rows.where(F.col("split") == "train").count()
    _print_report("lead scorer (hold-out)", scored)
    for name, value in scorer.feature_importance_table(model, 10):
        print(f"{name}: {value:.4f}")
    return scorer.evaluate(scored, n_train)


def feature_importances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k inputs the served model relies on most."""
    pairs = scorer.feature_importance_table(lead_scorer(spark, data_dir), k)
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(pairs)],
                                 "feature string, importance double, position int")


def _metric_row(name: str, scored: DataFrame) -> DataFrame:
    m = metrics.binary_metrics(scored).withColumn("_k", F.lit(1))
    auc = metrics.roc_auc(scored).select(F.lit(1).alias("_k"), "roc_auc")
    return m.join(auc, "_k").select(
        F.lit(name).alias("model"),
        *[F.round(F.col(c), 4).alias(c) for c in ("accuracy", "precision", "recall", "f1", "roc_auc")])


def baseline_forest(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    """The forest fitted on the baseline training split (fitted once, then loaded)."""
    def fit():
        split = rows if rows is not None else baseline_split_rows(spark, data_dir).checkpoint(eager=True)
        train = spread_for_training(baselines.with_label(split.where(F.col("split") == "train")))
        return baselines.forest_pipeline().fit(train)
    return load_or_fit(spark, "forest_baseline", table_path(data_dir, "crm_leads"),
                       "histograms,trees=100,seed=42,depth=%d" % baselines.FOREST_MAX_DEPTH, fit)


def compare_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and a random forest on the baseline split, hold-out metrics."""
    rows = baseline_split_rows(spark, data_dir).checkpoint(eager=True)
    train = spread_for_training(baselines.with_label(rows.where(F.col("split") == "train")))
    test = rows.where(F.col("split") == "test")
    lr = baselines.logistic_pipeline(train.count()).fit(train)
    rf = baseline_forest(spark, data_dir, rows)
    out = None
    for name, model in (("logistic_regression", lr), ("random_forest", rf)):
        scored = baselines.predict(model, test).checkpoint(eager=True)
        _print_report(name, scored)
        row = _metric_row(name, scored)
        out = row if out is None else out.unionByName(row)
    for name, value in baselines.forest_importances(rf, 10):
        print(f"forest importance {name}: {value:.4f}")
    return out


def train_logistic_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """L2 logistic regression on all labelled leads; saved with its scaling statistics."""
    rows = baselines.with_label(baseline_split_rows(spark, data_dir).drop("split"))
    rows = spread_for_training(rows.checkpoint(eager=True))
    model = baselines.logistic_pipeline(rows.count()).fit(rows)
    model.write().save(out_dir or new_run_dir(spark, "models/logistic_baseline"))
    return spark.createDataFrame([(t, float(c)) for t, c in baselines.coefficients(model)],
                                 "term string, coefficient double")


def train_random_forest_baseline(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """A 100-tree forest on the baseline training split, scoring the test split.

    The forest is saved under the shared folder (and also to ``out_dir`` when
    given); the model comparison reuses the same saved forest.
    """
    rows = baseline_split_rows(spark, data_dir).checkpoint(eager=True)
    model = baseline_forest(spark, data_dir, rows)
    if out_dir:
        model.write().save(out_dir)
    scored = baselines.predict(model, rows.where(F.col("split") == "test"))
    return scored.select("lead_id", F.col("actual").alias("converted"),
                         F.col("score").alias("probability"), F.col("predicted"))
