"""Feature, encoding, split and score-metric jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import features as feat
from leadflow.functions.risk import decision_columns, risk_factors as risk_list
from leadflow.operators import encoding, metrics, offline
from leadflow.operators.reports import add_position
from leadflow.operators.split import stratified_split as split_rows
from leadflow.schema import BASELINE_FEATURES, CATEGORY_COLUMNS, REQUEST_FIELDS, SERVING_DERIVED
from leadflow.session import new_run_dir
from leadflow.sources.tables import leads, read_table


def serving_features(spark: SparkSession, data_dir: str, null_response: str = "median") -> DataFrame:
    """The five derived inputs of the served model for every stored lead.

    ``null_response='median'`` counts a missing response time as the exact
    median of all stored response times; ``'zero'`` counts it as 0 hours.
    """
    df = leads(spark, data_dir)
    if null_response == "median":
        fill = encoding.exact_median(df, "response_time_hours")
    elif null_response == "zero":
        fill = F.lit(0.0)
    else:
        raise ValueError("null_response must be 'median' or 'zero'")
    derived = feat.serving_derived(fill)
    return df.select("lead_id", *[derived[n].alias(n) for n in SERVING_DERIVED])


def with_baseline_features(df: DataFrame) -> DataFrame:
    """Lead rows with the six derived baseline inputs added."""
    return df.withColumns(feat.baseline_derived())


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 baseline model inputs and the label for every stored lead."""
    return with_baseline_features(leads(spark, data_dir)).select(
        "lead_id", *BASELINE_FEATURES, "converted")


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk reasons of every stored lead."""
    return leads(spark, data_dir).select("lead_id", risk_list().alias("risk_factors"))


def decide_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision and confidence band from each stored probability."""
    df = leads(spark, data_dir).where(F.col("conversion_probability").isNotNull())
    p, will, band = decision_columns(F.col("conversion_probability"))
    return df.select("lead_id", p.alias("probability"), will, band)


def impute_response_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing response times filled with the median of all stored response times."""
    out = encoding.impute_with_median(leads(spark, data_dir), "response_time_hours")
    return out.select("lead_id", "response_time_hours", "was_missing", "median")


def label_code_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for the five category columns, in sorted order."""
    return encoding.label_code_vocabulary(leads(spark, data_dir))


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request id (repeated deliveries are identical copies)."""
    return read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])


def apply_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's category fields as codes fitted on the stored leads."""
    vocab = encoding.label_code_vocabulary(leads(spark, data_dir))
    coded = encoding.apply_label_codes(distinct_requests(spark, data_dir), vocab)
    return coded.select("request_id", *[F.col(c).cast("int") for c in CATEGORY_COLUMNS])


def prepare_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request as the 22 ordered numeric inputs of the served model."""
    stored = leads(spark, data_dir)
    vocab = encoding.label_code_vocabulary(stored)
    median = encoding.exact_median(stored, "response_time_hours")
    requests = distinct_requests(spark, data_dir)
    ints = [c for c in REQUEST_FIELDS if c not in CATEGORY_COLUMNS and c != "response_time_hours"]
    hours = F.col("response_time_hours")
    filled = requests.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in ints}
        | {"response_time_hours": F.when(hours.isNull() | F.isnan(hours), median).otherwise(hours)})
    coded = encoding.apply_label_codes(filled, vocab)
    derived = feat.serving_derived(median)
    return coded.select("request_id", *[F.col(c) for c in REQUEST_FIELDS],
                        *[derived[n].alias(n) for n in SERVING_DERIVED])


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored leads with source, course, city and stage as 0/1 columns per value."""
    df = leads(spark, data_dir)
    cols = ["source", "course_interest", "city", "current_stage"]
    return encoding.one_hot(df, cols, encoding.one_hot_values(df, cols))


HOT_COLUMNS = ["source", "course_interest", "city", "current_stage"]


def wide_base(df: DataFrame) -> DataFrame:
    """The wide table before one-hot encoding (the four category columns still text).

    Steps: median response time, constant fills, date parts, counselor number,
    touchpoints, engagement ratio, pipeline days, 24-hour responder, dormancy,
    form tier. The id and the date are dropped; days_to_convert stays (it
    reveals the label, so it is for analysis, never for training).
    """
    step = encoding.impute_with_median(df, "response_time_hours").drop("was_missing", "median")
    step = step.withColumns({"days_to_convert": F.coalesce(F.col("days_to_convert"), F.lit(0.0))}
                            | {c: encoding.stored_category(F.col(c)) for c in CATEGORY_COLUMNS})
    step = step.withColumns(feat.date_parts())
    touch = feat.total_interactions()
    pipeline = F.col("days_in_inquiry_stage") + F.col("days_in_engagement_stage") + F.col(
        "days_in_application_stage") + F.col("days_in_verification_stage")
    step = step.withColumns({
        "counselor_number": feat.counselor_number(),
        "total_touchpoints": touch,
        # Negative counters can make the divisor 0; such a ratio is NULL.
        "engagement_ratio": F.try_divide(
            (F.col("whatsapp_replied") + F.col("email_opened")).cast("double"), touch + 1),
        "total_pipeline_days": pipeline,
        "is_fast_responder": feat.flag(F.col("response_time_hours") <= 24),
        "is_dormant": feat.flag(F.col("days_since_last_interaction") >= 30),
        "form_tier": feat.form_tier(),
    })
    return step.drop("lead_id", "created_date")


def wide_features(df: DataFrame) -> DataFrame:
    """The wide analysis table: imputed, dated, ratios, tiers, flags and one-hot categories."""
    base = wide_base(df)
    return encoding.one_hot(base, HOT_COLUMNS, encoding.one_hot_values(base, HOT_COLUMNS))


def wide_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the wide analysis table, write it as one Parquet dataset and return it."""
    out_dir = out_dir or new_run_dir(spark, "wide_features")
    wide_features(leads(spark, data_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def _correlation(sxy, sxx, syy):
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def numeric_correlations(df: DataFrame, target: str = "converted") -> DataFrame:
    """(feature, correlation) of every numeric column with the target.

    One aggregation computes the co-moments of each column with the target
    (pairs with a NULL are skipped); a constant column gets NULL.
    """
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte")
               and f.name != target]
    y = F.col(target).cast("double")
    wide = df.agg(*[_correlation(F.regr_sxy(y, F.col(f"`{n}`").cast("double")),
                                 F.regr_sxx(y, F.col(f"`{n}`").cast("double")),
                                 F.regr_syy(y, F.col(f"`{n}`").cast("double"))).alias(f"r{i}")
                    for i, n in enumerate(numeric)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"r{i}").alias("correlation"))
        for i, n in enumerate(numeric)])).alias("e")).select("e.*")


def indicator_correlations(df: DataFrame, columns: list[str], target: str = "converted"
                           ) -> DataFrame:
    """(feature, correlation) of each one-hot column ``column_value`` with the target.

    For a 0/1 indicator the co-moments follow from the count and the target
    sum of its category value, so one grouped aggregation over the stacked
    (column, value) pairs gives every indicator's correlation without
    building the indicator columns.
    """
    y = F.col(target).cast("double")
    labelled = df.where(y.isNotNull())
    n, sy, syy = labelled.agg(F.count(F.lit(1)), F.sum(y), F.sum(y * y)).first()
    per_value = (labelled.select(y.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("p"))
        .select("_y", "p.*").where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("nv"), F.sum("_y").alias("sv")))
    values = {c: [] for c in columns}
    for r in per_value.select("column", "value").collect():
        values[r.column].append(r.value)
    taken = {c.lower() for c in df.columns if c not in columns}
    names = []
    for c in columns:
        for v in sorted(values[c]):
            names.append((c, v, encoding.one_hot_name(f"{c}_{v}", taken)))
    name_df = df.sparkSession.createDataFrame(names, "column string, value string, feature string")
    nv, sv = F.col("nv").cast("double"), F.col("sv")
    sxy = sv - nv * sy / n
    sxx = nv - nv * nv / n
    syy_c = syy - sy * sy / n
    return (per_value.join(name_df, ["column", "value"])
            .select("feature", _correlation(sxy, sxx, syy_c).alias("correlation")))


def correlation_ranking(correlations: DataFrame, k: int = 15) -> DataFrame:
    """Top k (feature, correlation) rows by absolute correlation; NULL ranks last."""
    ranked = correlations.withColumn("abs_correlation", F.abs("correlation"))
    top = ranked.orderBy(F.col("abs_correlation").desc_nulls_last(), F.col("feature")).limit(k)
    return add_position(top, F.col("abs_correlation").desc_nulls_last(), F.col("feature"))


def target_correlation(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The wide table's numeric columns most correlated with conversion.

    The plain numeric columns and the one-hot indicators are correlated
    separately (the indicators from per-category counts), then ranked together.
    """
    base = wide_base(leads(spark, data_dir))
    both = numeric_correlations(base).unionByName(indicator_correlations(base, HOT_COLUMNS))
    return correlation_ranking(both, k)


def standardize_long(df: DataFrame, fit: DataFrame, columns: list[str]) -> DataFrame:
    """(lead_id, feature, value): fit-set median imputation, then fit-set scaling."""
    medians = encoding.fit_medians(fit, columns)
    scaling = encoding.fit_scaling(fit, columns, medians)
    scaled = encoding.standardized(columns, medians, scaling)
    return df.select("lead_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), scaled[c].alias("value")) for c in columns])).alias("e")
    ).select("lead_id", "e.feature", "e.value")


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline features imputed with medians and standardised, fitted on all leads."""
    rows = with_baseline_features(leads(spark, data_dir))
    return standardize_long(rows, rows, BASELINE_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Repeatable 80/20 train/test assignment keeping the conversion ratio exactly."""
    return split_rows(leads(spark, data_dir), "converted", "lead_id", test_size, seed).select(
        "lead_id", "converted", "split")


def baseline_split_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                        seed: int = 42) -> DataFrame:
    """Labelled leads with their split side and the 18 baseline inputs."""
    rows = split_rows(with_baseline_features(leads(spark, data_dir)), "converted", "lead_id",
                      test_size, seed)
    return rows.select("lead_id", "split", *BASELINE_FEATURES, "converted")


def baseline_train_test_split(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Write the baseline train and test sets (features, then the label) and return all rows.

    The split is checkpointed once, written as two datasets, and the class
    balance of each side is printed.
    """
    rows = baseline_split_rows(spark, data_dir, test_size, seed).checkpoint(eager=True)
    out_dir = out_dir or new_run_dir(spark, "baseline_split")
    for side in ("train", "test"):
        (rows.where(F.col("split") == side).select(*BASELINE_FEATURES, "converted")
         .write.mode("errorifexists").parquet(f"{out_dir}/{side}"))
    for r in offline.class_balance(rows).where(F.col("label").isNull()).orderBy("split").collect():
        print(f"{r.split}: {r.rows} rows, {r.positive_rate:.2f}% converted")
    return rows


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes and positive rate of all labelled leads and each split side."""
    return offline.class_balance(stratified_split(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.labelled(leads(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stored scores."""
    return metrics.binary_metrics(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class counts for the stored scores."""
    return metrics.confusion_matrix(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stored scores."""
    return metrics.roc_auc(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stored scores."""
    return metrics.classification_report(_scored(spark, data_dir))


def score_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains table of the stored scores by equal-count decile."""
    return metrics.lift_by_decile(_scored(spark, data_dir))


# SQL statements of the same results, for DuckDB over the tables -----------

_ENGAGEMENT = ("0.3::DOUBLE * total_calls + 0.2::DOUBLE * total_whatsapp_messages "
               "+ 0.1::DOUBLE * total_emails + 0.2::DOUBLE * email_opened "
               "+ 0.2::DOUBLE * whatsapp_replied")
_MEDIAN = ("(SELECT quantile_cont(response_time_hours, 0.5) FROM crm_leads "
           "WHERE NOT isnan(response_time_hours))")

SERVING_FEATURES_SQL = f"""
SELECT lead_id, {_ENGAGEMENT} AS engagement_score,
       CASE WHEN coalesce(CASE WHEN isnan(response_time_hours) THEN NULL ELSE response_time_hours END,
                          {_MEDIAN}) < 2 THEN 1 ELSE 0 END AS is_fast_response,
       CASE WHEN form_completion_percentage > 70 THEN 1 ELSE 0 END AS is_high_form,
       CASE WHEN days_in_inquiry_stage > 14 OR days_in_engagement_stage > 14 THEN 1 ELSE 0 END
         AS is_stuck,
       total_calls + total_whatsapp_messages + total_emails AS total_interactions
FROM crm_leads
"""

BASELINE_FEATURES_SQL = """
SELECT lead_id, total_calls, total_whatsapp_messages, total_emails, email_opened, whatsapp_replied,
       form_completion_percentage, response_time_hours, days_since_last_interaction,
       days_in_inquiry_stage, days_in_engagement_stage, days_in_application_stage,
       days_in_verification_stage,
       (total_calls + total_whatsapp_messages + total_emails) / 3.0::DOUBLE AS engagement_score,
       CASE WHEN response_time_hours < 5 THEN 1 ELSE 0 END AS is_fast_responder,
       CAST(CASE current_stage WHEN 'inquiry' THEN 1 WHEN 'engagement' THEN 2
            WHEN 'application' THEN 3 WHEN 'verification' THEN 4 WHEN 'admission' THEN 5
            WHEN 'payment' THEN 6 WHEN 'enrollment' THEN 7 END AS INTEGER) AS stage_numeric,
       days_in_inquiry_stage + days_in_engagement_stage + days_in_application_stage
         + days_in_verification_stage AS total_stage_days,
       CAST(CASE source WHEN 'referral' THEN 5 WHEN 'walk_in' THEN 4 WHEN 'google_ads' THEN 3
            WHEN 'website' THEN 2 WHEN 'facebook' THEN 1 END AS INTEGER) AS source_quality_score,
       CASE WHEN form_completion_percentage >= 70 THEN 1 ELSE 0 END AS has_high_form_completion,
       converted
FROM crm_leads
"""

RISK_FACTORS_SQL = """
SELECT lead_id, list_filter([
  CASE WHEN coalesce(days_in_inquiry_stage, 0) > 14 OR coalesce(days_in_engagement_stage, 0) > 14
       THEN 'Stuck in stage' END,
  CASE WHEN response_time_hours IS NULL OR isnan(response_time_hours) THEN 'No response' END,
  CASE WHEN coalesce(form_completion_percentage, 0) < 30 THEN 'Low form completion' END,
  CASE WHEN coalesce(total_calls, 0) + coalesce(total_whatsapp_messages, 0)
            + coalesce(total_emails, 0) < 3 THEN 'No engagement' END], lambda x: x IS NOT NULL)
  AS risk_factors
FROM crm_leads
"""

DECIDE_CONFIDENCE_SQL = """
WITH r AS (SELECT lead_id, CAST(round_even(CAST(CAST(conversion_probability AS VARCHAR)
                                            AS DECIMAL(38, 20)), 4) AS DOUBLE) AS probability
           FROM crm_leads WHERE conversion_probability IS NOT NULL)
SELECT lead_id, probability, probability > 0.5 AS will_convert,
       CASE WHEN probability > 0.75 THEN 'high' WHEN probability > 0.5 THEN 'medium' ELSE 'low' END
         AS confidence
FROM r
"""

IMPUTE_RESPONSE_MEDIAN_SQL = f"""
SELECT lead_id,
       CASE WHEN response_time_hours IS NULL OR isnan(response_time_hours) THEN {_MEDIAN}
            ELSE response_time_hours END AS response_time_hours,
       response_time_hours IS NULL OR isnan(response_time_hours) AS was_missing,
       {_MEDIAN} AS median
FROM crm_leads
"""

_VOCAB = """
  SELECT column_name, value, count(*) AS leads FROM (
    SELECT 'source' AS column_name, coalesce(source, 'Unknown') AS value FROM crm_leads
    UNION ALL SELECT 'course_interest', coalesce(course_interest, 'Unknown') FROM crm_leads
    UNION ALL SELECT 'city', coalesce(city, 'Unknown') FROM crm_leads
    UNION ALL SELECT 'current_stage', coalesce(current_stage, 'Unknown') FROM crm_leads
    UNION ALL SELECT 'counselor_id', coalesce(counselor_id, 'Unknown') FROM crm_leads) s
  GROUP BY 1, 2"""

LABEL_CODE_VOCABULARY_SQL = f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, leads
FROM ({_VOCAB}) v
"""


def _code_sql(c: str) -> str:
    return (f"CAST(coalesce((SELECT code FROM vocab v WHERE v.column_name = '{c}' AND v.value = "
            f"CASE WHEN r.{c} IS NULL OR r.{c} IN ('None', 'nan') THEN 'Unknown' ELSE r.{c} END), 0)"
            f" AS INTEGER)")


APPLY_LABEL_CODES_SQL = f"""
WITH vocab AS ({LABEL_CODE_VOCABULARY_SQL}),
r AS (SELECT DISTINCT * FROM score_requests)
SELECT request_id, {', '.join(_code_sql(c) + ' AS ' + c for c in CATEGORY_COLUMNS)} FROM r
"""

_FILLED = ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in REQUEST_FIELDS
    if c not in CATEGORY_COLUMNS and c != "response_time_hours")

PREPARE_SCORE_REQUESTS_SQL = f"""
WITH vocab AS ({LABEL_CODE_VOCABULARY_SQL}),
d AS (SELECT DISTINCT * FROM score_requests),
r AS (SELECT request_id, source, course_interest, city, current_stage, counselor_id, {_FILLED},
             CASE WHEN response_time_hours IS NULL OR isnan(response_time_hours) THEN {_MEDIAN}
                  ELSE response_time_hours END AS response_time_hours FROM d)
SELECT request_id, {_code_sql('source')} AS source, {_code_sql('course_interest')} AS course_interest,
       {_code_sql('city')} AS city, total_calls, total_whatsapp_messages, total_emails,
       email_opened, whatsapp_replied, form_completion_percentage, response_time_hours,
       days_since_last_interaction, {_code_sql('current_stage')} AS current_stage,
       days_in_inquiry_stage, days_in_engagement_stage, days_in_application_stage,
       days_in_verification_stage, {_code_sql('counselor_id')} AS counselor_id,
       {_ENGAGEMENT} AS engagement_score,
       CASE WHEN response_time_hours < 2 THEN 1 ELSE 0 END AS is_fast_response,
       CASE WHEN form_completion_percentage > 70 THEN 1 ELSE 0 END AS is_high_form,
       CASE WHEN days_in_inquiry_stage > 14 OR days_in_engagement_stage > 14 THEN 1 ELSE 0 END
         AS is_stuck,
       total_calls + total_whatsapp_messages + total_emails AS total_interactions
FROM r
"""

_SCORED = """(SELECT converted AS actual, conversion_probability AS score,
                     CASE WHEN conversion_probability > 0.5 THEN 1 ELSE 0 END AS predicted, lead_id
              FROM crm_leads WHERE conversion_probability IS NOT NULL AND converted IN (0, 1))"""

BINARY_METRICS_SQL = f"""
WITH c AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
                  count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM {_SCORED} s)
SELECT n AS scored, CAST(tp + tn AS DOUBLE) / nullif(n, 0) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c
"""

CONFUSION_MATRIX_SQL = f"""
WITH cells(actual, predicted) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       count(s.actual) AS count
FROM cells c LEFT JOIN {_SCORED} s ON s.actual = c.actual AND s.predicted = c.predicted
GROUP BY 1, 2
"""

ROC_AUC_SQL = f"""
WITH s AS {_SCORED},
p AS (SELECT count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual = 0) AS N FROM s),
g AS (SELECT score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
      FROM s GROUP BY score),
c AS (SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND CURRENT ROW) - neg AS below FROM g)
SELECT p.P AS positives, p.N AS negatives,
       CASE WHEN p.P > 0 AND p.N > 0 THEN
         (SELECT sum(pos * (below + neg / 2.0)) FROM c)::DOUBLE / (p.P * p.N)::DOUBLE END AS roc_auc
FROM p
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
                  count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM {_SCORED} s),
m AS (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1,
             coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0,
             coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
             coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1_1,
             coalesce(2 * tn::DOUBLE / nullif(2 * tn + fn + fp, 0), 0) AS f1_0,
             tp + fn AS s1, tn + fp AS s0 FROM c)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM m
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn)::DOUBLE / nullif(n, 0), n FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM m
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f1_0 * s0 + f1_1 * s1) / nullif(n, 0), 0), n FROM m
"""

SCORE_LIFT_BY_DECILE_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY score DESC, lead_id) AS i,
                  count(*) OVER () AS n FROM {_SCORED} x),
d AS (SELECT CAST(ceil(10.0 * i / n) AS INTEGER) AS decile, count(*) AS leads,
             CAST(sum(actual) AS BIGINT) AS conversions FROM s GROUP BY 1)
SELECT decile, leads, conversions, conversions::DOUBLE / leads AS rate,
       sum(conversions) OVER (ORDER BY decile)::DOUBLE / nullif(sum(conversions) OVER (), 0)
         AS cumulative_capture,
       CASE WHEN sum(conversions) OVER () <> 0 THEN
         (conversions::DOUBLE / leads) / (sum(conversions) OVER ()::DOUBLE / sum(leads) OVER ())
       END AS lift
FROM d
"""
