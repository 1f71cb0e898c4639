"""Feature engineering and preprocessing queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.models import splitting
from cardlens.models.drift import feature_drift
from cardlens.models.experiments import Holdout
from cardlens.models.features import (
    FEATURES,
    FeatureEncoder,
    univariate_auc,
    filter_complete_rows,
)
from cardlens.models.scaling import Scaler
from cardlens.models.weights import ClassCounts
from cardlens.queries.common import FRAUDS_SQL, RUN_DATE, miles_sql, create_output
from cardlens.queries.evaluation import roc_auc_sql
from cardlens.sources.tables import FEED, PAYMENTS


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature encoder, then return its category-to-code mapping."""
    output = create_output(spark, "category-codes")
    with output.publish() as staging:
        FeatureEncoder.fit(PAYMENTS.read(spark, data_dir), RUN_DATE).save(staging)
    return FeatureEncoder.load(output.latest()).codes


CATEGORY_CODES_SQL = """
SELECT category,
       CASE WHEN category IS NULL THEN -1 ELSE row_number() OVER (ORDER BY category) - 1 END
       AS category_encoded,
       count(*) AS total
FROM card_transactions GROUP BY 1
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven model features and the label for each payment."""
    payments = PAYMENTS.read(spark, data_dir)
    return FeatureEncoder.fit(payments, RUN_DATE).encode(payments)


def _features_sql(table: str, extra_cols: str) -> str:
    return f"""
    SELECT {extra_cols}, hour(trans_date_trans_time) AS hour_of_day,
           floor((DATE '{RUN_DATE}' - dob) / 365)::BIGINT AS age, {miles_sql()} AS distance_miles,
           coalesce(category_encoded, -1) AS category_encoded,
           (CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 END)::BIGINT AS gender_encoded,
           amt::DOUBLE AS amt, city_pop::BIGINT AS city_pop, is_fraud
    FROM {table} LEFT JOIN ({CATEGORY_CODES_SQL}) USING (category)
    """


FEATURE_TABLE_SQL = _features_sql("card_transactions", "idx, trans_num")

_USABLE_SQL = f"""
FROM ({FEATURE_TABLE_SQL}) WHERE is_fraud IS NOT NULL AND {" + ".join(FEATURES)} IS NOT NULL
"""


def feature_signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC and per-class means."""
    return univariate_auc(filter_complete_rows(feature_table(spark, data_dir)))


_FEATURE_VALUES_SQL = f"""
SELECT *, CASE feature WHEN 'distance_miles' THEN round(value, 2) ELSE value END AS score
FROM (
    SELECT is_fraud AS label, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    {_USABLE_SQL}
)
"""

FEATURE_SIGNAL_STRENGTH_SQL = f"""
SELECT feature, mean_fraud, mean_legitimate, roc_auc AS auc
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN (
    SELECT feature, avg(value) FILTER (label) AS mean_fraud,
           avg(value) FILTER (NOT label) AS mean_legitimate
    FROM ({_FEATURE_VALUES_SQL}) GROUP BY 1
) USING (feature)
LEFT JOIN ({roc_auc_sql(_FEATURE_VALUES_SQL, "feature", "score")}) USING (feature)
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled payments to an 80/20 train/test split, stratified by label."""
    payments = PAYMENTS.read(spark, data_dir)
    return splitting.stratified_split(payments.select("idx", "trans_num", "is_fraud"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and boosting class weights from the training set."""
    train = stratified_split(spark, data_dir).filter(F.col("split") == "train")
    return (
        ClassCounts.of(train)
        .attach(train)
        .groupBy("is_fraud")
        .agg(
            F.count("*").alias("train_rows"),
            F.max("balanced_weight").alias("balanced_weight"),
            F.max("boosting_weight").alias("boosting_weight"),
        )
    )


CLASS_WEIGHTS_SQL = f"""
WITH sizes AS (
    SELECT count(is_fraud) AS n, {FRAUDS_SQL} AS frauds FROM card_transactions
), training AS (
    SELECT (n + 4) // 5 AS test_rows, n - test_rows AS all_rows,
           frauds - (2 * test_rows * frauds + n) // nullif(2 * n, 0) AS fraud_rows
    FROM sizes
), classes AS (
    SELECT *, unnest([false, true]) AS is_fraud,
              unnest([all_rows - fraud_rows, fraud_rows]) AS train_rows
    FROM training
)
SELECT is_fraud, train_rows, all_rows / (2 * train_rows) AS balanced_weight,
       (all_rows - fraud_rows) / train_rows AS boosting_weight
FROM classes WHERE train_rows > 0
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training set only, save it, and return z-scores for both splits."""
    holdout = Holdout.of(PAYMENTS.read(spark, data_dir), RUN_DATE)
    scaler = Scaler.fit(holdout.train)
    with create_output(spark, "scaler").publish() as staging:
        scaler.save(staging)
    return holdout.rows.select(
        "idx", "trans_num", "is_fraud", "split", *scaler.z_scores()
    )


def feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for feed records using an encoder and scaler fitted on stored payments."""
    payments = PAYMENTS.read(spark, data_dir)
    output = create_output(spark, "preparation")
    with output.publish() as staging:
        encoder = FeatureEncoder.fit(payments, RUN_DATE)
        encoder.save(staging)
        Scaler.fit(filter_complete_rows(encoder.encode(payments))).save(staging)
    artifacts = output.latest()
    features = FeatureEncoder.load(artifacts).encode(
        FEED.read(spark, data_dir), ["delivery_id"]
    )
    return features.select(
        "delivery_id", "category_encoded", *Scaler.load(artifacts).z_scores()
    )


_Z_SCORES_SQL = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM fitted))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM fitted) AS z_{name}"""
    for name in FEATURES
)

FEED_FEATURES_SQL = f"""
WITH fitted AS ({_USABLE_SQL})
SELECT delivery_id, category_encoded, {_Z_SCORES_SQL}
FROM ({_features_sql("card_feed", "delivery_id")})
"""


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift (Kolmogorov-Smirnov distance) between the feed and stored payments."""
    return feature_drift(
        PAYMENTS.read(spark, data_dir), FEED.read(spark, data_dir), RUN_DATE
    )


FEED_DRIFT_REPORT_SQL = f"""
WITH sides AS (
    SELECT * REPLACE (round(distance_miles, 2) AS distance_miles)
    FROM ({_features_sql("card_transactions", "false AS is_new")}
          UNION ALL {_features_sql("card_feed", "true AS is_new")})
), cells AS (
    SELECT is_new, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM sides
), gaps AS (
    SELECT *, count(value) FILTER (is_new) OVER so_far
              / nullif(count(value) FILTER (is_new) OVER whole, 0)
              - count(value) FILTER (NOT is_new) OVER so_far
              / nullif(count(value) FILTER (NOT is_new) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), so_far AS (whole ORDER BY value)
)
SELECT feature, count(value) FILTER (NOT is_new) AS stored_values,
       count(*) FILTER (NOT is_new AND value IS NULL) AS stored_nulls,
       count(value) FILTER (is_new) AS feed_values,
       count(*) FILTER (is_new AND value IS NULL) AS feed_nulls, max(abs(gap)) AS ks_distance
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY 1
"""
