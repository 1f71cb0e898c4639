"""Model evaluation queries over the score log."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import casework, curves, verdicts
from cardlens.sources.tables import PAYMENTS, SCORE_LOG

_RANKABLE_SQL = (
    "FROM score_log WHERE label IS NOT NULL AND fraud_probability BETWEEN 0 AND 1"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and split."""
    return verdicts.confusion_matrix(SCORE_LOG.read(spark, data_dir))


CONFUSION_MATRIX_SQL = """
SELECT model, split,
       count(*) FILTER (NOT label AND NOT prediction) AS tn,
       count(*) FILTER (NOT label AND prediction) AS fp,
       count(*) FILTER (label AND NOT prediction) AS fn,
       count(*) FILTER (label AND prediction) AS tp,
       count(*) FILTER (label IS NULL OR prediction IS NULL) AS skipped
FROM score_log GROUP BY 1, 2
"""


def train_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's training and test accuracy to check for overfitting."""
    return verdicts.train_test_accuracy(SCORE_LOG.read(spark, data_dir))


TRAIN_TEST_ACCURACY_SQL = """
SELECT *, train_accuracy - test_accuracy AS gap
FROM (
    SELECT model,
           count(hit) FILTER (split = 'train') AS n_train,
           count(hit) FILTER (split = 'test') AS n_test,
           avg(hit) FILTER (split = 'train') AS train_accuracy,
           avg(hit) FILTER (split = 'test') AS test_accuracy
    FROM (SELECT *, (label = prediction)::INT AS hit FROM score_log) GROUP BY 1
)
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each model and split."""
    return verdicts.class_report(SCORE_LOG.read(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH cells AS (
    FROM ({CONFUSION_MATRIX_SQL}) WHERE tn + fp + fn + tp > 0
), classes AS (
    SELECT *, coalesce(hits / nullif(called, 0), 0) AS p,
              coalesce(hits / nullif(members, 0), 0) AS r,
              coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (
        SELECT model, split, 'fraud' AS class, tp AS hits, tp + fp AS called, tp + fn AS members
        FROM cells
        UNION ALL SELECT model, split, 'legitimate', tn, tn + fn, tn + fp FROM cells
    )
)
SELECT model, split, class, p AS "precision", r AS recall, f AS f1, members AS support FROM classes
UNION ALL
SELECT model, split, 'accuracy', sum(hits) / sum(members), sum(hits) / sum(members),
       sum(hits) / sum(members), sum(members)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model, split, 'macro avg', avg(p), avg(r), avg(f), sum(members)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model, split, 'weighted avg', sum(p * members) / sum(members),
       sum(r * members) / sum(members), sum(f * members) / sum(members), sum(members)::BIGINT
FROM classes GROUP BY 1, 2
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split."""
    return curves.roc_auc(SCORE_LOG.read(spark, data_dir))


def roc_auc_sql(source_sql: str, group_by: str, score_col: str) -> str:
    """Build SQL for the ROC AUC of ``score_col`` per group, using positive-class mid-ranks."""
    return f"""
    SELECT {group_by}, count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
           (sum(mid_rank) FILTER (label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM ({source_sql}) WINDOW by_score AS (PARTITION BY {group_by} ORDER BY {score_col})
    )
    GROUP BY {group_by}
    """


ROC_AUC_SQL = roc_auc_sql(_RANKABLE_SQL, "model, split", "fraud_probability")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by test F1, with their precision, recall and ROC AUC."""
    return verdicts.build_scorecard(SCORE_LOG.read(spark, data_dir))


MODEL_SCORECARD_SQL = f"""
SELECT *, row_number() OVER (ORDER BY f1 DESC, model) AS position
FROM (
    SELECT model, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, roc_auc
    FROM ({CONFUSION_MATRIX_SQL}) LEFT JOIN ({ROC_AUC_SQL}) USING (model, split)
    WHERE split = 'test'
)
"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision, recall and false positive rate at every threshold."""
    return curves.compute_threshold_curve(SCORE_LOG.read(spark, data_dir))


_CUTS_SQL = f"""
SELECT DISTINCT model, split, fraud_probability AS threshold,
       count(*) FILTER (label) OVER from_top AS tp, count(*) FILTER (NOT label) OVER from_top AS fp,
       count(*) FILTER (label) OVER whole AS frauds, count(*) FILTER (NOT label) OVER whole AS rest
{_RANKABLE_SQL}
WINDOW whole AS (PARTITION BY model, split),
       from_top AS (PARTITION BY model, split ORDER BY fraud_probability DESC)
"""

THRESHOLD_CURVE_SQL = f"""
SELECT model, threshold, tp, fp, tp / (tp + fp) AS "precision", tp / nullif(frauds, 0) AS recall,
       fp / nullif(rest, 0) AS false_positive_rate
FROM ({_CUTS_SQL}) WHERE split = 'test'
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best threshold by training F1 and compare it with 0.5 on the test set."""
    return curves.find_best_threshold(SCORE_LOG.read(spark, data_dir))


BEST_THRESHOLD_SQL = f"""
WITH chosen AS (
    SELECT model, threshold, 2 * tp / (tp + fp + frauds) AS train_f1
    FROM ({_CUTS_SQL}) WHERE split = 'train' AND frauds > 0
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY train_f1 DESC, threshold DESC) = 1
), judged AS (
    SELECT model, threshold, train_f1, count(*) FILTER (label) AS frauds,
           count(*) FILTER (fraud_probability >= threshold) AS flagged,
           count(*) FILTER (fraud_probability >= threshold AND label) AS hits,
           count(*) FILTER (fraud_probability > 0.5) AS default_flagged,
           count(*) FILTER (fraud_probability > 0.5 AND label) AS default_hits
    FROM chosen LEFT JOIN ({_RANKABLE_SQL} AND split = 'test') USING (model) GROUP BY 1, 2, 3
)
SELECT model, threshold, train_f1,
       coalesce(hits / nullif(flagged, 0), 0) AS test_precision,
       coalesce(hits / nullif(frauds, 0), 0) AS test_recall,
       coalesce(2 * hits / nullif(flagged + frauds, 0), 0) AS test_f1,
       coalesce(2 * default_hits / nullif(default_flagged + frauds, 0), 0) AS default_test_f1
FROM judged
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed fraud rate per model and score bin."""
    return curves.compute_calibration(SCORE_LOG.read(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
SELECT model, least(floor(10 * fraud_probability), 9)::BIGINT AS bin, count(*) AS total,
       count(*) FILTER (label) AS fraud_count, avg(fraud_probability) AS mean_probability,
       avg(label::INT) AS observed_rate
{_RANKABLE_SQL} AND split = 'test' GROUP BY 1, 2
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring payments per model and week for manual review."""
    return casework.build_review_queue(
        SCORE_LOG.read(spark, data_dir), PAYMENTS.read(spark, data_dir)
    )


REVIEW_QUEUE_SQL = """
WITH suspects AS (
    SELECT model, date_trunc('week', scored_at)::DATE AS week_start, trans_num,
           max(fraud_probability) AS fraud_probability
    FROM score_log
    WHERE trans_num IS NOT NULL AND scored_at IS NOT NULL AND fraud_probability BETWEEN 0 AND 1
    GROUP BY 1, 2, 3
), payments AS (
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY amt DESC, cc_num) = 1
)
SELECT model, week_start,
       row_number() OVER (
           PARTITION BY model, week_start ORDER BY fraud_probability DESC, trans_num
       ) AS position,
       trans_num, fraud_probability, cc_num, amt
FROM suspects LEFT JOIN payments USING (trans_num) QUALIFY position <= 10
"""


def model_errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test confusion matrix counts and payment amounts per model and category."""
    scores = SCORE_LOG.read(spark, data_dir)
    payments = PAYMENTS.read(spark, data_dir)
    return casework.errors_by_category(scores, payments)


MODEL_ERRORS_BY_CATEGORY_SQL = """
WITH payments AS (
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY amt DESC, category) = 1
), judged AS (
    SELECT *, label AND prediction AS caught, label AND NOT prediction AS missed,
              NOT label AND prediction AS false_alarm
    FROM score_log JOIN payments USING (trans_num)
    WHERE split = 'test' AND label IS NOT NULL AND prediction IS NOT NULL
)
SELECT model, category, count(*) FILTER (caught) AS tp, count(*) FILTER (missed) AS fn,
       count(*) FILTER (false_alarm) AS fp, count(*) FILTER (NOT label AND NOT prediction) AS tn,
       coalesce(sum(amt) FILTER (caught), 0)::DECIMAL(20, 2) AS caught_amount,
       coalesce(sum(amt) FILTER (missed), 0)::DECIMAL(20, 2) AS missed_amount,
       coalesce(sum(amt) FILTER (false_alarm), 0)::DECIMAL(20, 2) AS false_alarm_amount
FROM judged GROUP BY 1, 2
"""
