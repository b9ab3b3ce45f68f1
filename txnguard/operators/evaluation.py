"""Evaluation of logged decisions and scores against confirmed outcomes.

The pairs come from joining the prediction log with the resolved feedback
label. Confusion counts are conditional counts in one grouped aggregate;
ROC AUC, average precision and the curves come from per-distinct-score
class counts with distributed running sums, so a model with billions of
scored rows needs no single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import safe_div, tagged
from ..functions.stats import value_ranks
from ..sources.logs import store_path
from ..sources.tables import fraud_feedback, prediction_log


def resolved_labels(feedback: DataFrame) -> DataFrame:
    """Per transaction_id: the label of its latest report with a known
    outcome (larger feedback_id on ties). A partial aggregate, so exact copies
    and repeated reports cost nothing extra."""
    known = feedback.where(F.col("actual_fraud").isNotNull())
    return known.groupBy("transaction_id").agg(
        F.max_by(F.struct("actual_fraud", "reported_at"),
                 F.struct("reported_at", "feedback_id")).alias("r")).select(
        "transaction_id", F.col("r.actual_fraud").alias("actual_fraud"),
        F.col("r.reported_at").alias("reported_at"))


def label_pairs(log: DataFrame, feedback: DataFrame) -> DataFrame:
    labels = resolved_labels(feedback)
    return log.join(labels, "transaction_id").select(
        "transaction_id", "prediction_timestamp", "model_version",
        F.col("fraud_probability").cast("double").alias("fraud_probability"),
        F.col("is_fraud").alias("predicted_fraud"), "actual_fraud", "reported_at")


def orphan_feedback(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Feedback rows naming transactions absent from the log."""
    return feedback.join(log.select("transaction_id"), "transaction_id", "left_anti")


def prediction_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction with its confirmed outcome; feedback naming
    transactions absent from the log is written to the orphan-feedback store."""
    log, fb = prediction_log(spark, data_dir), fraud_feedback(spark, data_dir)
    orphan_feedback(log, fb).write.mode("overwrite").parquet(store_path(spark, "orphan_feedback", data_dir))
    return label_pairs(log, fb)


def pairs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_pairs(prediction_log(spark, data_dir), fraud_feedback(spark, data_dir))


def _model(df: DataFrame) -> DataFrame:
    return df.withColumn("model_version", F.coalesce("model_version", F.lit("unknown")))


def confusion(df: DataFrame, groups=(), pred: str = "predicted_fraud",
              truth: str = "actual_fraud") -> DataFrame:
    p, t = F.col(pred), F.col(truth)
    g = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(p & t).alias("tp"), F.count_if(p & ~t).alias("fp"),
        F.count_if(~p & ~t).alias("tn"), F.count_if(~p & t).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    g = g.withColumns({
        "accuracy": safe_div(tp + tn, F.col("n")),
        "precision": safe_div(tp, tp + fp),
        "recall": safe_div(tp, tp + fn),
        "fpr": safe_div(fp, fp + tn),
    })
    return g.withColumn("f1_score", safe_div(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))


def score_ranks(df: DataFrame, groups=(), score: str = "fraud_probability",
                truth: str = "actual_fraud") -> DataFrame:
    """Per (groups, distinct score): positives and negatives at, below and in total."""
    return value_ranks(df, score, groups, sums={"pos": F.col(truth).cast("long"),
                                                 "neg": (~F.col(truth)).cast("long")})


def ranking_metrics(df: DataFrame, groups=(), score: str = "fraud_probability",
                    truth: str = "actual_fraud") -> DataFrame:
    """ROC AUC (ties count half; null with one class) and average precision
    (null without positives) per group."""
    r = score_ranks(df, groups, score, truth)
    P, N = F.col("pos_total"), F.col("neg_total")
    tp_at = P - F.col("pos_below")
    fp_at = N - F.col("neg_below")
    auc_term = F.col("neg_below") * F.col("pos") + 0.5 * F.col("pos") * F.col("neg")
    ap_term = F.try_divide(F.col("pos"), P) * F.try_divide(tp_at, tp_at + fp_at)
    g = r.groupBy(*groups).agg(F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"),
                               F.first(P).alias("_P"), F.first(N).alias("_N"))
    return g.select(*groups,
                    F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                           F.try_divide(F.col("_auc"), F.col("_P") * F.col("_N"))).alias("roc_auc"),
                    F.when(F.col("_P") > 0, F.col("_ap")).alias("average_precision"))


def scorecard(pairs: DataFrame) -> DataFrame:
    """Grade of each model's AUC, and the confusion rates that ``model_metrics`` leaves out."""
    tp, fp, tn, fn, auc = (F.col(c) for c in ("tp", "fp", "tn", "fn", "roc_auc"))
    grade = F.when(auc >= 0.9, "Excellent").when(auc >= 0.8, "Good").when(auc >= 0.7, "Fair")
    return model_metrics(pairs).select(
        "model_version", safe_div(tn, tn + fp).alias("specificity"), safe_div(fp, fp + tn).alias("false_positive_rate"),
        safe_div(fn, fn + tp).alias("false_negative_rate"), safe_div(tn, tn + fn).alias("negative_predictive_value"),
        "roc_auc", F.when(auc.isNotNull(), F.coalesce(grade, F.lit("Poor"))).alias("auc_grade"))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the deployed models on their confirmed predictions."""
    return scorecard(pairs_of(spark, data_dir))


def model_metrics(pairs: DataFrame) -> DataFrame:
    p = _model(pairs)
    m = confusion(p, ["model_version"]).join(ranking_metrics(p, ["model_version"]), "model_version", "left")
    return m.select("model_version", "n", "tp", "fp", "tn", "fn", "accuracy", "precision",
                    "recall", "f1_score", "roc_auc", "average_precision")


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deployed model: confusion counts, metrics, ROC AUC, average precision."""
    return model_metrics(pairs_of(spark, data_dir))


def roc_points(pairs: DataFrame) -> DataFrame:
    r = score_ranks(pairs)
    P, N = F.col("pos_total"), F.col("neg_total")
    pts = r.select(F.col("fraud_probability").alias("threshold"),
                   safe_div(N - F.col("neg_below"), N).alias("fpr"),
                   safe_div(P - F.col("pos_below"), P).alias("tpr"))
    origin = pairs.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return pts.unionByName(origin)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of logged scores against outcomes, one point per distinct score."""
    return roc_points(pairs_of(spark, data_dir))


def pr_points(pairs: DataFrame) -> DataFrame:
    r = score_ranks(pairs)
    P, N = F.col("pos_total"), F.col("neg_total")
    tp = P - F.col("pos_below")
    flagged = tp + N - F.col("neg_below")
    return r.select(F.col("fraud_probability").alias("threshold"),
                    safe_div(tp, flagged).alias("precision"), safe_div(tp, P).alias("recall"),
                    safe_div(P, P + N).alias("baseline"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve with the fraud-share baseline."""
    return pr_points(pairs_of(spark, data_dir))


SWEEP = [k / 20 for k in range(2, 20)]


def sweep(pairs: DataFrame, thresholds=SWEEP) -> DataFrame:
    """Precision, recall and F-score of the rule p > t at fixed thresholds.
    Each row is counted once, in the bucket of thresholds it exceeds, and the
    per-threshold counts are suffix sums over those (at most len+1) buckets."""
    p = F.col("fraud_probability")
    k = sum((F.when(p > t, 1).otherwise(0) for t in thresholds), F.lit(0))
    g = pairs.groupBy(k.alias("k")).agg(F.count_if(F.col("actual_fraud")).alias("pos"),
                                        F.count_if(~F.col("actual_fraud")).alias("neg"))
    tk = pairs.sparkSession.createDataFrame([(j, float(t)) for j, t in enumerate(thresholds)],
                                            "j int, threshold double")
    # flagged at threshold j: rows that exceed more than j thresholds
    joined = tk.join(g, F.col("k") > F.col("j"), "left")
    s = joined.groupBy("j", "threshold").agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"),
                                             F.coalesce(F.sum("neg"), F.lit(0)).alias("fp"))
    tot = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(tot["P"] or 0), int(tot["N"] or 0)
    tp, fp = F.col("tp"), F.col("fp")
    allsame = ((tp + fp) == 0) | ((tp + fp) == P + N)
    prec = F.when(allsame, 0.0).otherwise(safe_div(tp, tp + fp))
    rec = F.when(allsame, 0.0).otherwise(safe_div(tp, F.lit(P)))
    s = s.withColumns({"precision": prec, "recall": rec})
    s = s.withColumn("f1_score", F.when(allsame, 0.0).otherwise(
        safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))
    w = Window.orderBy(F.desc("f1_score"), "threshold")
    return s.withColumn("best", F.row_number().over(w) == 1).select(
        "threshold", "precision", "recall", "f1_score", "best")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F-score at 18 fixed thresholds, best marked."""
    return sweep(pairs_of(spark, data_dir))


def tuned_thresholds(pairs: DataFrame, groups=(), target: float = 0.95,
                     fallback: float = 0.1) -> DataFrame:
    """Per group: the highest distinct score t whose rule p >= t keeps recall
    at or above ``target`` (``fallback`` if none), with recall and precision."""
    r = score_ranks(pairs, groups)
    P, N = F.col("pos_total"), F.col("neg_total")
    rec = safe_div(P - F.col("pos_below"), P)
    best = r.where(rec >= target).groupBy(*groups).agg(F.max("fraud_probability").alias("_t"))
    keys = pairs.select(*groups).distinct() if groups else None
    if groups:
        best = keys.join(best, list(groups), "left")
    t = F.coalesce(F.col("_t"), F.lit(fallback))
    best = best.withColumn("threshold", t).drop("_t")
    ev = pairs.join(best, list(groups)) if groups else pairs.withColumn(
        "threshold", F.lit(best.first()["threshold"] if best.first() else fallback))
    flag = F.col("fraud_probability") >= F.col("threshold")
    g = ev.groupBy(*groups, "threshold").agg(
        F.count_if(flag & F.col("actual_fraud")).alias("tp"),
        F.count_if(flag & ~F.col("actual_fraud")).alias("fp"),
        F.count_if(F.col("actual_fraud")).alias("P"))
    return g.select(*groups, "threshold", safe_div(F.col("tp"), F.col("P")).alias("recall"),
                    safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest threshold that still catches at least 95% of confirmed frauds."""
    return tuned_thresholds(pairs_of(spark, data_dir))


def report_by_class(pairs: DataFrame) -> DataFrame:
    c = confusion(pairs).first()
    tp, fp, tn, fn, n = c["tp"], c["fp"], c["tn"], c["fn"], c["n"]

    def div(a, b):
        return a / b if b else 0.0

    def f1(p, r):
        return div(2 * p * r, p + r)
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    rows = [("0", p0, r0, f1(p0, r0), s0), ("1", p1, r1, f1(p1, r1), s1)]
    acc = div(tp + tn, n)
    rows.append(("accuracy", acc, acc, acc, n))
    rows.append(("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n))
    rows.append(("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n),
                 div(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n))
    df = pairs.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1_score double, support bigint")
    return df.select("label", *[F.bround(c, 4).alias(c) for c in ("precision", "recall", "f1_score")],
                     "support")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F-score and support, with averages."""
    return report_by_class(pairs_of(spark, data_dir))


def cost_benefit(spark: SparkSession, data_dir: str, fraud_value: float = 1_000_000.0,
                 alarm_cost: float = 100_000.0) -> DataFrame:
    """Fraud detected versus the cost of false alarms, per model."""
    m = confusion(_model(pairs_of(spark, data_dir)), ["model_version"])
    return m.select("model_version", (F.col("recall") * fraud_value).alias("detected_fraud_amount"),
                    (F.col("fpr") * alarm_cost).alias("false_alarm_cost")).withColumn(
        "net_benefit", F.col("detected_fraud_amount") - F.col("false_alarm_cost"))


def gate(metrics: DataFrame, thresholds=S.VALIDATION_THRESHOLDS) -> DataFrame:
    long = metrics.select("model_version", F.explode(tagged(
        [(m, F.col(m).cast("double"), float(t)) for m, t in thresholds],
        ["metric", "value", "threshold"])).alias("x")).select("model_version", "x.*")
    long = long.withColumn("passed", F.coalesce(F.col("value") >= F.col("threshold"), F.lit(False)))
    overall = long.groupBy("model_version").agg(F.bool_and("passed").alias("passed")).select(
        "model_version", F.lit("overall").alias("metric"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("threshold"), "passed")
    return long.unionByName(overall)


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail each deployed model against the minimum metrics."""
    return gate(model_metrics(pairs_of(spark, data_dir)))


def best_model(pairs: DataFrame) -> DataFrame:
    p = pairs.where(F.col("model_version").isNotNull())
    auc = ranking_metrics(p, ["model_version"]).select("model_version", "roc_auc")
    tuned = tuned_thresholds(p, ["model_version"]).select(
        "model_version", F.col("threshold").alias("tuned_threshold"),
        F.col("recall").alias("recall_at_threshold"))
    m = auc.join(tuned, "model_version").withColumn(
        "selection_score", F.col("roc_auc") + F.col("recall_at_threshold"))
    w = Window.orderBy(F.desc_nulls_last("selection_score"), "model_version")
    return m.withColumn("chosen", (F.row_number().over(w) == 1) & F.col("roc_auc").isNotNull())


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model versions by AUC plus recall at a tuned threshold; pick one."""
    return best_model(pairs_of(spark, data_dir))


def stability(pairs: DataFrame, iterations: int = 10, size: int = 1000, seed: int = 42) -> DataFrame:
    """Five metrics over ``iterations`` samples of up to ``size`` pairs drawn
    without replacement (hash order per iteration, so repeatable); one-class
    samples are skipped. Per metric: mean, population deviation, min, max and
    coefficient of variation; ``stability_score`` = 1 − mean CV."""
    it = pairs.select("*", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))).alias("iteration"))
    it = it.withColumn("_h", F.xxhash64(F.lit(seed), "iteration", "transaction_id"))
    w = Window.partitionBy("iteration").orderBy("_h", "transaction_id")
    sample = it.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= size)
    conf = confusion(sample, ["iteration"])
    auc = ranking_metrics(sample, ["iteration"])
    per = conf.join(auc, "iteration").where(F.col("roc_auc").isNotNull())
    metrics = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]
    long = per.select("iteration", F.explode(tagged([(m, F.col(m)) for m in metrics],
                                                    ["metric", "v"])).alias("x")).select("iteration", "x.*")
    g = long.groupBy("metric").agg(F.count(F.lit(1)).alias("samples"), F.avg("v").alias("mean"),
                                   F.stddev_pop("v").alias("std"), F.min("v").alias("min"),
                                   F.max("v").alias("max"))
    g = g.withColumn("cv", safe_div(F.col("std"), F.col("mean")))
    return g.withColumn("stability_score", 1 - F.avg("cv").over(Window.partitionBy()))


def stability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five metrics vary over ten samples of up to 1000 labelled predictions."""
    return stability(pairs_of(spark, data_dir))


def _daily(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("window_date", F.to_date("prediction_timestamp"))


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accuracy, precision and recall of logged decisions."""
    c = confusion(_daily(pairs_of(spark, data_dir)), ["window_date"])
    return c.select("window_date", F.col("n").alias("labelled"), "accuracy", "precision", "recall")


def performance_degradation(spark: SparkSession, data_dir: str, baseline: float = 0.90,
                            tolerance: float = 0.05, minimum: int = 50) -> DataFrame:
    """Daily check of decision accuracy on confirmed outcomes."""
    c = confusion(_daily(pairs_of(spark, data_dir)), ["window_date"])
    return c.select("window_date", F.col("n").alias("labelled"), "accuracy",
                    F.when(F.col("n") >= minimum, F.col("accuracy") < baseline - tolerance)
                    .alias("degraded"))


# Reference SQL (DuckDB dialect) for the label join; tests compare it with the
# Spark result over the same parquet tables.

PREDICTION_LABEL_JOIN_SQL = """
WITH fb AS (SELECT DISTINCT * FROM fraud_feedback WHERE actual_fraud IS NOT NULL),
lab AS (SELECT transaction_id, arg_max(actual_fraud, (reported_at, feedback_id)) AS actual_fraud,
               arg_max(reported_at, (reported_at, feedback_id)) AS reported_at
        FROM fb GROUP BY transaction_id)
SELECT l.transaction_id, l.prediction_timestamp, l.model_version,
       CAST(l.fraud_probability AS DOUBLE) AS fraud_probability, l.is_fraud AS predicted_fraud,
       lab.actual_fraud, lab.reported_at
FROM prediction_log l JOIN lab USING (transaction_id)
"""

PERFORMANCE_TREND_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
c AS (SELECT CAST(prediction_timestamp AS DATE) AS window_date, count(*) AS labelled,
             count(*) FILTER (WHERE predicted_fraud AND actual_fraud) AS tp,
             count(*) FILTER (WHERE predicted_fraud AND NOT actual_fraud) AS fp,
             count(*) FILTER (WHERE NOT predicted_fraud AND NOT actual_fraud) AS tn,
             count(*) FILTER (WHERE NOT predicted_fraud AND actual_fraud) AS fn
      FROM pairs GROUP BY 1)
SELECT window_date, labelled, (tp + tn) / labelled AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
FROM c
"""

_SCORE_COUNTS_SQL = f"""
pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
s AS (SELECT fraud_probability AS p, count(*) FILTER (WHERE actual_fraud) AS pos,
             count(*) FILTER (WHERE NOT actual_fraud) AS neg FROM pairs GROUP BY 1),
c AS (SELECT p, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp,
             sum(pos) OVER () AS all_pos, sum(neg) OVER () AS all_neg FROM s)"""

ROC_CURVE_SQL = f"""
WITH {_SCORE_COUNTS_SQL}
SELECT p AS threshold, CASE WHEN all_neg = 0 THEN 0 ELSE fp / all_neg END AS fpr,
       CASE WHEN all_pos = 0 THEN 0 ELSE tp / all_pos END AS tpr FROM c
UNION ALL SELECT NULL, 0, 0
"""

PR_CURVE_SQL = f"""
WITH {_SCORE_COUNTS_SQL}
SELECT p AS threshold, tp / (tp + fp) AS precision, CASE WHEN all_pos = 0 THEN 0 ELSE tp / all_pos END AS recall,
       all_pos / (all_pos + all_neg) AS baseline FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
t AS (SELECT k / 20 AS threshold FROM range(2, 20) r(k)),
m AS (SELECT threshold, count(*) AS n,
             count(*) FILTER (WHERE fraud_probability > threshold) AS flagged,
             count(*) FILTER (WHERE fraud_probability > threshold AND actual_fraud) AS tp,
             count(*) FILTER (WHERE actual_fraud) AS pos
      FROM t, pairs GROUP BY threshold),
r AS (SELECT threshold,
             CASE WHEN flagged = 0 OR flagged = n THEN 0 ELSE tp / flagged END AS precision,
             CASE WHEN flagged = 0 OR flagged = n OR pos = 0 THEN 0 ELSE tp / pos END AS recall FROM m),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1_score FROM r)
SELECT threshold, precision, recall, f1_score,
       row_number() OVER (ORDER BY f1_score DESC, threshold) = 1 AS best FROM f
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
k AS (SELECT count(*) FILTER (WHERE predicted_fraud AND actual_fraud) AS tp,
             count(*) FILTER (WHERE predicted_fraud AND NOT actual_fraud) AS fp,
             count(*) FILTER (WHERE NOT predicted_fraud AND NOT actual_fraud) AS tn,
             count(*) FILTER (WHERE NOT predicted_fraud AND actual_fraud) AS fn FROM pairs),
c AS (SELECT '1' AS label, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pr,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS re, tp + fn AS support FROM k
      UNION ALL
      SELECT '0', CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END, tn + fp FROM k),
f AS (SELECT *, CASE WHEN pr + re = 0 THEN 0 ELSE 2 * pr * re / (pr + re) END AS f1 FROM c),
a AS (SELECT CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS acc,
             tp + fp + tn + fn AS n FROM k)
SELECT label, round_even(pr, 4) AS precision, round_even(re, 4) AS recall, round_even(f1, 4) AS f1_score,
       support FROM f
UNION ALL SELECT 'accuracy', round_even(acc, 4), round_even(acc, 4), round_even(acc, 4), n FROM a
UNION ALL SELECT 'macro avg', round_even(avg(pr), 4), round_even(avg(re), 4), round_even(avg(f1), 4),
                 sum(support) FROM f
UNION ALL SELECT 'weighted avg',
                 round_even(CASE WHEN sum(support) = 0 THEN 0 ELSE sum(pr * support) / sum(support) END, 4),
                 round_even(CASE WHEN sum(support) = 0 THEN 0 ELSE sum(re * support) / sum(support) END, 4),
                 round_even(CASE WHEN sum(support) = 0 THEN 0 ELSE sum(f1 * support) / sum(support) END, 4),
                 sum(support) FROM f
"""

COST_BENEFIT_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
k AS (SELECT coalesce(model_version, 'unknown') AS model_version,
             count(*) FILTER (WHERE predicted_fraud AND actual_fraud) AS tp,
             count(*) FILTER (WHERE predicted_fraud AND NOT actual_fraud) AS fp,
             count(*) FILTER (WHERE NOT predicted_fraud AND NOT actual_fraud) AS tn,
             count(*) FILTER (WHERE NOT predicted_fraud AND actual_fraud) AS fn FROM pairs GROUP BY 1),
r AS (SELECT model_version, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END AS fpr FROM k)
SELECT model_version, recall * 1000000 AS detected_fraud_amount, fpr * 100000 AS false_alarm_cost,
       recall * 1000000 - fpr * 100000 AS net_benefit FROM r
"""

RECALL_THRESHOLD_SQL = f"""
WITH {_SCORE_COUNTS_SQL},
best AS (SELECT coalesce(max(p) FILTER (WHERE all_pos > 0 AND tp / all_pos >= 0.95), 0.1) AS threshold FROM c)
SELECT threshold,
       CASE WHEN count(*) FILTER (WHERE actual_fraud) = 0 THEN 0 ELSE
         count(*) FILTER (WHERE actual_fraud AND fraud_probability >= threshold)
           / count(*) FILTER (WHERE actual_fraud) END AS recall,
       CASE WHEN count(*) FILTER (WHERE fraud_probability >= threshold) = 0 THEN 0 ELSE
         count(*) FILTER (WHERE actual_fraud AND fraud_probability >= threshold)
           / count(*) FILTER (WHERE fraud_probability >= threshold) END AS precision
FROM pairs, best GROUP BY threshold
"""

PERFORMANCE_DEGRADATION_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
d AS (SELECT CAST(prediction_timestamp AS DATE) AS window_date, count(*) AS labelled,
             avg(CASE WHEN predicted_fraud = actual_fraud THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs GROUP BY 1)
SELECT window_date, labelled, accuracy, CASE WHEN labelled >= 50 THEN accuracy < 0.90 - 0.05 END AS degraded FROM d
"""

MODEL_EVALUATION_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
q AS (SELECT coalesce(model_version, 'unknown') AS model_version, fraud_probability AS s,
             actual_fraud AS y, predicted_fraud AS x FROM pairs),
k AS (SELECT model_version, count(*) AS n, count(*) FILTER (WHERE x AND y) AS tp,
             count(*) FILTER (WHERE x AND NOT y) AS fp, count(*) FILTER (WHERE NOT x AND NOT y) AS tn,
             count(*) FILTER (WHERE NOT x AND y) AS fn FROM q GROUP BY 1),
sc AS (SELECT model_version, s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg
       FROM q GROUP BY 1, 2),
c AS (SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY s) - neg AS neg_below,
             sum(pos) OVER (PARTITION BY model_version ORDER BY s DESC) AS tp_at,
             sum(neg) OVER (PARTITION BY model_version ORDER BY s DESC) AS fp_at,
             sum(pos) OVER (PARTITION BY model_version) AS all_pos,
             sum(neg) OVER (PARTITION BY model_version) AS all_neg FROM sc),
r AS (SELECT model_version,
             CASE WHEN max(all_pos) > 0 AND max(all_neg) > 0
                  THEN sum(neg_below * pos + 0.5 * pos * neg) / (max(all_pos) * max(all_neg)) END AS roc_auc,
             CASE WHEN max(all_pos) > 0 THEN sum(pos / all_pos * tp_at / (tp_at + fp_at)) END AS average_precision
      FROM c GROUP BY 1),
m AS (SELECT k.*, (tp + tn) / n AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM k)
SELECT model_version, n, tp, fp, tn, fn, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1_score,
       roc_auc, average_precision
FROM m JOIN r USING (model_version)
"""

VALIDATION_GATE_SQL = f"""
WITH m AS ({MODEL_EVALUATION_SQL}),
g AS (SELECT model_version, 'accuracy' AS metric, accuracy AS value, 0.85 AS threshold FROM m
      UNION ALL SELECT model_version, 'precision', precision, 0.80 FROM m
      UNION ALL SELECT model_version, 'recall', recall, 0.75 FROM m
      UNION ALL SELECT model_version, 'f1_score', f1_score, 0.77 FROM m
      UNION ALL SELECT model_version, 'roc_auc', roc_auc, 0.85 FROM m),
p AS (SELECT *, coalesce(value >= threshold, false) AS passed FROM g)
SELECT * FROM p
UNION ALL SELECT model_version, 'overall', NULL, NULL, bool_and(passed) FROM p GROUP BY model_version
"""

SELECT_BEST_MODEL_SQL = f"""
WITH pairs AS ({PREDICTION_LABEL_JOIN_SQL}),
q AS (SELECT model_version, fraud_probability AS s, actual_fraud AS y FROM pairs WHERE model_version IS NOT NULL),
sc AS (SELECT model_version, s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg
       FROM q GROUP BY 1, 2),
c AS (SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY s) - neg AS neg_below,
             sum(pos) OVER (PARTITION BY model_version ORDER BY s DESC) AS tp_at,
             sum(pos) OVER (PARTITION BY model_version) AS all_pos,
             sum(neg) OVER (PARTITION BY model_version) AS all_neg FROM sc),
r AS (SELECT model_version,
             CASE WHEN max(all_pos) > 0 AND max(all_neg) > 0
                  THEN sum(neg_below * pos + 0.5 * pos * neg) / (max(all_pos) * max(all_neg)) END AS roc_auc,
             coalesce(max(s) FILTER (WHERE all_pos > 0 AND tp_at / all_pos >= 0.95), 0.1) AS tuned_threshold
      FROM c GROUP BY 1),
t AS (SELECT r.*, (SELECT CASE WHEN count(*) FILTER (WHERE y) = 0 THEN 0
                               ELSE count(*) FILTER (WHERE y AND s >= r.tuned_threshold) / count(*) FILTER (WHERE y) END
                   FROM q WHERE q.model_version = r.model_version) AS recall_at_threshold FROM r)
SELECT model_version, roc_auc, tuned_threshold, recall_at_threshold, roc_auc + recall_at_threshold AS selection_score,
       coalesce(row_number() OVER (ORDER BY roc_auc + recall_at_threshold DESC NULLS LAST, model_version) = 1
                AND roc_auc IS NOT NULL, false) AS chosen
FROM t
"""

MODEL_SCORECARD_SQL = f"""
WITH m AS ({MODEL_EVALUATION_SQL})
SELECT model_version, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
       coalesce(fn / nullif(fn + tp, 0), 0) AS false_negative_rate,
       coalesce(tn / nullif(tn + fn, 0), 0) AS negative_predictive_value, roc_auc,
       CASE WHEN roc_auc >= 0.9 THEN 'Excellent' WHEN roc_auc >= 0.8 THEN 'Good' WHEN roc_auc >= 0.7 THEN 'Fair'
            WHEN roc_auc IS NOT NULL THEN 'Poor' END AS auc_grade
FROM m
"""
