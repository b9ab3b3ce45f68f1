"""Training, model storage and batch scoring.

The training job builds the published model's inputs over each card's full
history, fits the code dictionaries and scaling on training rows only,
undersamples, fits the candidate classifiers with MLlib, scores the
validation and test halves, picks the best by validation AUC and saves it
with its feature order, code dictionary and run record. Scoring jobs load
that saved model.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import hours_between, risk_level
from ..operators import features as FE
from ..operators import training as TR
from ..operators.evaluation import model_metrics, ranking_metrics, resolved_labels
from ..operators.history import history_to_date
from ..operators.tree_scores import StoredTrees
from ..session import (current_version, materialize, path_exists, publish_version, read_note, shared_dir,
                       write_note)
from ..sources.files import read_back, scan_csv, sink_file
from ..sources.logs import store_path
from ..sources.tables import distinct_transactions, drop_copies, fraud_feedback, prediction_log, transactions
from ..streaming.ingest import parse_record

def model_home(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on ``data_dir`` is stored in the shared folder."""
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "models", key)


def pipeline(preset: dict) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=S.ENHANCED_FEATURES, outputCol="raw", handleInvalid="keep"),
        MinMaxScaler(inputCol="raw", outputCol="features"), TR.classifier(preset)])


def _auc(scored: DataFrame) -> float | None:
    m = ranking_metrics(scored.select("fraud_probability",
                                      (F.col("label") == 1).alias("actual_fraud"))).first()
    return m["roc_auc"] if m else None


#: What a model learns from; a change in any of these columns makes a stored model stale.
LEARNED_COLUMNS = ["record_index", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "gender", "lat",
                   "long", "dob", "is_fraud"]
ARTIFACTS = ["model", "codes", "feature_importance", "validation_scores", "metadata"]


def _fingerprint(rows: DataFrame, *columns: str) -> str:
    """Number of rows and the sum of their hashes: the same in any order."""
    n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return f"{n}-{total}"


def data_fingerprint(spark: SparkSession, data_dir: str) -> str:
    return _fingerprint(transactions(spark, data_dir), *LEARNED_COLUMNS)


def _file_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of all files below ``path`` with their names."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return _fingerprint(files.select(F.substring_index("path", "/", -1).alias("name"), "content"), "name", "content")


def train_and_save(spark: SparkSession, data_dir: str, candidates=None) -> DataFrame:
    candidates = candidates or TR.PRESETS
    base = distinct_transactions(spark, data_dir)
    codes = FE.fit_label_codes(FE.training_rows(base), ["merchant", "category", "gender"])
    feats = materialize(FE.add_features_enhanced(base, codes).select(
        "record_index", "trans_date_trans_time", *S.ENHANCED_FEATURES, "is_fraud"))
    train = TR.undersample_rows(FE.training_rows(feats)).na.drop(subset=S.ENHANCED_FEATURES)
    train = materialize(TR.model_frame(train, fill=None))
    later = TR.validation_test_split(FE.later_rows(feats))
    later = materialize(TR.model_frame(later).join(later.select("record_index", "split"), "record_index"))
    models = dict(zip(candidates, TR.fit_concurrently(
        list(candidates.values()), lambda p: pipeline(p).fit(TR.with_weights(train, p.get("weights", "none"), "label")))))

    def aucs(model: PipelineModel) -> list[float | None]:
        scored = materialize(TR.probability(model, later).select("split", "label", "fraud_probability"))
        return [_auc(scored.where(F.col("split") == half)) for half in ("validation", "test")]

    rows = [(name, *found) for name, found in zip(models, TR.fit_concurrently(list(models.values()), aucs))]
    best = sorted(rows, key=lambda r: (-(r[1] if r[1] is not None else -1.0), r[0]))[0][0]
    result = spark.createDataFrame([(n, v, t, n == best) for n, v, t in rows],
                                   "model_name string, val_auc double, test_auc double, chosen boolean")
    validation = later.where(F.col("split") == "validation")
    version = save_model(spark, data_dir, models[best], best, codes, rows, train.count(), validation)
    if changed_scores(_read_model(version), validation, version):
        raise RuntimeError("the stored model scores differently from the fitted one")
    publish_version(spark, model_home(spark, data_dir), version)
    return result


def changed_scores(model: PipelineModel, rows: DataFrame, version: str) -> int:
    """How many validation rows ``model`` scores differently from the model when it was saved."""
    saved = rows.sparkSession.read.parquet(os.path.join(version, "validation_scores")) \
        .withColumnRenamed("fraud_probability", "_saved")
    rows = rows.join(saved, "record_index", "left_semi")  # the trees score no other rows
    return TR.probability(model, rows).select("record_index", "fraud_probability").join(saved, "record_index", "right") \
        .where("NOT coalesce(abs(fraud_probability - _saved) <= 1e-12, false)").count()


def save_model(spark: SparkSession, data_dir: str, model: PipelineModel, name: str, codes: DataFrame, aucs: list,
               train_rows: int, validation: DataFrame) -> str:
    """Store a model with all that scoring needs in a new folder, and return that.

    Beside the model lie its code dictionary, feature importances, scores of the
    ``validation`` rows, metadata and the fingerprints of all of these."""
    home = model_home(spark, data_dir)
    now = dt.datetime.now(dt.timezone.utc)
    path, version = os.path.join(home, f"v-{uuid.uuid4().hex}"), f"{name}-{now.strftime('%Y%m%d%H%M%S')}"
    PipelineModel(model.stages[:-1]).save(os.path.join(path, "model", "inputs"))
    model.stages[-1].save(os.path.join(path, "model", "trees"))
    codes.write.parquet(os.path.join(path, "codes"))
    importances = map(float, model.stages[-1].featureImportances.toArray())
    spark.createDataFrame(list(zip(S.ENHANCED_FEATURES, importances)), "feature string, importance double") \
        .write.parquet(os.path.join(path, "feature_importance"))
    TR.probability(model, validation).select("record_index", "fraud_probability") \
        .write.parquet(os.path.join(path, "validation_scores"))
    val_auc, test_auc = next(r[1:] for r in aucs if r[0] == name)
    meta = {"model_version": version, "model_name": name, "feature_order": S.ENHANCED_FEATURES, "train_rows": train_rows,
            "val_auc": val_auc, "test_auc": test_auc, "data": data_fingerprint(spark, data_dir),
            "candidates": [{"model_name": r[0], "val_auc": r[1], "test_auc": r[2]} for r in aucs]}
    write_note(spark, os.path.join(path, "metadata"), json.dumps(meta))
    write_note(spark, os.path.join(path, "fingerprints"), json.dumps(
        {a: _file_fingerprint(spark, os.path.join(path, a)) for a in ARTIFACTS}))
    spark.createDataFrame([(version, name, now, val_auc, test_auc, train_rows)],
                          "model_version string, model_name string, training_date timestamp, "
                          "val_auc double, test_auc double, train_rows bigint").write.mode("append").parquet(
        os.path.join(os.path.dirname(home), "model_metrics"))
    return path


def _read_model(version: str) -> PipelineModel:
    """The model in the folder ``version``: the stages that prepare its inputs, and its trees."""
    inputs = PipelineModel.load(os.path.join(version, "model", "inputs"))
    return PipelineModel([*inputs.stages, StoredTrees(os.path.join(version, "model", "trees"))])


def intact_artifacts(spark: SparkSession, version: str) -> dict[str, bool]:
    """Whether each stored part of a model is as it was when it was saved."""
    saved = json.loads(read_note(spark, os.path.join(version, "fingerprints")) or "{}")
    return {a: path_exists(spark, os.path.join(version, a))
            and _file_fingerprint(spark, os.path.join(version, a)) == saved.get(a) for a in ARTIFACTS}


def stored_version(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model trained on exactly the present transactions of
    ``data_dir``, which is trained now if there is none."""
    home = model_home(spark, data_dir)
    version = current_version(spark, home)
    meta = json.loads(version and read_note(spark, os.path.join(version, "metadata")) or "{}")
    if meta.get("data") != data_fingerprint(spark, data_dir):
        train_and_save(spark, data_dir)
        version = current_version(spark, home)
    return version


def load_model(spark: SparkSession, data_dir: str):
    """(PipelineModel, code dictionary, metadata) of the stored model. Raises if
    any of its files was altered since it was saved."""
    version = stored_version(spark, data_dir)
    altered = [a for a, intact in intact_artifacts(spark, version).items() if not intact]
    if altered:
        raise RuntimeError(f"stored model {version} was altered: {', '.join(altered)}")
    return (_read_model(version), spark.read.parquet(os.path.join(version, "codes")),
            json.loads(read_note(spark, os.path.join(version, "metadata"))))


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the candidates, choose by validation AUC, save, reload and check
    that the reloaded model gives the same scores."""
    return train_and_save(spark, data_dir)


def scoring_features(spark: SparkSession, data_dir: str, codes: DataFrame) -> DataFrame:
    """Model inputs for every transaction, card history over the full table."""
    return request_features(distinct_transactions(spark, data_dir), codes)


def request_features(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Model inputs of transactions without copies; their own rows are the cards' history."""
    return TR.model_frame(FE.add_features_enhanced(rows.where(F.col("cc_num").isNotNull()), codes))


def rejection() -> Column:
    """Why a request can't be scored: its first missing field, else 'amt' for a
    non-positive amount; null if it can."""
    missing = [F.when(F.col(f).isNull(), F.lit(f)) for f in S.REQUEST_FIELDS]
    return F.coalesce(*missing, F.when(F.col("amt") <= 0, F.lit("amt")))


def score_requests(requests: DataFrame, feats: DataFrame, model, meta: dict,
                   threshold: float = S.DECISION_THRESHOLD) -> DataFrame:
    """Score request rows; rows failing validation keep null predictions and the reason."""
    req = requests.withColumn("prediction_error", rejection())
    ok = req.where(F.col("prediction_error").isNull())
    bad = req.where(F.col("prediction_error").isNotNull())
    scored = TR.probability(model, ok.select("record_index", "trans_num").join(feats, "record_index"))
    p = F.col("fraud_probability")
    acc = scored.select("record_index", "trans_num", p.alias("predicted_fraud_probability"),
                        (p > threshold).alias("predicted_is_fraud"),
                        risk_level(p).alias("predicted_risk_level"),
                        F.lit(None).cast("string").alias("prediction_error"),
                        F.lit(meta["model_version"]).alias("model_version"))
    rej = bad.select("record_index", "trans_num", F.lit(None).cast("double").alias("predicted_fraud_probability"),
                     F.lit(None).cast("boolean").alias("predicted_is_fraud"),
                     F.lit(None).cast("string").alias("predicted_risk_level"), "prediction_error",
                     F.lit(meta["model_version"]).alias("model_version"))
    return acc.unionByName(rej)


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the later transactions as requests with the saved model and
    write the scored file, rejected rows kept with their reason."""
    model, codes, meta = load_model(spark, data_dir)
    feats = scoring_features(spark, data_dir, codes)
    ts = F.col("trans_date_trans_time")
    req = transactions(spark, data_dir).where((ts >= F.to_timestamp(F.lit(FE.TRAIN_CUTOFF))) &
                                              (ts < F.to_timestamp(F.lit(FE.SCORE_END))))
    out = score_requests(req, feats, model, meta)
    path = os.path.join(model_home(spark, data_dir), "scored", dt.datetime.now().strftime("%Y%m%d%H%M%S%f"))
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_file(spark: SparkSession, source: str, target: str, model: PipelineModel, codes: DataFrame,
               meta: dict) -> DataFrame:
    """Score the header CSV ``source`` with a saved model (see ``load_model``) into the CSV ``target``.

    Every line is kept with all its columns. Empty fields and NaN count as
    missing. Lines that can't be scored get null predictions and the reason in
    prediction_error. The written file is read back and its predictions returned.
    """
    lines = scan_csv(spark, source)
    lines = lines.select([F.when(~F.col(c).cast("string").isin("", "NaN"), F.col(c)).alias(c) for c in lines.columns])
    p = F.col("fraud_probability")
    scores = TR.probability(model, request_features(drop_copies(lines), codes)).select("record_index", p)
    scored = lines.withColumn("prediction_error", rejection()).join(scores, "record_index", "left") \
        .withColumn("fraud_probability", F.when(F.col("prediction_error").isNull(), p)) \
        .select(*lines.columns, p.alias("predicted_fraud_probability"),
                (p > S.DECISION_THRESHOLD).alias("predicted_is_fraud"),
                F.when(p.isNotNull(), risk_level(p)).alias("predicted_risk_level"), "prediction_error",
                F.lit(meta["model_version"]).alias("model_version"))
    return read_back(spark, sink_file(scored, target), scored.schema).select(
        "record_index", "trans_num", *scored.columns[len(lines.columns):])


def backtest(log: DataFrame, feedback: DataFrame, history: DataFrame, model: PipelineModel,
             codes: DataFrame) -> DataFrame:
    """Score logged live transactions with another model, as it would have scored them then.

    A row's inputs come from its ``transaction_data`` and from what its card had
    done up to its event time, in ``history`` (transactions without copies) and in
    the log; never from the logged score. Rows without usable transaction data
    get no score. An unreadable event time is replaced by the time of the logged
    prediction. Returns one row per log row with both scores and decisions and the
    confirmed outcome.
    """
    sent = log.select("log_id", "prediction_timestamp", parse_record("transaction_data").alias("t")).where("t IS NOT NULL") \
        .select(F.col("log_id").alias("record_index"), "prediction_timestamp", "t.*", F.lit(0).alias("is_fraud"))
    sent = materialize(sent.where(rejection().isNull()).withColumn(
        "trans_date_trans_time", F.coalesce("trans_date_trans_time", "prediction_timestamp")))
    known = history_to_date(sent, history).withColumns({
        "transaction_time": hours_between("trans_date_trans_time", "prev_ts"),
        "transaction_avg": F.col("avg_to_date"), "transaction_std": F.col("std_to_date")})
    scores = TR.probability(model, TR.model_frame(FE.add_coded_inputs(known, codes))).select(
        F.col("record_index").alias("log_id"), F.col("fraud_probability").alias("challenger_probability"))
    return log.join(scores, "log_id", "left").join(resolved_labels(feedback), "transaction_id", "left").select(
        "log_id", "transaction_id", "model_version", F.col("fraud_probability").cast("double").alias("logged_probability"),
        F.col("is_fraud").alias("logged_fraud"), "challenger_probability",
        (F.col("challenger_probability") > S.DECISION_THRESHOLD).alias("challenger_fraud"), "actual_fraud")


def challenger_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with the deployed ones on the logged transactions.

    The scores, and the AUC, precision and recall of both over the same labelled
    rows, are stored; the scores are returned."""
    model, codes, _ = load_model(spark, data_dir)
    path = store_path(spark, "challenger_backtest", data_dir)
    backtest(prediction_log(spark, data_dir), fraud_feedback(spark, data_dir), distinct_transactions(spark, data_dir),
             model, codes).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    judged = rows.where("challenger_probability IS NOT NULL AND actual_fraud IS NOT NULL")
    both = [judged.select(F.lit(who).alias("model_version"), F.col(f"{who}_probability").alias("fraud_probability"),
                          F.col(f"{who}_fraud").alias("predicted_fraud"), "actual_fraud") for who in ("logged", "challenger")]
    model_metrics(both[0].unionByName(both[1])).withColumnRenamed("model_version", "scores") \
        .write.mode("overwrite").parquet(store_path(spark, "challenger_metrics", data_dir))
    return rows


def two_stage_score(spark: SparkSession, data_dir: str, low_score: float = 0.001) -> DataFrame:
    """Only anomaly-flagged rows reach the classifier; others get class 0 and
    a fixed low score."""
    model, codes, meta = load_model(spark, data_dir)
    iso = TR.isolation_forest(spark, data_dir)
    rows = FE.later_rows(distinct_transactions(spark, data_dir)).select("record_index")
    iso = iso.join(rows, "record_index")
    flagged = iso.where("is_anomaly").select("record_index")
    p = TR.probability(model, scoring_features(spark, data_dir, codes).join(flagged, "record_index")) \
        .select("record_index", F.col("fraud_probability").alias("_p"))
    out = iso.join(p, "record_index", "left")
    prob = F.when(F.col("is_anomaly"), F.col("_p")).otherwise(F.lit(low_score))
    return out.select("record_index", "is_anomaly", prob.alias("fraud_probability"),
                      F.when(F.col("is_anomaly"), F.col("_p") > 0.5).otherwise(F.lit(False))
                      .alias("predicted_fraud"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked importances of the chosen model with concentration warning."""
    imp = spark.read.parquet(os.path.join(stored_version(spark, data_dir), "feature_importance")).collect()
    total = sum(r["importance"] for r in imp) or 1.0
    ranked = sorted(imp, key=lambda r: (-r["importance"], r["feature"]))
    shares = [r["importance"] / total for r in ranked]
    nonzero = sum(1 for r in ranked if r["importance"] > 0)
    concentrated = sum(shares[:10]) > 0.9 or nonzero < 0.1 * len(ranked)
    return spark.createDataFrame(
        [(r["feature"], float(r["importance"]), i + 1, concentrated) for i, r in enumerate(ranked)],
        "feature string, importance double, rank int, concentrated boolean")


def sink_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's parts, and whether it still scores as when it was saved.

    One row per part: artifact, path, intact (its files are unchanged), the model's
    version and feature order, and changed_scores: how many validation rows the
    reloaded model scores differently now, from the given transactions on."""
    version = stored_version(spark, data_dir)
    model, codes, meta = load_model(spark, data_dir)
    changed = changed_scores(model, scoring_features(spark, data_dir, codes), version)
    rows = [(a, os.path.join(version, a), intact) for a, intact in intact_artifacts(spark, version).items()]
    return spark.createDataFrame(rows, "artifact string, path string, intact boolean").withColumns({
        "model_version": F.lit(meta["model_version"]), "feature_order": F.lit(",".join(meta["feature_order"])),
        "changed_scores": F.lit(changed).cast("long")})
