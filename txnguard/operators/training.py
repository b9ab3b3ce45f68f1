"""Training-set preparation, scaling and model fitting with MLlib.

Splits and undersampling are exact and repeatable: rows are ordered by a hash
of their key within each class and cut at the exact class quotas. Only the row
at each cut is looked up, by counting ever finer ranges of hashes, so membership
never depends on partitioning and no task sorts a whole class. Scalers are fitted as one
aggregate over training rows and applied as column arithmetic.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import tagged
from ..session import materialize, ship_package
from ..functions.stats import scalars, value_ranks
from ..sources.logs import store_path
from ..sources.tables import distinct_transactions
from .boosting import HistogramBoosting, HistogramForest, Settings, staged_margins
from .evaluation import ranking_metrics
from .features import (SCORE_END, TRAIN_CUTOFF, add_features_enhanced, add_features_original,
                       later_rows, training_rows)
from .tree_scores import TreeScores, fraud_score

SEED = 42


# --------------------------------------------------------------------------- exact stable cuts

def hash_rank(df: DataFrame, key: str = "record_index", groups=("is_fraud",),
              seed: int = SEED) -> DataFrame:
    """Attach ``_rank`` (0-based position by a seeded hash of ``key``) and
    ``_n`` (group size) within each group, computed without a group-wide sort."""
    groups = list(groups)
    h = F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("h"), F.col(key).alias("k"))
    keyed = df.withColumn("_hk", h)
    r = value_ranks(keyed, "_hk", groups).select(*groups, "_hk", F.col("below").alias("_rank"),
                                                  F.col("n").alias("_n"))
    return keyed.join(r, [*groups, "_hk"]).drop("_hk")


def _row_at(rows: DataFrame, position: int, shift: int = 52, few: int = 100_000) -> tuple[int, int]:
    """The row at ``position`` when ``rows`` (``h``, ``k``) are sorted. Counting the
    rows by their leading bits narrows the search until few are left to sort."""
    part = F.shiftright("h", shift)
    counts = dict(rows.groupBy(part).count().collect())
    for value in sorted(counts):
        if position < counts[value]:
            break
        position -= counts[value]
    rows = rows.where(part == value)
    if counts[value] > few and shift:
        return _row_at(rows, position, max(shift - 12, 0), few)
    return tuple(rows.orderBy("h", "k").offset(position).first())


def _among_first(df: DataFrame, sizes, key: str, label: str, few: int = 100_000) -> list[Column]:
    """Conditions on the rows of ``df``: is a row among the first m of its class, by
    the seeded hash of ``key``? ``sizes`` gives the list of m for a class of n rows.

    The m-th row of each class is looked up, so no row is joined or ranked."""
    h, k = F.xxhash64(F.lit(SEED), F.col(key)), F.col(key)
    keyed = materialize(df.select(F.col(label).alias("label"), h.alias("h"), k.alias("k")))
    tests = None
    for value, n in sorted(keyed.where("label IS NOT NULL").groupBy("label").count().collect()):
        rows, found = keyed.where(F.col("label") == value).drop("label"), []
        for m in sizes(n):
            last_h, last_k = _row_at(rows, m - 1, few=few) if 0 < m < n else (None, None)
            first = (h < last_h) | ((h == last_h) & (k <= last_k)) if 0 < m < n else F.lit(m >= n)
            found.append((F.col(label) == value) & first)
        tests = found if tests is None else [a | b for a, b in zip(tests, found)]
    return tests or [F.lit(False) for _ in sizes(0)]


def stratified(df: DataFrame, shares: dict[str, float], rest: str, key: str = "record_index",
               label: str = "is_fraud") -> DataFrame:
    """Add a ``split`` column: within each class of n rows, floor(share·n)
    rows per named split (in order), the remainder to ``rest``."""
    tests = _among_first(df, lambda n: list(itertools.accumulate(math.floor(n * share) for share in shares.values())),
                         key, label)
    split = functools.reduce(lambda done, test: done.when(test[0], test[1]), zip(tests, shares), F)
    return df.withColumn("split", split.otherwise(F.lit(rest)))


def validation_test_split(df: DataFrame) -> DataFrame:
    """Later rows halved per class: floor(n/2) validation, the rest test."""
    return stratified(df, {"validation": 0.5}, "test")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation/test halves of the later labelled rows, per class; each row's half is stored."""
    path = store_path(spark, "validation_test_split", data_dir)
    validation_test_split(later_rows(distinct_transactions(spark, data_dir))) \
        .select("record_index", "is_fraud", "split").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("split", "is_fraud").agg(F.count(F.lit(1)).alias("rows"))


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test (60/20/20 of each class) for every labelled row."""
    df = distinct_transactions(spark, data_dir).select("record_index", "is_fraud")
    return stratified(df, {"validation": 0.2, "test": 0.2}, "train").select("record_index", "is_fraud", "split")


def undersample_rows(train: DataFrame, minority_share: float = 0.2, key: str = "record_index",
                     label: str = "is_fraud") -> DataFrame:
    """All frauds plus exactly min(floor(F / share), available) legitimate rows."""
    frauds = train.where(F.col(label) == 1).count()
    keep = math.floor(frauds / minority_share + 1e-9)
    legit = train.where(F.col(label) == 0)
    return train.where((F.col(label) == 1) | _among_first(legit, lambda n: [keep], key, label)[0])


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows undersampled so frauds are one sixth; the kept rows' keys are stored."""
    path = store_path(spark, "undersampled_rows", data_dir)
    undersample_rows(training_rows(distinct_transactions(spark, data_dir))) \
        .select("record_index", "is_fraud").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and fixed per-class training weights."""
    t = training_rows(distinct_transactions(spark, data_dir))
    g = t.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n_c"))
    n = F.sum("n_c").over(Window.partitionBy())
    bal = g.select(F.lit("balanced").alias("scheme"), "is_fraud", (n / (2 * F.col("n_c"))).alias("weight"))
    fixed = g.select("is_fraud").select(F.explode(tagged(
        [("fixed_99", F.col("is_fraud"), F.when(F.col("is_fraud") == 1, 99.0).otherwise(1.0)),
         ("fixed_150", F.col("is_fraud"), F.when(F.col("is_fraud") == 1, 150.0).otherwise(1.0))],
        ["scheme", "is_fraud", "weight"])).alias("x")).select("x.*")
    return bal.unionByName(fixed)


def with_weights(df: DataFrame, scheme: str, label: str = "is_fraud") -> DataFrame:
    if scheme == "balanced":
        st = df.groupBy(label).count().collect()
        n = sum(r["count"] for r in st)
        w = {r[label]: n / (2 * r["count"]) for r in st}
        expr = F.when(F.col(label) == 1, w.get(1, 1.0)).otherwise(w.get(0, 1.0))
    elif scheme.startswith("fixed_"):
        expr = F.when(F.col(label) == 1, float(scheme.split("_")[1])).otherwise(1.0)
    else:
        expr = F.lit(1.0)
    return df.withColumn("weight", expr.cast("double"))


# --------------------------------------------------------------------------- scaling

def fit_bounds(train: DataFrame, features) -> dict:
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}"),
                 F.avg(f).alias(f"mean_{f}"), F.stddev_pop(f).alias(f"std_{f}")]
    return scalars(train, *aggs)


def minmax_expr(f: str, b: dict):
    lo, hi = b[f"min_{f}"], b[f"max_{f}"]
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(F.col(f).isNotNull(), F.lit(0.0))
    return (F.col(f) - F.lit(lo)) / F.lit(hi - lo)


def standard_expr(f: str, b: dict):
    m, s = b[f"mean_{f}"], b[f"std_{f}"]
    if m is None:
        return F.lit(None).cast("double")
    s = s if s else 1.0
    return (F.col(f) - F.lit(m)) / F.lit(s)


def _scaled_long(spark, data_dir, how, keep_time=False):
    df = add_features_original(distinct_transactions(spark, data_dir))
    b = fit_bounds(training_rows(df), S.SCALED_FEATURES)
    make = minmax_expr if how == "minmax" else standard_expr
    extra = ["trans_date_trans_time"] if keep_time else []
    arr = tagged([(f, make(f, b).cast("double")) for f in S.SCALED_FEATURES], ["feature", "value"])
    return df.select("record_index", *extra, F.explode(arr).alias("x")).select("record_index", *extra, "x.*")


def minmax_values(spark: SparkSession, data_dir: str, keep_time: bool = False) -> DataFrame:
    return _scaled_long(spark, data_dir, "minmax", keep_time)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled model inputs, bounds fitted on training rows."""
    return minmax_values(spark, data_dir)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised model inputs, mean and population deviation from training rows."""
    return _scaled_long(spark, data_dir, "standard")


# --------------------------------------------------------------------------- models

def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularised logistic regression on standardised original features:
    minimises Σ log-loss + ½‖w‖². MLlib averages the loss, so the same optimum
    is reached with regParam = 1/n."""
    df = training_rows(add_features_original(distinct_transactions(spark, data_dir)))
    df = df.na.drop(subset=S.ORIGINAL_FEATURES)
    b = fit_bounds(df, S.ORIGINAL_FEATURES)
    df = df.select(*[standard_expr(f, b).alias(f) for f in S.ORIGINAL_FEATURES],
                   F.col("is_fraud").cast("double").alias("label"))
    n = df.count()
    vec = VectorAssembler(inputCols=S.ORIGINAL_FEATURES, outputCol="features").transform(df)
    lr = LogisticRegression(regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=1000, tol=1e-12)
    m = lr.fit(vec)
    rows = [(f, float(c)) for f, c in zip(S.ORIGINAL_FEATURES, m.coefficients.toArray())]
    rows.append(("intercept", float(m.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


PRESETS = {
    "random_forest": dict(kind="forest", numTrees=500, depth=10, min_rows=2, min_split=5, weights="balanced"),
    "gbt_weighted": dict(kind="gbt", rounds=2000, depth=6, rate=0.02, row_share=0.8, feature_share=0.4,
                         weights="fixed_99"),
    "gbt_balanced": dict(kind="gbt", rounds=2000, depth=6, rate=0.02, row_share=0.8, feature_share=0.4,
                         min_rows=5, min_weight=0.001, l1=0.1, weights="balanced"),
}


def classifier(preset: dict):
    """The unfitted classifier of a preset, over the columns features, label and weight."""
    p = {k: v for k, v in preset.items() if k not in ("kind", "weights")}
    if preset["kind"] == "gbt":
        return HistogramBoosting(Settings(seed=SEED, **p))
    if preset["kind"] == "forest":
        return HistogramForest(Settings(seed=SEED, rounds=p.pop("numTrees"), min_weight=0.0, l2=1e-9, bins=32, **p))
    return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=SEED, **p)


def estimator(preset: dict, features=S.ENHANCED_FEATURES):
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features",
                                            handleInvalid="keep"), classifier(preset)])


def model_frame(df: DataFrame, features=S.ENHANCED_FEATURES, fill: float | None = 0.0) -> DataFrame:
    cols = [F.col(f).cast("double").alias(f) if fill is None else
            F.coalesce(F.col(f).cast("double"), F.lit(fill)).alias(f) for f in features]
    return df.select("record_index", *cols, F.col("is_fraud").cast("double").alias("label"))


def prepared_sets(spark: SparkSession, data_dir: str):
    """(enhanced features of all rows, undersampled training frame, later rows)."""
    feats = add_features_enhanced(distinct_transactions(spark, data_dir))
    train = undersample_rows(training_rows(feats)).na.drop(subset=S.ENHANCED_FEATURES)
    # The training frame is read by every fit (and every boosting round):
    # checkpoint it once so fits do not recompute the feature pipeline.
    return feats, materialize(model_frame(train, fill=None)), model_frame(later_rows(feats))


def probability(model, df: DataFrame) -> DataFrame:
    """Add the ``fraud_probability`` that a fitted classifier or pipeline gives to each row."""
    *before, last = getattr(model, "stages", [model])
    score = fraud_score(last)
    if score is None:
        return model.transform(df).withColumn("fraud_probability", vector_to_array("probability")[1])
    for stage in before:
        df = stage.transform(df)
    return df.withColumn("fraud_probability", score)


def fit_preset(train: DataFrame, name: str):
    preset = PRESETS[name]
    return estimator(preset).fit(with_weights(train, preset["weights"], "label"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest preset trained on undersampled history; later rows scored."""
    _, train, later = prepared_sets(spark, data_dir)
    m = fit_preset(train, "random_forest")
    return probability(m, later).select("record_index", "fraud_probability")


def fit_concurrently(tasks: list, fn, parallelism: int = 8) -> list:
    """Run independent model fits from driver threads, so that their Spark jobs
    share the cluster instead of queueing one fit after another."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), parallelism))) as pool:
        return list(pool.map(fn, tasks))


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two boosted-tree presets, trained on undersampled history; later rows scored."""
    _, train, later = prepared_sets(spark, data_dir)
    later = materialize(later)
    presets = {"weighted": "gbt_weighted", "balanced": "gbt_balanced"}
    models = fit_concurrently(list(presets.values()), lambda name: fit_preset(train, name))
    weighted, balanced = (
        probability(model, later).select(F.lit(preset).alias("preset"), "record_index", "fraud_probability")
        for preset, model in zip(presets, models))
    return weighted.unionByName(balanced)


# Values that the random search draws from, and what every boosted draw shares.
FOREST_GRID = {"numTrees": [5, 10, 50, 100, 120], "maxDepth": [1, 5, 7, 10, 15, 25, 30]}
BOOSTING_GRID = {"rounds": [1000, 2000], "depth": [3, 6, 12], "row_share": [0.4, 0.8]}
BOOSTING_FIXED = {"rate": 0.02, "feature_share": 0.4}


#: Rows times trees of one forest fit. The driver holds all nodes of the trees it grows.
FIT_SIZE = 4_000_000


def forest_score(train: DataFrame, params: dict, rows: int, fit_size: int = FIT_SIZE) -> Column:
    """The probability of class 1 by a forest grown on ``train``, which has ``rows`` rows.

    The trees of a forest don't depend on each other. With many rows they are grown a few
    at a time and only their compact form is kept, so the driver never holds a large forest."""
    trees, part = params["numTrees"], max(1, fit_size // max(rows, 1))
    total = F.lit(0.0)
    for start in range(0, trees, part):
        some = min(part, trees - start)
        fitted = classifier({"kind": "rf", **params, "numTrees": some}).setSeed(SEED + start).fit(train)
        total = total + fraud_score(fitted) * some
    return total / trees


def _draws(grid: dict, count: int, rng: random.Random) -> list[dict]:
    """``count`` different combinations of the grid's values."""
    return rng.sample([dict(zip(grid, values)) for values in itertools.product(*grid.values())], count)


def search(train: DataFrame, draws: int = 6, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Random search over forests and boosted trees by cross-validated AUC.

    ``train`` has record_index, label and the model inputs. Each class is dealt
    evenly to the folds by a hash of record_index, and every fold is scored by
    models that have not seen it. Boosted draws that differ only in their number
    of rounds share a fit, which is scored on the way. Returns family, draw,
    params (JSON), one AUC per fold (null if a fold has one class) and cv_auc,
    their mean, and best, the draw with the highest mean over both families.
    """
    rng = random.Random(seed)
    forests, boosted = _draws(FOREST_GRID, draws, rng), _draws(BOOSTING_GRID, draws, rng)
    dealt = hash_rank(train, "record_index", ["label"]).withColumn("fold", (F.col("_rank") % folds).cast("int"))
    vector = VectorAssembler(inputCols=S.ENHANCED_FEATURES, outputCol="features", handleInvalid="keep")
    data = materialize(vector.transform(dealt).select("record_index", "label", "fold", "features"))
    n_rows = data.count()

    def forest(task):
        params, fold = task
        score = forest_score(with_weights(data.where(F.col("fold") != fold), "balanced", "label"), params, n_rows)
        return materialize(data.where(F.col("fold") == fold).select(
            F.lit(json.dumps(params)).alias("params"), "fold", "label", score.alias("score")))

    def boosting(task):
        (depth, row_share), fold = task
        rounds = sorted({d["rounds"] for d in boosted if (d["depth"], d["row_share"]) == (depth, row_share)})
        weight = F.when(F.col("fold") == fold, 0.0).when(F.col("label") == 1, 99.0).otherwise(1.0)
        rows = data.select(F.col("record_index").alias("id"), vector_to_array("features").alias("x"), "label",
                           weight.alias("weight"))
        margins = staged_margins(rows, Settings(depth=depth, row_share=row_share, seed=seed, **BOOSTING_FIXED), rounds)
        names = {n: json.dumps({"rounds": n, "depth": depth, "row_share": row_share}) for n in rounds}
        params = F.create_map(*(F.lit(v) for pair in names.items() for v in pair))[F.col("rounds")]
        return materialize(margins.join(data, F.col("id") == F.col("record_index")).select(
            params.alias("params"), "fold", "label", F.col("margin").alias("score")))

    shapes = sorted({(d["depth"], d["row_share"]) for d in boosted})
    scored = fit_concurrently([(p, k) for p in forests for k in range(folds)], forest, 4) \
        + fit_concurrently([(s, k) for s in shapes for k in range(folds)], boosting)
    aucs = ranking_metrics(functools.reduce(DataFrame.unionByName, scored).withColumn("actual_fraud", F.col("label") == 1),
                           ["params", "fold"], "score")
    drawn = [(family, k, json.dumps(params)) for family, some in (("random_forest", forests), ("gbt", boosted))
             for k, params in enumerate(some, 1)]
    means = aucs.groupBy("params").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "roc_auc"))), lambda x: x["roc_auc"]).alias("fold_auc"),
        F.avg("roc_auc").alias("cv_auc"))
    result = train.sparkSession.createDataFrame(drawn, "family string, draw int, params string").join(means, "params")
    first = Window.orderBy(F.desc_nulls_last("cv_auc"), "family", "draw")  # one row per draw
    return result.select("family", "draw", "params", "fold_auc", "cv_auc", (F.row_number().over(first) == 1).alias("best"))


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search over forests and boosted trees on the undersampled training rows."""
    return search(prepared_sets(spark, data_dir)[1])


# --------------------------------------------------------------------------- isolation forest

def _c(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int):
    """One isolation tree as flat arrays: feature, split, left, right, size."""
    feat, split, left, right, size = [], [], [], [], []

    def node(idx, depth):
        i = len(feat)
        feat.append(-1), split.append(0.0), left.append(-1), right.append(-1), size.append(len(idx))
        if depth >= limit or len(idx) <= 1:
            return i
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        cand = np.where(hi > lo)[0]
        if len(cand) == 0:
            return i
        f = int(rng.choice(cand))
        s = float(rng.uniform(lo[f], hi[f]))
        feat[i], split[i] = f, s
        mask = sub[:, f] < s
        left[i] = node(idx[mask], depth + 1)
        right[i] = node(idx[~mask], depth + 1)
        return i
    node(np.arange(len(x)), 0)
    return feat, split, left, right, size


def path_scores(forest: list[tuple]) -> TreeScores:
    """Adds up a row's path lengths in trees given as feature, split, left, right and size."""
    feat, split, left, right, size = (np.concatenate([np.asarray(t[k]) for t in forest]) for k in range(5))
    depth = np.zeros(len(feat))
    starts = np.repeat(np.cumsum([0] + [len(t[0]) for t in forest[:-1]]), [len(t[0]) for t in forest])
    for i in np.flatnonzero(left >= 0):  # parents come before their children
        depth[starts[i] + [left[i], right[i]]] = depth[i] + 1
    # Rows go left below the split, so up to the next smaller number.
    return TreeScores(np.repeat(np.arange(len(forest)), [len(t[0]) for t in forest]), left, right, feat,
                      np.nextafter(split, -np.inf), depth + [_c(n) for n in size])


def isolation_scores(df: DataFrame, features, trees: int = 100, sample: int = 256,
                     seed: int = SEED, train_filter=None) -> DataFrame:
    """Isolation-forest anomaly score 2^(−E[h]/c(sample)) for every row.

    Each tree's sample is the ``sample`` training rows with the smallest hash
    of (seed, tree, row); a cut on that same hash comes first, so the per-tree
    ranking sees a bounded number of rows.
    Trees are grown in parallel with ``applyInPandas`` (one group per tree,
    256 rows each), collected (bounded by trees × 2·sample nodes) and
    broadcast to score every row with ``mapInPandas``.
    """
    spark = df.sparkSession
    ship_package(spark)
    train = df.where(train_filter) if train_filter is not None else df
    n = train.count()
    # A tree's own hash decides: 8 * sample rows are expected below the cut, so the
    # sample smallest are among them (fewer than sample: under 1e-300).
    cut = min(1.0, 8.0 * sample / max(n, 1)) * 2.0 ** 64 - 2.0 ** 63
    own = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                   lambda t: F.xxhash64(F.lit(seed), t, F.col("record_index")).cast("double") <= cut)
    per_tree = train.select("record_index", *features, F.explode(own).alias("tree"))
    per_tree = per_tree.withColumn("_h", F.xxhash64(F.lit(seed), "tree", "record_index"))
    w = Window.partitionBy("tree").orderBy("_h", "record_index")
    chosen = per_tree.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= sample)
    limit = int(math.ceil(math.log2(max(sample, 2))))
    fcols = list(features)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf[fcols].to_numpy(dtype=float)
        tree = _grow(x, np.random.default_rng(seed + t), limit)
        return pd.DataFrame({"tree": [t], "feat": [list(map(int, tree[0]))],
                             "split": [list(map(float, tree[1]))], "left": [list(map(int, tree[2]))],
                             "right": [list(map(int, tree[3]))], "size": [list(map(int, tree[4]))]})

    forest = chosen.groupBy("tree").applyInPandas(
        fit, "tree int, feat array<int>, split array<double>, left array<int>, right array<int>, "
             "size array<int>").collect()
    shared = spark.sparkContext.broadcast(path_scores(
        [(r["feat"], r["split"], r["left"], r["right"], r["size"]) for r in forest]) if forest else None)
    cn = _c(min(sample, n))

    def score(it):
        for pdf in it:
            x = pdf[fcols].to_numpy(dtype=float)
            h = shared.value.sums(x) / len(shared.value.trees) if len(x) and shared.value else np.full(len(x), np.nan)
            yield pd.DataFrame({"record_index": pdf["record_index"].to_numpy(),
                                "anomaly_score": np.power(2.0, -h / cn) if cn > 0 else np.ones(len(x))})

    return df.select("record_index", *fcols).mapInPandas(score, "record_index long, anomaly_score double")


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsupervised anomaly score of every complete row; the share flagged on
    training rows equals the training fraud share."""
    from ..functions.stats import quantiles
    df = add_features_original(distinct_transactions(spark, data_dir)).na.drop(subset=S.ORIGINAL_FEATURES)
    is_train = F.col("trans_date_trans_time") < F.to_timestamp(F.lit(TRAIN_CUTOFF))
    df = materialize(df.select("record_index", "trans_date_trans_time", "is_fraud", *S.ORIGINAL_FEATURES))
    sc = isolation_scores(df, S.ORIGINAL_FEATURES, train_filter=is_train)
    sc = materialize(df.select("record_index", is_train.alias("_train")).join(sc, "record_index"))
    contamination = scalars(df.where(is_train), F.avg("is_fraud").alias("c"))["c"] or 0.0
    cut = quantiles(sc.where("_train"), "anomaly_score", [1 - contamination])[1 - contamination]
    return sc.select("record_index", "anomaly_score",
                     (F.col("anomaly_score") > F.lit(cut)).alias("is_anomaly"))


# Reference SQL (DuckDB dialect) for the training-set preparation counts.

_TRAIN_ROWS_SQL = ("SELECT DISTINCT * FROM card_transactions "
                   "WHERE trans_date_trans_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'")

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT is_fraud, count(*) AS n_c, sum(count(*)) OVER () AS n FROM ({_TRAIN_ROWS_SQL}) GROUP BY is_fraud)
SELECT 'balanced' AS scheme, is_fraud, n / (2 * n_c) AS weight FROM c
UNION ALL SELECT 'fixed_99', v, CASE WHEN v = 1 THEN 99.0 ELSE 1.0 END FROM (VALUES (0), (1)) x(v)
UNION ALL SELECT 'fixed_150', v, CASE WHEN v = 1 THEN 150.0 ELSE 1.0 END FROM (VALUES (0), (1)) x(v)
"""

UNDERSAMPLE_SQL = f"""
WITH f AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS frauds, count(*) FILTER (WHERE is_fraud = 0) AS legit
           FROM ({_TRAIN_ROWS_SQL}))
SELECT 1 AS is_fraud, frauds AS rows FROM f
UNION ALL SELECT 0, least(frauds * 5, legit) FROM f
"""

STRATIFIED_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions
           WHERE trans_date_trans_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
             AND trans_date_trans_time < TIMESTAMPTZ '2026-07-15 00:00:00+00'),
c AS (SELECT is_fraud, count(*) AS n FROM t GROUP BY is_fraud)
SELECT 'validation' AS split, is_fraud, CAST(floor(n / 2) AS BIGINT) AS rows FROM c
UNION ALL SELECT 'test', is_fraud, CAST(n - floor(n / 2) AS BIGINT) FROM c
"""
