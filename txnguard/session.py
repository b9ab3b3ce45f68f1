"""Session settings and shared-storage helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC calendar maths, adaptive execution (runtime
# join choice by measured size, skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "txnguard",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``. On a cluster it must be configured
    (a machine-local folder would not be visible to other executors). In local
    mode an unset value is replaced by one scratch folder per application (the
    setting itself cannot be changed once the session runs).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_SCRATCH:
            _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="txnguard-")
        d = _LOCAL_SCRATCH[app]
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(d, "rdd-checkpoints"))
    return d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store),
    asked through the Hadoop file system the session's readers use."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
    except AttributeError:
        return os.path.exists(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder) on its file system."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
    except AttributeError:
        return os.path.isfile(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the glob ``pattern`` on its file system."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(pattern)
        found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
        return found is not None and len(found) > 0
    except AttributeError:
        import glob
        return bool(glob.glob(pattern))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Store a one-line text (a version pointer or a JSON record) at ``path``
    with Spark's text writer, so it lands on the same file system as the data."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text stored by ``write_note``, or None when there is none."""
    if not path_exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return row[0] if row else None


def _pointers(spark: SparkSession, path: str) -> dict[str, tuple[int, str]]:
    """The readable version pointers at ``path``: slot -> (number, version)."""
    notes = {slot: read_note(spark, os.path.join(path, f"current-{slot}")) for slot in "ab"}
    return {slot: (int(note.split(" ", 1)[0]), note.split(" ", 1)[1]) for slot, note in notes.items() if note}


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest version published at ``path``, if any."""
    return max(_pointers(spark, path).values(), default=(0, None))[1]


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Point readers of ``path`` at the finished folder ``version``. The pointer to
    the version before stays as it is, so a crash here leaves that one current."""
    pointers = _pointers(spark, path)
    newest = max(pointers, key=pointers.get, default="b")
    number = pointers[newest][0] + 1 if pointers else 1
    write_note(spark, os.path.join(path, f"current-{'b' if newest == 'a' else 'a'}"), f"{number} {version}")


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The published version of the versioned table at ``path``, if any."""
    version = current_version(spark, path)
    return spark.read.parquet(version) if version else None


def publish_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path`` and point readers
    at it. The previous version is left in place, so a reader of it (or a job
    that rewrites the table from it) never sees a half-written file."""
    version = os.path.join(path, f"v-{uuid.uuid4().hex}")
    df.write.parquet(version)
    publish_version(df.sparkSession, path, version)
    return version


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique output path under the shared folder."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def small_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``rows`` rows. A larger
    one is left to a shuffled join. Pass a table that is cheap to read twice."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused intermediate by checkpointing it to the
    shared folder, so later statistics passes do not recompute its shuffles
    and a lost executor does not force a replay from the source."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED = "txnguard.shipped"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas functions refer
    to its helpers) by zipping it once per session into the shared folder and
    adding the archive with ``addPyFile``.

    Batches sent to the workers are bounded by bytes too, unless the session
    sets that itself: ten thousand long texts would not fit into a task."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, RECOMMENDED_CONF[_BATCH_BYTES])
    if spark.conf.get(_SHIPPED, "false") == "true":
        return
    if "://" in shared_dir(spark) and not shared_dir(spark).startswith("file:"):
        # A remote shared folder: executors are expected to have the package
        # installed (as a wheel or through spark.submit.pyFiles).
        return
    import zipfile
    root = os.path.dirname(os.path.abspath(__file__))
    out = re.sub("^file:/+", "/", work_path(spark, "package")) + ".zip"
    os.makedirs(os.path.dirname(out), exist_ok=True)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED, "true")
