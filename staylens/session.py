"""Spark session settings and the shared working folder jobs write into."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import __version__

# Settings every job relies on: UTC calendar days, adaptive execution (runtime
# re-planning of join strategies, skew splitting and partition coalescing) and
# ANSI arithmetic, under which the operators use try_cast / try_divide.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "staylens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster leave ``master`` unset so the launcher decides; for local runs
    pass e.g. ``"local[8]"`` and a shuffle partition count near the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _setting(spark: SparkSession, key: str) -> str | None:
    sc = _context(spark)
    if sc is not None:
        return sc.getConf().get(key, None)
    return spark.conf.get(key, None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep snapshots, staged tables and stream checkpoints below it, so on a
    cluster it must be a shared file system every executor can reach. When the
    setting is absent and the session is local (tests, a laptop), a fresh
    private folder is created and registered as the checkpoint folder.
    """
    sc = _context(spark)
    configured = _setting(spark, "spark.checkpoint.dir")
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    master = _setting(spark, "spark.master") or ""
    if sc is None or not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder "
            "(HDFS, S3, ABFS, ...) that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="staylens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for one job's outputs.

    Paths include the package version, so outputs written by an older
    release (different columns, other stream state) are never reused.
    """
    return "/".join([shared_dir(spark), "staylens", __version__, *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so that results of earlier runs stay readable."""
    return job_dir(spark, job, uuid.uuid4().hex)


def path_key(root: str) -> str:
    """A short key for a root folder's path, whatever it holds."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def data_files(spark: SparkSession, root: str, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Path, length and modification time of the files of tables below ``root``; contents are not read."""
    paths = [f"{root.rstrip('/')}/{n}.parquet" for n in sorted(names)]
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).drop("content")


def source_key(spark: SparkSession, root: str, names: tuple[str, ...] | list[str], extra: str = "") -> str:
    """A short key for the current contents of tables below ``root``.

    Each data file's path, size and modification time is hashed and the
    hashes are summed in one aggregation (file metadata only; contents are not
    read), so outputs derived from changed tables get a new key instead of
    being reused.
    """
    base = root.rstrip("/")
    digest = data_files(spark, root, names).agg(
        F.sum(F.xxhash64("path", "length", F.col("modificationTime").cast("long")).cast("decimal(38,0)")).alias("h"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    text = f"{base}|{','.join(sorted(names))}|{digest['h']}|{digest['n']}|{extra}"
    return hashlib.sha256(text.encode()).hexdigest()[:16]
