"""A published table made of immutable snapshots and an append-only log.

Parquet overwrite is not atomic, so a summary is never rewritten in place.
Each refresh writes a new snapshot folder, validates it, and appends one row
to the refresh log. Readers resolve the table by name through the log: the
newest row marked ``published`` names the snapshot to read. A failed refresh
appends an unpublished row, so readers keep the previous snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = T.StructType(
    [
        T.StructField("snapshot", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("note", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_neighbourhoods", T.LongType()),
        T.StructField("bad_prices", T.LongType()),
        T.StructField("bad_availability", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("failed_checks", T.ArrayType(T.StringType())),
    ]
)


class SnapshotStore:
    """Snapshots below ``root/snapshots`` and their log at ``root/refresh_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/refresh_log"

    def new_snapshot_path(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{self.root}/snapshots/{stamp}-{uuid.uuid4().hex[:8]}"

    def write_snapshot(self, df: DataFrame) -> str:
        """Write ``df`` as a new immutable snapshot and return its path."""
        path = self.new_snapshot_path()
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_snapshot(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def append_log(self, snapshot: str, published: bool, note: str, checks: DataFrame | None = None) -> None:
        """Append one log row; ``checks`` is a one-row frame of check columns."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        names = [f.name for f in LOG_SCHEMA.fields[4:]]
        values = checks.first().asDict() if checks is not None else {}
        row = (snapshot, now, published, note, *[values.get(n) for n in names])
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def latest(self, published_only: bool = True, note_prefix: str | None = None) -> str | None:
        """Path of the newest snapshot (published only, or with a note prefix), or None."""
        log = self.log()
        if log is None:
            return None
        if published_only:
            log = log.where(F.col("published"))
        if note_prefix is not None:
            log = log.where(F.col("note").startswith(note_prefix))
        top = log.orderBy(F.col("written_at").desc(), F.col("snapshot").desc()).select("snapshot").first()
        return top["snapshot"] if top else None
