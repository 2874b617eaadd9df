"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder, which Hadoop removes when the Spark application ends."""
    path = f"{shared_dir(spark)}/staylens-{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)  # only a folder that exists can be marked
    files.deleteOnExit(folder)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and return a reader of it.

    Later steps read the stored rows instead of computing them again, so a lost
    executor costs no more than the tasks it was running. Every call writes to a
    new folder.
    """
    spark = df.sparkSession
    path = f"{new_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
