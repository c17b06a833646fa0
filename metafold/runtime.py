"""Where jobs keep what they write.

Jobs that materialise tables, checkpoints or streaming state write under the
shared folder the cluster names in ``spark.checkpoint.dir``; every run takes a
fresh sub-folder, so a job never removes or overwrites files it did not make.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from metafold.schema import TABLE_SCHEMAS


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the named job."""
    return f"{shared_dir(spark)}/metafold/{name}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to a new Parquet folder and returns the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
