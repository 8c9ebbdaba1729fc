"""Writers and the shared working folder.

Tables are written as Parquet with Spark's commit protocol, so a job that stops
half-way and is run again leaves the same table.  Period and site outputs are
partition columns; rewriting a period replaces only that partition (dynamic
partition overwrite).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write partitioned by ``columns``, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a report (struct and array columns kept nested) as JSON lines."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def written_by(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write one partition per value of ``column`` and read the table back with its columns in order."""
    write_partitions(df, path, column)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to its end at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir`` of the session.

    Falls back to the checkpoint folder set on the SparkContext; when neither is
    set, a folder under the session's warehouse location is used and registered
    as the checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if conf:
        if not jdir.isDefined():  # set on the session after the context had started
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    if jdir.isDefined():
        return jdir.get()
    base = spark.conf.get("spark.sql.warehouse.dir")
    path = os.path.join(base.replace("file:", ""), "_fretekit_work")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job inside the shared working folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
