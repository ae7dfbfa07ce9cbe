"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketflow.session import new_work_dir


def written(df: DataFrame, name: str, replaces: DataFrame | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    The plan behind it ends there: readers never repeat its work, and a lost
    executor costs only the tasks that ran on it. ``replaces`` is a result of
    this function that nothing needs once ``df`` is stored; its folder is removed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    if replaces is not None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(replaces._written_path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._written_path = path
    return stored
