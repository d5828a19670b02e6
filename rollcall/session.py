"""Where jobs keep their working and published data.

Jobs write into the shared folder that the cluster names in ``spark.checkpoint.dir``. When a
session has none (a laptop or a test), one is set under the session's warehouse directory, so
checkpoints and scratch tables never land in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set under the warehouse if unset."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        d = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        return d
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/rollcall/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str, **options) -> DataFrame:
    """``df`` written once to the shared folder, with the writer's ``options``, and read back, so that
    later steps do not compute it again and a lost executor costs only a new read."""
    path = new_run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_count(spark: SparkSession, path: str) -> int:
    """Number of data files Spark would read under ``path`` (0 when it does not exist)."""
    if not path_exists(spark, path):
        return 0
    return len(spark.read.format("parquet").load(path).inputFiles())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))
