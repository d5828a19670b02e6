"""Loading the warehouse tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.schema import HISTORY_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a warehouse directory."""
    return spark.read.parquet(table_path(root, name))


def load_history(spark: SparkSession, root: str, name: str = "register_rows") -> DataFrame:
    """The staged snapshot history, pinned to the register's types.

    Reading with an explicit schema keeps codes such as precinct '01' as text and fails
    loudly, instead of silently retyping, if the files drift. A missing column is an error;
    further ones follow the known columns.
    """
    path = table_path(root, name)
    stored = spark.read.parquet(path).schema
    missing = set(HISTORY_SCHEMA.fieldNames()) - set(stored.names)
    if missing:
        raise ValueError(f"{name} lacks columns: {sorted(missing)}")
    schema = T.StructType([*HISTORY_SCHEMA, *(f for f in stored if f.name not in HISTORY_SCHEMA.names)])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def latest_snapshot(history: DataFrame) -> DataFrame:
    """All rows of the newest snapshot, unfiltered.

    The newest date is a scalar subquery, so a history partitioned by ``snapshot_date``
    is pruned to one snapshot at run time.
    """
    newest = history.select(F.max("snapshot_date")).scalar()
    return history.filter(F.col("snapshot_date") == newest)
