"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.session import new_output_path

#: Rows of at most three numbers that may be sent to every executor (about 50 MB).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The table is computed once however often it is used, and survives lost executors.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow table for broadcast if it has few rows; else join by shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df


def read_rows(spark, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
