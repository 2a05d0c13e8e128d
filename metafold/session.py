"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution for skew and partition sizing,
# UTC so that naive timestamps are not shifted, Arrow for pandas batches, and fair
# scheduling so that concurrently submitted fits share the executors.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.driver.memory": "16g",
}


def build_session(master: str | None = None, app_name: str = "metafold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that they survive the loss of
    an executor. The setting must be made by whoever starts the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh location below the shared folder for a table written by a job."""
    return f"{shared_dir(spark)}/metafold/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a long lineage: write ``df`` to the shared checkpoint folder and read it back.

    Used where a plan would otherwise grow with every step that reuses it; a lost
    executor then recomputes from the checkpoint, not from the start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: A materialized table of at most so many rows is sent whole to every task that joins it.
FEW_ROWS = 200_000


def few_rows_everywhere(df: DataFrame, limit: int = FEW_ROWS) -> DataFrame:
    """``df``, materialized, with a broadcast hint if it has few rows.

    Statistics of a table are joined to its cells by keys that have few values, such as the table and
    the feature. Dealt out by key, all cells of a feature would go to one task.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
