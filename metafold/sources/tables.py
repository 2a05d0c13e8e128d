"""Reading and writing tables: labelled tables, the catalog and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from metafold.schema import META_FEATURES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_dataset(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Read a labelled table; a missing file or a missing label column is an error."""
    df = spark.read.parquet(path)
    if label not in df.columns:
        raise ValueError(f"label column {label!r} not in table at {path}")
    return df


def write_dataset(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Store a table as Parquet with string column names; returns its location."""
    path = f"{root.rstrip('/')}/{name}"
    df.toDF(*[str(c) for c in df.columns]).write.mode(mode).parquet(path)
    return path


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet",
                 schemas: list[str] | None = None, options: dict | None = None) -> DataFrame:
    """Load a catalog table from Parquet, CSV or JDBC, optionally for some experiments."""
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path) if fmt != "jdbc" else reader.load()
    if fmt == "csv":
        df = _cast_catalog_columns(df)
    if schemas is not None:
        df = df.filter(F.col("schema").isin(schemas))
    return df


def with_registered(catalog: DataFrame, path: str) -> DataFrame:
    """``catalog`` with the rows that earlier runs appended at ``path``; there may be none yet."""
    try:
        return catalog.unionByName(catalog.sparkSession.read.schema(catalog.schema).parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return catalog


def _cast_catalog_columns(df: DataFrame) -> DataFrame:
    casts = {c: T.DoubleType() for c in META_FEATURES}
    casts.update({"id": T.LongType(), "input_dataset": T.LongType(),
                  "output_dataset": T.LongType(), "depth": T.IntegerType(),
                  "budget": T.IntegerType(), "processed": T.IntegerType(),
                  "start_time": T.TimestampNTZType(), "end_time": T.TimestampNTZType()})
    for m in ("accuracy", "f1_score", "precision", "recall", "neg_log_loss", "roc_auc_score"):
        casts[m] = T.DoubleType()
    return df.select([F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c)
                      for c in df.columns])


def write_by_experiment(df: DataFrame, path: str) -> None:
    """Store a catalog table as Parquet with one folder per experiment.

    The rows of an experiment are brought together first, so that there are about as many files as
    experiments, and not as many from every task. Large experiments are still shared between tasks.
    """
    _experiments_together(df).write.partitionBy("schema").parquet(path)


def _experiments_together(df: DataFrame, column: str = "schema") -> DataFrame:
    return df.hint("rebalance", F.col(column))


def write_export(df: DataFrame, path: str, chunk_rows: int = 500_000,
                 partition_by: str | None = "schema", fmt: str = "parquet") -> str:
    """Write an export per experiment, in files of at most ``chunk_rows`` rows."""
    together = _experiments_together(df, partition_by) if partition_by else df
    writer = together.write.mode("errorifexists").option("maxRecordsPerFile", chunk_rows)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path
