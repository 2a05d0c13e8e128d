"""Registering uploaded tables as their manifests arrive, with Structured Streaming.

Manifests ``(arrival_id, arrived_at, table_key, class_column, depth, budget,
source_uri)`` are read as a stream. Each micro-batch decides, in ``arrival_id`` order,
whether an arrival registers a new table, repeats one already registered (same key or
equal content) or names a table that has no cells. Decisions and catalog rows are
written per batch id, overwriting on replay, and each batch reads only the decisions of
earlier batches, so a restart or a replayed batch gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from metafold.operators import profiling as prof
from metafold.operators import registry as reg
from metafold.schema import DATASET_COLUMNS, META_FEATURES
from metafold.sources.cells import CELLS_SCHEME

OUTCOME_SCHEMA = ("arrival_id bigint, table_key string, outcome string, "
                  "canonical_key string, fingerprint string")


def _earlier(spark: SparkSession, path: str, epoch_id: int) -> DataFrame:
    try:
        done = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], OUTCOME_SCHEMA + ", batch bigint")
    return done.filter(F.col("batch") < epoch_id)


def decide(batch: DataFrame, prints: DataFrame, earlier: DataFrame) -> DataFrame:
    """Outcome of each arrival in a batch, given the decisions of earlier batches.

    ``prints`` holds ``(ds, fingerprint)`` for those of the batch's tables that have cells. A
    manifest that repeats an ``arrival_id`` is the same arrival.
    """
    known = (earlier.filter(F.col("outcome") == "registered")
             .select("fingerprint", F.col("canonical_key").alias("_prior")))
    b = (batch.select("arrival_id", "table_key").dropDuplicates(["arrival_id"])
         .join(prints.select(F.col("ds").alias("table_key"), "fingerprint"), "table_key", "left"))
    firsts = (b.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
              .agg(F.min(F.struct("arrival_id", "table_key")).alias("_first"))
              .join(known, "fingerprint", "left"))
    missing = F.col("fingerprint").isNull()
    is_first = F.col("_prior").isNull() & (F.col("arrival_id") == F.col("_first.arrival_id"))
    return b.join(firsts, "fingerprint", "left").select(
        "arrival_id", "table_key",
        F.when(missing, F.lit("missing")).when(is_first, F.lit("registered"))
        .otherwise(F.lit("duplicate")).alias("outcome"),
        F.coalesce("_prior", "_first.table_key").alias("canonical_key"), "fingerprint")


def _batch_writer(cells: DataFrame, out: str, seed: int):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        arrived = cells.join(batch.select(F.col("table_key").alias("ds")).distinct(), "ds", "left_semi")
        outcomes = decide(batch, reg.fingerprints(arrived), _earlier(spark, f"{out}/outcomes", epoch_id))
        outcomes.write.mode("overwrite").parquet(f"{out}/outcomes/batch={epoch_id}")
        decided = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out}/outcomes/batch={epoch_id}")
        manifests = batch.dropDuplicates(["arrival_id"])
        missing = decided.filter(F.col("outcome") == "missing").select("arrival_id")
        manifests.join(missing, "arrival_id", "left_semi").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={epoch_id}")
        new = decided.filter(F.col("outcome") == "registered").select("arrival_id", "fingerprint")
        todo = new.join(manifests, "arrival_id").select(
            F.col("table_key").alias("ds"), F.col("table_key").alias("schema"),
            F.col("table_key").alias("name"),
            F.coalesce("class_column", F.lit("label")).alias("class_column"),
            F.concat(F.lit(CELLS_SCHEME), F.col("table_key")).alias("train_path"),
            F.col("depth").cast("int").alias("depth"), F.col("fingerprint").alias("hashcode"),
            F.col("budget").cast("int").alias("budget"))
        if todo.limit(1).count():
            todo_cells = cells.join(todo.select("ds"), "ds", "left_semi")
            profiles = prof.Profile(todo_cells, seed=seed).features()
            # Each table opens an experiment of its own, in which it is the first.
            rows = reg.catalog_candidates(profiles, todo).withColumn("id", F.lit(1).cast("long"))
            rows.select(*DATASET_COLUMNS, *META_FEATURES).write.mode("overwrite").parquet(
                f"{out}/catalog/batch={epoch_id}")
    return write


def register_stream(spark: SparkSession, arrivals_path: str, cells: DataFrame, out: str,
                    checkpoint: str, seed: int = 42, files_per_batch: int = 1000) -> DataFrame:
    """Run the registration stream until the available manifests are consumed.

    ``cells`` is the long form of the uploaded tables. ``out`` receives ``outcomes``, ``catalog``
    rows and ``quarantine`` (manifests whose table is missing) per batch; ``checkpoint`` holds the stream's progress so that a
    restart resumes where it stopped. Manifest files that wait are taken together, since the tables of a
    batch are profiled in one job. Returns the outcome of every arrival so far.
    """
    schema = spark.read.parquet(arrivals_path).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(arrivals_path))
    query = (stream.writeStream.foreachBatch(_batch_writer(cells, out, seed))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.parquet(f"{out}/outcomes")
            .select("arrival_id", "table_key", "outcome", "canonical_key"))
