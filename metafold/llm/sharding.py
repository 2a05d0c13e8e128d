"""Uniform shuffle of a table into shards of exact sizes.

The rows stay where they are until their destination is known: for every source partition
the number of rows that go to each shard is drawn from the multivariate hypergeometric
distribution, which is how a uniform permutation of the whole table would fill the shards.
Then each partition is permuted and cut by its counts, the rows are exchanged once, and each
shard is permuted again. All work on rows is done by DataFrame functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, stored

#: Rows of a shard that are ordered in one task.
ROWS_PER_SLICE = 1_000_000


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Counts of rows from each partition to each shard, drawn exactly.

    The row sums are ``rows``; the column sums differ by one at most.
    """
    draw = np.random.default_rng(seed)
    total = sum(rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    matrix = np.zeros((len(rows), shards), np.int64)
    for p, n in enumerate(rows):
        matrix[p] = draw.multivariate_hypergeometric(left, n, method="marginals") if n else 0
        left = left - matrix[p]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0,
                        rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    Every assignment of rows to slots is equally likely, and shard sizes differ by one row at
    most. Equal rows are dealt one by one like any others. Nulls play no part. An empty
    table gives an empty result. Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    The driver holds one count per partition and shard only. ``df`` is read more than once and must
    give the same rows in the same order each time, as stored tables do.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    # A partition's draws are seeded by the seed plus its number: the two seeds must lie far apart.
    drawn = df.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                      F.rand(seed).alias("first_draw"), F.rand(seed + (1 << 40)).alias("second_draw"))
    counts = {r[0]: r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()}
    partitions = max(counts, default=0) + 1
    matrix = communication_matrix([counts.get(p, 0) for p in range(partitions)], shards, seed)
    limits = spark.createDataFrame(
        [(p, row.tolist()) for p, row in enumerate(matrix.cumsum(axis=1))],
        "partition int, limits array<bigint>")

    # Ids count up within a partition from a multiple of 2**33, in the order just sorted.
    local = (drawn.sortWithinPartitions("first_draw")
             .withColumn("id", F.monotonically_increasing_id())
             .select("row", "second_draw", F.shiftright("id", 33).cast("int").alias("partition"),
                     F.col("id").bitwiseAND((1 << 33) - 1).alias("position")))
    slices = -(-sum(counts.values()) // (shards * rows_per_slice)) or 1
    slices = max(slices, 1 + int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    sent = (local.join(F.broadcast(limits), "partition")
            .withColumn("shard", F.size(F.filter("limits", lambda x: x <= F.col("position"))))
            .withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")).otherwise(
                F.raise_error(F.lit("a partition has more rows than were counted")).cast("int")))
            .withColumn("slice", F.floor(F.col("second_draw") * slices).cast("int"))
            .select("row", "second_draw", "partition", "position", "shard", "slice"))
    before = (sent.groupBy("shard", "slice").count()
              .withColumn("before", F.coalesce(F.sum("count").over(
                  Window.partitionBy("shard").orderBy("slice")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("shard", "slice", "before"))
    # One row per slice, and a slice holds up to a million rows: small beside the data.
    within = Window.partitionBy("shard", "slice").orderBy("second_draw", "partition", "position")
    return (sent.withColumn("rank", F.row_number().over(within))
            .join(before, ["shard", "slice"])
            .select("row.*", "shard", (F.col("before") + F.col("rank") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts, in uniform random order."""
    docs = read_rows(spark, folder, "documents").select("doc_id", "text")
    # Sizes and checksums are those of the texts that stand in the shards.
    shards = stored(shuffle_into_shards(docs, shards=8, seed=17), "shards")
    return shards.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
