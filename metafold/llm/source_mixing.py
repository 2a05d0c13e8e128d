"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is dealt in blocks of equal numbers of words. Each block goes to the source with the highest
quotient of its target and an odd number that grows with the blocks it has. The blocks of
a source are dealt among its shards in the same way. A shard's documents, in an order drawn by a
seed, form a line that is read as often as its blocks need; so documents are taken whole,
but for the one where the last block ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, small_side, stored
from metafold.llm.text_hashing import find_words, text_blocks

#: Words of a block, and documents of a shard (they are ordered in one task).
BLOCK_WORDS, SHARD_ROWS = 16, 1_000_000

#: No text is taken more often than this.
MOST_TIMES = 3


def apportion(weights: Sequence[float], blocks: int, most: Sequence[int]) -> list[int]:
    """Deal ``blocks`` by highest quotients weight / (2 * dealt + 1); none gets more than its ``most``.

    Ties go to the first. Fewer blocks are dealt if all have their most.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    dealt = np.zeros(len(weights), np.int64)
    if blocks and weights.sum() > 0:
        # What everyone gets for certain, whichever way the quotients are rounded.
        sure = (weights / weights.sum()) * (blocks - len(weights) / 2) - 1
        dealt = np.minimum(np.maximum(np.floor(sure), 0).astype(np.int64), most)
    queue = [(-w / (2 * int(d) + 1), i) for i, (w, d, m) in enumerate(zip(weights, dealt, most))
             if d < m and w > 0]
    heapq.heapify(queue)
    dealt = dealt.tolist()
    for _ in range(blocks - sum(dealt)):
        if not queue:
            break
        i = queue[0][1]
        dealt[i] += 1
        if dealt[i] < most[i]:
            heapq.heapreplace(queue, (-weights[i] / (2 * dealt[i] + 1), i))
        else:
            heapq.heappop(queue)
    return dealt


def capped_targets(sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Share the sum of ``sizes`` by weight, at most MOST_TIMES its size to each.

    What is above goes to the others by weight, until none is above.
    """
    limits = np.asarray(sizes, float) * MOST_TIMES
    weights = np.asarray(weights, float)
    targets, free = np.zeros(len(limits)), np.ones(len(limits), bool)
    while free.any():
        left = float(sum(sizes)) - limits[~free].sum()
        shares = left * weights / max(weights[free].sum(), np.finfo(float).tiny)
        above = free & (shares > limits)
        if not above.any():
            targets[free] = shares[free]
            break
        free &= ~above
    targets[~free] = limits[~free]
    return targets.tolist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_blocks(batch.column("text"), lower=False):
            counts.append(np.diff(find_words(data, offsets)[2]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "source": batch.column("source"),
                               "size": pa.array(np.concatenate(counts).astype(np.int64))})


def weigh_in_turn(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, ... in the order of the sources."""
    return [1.0 + i % 3 for i in range(len(sources))]


def mix_sources(documents: DataFrame, weigh: Callable[[list[str | None]], list[float]] = weigh_in_turn,
                seed: int = 0, block_words: int = BLOCK_WORDS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Say which words of ``documents`` (doc_id, text, source) a mix takes, and how often.

    The mix has as many words as the documents. ``weigh`` gets the sources in code-point order, null
    last, and returns their weights. One row per document: doc_id, source, size (words between
    spaces, tabs and line breaks; 0 for null and empty texts), source_size and target (words of the
    source, and those the mix should take of it) and spans, the word ranges taken: first, words,
    times (3 at most). Equal seeds give equal mixes, whatever the partitions; rows that repeat
    doc_id and size are interchangeable. An empty table gives no rows. Other columns are ignored.
    The driver holds one row per source and shard.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    sized = stored(documents.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(
        _count_words, f"doc_id {kind}, source string, size bigint"), "document_sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
                     .collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.size for r in sources]
    targets = capped_targets(sizes, weigh([r.source for r in sources]))
    plan = stored(spark.createDataFrame(
        [(r.source, r.size, t, -(-r.rows // shard_rows)) for r, t in zip(sources, targets)],
        "of string, source_size bigint, target double, shards bigint"), "source_targets")
    dealt = stored(sized.join(small_side(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + 1)), F.col("shards")).alias("shard")), "dealt_documents")

    lines: dict[str | None, list] = {r.source: [] for r in sources}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("shard").collect():
        lines[r.source].append((r.shard, r.size))
    blocks = apportion(targets, round(sum(sizes) / block_words),
                       [-(-MOST_TIMES * size // block_words) for size in sizes])
    quotas = []
    for r, quota in zip(sources, blocks):
        words = [size for _, size in lines[r.source]]
        shares = apportion(words, quota, [-(-MOST_TIMES * size // block_words) for size in words])
        quotas += [(r.source, shard, size, min(n * block_words, MOST_TIMES * size))
                   for (shard, size), n in zip(lines[r.source], shares)]
    quotas = stored(spark.createDataFrame(
        quotas, "of string, part bigint, line_words bigint, quota bigint"), "shard_quotas")

    line = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    placed = dealt.withColumn("start", F.sum("size").over(
        line.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
    rounds = F.when(F.col("line_words") > 0, F.expr("quota div line_words")).otherwise(0)
    again = F.greatest(F.lit(0), F.least(
        "size", F.col("quota") - F.col("rounds") * F.col("line_words") - F.col("start")))
    spans = F.array(
        F.struct(F.lit(0).cast("bigint").alias("first"), F.col("again").alias("words"),
                 (F.col("rounds") + 1).alias("times")),
        F.struct(F.col("again").alias("first"), (F.col("size") - F.col("again")).alias("words"),
                 F.col("rounds").alias("times")))
    return (placed.join(small_side(quotas), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
            .withColumn("rounds", rounds.cast("bigint")).withColumn("again", again)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.filter(spans, lambda s: (s.words > 0) & (s.times > 0)).alias("spans")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2, 3 in turn."""
    mixed = mix_sources(read_rows(spark, folder, "documents"))
    taken = F.aggregate("spans", F.lit(0).cast("bigint"), lambda sum_, s: sum_ + s.words * s.times)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "spans")
