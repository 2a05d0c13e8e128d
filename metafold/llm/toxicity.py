"""Toxicity of documents by their nearest labelled examples.

Texts are TF-IDF vectors over the words that tell toxic from other examples. The examples stand in
an inverted index whose blocks know the largest weight of each word in them. For a document, the
blocks are visited by falling upper bound of their cosines and the search stops when no further
block can beat the k-th neighbour, so the neighbours are exact. Their votes, weighted by cosine,
give the score; the neighbours themselves are its evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, stored
from metafold.llm.text_hashing import NOT_ALPHANUMERIC, find_words, hash_words, text_blocks

#: Labelled rows that the classifier is fitted on, drawn by hash; words it may use.
MOST_EXAMPLES, MOST_WORDS = 20_000, 4096

#: A word is used if it is this many times likelier in one class than in the other, and if
#: a likelihood-ratio test of that reaches this value (chance alone: about once in a million words).
LEAST_LIFT, LEAST_EVIDENCE = 2.0, 24.0

NEIGHBOURS, BLOCK, PRIOR_WEIGHT = 15, 64, 0.5


def count_words(column: pa.Array, known: np.ndarray | None = None):
    """Yield (row, word hashes, counts) of each text with words; only of ``known`` ones if given."""
    for first, _, data, offsets in text_blocks(column):
        starts, ends, rows = find_words(data, offsets, NOT_ALPHANUMERIC)
        hashes = hash_words(data, starts, ends)
        doc = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        if known is not None:
            if not len(known):
                return
            hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            hashes, doc = hashes[hit], doc[hit]
        for k in np.unique(doc):
            a, b = np.searchsorted(doc, (k, k + 1))
            yield first + int(k), *np.unique(hashes[a:b], return_counts=True)


def _example_words(batches):
    for batch in batches:
        found = list(count_words(batch.column("text")))
        rows = batch.take(pa.array([r for r, _, _ in found], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("toxic"),
             pa.array([h.view(np.int64) for _, h, _ in found], pa.list_(pa.int64())),
             pa.array([c for _, _, c in found], pa.list_(pa.int64()))],
            names=["doc_id", "toxic", "words", "counts"])


def _keep_words(words: np.ndarray):
    """Leave only these words in the examples, and only examples that have any."""
    def run(batches):
        for batch in batches:
            rows = batch.to_pandas()
            keep = rows["words"].map(lambda x: np.isin(x.view(np.uint64), words))
            rows["words"] = [x[k] for x, k in zip(rows["words"], keep)]
            rows["counts"] = [x[k] for x, k in zip(rows["counts"], keep)]
            yield pa.RecordBatch.from_pandas(rows[keep.map(np.any).astype(bool)], schema=batch.schema,
                                             preserve_index=False)

    return run


@dataclass
class ExampleIndex:
    """Unit vectors of examples in blocks, with the largest weight of each word in each block."""
    words: np.ndarray      # sorted hashes of the words used
    rarity: np.ndarray     # their inverse document frequencies
    ids: np.ndarray
    toxic: np.ndarray
    vectors: np.ndarray    # examples by words
    largest: np.ndarray    # blocks by words
    plain_rate: float      # share of toxic examples among those without any of the words

    def vector(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.words, hashes)
        weights = (1 + np.log(counts)) * self.rarity[at]
        return at, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples; equal ones come in index order."""
        bounds = self.largest[:, at] @ weights
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] <= cosines[-1] + 1e-12:
                break
            members = self.vectors[block * BLOCK:(block + 1) * BLOCK, at]
            best = np.concatenate([best, np.arange(len(members)) + block * BLOCK])
            cosines = np.concatenate([cosines, members @ weights])
            order = np.lexsort((best, -cosines))[:k]
            order = order[cosines[order] > 0]
            best, cosines = best[order], cosines[order]
        return best, cosines


def index_examples(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> ExampleIndex:
    """Index up to ``most`` labelled rows: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic 0 or 1)."""
    drawn = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").mapInArrow(
        _example_words, "doc_id bigint, toxic int, words array<bigint>, counts array<bigint>"), "examples")
    total, bad = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    cells = [F.col("bad"), F.col("n") - F.col("bad"), bad - F.col("bad"), total - bad - F.col("n") + F.col("bad")]
    information = lambda counts: sum(x * F.log(F.greatest(x, F.lit(1))) for x in counts)
    evidence = 2 * (information(cells) - information([F.col("n"), total - F.col("n")])
                    - information([F.lit(bad), F.lit(total - bad)]) + information([F.lit(total)]))
    lift = F.abs(F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((cells[1] + 0.5) / (total - bad + 1)))
    useful = (examples.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
              .withColumn("evidence", evidence)
              .where((F.col("evidence") >= LEAST_EVIDENCE) & (lift >= float(np.log(LEAST_LIFT))))
              .orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).select("word", "n"))
    chosen = sorted((np.int64(w).view(np.uint64), n) for w, n in useful.collect())
    words = np.array([w for w, _ in chosen], np.uint64)
    rarity = np.log(max(total, 1) / np.array([n for _, n in chosen], float)) + 1
    rows = examples.mapInArrow(_keep_words(words), examples.schema).collect()
    index = ExampleIndex(words, rarity, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, len(words))),
                         np.zeros((0, len(words))), 0.0)
    seen = sum(r.toxic for r in rows)
    index.plain_rate = max(0, bad - seen) / (total - len(rows) + 1)
    if rows:
        vectors = np.zeros((len(rows), len(words)), np.float32)  # sent to every worker
        for k, r in enumerate(rows):
            at, weights = index.vector(np.array(r.words, np.int64).view(np.uint64), np.array(r.counts, float))
            vectors[k, at] = weights
        # Examples with the same leading word stand together, which keeps the bounds tight.
        ids = np.array([r.doc_id for r in rows])
        order = np.lexsort((ids, vectors.max(axis=1), vectors.argmax(axis=1)))
        index.ids, index.vectors = ids[order], vectors[order]
        index.toxic = np.array([r.toxic for r in rows], float)[order]
        index.largest = np.maximum.reduceat(index.vectors, np.arange(0, len(rows), BLOCK))
    return index


def _score(index: ExampleIndex):
    def run(batches):
        for batch in batches:
            scores = np.full(len(batch), index.plain_rate)
            evidence: list[list[int]] = [[] for _ in range(len(batch))]
            for row, hashes, counts in count_words(batch.column("text"), index.words):
                best, cosines = index.nearest(*index.vector(hashes, counts), NEIGHBOURS)
                votes = (cosines * index.toxic[best]).sum() + PRIOR_WEIGHT * index.plain_rate
                scores[row] = votes / (cosines.sum() + PRIOR_WEIGHT)
                evidence[row] = index.ids[best].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                names=["doc_id", "score", "evidence"])

    return run


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score ``docs`` (doc_id, text): returns doc_id, score (0 to 1) and evidence.

    Evidence lists the nearest examples' ids, nearest first. Null and empty texts, and texts
    without a telling word, score as such examples did: the share of toxic ones among them.
    Without any labelled example all scores are 0. Repeated rows stay; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _score(index), "doc_id bigint, score double, evidence array<bigint>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; the labels of a fifth of them are held out from learning."""
    docs, labels = read_rows(spark, folder, "documents"), read_rows(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return (score_toxicity(docs, index_examples(docs, labels.where(~held_out)))
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))
