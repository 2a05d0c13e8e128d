"""Exact top-k search by inner product with Fagin's threshold algorithm.

Every dimension of a block of vectors has a sorted list. A search reads the lists from the end
that suits the query's signs, some depth at a time, and scores each vector that turns up. No unseen
vector can score more than the values at the current depths would give together, so the search
stops as soon as that bound cannot beat the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, stored

#: Vectors and queries that meet in one task, and list entries read between two tests.
BLOCK_ROWS, QUERY_ROWS, DEPTH = 8192, 2048, 512


class SortedLists:
    """A block of whole-number vectors with its lists, by rising value in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; ties go to smaller ids."""
        n, dims = self.vectors.shape
        used = np.flatnonzero(query)
        seen = np.zeros(n, bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        depth, step = 0, DEPTH
        while depth < n:
            stop = min(n, depth + step)
            # Falling order for positive components, rising order for negative ones.
            found = np.concatenate([self.lists[n - stop:n - depth, d] if query[d] > 0 else
                                    self.lists[depth:stop, d] for d in used] or [np.arange(depth, stop)])
            new = np.zeros(n, bool)
            new[found] = True
            new &= ~seen
            seen |= new
            rows = np.flatnonzero(new)
            all_ids = np.concatenate([best, rows])
            all_scores = np.concatenate([scores, self.vectors[rows] @ query])
            keep = self.ids[all_ids] != own_id
            all_ids, all_scores = all_ids[keep], all_scores[keep]
            if len(all_ids) > k:  # drop what is below the k-th score before sorting
                keep = all_scores >= np.partition(all_scores, len(all_scores) - k)[len(all_scores) - k]
                all_ids, all_scores = all_ids[keep], all_scores[keep]
            order = np.lexsort((all_ids, -all_scores))[:k]
            best, scores = all_ids[order], all_scores[order]
            edge = [self.vectors[self.lists[n - stop if query[d] > 0 else stop - 1, d], d] for d in used]
            # An unseen vector that equals the bound could still win a tie by its id.
            if len(best) == k and (not seen.all()) and np.dot(edge, query[used]) < scores[-1]:
                break
            if seen.all():
                break
            depth, step = stop, step * 2
        return self.ids[best], scores


def _search_block(k: int):
    def run(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(vectors):
            lists = SortedLists(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(float))
            for own, query in zip(queries["vec_id"], queries["vector"]):
                ids, scores = lists.search(own, np.asarray(query, float), k)
                parts.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables have vec_id and vector (whole numbers below 2**53 in all sums). A query never
    finds its own id; vectors of another length than the query's take no part. Ties go to the smaller
    vec_id. Returns query_id, rank (from 1), vec_id and score, with fewer than k rows where there
    are fewer vectors. Rows that repeat a vec_id count once. Blocks of vectors meet blocks of queries,
    each pair in a task of its own; only k rows per query and block go on.
    """
    vectors = vectors.dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    queries = queries.dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    query_blocks = -(-queries.count() // QUERY_ROWS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = queries.select("vec_id", "vector", "size", query_block.alias("q"), every(blocks).alias("b"))
    right = vectors.select("vec_id", "vector", "size", every(query_blocks).alias("q"), block.alias("b"))
    found = (left.groupBy("size", "q", "b").cogroup(right.groupBy("size", "q", "b"))
             .applyInPandas(_search_block(k), "query_id bigint, vec_id bigint, score bigint"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_number_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and floor(256 * x) of each component; rows with a missing or endless one are dropped."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = stored(whole_number_vectors(read_rows(spark, folder, "embeddings")), "vectors")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
