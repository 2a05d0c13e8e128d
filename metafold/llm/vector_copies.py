"""Near copies among embeddings, found with a pivot-permutation index.

A vector is described by its nearest reference points, the pivots. Near copies have most of these
in common, so each pivot's inverted list is a place where they meet. Vectors of a list that share
enough pivots are compared by cosine, in the list of the first pivot they share only. What
leaves a list is a count of links per vector and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.components import connected_components
from metafold.llm.storage import read_rows, small_side, stored

#: There are at least FEWEST pivots; more vectors have more, so that lists grow slower than the table.
#: Each vector is listed under its nearest ones.
FEWEST, MOST, LISTED, LEAST_SHARED = 256, 8192, 10, 2

#: Pivots are vectors drawn by hash, none this close to another. A large family of near copies then
#: holds one pivot at most, and all its members see the other pivots in about the same order.
PIVOTS_APART = 0.9

#: Longer lists are cut into parts that meet pair by pair, each in a group of its own.
LIST_PART = 2048


def _unit(vectors) -> np.ndarray:
    x = np.stack(vectors).astype(float)
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def _choose_pivots(drawn: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of the drawn unit vectors that are apart; random directions fill up."""
    pivots, found = np.zeros((count, drawn.shape[1])), 0
    for vector in drawn:
        if found < count and (found == 0 or (pivots[:found] @ vector).max() < PIVOTS_APART):
            pivots[found] = vector
            found += 1
    pivots[found:] = np.random.default_rng(count).normal(size=(count - found, drawn.shape[1]))
    return _unit(pivots)


def _describe(pivots: dict[int, np.ndarray]):
    """Numbers of a vector's nearest pivots, in rising order."""
    def run(column: pd.Series) -> pd.Series:
        out = pd.Series([[]] * len(column), index=column.index, dtype=object)
        for size, rows in column.groupby(column.map(len)).groups.items():
            near = _unit(column[rows]) @ pivots[size].T
            order = np.sort(np.argsort(-near, axis=1, kind="stable")[:, :LISTED], axis=1)
            out[rows] = pd.Series(list(order), index=rows)
        return out

    return run


def _forest(pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as connect the same vectors."""
    root: dict[int, int] = {}
    kept = []
    for a, b in pairs.tolist():
        x, y = a, b
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        while root.setdefault(y, y) != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def _link_list(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Link the vectors of one list, or of two parts of a list."""
    pivot, i, j = (int(rows[c].iloc[0]) for c in ("pivot", "i", "j"))
    names, at = np.unique(np.stack(rows["pivots"]), return_inverse=True)
    shown = np.zeros((len(rows), len(names)), np.float32)
    np.put_along_axis(shown, at.reshape(len(rows), -1), 1, axis=1)
    ids, copies, units = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), _unit(rows["embedding"])
    part = rows["part"].to_numpy()
    left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
    first = np.searchsorted(names, pivot)
    a, b = np.nonzero((shown[left] @ shown[right].T >= LEAST_SHARED)
                      & (shown[left, :first] @ shown[right, :first].T == 0))
    if 16 * len(a) > len(left) * len(right):  # a dense list: multiply it as a whole
        close = (units[left] @ units[right].T)[a, b] >= least_cosine
    else:
        close = np.einsum("ij,ij->i", units[left[a]], units[right[b]]) >= least_cosine
    a, b = left[a[close]], right[b[close]]
    if i == j:
        a, b = a[a < b], b[a < b]
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    linked = np.flatnonzero(links)
    forest = np.array(_forest(np.stack([ids[a], ids[b]], axis=1)), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": np.concatenate([ids[linked], forest[:, 0]]),
                         "b": pd.array([None] * len(linked) + forest[:, 1].tolist(), "Int64"),
                         "links": np.concatenate([links[linked], np.zeros(len(forest))]).astype(np.int64)})


def _link_lists(least_cosine: float):
    """Link list after list of a partition that is sorted by list; one is held at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True) if rest is not None else batch
            cuts = np.flatnonzero(np.diff(rows["list"].to_numpy())) + 1
            for a, b in zip([0, *cuts[:-1]], cuts):
                if b - a > 1:
                    yield _link_list(rows.iloc[a:b], least_cosine)
            rest = rows.iloc[cuts[-1] if len(cuts) else 0:]
        if rest is not None and len(rest) > 1:
            yield _link_list(rest, least_cosine)

    return run


def link_near_copies(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding, label) with equal labels and close directions.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id reachable)
    and kept (whether that is the row's own). Rows whose label or vector is null, or whose vector is
    zero or has null or non-finite components, link with nothing, nor do vectors of unequal
    length. Equal vectors are linked without comparing them. A pair is missed if it shares fewer
    than LEAST_SHARED of LISTED pivots, which is rare at this cosine. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
              & F.exists("embedding", lambda x: x != 0))
    marked = vectors.withColumn("same", F.when(usable, F.sha2(F.concat_ws(
        " ", F.col("label").cast("string"), F.transform("embedding", lambda x: (x + 0).cast("string"))), 256)))
    classes = stored(marked.where("same is not null").groupBy("same").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("vec_id", "embedding", "label")).alias("row"))
        .select("same", "copies", "row.*", F.size("row.embedding").alias("size")), "vector_classes")
    pivots: dict[int, np.ndarray] = {}
    for size, rows in classes.groupBy("size").count().collect():
        count = min(max(FEWEST, 2 * int(rows ** 0.5)), MOST)
        drawn = classes.where(F.col("size") == size).orderBy(F.xxhash64("same")).limit(4 * count).collect()
        pivots[size] = _choose_pivots(_unit([r.embedding for r in drawn]), count)
    listed = stored(classes.withColumn("pivots", F.pandas_udf(_describe(pivots), "array<int>")("embedding"))
                    .drop("same"), "described_vectors")
    entries = listed.select("*", F.explode("pivots").alias("pivot"))
    parts = stored(entries.groupBy("size", "label", "pivot").agg(
        F.ceil(F.count(F.lit(1)) / LIST_PART).cast("int").alias("parts")).where("parts > 1"), "long_lists")
    met = (entries.join(small_side(parts), ["size", "label", "pivot"], "left")
           .withColumn("parts", F.coalesce("parts", F.lit(1)))
           .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))
    met = met.withColumn("list", F.xxhash64("size", "label", "pivot", "i", "j"))
    links = stored(met.repartition("list").sortWithinPartitions("list").mapInPandas(
        _link_lists(least_cosine), "a bigint, b bigint, links bigint"), "vector_links")
    counts = links.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    roots = connected_components(links.where("b is not null").select("a", "b"))
    groups = (classes.select("same", "copies", F.col("vec_id").alias("first"))
              .join(counts, "first", "left")
              .join(roots.withColumnRenamed("node", "first"), "first", "left")
              .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    return (marked.select("vec_id", "same").join(groups, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings of the same label."""
    return link_near_copies(read_rows(spark, folder, "embeddings"))
