"""Documents linked by the Jaccard similarity of their word n-grams, found exactly.

Sets are sorted by a hash of their elements. Two sets as similar as asked must then share some of
their first elements, and the join looks for those:

- Small sets enumerate the pairs of their first elements. Sharing a pair is rare by chance.
- Large sets would have too many pairs. They are found by scanning the inverted lists of their
  first elements, and must meet in several of them.

The boundary between the two is the set size at which the expected costs are least. Sets that do
not meet others often enough leave early, before any pair of sets is formed.

Groups of copies can be very large, so links are only looked for between sets that are not yet
connected: each set is first compared with a head of its lists, and an exact join in blocks of
sets settles the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.components import connected_components
from metafold.llm.storage import read_rows, small_side, stored
from metafold.llm.text_hashing import find_words, hash_runs, hash_words, mix, text_blocks

#: Sets up to this size may enumerate pairs. Elements of the sets that are compared as a block.
MOST_SMALL, BLOCK_ELEMENTS = 48, 1 << 16

_PAIR_SEED = np.uint64(0xD6E8FEB86659FD93)


def spare(n, percent: int):
    """How many elements of a set of size n a linked set can lack."""
    return n - -(-percent * n // 100)


def least_shared(n):
    """In how many lists of their first elements two linked sets meet; n: the smaller size."""
    return 1 + n // 16


def word_sets(column: pa.Array, words: int):
    """Yield (row, sorted hashes of its distinct word n-grams) of each text with words.

    A text with fewer words is one n-gram as a whole.
    """
    for first, _, data, offsets in text_blocks(column):
        starts, ends, rows = find_words(data, offsets)
        hashes = hash_words(data, starts, ends)
        runs = hash_runs(hashes, words)
        for k in range(len(rows) - 1):
            a, b = rows[k], rows[k + 1]
            if b - a >= words:
                yield first + k, np.unique(runs[a:b - words + 1])
            elif b > a:
                yield first + k, hash_runs(hashes[a:b], int(b - a)) + np.uint64(b - a)


def _describe(words: int, percent: int):
    def run(batches):
        for batch in batches:
            n = len(batch)
            sizes, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            lists, pairs = [None] * n, [None] * n
            for row, elements in word_sets(batch.column("text"), words):
                size = sizes[row] = len(elements)
                digests[row] = mix(elements).sum(), mix(elements ^ _PAIR_SEED).sum()
                lists[row] = elements[:spare(size, percent) + least_shared(size)].view(np.int64)
                if 2 <= size <= MOST_SMALL:
                    head = elements[:spare(size, percent) + 2]
                    a, b = np.triu_indices(len(head), 1)
                    pairs[row] = (mix(head[a] * _PAIR_SEED + head[b])).view(np.int64)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, digests.view(np.int64).T),
                 pa.array(lists, longs), pa.array(pairs, longs)],
                names=["doc_id", "n", "digest_a", "digest_b", "lists", "pairs"])

    return run


def _whole_sets(words: int):
    def run(batches):
        for batch in batches:
            found = list(word_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([r for r, _ in found], pa.int64())),
                 pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64()))], names=["doc", "elements"])

    return run


def _compare(percent: int):
    """Keep the pairs of sets that are similar enough."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (side.values.to_numpy().view(np.uint64) for side in (x, y))
                at = np.searchsorted(x, y)
                common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


class SetBlock:
    """Sets with an inverted index of their elements, which others are compared with."""

    def __init__(self, percent: int):
        self.percent, self.ids, self.sets, self.owners = percent, [], [], None

    def add(self, doc: int, elements: np.ndarray) -> None:
        self.ids.append(doc)
        self.sets.append(elements)

    def _build(self) -> None:
        self.sizes, self.ids = np.array(list(map(len, self.sets)), np.int64), np.array(self.ids, np.int64)
        elements = np.concatenate(self.sets)
        order = np.argsort(elements, kind="stable")
        self.elements, self.owners = elements[order], np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.group, self.sets = np.arange(len(self.ids)), []

    def links(self, doc: int, elements: np.ndarray) -> list[tuple[int, int]]:
        """Links of a set with the block, one for each group of sets that is not yet connected."""
        if not len(self.ids):
            return []
        if self.owners is None:
            self._build()
        first, last = (np.searchsorted(self.elements, elements, side) for side in ("left", "right"))
        counts = last - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(self.owners[at], minlength=len(self.ids))
        close = 100 * common >= self.percent * (self.sizes + len(elements) - common)
        similar = np.flatnonzero(close & (self.ids != doc))
        groups, one = np.unique(self.group[similar], return_index=True)
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]
        return [(int(a), doc) for a in self.ids[similar[one]]]


def _link_blocks(percent: int):
    """Compare the sets of side 1 with those of side 0, which come first in each unit."""
    def run(batches):
        unit, block = None, SetBlock(percent)
        for batch in batches:
            links = []
            for u, side, doc, elements in zip(*(batch.column(c).to_pylist() for c in ("unit", "side", "doc")),
                                              batch.column("elements")):
                if u != unit:
                    unit, block = u, SetBlock(percent)
                elements = elements.values.to_numpy().view(np.uint64)
                if side:
                    links += block.links(doc, elements)
                else:
                    block.add(doc, elements)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])

    return run


def choose_boundary(sets: DataFrame, percent: int) -> int:
    """The largest size of sets that enumerate pairs, chosen by expected cost.

    A set costs the keys it writes, and for each inverted list also the chance partners there.
    """
    sizes = {r[0]: r[1] for r in sets.where(f"n between 2 and {MOST_SMALL}").groupBy("n").count().collect()}
    entries, distinct = (sets.select(F.explode("lists").alias("key"))
                         .agg(F.count("key"), F.approx_count_distinct("key")).first())
    partners = entries / max(distinct, 1)

    def cost(boundary: int) -> float:
        pairs = sum(c * (spare(n, percent) + 2) * (spare(n, percent) + 1) / 2
                    for n, c in sizes.items() if n <= boundary)
        lists = sum(c * (spare(n, percent) + least_shared(n)) * (1 + partners)
                    for n, c in sizes.items() if 100 * n > percent * boundary)
        return pairs + lists

    return min(range(1, MOST_SMALL + 1), key=cost)


def _can_link(n_1: str, common_1: str, n_2: str, common_2: str, percent: int):
    """Whether two sets could be similar enough, by their sizes and their common elements.

    A set cannot share more than its common elements, those that any other set has too. For several
    sets at once, give their least size and most common elements.
    """
    n, most = F.col(n_1) + F.col(n_2), F.least(common_1, common_2)
    return 100 * most >= percent * (n - most)


def _count_common(sets: DataFrame) -> DataFrame:
    """For each set, how many of its elements are in another of the ``sets``: doc, common."""
    elements = sets.select("doc", F.explode("elements").alias("key"))
    repeated = elements.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("key")
    return elements.join(repeated.hint("shuffle_hash"), "key").groupBy("doc").agg(F.count(F.lit(1)).alias("common"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate ``pairs`` (a, b), those whose whole sets are similar enough."""
    joined = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("elements").alias("x")), "a")
              .join(sets.select(F.col("doc").alias("b"), F.col("elements").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(_compare(percent), "a bigint, b bigint")


def _head_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with the head it meets most often.

    The head of a list is the set with the smallest share of elements of its own: most sets that
    are similar to any member of the list are similar to it.
    """
    heads = entries.groupBy("key").agg(F.max(_centrality("n")).alias("head"))
    counts = entries.join(heads, "key").where("doc <> head.doc").groupBy("doc", F.col("head.doc").alias("head")).count()
    return (counts.groupBy("doc").agg(F.max_by("head", F.struct("count", "head")).alias("head"))
            .select(F.least("doc", "head").alias("a"), F.greatest("doc", "head").alias("b")).distinct())


def _centrality(*columns: str):
    return F.struct(F.round(F.col("common") / F.col("n"), 2).alias("share"), F.xxhash64("doc").alias("draw"),
                    "doc", *columns)


def _with_groups(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``place``: the size and the smallest set of the group that ``links`` put a set in."""
    groups = connected_components(links)
    sizes = groups.groupBy("component").count()
    tops = sizes.select(F.col("component").alias("doc"), "count", "component")
    groups = stored(groups.join(sizes, "component").select(F.col("node").alias("doc"), "count", "component")
                    .union(tops), "groups")
    return entries.join(small_side(groups), "doc", "left").withColumn(
        "place", F.struct(F.coalesce("count", F.lit(0)).alias("size"), F.coalesce("component", "doc").alias("group"))
    ).drop("count", "component")


def _parts(rows: DataFrame, by: str) -> DataFrame:
    """Number the ``part`` of each row, so that the sets of a part have about BLOCK_ELEMENTS elements."""
    parts = stored(rows.groupBy(by).agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("parts"))
                   .where("parts > 1"), "parts")
    return (rows.join(small_side(parts), by, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")))


def _open_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups: as many as connect all similar sets.

    Of two groups, the sets of the smaller one search. Sets with the same head search together as a
    block, which meets each other set once however many of its sets do. Whole sets are then compared
    block by block, and only links leave the comparison.
    """
    lists = entries.groupBy("key").agg(F.max("place").alias("top"), F.min("place").alias("low"),
                                       F.max(_centrality()).alias("head")).where("top <> low")
    members = stored(entries.join(lists.select("key", "top", F.col("head.doc").alias("head")), "key"), "open_entries")
    searching = members.where("place < top")
    heads = (searching.groupBy("doc", "n", "head").count().groupBy("doc", "n")
             .agg(F.max_by("head", F.struct("count", "head")).alias("head")))
    blocks = stored(_parts(heads, "head").select("doc", F.xxhash64("head", "part").alias("block")), "blocks")
    wanted = (searching.join(small_side(blocks), "doc").groupBy("block", "key")
              .agg(F.min("n").alias("n_1"), F.max("common").alias("common_1"), F.min("place").alias("place_1")))
    # A set that is linked with one of n elements has at least this share of them.
    least = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 16)
    found = (wanted.join(members.select("key", "doc", "n", "common", "place", "small"), "key")
             .where((F.col("place") > F.col("place_1")) & _can_link("n", "common", "n_1", "common_1", percent))
             .groupBy("block", "doc", "n").agg(F.count(F.lit(1)).alias("met"), F.max("small").alias("small"))
             .where(F.col("small") | (F.col("met") >= least)))
    found = stored(_parts(stored(found.select("block", "doc", "n"), "found_sets"), "block"), "found_parts")
    units = found.select("block", F.col("part").alias("unit")).distinct()
    rows = (blocks.join(units, "block").select("doc", F.xxhash64("block", "unit").alias("unit"), F.lit(0).alias("side"))
            .union(found.select("doc", F.xxhash64("block", "part"), F.lit(1))))
    return (rows.join(sets, "doc").select("unit", "side", "doc", "elements")
            .repartition("unit").sortWithinPartitions("unit", "side").mapInArrow(_link_blocks(percent), "a bigint, b bigint"))


def link_documents(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Link ``docs`` (doc_id, text) whose sets of word n-grams have a Jaccard similarity of ``percent``.

    Words are what stands between white space, with A-Z lower-cased. Returns doc_id, n_shingles and
    component_id: the smallest doc_id that is reachable by links, itself included. A text with
    fewer words than an n-gram is one n-gram; null, empty and blank texts have none and link with
    nothing. Rows that repeat a doc_id are linked as equal texts are. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(
        _describe(words, percent), "doc_id bigint, n bigint, digest_a bigint, digest_b bigint, "
        "lists array<bigint>, pairs array<bigint>"), "described_sets")
    # Equal sets are linked at once; their smallest doc_id stands for all of them.
    narrow = described.where("n > 0 and doc_id is not null").select("doc_id", "n", "digest_a", "digest_b")
    # Stored by itself: a group with a large part of all rows is then joined in many tasks.
    firsts = stored(narrow.groupBy("n", "digest_a", "digest_b")
                    .agg(F.count(F.lit(1)).alias("sets"), F.min("doc_id").alias("first"))
                    .where("sets > 1").drop("sets"), "repeated_sets")
    copies = stored(narrow.join(small_side(firsts), ["n", "digest_a", "digest_b"]).where("doc_id <> first")
                    .select("doc_id", "first"), "equal_sets")
    single = (described.where("n > 1 and doc_id is not null")
              .join(small_side(copies.select("doc_id")), "doc_id", "left_anti"))

    boundary = choose_boundary(single, percent)
    in_lists = f"100 * n > {percent * boundary}"
    entries = (single.where(in_lists).select(F.col("doc_id").alias("doc"), "n", F.explode("lists").alias("key"),
                                             F.lit(False).alias("small"))
               .union(single.where(f"n <= {boundary}").select("doc_id", "n", F.explode("pairs"), F.lit(True))))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("key")
    met = stored(entries.join(shared.hint("shuffle_hash"), "key"), "shared_entries")
    least = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 16)
    active = stored(met.groupBy("doc", "n").agg(F.count(F.lit(1)).alias("met"), F.max("small").alias("small"))
                    .where(F.col("small") | (F.col("met") >= least)).select("doc"), "active_sets")
    sets = stored(texts.join(small_side(active.withColumnRenamed("doc", "doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_whole_sets(words), "doc bigint, elements array<bigint>"), "active_elements")
    common = stored(_count_common(sets), "common_elements")
    entries = stored(met.join(small_side(common), "doc").where(100 * F.col("common") >= percent * F.col("n")),
                     "active_entries")
    links = stored(_similar(_head_pairs(entries), sets, percent), "similar_sets")
    rest = stored(_open_links(_with_groups(entries, links), sets, percent), "similar_sets")
    groups = connected_components(links.union(rest)).withColumnRenamed("node", "first")
    # Copies take the component of the document that stands for them.
    placed = copies.join(groups, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component"))
    placed = placed.union(groups.select("first", "component")).distinct()
    return (described.select("doc_id", F.col("n").alias("n_shingles"))
            .join(placed, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents: 5-word shingles, Jaccard similarity of 0.75 or more."""
    return link_documents(read_rows(spark, folder, "documents"))
