"""Grouping spelling variants: words one edit apart, found through pivotal grams.

One edit changes at most one of two disjoint bigrams of a word, and leaves either the first with all
letters before it or the second with all letters behind it as they were. So a bigram counts together
with the letters on its outer side. Each word names two such pivots among its rarest bigrams, and
is listed under all that are no less rare, its prefix. Of two words one edit apart, the one whose
prefix ends earlier has a pivot in the prefix of the other. As the edit is on the pivot's inner side,
either the next two letters there or the last two agree as well, and lengths differ by one at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.storage import stored

#: Distinct words that a task counts before it passes its counts on.
WORDS_HELD = 200_000

#: Pivots are chosen among so many of a word's rarest bigrams, or more if those overlap.
RAREST_GRAMS = 5

_COUNTS = "word string, n bigint"


def _count_words(least_length: int) -> Callable:
    """Count the words of texts, in a form where each code point is one byte."""
    # Other characters than those up to U+00FF become question marks, which are in no word.
    pattern = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)

    def give(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.record_batch({"word": pa.array(words, pa.string()),
                                "n": pa.array(list(counts.values()), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(pattern.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > WORDS_HELD:
                    yield give(counts)
                    counts.clear()
        yield give(counts)

    return run


def word_counts(documents: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Words of the whole texts and their occurrences: word, n.

    Words are maximal runs of the letters A-Z, a-z and the characters U+00C0 to U+00FF; only A-Z are
    lower-cased. Shorter and rarer words are left out. Null and empty texts have no words.
    """
    counts = documents.select("text").mapInArrow(_count_words(least_length), _COUNTS)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many places of the words each bigram stands."""
    counts: Counter = Counter()
    for batch in batches:
        for word in batch["word"]:
            counts.update(map("".join, zip(word, word[1:])))
    yield pd.DataFrame({"gram": list(counts), "n": list(counts.values())}).astype({"gram": str, "n": "int64"})


def rarest_disjoint_pair(firsts: list[tuple[int, float]], seconds: list[tuple[int, float]]
                         ) -> tuple[int, int] | None:
    """The two places, at least two apart, whose bigrams are the rarest together.

    Both lists hold places and how common each is, by rising place. The best pair that ends at a
    place extends the best first place before it.
    """
    best, first, ahead = None, None, 0
    for place, common in seconds:
        while ahead < len(firsts) and firsts[ahead][0] <= place - 2:
            if first is None or firsts[ahead][1] < first[1]:
                first = firsts[ahead]
            ahead += 1
        if first and (best is None or first[1] + common < best[0]):
            best = first[1] + common, first[0], place
    return best and best[1:]


def _running_hash(letters: bytes) -> list[int]:
    """A hash of each beginning of ``letters``, below 2 ** 49."""
    return list(accumulate(letters, lambda h, letter: (h * 1_000_003 + letter) % ((1 << 49) - 1), initial=7))


def _entries(key: int, inner: bytes, length: int, others: tuple[int, ...], own: bool) -> list[int]:
    """Index entries of a bigram: its key with a word length and two letters of its inner side.

    ``own`` entries list the word itself, for words whose lengths differ by ``others``; else they ask for
    words that are longer by these. Inner sides below four letters are too short to keep two.
    """
    entries = []
    for other in others:
        told = length if own else length + other
        if len(inner) + max(other, 0) < 4:
            entries.append(hash((key, told)))
        else:
            entries += [hash((key, told, 1, *inner[:2])), hash((key, told, 2, *inner[-2:]))]
    return entries


def _describe(frequencies: dict[str, int]) -> Callable:
    """For each word: the end of its prefix, the entries it is listed under and those of its pivots.

    A key stands for a bigram with the letters before it (even) or behind it (odd). Rarer bigrams have
    smaller keys.
    """
    # There are 90 letters, so ranks take 13 bits.
    ranks = {gram: rank << 50 for rank, gram in enumerate(frequencies)}
    total = sum(frequencies.values())
    letters: Counter = Counter()
    for gram, n in frequencies.items():
        letters[gram[0]] += n / total
        letters[gram[1]] += n / total

    def describe(word: str) -> tuple[int, list[int], list[int]]:
        grams = [word[place:place + 2] for place in range(len(word) - 1)]
        raw = word.encode("latin-1")
        before, behind = _running_hash(raw), _running_hash(raw[::-1])[::-1]
        first = [ranks[gram] + 2 * h for gram, h in zip(grams, before[2:])]
        second = [ranks[gram] + 2 * h + 1 for gram, h in zip(grams, behind)]
        # About how many words have the bigram with the same letters before, or behind it.
        shares = [letters[letter] for letter in word]
        left = list(accumulate(shares, float.__mul__, initial=1.0))
        right = list(accumulate(reversed(shares), float.__mul__, initial=1.0))[::-1]
        by_first, by_second = (sorted(range(len(grams)), key=keys.__getitem__) for keys in (first, second))
        rarest, pair = RAREST_GRAMS, None
        while pair is None:
            pair = rarest_disjoint_pair(
                [(p, frequencies[grams[p]] * left[p]) for p in sorted(by_first[:rarest])],
                [(p, frequencies[grams[p]] * right[p + 2]) for p in sorted(by_second[:rarest])])
            rarest *= 2
        last = max(first[pair[0]], second[pair[1]])
        size, listed = len(word), set()
        for place in range(len(grams)):
            if first[place] <= last:
                listed.update(_entries(first[place], raw[place + 2:], size, (0, 1), own=True))
            if second[place] <= last:
                listed.update(_entries(second[place], raw[:place][::-1], size, (0, 1), own=True))
        asked = (_entries(first[pair[0]], raw[pair[0] + 2:], size, (-1, 0, 1), own=False)
                 + _entries(second[pair[1]], raw[:pair[1]][::-1], size, (-1, 0, 1), own=False))
        return last, list(listed), asked

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = [describe(word) for word in batch.column("word").to_pylist()]
            last, listed, asked = ([row[k] for row in described] for k in range(3))
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"),
                                   "last": pa.array(last, pa.int64()),
                                   "listed": pa.array(listed, pa.list_(pa.int64())),
                                   "asked": pa.array(asked, pa.list_(pa.int64()))})

    return run


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced code point.

    ``counts`` has distinct words of at least four code points and their n. Returns word, n, near,
    near_n, each pair in both directions. The driver holds the distinct bigrams only, at most
    the square of the number of letters.
    """
    grams = (counts.select("word").mapInPandas(_count_grams, "gram string, n bigint")
             .groupBy("gram").agg(F.sum("n").alias("n")).orderBy("n", "gram").collect())
    described = stored(counts.repartition("word").mapInArrow(
        _describe({r.gram: r.n for r in grams}),
        "word string, n bigint, last bigint, listed array<bigint>, asked array<bigint>"), "described_words")
    listed = described.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                              F.col("last").alias("near_last"), F.explode("listed").alias("entry"))
    asked = described.select("word", "n", "last", F.explode("asked").alias("entry"))
    found = asked.join(listed, "entry").where(
        "last <= near_last and word != near and levenshtein(word, near, 1) = 1")
    return found.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n"))))).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow word -> form to the end: word, root. Each round doubles the steps that were taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(onward, "root", "left"), "word_roots")
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spelling_variants(documents: DataFrame, least_length: int = 7, least_count: int = 2,
                            least_ratio: int = 10) -> DataFrame:
    """Lead each rare spelling in ``documents`` (text) to the common word it stands for.

    One row per word of ``word_counts``: word, form (the most frequent word one edit away, ties: the
    first in code-point order, if it occurs at least ``least_ratio`` times as often; else
    null), root (the end of the chain of forms, the word itself without one), n, n_near (number
    of words one edit away) and form_n. Tables without words give no rows. Repeated rows
    count as often as they occur; other columns are ignored.
    """
    if least_length < 4 or least_ratio < 2:
        raise ValueError("words need four code points, and forms more occurrences than their variants")
    counts = stored(word_counts(documents, least_length, least_count), "word_counts")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    common = -F.col("best.n") >= F.col("n") * least_ratio
    words = stored(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n")),
        "word_forms")
    return (words.join(_last_forms(words.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
