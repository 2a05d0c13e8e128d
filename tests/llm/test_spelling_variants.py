"""Spelling variants against all pairs of words, on small texts made up for the tests."""

import random
import re
from collections import Counter

from metafold.llm.spelling_variants import group_spelling_variants, rarest_disjoint_pair

SCHEMA = "text string, word string"


def _one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def _groups_by_trying_all_edits(texts):
    lower = str.maketrans({c: chr(ord(c) + 32) for c in map(chr, range(65, 91))})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    letters = set("".join(counts))
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in _one_edit(word, letters) if w in counts]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return out


def test_groups_equal_those_of_all_edits(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(60)]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "ababababab", "babababab", "Straßenbahn", "STRAßENBAHN"]
    texts = []
    for word in words:
        for variant in [word, *draw.sample(sorted(_one_edit(word, "abé")), 6)]:
            texts.append(" ".join([variant] * draw.choice([1, 2, 3, 30, 400])))
    texts += [None, "", "12 - ×÷ 漢字漢字漢字漢字", "x" * 50_000 + " " + "x" * 50_000, "x" * 49_999 + "," + "x" * 49_999]
    got = group_spelling_variants(spark.createDataFrame([(t, "other") for t in texts], SCHEMA))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    long = {r for r in rows if len(r[0]) > 1000}
    assert {(len(r[0]), r[4]) for r in long} == {(50_000, 1), (49_999, 1)}
    want = _groups_by_trying_all_edits([t for t in texts if not t or len(t) < 90_000])
    assert set(rows) - long == want and len(rows) == len(want) + 2
    assert any(r[2] not in (r[0], r[1]) for r in want)  # some chain has two steps


def test_tables_without_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert group_spelling_variants(empty).count() == 0
    assert group_spelling_variants(spark.createDataFrame([(None, ""), ("short", "")], SCHEMA)).count() == 0


def test_pivots_are_the_rarest_disjoint_pair():
    draw = random.Random(3)
    for _ in range(300):
        firsts, seconds = ([(p, draw.randrange(50)) for p in sorted(draw.sample(range(12), 4))] for _ in range(2))
        totals = {(x, y): a + b for x, a in firsts for y, b in seconds if y >= x + 2}
        pair = rarest_disjoint_pair(firsts, seconds)
        assert totals[pair] == min(totals.values()) if totals else pair is None
