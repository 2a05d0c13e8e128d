"""Exact comparison of tables against all pairs, on small tables made up for the test."""

import math
import random
from collections import Counter

from metafold.operators.comparison import similar_tables

CELLS = "ds string, row_id long, attr string, kind string, x double, s string, label string"


def test_pairs_equal_those_of_all_tables(spark):
    draw = random.Random(8)
    tables = {}
    for family in range(4):
        rows = [(draw.choice(["p", None]), draw.choice([1.0, 2.5, math.nan, None]), draw.choice(["u", "v", "", None]))
                for _ in range(draw.choice([1, 20, 40]))]
        rows += [("p", float(i), "w") for i in range(20 * (family % 2))]
        for copy in range(6):
            other = list(rows)
            for _ in range(draw.choice([0, 0, 1, 3, 8])):
                other[draw.randrange(len(other))] = ("p", float(draw.randrange(3)), "u")
            draw.shuffle(other)
            tables[f"t{family}{copy}"] = other + other[:draw.choice([0, 0, 1])]
    tables["renamed"] = tables["t00"]
    cells = [(ds, i, a, k, x if k == "numeric" else None, s if k == "categorical" else None, label)
             for ds, rows in tables.items() for i, (label, x, s) in enumerate(rows)
             for a, k in (("a", "numeric"), ("b" if ds != "renamed" else "c", "categorical"))]
    got = {tuple(r) for r in similar_tables(spark.createDataFrame(cells, CELLS)).collect()}

    counts = {ds: Counter(str(r) for r in rows) for ds, rows in tables.items() if ds != "renamed"}
    want = set()
    for a in counts:
        for b in counts:
            shared = sum((counts[a] & counts[b]).values())
            n, m = counts[a].total(), counts[b].total()
            if a < b and shared * 10 >= max(n, m) * 9:
                want.add((a, b, shared, n - shared, m - shared, n == m == shared))
    assert got == want and any(r[5] for r in want) and any(not r[5] for r in want)
    assert similar_tables(spark.createDataFrame([], CELLS)).count() == 0
