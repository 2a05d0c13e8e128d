"""Vector codes against a plain version in Python integers, on small tables made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from metafold.llm.vector_codes import compress_vectors, nearest_entries, walsh_hadamard

SCHEMA = "vec_id long, embedding array<double>, label string, code string"


def _codes_in_plain_integers(rows, parts, entries, rounds):
    """rows: (vec_id, vector) with distinct ids; returns {vec_id: (code, error)} and the entries' digest."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def near(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        joined = [[near(p, v[p])[1] for v in cut.values()] for p in range(parts)]
        for p in range(parts):
            for k in range(len(books[p])):
                members = [v[p] for v, j in zip(cut.values(), joined[p]) if j == k]
                if members:
                    books[p][k] = [sum(x) // len(members) for x in zip(*members)]
    found = {i: [near(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def test_transform_is_ordered_by_sign_changes_and_keeps_distances():
    rows = walsh_hadamard(np.eye(16, dtype=np.int64)).T
    assert (np.diff(rows) != 0).sum(axis=1).tolist() == list(range(16))
    a, b = np.random.default_rng(1).integers(-5000, 5000, (2, 7, 11))
    assert (((walsh_hadamard(a) - walsh_hadamard(b)) ** 2).sum(1) == 16 * ((a - b) ** 2).sum(1)).all()


def test_early_elimination_finds_the_nearest_entry():
    draw = np.random.default_rng(2)
    rows, entries = draw.integers(-3, 4, (500, 8)), draw.integers(-3, 4, (16, 8))
    distances = ((rows[:, None] - entries[None]) ** 2).sum(2)
    entry, total = nearest_entries(rows, entries)
    assert (entry == distances.argmin(1)).all() and (total == distances.min(1)).all()


@pytest.mark.parametrize("width", [16, 24])
def test_codes_equal_those_of_plain_integers(spark, width):
    draw = np.random.default_rng(width)
    rows = [(int(i), np.round(draw.normal(size=width) / 4, 2).tolist()) for i in draw.permutation(300)]
    rows[7] = (rows[7][0], rows[3][1])
    odd = [(900, None, "a", ""), (901, [None] * width, "a", ""), (902, [math.nan] + [0.0] * (width - 1), "a", ""),
           (903, [math.inf] * width, None, "")]
    table = spark.createDataFrame([(i, v, None if i % 3 else "b", "x") for i, v in rows] + odd, SCHEMA)
    got = compress_vectors(table.repartition(5), parts=8, entries=16, rounds=3).collect()
    want, digest = _codes_in_plain_integers(rows, 8, 16, 3)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == 300
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_odd_tables(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    # Fewer vectors than entries, repeated and missing ids, lengths that differ or do not divide.
    rows = [(1, [0.5] * 8, "a", ""), (1, [0.5] * 8, "a", ""), (None, [0.25] * 8, None, ""), (2, [0.1] * 5, "a", ""),
            (3, [], "a", "")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and all(r.error == 0 for r in got)
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e12] * 8, "a", "")], SCHEMA)).collect()
