"""Source mixing: apportionment against one block at a time, and the laws of a mix."""

import random
from collections import defaultdict

import pytest

from metafold.llm.source_mixing import apportion, capped_targets, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, target int"


def test_blocks_go_to_the_highest_quotient():
    draw = random.Random(4)
    for _ in range(200):
        n = draw.randint(1, 8)
        weights, most = [draw.choice([0, 1, 2.5, 40, 900]) for _ in range(n)], [draw.randint(0, 90) for _ in range(n)]
        dealt = [0] * n
        blocks = draw.randint(0, 150)
        for _ in range(blocks):
            open_ = [i for i in range(n) if dealt[i] < most[i] and weights[i] > 0]
            if open_:
                dealt[max(open_, key=lambda i: (weights[i] / (2 * dealt[i] + 1), -i))] += 1
        assert apportion(weights, blocks, most) == dealt
    assert sum(apportion([3, 2, 1], 10**12, [10**12] * 3)) == 10**12


def test_targets_stop_at_three_times_the_size():
    assert capped_targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert capped_targets([1000, 10, 90], [1, 2, 3]) == pytest.approx([800, 30, 270])
    assert capped_targets([0, 0], [1, 2]) == [0, 0] and capped_targets([], []) == []


@pytest.mark.parametrize("shard_rows", [1_000_000, 100])
def test_a_mix_meets_its_targets(spark, shard_rows):
    draw = random.Random(6)
    rows = [(i, " \t".join(["w w"] * draw.choice([1, 30, 200])), draw.choice(["a", "a", "a", "b", "c", None]), "x", 1)
            for i in range(900)]
    rows += [(900, None, "b", "x", 1), (901, "", "b", "x", 1), (902, "word " * 9000, "a", "x", 1), rows[5], (903, "one", "tiny", "", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(table, shard_rows=shard_rows).collect()
    assert sorted((r.doc_id, r.size) for r in mixed) == sorted((r[0], len((r[1] or "").split(" ")) if r[0] == 903 else
                                                               (r[1] or "").count("w")  // (1 if r[0] == 902 else 2)) for r in rows)
    taken, targets = defaultdict(int), {}
    for r in mixed:
        times = sum(s.words * s.times for s in r.spans)
        assert times <= 3 * r.size and all(s.first + s.words <= r.size and s.times <= 3 for s in r.spans)
        taken[r.source] += times
        targets[r.source] = r.target
    shards = 1 + 600 // shard_rows
    assert all(abs(taken[s] - t) <= 16 * shards for s, t in targets.items())
    again = mix_sources(table.repartition(7), shard_rows=shard_rows).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_tables_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = mix_sources(spark.createDataFrame([(1, None, None, "", 0)], SCHEMA)).collect()
    assert (row.size, row.target, row.spans) == (0, 0.0, [])
