"""Laws of the queries whose results are not fixed row by row, on tables built here.

Rows below are made up for the tests; they only mimic the shapes of real catalogs.
"""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from metafold.functions.columns import to_cells
from metafold.operators import catalog as cat
from metafold.operators import lineage as lin
from metafold.operators import registry as reg
from metafold.operators import run_analysis as ra
from metafold.schema import META_FEATURES

RUN_SCHEMA = ("schema string, id bigint, input_dataset bigint, output_dataset bigint, "
              "algorithm string, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
              "error_message string, hyperparameters string, accuracy double, f1_score double, "
              "precision double, recall double, neg_log_loss double, roc_auc_score double, "
              "host string")


def run(schema, rid, i, o, status="complete", acc=0.5, start=None, end=None, algo="gaussian_nb"):
    m = None if acc is None else acc
    return (schema, rid, i, o, algo, status, start, end, None, "{}", m, m, m, m, m, m, "h")


def test_settle_prefers_outcome_and_survives_repartition(spark):
    rows = [run("s", 1, 0, None, "running", None), run("s", 1, 0, 2, "complete", 0.7),
            run("s", 2, 0, None, "running", None), run("s", 2, 0, None, "running", None),
            run("s", 3, 0, 5, "errored", 0.0), run("s", 3, 0, 5, "errored", 0.0)]
    runs = spark.createDataFrame(rows, RUN_SCHEMA)
    a = sorted(cat.settle_runs(runs).collect())
    b = sorted(cat.settle_runs(runs.repartition(7)).collect())
    assert a == b
    assert [(r["id"], r["status"]) for r in a] == [(1, "complete"), (2, "running"), (3, "errored")]


def _catalog(spark, rows):
    cols = ["schema", "id", "name", "class_column", "train_path", "status", "start_time",
            "end_time", "processed", "budget", "depth", "hashcode"] + META_FEATURES
    full = []
    for r in rows:
        full.append(tuple(r) + tuple([1.0] * len(META_FEATURES)))
    schema = ("schema string, id bigint, name string, class_column string, train_path string, "
              "status string, start_time timestamp_ntz, end_time timestamp_ntz, processed int, "
              "budget int, depth int, hashcode string, "
              + ", ".join(f"{c} double" for c in META_FEATURES))
    return spark.createDataFrame(full, schema).toDF(*cols)


def test_full_length_paths_and_performance_on_worked_graph(spark):
    # Root 0 -> 1 (run 10) -> 2 (run 11); root 0 -> 3 (run 12, no further step).
    day = dt.datetime(2024, 1, 1)
    datasets = _catalog(spark, [("s", i, "t", "label", "p", "complete", day, day, 0, 10, d, "h")
                                for i, d in [(0, 0), (1, 1), (2, 1), (3, 1)]])
    runs = spark.createDataFrame([run("s", 10, 0, 1, acc=None, algo="minmax"),
                                  run("s", 11, 1, None, acc=0.8),
                                  run("s", 12, 0, 3, acc=None, algo="pca")], RUN_SCHEMA)
    paths = lin.path_run_ids(lin.full_length_paths(datasets, runs)).collect()
    assert [list(r["runs"]) for r in paths] == [[10, 11]]
    perf = {(r["ds"], r["algo"], r["depth"]): r["accuracy"]
            for r in lin.path_performance(datasets, runs).collect()}
    assert perf == {(0, "minmax", 2): 0.8, (1, "gaussian_nb", 1): 0.8}


def _random_graph(spark, seed):
    """Two experiments of random runs, with cycles, dead ends, repeated steps and unscored runs."""
    draw, day = np.random.default_rng(seed), dt.datetime(2024, 1, 1)
    datasets = _catalog(spark, [(s, k, "t", "label", "p", "complete", day, day, 0, 10, min(k // 2, top), "h")
                                for s, top in (("s", 2), ("u", 3)) for k in range(9)])
    rows = [run(s, k, int(draw.integers(9)), int(draw.integers(10)) if draw.random() < 0.8 else None,
                "complete" if draw.random() < 0.9 else "errored", float(draw.integers(9)) / 10 if draw.random() < 0.7 else None,
                algo="abc"[draw.integers(3)]) for s in "su" for k in range(22)]
    return datasets, rows, spark.createDataFrame(rows, RUN_SCHEMA)


def test_path_performance_equals_that_of_all_listed_paths(spark):
    for seed in (1, 2):
        datasets, _, runs = _random_graph(spark, seed)
        credited = {}
        for schema, steps in lin.full_length_paths(datasets, runs).collect():
            for p, first in enumerate(steps):
                for q in range(p, len(steps)):
                    if steps[q].accuracy is not None:
                        key = (schema, first.input_dataset, first.algorithm, q - p + 1, p)
                        credited.setdefault(key, set()).add(steps[q].accuracy)
        want = sorted((*k[:4], round(np.mean(list(v)), 9), round(np.var(list(v), ddof=1) if len(v) > 1 else 0.0, 9))
                      for k, v in credited.items())
        got = sorted((r.schema, r.ds, r.algo, r.depth, round(r.accuracy, 9), round(r.accuracy_var, 9))
                     for r in lin.path_performance(datasets, runs).collect())
        assert want and got == want


def test_table_origins_are_the_first_shortest_chains(spark):
    datasets, rows, runs = _random_graph(spark, 3)
    best = {(s, k): ((), (), k) for s in "su" for k in (0, 1)}
    level = dict(best)
    while level:
        found = {}
        for r in rows:
            if r[5] == "complete" and r[3] is not None and (r[0], r[2]) in level and (r[0], r[3]) not in best:
                ids, names, root = level[r[0], r[2]]
                chain = ((*ids, r[1]), (*names, r[4]), root)
                found[r[0], r[3]] = min(found.get((r[0], r[3]), chain), chain)
        best |= found
        level = found
    got = {(r.schema, r.id): (r.root, r.steps, r.path, r.components) for r in lin.table_origins(datasets, runs).collect()}
    assert len(got) == 18
    for key, value in got.items():
        ids, names, root = best.get(key, (None, None, None))
        assert value == ((None,) * 4 if ids is None else (root, len(ids), "->".join(map(str, ids)), "->".join(names)))


def test_default_sweep_takes_the_most_useful_classifier_next(spark):
    accuracy = {"a": {1: 0.9, 2: 0.1, 3: 0.1}, "b": {2: 0.8, 3: 0.8}, "c": {1: 0.5, 2: 0.5, 3: 0.7}, "d": {1: 0.9}}
    rows = [run("s", 10 * k + t, t, None, acc=x, algo=name) for k, (name, own) in enumerate(accuracy.items())
            for t, x in own.items()] + [run("s", 99, 1, None, acc=2.0, algo="b")]
    space = spark.createDataFrame([(name, True) for name in accuracy], "algorithm string, is_classifier boolean")
    got = ra.default_sweep(spark.createDataFrame(rows, RUN_SCHEMA), space).collect()
    assert [(r.algorithm, r.tables) for r in got] == [("c", 3), ("a", 3), ("b", 2), ("d", 1)]
    assert [round(r.mean_best * 3, 9) for r in got] == [1.7, 2.1, 2.5, 2.5]
    assert ra.default_sweep(spark.createDataFrame([], RUN_SCHEMA), space).count() == 0


def test_clean_catalog_drops_stale_marks_noop_and_merges(spark):
    day = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 1, 2)
    datasets = _catalog(spark, [("s", 1, "a", "label", "p", "complete", day, later, 0, 10, 0, "h"),
                                ("s", 2, "b", "label", "p", "complete", day, later, 0, 10, 1, "h")])
    runs = spark.createDataFrame([
        run("s", 1, 1, 2, start=day, end=later),                        # kept, output merged
        run("s", 2, 1, 1, start=day, end=later),                        # no-op: errored
        run("s", 3, 1, None, start=day - dt.timedelta(days=1), end=day),  # stale: dropped
        run("s", 4, 9, None),                                           # orphan: kept
    ], RUN_SCHEMA)
    d, r = lin.clean_catalog(datasets, runs)
    got = {x["id"]: (x["output_dataset"], x["status"], x["neg_log_loss"]) for x in r.collect()}
    assert set(got) == {1, 2, 4}
    assert got[1][0] == 1 and got[1][1] == "complete"
    assert got[2][1] == "errored" and got[2][2] == 100.0
    assert sorted(x["id"] for x in d.collect()) == [1]


def test_fingerprint_ignores_order_and_marks_nulls(spark):
    rows = [("t1", 0, "a", 1.0, None, "x"), ("t1", 0, "b", None, None, "x"),
            ("t1", 1, "a", None, None, "y"), ("t1", 1, "b", 2.0, None, "y"),
            # the same table with rows renumbered and in another order
            ("t2", 5, "a", None, None, "y"), ("t2", 5, "b", 2.0, None, "y"),
            ("t2", 3, "a", 1.0, None, "x"), ("t2", 3, "b", None, None, "x"),
            # NULLs swapped between attributes: different content
            ("t3", 0, "a", None, None, "x"), ("t3", 0, "b", 1.0, None, "x"),
            ("t3", 1, "a", 2.0, None, "y"), ("t3", 1, "b", None, None, "y")]
    cells = spark.createDataFrame(rows, "ds string, row_id bigint, attr string, x double, "
                                        "s string, label string").withColumn("kind", F.lit("numeric"))
    groups = {r["ds"]: r["equal_group"] for r in reg.equal_groups(reg.fingerprints(cells)).collect()}
    assert groups == {"t1": "t1", "t2": "t1", "t3": "t3"}


def test_registration_is_idempotent(spark):
    day = dt.datetime(2024, 1, 1)
    catalog = _catalog(spark, [("s", 1, "a", "label", "p", "complete", day, day, 0, 10, 0, "h0")])
    cand = catalog.drop("id").withColumn("hashcode", F.lit("new")).withColumn("name", F.lit("b"))
    first = reg.new_catalog_rows(catalog, cand)
    assert [r["id"] for r in first.collect()] == [2]
    again = reg.new_catalog_rows(catalog.unionByName(first), cand)
    assert again.count() == 0


def test_profile_counts_on_odd_rows(spark):
    # Made-up table: a constant column, a mostly missing column, case variants of a level.
    rows = [(i, float(i % 7) if i % 5 else None, 1, None if i % 20 else 3.0,
             ["red", "Red", " red"][i % 3], "y" if i % 2 else "n") for i in range(60)]
    df = spark.createDataFrame(rows, "row_id bigint, a double, k int, rare double, "
                                     "colour string, Class string")
    from metafold.operators.profiling import Profile

    p = Profile(to_cells(df, "Class", key="t")).features().first()
    assert p["ok"] and p["nr_inst"] == 60 and p["nr_attr"] == 2
    assert p["nr_num"] == 1 and p["nr_cat"] == 1 and p["nr_class"] == 2
