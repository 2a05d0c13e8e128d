"""Quantiles over ranges of sorted values, compared with numpy on numbers made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from metafold.functions.quantiles import (bin_shares, column_quantiles, distinct_cuts, group_quantiles,
                                          with_bins)


def test_group_quantiles_equal_those_of_sorted_values(spark):
    draw = np.random.default_rng(4)
    groups = {"wide": draw.normal(size=3000), "ties": draw.integers(0, 4, 500).astype(float), "one": np.array([7.0]),
              "two": np.array([1.0, 2.0]), "endless": np.array([-np.inf, 1.0, np.inf])}
    rows = [(g, float(v)) for g, x in groups.items() for v in x] + [("none", None), ("ties", None)]
    table = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r.quantiles for r in group_quantiles(table, ["g"], "x", F.array(*map(F.lit, probs))).collect()}
    assert got.keys() == groups.keys()
    for g in ("wide", "ties", "one", "two"):
        assert np.allclose(got[g], np.quantile(groups[g], probs), rtol=1e-12)
    assert got["endless"][::2] == [-np.inf, 1.0, np.inf]
    assert column_quantiles(table, {"x": F.col("x"), "nothing": F.lit(None)}, [0.5]).keys() == {"x"}


def test_shares_may_differ_between_groups(spark):
    table = spark.range(100).select((F.col("id") % 3 + 1).alias("bins"), F.col("id").cast("double").alias("x"))
    got = {r.bins: len(r.quantiles) for r in group_quantiles(table, ["bins"], "x", bin_shares(F.col("bins"))).collect()}
    assert got == {2: 1, 3: 2}


def test_bins_count_the_distinct_cuts_below_a_value(spark):
    cuts = [3.0, 1.0, 1.0, 2.0, 5.0]
    values = [0.5, 1.0, 1.5, 2.0, 4.0, 5.0, 9.0, None]
    table = spark.createDataFrame([(i, x, cuts) for i, x in enumerate(values)] + [(8, 1.0, None)],
                                  "i int, x double, cuts array<double>").withColumn("cuts", distinct_cuts("cuts"))
    for most in (4, 100_000):
        assert [r.bin for r in with_bins(table, "x", "cuts", "bin", most).orderBy("i").collect()] == [0, 0, 1, 1, 3, 3, 4, None, 0]
