"""Preprocessing steps on many tables against NumPy, on small tables made up for the tests."""

import json
import math

import numpy as np
import pytest

from metafold.operators import profiling

ROWS = "table string, row_id long, label string, x array<double>"


@pytest.fixture(scope="module")
def data():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(60, 4)) * [1, 2, 0.1, 3] + [0, 5, 0, 1]
    x[:, 3] = x[:, 1] + draw.normal(size=60) / 10
    labels = np.where(x[:, 0] > 0, "up", "down")
    return x, labels


def test_column_pairs_of_a_wide_table(spark, monkeypatch):
    """Tiles and row chunks together give the pairs of the whole table."""
    monkeypatch.setattr(profiling, "TILE", 8)
    monkeypatch.setattr(profiling, "TILE_ROWS", 15)
    x = np.random.default_rng(5).normal(size=(50, 21)) * np.arange(1, 22)
    cells = spark.createDataFrame([("t", i, f"a{j:02}", "numeric", float(v), None, "k") for (i, j), v in np.ndenumerate(x)],
                                  "ds string, row_id long, attr string, kind string, x double, s string, label string")
    means = cells.groupBy("ds", "attr").agg({"x": "avg"}).withColumnRenamed("avg(x)", "_mean")
    shape = spark.createDataFrame([("t", 50.0, 21.0)], "ds string, nr_inst double, nr_attr double")
    r = profiling.pairwise_summaries(cells, means, shape).first()
    pairs = np.triu_indices(21, 1)
    cor, cov = np.abs(np.corrcoef(x.T)[pairs]), np.abs(np.cov(x.T)[pairs])
    assert (r.cor_mean, r.cor_sd, r.cov_mean, r.cov_sd) == pytest.approx(
        (cor.mean(), cor.std(ddof=1), cov.mean(), cov.std(ddof=1)))
