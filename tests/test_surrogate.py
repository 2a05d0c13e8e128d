"""The cost surrogate is asked about configurations that the search space allows, and no others."""

import json
import random

import pytest

from metafold.operators import run_analysis as ra

SPACE = [
    {"param": "C", "kind": "float", "lower": 0.1, "upper": 1000.0, "log_scale": True, "choices": None,
     "parent": None, "parent_values": None},
    {"param": "degree", "kind": "int", "lower": 2.0, "upper": 5.0, "log_scale": False, "choices": None,
     "parent": "kernel", "parent_values": ["poly"]},
    {"param": "gamma", "kind": "float", "lower": 0.01, "upper": 1.0, "log_scale": True, "choices": None,
     "parent": "kernel", "parent_values": ["poly", "rbf"]},
    {"param": "kernel", "kind": "categorical", "lower": None, "upper": None, "log_scale": False,
     "choices": ["linear", "poly", "rbf"], "parent": None, "parent_values": None},
]


@pytest.fixture(scope="module")
def surrogate(spark):
    """Made-up runs whose cost is low for a large C and an rbf kernel with a small gamma."""
    draw, rows = random.Random(5), []
    for k in range(300):
        config = {"C": round(10 ** draw.uniform(-1, 3), 4), "kernel": draw.choice(["linear", "poly", "rbf"])}
        if config["kernel"] != "linear":
            config["gamma"] = round(10 ** draw.uniform(-2, 0), 4)
        if config["kernel"] == "poly":
            config["degree"] = draw.randint(2, 5)
        cost = 0.2 + 0.3 * (config["C"] < 10) + 0.2 * (config["kernel"] != "rbf" or config["gamma"] > 0.1)
        rows.append(("s", k, json.dumps(config, sort_keys=True), 1 - cost))
    runs = spark.createDataFrame(rows, "schema string, id long, hyperparameters string, accuracy double").cache()
    wide, params = ra.wide_encoded(ra.encode_configurations(runs), runs)
    model, names = ra.fit_forest(wide, params, trees=10)
    axes = ra.sampling_axes(runs, SPACE, steps=50)
    scored = ra.surrogate_scores(model, names, ra.sample_configurations(spark, axes, 4000)).cache()
    return model, names, scored, axes


def test_samples_are_allowed_by_the_search_space(surrogate):
    kernels = {0.0: "linear", 1.0: "poly", 2.0: "rbf"}
    rows = surrogate[2].collect()
    assert {kernels[r.kernel] for r in rows} == set(kernels.values())
    for r in rows:
        kernel = kernels[r.kernel]
        assert 0.1 <= r.C <= 1000
        assert r.degree in (2, 3, 4, 5) if kernel == "poly" else r.degree is None
        assert r.gamma is None if kernel == "linear" else 0.01 <= r.gamma <= 1


def test_ablation_ends_at_the_best_sample(surrogate):
    model, names, scored, axes = surrogate
    path = ra.ablation(model, names, scored, axes).orderBy("step").collect()
    costs = [r.pred for r in scored.collect()]
    assert path[0].cost == pytest.approx(max(costs))
    assert path[-1].cost == pytest.approx(min(costs))
    assert sum(r.gain for r in path) == pytest.approx(max(costs) - min(costs))


def test_curves_show_where_to_search(surrogate):
    _, _, scored, axes = surrogate
    curve = ra.marginal_curves(scored, axes).orderBy("param", "value").collect()
    on_c = [r for r in curve if r.param == "C"]
    ranges = {(r.range_start, r.range_end) for r in on_c if r.promising}
    assert all(r.promising == (r.value > 11) for r in on_c if not 8 < r.value < 13)
    assert max(b for _, b in ranges) == max(r.value for r in on_c)
    assert all(r.range_start is None for r in curve if not r.promising)
    assert [r.level for r in curve if r.param == "kernel" and r.promising] == ["rbf"]


def test_costs_vary_with_the_parameters_that_matter(surrogate):
    _, _, scored, axes = surrogate
    shares = {r.effect: r.share for r in ra.variance_shares(scored, [a.param for a in axes]).collect()}
    assert shares["C"] > 0.5 > shares["degree"]
