"""Hyperparameter analytics over the run history of one algorithm.

Runs are settled, restricted to one algorithm and to successful scored runs; the cost of
a run is ``1 - accuracy``. Configurations are key-sorted JSON objects, parsed with
Spark's semi-structured ``VARIANT`` functions so that each value keeps its JSON type.
A regression forest fitted on the encoded configurations (the surrogate) is then
queried on sampled configurations for importance, variance shares, marginal curves and
an ablation path.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metafold.functions.columns import number_as_written
from metafold.functions.random import uniform
from metafold.operators.catalog import KEY, settle_runs
from metafold.operators.search import numeric_bounds
from metafold.session import materialize


def algorithm_runs(runs: DataFrame, algorithm: str = "libsvm_svc") -> DataFrame:
    """Settled, non-errored runs of one algorithm that have an accuracy."""
    return (settle_runs(runs).filter((F.col("algorithm") == algorithm)
                                     & (F.col("status") != "errored")
                                     & F.col("accuracy").isNotNull()))


def run_history(runs: DataFrame) -> DataFrame:
    """Cost, duration in seconds, constant status and seed per run."""
    def micros(c):
        return F.unix_micros(F.col(c).cast("timestamp"))
    return runs.select(*KEY, (1 - F.col("accuracy")).alias("cost"),
                       ((micros("end_time") - micros("start_time")) / 1e6).alias("time"),
                       F.lit("SUCCESS").alias("status"), F.lit(42).alias("seed"))


def configuration_values(runs: DataFrame) -> DataFrame:
    """One row per run and parameter: ``(schema, id, param, value, json_type)``.

    ``value`` is the value's text (strings unquoted, booleans in lower case, numbers as
    written); a NULL configuration is the empty object.
    """
    parsed = runs.select(*KEY, "hyperparameters", F.variant_get(
        F.try_parse_json(F.coalesce("hyperparameters", F.lit("{}"))), "$",
        "map<string,variant>").alias("_v"))
    exploded = parsed.select(*KEY, "hyperparameters", F.explode("_v").alias("key", "value"))
    return (exploded.filter(F.col("key").isNotNull())
            .select(*KEY, F.col("key").alias("param"),
                    number_as_written(F.col("hyperparameters"), F.col("key"), F.col("value")).alias("value"),
                    F.schema_of_variant("value").alias("json_type")))


def cost_trajectory(runs: DataFrame) -> DataFrame:
    """Runs by ascending accuracy (ties by key), numbered from 1, with their cost."""
    from metafold.operators.evaluation import global_positions

    ranked = global_positions(runs.select(*KEY, "accuracy"), ["accuracy", "schema", "id"])
    return ranked.select(*KEY, (F.col("_position") + 1).cast("long").alias("wallclock_time"),
                         (1 - F.col("accuracy")).alias("cost"), F.lit(42).alias("cpu_time"),
                         F.lit(1).alias("evaluations"))


def _kinds_and_levels(vals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which parameters are categorical, and the code of each of their values by ascending text."""
    kinds = vals.groupBy("param").agg(
        F.max(F.col("json_type").isin("STRING", "BOOLEAN").cast("int")).alias("_cat"))
    levels = (vals.join(kinds.filter("_cat = 1"), "param").select("param", "value").distinct()
              .withColumn("_code", (F.dense_rank().over(Window.partitionBy("param")
                                                        .orderBy("value")) - 1).cast("double")))
    return kinds, levels


def encode_configurations(runs: DataFrame) -> DataFrame:
    """Numeric codes per run and parameter; a parameter absent from a run is -1.

    A parameter is categorical when any value is a string or boolean; its values are
    coded 0, 1, ... by ascending text. Numbers are kept.
    """
    vals = configuration_values(runs)
    kinds, levels = _kinds_and_levels(vals)
    params = [r["param"] for r in kinds.orderBy("param").collect()]
    coded = (vals.join(kinds, "param").join(levels, ["param", "value"], "left")
             .select(*KEY, "param", F.when(F.col("_cat") == 1, F.col("_code"))
                     .otherwise(F.col("value").cast("double")).alias("code")))
    grid = runs.select(*KEY, F.explode(F.array(*[F.lit(p) for p in params])).alias("param")) \
        if params else runs.select(*KEY, F.lit(None).cast("string").alias("param")).limit(0)
    return (grid.join(coded, [*KEY, "param"], "left")
            .select(*KEY, "param", F.coalesce("code", F.lit(-1.0)).alias("code")))


def configuration_vectors(runs: DataFrame, space_rows: list) -> DataFrame:
    """Each configuration placed in the search space, one row per run and parameter.

    ``space_rows`` are the search-space rows of the algorithm. Numbers map to [0, 1] (on
    logs for log-scaled parameters), choices to their index, absent parameters to NaN;
    values outside the space or unknown choices give NULL.
    """
    vals = configuration_values(runs)
    pivot = vals.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("param", "value")))
                                   .alias("_m"))
    base = runs.select(*KEY).join(pivot, KEY, "left")
    cells = []
    for r in sorted((r for r in space_rows if r["param"] is not None), key=lambda r: r["param"]):
        v = F.col("_m")[r["param"]]
        if r["kind"] in ("float", "int"):
            x = v.cast("double")
            lo, hi = numeric_bounds(r["lower"], r["upper"])
            inside = (x >= lo) & (x <= hi)
            if r["log_scale"] and lo > 0:
                scaled = (F.log(x) - F.lit(math.log(lo))) / (math.log(hi) - math.log(lo))
            else:
                scaled = (x - lo) / F.lit(hi - lo if hi != lo else 1.0)
            val = F.when(inside, scaled)
        else:
            choices = [c.lower() if r["kind"] == "bool" else c for c in (r["choices"] or [])]
            probe = F.lower(v) if r["kind"] == "bool" else v
            idx = F.array_position(F.array(*[F.lit(c) for c in choices]), probe)
            val = F.when(idx > 0, (idx - 1).cast("double"))
        val = F.when(v.isNull(), F.lit(float("nan"))).otherwise(val)
        cells.append(F.struct(F.lit(r["param"]).alias("param"), val.alias("value")))
    return base.select(*KEY, F.explode(F.array(*cells)).alias("_c")).select(*KEY, "_c.*")


# ------------------------------------------------------------------ surrogate models

def wide_encoded(encoded: DataFrame, runs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Encoded configurations as one column per parameter, with the run's cost."""
    params = [r["param"] for r in encoded.select("param").distinct().orderBy("param").collect()]
    wide = (encoded.groupBy(*KEY).pivot("param", params).agg(F.first("code"))
            .join(runs.select(*KEY, (1 - F.col("accuracy")).alias("cost")), KEY))
    return wide, params


def fit_forest(wide: DataFrame, params: list[str], trees: int = 50, seed: int = 42):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    names = {p: f"p{i}" for i, p in enumerate(params)}
    data = wide.select("cost", *[F.col(f"`{p}`").alias(names[p]) for p in params])
    va = VectorAssembler(inputCols=list(names.values()), outputCol="_f")
    rf = RandomForestRegressor(featuresCol="_f", labelCol="cost", numTrees=trees, maxDepth=8,
                               seed=seed, predictionCol="pred")
    return Pipeline(stages=[va, rf]).fit(data), names


def forest_importance(wide: DataFrame, params: list[str]) -> DataFrame:
    """Impurity importance of each parameter in a forest predicting cost, ranked."""
    model, _ = fit_forest(wide, params)
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(p, float(imp[i])) for i, p in enumerate(params)]
    df = wide.sparkSession.createDataFrame(rows, "param string, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "param")).cast("int"))


def subset_search(wide: DataFrame, params: list[str], max_size: int | None = None,
                  trees: int = 10, parallel: int = 8) -> DataFrame:
    """Two-fold negative RMSE of a cost forest restricted to each parameter subset."""
    folds = wide.withColumn("_half", (uniform(42, "half", F.col("schema"), F.col("id")) < 0.5)
                            .cast("int"))
    top = max_size or len(params)
    subsets = [c for r in range(1, top + 1) for c in combinations(params, r)]

    def score(subset):
        errs = []
        for h in (0, 1):
            train = folds.filter(F.col("_half") == h)
            test = folds.filter(F.col("_half") != h)
            model, names = fit_forest(train, list(subset), trees)
            pred = model.transform(test.select("cost", *[F.col(f"`{p}`").alias(names[p])
                                                          for p in subset]))
            errs.append(pred.agg(F.avg((F.col("pred") - F.col("cost")) ** 2)).first()[0])
        mse = sum(e for e in errs if e is not None) / max(len([e for e in errs if e is not None]), 1)
        return ("+".join(subset), len(subset), -(mse ** 0.5))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(score, subsets))
    df = wide.sparkSession.createDataFrame(rows, "subset string, size int, score double")
    return df.withColumn("best", F.col("score") == F.max("score").over(Window.partitionBy()))


@dataclass(frozen=True)
class Axis:
    """Values that a parameter takes in sampled configurations, as the surrogate's codes."""
    param: str
    values: list[float]
    texts: list[str] | None            # of a categorical parameter's values
    parent: str | None = None
    parent_codes: tuple[float, ...] = ()  # values of the parent for which the parameter is active


def _spaced_values(row, steps: int) -> list[float]:
    """``steps`` values between the bounds of a numeric parameter, on logs if it is searched so."""
    lo, hi = numeric_bounds(row["lower"], row["upper"])
    on_logs = row["log_scale"] and lo > 0
    a, b = (math.log(lo), math.log(hi)) if on_logs else (lo, hi)
    spaced = [a + (b - a) * k / max(steps - 1, 1) for k in range(steps)]
    values = [min(max(math.exp(x) if on_logs else x, lo), hi) for x in spaced]
    return sorted({float(round(x)) for x in values} if row["kind"] == "int" else set(values))


def sampling_axes(runs: DataFrame, space_rows: list, steps: int = 25) -> list[Axis]:
    """Axes of an algorithm's search space, parents before the parameters that depend on them.

    Numeric parameters take ``steps`` values between their bounds; categorical ones those of
    their choices that occur in ``runs``, since the surrogate knows no others. A numeric
    parameter that some run gives as text has no numeric code and stays inactive.
    """
    rows = {r["param"]: r for r in space_rows if r["param"] is not None}
    choices = {p: {c.lower() if r["kind"] == "bool" else c for c in r["choices"] or []} for p, r in rows.items()}
    _, levels = _kinds_and_levels(configuration_values(runs))
    known = sorted(set().union(*choices.values())) if choices else []
    codes: dict[str, dict[str, float]] = {}
    for r in levels.filter(F.col("param").isin(list(rows)) & F.col("value").isin(known)).collect():
        if r["value"] in choices[r["param"]]:
            codes.setdefault(r["param"], {})[r["value"]] = r["_code"]
    as_text = {r["param"] for r in levels.select("param").distinct().collect()}
    axes: dict[str, Axis] = {}

    def add(p: str) -> None:
        row = rows[p]
        parent, active = row["parent"], ()
        if parent in rows:
            if parent not in axes:
                add(parent)
            texts = [v.lower() if rows[parent]["kind"] == "bool" else v for v in row["parent_values"] or []]
            active = tuple(codes[parent][v] for v in texts if v in codes[parent]) if parent in codes \
                else tuple(float(v) for v in texts if rows[parent]["kind"] in ("int", "float"))
        if row["kind"] in ("int", "float"):
            axes[p] = Axis(p, [] if p in as_text else _spaced_values(row, steps), None, parent, active)
        else:
            own = sorted(codes.get(p, {}).items(), key=lambda item: item[1])
            axes[p] = Axis(p, [c for _, c in own], [t for t, _ in own], parent, active)

    for p in sorted(rows):
        if p not in axes:
            add(p)
    return list(axes.values())


def sample_configurations(spark: SparkSession, axes: list[Axis], n: int = 50_000, seed: int = 42) -> DataFrame:
    """``n`` configurations that the search space allows: ``sample`` and a column per parameter.

    Each value is drawn by a hash of the seed, the sample number and the parameter. A parameter
    is NULL where its parent's value makes it inactive.
    """
    columns = {}
    for axis in axes:
        at = F.floor(uniform(seed, "grid", F.col("id"), axis.param) * len(axis.values)).cast("int")
        value = F.element_at(F.array(*[F.lit(v) for v in axis.values]), at + 1) if axis.values \
            else F.lit(None).cast("double")
        if axis.parent in columns:
            value = F.when(columns[axis.parent].isin(list(axis.parent_codes)), value)
        columns[axis.param] = value
    return spark.range(n).select(F.col("id").alias("sample"), *[c.alias(p) for p, c in columns.items()])


def surrogate_scores(model, names: dict, samples: DataFrame) -> DataFrame:
    """Add ``pred``, the predicted cost. The surrogate reads -1 for parameters that are absent."""
    params = [p for p in samples.columns if p != "sample"]
    coded = samples.select("*", *[
        (F.coalesce(F.col(f"`{p}`"), F.lit(-1.0)) if p in params else F.lit(-1.0)).alias(a)
        for p, a in names.items()])
    return model.transform(coded).select("sample", *[f"`{p}`" for p in params], "pred")


def variance_shares(scored: DataFrame, params: list[str]) -> DataFrame:
    """Share of predicted-cost variance explained by each parameter and each pair.

    One aggregation over the samples exploded by effect gives the mean prediction per
    value (or value pair); the variance of those means, weighted by frequency, is the
    effect's variance; pairs subtract their two main effects.
    """
    effects = [(p,) for p in params] + list(combinations(params, 2))
    cells = [F.struct(F.lit("+".join(e)).alias("effect"),
                      F.concat_ws("|", *[F.coalesce(F.col(f"`{p}`").cast("string"), F.lit("inactive"))
                                         for p in e]).alias("key"))
             for e in effects]
    per = (scored.select("pred", F.explode(F.array(*cells)).alias("_e"))
           .groupBy("_e.effect", "_e.key").agg(F.avg("pred").alias("m"), F.count(F.lit(1)).alias("n")))
    total = scored.agg(F.avg("pred").alias("mu"), F.var_pop("pred").alias("v")).first()
    var = (per.groupBy("effect")
           .agg((F.sum(F.col("n") * (F.col("m") - total["mu"]) ** 2) / F.sum("n")).alias("var")))
    rows = {r["effect"]: r["var"] for r in var.collect()}
    out = []
    for e in effects:
        name = "+".join(e)
        v = rows.get(name, 0.0)
        if len(e) == 2:
            v = v - rows.get(e[0], 0.0) - rows.get(e[1], 0.0)
        out.append((name, len(e), max(v, 0.0) / total["v"] if total["v"] else 0.0))
    return scored.sparkSession.createDataFrame(out, "effect string, order int, share double")


def marginal_curves(scored: DataFrame, axes: list[Axis], smoothing: float = 0.02) -> DataFrame:
    """Predicted cost along each parameter where it is active, with promising ranges.

    ``mean`` and ``sd`` describe the predictions at a value; for numeric parameters ``mean`` also
    takes in the neighbouring values, a share of ``smoothing`` of the axis on each side. A value
    is promising when its mean lies below the curve's minimum plus the population deviation
    of the curve. Neighbouring promising values form a range from ``range_start`` to
    ``range_end``; a category, named by ``level``, is a range of its own.
    """
    cells, smooth = [], []
    for axis in axes:
        value = F.col(f"`{axis.param}`")
        level = F.lit(None).cast("string")
        if axis.texts:
            level = F.element_at(F.array(*map(F.lit, axis.texts)), F.array_position(
                F.array(*map(F.lit, axis.values)), value).cast("int"))
        cells.append(F.struct(F.lit(axis.param).alias("param"), value.alias("value"), level.alias("level")))
        reach = int(len(axis.values) * smoothing) if axis.texts is None else 0
        smooth.append((axis.param, axis.texts is None, reach))
    points = (scored.select("pred", F.explode(F.array(*cells)).alias("_c")).filter("_c.value is not null")
              .groupBy("_c.param", "_c.value", "_c.level")
              .agg(F.avg("pred").alias("_m"), F.stddev_pop("pred").alias("sd"), F.count(F.lit(1)).alias("_n")))
    kinds = scored.sparkSession.createDataFrame(smooth, "param string, _numeric boolean, _reach int")
    # A curve has as many rows as its axis has values.
    along = Window.partitionBy("param").orderBy("value")
    points = points.join(F.broadcast(kinds), "param").withColumn("_at", F.row_number().over(along))
    mean = F.lit(None)
    for reach in sorted({r for _, _, r in smooth}):
        near = Window.partitionBy("param").orderBy("_at").rowsBetween(-reach, reach)
        mean = F.when(F.col("_reach") == reach, F.sum(F.col("_m") * F.col("_n")).over(near)
                      / F.sum("_n").over(near)).otherwise(mean)
    curve = points.withColumn("mean", mean)
    whole = Window.partitionBy("param")
    curve = (curve.withColumn("threshold", F.min("mean").over(whole) + F.stddev_pop("mean").over(whole))
             .withColumn("promising", F.col("mean") <= F.col("threshold")))
    # Values of one range have the same distance between their places in the curve and among its promising values.
    run = F.when(F.col("_numeric"), F.col("_at") - F.row_number().over(
        Window.partitionBy("param", "promising").orderBy("value"))).otherwise(F.col("_at"))
    ranged = curve.withColumn("_run", run)
    within = Window.partitionBy("param", "promising", "_run")
    return ranged.select("param", "value", "level", "mean", "sd", "threshold", "promising",
                         F.when(F.col("promising"), F.min("value").over(within)).alias("range_start"),
                         F.when(F.col("promising"), F.max("value").over(within)).alias("range_end"))


def ablation(model, names: dict, scored: DataFrame, axes: list[Axis]) -> DataFrame:
    """Greedy path from the worst sampled configuration to the best one.

    Each step switches the parameter whose switch gives the lowest predicted cost. Where a parent
    differs between the two, the parameters that depend on it switch with it, so that every
    configuration on the path is allowed. The last one is the best sample. Only the two end
    points and one row per remaining parameter and step reach the driver.
    """
    spark = scored.sparkSession
    params, parents = [a.param for a in axes], {a.param: a.parent for a in axes}
    whole = F.struct(*[F.col(f"`{p}`") for p in params])
    ends = scored.agg(F.max_by(whole, F.struct("pred", "sample")).alias("worst"),
                      F.min_by(whole, F.struct("pred", "sample")).alias("best"), F.max("pred").alias("cost")).first()
    current, best = dict(zip(params, ends["worst"])), dict(zip(params, ends["best"]))

    def leader(p: str) -> str:
        parent = parents[p]
        return leader(parent) if parent in current and current[parent] != best[parent] else p

    moves: dict[str, list[str]] = {}
    for p in params:
        if current[p] != best[p]:
            moves.setdefault(leader(p), []).append(p)
    cost = ends["cost"]
    rows = [(0, None, float(cost), 0.0)]
    schema = "sample long, " + ", ".join(f"`{p}` double" for p in params)
    while moves:
        options = [(p, current | {q: best[q] for q in moves[p]}) for p in sorted(moves)]
        frame = spark.createDataFrame([(k, *[c[p] for p in params]) for k, (_, c) in enumerate(options)], schema)
        predicted = {r["sample"]: r["pred"] for r in surrogate_scores(model, names, frame).collect()}
        k = min(predicted, key=lambda k: (predicted[k], k))
        p, current = options[k]
        rows.append((len(rows), p, float(predicted[k]), float(cost - predicted[k])))
        cost = predicted[k]
        del moves[p]
    return spark.createDataFrame(rows, "step int, param string, cost double, gain double")


def component_leaderboard(runs: DataFrame, search_space: DataFrame) -> DataFrame:
    """Classifiers over the tables on which at least two were tried: ``algorithm, tables, mean_rank, wins, mean_gap``.

    ``runs`` are settled. Each classifier counts with its best accuracy per table; equal accuracies share
    the mean of their ranks.
    """
    classifiers = search_space.filter("is_classifier").select("algorithm").distinct()
    best = (runs.filter((F.col("status") == "complete") & F.col("accuracy").isNotNull() & ~F.isnan("accuracy"))
            .join(classifiers, "algorithm", "left_semi")
            .groupBy("schema", "input_dataset", "algorithm").agg(F.max("accuracy").alias("accuracy")))
    # One row per classifier, so a table's window is no larger than the search space.
    table = Window.partitionBy("schema", "input_dataset")
    ties = Window.partitionBy("schema", "input_dataset", "accuracy")
    ranked = (best.withColumn("tried", F.count(F.lit(1)).over(table)).filter("tried > 1")
              .withColumn("top", F.max("accuracy").over(table))
              .withColumn("rank", F.rank().over(table.orderBy(F.desc("accuracy")))
                          + (F.count(F.lit(1)).over(ties) - 1) / 2))
    return ranked.groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("tables"), F.avg("rank").alias("mean_rank"),
        F.count_if(F.col("accuracy") == F.col("top")).alias("wins"),
        F.avg(F.col("top") - F.col("accuracy")).alias("mean_gap"))


def _best_accuracies(runs: DataFrame) -> DataFrame:
    """Best accuracy of each component on each table, over complete runs."""
    return (runs.filter((F.col("status") == "complete") & F.col("accuracy").isNotNull() & ~F.isnan("accuracy"))
            .groupBy("schema", "input_dataset", "algorithm").agg(F.max("accuracy").alias("accuracy")))


def preprocessor_benefit(runs: DataFrame, search_space: DataFrame) -> DataFrame:
    """What preprocessors do for classifiers: ``preprocessor, classifier, comparisons, improved, mean_gain``.

    ``runs`` are settled. A classifier's best accuracy on a table is compared with its best one on the
    table that a preprocessor made of it. Repeated runs of a step count once.
    """
    kinds = search_space.select("algorithm", "is_classifier").distinct()
    steps = (runs.filter("status = 'complete' and output_dataset <> input_dataset")
             .join(F.broadcast(kinds.filter("not is_classifier")), "algorithm", "left_semi")
             .select("schema", "input_dataset", "output_dataset", F.col("algorithm").alias("preprocessor")).distinct())
    best = _best_accuracies(runs.join(F.broadcast(kinds.filter("is_classifier")), "algorithm", "left_semi"))
    before = best.select("schema", "input_dataset", F.col("algorithm").alias("classifier"), F.col("accuracy").alias("before"))
    after = best.select("schema", F.col("input_dataset").alias("output_dataset"), F.col("algorithm").alias("classifier"), "accuracy")
    return (steps.join(before, ["schema", "input_dataset"]).join(after, ["schema", "output_dataset", "classifier"])
            .groupBy("preprocessor", "classifier").agg(
                F.count(F.lit(1)).alias("comparisons"), F.count_if(F.col("accuracy") > F.col("before")).alias("improved"),
                F.avg(F.col("accuracy") - F.col("before")).alias("mean_gain")))


def default_sweep(runs: DataFrame, search_space: DataFrame) -> DataFrame:
    """Classifiers in the order in which to try them: ``position, algorithm, mean_best, tables``.

    ``runs`` are settled. Each next classifier is the one that raises the tables' best accuracy so far the
    most, in total; a table without it counts 0, and ties go to the smaller name. Sums are exact
    decimals. ``mean_best`` is the mean of the best accuracies up to a position, ``tables`` the number
    of tables with a run of the classifier. One row per table is kept, with a column per classifier.
    """
    classifiers = search_space.filter("is_classifier").select("algorithm").distinct()
    best = materialize(_best_accuracies(runs.filter("accuracy between 0 and 1"))
                       .join(F.broadcast(classifiers), "algorithm", "left_semi")
                       .withColumn("accuracy", F.col("accuracy").cast("decimal(11,10)")))
    tried = {r["algorithm"]: r["count"] for r in best.groupBy("algorithm").count().collect()}
    names = sorted(tried)
    columns = {name: F.coalesce(F.col(f"`{name}`"), F.lit(0).cast("decimal(11,10)")) for name in names}
    wide = materialize(best.groupBy("schema", "input_dataset").pivot("algorithm", names or [""]).agg(F.max("accuracy")))
    tables, order = wide.count(), []
    while len(order) < len(names):
        worth = wide.agg(*[F.sum(F.greatest(F.lit(0).cast("decimal(11,10)"), *[columns[x] for x in [*(o[1] for o in order), name]]))
                           .alias(name) for name in names if name not in {o[1] for o in order}]).first().asDict()
        name = min(worth, key=lambda x: (-worth[x], x))
        order.append((len(order) + 1, name, float(worth[name] / tables), tried[name]))
    return runs.sparkSession.createDataFrame(order, "position int, algorithm string, mean_best double, tables bigint")


def failure_causes(runs: DataFrame) -> DataFrame:
    """Failed runs by the last line of their error text, with numbers as ``#``.

    ``runs`` are settled. Returns ``algorithm, cause, failures, tables, share`` of the component's ended runs
    and ``lost_hours``.
    """
    lines = F.filter(F.transform(F.split("error_message", "\n"), lambda x: F.btrim(x, F.lit(" \t\r"))), lambda x: x != "")
    cause = F.coalesce(F.regexp_replace(F.try_element_at(lines, F.lit(-1)), "[0-9]+", "#"), F.lit("unknown"))
    seconds = F.unix_micros(F.col("end_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp"))
    ended = runs.filter(F.col("status").isin("complete", "errored")).groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("ended"))
    found = runs.filter("status = 'errored'").groupBy("algorithm", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("schema", "input_dataset").alias("tables"),
        F.coalesce(F.sum(F.when(seconds >= 0, seconds)) / 3.6e9, F.lit(0.0)).alias("lost_hours"))
    return found.join(ended, "algorithm").select(
        "algorithm", "cause", "failures", "tables", (F.col("failures") / F.col("ended")).alias("share"), "lost_hours")
