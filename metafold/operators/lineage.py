"""The lineage graph: cleaning, duplicate merging, pipeline paths and their performance.

Tables are vertices and runs are edges from ``input_dataset`` to ``output_dataset``.
Everything is keyed by ``(schema, id)`` so that experiments never mix; joins are
equi-joins on those keys, which Spark partitions by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.operators.catalog import KEY, distinct_datasets, settle_runs
from metafold.schema import (FAILED_RUN_METRICS, PERFORMANCE_METRICS, RUN_METRICS,
                             SIMILARITY_FEATURES)
from metafold.session import materialize


def _table_times(datasets: DataFrame) -> DataFrame:
    return distinct_datasets(datasets.select("schema", "id", "start_time", "end_time")) \
        .select("schema", F.col("id").alias("input_dataset"),
                F.col("start_time").alias("_t_start"), F.col("end_time").alias("_t_end"))


def drop_stale_runs(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Remove runs provably outside their input table's lifetime.

    A run goes when its input table exists and it started before the table or ended
    after it. A comparison with a NULL side is not proof, so such runs and orphans stay.
    """
    t = _table_times(datasets)
    outside = ((F.col("start_time") < F.col("_t_start")) | (F.col("end_time") > F.col("_t_end")))
    return runs.join(t, (runs["schema"] == t["schema"])
                     & (runs["input_dataset"] == t["input_dataset"]) & outside, "left_anti")


def keep_contained_runs(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Keep only runs provably inside their input table's lifetime, bounds included."""
    t = _table_times(datasets)
    inside = ((F.col("_t_start") <= F.col("start_time")) & (F.col("end_time") <= F.col("_t_end")))
    return runs.join(t, (runs["schema"] == t["schema"])
                     & (runs["input_dataset"] == t["input_dataset"]) & inside, "left_semi")


def invalidate_noop_runs(runs: DataFrame) -> DataFrame:
    """Runs whose output is their own input did nothing: record them as failures."""
    noop = ((F.col("output_dataset") == F.col("input_dataset"))
            & (F.col("status") != "errored"))
    cols = []
    for c in runs.columns:
        if c == "status":
            cols.append(F.when(noop, F.lit("errored")).otherwise(F.col(c)).alias(c))
        elif c in FAILED_RUN_METRICS:
            cols.append(F.when(noop, F.lit(FAILED_RUN_METRICS[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return runs.select(*cols)


def duplicate_datasets(datasets: DataFrame) -> DataFrame:
    """Tables that duplicate another by profile, with the lowest id of their group.

    Candidates are tables not skipped with a known, non-zero row count. Within an
    experiment, candidates equal on every meta-feature but the two type counts form a
    group; grouping treats NULL as equal to NULL and NaN as equal to NaN. Each
    candidate's profile is reduced to one SHA-256 key over the exact text of its values
    (doubles print in a form that reads back to the same value; -0.0 counts as 0.0), so
    the group ids come from one aggregation on ``(schema, key)``, combined map-side, and
    a two-column equi-join brings them back.
    """
    # Rows repeated under one key are copies, so the narrow key can be taken first and
    # the copies dropped afterwards, without aggregating the wide rows.
    cand = distinct_datasets(datasets.select(
        *KEY, "status", "nr_inst", profile_key(SIMILARITY_FEATURES).alias("_k"))).filter(
        (F.col("status") != "skipped") & F.col("nr_inst").isNotNull() & (F.col("nr_inst") != 0)
    ).select(*KEY, "_k")
    groups = (cand.groupBy("schema", "_k")
              .agg(F.min("id").alias("canonical_id"), F.count(F.lit(1)).alias("_size"))
              .filter(F.col("_size") > 1))
    return cand.join(groups, ["schema", "_k"]).select("schema", "id", "canonical_id")


def profile_key(columns: list[str]) -> F.Column:
    """SHA-256 of the values of ``columns``, equal exactly when every value is equal."""
    def text(c):
        x = F.col(c).cast("double")
        x = F.when(x == 0, F.lit(0.0)).otherwise(x)
        return F.coalesce(x.cast("string"), F.lit("null"))
    return F.sha2(F.concat_ws("|", *[text(c) for c in columns]), 256)


def merge_duplicates(datasets: DataFrame, runs: DataFrame,
                     duplicates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Point run inputs and outputs at canonical tables and drop the other tables.

    Returns ``(datasets, runs)``. A run that becomes a self-loop keeps its status.
    """
    dup = duplicate_datasets(datasets) if duplicates is None else duplicates
    moved = dup.filter(F.col("id") != F.col("canonical_id"))
    m_in = moved.select("schema", F.col("id").alias("input_dataset"),
                        F.col("canonical_id").alias("_in_canon"))
    m_out = moved.select("schema", F.col("id").alias("output_dataset"),
                         F.col("canonical_id").alias("_out_canon"))
    cols = runs.columns
    merged = (runs.join(m_in, ["schema", "input_dataset"], "left")
              .join(m_out, ["schema", "output_dataset"], "left")
              .withColumn("input_dataset", F.coalesce("_in_canon", "input_dataset"))
              .withColumn("output_dataset", F.coalesce("_out_canon", "output_dataset"))
              .select(*cols))
    kept = distinct_datasets(datasets).join(moved.select(*KEY), KEY, "left_anti")
    return kept, merged


def clean_catalog(datasets: DataFrame, runs: DataFrame, strict: bool = False,
                  exclude: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair the run graph; returns ``(datasets, runs)``.

    In order: settle the run log; optionally drop excluded runs (``exclude`` holds
    ``schema, id``); drop runs provably outside their input table's lifetime (or, when
    ``strict``, keep only runs provably inside it); mark no-op runs errored; merge
    duplicate tables into their lowest id. Self-loops made by the merge stay until the
    next pass, as the no-op step has already run.
    """
    r = settle_runs(runs)
    if exclude is not None:
        r = r.join(exclude.select(*KEY), KEY, "left_anti")
    r = keep_contained_runs(r, datasets) if strict else drop_stale_runs(r, datasets)
    r = invalidate_noop_runs(r)
    return merge_duplicates(datasets, r)


CLEANED_RUN_COLUMNS = ["schema", "id", "input_dataset", "output_dataset", "algorithm",
                       "status", "start_time", "end_time", *RUN_METRICS]


def unique_runs(runs: DataFrame) -> DataFrame:
    """Group runs that repeat the same work: lowest id, count and mean metrics."""
    keys = ["schema", "algorithm", "status", "hyperparameters", "input_dataset",
            "output_dataset"]
    return (settle_runs(runs).groupBy(*keys)
            .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("runs"),
                 *[F.avg(m).alias(m) for m in RUN_METRICS])
            .select(*keys, "id", "runs", *RUN_METRICS))


def _step() -> list:
    return [F.col("id"), F.col("input_dataset"), F.col("output_dataset"), F.col("algorithm"),
            *[F.col(m) for m in RUN_METRICS]]


def _path_depths(datasets: DataFrame, max_depth: int | None) -> DataFrame:
    d = distinct_datasets(datasets.select("schema", "id", "depth"))
    if max_depth is not None:
        return d.select("schema").distinct().withColumn("_D", F.lit(int(max_depth)))
    return d.groupBy("schema").agg((F.max("depth") + 1).cast("int").alias("_D"))


def full_length_paths(datasets: DataFrame, runs: DataFrame, max_depth: int | None = None,
                      settled: bool = False) -> DataFrame:
    """Every chain of exactly D complete runs from a root table, per experiment.

    D is the experiment's largest table depth plus one unless ``max_depth`` is given. The
    first run's input is a depth-0 table; each next run's input is the previous run's
    output. Shorter chains vanish. Runs may repeat when the graph has a cycle.

    Returns ``schema`` and ``steps``: an array of structs with the run id, input,
    output, algorithm and metrics of each position. Paths grow one join per level; the
    number of levels is the largest D, a handful.
    """
    r = (runs if settled else settle_runs(runs)).filter(F.col("status") == "complete")
    step = F.struct(*_step())
    edges = r.select("schema", F.col("input_dataset").alias("_from"),
                     F.col("output_dataset").alias("_to"), step.alias("_s"))
    depths = _path_depths(datasets, max_depth)
    max_d = depths.agg(F.max("_D")).first()[0]
    if not max_d:
        return r.sparkSession.createDataFrame(
            [], "schema string, steps array<struct<id:bigint,input_dataset:bigint,"
            "output_dataset:bigint,algorithm:string,accuracy:double,f1_score:double,"
            "precision:double,recall:double,neg_log_loss:double,roc_auc_score:double>>")
    roots = distinct_datasets(datasets.select("schema", "id", "depth")) \
        .filter(F.col("depth") == 0).select("schema", F.col("id").alias("_from"))
    paths = (edges.join(roots, ["schema", "_from"], "left_semi").join(depths, "schema")
             .select("schema", "_D", F.array("_s").alias("steps"), F.col("_to").alias("_last")))
    done = [paths.filter(F.size("steps") == F.col("_D"))]
    frontier = paths.filter(F.size("steps") < F.col("_D"))
    for _ in range(1, int(max_d)):
        frontier = (frontier.join(edges, (frontier["schema"] == edges["schema"])
                                  & (frontier["_last"] == edges["_from"]))
                    .select(frontier["schema"], "_D",
                            F.concat("steps", F.array("_s")).alias("steps"),
                            F.col("_to").alias("_last")))
        # Each level is written out once: the finished paths and the next level both
        # read it, and the number of paths can grow quickly with depth.
        frontier = materialize(frontier)
        done.append(frontier.filter(F.size("steps") == F.col("_D")))
        frontier = frontier.filter(F.size("steps") < F.col("_D"))
    out = done[0]
    for p in done[1:]:
        out = out.unionByName(p)
    return out.select("schema", "steps")


def path_run_ids(paths: DataFrame) -> DataFrame:
    """The run ids of each path, in order."""
    return paths.select("schema", F.transform("steps", lambda s: s["id"]).alias("runs"))


def _steps_on_full_paths(datasets: DataFrame, runs: DataFrame, max_depth: int | None) -> DataFrame:
    """Complete runs with each position that they take on a full-length path.

    A table knows as bits how many runs can lead to it from a root table, and how many can follow on
    it. Both are passed along the edges, so the work grows with the edges and not with the paths.
    """
    runs = runs.filter(F.col("status") == "complete")
    depths = _path_depths(datasets, max_depth)
    levels = int(depths.agg(F.max("_D")).first()[0] or 0)
    if levels > 62:
        raise ValueError("paths may have 62 runs at most")
    edges = materialize(runs.select("schema", F.col("input_dataset").alias("_from"),
                                    F.col("output_dataset").alias("_to")).distinct())
    roots = (distinct_datasets(datasets.select("schema", "id", "depth")).filter(F.col("depth") == 0)
             .select("schema", "id", F.lit(1).cast("long").alias("_bits")))
    before, after = roots, edges.select("schema", F.col("_from").alias("id"), F.lit(2).cast("long").alias("_bits")).distinct()
    open_ended = after
    for _ in range(1, levels):
        led = before.withColumnRenamed("id", "_from").join(edges, ["schema", "_from"])
        before = (led.select("schema", F.col("_to").alias("id"), F.shiftleft("_bits", 1).alias("_bits")).union(roots)
                  .groupBy("schema", "id").agg(F.bit_or("_bits").alias("_bits")))
        followed = after.withColumnRenamed("id", "_to").join(edges, ["schema", "_to"])
        after = (followed.select("schema", F.col("_from").alias("id"), F.shiftleft("_bits", 1).alias("_bits"))
                 .union(open_ended).groupBy("schema", "id").agg(F.bit_or("_bits").alias("_bits")))
    before = before.select("schema", F.col("id").alias("input_dataset"), F.col("_bits").alias("_before"))
    after = after.select("schema", F.col("id").alias("output_dataset"), F.col("_bits").alias("_after"))
    # Any run can be the last of a path, even one without an output.
    can_follow = F.coalesce("_after", F.lit(0)).bitwiseOR(F.lit(1))
    positions = F.filter(F.sequence(F.lit(0), F.col("_D") - 1), lambda p: (F.getbit("_before", p) == 1)
                         & (F.getbit(can_follow, F.col("_D") - 1 - p) == 1))
    return (runs.join(depths.filter("_D > 0"), "schema").join(before, ["schema", "input_dataset"])
            .join(after, ["schema", "output_dataset"], "left")
            .select("schema", F.explode(positions).alias("position"), "input_dataset", "output_dataset", "algorithm",
                    *RUN_METRICS))


def path_performance(datasets: DataFrame, runs: DataFrame, max_depth: int | None = None,
                     settled: bool = False) -> DataFrame:
    """Mean and variance of the metrics credited to each table, algorithm and distance.

    Paths are those of :func:`full_length_paths`, but none is listed. For every position p of a path and
    every scored run q at or after it, q's metrics are credited to ``(schema, input of p, algorithm of p,
    q - p + 1)``. Within a key and position only distinct metric tuples count, so the same run
    reached by many paths counts once. A key appears once per position. Variance is the sample
    variance, 0 when undefined.
    """
    steps = materialize(_steps_on_full_paths(datasets, runs if settled else settle_runs(runs), max_depth))
    longest = steps.agg(F.max("position")).first()[0] or 0
    key = ["schema", "ds", "algo", "position"]
    reached = steps.select("schema", F.col("input_dataset").alias("ds"), F.col("algorithm").alias("algo"), "position",
                           F.lit(1).alias("depth"), F.col("output_dataset").alias("_at"), *RUN_METRICS)
    credited = reached
    for depth in range(2, longest + 2):
        # Where the runs so far have led; how they got there no longer matters.
        here = reached.select(*key, "_at").distinct().withColumn("_next", F.col("position") + depth - 1)
        following = steps.select("schema", F.col("position").alias("_next"), F.col("input_dataset").alias("_at"),
                                 "output_dataset", *RUN_METRICS)
        reached = materialize(here.join(following, ["schema", "_next", "_at"]).select(
            *key, F.lit(depth).alias("depth"), F.col("output_dataset").alias("_at"), *RUN_METRICS).distinct())
        credited = credited.unionByName(reached)
    aggs = []
    for m in RUN_METRICS:
        name = PERFORMANCE_METRICS[m]
        aggs += [F.avg(m).alias(name),
                 F.coalesce(F.var_samp(m), F.lit(0.0)).alias(f"{name}_var")]
    return (credited.filter(F.col("accuracy").isNotNull()).drop("_at").distinct()
            .groupBy("schema", "ds", "algo", "depth", "position").agg(*aggs).drop("position"))


def table_origins(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """How each catalog table was made: ``schema, id, root, steps, path, components``.

    That is the shortest chain of complete runs from a table of depth 0; among equally short ones the
    smallest run id at the first difference decides. ``path`` has the run ids and ``components`` the
    algorithms, joined by ``->``. Tables that no chain reaches have NULLs. Each table is visited once,
    at its distance from the roots, so cycles end.
    """
    tables = distinct_datasets(datasets.select("schema", "id", "depth"))
    edges = materialize(settle_runs(runs.select("schema", "id", "status", "input_dataset", "output_dataset", "algorithm"))
                        .filter("status = 'complete' and output_dataset is not null")
                        .select("schema", F.col("input_dataset").alias("_from"), F.col("output_dataset").alias("_to"),
                                F.col("id").alias("_run"), "algorithm"))
    newest = materialize(tables.filter("depth = 0").select(
        "schema", "id", F.col("id").alias("root"), F.array().cast("array<bigint>").alias("_runs"),
        F.array().cast("array<string>").alias("_names")))
    reached = newest
    while not newest.isEmpty():
        chains = (newest.withColumnRenamed("id", "_from").join(edges, ["schema", "_from"])
                  .join(reached.select("schema", F.col("id").alias("_to")), ["schema", "_to"], "left_anti")
                  .select("schema", F.col("_to").alias("id"), F.struct(
                      F.concat("_runs", F.array("_run")).alias("_runs"),
                      F.concat("_names", F.array("algorithm")).alias("_names"), "root").alias("_best")))
        newest = materialize(chains.groupBy("schema", "id").agg(F.min("_best").alias("_best"))
                             .select("schema", "id", "_best.root", "_best._runs", "_best._names"))
        reached = materialize(reached.unionByName(newest))
    return tables.join(reached, KEY, "left").select(
        *KEY, "root", F.when(F.col("root").isNotNull(), F.size("_runs")).alias("steps"),
        F.when(F.col("root").isNotNull(), F.array_join(F.col("_runs").cast("array<string>"), "->")).alias("path"),
        F.when(F.col("root").isNotNull(), F.array_join("_names", "->", "")).alias("components"))


def descendant_paths(runs: DataFrame, starts: DataFrame, max_steps: int = 4,
                     settled: bool = False) -> DataFrame:
    """All pipelines that start at the given tables.

    ``starts`` holds ``(schema, start)``. A path begins with a complete run whose input
    is a start table and adds runs of any status whose input is the previous run's
    output, never using a run twice, up to ``max_steps`` runs. Every prefix is a path.
    Returns ``schema, start, path`` (ids joined by ``->``), ``depth`` (runs - 1),
    ``last_run`` and the last run's ``accuracy``.
    """
    r = runs if settled else settle_runs(runs)
    edges = r.select("schema", F.col("input_dataset").alias("_from"),
                     F.col("output_dataset").alias("_to"), F.col("id").alias("_id"),
                     F.col("accuracy").alias("_acc"), "status")
    first = (edges.filter(F.col("status") == "complete")
             .join(starts.select("schema", F.col("start").alias("_from")), ["schema", "_from"])
             .select("schema", F.col("_from").alias("start"), F.array("_id").alias("ids"),
                     F.col("_to").alias("_last"), F.col("_acc").alias("accuracy")))
    levels = [first]
    frontier = first
    for _ in range(1, max_steps):
        e = edges.drop("status")
        frontier = (frontier.filter(F.col("_last").isNotNull())
                    .join(e, (frontier["schema"] == e["schema"]) & (frontier["_last"] == e["_from"]))
                    .filter(~F.array_contains("ids", F.col("_id")))
                    .select(frontier["schema"], "start",
                            F.concat("ids", F.array("_id")).alias("ids"),
                            F.col("_to").alias("_last"), F.col("_acc").alias("accuracy")))
        levels.append(frontier)
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select("schema", "start",
                      F.array_join(F.transform("ids", lambda x: x.cast("string")), "->")
                      .alias("path"),
                      (F.size("ids") - 1).cast("int").alias("depth"),
                      F.element_at("ids", -1).alias("last_run"), "accuracy")


def top_paths(paths: DataFrame, k: int = 5, group: tuple = ("schema", "start")) -> DataFrame:
    """Best ``k`` paths per group by last-run accuracy (NULLs last, ties by path).

    ``row_number() <= k`` is planned with a group limit before the shuffle, so a start
    table with very many descendants is cut to ``k`` rows per partition first.
    """
    w = Window.partitionBy(*group).orderBy(F.col("accuracy").desc_nulls_last(), "path")
    return (paths.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))
