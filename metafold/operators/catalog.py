"""Catalog bookkeeping: settling the run log, progress, reports, lookups and checks.

The catalog is two tables keyed by ``(schema, id)``: ``datasets`` (labelled tables, the
vertices of the lineage graph) and ``runs`` (a component applied to a table, the edges).
Every operator takes and returns DataFrames; none collects catalog rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.schema import (DATASET_STATUSES, EXPORT_FEATURES, INFINITY_CLAMP,
                             META_FEATURES, RUN_STATUSES)

KEY = ["schema", "id"]


def settle_runs(runs: DataFrame) -> DataFrame:
    """One current row per run key.

    The log may hold a ``running`` snapshot and later the outcome of the same run, and
    exact repeats. A complete or errored row wins over a running one; among equal
    candidates the choice is deterministic (largest row by value). The aggregation is a
    plain ``max`` over a struct, so it combines map-side before the shuffle and a
    repeated key never gathers its rows in one place.
    """
    rest = [c for c in runs.columns if c not in KEY]
    priority = F.col("status").isin("complete", "errored").cast("int")
    best = F.max(F.struct(priority.alias("_final"), *[F.col(c) for c in rest]))
    return (runs.groupBy(*KEY).agg(best.alias("_row"))
            .select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def distinct_datasets(datasets: DataFrame) -> DataFrame:
    """Catalog rows repeated under one key are copies; keep one."""
    return datasets.dropDuplicates(KEY)


def dataset_progress(datasets: DataFrame, runs: DataFrame, max_depth: int = 4) -> DataFrame:
    """Recount runs per table and move statuses along pending, running, complete.

    ``processed`` counts settled runs whose input is the table, failures included. A
    table is finished at ``depth >= max_depth`` or when a non-NULL budget is used up.
    Newly complete tables without an end time take their latest run end; tables that
    start running without a start time take their earliest run start.
    """
    settled = settle_runs(runs.select(*KEY, "input_dataset", "status", "start_time",
                                      "end_time"))
    counts = (settled.groupBy("schema", F.col("input_dataset").alias("id"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min("start_time").alias("_first"),
                   F.max("end_time").alias("_last")))
    d = distinct_datasets(datasets).join(counts, KEY, "left")
    processed = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    finished = (F.col("depth") >= max_depth) | (
        F.col("budget").isNotNull() & (processed >= F.col("budget")))
    skipped = F.col("status") == "skipped"
    new_status = (F.when(skipped, F.col("status"))
                  .when(finished, F.lit("complete"))
                  .when(processed > 0, F.lit("running"))
                  .otherwise(F.col("status")))
    to_complete = (new_status == "complete") & (F.col("status") != "complete")
    to_running = (new_status == "running") & (F.col("status") != "running")
    return d.select(
        *KEY,
        F.when(skipped, F.col("processed")).otherwise(processed).alias("processed"),
        new_status.alias("status"),
        F.when(to_running & F.col("start_time").isNull(), F.col("_first"))
        .otherwise(F.col("start_time")).alias("start_time"),
        F.when(to_complete & F.col("end_time").isNull(), F.col("_last"))
        .otherwise(F.col("end_time")).alias("end_time"),
    )


def apply_progress(datasets: DataFrame, progress: DataFrame) -> DataFrame:
    """Full catalog rows with the progress columns replaced."""
    cols = ["processed", "status", "start_time", "end_time"]
    base = distinct_datasets(datasets)
    upd = progress.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = base.join(upd, KEY, "left")
    return joined.select(*[F.col(f"_new_{c}").cast(base.schema[c].dataType).alias(c)
                           if c in cols else F.col(c) for c in base.columns])


def open_datasets(datasets: DataFrame, k: int = 100) -> DataFrame:
    """Per experiment, the unfinished tables a worker would take next.

    Running tables if the experiment has any, else pending ones; shallowest first, then
    by id; the first ``k``. ``row_number() <= k`` lets Spark cut each group to ``k`` rows
    before the shuffle, so a large experiment is not sorted whole.
    """
    d = distinct_datasets(datasets.select(*KEY, "status", "depth")).filter(
        F.col("status").isin("running", "pending"))
    has_running = d.groupBy("schema").agg(
        F.max((F.col("status") == "running").cast("int")).alias("_has_running"))
    wanted = (d.join(has_running, "schema")
              .filter(F.when(F.col("_has_running") == 1, F.col("status") == "running")
                      .otherwise(F.col("status") == "pending")))
    w = Window.partitionBy("schema").orderBy("depth", "id")
    return (wanted.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("schema", F.col("position").cast("int"), "id", "status", "depth"))


def lookup(datasets: DataFrame, runs: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Tables by key with their meta-feature vector and the summary of their scored runs.

    ``keys`` holds ``(schema, id)``; by default every depth-0 table.
    """
    d = distinct_datasets(datasets)
    if keys is None:
        keys = d.filter(F.col("depth") == 0).select(*KEY)
    picked = d.join(keys.select(*KEY).distinct(), KEY, "left_semi")
    scored = (settle_runs(runs.select(*KEY, "input_dataset", "status", "accuracy"))
              .filter(F.col("accuracy").isNotNull())
              .groupBy("schema", F.col("input_dataset").alias("id"))
              .agg(F.count(F.lit(1)).alias("scored_runs"),
                   F.max("accuracy").alias("best_accuracy")))
    return (picked.join(scored, KEY, "left")
            .select(*KEY, "status", "depth",
                    F.array(*[F.col(c) for c in META_FEATURES]).alias("features"),
                    F.coalesce(F.col("scored_runs"), F.lit(0)).cast("long")
                    .alias("scored_runs"),
                    "best_accuracy"))


def clamp_infinite(datasets: DataFrame) -> DataFrame:
    """Replace +-infinity in the meta-features by +-(2^63 - 1), keeping NULL and NaN."""
    def clamp(c):
        col = F.col(c)
        return (F.when(col == float("inf"), F.lit(INFINITY_CLAMP))
                .when(col == float("-inf"), F.lit(-INFINITY_CLAMP)).otherwise(col))
    return datasets.select(*[clamp(c).alias(c) if c in META_FEATURES else F.col(c)
                             for c in datasets.columns])


def clamped_feature_values(datasets: DataFrame) -> DataFrame:
    """Long form ``(schema, id, feature, value)`` of the clamped meta-features."""
    clamped = clamp_infinite(datasets.select(*KEY, *META_FEATURES))
    return clamped.unpivot(KEY, META_FEATURES, "feature", "value")


def export_profiles(datasets: DataFrame, status: tuple[str, ...] = ("complete",)) -> DataFrame:
    """Profiles of complete tables (or those of another ``status``) for modelling: shares in place of some counts.

    ``nr_num`` and ``nr_cat`` become shares of ``nr_attr``; ``pct_inst_mv`` and
    ``pct_attr_mv`` become fractions; ``pct_missing_values`` stays a percentage.
    """
    d = distinct_datasets(datasets.filter(F.col("status").isin(*status)))
    attr = F.col("nr_attr")
    def share(c):
        return F.when((attr == 0) | attr.isNull(), F.lit(None).cast("double")).otherwise(
            F.col(c) / attr)
    cols = []
    for c in EXPORT_FEATURES:
        if c in ("nr_num", "nr_cat"):
            cols.append(share(c).alias(c))
        elif c in ("pct_inst_mv", "pct_attr_mv"):
            cols.append((F.col(c) / 100.0).alias(c))
        else:
            cols.append(F.col(c))
    return d.select(*KEY, "depth", *cols)


def validate(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Every integrity problem of the catalog, one row per (table, schema, id, problem)."""
    d = datasets.distinct()
    r = runs.distinct()
    dkeys = d.select(*KEY).distinct()

    def end_before_start(df):
        return df.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                         & (F.col("end_time") < F.col("start_time")))

    problems = []
    problems.append(r.join(dkeys.withColumnRenamed("id", "input_dataset"),
                           ["schema", "input_dataset"], "left_anti")
                    .select(*KEY, F.lit("orphan_input").alias("problem")))
    problems.append(r.filter(F.col("output_dataset").isNotNull())
                    .join(dkeys.withColumnRenamed("id", "output_dataset"),
                          ["schema", "output_dataset"], "left_anti")
                    .select(*KEY, F.lit("orphan_output").alias("problem")))
    problems.append(r.filter(~F.col("status").isin(RUN_STATUSES) | F.col("status").isNull())
                    .select(*KEY, F.lit("bad_status").alias("problem")))
    problems.append(end_before_start(r).select(*KEY, F.lit("end_before_start")
                                               .alias("problem")))
    conflicts = (r.groupBy(*KEY)
                 .agg(F.sum((F.col("status") == "running").cast("int")).alias("_running"),
                      F.sum((F.col("status") != "running").cast("int")).alias("_other"))
                 .filter((F.col("_running") > 1) | (F.col("_other") > 1)))
    problems.append(conflicts.select(*KEY, F.lit("conflicting_rows").alias("problem")))
    run_problems = [p.withColumn("table", F.lit("runs")) for p in problems]

    dp = [
        d.filter(~F.col("status").isin(DATASET_STATUSES) | F.col("status").isNull())
        .select(*KEY, F.lit("bad_status").alias("problem")),
        end_before_start(d).select(*KEY, F.lit("end_before_start").alias("problem")),
        d.groupBy(*KEY).count().filter(F.col("count") > 1)
        .select(*KEY, F.lit("duplicate_key").alias("problem")),
    ]
    dataset_problems = [p.withColumn("table", F.lit("datasets")) for p in dp]
    out = run_problems[0]
    for p in run_problems[1:] + dataset_problems:
        out = out.unionByName(p)
    return out.select("table", *KEY, "problem").distinct()


def quarantine_runs(runs: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into those without problems and those with at least one."""
    bad = problems.filter(F.col("table") == "runs").select(*KEY).distinct()
    return runs.join(bad, KEY, "left_anti"), runs.join(bad, KEY, "left_semi")
