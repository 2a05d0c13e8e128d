"""Catalog and lineage jobs over a folder of catalog tables.

Each job takes a session and the folder holding ``datasets.parquet`` and
``runs.parquet`` and returns a DataFrame. Jobs that update the catalog write their
result to a new location below the shared folder and return what they wrote, which also
cuts the lineage of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.operators import catalog as cat
from metafold.operators import lineage as lin
from metafold.schema import EXPORT_FEATURES, META_FEATURES, SIMILARITY_FEATURES
from metafold.session import materialize, new_output_path
from metafold.sources.tables import read_table, write_by_experiment, write_export


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "datasets"), read_table(spark, root, "runs")


def settle_runs(spark: SparkSession, root: str) -> DataFrame:
    """Fold the run log into one current row per run and store it."""
    settled = cat.settle_runs(read_table(spark, root, "runs"))
    path = new_output_path(spark, "settled_runs")
    write_by_experiment(settled, path)
    return spark.read.schema(settled.schema).parquet(path).select(*read_table(spark, root, "runs").columns)


def clean_catalog_tables(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    datasets, runs = _tables(spark, root)
    d, r = lin.clean_catalog(datasets, runs, strict=strict)
    d_path = new_output_path(spark, "clean_datasets")
    r_path = new_output_path(spark, "clean_runs")
    write_by_experiment(d, d_path)
    write_by_experiment(r, r_path)
    return spark.read.schema(r.schema).parquet(r_path).select(*lin.CLEANED_RUN_COLUMNS)


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Drop stale runs, mark no-op runs, merge duplicate tables; return cleaned runs."""
    return clean_catalog_tables(spark, root, strict=False)


def clean_catalog_strict(spark: SparkSession, root: str) -> DataFrame:
    """Keep only runs inside their input's lifetime, then the same repairs."""
    return clean_catalog_tables(spark, root, strict=True)


def drop_stale_runs(spark: SparkSession, root: str) -> DataFrame:
    datasets, runs = _tables(spark, root)
    return (lin.drop_stale_runs(cat.settle_runs(runs), datasets)
            .select("schema", "id", "input_dataset", "start_time", "end_time"))


def keep_contained_runs(spark: SparkSession, root: str) -> DataFrame:
    datasets, runs = _tables(spark, root)
    return (lin.keep_contained_runs(cat.settle_runs(runs), datasets)
            .select("schema", "id", "input_dataset", "start_time", "end_time"))


def invalidate_noop_runs(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "runs")
    return (lin.invalidate_noop_runs(cat.settle_runs(runs))
            .select("schema", "id", "status", "accuracy", "f1_score", "precision", "recall",
                    "neg_log_loss", "roc_auc_score"))


def duplicate_datasets(spark: SparkSession, root: str) -> DataFrame:
    return lin.duplicate_datasets(read_table(spark, root, "datasets"))


def merge_duplicate_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicate tables; the remaining catalog is stored, the runs returned."""
    datasets, runs = _tables(spark, root)
    d, r = lin.merge_duplicates(datasets, cat.settle_runs(runs))
    write_by_experiment(d, new_output_path(spark, "merged_datasets"))
    return r.select("schema", "id", "input_dataset", "output_dataset", "status")


def unique_runs(spark: SparkSession, root: str) -> DataFrame:
    return lin.unique_runs(read_table(spark, root, "runs"))


def full_length_paths(spark: SparkSession, root: str, max_depth: int | None = None) -> DataFrame:
    datasets, runs = _tables(spark, root)
    return lin.path_run_ids(lin.full_length_paths(datasets, runs, max_depth))


def path_performance(spark: SparkSession, root: str) -> DataFrame:
    datasets, runs = _tables(spark, root)
    return lin.path_performance(datasets, runs)


def trace_table_origins(spark: SparkSession, root: str) -> DataFrame:
    """The shortest chain of runs from a root table to each catalog table."""
    return lin.table_origins(*_tables(spark, root))


def chain_performance(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Performance per table, algorithm and step distance on the cleaned catalog.

    The cleaned tables are checkpointed once: every path level and the depth lookup
    read them, and a lost executor then recomputes from them, not from the raw log.
    """
    # Settling takes a maximum over whole rows, which hides unused columns from the
    # optimizer; the export needs none of the long text columns, so drop them first.
    d, r = lin.clean_catalog(datasets, runs.select(*lin.CLEANED_RUN_COLUMNS))
    d, r = materialize(d), materialize(r)
    return lin.path_performance(d, r, settled=True)


def export_chain_performance(spark: SparkSession, root: str) -> DataFrame:
    """Clean, build full-length paths and export performance per experiment."""
    datasets, runs = _tables(spark, root)
    path = new_output_path(spark, "chain_performance")
    perf = chain_performance(datasets, runs)
    write_export(perf, path)
    perf = spark.read.schema(perf.schema).parquet(path)
    return perf.select("schema", *[c for c in perf.columns if c != "schema"])


def export_dataset_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Export complete tables' profiles per experiment in bounded files."""
    profiles = cat.export_profiles(read_table(spark, root, "datasets"))
    path = new_output_path(spark, "dataset_profiles")
    write_export(profiles, path)
    out = spark.read.schema(profiles.schema).parquet(path)
    return out.select(*profiles.columns)


def descendant_chains(spark: SparkSession, root: str, start: tuple[str, int] | None = None,
                      max_steps: int = 4) -> DataFrame:
    """Pipelines that start at one table; by default the first root table of the catalog."""
    datasets, runs = _tables(spark, root)
    if start is None:
        first = (datasets.filter(F.col("depth") == 0).orderBy("schema", "id")
                 .select("schema", "id").first())
        start = (first["schema"], first["id"])
    starts = spark.createDataFrame([start], "schema string, start bigint")
    return (lin.descendant_paths(runs, starts, max_steps)
            .select("path", "depth", "last_run", "accuracy"))


def top_chains(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    datasets, runs = _tables(spark, root)
    roots = (cat.distinct_datasets(datasets).filter(F.col("depth") == 0)
             .select("schema", F.col("id").alias("start")))
    paths = lin.descendant_paths(runs, roots, 4)
    return (lin.top_paths(paths, k)
            .select("schema", F.col("start").alias("root"), "rank", "path", "accuracy"))


def update_dataset_progress(spark: SparkSession, root: str, max_depth: int = 4) -> DataFrame:
    """Recount runs and move statuses; the updated catalog is stored."""
    datasets, runs = _tables(spark, root)
    progress = cat.dataset_progress(datasets, runs, max_depth)
    path = new_output_path(spark, "progress_datasets")
    updated = cat.apply_progress(datasets, progress)
    write_by_experiment(updated, path)
    return (spark.read.schema(updated.schema).parquet(path)
            .select("schema", "id", "processed", "status", "start_time", "end_time"))


def open_datasets_report(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return cat.open_datasets(read_table(spark, root, "datasets"), k)


def catalog_lookup(spark: SparkSession, root: str) -> DataFrame:
    datasets, runs = _tables(spark, root)
    return cat.lookup(datasets, runs)


def clamp_infinite_profiles(spark: SparkSession, root: str) -> DataFrame:
    return cat.clamped_feature_values(read_table(spark, root, "datasets"))


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """List catalog violations; runs with problems are stored apart."""
    datasets, runs = _tables(spark, root)
    problems = cat.validate(datasets, runs)
    path = new_output_path(spark, "catalog_problems")
    problems.write.parquet(path)
    problems = spark.read.schema(problems.schema).parquet(path)
    _, bad = cat.quarantine_runs(runs, problems)
    bad.write.parquet(new_output_path(spark, "quarantined_runs"))
    return problems



# ------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) stating what
# several of the jobs above return; the tests compare the jobs with it.

_RUN_COLUMNS = ("schema, id, input_dataset, output_dataset, algorithm, status, start_time, "
                "end_time, error_message, hyperparameters, accuracy, f1_score, precision, "
                "recall, neg_log_loss, roc_auc_score, host")

# One row per run key: an outcome row wins over a running snapshot; among equal
# candidates the largest row (NULL lowest) is kept.
SETTLED_RUNS_CTE = f"""settled AS (
  SELECT {_RUN_COLUMNS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY schema, id
      ORDER BY (status IN ('complete', 'errored')) DESC,
        input_dataset DESC NULLS LAST, output_dataset DESC NULLS LAST,
        algorithm DESC NULLS LAST, status DESC NULLS LAST, start_time DESC NULLS LAST,
        end_time DESC NULLS LAST, error_message DESC NULLS LAST,
        hyperparameters DESC NULLS LAST, accuracy DESC NULLS LAST,
        f1_score DESC NULLS LAST, precision DESC NULLS LAST, recall DESC NULLS LAST,
        neg_log_loss DESC NULLS LAST, roc_auc_score DESC NULLS LAST,
        host DESC NULLS LAST) AS rn
    FROM runs) WHERE rn = 1)"""

SETTLED_RUNS_SQL = f"WITH {SETTLED_RUNS_CTE} SELECT * FROM settled"

RUNS_NOT_PROVABLY_STALE_SQL = f"""WITH {SETTLED_RUNS_CTE},
d AS (SELECT DISTINCT schema, id, start_time, end_time FROM datasets)
SELECT r.schema, r.id, r.input_dataset, r.start_time, r.end_time FROM settled r
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.schema = r.schema AND d.id = r.input_dataset
  AND (r.start_time < d.start_time OR r.end_time > d.end_time))"""

RUNS_PROVABLY_CONTAINED_SQL = f"""WITH {SETTLED_RUNS_CTE},
d AS (SELECT DISTINCT schema, id, start_time, end_time FROM datasets)
SELECT r.schema, r.id, r.input_dataset, r.start_time, r.end_time FROM settled r
WHERE EXISTS (SELECT 1 FROM d WHERE d.schema = r.schema AND d.id = r.input_dataset
  AND d.start_time <= r.start_time AND r.end_time <= d.end_time)"""

NOOP_RUNS_INVALIDATED_SQL = f"""WITH {SETTLED_RUNS_CTE}
SELECT schema, id,
  CASE WHEN noop THEN 'errored' ELSE status END AS status,
  CASE WHEN noop THEN 0.0 ELSE accuracy END AS accuracy,
  CASE WHEN noop THEN 0.0 ELSE f1_score END AS f1_score,
  CASE WHEN noop THEN 0.0 ELSE precision END AS precision,
  CASE WHEN noop THEN 0.0 ELSE recall END AS recall,
  CASE WHEN noop THEN 100.0 ELSE neg_log_loss END AS neg_log_loss,
  CASE WHEN noop THEN 0.0 ELSE roc_auc_score END AS roc_auc_score
FROM (SELECT *, coalesce(output_dataset = input_dataset AND status <> 'errored', false) AS noop
      FROM settled)"""

UNIQUE_RUN_GROUPS_SQL = f"""WITH {SETTLED_RUNS_CTE}
SELECT schema, algorithm, status, hyperparameters, input_dataset, output_dataset,
  min(id) AS id, count(*) AS runs, avg(accuracy) AS accuracy, avg(f1_score) AS f1_score,
  avg(precision) AS precision, avg(recall) AS recall, avg(neg_log_loss) AS neg_log_loss,
  avg(roc_auc_score) AS roc_auc_score
FROM settled
GROUP BY schema, algorithm, status, hyperparameters, input_dataset, output_dataset"""

OPEN_DATASETS_SQL = """WITH d AS (SELECT DISTINCT schema, id, status, depth FROM datasets
                           WHERE status IN ('running', 'pending')),
r AS (SELECT schema, max(CASE WHEN status = 'running' THEN 1 ELSE 0 END) AS has_running
      FROM d GROUP BY schema),
w AS (SELECT d.* FROM d JOIN r USING (schema)
      WHERE (has_running = 1 AND status = 'running') OR (has_running = 0 AND status = 'pending'))
SELECT schema, position, id, status, depth FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY schema ORDER BY depth, id) AS INTEGER)
    AS position FROM w) WHERE position <= 100"""

_META = ", ".join(META_FEATURES)

CLAMPED_FEATURE_VALUES_SQL = f"""WITH d AS (SELECT DISTINCT schema, id, {_META} FROM datasets),
long AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (value FOR feature IN ({_META})))
SELECT schema, id, feature,
  CASE WHEN value = 'inf'::DOUBLE THEN 9223372036854775807.0
       WHEN value = '-inf'::DOUBLE THEN -9223372036854775807.0 ELSE value END AS value
FROM long"""

_EXPORT_SELECT = ", ".join(
    f"CASE WHEN nr_attr = 0 OR nr_attr IS NULL THEN NULL ELSE {c} / nr_attr END AS {c}"
    if c in ("nr_num", "nr_cat") else (f"{c} / 100.0 AS {c}" if c in ("pct_inst_mv", "pct_attr_mv")
                                       else c)
    for c in EXPORT_FEATURES)

EXPORTED_PROFILES_SQL = f"""SELECT schema, id, depth, {_EXPORT_SELECT}
FROM (SELECT DISTINCT * FROM datasets WHERE status = 'complete')"""

_DUP = ", ".join(SIMILARITY_FEATURES)

DUPLICATE_DATASETS_SQL = f"""WITH c AS (SELECT DISTINCT schema, id, {_DUP} FROM datasets
  WHERE status <> 'skipped' AND nr_inst IS NOT NULL AND nr_inst <> 0),
g AS (SELECT schema, id, min(id) OVER (PARTITION BY schema, {_DUP}) AS canonical_id,
             count(*) OVER (PARTITION BY schema, {_DUP}) AS n FROM c)
SELECT schema, id, canonical_id FROM g WHERE n > 1"""
