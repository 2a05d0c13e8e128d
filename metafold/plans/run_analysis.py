"""Run-history jobs for one algorithm (by default the kernel SVM, ``libsvm_svc``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.operators import run_analysis as ra
from metafold.operators.catalog import KEY, settle_runs
from metafold.plans.catalog import SETTLED_RUNS_CTE
from metafold.session import materialize, new_output_path
from metafold.sources.tables import read_table

ALGORITHM = "libsvm_svc"


def _runs(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    return materialize(ra.algorithm_runs(read_table(spark, root, "runs"), algorithm))


def _space_rows(spark: SparkSession, root: str, algorithm: str):
    space = read_table(spark, root, "search_space")
    return space.filter(F.col("algorithm") == algorithm).dropDuplicates(["param"]).collect()


def algorithm_run_history(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    """Cost and duration of each successful run; also written as CSV."""
    hist = ra.run_history(_runs(spark, root, algorithm))
    hist.write.option("header", True).csv(new_output_path(spark, "run_history"))
    return hist


def configuration_table(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    """Parameters of each run in long form; the wide table with ``CONFIG_ID`` goes to CSV."""
    runs = _runs(spark, root, algorithm)
    vals = ra.configuration_values(runs).select(*KEY, "param", "value")
    params = [r["param"] for r in vals.select("param").distinct().orderBy("param").collect()]
    wide = (vals.groupBy(*KEY).pivot("param", params).agg(F.first("value"))
            .withColumn("CONFIG_ID", F.concat_ws(":", "schema", F.col("id").cast("string"))))
    runs.select(*KEY).join(wide, KEY, "left").write.option("header", True).csv(
        new_output_path(spark, "configurations"))
    return vals


def cost_trajectory(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    traj = ra.cost_trajectory(_runs(spark, root, algorithm))
    traj.write.option("header", True).csv(new_output_path(spark, "trajectory"))
    return traj


def encode_configurations(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    return ra.encode_configurations(_runs(spark, root, algorithm))


def configuration_vectors(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    return ra.configuration_vectors(_runs(spark, root, algorithm),
                                    _space_rows(spark, root, algorithm))


def _wide(runs: DataFrame):
    wide, params = ra.wide_encoded(materialize(ra.encode_configurations(runs)), runs)
    return materialize(wide), params


def forest_parameter_importance(spark: SparkSession, root: str,
                                algorithm: str = ALGORITHM) -> DataFrame:
    wide, params = _wide(_runs(spark, root, algorithm))
    return ra.forest_importance(wide, params)


def parameter_subset_search(spark: SparkSession, root: str, algorithm: str = ALGORITHM,
                            max_size: int | None = None) -> DataFrame:
    wide, params = _wide(_runs(spark, root, algorithm))
    return ra.subset_search(wide, params, max_size)


def _surrogate(spark: SparkSession, root: str, algorithm: str, steps: int):
    """A forest of costs, the axes of the search space, and sampled configurations with their costs."""
    runs = _runs(spark, root, algorithm)
    wide, params = _wide(runs)
    model, names = ra.fit_forest(wide, params)
    axes = ra.sampling_axes(runs, _space_rows(spark, root, algorithm), steps)
    scored = materialize(ra.surrogate_scores(model, names, ra.sample_configurations(spark, axes)))
    return model, names, scored, axes, wide, params


def functional_anova(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    """Share of the predicted cost's variance due to each parameter and each pair."""
    _, _, scored, axes, *_ = _surrogate(spark, root, algorithm, 25)
    return ra.variance_shares(scored, [a.param for a in axes])


def marginal_cost_curves(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    """Smoothed predicted cost along each parameter, with the ranges worth searching."""
    _, _, scored, axes, *_ = _surrogate(spark, root, algorithm, 1000)
    return ra.marginal_curves(scored, axes)


def ablation_path(spark: SparkSession, root: str, algorithm: str = ALGORITHM) -> DataFrame:
    """Steps from the worst sampled configuration to the best, most useful first."""
    model, names, scored, axes, *_ = _surrogate(spark, root, algorithm, 40)
    return ra.ablation(model, names, scored, axes)


def hyperparameter_importance_report(spark: SparkSession, root: str,
                                     algorithm: str = ALGORITHM) -> DataFrame:
    """Importance, subset scores, variance shares, curves and ablation in one long table."""
    model, names, scored, axes, wide, params = _surrogate(spark, root, algorithm, 25)
    parts = [
        ra.forest_importance(wide, params).select(
            F.lit("importance").alias("section"), F.col("param").alias("name"),
            F.col("importance").alias("value"), F.col("rank").cast("string").alias("detail")),
        ra.subset_search(wide, params).select(
            F.lit("subset").alias("section"), F.col("subset").alias("name"),
            F.col("score").alias("value"), F.col("best").cast("string").alias("detail")),
        ra.variance_shares(scored, [a.param for a in axes]).select(
            F.lit("variance_share").alias("section"), F.col("effect").alias("name"),
            F.col("share").alias("value"), F.col("order").cast("string").alias("detail")),
        ra.marginal_curves(scored, axes).select(
            F.lit("marginal").alias("section"), F.col("param").alias("name"),
            F.col("mean").alias("value"),
            F.concat_ws(" ", F.coalesce("level", F.col("value").cast("string")),
                        F.when(F.col("promising"), F.lit("promising")))
            .alias("detail")),
        ra.ablation(model, names, scored, axes).select(
            F.lit("ablation").alias("section"), F.coalesce("param", F.lit("start")).alias("name"),
            F.col("cost").alias("value"), F.col("step").cast("string").alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the run history of the kernel SVM.

def _svc_runs() -> str:
    from metafold.plans.catalog import SETTLED_RUNS_CTE

    return (f"WITH {SETTLED_RUNS_CTE}, svc AS (SELECT * FROM settled WHERE algorithm = "
            "'libsvm_svc' AND status <> 'errored' AND accuracy IS NOT NULL)")


SVC_RUN_HISTORY_SQL = f"""{_svc_runs()}
SELECT schema, id, 1 - accuracy AS cost,
  (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS time,
  'SUCCESS' AS status, 42 AS seed FROM svc"""

SVC_COST_TRAJECTORY_SQL = f"""{_svc_runs()}
SELECT schema, id, row_number() OVER (ORDER BY accuracy, schema, id) AS wallclock_time,
  1 - accuracy AS cost, 42 AS cpu_time, 1 AS evaluations FROM svc"""


def component_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Rank the classifiers over all catalog tables."""
    return ra.component_leaderboard(settle_runs(read_table(spark, root, "runs")), read_table(spark, root, "search_space"))


def run_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why runs fail, per component."""
    return ra.failure_causes(settle_runs(read_table(spark, root, "runs")))


def preprocessor_benefit(spark: SparkSession, root: str) -> DataFrame:
    """Which preprocessors help which classifiers."""
    return ra.preprocessor_benefit(settle_runs(read_table(spark, root, "runs")), read_table(spark, root, "search_space"))


def plan_default_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The order in which to try the classifiers on a new table."""
    return ra.default_sweep(settle_runs(read_table(spark, root, "runs")), read_table(spark, root, "search_space"))


# Reference SQL (DuckDB) for the reports above, over the view ``settled``.
CLASSIFIER_RANKS_SQL = f"""WITH {SETTLED_RUNS_CTE},
best AS (SELECT schema, input_dataset, algorithm, max(accuracy) AS accuracy FROM settled
  WHERE status = 'complete' AND accuracy IS NOT NULL AND NOT isnan(accuracy)
    AND algorithm IN (SELECT algorithm FROM search_space WHERE is_classifier) GROUP BY ALL),
pairs AS (SELECT a.*, count(*) AS others, count(*) FILTER (WHERE b.accuracy > a.accuracy) AS above,
    count(*) FILTER (WHERE b.accuracy = a.accuracy) AS level, max(greatest(a.accuracy, b.accuracy)) AS top
  FROM best a JOIN best b ON a.schema = b.schema AND a.input_dataset = b.input_dataset AND a.algorithm <> b.algorithm
  GROUP BY ALL)
SELECT algorithm, count(*) AS tables, avg(1 + above + level / 2) AS mean_rank,
  count(*) FILTER (WHERE above = 0) AS wins, avg(top - accuracy) AS mean_gap FROM pairs GROUP BY algorithm"""

FAILURE_CAUSES_SQL = f"""WITH {SETTLED_RUNS_CTE},
ended AS (SELECT algorithm, count(*) AS n FROM settled WHERE status IN ('complete', 'errored') GROUP BY algorithm),
failed AS (SELECT *, coalesce(regexp_replace(list_filter(list_transform(string_split(error_message, chr(10)),
    lambda x: trim(x, ' ' || chr(9) || chr(13))), lambda x: x <> '')[-1], '[0-9]+', '#', 'g'), 'unknown') AS cause
  FROM settled WHERE status = 'errored')
SELECT algorithm, cause, count(*) AS failures, count(DISTINCT (schema, input_dataset)) AS tables,
  count(*) / any_value(n) AS share,
  coalesce(sum(epoch_us(end_time) - epoch_us(start_time)) FILTER (WHERE end_time >= start_time), 0) / 3.6e9 AS lost_hours
FROM failed JOIN ended USING (algorithm) GROUP BY algorithm, cause"""


PREPROCESSOR_GAINS_SQL = f"""WITH {SETTLED_RUNS_CTE},
done AS (SELECT * FROM settled WHERE status = 'complete'),
best AS (SELECT schema, input_dataset AS t, algorithm, max(accuracy) AS accuracy FROM done
  WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)
    AND algorithm IN (SELECT algorithm FROM search_space WHERE is_classifier) GROUP BY ALL),
steps AS (SELECT DISTINCT schema, input_dataset AS a, output_dataset AS b, algorithm FROM done
  WHERE output_dataset <> input_dataset AND algorithm IN (SELECT algorithm FROM search_space WHERE NOT is_classifier))
SELECT s.algorithm AS preprocessor, x.algorithm AS classifier, count(*) AS comparisons,
  count(*) FILTER (WHERE y.accuracy > x.accuracy) AS improved, avg(y.accuracy - x.accuracy) AS mean_gain
FROM steps s JOIN best x ON x.schema = s.schema AND x.t = s.a
JOIN best y ON y.schema = s.schema AND y.t = s.b AND y.algorithm = x.algorithm GROUP BY ALL"""
