"""Profiling jobs over one labelled table (``labelled_rows`` with label ``Class``).

The same operators profile many uploaded tables at once (see ``plans.uploads``); here
the table is put in long form under a single key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.columns import (CATEGORICAL, NUMERIC, as_number, feature_kinds,
                                        is_missing, to_cells)
from metafold.functions.quantiles import (bin_shares, cube_root_bins, distinct_cuts, group_quantiles,
                                          with_bins)
from metafold.operators import profiling as prof
from metafold.sources.tables import read_dataset

LABEL = "Class"
TABLE = "labelled_rows"


def labelled_path(root: str) -> str:
    return f"{root.rstrip('/')}/{TABLE}.parquet"


def load_labelled(spark: SparkSession, root: str, label: str = LABEL) -> DataFrame:
    return read_dataset(spark, labelled_path(root), label)


def labelled_profile(spark: SparkSession, root: str, seed: int = 42) -> prof.Profile:
    df = load_labelled(spark, root)
    return prof.Profile(to_cells(df, LABEL, key=TABLE), seed=seed)


def read_labelled_table(spark: SparkSession, root: str, path: str | None = None,
                        label: str = LABEL) -> DataFrame:
    """Schema of a labelled table: role of each column and its count of present values."""
    df = read_dataset(spark, path or labelled_path(root), label)
    kinds = feature_kinds(df, label)
    roles = {label: "label", **kinds}
    present = df.agg(*[F.sum((~is_missing(df, c)).cast("long")).alias(c) for c in roles])
    rows = [F.struct(F.lit(c).alias("attr"), F.lit(r).alias("role"),
                     F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias("non_null"))
            for c, r in roles.items()]
    return present.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def missing_value_stats(spark: SparkSession, root: str) -> DataFrame:
    df = load_labelled(spark, root)
    return prof.missing_stats(to_cells(df, LABEL, key=TABLE)).drop("ds")


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    df = load_labelled(spark, root)
    rows = df.select(F.lit(TABLE).alias("ds"), "row_id", F.col(LABEL).alias("label"))
    return prof.class_distribution(rows).drop("ds")


def cleaned_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    p = labelled_profile(spark, root)
    return p.summary.select("attr", "kind", "missing_share", "kept", "reason")


def impute_gaussian(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fill numeric gaps with seeded draws from a normal fitted to each column."""
    df = load_labelled(spark, root)
    kinds = feature_kinds(df, LABEL)
    cells = to_cells(df.select("row_id", LABEL, *[c for c, k in kinds.items() if k == NUMERIC]),
                     LABEL, key=TABLE)
    summary = prof.attribute_summary(cells).withColumn(
        "kept", F.col("n_missing") < F.col("n"))
    filled = prof.impute(cells, summary, seed)
    return _back_to_wide(df, filled, [c for c, k in kinds.items() if k == NUMERIC], "x")


def impute_empirical(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fill categorical gaps with seeded draws from each column's level shares."""
    df = load_labelled(spark, root)
    kinds = feature_kinds(df, LABEL)
    cats = [c for c, k in kinds.items() if k == CATEGORICAL]
    cells = to_cells(df.select("row_id", LABEL, *cats), LABEL, key=TABLE)
    summary = prof.attribute_summary(cells).withColumn(
        "kept", F.col("n_missing") < F.col("n"))
    filled = prof.impute(cells, summary, seed)
    return _back_to_wide(df, filled, cats, "s")


def _back_to_wide(df: DataFrame, filled: DataFrame, cols: list[str], value: str) -> DataFrame:
    wide = filled.groupBy("row_id").agg(
        *[F.max(F.when(F.col("attr") == c, F.col(value))).alias(f"_f_{c}") for c in cols])
    j = df.select("row_id", *cols).join(wide, "row_id", "left")
    out = []
    for c in cols:
        dtype = df.schema[c].dataType
        filled_col = F.col(f"_f_{c}")
        if dtype.typeName() in ("integer", "long", "short", "byte"):
            filled_col = F.round(filled_col)
        out.append(filled_col.cast(dtype).alias(c))
    return j.select("row_id", *out)


def discretize_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Equal-frequency bin of every numeric cell (integer part of n^(1/3) bins)."""
    df = load_labelled(spark, root)
    kinds = feature_kinds(df, LABEL)
    nums = [c for c, k in kinds.items() if k == NUMERIC]
    bins = cube_root_bins(df.count())
    long = df.select("row_id", *[as_number(c).alias(c) for c in nums]).unpivot(
        "row_id", nums, "attr", "x")
    cuts = group_quantiles(long, ["attr"], "x", bin_shares(F.lit(bins)))
    cuts = cuts.select("attr", distinct_cuts("quantiles").alias("cuts"))
    return with_bins(long.join(F.broadcast(cuts), "attr", "left"), "x", "cuts", "bin").select("row_id", "attr", "bin")


def dummy_encode(spark: SparkSession, root: str) -> DataFrame:
    """A 0/1 indicator per row, categorical feature and level; no level is dropped."""
    df = load_labelled(spark, root)
    kinds = feature_kinds(df, LABEL)
    cats = [c for c, k in kinds.items() if k == CATEGORICAL]
    long = df.select("row_id", *[F.col(c).cast("string").alias(c) for c in cats]).unpivot(
        "row_id", cats, "attr", "s")
    levels = long.filter(F.col("s").isNotNull()).select("attr", F.col("s").alias("level")) \
        .distinct()
    return (long.join(levels, "attr")
            .select("row_id", "attr", "level",
                    F.coalesce((F.col("s") == F.col("level")).cast("int"), F.lit(0))
                    .alias("value")))


def outlier_attribute_count(spark: SparkSession, root: str) -> DataFrame:
    return labelled_profile(spark, root).outliers().drop("ds")


def moment_summaries(spark: SparkSession, root: str) -> DataFrame:
    return labelled_profile(spark, root).moments().drop("ds")


def pairwise_summaries(spark: SparkSession, root: str) -> DataFrame:
    return labelled_profile(spark, root).pairwise().drop("ds")


def sparsity_summary(spark: SparkSession, root: str) -> DataFrame:
    return labelled_profile(spark, root).sparsity().drop("ds")


def information_summaries(spark: SparkSession, root: str) -> DataFrame:
    return labelled_profile(spark, root).information().drop("ds")


def tree_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape of a decision tree fitted to the cleaned numeric view of the table."""
    p = labelled_profile(spark, root)
    return p.tree().drop("ds")


def profile_labelled_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """All 50 meta-features of the labelled table, with the profiling outcome."""
    p = labelled_profile(spark, root, seed)
    return p.features()


# ------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the labelled table's raw statistics; the tests compare the
# jobs above with it.

# Feature columns of the labelled table as stored: numeric, then categorical.
LABELLED_NUMERIC = ["amount", "tenure_months", "score_a", "score_b", "debt_ratio",
                    "rare_reading", "batch_flag"]
LABELLED_CATEGORICAL = ["region", "channel", "is_member"]


def _missing_cell(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in LABELLED_NUMERIC else f"({c} IS NULL)"


_ALL = LABELLED_NUMERIC + LABELLED_CATEGORICAL
_M = len(_ALL)

LABELLED_MISSING_VALUES_SQL = f"""WITH t AS (SELECT
  {' + '.join(f'CAST({_missing_cell(c)} AS INTEGER)' for c in _ALL)} AS row_missing,
  {', '.join(f'CAST({_missing_cell(c)} AS INTEGER) AS m_{c}' for c in _ALL)}
  FROM labelled_rows)
SELECT CAST(sum(row_missing) AS DOUBLE) AS nr_missing_values,
  100.0 * sum(row_missing) / (count(*) * {_M}) AS pct_missing_values,
  CAST(count(*) FILTER (WHERE row_missing > 0) AS DOUBLE) AS nr_inst_mv,
  100.0 * count(*) FILTER (WHERE row_missing > 0) / count(*) AS pct_inst_mv,
  CAST(({' + '.join(f'(max(m_{c}) > 0)::INTEGER' for c in _ALL)}) AS DOUBLE) AS nr_attr_mv,
  100.0 * ({' + '.join(f'(max(m_{c}) > 0)::INTEGER' for c in _ALL)}) / {_M} AS pct_attr_mv
FROM t"""

LABELLED_CLASS_SHARES_SQL = """WITH c AS (SELECT Class, count(*) AS n FROM labelled_rows
  WHERE Class IS NOT NULL GROUP BY Class),
s AS (SELECT n * 1.0 / sum(n) OVER () AS p FROM c)
SELECT CAST(count(*) AS DOUBLE) AS nr_class, avg(p) AS class_prob_mean,
  stddev_pop(p) AS class_prob_std FROM s"""

LABELLED_LEVEL_INDICATORS_SQL = f"""WITH wide AS (
  SELECT row_id, {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in LABELLED_CATEGORICAL)}
  FROM labelled_rows),
long AS (SELECT * FROM wide
  UNPIVOT INCLUDE NULLS (s FOR attr IN ({', '.join(LABELLED_CATEGORICAL)}))),
levels AS (SELECT DISTINCT attr, s AS level FROM long WHERE s IS NOT NULL)
SELECT row_id, attr, level, CAST(coalesce(s = level, false) AS INTEGER) AS value
FROM long JOIN levels USING (attr)"""
