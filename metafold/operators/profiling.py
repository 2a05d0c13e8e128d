"""Profiling labelled tables into meta-features, many tables in one job.

Tables are handled in long form: one row per cell ``(ds, row_id, attr, kind, x, s,
label)``, where ``ds`` names the table, ``x`` holds numeric values and ``s`` categorical
text. Every statistic is an aggregation grouped by ``ds`` and ``attr`` (or ``ds`` and
``row_id``), so the plan does not grow with the number of columns or tables, and many
tables share each shuffle.

Order matters: missing-value and class statistics see the raw table; cleaning drops
columns that are mostly missing or constant; the remaining gaps are filled at random;
everything else sees the cleaned table. The numeric view adds a 0/1 column per level of
each categorical feature; the categorical view bins each numeric feature.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.functions.columns import CATEGORICAL, NUMERIC
from metafold.functions.quantiles import bin_shares, distinct_cuts, group_quantiles, with_bins
from metafold.functions.random import standard_normal, uniform
from metafold.operators.trees import tree_features
from metafold.session import few_rows_everywhere, materialize

MAX_MISSING_SHARE = 0.9
CONSTANT_TOLERANCE = 1e-7
MAX_FEATURES = 10_000

# Column pairs are multiplied in tiles of so many columns, and so many rows of a table in one task.
TILE, TILE_ROWS = 128, 100_000


def _missing(c="x", s="s"):
    return F.col(c).isNull() & F.col(s).isNull()


def table_rows(cells: DataFrame) -> DataFrame:
    """One row per table row: ``(ds, row_id, label)``."""
    return cells.groupBy("ds", "row_id").agg(F.max("label").alias("label"))


def row_counts(cells: DataFrame) -> DataFrame:
    """Rows per table: ``(ds, n)``."""
    return cells.select("ds", "row_id").distinct().groupBy("ds").agg(
        F.count(F.lit(1)).alias("n"))


def missing_stats(cells: DataFrame) -> DataFrame:
    """Missing cells, rows with any and columns with any, with percentages, per table.

    Percentages run from 0 to 100 over ``n * m`` cells, ``n`` rows and ``m`` columns.
    """
    miss = _missing().cast("int")
    per_attr = cells.groupBy("ds", "attr").agg(F.sum(miss).alias("_miss"))
    per_row = cells.groupBy("ds", "row_id").agg(F.max(miss).alias("_any"))
    a = per_attr.groupBy("ds").agg(F.count(F.lit(1)).alias("_m"),
                                   F.sum("_miss").alias("_cells"),
                                   F.sum((F.col("_miss") > 0).cast("int")).alias("_attrs"))
    r = per_row.groupBy("ds").agg(F.count(F.lit(1)).alias("_n"), F.sum("_any").alias("_rows"))
    j = a.join(r, "ds")
    return j.select(
        "ds",
        F.col("_cells").cast("double").alias("nr_missing_values"),
        (100.0 * F.col("_cells") / (F.col("_n") * F.col("_m"))).alias("pct_missing_values"),
        F.col("_rows").cast("double").alias("nr_inst_mv"),
        (100.0 * F.col("_rows") / F.col("_n")).alias("pct_inst_mv"),
        F.col("_attrs").cast("double").alias("nr_attr_mv"),
        (100.0 * F.col("_attrs") / F.col("_m")).alias("pct_attr_mv"),
    )


def class_distribution(rows: DataFrame) -> DataFrame:
    """Number of classes, mean and population deviation of class shares, per table.

    Rows with a NULL label are left out; labels compare exactly.
    """
    counts = rows.filter(F.col("label").isNotNull()).groupBy("ds", "label").count()
    total = counts.groupBy("ds").agg(F.sum("count").alias("_t"))
    shares = counts.join(total, "ds").withColumn("_p", F.col("count") / F.col("_t"))
    return shares.groupBy("ds").agg(
        F.count(F.lit(1)).cast("double").alias("nr_class"),
        F.avg("_p").alias("class_prob_mean"),
        F.stddev_pop("_p").alias("class_prob_std"))


def attribute_summary(cells: DataFrame, max_missing: float = MAX_MISSING_SHARE,
                      tol: float = CONSTANT_TOLERANCE) -> DataFrame:
    """Per table and feature: missing share, moments of observed values and fate.

    A feature is dropped as ``mostly_missing`` when its missing share is strictly above
    ``max_missing``; then as ``constant`` when a numeric feature has no finite value or
    all finite values lie within ``tol`` of its first finite value (by row id), or a
    categorical one has at most one distinct value.
    """
    x = F.col("x")
    finite = x.isNotNull() & (F.abs(x) != float("inf"))
    agg = cells.groupBy("ds", "attr", "kind").agg(
        F.count(F.lit(1)).alias("_cells"),
        F.sum(_missing().cast("int")).alias("n_missing"),
        F.min_by(x, F.when(finite, F.col("row_id"))).alias("_first"),
        F.min(F.when(finite, x)).alias("_min"),
        F.max(F.when(finite, x)).alias("_max"),
        F.min("s").alias("_smin"),
        F.max("s").alias("_smax"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("sd"),
        F.count(F.col("s")).alias("_s_obs"),
    )
    n = row_counts(cells)
    j = agg.join(n, "ds")
    share = F.col("n_missing") / F.col("n")
    numeric_constant = (F.col("_first").isNull()
                        | ((F.col("_max") - F.col("_first") <= tol)
                           & (F.col("_first") - F.col("_min") <= tol)))
    cat_constant = F.col("_smin").isNull() | (F.col("_smin") == F.col("_smax"))
    constant = F.when(F.col("kind") == NUMERIC, numeric_constant).otherwise(cat_constant)
    reason = (F.when(share > max_missing, F.lit("mostly_missing"))
              .when(constant, F.lit("constant")))
    return j.select("ds", "attr", "kind", "n", "n_missing", share.alias("missing_share"),
                    "mean", "sd", reason.alias("reason"),
                    reason.isNull().alias("kept"))


def impute(cells: DataFrame, summary: DataFrame, seed: int = 42) -> DataFrame:
    """Fill the gaps of the kept features at random; drop the other features.

    Numeric gaps get draws from Normal(mean, sample deviation) of the observed values.
    Categorical gaps get a level drawn with its observed share: levels are laid out as
    intervals of [0, 1) and the draw is matched to its interval by an equi-join on a
    bucket of the unit interval (four buckets per level), which keeps the join exact
    without pairing every gap with every level.
    """
    kept = few_rows_everywhere(materialize(summary.filter("kept").select("ds", "attr", "mean", "sd")))
    c = cells.join(kept, ["ds", "attr"], "left_semi")
    num = (c.filter(F.col("kind") == NUMERIC).join(kept, ["ds", "attr"])
           .withColumn("x", F.coalesce(
               F.col("x"),
               F.col("mean") + F.coalesce(F.col("sd"), F.lit(0.0))
               * standard_normal(seed, F.col("ds"), F.col("row_id"), F.col("attr"))))
           .drop("mean", "sd"))
    cat = c.filter(F.col("kind") == CATEGORICAL)
    levels = (cat.filter(F.col("s").isNotNull()).groupBy("ds", "attr", "s").count())
    w = Window.partitionBy("ds", "attr").orderBy("s")
    wall = Window.partitionBy("ds", "attr")
    levels = materialize(levels.withColumn("_cum", F.sum("count").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_tot", F.sum("count").over(wall))
        .withColumn("_nlev", F.count(F.lit(1)).over(wall))
        .withColumn("_lo", (F.col("_cum") - F.col("count")) / F.col("_tot"))
        .withColumn("_hi", F.col("_cum") / F.col("_tot"))
        .withColumn("_B", F.col("_nlev") * 4))
    buckets = levels.select(
        "ds", "attr", F.col("s").alias("_level"), "_lo", "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") * F.col("_B")).cast("int"),
                             F.least(F.ceil(F.col("_hi") * F.col("_B")).cast("int") - 1,
                                     F.col("_B").cast("int") - 1))).alias("_b"))
    buckets = few_rows_everywhere(buckets)
    sizes = few_rows_everywhere(levels.select("ds", "attr", "_B").distinct())
    gaps = (cat.filter(F.col("s").isNull()).join(sizes, ["ds", "attr"])
            .withColumn("_u", uniform(seed, F.col("ds"), F.col("row_id"), F.col("attr")))
            .withColumn("_b", F.floor(F.col("_u") * F.col("_B")).cast("int")))
    filled = (gaps.join(buckets, ["ds", "attr", "_b"])
              .filter((F.col("_lo") <= F.col("_u")) & (F.col("_u") < F.col("_hi")))
              .withColumn("s", F.col("_level"))
              .select(*cells.columns))
    observed = cat.filter(F.col("s").isNotNull())
    return num.select(*cells.columns).unionByName(observed).unionByName(filled)


def shape_counts(summary: DataFrame) -> DataFrame:
    """Rows and features left after cleaning, by kind: ``nr_inst, nr_attr, nr_num, nr_cat``."""
    return summary.groupBy("ds").agg(
        F.first("n").cast("double").alias("nr_inst"),
        F.sum(F.col("kept").cast("int")).cast("double").alias("nr_attr"),
        F.sum((F.col("kept") & (F.col("kind") == NUMERIC)).cast("int")).cast("double")
        .alias("nr_num"),
        F.sum((F.col("kept") & (F.col("kind") == CATEGORICAL)).cast("int")).cast("double")
        .alias("nr_cat"))


def outlier_attributes(cells: DataFrame, summary: DataFrame) -> DataFrame:
    """Kept numeric features with a value beyond 1.5 IQR outside the quartiles."""
    kept = summary.filter(F.col("kept") & (F.col("kind") == NUMERIC)).select("ds", "attr")
    quartiles = group_quantiles(cells.join(kept, ["ds", "attr"], "left_semi"), ["ds", "attr"], "x",
                                F.array(*[F.lit(q) for q in (0.0, 0.25, 0.75, 1.0)]))
    per = quartiles.select("ds", *[F.col("quantiles")[k].alias(c) for k, c in enumerate(("_lo", "_q1", "_q3", "_hi"))])
    q1, q3 = F.col("_q1"), F.col("_q3")
    iqr = q3 - q1
    out = (F.col("_lo") < q1 - 1.5 * iqr) | (F.col("_hi") > q3 + 1.5 * iqr)
    counted = per.groupBy("ds").agg(F.sum(out.cast("int")).cast("double").alias("nr_outliers"),
                                    F.count(F.lit(1)).cast("double").alias("_examined"))
    tables = summary.select("ds").distinct()
    return tables.join(counted, "ds", "left").select(
        "ds", F.coalesce("nr_outliers", F.lit(0.0)).alias("nr_outliers"),
        F.coalesce("_examined", F.lit(0.0)).alias("nr_num"))


def _summary(col: str, m: str, prefix: str, guard: int = 1):
    """Mean and sample deviation across columns; deviation 0 unless ``m > guard``."""
    return [F.avg(col).alias(f"{prefix}_mean"),
            F.when(F.first(m) > guard, F.coalesce(F.stddev_samp(col), F.lit(0.0)))
            .otherwise(F.lit(0.0)).alias(f"{prefix}_sd")]


def column_moments(imputed: DataFrame, n: DataFrame) -> DataFrame:
    """Skewness, kurtosis and sample variance of every column of the numeric view.

    Numeric features use Spark's population moments, rescaled as the profile defines.
    Indicator columns of categorical levels take closed forms in the level share ``p``,
    so they are never materialised.
    """
    num = imputed.filter(F.col("kind") == NUMERIC).groupBy("ds", "attr").agg(
        F.count(F.lit(1)).alias("_n"), F.var_samp("x").alias("var"),
        F.var_pop("x").alias("_m2"), F.skewness("x").alias("_g1"),
        F.kurtosis("x").alias("_g2"))
    r = (F.col("_n") - 1) / F.col("_n")
    num = num.select("ds", "attr",
                     F.when(F.col("_m2") > 0, F.col("_g1") * F.pow(r, 1.5)).alias("skewness"),
                     F.when(F.col("_m2") > 0, (F.col("_g2") + 3) * F.pow(r, 2) - 3)
                     .alias("kurtosis"),
                     "var")
    lv = (imputed.filter(F.col("kind") == CATEGORICAL).groupBy("ds", "attr", "s").count()
          .join(n, "ds").withColumn("p", F.col("count") / F.col("n")))
    p = F.col("p")
    m2 = p * (1 - p)
    m3 = m2 * (1 - 2 * p)
    m4 = m2 * (1 - 3 * p + 3 * p * p)
    rr = (F.col("n") - 1) / F.col("n")
    dummies = lv.select(
        "ds", F.concat_ws("=", "attr", "s").alias("attr"),
        F.when(m2 > 0, m3 / F.pow(m2, 1.5) * F.pow(rr, 1.5)).alias("skewness"),
        F.when(m2 > 0, (m4 / (m2 * m2)) * F.pow(rr, 2) - 3).alias("kurtosis"),
        F.when(F.col("n") > 1, m2 * F.col("n") / (F.col("n") - 1)).alias("var"))
    return num.unionByName(dummies)


def moment_summaries(moments: DataFrame, shape: DataFrame) -> DataFrame:
    m = shape.select("ds", F.col("nr_attr").alias("_m"))
    j = moments.join(m, "ds")
    return j.groupBy("ds").agg(*_summary("skewness", "_m", "skewness"),
                               *_summary("kurtosis", "_m", "kurtosis"),
                               *_summary("var", "_m", "var"))


def _tile_products(batches):
    """Products of column pairs, one tile of columns and chunk of rows at a time.

    Cells arrive sorted by tile, chunk and row; only the product of one tile is held.
    """
    key, held, product = None, None, None

    def add(rows: pd.DataFrame) -> np.ndarray:
        _, row = np.unique(rows["row_id"], return_inverse=True)
        left, right = np.zeros((2, row.max() + 1, TILE))
        a, b = (rows["idx"] // TILE == rows[k] for k in ("i", "j"))
        column, value = (rows["idx"] % TILE).to_numpy(), rows["v"].to_numpy()
        left[row[a], column[a]] = value[a]
        right[row[b], column[b]] = value[b]
        return left.T @ right

    def pairs(product: np.ndarray) -> pd.DataFrame:
        ds, i, j, _, m = key
        left, right = (x.ravel() for x in np.indices((TILE, TILE)))
        left, right = left + i * TILE, right + j * TILE
        real = (left < right) & (right < m)
        return pd.DataFrame({"ds": ds, "i": left[real], "j": right[real], "v": product.ravel()[real]}
                            ).astype({"i": "int32", "j": "int32"})

    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        # The last row may go on in the next batch.
        cut = int(np.argmax(((rows["row_id"] == rows["row_id"].iloc[-1]) & (rows["tile"] == rows["tile"].iloc[-1]))))
        held, rows = rows.iloc[cut:], rows.iloc[:cut]
        for _, part in rows.groupby("tile", sort=False):
            found = tuple(part[["ds", "i", "j", "chunk", "m"]].iloc[0])
            if found != key:
                if key is not None:
                    yield pairs(product)
                key, product = found, 0.0
            product = product + add(part)
    if held is not None and len(held):
        found = tuple(held[["ds", "i", "j", "chunk", "m"]].iloc[0])
        if found != key:
            if key is not None:
                yield pairs(product)
            key, product = found, 0.0
        yield pairs(product + add(held))


def pairwise_summaries(imputed: DataFrame, moments_means: DataFrame,
                       shape: DataFrame) -> DataFrame:
    """Mean and deviation of |correlation| and |covariance| over column pairs.

    The columns of a table are multiplied tile by tile, each tile and chunk of rows in a place of its
    own, so no task holds all pairs of a wide table. Numeric columns are centred by their mean;
    indicator columns stay 0/1.
    """
    means = few_rows_everywhere(materialize(moments_means))
    num = (imputed.filter(F.col("kind") == NUMERIC).join(means, ["ds", "attr"])
           .select("ds", "row_id", "attr", (F.col("x") - F.col("_mean")).alias("v")))
    dum = (imputed.filter(F.col("kind") == CATEGORICAL)
           .select("ds", "row_id", F.concat_ws("=", "attr", "s").alias("attr"),
                   F.lit(1.0).alias("v")))
    vals = num.unionByName(dum)
    cols = vals.groupBy("ds", "attr").agg(F.sum("v").alias("sum"), F.sum(F.col("v") * F.col("v")).alias("squares"))
    cols = materialize(cols.join(shape.select("ds", F.col("nr_inst").alias("n")), "ds")
                       .withColumn("idx", (F.row_number().over(Window.partitionBy("ds").orderBy("attr")) - 1))
                       .withColumn("m", F.count(F.lit(1)).over(Window.partitionBy("ds")).cast("int")))
    block = F.floor(F.col("idx") / TILE).cast("int")
    tiles = (vals.join(few_rows_everywhere(cols.select("ds", "attr", "idx", "m", "n")), ["ds", "attr"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.floor((F.col("m") - 1) / TILE).cast("int"))))
             .select("ds", "row_id", "idx", "m", "v", F.least(block, "other").alias("i"),
                     F.greatest(block, "other").alias("j"),
                     F.pmod(F.xxhash64("row_id"), F.ceil(F.col("n") / TILE_ROWS)).cast("int").alias("chunk"))
             .withColumn("tile", F.xxhash64("ds", "i", "j", "chunk")))
    products = (tiles.repartition("tile").sortWithinPartitions("tile", "row_id")
                .mapInPandas(_tile_products, "ds string, i int, j int, v double")
                .groupBy("ds", "i", "j").agg(F.sum("v").alias("v")))
    var = (F.col("squares") - F.col("sum") * F.col("sum") / F.col("n")) / (F.col("n") - 1)
    known = cols.select("ds", "idx", "sum", "n", F.when(F.col("n") > 1, var).alias("var"))
    first = known.select("ds", F.col("idx").alias("i"), F.col("sum").alias("sum_i"), F.col("var").alias("var_i"), "n")
    second = known.select("ds", F.col("idx").alias("j"), F.col("sum").alias("sum_j"), F.col("var").alias("var_j"))
    cov = F.when(F.col("n") > 1, F.abs(F.col("v") - F.col("sum_i") * F.col("sum_j") / F.col("n")) / (F.col("n") - 1))
    varied = (F.col("var_i") > 0) & (F.col("var_j") > 0)
    stats = (products.join(first, ["ds", "i"]).join(second, ["ds", "j"])
             .withColumn("cov", cov).withColumn("cor", F.when(varied, F.col("cov") / F.sqrt(F.col("var_i") * F.col("var_j"))))
             .groupBy("ds").agg(F.avg("cor").alias("_cm"), F.stddev_samp("cor").alias("_cs"),
                                F.avg("cov").alias("_vm"), F.stddev_samp("cov").alias("_vs")))
    m, nan = F.col("nr_attr"), F.lit(float("nan"))
    j = shape.select("ds", "nr_attr").join(stats, "ds", "left")
    return j.select(
        "ds",
        F.when(m == 1, F.lit(1.0)).otherwise(F.coalesce("_cm", nan)).alias("cor_mean"),
        F.when(m > 2, F.coalesce("_cs", F.lit(0.0))).otherwise(F.lit(0.0)).alias("cor_sd"),
        F.when(m == 1, F.lit(0.0)).otherwise(F.coalesce("_vm", nan)).alias("cov_mean"),
        F.when(m > 2, F.coalesce("_vs", F.lit(0.0))).otherwise(F.lit(0.0)).alias("cov_sd"))


def sparsity_summary(imputed: DataFrame, shape: DataFrame) -> DataFrame:
    """Mean and deviation over features of (n / distinct - 1) / (n - 1)."""
    value = F.coalesce(F.col("x").cast("string"), F.col("s"))
    d = imputed.groupBy("ds", "attr").agg(F.countDistinct(value).alias("_d"))
    j = d.join(shape.select("ds", F.col("nr_inst").alias("_n"), F.col("nr_attr").alias("_m")),
               "ds")
    sp = j.withColumn("_sp", (F.col("_n") / F.col("_d") - 1) / (F.col("_n") - 1))
    return sp.groupBy("ds").agg(*_summary("_sp", "_m", "sparsity"))


def categorical_view(imputed: DataFrame, n: DataFrame) -> DataFrame:
    """Cells of the categorical view: levels, and numeric values as equal-frequency bins.

    The number of bins is the integer part of the cube root of the table's rows. Cut
    points are computed for all tables at once.
    """
    num = imputed.filter(F.col("kind") == NUMERIC).join(few_rows_everywhere(n), "ds")
    cuts = group_quantiles(num, ["ds", "attr", "n"], "x", bin_shares(F.floor(F.pow(F.col("n").cast("double"), 1.0 / 3.0))))
    cuts = few_rows_everywhere(materialize(cuts.select("ds", "attr", distinct_cuts("quantiles").alias("cuts"))))
    binned = (with_bins(num.join(cuts, ["ds", "attr"], "left"), "x", "cuts", "bin")
              .select("ds", "row_id", "attr", F.col("bin").cast("string").alias("value"), "label"))
    cat = imputed.filter(F.col("kind") == CATEGORICAL).select(
        "ds", "row_id", "attr", F.col("s").alias("value"), "label")
    return cat.unionByName(binned)


def _entropy(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    tot = counts.groupBy(*keys).agg(F.sum("count").alias("_t"))
    p = F.col("count") / F.col("_t")
    return (counts.join(tot, keys).groupBy(*keys)
            .agg(F.sum(-p * F.log2(p)).alias(name)))


def information_summaries(view: DataFrame, shape: DataFrame) -> DataFrame:
    """Class entropy, attribute entropies, mutual information and their ratios, in bits.

    One contingency table ``(ds, attr, value, label)`` gives every entropy. Rows with a
    NULL label are left out.
    """
    v = view.filter(F.col("label").isNotNull())
    joint = v.groupBy("ds", "attr", "value", "label").count()
    h_joint = _entropy(joint, ["ds", "attr"], "_hxy")
    h_attr = _entropy(joint.groupBy("ds", "attr", "value").agg(F.sum("count").alias("count")),
                      ["ds", "attr"], "_hx")
    labels = v.select("ds", "row_id", "label").distinct().groupBy("ds", "label").count()
    h_class = _entropy(labels, ["ds"], "class_ent")
    per = (h_attr.join(h_joint, ["ds", "attr"]).join(h_class, "ds")
           .withColumn("_mi", F.col("_hx") + F.col("class_ent") - F.col("_hxy")))
    m = shape.select("ds", F.col("nr_attr").alias("_m"))
    stats = per.join(m, "ds").groupBy("ds").agg(
        *_summary("_hx", "_m", "attr_ent"), *_summary("_mi", "_m", "mut_inf"))
    j = h_class.join(stats, "ds", "left")
    mi = F.col("mut_inf_mean")
    empty = F.col("attr_ent_mean").isNull()
    return j.select(
        "ds", "class_ent", "attr_ent_mean", "attr_ent_sd", "mut_inf_mean", "mut_inf_sd",
        F.when(empty, F.lit(0.0)).otherwise(F.try_divide(F.col("class_ent"), mi))
        .alias("eq_num_attr"),
        F.when(empty, F.lit(0.0)).otherwise(F.try_divide(F.col("attr_ent_mean") - mi, mi))
        .alias("ns_ratio"))


class Profile:
    """The intermediate results of profiling a set of tables given in long form.

    Each attribute is a lazy DataFrame keyed by ``ds``; building a ``Profile`` runs no
    job except finding the distinct row counts that decide the bin counts.
    """

    def __init__(self, cells: DataFrame, seed: int = 42,
                 max_features: int = MAX_FEATURES):
        self.cells = cells
        self.seed = seed
        self.max_features = max_features
        self.rows = table_rows(cells)
        self.n = row_counts(cells)
        # Checkpointed: every statistic below reads these, and a short plan keeps each
        # adaptive re-planning step cheap.
        self.summary = materialize(attribute_summary(cells))
        self.n = materialize(self.n)
        self.shape = materialize(shape_counts(self.summary))
        self.imputed = materialize(impute(cells, self.summary, seed))

    def missing(self) -> DataFrame:
        return missing_stats(self.cells)

    def classes(self) -> DataFrame:
        return class_distribution(self.rows)

    def outliers(self) -> DataFrame:
        return outlier_attributes(self.cells, self.summary)

    def moments(self) -> DataFrame:
        return moment_summaries(column_moments(self.imputed, self.n), self.shape)

    def pairwise(self) -> DataFrame:
        means = (self.imputed.filter(F.col("kind") == NUMERIC).groupBy("ds", "attr")
                 .agg(F.avg("x").alias("_mean")))
        return pairwise_summaries(self.imputed, means, self.shape)

    def sparsity(self) -> DataFrame:
        return sparsity_summary(self.imputed, self.shape)

    def information(self) -> DataFrame:
        return information_summaries(categorical_view(self.imputed, self.n),
                                     self.shape)

    def tree(self) -> DataFrame:
        return tree_features(self.imputed)

    def features(self) -> DataFrame:
        """One row per table: ``ds``, ``ok`` and the 50 meta-features in catalog order.

        A table wider than ``max_features`` or with no feature left after cleaning is
        not profiled: ``ok`` is false and only its row and feature counts are given.
        Landmark scores are 0.
        """
        from metafold.schema import LANDMARK_FEATURES, META_FEATURES

        raw_width = self.cells.select("ds", "attr").distinct().groupBy("ds").agg(
            F.count(F.lit(1)).alias("_width"))
        parts = [self.shape.drop("nr_inst"), self.missing(), self.classes(),
                 self.outliers().drop("nr_num"), self.moments(), self.pairwise(),
                 self.sparsity(), self.information(), self.tree()]
        j = materialize(self.n.join(raw_width, "ds"))
        for part in parts:
            j = j.join(materialize(part), "ds", "left")
        ok = (F.col("_width") <= self.max_features) & (F.coalesce("nr_attr", F.lit(0.0)) > 0)
        cols = []
        for c in META_FEATURES:
            if c == "nr_inst":
                val = F.col("n").cast("double")
            elif c == "nr_attr":
                val = F.when(ok, F.col("nr_attr")).otherwise(F.col("_width").cast("double"))
            elif c in LANDMARK_FEATURES:
                val = F.when(ok, F.lit(0.0))
            else:
                val = F.when(ok, F.col(c).cast("double"))
            cols.append(val.alias(c))
        return j.select("ds", ok.alias("ok"), *cols)
