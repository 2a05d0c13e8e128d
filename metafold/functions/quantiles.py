"""Quantiles per group with linear interpolation between order statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metafold.session import materialize


def group_quantiles(values: DataFrame, keys: list[str], x: str, probs: Column) -> DataFrame:
    """Exact quantiles of ``x`` in each group: the keys and ``quantiles``, in the order of ``probs``.

    ``probs`` is an array of doubles that may depend on the keys. Values between two order statistics are
    interpolated linearly; NULLs do not count, and groups with nothing else are left out. The
    distinct values of all groups are sorted by range over the cluster, so that a group of any size is
    shared by many tasks; a value's rank is the number of rows in earlier ranges and in its own.
    """
    counts = values.filter(F.col(x).isNotNull()).groupBy(*keys, F.col(x).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    ranges = materialize(counts.repartitionByRange(*keys, "_x").withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    sizes = (ranges.groupBy(*keys, "_range").agg(F.sum("_n").alias("_rows"))
             .withColumn("_all", F.sum("_rows").over(group))
             .withColumn("_before", F.sum("_rows").over(group.orderBy("_range")) - F.col("_rows")))
    places = F.transform(probs, lambda q, i: F.struct(i.alias("i"), ((F.col("_all") - 1) * q).alias("at")))
    wanted = sizes.select(*keys, "_range", "_before", F.filter(places, lambda p: (
        F.ceil(p["at"]) >= F.col("_before")) & (F.floor(p["at"]) < F.col("_before") + F.col("_rows"))).alias("_places"))
    within = Window.partitionBy(*keys, "_range").orderBy("_x")
    ranked = (ranges.join(wanted.filter(F.size("_places") > 0), [*keys, "_range"])
              .withColumn("_end", F.col("_before") + F.sum("_n").over(within))
              .withColumn("_start", F.col("_end") - F.col("_n")))

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_start")) & (rank < F.col("_end"))

    def share(at: Column) -> Column:
        """How much the value counts for a place: all, or by nearness if the place is between two values."""
        low, high = F.floor(at), F.ceil(at)
        return (F.when(holds(low) & holds(high), F.lit(1.0)).when(holds(low), high - at).when(holds(high), at - low))

    parts = F.filter(F.transform("_places", lambda p: F.struct(p["i"].alias("i"), (share(p["at"]) * F.col("_x")).alias("v"))),
                     lambda p: p["v"].isNotNull())
    return (ranked.select(*keys, F.explode(parts).alias("_p")).groupBy(*keys, F.col("_p.i").alias("_i"))
            .agg(F.sum("_p.v").alias("_v")).groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("_i", "_v"))).alias("_q"))
            .select(*keys, F.col("_q._v").alias("quantiles")))


def column_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float]) -> dict[str, list[float]]:
    """Exact quantiles of each named expression over ``df``; those without a value are left out."""
    if not columns:
        return {}
    long = df.select(*[c.cast("double").alias(name) for name, c in columns.items()]).unpivot(
        [], list(columns), "attr", "x")
    found = group_quantiles(long, ["attr"], "x", F.array(*[F.lit(float(q)) for q in probs]))
    return {r["attr"]: r["quantiles"] for r in found.collect()}


def cube_root_bins(n: int) -> int:
    """Number of equal-frequency bins for ``n`` rows: the integer part of n^(1/3)."""
    if n <= 0:
        return 0
    return int(float(n) ** (1.0 / 3.0))


def bin_shares(bins: Column) -> Column:
    """The shares of rows below each cut between ``bins`` equal-frequency bins."""
    return F.when(bins > 1, F.transform(F.sequence(F.lit(1), (F.greatest(bins, F.lit(2)) - 1).cast("int")),
                                        lambda j: j / bins)).otherwise(F.array().cast("array<double>"))


def distinct_cuts(cuts: str | Column) -> Column:
    """Cut points in the form that :func:`with_bins` takes; made once per group, before it meets the values."""
    return F.array_sort(F.array_distinct(F.coalesce(cuts, F.array().cast("array<double>"))))


def with_bins(df: DataFrame, x: str, cuts: str, name: str, most: int = 100_000) -> DataFrame:
    """``df`` with column ``name``: how many of its ``distinct_cuts`` are below ``x`` (NULL stays NULL).

    A binary search over at most ``most`` cuts. Each step is a column of its own, so that Spark compiles it.
    """
    df = df.withColumn(name, F.when(F.col(x).isNotNull(), F.lit(0)))
    for step in [2 ** i for i in reversed(range(most.bit_length()))]:
        # Beyond the last cut there is NULL, which is not below the value.
        df = df.withColumn(name, F.col(name) + F.when(F.get(cuts, F.col(name) + (step - 1)) < F.col(x), step).otherwise(0))
    return df
