"""Exact comparison of tables by their rows, without comparing all pairs of tables.

A row is its present values per attribute and its label. Every distinct row gets a number, and a table
becomes a multiset of numbers. Tables that share a given part of their rows share at least one
of each other's rarest rows, so only tables that meet there are counted against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.session import materialize

#: Rows of equal rarity are told apart by so many hash buckets when the rarest are chosen.
BUCKETS = 256


def row_multisets(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tables ``(ds, form, n_rows)`` and their distinct rows ``(ds, form, row, n)``.

    ``form`` numbers the sets of attribute names and kinds, ``row`` the distinct rows of a form.
    """
    forms = cells.select("ds", "attr", "kind").distinct().groupBy("ds").agg(
        F.array_sort(F.collect_list(F.struct("attr", "kind"))).alias("attrs"))
    numbers = materialize(forms.select("attrs").distinct().withColumn("form", F.monotonically_increasing_id()))
    forms = forms.join(numbers, "attrs").select("ds", "form")
    present = F.col("x").isNotNull() | F.col("s").isNotNull()
    contents = (cells.groupBy("ds", "row_id").agg(
        F.array_sort(F.collect_list(F.when(present, F.struct("attr", "x", "s")))).alias("cells"),
        F.min("label").alias("label"))
        .withColumn("content", F.struct("cells", F.col("label").isNull().alias("unlabelled"),
                                        F.coalesce("label", F.lit("")).alias("label")))
        .join(forms, "ds").groupBy("ds", "form", "content").agg(F.count(F.lit(1)).alias("n")))
    contents = materialize(contents)
    rows = materialize(contents.select("form", "content").distinct()
                       .withColumn("row", F.monotonically_increasing_id()))
    counted = materialize(contents.join(rows, ["form", "content"]).select("ds", "form", "row", "n"))
    tables = materialize(counted.groupBy("ds", "form").agg(F.sum("n").alias("n_rows")))
    return tables, counted


def count_shared(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``shared`` to ``(a, b)``: rows that both tables have, each as often as both have it."""
    ours = rows.select(F.col("ds").alias("a"), "row", F.col("n").alias("n_a"))
    theirs = rows.select(F.col("ds").alias("b"), "row", F.col("n").alias("n_b"))
    return (pairs.join(ours, "a").join(theirs, ["b", "row"])
            .groupBy("a", "b").agg(F.sum(F.least("n_a", "n_b")).alias("shared")))


def equal_classes(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """The smallest table of equal content for each table: ``(ds, form, n_rows, first)``.

    A digest of the rows proposes groups, and every member is then compared with the first of its
    group, row by row. Should digests ever collide, the member stands alone.
    """
    digest = rows.groupBy("ds").agg(F.sum(F.xxhash64("row", "n").cast("decimal(38,0)")).alias("digest"))
    same = Window.partitionBy("form", "n_rows", "digest")
    proposed = materialize(tables.join(digest, "ds").withColumn("first", F.min("ds").over(same)))
    copies = proposed.filter("ds != first").select(F.col("first").alias("a"), F.col("ds").alias("b"))
    shared = count_shared(copies, rows).select(F.col("b").alias("ds"), "shared")
    return proposed.join(shared, "ds", "left").select(
        "ds", "form", "n_rows", F.when(F.col("shared") == F.col("n_rows"), F.col("first"))
        .otherwise(F.col("ds")).alias("first"))


def _meeting_pairs(tables: DataFrame, rows: DataFrame, share: float) -> DataFrame:
    """Pairs ``(a, b)`` of tables, a < b, that may share the given part of the larger one's rows.

    Rows are ordered by the number of tables that have them, then by hash. If fewer than
    n - share * n + 1 of a table's first rows are looked at, a pair could be missed; whole
    buckets are taken, so no table has to be sorted.
    """
    spread = rows.groupBy("row").agg(F.count(F.lit(1)).alias("tables"))
    bucket = F.floor(F.log2("tables")) * BUCKETS + F.pmod(F.xxhash64("row"), F.lit(BUCKETS))
    placed = materialize(rows.join(spread.filter("tables > 1"), "row", "left").select(
        "ds", "row", "n", F.coalesce(bucket, F.lit(-1)).alias("bucket")))
    filled = placed.groupBy("ds", "bucket").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("ds").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    needed = F.col("n_rows") - F.ceil(F.col("n_rows") * share - 1e-9) + 1
    first = (filled.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
             .join(tables, "ds").filter(F.col("before") < needed).select("ds", "n_rows", "bucket"))
    # Bucket -1 holds the rows of a single table.
    listed = materialize(placed.filter("bucket >= 0").join(first, ["ds", "bucket"]).select("ds", "n_rows", "row"))
    ours, theirs = (listed.select("row", F.col("ds").alias(k), F.col("n_rows").alias(f"n_{k}")) for k in "ab")
    close = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * share - 1e-9
    return ours.join(theirs, "row").filter((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def similar_tables(cells: DataFrame, share: float = 0.9) -> DataFrame:
    """Pairs of tables with equal attributes that share at least ``share`` of the larger one's rows.

    Returns ``table_a, table_b`` (in order), ``shared_rows``, ``only_a``, ``only_b`` and ``equal``.
    Copies are compared once; their pairs are listed at the end.
    """
    tables, rows = row_multisets(cells)
    classes = materialize(equal_classes(tables, rows))
    firsts = classes.filter("ds = first").select("ds", "n_rows")
    first_rows = rows.join(firsts.select("ds"), "ds", "left_semi")
    found = count_shared(materialize(_meeting_pairs(firsts, first_rows, share)), first_rows)
    own = firsts.select(F.col("ds").alias("a"), F.col("ds").alias("b"), F.col("n_rows").alias("shared"))
    members_a, members_b = (classes.select(F.col("first").alias(k), F.col("ds").alias(f"table_{k}"),
                                           F.col("n_rows").alias(f"n_{k}")) for k in "ab")
    # Members of two classes pair in either order; those of one class once.
    both = found.union(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared")).union(own)
    return (both.join(members_a, "a").join(members_b, "b")
            .filter((F.col("table_a") < F.col("table_b"))
                    & (F.col("shared") >= F.greatest("n_a", "n_b") * share - 1e-9))
            .select("table_a", "table_b", F.col("shared").alias("shared_rows"),
                    (F.col("n_a") - F.col("shared")).alias("only_a"),
                    (F.col("n_b") - F.col("shared")).alias("only_b"),
                    ((F.col("n_a") == F.col("shared")) & (F.col("n_b") == F.col("shared"))).alias("equal")))
