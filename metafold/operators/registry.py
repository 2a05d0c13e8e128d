"""Registering tables in the catalog: fingerprints, equal-content groups and appends.

A table's content is its attribute names with kinds and the multiset of its rows, each
row being its values per attribute plus its label; row ids and row order do not count.
The fingerprint is computed from per-cell hashes summed without regard to order, so it
needs one aggregation per row and one per table and never brings a table together in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metafold.schema import DATASET_COLUMNS, META_FEATURES

_DEC = "decimal(38,0)"


def _h(tag: str, *cols) -> F.Column:
    return F.xxhash64(F.lit(tag), *cols).cast(_DEC)


def fingerprints(cells: DataFrame) -> DataFrame:
    """Content fingerprint per table: ``(ds, fingerprint, n_rows, n_attrs)``.

    Only present values are hashed, each with its attribute and kind, so a NULL cell and
    a missing cell agree, and a NULL in one attribute never matches a NULL in another.
    Two independent 64-bit hash sums per row and per table make the text 128 bits of
    content, rendered as 40 hex digits.
    """
    present = F.col("x").isNotNull() | F.col("s").isNotNull()
    value = [F.col("attr"), F.col("kind"), F.col("x"), F.col("s")]
    per_row = (cells.groupBy("ds", "row_id")
               .agg(F.sum(F.when(present, _h("a", *value))).alias("_a"),
                    F.sum(F.when(present, _h("b", *value))).alias("_b"),
                    F.count(F.when(present, F.lit(1))).alias("_k"),
                    F.max("label").alias("label")))
    label = F.coalesce(F.concat(F.lit("v"), F.col("label")), F.lit("n"))
    row_parts = [label, F.coalesce(F.col("_a").cast("string"), F.lit("0")),
                 F.coalesce(F.col("_b").cast("string"), F.lit("0")), F.col("_k")]
    tables = (per_row.groupBy("ds")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.sum(_h("c", *row_parts)).alias("_ra"),
                   F.sum(_h("d", *row_parts)).alias("_rb")))
    attrs = (cells.select("ds", "attr", "kind").distinct().groupBy("ds")
             .agg(F.count(F.lit(1)).alias("n_attrs"),
                  F.sum(_h("e", F.col("attr"), F.col("kind"))).alias("_sa")))
    j = tables.join(attrs, "ds")
    text = F.concat_ws("|", F.col("n_attrs"), F.col("_sa"), F.col("n_rows"), F.col("_ra"),
                       F.col("_rb"))
    return j.select("ds", F.sha1(text).alias("fingerprint"), "n_rows", "n_attrs")


def equal_groups(prints: DataFrame) -> DataFrame:
    """Add ``equal_group``: the smallest table key of equal content."""
    groups = prints.groupBy("fingerprint").agg(F.min("ds").alias("equal_group"))
    return prints.join(groups, "fingerprint")


def admission(cells: DataFrame, max_missing_cells: int = 100_000,
              max_features: int = 500_000) -> DataFrame:
    """Size check before registration: missing cells and features per table."""
    missing = F.col("x").isNull() & F.col("s").isNull()
    per = cells.groupBy("ds").agg(F.sum(missing.cast("long")).alias("missing_cells"),
                                  F.countDistinct("attr").alias("features"))
    ok_cells = F.col("missing_cells") <= max_missing_cells
    ok_width = F.col("features") <= max_features
    return per.select(
        "ds", "missing_cells", "features", (ok_cells & ok_width).alias("admitted"),
        F.when(~ok_cells, F.lit("too_many_missing_cells"))
        .when(~ok_width, F.lit("too_many_features")).alias("reason"))


def table_shapes(cells: DataFrame) -> DataFrame:
    """Raw shape per table: rows, attributes by kind and distinct labels."""
    rows = cells.groupBy("ds").agg(F.countDistinct("row_id").alias("nr_inst"),
                                   F.countDistinct(F.col("label")).alias("nr_class"))
    attrs = (cells.select("ds", "attr", "kind").distinct().groupBy("ds")
             .agg(F.count(F.lit(1)).alias("nr_attr"),
                  F.sum((F.col("kind") == "numeric").cast("long")).alias("nr_num"),
                  F.sum((F.col("kind") == "categorical").cast("long")).alias("nr_cat")))
    return rows.join(attrs, "ds")


def new_catalog_rows(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Catalog rows for candidate tables whose content is not yet registered.

    ``candidates`` has the catalog columns except ``id``; a candidate whose ``(schema,
    hashcode)`` is already in ``catalog`` is left out, which makes registration
    idempotent. Ids continue from the largest id of each experiment.
    """
    known = catalog.select("schema", "hashcode").distinct()
    fresh = candidates.join(known, ["schema", "hashcode"], "left_anti")
    top = catalog.groupBy("schema").agg(F.max("id").alias("_top"))
    w = Window.partitionBy("schema").orderBy("name", "hashcode")
    rows = (fresh.join(top, "schema", "left")
            .withColumn("id", (F.coalesce(F.col("_top"), F.lit(0))
                               + F.row_number().over(w)).cast("long")))
    return rows.select(*[F.col(c).cast(catalog.schema[c].dataType).alias(c)
                         for c in catalog.columns])


def catalog_candidates(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Candidate catalog rows from profiles keyed by ``ds``.

    ``names`` gives per ``ds``: schema, name, class_column, train_path, budget, depth,
    hashcode. Tables that could not be profiled are registered as ``skipped``.
    """
    from metafold.operators.catalog import clamp_infinite

    j = names.join(profiles, "ds")
    rows = j.select(
        "schema", "name", "class_column", "train_path",
        F.when(F.col("ok"), F.lit("pending")).otherwise(F.lit("skipped")).alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"),
        F.lit(0).alias("processed"), F.col("budget").cast("int"), F.col("depth").cast("int"),
        "hashcode", *META_FEATURES)
    rows = clamp_infinite(rows)
    return rows.select(*[c for c in DATASET_COLUMNS if c != "id"], *META_FEATURES)
