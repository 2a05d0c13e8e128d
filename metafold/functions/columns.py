"""Column helpers: feature typing, missing values and long (cell) form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integer and floating columns are numeric features; booleans are not."""
    return isinstance(dtype, T.NumericType)


def feature_kinds(df: DataFrame, label: str | None, exclude: tuple = ("row_id",)) -> dict:
    """Kind of every feature column, in table order: numeric or categorical."""
    return {f.name: (NUMERIC if is_numeric_type(f.dataType) else CATEGORICAL)
            for f in df.schema.fields if f.name != label and f.name not in exclude}


def numeric_features(df: DataFrame, label: str | None = None,
                     exclude: tuple = ("row_id",)) -> list[str]:
    return [c for c, k in feature_kinds(df, label, exclude).items() if k == NUMERIC]


def categorical_features(df: DataFrame, label: str | None = None,
                         exclude: tuple = ("row_id",)) -> list[str]:
    return [c for c, k in feature_kinds(df, label, exclude).items() if k == CATEGORICAL]


def as_number(c: str | Column) -> Column:
    """A numeric cell as a double, with NaN read as missing (NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    x = col.cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def as_text(c: str | Column) -> Column:
    """A categorical cell as text; booleans become ``true`` / ``false``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN in a floating column."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def to_cells(df: DataFrame, label: str | None, key: str | Column = "table",
             row_id: str = "row_id", exclude: tuple = ("row_id",)) -> DataFrame:
    """Long form of a wide labelled table: one row per row and feature.

    Columns: ``ds`` (the table key), ``row_id``, ``attr``, ``kind``, ``x`` (numeric value
    or NULL), ``s`` (categorical text or NULL) and ``label``. Missing cells are kept with
    both values NULL.
    """
    kinds = feature_kinds(df, label, exclude)
    cells = []
    for attr, kind in kinds.items():
        if kind == NUMERIC:
            cells.append(F.struct(F.lit(attr).alias("attr"), F.lit(kind).alias("kind"),
                                  as_number(attr).alias("x"),
                                  F.lit(None).cast("string").alias("s")))
        else:
            cells.append(F.struct(F.lit(attr).alias("attr"), F.lit(kind).alias("kind"),
                                  F.lit(None).cast("double").alias("x"),
                                  as_text(attr).alias("s")))
    key_col = F.lit(key) if isinstance(key, str) else key
    label_col = F.col(label).cast("string") if label else F.lit(None).cast("string")
    return (df.select(key_col.alias("ds"), F.col(row_id).alias("row_id"),
                      label_col.alias("label"), F.explode(F.array(*cells)).alias("_c"))
            .select("ds", "row_id", "_c.attr", "_c.kind", "_c.x", "_c.s", "label"))


def to_long(df: DataFrame, columns: list[str], id_cols: list[str], name: str = "attr",
            value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into ``(id_cols, name, value)`` rows."""
    return df.unpivot(id_cols, columns, name, value)


def number_as_written(json_text: Column, key: Column, value: Column) -> Column:
    """Text of a parsed (variant) value; a number keeps the digits it has in its flat JSON object."""
    pattern = F.concat(F.lit('"\\Q'), key, F.lit('\\E"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'))
    written = F.call_function("regexp_extract", json_text, pattern, F.lit(1))
    is_number = ~F.schema_of_variant(value).isin("VOID", "BOOLEAN", "STRING") & (written != "")
    return F.when(is_number, written).otherwise(value.cast("string"))
