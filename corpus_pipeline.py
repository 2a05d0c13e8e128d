"""From raw documents to packed training windows: toxicity, language, near copies, packing.

Every stage is a function of (spark, docs, folder) on whatever the stage before it kept. All but
the last return rows of ``documents`` as they were, with the unique number that the first stage
gives each row: a doc_id can be null or stand for several rows, so decisions go by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.jaccard_join import link_documents
from metafold.llm.languages import identify_languages, learn_languages
from metafold.llm.packing import pack_documents
from metafold.llm.storage import read_rows, small_side, stored
from metafold.llm.tokens import tokenizer_json
from metafold.llm.toxicity import index_examples, score_toxicity

#: Documents at or above this toxicity go, as do those whose main language has less of the words.
MOST_TOXIC, LEAST_LANGUAGE_SHARE = 0.5, 0.5

#: Marks the column of row numbers, which documents may have a column named like.
_MARK = {"numbers_rows": True}


def _row_column(docs: DataFrame) -> str | None:
    return next((f.name for f in docs.schema if f.metadata == _MARK), None)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, stored so that it never changes."""
    if _row_column(docs):
        return docs
    name, taken = "row_number", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=_MARK)), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's number in place of its doc_id, as the operators' id."""
    return docs.withColumn("doc_id", F.col(_row_column(docs)))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected rows, which are a narrow table with their numbers as doc_id."""
    row = _row_column(docs)
    numbers = stored(rejected.select(F.col("doc_id").alias(row)), "rejected")
    kept = docs.join(small_side(numbers), row, "left_anti")
    return kept.select(*[F.col(c).alias(c, metadata=_MARK) if c == row else c for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that labelled examples show to be toxic."""
    docs = _numbered(docs)
    scores = score_toxicity(_by_row(docs), index_examples(docs, read_rows(spark, folder, "labels")))
    return _without(docs, scores.where(F.col("score") >= MOST_TOXIC))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those without a main language.

    If no document says its language, none can be learned, and all with letters stay.
    """
    docs = _numbered(docs)
    names, table = learn_languages(docs)
    if not names:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = identify_languages(_by_row(docs), names, table)
    return _without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SHARE)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    docs = _numbered(docs)
    groups = link_documents(_by_row(docs))
    return _without(docs, groups.where("doc_id <> component_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into windows of 2,048 tokens."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_rows(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
