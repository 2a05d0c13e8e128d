"""Languages of documents, which may mix several.

Each known language has likelihoods of byte trigrams. A document is a mixture: every word comes
from one language, and expectation-maximisation estimates the languages' shares. More languages
always fit a little better, so the set is chosen by penalised likelihood: a language is added only
if the document's log-likelihood gains more than a penalty that grows with its number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows
from metafold.llm.text_hashing import NOT_ALPHANUMERIC, find_words, text_blocks

#: Texts per language that the likelihoods are learned from.
EXAMPLES_PER_LANGUAGE = 3000

#: Trigrams are hashed to this many buckets. A word's trigrams overlap, so its log-likelihood
#: counts by the weight; a further language must gain PENALTY * log(words).
BUCKETS, WORD_WEIGHT, PENALTY, STEPS = 1 << 16, 0.5, 4.0, 8

_SEPARATORS = NOT_ALPHANUMERIC.copy()
_SEPARATORS[48:58] = True  # digits say nothing about the language


def trigram_buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words' trigrams (blanks around each word), and where each word's begin."""
    before, after = np.roll(data, 1), np.roll(data, -1)
    before[starts] = after[ends - 1] = 32
    code = (before.astype(np.uint32) << 16) | (data.astype(np.uint32) << 8) | after
    inside = ~_SEPARATORS[data]
    lengths = ends - starts
    return (code[inside] * np.uint32(2654435761)) >> np.uint32(16), np.cumsum(lengths) - lengths


def _count(languages: list[str]):
    number = {name: k for k, name in enumerate(languages)}

    def run(batches):
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            known = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            for first, end, data, offsets in text_blocks(batch.column("text")):
                starts, ends, rows = find_words(data, offsets, _SEPARATORS)
                buckets, begins = trigram_buckets(data, starts, ends)
                of_word = np.repeat(known[first:end], np.diff(rows))
                of_trigram = np.repeat(of_word, np.diff(begins, append=len(buckets)))
                counts += np.bincount(of_trigram * BUCKETS + buckets,
                                      minlength=counts.size).reshape(counts.shape)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"language": lang, "bucket": bucket, "n": counts[lang, bucket]})

    return run


def learn_languages(examples: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE,
                    seed: int = 5) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-likelihoods, from ``examples`` (text, lang).

    Learns from about ``per_language`` rows of each language, drawn one by one, so that a text that fills
    most rows is neither lost nor all there is; rows without text or lang are left out. The driver gets one row of BUCKETS numbers per language.
    """
    examples = examples.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r[0]: r[1] for r in examples.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    drawn = examples.where(F.rand(seed) < share[F.col("lang")])
    counts = np.full((BUCKETS, len(names)), 0.5)
    for language, bucket, n in (drawn.mapInArrow(_count(names), "language bigint, bucket bigint, n bigint")
                                .groupBy("language", "bucket").agg(F.sum("n")).collect()):
        counts[bucket, language] += n
    return names, (np.log(counts / counts.sum(axis=0)) * WORD_WEIGHT).astype(np.float32)


def _shares(odds: np.ndarray, docs: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the shares of the ``allowed`` languages in each document.

    odds: likelihoods of the words by language; docs: where each document's words begin.
    Returns the shares and the log-likelihoods.
    """
    words = np.diff(docs, append=len(odds))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        joint = odds * np.repeat(share, words, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, docs) / words[:, None]
    total = (odds * np.repeat(share, words, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-30)), docs)


def infer_mixtures(logs: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Language shares of each document; logs: log-likelihoods of its words by language."""
    top = logs.max(axis=1, keepdims=True)
    odds = np.exp(np.maximum(logs - top, -30))
    words = np.diff(docs, append=len(logs))
    single = np.add.reduceat(logs - top, docs)
    result = np.eye(logs.shape[1], dtype=np.float32)[single.argmax(axis=1)]
    if logs.shape[1] == 1:
        return result
    best = single.max(axis=1)
    share, _ = _shares(odds, docs, np.ones_like(result))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    open_docs = np.arange(len(docs))
    for size in range(2, logs.shape[1] + 1):
        rows = np.repeat(np.isin(np.arange(len(docs)), open_docs), words)
        begins = np.cumsum(words[open_docs]) - words[open_docs]
        share, fit = _shares(odds[rows], begins, (rank[open_docs] < size).astype(np.float32))
        better = fit > best[open_docs] + PENALTY * np.log(words[open_docs] + 1)
        open_docs = open_docs[better]
        if not len(open_docs):
            break
        result[open_docs], best[open_docs] = share[better], fit[better]
    return result


def _infer(names: list[str], table: np.ndarray):
    def run(batches):
        for batch in batches:
            shares = np.zeros((len(batch), len(names)), np.float32)
            for first, _, data, offsets in text_blocks(batch.column("text")):
                starts, ends, rows = find_words(data, offsets, _SEPARATORS)
                filled = np.flatnonzero(np.diff(rows))
                if len(filled):
                    buckets, begins = trigram_buckets(data, starts, ends)
                    logs = np.add.reduceat(table[buckets], begins)
                    shares[first + filled] = infer_mixtures(logs, rows[filled])
            best = shares.argmax(axis=1)
            known = shares.any(axis=1)
            order = [[(names[k], float(row[k])) for k in np.argsort(-row, kind="stable") if row[k] > 0]
                     for row in shares]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in batch.schema.names if c != "text"],
                 pa.array([names[k] if ok else "und" for k, ok in zip(best, known)]),
                 pa.array(shares[np.arange(len(best)), best].astype(float)),
                 pa.array(order, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                names=[*[c for c in batch.schema.names if c != "text"], "lang_pred", "score", "languages"])

    return run


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Add lang_pred, score (its share of the words) and all languages to ``docs`` (doc_id, text).

    Returns doc_id, lang_pred, score and languages. Texts that are null or have no letter get
    ``und`` and 0, as do all texts if no language was learned. Ties go to the language that comes
    first by name. Repeated rows stay; other columns are ignored.
    """
    if not names:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang:string,share:double>>").alias("languages"))
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", lettered.alias("text")).mapInArrow(
        _infer(names, table), f"doc_id {doc_type}, lang_pred string, score double, "
        "languages array<struct<lang:string,share:double>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them is held out from learning."""
    docs = read_rows(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return (identify_languages(docs, *learn_languages(docs.where(~held_out)))
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score",
                    "languages"))
