"""Encoding, packing, languages, toxicity and linking of small documents made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metafold.llm import jaccard_join, merge_dropout
from metafold.llm.jaccard_join import link_documents
from metafold.llm.languages import identify_languages, learn_languages
from metafold.llm.merge_dropout import decode_ids, encode_texts, tokenizer_model
from metafold.llm.packing import MOST_QUEUES, cut, pack_documents, plan_phases
from metafold.llm.tokens import tokenizer_json
from metafold.llm.toxicity import index_examples, score_toxicity

ODD_TEXTS = [None, "", "   ", "a", "a  b\n\nc ", "Él dijo: “¿qué?” — it's 12.5%", "漢字 🎉 x\ty", "word " * 3000,
             "x" * 500, "same text here", "same text here", "é Σας \x1c\x85 ."]
DOC = "doc_id long, text string, source string, n long"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, t, ["a", "b", None][k % 3], 7) for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], DOC)


def test_encoding_is_lossless_with_dropout_and_plain_without(odd):
    model = tokenizer_model()
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in encode_texts(odd, model, dropout=0.0).collect():
        text = ODD_TEXTS[r.doc_id]
        assert (r.ids is None) == (text is None) and (text is None or "▁" in text or r.ids == plain.encode(text))
    varied = encode_texts(odd, model, dropout=0.3)
    assert all(r.text == ODD_TEXTS[r.doc_id] for r in decode_ids(varied, model).collect())
    assert any(r.ids != plain.encode(ODD_TEXTS[r.doc_id]) for r in varied.where("ids is not null").collect())


def test_merges_are_drawn_for_each_occurrence(spark):
    model = tokenizer_model()
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = 20_000
    docs = spark.createDataFrame([(1, "a" + " a" * (n - 1), "", 0), (2, "the" + " the" * (n - 1), "", 0)], DOC)
    one, three = (r.ids for r in encode_texts(docs, model, dropout=0.1).orderBy("doc_id").collect())
    # A blank and a letter take one join.
    assert abs(one.count(plain.encode("a")[0]) / n - 0.9) < 0.01
    assert len(set(three)) > 4


def test_words_that_never_repeat_are_encoded_quickly():
    draw, n = random.Random(5), 150_000
    # Made-up words, nearly all of them different.
    text = " ".join("".join(draw.choices("aeinorst", k=12)) for _ in range(n))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text], "key": [7]})
    model = tokenizer_model()
    start = time.process_time()
    [encoded] = merge_dropout._encode(model, 0.1)([batch])
    assert time.process_time() - start < 5
    assert len(encoded.column("ids")[0]) > n


def test_packing_places_every_token_once(odd):
    window = 64
    tokenizer = Tokenizer.from_str(tokenizer_json())
    pieces = pack_documents(odd, tokenizer_json(), window=window).collect()
    filled = {}
    for p in pieces:
        for k in range(p.length):
            assert filled.setdefault((p.sequence_id, p.offset + k), p.doc_id) == p.doc_id
        ids = tokenizer.encode(ODD_TEXTS[p.doc_id] or "", add_special_tokens=False).ids + [1]
        assert len(ids) == p.doc_tokens
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start:p.start + p.length]
    total = sum(p.length for p in pieces)
    assert sorted(filled) == [(k // window, k % window) for k in range(total)]


def test_windows_follow_target_shares():
    phases = plan_phases({"=a": 900_000, "=b": 300_000, "=c": 50_000}, 2048, {"=a": 1, "=b": 1, "=c": 1})
    quotas = phases[0].quotas
    assert max(quotas.values()) - min(quotas.values()) <= 1
    used = {q: sum(p.quotas.get(q, 0) * p.cycles for p in phases) for q in quotas}
    assert used == {"=a": 900_000, "=b": 300_000, "=c": 50_000}


def test_small_sources_last_to_the_end():
    sizes = {"=a": 90_000_000, "=b": 9_900_000, "=c": 99_000, "=d": 1_000}
    phases, total = plan_phases(sizes, 2048), sum(sizes.values())
    for q, widest in (("=c", 0.01), ("=d", 0.5)):
        starts, places = cut(phases, q, 0, sizes[q], 2048)
        assert np.diff([0, *np.sort(places), total]).max() < widest * total
        assert len(starts) < sizes[q] / 50  # in pieces worth cutting


def test_every_position_is_filled_once_whatever_the_sizes():
    draw = random.Random(3)
    for shares in (None, {"=0": 1, "=1": 5, "=2": 0.001}):
        for _ in range(12):
            sizes = {f"={k}": int(10 ** draw.uniform(0, 5)) for k in range(draw.choice([1, 3, 9, 300]))}
            phases, filled = plan_phases(sizes, 64, shares), np.zeros(sum(sizes.values()), int)
            for q, n in sizes.items():
                edges = sorted({0, n, *[draw.randrange(n) for _ in range(3)]})
                for a, b in zip(edges, edges[1:]):
                    starts, places = cut(phases, q, a, b - a, 64)
                    lengths = np.diff(starts, append=b)
                    assert starts[0] == a and lengths.min() > 0 and (places % 64 + lengths).max() <= 64
                    at = np.repeat(places - np.cumsum(lengths) + lengths, lengths) + np.arange(b - a)
                    np.add.at(filled, at, 1)
            assert (filled == 1).all()


def test_targets_hold_for_sources_beyond_the_largest(spark):
    docs = spark.range(2 * MOST_QUEUES + 2).selectExpr(
        "id as doc_id", "'some words' as text", f"case when id < 2 * {MOST_QUEUES} then concat('s', id div 2) else concat('z', id) end as source")
    rare = f"z{2 * MOST_QUEUES + 1}"
    first = pack_documents(docs, tokenizer_json(), shares={rare: 1.0}).orderBy("sequence_id", "offset").first()
    assert first.doc_id == 2 * MOST_QUEUES + 1


def test_links_equal_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(60):
        base = [draw.choice(words) for _ in range(draw.choice([1, 3, 5, 7, 9, 12, 30, 90]))]
        for _ in range(draw.randint(1, 4)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else "\n".join(copy))
    texts += [None, "", " \t"]
    assert_links_equal_brute_force(spark, texts)


def test_links_within_a_family_of_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ELEMENTS", 2000)  # several blocks and parts
    draw = random.Random(7)
    base, texts = [f"w{k}" for k in range(150)], []
    for k in range(150):
        copy = list(base)
        for place in draw.sample(range(0, 150, 5), draw.randint(1, 6)):
            copy[place] = f"x{draw.choice([1, 2, k + 3])}"
        texts.append(" ".join(copy))
    assert_links_equal_brute_force(spark, texts)


def assert_links_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], DOC)
    sets = []
    for t in texts:
        w = [x for x in re.split("[\x20\x09-\x0D]+", (t or "").lower()) if x]
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    root = list(range(len(texts)))
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert got == {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_languages_and_mixtures(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    names, table = learn_languages(docs.where("doc_id % 4 <> 0"))
    tested = docs.where("doc_id % 4 = 0 and length(text) > 50")
    right = (identify_languages(tested, names, table).join(tested.select("doc_id", "lang"), "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right > 0.97
    parts = {lang: " ".join(r.text for r in tested.where(F.col("lang") == lang).limit(5).collect()) for lang in ("en", "fr")}
    mixed = spark.createDataFrame([(1, parts["en"][:1500] + " " + parts["fr"][:1500], "", 0), (2, "12 -- 5", "", 0),
                                   (3, None, "", 0), (4, "", "", 0)], DOC)
    got = {r.doc_id: r for r in identify_languages(mixed, names, table).collect()}
    assert {x.lang for x in got[1].languages} == {"en", "fr"} and 0.3 < got[1].score < 0.7
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k in (2, 3, 4))
    assert identify_languages(mixed, [], table).where("lang_pred = 'und'").count() == 4


def test_toxicity_of_held_out_rows_and_exact_neighbours(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    index = index_examples(docs, labels.where("doc_id % 5 <> 0"))
    held = score_toxicity(docs, index).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in held]) > 0.9
    for k in range(0, len(index.ids), 7):
        at = np.flatnonzero(index.vectors[k])
        _, cosines = index.nearest(at, index.vectors[k, at], 5)
        exact = np.sort(index.vectors @ index.vectors[k])[::-1][:5]
        assert np.allclose(cosines, exact[exact > 0][:len(cosines)])
    empty = index_examples(docs, labels.where("false"))
    assert score_toxicity(docs.limit(5), empty).where("score = 0").count() == 5


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOC)
    assert pack_documents(docs, tokenizer_json()).count() == 0
    assert link_documents(docs).count() == 0
    assert encode_texts(docs, tokenizer_model()).count() == 0


def test_language_with_one_repeated_text_is_learned(spark):
    rows = [("Das ist ein Satz über das Wetter und die Felder.", "de")] * 5000 + [
        (f"This is sentence number {k} about the weather and the fields.", "en") for k in range(50)]
    names, table = learn_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=40)
    asked = spark.createDataFrame([(1, "Die Felder und das Wetter"), (2, "the fields and the weather")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(asked, names, table).orderBy("doc_id").collect()] == ["de", "en"]
