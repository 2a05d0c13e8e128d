"""Sharding, archives, page text and vector search on small tables made up for the tests."""

import hashlib
import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from metafold.llm.archives import archive_pages, members
from metafold.llm.page_text import extract_pages
from metafold.llm.sharding import communication_matrix, sharded_documents, shuffle_into_shards
from metafold.llm.top_k import top_k, whole_number_vectors
from metafold.llm.vector_copies import link_near_copies

PAGE = "page_id long, url string, html string, text string"


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    df = spark.range(1003).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("x"), F.lit(1).alias("shard"))
    rows = shuffle_into_shards(df, 8, seed=3).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {125, 126}
    assert sorted(r.x or -1 for r in rows) == sorted(k if k % 3 else -1 for k in range(1003))
    assert shuffle_into_shards(df.where("false"), 8).count() == 0
    matrix = communication_matrix([10, 0, 33, 7], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 33, 7] and sorted(matrix.sum(axis=0)) == [12, 12, 13, 13]


def test_shards_hold_the_texts(spark, tiny):
    shards = sharded_documents(spark, tiny)
    assert "text" in spark.read.parquet(*shards.inputFiles()).columns and shards.where("size > 1").count() > 0


class _Bytes:
    def __init__(self, data):
        self.data = data

    def read_at(self, n, at):
        return self.data[at:at + n]


def test_zip_directories_with_and_without_wide_fields(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            z.writestr("one", b"first member, stored")
            z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
            z.writestr("two", b"second member")
            z.comment = b"a note"
        data = out.getvalue()
        found = members(_Bytes(data), len(data))
        assert {n: data[a:a + k] for n, (a, k) in found.items()} == {
            "one": b"first member, stored", "two": b"second member"}


def test_archives_return_what_was_written(spark):
    html = ["<p>long enough to be shared: é" + "x" * 100, None, "", "short", "short"]
    rows = [(5, "http://a/\r\nb", html[0], ""), (3, None, html[0], ""), (9, "http://c", html[0], ""), (None, "u", html[0], ""),
            *[(20 + k, "http://d", h, "") for k, h in enumerate(html[1:])]]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(rows, PAGE), package_bytes=300).collect()}
    assert len(got) == len(rows)
    for page_id, _, h, _ in rows:
        data = (h or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = h == html[0] and page_id != 3
        assert (got[page_id].record_type, got[page_id].refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert revisit or bytes(got[page_id].payload) == data
    assert archive_pages(spark.createDataFrame([], PAGE)).count() == 0


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = ('<html><head><title>no</title><script>var a="<p>no</p>"</script></head><body><header>no</header><nav>no</nav>'
            '<div class="cookie-notice">no</div><div class="story-{n}"><h1>Title &amp;  more</h1><p>One <b>bold</b> '
            'word {n}.<p>Two<ul><li>a</li></ul><p class="ad">no</p></div><form>no</form>'
            '<div id="comments"><p>no, and at great length, so that it would win</p></div><footer>no</footer>')
    rows = [(k, "http://h.example/x", page.replace("{n}", str(k)), "") for k in range(3)]
    rows += [(7, None, None, ""), (8, "bad url", "", ""), (9, "http://h.example/y", "plain text <b", "")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, PAGE)).collect()}
    assert all(got[k] == f"Title & more\nOne bold word {k}.\nTwo\na" for k in range(3))
    assert got[7] == got[8] == "" and got[9].startswith("plain text")


def _main_text(spark, *pages):
    rows = [(k, "http://h.example/x", f"<html><body>{p}</body></html>", "") for k, p in enumerate(pages)]
    return [r.text for r in extract_pages(spark.createDataFrame(rows, PAGE)).orderBy("page_id").collect()]


def test_page_text_keeps_articles_whose_classes_sound_like_noise(spark):
    words, links = "Some running text of the article. " * 9, "<div class='social'><a href='/'>Tell your friends</a></div>"
    for name in ("overflow-hidden", "elementor-widget-container", "category-social"):
        parts = "".join(f"<div class='{name}'><p>{words}{k}</p></div>" for k in range(12))
        for page in (f"<article class='{name}'><p>{words}</p>{links}</article>", f"<article>{parts}{links}</article>"):
            text, = _main_text(spark, page)
            assert text.count(words.strip()) == page.count(words.strip()) and "friends" not in text
    comments = f"<div class='comments'><p>{'A long remark. ' * 99}</p></div>"
    assert _main_text(spark, f"<article class='no-comments'><h1>A</h1><p>{words}</p>{comments}</article>") == [
        f"A\n{words.strip()}"]


def test_page_text_has_headline_and_lead_beside_the_body(spark):
    body = f"<div class='entry-content'><p>{'The body of the text. ' * 20}</p></div>"
    top, links = "<h1>Headline</h1><p>The lead.</p>", "<div class='more'><a href='/'>Other pages</a></div>"
    for page in (f"<article><header>{top}</header>{body}</article>{links}", f"<main>{top}<article>{body}</article></main>{links}",
                 f"<div class='post'>{top}{body}</div>{links}", f"<div>{top}</div>{body}{links}"):
        text, = _main_text(spark, page)
        assert text.startswith("Headline\nThe lead.\nThe body") and "Other" not in text


def _vectors(spark, n=400):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(n, 16))
    x[n // 2:] = x[:n - n // 2] + draw.normal(size=(n - n // 2, 16)) * 0.03
    x[5] = x[6]
    rows = [(k, v.tolist(), k % 2 if k % 50 else None) for k, v in enumerate(x)]
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 1)]
    return x, rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_top_k_equals_brute_force(spark):
    x, _, table = _vectors(spark)
    vectors = whole_number_vectors(table)
    got = top_k(vectors, vectors.where("vec_id % 20 = 0"), 5)
    whole = np.vstack([np.floor(x * 256), np.zeros(16)])
    ids = np.array([*range(400), 401])
    for q, rows in got.toPandas().groupby("query_id"):
        scores = whole @ whole[np.flatnonzero(ids == q)[0]]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:5]
        rows = rows.sort_values("rank")
        assert rows["vec_id"].tolist() == ids[order].tolist() and rows["score"].tolist() == scores[order].tolist()
    assert top_k(vectors.where("vec_id < 3"), vectors.where("vec_id = 0"), 5).count() == 2


def test_near_copies_are_found_within_labels(spark):
    x, rows, table = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([-1 - r[0] if r[2] is None else r[2] for r in rows[:400]])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(400, dtype=bool)
    got = {r.vec_id: r for r in link_near_copies(table).collect()}
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values())
    assert 0.9 * links.sum() <= found <= links.sum()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(400, 404))
    assert all(r.kept == (r.component_id == r.vec_id) and r.component_id <= r.vec_id for r in got.values())


def test_near_copies_of_a_family_with_half_of_all_rows_are_found(spark):
    draw, n = np.random.default_rng(1), 1600
    x = draw.normal(size=(n, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:n // 2] = x[0] + x[:n // 2] * 0.12
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum() - n
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)],
                                  "vec_id long, embedding array<double>, label int")
    found = link_near_copies(table).agg(F.sum("n_links")).first()[0]
    assert links > n * n / 5 and 0.95 * links <= found <= links


def test_deeply_nested_page_keeps_its_text(spark):
    assert _main_text(spark, "<div>" * 20_000 + "<p>Far inside.</p>") == ["Far inside."]
