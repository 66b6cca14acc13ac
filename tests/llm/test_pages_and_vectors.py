"""Page extraction, archives and vector search on rows that the tests build."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import math
import time
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from curricula.llm.exact_search import Search, top_products
from curricula.llm.main_text import Page, add_main_text, added_links, clues, default_model, main_text
from curricula.llm.page_samples import labelled_pages
from curricula.llm.permutation_index import nearest_neighbours, permutation_search
from curricula.llm.warc import read_archives, with_leaders, write_archives, zip_members


def test_main_text_on_unseen_layouts():
    model, right, total = default_model(), 0, 0
    for page in map(Page.of, labelled_pages(60, seed=99)):
        main = model.marginals(page)
        right += sum((main[e] >= 0.5) == page.elements[e].main for e, _ in page.blocks)
        total += len(page.blocks)
    assert right / total > 0.97


def test_main_text_rules(spark):
    html = ('<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One <b>bold</b>\n word<p>Two<script>var x="<p>";'
            '</script></article><div class="comments"><p>Nice!</p></div><footer>&copy; me</footer>')
    assert main_text(html, default_model()) == "A & B\nOne bold word\nTwo"
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<div>" * 3000)], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in add_main_text(pages).collect()}
    assert found == {1: "A & B\nOne bold word\nTwo", 2: "", 3: "", 4: ""}


def test_linked_parts_of_articles_stay():
    links = "".join(f'<li><a href="/{n}">Link {n}</a></li>' for n in range(3))
    html = (f'<nav><ul>{links}</ul></nav><div class="menu">{links}</div><article><h1><a href="/x">Linked heading</a></h1>'
            '<p>Read more in <a href="/r">the annual report</a> and ask us.<p>Plain text.</p><h2>Sources</h2>'
            f'<ul>{links}</ul><p><a href="/z">A paragraph in a link</a></p><div class="caption">A caption</div>'
            f'<div class="related links"><ul>{links}</ul></div></article><aside><ul>{links}</ul></aside><footer>{links}</footer>')
    listed = ["Link 0", "Link 1", "Link 2"]
    for page in html, f"<html><body>{html}</body></html>":
        assert main_text(page, default_model()).split("\n") == [
            "Linked heading", "Read more in the annual report and ask us.", "Plain text.", "Sources", *listed,
            "A paragraph in a link", "A caption"]


def test_marginals_equal_the_sum_over_all_labellings():
    model = default_model()
    page = Page.of('<div><nav>a<a>b</a></nav><article>c<p>d</p><ul><li><a>e</a></li></ul></article></div>')
    looks = page.elements
    alone = [1 / (1 + math.exp(-(model.constant + model.links * links
                                 + sum(model.clues.get(c, 0.0) for c in clues(e)))))
             for e, links in zip(looks, added_links(looks), strict=True)]
    total, main = 0.0, np.zeros(len(looks))
    for labels in itertools.product((0, 1), repeat=len(looks)):
        weight = math.prod(p if on else 1 - p for p, on in zip(alone, labels, strict=True))
        weight *= math.prod(model.agree[labels[e.parent]][on] for e, on in list(zip(looks, labels, strict=True))[1:])
        total, main = total + weight, main + weight * np.array(labels)
    assert model.marginals(page) == pytest.approx((main / total).tolist(), abs=1e-3)


def test_time_grows_with_the_page():
    def seconds(n):
        start = time.process_time()
        main_text("<div>" * n + "</span>" * n + "text", default_model())
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 40 * max(seconds(4000), 0.01)


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/ b", "<p>é</p>"), (3, None, "<p>é</p>"), (7, "u", None), (None, "u", ""), (8, "u", "x" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    paths = write_archives(with_leaders(pages), str(tmp_path), most_bytes=200)
    found = {r["page_id"]: r for r in read_archives(paths, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page_id]["payload"] in (payload, None)
    assert {k: v["refers_to"] for k, v in found.items()} == {5: 3, 3: None, 7: None, None: 7, 8: None}


def test_zip_members_reads_wide_directories():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"hello")
        for i in range(70_000):  # more entries than the narrow directory can count
            package.writestr(f"{i}", b"")
        package.writestr("last", b"bye")
    data, file = out.getvalue(), pa.BufferReader(out.getvalue())
    members = zip_members(file)
    assert len(members) == 70_002
    assert [data[at:at + n] for at, n in (members["a"], members["last"])] == [b"hello", b"bye"]
    with pytest.raises(ValueError):
        zip_members(pa.BufferReader(b"plain text"))


def vectors(spark):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(1500, 16)) * rng.lognormal(0, 0.7, 1500)[:, None]
    made[100:130] = made[100]  # repeated rows, so that scores tie
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    odd = [(2000, None, 0), (2100, [1.0, None], 0), (2200, [math.nan] * 16, 0), (2300, [math.inf] * 16, 0), (None, [1.0], 0)]
    return made, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")


def best(made, query, k):
    scores = made @ made[query]
    return [i for i in np.lexsort((np.arange(len(made)), -scores)) if i != query][:k], scores


def test_exact_products(spark):
    made, table = vectors(spark)
    whole, found = np.floor(1024 * made), top_products(table).collect()
    assert {r["query_id"] for r in found} == set(range(0, 1500, 100))
    for query in range(0, 1500, 100):
        ids, scores = best(whole, query, 10)
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in mine] == [(i, int(scores[i])) for i in ids]
    assert top_products(table.limit(0)).count() == 0


@pytest.mark.parametrize("width", [8, 400])
def test_many_queries_meet_groups_of_vectors_at_once(width):
    rng = np.random.default_rng(5)
    made = np.floor(1024 * rng.normal(size=(3000, width)))
    made[::7] = made[0] + np.floor(rng.normal(size=(429, width)) * 20)  # near copies give high thresholds
    made[10:60], made[70] = made[10], 0
    ids = rng.permutation(3000)
    order = np.argsort(-np.linalg.norm(made, axis=1))
    search = Search(ids[:300], made[:300], 5)
    for start in range(0, 3000, 500):
        some = order[start:start + 500]
        search.look(ids[some], made[some])
    found = search.matches().to_pydict()
    scores = made @ made.T
    for n in range(300):
        want = [i for i in np.lexsort((ids, -scores[n])) if i != n][:5]
        mine = slice(n * 5, n * 5 + 5)
        assert set(found["query_id"][mine]) == {ids[n]}
        assert found["vec_id"][mine] == ids[want].tolist() and found["score"][mine] == scores[n][want].tolist()


def test_permutation_index_recall(spark):
    made, table = vectors(spark)
    found = nearest_neighbours(table).collect()
    hits = 0
    for query in range(0, 1500, 20):
        ids, scores = best(made, query, 20)
        mine = [r for r in found if r["query_id"] == query]
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], rel=1e-12) for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(ids))
    assert hits / (75 * 20) >= 0.9
    assert nearest_neighbours(table.limit(0)).count() == 0


def test_one_very_long_vector_leaves_pivot_orders_alone():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(2000)

    def found(longest):
        search = permutation_search(vectors[:64], longest, 32, 0.05, 10)
        return [x.tolist() for x in search(ids[:50], vectors[:50], None, ids, vectors)][1]

    assert np.mean(np.array(found(1e8)) == np.array(found(1.0))) > 0.99
