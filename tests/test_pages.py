"""Page jobs on small hand-written pages with known results."""

from datetime import datetime, timezone

import pytest
from tidemark.plans.crawl import reach
from tidemark.plans.pages import (allowed_pages, bm25, clean_texts, latest_fetches, page_fields, page_links, page_metadata,
                                  url_scores)

SCHEMA = "page_id long, url string, fetched_at timestamp, status int, content_type string, html string"
T = datetime(2026, 1, 26, tzinfo=timezone.utc)

PAGE = (
    "<!DOCTYPE html><html><head><title> My  Title </title>"
    '<meta name="Description" content="About &amp; more">'
    "<script>var s='</p><p>never shown';</script><style>.x{}</style></head><body>"
    '<header><a href="/">Home</a></header><nav><a href="/about">About</a></nav>'
    '<h1 class="title main">Head line</h1><span class="byline">By Ann</span>'
    '<time datetime="2025-06-26T01:16:09">x</time>'
    '<p class="heading">gone</p><div class="Cookie-Consent">gone too</div>'
    "<p>first &amp; one<ul><li>item a<li>item b</ul>"
    '<p>See <a href="https://other.test/x?q=1#frag">other</a> and <a href="#top">top</a>'
    ' <a href="mailto:a@b.test">mail</a> <img src="/i.png" alt="pic"></p>'
    "<footer>(c)</footer></body></html>"
)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_clean_text_removes_boilerplate_and_ads(spark):
    df = pages_df(spark, [(1, "https://a.test/", T, 200, "text/HTML; charset=utf-8", PAGE),
                          (2, "https://a.test/x", T, 404, "text/html", None),
                          (3, "https://a.test/y", T, 200, "application/pdf", "")])
    rows = clean_texts(df).collect()
    assert len(rows) == 1
    assert rows[0].text == "My Title Head lineBy Annxfirst & oneitem aitem bSee other and top mail"


def test_links_resolve_and_flag_internal(spark):
    df = pages_df(spark, [(1, "https://a.test/dir/page", T, 200, "text/html", PAGE)])
    got = [(r.position, r.href, r.url, r.scheme, r.text, r.internal) for r in page_links(df).orderBy("position").collect()]
    assert got == [
        (0, "/", "https://a.test/", "https", "Home", True),
        (1, "/about", "https://a.test/about", "https", "About", True),
        (2, "https://other.test/x?q=1#frag", "https://other.test/x?q=1#frag", "https", "other", False),
        (3, "#top", "https://a.test/dir/page#top", "https", "top", True),
        (4, "mailto:a@b.test", "mailto:a@b.test", "mailto", "mail", False),
    ]


def test_metadata_and_fields(spark):
    df = pages_df(spark, [(1, "https://a.test/", T, 200, "text/html", PAGE)])
    m = page_metadata(df).collect()[0]
    assert (m.title, m.description) == ("My Title", "About & more")
    f = page_fields(df).collect()[0]
    assert (f.headline, f.byline) == ("Head line", "By Ann")
    assert f.published == datetime(2025, 6, 26, 1, 16, 9)


def test_latest_fetch_per_url(spark):
    df = pages_df(spark, [(1, "u", T, 200, "text/html", "a"), (2, "u", T, 500, "text/html", None),
                          (3, "v", T, 200, "text/html", "c")])
    got = {r.url: r.page_id for r in latest_fetches(df).collect()}
    assert got == {"u": 2, "v": 3}


def test_bm25_scores_by_formula(spark):
    import math
    blocks = spark.createDataFrame([(1, 0, "kor kor x"), (1, 1, "y z"), (2, 0, "lum y")],
                                   "page_id long, position int, text string")
    got = {(r.page_id, r.position): r.score for r in bm25(blocks, "kor lum kor", min_score=0.0).collect()}
    n, avg = 3, 7 / 3

    def s(f, ln, holding):
        return math.log((n - holding + 0.5) / (holding + 0.5) + 1) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * ln / avg))

    assert got[(1, 0)] == pytest.approx(s(2, 3, 1))
    assert got[(2, 0)] == pytest.approx(s(1, 2, 1))
    assert (1, 1) not in got


def test_reach_matches_breadth_first_search(spark):
    def page(i, url, links):
        body = "".join(f'<p><a href="{u}">l</a></p>' for u in links)
        return (i, url, T, 200, "text/html", f"<html><body>{body}</body></html>")

    rows = [
        page(1, "https://h.test/", ["/a", "/b#x"]),
        page(2, "https://h.test/a", ["/c"]),
        page(3, "https://h.test/c", ["/d"]),
        page(4, "https://h.test/d", ["/e"]),
        page(5, "https://h.test/b", ["mailto:x@y"]),
    ]
    got = {r.url: (r.depth, r.fetched) for r in reach(pages_df(spark, rows), max_depth=3).collect()}
    assert got == {
        "https://h.test/": (0, True), "https://h.test/a": (1, True), "https://h.test/b": (1, True),
        "https://h.test/c": (2, True), "https://h.test/d": (3, True),
    }


def test_cosine_blocks_match_numpy(spark):
    import numpy as np

    from tidemark.plans.pages import cosine_blocks
    from tidemark.plans.retrieval import hashing_model, python_model

    texts = ["kor lum ren", "lum lum lum", "nothing here at all", "", "Kor, kor! ren?", "ren", "kor lum ren"]
    blocks = spark.createDataFrame([(i // 3, i % 3, t) for i, t in enumerate(texts)],
                                   "page_id long, position int, text string")
    for model in (hashing_model(), python_model(lambda s: [[float(len(t)), float(t.count("r")), 0.0] for t in s], 3)):
        got = {(r["page_id"], r["position"]): r["similarity"]
               for r in cosine_blocks(blocks, "kor ren", 0.5, model).collect()}
        vecs = {r["text"]: np.array(r["embedding"], dtype=float)
                for r in model(spark.createDataFrame([(t,) for t in set(texts) | {"kor ren"}], "text string")).collect()}
        q = vecs["kor ren"]
        want = {}
        for i, t in enumerate(texts):
            v = vecs[t]
            den = np.linalg.norm(v) * np.linalg.norm(q)
            if den > 0 and v @ q / den >= 0.5:
                want[(i // 3, i % 3)] = v @ q / den
        assert set(got) == set(want)
        assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_unusual_urls_are_judged_by_their_parts(spark):
    df = spark.createDataFrame([(1, "http://U@A.example:80/p q|r/s?x", "Text/HTML; charset=x"), (2, "mailto:a", "text/html")],
                               "page_id long, url string, content_type string")
    assert [r.page_id for r in allowed_pages(df, ["a.example"]).collect()] == [1]
    assert [r.depth for r in url_scores(df).orderBy("page_id").collect()] == [2, 0]
