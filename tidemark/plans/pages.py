"""Jobs over a table of fetched web pages.

The HTML work runs in Arrow-batched Python tasks (`mapInPandas`): each task
parses its own pages, so pages are spread over the cluster like any rows.
Everything around it -- choosing pages, URL rules, scoring, BM25 statistics,
crawling the link graph -- is DataFrame code.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import html as H
from tidemark.functions.trades import parse_iso_instant
from tidemark.session import staged
from tidemark.sources.tables import read_table

PAGE_COLUMNS = ["url", "page_id", "fetched_at", "status", "content_type", "html"]


def is_html_page() -> Column:
    return ((F.col("status") == 200) & F.lower(F.col("content_type")).startswith("text/html")
            & F.col("html").isNotNull() & (F.col("html") != ""))


def html_pages(pages: DataFrame) -> DataFrame:
    return pages.where(is_html_page())


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per URL: the latest fetch, ties to the larger page_id."""
    cols = [c for c in PAGE_COLUMNS if c != "url"]
    g = pages.groupBy("url").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("_r"))
    return g.select("url", *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_latest(table: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge new fetches into a page table keyed by URL; older fetches change nothing."""
    return latest_fetches(table.select(*PAGE_COLUMNS).unionByName(fetches.select(*PAGE_COLUMNS)))


def _map_pages(pages: DataFrame, fn, schema: T.StructType) -> DataFrame:
    """Run `fn(page_id, url, html) -> list of row tuples` over pages in Arrow batches."""
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for pid, url, html in zip(b["page_id"], b["url"], b["html"]):
                rows.extend(fn(int(pid), url, html))
            yield pd.DataFrame(rows, columns=names)

    return pages.select("page_id", "url", "html").mapInPandas(run, schema)


def clean_texts(pages: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                           T.StructField("text", T.StringType())])
    return _map_pages(html_pages(pages), lambda pid, url, h: [(pid, url, H.clean_text(H.parse(h)))], schema)


def page_links(pages: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
        T.StructField("href", T.StringType()), T.StructField("url", T.StringType()),
        T.StructField("scheme", T.StringType()), T.StructField("text", T.StringType()),
        T.StructField("internal", T.BooleanType()),
    ])

    def fn(pid, url, h):
        return [(pid, i, *link) for i, link in enumerate(H.links(H.parse(h), url))]

    return _map_pages(html_pages(pages), fn, schema)


def page_images(pages: DataFrame) -> DataFrame:
    schema = T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
        T.StructField("src", T.StringType()), T.StructField("url", T.StringType()),
        T.StructField("alt", T.StringType()),
    ])

    def fn(pid, url, h):
        return [(pid, i, *img) for i, img in enumerate(H.images(H.parse(h), url))]

    return _map_pages(html_pages(pages), fn, schema)


def page_metadata(pages: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                           T.StructField("title", T.StringType()), T.StructField("description", T.StringType())])
    return _map_pages(html_pages(pages), lambda pid, url, h: [(pid, url, *H.metadata(H.parse(h)))], schema)


def page_fields(pages: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("headline", T.StringType()),
                           T.StructField("byline", T.StringType()), T.StructField("_published", T.StringType())])
    raw = _map_pages(html_pages(pages), lambda pid, url, h: [(pid, *H.extract(H.parse(h)))], schema)
    return raw.select("page_id", "headline", "byline", parse_iso_instant(F.trim("_published")).alias("published"))


def page_markdown(pages: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                           T.StructField("markdown", T.StringType())])
    return _map_pages(html_pages(pages), lambda pid, url, h: [(pid, url, H.markdown(H.parse(h), url))], schema)


def page_citations(md: DataFrame) -> DataFrame:
    """Markdown links rewritten as numbered citations plus a reference list per page."""
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                           T.StructField("text", T.StringType()),
                           T.StructField("references", T.ArrayType(T.StringType()))])

    def run(batches):
        for b in batches:
            out = [(pid, url, *H.citations(m or "")) for pid, url, m in zip(b["page_id"], b["url"], b["markdown"])]
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return md.mapInPandas(run, schema)


def page_blocks(pages: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
                           T.StructField("text", T.StringType())])

    def fn(pid, url, h):
        return [(pid, i, t) for i, t in enumerate(H.blocks(H.parse(h)))]

    return _map_pages(html_pages(pages), fn, schema)


def fetch_changes(pages: DataFrame) -> DataFrame:
    """Each repeated fetch of a URL against the one before: status, whether the clean text changed, links gained and lost.

    Pages are reduced to a hash of their text and their distinct links before fetches are put in order.
    """
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("_text", T.StringType()),
                           T.StructField("_links", T.ArrayType(T.StringType()))])

    def fn(pid, url, h):
        root = H.parse(h)
        text = hashlib.sha256(H.clean_text(root).encode("utf-8", "surrogatepass")).hexdigest()
        return [(pid, text, sorted({link[1] for link in H.links(root, url)} - {None}))]

    content = _map_pages(html_pages(pages), fn, schema)
    by_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    before = F.lag(F.struct("page_id", "fetched_at", "status", "_text", "_links")).over(by_time)
    fetches = pages.select("page_id", "url", "fetched_at", "status").join(content, "page_id", "left")
    gained = lambda now, then: F.when(now.isNotNull() & then.isNotNull(), F.size(F.array_except(now, then))).cast("long")
    return fetches.withColumn("_b", before).where("_b is not null").select(
        "page_id", "url", F.col("_b.page_id").alias("previous_page_id"),
        (F.unix_micros("fetched_at") - F.unix_micros("_b.fetched_at")).alias("gap_us"),
        F.col("_b.status").alias("previous_status"), "status", (F.col("_text") != F.col("_b._text")).alias("text_changed"),
        gained(F.col("_links"), F.col("_b._links")).alias("links_added"),
        gained(F.col("_b._links"), F.col("_links")).alias("links_removed"))


TOKEN = r"[\p{L}\p{N}]+"


def bm25(blocks: DataFrame, query: str, k1: float = 1.2, b: float = 0.75, min_score: float = 1.0) -> DataFrame:
    """Blocks scoring at least `min_score` for `query` by BM25 over all blocks.

    Corpus statistics are one aggregate over the block table (N, average
    length) and per-term block counts for the query terms only; they join the
    per-block term counts as small tables.
    """
    terms = sorted(set(re.findall(r"[^\W_]+", query.lower())))
    tok = blocks.select("page_id", "position", "text",
                        F.regexp_extract_all(F.lower("text"), F.lit(TOKEN), 0).alias("_tok"))
    tok = tok.withColumn("_len", F.size("_tok"))
    stats = tok.agg(F.count(F.lit(1)).alias("_blocks"), F.avg("_len").alias("_avgdl"))
    hits = tok.select("page_id", "position", "_len", F.explode(F.filter("_tok", lambda x: x.isin(*terms))).alias("term"))
    tf = hits.groupBy("page_id", "position", "_len", "term").agg(F.count(F.lit(1)).alias("_f"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_holding"))
    j = tf.join(df, "term").withColumns({"_blocks": stats.select("_blocks").scalar(), "_avgdl": stats.select("_avgdl").scalar()})
    idf = F.log((F.col("_blocks") - F.col("_holding") + 0.5) / (F.col("_holding") + 0.5) + 1)
    part = idf * F.col("_f") * (k1 + 1) / (F.col("_f") + k1 * (1 - b + b * F.col("_len") / F.col("_avgdl")))
    scores = j.groupBy("page_id", "position").agg(F.sum(part).alias("score")).where(F.col("score") >= min_score)
    return scores.join(blocks, ["page_id", "position"]).select("page_id", "position", "text", "score")


def cosine_blocks(blocks: DataFrame, query: str, threshold: float = 0.3, model=None) -> DataFrame:
    """Blocks whose embedding has cosine similarity at least `threshold` with the query's.

    `model` maps a DataFrame of `text` to `(text, embedding)`, as the corpus
    embeddings do; the default is the offline hashed-token model.  The query
    is embedded once by the same model (one row, taken to the driver as a
    literal); each block's cosine is then a per-row expression, so the job
    is one pass over the blocks with no join.
    """
    from tidemark.plans.retrieval import hashing_model

    model = model or hashing_model()
    spark = blocks.sparkSession
    q = model(spark.createDataFrame([(query,)], "text string")).first()["embedding"]
    qv = F.array(*[F.lit(float(x)) for x in q]).cast("array<double>")
    qnorm = sum(float(x) * float(x) for x in q) ** 0.5
    texts = blocks.select("text").distinct()
    vec = model(texts).select("text", F.col("embedding").cast("array<double>").alias("_e"))
    dot = F.aggregate(F.zip_with(F.col("_e"), qv, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(F.col("_e"), F.lit(0.0), lambda acc, x: acc + x * x))
    sims = vec.select("text", F.try_divide(dot, norm * F.lit(qnorm)).alias("similarity"))
    kept = sims.where(F.col("similarity") >= F.lit(threshold))
    return blocks.join(kept, "text").select("page_id", "position", "text", "similarity")


def glob_regex(glob: str) -> str:
    return "^" + "".join(".*" if ch == "*" else "." if ch == "?" else re.escape(ch) for ch in glob) + "$"


def url_host(url: Column) -> Column:
    """Host of an absolute URL in lower case, whatever its path holds."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1))


def url_path(url: Column) -> Column:
    """Path of an absolute URL; empty if it has none."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def allowed_pages(pages: DataFrame, hosts: list[str], path_glob: str = "/*", types: list[str] | None = None) -> DataFrame:
    types = ["text/html"] if types is None else types
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    ctype = F.lower(F.trim(F.split(F.col("content_type"), ";").getItem(0)))
    keep = host.isin(*[h.lower() for h in hosts]) & path.rlike(glob_regex(path_glob)) & ctype.isin(*[t.lower() for t in types])
    return pages.where(F.coalesce(keep, F.lit(False)))


def url_scores(pages: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    keywords = ["kor", "lum", "ren"] if keywords is None else keywords
    low = F.lower("url")
    share = sum((F.when(low.contains(k.lower()), 1.0).otherwise(0.0) for k in keywords), F.lit(0.0)) / max(len(keywords), 1)
    path = url_path(F.col("url"))
    depth = F.size(F.filter(F.split(path, "/"), lambda s: s != ""))
    return pages.select("page_id", "url", share.alias("keyword_score"), depth.cast("int").alias("depth"),
                        (1.0 / (1 + depth)).alias("depth_score"))


# Jobs over a table folder -------------------------------------------------

def _pages(spark, base_dir):
    return read_table(spark, base_dir, "fetched_pages")


def pages_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_fetches(_pages(spark, base_dir))


def pages_clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_texts(_pages(spark, base_dir))


def pages_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_links(_pages(spark, base_dir))


def pages_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_images(_pages(spark, base_dir))


def pages_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_metadata(_pages(spark, base_dir))


def pages_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_fields(_pages(spark, base_dir))


def pages_markdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_markdown(_pages(spark, base_dir))


def pages_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_citations(page_markdown(_pages(spark, base_dir)))


def blocks_bm25(spark: SparkSession, base_dir: str) -> DataFrame:
    # The scores read the blocks several times; staged, each page is parsed once.
    return bm25(staged(page_blocks(_pages(spark, base_dir)), "page-blocks"), "kor lum ren")


def blocks_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page blocks close in meaning to the crawl's topic keywords (embedding cosine >= 0.3)."""
    return cosine_blocks(page_blocks(_pages(spark, base_dir)), "kor lum ren", 0.3)


def url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return allowed_pages(_pages(spark, base_dir), ["wiki.alder.test", "docs.dunmore.test"]).select(
        "page_id", "url", "fetched_at", "status", "content_type", "html")


def url_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_scores(_pages(spark, base_dir))


def page_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed from each fetch of a page to the next, to decide how often to fetch it."""
    return fetch_changes(_pages(spark, base_dir))
