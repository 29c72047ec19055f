"""Crawls over stored pages: the link graph is a DataFrame of edges.

Each hop is a join of the frontier to the edges and an anti join with the
URLs already seen.  Hops are few (a depth limit or a page budget); each
hop's result is checkpointed so the plan does not grow with the hop count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.pages import html_pages, latest_fetches, page_links
from tidemark.session import ensure_checkpoints, staged, unstage
from tidemark.sources.tables import read_table


def _no_fragment(c):
    return F.regexp_replace(c, r"#.*$", "")


def link_edges(pages: DataFrame) -> DataFrame:
    """(src, dst) from the latest HTML fetch of each URL to its http(s) links, fragments removed."""
    html = html_pages(latest_fetches(pages))
    links = page_links(html).where(F.col("scheme").isin("http", "https"))
    src = html.select("page_id", _no_fragment(F.col("url")).alias("src"))
    return links.join(src, "page_id").select("src", _no_fragment(F.col("url")).alias("dst")).distinct()


def site_roots(pages: DataFrame) -> DataFrame:
    host = F.try_parse_url(F.col("url"), F.lit("HOST"))
    return pages.select(F.concat(F.lit("https://"), host, F.lit("/")).alias("url")).where(F.col("url").isNotNull()).distinct()


def reach(pages: DataFrame, max_depth: int = 3) -> DataFrame:
    """Every URL reachable from the site roots within `max_depth` links, with its fewest hops."""
    spark = pages.sparkSession
    ensure_checkpoints(spark)
    edges = link_edges(pages).checkpoint()
    frontier = site_roots(pages).checkpoint()
    seen = frontier.select("url", F.lit(0).alias("depth"))
    for d in range(1, max_depth + 1):
        nxt = frontier.join(edges, frontier["url"] == edges["src"]).select(F.col("dst").alias("url")).distinct()
        nxt = nxt.join(seen, "url", "left_anti").checkpoint()
        seen = seen.unionByName(nxt.select("url", F.lit(d).alias("depth"))).checkpoint()
        frontier = nxt
    fetched = html_pages(latest_fetches(pages)).select(_no_fragment(F.col("url")).alias("url")).distinct() \
        .withColumn("fetched", F.lit(True))
    return seen.join(fetched, "url", "left").select(
        "url", F.col("depth").cast("int").alias("depth"), F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"))


def broken_links(pages: DataFrame) -> DataFrame:
    """Links on current pages whose target was last fetched with a status of 300 or more."""
    current = html_pages(latest_fetches(pages))
    links = page_links(current).where(F.col("scheme").isin("http", "https")).select(
        "page_id", "position", "href", _no_fragment(F.col("url")).alias("target"))
    status = pages.groupBy(_no_fragment(F.col("url")).alias("target")).agg(
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("status")).where("status >= 300")
    return links.join(status, "target").join(current.select("page_id", F.col("url").alias("page_url")), "page_id").select(
        "page_id", "position", "page_url", "href", "target", "status")


def rank_by_links(pages: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, steps: int = 5) -> DataFrame:
    """Every known URL with its share of a reader who follows links, and with `1 - damping` starts anew anywhere.

    A reader at a URL without links starts anew too.  Starting anew gives every
    URL the same, so it is enough to add up what an equal start passes on along
    the links, link by link, and to scale the sums to 1 at the end.  It ends
    when what is passed on adds less than `tolerance` of any URL's sum.  Each
    step is one aggregate by URL; every `steps` steps the sums are staged.
    """
    edges = staged(link_edges(pages).where("src != dst"), "rank-links")
    fetched = pages.select(_no_fragment(F.col("url")).alias("url")).where("url is not null").distinct()
    known = fetched.withColumn("fetched", F.lit(True)).unionByName(edges.select(F.col("dst").alias("url"), F.lit(False).alias("fetched")))
    targets = edges.groupBy(F.col("src").alias("url")).agg(F.collect_list("dst").alias("targets"))
    nodes = staged(known.groupBy("url").agg(F.max("fetched").alias("fetched"), F.count_if(~F.col("fetched")).alias("in_links"))
                   .join(targets, "url", "left"), "rank-urls")
    links = nodes.select("url", F.coalesce("targets", F.array().cast("array<string>")).alias("targets"))
    now = staged(nodes.select("url", F.lit(1.0).alias("sum"), F.lit(1.0).alias("passed")), "rank-sums")
    while (now.agg(F.max(F.col("passed") / F.col("sum"))).first()[0] or 0) > tolerance:
        after = now
        for _ in range(steps):
            share = F.try_divide(F.col("passed") * damping, F.size("targets"))
            kept = F.array(F.struct(F.col("url"), F.col("sum"), F.lit(0.0).alias("passed")))
            given = F.transform("targets", lambda t: F.struct(t.alias("url"), share.alias("sum"), share.alias("passed")))
            after = (after.join(links, "url").select(F.inline(F.concat(kept, given)))
                     .groupBy("url").agg(F.sum("sum").alias("sum"), F.sum("passed").alias("passed")))
        after = staged(after, "rank-sums")
        unstage(now)
        now = after
    total = now.select(F.sum("sum")).scalar()
    return now.join(nodes, "url").select("url", (F.col("sum") / total).alias("rank"), "in_links", "fetched")


def _url_score(url, keywords):
    low = F.lower(url)
    share = sum((F.when(low.contains(k), 1.0).otherwise(0.0) for k in keywords), F.lit(0.0)) / len(keywords)
    path = F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit(""))
    depth = F.size(F.filter(F.split(path, "/"), lambda s: s != ""))
    return share + 1.0 / (1 + depth)


def best_first(pages: DataFrame, per_round: int = 5, max_pages: int = 25,
               keywords: list[str] | None = None) -> DataFrame:
    """Expand the best-scored frontier URLs first, `per_round` per round, up to `max_pages`.

    A URL's score is the share of keywords in it plus 1 / (1 + path depth);
    ties go to the smaller URL.  One row per expanded URL: its round and score.
    """
    keywords = ["kor", "lum", "ren"] if keywords is None else keywords
    spark = pages.sparkSession
    ensure_checkpoints(spark)
    edges = link_edges(pages).checkpoint()
    frontier = site_roots(pages).checkpoint()
    expanded = None
    done = 0
    rnd = 0
    while done < max_pages:
        cand = frontier if expanded is None else frontier.join(expanded.select("url"), "url", "left_anti")
        take = min(per_round, max_pages - done)
        pick = cand.withColumn("score", _url_score(F.col("url"), keywords)) \
            .orderBy(F.desc("score"), F.col("url")).limit(take).withColumn("round", F.lit(rnd)).checkpoint()
        n = pick.count()
        if n == 0:
            break
        expanded = pick if expanded is None else expanded.unionByName(pick).checkpoint()
        new = pick.join(edges, pick["url"] == edges["src"]).select(F.col("dst").alias("url"))
        frontier = frontier.unionByName(new).distinct().checkpoint()
        done += n
        rnd += 1
    if expanded is None:
        return spark.createDataFrame([], "url string, round int, score double")
    return expanded.select("url", F.col("round").cast("int").alias("round"), "score")


def link_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach(read_table(spark, base_dir, "fetched_pages"))


def link_best_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_first(read_table(spark, base_dir, "fetched_pages"))


def site_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return broken_links(read_table(spark, base_dir, "fetched_pages"))


def link_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_by_links(read_table(spark, base_dir, "fetched_pages"))
