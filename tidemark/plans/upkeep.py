"""Keeping stored tables up to date with what the jobs compute.

Each step may be run again after a failure or by mistake: it leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timewin import to_micros
from tidemark.plans.corpus import (
    ITEM_COLUMNS,
    corpus_from_requests,
    dated_additions,
    feedback_items,
    removed_items,
    request_rejects,
    whole_corpus,
)
from tidemark.plans.indicators import branch
from tidemark.plans.messages import MESSAGE_COLUMNS
from tidemark.plans.pages import latest_fetches, merge_latest
from tidemark.session import scratch_dir, staged, unstage
from tidemark.sources import keyed_table
from tidemark.sources.record_log import POSITION, dedup_positions
from tidemark.sources.tables import read_table


def store_requests(requests: DataFrame, corpus: str, set_aside: str) -> DataFrame:
    """Merge training requests into the corpus; requests that give no item go to a table of their own."""
    keyed_table.merge(request_rejects(requests), set_aside, ["request_id"])
    return keyed_table.merge(corpus_from_requests(requests), corpus, ["id"])


def store_answers(runs: DataFrame, corpus: str) -> DataFrame:
    """Merge questions that were answered with rows into the corpus."""
    return keyed_table.merge(feedback_items(runs), corpus, ["id"])


def store_whole_corpus(requests: DataFrame, runs: DataFrame, columns: DataFrame, corpus: str, set_aside: str) -> DataFrame:
    """Merge the items of all sources into a corpus that names the sources of each item."""
    keyed_table.merge(request_rejects(requests), set_aside, ["request_id"])
    return keyed_table.merge(whole_corpus(requests, runs, columns), corpus, ["id"])


def apply_corpus_changes(requests: DataFrame, runs: DataFrame, removals: DataFrame, corpus: str, set_aside: str) -> DataFrame:
    """Bring a dated corpus up to date with additions and removals, in order of their times.

    An item stays if it was added after every removal that names it or its collection.
    The changes may come in several runs, in order of time, and each run may be repeated.
    Requests that give no item go to `set_aside`.
    """
    keyed_table.merge(request_rejects(requests), set_aside, ["request_id"])
    added = staged(dated_additions(requests, runs), "corpus-additions")
    kept = added.join(removed_items(added, removals).select("id"), "id", "left_anti")
    table = keyed_table.merge(kept, corpus, ["id"], newest="added_at")
    unstage(added)
    return keyed_table.remove(removed_items(table, removals), corpus, ["id"])


def delete_from_corpus(ids: DataFrame, corpus: str) -> DataFrame | None:
    return keyed_table.remove(ids, corpus, ["id"])


def store_pages(fetches: DataFrame, pages: str) -> DataFrame:
    """Merge fetches into the page table; an older fetch changes nothing."""
    table = keyed_table.current(fetches.sparkSession, pages)
    return keyed_table.replace(latest_fetches(fetches) if table is None else merge_latest(table, fetches), pages, ["url"])


def store_candles(revised: DataFrame, candles: str) -> DataFrame:
    """Replace the candles that late trades have changed."""
    return keyed_table.merge(revised.drop("late_count"), candles, ["symbol", "interval", "open_time"])


def serve_metrics(latest: DataFrame, serving: str, as_of: Column, expiry: str = "3600s") -> DataFrame:
    """Upsert the latest metrics by symbol and remove symbols not updated since `as_of - expiry`.

    Older metrics than those stored change nothing.
    """
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - F.lit(to_micros(expiry)))
    table = keyed_table.merge(latest, serving, ["symbol"], newest="updated_at")
    return keyed_table.remove(table.where(F.col("updated_at") <= cutoff), serving, ["symbol"])


def store_judged_trades(judged: DataFrame, normal: str, flagged: str) -> None:
    """Write trades flagged as price anomalies and the others to two tables."""
    odd, usual = branch(judged, F.col("is_anomaly"))
    keyed_table.replace(odd, flagged, POSITION)
    keyed_table.replace(usual, normal, POSITION)


def store_messages(parsed: DataFrame, messages: str, rejects: str) -> None:
    """Write valid messages and rejected lines, with the reason, to two tables."""
    keyed_table.replace(parsed.where("error is null").select(MESSAGE_COLUMNS), messages, ["line_id"])
    keyed_table.replace(parsed.where("error is not null").select("line_id", "session_id", "received_at", "error"), rejects, ["line_id"])


def store_log(log: DataFrame, archive: str) -> DataFrame:
    """Write the record log with each position once."""
    return keyed_table.replace(dedup_positions(log), archive, POSITION)


def corpus_upkeep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored corpus after all requests, answers and removals, starting from an empty one."""
    changes = [read_table(spark, base_dir, t) for t in ("train_requests", "query_runs", "corpus_removals")]
    return apply_corpus_changes(*changes, scratch_dir(spark, "corpus"), scratch_dir(spark, "corpus-set-aside")).select(*ITEM_COLUMNS)
