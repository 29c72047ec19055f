"""Price checks, feed reports and corpus upkeep against plain Python versions of their rules."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tidemark.operators.rounds import join_rounds
from tidemark.plans import checks, corpus, feeds, indicators, pages, reports, upkeep
from tidemark.plans.trades import load_trades, quarantine_from_log
from tidemark.sources.tables import read_table

US = timedelta(microseconds=1)
VENUES = {"trades.north": "trades.south", "trades.south": "trades.north"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def trades(spark, base):
    return load_trades(spark, base).persist()


def in_order(rows):
    return sorted(rows, key=lambda r: (r.arrival, r.offset, r.topic, r.partition))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("bucket_rows", [5, 1_000_000])
def test_triangles_use_only_new_trades(spark, base, trades, bucket_rows):
    markets, want = read_table(spark, base, "markets"), []
    listed, ordered = markets.collect(), in_order(trades.collect())
    for d in listed:
        for leg in (m for m in listed if m.base_asset == d.base_asset):
            for cross in (m for m in listed if m.base_asset == leg.quote_asset and m.quote_asset == d.quote_asset):
                if len({d.base_asset, leg.quote_asset, d.quote_asset}) == 3:
                    names, last, done = (d.symbol, leg.symbol, cross.symbol), {}, 0
                    for t in ordered:
                        if t.symbol in names:
                            last[t.symbol] = t.price
                        if len(last) == 3:
                            done, (a, b, c), last = done + 1, [last[n] for n in names], {}
                            want.append((*names, done, t.arrival, a, b, c, b * c / a - 1 if a else None))
    assert want and rows(checks.triangle_prices(trades, markets, bucket_rows)) == sorted(want, key=repr)


def test_rounds_ignore_other_sides_and_missing_values(spark):
    start = datetime(2026, 1, 26, tzinfo=timezone.utc)
    made = [("k", start + timedelta(seconds=i), side, v) for i, (side, v) in enumerate(
        [("a", 1), ("x", 9), ("b", None), ("a", 2), ("b", 3), ("b", 4), ("b", 5), ("a", None), ("a", 6), ("a", 7)])]
    df = spark.createDataFrame(made, "key string, at timestamp, side string, v long")
    found = lambda d: [(r["round"], r.one, r.two) for r in join_rounds(d, ["key"], ["at"], "side", {"one": "a", "two": "b"}, "v", 2).collect()]
    assert sorted(found(df)) == [(1, 2, 3), (2, 6, 5)]
    assert found(df.limit(0)) == []


def test_rounds_read_their_rows_once(spark):
    start = datetime(2026, 1, 26, tzinfo=timezone.utc)
    read = spark.sparkContext.accumulator(0)

    def made(i):
        read.add(1)
        return None if i % 2 else "k", start + timedelta(seconds=i), "ab"[i // 2 % 2], i

    df = spark.createDataFrame(spark.sparkContext.range(40).map(made), "key string, at timestamp, side string, v long")
    done = join_rounds(df, ["key"], ["at"], "side", {"one": "a", "two": "b"}, "v", 3).collect()
    assert sorted((r.key or "", r["round"], r.one, r.two) for r in done) == sorted(
        (key, n + 1, 4 * n + odd, 4 * n + 2 + odd) for n in range(10) for odd, key in enumerate(["k", ""]))
    assert read.value == 40


def test_flagged_trades_are_compared_with_the_other_venue(trades):
    judged = indicators.anomalies(trades, keep=["arrival"]).persist()
    every, want = trades.collect(), []
    for r in judged.where("is_anomaly").collect():
        near = [t.price for t in every if t.topic == VENUES.get(r.topic) and t.symbol == r.symbol and abs(t.arrival - r.arrival) <= timedelta(minutes=1)]
        if r.topic in VENUES:
            want.append((r.topic, r.partition, r.offset, r.symbol, r.arrival, r.price, r.ma, len(near), min(near, default=None), max(near, default=None),
                         any(abs(p - r.price) <= 0.2 * abs(r.price) for p in near) if near else None))
    assert want and rows(checks.reviewed_anomalies(judged, trades)) == sorted(want, key=repr)


def test_backtest_follows_each_candle(spark, base):
    ind = indicators.market_indicators(spark, base).persist()
    by_symbol = defaultdict(list)
    for r in sorted(ind.where("close > 0").collect(), key=lambda r: r.open_time):
        by_symbol[r.symbol].append(r)
    found = {r.symbol: r for r in checks.backtest(ind).collect()}
    assert found.keys() == by_symbol.keys()
    for symbol, candles in by_symbol.items():
        value = peak = 1.0
        held, entries, loss = False, 0, 0.0
        for before, c in zip([None, *candles], candles):
            value *= c.close / before.close if held else 1
            peak = max(peak, value)
            loss = max(loss, (peak - value) / peak)
            holds = c.macd > 0.0001 * c.close
            entries += holds and not held
            held = holds
        got = found[symbol]
        assert (got.candles, got.entries) == (len(candles), entries)
        assert [got.strategy_return, got.hold_return, got.max_drawdown] == pytest.approx(
            [value - 1, candles[-1].close / candles[0].close - 1, loss], abs=1e-9)


def test_every_record_has_one_outcome(spark, base, trades):
    log = read_table(spark, base, "trade_log")
    place = lambda r: (r.topic, r.partition, r.offset)
    kept = {place(r) for r in trades.collect()}
    reasons = {place(r): r.reason for r in quarantine_from_log(log).collect()}
    want, seen = Counter(), set()
    for r in log.collect():
        source = next((h.value for h in r.headers or [] if h.key == "source"), None)
        outcome = "redelivered" if place(r) in seen else reasons.get(place(r)) or ("kept" if place(r) in kept else "retried")
        seen.add(place(r))
        want[r.topic, (source or b"").decode(), outcome] += 1
    found = feeds.audit(log).collect()
    assert {(r.topic, r.source, r.outcome): r.records for r in found} == want
    shares = Counter()
    for r in found:
        shares[r.topic, r.source] += r.share
    assert list(shares.values()) == pytest.approx([1] * len(shares))


@pytest.mark.parametrize("bucket_rows", [20, 1_000_000])
def test_longer_delays_lose_less_and_wait_longer(trades, bucket_rows):
    by_symbol, want = defaultdict(list), {}
    for r in in_order(trades.collect()):
        by_symbol[r.symbol].append(r)
    minute = lambda t: math.floor(t.timestamp() / 60) * 60
    for symbol, ordered in by_symbol.items():
        for delay in (2, 60):
            top, late, windows, on_time = None, Counter(), set(), []
            for r in ordered:
                windows.add(minute(r.ts))
                if top is not None and r.ts < top - timedelta(seconds=delay):
                    late[minute(r.ts)] += 1
                else:
                    top = max(top or r.ts, r.ts)
                    on_time.append(r)
            waits = []
            for w in {minute(r.ts) for r in on_time}:
                end = datetime.fromtimestamp(w + 60, on_time[0].ts.tzinfo)
                first = next((r.arrival for r in on_time if r.ts >= end + timedelta(seconds=delay)), None)
                waits += [(first - end).total_seconds()] if first else []
            want[symbol, delay] = (len(ordered), sum(late.values()), len(windows), len(late), sum(waits) / len(waits) if waits else None)
    found = {(r.symbol, r.delay_s): tuple(r)[2:] for r in feeds.delay_effects(trades, ["2s", "60s"], bucket_rows=bucket_rows).collect()}
    assert found.keys() == want.keys()
    for k in want:
        assert found[k][:4] == want[k][:4] and found[k][4] == pytest.approx(want[k][4])


@pytest.mark.parametrize("bucket_rows", [10, 100_000])
def test_backlog_counts_what_had_arrived(spark, base, bucket_rows):
    log, commits = read_table(spark, base, "trade_log"), read_table(spark, base, "offset_commits")
    records, want = defaultdict(dict), {}
    for r in log.collect():
        records[r.topic, r.partition][r.offset] = r.timestamp
    every = commits.collect()
    for c in every:
        waiting = [t for o, t in records[c.topic, c.partition].items() if o >= c.committed_offset and t <= c.committed_at]
        back = any(c.committed_offset < e.committed_offset and e.committed_at < c.committed_at and
                   (e.group_id, e.topic, e.partition) == (c.group_id, c.topic, c.partition) for e in every)
        wait = (c.committed_at - min(waiting)) // US if waiting else 0
        key = c.group_id, c.committed_at.replace(minute=0, second=0, microsecond=0)
        n, rewinds, most, longest = want.get(key, (0, 0, 0, 0))
        want[key] = n + 1, rewinds + back, max(most, len(waiting)), max(longest, wait)
    assert {(r.group_id, r.hour): tuple(r)[2:] for r in feeds.backlog(log, commits, bucket_rows).collect()} == want


def test_corpus_upkeep_in_one_run_or_several(spark, base, tmp_path):
    requests, runs, removals = (read_table(spark, base, t) for t in ("train_requests", "query_runs", "corpus_removals"))
    since = lambda at: {i for df, items, c in ((requests, corpus.corpus_from_requests, "requested_at"), (runs, corpus.feedback_items, "asked_at"))
                        for i in items(df if at is None else df.where(F.col(c) > at)).collect()}
    want = since(None)
    for r in removals.collect():
        want -= {i for i in want if i.id == r.item_id or i.training_data_type == r.collection} - since(r.removed_at)
    paths = lambda name: (str(tmp_path / name), str(tmp_path / f"{name}-aside"))
    once = rows(upkeep.apply_corpus_changes(requests, runs, removals, *paths("once")))
    assert once and [r[:3] for r in once] == rows(spark.createDataFrame(list(want)).select(*corpus.ITEM_COLUMNS))
    assert rows(upkeep.apply_corpus_changes(requests, runs, removals, *paths("once"))) == once
    middle = removals.agg(F.percentile_approx("removed_at", 0.5)).first()[0]
    for early in (True, False):
        part = [df.where((F.col(at) <= middle) == early) for df, at in ((requests, "requested_at"), (runs, "asked_at"), (removals, "removed_at"))]
        split = upkeep.apply_corpus_changes(*part, *paths("split"))
    assert rows(split) == once


def test_a_later_addition_outlives_a_removal(spark):
    at = lambda minute: datetime(2026, 1, 26, 10, minute, tzinfo=timezone.utc)
    items = spark.createDataFrame([("a", "sql", "1", at(5)), ("b", "sql", "2", at(5)), ("c", "ddl", "3", at(5)), ("d", "ddl", "4", at(9))],
                                  "id string, training_data_type string, content string, added_at timestamp")
    gone = spark.createDataFrame([(at(5), "a", None), (at(4), "b", None), (at(7), None, "ddl"), (at(8), None, None), (at(8), "z", "SQL")],
                                 "removed_at timestamp, item_id string, collection string")
    assert sorted(r.id for r in corpus.removed_items(items, gone).collect()) == ["a", "c"]


def test_tables_in_answers(spark):
    sql = ("WITH recent AS (SELECT * FROM Shop.Orders) , two as\n( select 1 ) SELECT * FROM recent JOIN two JOIN wh.shop.orders "
           "join prices ON from_x JOIN ghost, extra FROM  orders;")
    runs = spark.createDataFrame([(1, "WH", sql), (2, "wh", "SELECT 1 ;")], "run_id long, database string, llm_response string")
    tables = spark.createDataFrame([("wh", "shop", "ORDERS"), ("wh", "shop", "ORDERS"), ("other", "x", "prices")],
                                   "table_catalog string, table_schema string, table_name string")
    assert {tuple(r) for r in reports.answer_tables(runs, tables).collect()} == {
        (1, "shop.orders", "found"), (1, "wh.shop.orders", "found"), (1, "orders", "found"), (1, "prices", "elsewhere"), (1, "ghost", "unknown")}


def test_page_changes_between_fetches(spark, base):
    fetched = read_table(spark, base, "fetched_pages")
    texts = {r.page_id: r.text for r in pages.clean_texts(fetched).collect()}
    links = defaultdict(set)
    for r in pages.page_links(fetched).where("url is not null").collect():
        links[r.page_id].add(r.url)
    by_url, want = defaultdict(list), []
    for r in sorted(fetched.collect(), key=lambda r: (r.fetched_at, r.page_id)):
        if by_url[r.url]:
            b = by_url[r.url][-1]
            both = r.page_id in texts and b.page_id in texts
            new, old = links[r.page_id], links[b.page_id]
            want.append((r.page_id, r.url, b.page_id, (r.fetched_at - b.fetched_at) // US, b.status, r.status,
                         *((texts[r.page_id] != texts[b.page_id], len(new - old), len(old - new)) if both else (None,) * 3)))
        by_url[r.url].append(r)
    assert rows(pages.fetch_changes(fetched)) == sorted(want, key=repr)
