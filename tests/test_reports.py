"""Market, query and agent reports against plain Python versions of their rules and small built tables."""

import json
import math
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from compare import data_dir
from tidemark.plans import corpus, crawl, reports, venues
from tidemark.plans.trades import load_trades
from tidemark.session import staged
from tidemark.sources.tables import read_table

T0 = datetime(2026, 1, 26, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def trades(spark):
    return load_trades(spark, data_dir("sf0.001")).persist()


@pytest.fixture(scope="module")
def arrivals(trades):
    """The trades of each symbol in arrival order."""
    by_symbol = defaultdict(list)
    for r in sorted(trades.collect(), key=lambda r: (r.arrival, r.offset, r.topic, r.partition)):
        by_symbol[r.symbol].append(r)
    return by_symbol


def minute_closes(rows):
    """Close per minute since the epoch: the largest ts, of equals the earliest arrival."""
    last = {}
    for r in rows:
        m = int(r.ts.timestamp() // 60)
        if m not in last or r.ts > last[m].ts:
            last[m] = r
    return {m: last[m].price for m in sorted(last)}


@pytest.mark.parametrize("bucket_rows", [7, 1_000_000])
def test_every_waiting_trade_gets_its_answer(trades, arrivals, bucket_rows):
    expected = set()
    for rows in arrivals.values():
        waiting = []
        for r in rows:
            if waiting and waiting[0].topic != r.topic:
                expected |= {(w.topic, w.partition, w.offset, r.partition, r.offset,
                              (r.arrival - w.arrival) // timedelta(microseconds=1)) for w in waiting}
                waiting = []
            else:
                waiting.append(r)
    found = [(r.topic, r.partition, r.offset, r.answer_partition, r.answer_offset, r.wait_us)
             for r in venues.responses(trades, bucket_rows).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_answers_with_odd_rows_need_one_staged_table(spark, monkeypatch):
    # Made-up trades: other venues and trades without a symbol take no part, a price may be missing.
    north, south = venues.VENUES.values()
    told = [("A", north, 1.0), ("A", north, None), ("A", "elsewhere", 9.0), (None, north, 5.0), ("A", south, None), (None, south, 6.0),
            ("A", south, 4.0), ("A", north, 5.0), ("A", south, 6.0), ("A", north, 7.0), ("B", south, 8.0)]
    trades = spark.createDataFrame([(topic, 0, i, at(i), symbol, price) for i, (symbol, topic, price) in enumerate(told)],
                                   "topic string, partition int, offset long, arrival timestamp, symbol string, price double")
    tables = []
    monkeypatch.setattr(venues, "staged", lambda df, name: tables.append(staged(df, name)) or tables[-1])
    for bucket_rows in (1, 3, 1_000_000):
        found = venues.responses(trades, bucket_rows)
        assert {(r.offset, r.price, r.answer_offset, r.answer_price) for r in found.collect()} == {
            (0, 1.0, 4, None), (1, None, 4, None), (6, 4.0, 7, 5.0), (8, 6.0, 9, 7.0)}
        assert venues.responses(trades.limit(0), bucket_rows).count() == 0
    assert len(tables) == 6


def test_silences(spark, trades, arrivals):
    log = read_table(spark, data_dir("sf0.001"), "trade_log")
    end, limit = log.agg({"timestamp": "max"}).first()[0], timedelta(minutes=5)
    expected = set()
    for symbol, rows in arrivals.items():
        times = [r.arrival for r in rows]
        for t, following in zip(times, [*times[1:], None]):
            if (following or end) - t > limit:
                expected.add((symbol, t, t + limit, following))
    assert {tuple(r) for r in reports.silences(trades, log).collect()} == expected


def test_correlations(trades, arrivals):
    returns = {}
    for symbol, rows in arrivals.items():
        c = minute_closes(rows)
        returns[symbol] = {m: math.log(p / c[m - 1]) for m, p in c.items() if m - 1 in c and p > 0 and c[m - 1] > 0}
    expected = {}
    for a in returns:
        for b in returns:
            shared = sorted(returns[a].keys() & returns[b].keys())
            if a.encode() < b.encode() and len(shared) > 1:
                x, y = ([returns[s][m] for m in shared] for s in (a, b))
                flat = len(set(x)) == 1 or len(set(y)) == 1
                expected[a, b] = len(shared), None if flat else statistics.correlation(x, y)
    found = {(r.symbol_a, r.symbol_b): (r.windows, r.correlation) for r in reports.correlations(trades).collect()}
    assert found.keys() == expected.keys()
    for pair, (n, value) in expected.items():
        assert found[pair] == (n, value if value is None else pytest.approx(value, abs=1e-9))


def test_daily_report(trades, arrivals):
    found = {(r.symbol, r.day): r for r in reports.daily_report(trades).collect()}
    turnovers = defaultdict(list)
    for r in found.values():
        turnovers[r.day].append(r.turnover)
    seen = set()
    for symbol, rows in arrivals.items():
        before = None
        for day in sorted({r.ts.date() for r in rows}):
            part = [r for r in rows if r.ts.date() == day]
            closes = list(minute_closes(part).values())
            priced = [c for c in closes if c > 0]
            steps = [math.log(b / a) for a, b in zip(priced, priced[1:])]
            r = found[symbol, day]
            seen.add((symbol, day))
            assert (r.trade_count, r.close, r.high, r.low) == (
                len(part), closes[-1], max(x.price for x in part), min(x.price for x in part))
            assert r.turnover == pytest.approx(sum(x.price * x.quantity for x in part))
            assert r.change == (pytest.approx(closes[-1] / before - 1) if before else None)
            assert r.volatility == (pytest.approx(statistics.stdev(steps), abs=1e-12) if len(steps) > 1 else None)
            assert r.turnover_rank == 1 + sum(t > r.turnover for t in turnovers[day])
            before = closes[-1]
    assert seen == found.keys()


def test_window_collections(spark):
    cols = "topic string, partition int, offset long, arrival timestamp, symbol string, price double, quantity double, ts timestamp, trade_id string"
    rows = [("n", 0, 3, at(9), "A", 1.0, 1.0, at(1), None), ("n", 0, 1, at(7), "A", 1.0, 1.0, at(1), None),
            ("n", 0, 2, at(8), "A", 2.0, 1.0, at(2), "x"), ("n", 0, 4, at(70), "A", 3.0, 1.0, at(61), None)]
    first, second = reports.window_collections(spark.createDataFrame(rows, cols)).orderBy("window_start").collect()
    assert [x.price for x in first.trade_list] == [1, 2, 1] and [x.price for x in first.trade_set] == [1, 2]
    assert {k: v.price for k, v in first.trade_map.items()} == {"x": 2.0}
    assert len(second.trade_list) == 1 and second.trade_map == {}


def test_table_references(spark):
    columns = spark.createDataFrame(
        [(c, s, t, "id") for c, s, t in [("shop", "core", "Orders"), ("shop", "old", "orders"), ("crm", "core", "orders"),
                                         ("shop", "information_schema", "orders"), ("shop", "core", "unused")]],
        "table_catalog string, table_schema string, table_name string, column_name string")
    texts = [("shop", "u", "select * from orders join ORDERS"), ("shop", "v", "select 1 from old.orders"),
             (None, "u", "select 1 from crm.core.orders"), (None, "u", "select 1 from orders"),
             ("shop", "u", "select 1 from my_orders, other.orders")]
    history = spark.createDataFrame([(i, at(i), u, d, q) for i, (d, u, q) in enumerate(texts)],
                                    "query_id long, started_at timestamp, user_name string, database_name string, query_text string")
    found = {tuple(r)[:3]: tuple(r)[3:5] for r in reports.table_references(history, columns).collect()}
    assert found == {("shop", "core", "Orders"): (1, 1), ("shop", "old", "orders"): (2, 2), ("crm", "core", "orders"): (1, 1),
                     ("shop", "core", "unused"): (0, 0)}


def test_model_report(spark):
    """The agent's messages are made up for the test."""
    from tidemark.plans.messages import parse_lines

    call = {"type": "tool_use", "id": "t1", "name": "read", "input": {}}
    answer = {"type": "tool_result", "tool_use_id": "t1", "content": "no", "is_error": True}
    result = {"type": "result", "duration_ms": 1, "duration_api_ms": 1, "is_error": False, "num_turns": 1, "session_id": "s"}
    lines = [("s1", {"type": "assistant", "message": {"model": "m", "content": [call, call | {"id": "t2"}]}}),
             ("s1", {"type": "user", "message": {"content": [answer]}}),
             ("s1", result | {"subtype": "success", "total_cost_usd": 0.5}),
             ("s2", {"type": "assistant", "message": {"model": "m", "content": []}}),
             ("s3", result | {"subtype": "success", "total_cost_usd": 9.0})]
    raw = spark.createDataFrame([(i, s, at(i), json.dumps(m)) for i, (s, m) in enumerate(lines)],
                                "line_id long, session_id string, received_at timestamp, raw string")
    assert [tuple(r) for r in reports.model_report(parse_lines(raw)).collect()] == [("m", 2, 1, 0.5, 0.5, 0.5, 2, 1, 1)]


def test_whole_corpus_names_all_sources(spark):
    base = data_dir("sf0.001")
    requests, runs, columns = (read_table(spark, base, t) for t in ("train_requests", "query_runs", "schema_columns"))
    doc = corpus.schema_docs(columns).first().doc
    same = spark.createDataFrame([(1, T0, None, None, None, doc)], "request_id long, requested_at timestamp, question string, sql string, ddl string, documentation string")
    items = {r.content: r.sources for r in corpus.whole_corpus(same, runs, columns).collect()}
    assert items[doc] == ["request", "schema"]
    assert len(items) == corpus.schema_docs(columns).select("doc").distinct().count() + corpus.feedback_items(runs).count()


def test_broken_links(spark):
    html = '<a href="/gone?q=1#top">x</a><a href="/moved">y</a><a href="/fine">z</a><a href="/never">n</a><a href="/gone?q=1">x</a>'
    pages = [(1, "https://a.test/", 0, 200, html), (2, "https://a.test/gone?q=1", 0, 200, "<p>"), (3, "https://a.test/gone?q=1", 5, 404, None),
             (4, "https://a.test/moved", 0, 301, ""), (5, "https://a.test/fine", 0, 500, None), (6, "https://a.test/fine#x", 1, 200, "<p>")]
    df = spark.createDataFrame([(i, u, at(t), s, "text/html", h) for i, u, t, s, h in pages],
                               "page_id long, url string, fetched_at timestamp, status int, content_type string, html string")
    found = sorted((r.position, r.target, r.status) for r in crawl.broken_links(df).collect())
    assert found == [(0, "https://a.test/gone?q=1", 404), (1, "https://a.test/moved", 301), (4, "https://a.test/gone?q=1", 404)]


def test_ranks_solve_their_equations(spark):
    pages = read_table(spark, data_dir("sf0.001"), "fetched_pages")
    found = {r.url: r for r in crawl.rank_by_links(pages).collect()}
    edges = {(r.src, r.dst) for r in crawl.link_edges(pages).collect() if r.src != r.dst}
    fetched = {r.url.split("#")[0] for r in pages.collect()}
    urls = sorted(fetched | {b for _, b in edges})
    assert sorted(found) == urls
    place, n = {u: i for i, u in enumerate(urls)}, len(urls)
    out = np.bincount([place[a] for a, _ in edges], minlength=n)
    moves = np.where(out == 0, 1 / n, np.zeros((n, n)))
    for a, b in edges:
        moves[place[b], place[a]] = 1 / out[place[a]]
    ranks = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    assert [found[u].rank for u in urls] == pytest.approx(list(ranks), rel=1e-5)
    assert [found[u].in_links for u in urls] == [sum(b == u for _, b in edges) for u in urls]
    assert {u for u in urls if found[u].fetched} == fetched


def test_ranks_of_pages_without_links(spark):
    schema = "page_id long, url string, fetched_at timestamp, status int, content_type string, html string"
    one = spark.createDataFrame([(1, "https://a.test/", T0, 200, "text/html", "<p>")], schema)
    assert [tuple(r) for r in crawl.rank_by_links(one).collect()] == [("https://a.test/", 1.0, 0, True)]
    assert crawl.rank_by_links(one.limit(0)).count() == 0
