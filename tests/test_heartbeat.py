"""Watermarks that clock ticks advance, against the rule applied event by event, on made-up trades."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.plans.analytics import heartbeat_flags

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
TRADES = "topic string, partition int, offset long, arrival timestamp, symbol string, price double, quantity double, ts timestamp, trade_id string"


@pytest.mark.parametrize("seed, bucket_rows", [(1, 1_000_000), (2, 7), (3, 20)])
def test_equals_a_sequential_clock(spark, seed, bucket_rows):
    rng = random.Random(seed)
    at = lambda seconds: START + timedelta(seconds=seconds)
    # Ticks sometimes fall far behind, so a symbol may start right after the largest one.
    ticks = [(i, t, t - rng.choice([0, 1, 3, 40])) for i in range(60) for t in [rng.randrange(300)]]
    trades = [(i, t, rng.choice("ABCDEFGH") + str(t // 100), t - rng.choice([0, 0, 2, 9, 30])) for i in range(300) for t in [rng.randrange(300)]]
    marks, late = {}, {}
    for kind, row in sorted([(0, x) for x in ticks] + [(1, x) for x in trades], key=lambda e: (e[1][1], e[0], e[1][0])):
        if kind == 0:
            marks = {symbol: max(mark, row[2] - 5) for symbol, mark in marks.items()}
        else:
            offset, _, symbol, ts = row
            late[offset] = symbol in marks and ts < marks[symbol]
            marks[symbol] = max(marks.get(symbol, ts - 5), ts - 5)
    flags = heartbeat_flags(
        spark.createDataFrame([("t", 0, i, at(t), symbol, 1.0, 1.0, at(ts), None) for i, t, symbol, ts in trades], TRADES),
        spark.createDataFrame([(i, at(sent), at(time)) for i, sent, time in ticks], "tick_id long, sent_at timestamp, tick_time timestamp"),
        bucket_rows=bucket_rows)
    assert {r.offset: r.is_late for r in flags.collect()} == late and 0 < sum(late.values()) < len(late)


def test_flags_come_without_reading_the_trades_again(spark):
    # Made-up trades: one has no symbol, and the first tick comes after the first trade.
    at = lambda seconds: START + timedelta(seconds=seconds)
    trades = spark.createDataFrame(
        [("t", 0, i, at(t), symbol, None, 1.0, at(ts), None) for i, (t, symbol, ts) in enumerate(
            [(0, "A", 0), (5, None, 5), (20, "A", 4), (20, "B", 1), (30, "B", 14), (40, "B", 16)])], TRADES)
    ticks = spark.createDataFrame([(1, at(10), at(10)), (2, at(20), at(20)), (3, at(25), at(19))], "tick_id long, sent_at timestamp, tick_time timestamp")
    for bucket_rows in (1, 1_000_000):
        flags = heartbeat_flags(trades, ticks, bucket_rows=bucket_rows)
        assert {(r.offset, r.symbol, r.price, r.watermark and r.watermark.second, r.is_late) for r in flags.collect()} == {
            (0, "A", None, None, False), (2, "A", None, 15, True), (3, "B", None, None, False), (4, "B", None, 14, False), (5, "B", None, 14, False)}
        assert "LogicalRDD" not in flags._jdf.queryExecution().optimizedPlan().toString()
        assert heartbeat_flags(trades.limit(0), ticks, bucket_rows=bucket_rows).count() == 0
        assert heartbeat_flags(trades, ticks.limit(0), bucket_rows=bucket_rows).count() == 5
