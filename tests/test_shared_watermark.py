"""Candles under one watermark for all symbols, against the rule applied trade by trade."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from compare import data_dir
from tidemark.plans import trades as trades_module
from tidemark.plans.candles import candles_stream_1m
from tidemark.plans.trades import ORDER, load_trades
from tidemark.streaming.shared_watermark import run_candles, trades_native_watermark, watermark_differences

MINUTE, DELAY = timedelta(minutes=1), timedelta(seconds=5)


def test_only_trades_of_closed_windows_are_left_out(spark):
    base = data_dir("odd")
    trades = load_trades(spark, base).orderBy(*ORDER).collect()
    newest, must, may = None, defaultdict(int), defaultdict(int)
    for t in trades:
        newest = t.ts if newest is None else max(newest, t.ts)
        window = t.symbol, t.ts.replace(second=0, microsecond=0)
        may[window] += 1
        must[window] += window[1] + MINUTE > newest - DELAY
    closed = {w for w in may if w[1] + MINUTE <= newest - DELAY}
    candles = trades_native_watermark(spark, base)
    assert candles.columns == candles_stream_1m(spark, base).columns
    rows = candles.collect()
    found = {(r.symbol, r.open_time): r.trade_count for r in rows}
    assert len(found) == len(rows)
    assert {w for w in closed if must[w]} <= set(found) <= closed
    assert all(must[w] <= n <= may[w] for w, n in found.items())


def test_one_symbols_trades_close_the_windows_of_all(spark, tmp_path):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    trade = lambda offset, symbol, seconds, price: (
        "t", 0, offset, start + timedelta(seconds=seconds), symbol, price, 1.0, start + timedelta(seconds=seconds), None)
    columns = "topic string, partition int, offset long, arrival timestamp, symbol string, price double, quantity double, ts timestamp, trade_id string"
    steps = [[trade(0, "A", 10, 1.0), trade(1, "B", 70, 5.0)],
             [trade(2, "A", 20, 2.0), trade(3, "B", 126, 6.0)],  # A is too late: 70 s less 5 s is past the first minute
             [trade(4, "A", 30, 3.0), trade(5, "A", 100, 4.0)]]  # both too late, though nothing of A came later
    for step in steps:
        spark.createDataFrame(step, columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/trades")
        run_candles(spark.readStream.schema(columns).parquet(f"{tmp_path}/trades"), f"{tmp_path}/out", f"{tmp_path}/state")
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted((r.symbol, (r.open_time.astimezone(timezone.utc) - start).seconds, r.open, r.trade_count) for r in rows) == [
        ("A", 0, 1.0, 1), ("B", 60, 5.0, 1)]


def test_differences_name_the_candles(spark):
    base = data_dir("odd")
    rows = watermark_differences(spark, base).collect()
    assert {r.difference for r in rows} <= {"changed", "missing", "extra"} and rows
    assert all(r.own_seconds > 0 and r.shared_seconds > 0 for r in rows)
    assert all((r.trade_count is None) == (r.difference == "extra") for r in rows)


def test_both_jobs_read_the_log_once(spark, monkeypatch):
    reads, read = [], trades_module.trades_from_log
    monkeypatch.setattr(trades_module, "trades_from_log", lambda log: reads.append(log) or read(log))
    watermark_differences(spark, data_dir("odd"))
    assert len(reads) == 1
