"""Candle semantics on small hand-built trade tables."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timewin import interval_label
from tidemark.operators.candles import candles, closed_by_watermark, with_watermark
from tidemark.plans.candles import alert_on_late
from tidemark.plans.indicators import anomalies, with_macd
from tidemark.plans.trades import ORDER

T0 = datetime(2026, 1, 26, 10, 0, tzinfo=timezone.utc)
N0 = T0.replace(tzinfo=None)  # Spark returns naive UTC datetimes in a UTC session
SCHEMA = "topic string, partition int, offset long, arrival timestamp, symbol string, price double, quantity double, ts timestamp, trade_id string"


def make(spark, rows, symbol="BTCUSDT"):
    """rows: (seconds after 10:00, price, quantity[, symbol]) in arrival order."""
    data = []
    for i, r in enumerate(rows):
        sec, price, qty = r[:3]
        sym = r[3] if len(r) > 3 else symbol
        ts = T0 + timedelta(seconds=sec)
        data.append(("trades.north", 0, i, T0 + timedelta(hours=1, seconds=i), sym, float(price), float(qty), ts, None))
    return spark.createDataFrame(data, SCHEMA)


def flagged(spark, rows):
    return with_watermark(make(spark, rows), "5s", ORDER)


def on_time_candles(df):
    return candles(df.where(~F.col("is_late")), "1m", ORDER).orderBy("symbol", "open_time").collect()


def test_ohlcv(spark):
    # A falling minute with a zero quantity, and a trade at the very start of the next minute.
    trades = [(0, 8.5, 2), (7, 8.25, 0), (31, 9, 1.5), (59.999, 3, 4), (60, 77, 1)]
    first, second = candles(make(spark, trades), "1m", ORDER).orderBy("open_time").collect()
    assert (first.open, first.high, first.low, first.close, first.volume, first.trade_count) == (8.5, 9, 3, 3, 7.5, 4)
    assert first.close_time - first.open_time == timedelta(seconds=59, milliseconds=999)
    assert (second.open, second.close, second.trade_count) == (77, 77, 1)


def test_out_of_order_aggregate_only(spark):
    r = candles(make(spark, [(58, 6, 1), (3, 2, 1), (41, 9, 1), (2, 4, 1)]), "1m", ORDER).collect()[0]
    assert (r.open, r.close) == (4, 6)


def test_tie_goes_to_first_arrival_for_open_and_close(spark):
    r = candles(make(spark, [(10, 1, 1), (10, 2, 1)]), "1m", ORDER).collect()[0]
    assert (r.open, r.close, r.high) == (1, 1, 2)


def test_a_late_row_does_not_move_the_watermark(spark):
    # After a jump of ten minutes, a straggler, then a row that is in time only just.
    f = flagged(spark, [(0, 7, 1), (600, 8, 1), (20, 6, 1), (595, 5, 1), (594.5, 4, 1)]).orderBy("offset").collect()
    assert [r.is_late for r in f] == [False, False, True, False, True]
    assert {r.watermark for r in f[2:]} == {N0 + timedelta(seconds=595)}


def test_a_late_row_is_left_out_of_a_window_that_is_still_open(spark):
    # The straggler would have been the minute's open, low and largest volume.
    (candle,) = on_time_candles(flagged(spark, [(12, 3.5, 2), (19, 3.25, 1), (13.9, 0.5, 70), (14, 3.75, 1)]))
    assert (candle.open, candle.low, candle.high, candle.close) == (3.5, 3.25, 3.75, 3.25)
    assert (candle.volume, candle.trade_count) == (4, 3)


def test_on_the_watermark(spark):
    f = flagged(spark, [(50, 1, 1), (45, 1, 1), (44.999, 1, 1)]).orderBy("offset").collect()
    assert [r.is_late for r in f] == [False, False, True]


def test_symbols_are_independent(spark):
    f = with_watermark(make(spark, [(300, 1, 1, "A"), (90, 1, 1, "B")]), "5s", ORDER).collect()
    assert not any(r.is_late for r in f)


def test_closing_edge(spark):
    trades = flagged(spark, [(30, 1, 1), (64.999, 1, 1), (65, 1, 1)])
    on_time = trades.where(~F.col("is_late"))
    closed = closed_by_watermark(candles(on_time, "1m", ORDER), on_time, "5s", "1m").collect()
    assert [r.open_time for r in closed] == [N0]
    two = flagged(spark, [(30, 1, 1), (64.999, 1, 1)]).where(~F.col("is_late"))
    assert closed_by_watermark(candles(two, "1m", ORDER), two, "5s", "1m").count() == 0


def test_quiet_minutes_have_no_candle_even_if_others_trade(spark):
    trades = [(5, 1, 1, "EVEN"), (70, 1, 1, "ODD"), (125, 1, 1, "EVEN"), (190, 1, 1, "ODD"), (3605, 1, 1, "EVEN")]
    found = [(r.symbol, (r.open_time - N0) // timedelta(minutes=1)) for r in on_time_candles(flagged(spark, trades))]
    assert found == [("EVEN", 0), ("EVEN", 2), ("EVEN", 60), ("ODD", 1), ("ODD", 3)]


def test_labels():
    assert [interval_label(s) for s in ["1m", "5m", "1h", "45s", "90s", "90m", "36h"]] == [
        "1m", "5m", "1h", "45s", "1m", "1h", "1d"]


def test_before_epoch(spark):
    ts = datetime(1969, 12, 31, 23, 59, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([("t", 0, 0, ts, "A", 1.0, 1.0, ts, None)], SCHEMA)
    r = candles(df, "1m", ORDER).collect()[0]
    assert r.open_time == datetime(1969, 12, 31, 23, 59)


def test_ema_macd_example(spark):
    df = spark.createDataFrame([("A", T0, 100.0), ("A", T0 + timedelta(minutes=1), 110.0)],
                               "symbol string, open_time timestamp, close double")
    r = with_macd(df).orderBy("open_time").collect()[1]
    assert r.ema_12 == pytest.approx(101.538462, abs=1e-6)
    assert r.ema_26 == pytest.approx(100.740741, abs=1e-6)
    assert r.macd == pytest.approx(0.797721, abs=1e-6)


@pytest.mark.parametrize("second,ma,flag", [(122, 102.2, False), (123, 102.3, True)])
def test_anomaly_example(spark, second, ma, flag):
    r = anomalies(make(spark, [(1, 100, 1), (2, second, 1)])).orderBy("offset").collect()[1]
    assert r.ma == pytest.approx(ma) and r.is_anomaly is flag


def test_late_alert_crossing(spark):
    # 103 trades; every trade after the first arrives 10 s behind its predecessor's time.
    rows = [(1000, 1, 1)] + [(1000 - 10 * (i + 1), 1, 1) for i in range(102)]
    r = alert_on_late(flagged(spark, rows), threshold=100).collect()[0]
    assert r.late_total == 102
    assert r.crossed_at == N0 + timedelta(hours=1, seconds=101)
    assert r.alert_at == r.crossed_at + timedelta(minutes=5)
