"""Split prefix scans equal the plain one-window-per-key forms and a sequential model.

Buckets are forced small so that every symbol spans many of them.
"""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tidemark.operators import ema as ema_module
from tidemark.operators import rounds as rounds_module
from tidemark.operators.candles import with_watermark
from tidemark.operators.ema import ema
from tidemark.operators.scan import Prefix, add_buckets, prefix_aggregate, prefix_aggregate_single
from tidemark.plans.analytics import activity_sessions, arrival_batches, event_clock_flags
from tidemark.plans.trades import ORDER, load_trades


@pytest.fixture(scope="module")
def trades(spark):
    return load_trades(spark, data_dir("odd")).cache()


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_prefix_kinds_match_single_window(trades):
    prefixes = [
        Prefix("mx", "max", F.col("ts")),
        Prefix("mn", "min", F.col("price")),
        Prefix("sm", "sum", F.col("quantity")),
        Prefix("ct", "count", F.col("trade_id")),
        Prefix("ls", "last", F.col("trade_id")),
        Prefix("nx", "next", F.when(F.col("quantity") > 1, F.struct("offset", "price"))),
    ]
    for inclusive in (False, True):
        split = prefix_aggregate(add_buckets(trades, ["symbol"], "arrival", 13), ["symbol"], ORDER, prefixes, inclusive)
        plain = prefix_aggregate_single(trades, ["symbol"], ORDER, prefixes, inclusive)
        cols = ["topic", "partition", "offset", "mx", "mn", "ct", "ls", "nx"]
        assert _rows(split, cols) == _rows(plain, cols)
        a = {r[:3]: r[3] for r in _rows(split, ["topic", "partition", "offset", "sm"])}
        b = {r[:3]: r[3] for r in _rows(plain, ["topic", "partition", "offset", "sm"])}
        assert a.keys() == b.keys()
        assert all((a[k] is None and b[k] is None) or math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)


def test_bursts_and_far_times_do_not_overfill_buckets(spark):
    # 3000 rows within 100 seconds, then one a year later and one without a time.
    rows = spark.range(3000).selectExpr("id", "'A' as k", "timestamp_millis(id * id DIV 90) as t").unionByName(
        spark.sql("select 3000L as id, 'A' as k, timestamp_seconds(31536000) as t union all select 3001L, 'A', null"))
    found = add_buckets(rows, ["k"], "t", 100)
    busiest = rows.groupBy(F.date_trunc("second", "t")).count().agg(F.max("count")).first()[0]
    assert found.count() == 3002
    assert found.groupBy("_bucket").count().agg(F.max("count")).first()[0] < 100 + busiest
    ordered = [r["_bucket"] for r in found.orderBy(F.col("t").asc_nulls_first(), "id").collect()]
    assert ordered == sorted(ordered) and len(set(ordered)) > 15


def _sequential_watermarks(rows, delay_us):
    """Sequential model: per symbol, in arrival order, the max of earlier on-time ts minus delay."""
    best, out = {}, {}
    for r in sorted(rows, key=lambda r: (r["arrival"], r["offset"], r["topic"], r["partition"])):
        s = r["symbol"]
        wm = None if s not in best else best[s] - delay_us
        ts = r["ts"].timestamp() * 1e6
        late = wm is not None and ts < wm
        if not late:
            best[s] = max(best.get(s, ts), ts)
        out[(r["topic"], r["partition"], r["offset"])] = late
    return out


def test_watermark_split_matches_sequential_model(trades):
    flagged = with_watermark(trades, "5s", ORDER, bucket_rows=11)
    got = {(r["topic"], r["partition"], r["offset"]): r["is_late"] for r in flagged.collect()}
    want = _sequential_watermarks(trades.collect(), 5_000_000)
    assert got == want
    assert any(want.values())


def test_batches_independent_of_buckets(trades):
    cols = ["symbol", "batch_no", "first_arrival", "last_arrival", "trade_count", "prices"]
    a = _rows(arrival_batches(trades, bucket_rows=9), cols)
    b = _rows(arrival_batches(trades, bucket_rows=10_000_000), cols)
    assert a == b


def test_event_clock_independent_of_buckets(trades):
    cols = ["topic", "partition", "offset", "watermark", "is_late"]
    assert _rows(event_clock_flags(trades, bucket_rows=7), cols) == _rows(event_clock_flags(trades, bucket_rows=10**9), cols)


def test_sessions_independent_of_buckets(trades):
    cols = ["symbol", "session_start", "session_close", "trade_count", "volume"]
    for gap in ("30m", "20s"):
        split = _rows(activity_sessions(trades, gap, bucket_rows=3), cols)
        whole = _rows(activity_sessions(trades, gap, bucket_rows=10**9), cols)
        assert [r[:4] for r in split] == [r[:4] for r in whole]
        assert [r[4] for r in split] == pytest.approx([r[4] for r in whole], rel=1e-9)


def test_ema_split_matches_sequential(trades):
    got = ema(trades, ["symbol"], ORDER, "price", {"ma": 0.1}, bucket_rows=17).collect()
    rows = sorted(trades.collect(), key=lambda r: (r["arrival"], r["offset"], r["topic"], r["partition"]))
    state, want = {}, {}
    for r in rows:
        s = r["symbol"]
        state[s] = r["price"] if s not in state else 0.1 * r["price"] + 0.9 * state[s]
        want[(r["topic"], r["partition"], r["offset"])] = state[s]
    for r in got:
        w = want[(r["topic"], r["partition"], r["offset"])]
        assert math.isclose(r["ma"], w, rel_tol=1e-9, abs_tol=1e-9)


def test_ema_reads_one_batch_at_a_time():
    # Two keys, one of them null; the first bucket reaches over three batches.
    rows = [("A", 0, float(x)) for x in range(1, 9)] + [("A", 1, 5.0), (None, 1, 7.0), (None, 1, 8.0)]
    read = []

    def batches():
        for start in range(0, len(rows), 3):
            read.append(start)
            yield pa.RecordBatch.from_pylist([dict(zip(("k", "_bucket", "x"), r)) for r in rows[start:start + 3]])

    got = []
    for batch in ema_module._local_fn(["k"], "x", {"e": 0.5})(batches()):
        got += batch.to_pylist()
        assert len(got) == min(3 * len(read), len(rows))
    want, state, count = [], {}, {}
    for k, b, x in rows:
        state[k, b] = (state.get((k, b), x) + x) / 2
        count[k, b] = count.get((k, b), -1) + 1
        want.append((state[k, b], count[k, b]))
    assert [(r["_loc_e"], r["_i"]) for r in got] == want
    assert [r["_first"] for r in got] == [1.0] * 8 + [5.0, 7.0, 7.0]


@pytest.mark.parametrize("module", [ema_module, rounds_module])
def test_python_holds_a_small_part_of_a_busy_key(spark, monkeypatch, module):
    cut = []
    monkeypatch.setattr(module, "add_buckets", lambda *args: cut.append(add_buckets(*args)) or cut[-1])
    busy = spark.range(400_000).selectExpr("'A' as symbol", "timestamp_millis(id) as at", "id", "double(id % 7) as price", "string(id % 2) as side")
    if module is ema_module:
        out = ema(busy, ["symbol"], ["at", "id"], "price", {"e": 0.1})
    else:
        out = rounds_module.join_rounds(busy, ["symbol"], ["at", "id"], "side", {"even": "0", "odd": "1"}, "price")
    assert out.count() == (400_000 if module is ema_module else 200_000)
    assert cut[0].groupBy("_bucket").count().agg(F.max("count")).first()[0] <= 101_000
