"""Window assignment, window folds and windowed joins against plain Python."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.joins import join_complete, join_running, join_window
from tidemark.operators.windows import collect_window, fold_window, sessions, sliding, tumbling

UTC = timezone.utc
T0 = datetime(2026, 1, 26, 10, 0, tzinfo=UTC)
SCHEMA = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("v", T.DoubleType()),
])


def _rows():
    """Event rows built for the test: two keys, a null key, a null time, a repeated row,
    steps of exactly the session gap and one instant before 1970."""
    secs = [0, 1, 1, 59, 60, 61, 179, 180, 300, 301, 302, 900, 1200, 1201, 3600]
    rows = [("a", T0 + timedelta(seconds=s), i, float(s)) for i, s in enumerate(secs)]
    rows += [("b", T0 + timedelta(seconds=s, microseconds=7), 100 + i, 1.0) for i, s in enumerate([5, 65, 400])]
    rows += [(None, T0 + timedelta(seconds=10), 200, 2.0), (None, T0 + timedelta(seconds=700), 201, 3.0)]
    rows += [("a", None, 300, 9.0), ("b", T0 + timedelta(seconds=65, microseconds=7), 103, 1.0)]
    rows += [("c", datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC), 400, 1.0)]
    return rows


def _micros(t):
    return (t - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


def _expected_sliding(rows, length, offset, align):
    out = []
    for k, t, seq, v in rows:
        if t is None:
            continue
        d = _micros(t) - _micros(align)
        for wid in range((d - length) // offset + 1, d // offset + 1):
            out.append((seq, wid, _micros(align) + wid * offset, _micros(align) + wid * offset + length))
    return sorted(out)


def _got(df):
    rows = df.select("seq", "window_id", F.unix_micros("window_start"), F.unix_micros("window_end")).collect()
    return sorted(tuple(r) for r in rows)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.mark.parametrize("length,offset,align_s", [
    (60, 60, 0), (60, 60, 17), (300, 60, 0), (120, 45, 7), (30, 90, 0), (90, 90, -13),
])
def test_sliding_matches_python(events, length, offset, align_s):
    align = T0 + timedelta(seconds=align_s)
    got = _got(sliding(events, "ts", f"{length}s", f"{offset}s", align))
    assert got == _expected_sliding(_rows(), length * 10**6, offset * 10**6, align)


def test_tumbling_is_sliding_by_its_length(events):
    assert _got(tumbling(events, "ts", "60s")) == _expected_sliding(
        _rows(), 60 * 10**6, 60 * 10**6, datetime(1970, 1, 1, tzinfo=UTC))


def _expected_sessions(rows, gap):
    by_key = {}
    for k, t, seq, v in rows:
        if t is not None:
            by_key.setdefault(k, []).append((_micros(t), seq))
    out = []
    for k, evs in by_key.items():
        evs.sort()
        groups, cur = [], [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                groups.append(cur)
                cur = [e]
            else:
                cur.append(e)
        groups.append(cur)
        for g in groups:
            out += [(seq, g[0][0], g[0][0], g[-1][0]) for _, seq in g]
    return sorted(out)


@pytest.mark.parametrize("gap_s,bucket_rows", [(60, 2), (60, 1000), (1, 1), (120, 3), (600, 2)])
def test_sessions_match_python(events, gap_s, bucket_rows):
    got = _got(sessions(events, ["k"], "ts", f"{gap_s}s", bucket_rows=bucket_rows))
    assert got == _expected_sessions(_rows(), gap_s * 10**6)


def test_fold_and_collect_window(events):
    w = tumbling(events, "ts", "60s")
    folded = {(r["k"], r["window_id"]): (r["n"], r["total"])
              for r in fold_window(w, ["k"], F.count(F.lit(1)).alias("n"), F.sum("v").alias("total")).collect()}
    lists = {(r["k"], r["window_id"]): r["v"] for r in collect_window(w, ["k"], "v", "list", order="seq").collect()}
    sets = {(r["k"], r["window_id"]): r["v"] for r in collect_window(w, ["k"], "v", "set").collect()}
    maps = {(r["k"], r["window_id"]): r["v"]
            for r in collect_window(w, ["k"], "v", "dict", order="seq", map_key="seq").collect()}
    expect = {}
    for k, t, seq, v in _rows():
        if t is not None:
            expect.setdefault((k, _micros(t) // (60 * 10**6)), []).append((seq, v))
    assert set(folded) == set(expect) == set(lists) == set(sets) == set(maps)
    for key, items in expect.items():
        items.sort()
        assert folded[key] == (len(items), sum(v for _, v in items))
        assert lists[key] == [v for _, v in items]
        assert sets[key] == sorted({v for _, v in items})
        assert maps[key] == {s: v for s, v in items}


def _tagged(spark):
    # Quotes made up for the test: two venues, a key with one venue only.
    rows = [("x", "n", 1, 10.0), ("x", "s", 2, 11.0), ("x", "n", 3, 12.0), ("x", "s", 70, 13.0),
            ("x", "n", 75, 14.0), ("y", "n", 4, 1.0), ("y", "n", 5, 2.0), ("x", "s", 5, None)]
    return spark.createDataFrame(
        [(k, tag, T0 + timedelta(seconds=s), s, v) for k, tag, s, v in rows],
        "k string, tag string, ts timestamp, seq long, v double")


def test_join_complete_keeps_rows_with_every_side(spark):
    df = _tagged(spark)
    sides = {"north": "n", "south": "s"}
    run = {(r["k"], r["seq"]): (r["north"], r["south"])
           for r in join_running(df, ["k"], ["ts", "seq"], "tag", sides, "v", 2).collect()}
    done = {(r["k"], r["seq"]): (r["north"], r["south"])
            for r in join_complete(df, ["k"], ["ts", "seq"], "tag", sides, "v", 2).collect()}
    assert done == {s: p for s, p in run.items() if None not in p}
    assert done[("x", 3)] == (12.0, 11.0) and done[("x", 5)] == (12.0, 11.0)
    assert ("x", 1) not in done and ("y", 4) not in done


def test_join_window_per_minute(spark):
    df = _tagged(spark)
    sides = {"north": "n", "south": "s"}
    final = {(r["k"], r["window_id"]): (r["north_first"], r["north_last"], r["south_first"], r["south_last"])
             for r in join_window(df, ["k"], ["ts", "seq"], "tag", sides, "v",
                                  lambda d: tumbling(d, "ts", "60s")).collect()}
    m0 = _micros(T0) // (60 * 10**6)
    assert final[("x", m0)] == (10.0, 12.0, 11.0, None)
    assert final[("x", m0 + 1)] == (14.0, 14.0, 13.0, 13.0)
    assert final[("y", m0)] == (1.0, 2.0, None, None)
    complete = join_window(df, ["k"], ["ts", "seq"], "tag", sides, "v", lambda d: tumbling(d, "ts", "60s"), emit="complete")
    assert sorted(r["seq"] for r in complete.collect()) == [2, 3, 5, 75]
