"""Streams that keep state per symbol and act on timers: silence alerts and arrival batches.

Time is the arrival time of the log's records, invalid ones included, so a symbol's
timer fires while the symbol itself is silent, as long as any record comes in.
Records may arrive up to `DELAY` out of order between micro-batches; within one
they are put in order.  State and timers live in Spark's state store under the
query's checkpoint, so a restarted query neither loses nor repeats an event.

Spark runs these operators on the RocksDB state store only: set
`spark.sql.streaming.stateStore.providerClass` as `use_keyed_state` does.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from tidemark.functions.timewin import to_micros
from tidemark.plans.trades import ORDER, parsed_records

DELAY = "1 second"
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ALERTS = "symbol string, last_arrival timestamp, alert_at timestamp, resumed_at timestamp"
BATCHES = "symbol string, batch_no long, first_arrival timestamp, last_arrival timestamp, trade_count long, prices array<double>"


def use_keyed_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", PROVIDER)


def _long(name: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType())])


def _time(micros: int | None) -> datetime | None:
    return None if micros is None else pd.Timestamp(int(micros), unit="us")


def _ordered(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """One symbol's trades of a micro-batch by arrival, with the arrival in microseconds."""
    rows = pd.concat(list(frames), ignore_index=True)
    rows["at"] = rows["arrival"].astype("datetime64[us]").astype("int64")
    return rows.sort_values(["at", *ORDER[1:]], kind="stable", ignore_index=True)


class _Timed(StatefulProcessor):
    """Keeps one timer per key: a later one replaces it."""

    def __init__(self, wait) -> None:
        self.wait = to_micros(wait)

    def init(self, handle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", _long("micros"))

    def wait_from(self, micros: int) -> None:
        """Fire once time is more than the wait past `micros`."""
        for old in list(self.handle.listTimers()):
            self.handle.deleteTimer(old)
        self.last.update((int(micros),))
        self.handle.registerTimer(int(micros + self.wait) // 1000 + 1)

    def close(self) -> None:
        pass


class Silence(_Timed):
    """Raises an alert when a symbol has been silent for longer than the wait, and closes it at the next trade."""

    def init(self, handle) -> None:
        super().init(handle)
        self.raised = handle.getValueState("raised", _long("micros"))

    def _alert(self, key, last, resumed) -> dict:
        return {"symbol": key[0], "last_arrival": _time(last), "alert_at": _time(last + self.wait), "resumed_at": _time(resumed)}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        at = _ordered(rows)["at"].to_numpy()
        if self.last.exists():
            at = np.concatenate([[self.last.get()[0]], at])
        ends = np.flatnonzero(np.diff(at) > self.wait)  # silences that are over; an alert raised before is closed
        self.raised.clear()
        self.wait_from(at.max())
        yield pd.DataFrame([self._alert(key, at[i], at[i + 1]) for i in ends],
                           columns=["symbol", "last_arrival", "alert_at", "resumed_at"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = self.last.get()[0]
        if not self.raised.exists():
            self.raised.update((last,))
            yield pd.DataFrame([self._alert(key, last, None)])


class Batches(_Timed):
    """Collects a symbol's trades until there are `size`, or none has come for the wait."""

    def __init__(self, size: int, wait) -> None:
        super().__init__(wait)
        self.size = size

    def init(self, handle) -> None:
        super().init(handle)
        self.number = handle.getValueState("number", _long("next"))
        self.open = handle.getListState("open", T.StructType([T.StructField("at", T.LongType()), T.StructField("price", T.DoubleType())]))

    def _closed(self, key, groups: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        first = self.number.get()[0] if self.number.exists() else 0
        self.number.update((first + len(groups),))
        return pd.DataFrame([{"symbol": key[0], "batch_no": first + i, "first_arrival": _time(at[0]), "last_arrival": _time(at[-1]),
                              "trade_count": len(at), "prices": prices.tolist()} for i, (at, prices) in enumerate(groups)],
                            columns=["symbol", "batch_no", "first_arrival", "last_arrival", "trade_count", "prices"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rows = _ordered(rows)
        held = list(self.open.get()) if self.open.exists() else []
        at = np.concatenate([np.array([r[0] for r in held], np.int64), rows["at"].to_numpy()])
        prices = np.concatenate([np.array([r[1] for r in held], float), rows["price"].to_numpy(float)])
        runs = np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > self.wait) + 1)
        groups = [run[i:i + self.size] for run in runs for i in range(0, len(run), self.size)]
        rest = groups.pop() if len(groups[-1]) < self.size else groups[-1][:0]
        self.open.clear()
        if len(rest):
            self.open.put([(int(at[i]), float(prices[i])) for i in rest])
        self.wait_from(at[-1])
        yield self._closed(key, [(at[g], prices[g]) for g in groups])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = list(self.open.get()) if self.open.exists() else []
        if held:
            self.open.clear()
            yield self._closed(key, [(np.array([r[0] for r in held]), np.array([r[1] for r in held]))])


def _per_symbol(log: DataFrame, processor: StatefulProcessor, schema: str) -> DataFrame:
    use_keyed_state(log.sparkSession)
    # Every record moves time on, so invalid ones may only go after the watermark.  Spark would move a filter on the
    # reason alone to before it; one that also reads the time column stays.
    undated = F.when(F.col("arrival").isNull(), "no arrival")
    timed = parsed_records(log).withWatermark("arrival", DELAY)
    trades = timed.where(F.coalesce("reason", undated).isNull()).select("symbol", "price", *ORDER)
    return trades.groupBy("symbol").transformWithStateInPandas(processor, schema, "append", "eventTime")


def silence_events(log: DataFrame, silence="5m") -> DataFrame:
    """A stream of alerts: one row when a symbol falls silent, and one with `resumed_at` when it trades again.

    A silence that begins and ends within one micro-batch gives the second row only.
    """
    return _per_symbol(log, Silence(silence), ALERTS)


def batch_events(log: DataFrame, max_size: int = 100, timeout="10s") -> DataFrame:
    """A stream of each symbol's trades in batches of `max_size`, cut where none came for `timeout`."""
    return _per_symbol(log, Batches(max_size, timeout), BATCHES)


def current_alerts(events: DataFrame) -> DataFrame:
    """One row per alert from the events so far: open alerts have no `resumed_at`."""
    return events.groupBy("symbol", "last_arrival", "alert_at").agg(F.max("resumed_at").alias("resumed_at"))
