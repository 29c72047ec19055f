"""Window arithmetic on the UTC epoch grid, in integer microseconds.

Windows are `[start, start + size)`; a candle reports `close_time` as one
millisecond before the end.  Flooring uses `pmod`, so instants before 1970
floor downwards too.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def to_micros(size) -> int:
    """A `timedelta`, a number of seconds or text such as '90s', '5m', '1h'."""
    if isinstance(size, timedelta):
        return int(size / timedelta(microseconds=1))
    if isinstance(size, (int, float)):
        return int(size * 1_000_000)
    text = str(size).strip().lower()
    for unit, mult in (("ms", 1000), ("us", 1)):
        if text.endswith(unit):
            return int(float(text[: -len(unit)]) * mult)
    if text[-1] in MICROS:
        return int(float(text[:-1]) * MICROS[text[-1]])
    return int(float(text) * 1_000_000)


def interval_label(size) -> str:
    """Largest of d, h, m, s that fits, count floored: 90 s is '1m'."""
    us = to_micros(size)
    for unit in ("d", "h", "m", "s"):
        if us >= MICROS[unit]:
            return f"{us // MICROS[unit]}{unit}"
    return f"{us // 1000}ms"


def window_start(ts: Column, size) -> Column:
    """Start of the epoch-grid window of `size` holding `ts`."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(to_micros(size))))


def window_close(start: Column, size) -> Column:
    """Reported close: one millisecond before the window end."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(to_micros(size) - 1000))


def plus(ts: Column, size) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(to_micros(size)))


def iso_utc(ts: Column) -> Column:
    """ISO 8601 text with offset +00:00; six fraction digits only when non-zero.

    The session time zone must be UTC (see `tidemark.session.use_utc`).
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(base, frac, F.lit("+00:00"))
