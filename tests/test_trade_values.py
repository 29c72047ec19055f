"""Which record values count as one trade; the values are made up."""

import pytest

from tidemark.functions.trades import parse_trades

TRADE = '{"symbol":"A","price":1,"quantity":"2","timestamp":"2026-01-26T10:00:00%s"}'


@pytest.mark.parametrize("value,reason,hour", [
    (TRADE % "Z", None, 10), (TRADE % ",250+09", None, 1), (TRADE % "-0500", None, 15), (" " + TRADE % "" + "\n", None, 10),
    (TRADE % "Z" + " and more", "not_json", None), (TRADE % "Z" + TRADE % "Z", "not_json", None),
    (TRADE % "Z" + "," + TRADE % "Z", "not_json", None), ("[]", "not_json", None), ("", "not_json", None)])
def test_one_object_with_an_iso_time(spark, value, reason, hour):
    r = parse_trades(spark.createDataFrame([(value,)], "value string")).collect()[0]
    assert r.reason == reason and (r.ts.hour if r.ts else None) == hour
