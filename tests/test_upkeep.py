"""Table steps leave the same rows when they run twice; rows built here are made up."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from compare import data_dir
from tidemark.plans import upkeep
from tidemark.plans.corpus import whole_corpus
from tidemark.sources import keyed_table
from tidemark.sources.tables import read_table


def at(minute):
    return datetime(2026, 1, 26, 10, minute, tzinfo=timezone.utc)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_replaces_inserts_and_removes(spark, tmp_path):
    path = str(tmp_path / "t")
    old, new = (spark.createDataFrame(x, "id long, v string") for x in ([(1, "a"), (2, "b")], [(2, "c"), (3, "d")]))
    assert keyed_table.current(spark, path) is None and keyed_table.remove(new, path, ["id"]) is None
    keyed_table.merge(old, path, ["id"])
    for _ in range(2):
        assert rows(keyed_table.merge(new, path, ["id"])) == [(1, "a"), (2, "c"), (3, "d")]
    (tmp_path / "t" / "version-9" / "__part=1").mkdir(parents=True)  # an interrupted write
    for _ in range(2):
        assert rows(keyed_table.remove(new.where("id = 3"), path, ["id"])) == [(1, "a"), (2, "c")]


def test_a_merge_rewrites_only_the_parts_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    keyed_table.replace(spark.range(500).selectExpr("id", "'old' v"), path, ["id"])
    before = len(list((tmp_path / "t").glob("version-*/__part=*/*.parquet")))
    table = keyed_table.merge(spark.createDataFrame([(7, "new")], "id long, v string"), path, ["id"])
    written = list((tmp_path / "t" / "version-2").glob("__part=*"))
    assert before > 20 and len(written) == 1
    assert table.count() == 500 and [r.id for r in table.where("v = 'new'").collect()] == [7]
    assert keyed_table.remove(spark.range(500), path, ["id"]).count() == 0  # parts may become empty
    assert keyed_table.merge(table.limit(0), path, ["id"]).count() == 0


def test_older_input_does_not_replace_newer_rows(spark, tmp_path):
    path, now = str(tmp_path / "serving"), F.lit(datetime(2026, 1, 26, 11, 5, tzinfo=timezone.utc))
    metrics = lambda *r: spark.createDataFrame(r, "symbol string, close double, updated_at timestamp")
    upkeep.serve_metrics(metrics(("A", 1.0, at(40)), ("B", 1.0, at(40))), path, now)
    served = upkeep.serve_metrics(metrics(("A", 0.5, at(30)), ("B", 2.0, at(50)), ("C", 3.0, at(30))), path, now)
    assert {r.symbol: r.close for r in served.collect()} == {"A": 1.0, "B": 2.0, "C": 3.0}


def test_corpus_steps(spark, tmp_path):
    corpus, aside = str(tmp_path / "corpus"), str(tmp_path / "aside")
    requests = spark.createDataFrame([(1, at(0), "q", "select 1", None, None), (2, at(0), "only a question", None, None, None),
                                      (3, at(1), None, None, "create table t (a int)", None)],
                                     "request_id long, requested_at timestamp, question string, sql string, ddl string, documentation string")
    first, again = (rows(upkeep.store_requests(requests, corpus, aside)) for _ in range(2))
    assert first == again and len(first) == 2 and [r[0] for r in rows(keyed_table.current(spark, aside))] == [2]
    ids = spark.createDataFrame([(first[0][0],)], "id string")
    assert [rows(upkeep.delete_from_corpus(ids, corpus)) for _ in range(2)] == [first[1:]] * 2


def test_serving_table_expires_symbols(spark, tmp_path):
    path, now = str(tmp_path / "serving"), F.lit(datetime(2026, 1, 26, 11, 5, tzinfo=timezone.utc))
    latest = spark.createDataFrame([("A", 1.0, at(1)), ("B", 2.0, at(30))], "symbol string, close double, updated_at timestamp")
    for _ in range(2):
        assert [r.symbol for r in upkeep.serve_metrics(latest, path, now).collect()] == ["B"]


def test_two_outputs_of_judged_trades(spark, tmp_path):
    judged = spark.createDataFrame([("t", 0, 1, True), ("t", 0, 2, False), ("t", 0, 3, False)],
                                   "topic string, partition int, offset long, is_anomaly boolean")
    for _ in range(2):
        upkeep.store_judged_trades(judged, str(tmp_path / "n"), str(tmp_path / "f"))
    assert [keyed_table.current(spark, str(tmp_path / x)).count() for x in "nf"] == [2, 1]


def test_candles_are_replaced(spark, tmp_path):
    schema = "symbol string, interval string, open_time timestamp, close double, late_count long"
    old, new = (spark.createDataFrame(x, schema) for x in ([("A", "1m", at(0), 1.0, 0), ("A", "1m", at(1), 2.0, 0)], [("A", "1m", at(0), 9.0, 3)]))
    upkeep.store_candles(old, str(tmp_path / "c"))
    for _ in range(2):
        assert sorted(r.close for r in upkeep.store_candles(new, str(tmp_path / "c")).collect()) == [2.0, 9.0]


def test_whole_corpus_is_stored_once(spark, tmp_path):
    tables = [read_table(spark, data_dir("sf0.001"), t) for t in ("train_requests", "query_runs", "schema_columns")]
    for _ in range(2):
        stored = upkeep.store_whole_corpus(*tables, str(tmp_path / "corpus"), str(tmp_path / "aside"))
        assert rows(stored) == rows(whole_corpus(*tables))
