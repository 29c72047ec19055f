"""The JDBC source against an embedded, in-memory Derby database (in-process, no server)."""

from tidemark.plans.retrieval import read_sql

URL = "jdbc:derby:memory:tidemark_test;create=true"
DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def test_partitioned_read_of_a_query(spark):
    rows = [(i, f"s{i % 3}", float(i)) for i in range(100)]
    src = spark.createDataFrame(rows, "ID int, SYM string, PX double")
    src.write.format("jdbc").option("url", URL).option("dbtable", "trades_src").option("driver", DRIVER) \
        .mode("overwrite").save()
    df = read_sql(spark, URL, "SELECT id, sym, px FROM trades_src WHERE px >= 10;", partition_column="ID",
                  lower=0, upper=100, num_partitions=4, driver=DRIVER)
    assert df.rdd.getNumPartitions() == 4
    got = sorted((r.ID, r.SYM, r.PX) for r in df.collect())
    assert got == [r for r in rows if r[2] >= 10]
