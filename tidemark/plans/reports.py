"""Reports on the markets, the stored queries and the coding agent's models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import extract_sql
from tidemark.functions.timewin import plus, to_micros, window_start
from tidemark.operators.candles import ohlcv_exprs
from tidemark.plans.messages import blocks_of, dedup_shipments, parse_lines, tool_outcomes
from tidemark.plans.trades import ORDER, load_trades
from tidemark.sources.tables import read_table

WORD = r"[\p{L}\p{Nd}_]+"


def daily_report(trades: DataFrame) -> DataFrame:
    """One row per symbol and UTC day: prices, volume, turnover, change, volatility and turnover rank.

    Trades are reduced to one row per symbol and minute first; days, returns
    and changes are computed from those.  Minutes whose close is not positive
    give no return.
    """
    minutes = trades.groupBy("symbol", window_start(F.col("ts"), "1m").alias("minute")).agg(
        *ohlcv_exprs(ORDER), F.sum(F.col("price") * F.col("quantity")).alias("turnover"))
    priced = F.when(F.col("close") > 0, F.col("close"))
    earlier = Window.partitionBy("symbol", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (minutes.withColumn("day", _utc_day("minute"))
               .withColumn("return", F.ln(priced / F.last(priced, ignorenulls=True).over(earlier))))
    days = minutes.groupBy("symbol", "day").agg(
        F.sum("trade_count").alias("trade_count"), F.min_by("open", "minute").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "minute").alias("close"), F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"), F.stddev_samp("return").alias("volatility"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.desc("turnover")))
    return days.select(
        "symbol", "day", "trade_count", "open", "high", "low", "close", "volume", "turnover",
        F.try_divide("turnover", "volume").alias("vwap"), (F.try_divide(F.col("close"), before) - 1).alias("change"),
        "volatility", rank.alias("turnover_rank"))


def _utc_day(ts: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / to_micros("1d")).cast("int"))


def correlations(trades: DataFrame, size="1m") -> DataFrame:
    """Correlation of the returns of each two symbols, over the windows in which both have one.

    A return needs a trade in the window and in the one just before.  The join
    holds one row per symbol and window, so it grows with the number of
    symbols, never with that of trades, and is summed up before it is shuffled.
    """
    close = ohlcv_exprs(ORDER)[3]
    by_time = Window.partitionBy("symbol").orderBy("start")
    closes = trades.groupBy("symbol", window_start(F.col("ts"), size).alias("start")).agg(close)
    adjacent = plus(F.lag("start").over(by_time), size) == F.col("start")
    before = F.lag("close").over(by_time)
    returns = closes.withColumn("r", F.when(adjacent & (before > 0) & (F.col("close") > 0), F.ln(F.col("close") / before)))
    returns = returns.where("r is not null").select("symbol", "start", "r")
    a = returns.select("start", F.col("symbol").alias("symbol_a"), F.col("r").alias("a"))
    b = returns.select("start", F.col("symbol").alias("symbol_b"), F.col("r").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    value = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))
    return (a.join(b, "start").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("windows"), bounded.alias("correlation"))
            .where("windows >= 2"))


def silences(trades: DataFrame, log: DataFrame, silence="5m") -> DataFrame:
    """An alert for each time a symbol has no trade for longer than `silence`, and when trading resumed.

    Time ends with the last record of the log.  A gap longer than `silence`
    never lies within one window of that length, so the first and last arrival
    per window are enough to find it.
    """
    slots = trades.groupBy("symbol", window_start(F.col("arrival"), silence).alias("slot")).agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("last_arrival"))
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("slot"))
    end = log.select(F.max("timestamp")).scalar()
    return (slots.withColumn("resumed_at", following).withColumn("alert_at", plus(F.col("last_arrival"), silence))
            .where(F.coalesce(F.col("resumed_at"), end) > F.col("alert_at"))
            .select("symbol", "last_arrival", "alert_at", "resumed_at"))


def window_collections(trades: DataFrame, size="1m") -> DataFrame:
    """Per symbol and window, the trades by arrival as a list, a set, and a map keyed by trade id."""
    value = F.struct("trade_id", "price", "quantity", "ts")
    rows = F.array_sort(F.collect_list(F.struct(*ORDER, value.alias("value"))))
    listed = trades.groupBy("symbol", window_start(F.col("ts"), size).alias("window_start")).agg(
        F.transform(rows, lambda x: x["value"]).alias("trade_list"))
    entries = F.transform(F.filter("trade_list", lambda x: x["trade_id"].isNotNull()), lambda x: F.struct(x["trade_id"], x))
    return listed.select("symbol", "window_start", "trade_list", F.array_distinct("trade_list").alias("trade_set"),
                         F.map_from_entries(entries).alias("trade_map"))


def table_references(history: DataFrame, columns: DataFrame) -> DataFrame:
    """How many past queries and users use each table of the catalog, and when last.

    A name in a query counts if the schema and catalog written before it are
    the table's; a catalog that is not written is the query's database.
    """
    tables = columns.select("table_catalog", "table_schema", "table_name").distinct().where(
        F.lower("table_schema") != "information_schema")
    parts = F.split(F.col("chain"), r"\.")
    names = (history.select("query_id", "user_name", "started_at", F.lower("database_name").alias("database"), F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("query_text"), F.lit(rf"{WORD}(?:\.{WORD})*"), F.lit(0)))).alias("chain"))
        .select("*", F.posexplode(parts).alias("at", "name"))
        .select("query_id", "user_name", "started_at", "name", F.get(parts, F.col("at") - 1).alias("schema"),
                F.coalesce(F.get(parts, F.col("at") - 2), F.col("database")).alias("catalog")))
    same = ((F.lower("table_name") == F.col("name")) & (F.lower("table_catalog") == F.col("catalog"))
            & (F.col("schema").isNull() | (F.lower("table_schema") == F.col("schema"))))
    keys = ["table_catalog", "table_schema", "table_name"]
    used = (names.join(tables, same).groupBy(*keys, "query_id").agg(F.first("user_name").alias("user_name"), F.max("started_at").alias("started_at"))
            .groupBy(*keys).agg(F.count("*").alias("queries"), F.count_distinct("user_name").alias("users"),
                                F.max("started_at").alias("last_used")))
    return tables.join(used, keys, "left").select(
        *keys, F.coalesce("queries", F.lit(0)).cast("long").alias("queries"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"), "last_used")


def model_report(parsed: DataFrame) -> DataFrame:
    """Success, cost and tool calls per model; a session belongs to the model that answered first."""
    assistant, result = (F.when(F.col("type") == t, F.col("line_id")) for t in ("assistant", "result"))
    sessions = parsed.where("error is null").groupBy("session_id").agg(
        F.min_by("model", assistant).alias("model"), F.count(assistant).alias("answers"),
        F.max_by("subtype", result).alias("outcome"), F.sum("total_cost_usd").alias("cost")).where("answers > 0")
    calls = tool_outcomes(blocks_of(parsed)).groupBy("session_id").agg(
        F.count("*").alias("calls"), F.count_if("is_error").alias("failed"), F.count_if(~F.col("answered")).alias("unanswered"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (sessions.join(calls, "session_id", "left").groupBy("model")
            .agg(F.count("*").alias("sessions"), F.count_if(F.col("outcome") == "success").alias("succeeded"),
                 total("cost").cast("double").alias("total_cost_usd"), total("calls").alias("tool_calls"),
                 total("failed").alias("failed_calls"), total("unanswered").alias("unanswered_calls"))
            .select("model", "sessions", "succeeded", (F.col("succeeded") / F.col("sessions")).alias("success_rate"),
                    "total_cost_usd", F.try_divide("total_cost_usd", "succeeded").alias("cost_per_success"),
                    "tool_calls", "failed_calls", "unanswered_calls"))


NAME = rf"{WORD}(?:\.{WORD})*"
BLANK = r"[\s\p{Z}\x85]"
# The name sits in a lookahead, so that a name which is itself FROM or JOIN can begin the next match.
USED_NAME = rf"(?i)(?<![\p{{L}}\p{{Nd}}_])(?:FROM|JOIN)(?={BLANK}+({NAME}))"
DEFINED_NAME = rf"(?i)({NAME}){BLANK}+AS{BLANK}*\("


def answer_tables(runs: DataFrame, columns: DataFrame) -> DataFrame:
    """The tables that each answer's SQL reads from, and whether the catalog has them.

    A table is 'found' in the run's own database, 'elsewhere' in another catalog, or
    'unknown'.  Names that the SQL defines itself are left out.  Case does not matter.
    """
    sql = extract_sql(F.col("llm_response"))
    names = lambda pattern: F.transform(F.regexp_extract_all(sql, F.lit(pattern), 1), F.lower)
    used = runs.select("run_id", F.lower("database").alias("catalog"),
                       F.explode(F.array_except(names(USED_NAME), names(DEFINED_NAME))).alias("name"))
    parts = [F.lower(c) for c in ("table_catalog", "table_schema", "table_name")]
    forms = columns.select(parts[0].alias("catalog"), F.explode(F.array(*[F.concat_ws(".", *parts[i:]) for i in range(3)])).alias("name"))
    own = forms.distinct().withColumn("_own", F.lit(True))
    known = forms.select("name").distinct().withColumn("_known", F.lit(True))
    status = F.when(F.col("_own"), "found").when(F.col("_known"), "elsewhere").otherwise("unknown")
    return used.join(own, ["catalog", "name"], "left").join(known, "name", "left").select("run_id", "name", status.alias("status"))


# Jobs over a table folder -------------------------------------------------

def market_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_report(load_trades(spark, base_dir))


def symbol_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlations(load_trades(spark, base_dir))


def feed_silence_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return silences(load_trades(spark, base_dir), read_table(spark, base_dir, "trade_log"))


def collect_window_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_collections(load_trades(spark, base_dir))


def table_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_references(read_table(spark, base_dir, "query_history"), read_table(spark, base_dir, "schema_columns"))


def agent_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_report(parse_lines(dedup_shipments(read_table(spark, base_dir, "agent_messages"))))


def answer_table_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers that use invented tables or those of another database."""
    return answer_tables(read_table(spark, base_dir, "query_runs"), read_table(spark, base_dir, "schema_columns"))
