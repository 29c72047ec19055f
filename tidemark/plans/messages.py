"""Jobs over a coding agent's JSON message log.

Each line is one JSON message typed user, assistant, system, result or
stream_event.  Lines are parsed once with a declared schema whose open parts
are VARIANT, checked for the fields their type requires, and either typed or
kept as rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

LINE_SCHEMA = (
    "type variant, subtype variant, message variant, duration_ms variant, duration_api_ms variant, "
    "is_error variant, num_turns variant, session_id variant, total_cost_usd variant, uuid variant, "
    "event variant"
)
#: A line is read as the only element of a list, so that text after its object is an error.
LISTED_SCHEMA = f"one array<struct<{LINE_SCHEMA.replace(' variant', ': variant')}>>, _corrupt string"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}

# Fields each message type requires (present and not JSON null).
REQUIRED = {
    "system": ["subtype"],
    "result": ["subtype", "duration_ms", "duration_api_ms", "is_error", "num_turns", "session_id"],
    "stream_event": ["uuid", "event", "session_id"],
}


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))


def _vtype(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v), F.lit(""))


def dedup_shipments(lines: DataFrame) -> DataFrame:
    """Lines shipped twice (same session, time and text) count once, keeping the smallest line_id."""
    return lines.groupBy("session_id", "received_at", "raw").agg(F.min("line_id").alias("line_id")) \
        .select("line_id", "session_id", "received_at", "raw")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: typed columns, `content` (VARIANT) and `error` (null when valid)."""
    listed = F.concat(F.lit('{"one":['), F.col("raw"), F.lit("]}"))
    j = lines.select("line_id", "session_id", "received_at", F.from_json(listed, LISTED_SCHEMA, JSON_OPTIONS).alias("_w"))
    single = F.col("_w._corrupt").isNull() & (F.size("_w.one") == 1)
    j = j.select("line_id", "session_id", "received_at", F.when(single, F.col("_w.one")[0]).alias("_j"))
    j = j.select("line_id", "session_id", "received_at", F.col("_j").isNull().alias("_bad_json"),
                 F.when(_vtype(F.col("_j.type")) == "STRING", F.try_variant_get("_j.type", "$", "string")).alias("type"),
                 F.try_variant_get("_j.message", "$.content", "variant").alias("content"),
                 F.try_variant_get("_j.message", "$.model", "variant").alias("_model"),
                 "_j")
    t = F.col("type")
    ctype = _vtype(F.col("content"))
    is_list = ctype.startswith("ARRAY")
    need = {name: F.greatest(*[~_present(F.col(f"_j.{f}")) for f in fs]) if len(fs) > 1 else ~_present(F.col(f"_j.{fs[0]}"))
            for name, fs in REQUIRED.items()}
    error = (
        F.when(F.col("_bad_json"), F.lit("not_json"))
        .when(t.isNull() | ~t.isin("user", "assistant", "system", "result", "stream_event"), F.lit("unknown_type"))
        .when((t == "user") & ~(is_list | (ctype == "STRING")), F.lit("missing_content"))
        .when((t == "assistant") & ~is_list, F.lit("missing_content"))
        .when((t == "assistant") & ~_present(F.col("_model")), F.lit("missing_model"))
        .when((t == "system") & need["system"], F.lit("missing_field"))
        .when((t == "result") & need["result"], F.lit("missing_field"))
        .when((t == "stream_event") & need["stream_event"], F.lit("missing_field"))
    )
    is_result = t == "result"
    has_subtype = t.isin("system", "result")
    return j.select(
        "line_id", "session_id", "received_at", "type",
        F.when(has_subtype, F.try_variant_get("_j.subtype", "$", "string")).alias("subtype"),
        F.when(t == "assistant", F.try_variant_get("_model", "$", "string")).alias("model"),
        F.when(is_result, F.try_variant_get("_j.num_turns", "$", "bigint")).alias("num_turns"),
        F.when(is_result, F.try_variant_get("_j.total_cost_usd", "$", "double")).alias("total_cost_usd"),
        F.when(is_result, F.try_variant_get("_j.duration_ms", "$", "bigint")).alias("duration_ms"),
        F.when(t.isin("user", "assistant"),
               F.when(is_list, F.size(F.try_variant_get("content", "$", "array<variant>"))).otherwise(F.lit(0))
               ).cast("int").alias("blocks"),
        F.when(t.isin("user", "assistant") & is_list, F.col("content")).alias("content"),
        F.when(is_result, F.try_variant_get("_j.session_id", "$", "string")).alias("result_session"),
        error.alias("error"),
    )


MESSAGE_COLUMNS = ["line_id", "session_id", "type", "subtype", "model", "num_turns", "total_cost_usd",
                   "duration_ms", "blocks"]


def blocks_of(parsed: DataFrame) -> DataFrame:
    """One row per content block of valid user and assistant messages."""
    m = parsed.where(F.col("error").isNull() & F.col("content").isNotNull())
    e = m.select("line_id", "session_id",
                 F.posexplode(F.try_variant_get("content", "$", "array<variant>")).alias("position", "_b"))
    b = F.col("_b")
    bt = F.try_variant_get(b, "$.type", "string")

    def get(path, typ="string"):
        return F.try_variant_get(b, path, typ)

    result_content = F.try_variant_get(b, "$.content", "variant")
    text = (F.when(bt == "text", get("$.text")).when(bt == "thinking", get("$.thinking"))
            .when((bt == "tool_result") & (_vtype(result_content) == "STRING"), get("$.content")))
    return e.select(
        "line_id", "session_id", F.col("position").cast("int").alias("position"), bt.alias("block_type"),
        text.alias("text"),
        F.when(bt == "tool_use", get("$.id")).when(bt == "tool_result", get("$.tool_use_id")).alias("tool_id"),
        F.when(bt == "tool_use", get("$.name")).alias("tool_name"),
        F.when(bt == "tool_result", get("$.is_error", "boolean")).alias("is_error"),
    )


def costs(parsed: DataFrame) -> DataFrame:
    r = parsed.where(F.col("error").isNull() & (F.col("type") == "result"))
    return r.groupBy(F.col("result_session").alias("session_id")).agg(
        F.count(F.lit(1)).alias("results"),
        F.coalesce(F.sum("total_cost_usd"), F.lit(0.0)).alias("total_cost_usd"))


def tool_outcomes(blocks: DataFrame) -> DataFrame:
    calls = blocks.where(F.col("block_type") == "tool_use").select("session_id", "line_id", "tool_id", "tool_name")
    results = blocks.where(F.col("block_type") == "tool_result").groupBy("session_id", "tool_id").agg(
        F.min_by("is_error", F.struct("line_id", "position")).alias("is_error"), F.lit(True).alias("answered"))
    j = calls.join(results, ["session_id", "tool_id"], "left")
    return j.select("session_id", "line_id", "tool_id", "tool_name",
                    F.coalesce(F.col("answered"), F.lit(False)).alias("answered"), "is_error")


def session_summary(parsed: DataFrame, blocks: DataFrame) -> DataFrame:
    valid = F.col("error").isNull()
    tools = blocks.where(F.col("block_type") == "tool_use").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("tool_calls"))
    s = parsed.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("rejects"),
        F.count_if(valid & (F.col("type") == "user")).alias("user_messages"),
        F.count_if(valid & (F.col("type") == "assistant")).alias("assistant_messages"),
        F.count_if(valid & (F.col("type") == "result")).alias("result_messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    j = s.join(tools, "session_id", "left")
    return j.select("session_id", "lines", "rejects", "user_messages", "assistant_messages", "result_messages",
                    F.coalesce(F.col("tool_calls"), F.lit(0)).cast("long").alias("tool_calls"),
                    "first_received", "last_received")


def _parsed(spark, base_dir):
    return parse_lines(dedup_shipments(read_table(spark, base_dir, "agent_messages")))


def messages_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir).where(F.col("error").isNull()).select(*MESSAGE_COLUMNS)


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message-log lines that fail parsing, with the first reason each fails."""
    return _parsed(spark, base_dir).where(F.col("error").isNotNull()).select("line_id", "session_id", "error")


def messages_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks_of(_parsed(spark, base_dir)).drop("session_id")


def messages_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs(_parsed(spark, base_dir))


def tool_call_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tool_outcomes(blocks_of(_parsed(spark, base_dir)))


def agent_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _parsed(spark, base_dir)
    return session_summary(p, blocks_of(p))
