"""Retrieval corpus jobs for a text-to-SQL assistant.

The corpus is one table of items (id, training_data_type, content) with
content-addressed ids, so loading the same content twice yields one item.
Items come from training requests, from answered questions, and from the
database column catalog (as documentation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import (
    ID_SUFFIX,
    approx_tokens,
    blank_to_null,
    content_id,
    extract_sql,
    question_sql_json,
    strip_list_numbers,
)
from tidemark.operators.topk import top_k_per_group
from tidemark.sources.tables import read_table

ITEM_COLUMNS = ["id", "training_data_type", "content"]


def classify_requests(requests: DataFrame) -> DataFrame:
    """Each request's outcome: an item kind, 'rejected' or 'needs_question'.

    A question without SQL is rejected.  Otherwise the first that applies:
    documentation, SQL with its question, DDL; SQL alone waits for a
    generated question.  Empty strings count as absent.
    """
    q, s, d, doc = (blank_to_null(F.col(c)) for c in ("question", "sql", "ddl", "documentation"))
    kind = (
        F.when(q.isNotNull() & s.isNull(), F.lit("rejected"))
        .when(doc.isNotNull(), F.lit("documentation"))
        .when(q.isNotNull() & s.isNotNull(), F.lit("sql"))
        .when(d.isNotNull(), F.lit("ddl"))
        .when(s.isNotNull(), F.lit("needs_question"))
    )
    content = (
        F.when(kind == "documentation", doc)
        .when(kind == "sql", question_sql_json(q, s))
        .when(kind == "ddl", d)
    )
    return requests.select("*", kind.alias("_kind"), content.alias("_content"))


def items_of(classified: DataFrame) -> DataFrame:
    """One item per distinct content id."""
    return _identified(classified).dropDuplicates(["id"])


def _identified(classified: DataFrame, *keep: Column) -> DataFrame:
    it = classified.where(F.col("_kind").isin(*ID_SUFFIX))
    ident = F.concat(
        content_id(F.col("_content"), ""),
        F.when(F.col("_kind") == "sql", F.lit(ID_SUFFIX["sql"]))
        .when(F.col("_kind") == "ddl", F.lit(ID_SUFFIX["ddl"]))
        .otherwise(F.lit(ID_SUFFIX["documentation"])),
    )
    return it.select(ident.alias("id"), F.col("_kind").alias("training_data_type"),
                     F.col("_content").alias("content"), *keep)


def corpus_from_requests(requests: DataFrame) -> DataFrame:
    return items_of(classify_requests(requests))


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests quarantined (a question without SQL) or set aside (SQL without a question)."""
    c = classify_requests(requests)
    return c.where(F.col("_kind").isin("rejected", "needs_question")).select(
        "request_id", F.col("_kind").alias("outcome"))


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Every request with what became of it: its item kind, 'rejected', 'needs_question' or 'empty'."""
    c = classify_requests(requests)
    return c.select("request_id", "requested_at", F.coalesce(F.col("_kind"), F.lit("empty")).alias("outcome"))


def list_corpus(items: DataFrame) -> DataFrame:
    pair = F.from_json(F.col("content"), "question string, sql string")
    is_sql = F.col("training_data_type") == "sql"
    return items.select(
        "id",
        F.when(is_sql, pair["question"]).alias("question"),
        F.when(is_sql, pair["sql"]).otherwise(F.col("content")).alias("content"),
        "training_data_type",
    )


def delete_items(items: DataFrame, ids: DataFrame | None = None, collections: list[str] | None = None) -> DataFrame:
    """Remove items by id (a one-column frame `id`) and whole collections by type."""
    if ids is None:
        ids = items.where(F.lower("content").contains("copy")).select("id")
    collections = ["ddl"] if collections is None else collections
    kept = items.where(~F.col("training_data_type").isin(*collections)) if collections else items
    return kept.join(ids, "id", "left_anti").select(*ITEM_COLUMNS)


def feedback_items(runs: DataFrame) -> DataFrame:
    """Question/SQL items from runs that succeeded and returned rows."""
    return _answered(runs).dropDuplicates(["id"])


def _answered(runs: DataFrame, *keep: Column) -> DataFrame:
    ok = runs.where(F.col("error").isNull() & (F.col("row_count") > 0))
    content = question_sql_json(F.col("question"), extract_sql(F.col("llm_response")))
    return ok.select(content_id(content, ID_SUFFIX["sql"]).alias("id"), F.lit("sql").alias("training_data_type"),
                     content.alias("content"), *keep)


def dated_additions(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """The items of requests and answered runs, each with the last time it was added."""
    added = _identified(classify_requests(requests), F.col("requested_at").alias("added_at")).unionByName(
        _answered(runs, F.col("asked_at").alias("added_at")))
    return added.groupBy("id").agg(F.first("training_data_type").alias("training_data_type"),
                                   F.first("content").alias("content"), F.max("added_at").alias("added_at"))


def removed_items(items: DataFrame, removals: DataFrame) -> DataFrame:
    """The dated items that a removal of the same or a later time names, by id or by collection."""
    latest = lambda column, name: removals.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(name)).agg(
        F.max("removed_at").alias(f"_{name}"))
    dated = items.join(latest("item_id", "id"), "id", "left").join(latest("collection", "training_data_type"), "training_data_type", "left")
    return dated.where(F.greatest("_id", "_training_data_type") >= F.col("added_at")).select(*items.columns)


def schema_docs(columns: DataFrame, skip_schema: str = "information_schema") -> DataFrame:
    """One Markdown column list per table of the catalog."""
    c = columns.where(F.lower("table_schema") != skip_schema)
    cells = [F.coalesce(F.col(n), F.lit("")) for n in
             ("table_catalog", "table_schema", "table_name", "column_name", "data_type", "comment")]
    row = F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    keyed = F.struct(F.col("column_name"), F.col("data_type"), F.coalesce(F.col("comment"), F.lit("")), row.alias("line"))
    g = c.groupBy("table_catalog", "table_schema", "table_name").agg(F.array_sort(F.collect_list(keyed)).alias("_rows"))
    head = F.concat(F.lit("The following columns are in the "), F.col("table_name"), F.lit(" table in the "),
                    F.col("table_catalog"), F.lit(" database:\n\n"),
                    F.lit("| TABLE_CATALOG | TABLE_SCHEMA | TABLE_NAME | COLUMN_NAME | DATA_TYPE | COMMENT |\n"))
    doc = F.concat(head, F.array_join(F.transform("_rows", lambda r: r["line"]), "\n"))
    return g.select("table_catalog", "table_schema", "table_name", doc.alias("doc"))


def whole_corpus(requests: DataFrame, runs: DataFrame, columns: DataFrame) -> DataFrame:
    """The items of all sources by id, each with the names of the sources that gave it."""
    docs = schema_docs(columns).select(F.lit("documentation").alias("_kind"), F.col("doc").alias("_content"))
    items = (corpus_from_requests(requests).withColumn("source", F.lit("request"))
             .unionByName(feedback_items(runs).withColumn("source", F.lit("feedback")))
             .unionByName(items_of(docs).withColumn("source", F.lit("schema"))))
    return items.groupBy("id").agg(
        F.first("training_data_type").alias("training_data_type"), F.first("content").alias("content"),
        F.array_sort(F.collect_set("source")).alias("sources"))


def plan_items(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.lit("is").alias("item_type"),
        F.concat_ws(".", "table_catalog", "table_schema").alias("item_group"),
        F.col("table_name").alias("item_name"),
        F.col("doc").alias("item_value"),
    )


def filter_plan(items: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    patterns = ["staging", "tmp"] if patterns is None else patterns
    label = F.concat(F.lit("Train on Information Schema: "), F.col("item_group"), F.lit(" "), F.col("item_name"))
    lab = items.withColumn("label", label)
    if not patterns:
        return lab
    hit = F.greatest(*[F.lower("label").contains(p.lower()) for p in patterns]) if len(patterns) > 1 \
        else F.lower("label").contains(patterns[0].lower())
    return lab.where(~hit)


def incremental_plan(items: DataFrame, corpus: DataFrame) -> DataFrame:
    """Plan items whose documentation id is not yet in the corpus."""
    ided = items.withColumn("id", content_id(F.col("item_value"), ID_SUFFIX["documentation"]))
    return ided.join(corpus.select("id"), "id", "left_anti").select("item_type", "item_group", "item_name", "item_value")


def history_sample(history: DataFrame, database: str = "warehouse", n: int = 10, seed: int = 7) -> DataFrame:
    """A repeatable sample of `n` eligible past queries, then their distinct texts.

    The sample takes the `n` smallest seeded hashes of the query id: a
    distributed top-k, the same on every run.
    """
    ok = history.where((F.col("rows_produced") > 1) & F.col("query_text").contains(database))
    sample = ok.orderBy(F.xxhash64(F.col("query_id"), F.lit(seed)), F.col("query_id")).limit(n)
    return sample.select("query_text").distinct()


def pack_context(runs: DataFrame, docs: DataFrame, max_tokens: int = 14000,
                 heading: str = "\n===Tables \n") -> DataFrame:
    """Per run, the ranked docs of its catalog that fit the token budget.

    An item fits when (base + its length) / 4 < max_tokens, where base is the
    question, the heading and the earlier items with two separator characters
    each; packing stops at the first item that does not fit.
    """
    w = Window.partitionBy("table_catalog").orderBy("table_schema", "table_name")
    before = F.coalesce(F.sum(F.length("doc") + 2).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Earlier items add to it, so it rises along the ranks: after the first that does not fit, none does.
    d = docs.select(F.col("table_catalog").alias("database"), "table_schema", "table_name",
                    F.row_number().over(w).alias("rank"), (before + F.length("doc")).alias("_end"))
    fits = (F.length("question") + F.lit(len(heading)) + F.col("_end")) / 4.0 < max_tokens
    return runs.select("run_id", "database", "question").join(d, "database").where(F.coalesce(fits, F.lit(True))).select(
        "run_id", F.col("rank").cast("int").alias("rank"), "table_schema", "table_name")


def size_tiers(conversations: DataFrame, limit: float = 3500) -> DataFrame:
    g = conversations.groupBy("conv_id").agg(F.sum(approx_tokens(F.col("text"))).alias("approx_tokens"))
    return g.withColumn("tier", F.when(F.col("approx_tokens") > limit, "large").otherwise("standard"))


def preview(history: DataFrame, n: int = 25, big: int = 1000, seed: int = 11) -> DataFrame:
    """Per database, the first `n` queries, or a repeatable sample of `n` when over `big`.

    The sample is the `n` smallest seeded hashes of the query id.  Both cases
    are one salted top-k per database, so a busy database is not ranked in
    one task.
    """
    sizes = history.groupBy("database_name").agg(F.count(F.lit(1)).alias("_size"))
    h = history.join(sizes, history["database_name"].eqNullSafe(sizes["database_name"])).select(
        history["*"], sizes["_size"])
    sampled = F.col("_size") > big
    order = [
        F.when(sampled, F.xxhash64("query_id", F.lit(seed))),
        F.when(~sampled, F.col("started_at")),
        F.col("query_id"),
    ]
    top = top_k_per_group(h, ["database_name"], order, n, salt_of=F.pmod(F.xxhash64("query_id"), F.lit(32)))
    return top.select("database_name", "query_id", "started_at", "query_text")


def followup_questions(runs: DataFrame) -> DataFrame:
    r = runs.where(F.col("followups").isNotNull())
    parts = F.split(strip_list_numbers(F.col("followups")), "\n", -1)
    return r.select("run_id", F.posexplode(parts).alias("position", "question")).select(
        "run_id", F.col("position").cast("int").alias("position"), "question")


# Jobs over a table folder -------------------------------------------------

def _corpus(spark, base_dir):
    return corpus_from_requests(read_table(spark, base_dir, "train_requests"))


def corpus_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return _corpus(spark, base_dir)


def corpus_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return list_corpus(_corpus(spark, base_dir))


def corpus_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    return delete_items(_corpus(spark, base_dir))


def corpus_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedback_items(read_table(spark, base_dir, "query_runs"))


def schema_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_docs(read_table(spark, base_dir, "schema_columns"))


def plan_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_plan(plan_items(schema_documents(spark, base_dir)))


def plan_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental_plan(plan_items(schema_documents(spark, base_dir)), _corpus(spark, base_dir))


def history_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_sample(read_table(spark, base_dir, "query_history"))


def context_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    return pack_context(read_table(spark, base_dir, "query_runs"), schema_documents(spark, base_dir))


def prompt_size_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return size_tiers(read_table(spark, base_dir, "conversations"))


def preview_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return preview(read_table(spark, base_dir, "query_history"))


def extract_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "query_runs")
    return runs.select("run_id", extract_sql(F.col("llm_response")).alias("sql"))


def split_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return followup_questions(read_table(spark, base_dir, "query_runs"))


def request_outcomes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every training request, to audit what the corpus took in and what it set aside."""
    return request_outcomes(read_table(spark, base_dir, "train_requests"))


def corpus_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assistant's corpus from training requests, answered runs and the column catalog."""
    return whole_corpus(*(read_table(spark, base_dir, t) for t in ("train_requests", "query_runs", "schema_columns")))
