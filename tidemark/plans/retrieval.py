"""Retrieval for the text-to-SQL assistant: embeddings, example selection,
prompt assembly and running a model over many prompts with a cache."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import approx_tokens
from tidemark.operators.word_cosine import word_cosine_pairs
from tidemark.plans.corpus import corpus_from_requests, list_corpus, pack_context, schema_docs
from tidemark.sources.tables import read_table

TOKEN = r"[\p{L}\p{N}]+"


def tokens(text_col) -> F.Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(TOKEN), 0)


# Embeddings ----------------------------------------------------------------

def hashing_model(dim: int = 256):
    """The offline default model: hashed token counts, L2-normalized (MLlib HashingTF)."""
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    def run(texts: DataFrame) -> DataFrame:
        t = texts.withColumn("_tok", tokens(F.col("text")))
        tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim).transform(t)
        nv = Normalizer(inputCol="_tf", outputCol="_nv", p=2.0).transform(tf)
        return nv.select("text", vector_to_array("_nv", "float32").alias("embedding"))

    return run


def python_model(fn: Callable[[pd.Series], list], dim: int):
    """Wrap a caller's batch function (texts -> vectors) as a model run on Arrow batches."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([list(map(float, v)) for v in fn(texts)])

    def run(texts: DataFrame) -> DataFrame:
        return texts.select("text", embed_batch("text").alias("embedding"))

    return run


def embed_items(items: DataFrame, model_name: str = "hashing-256", model=None,
                existing: DataFrame | None = None) -> DataFrame:
    """Embed the content of corpus items once per distinct text and model.

    With `existing` (earlier output), texts already embedded by the same
    model are reused; a new model name embeds everything again.
    """
    model = model or hashing_model()
    texts = items.select(F.col("content").alias("text")).distinct()
    if existing is not None:
        done = existing.where(F.col("model") == model_name).select(F.col("content").alias("text"), "embedding").distinct()
        todo = texts.join(done.select("text"), "text", "left_anti")
        vectors = model(todo).unionByName(done)
    else:
        vectors = model(texts)
    return items.join(vectors, items["content"] == vectors["text"]).select(
        "id", "training_data_type", "content", F.lit(model_name).alias("model"), "embedding")


# Example selection -----------------------------------------------------------

def similar_pairs(queries: DataFrame, qkey: str, qtext: str, docs: DataFrame, dkey: str, dtext: str,
                  threshold: float, k: int | None = None) -> DataFrame:
    """All (query, doc) pairs with token cosine above `threshold`, computed exactly.

    With `k`, pairs that are not among a query's `k` best may be missing.
    """
    return word_cosine_pairs(queries.select(qkey, tokens(F.col(qtext)).alias("_tokens")), qkey,
                             docs.select(dkey, tokens(F.col(dtext)).alias("_tokens")), dkey, "_tokens", threshold, k)


def few_shot(runs: DataFrame, corpus: DataFrame, k: int = 3, threshold: float = 0.7) -> DataFrame:
    """Per run, up to k stored question/SQL examples whose question is similar enough."""
    ex = list_corpus(corpus).where(F.col("training_data_type") == "sql").select(
        F.col("id").alias("example_id"), F.col("question").alias("example_question"), F.col("content").alias("example_sql"))
    pairs = similar_pairs(runs, "run_id", "question", ex, "example_id", "example_question", threshold, k)
    w = Window.partitionBy("run_id").orderBy(F.desc("similarity"), F.col("example_id"))
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(ex, "example_id").select("run_id", F.col("rank").cast("int").alias("rank"), "example_id",
                                             "similarity", "example_question", "example_sql")


def related_items(runs: DataFrame, corpus: DataFrame, k: int = 3, threshold: float = 0.1) -> DataFrame:
    """Per run and kind, the k stored DDL and documentation items nearest to the question.

    Such texts share few words with a question, so the threshold is low; it
    only keeps out items that have next to nothing to do with it.
    """
    kinds = [corpus.where(F.col("training_data_type") == kind) for kind in ("ddl", "documentation")]
    ddl, documentation = (similar_pairs(runs, "run_id", "question", items, "id", "content", threshold, k).join(items, "id")
                          for items in kinds)
    pairs = ddl.unionByName(documentation)
    w = Window.partitionBy("run_id", "training_data_type").orderBy(F.desc("similarity"), F.col("id"))
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "run_id", "training_data_type", F.col("rank").cast("int").alias("rank"), "content")


# Prompts -------------------------------------------------------------------

DEFAULT_SYSTEM = "You write SQL for the question, using only the context below."
DEFAULT_GUIDELINES = "Answer with one SQL statement and no explanation."


def assemble_prompts(runs: DataFrame, docs: DataFrame, examples: DataFrame, related: DataFrame,
                     system: str = DEFAULT_SYSTEM, guidelines: str = DEFAULT_GUIDELINES,
                     max_tokens: int = 14000) -> DataFrame:
    """Chat messages per run: a system text, each example as a user/assistant pair, then the question.

    The system text holds the packed table docs, the `related` DDL and
    documentation (see `related_items`) if there is any, and the guidelines.
    """
    # Which docs fit depends on the catalog and the length of the question alone, and all packs of a catalog begin alike.
    asked = runs.withColumn("_size", F.coalesce(F.length("question"), F.lit(-1)))
    alike = asked.groupBy("database", "_size").agg(F.min("run_id").alias("run_id"), F.first("question").alias("question"))
    packed = pack_context(alike, docs, max_tokens).join(alike.select("run_id", "database", "_size"), "run_id").join(
        docs.select(F.col("table_catalog").alias("database"), "table_schema", "table_name", "doc"), ["database", "table_schema", "table_name"])
    cuts = packed.groupBy("database", "_size").agg(F.sum(F.length("doc") + 2).alias("_cut"))
    texts = packed.select("database", "rank", "doc").distinct().groupBy("database").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc"))).alias("_d"))
    texts = texts.select("database", F.array_join(F.transform("_d", lambda x: x["doc"]), "\n\n").alias("_all"))
    ex = examples.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("rank", "example_question", "example_sql"))).alias("_e"))
    def of_kind(kind):
        ranked = F.array_sort(F.collect_list(F.when(F.col("training_data_type") == kind, F.struct("rank", "content"))))
        return F.array_join(F.transform(ranked, lambda x: x["content"]), "\n\n").alias(f"_{kind}")

    def section(title, text):
        return F.when(F.length(text) > 0, F.concat(F.lit(f"\n==={title} \n"), F.col(text))).otherwise(F.lit(""))

    stored = related.groupBy("run_id").agg(of_kind("ddl"), of_kind("documentation"))
    r = (asked.select("run_id", "question", "database", "_size").join(ex, "run_id", "left").join(stored, "run_id", "left")
         .join(cuts, ["database", "_size"], "left").join(texts, "database", "left")
         .withColumn("_tables", F.substring("_all", F.lit(1), F.col("_cut").cast("int") - 2)))
    sys_text = F.concat(F.lit(system), F.lit("\n===Tables \n"), F.coalesce(F.col("_tables"), F.lit("")),
                        section("Table definitions", "_ddl"), section("Background", "_documentation"),
                        F.lit("\n===How to answer \n"), F.lit(guidelines))

    def msg(role, content):
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    pairs = F.flatten(F.transform(F.coalesce(F.col("_e"), F.array()),
                                  lambda e: F.array(msg("user", e["example_question"]), msg("assistant", e["example_sql"]))))
    messages = F.concat(F.array(msg("system", sys_text)), pairs, F.array(msg("user", F.col("question"))))
    out = r.select("run_id", messages.alias("messages"))
    return out.withColumn("approx_tokens", F.aggregate("messages", F.lit(0.0), lambda acc, m: acc + approx_tokens(m["content"])))


# Model runs ----------------------------------------------------------------

def apply_model(prompts: DataFrame, model: Callable[[str], str], key: str = "run_id", prompt: str = "prompt",
                cache: DataFrame | None = None) -> DataFrame:
    """Answer each prompt once per distinct prompt hash, reusing a cache of earlier answers.

    The model runs in Arrow batches on executors; an exception becomes the
    row's `error`.  Returns key, prompt_hash, answer, error, cached.
    """
    p = prompts.select(key, F.col(prompt).alias("prompt"), F.sha2(F.col(prompt), 256).alias("prompt_hash"))
    todo = p.select("prompt_hash", "prompt").dropDuplicates(["prompt_hash"])
    if cache is not None:
        todo = todo.join(cache.select("prompt_hash"), "prompt_hash", "left_anti")
    schema = T.StructType([T.StructField("prompt_hash", T.StringType()), T.StructField("answer", T.StringType()),
                           T.StructField("error", T.StringType())])

    def run(batches):
        for b in batches:
            answers, errors = [], []
            for text in b["prompt"]:
                try:
                    answers.append(model(text))
                    errors.append(None)
                except Exception as exc:  # the error is data: it is reported per prompt
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"prompt_hash": b["prompt_hash"], "answer": answers, "error": errors})

    fresh = todo.mapInPandas(run, schema).withColumn("cached", F.lit(False))
    answers = fresh if cache is None else fresh.unionByName(
        cache.select("prompt_hash", "answer", "error").withColumn("cached", F.lit(True)))
    return p.join(answers, "prompt_hash", "left").select(key, "prompt_hash", "answer", "error", "cached")


def success_rate(results: DataFrame) -> DataFrame:
    return results.agg(F.avg(F.when(F.col("error").isNull(), 1.0).otherwise(0.0)).alias("success_rate"),
                       F.count(F.lit(1)).alias("prompts"))


# External databases -----------------------------------------------------------

def read_sql(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
             lower: int | None = None, upper: int | None = None, num_partitions: int | None = None,
             **properties) -> DataFrame:
    """Read a query's result over JDBC, split into partitions on a numeric column.

    A trailing semicolon is removed, as several databases reject it inside a
    subquery.
    """
    q = query.strip().rstrip(";").strip()
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({q}) q")
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 8))
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


# Jobs over a table folder -------------------------------------------------

def embed(spark: SparkSession, base_dir: str) -> DataFrame:
    return embed_items(corpus_from_requests(read_table(spark, base_dir, "train_requests")))


def few_shot_select(spark: SparkSession, base_dir: str) -> DataFrame:
    return few_shot(read_table(spark, base_dir, "query_runs"),
                    corpus_from_requests(read_table(spark, base_dir, "train_requests")))


def prompt_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "query_runs")
    corpus = corpus_from_requests(read_table(spark, base_dir, "train_requests"))
    docs = schema_docs(read_table(spark, base_dir, "schema_columns"))
    return assemble_prompts(runs, docs, few_shot(runs, corpus), related_items(runs, corpus))
