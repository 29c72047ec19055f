"""Example selection, embeddings and model runs on small built tables."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.operators import word_cosine
from tidemark.plans.retrieval import (
    apply_model,
    assemble_prompts,
    embed_items,
    few_shot,
    related_items,
    similar_pairs,
    success_rate,
)


def cosine(a, b):
    ta, tb = Counter(re.findall(r"\w+", a.lower())), Counter(re.findall(r"\w+", b.lower()))
    dot = sum(ta[t] * tb[t] for t in ta)
    return dot / math.sqrt(sum(v * v for v in ta.values()) * sum(v * v for v in tb.values()))


QUESTIONS = ["total sales by region", "sales by region total please", "count users", "count active users today",
             "region sales", "weather", "users users users count"]
DOCS = ["total sales by region", "count users", "active users today count", "sales region", "nothing alike here"]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.9])
def test_similar_pairs_equal_brute_force(spark, threshold):
    q = spark.createDataFrame(list(enumerate(QUESTIONS)), "qid long, qtext string")
    d = spark.createDataFrame(list(enumerate(DOCS)), "did long, dtext string")
    got = {(r.qid, r.did): r.similarity for r in similar_pairs(q, "qid", "qtext", d, "did", "dtext", threshold).collect()}
    want = {(i, j): cosine(a, b) for i, a in enumerate(QUESTIONS) for j, b in enumerate(DOCS) if cosine(a, b) > threshold}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k])


def test_embeddings_reuse_and_refresh(spark):
    items = spark.createDataFrame([("a", "sql", "x y"), ("b", "ddl", "x y"), ("c", "ddl", "z")],
                                  "id string, training_data_type string, content string")
    first = embed_items(items).cache()
    rows = {r.id: r.embedding for r in first.collect()}
    assert rows["a"] == rows["b"]
    assert math.isclose(sum(v * v for v in rows["c"]), 1.0, rel_tol=1e-6)
    again = embed_items(items, existing=first)
    assert {r.id: r.embedding for r in again.collect()} == rows
    other = embed_items(items, model_name="other", existing=first)
    assert {r.model for r in other.collect()} == {"other"}


def test_model_runs_once_per_prompt_and_uses_cache(spark):
    prompts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "bad"), (4, "c")], "run_id long, prompt string")

    def model(text):
        if text == "bad":
            raise ValueError("refused")
        return text.upper()

    out = apply_model(prompts, model).cache()
    got = {r.run_id: (r.answer, r.error is not None, r.cached) for r in out.collect()}
    assert got == {1: ("A", False, False), 2: ("A", False, False), 3: (None, True, False), 4: ("C", False, False)}
    assert success_rate(out).first().success_rate == pytest.approx(0.75)
    cache = out.where("error is null").select("prompt_hash", "answer", "error").distinct()
    again = {r.run_id: r.cached for r in apply_model(prompts, model, cache=cache).collect()}
    assert again == {1: True, 2: True, 3: False, 4: True}


def test_prompts_hold_tables_definitions_background_and_examples(spark):
    """Questions, corpus and catalog are made up for the test."""
    runs = spark.createDataFrame([(1, "monthly sales by shop", "db"), (2, "zebra", "db")], "run_id long, question string, database string")
    docs = spark.createDataFrame([("db", "s", "sales", "columns of sales")],
                                 "table_catalog string, table_schema string, table_name string, doc string")
    corpus = spark.createDataFrame(
        [("a-ddl", "ddl", "create table sales (shop int)"), ("b-ddl", "ddl", "create table staff (id int)"),
         ("c-doc", "documentation", "A shop is closed on Sundays"),
         ("d-sql", "sql", '{"question": "monthly sales by each shop", "sql": "select 1"}')],
        "id string, training_data_type string, content string")
    out = assemble_prompts(runs, docs, few_shot(runs, corpus), related_items(runs, corpus))
    first, second = (r.messages for r in out.orderBy("run_id").collect())
    assert [(m.role, m.content) for m in first[1:]] == [
        ("user", "monthly sales by each shop"), ("assistant", "select 1"), ("user", "monthly sales by shop")]
    system = first[0].content
    places = [system.index(x) for x in ("columns of sales", "create table sales", "closed on Sundays", "Answer with one")]
    assert places == sorted(places) and "staff" not in system
    assert len(second) == 2 and "create table" not in second[0].content and "columns of sales" in second[0].content


def test_best_pairs_across_blocks_equal_brute_force(spark, monkeypatch):
    """Many texts share common words; whatever block they lie in, each query's best are found."""
    monkeypatch.setattr(word_cosine, "QUERY_BLOCK", 30)
    monkeypatch.setattr(word_cosine, "TEXT_BLOCK", 90)
    rng = random.Random(4)
    made = lambda n, longest: [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, longest))) for _ in range(n)]
    asked, texts = made(70, 6), made(400, 12)
    q = spark.createDataFrame(list(enumerate(asked)), "qid long, qtext string")
    d = spark.createDataFrame(list(enumerate(texts)), "did long, dtext string")
    pairs = similar_pairs(q, "qid", "qtext", d, "did", "dtext", 0.1, 3).collect()
    assert len(pairs) < 70 * 3 * 10  # a few for each block, not all that share a word
    for i, a in enumerate(asked):
        found = sorted((r.similarity for r in pairs if r.qid == i), reverse=True)[:3]
        assert found == pytest.approx(sorted((c for b in texts if (c := cosine(a, b)) > 0.1), reverse=True)[:3])


def test_prompts_hold_the_tables_that_fit_their_question(spark):
    runs = spark.createDataFrame([(1, "a" * 8, "db"), (2, "b" * 30, "db"), (3, "c" * 8, "db"), (4, "d", "none")],
                                 "run_id long, question string, database string")
    docs = spark.createDataFrame([("db", "s", f"t{i}", f"doc {i} " + "x" * 20) for i in range(4)],
                                 "table_catalog string, table_schema string, table_name string, doc string")
    corpus = spark.createDataFrame([], "id string, training_data_type string, content string")
    out = assemble_prompts(runs, docs, few_shot(runs, corpus), related_items(runs, corpus), max_tokens=26)
    held = {r.run_id: re.findall(r"doc (\d) x{20}(?!x)", r.messages[0].content) for r in out.collect()}
    assert held == {1: ["0", "1", "2"], 2: ["0", "1"], 3: ["0", "1", "2"], 4: []}
