"""The corpus pipeline stage by stage on a small built table with odd rows.

All texts are made up for the tests.
"""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import language_id

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score string, copies string, n_lines string"
LETTERS = {"aa": "abcdefg", "bb": "tuvwxyz"}


def prose(seed: int, letters: str, words: int = 80) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(prose(i, LETTERS[lang]) + "\nShared footer", lang) for i in range(60) for lang in [sorted(LETTERS)[i % 2]]]
    texts += [texts[0], (texts[1][0].replace(" ", " x ", 1), "bb"), (None, "aa"), ("", None), ("12 !?", None),
              ("shared FOOTER", "aa"), (prose(99, "abcdefg", 9_000), None)]
    rows = [(i, t, lang, None if i % 9 == 0 else f"s{i % 3}", len(t or ""), f"score {i}", f"copies {i}", f"lines {i}")
            for i, (t, lang) in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], DOCS).repartition(4).cache()


def test_each_stage_takes_effect_and_keeps_the_columns(spark, docs):
    after, columns = docs, docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, after, "unused").cache()
        assert after.columns == columns and after.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        seen[name] = rows = after.collect()
        assert all((r.score, r.copies, r.n_lines) == (f"score {r.doc_id}", f"copies {r.doc_id}", f"lines {r.doc_id}") for r in rows)
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in seen.items()}
    assert not {62, 63, 64} & set(ids["language ID"]) and set(range(60)) <= set(ids["language ID"])
    assert all("ooter" not in r.text and r.n_chars == len(r.text) for r in seen["line dedup"])
    assert set(ids["line dedup"]) == set(ids["language ID"])
    assert not {60, 61} & set(ids["near duplicates"]) and set(range(60)) <= set(ids["near duplicates"])
    assert ids["near duplicates"][5] == 1
    assert set(ids["source mix"]) <= set(ids["near duplicates"]) and max(ids["source mix"].values()) == 2

    packed = corpus_pipeline.STAGES[-1][1](spark, after, "unused").collect()
    words = sum(len(r.text.split()) for r in seen["source mix"])
    assert sum(r.length for r in packed) == words
    assert all(len(r.text.split()) == r.length for r in packed)
    whole = {}
    for r in sorted(packed, key=lambda r: (r.start, r.bin_id or 0, r.bin_offset or 0)):
        whole.setdefault(r.doc_id, {})[r.start] = r.text
    texts = {r.doc_id: r.text or "" for r in seen["source mix"]}
    assert {i: "".join(parts.values()).strip() for i, parts in whole.items()} == {i: t.strip() for i, t in texts.items()}


def test_an_empty_table_passes_through_every_stage(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "unused").count() == 0


def test_without_labels_no_readable_text_is_rejected(spark, docs):
    unlabelled = docs.withColumn("lang", docs.lang.substr(9, 1).cast("string")).replace("", None, ["lang"])
    model = language_id.fit(language_id.sample(unlabelled, "text", "lang", "doc_id"))
    found = {r.doc_id: r for r in language_id.identify(unlabelled, model).collect()}
    assert model.langs == [] and {r.lang_pred for r in found.values()} == {"und"}
    assert found[0].accepted and not any(found[i].accepted for i in (62, 63, 64))
