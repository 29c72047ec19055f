"""The stored vector index against exact search."""

import numpy as np
import pytest
from tidemark.plans import vector_index


def test_lists_cut_into_blocks_lose_nothing(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    made = [(i, rng.normal(size=8 if i % 9 else 5).tolist()) for i in range(400)]  # two lengths; each searches its own
    df = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    vector_index.build_index(df, str(tmp_path / "i"))
    rows = lambda: {(r.vec_id, r.neighbor_id) for r in vector_index.search_index(df, str(tmp_path / "i")).collect()}
    whole = rows()
    monkeypatch.setattr(vector_index, "BLOCK", 7)
    assert rows() == whole and {len(made[a][1]) == len(made[b][1]) for a, b in whole} == {True}


def test_an_empty_table_gives_no_neighbours(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    vector_index.build_index(df, str(tmp_path / "i"))
    assert vector_index.search_index(df, str(tmp_path / "i")).count() == 0
