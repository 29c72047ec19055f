"""Approximate nearest neighbours with cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a Hadamard transform) turns
a unit vector; its bucket is the signed axis it then lies nearest to.  Several
rotations give several tables.  A query looks into the buckets of its nearest
axes in every table and is compared exactly with all vectors there.

How many buckets it must probe depends on the data, so a pilot measures it: a
few queries are answered exactly, and probes are added until their true
neighbours are found.  Two rotations a table, which make finer buckets, are
used when that leaves less to compare.  Queries far from all others may still
find too few vectors; they search again with more probes, and at last
everywhere.  Buckets of any size are cut into blocks
that hold all their vectors, so a very common vector needs no large task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import staged
from tidemark.sources.tables import read_table

TABLES = 4
PILOT = 64
PILOT_RECALL = 0.97
BLOCK = 4096
AXES = 24  # nearest axes of a rotation that probes of two rotations combine
MORE_PROBES = 4  # times the probes, for queries that found fewer than k
PROBE_COST = 64  # what one more probe costs, in compared vectors


@dataclass
class Polytopes:
    """The rotations of all tables; `depth` rotations make one bucket number."""

    dims: int
    depth: int = 1
    tables: int = TABLES
    seed: int = 11

    def __post_init__(self):
        self.width = 1 << max(1, (self.dims - 1).bit_length())
        self.signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], (self.tables, self.depth, 3, self.width))

    def _turned(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        x = np.zeros((len(vectors), self.width))
        x[:, :self.dims] = vectors
        for s in signs:
            x = x * s
            half = 1
            while half < self.width:
                pairs = x.reshape(len(x), -1, 2, half)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
                half *= 2
            x /= np.sqrt(self.width)
        return np.concatenate([x, -x], axis=1)  # nearness to every signed axis

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """(rows, tables): the bucket of each vector."""
        out = np.zeros((len(vectors), self.tables), np.int64)
        for t, d in itertools.product(range(self.tables), range(self.depth)):
            out[:, t] = out[:, t] * 2 * self.width + self._turned(vectors, self.signs[t, d]).argmax(axis=1)
        return out

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """(rows, tables, count): the buckets to look into, nearest first."""
        out = np.zeros((len(vectors), self.tables, count), np.int64)
        for t in range(self.tables):
            near = self._turned(vectors, self.signs[t, 0])
            codes = np.argsort(-near, axis=1)
            if self.depth == 1:
                out[:, t] = codes[:, :count]
                continue
            second = self._turned(vectors, self.signs[t, 1])
            codes, others = codes[:, :AXES], np.argsort(-second, axis=1)[:, :AXES]
            both = np.take_along_axis(near, codes, 1)[:, :, None] + np.take_along_axis(second, others, 1)[:, None, :]
            best = np.argsort(-both.reshape(len(vectors), -1), axis=1)[:, :count]
            out[:, t] = np.take_along_axis(codes, best // AXES, 1) * 2 * self.width + np.take_along_axis(others, best % AXES, 1)
        return out


def matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.float64)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """(query id, row id, score) of the k rows with the largest inner products; ties to the smaller id."""
    found = []
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    for i, scores in enumerate(rough):
        near = np.flatnonzero(np.isfinite(scores))
        if len(near) > k:  # keep what rounding could still bring among the first k
            near = near[scores[near] >= np.partition(scores[near], -k)[-k] - 1e-9 * (1 + np.abs(scores[near]).max())]
        exact = (rows[near] * queries[i]).sum(axis=1)  # the same sum for equal vectors, whatever their place
        first = np.lexsort((ids[near], -exact))[:k]
        found.append((np.full(len(first), query_ids[i]), ids[near][first], exact[first]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


PAIRS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def first_k(pairs: DataFrame, k: int) -> DataFrame:
    """Rank the distinct pairs of each query and keep k."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def exact_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a few given queries among all rows (vec_id, v)."""
    dims = queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest(queries, ids, matrix(batch.column("v"), dims), batch.column("vec_id").to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], schema=PAIRS)

    return first_k(vectors.select("vec_id", "v").mapInArrow(run, "query_id long, vec_id long, score double"), k)


def plan_probes(vectors: DataFrame, queries: DataFrame, dims: int, k: int) -> tuple[Polytopes, int]:
    """The rotations and the number of probes a table that find `PILOT_RECALL` of a pilot's neighbours."""
    pilot = queries.orderBy(F.xxhash64("vec_id")).limit(PILOT).collect()
    ids, wanted = np.array([r.vec_id for r in pilot]), np.array([r.v for r in pilot], np.float64)
    near = (exact_neighbours(vectors, ids, wanted, k).join(vectors, "vec_id").select("query_id", "v")).collect()
    total = vectors.count()
    at = np.array([{q: i for i, q in enumerate(ids.tolist())}[r.query_id] for r in near], np.int64)
    best = None
    for depth in (1, 2):
        tables = Polytopes(dims, depth)
        most = 2 * tables.width if depth == 1 else AXES * AXES
        if not near:
            return tables, 1
        home = tables.buckets(np.array([r.v for r in near], np.float64))
        hit = (tables.probes(wanted, most)[at] == home[:, :, None])
        ranks = np.where(hit.any(axis=2), hit.argmax(axis=2), most).min(axis=1)  # of the first probe that finds it
        count = int(np.quantile(ranks, PILOT_RECALL, method="higher")) + 1
        cost = count * (total / (2 * tables.width) ** depth + PROBE_COST)
        if count <= most and (best is None or cost < best[0]):
            best = cost, tables, count
    return best[1], best[2]


def search(df: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its k nearest other rows found.

    Nearest is the largest inner product, in double precision; ties go to the
    smaller id.  Rows whose vector is null, zero, or has a null, NaN or
    infinite component take no part, nor do those of another length than most.
    Rows with the same id as the query are the query's own.  Every query gets k
    rows, or all others if there are fewer.  An empty table gives an empty result.
    """
    v = F.col(vector)
    usable = (~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))) & F.exists(v, lambda x: x != 0)
    rows = df.where(v.isNotNull() & F.col(key).isNotNull()).where(usable).select(
        F.col(key).cast("long").alias("vec_id"), v.alias("v"), is_query.alias("query"))
    common = rows.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = common.dims
    rows = rows.where(F.size("v") == dims)
    queries = rows.where("query")
    tables, probes = plan_probes(rows, queries, dims, k)

    def hashed(find):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch.column("v"), dims)
                    found = find(x / np.linalg.norm(x, axis=1, keepdims=True)).reshape(len(x), tables.tables, -1)
                    at = found + (np.arange(tables.tables) << 40)[None, :, None]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id"), batch.column("v"), pa.array(list(at.reshape(len(x), -1)), pa.list_(pa.int64()))],
                        names=["vec_id", "v", "buckets"])
        return run

    out = f"vec_id long, v {dict(df.dtypes)[vector]}, buckets array<long>"
    rows, queries = rows.select("vec_id", "v"), queries.select("vec_id", "v")
    explode = lambda x: x.select("vec_id", "v", F.explode("buckets").alias("bucket"))
    members = staged(rows.mapInArrow(hashed(tables.buckets), out), "vector-buckets")
    sizes = (members.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
             .select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    members = (explode(members).join(sizes, "bucket")
               .select("bucket", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "v"))
    parts = sizes.select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def asked(queries: DataFrame, count: int) -> DataFrame:
        return explode(queries.mapInArrow(hashed(lambda x: tables.probes(x, count)), out)).join(parts, "bucket")

    def compared(members: pa.Table, asked: pa.Table) -> pa.Table:
        if not members.num_rows or not asked.num_rows:
            return PAIRS.empty_table()
        x, ids = matrix(members["v"], dims), members["vec_id"].to_numpy()
        parts = []
        for at in range(0, asked.num_rows, 1024):
            part = asked.slice(at, 1024)
            parts.append(nearest(matrix(part["v"], dims), part["vec_id"].to_numpy(), x, ids, k))
        return pa.table([np.concatenate(c) for c in zip(*parts)], schema=PAIRS)

    def answers(members: DataFrame, asked: DataFrame) -> DataFrame:
        pairs = members.groupBy("bucket", "block").cogroup(asked.groupBy("bucket", "block")).applyInArrow(
            compared, "query_id long, vec_id long, score double")
        return staged(first_k(pairs, k), "neighbours")

    wanted = rows.select("vec_id").distinct().limit(k + 1).count() - 1

    def lacking(found: DataFrame) -> DataFrame:
        full = found.groupBy("query_id").count().where(F.col("count") >= wanted).select(F.col("query_id").alias("vec_id"))
        return staged(queries.join(full, "vec_id", "left_anti"), "lacking-queries")

    found = answers(members, asked(queries, probes))
    if wanted < 1:
        return found
    most = 2 * tables.width if tables.depth == 1 else AXES * AXES
    first_table = F.col("bucket") < 1 << 40  # each table holds every vector once
    for everywhere in (False, True):
        short = lacking(found)
        if short.isEmpty():
            break
        again = (answers(members.where(first_table), short.crossJoin(parts.where(first_table))) if everywhere
                 else answers(members, asked(short, min(most, MORE_PROBES * probes))))
        done = found.join(short.select(F.col("vec_id").alias("query_id")).distinct(), "query_id", "left_anti")
        found = done.select(again.columns).union(again)
    return found


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth stored vector, its twenty nearest among all others."""
    return search(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
