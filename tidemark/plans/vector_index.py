"""A stored index for approximate nearest-neighbour search by cosine.

Vectors are dealt to lists by their nearest of several trained centroids, about the
square root of as many as there are vectors, so lists grow no faster than their
number.  A search scores exactly the lists whose centroids are nearest to each query.  How
many it takes to find nearly all neighbours depends on how clustered the vectors are, so
the index measures that on some queries when it is built, against all vectors.
Lists stand together on shelves, and a query is sent once to each shelf that holds one of
its lists, not once to each list.  A shelf with many members or queries is cut into blocks
of both, and each pair of blocks is one group: tasks stay bounded and no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.vectors import PAIR_SCHEMA, usable_vectors
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table

MOST_LISTS = 16_384  # per vector length: what training can hold in memory; beyond it lists grow instead
TRAIN_PER_LIST = 16  # vectors per centroid that training looks at
ROUNDS = 8
BLOCK = 16_384  # members of a shelf, and queries that meet them in one group
SCORES = 2**22  # that a task holds at once
PILOTS = 300  # queries, per vector length, that set how many lists a search reads
PILOT_SHARE = 0.97  # of their true neighbours must lie in those lists
LISTED = "vec_id long, dim int, embedding array<float>, list int"
SHELVED = "vec_id long, dim int, embedding array<float>, shelf int, lists array<int>"


def _matrix(vectors) -> np.ndarray:
    rows = np.vstack([np.asarray(v, dtype="float64") for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(asked: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's `k` best scores, a vector's own left out."""
    scores = np.where(asked[:, None] == ids[None, :], -np.inf, scores)
    columns = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(asked)), columns.shape[1])
    kept = scores[rows, columns.ravel()] > -np.inf
    return rows[kept], columns.ravel()[kept]


def train_centroids(sample: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Spherical k-means over unit vectors; a centroid that loses all of them keeps its place."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(sample, len(sample) * len(centroids) // SCORES + 1)])
        order = np.argsort(nearest, kind="stable")
        held, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids[held] = np.where(length > 0, sums / np.maximum(length, 1e-300), centroids[held])
    return centroids


def _nearest_lists(batches: Iterator[pd.DataFrame], centroids: dict[int, np.ndarray], counts: dict[int, int]) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    """Some vectors at a time with their length and, row by row, their `counts` nearest lists."""
    for batch in batches:
        for dim, rows in batch.groupby("dim"):
            known, count = centroids[int(dim)], counts[int(dim)]
            step = max(1, SCORES // len(known))
            for start in range(0, len(rows), step):
                some = rows.iloc[start:start + step]
                yield int(dim), some, np.argpartition(-(_matrix(some["embedding"]) @ known.T), count - 1, axis=1)[:, :count]


def _listed(vectors: DataFrame, centroids: dict[int, np.ndarray]) -> DataFrame:
    """Each vector with its nearest list."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, some, lists in _nearest_lists(batches, centroids, dict.fromkeys(centroids, 1)):
            yield some.assign(list=lists[:, 0])

    return vectors.select("vec_id", "dim", "embedding").mapInPandas(deal, LISTED)


def _shelved(queries: DataFrame, centroids: dict[int, np.ndarray], probes: dict[int, int], shelves: dict[int, int]) -> DataFrame:
    """Each query once for each shelf that holds some of its nearest lists, with those lists."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dim, some, lists in _nearest_lists(batches, centroids, probes):
            for shelf in range(shelves[dim]):
                here = lists % shelves[dim] == shelf
                sent = here.any(axis=1)
                if sent.any():
                    yield some[sent].assign(shelf=shelf, lists=[row[held] for row, held in zip(lists[sent], here[sent])])

    return queries.select("vec_id", "dim", "embedding").mapInPandas(deal, SHELVED)


def _drawn(vectors: DataFrame, counts: dict[int, int], wanted: dict[int, int], seed: int) -> dict[int, pd.DataFrame]:
    """About `wanted` vectors of each length, chosen by a hash of their ids."""
    chance = F.coalesce(*[F.when(F.col("dim") == dim, F.lit(wanted[dim] / n)) for dim, n in counts.items()], F.lit(0.0))
    hashed = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**40)) / 2**40
    rows = vectors.where(hashed < chance).select("vec_id", "dim", "embedding").toPandas()
    return {int(dim): part for dim, part in rows.groupby("dim")}


def _probes(listed: DataFrame, pilots: dict[int, pd.DataFrame], centroids: dict[int, np.ndarray], k: int) -> dict[int, int]:
    """Per length, how many of the nearest lists hold `PILOT_SHARE` of the pilots' true neighbours."""
    asked = {dim: (rows["vec_id"].to_numpy(), _matrix(rows["embedding"])) for dim, rows in pilots.items()}

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"dim": [], "pilot": [], "list": [], "score": []})
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                if dim in asked:
                    scores = asked[dim][1] @ _matrix(rows["embedding"]).T
                    pilot, column = _best(asked[dim][0], rows["vec_id"].to_numpy(), scores, k)
                    found = pd.DataFrame({"dim": dim, "pilot": pilot, "list": rows["list"].to_numpy()[column], "score": scores[pilot, column]})
                    best = pd.concat([best, found]).sort_values("score", ascending=False).groupby(["dim", "pilot"]).head(k)
        yield best

    found = listed.mapInPandas(nearest, "dim int, pilot int, list int, score double")
    rank = F.row_number().over(Window.partitionBy("dim", "pilot").orderBy(F.desc("score")))
    probes = {}
    for dim, rows in found.withColumn("rank", rank).where(F.col("rank") <= k).toPandas().groupby("dim"):
        order = np.argsort(-(asked[dim][1] @ centroids[dim].T), axis=1).argsort(axis=1)
        probes[dim] = 1 + int(np.quantile(order[rows["pilot"], rows["list"]], PILOT_SHARE, method="higher"))
    return probes


def build_index(emb: DataFrame, path: str, k: int = 10, seed: int = 5) -> None:
    """Train centroids on a sample, store every usable vector under its list, and measure how many lists to search.

    The sample holds about `TRAIN_PER_LIST` vectors a list; `k` is the number of neighbours that searches will ask for.
    """
    spark, vectors = emb.sparkSession, usable_vectors(emb)
    counts = {r["dim"]: r["count"] for r in vectors.groupBy("dim").count().collect()}
    lists = {dim: min(MOST_LISTS, int(np.ceil(np.sqrt(n)))) for dim, n in counts.items()}
    sample = _drawn(vectors, counts, {dim: n * TRAIN_PER_LIST for dim, n in lists.items()}, seed)
    centroids = {dim: train_centroids(_matrix(rows["embedding"]), lists[dim], seed) for dim, rows in sample.items()}
    for dim in counts.keys() - centroids.keys():  # too few vectors for the draw to hit one
        centroids[dim] = np.eye(1, dim)
    _listed(vectors, centroids).write.parquet(f"{path}/vectors")
    pilots = _drawn(vectors, counts, dict.fromkeys(counts, PILOTS), seed + 1)
    probes = _probes(spark.read.parquet(f"{path}/vectors"), pilots, centroids, k)
    spark.createDataFrame([(dim, i, c.tolist(), probes.get(dim, len(m))) for dim, m in centroids.items() for i, c in enumerate(m)],
                          "dim int, list int, centroid array<double>, probes int").write.parquet(f"{path}/centroids")


def _blocks(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a block number within their shelf, and the number of blocks of each shelf."""
    counts = rows.groupBy("dim", "shelf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(f"{name}s"))
    block = F.pmod(F.xxhash64("vec_id"), F.col(f"{name}s"))
    return rows.join(counts, ["dim", "shelf"]).withColumn(name, block).drop(f"{name}s"), counts


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _searched(lists: pd.Series, held: np.ndarray) -> np.ndarray:
    """For each row of `lists`, which of the lists `held` (in order) it names."""
    row, named = np.repeat(np.arange(len(lists)), lists.map(len)), np.concatenate(lists.to_list())
    at = np.minimum(np.searchsorted(held, named), len(held) - 1)
    found = np.zeros((len(lists), len(held)), dtype=bool)
    found[row[held[at] == named], at[held[at] == named]] = True
    return found


def search_index(queries: DataFrame, path: str, k: int = 10) -> DataFrame:
    """For every usable query vector, the `k` most similar others found in its nearest lists."""
    spark = queries.sparkSession
    stored = spark.read.parquet(f"{path}/centroids").orderBy("dim", "list").toPandas()
    centroids = {int(dim): np.vstack(rows["centroid"].to_list()) for dim, rows in stored.groupby("dim")}
    probes = {int(dim): int(count) for dim, count in stored.groupby("dim")["probes"].first().items()}
    members = spark.read.parquet(f"{path}/vectors")
    shelves = {r["dim"]: -(-r["count"] // BLOCK) for r in members.groupBy("dim").count().collect()}
    shelf = F.coalesce(*[F.when(F.col("dim") == dim, F.col("list") % n) for dim, n in shelves.items()], F.lit(0))
    known = usable_vectors(queries).where(F.col("dim").isin(*centroids))
    members, member_blocks = _blocks(members.withColumn("shelf", shelf), "member")
    asked, query_blocks = _blocks(_shelved(known, centroids, probes, shelves), "query")
    members = members.join(query_blocks, ["dim", "shelf"]).withColumn("query", _each("querys")).drop("querys")
    asked = asked.join(member_blocks, ["dim", "shelf"]).withColumn("member", _each("members")).drop("members")

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "neighbor_id": [], "score": []})]
        if len(left) and len(right):
            ids, vectors = right["vec_id"].to_numpy(), _matrix(right["embedding"])
            held, place = np.unique(right["list"], return_inverse=True)
            step, found = max(1, SCORES // len(right)), []
            for start in range(0, len(left), step):
                some = left.iloc[start:start + step]
                asked = some["vec_id"].to_numpy()
                scores = np.where(_searched(some["lists"], held)[:, place], _matrix(some["embedding"]) @ vectors.T, -np.inf)
                row, column = _best(asked, ids, scores, k)
                found.append(pd.DataFrame({"vec_id": asked[row], "neighbor_id": ids[column], "score": scores[row, column]}))
        return pd.concat(found)

    group = ["dim", "shelf", "member", "query"]
    found = asked.groupBy(*group).cogroup(members.groupBy(*group)).applyInPandas(score, PAIR_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score"), "neighbor_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("vec_id", "rank", "neighbor_id", "score")


def vector_top_k_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours of every stored vector, through an index built for the run."""
    emb, path = read_table(spark, base_dir, "embeddings"), scratch_dir(spark, "vector-index")
    build_index(emb, path)
    return search_index(emb, path)
