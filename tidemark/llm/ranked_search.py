"""Ranked word search over all documents: Block-Max MaxScore on a sharded index.

The index has one row per shard of about `SHARD_BYTES` of text, with compressed
posting lists (`postings`).  A search reads every shard once for a block of
queries.  For each query the lists are taken by falling bound.  Once the lists
that are left could not lift an unseen document among the best k, they are no
longer essential: they are only asked about documents found so far, and their
block bounds reject most of those before a block is unpacked.  The best k so far
carry over to the task's next shards; then Spark merges the tasks' best.

Terms are runs of ASCII letters and digits and of all other characters above
ASCII; only A-Z are lower-cased.  With N documents that have terms, L terms in
all, n terms in the document, df documents that hold the term and tf uses of it
in the document, a use of a term in the query adds, in whole numbers,

    floor(1000 * ln((2N + 2) / (2df + 1))) * (10^9 * tf / (1000 * tf + 12 * m)),  m = 75 + 25 * n * N / L
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_runs import CHUNK_BYTES, LETTERS, LOWER, chunks, word_runs
from tidemark.llm.postings import Postings
from tidemark.operators.topk import top_k_per_group
from tidemark.session import staged
from tidemark.sources.tables import read_table

SHARD_BYTES = 16_000_000
QUERY_BLOCK = 1_000  # queries that a task holds at a time

INDEX = "keys binary, lengths binary, " + ", ".join(f"{part} binary" for part in Postings.TYPES)


def _shard(keys: list, lengths: list, entries: list) -> pa.RecordBatch:
    """One index row from the parts of a shard."""
    keys, lengths = np.concatenate(keys), np.concatenate(lengths)
    order = np.argsort(keys, kind="stable")  # documents of equal score are then found in the order of their keys
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    terms, docs, counts = (np.concatenate(x) for x in zip(*entries))
    docs = place[docs]
    by = np.lexsort((docs, terms))
    lists = Postings.build(terms[by], docs[by], counts[by], lengths[order])
    row = {"keys": keys[order].astype(np.int64), "lengths": lengths[order].astype(np.int64)} | {k: getattr(lists, k) for k in Postings.TYPES}
    return pa.RecordBatch.from_pydict({k: pa.array([v.tobytes()], pa.binary()) for k, v in row.items()})


def build_index(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The index of a table's whole texts, a row per shard; write it as Parquet to search it again.

    `key` is a whole number.  Rows without a key, or without a term, take no
    part; rows that repeat a key are documents of their own.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, entries, size, docs = [], [], [], 0, 0
        for table in chunks(batches, "text", min(CHUNK_BYTES, SHARD_BYTES)):
            texts = table["text"].combine_chunks()
            terms, _, per_doc = word_runs(texts, LETTERS, LOWER)
            doc = np.repeat(np.arange(len(per_doc)), per_doc)
            by = np.lexsort((doc, terms))
            terms, doc = terms[by], doc[by]
            new = np.flatnonzero((np.diff(terms, prepend=~terms[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
            entries.append((terms[new], doc[new] + docs, np.diff(np.append(new, len(terms)))))
            keys.append(table["key"].to_numpy())
            lengths.append(per_doc)
            docs += len(per_doc)
            size += texts.nbytes
            if size >= SHARD_BYTES:
                yield _shard(keys, lengths, entries)
                keys, lengths, entries, size, docs = [], [], [], 0, 0
        if keys:
            yield _shard(keys, lengths, entries)

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    return rows.mapInArrow(indexed, INDEX)


def query_terms(df: DataFrame, text: str, key: str) -> DataFrame:
    """(query, term, uses) of each query's text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text"):
            terms, _, per_doc = word_runs(table["text"].combine_chunks(), LETTERS, LOWER)
            of = table["query"].combine_chunks().take(pa.array(np.repeat(np.arange(len(per_doc)), per_doc)))
            yield pa.RecordBatch.from_arrays([of, pa.array(terms.view(np.int64))], ["query", "term"])

    rows = df.select(F.col(key).cast("long").alias("query"), F.col(text).alias("text")).where("query is not null and text is not null")
    return rows.distinct().mapInArrow(cut, "query long, term long").groupBy("query", "term").agg(F.count("*").alias("uses"))


def _numbers(batch: pa.RecordBatch, row: int, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(batch[column][row].as_py(), kind)


def document_counts(index: DataFrame, terms: DataFrame, blocks: int) -> DataFrame:
    """(term, df) for the given terms, from the shards' list sizes alone."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked = batch["asked"][row].values.to_numpy().view(np.uint64)
                known, sizes = _numbers(batch, row, "terms", np.uint64), _numbers(batch, row, "sizes", np.uint32)
                at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
                hit = known[at] == asked if len(known) else np.zeros(len(asked), bool)
                yield pa.RecordBatch.from_arrays([pa.array(asked[hit].view(np.int64)), pa.array(sizes[at[hit]].astype(np.int64))],
                                                 ["term", "df"])

    asked = (terms.groupBy(F.pmod("term", F.lit(blocks)).alias("block")).agg(F.collect_set("term").alias("asked"))
             .select("asked").repartition(blocks))
    found = index.select("terms", "sizes").crossJoin(asked).mapInArrow(counted, "term long, df long")
    return found.groupBy("term").agg(F.sum("df").alias("df"))


class Shard:
    """One shard of the index, ready to be searched."""

    def __init__(self, batch: pa.RecordBatch, row: int, docs: int, terms: int):
        self.keys = _numbers(batch, row, "keys", np.int64)
        self.lists = Postings(**{k: _numbers(batch, row, k, t) for k, t in Postings.TYPES.items()})
        self.docs, self.terms = docs, terms
        self.norms = 12 * self._m(_numbers(batch, row, "lengths", np.int64))

    def _m(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.docs // self.terms

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the shard's best k documents that score at least `floor`, best first."""
        lists = self.lists
        found = lists.find(terms)
        asked = []  # bound of the list, weight, its blocks, their bounds
        for at, weight in zip(found[found >= 0], weights[found >= 0]):
            blocks = lists.blocks(at)
            peaks = lists.peaks[blocks].astype(np.int64)
            bounds = weight * (10**9 * peaks // (1000 * peaks + 12 * self._m(lists.shortest[blocks].astype(np.int64))))
            asked.append((int(bounds.max()), int(weight), blocks, bounds))
        asked.sort(key=lambda x: -x[0])
        left = sum(x[0] for x in asked)
        scores = np.zeros(len(self.keys), np.int64)

        def add(block: int, weight: int) -> None:
            docs, counts = lists.unpack(block)
            scores[docs] += weight * (10**9 * counts // (1000 * counts + self.norms[docs]))

        def raised(values: np.ndarray) -> int:
            return max(floor, int(np.partition(values, -k)[-k])) if len(values) >= k else floor

        for used, (bound, weight, blocks, _) in enumerate(asked):
            if left < floor:
                break
            for block in range(blocks.start, blocks.stop):
                add(block, weight)
            left -= bound
            floor = raised(scores)
        else:
            used = len(asked)
        live = np.flatnonzero(scores)
        for bound, weight, blocks, bounds in asked[used:]:
            live = live[scores[live] + left >= floor]
            left -= bound
            block = np.searchsorted(lists.firsts[blocks], live, side="right") - 1
            hopeful = scores[live] + np.where(block >= 0, bounds[block], 0) + left >= floor
            live, block = live[hopeful], block[hopeful]
            for at in np.unique(block[block >= 0]):
                add(blocks.start + int(at), weight)
            floor = raised(scores[live])
        live = live[scores[live] >= max(floor, 1)]
        live = live[np.lexsort((live, -scores[live]))][:k]
        return self.keys[live], scores[live]


def search(index: DataFrame, queries: DataFrame, text: str = "text", key: str = "item_id", k: int = 20) -> DataFrame:
    """Each query's k documents of the highest score above 0: query, rank, doc, score.

    Equal scores are ranked by the smaller document key.  Queries are a table of
    their own: blocks of about `QUERY_BLOCK` queries meet every shard.  Queries
    without a key or a known term have no rows.  Equal rows are one query; rows
    that share a key but not the text are searched as one text.
    """
    lengths = lambda batches: (pa.RecordBatch.from_pydict({"docs": [int((n > 0).sum())], "terms": [int(n.sum())]})
                               for b in batches for n in (_numbers(b, row, "lengths", np.int64) for row in range(b.num_rows)))
    docs, terms = index.select("lengths").mapInArrow(lengths, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    docs, terms = docs or 0, max(terms or 0, 1)
    asked = staged(query_terms(queries, text, key), "search-terms")
    weight = F.floor(1000 * F.log(F.lit(2.0 * docs + 2) / (2 * F.col("df") + 1)))
    blocks = max(1, -(-asked.select("query").distinct().count() // QUERY_BLOCK))
    weighed = asked.join(document_counts(index, asked, blocks), "term").withColumn("weight", weight * F.col("uses")).where("weight > 0")
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    packed = (weighed.groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
              .groupBy(block).agg(F.collect_list(F.struct("query", "terms")).alias("queries"))
              .select("queries").repartition(blocks))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch, row, docs, terms)
                for query in batch["queries"][row]:
                    uses, name = query["terms"].values, query["query"].as_py()
                    keys, scores = best.get(name, (np.zeros(0, np.int64),) * 2)
                    floor = int(scores[-1]) if len(scores) == k else 1
                    more = shard.best(uses.field("term").to_numpy().view(np.uint64), uses.field("weight").to_numpy(), k, floor)
                    keys, scores = np.concatenate([keys, more[0]]), np.concatenate([scores, more[1]])
                    order = np.lexsort((keys, -scores))[:k]
                    best[name] = keys[order], scores[order]
        for name, (keys, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), name)), pa.array(keys), pa.array(scores)], ["query", "doc", "score"])

    hits = index.crossJoin(packed).mapInArrow(ranked, "query long, doc long, score long")
    return top_k_per_group(hits, ["query"], [F.desc("score"), F.asc("doc")], k, salt_of=F.pmod(F.xxhash64("doc"), F.lit(32)))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    index = staged(build_index(read_table(spark, base_dir, "documents")), "word-index")
    hits = search(index, read_table(spark, base_dir, "benchmark"))
    return hits.select(F.col("query").alias("item_id"), F.col("rank").cast("int").alias("rank"), F.col("doc").alias("doc_id"), "score")
