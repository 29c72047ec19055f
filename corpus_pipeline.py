"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents it keeps, in the columns of `documents` (further columns are carried
along); the last returns each piece of text with its place in the packed sequences.
Nulls, empty texts, repeated rows and empty tables are treated as the operators
define.  Between stages the result is
written as Parquet, so a stage can be looked into, and a failed run costs one
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_id import fit, identify, sample
from tidemark.llm.line_dedup import drop_common_lines
from tidemark.llm.mixing import mix
from tidemark.llm.near_duplicates import without_near_duplicates
from tidemark.llm.packing import LENGTHS, pack
from tidemark.llm.words import word_count, word_pieces
from tidemark.session import staged
from tidemark.sources.tables import read_table


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def boxed(docs: DataFrame) -> DataFrame:
    """Put further columns into one, so that no column a step adds can clash with them."""
    further = [c for c in docs.columns if c not in COLUMNS]
    return docs.select(*COLUMNS, F.struct(*further).alias("__further")) if further else docs


def unboxed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*(c if c in COLUMNS else F.col("__further").getField(c).alias(c) for c in columns))


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    model = fit(sample(docs, "text", "lang", "doc_id"))
    return unboxed(identify(boxed(docs), model).where("accepted"), docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share."""
    cleaned = drop_common_lines(boxed(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return unboxed(cleaned, docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document taken twice is there twice."""
    mixed = mix(boxed(docs), "doc_id", "source", word_count(F.col("text")))
    return unboxed(mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of several permitted lengths.

    `text` holds the words of each piece and the white space after them, so the
    pieces of a sequence, in the order of `bin_offset`, are its whole text.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("__hash"))
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("__hash"), word_count(F.col("text")).alias("words"))
    packed = pack(sizes, F.col("words"), "doc_id")
    pieces = (word_pieces(texts, "text", max(LENGTHS)).dropDuplicates(["doc_id", "__hash", "start"])
              .select(F.col("doc_id").alias("__id"), F.col("__hash").alias("__of"), F.col("start").alias("__start"), "text"))
    same = (F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__of")) & (F.col("start") == F.col("__start")))
    return (packed.join(pieces, same, "left").withColumn("text", F.coalesce("text", F.lit("")))
            .drop("__id", "__of", "__start", "__hash"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unshared_lines),
    ("near duplicates", distinct_texts),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
