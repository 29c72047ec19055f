"""Words as the corpus jobs count them: runs without ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_pieces(df: DataFrame, text: str, size: int) -> DataFrame:
    """Cut each text into pieces of `size` words, a row per piece; `start` is the number of its first word.

    Words keep the white space after them.  A text without words has no piece.
    """
    words = F.regexp_extract_all(F.col(text), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    # explode() has the words found once, not once per piece
    cut = df.drop(text).columns
    df = df.select(*cut, F.explode(F.array(words)).alias("__words")).where(F.size("__words") > 0)
    starts = F.sequence(F.lit(0), F.size("__words") - 1, F.lit(size))
    pieces = F.transform(starts, lambda at: F.struct(
        at.cast("long").alias("start"), F.array_join(F.slice("__words", at + 1, F.lit(size)), "").alias(text)))
    return df.select(*cut, F.inline(pieces))
