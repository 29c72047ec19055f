"""Top k rows per group without sorting a hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, salts: int = 32,
                    salt_of: Column | None = None, rank_col: str = "rank") -> DataFrame:
    """Keep the first `k` rows of each group by `order`, adding a 1-based rank.

    Each group is first cut into `salts` sub-groups by a hash; every sub-group
    keeps its own first `k`, so the final ranking sees at most `k * salts`
    rows per group.  `order` must be a total order (end with a unique column).
    """
    salt = salt_of if salt_of is not None else F.pmod(F.xxhash64(*[c for c in order]), F.lit(salts))
    s = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    pre = s.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    out = pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return out.drop("_salt", "_r1")
