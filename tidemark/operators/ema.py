"""Exponential moving averages per key, split so no key is scanned in one task.

The recurrence is `e_0 = x_0`, `e_i = a * x_i + (1 - a) * e_(i-1)`.  Each key's
rows are cut into ordered buckets (`scan.add_buckets`).  Inside a bucket the
EMA is computed from the bucket's own first value (`l_i`, pandas `ewm` with
`adjust=False`).  Spark sorts the rows, and Python reads them one Arrow batch
at a time, so its memory does not depend on the size of a bucket.  The true
value differs from `l_i` by a term that decays geometrically:

    e_i = l_i + (1 - a) ** (i + 1) * (c - x_first)

where `c` is the EMA at the end of the previous bucket and `i` the row's index
in its bucket.  The carries come from one summary row per bucket, folded in
order per key; the powers only shrink, so nothing overflows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scan import BUCKET, HELD_BUCKET_ROWS, add_buckets
from tidemark.session import staged

IDX = "_i"
FIRST = "_first"


def _local_fn(keys: list[str], value: str, alphas: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, idx, first, ends = None, 0, np.nan, {}
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            group = [batch.column(k) for k in (*keys, BUCKET)]
            x = batch.column(value).cast("double").to_numpy(zero_copy_only=False)
            added = {name: np.empty(size) for name in alphas}
            i, firsts = np.empty(size, "int64"), np.empty(size)
            cuts = sorted({0}.union(*(pc.run_end_encode(c).run_ends.to_pylist() for c in group)))
            for start, end in zip(cuts, cuts[1:]):
                found = [c[start].as_py() for c in group]
                if found != bucket:  # else the last batch ended inside this bucket
                    bucket, idx, first, ends = found, 0, x[start], {}
                for name, a in alphas.items():
                    before = ends.get(name, [])
                    means = pd.Series(np.append(before, x[start:end])).ewm(alpha=a, adjust=False).mean().to_numpy()
                    added[name][start:end] = means[len(before):]
                    ends[name] = means[-1:]
                i[start:end] = np.arange(idx, idx + end - start)
                firsts[start:end] = first
                idx += end - start
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, added.values()), pa.array(i), pa.array(firsts)],
                [*batch.schema.names, *(f"_loc_{name}" for name in alphas), IDX, FIRST])

    return run


def _carry_fn(alphas: dict[str, float]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET).reset_index(drop=True)
        for name, a in alphas.items():
            carries = []
            end = None
            for n, last, first in zip(pdf["_n"], pdf[f"_last_{name}"], pdf[FIRST]):
                carries.append(end)
                end = last if end is None else last + (1.0 - a) ** int(n) * (end - first)
            pdf[f"_car_{name}"] = pd.array(carries, dtype="Float64").astype("float64")
        return pdf.drop(columns=["_n", FIRST] + [f"_last_{n}" for n in alphas])

    return run


def ema(df: DataFrame, keys: list[str], order: list[str], value: str, alphas: dict[str, float],
        bucket_rows: int = HELD_BUCKET_ROWS) -> DataFrame:
    """Add one EMA column per entry of `alphas` (name -> smoothing factor a).

    `order` must be a total order within a key and start with a timestamp
    column, which sets the buckets; `value` must not be null.  The averages
    within buckets are staged, as both the rows and the carries need them.
    """
    b = add_buckets(df, keys, order[0], bucket_rows)
    local_schema = T.StructType(
        list(b.schema.fields)
        + [T.StructField(f"_loc_{n}", T.DoubleType()) for n in alphas]
        + [T.StructField(IDX, T.LongType()), T.StructField(FIRST, T.DoubleType())]
    )
    ordered = b.repartition(*keys, BUCKET).sortWithinPartitions(*keys, BUCKET, *order)
    local = staged(ordered.mapInArrow(_local_fn(keys, value, alphas), local_schema), "ema")

    summary = local.groupBy(*keys, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(FIRST).alias(FIRST),
        *[F.max_by(f"_loc_{n}", IDX).alias(f"_last_{n}") for n in alphas],
    )
    key_fields = [f for f in summary.schema.fields if f.name in keys or f.name == BUCKET]
    carry_schema = T.StructType(key_fields + [T.StructField(f"_car_{n}", T.DoubleType()) for n in alphas])
    carry = summary.groupBy(*keys).applyInPandas(_carry_fn(alphas), carry_schema)

    cond = [local[k].eqNullSafe(carry[k]) for k in keys] + [local[BUCKET] == carry[BUCKET]]
    j = local.join(carry, cond, "left")
    out = [local[c] for c in df.columns]
    for n, a in alphas.items():
        car = carry[f"_car_{n}"]
        fix = F.pow(F.lit(1.0 - a), (local[IDX] + 1).cast("double")) * (car - local[FIRST])
        out.append(F.when(car.isNull(), local[f"_loc_{n}"]).otherwise(local[f"_loc_{n}"] + fix).alias(n))
    return j.select(*out)
