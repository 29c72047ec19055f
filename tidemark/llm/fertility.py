"""Quality rules from a public tokenizer's view of each text.

A vocabulary made for natural language cuts it into long pieces.  Junk shows:
shouting and symbol noise fall into short pieces (few characters per token),
foreign bytes into byte tokens, and endless repetition has little entropy.
What good text measures depends on its language: the vocabulary knows some
languages well and spells others in bytes.  So the bands lie around the medians
of the language, taken over all documents.  A document without a language gets
the one that its subwords tell, as learned from the others; if they tell none,
it is compared with the documents in its script.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_id import LanguageModel, fit, sample
from tidemark.session import staged
from tidemark.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
CHUNK_CHARS = 4_000_000
MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
            "chars_per_token": "double", "byte_share": "double", "token_entropy": "double"}


@dataclass(frozen=True)
class Bands:
    """What a text may measure, relative to the medians of its language."""

    least_chars: float = 0.88
    least_chars_in_script: float = 0.45  # languages of one script differ by a factor of two
    most_chars: float = 3.0
    most_bytes: float = 0.2  # above the median
    least_entropy: float = 4.5  # bits; ordinary text of 50 words has over 5
    least_entropy_share: float = 0.6  # of the median, where that is less: bytes repeat more than words


def script(text: str) -> str | None:
    """The script of most letters, by their Unicode names; None without letters."""
    found: Counter[str] = Counter()
    for c, n in Counter(text).items():
        if c.isalpha():
            found[unicodedata.name(c, "UNNAMED").split()[0]] += n
    return min(found, key=lambda x: (-found[x], x)) if found else None


def guessed_language(text: str, model: LanguageModel) -> tuple[str | None, str | None]:
    """(language, None) if the model tells it, else (None, script)."""
    own = script(text)
    if own and model.langs:
        best, _, support = model.judge(text)
        if support >= model.limit:
            return model.langs[best], None
    return None, own


def chunks(texts: list[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about `chars` characters together; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _repeated_words(ids: np.ndarray, vocabulary: int) -> int:
    """Words that lie in a 3-word window found twice or more."""
    if len(ids) < 4:
        return 0
    windows = (ids[:-2] * vocabulary + ids[1:-1]) * vocabulary + ids[2:]
    _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = np.concatenate([[False, False], counts[at] > 1, [False, False]])
    return int((twice[2:] | twice[1:-1] | twice[:-2]).sum())


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return len(lines) - len(set(lines))


def measure(texts: list[str], model) -> list[tuple]:
    """`MEASURES` of each text; `model` is a SentencePieceProcessor."""
    words = [text.encode().split() for text in texts]  # bytes.split() knows ASCII white space only
    ids = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
    pieces = model.encode([w.decode() for w in ids], num_threads=1)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    tokens = np.fromiter((t for p in pieces for t in p), np.int64, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    is_byte = np.fromiter((model.is_byte(i) for i in range(model.get_piece_size())), bool)
    rows = []
    for text, ws in zip(texts, words):
        own = np.fromiter(map(ids.__getitem__, ws), np.int64, len(ws))
        chars = len(text) - sum(map(text.count, SPACE))
        used, counts = np.unique(own, return_counts=True)
        n = lengths[used]
        at = np.repeat(starts[used] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        kinds, inverse = np.unique(tokens[at], return_inverse=True)
        weight = np.bincount(inverse, np.repeat(counts, n), len(kinds))
        total = max(weight.sum(), 1.0)
        share = weight / total
        rows.append((len(ws), chars, sum(map(text.count, SYMBOLS)), _repeated_lines(text), _repeated_words(own, len(ids)),
                     chars / total, float(share[is_byte[kinds]].sum()), float(-(share * np.log2(share)).sum())))
    return rows


def measured(df: DataFrame, text: str, lang: str, model_file: str, languages: LanguageModel) -> DataFrame:
    """Replace `text` by its `MEASURES`, `__lang` and, without a language, `__script`; null counts as empty."""
    with open(model_file, "rb") as f:
        proto = f.read()  # half a megabyte, sent along with the tasks
    df = df.drop(*MEASURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            texts = [x or "" for x in batch.column(text).to_pylist()]
            rows = [row for part in chunks(texts) for row in measure(part, model)]
            labels = batch.column(lang).to_pylist()
            groups = [guessed_language(t, languages) if x is None else (x, None) for t, x in zip(texts, labels)]
            kept = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array([g[i] for g in groups], pa.string()) for i in (0, 1)), *(pa.array(c, pa.int64() if MEASURES[n] == "long" else pa.float64())
                                  for n, c in zip(MEASURES, zip(*rows) if rows else [()] * len(MEASURES)))],
                names=[*kept.schema.names, "__lang", "__script", *MEASURES])

    schema = df.drop(text).schema.add("__lang", "string").add("__script", "string")
    for name, kind in MEASURES.items():
        schema = schema.add(name, kind)
    return df.mapInArrow(run, schema)


def judge(df: DataFrame, text: str = "text", lang: str = "lang", model_file: str | None = None,
          bands: Bands = Bands()) -> DataFrame:
    """Replace `text` by its `MEASURES`, `base_failed` and `kept` (never null).

    base_failed: under 50 words, or over half of them in repeated 3-word
    windows.  kept: the rest that lies within `bands`.  A text without a
    language and without letters is not kept.  A null text counts as empty and fails.
    An empty table gives an empty result.  Clashing columns are replaced.

    model_file: a SentencePiece model with byte fallback; by default
    `piece_bpe_32k.model` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    df = df.drop("base_failed", "kept")
    unlabelled = not df.where(F.col(lang).isNull()).isEmpty()
    languages = fit(sample(df, text, lang, text) if unlabelled else [])
    rows = staged(measured(df, text, lang, model_file, languages).withColumn("base_failed", failed), "fertility")
    measures = ("chars_per_token", "byte_share", "token_entropy")
    usual = (rows.where(~F.col("base_failed")).groupBy(F.col("__lang").alias("__l"), F.col("__script").alias("__s"))
             .agg(*(F.percentile_approx(m, 0.5, 1_000).alias(f"__{m}") for m in measures))
             .where(F.coalesce("__l", "__s").isNotNull()))
    ratio = F.col("chars_per_token") / F.col("__chars_per_token")
    least = F.when(F.col("__script").isNull(), bands.least_chars).otherwise(bands.least_chars_in_script)
    least_entropy = F.least(F.lit(bands.least_entropy), bands.least_entropy_share * F.col("__token_entropy"))
    good = (ratio.between(least, bands.most_chars) & (F.col("byte_share") <= F.col("__byte_share") + bands.most_bytes)
            & (F.col("token_entropy") >= least_entropy))
    return (rows.join(usual, F.col("__lang").eqNullSafe(F.col("__l")) & F.col("__script").eqNullSafe(F.col("__s")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(good, F.lit(False)))
            .drop("__lang", "__script", "__l", "__s", *(f"__{m}" for m in measures)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts, tokenizer measures and a verdict for every document."""
    return judge(read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")).drop("lang")
