"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed subwords (3 and 4 bytes, with
the space before or after a word as its mark).  Embeddings and softmax are
fitted by stochastic gradient descent on a bounded sample of labelled rows.
Part of the sample is held back to calibrate the score: a temperature makes it
an honest probability.  That probability only weighs the learned languages
against each other and is near 1 for any text close to one of them.  What tells
a text in none of them is how few of its subwords speak for the predicted one.
The limit for that share lies between known texts and those of languages that
were left out of training, each in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_table

BUCKETS = 1 << 15
DIM = 16
EPOCHS = 4
SAMPLE = 2_000  # labelled rows to fit on, in expectation; languages share them evenly
LEAST_SAMPLE = 50  # of each language, however many there are
LANGUAGES = 1_000  # the most frequent labels that can be learned
PIECE = 10_000  # characters of a longer text that are fitted on, from a place set by its key; predictions read whole texts
CALIBRATION = 5  # every fifth sampled row calibrates
FOLDS = 5  # models trained to calibrate rejection; each leaves out as many languages
FOLD_ROWS = 1_000  # they are fitted on
EVIDENCE = 0.5  # a subword speaks for a language whose logit it lifts by more

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: White space, digits and ASCII punctuation all separate words.
_PLAIN = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """Bucket of every subword of a text."""
    b = _PLAIN[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    if len(b) < 4:
        return np.zeros(0, np.int64)
    inner, after = b[1:-2] != 32, b[2:-1] != 32
    three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
    four = three | b[3:] << np.uint32(24)
    grams = np.concatenate([three[inner] ^ np.uint32(0x5BD1E995), four[inner & after]])
    return (grams * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageModel:
    langs: list[str]
    table: np.ndarray  # logits of each bucket: embeddings times softmax weights
    bias: np.ndarray
    sharpness: float = 1.0
    limit: float = 0.0  # least support of a text in a learned language

    def judge(self, text: str) -> tuple[int, float, float]:
        """Number of the likeliest language, its probability, and the share of subwords that speak for it."""
        return self.judge_subwords(*np.unique(subwords(text), return_counts=True))

    def judge_subwords(self, used: np.ndarray, counts: np.ndarray) -> tuple[int, float, float]:
        if not len(used):
            best = int(self.bias.argmax())
            return best, float(_softmax(self.sharpness * self.bias)[best]), 0.0
        share, rows = counts / counts.sum(), self.table[used]
        chances = _softmax(self.sharpness * (self.bias + share @ rows))
        best = int(chances.argmax())
        return best, float(chances[best]), float(share[rows[:, best] > EVIDENCE].sum())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def _train(bags: list[tuple[np.ndarray, np.ndarray, int]], langs: list[str]) -> LanguageModel:
    rng = np.random.default_rng(7)
    embed = rng.normal(0, 1 / DIM, (BUCKETS, DIM))
    weight, bias = rng.normal(0, 1 / DIM, (DIM, len(langs))), np.zeros(len(langs))
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(bags)):
            used, counts, y = bags[i]
            share = (counts / counts.sum())[:, None]
            mean = (share * embed[used]).sum(axis=0)
            error = _softmax(mean @ weight + bias)
            error[y] -= 1
            embed[used] -= rate * 20 * share * (weight @ error)
            weight -= rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
    return LanguageModel(langs, (embed @ weight).astype(np.float32), bias)


def rejection_limit(bags: list[tuple[np.ndarray, np.ndarray, int]], langs: list[str]) -> float:
    """The support between that of nearly all known texts and of nearly all in languages left out.

    It takes three languages to leave one out and still tell two apart; with fewer, nothing is rejected.
    """
    if len(langs) < 3:
        return 0.0
    known, unknown = [], []
    folds = min(FOLDS, len(langs))
    for fold in range(folds):
        kept = [b for b in bags if b[2] % folds != fold]
        train = kept[:-len(kept) // CALIBRATION or None][:FOLD_ROWS]
        model = _train(train, langs)
        known += [model.judge_subwords(used, n)[2] for used, n, _ in kept[-len(kept) // CALIBRATION:]]
        unknown += [model.judge_subwords(used, n)[2] for used, n, y in bags if y % folds == fold]
    low, high = np.quantile(known, 0.001), np.quantile(unknown, 0.99)
    return float(min(low, (low + high) / 2))


def fit(rows: list[tuple[str, str]]) -> LanguageModel:
    """rows: (text, language), in an order that does not follow the language.

    Without rows the model knows no language.
    """
    langs = sorted({lang for _, lang in rows})
    if not langs:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    bags = [(*np.unique(subwords(text), return_counts=True), langs.index(lang)) for text, lang in rows]
    bags = [bag for bag in bags if len(bag[0])]
    held = bags[::CALIBRATION] if len(bags) >= 10 * CALIBRATION else bags
    model = _train([x for i, x in enumerate(bags) if i % CALIBRATION or held is bags], langs)
    logits = [(model.bias + counts / counts.sum() @ model.table[used], y) for used, counts, y in held]
    loss = lambda k: -sum(np.log(_softmax(k * x)[y] + 1e-12) for x, y in logits)
    model.sharpness = min((0.125, 0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    model.limit = rejection_limit(bags, langs)
    return model


def sample(df: DataFrame, text: str, lang: str, key: str) -> list[tuple[str, str]]:
    """About `SAMPLE` labelled texts or pieces of them, as many of each language, in hash order."""
    labelled = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = labelled.groupBy(lang).count().orderBy(F.desc("count"), lang).limit(LANGUAGES).collect()
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[lang], min(1.0, max(SAMPLE / len(counts), LEAST_SAMPLE) / r["count"]))))
    at = F.xxhash64(F.lit("language sample"), key)
    chosen = F.pmod(at, F.lit(1 << 40)) < F.element_at(share, F.col(lang)) * float(1 << 40)
    start = F.pmod(at, F.greatest(F.length(text) - PIECE, F.lit(0)) + 1) + 1
    rows = labelled.where(chosen).select(F.substr(F.col(text), start.cast("int"), F.lit(PIECE)).alias("t"), F.col(lang).alias("l"), at.alias("h")).collect()
    return [(r.t, r.l) for r in sorted(rows, key=lambda r: (r.h, r.t))]


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `accepted`, which replace columns so named.

    A text that is null or has no letter is `und` with score 0 and is not
    accepted.  Any other text gets the likeliest learned language; it is
    accepted if enough of its subwords speak for that.  Only the text counts.
    A model that knows no language calls every text `und` with score 0 and
    accepts those with a letter, as it has no ground to reject them.  An empty
    table gives an empty result.
    """
    df = df.drop("lang_pred", "score", "accepted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, accepted = [], [], []
            for x in batch.column(text):
                value = x.as_py()
                readable = value is not None and LETTER.search(value) is not None
                lang, score, support = UNKNOWN, 0.0, 0.0
                if readable and model.langs:
                    best, score, support = model.judge(value)
                    lang = model.langs[best]
                langs.append(lang)
                scores.append(score)
                accepted.append(readable and support >= model.limit)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    added = T.StructType().add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *added.fields]))


def held_out(key: str) -> Column:
    """A fifth of all keys, and null keys, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit(sample(docs.where(~held_out("doc_id")), "text", "lang", "doc_id"))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")
