"""Personal data in texts: fixed formats, and identifiers learned from their context.

Email addresses, IP addresses, payment cards and phone numbers have formats
that patterns find.  Other identifiers do not, but they stand in the same
contexts ("reach me at ...").  The finds of the fixed formats are the seeds, and
so are long random strings, as secrets are.  The one, two and three words before
a seed are lexical patterns, and patterns and what they precede form a graph.
Scores run over the graph a few times: a pattern is as good as the share of
identifiers among what follows it, an identifier as good as the best pattern
before it, less the share of its places that are elsewhere.  Good patterns then
mark what else they precede, whatever its format; only plain words and short
numbers are never candidates.

Everything runs as DataFrame expressions.  Texts are read once; the graph holds
contexts and identifiers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import staged, unstage
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SECRET = len(KINDS)  # the number of a further kind, which only patterns mark
#: Possessive quantifiers and the look-behinds keep long runs linear; \G lets a find start where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no such find.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: What may be an identifier: groups of digits, or four and more characters in a row with a digit, @ or _ among them.
IDENTIFIER = (r"(?<![A-Za-z0-9@_.+#/-])(?:[0-9]{2,}+(?:[\x20-][0-9]{2,}+)++(?![A-Za-z0-9@_])"
              r"|(?=[A-Za-z0-9@_.+#/-]{4})[A-Za-z.+#/-]*+[0-9@_][A-Za-z0-9@_.+#/-]*(?<=[A-Za-z0-9_]))")
#: Seeds for secrets: 20 and more characters, letters and digits in turn.
RANDOM = r"^(?=(?:[^0-9]*[0-9]){4})(?=(?:[0-9]*[A-Za-z]+[0-9]+){3})[A-Za-z0-9+/_.-]{20,}$"

ROUNDS = 3
LEAST_SEEDS = 3  # different seeds a pattern must precede
LEAST_SCORE = 0.7
LEAST_TRUST = 0.5
CHUNK = 200


SPAN = ("start", "end", "value", "contexts")
FOUND = "start:int,end:int,value:string,contexts:array<string>"


def found(text: Column, pattern: str) -> Column:
    """array<(start, end, value, contexts)> of the leftmost, non-overlapping matches.

    Positions count code points.  `contexts` are the last one, two and three
    words since the previous match.
    """
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                          F.split(text, pattern, -1).alias("gap"))
    whole = F.filter(zipped, lambda x: x["value"].isNotNull())
    length = lambda x: F.length(x["gap"]) + F.length(x["value"])

    def span(x: Column, at: Column) -> Column:
        start = at + F.length(x["gap"])
        words = F.split(F.trim(F.regexp_replace(F.lower(F.right(x["gap"], F.lit(80))), r"\s+", " ")), " ")
        contexts = F.transform(F.sequence(F.lit(1), F.least(F.size(words), F.lit(3))), lambda n: F.array_join(F.slice(words, -n, n), " "))
        return F.struct(start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value"),
                        contexts.alias("contexts"))

    def run(items: Column, start: Column, step, put, kind: str) -> Column:
        """One item after the other, with the characters before it."""
        none = F.array().cast(f"array<{kind}>")
        add = lambda done, x: F.struct((done["at"] + step(x)).alias("at"), F.concat(done["out"], F.array(put(x, done["at"]))).alias("out"))
        return F.aggregate(items, F.struct(start.alias("at"), none.alias("out")), add, lambda done: done["out"])

    # A list grows by being copied, so long ones are built from chunks.  Whatever a function below reads more than
    # once is its argument: a column would be computed anew for each use.
    def cut(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(items), F.lit(CHUNK)), lambda i: F.slice(items, i + 1, F.lit(CHUNK)))

    def place(chunks: Column) -> Column:
        starts = run(chunks, F.lit(0), lambda c: F.aggregate(c, F.lit(0), lambda total, x: total + length(x)), lambda c, at: at, "int")
        return F.flatten(F.zip_with(chunks, starts, lambda c, at: run(c, at, length, span, f"struct<{FOUND}>")))

    return F.transform(F.transform(F.array(whole), cut), place)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _small(part: Column) -> Column:
    """Whether a run of digits is 255 at most."""
    bare = F.ltrim(part, F.lit("0"))
    return (F.length(bare) <= 3) & (F.coalesce(bare.try_cast("int"), F.lit(0)) <= 255)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), _small)
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans_of(number: int, kind: str, text: Column) -> Column:
    def span(x: Column) -> Column:
        return F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"),
                        x["value"].alias("value"), x["contexts"].alias("contexts"))

    spans = F.transform(F.filter(found(text, PATTERNS[kind]), lambda x: _valid(kind, x["value"])), span)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,contexts:array<string>>>")
    return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(none)


def base_spans(text: Column) -> Column:
    """array<(start, kind number, end, value, contexts)> of the fixed formats, sorted."""
    return F.array_sort(F.concat(*(_spans_of(n, kind, text) for n, kind in enumerate(KINDS))))


def learn(seeds: DataFrame, others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good patterns (context, kind, score) and identifiers (value, kind, trust).

    `seeds` has (contexts, value, kind) and `others` (contexts, value), a row per place.
    """
    seeds = seeds.select(F.explode("contexts").alias("context"), "value", "kind").distinct()
    useful = (seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds"))
              .where((F.col("seeds") >= LEAST_SEEDS) & F.col("context").rlike(r"\p{L}")))
    places = others.groupBy("value").agg(F.count("*").alias("places"))
    after = (others.select(F.explode("contexts").alias("context"), "value").groupBy("context", "value").agg(F.count("*").alias("here"))
             .join(useful.select("context", "kind"), "context"))
    links = staged(after.join(places, "value").select("context", "kind", "value", (F.col("here") / F.col("places")).alias("share")),
                   "pattern-links")
    everything = seeds.join(useful.select("context").distinct(), "context").select("context", "value").union(links.select("context", "value"))
    sizes = everything.distinct().groupBy("context").agg((F.count("*") + 1).alias("size"))
    patterns = staged(useful.join(sizes, "context"), "patterns")  # the fixed part of each score
    scores = patterns.withColumn("score", F.col("seeds") / F.col("size"))
    trusted = lambda: links.join(scores, ["context", "kind"]).groupBy("kind", "value").agg(F.max(F.col("score") * F.col("share")).alias("trust"))
    for _ in range(ROUNDS):
        learned = links.join(trusted(), ["kind", "value"]).groupBy("context", "kind").agg(F.sum("trust").alias("learned"))
        scores = (patterns.join(learned, ["context", "kind"], "left")
                  .withColumn("score", F.least((F.col("seeds") + F.coalesce("learned", F.lit(0))) / F.col("size"), F.lit(1.0))).drop("learned"))
    values = staged(trusted().where(F.col("trust") >= LEAST_TRUST), "identifiers")
    good = staged(scores.where(F.col("score") >= LEAST_SCORE).select("context", "kind", "score"), "pattern-scores")
    unstage(links, patterns)
    return good, values


def find_personal_data(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, base, learned) per row: arrays of spans (start, kind number, end), sorted.

    `base` has the fixed formats, `learned` what patterns discovered outside
    them, with the kind of the seeds in the same context (or `SECRET`).  A null text counts as empty and has no spans.  Rows that repeat a
    key are told apart by their text.  Texts are searched to their end.  An
    empty table gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    spans = staged(df.select(F.col(key).alias("key"), F.xxhash64(value).alias("hash"), base_spans(value).alias("base"),
                             found(value, IDENTIFIER).alias("other")), "personal-data")
    places = spans.where(F.size("other") > 0).select("key", "hash", F.explode(F.concat(
        F.transform("base", lambda x: F.struct(*(x[c].alias(c) for c in SPAN), F.lit(True).alias("known"))),
        F.transform("other", lambda x: F.struct(*(x[c].alias(c) for c in SPAN), F.lit(False).alias("known"))))).alias("x"))
    of_text = Window.partitionBy("key", "hash")
    last_end = F.max(F.when(F.col("x.known"), F.col("x.end"))).over(of_text.orderBy("x.start"))
    next_start = F.min(F.when(F.col("x.known"), F.col("x.start"))).over(of_text.orderBy(F.desc("x.start")))
    clear = (F.coalesce(last_end, F.lit(0)) <= F.col("x.start")) & (F.coalesce(next_start, F.col("x.end")) >= F.col("x.end"))
    others = places.withColumn("clear", clear).where("clear and not x.known").select("key", "hash", "x.*")
    others = staged(others, "other-identifiers")
    seeds = spans.select(F.explode("base").alias("x")).select("x.contexts", "x.value", "x.kind")
    secrets = others.where(F.col("value").rlike(RANDOM)).select("contexts", "value", F.lit(SECRET).alias("kind"))
    patterns, identifiers = learn(seeds.union(secrets), others.select("contexts", "value"))
    marked = (others.withColumn("context", F.explode("contexts")).join(patterns, "context").join(identifiers, ["value", "kind"])
              .groupBy("key", "hash", "start", "end").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")))
    learned = (marked.groupBy("key", "hash").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("learned"))
               .select(F.col("key").alias("__key"), F.col("hash").alias("__hash"), "learned"))
    plain = F.transform("base", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return (spans.join(learned, F.col("key").eqNullSafe(F.col("__key")) & (F.col("hash") == F.col("__hash")), "left")
            .select(F.col("key").alias(key), plain.alias("base"), F.coalesce("learned", none).alias("learned")))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, (*KINDS, "secret")))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    spans = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("base", "learned"))).alias("spans"),
                        F.size("learned").cast("long").alias("n_learned"), (F.size("base") + F.size("learned")).cast("long").alias("n_all"))
