"""The corpus jobs on small built tables, against plain versions of the same rules.

All texts, addresses and numbers here are made up for the tests.
"""

import re
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (fertility, language_id, line_dedup, main_text, mixing, near_duplicates, neighbours, packing,
                          personal_data, sharding)
from tidemark.llm.perfect_hash import CountIndex
from tidemark.llm.words import word_count

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(alphabet), rng.integers(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, near copies, exact copies, and odd rows."""
    base = [prose(i, 60 + i) for i in range(30)]
    near = [t.replace(" ", " x ", 1) for t in base[:10]] + [base[3] + " end", base[3].upper()]
    odd = [None, "", " \t\n ", "one", "one two", "One  TWO", "é" * 3000, prose(99, 9000), "a\n\nb\n", " "]
    texts = base + near + [base[0]] * 12 + odd
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no id at all", None, "", 12)], DOCS).repartition(5).cache()


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_keep_texts_together_and_are_even(spark, docs):
    sized = docs.withColumns({"shard": F.lit("old"), "size": F.octet_length(F.coalesce("text", F.lit(""))) + 1})
    rows = sharding.balanced_shards(sized, F.col("text"), F.col("size"), ["doc_id"], shards=3).collect()
    assert len(rows) == docs.count()
    homes, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        homes[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
    assert all(len(x) == 1 for x in homes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    largest = max(r["size"] for r in rows)
    assert max(loads.values()) <= max(largest, sum(loads.values()) / 3 * 1.05 + 100)
    assert sharding.balanced_shards(empty(spark), F.col("text"), F.length("text"), ["doc_id"]).count() == 0


def test_empty_documents_are_never_repeated(spark):
    rows = [(i, "big" if i % 50 else "small", 0 if i % 3 == 0 else 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words long")
    copies = {r.doc_id: r.copies for r in mixing.mix(df, "doc_id", "source", F.col("words")).collect()}
    assert max(copies[i] for i, _, size in rows if not size) == 1 and max(copies.values()) == 2


def test_schedule_puts_the_largest_first():
    placed = sharding.schedule([(7, "a"), (5, "b"), (4, "c"), (3, "d"), (3, "e")], 2)
    assert placed == [(0, "a"), (1, "b"), (1, "c"), (0, "d"), (1, "e")]


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Share by weight, cap, and share the excess again until nothing is over."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    budget, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        level = budget / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in open_}
        for s in over:
            out[s] = most * sizes[s]
            budget -= out[s]
        open_ -= over
    return out


def test_mix_comes_near_its_targets(spark, docs):
    many = spark.range(4000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', if(id % 5 = 0, null, concat('s', id % 4))) as source",
                                        "1 + id % 50 as size", "'kept' as target")
    rows = mixing.mix(many, "doc_id", "source", F.col("size")).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    want = plain_targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 25 for s in sizes)  # half of the largest row
    assert Counter(rows) == Counter(mixing.mix(many, "doc_id", "source", F.col("size")).collect())  # reruns agree
    assert mixing.mix(docs, "doc_id", "source", word_count(F.col("text"))).count() == docs.count()
    assert mixing.mix(empty(spark), "doc_id", "source", F.length("text")).count() == 0


def test_packing_is_an_exact_cover(spark, docs):
    rows = packing.pack(docs.select("doc_id", "text", F.lit(1).alias("start")), word_count(F.col("text")), "doc_id").collect()
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.text].append((r.start, r.length))
        if r.length:
            bins[r.bin_id, r.bin_length].append((r.bin_offset, r.length))
        else:
            assert r.bin_id is None
    for (length), items in ((k[1], v) for k, v in bins.items()):
        at = 0
        for offset, size in sorted(items):
            assert offset == at
            at += size
        assert at <= length and length == min(n for n in packing.LENGTHS if n >= at)
    for (_, text), parts in pieces.items():
        assert sum(n for _, n in parts) % max(1, len(WORD.findall(text or ""))) == 0
    assert packing.pack(empty(spark), F.length("text"), "doc_id").count() == 0


def test_several_lengths_pack_no_worse_than_one():
    items = np.sort(np.random.default_rng(1).integers(1, 4000, 3000))[::-1]
    several, one = (packing.best_fit(items, n)[2].sum() for n in ((512, 1024, 2048, 4096), (4096,)))
    assert items.sum() <= several <= one


def test_count_index_knows_its_keys_and_no_others():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    counts = np.arange(len(keys)) % 70_000
    index = CountIndex.from_parts(CountIndex.build(keys, counts).to_parts())
    assert (index.lookup(keys) == np.minimum(counts, 65_535)).all()
    assert len(np.unique(index._slots(keys))) == len(keys) == index._slots(keys).max() + 1
    assert index.lookup(keys + np.uint64(1))[~np.isin(keys + np.uint64(1), keys)].sum() == 0


def test_common_lines_go_everywhere(spark):
    texts = [f"own {i}\n  Shared LINE \n\nrare {i // 9}" for i in range(27)] + [None, "", "shared line", "É\né"] + ["twice\ntwice"] * 5
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int")
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    for r in line_dedup.drop_common_lines(df).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < 10]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_common_lines(empty(spark)).count() == 0


def plain_groups(rows, words, num, den):
    sets = []
    for _, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]) and root[i] != root[j]:
            root = [root[i] if x == root[j] else x for x in root]
    lowest = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return Counter((rows[i][0], len(sets[i]), lowest[root[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("block_chars", [8_000_000, 900])  # one block a region; many
def test_near_duplicates_match_all_pairs(spark, docs, block_chars):
    chain = [" ".join(f"w{k}" for k in range(i, i + 120)) for i in range(0, 40, 4)]  # each linked to the next alone
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()] + [(500 + i, t) for i, t in enumerate(chain)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(df, words=4, num=85, block_chars=block_chars).collect()
    assert Counter(map(tuple, found)) == plain_groups(rows, 4, 85, 100)


def test_one_document_of_each_group_stays(spark, docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {0, 1, 2, 3, 29} <= set(ids) and not {30, 40, 41, 42} & set(ids) and len(ids) == len(set(ids))
    assert near_duplicates.near_duplicate_groups(empty(spark)).count() == 0


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:160] = x[100]  # a very common vector: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.search(df, F.col("vec_id") % 20 == 0, k=10).collect()
    ids = np.arange(3000)
    true = set(zip(*(a.tolist() for a in neighbours.nearest(x[::20].astype(float), ids[::20], x.astype(float), ids, 10)[:2])))
    assert len({(r.query_id, r.vec_id) for r in found} & true) >= 0.9 * len(true)
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 100] == list(range(101, 111))
    assert all(r.score == pytest.approx(float(x[r.query_id].astype(float) @ x[r.vec_id].astype(float))) for r in found)
    assert neighbours.search(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_isolated_queries_get_all_their_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 32))
    x = centres[np.arange(2000) % 4] + 0.01 * rng.normal(size=(2000, 32))
    x[::1000] = rng.normal(size=(2, 32))  # far from every cluster
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in neighbours.search(df, F.col("vec_id") % 10 == 0, k=20).collect())
    assert found == {i: 20 for i in range(0, 2000, 10)}
    few = neighbours.search(df.where("vec_id % 400 = 0"), F.col("vec_id") >= 0, k=20).collect()
    assert Counter(r.query_id for r in few) == {i: 4 for i in range(0, 2000, 400)}


def test_main_text_of_pages(spark):
    long = "This is a sentence of the article, with commas, and an end. " * 4
    page = f"""<!doctype html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="Cookie-Notice">We use cookies.</div>
      <article><h1>Head &amp; line</h1><p>{long}<p><b>{long}<br>more</b></p><ul><li>Point one</li><li>Two</ul>
      <form><label>Mail</label><input></form></article>
      <section id=comments><p>{long}</p></section><footer>&copy; us</footer>"""
    flat = f"<body><div class=x><h2>Title</h2><p>{long}</p><p>{long}</p></div><div class=menu-bar><a href=a>a</a></div><!-- open"
    rows = [(1, page), (2, None), (3, ""), (4, flat), (5, "<" * 50 + "a" * 50), (6, "just text"), (7, "<p class='x" * 200)]
    texts = {r.page_id: r.text for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    body = long.strip()
    assert texts[1] == f"Head & line\n{body}\n{body} more\nPoint one\nTwo"
    assert texts[2] == texts[3] == "" and texts[4] == f"Title\n{body}\n{body}"
    assert texts[6] == "just text"


def test_wrappers_and_titled_sections_stay_in_the_main_text():
    long = "This is a sentence of the article, with commas, and an end. " * 4
    body = long.strip()
    text = f"<p>{long}</p><p>{long}</p>"
    for wrapper in ('div class="content has-sidebar"', 'article class="post comments-open"', 'div class="banner-page"', 'div id="menu"'):
        tag = wrapper.split()[0]
        page = f"<body><{wrapper}>{text}<div class=sidebar><p>Latest, and more.</p></div></{tag}><div class=comments>{text * 9}</div>"
        assert main_text.main_text(page) == f"{body}\n{body}", wrapper
    page = f"""<article>{text}<section id="related-work"><h2>2. Related work</h2><p>{long}</p></section>
      <section id="social-impact"><h2>Social impact</h2><p>Small.</p></section><h2 id="login">How to log in</h2><p>{long}</p>
      <div id="related"><h3>Related</h3><ul><li><a href=a>Another article</a></ul></div><div class="share">Share this.</div></article>"""
    assert main_text.main_text(page) == "\n".join(
        [body, body, "2. Related work", body, "Social impact", "Small.", "How to log in", body])


RUNNING = "This is a sentence of the article, long enough to be running text. It goes on for a while, and then it ends."


@pytest.mark.parametrize("page, lines", [
    # text in sibling containers
    (f"<div><h1>T</h1><div><p>{RUNNING}</p></div><h2>S</h2><div><p>{RUNNING}</p></div></div><div><a href=x>menu one</a></div>",
     ["T", RUNNING, "S", RUNNING]),
    # names that only contain a word such as "share"
    (f"<article><h1>T</h1><p>{RUNNING}</p><div class='share-price'>At 12.</div><table class='related-parties'><tr><td>Acme</table></article>",
     ["T", RUNNING, "At 12.", "Acme"]),
    (f"<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds. {RUNNING}</p></article>", [f"So x=2 holds. {RUNNING}"]),
    (f"<div><h1>T</h1><p>{RUNNING}</p><p>{RUNNING}</p></div><div class=responses><p>{RUNNING * 3}</p><p>{RUNNING * 3}</p></div>",
     ["T", RUNNING, RUNNING]),
    (f"<article><h1>T</h1>{f'<p>{RUNNING}</p>' * 3}</article><article><h2><a href=x>Other</a></h2><p>Read more.</p></article>",
     ["T"] + [RUNNING] * 3),
    # the title outside the text's own container, and text right in the body
    (f"<div id=w><h1>T</h1><div class=c><p>{RUNNING}</p><p>{RUNNING}</p></div></div>", ["T", RUNNING, RUNNING]),
    (f"<div><a href=1>Home</a> <a href=2>About</a></div><h1>T</h1><p>{RUNNING}</p><ul><li>one<li>two</ul><p>{RUNNING}</p>",
     ["T", RUNNING, "one", "two", RUNNING]),
])
def test_article_layouts(page, lines):
    assert main_text.main_text(f"<body>{page}").split("\n") == lines


def test_deeply_nested_pages_take_little_time():
    began = time.monotonic()
    for page in ("<div>" * 20_000 + RUNNING, "<div>x, y." * 20_000, "<div class=ad>" * 20_000, "<p>a</x></y>" * 20_000,
                 "<div>" * 20_000 + "</i2>" * 20_000 + RUNNING):
        main_text.main_text(page)
    assert time.monotonic() - began < 5


def test_quality_counts(spark, docs):
    rows = {}
    for r in fertility.judge(docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("kept", F.lit(1))).collect():
        rows[r.doc_id] = r
    for r in docs.where("doc_id is not null").collect():
        words = WORD.findall(r.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        got = rows[r.doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got.kept is False or not got.base_failed
        assert got.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert fertility.judge(empty(spark)).count() == 0


ENGLISH = ("the people of this country have always been interested in history and they often write about government music "
           "water school children before another question would think through place world year because between important").split()
SPANISH = ("los vecinos del pueblo siempre quieren hablar sobre la cosecha aunque algunos prefieren quedarse en casa mientras "
           "llueve porque entonces las calles se llenan de barro y nadie puede caminar hasta el mercado").split()
AMHARIC = "ሰላም ለሁሉም ሰው ዛሬ ወደ ገበያ ሄደን ብዙ ፍራፍሬ እና አትክልት ገዛን ከዚያም ቤት ተመልሰን ምግብ አብስለን በላን ልጆች ትምህርት ቤት ናቸው".split()


@pytest.mark.parametrize("labelled", [True, False])
def test_good_text_of_every_language_is_kept(spark, labelled):
    """Sentences of shuffled words, made up for the test."""
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words, 90)), lang if labelled and i % 4 else None)
            for i in range(240) for words, lang in [((ENGLISH, "en"), (ENGLISH, "en"), (SPANISH, "es"), (AMHARIC, "am"))[i // 4 % 4]]]
    shouting = [(900, " ".join("#%$&*|<>"[i % 8] * (1 + i % 5) + str(i) for i in range(90)), None)]
    df = spark.createDataFrame(rows + shouting, "doc_id long, text string, lang string")
    assert {r.doc_id for r in fertility.judge(df).where("not kept").collect()} == {900}


def test_languages_are_told_apart(spark):
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "éèöüñab"}
    rows = [(i, prose(i, 12, letters[lang]), lang) for i in range(600) for lang in [sorted(letters)[i % 3]]]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "12 !?", "aa"), (902, "", "bb")], "doc_id long, text string, lang string")
    model = language_id.fit(language_id.sample(df.where(~language_id.held_out("doc_id")), "text", "lang", "doc_id"))
    found = language_id.identify(df, model).where(language_id.held_out("doc_id") | (F.col("doc_id") >= 900)).collect()
    known = [r for r in found if r.doc_id < 900]
    assert len(known) > 80 and sum(r.lang_pred == r.lang for r in known) >= 0.97 * len(known)
    assert sum(r.accepted for r in known) >= 0.97 * len(known) and all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == "und" and not r.accepted for r in found if r.doc_id >= 900)
    assert language_id.identify(df.limit(0), model).count() == 0


def test_an_unlearned_language_is_rejected():
    """Each language in turn is not learned; it shares letters and syllables with the learned ones."""
    rng = np.random.default_rng(8)
    syllables = [a + b + c for a in "bdklmnprst" for b in "aeiou" for c in ("", "n", "r", "s")]
    own = {lang: rng.choice(syllables, 60, replace=False) for lang in ("aa", "bb", "cc", "dd", "ee")}
    text = lambda lang: " ".join("".join(rng.choice(own[lang], rng.integers(1, 4))) for _ in range(rng.integers(12, 120)))
    rows = [(text(lang), lang) for _ in range(150) for lang in own]
    new = [(text(lang), lang) for _ in range(100) for lang in own]
    for left_out in own:
        model = language_id.fit([r for r in rows if r[1] != left_out])
        accepted = {known: [model.judge(t)[2] >= model.limit for t, lang in new if (lang != left_out) == known] for known in (True, False)}
        assert np.mean(accepted[True]) >= 0.99 and np.mean(accepted[False]) <= 0.02, left_out


def test_identifiers_are_found_by_the_words_before_them(spark):
    """Names, addresses and keys are made up for the test."""
    texts = [f"Hello. Please write to {name}@mail{i}.example.org today." for i, name in enumerate("anna bob carl dora emil fred gina hugo".split())]
    texts += [f"{word} email: user@host{i}.example.net" for i, word in enumerate("One Two Three Four Five".split())]
    texts += [f'the key: token = "{i}a7{i}bc4cd6{i}e30d8f16adf91b{i}584" end' for i in range(5)]
    wanted = ["kim1987", "jsmith42", "@annalee", "AB1234", "desk-4471x9"]
    hidden = {f"Hello. Please write to {x} today.": x for x in wanted} | {"Six email: zed77qq": "zed77qq", 'a token = "ab12cd34" end': "ab12cd34"}
    plain = ["Please write to headquarters soon.", "Nothing email: nobody", "Please write to us in 2019.", "In 2019 and again in 2019.",
             "It was 2019. Please write to 2019 then.", "Commit 3f2a9b8c7d6e5f4a3b2c1d0e9f8a is fine."]
    texts += [*hidden, *plain]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    learned = {texts[r.doc_id]: [texts[r.doc_id][x.start:x.end] for x in r.learned] for r in found}
    assert {t: learned[t] for t in hidden} == {t: [x] for t, x in hidden.items()}
    assert not any(learned[t] for t in plain)


def test_base_spans_equal_a_plain_scan(spark):
    """Random strings of the characters that the formats are made of."""
    rng = np.random.default_rng(3)
    parts = ["+1 (555) 010-99", "4539 1488 0343 6467", "10.0.0.1", "a.b@c.de", "@", ".", "-", " ", "é", "0", "7", "x", "+", "(", "256.1.1.1", "\n"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(1500)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in df.select("doc_id", personal_data.written(personal_data.base_spans(F.col("text"))).alias("spans")).collect():
        spans = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, rule, valid) in enumerate(rules)
                       for m in re.finditer(rule, texts[r.doc_id]) if valid(m))
        assert r.spans == ",".join(s for *_, s in spans), texts[r.doc_id]


def test_many_identifiers_in_one_text_take_seconds(spark):
    text = " ".join(f"write to u{i}@x.example.org" if i % 2 else f"id{i}" for i in range(20_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    assert len(personal_data.find_personal_data(df).first().base) == 10_000
    assert time.monotonic() - began < 30


def test_personal_data_formats_and_contexts(spark):
    mails = [f"please write to person{i}@mail{i}.example.org today" for i in range(6)]
    texts = mails + ["please write to desk-4471x9 today", "the number desk-5582y1 is free", None, "", "a@b.co.@c.de é 10.0.0.300 1.2.3.4.5.6.7.8",
                     "card 4539 1488 0343 6467, not 4539 1488 0343 6468; +1 (555) 010-9999 +1 2", "x" * 50_000 + "1" * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(df).select(
        "doc_id", personal_data.written(F.col("base")).alias("base"), personal_data.written(F.col("learned")).alias("learned")).collect()}
    assert rows[0].base == "email:16:41" and rows[6].learned == "email:16:27" and rows[7].learned == ""
    assert rows[8].base == rows[9].base == rows[12].base == ""
    assert rows[10].base == "email:0:6,email:6:12,ip:26:33,ip:34:41"
    assert rows[11].base == "card:5:24,phone:51:68"
    assert personal_data.find_personal_data(df.limit(0)).count() == 0


