"""Corpus operators on texts against plain Python, over small made-up rows and odd cases.

All passwords, addresses, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from crowdsift.llm import (
    encoding,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    queries,
    repeated_passages,
    secret_scan,
    toxicity,
)
from crowdsift.llm.shingles import jaccard, shingle_sets

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, row long, size long"


def documents(spark, texts, sources=("a",)):
    """Rows with some columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "x", 7, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n ", "word", "word", "é" * 60, "%% %%"]
OPERATORS = {
    "mixed_words": mixing.mixed_words,
    "mix": mixing.mix,
    "secrets": secret_scan.find_secrets,
    "personal_data": personal_data.find_personal_data,
    "masked": personal_data.masked,
    "near_duplicates": near_duplicates.groups,
    "deduplicated": near_duplicates.deduplicated,
    "repeated": repeated_passages.repeated,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    docs = documents(spark, ODD, (None, "a"))
    repeated = docs.unionByName(docs)
    found = OPERATORS[name](repeated).collect()
    distinct = {"near_duplicates": 14, "deduplicated": 5, "mix": None}
    assert distinct.get(name, 14) in (None, len(found))
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_mix_reaches_its_targets_and_repeats(spark):
    random.seed(3)
    texts = [" ".join(["w"] * random.randint(1, 40)) + "\n" for _ in range(400)]
    docs = documents(spark, texts, ("a", *"bbbbbbbb", "c", None))
    rows = mixing.mixed_words(docs, seed=1).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        size[r.source] += r["size"]
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    # Share by weight, and share the excess over 3 times a source's size anew, until none is above.
    weights, expected, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, sum(size.values())
    while weights:
        level = left / sum(weights.values())
        full = {s for s, w in weights.items() if w * level > 3 * size[s]}
        expected |= {s: 3 * size[s] if s in full else w * level for s, w in weights.items() if s in full or not full}
        left -= sum(3 * size[s] for s in full)
        weights = {s: w for s, w in weights.items() if full and s not in full}
    assert target == pytest.approx(expected)
    assert sorted(map(tuple, mixing.mixed_words(docs.repartition(7), seed=1).collect()), key=str) == sorted(map(tuple, rows), key=str)
    mixed = defaultdict(int)
    for r in mixing.mix(docs, seed=1).collect():
        mixed[r.source] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert mixed == taken


def test_secrets_match_plain_search(spark, mid_dir):
    random.seed(5)
    pieces = ["token", "Secret", "API_KEY", "apikey", "=", ":", ' "', "'", " ", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "ab", "é", "x" * 12, "\n", "x1.y=", "F00"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 25))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("text").collect()]
    forms = {
        "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    rows = secret_scan.find_secrets(documents(spark, texts)).select("doc_id", secret_scan.listed(F.col("base")).alias("found")).collect()
    for r in rows:
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (p, ok)) in enumerate(forms.items()) for m in re.finditer(p, texts[r.doc_id]) if ok(m)]
        assert r.found == ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)), texts[r.doc_id][:80]


def test_entropy_finds_random_strings_only(spark):
    random.seed(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    strings = ["".join(random.sample(letters, 32)), "abcdefghijklmnopqrstuvwxyz0123456789", "aB1" * 12, "A" * 40, "some_quite_long_function_name"]
    windows = [max((-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in (s[i : i + 20] for i in range(len(s) - 19)))) for s in strings]
    df = spark.createDataFrame([(s,) for s in strings], "text string")
    got = [r[0] for r in df.select(secret_scan.highest_entropy(F.col("text"))).collect()]
    assert got == pytest.approx(windows)
    found = secret_scan.find_secrets(documents(spark, [f"see {s} here" for s in strings])).orderBy("doc_id").collect()
    assert [len(r.extra) for r in found] == [1, 0, 0, 0, 0]


def test_random_parts_of_longer_strings_are_found(spark):
    # Made-up keys, alone and joined to what is known or allowed.
    key, letters = "q7Zk2LmX9vRt4WbN8cYp3HsD", "qZkLmXvRtWbNcYpHsDjFgKwT"
    texts = [f"/example/{key}", f"0a1b2c3d4e5f60718293_{key}", letters, "someHTTPServerNameInJavaByQuick/IN_A_PATH", "a_list_of_words_in_small_letters"]
    rows = secret_scan.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[texts[r.doc_id][s.start : s.end].strip("/_") for s in r.extra] for r in rows] == [[key], [key], [letters], [], []]


def test_encoding_equals_the_reference(monkeypatch):
    monkeypatch.setattr(encoding, "LONG_PIECE", 16)
    path = encoding.tokenizer_path()
    ours, reference = encoding.Tokenizer.from_file(path), Reference.from_file(path)
    random.seed(1)
    alphabets = ["abcdefgh the ing tion", "aé漢字🙂 ab", "  \n\t x", "'s't're ve", "0123456789½", "-=_*#$%", "<|endoftext|> |<"]
    for n in range(600):
        text = "".join(random.choices(random.choice(alphabets) if n % 2 else "".join(alphabets), k=random.randint(0, 200)))
        text = text + "<|endoftext|>" if n % 7 == 0 else text
        ids = reference.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids, text
        assert ours.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_personal_data_by_form():
    card = "4539 1488 0343 6467"
    text = f"a.b@c.example.org x@y 1.2.3.4 300.1.1.1 card {card} or 4539148803436468, +1 (555) 010-9999 +12"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.entity_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", card), ("phone", "+1 (555) 010-9999")]
    assert personal_data.entity_spans("a" * 200_000 + "1" * 200_000) == []


def test_word_that_reveals_an_entity_is_masked(spark):
    texts = [f"{w} zorro writes to z@mail.example.org {w}" for w in ("red", "blue", "green", "grey")]
    texts += [f"other people wrote number {i}" for i in range(40)] + ["writes and writes"] * 30
    rows = {r.doc_id: r.text for r in personal_data.masked(documents(spark, texts)).collect()}
    assert rows[0] == "red [TERM] writes to [EMAIL] red"
    assert all(rows[i] == texts[i] for i in range(4, len(texts)))


def test_revealing_words_are_masked_in_the_whole_text(spark):
    filler = "people wrote and wrote " * 20
    texts = [f"Eva {w}. {filler}to e@mail.example.org {filler}ask eva½ or İpek" for w in ("red", "blue", "green", "grey")]
    others = [f"red blue green grey people wrote and to ask or {i}" for i in range(40)]
    rows = {r.doc_id: r.text for r in personal_data.masked(documents(spark, texts + others)).collect()}
    assert rows[0] == f"[TERM] red. {filler}to [EMAIL] {filler}ask [TERM]½ or [TERM]"
    assert all(rows[4 + i] == text for i, text in enumerate(others))
    # Copies of one text say no more than the text itself.
    rows = {r.doc_id: r.text for r in personal_data.masked(documents(spark, texts[:1] * 9 + others)).collect()}
    assert rows[0] == texts[0].replace("e@mail.example.org", "[EMAIL]")


def test_words_that_reveal_rare_or_signed_entities_are_masked(spark):
    # Addresses that occur once share a domain, and one signature stands below different texts.
    rare = [f"{w} asks at Acme, {w}@acme.example.org" for w in ("red", "blue", "green", "grey")]
    signed = [f"{w} asks at the shop\n-- \nZorro, z@mail.example.net, the shop" for w in ("red", "blue", "green", "grey")]
    others = [f"red blue green grey asks at the shop {i}" for i in range(40)]
    texts = rare + signed + others + [f"red asks at the shop number {w}" for w in "abcdefgh"]
    rows = {r.doc_id: r.text for r in personal_data.masked(documents(spark, texts)).collect()}
    assert rows[0] == "red asks at [TERM], [EMAIL]"
    assert rows[4] == "red asks at the shop\n-- \n[TERM], [EMAIL], the shop"
    assert all(rows[i] == texts[i] for i in range(8, len(texts)))


def test_empty_texts_get_the_quality_that_their_labels_say(spark):
    random.seed(6)
    texts = [None, "", None, None, *(" ".join(random.choices(("calm", "sea", "of", "green"), k=60)) for _ in range(40))]
    texts += [" ".join(random.choices(("buy", "now!!", "$$$", "cheap"), k=60)) for _ in range(40)]
    docs = documents(spark, texts)

    def scores(good, bad):
        labels = [(i, int(i in good or 4 <= i < 44)) for i in [*good, *bad, *range(4, 84)]]
        model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.lit(True))
        rows = docs.select("doc_id", quality.score(F.col("text"), model).alias("score")).collect()
        found = {r.doc_id: r.score for r in rows}
        assert len({found[i] for i in range(4)}) == 1 and found[4] > 0.5 > found[83]
        return found[0]

    assert scores((0, 1, 2), ()) > 0.8 > 0.2 > scores((), (0, 1, 2))
    assert scores((), ()) == scores((0,), (1,)) == 0.5
    assert quality.train(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"), F.lit(True)) is None


@pytest.mark.parametrize(("query", "label"), [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_held_out_labels_are_found(spark, mid_dir, query, label):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", label)
    rows = query(spark, mid_dir).where("held_out").join(labels, "doc_id").where(f"{label} is not null").collect()
    assert len(rows) > 50 and sum(r.predicted == r[label] for r in rows) >= 0.93 * len(rows)


def test_near_duplicates_match_all_pairs(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("text is not null")
    rows = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    # A hub of copies that differ a little, to fill buckets.
    words = [f"w{i}" for i in range(120)]
    random.seed(2)
    for i in range(150):
        rows[10**6 + i] = " ".join(random.choice("xyz") if random.random() < 0.03 else w for w in words)
    # Copies of one text from nearly the same to quite different: many are like it, but not like each other.
    for i in range(400):
        rate = i / 4000
        rows[2 * 10**6 + i] = " ".join(f"n{random.random()}" if random.random() < rate else f"v{w}" for w in words)
    ids, texts = list(rows), list(rows.values())
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets, begin = shingle_sets(texts)
    holders = defaultdict(set)
    for n, text in enumerate(texts):
        holders["=" + text].add(n)
        for s in sets[begin[n] : begin[n + 1]].tolist():
            holders[s].add(n)
    pairs = sorted({(a, b) for group in holders.values() if 1 < len(group) for a in group for b in group if a < b})
    alike = jaccard([texts[a] for a, _ in pairs], [texts[b] for _, b in pairs]) >= 0.8
    for (a, b), linked in zip(pairs, alike, strict=True):
        if linked or texts[a] == texts[b]:
            x, y = sorted((root(ids[a]), root(ids[b])))
            parent[y] = x
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.groups(frame).collect()} == {i: root(i) for i in ids}


def test_signatures_estimate_weighted_similarity():
    elements, begin = np.array([1, 2, 3, 1, 2, 3], np.uint64), np.array([0, 3, 6])
    a, b = near_duplicates.signatures(elements, np.array([1.5, 2, 0.25, 3, 0.5, 0.25]), begin, 20_000)
    assert (a == b).mean() == pytest.approx(2.25 / 5.25, abs=0.02)


def test_repeated_passages_match_every_window(spark):
    random.seed(4)
    passage = "".join(random.choices("abc é", k=90))
    texts = ["".join(random.choices("abcdefgh ", k=random.randint(0, 80))) for _ in range(60)]
    for i in range(0, 60, 2):
        cut = random.randint(0, 45)
        texts[i] += passage[cut : cut + random.randint(40, 90)] + random.choice(("", "tail"))
    texts += [texts[0], "ab" * 100, "ab" * 60, "x" * 49, "x" * 49, "y" * 50, "y" * 50, None]
    data = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    for i, d in enumerate(data):
        for s in range(len(d) - 49):
            first.setdefault(d[s : s + 50], i)
    found = repeated_passages.repeated(documents(spark, texts))
    rows = found.select("doc_id", "spans", repeated_passages.kept(F.col("text"), F.col("spans")).alias("kept")).collect()
    for r in rows:
        d = data[r.doc_id]
        gone = {p for s in range(len(d) - 49) if first[d[s : s + 50]] < r.doc_id for p in range(s, s + 50)}
        assert {p for s in r.spans for p in range(s.start, s.end)} == gone
        assert bytes(r.kept) == bytes(b for p, b in enumerate(d) if p not in gone)


def test_classifiers_learn_from_few_texts():
    random.seed(6)
    syllables = ["ta", "ri", "mo", "ne", "lu", "ka", "so", "vi"]
    word = lambda: "".join(random.choices(syllables, k=random.randint(1, 4)))
    text = lambda: " ".join(word() for _ in range(80))
    toxic = lambda: " ".join(random.choice(("grubnik", "grubnor", "grubnat")) if random.random() < 0.1 else word() for _ in range(80))
    model = toxicity.fit([(text(), 0) for _ in range(150)] + [(toxic(), 1) for _ in range(40)])
    score = toxicity._Scorer(model)
    assert min(score(toxic()) for _ in range(40)) >= 0.3 > max(score(text()) for _ in range(40))
    assert 0 <= score(None) == score("") < 0.3
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(80))
    trained = quality.fit([(text(), 1) for _ in range(60)] + [(junk(), 0) for _ in range(60)])
    good, bad = quality._compressor(trained.good), quality._compressor(trained.bad)
    value = lambda t: float(np.dot(trained.weights, (*quality._measures(t, good, bad), 1)))
    assert min(value(text()) for _ in range(40)) > 0 > max(value(junk()) for _ in range(40))
    assert quality.fit([]) is None and toxicity.fit([]).voters


def test_toxicity_does_not_depend_on_the_sample_size(spark):
    random.seed(7)
    words = ["tari", "mone", "luka", "sovi", "neri", "kata"]
    text = lambda toxic: " ".join(random.choices(words, k=20) + ["grubnik"] * (random.random() < (0.7 if toxic else 0)))
    rows = [(i, text(i % 10 == 0), int(i % 10 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, capped = (toxicity.train(docs.drop("toxic"), docs.drop("text"), F.lit(True), most) for most in (3000, 150))
    assert toxicity._Scorer(capped)("tari") == pytest.approx(toxicity._Scorer(whole)("tari"), abs=0.02)
