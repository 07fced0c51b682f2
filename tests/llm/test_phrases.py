"""Phrase mining against plain counting, on small made-up rows with odd ones among them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from aerolake.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string"


def expected(rows, longest, least, top):
    lower = {i: i + 32 for i in range(65, 91)}
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 50 * frequent[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return out


def test_collocations(spark, monkeypatch):
    rnd = random.Random(8)
    word = lambda: rnd.choice(["a", "b", "B", "é", "É", "cc", "d\x00", "e-e", " ", "the", "The"])
    rows = [("".join(word() + rnd.choice([" ", " ", " ", "  ", "\t", ", ", "\r\n", ".", "\x1f"]) for _ in range(rnd.randint(1, 90))),
             rnd.choice(["en", "de", None, "und"])) for _ in range(120)]
    rows += [(None, "en"), ("", "en"), (" \n,", "fr"), ("x y " * 30_000, "fr")] + rows[:3]
    docs = spark.createDataFrame([(i % 50, t, l, "") for i, (t, l) in enumerate(rows)], DOCS).repartition(5)
    for longest, least, top in ((3, 10, 25), (5, 4, None)):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", 200)  # several tries
        got = phrases.collocations(docs, longest=longest, least=least, top=top).collect()
        assert {tuple(r) for r in got} == expected(rows, longest, least, top) and len(got) == len(set(got))
    assert phrases.collocations(docs.where("doc_id < 0")).count() == 0


def test_every_text_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    docs = spark.range(40).selectExpr("'en' as lang", "'so it goes, ' || id as text").mapInArrow(count, "lang string, text string")
    assert [r["phrase"] for r in phrases.collocations(docs).collect()] == ["so it goes"]
    assert reads.value == 40


def test_passages_are_handed_over_one_at_a_time(spark, monkeypatch):
    most = spark.sparkContext.accumulator(0)
    own = phrases._passages

    def counted(batches):
        def look():
            for batch in batches:
                most.add(batch.num_rows > 1)
                yield batch
        return own(look())

    monkeypatch.setattr(phrases, "_passages", counted)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    docs = spark.createDataFrame([(lang, "so it goes " * 20) for lang in "abcd"], "lang string, text string").coalesce(1)
    assert phrases.collocations(docs).count() > 0
    assert most.value == 0 and spark.conf.get(name) == before


def test_sets_of_hashes_are_small_and_seldom_wrong(spark):
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 120_000, np.uint64)
    known, others = hashes[:20_000], hashes[20_000:]
    own = phrases.HashSet.of(spark.createDataFrame([(int(k),) for k in known.view(np.int64)], "key long"))
    assert own.may_hold(known).all() and own.may_hold(others).mean() < 0.005
    assert own.bits.nbytes <= 8 * len(known)


def test_trie_follows_every_phrase():
    rnd = np.random.default_rng(2)
    made = sorted({" ".join(f"w{int(x)}" for x in rnd.zipf(1.3, rnd.integers(1, 5)) % 5000) for _ in range(20_000)})
    trie = phrases.Trie.of(["x"] * len(made), made)
    words = " ; ".join(made).encode().split(b" ")
    met = np.concatenate(list(trie.end_states("x", words)))
    whole = Counter(" ".join(p) for p in (s.split(" ") for s in made))
    plain, known = Counter(), set(made)
    for phrase in whole:
        parts = phrase.split(" ")
        plain.update(p for i in range(len(parts)) for j in range(i + 1, len(parts) + 1)
                     if (p := " ".join(parts[i:j])) in known)
    assert Counter(made[i] for i in trie.ends[met]) == plain
    assert not list(trie.end_states("other", words))
