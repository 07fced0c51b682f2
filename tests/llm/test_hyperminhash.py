"""Near duplicates against comparing all pairs, on small made-up rows with odd ones among them."""

import random
import re

import numpy as np
import pytest

from aerolake.llm import hyperminhash as H


def made_up(rnd):
    word = lambda: "".join(rnd.choice("abcdefgé") for _ in range(rnd.randint(1, 6)))
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE\x0btwo", "École a b", "école a b", "a a a a", "a a"]
    for size in (3, 5, 6, 9, 12, 20, 40, 150, 400):
        for _ in range(4):
            text = [word() for _ in range(size)]
            for _ in range(rnd.randint(1, 9)):  # chains of edits: some links join what is not similar itself
                texts.append(rnd.choice([" ", "\n", "  "]).join(text))
                text = list(text)
                for _ in range(max(1, size // rnd.choice([12, 20, 40]))):
                    text[rnd.randrange(len(text))] = word()
    return texts + [" ".join(word() for _ in range(60_000))] + texts[:20]


@pytest.mark.parametrize("whole_set", [H.WHOLE_SET, 30])
def test_components(spark, monkeypatch, whole_set):
    monkeypatch.setattr(H, "WHOLE_SET", whole_set)
    texts = made_up(random.Random(6))
    lower, sets = {i: i + 32 for i in range(65, 91)}, []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, node binary")
    got = {r.doc_id: r for r in H.near_duplicates(docs.repartition(4)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 60


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "other words"), (None, None)], "doc_id long, text string")
    rows = sorted((r.n_shingles, str(r.component_id), r.kept) for r in H.near_duplicates(docs).collect())
    assert rows == [(0, "None", True), (1, "None", True), (2, "4", False), (2, "4", True)]
    assert H.near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_registers_estimate_similarity():
    rng = np.random.default_rng(3)
    for n, share in ((60, .8), (400, .5), (5000, .9), (5000, 0.)):
        errors = []
        for _ in range(60):
            a, b = (rng.integers(0, 1 << 64, n, np.uint64) for _ in range(2))
            same = round(2 * share * n / (1 + share))
            b[:same] = a[:same]
            equal = (H._registers(np.unique(a)) == H._registers(np.unique(b))).mean()
            chance = H._chance(np.array([n]))[0]
            errors.append((equal - chance) / (1 - chance) - same / (2 * n - same))
        assert abs(np.mean(errors)) < .03 and np.std(errors) < 1.6 * (.25 / min(n, H.BUCKETS)) ** .5
