"""Token alignment against the definition, on small made-up rows with odd ones among them."""

import hashlib
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import alignment, queries
from aerolake.llm.tokens import default_vocabulary


def tokens_of(texts):
    """Tokens (id, bytes) of both vocabularies by the libraries that define them."""
    a = Tokenizer.from_file(default_vocabulary().replace(".tiktoken", ".json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in visible]
    byte = {chr(i): i for i in visible} | {chr(256 + k): i for k, i in enumerate(hidden)}
    for text in texts:
        one = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        two = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
               for i in b.encode(text or "")]
        whole = b" " + (text or "").encode()
        yield (one, two) if text and all(b"".join(x for _, x in t) == whole for t in (one, two)) else ([], [])


def aligned(one, two):
    spans = []
    for tokens in (one, two):
        at, own = 0, []
        for i, data in tokens:
            own.append((at, at + len(data), i))
            at += len(data)
        spans.append(own)
    links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for _, e, i in own if lo < e <= hi) for own in spans)
              for lo, hi in zip([0, *ends], ends)]
    return links, groups


def test_alignment(spark, tmp_dir):
    rnd = random.Random(4)
    parts = ["hello", "World", "naïve", "日本語", "\n", "\t", "🙂", "12345", "re-do", "don't", "Éa", "x" * 9, " ", "ß", "  "]
    # made-up texts; some quote marks of the vocabularies or hold the sign that stands for a blank
    texts = ["".join(rnd.choice(parts) + rnd.choice(["", " ", " "]) for _ in range(rnd.randint(1, 40))) for _ in range(80)]
    texts += [None, "", " ", "a <|endoftext|> b <s> </s> <0x41>", "under▁score", "é ﬁ \x00 \x7f", "語" * 400, "\r\n a"]
    texts += texts[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: r for r in queries.tokenizer_alignment(spark, tmp_dir).collect()}
    own = [(len(one), len(two), *aligned(one, two)) for one, two in tokens_of(texts)]
    count = Counter(link for _, _, links, _ in own for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    assert len(got) == len(texts)
    for i, (n_a, n_b, links, groups) in enumerate(own):
        want = (i, n_a, n_b, len(groups), len(links), sum(count[x] == most[x[1]] for x in links),
                sum(count[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert tuple(got[i]) == want, texts[i]


def test_repeated_ids_and_shuffled_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "one two"), (None, "three"), (7, "one two"), (7, None)], "doc_id long, text string")
    results = []
    for most in (alignment.BROADCAST_PAIRS, 0):
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most)
        groups = alignment.materialize(alignment.token_groups(docs))
        rows = alignment.score_links(groups, alignment.link_counts(groups)).drop("row")
        results.append(sorted(map(str, rows.collect())))
    assert results[0] == results[1] and len(results[0]) == 4
    assert alignment.token_groups(docs.where(F.lit(False))).count() == 0


def test_memory_does_not_grow_with_the_texts():
    both = alignment._Vocabularies(default_vocabulary(), alignment.default_pieces())
    sizes = lambda: {name: len(held) for name, held in vars(both).items() if isinstance(held, (dict, list, set))}
    before = sizes()
    assert both.aligned("one two three")[0] == 3
    assert sizes() == before
