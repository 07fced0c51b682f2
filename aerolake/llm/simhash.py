"""Near duplicates by SimHash fingerprints, linked through a Gray-order hierarchical index.

A fingerprint is cut into two more blocks than bits may differ, so two linked fingerprints agree in
two blocks at least. Every pair of blocks is a table; fingerprints that agree in both blocks meet in
one group. A group is sorted by Gray rank, which puts fingerprints with shared bits side by side, and
indexed from below: each upper node holds the bits that all below it share. Two nodes are compared by
those bits alone. Too many differences rule out every pair below them at once; so few bits left open
that no pair can differ too much link them all at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.components import connected_components
from aerolake.session import materialize

SEED = 42
FANOUT = 4
GROUP_PART = 20_000    # larger groups are split, and every two parts meet in a task of their own
ROWS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1 << 20


def _fingerprint(text: bytes, words: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes."""
    tokens = text.lower().split()  # of bytes: A-Z only, and blanks 0x20 and 0x09-0x0D
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    ends = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65_536):
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(
            starts[at:at + 65_536].tolist(), ends[at:at + 65_536].tolist())), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 4) -> DataFrame:
    """The id and the 64-bit ``fingerprint`` (as a signed long) of every row's whole text.

    Shingles are ``words`` words joined by blanks, repeats included; a shorter text is one shingle,
    one without words (null too) has fingerprint zero."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        marks = [_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts]
        return pa.array(np.array(marks, dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fingerprint"))


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _children(first: np.ndarray, count: np.ndarray, a: np.ndarray, b: np.ndarray):
    """All pairs of a child of ``a`` and one of ``b``; for a node with itself, each pair once."""
    pairs = count[a] * count[b]
    of = np.repeat(np.arange(len(a)), pairs)
    k = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    x, y = first[a][of] + k // count[b][of], first[b][of] + k % count[b][of]
    keep = (a[of] != b[of]) | (x <= y)
    return x[keep], y[keep]


def _linked(group: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as positions) that connect what is within ``distance`` bits inside each group.
    ``group`` is sorted, and ``codes`` by Gray rank inside each group."""
    nodes = [(group, codes, ~np.zeros_like(codes), None, None, np.arange(len(codes)), np.ones(len(codes), np.int64))]
    while True:
        own, pattern, shared, _, _, start, size = nodes[-1]
        begins = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        if len(begins) == len(own):
            break
        place = np.arange(len(own)) - np.repeat(begins, np.diff(np.r_[begins, len(own)]))
        first = np.flatnonzero(place % FANOUT == 0)
        every = np.bitwise_and.reduceat(pattern | ~shared, first)  # open bits count as either
        some = np.bitwise_or.reduceat(pattern & shared, first)
        agreed = np.bitwise_and.reduceat(shared, first) & ~(some & ~every)
        nodes.append((own[first], some & agreed, agreed, first, np.diff(np.r_[first, len(own)]),
                      start[first], np.add.reduceat(size, first)))
    roots = np.flatnonzero(nodes[-1][6] > 1)
    waiting = [(len(nodes) - 1, roots, roots)]
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        _, pattern, shared, first, count, start, size = nodes[level]
        both = shared[a] & shared[b]
        differ = np.bitwise_count((pattern[a] ^ pattern[b]) & both).astype(np.int64)
        sure = differ + np.bitwise_count(~both) <= distance
        for x, y in ((a[sure], b[sure]), (b[sure], a[sure])):  # the first of one node to all of the other
            n = size[y]
            of = np.repeat(np.arange(len(y)), n)
            left.append(start[x][of])
            right.append(start[y][of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n))
        maybe = (differ <= distance) & ~sure
        if level and maybe.any():
            a, b = a[maybe], b[maybe]
            for at in range(0, len(a), PAIRS_AT_ONCE // FANOUT ** 2):
                part = slice(at, at + PAIRS_AT_ONCE // FANOUT ** 2)
                waiting.append((level - 1, *_children(first, count, a[part], b[part])))
    return np.concatenate(left), np.concatenate(right)


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links connect it to."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _search(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Rows (group, fingerprint) sorted by group; links between different fingerprints."""
    groups, codes = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(group: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((_gray_rank(code), group))
        group, code = group[order], code[order]
        root = _spanning(len(code), *_linked(group, code, distance)) if len(code) else np.empty(0, int)
        child = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(code[child].view(np.int64)),
                                           pa.array(code[root[child]].view(np.int64))], names=["a", "b"])

    for batch in batches:
        groups = np.concatenate([groups, batch.column(0).to_numpy()])
        codes = np.concatenate([codes, batch.column(1).to_numpy().view(np.uint64)])
        if len(groups) >= ROWS_AT_ONCE:
            whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
            yield links(groups[:whole], codes[:whole])
            groups, codes = groups[whole:], codes[whole:]
    yield links(groups, codes)


def fingerprint_links(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``distance``
    bits of each other. Where many are close together, links that others imply are left out."""
    blocks = distance + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    tables = [np.uint64(x | y).astype(np.int64).item() for x, y in combinations(masks, 2)]
    keyed = marks.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in tables])).alias("table", "bits"))
    shared = (keyed.groupBy("table", "bits").agg(F.count("*").alias("n")).where("n > 1"))
    parts = F.ceil(F.col("n") / GROUP_PART).cast("int")
    met = (keyed.join(shared, ["table", "bits"])
           .withColumn("parts", parts)
           .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select(F.xxhash64("table", "bits", F.least("own", "other"), F.greatest("own", "other"))
                   .alias("cell"), "fingerprint"))
    # two groups whose cells collide are searched as one, which adds no wrong link
    return (met.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda batches: _search(batches, distance), "a long, b long"))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, distance: int = 4) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most ``distance`` differing bits.

    Equal fingerprints are grouped before the search, so copies cost nothing. Rows with a null id
    get a component like any other; null is never the smallest id unless a group has no other."""
    marks = materialize(fingerprints(docs, id_col=id_col, text_col=text_col, words=words), "simhash")
    nodes = marks.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    roots = connected_components(fingerprint_links(nodes, distance)).select(
        F.col("node").alias("fingerprint"), "root")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    component = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marks.join(component, "fingerprint").select(
        F.col(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
