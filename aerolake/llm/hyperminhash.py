"""Near duplicates by HyperMinHash sketches of word shingles.

The hashes of a text's shingles fall into buckets. Of the smallest in each bucket the sketch keeps a
register: its count of leading zeros and the bits that follow. Registers are banded, and texts that
agree in a band meet. Before their full sets are compared, the share of equal registers, less what chance
makes equal, estimates the similarity. Texts that meet are first compared with one of them; only those
that this leaves in different components are compared with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.components import connected_components
from aerolake.session import materialize

BUCKETS_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKETS_BITS
BAND = 5           # registers in a band: of pairs with similarity 0.8, one in 600 million shares none
DEVIATIONS = 5     # standard errors by which an estimate may miss the limit
GROUP_PART = 5_000   # larger groups are split, and every two parts meet in a task of their own
ROWS_AT_ONCE = 50_000
WHOLE_SET = 4_096    # sets of up to so many shingles are compared in full as soon as they meet
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


# ---------------------------------------------------------------------------- sets and sketches
def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * _M1
    x = (x ^ x >> np.uint64(27)) * _M2
    return x ^ x >> np.uint64(31)


def _shingles(text: pa.Scalar, words: int) -> np.ndarray:
    """The sorted hashes of the different shingles of a text."""
    tokens = text.as_buffer().to_pybytes().lower().split() if text.is_valid else []  # of bytes: A-Z only
    codes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    length = min(words, len(codes))
    if not length:
        return codes
    hashes = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        hashes = _mixed(hashes + codes[k:k + len(hashes)])
    return np.unique(hashes)


_EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKETS_BITS)
_PROBES = _mixed(np.arange(1, 1 + 64 * BUCKETS, dtype=np.uint64)).reshape(64, BUCKETS) % np.uint64(BUCKETS)


def _registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty. An empty bucket takes the register of another one, the
    first in an order of its own that is not empty."""
    at = np.searchsorted(hashes, _EDGES)
    full = np.diff(np.r_[at, len(hashes)]) > 0
    least = hashes[np.minimum(at, len(hashes) - 1)] << np.uint64(BUCKETS_BITS) | np.uint64(1)
    low = np.frexp(least.astype(np.float64))[1]           # the place of the leading one, from 1
    low -= (least >> (low - 1).astype(np.uint64)) == 0    # rounding up can add a place
    follows = least << (64 - low).astype(np.uint64) << np.uint64(1) >> np.uint64(64 - MANTISSA_BITS)
    registers = ((64 - low).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | follows.astype(np.uint16)
    missing = np.flatnonzero(~full)
    for probe in _PROBES:
        if not len(missing):
            break
        source = probe[missing].astype(np.int64)
        good = full[source]
        registers[missing[good]] = registers[source[good]]
        missing = missing[~good]
    registers[missing] = registers[np.flatnonzero(full)[0]]
    return registers


def sketches(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 2) -> DataFrame:
    """The id of every row with ``n_shingles``, the size of its set, ``node``, a digest of the set, and
    ``registers``. Rows without words have neither digest nor registers."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("text_key", T.LongType()),
                           T.StructField("n_shingles", T.LongType()), T.StructField("node", T.BinaryType()),
                           T.StructField("registers", T.BinaryType())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, registers = [], [], []
            for text in batch.column(2):
                own = _shingles(text, words)
                size.append(len(own))
                node.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                registers.append(_registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(size, pa.int64()),
                                              pa.array(node, pa.binary()), pa.array(registers, pa.binary())],
                                             names=schema.names)

    return docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_key"), F.col(text_col)).mapInArrow(sketch, schema)


# ---------------------------------------------------------------------------- estimates
_ZEROS = np.arange(64 - BUCKETS_BITS)


def _chance(n: np.ndarray) -> np.ndarray:
    """The share of registers that unrelated sets of ``n`` shingles have in common."""
    load = np.maximum(n[:, None] / BUCKETS, 1)
    by_zeros = (1 - 0.5 ** (_ZEROS + 1)) ** load - (1 - 0.5 ** _ZEROS) ** load
    return (by_zeros ** 2).sum(axis=1) / 2 ** MANTISSA_BITS


def _may_link(equal: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` shingles with so many ``equal`` registers can be similar."""
    least, most = np.minimum(a, b), np.maximum(a, b)
    chance = _chance(least)
    estimate = (equal / BUCKETS - chance) / (1 - chance)
    error = np.sqrt(similarity * (1 - similarity) / np.minimum(least, BUCKETS))
    return (least >= similarity * most - 1e-9) & (estimate >= similarity - DEVIATIONS * error)


def _matrix(column: pa.Array, dtype: type = np.uint16) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


# ---------------------------------------------------------------------------- texts that meet
def _bands(nodes: DataFrame) -> DataFrame:
    """``band``, a hash of some registers, and ``node``, for bands that several nodes have in common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = _matrix(batch.column(1)).astype(np.uint64)
            bands = BUCKETS // BAND
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(registers), 1))
            for k in range(BAND):
                keys = _mixed(keys + registers[:, k:bands * BAND:BAND])
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), batch.column(0).take(
                pa.array(np.repeat(np.arange(len(keys)), bands)))], names=["band", "node"])

    met = nodes.select("node", "registers").mapInArrow(cut, "band long, node binary")  # cheaper to cut twice than to write
    shared = met.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("size")).where("size > 1")
    return materialize(met.join(shared, "band"), "shared-bands")


def _across(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Rows (cell, node, root, n, registers, set) sorted by cell; links between different roots in one cell.

    Once two roots are linked they count as one, so a group gives few links however many of its members are
    similar. Pairs with a set too large to be at hand are given if they may be similar, and are not
    ``sure``."""
    held: list[pa.RecordBatch] = []

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        cell, size = rows["cell"].to_numpy(), rows["n_shingles"].to_numpy()
        node = rows["node"].combine_chunks()
        root = np.unique(np.array(rows["root"].to_pylist(), object), return_inverse=True)[1] if len(rows) else cell
        registers = _matrix(rows["registers"].combine_chunks())
        sets = [np.frombuffer(x.as_buffer(), np.uint64) if x.is_valid else None for x in rows["set"].combine_chunks()]
        whole = np.fromiter((x is not None for x in sets), bool, len(sets))
        found: list[tuple[int, int, bool]] = []
        end = np.searchsorted(cell, cell, side="right")
        for i in np.flatnonzero(end > np.arange(len(cell)) + 1).tolist():
            others = np.arange(i + 1, end[i])
            others = others[root[others] != root[i]]
            if not len(others):
                continue
            equal = (registers[others] == registers[i]).sum(axis=1)
            others = others[_may_link(equal, size[others], np.full(len(others), size[i]), similarity)]
            ready = whole[others] & whole[i]
            found += [(i, j, False) for j in others[~ready].tolist()]
            others = others[ready]
            if len(others):
                has = np.isin(np.concatenate([sets[j] for j in others.tolist()]), sets[i], assume_unique=False)
                both = np.add.reduceat(has.astype(np.int64), np.cumsum(size[others]) - size[others])
                for j in others[both >= similarity * (size[others] + size[i] - both) - 1e-9].tolist():
                    if root[j] != root[i]:
                        found.append((i, j, True))
                        own = root[i:end[i]]
                        own[own == root[j]] = root[i]
        left, right, sure = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([node.take(pa.array(left.copy())), node.take(pa.array(right.copy())),
                                           pa.array(sure.astype(bool))], names=["a", "b", "sure"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            rows = pa.Table.from_batches(held)
            whole = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"][-1].as_py()))  # the last cell may go on
            if whole:
                yield pairs(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield pairs(pa.Table.from_batches(held))


def _unsettled(met: DataFrame, nodes: DataFrame, roots: DataFrame, texts: DataFrame, words: int,
               similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` that share a band but are in different components: links that join these, which are
    ``sure``, and large sets that may be similar."""
    rooted = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (rooted.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.max("size").alias("size"))
             .where("x <> y").select("band", F.ceil(F.col("size") / GROUP_PART).cast("int").alias("parts")))
    cells = (rooted.select("band", "node", "root").join(mixed, "band")
             .withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "root"))
    cells = materialize(cells, "unsettled")
    sets = _sets(cells.select("node").distinct(), nodes.where(F.col("n_shingles") <= WHOLE_SET), texts, words)
    rows = cells.join(nodes.select("node", "n_shingles", "registers"), "node").join(sets, "node", "left")
    return (rows.select("cell", "node", "root", "n_shingles", "registers", "set").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(lambda batches: _across(batches, similarity),
                                                     "a binary, b binary, sure boolean").distinct())


# ---------------------------------------------------------------------------- confirmation
def _estimated(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    @F.arrow_udf(T.BooleanType())
    def may(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        equal = (_matrix(a) == _matrix(b)).sum(axis=1) if len(a) else np.empty(0)
        return pa.array(_may_link(equal, n_a.to_numpy(), n_b.to_numpy(), similarity))

    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("registers").alias(f"registers_{side}"),
                                        F.col("n_shingles").alias(f"n_{side}")), side)
    return pairs.where(may("registers_a", "registers_b", "n_a", "n_b")).select("a", "b")


def _sets(wanted: DataFrame, nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``node`` and its full ``set``, for the ``wanted`` ones of ``nodes``."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_shingles(text, words).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(map(xxhash.xxh3_128_digest, own), pa.binary()),
                                              pa.array(own, pa.binary())], names=["node", "set"])

    keys = nodes.join(wanted, "node", "left_semi").select("text_key").distinct()
    sets = texts.join(keys, "text_key", "left_semi").select("text").mapInArrow(sets_of, "node binary, set binary")
    return materialize(sets.dropDuplicates(["node"]), "shingle-sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar."""
    pairs = materialize(pairs, "near-pairs")

    @F.arrow_udf(T.BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both >= similarity * (len(x) + len(y) - both) - 1e-9)
        return pa.array(out, pa.bool_())

    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, texts, words)
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("set").alias(f"set_{side}")), side)
    return materialize(pairs.where(similar("set_a", "set_b")).select("a", "b"), "near-links")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 2,
                    similarity: float = 0.8) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles``, ``component_id``, the smallest id that
    links reach, and ``kept``, whether that is its own.

    Texts are lower-cased (A-Z) and cut into words at blanks. Two are linked if the Jaccard similarity of
    their sets of different shingles of ``words`` words is ``similarity`` or more; a text of fewer words is
    one shingle. Rows with equal sets count as one until the end, so copies cost nothing. Null texts and texts
    without words are linked with nothing; rows with a null id are linked like others, and null is never
    the smallest id unless a component has no other."""
    marks = materialize(sketches(docs, id_col=id_col, text_col=text_col, words=words), "sketches")
    nodes = materialize(marks.where("node is not null").groupBy("node").agg(
        F.min(id_col).alias("least"), F.first("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "different-sets")
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    met = _bands(nodes)
    stars = met.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(_estimated(stars, nodes, similarity), nodes, texts, words, similarity)
    more = materialize(_unsettled(met, nodes, connected_components(links), texts, words, similarity), "more-links")
    links = links.unionByName(more.where("sure").select("a", "b")).unionByName(
        _confirmed(more.where("not sure").select("a", "b"), nodes, texts, words, similarity))
    roots = connected_components(links)
    rooted = nodes.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(smallest, "root").select("node", "component_id")
    own: Column = F.when(F.col("node").isNull(), F.col(id_col)).otherwise(F.col("component_id"))
    return marks.join(components, "node", "left").select(
        F.col(id_col), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col(id_col)).alias("kept"))
