"""Approximate nearest neighbours by a forest of sorted hash strings.

Every tree gives a vector a long string of bits, each the side of a random hyperplane it lies on, and
is a sorted array of those strings. A query starts at the vectors that share its longest prefixes and
ascends all trees together, one bit at a time, to shorter prefixes with more candidates. It stops once
a vector as near as the k-th best so far would have been met in some tree with the wanted certainty,
so close neighbours are found after few candidates and far ones after many.

Vectors are dealt over shards and queries over blocks; each pair is searched in a task of its own, and
the shards' best are merged."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
DEPTH = 64        # bits of a hash string
MISSED = 0.1      # accepted chance that a neighbour as near as the k-th best is not met
SHARD_ROWS = 10_000
BLOCK_QUERIES = 2_000


def _hash_strings(vectors: np.ndarray) -> np.ndarray:
    """A row of TREES unsigned 64-bit strings for each vector, from hyperplanes with a fixed seed."""
    planes = np.random.default_rng(7).standard_normal((TREES * DEPTH, vectors.shape[1])).astype("f4")
    strings = np.empty((len(vectors), TREES), dtype=np.uint64)
    for at in range(0, len(vectors), 4096):
        sides = vectors[at:at + 4096].astype("f4") @ planes.T > 0
        strings[at:at + 4096] = np.packbits(sides, axis=1).view(">u8")
    return strings


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component that gives every vector the length ``longest``: the largest inner product
    with a query, whose own extra component is 0, is then the smallest angle."""
    spare = np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1))
    return np.column_stack([vectors, np.sqrt(spare)])


def search_forest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int, longest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest found of ``vectors`` for each query: positions of the queries, ids and inner
    products. A vector with the query's own id is no candidate."""
    strings = _hash_strings(_lifted(vectors, longest))
    order = np.argsort(strings, axis=0, kind="stable")
    arrays = np.take_along_axis(strings, order, axis=0).T.copy()
    order = order.T.copy()
    asked = _hash_strings(np.column_stack([queries, np.zeros(len(queries))])).T
    lengths = np.linalg.norm(queries, axis=1) * longest
    by_id = np.argsort(ids, kind="stable")
    own = [by_id[a:b] for a, b in zip(np.searchsorted(ids[by_id], query_ids, "left"),
                                      np.searchsorted(ids[by_id], query_ids, "right"))]
    active = np.arange(len(queries))
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    level = int(np.clip(math.log2(max(1, len(ids) * TREES / (4 * k))), 0, DEPTH - 1))
    met = np.zeros(len(ids), dtype=bool)
    while len(active):
        rest = np.uint64((1 << (DEPTH - level)) - 1)
        low = [np.searchsorted(arrays[t], asked[t][active] & ~rest, "left") for t in range(TREES)]
        high = [np.searchsorted(arrays[t], asked[t][active] | rest, "right") for t in range(TREES)]
        ascend = []
        for at, (q, a, b) in enumerate(zip(active.tolist(), np.array(low).T.tolist(), np.array(high).T.tolist())):
            met[:] = False
            for t in range(TREES):
                met[order[t, a[t]:b[t]]] = True
            met[own[q]] = False
            near = np.flatnonzero(met)
            score = vectors[near] @ queries[q]
            kth = np.partition(score, -k)[-k] if len(near) >= k else -math.inf
            if level and len(near) >= k:
                angle = math.acos(max(-1.0, min(1.0, kth / lengths[q])))
                if (1 - (1 - angle / math.pi) ** level) ** TREES > MISSED:
                    ascend.append(q)
                    continue
            elif level:
                ascend.append(q)
                continue
            near = near[score >= kth - 1e-9 * max(1.0, abs(kth))] if len(near) >= k else near
            exact = (vectors[near] * queries[q]).sum(axis=1)  # the same sum wherever a vector lies
            best = np.lexsort((ids[near], -exact))[:k]
            found[q] = ids[near][best], exact[best]
        active, level = np.array(ascend, dtype=int), level - 1
    rows = [(np.full(len(i), q), i, s) for q, (i, s) in found.items()]
    return tuple(np.concatenate(x) if rows else np.empty(0) for x in (zip(*rows) if rows else [[]] * 3))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``v`` (doubles) and ``norm2`` of the rows that can take part: not those whose vector is
    null, empty, zero or holds a null or non-finite component, nor those without an id."""
    v = F.col("v")
    return (table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.coalesce(F.forall(v, lambda x: F.coalesce(
                (x == x) & (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))), F.lit(False)))
            .withColumn("norm2", F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
            .where("norm2 > 0"))


def nearest_neighbours(table: DataFrame, queries: DataFrame, *, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``table`` with the largest inner product that the
    forest finds: ``query_id``, ``rank`` (from 1), the candidate's id and ``score``.

    Ties go to the smaller id. A row is no candidate for a query with its own id. Vectors that are
    null, zero, or hold null or non-finite components take no part, and only vectors with as many
    components as the query are compared. With fewer than ``k`` candidates all are returned."""
    rows, asked = (usable_vectors(t, id_col, vector_col).withColumn("size", F.size("v"))
                   for t in (table, queries))
    count = rows.agg(F.count("*").alias("n"), F.max("norm2").alias("m")).first()
    shards = max(1, -(-count["n"] // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    longest = math.sqrt(count["m"] or 1.0)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = rows.select("id", "v", "size", dealt(shards).alias("shard"), every(blocks).alias("block"))
    wanted = asked.select("id", "v", "size", every(shards).alias("shard"), dealt(blocks).alias("block"))

    def search(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(own):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids, query_ids = own["id"].to_numpy(), asked["id"].to_numpy()
        at, near, score = search_forest(np.stack(asked["v"]), query_ids, np.stack(own["v"]), ids, k, longest)
        return pd.DataFrame({"query_id": query_ids[at.astype(int)], "id": near, "score": score})

    keys = ["size", "shard", "block"]
    kind = dict(rows.dtypes)["id"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (wanted.groupBy(*keys).cogroup(vectors.groupBy(*keys))
            .applyInPandas(search, f"query_id {kind}, id {kind}, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
