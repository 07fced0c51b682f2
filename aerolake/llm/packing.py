"""Packing tokenised documents into training sequences by vector best fit.

A sequence has room for so many tokens, documents and attention cost (the sum of squared lengths).
Pieces are placed longest first. Each goes to the open sequence that every constraint allows and
whose remaining room, as a weighted norm over the three, is smallest afterwards."""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.tokens import default_vocabulary, encoder


class Room(NamedTuple):
    """What a sequence holds, and how much each kind of remaining room weighs."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


def best_fit(batches: Iterator[np.ndarray], room: Room) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequence and the offset in it of each piece. Lengths must fall, from batch to batch as well.

    Only the sequences that still have room are held in memory. They lie in lists by their free tokens,
    each sorted by free attention cost. The search walks both upwards and stops where one term alone is
    worse than the best sum found."""
    free: list[list[tuple[int, int, int]]] = [[] for _ in range(room.tokens + 1)]
    levels = 0  # bit n is set if free[n] has sequences
    w_tokens, w_docs, w_cost = (w / max(1, cap) ** 2 for w, cap in zip(room.weights, room[:3]))
    opened = 0
    for lengths in batches:
        sequence = np.empty(len(lengths), dtype=np.int64)
        offset = np.empty(len(lengths), dtype=np.int64)
        for i, n in enumerate(lengths.tolist()):
            cost = n * n
            best, found = math.inf, None
            above = levels >> n
            level = n
            while above:
                step = (above & -above).bit_length() - 1
                level += step
                by_tokens = w_tokens * (level - n) ** 2
                if by_tokens >= best:
                    break
                row = free[level]
                for k in range(bisect_left(row, (cost,)), len(row)):
                    left_cost, left_docs, _ = row[k]
                    norm = by_tokens + w_cost * (left_cost - cost) ** 2
                    if norm >= best:
                        break
                    norm += w_docs * (left_docs - 1) ** 2
                    if left_docs and norm < best:
                        best, found = norm, (level, k)
                above >>= step + 1
                level += 1
            if found:
                level, k = found
                left_cost, left_docs, at = free[level].pop(k)
                if not free[level]:
                    levels &= ~(1 << level)
            else:
                level, left_cost, left_docs, at = room.tokens, room.attention, room.documents, opened
                opened += 1
            sequence[i], offset[i] = at, room.tokens - level
            if level > n and left_docs > 1:
                insort(free[level - n], (left_cost - cost, left_docs - 1, at))
                levels |= 1 << (level - n)
        yield sequence, offset


def token_pieces(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 longest: int = 1024, end_id: int = 2, vocabulary: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and, if asked for, ``ids``.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. One with
    more than ``longest`` ids is cut into pieces of that length, of which only the first may be
    shorter."""
    path = vocabulary or default_vocabulary()
    id_field = T.StructField(id_col, docs.schema[id_col].dataType)
    schema = T.StructType([id_field] + [
        T.StructField(n, t) for n, t in (("piece", T.IntegerType()), ("start", T.LongType()),
                                         ("length", T.LongType()), ("ids_crc32", T.LongType()))])
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            rows, of, out = [], [], []
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                first = len(ids) % longest or min(longest, len(ids))
                ends = range(first, len(ids) + 1, longest)
                for k, end in enumerate(ends):
                    start = max(0, end - longest) if k else 0
                    own = ids[start:end]
                    rows.append((k, start, len(own), zlib.crc32(own.tobytes())))
                    of.append(at)
                    if with_ids:
                        out.append(own.astype(np.int32))
            piece, start, length, crc = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            columns = [batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece.astype("int32")),
                       *map(pa.array, (start, length, crc))]
            if with_ids:
                columns.append(pa.array(out, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, room: Room = Room(), *, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in the sequence.

    The pieces are dealt evenly over Spark's partitions, sorted there by falling length, and packed
    independently; each partition leaves at most a few sequences part empty. No sequence breaks a
    constraint. Pieces longer than ``room.longest_piece`` are an error: cut documents to that length."""
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def lengths() -> Iterator[np.ndarray]:
            for batch in batches:
                waiting.append(batch)
                length = batch.column("length").to_numpy()
                if length.max(initial=0) > room.longest_piece:
                    raise ValueError(f"a piece is longer than {room.longest_piece} tokens")
                yield length

        for sequence, offset in best_fit(lengths(), room):
            yield pa.RecordBatch.from_arrays(
                [*waiting.pop().columns, pa.array(sequence + first_id), pa.array(offset)], names=schema.names)

    return (pieces.repartition(F.col(id_col), F.col("piece"))
            .sortWithinPartitions(F.desc("length"), id_col, "piece").mapInArrow(pack, schema))


def pack_documents(docs: DataFrame, room: Room = Room(), *, id_col: str = "doc_id",
                   text_col: str = "text", end_id: int = 2, vocabulary: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Cut every document into pieces and pack them: see ``token_pieces`` and ``pack_pieces``."""
    pieces = token_pieces(docs, id_col=id_col, text_col=text_col, longest=room.longest_piece,
                          end_id=end_id, vocabulary=vocabulary, with_ids=with_ids)
    return pack_pieces(pieces, room, id_col=id_col)
