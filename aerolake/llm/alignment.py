"""Tokens of two vocabularies aligned in the same texts, for moving a model from one to the other.

Each text is encoded whole by both: vocabulary A splits text into bytes, vocabulary B into pieces that
mark a blank before a word. The offsets where tokens of both end cut the tokens into groups, and tokens
whose bytes overlap are linked."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.tokens import default_vocabulary, encoding
from aerolake.session import materialize

OUTPUT_AT_ONCE = 8 << 20     # characters of groups that a task holds
BROADCAST_PAIRS = 2_000_000  # up to so many counts are sent to every task, more are shuffled
B_BITS = 32                  # a pair of ids is one number, with the id of B in the lower bits


def default_pieces() -> str:
    """The vocabulary of 32,000 pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Vocabularies:
    """Both vocabularies, loaded once in each process."""

    def __init__(self, a: str, b: str):
        self.a, self.b = encoding(a), sentencepiece.SentencePieceProcessor(model_file=b)
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int32) for x in (a_bytes, self.b_bytes))
        # ids as text after the sign that separates them: a comma, or the one that opens their side of a group
        most = max(len(a_bytes), len(self.b_bytes))
        self.names = [sign + str(i) for sign in ",;|" for i in range(most)]
        self.signs = most * np.arange(3)

    def aligned(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """The numbers of tokens, the groups and the links of a text; none where its tokens change it."""
        whole = b" " + text.encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if not text or b"".join(map(self.b_bytes.__getitem__, b)) != whole or self.a.decode_bytes(a) != whole:
            return 0, 0, "", np.empty(0, np.int64)
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends_a, ends_b = np.zeros((2, len(whole) + 1), bool)  # for each offset in the text
        ends_a[a_end] = ends_b[b_end] = True
        a_before, b_before = (np.cumsum(x, dtype=np.int32) for x in (ends_a, ends_b))  # tokens that end there or earlier
        ends = np.flatnonzero(ends_a | ends_b)  # up to each of them lie the bytes that one link shares
        links = a[a_before[ends - 1]] << B_BITS | b[b_before[ends - 1]]

        cuts = np.flatnonzero(ends_a & ends_b)  # where groups end
        a_first, b_first = (np.concatenate([[0], before[cuts]]) for before in (a_before, b_before))
        # the ids in order of their groups, in each those of A first
        order = np.empty(len(a) + len(b), np.int64)
        a[a_first[:-1]] += self.signs[1]
        b[b_first[:-1]] += self.signs[2]
        order[np.arange(len(a)) + np.repeat(b_first[:-1], np.diff(a_first))] = a
        order[np.arange(len(b)) + np.repeat(a_first[1:], np.diff(b_first))] = b
        return len(a), len(b), "".join(map(self.names.__getitem__, order.tolist()))[1:], links


@lru_cache(1)
def _load(a: str, b: str) -> _Vocabularies:
    return _Vocabularies(a, b)


def token_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", a_vocabulary: str | None = None,
                 b_vocabulary: str | None = None) -> DataFrame:
    """One row for each row of ``docs``: its id, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    the ``groups`` as text (``a1,a2|b1;a3|b2``: ids of A, then of B) and ``links``, the different pairs
    of linked ids with how many ``times`` each occurs. ``row`` tells rows of equal id apart.

    Vocabulary A encodes a blank and the text, B the text, to which it adds the blank. Marks of either
    vocabulary that a text quotes are ordinary text. A null or empty text has no tokens, nor has one that
    does not come back unchanged from its tokens."""
    paths = a_vocabulary or default_vocabulary(), b_vocabulary or default_pieces()
    counts = ("n_a", "n_b", "n_groups", "n_links")
    link = T.StructType([T.StructField("pair", T.LongType()), T.StructField("times", T.LongType())])
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("row", T.LongType()),
                           *[T.StructField(n, T.LongType()) for n in counts], T.StructField("groups", T.StringType()),
                           T.StructField("links", T.ArrayType(link))])

    def rows_of(ids: pa.Array, first: int, numbers: list, groups: list, pairs: list, times: list) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in (pairs, times)],
                                           names=["pair", "times"])
        table = np.array(numbers, np.int64).reshape(-1, len(counts))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(np.arange(first, first + len(ids))), *map(pa.array, table.T.copy()), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(pa.array(ends), links)], names=schema.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _load(*paths)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            done, held, out = 0, 0, ([], [], [], [])
            for at, text in enumerate(batch.column(1), 1):
                n_a, n_b, groups, links = both.aligned(text.as_py() or "")
                numbers = n_a, n_b, groups.count(";") + 1 if groups else 0, len(links)
                for column, value in zip(out, (numbers, groups, *np.unique(links, return_counts=True))):
                    column.append(value)
                held += len(groups)
                if held > OUTPUT_AT_ONCE or at == batch.num_rows:
                    yield rows_of(batch.column(0).slice(done, at - done), row, *out)
                    row += at - done
                    done, held, out = at, 0, ([], [], [], [])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(align, schema)


def link_counts(groups: DataFrame) -> DataFrame:
    """``pair``, its ``a_id`` and ``b_id``, ``n``, how many links of all texts join the two, and ``best``:
    whether no other id of A has more links with that id of B. ``groups`` as ``token_groups`` gives them."""
    n = groups.select(F.inline("links")).groupBy("pair").agg(F.sum("times").alias("n"))
    ids = n.select("pair", F.shiftright("pair", B_BITS).alias("a_id"),
                   F.col("pair").bitwiseAND((1 << B_BITS) - 1).alias("b_id"), "n")
    return ids.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b_id")))


def score_links(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``groups`` with ``n_best``, each text's links whose pair is ``best``, and ``count_sum``, the sum of
    ``n`` over its links. ``groups`` must be a written table, so that its rows keep their numbers."""
    counts = materialize(counts.select("pair", "n", "best"), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (groups.select("row", F.inline("links")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return groups.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
