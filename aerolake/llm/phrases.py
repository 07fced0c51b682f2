"""Phrases whose words keep company, mined for each language.

A phrase can only be frequent if all shorter phrases inside it are, so candidates grow word by word: a
position counts only if both phrases of one word less that lie there were frequent. Which ones were is
held as bits of a hash, a set of limited size that can admit too much but never misses one. The
candidates of a passage become a double-array trie. All places of the passage advance through it at
once, one symbol at a time, and the states that end a phrase are counted; the counts are then summed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import materialize, rows_at_once

UNKNOWN_LANGUAGE = "und"
TEXT_AT_ONCE = 4 << 20       # bytes of text that a task holds at one time
TRIE_PHRASES = 1_000_000     # a trie holds up to so many; a passage with more takes several
LANGUAGE_PARTS = 64          # a language's phrases are ranked in so many parts first
MOST_BITS = 30               # a set of hashes takes 128 MB at most
BREAK = b"\n"                # stands between pieces, which no phrase crosses
_SPLIT = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)


# ---------------------------------------------------------------------------- words of texts
class Passage(NamedTuple):
    """Some texts of a language: the different words in them, and at each place the number of its word.
    ``BREAK`` is such a word, too; it lies between pieces and at the ends."""

    lang: str
    names: list[bytes]
    places: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: list[bytes]) -> Passage:
        joined = BREAK.join([b"", *texts, b""]).lower().translate(_SPLIT)  # of bytes: A-Z only
        joined = joined.replace(BREAK, b" \n ")
        ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1
        cells = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(joined)]).dictionary_encode()
        names = [name[:-1] for name in cells.dictionary.to_pylist()]  # each ends with its space
        places = cells.indices.to_numpy()
        return cls(lang, names, places[places != names.index(b"")])  # the first cell is empty

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """At every place the hash of its word in its language, and whether it is a word."""
        return _codes(self.lang, self.names)[self.places], self.places != self.names.index(BREAK)


def _codes(lang: str, words: list[bytes]) -> np.ndarray:
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return (codes ^ np.uint64(xxhash.xxh64_intdigest(lang))) * _STEP


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[Passage]:
    """The texts of a task by language, the longest passage first whenever there is enough text."""
    waiting: dict[str, list[bytes]] = {}
    size: Counter[str] = Counter()
    total = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if text.is_valid:
                data = text.as_buffer().to_pybytes()
                waiting.setdefault(lang, []).append(data)
                size[lang] += len(data)
                total += len(data)
                if total >= TEXT_AT_ONCE:
                    longest = max(waiting, key=size.__getitem__)
                    total -= size.pop(longest)
                    yield Passage.of(longest, waiting.pop(longest))
    for lang, texts in waiting.items():
        yield Passage.of(lang, texts)


def read_passages(docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The texts of ``docs`` as rows of passages with ``n``, their words, so that each text is split only once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, places in _gather(batches):
            yield pa.RecordBatch.from_pydict({
                "lang": [lang], "n": [int(np.count_nonzero(places != names.index(BREAK)))],
                "names": [b" ".join(names)], "places": [places.tobytes()]})

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)), F.col(text_col))
    return materialize(texts.mapInArrow(split, "lang string, n long, names binary, places binary"), "passages")


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Passage]:
    for batch in batches:
        for lang, _, names, places in zip(*batch.columns):
            yield Passage(lang.as_py(), names.as_py().split(b" "), np.frombuffer(places.as_buffer(), np.int32))


def word_counts(passages: DataFrame, *, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` (one word), its hash ``key`` and ``n``, its occurrences, if they are ``least``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, places in _passages(batches):
            n = np.bincount(places, minlength=len(names))
            n[names.index(BREAK)] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names), pa.string()), pa.array(names, pa.binary()).cast(pa.string()),
                 pa.array(_codes(lang, names).view(np.int64)), pa.array(n)],
                names=["lang", "phrase", "key", "n"]).filter(pa.array(n > 0))

    parts = passages.mapInArrow(count, "lang string, phrase string, key long, n long")
    return parts.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


# ---------------------------------------------------------------------------- candidates
class HashSet(NamedTuple):
    """Hashes by two stretches of their leading bits: tells for certain only that one is missing.

    Every task holds the sets, so they are small: 32 to 64 bits for each hash admit at most 4 of 1000 others."""

    size: int
    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> HashSet:
        size = min(MOST_BITS, max(15, (32 * keys.count()).bit_length()))
        place = F.explode(F.array(*[F.shiftrightunsigned(F.shiftleft("key", skip), 64 - size) for skip in (0, size)]))
        rows = (keys.select(place.alias("place"))
                .select(F.shiftright("place", 15).alias("block"), F.col("place").bitwiseAND((1 << 15) - 1).alias("bit"))
                .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator())
        bits = np.zeros((1 << size - 15, 1 << 12), np.uint8)
        for row in rows:
            bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
        return cls(size, bits.reshape(-1))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        held = self._has(keys, 0)
        held[held] = self._has(keys[held], self.size)
        return held

    def _has(self, keys: np.ndarray, skip: int) -> np.ndarray:
        place = keys << np.uint64(skip) >> np.uint64(64 - self.size)
        return self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _longer(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of the phrases that are one word longer than those of ``keys``, by their first word."""
    return (keys[:-1] ^ keys[:-1] >> np.uint64(29)) * _STEP + codes[len(codes) - len(keys) + 1:]


def _frequent(passages: DataFrame, shorter: HashSet, length: int, least: int) -> DataFrame:
    """``key`` of the phrases of ``length`` words with ``least`` occurrences, given the shorter ones."""
    known = passages.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passage in _passages(batches):
            codes, keep = passage.codes()
            keys = codes
            for _ in range(length - 2):
                keys, keep = _longer(keys, codes), keep[:-1] & keep[1:]
            keep &= known.value.may_hold(keys)
            own, n = np.unique(_longer(keys, codes)[keep[:-1] & keep[1:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], names=["key", "n"])

    parts = passages.mapInArrow(count, "key long, n long").repartition("key")  # few keys repeat in a task
    return parts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


# ---------------------------------------------------------------------------- tries
class Trie(NamedTuple):
    """A double array: state ``s`` goes to ``base[s] + symbol`` if ``check`` names ``s`` there.

    A word is two symbols, the digits of its number to the base ``radix``, so that no state has many
    children. ``ends`` is the phrase that ends in a state, or -1."""

    words: dict[str, dict[bytes, int]]
    radix: int
    base: np.ndarray
    check: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, langs: list[str], phrases: list[str]) -> Trie:
        words: dict[str, dict[bytes, int]] = {}
        total = 0
        numbers = []
        for lang, phrase in zip(langs, phrases):
            own = words.setdefault(lang, {})
            row = []
            for word in phrase.encode().split(b" "):
                if word not in own:
                    own[word] = total = total + 1
                row.append(own[word])
            numbers.append(row)
        length = np.fromiter(map(len, numbers), np.int64, len(numbers))
        table = np.zeros((len(numbers), max(length, default=0)), np.int64)
        table[np.arange(table.shape[1]) < length[:, None]] = np.concatenate([[], *numbers])
        return cls.of_numbers(table, total, words)

    @classmethod
    def of_numbers(cls, table: np.ndarray, total: int, words: dict[str, dict[bytes, int]] | None = None) -> Trie:
        """Of different phrases, the rows of ``table``: numbers of words from 1 to ``total``, then zeros."""
        radix = int(np.ceil(np.sqrt(total + 1))) + 1
        arrays = _Arrays(radix)
        state = np.zeros(len(table), np.int64)
        for numbers in table.T:
            on = np.flatnonzero(numbers)
            for symbol in np.divmod(numbers[on], radix):
                state[on] = arrays.add(state[on], symbol)
        ends = np.full(len(arrays.check), -1, np.int32)
        ends[state] = np.arange(len(table))
        return cls(words or {}, radix, arrays.base, arrays.check, ends)

    def end_states(self, lang: str, words: list[bytes]) -> Iterator[np.ndarray]:
        """States at the ends of phrases, of all places of ``words`` at once."""
        own = self.words.get(lang)
        if own:
            yield from self.follow(np.fromiter(map(lambda w: own.get(w, 0), words), np.int64, len(words)))

    def follow(self, numbers: np.ndarray) -> Iterator[np.ndarray]:
        """The same for words given by their numbers, or 0 for those that no phrase has."""
        symbols = np.divmod(numbers, self.radix)
        at = np.flatnonzero(numbers)
        state = np.zeros(len(at), np.int32)
        while len(at):
            for symbol in symbols:
                to = self.base[state] + symbol[at]
                good = self.check[to] == state
                at, state = at[good], to[good]
            yield state[self.ends[state] >= 0]
            inside = at < len(numbers) - 1
            at, state = at[inside] + 1, state[inside]

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """How often each phrase occurs."""
        met = np.concatenate([np.zeros(0, np.int64), *self.follow(numbers)])
        return np.bincount(self.ends[met], minlength=int(self.ends.max()) + 1)


class _Arrays:
    """The arrays while they grow. States with like numbers of children are laid out together, at
    random places until none overlap; those with many get a stretch of their own."""

    def __init__(self, radix: int):
        self.radix, self.random = radix, np.random.default_rng(0)
        self.base = np.zeros(1 + radix, np.int32)
        self.check = np.full(1 + radix, -1, np.int32)

    def add(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Give every state a child for its symbol; returns the children."""
        edge = np.unique(state * self.radix + symbol)
        parent, first, count = np.unique(edge // self.radix, return_index=True, return_counts=True)
        most = 1
        while len(parent):
            own = count <= most if most <= 32 else np.full(len(count), True)
            self._place(parent[own], first[own], count[own], edge % self.radix, most)
            parent, first, count = parent[~own], first[~own], count[~own]
            most *= 2
        return self.base[state] + symbol

    def _place(self, parent: np.ndarray, first: np.ndarray, count: np.ndarray, symbol: np.ndarray, most: int) -> None:
        start, alone = len(self.check), most > 32
        room = len(parent) * self.radix if alone else int(count.sum()) * max(2, most // 2)
        self.base = np.append(self.base, np.zeros(room + self.radix, np.int32))
        self.check = np.append(self.check, np.full(room + self.radix, -1, np.int32))
        while len(parent):
            base = start + (np.arange(len(parent)) * self.radix if alone else self.random.integers(0, room, len(parent)))
            begin = np.cumsum(count) - count
            of = np.repeat(np.arange(len(parent)), count)
            slot = base[of] + symbol[first[of] + np.arange(len(of)) - begin[of]]
            free = np.full(len(slot), False)
            free[np.unique(slot, return_index=True)[1]] = True
            good = np.logical_and.reduceat(free & (self.check[slot] < 0), begin)
            self.base[parent[good]] = base[good]
            self.check[slot[good[of]]] = parent[of[good[of]]]
            parent, first, count = parent[~good], first[~good], count[~good]


def _candidates(passage: Passage, sets: list[HashSet]) -> Iterator[np.ndarray]:
    """The different phrases of two words, of three and so on that the ``sets``, one for each length from one
    word, may hold: the numbers of their words, a row for each phrase."""
    codes, keep = passage.codes()
    keep &= sets[0].may_hold(codes)
    keys = codes
    for length, own in enumerate(sets[1:], 2):
        keys, keep = _longer(keys, codes), keep[:-1] & keep[1:]
        keep &= own.may_hold(keys)
        at = np.flatnonzero(keep)
        at = at[np.unique(keys[at], return_index=True)[1]]
        yield passage.places[at[:, None] + np.arange(length)]


def phrase_counts(passages: DataFrame, words: DataFrame, *, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of 2 to ``longest`` words with ``least`` occurrences.
    ``words`` is the result of ``word_counts`` for the same passages and ``least``."""
    sets = [HashSet.of(words)]
    for length in range(2, longest + 1):
        sets.append(HashSet.of(materialize(_frequent(passages, sets[-1], length, least), "frequent-phrases")))
    known, most = passages.sparkSession.sparkContext.broadcast(sets), TRIE_PHRASES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passage in _passages(batches):
            names, numbers = pa.array(passage.names, pa.binary()), passage.places + 1
            for found in _candidates(passage, known.value):
                for part in (found[i:i + most] for i in range(0, len(found), most)):
                    n = Trie.of_numbers(part.astype(np.int64) + 1, len(names)).counts(numbers)
                    phrases = pc.binary_join_element_wise(*[names.take(pa.array(word)) for word in part.T], b" ")
                    yield pa.RecordBatch.from_arrays([pa.array([passage.lang] * len(n), pa.string()),
                                                      phrases.cast(pa.string()), pa.array(n)], names=["lang", "phrase", "n"])

    return (passages.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


# ---------------------------------------------------------------------------- scores
def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, *, longest: int = 3, least: int = 10, inside: int = 50, top: int | None = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, its occurrences ``a``, those of
    the two parts that it is cut into (``l``, ``r``), all words of the language ``n`` and ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends, then into words. The
    score is a * a / (l * r) in millionths, at the cut where it is lowest. A phrase is left out if a
    longer one that holds it has ``inside`` percent of its occurrences. ``top`` limits the rows of each
    language; None keeps all. A null language counts as ``und``, a null text as empty."""
    passages = read_passages(docs, lang_col=lang_col, text_col=text_col)
    with rows_at_once(docs.sparkSession, 1):  # a passage takes megabytes
        words = materialize(word_counts(passages, least=least), "word-counts")
        found = materialize(phrase_counts(passages, words, longest=longest, least=least), "counted-phrases")
    totals = passages.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.select("lang", "phrase", "n").unionByName(found)

    split = found.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
        _part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    exact = {c: f"cast({c} as decimal(18,0))" for c in "alr"}  # the products may pass 64 bits
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact['l']} * {exact['r']})")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    longer = split.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    longer = longer.withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    held = (longer.groupBy("lang", _part(F.col("at"), F.col("length")).alias("phrase"))
            .agg(F.max("a").alias("longer")))
    kept = (scored.join(held, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = "order by score desc, a desc, phrase"
    if top is not None:  # no part of a language can give more rows than the language
        part = F.expr(f"row_number() over (partition by lang, pmod(xxhash64(phrase), {LANGUAGE_PARTS}) {order})")
        kept = kept.withColumn("place", part).where(F.col("place") <= top)
    ranked = kept.withColumn("rank", F.expr(f"row_number() over (partition by lang {order})"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(  # one row for each language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
