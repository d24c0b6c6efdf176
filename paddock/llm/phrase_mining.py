"""Phrases of two to four words that occur together more often than apart, per language.

Words that are frequent enough get ids: the commonest their rank, others a
hash that is known to be theirs alone.  Every document is stored as its ids,
and phrases are counted length by length.  A phrase of k words is a pair: its
first k - 1 words, ranked again by how often they occur together, and its last
word.  Pairs of ranks address tiles of a million cells.  A task counts a full
tile with one ``bincount`` and a thin one by sorting its cells.  Pairs without
ranks are counted by their word ids, also sorted.

A phrase can only be frequent if both phrases of one word less inside it are.
They are looked up in a bit filter of bounded size; it lets some rare phrases
through, but holds no frequent one back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import read_table, stored
from paddock.llm.word_hashes import scramble
from paddock.llm.word_lists import fold_table, word_lists

WORDS = fold_table(b" \t", b".,;:!?\n\x0b\x0c\r")
BREAK = b"\xff"
LONGEST = 4
RANKS = 1 << 16
TILE = 1 << 10
RANKED_BYTES = 64  # longer words get no rank, which bounds what every task holds
WORDS_AT_ONCE = 1 << 19
FILTER_BITS = (1 << 16, 1 << 28)
HASHED = 1 << 62
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Members:
    """Which 64-bit keys may be in a set: bits at the keys' last places, at most 32 MB of them."""

    def __init__(self, keys: DataFrame | None, column: str = "key"):
        self.bits = np.zeros(FILTER_BITS[0] // 8, np.uint8)
        if keys is None:
            return
        size = min(max(16 * keys.count(), FILTER_BITS[0]), FILTER_BITS[1])
        size = 1 << (size - 1).bit_length()
        place = F.col(column).bitwiseAND(F.lit(size - 1))
        parts = keys.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(32767)).alias("place")).groupBy("part").agg(
            F.bitmap_construct_agg("place").alias("bits"))
        self.bits = np.zeros(size // 8, np.uint8)
        for part, bits in parts.collect():
            self.bits[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.int64(8 * len(self.bits) - 1)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


class WordIds(dict):
    """Ids of the words of one language; -1 for a word that is too rare."""

    def __init__(self, prefix: bytes, ranks: dict[bytes, int], hashed: Members):
        super().__init__(ranks)
        self[BREAK] = -1
        self.prefix, self.hashed, self.any_hashed = prefix, hashed, bool(hashed.bits.any())

    def __missing__(self, word: bytes) -> int:
        if not self.any_hashed:
            return -1
        key = xxhash.xxh64_intdigest(self.prefix + word, 42) & (HASHED - 1) | HASHED
        return key if self.hashed.may_hold(np.array([key]))[0] else -1


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, a) of all words of (lang, text)."""

    def emit(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = [(lang, w.decode(), a) for lang, c in counts.items() for w, a in c.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "a"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                own = counts.setdefault(lang, Counter())
                for words in word_lists(text.as_py(), WORDS):
                    own.update(words)
                    del own[BREAK]
                if sum(map(len, counts.values())) >= WORDS_AT_ONCE // 2:
                    yield emit(counts)
                    counts = {}
        if any(counts.values()):
            yield emit(counts)

    return docs.mapInArrow(count, "lang string, word string, a long").groupBy("lang", "word").agg(F.sum("a").alias("a"))


def with_ids(counts: DataFrame, least: int, ranks: int) -> tuple[DataFrame, str]:
    """The frequent words with their ids, and the salt of the hashed ones.

    A salt is only used if no other word, frequent or not, has the hash of a
    frequent word without a rank.
    """
    frequent = counts.where(F.col("a") >= least)
    top = stored(frequent.where(F.octet_length("word") <= RANKED_BYTES).orderBy(F.desc("a"), "lang", "word").limit(ranks))
    ranked = top.withColumn("id", F.row_number().over(Window.orderBy(F.desc("a"), "lang", "word")).cast("long") - 1).drop("a")
    words = stored(frequent.join(ranked, ["lang", "word"], "left"))
    if words.where("id is null").isEmpty():
        return words, ""
    for salt in map(str, range(100)):
        hashed = F.xxhash64(F.concat(F.lit(salt), F.lit("\n"), "lang", F.lit("\n"), "word")).bitwiseAND(F.lit(HASHED - 1)).bitwiseOR(F.lit(HASHED))
        own = words.where("id is null").select(hashed.alias("id"), F.lit(1).alias("own"))
        clash = counts.select(hashed.alias("id")).join(own.distinct(), "id", "left_semi").groupBy("id").count().where("count > 1")
        if clash.isEmpty():
            return words.withColumn("id", F.coalesce("id", hashed)), salt
    raise RuntimeError("no salt tells all frequent words apart")


def encoded(lang: Column, text: Column, words: DataFrame, salt: str) -> Column:
    """The ids of a text's words in order, with -1 for rare words and between pieces, and at the end."""
    ranks: dict[str, dict[bytes, int]] = {}
    for row in words.where(F.col("id") < RANKS).select("lang", "word", "id").toLocalIterator():
        ranks.setdefault(row["lang"], {})[row["word"].encode()] = row["id"]
    hashed = words.where(F.col("id") >= RANKS)
    hashed = Members(None if hashed.isEmpty() else hashed, "id")

    def compute(langs: pa.Array, texts: pa.Array) -> pa.Array:
        ids: dict[str, WordIds] = {}
        values, ends = [], [0]
        for lang, text in zip(langs.to_pylist(), texts, strict=True):
            if lang not in ids:
                ids[lang] = WordIds(f"{salt}\n{lang}\n".encode(), ranks.get(lang, {}), hashed)
            found = [np.fromiter(map(ids[lang].__getitem__, w), np.int64, len(w)) for w in word_lists(text.as_py(), WORDS)]
            values += [*found, np.array([-1])]
            ends.append(ends[-1] + sum(map(len, found)) + 1)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values) if values else [], pa.int64()))

    return F.arrow_udf(compute, "array<long>")(lang, text)


def phrase_key(words: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each phrase, given as one array for each place."""
    key = np.zeros(len(words[0]), np.uint64)
    for ids in words:
        key = scramble(key * _ODD + ids.astype(np.uint64))
    return key.astype(np.int64)


class Ranked:
    """The commonest phrases of one length; each is a pair of the rank of its first words and its last word."""

    def __init__(self, words: np.ndarray, shorter: Ranked | None):
        self.words = words
        if shorter is not None:
            pairs = shorter.rank(list(words.T[:-1])) * RANKS + words[:, -1]
            self.order = np.argsort(pairs)
            self.pairs, self.shorter = pairs[self.order], shorter

    def rank(self, words: list[np.ndarray]) -> np.ndarray:
        """The rank of each phrase, or -1."""
        if len(words) == 1:
            return np.where(words[0] < RANKS, words[0], -1)
        first, last = self.shorter.rank(words[:-1]), words[-1]
        pair = np.where((first >= 0) & (last < RANKS), first * RANKS + last, -1)
        if not len(self.pairs):
            return np.full(len(pair), -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((pair >= 0) & (self.pairs[at] == pair), self.order[at], -1)


def runs(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(cells, return_counts=True)


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, count) of all different pairs of ranks."""
    tile = (left // TILE) * (RANKS // TILE) + right // TILE
    cell = (left % TILE) * TILE + right % TILE
    full = np.flatnonzero(np.bincount(tile) >= TILE * TILE // 16)
    thin = ~np.isin(tile, full)
    found = [runs(tile[thin] * TILE * TILE + cell[thin])]
    for t in full:
        counts = np.bincount(cell[tile == t], minlength=TILE * TILE)
        held = np.flatnonzero(counts)
        found.append((t * TILE * TILE + held, counts[held]))
    code, n = (np.concatenate(c) for c in zip(*found, strict=True))
    tile, cell = code // (TILE * TILE), code % (TILE * TILE)
    return tile // (RANKS // TILE) * TILE + cell // TILE, tile % (RANKS // TILE) * TILE + cell % TILE, n


def counted(ids: np.ndarray, k: int, ranked: Ranked, frequent: Members | None) -> tuple[list[np.ndarray], np.ndarray]:
    """The different phrases of ``k`` words among word ids, one array for each place, and their counts."""
    n = max(len(ids) - k + 1, 0)
    ok = np.ones(n, bool)
    for j in range(k):
        ok &= ids[j:j + n] >= 0
    if frequent is not None and n:
        held = frequent.may_hold(phrase_key([ids[j:j + n + 1] for j in range(k - 1)]))
        ok &= held[:-1] & held[1:]
    at = np.flatnonzero(ok)
    rank, last = ranked.rank([ids[at + j] for j in range(k - 1)]), ids[at + k - 1]
    tiled = (rank >= 0) & (last < RANKS)
    left, right, n_tiled = tile_counts(rank[tiled], last[tiled])
    at = at[~tiled]
    code = np.zeros(len(at), np.int64)
    for j in range(k):
        words, place = np.unique(ids[at + j], return_inverse=True)
        code = np.unique(code, return_inverse=True)[1] * max(len(words), 1) + place
    _, first, n_sorted = np.unique(code, return_index=True, return_counts=True)
    columns = [np.concatenate([a, ids[at[first] + j]]) for j, a in enumerate([*ranked.words[left].T, right])]
    return columns, np.concatenate([n_tiled, n_sorted])


def frequent_phrases(texts: DataFrame, k: int, ranked: Ranked, frequent: Members | None, least: int) -> DataFrame:
    """(w0, w1, ..., a) of the phrases of ``k`` words that occur ``least`` times or more."""
    names = [f"w{j}" for j in range(k)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch["ids"].flatten().to_numpy(zero_copy_only=False))
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                columns, n = counted(np.concatenate(held), k, ranked, frequent)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*columns, n)], [*names, "a"])
                held, size = [], 0
        if size:
            columns, n = counted(np.concatenate(held), k, ranked, frequent)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*columns, n)], [*names, "a"])

    found = texts.mapInArrow(count, ", ".join(f"{c} long" for c in (*names, "a")))
    return stored(found.groupBy(*names).agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def all_frequent(texts: DataFrame, words: DataFrame, least: int, ranks: int) -> DataFrame:
    """(ids, a) of every frequent word and phrase."""
    ranked, frequent = Ranked(np.arange(RANKS)[:, None], None), None
    found = words.select(F.array("id").alias("ids"), "a")
    for k in range(2, LONGEST + 1):
        phrases = frequent_phrases(texts, k, ranked, frequent, least)
        found = found.union(phrases.select(F.array(*phrases.columns[:-1]).alias("ids"), "a"))
        if k < LONGEST:
            names = phrases.columns[:-1]
            top = phrases.where(F.greatest(*names) < RANKS).orderBy(F.desc("a"), *names).limit(ranks).select(*names).toPandas().to_numpy(np.int64)
            known = ranked.rank(list(top.T[:-1])) >= 0
            ranked = Ranked(top[known], ranked)
            key = F.arrow_udf(lambda *ids: pa.array(phrase_key([np.asarray(i) for i in ids])), "long")
            frequent = Members(phrases.select(key(*names).alias("key")))
    return stored(found)


def scored(phrases: DataFrame) -> DataFrame:
    """(ids, a, l, r, score) by the lowest-scoring cut, without phrases that mostly stand inside a longer one."""
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    size = F.size("ids")
    several = phrases.where(size > 1)
    cuts = several.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).withColumns({
        "first": F.slice("ids", F.lit(1), F.col("k")), "rest": F.slice("ids", F.col("k") + 1, size - F.col("k"))})
    part = lambda name, count: phrases.select(F.col("ids").alias(name), F.col("a").alias(count))
    both = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest").withColumns({"x": exact("a") * 2_000_000, "y": exact("l") + exact("r")})
    lowest = both.groupBy("ids", "a").agg(F.min(F.struct(F.expr("x div y").alias("score"), "k", "l", "r")).alias("cut"))

    inside = several.where(size > 2).select("a", "ids", F.explode(F.sequence(F.lit(2), size - 1)).alias("n")).select(
        "a", "ids", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("at")).select(F.slice("ids", F.col("at"), F.col("n")).alias("ids"), "a")
    longer = inside.groupBy("ids").agg(F.max("a").alias("longer"))
    own = F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * 80)
    return lowest.join(longer, "ids", "left").where(own).select("ids", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, ranks: int = RANKS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of (lang, text).

    Texts are lower-cased (A-Z), split at ``.,;:!?`` and line ends into pieces
    and those at spaces and tabs into words.  ``a`` counts a phrase within
    pieces, ``l`` and ``r`` its two parts at the cut that scores lowest, ``n``
    all words of the language.  ``score`` is two million times a / (l + r).
    Phrases found fewer than ``least`` times, and those that stand inside one
    longer phrase in 80% of their places, are left out.  A null language
    counts as ``und``; null and empty texts hold no word; copies count.  At most
    ``ranks`` words, and as many phrases of each length, are counted by rank.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(word_counts(docs))
    words, salt = with_ids(counts, least, ranks)
    texts = stored(docs.select(encoded(F.col("lang"), F.col("text"), words, salt).alias("ids")))
    found = stored(scored(all_frequent(texts, words, least, ranks)))
    named = found.select("ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id").groupBy("ids").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.join(named, "ids").join(totals, "lang").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
