"""Language-model scores of documents from a log-bilinear model.

The model predicts the next word's class from the two classes before it: each
context class gives a vector, a matrix per position transforms it, and the sum
meets every class's own vector.  It is trained in numpy by noise-contrastive
estimation; for scoring, batched matrix products give all class probabilities,
normalised.  Frequent words are classes of their own.  Others that begin
alike share a class, within which a word has its add-one share of the corpus counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import held_out, read_table
from paddock.llm.word_hashes import hash_words, text_groups
from paddock.session import ensure_checkpoint_dir

CLASSES, SHARED_BITS = 256, 6
OWN = CLASSES - (1 << SHARED_BITS)  # classes of one word each; class 0 is the end of a text
END = 0  # stands for the end token among the word hashes
COMMON = 1 << 20


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by the end token, and where each text begins."""
    words, first = hash_words(texts, SHARED_BITS)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) over all texts, the end token once a text; counted per batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0)):
                words, counts = np.unique(tokens_of(group)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return texts.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def classes_of(words: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The class of each word hash; ``own`` are the sorted hashes of the words with a class each, the end token first."""
    at = np.minimum(np.searchsorted(own, words), len(own) - 1)
    shared = OWN + (words >> np.uint64(64 - SHARED_BITS)).astype(np.int64)
    return np.where(own[at] == words, at, shared)


def contexts(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two before each token; before a text stands the end class."""
    one, two = np.concatenate([[0], classes[:-1]]), np.concatenate([[0, 0], classes[:-2]])[:len(classes)]
    starts = first[:-1]
    one[starts] = 0
    two[starts] = 0
    two[np.minimum(starts + 1, len(classes) - 1)] = 0
    return one, two


def train(seen: np.ndarray, width: int = 24, passes: int = 12, most_batches: int = 128, noise: int = 64, seed: int = 3) -> list[np.ndarray]:
    """Noise-contrastive estimation: tell each next class from classes drawn by frequency, with Adam steps.

    ``seen[256 * one + two, next]`` counts how often each class followed each
    context.  Every pass uses all of these counts, a random part of the contexts
    a step, and weighs all noise classes by their odds instead of drawing some.
    A small corpus gets fewer steps, as more would only learn it by heart.
    """
    rng = np.random.default_rng(seed)
    total, share = float(seen.sum(dtype=np.float64)), seen.sum(0, dtype=np.float64) + 0.5
    share = share / share.sum()
    vectors, own = (rng.normal(0, 0.1, (CLASSES, width)) for _ in range(2))
    params = [vectors, np.eye(width), 0.5 * np.eye(width), own, np.log(share)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    odds = np.log(noise * share)
    found = np.flatnonzero(seen.any(axis=1))
    batches = int(min(max(total // 2048, 1), most_batches)) if len(found) else 0
    for step in range(1, passes * batches + 1):
        if step % batches == 1 or batches == 1:
            parts = np.array_split(rng.permutation(found), batches)
        vectors, near, far, own, bias = params
        rows = parts[(step - 1) % batches]
        one, two, after = rows // CLASSES, rows % CLASSES, seen[rows]
        hidden = vectors[one] @ near + vectors[two] @ far
        scores = (hidden @ own.T + bias - odds).astype(np.float32)
        real = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))  # the odds that a class is no noise
        errors = after - real * (after + after.sum(1, keepdims=True) * (noise * share).astype(np.float32))
        d_hidden = errors @ own
        grads = [np.zeros_like(vectors), vectors[one].T @ d_hidden, vectors[two].T @ d_hidden, errors.T @ hidden, errors.sum(0)]
        np.add.at(grads[0], one, d_hidden @ near.T)
        np.add.at(grads[0], two, d_hidden @ far.T)
        rate = 0.02 * (1 - step / (passes * batches + 1))
        for p, g, (m, v) in zip(params, grads, moments, strict=True):
            g *= batches / total
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return params


def log_probabilities(params: list[np.ndarray]) -> np.ndarray:
    """table[one, two, next]: normalised log10 probability of every class after every context."""
    vectors, near, far, own, bias = (p.astype(np.float32) for p in params)
    table = np.empty((CLASSES, CLASSES, CLASSES), np.float32)
    for one in range(CLASSES):
        scores = (vectors[one] @ near + vectors @ far) @ own.T + bias
        scores -= scores.max(axis=1, keepdims=True)
        table[one] = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / math.log(10)
    return table


def followers(texts: DataFrame, own: np.ndarray) -> DataFrame:
    """(triple, count) over all texts: how often a class followed the two before it.

    ``triple`` is 65536 * one before + 256 * two before + class.  Counted per task before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            triples, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(triples), pa.array(counts)], ["triple", "count"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            for group in text_groups(batch.column(0)):
                words, first = tokens_of(group)
                classes = classes_of(words, own)
                one, two = contexts(classes, first)
                waiting.append(((one * CLASSES + two) * CLASSES + classes).astype(np.int32))
                if sum(map(len, waiting)) > 1 << 23:
                    yield counted()
                    waiting.clear()
        if waiting:
            yield counted()

    return texts.select("text").mapInArrow(count, "triple int, count long").groupBy("triple").agg(F.sum("count").alias("count"))


def follower_counts(texts: DataFrame, own: np.ndarray) -> np.ndarray:
    """The counts of ``followers`` as the matrix that ``train`` takes; its size does not depend on the texts."""
    found = followers(texts, own).toArrow()
    seen = np.zeros(CLASSES ** 3, np.float32)
    seen[found["triple"].to_numpy()] = found["count"].to_numpy()
    return seen.reshape(-1, CLASSES)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of (doc_id, text), learnt from the rows of ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (log10 of the
    text's probability by add-one word frequencies) and score (by the model).
    A null text is an empty one: the end token alone.  Word counts and the
    model's parameters are learnt from all of ``training``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()

    # Words that make up at least a millionth of the tokens: at most COMMON of them.
    common = counts.where(F.col("count") >= max(total / COMMON, 1)).toPandas()
    words, seen = common["word"].to_numpy(np.int64).view(np.uint64), common["count"].to_numpy(np.int64)
    order = np.argsort(words)
    words, seen = words[order], seen[order]
    top = np.lexsort((words, -seen))
    top = top[words[top] != END][:OWN - 1]
    own = np.concatenate([[END], np.sort(words[top])]).astype(np.uint64)
    shared = counts.where(~F.col("word").isin([int(w) for w in own.view(np.int64)])).groupBy(
        F.shiftrightunsigned("word", 64 - SHARED_BITS).alias("k")).agg((F.sum("count") + F.count(F.lit(1))).alias("n")).collect()
    class_size = np.ones(CLASSES)
    for k, n in shared:
        class_size[OWN + k] = n + 1
    class_size[:OWN] = 1.0
    params = train(follower_counts(training, own))
    tables: list[np.ndarray] = []  # each worker multiplies it out

    def score(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(log_probabilities(params))
        columns: list[list] = [[], [], [], [], []]
        for group in text_groups(texts):
            tokens, first = tokens_of(group)
            classes = classes_of(tokens, own)
            at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
            found = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
            logs = np.where(found, np.log10(seen[at] + 1.0), 0) if len(words) else np.zeros(len(tokens))
            one, two = contexts(classes, first)
            model = tables[0][one, two, classes] - np.log10(class_size[classes]) + np.where(classes >= OWN, logs, 0)
            sums = [np.add.reduceat(x, first[:-1]) for x in (found.astype(np.int64), logs, model.astype(np.float64))]
            rare = tokens.view(np.int64)
            for column, values in zip(columns, [np.diff(first), *sums], strict=False):
                column.extend(values.tolist())
            columns[4].extend(rare[a:b][~found[a:b]] for a, b in zip(first[:-1], first[1:], strict=True))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_tokens", "known", "logs", "model", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.arrow_udf(
        score, "n_tokens long, known long, logs double, model double, rare array<long>")(F.col("text")).alias("s")).select("row", "doc_id", "s.*").checkpoint()
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("rare_logs"))
    more = F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learnt from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, docs.where(~held_out(F.col("doc_id"), 7)))
    return scored.withColumn("held_out", held_out(F.col("doc_id"), 7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
