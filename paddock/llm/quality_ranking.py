"""Document quality by Bradley-Terry pairwise ranking.

A document's strength is a linear function of features of its text.  It is
learnt from preference pairs (a good document beats a poor one) by logistic
loss on the difference of the two feature vectors.  The decision threshold is
a quantile of the learnt scores.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import held_out, read_table
from paddock.session import discard, stored

SPACE = re.compile(r"[ \t-\r]+")
N_FEATURES = 14


def text_features(text: str | None) -> np.ndarray:
    """Features of a whole text; a null text counts as empty, whose features are those of no word.

    Shares pass through x / (x + c), so that a page which is junk in part
    already stands out from a clean one.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(raw, minlength=256)
    words = (text or "").split()
    n = max(len(words), 1)
    letters = seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum() / 2
    symbols = seen[[35, 36, 37, 38, 42, 60, 62, 64, 94, 95, 126]].sum()
    repeated = sum(map(str.__eq__, words, words[1:]))
    lines = (text or "").split("\n")
    shares = np.array([
        symbols / n,
        seen[124] / n,
        seen[33] / n,
        seen[65:91].sum() / max(letters, 1),
        seen[48:58].sum() / max(len(raw), 1),
        repeated / n,
        1 - len(set(lines)) / len(lines),
        1 - letters / max(len(raw), 1),
    ])
    distinct = len(set(words)) / n
    return np.concatenate([
        shares / (shares + np.array([.02, .02, .02, .1, .02, .02, .05, .2])),
        [distinct, distinct * np.log1p(n) / 10, np.log1p(n) / 10, len(raw) / n / (len(raw) / n + 7), float(not words), min(shares[3], 1.0)],
    ])


def comparison_groups(rows: DataFrame, good: int, poor: int, size: int = 1000, fewest: int = 20) -> DataFrame:
    """(good, poor): features of about ``size`` labelled rows at a time, put one after another.

    Every row (doc_id, good, x) is in a group, dealt by a hash of its id, and is
    compared with all rows of the other label there.  If a label is so rare that
    groups would go without it, its rows join several groups.
    """
    groups = max(1, (good + poor) // size)
    copies = min(groups, -(-fewest * groups // max(1, min(good, poor))))
    rare = F.col("good") == F.lit(good <= poor)
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.when(rare, copies - 1).otherwise(0))))
    together = lambda kept: F.flatten(F.transform(F.sort_array(F.collect_list(F.when(kept, F.struct("doc_id", "x")))), lambda r: r["x"]))
    return dealt.groupBy(F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(groups)).alias("group")).agg(
        together(F.col("good")).alias("good"), together(~F.col("good")).alias("poor"))


def pair_sums(good: np.ndarray, poor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs of a good and a poor row, and the sums of their loss's slope and curvature, in one vector."""
    p = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - poor @ weights, -30, 30)))  # chance that the poor one wins
    q = p * (1 - p)
    slope = p.sum(1) @ good - p.sum(0) @ poor
    mixed = good.T @ q @ poor
    curvature = (good.T * q.sum(1)) @ good + (poor.T * q.sum(0)) @ poor - mixed - mixed.T
    return np.concatenate([[p.size], slope, curvature.ravel()])


def fit_bradley_terry(groups: DataFrame, ridge: float = 1e-4) -> np.ndarray:
    """Weights under which good rows beat poor ones: Newton steps on the logistic loss of all pairs within the groups.

    Tasks add up the pairs of their groups; only these sums reach the driver.
    """
    weights = np.zeros(N_FEATURES)
    for _ in range(25):
        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + N_FEATURES + N_FEATURES ** 2)
            for batch in batches:
                for sides in zip(batch["good"], batch["poor"], strict=True):
                    total += pair_sums(*[side.values.to_numpy().reshape(-1, N_FEATURES) for side in sides], weights)
            yield pa.RecordBatch.from_pydict({"sums": [total.tolist()]})

        pairs, *sums = np.sum([r.sums for r in groups.mapInArrow(add_up, "sums array<double>").collect()] or [[0.0]], axis=0)
        if not pairs:
            break
        slope, curvature = np.array(sums[:N_FEATURES]) / pairs, np.reshape(sums[N_FEATURES:], (N_FEATURES, N_FEATURES)) / pairs
        step = np.linalg.solve(curvature + ridge * np.eye(N_FEATURES), slope - ridge * weights)
        weights = weights + step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return np.round(weights, 9)  # the order of adding up does not show


def features_column(text: Column) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(compute, "array<double>")(text)


def quality_ranker(labelled: DataFrame, decision: float = 0.7) -> Callable[[Column], Column]:
    """A column function text -> score between 0 and 1, learnt from all (doc_id, text, quality) rows.

    Rows may come with ``x``, the features of their text, instead of the text.
    The score quantile that equals the labelled rows' share of poor ones becomes
    ``decision``: documents at or above it count as good.  It is found to one
    row in 100,000.  Without both labels to learn from, every text scores
    ``decision``.
    """
    features = F.col("x") if "x" in labelled.columns else features_column(F.col("text"))
    rows = stored(labelled.select("doc_id", (F.col("quality") == 1).alias("good"), features.alias("x")))
    n_good, n_poor = rows.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    weights, cut, spread = np.zeros(N_FEATURES), 0.0, 1.0
    if n_good and n_poor:
        groups = stored(comparison_groups(rows, n_good, n_poor))
        weights = fit_bradley_terry(groups)
        discard(groups)
        strength = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
        # Between the last row that is to count as poor and the first one above, nearer to that of the rarer label.
        places = [(n_poor - 0.5) / (n_good + n_poor), (n_poor + 0.5) / (n_good + n_poor)]
        (last, first), deviation = rows.select(strength.alias("s")).agg(F.percentile_approx("s", places, 100_000), F.stddev_pop("s")).first()
        cut, spread = last + (first - last) * n_good / (n_good + n_poor), deviation or 1.0
    discard(rows)
    shift = float(np.log(decision / (1 - decision)))

    def score(texts: pa.Array) -> pa.Array:
        strength = np.array([text_features(t.as_py()) @ weights for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(4 * (strength - cut) / spread + shift, -30, 30))), pa.float64())

    return lambda text: F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and verdict for every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where("quality is not null")
    # Features are far smaller than texts, so they are what meets the labels.
    measured = docs.where(~held_out(F.col("doc_id"), 4)).select("doc_id", features_column(F.col("text")).alias("x"))
    rank = quality_ranker(measured.join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), rank(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
