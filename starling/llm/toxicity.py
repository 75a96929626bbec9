"""Toxic passages by maximum-scoring segment search.

Every word scores its log-odds of standing in a toxic text. The odds are
smoothed by Dirichlet priors that follow the word's beginnings: a rare word
is judged by its first six letters, those by the first five, and so on, so
unseen endings of a known stem count too. A word scores wherever it stands, so
a passage is found however often its words stood before, and a constant is
taken off so that ordinary text drifts downwards.

One linear scan over a text finds all maximal segments: runs of words that
score higher than any of their parts or extensions. By the extreme-value law
of such segments, ``scale * score - ln(words)`` says how surprising the best
one is in ordinary text of that length, and a logistic curve, fitted on
labelled texts that the word scores have not seen, turns this into a
probability.

Words are counted in hash bins, so the model has a fixed size and each task
gets it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tokens import by_size

BINS = 1 << 20
STEMS = (4, 5, 6)
CACHE_WORDS = 300_000
#: ASCII punctuation, control characters and blanks part words; A-Z are lower-cased.
CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(CLEAN).split()


def word_bins(words: list[bytes]) -> np.ndarray:
    """For each word the hash bins of its stems and of itself, a row each; short words repeat their own bin."""
    levels = [*(np.fromiter((crc32(w[:k]) for w in words), np.uint32, len(words)) for k in STEMS), np.fromiter(map(crc32, words), np.uint32, len(words))]
    return np.stack(levels, axis=1) & np.uint32(BINS - 1)


@dataclass
class ToxicityModel:
    """Counts of toxic and other texts by hash bin, and the curve from segment scores to probabilities."""

    toxic: np.ndarray
    other: np.ndarray
    share: float
    prior: float
    drift: float
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self.known: dict[bytes, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def log_odds(self, words: list[bytes]) -> np.ndarray:
        bins, share = word_bins(words), np.full(len(words), self.share)
        for k in range(bins.shape[1]):
            new = np.ones(len(words), bool) if k == 0 else bins[:, k] != bins[:, k - 1]
            toxic, other = self.toxic[bins[:, k]], self.other[bins[:, k]]
            share = np.where(new, (toxic + self.prior * share) / (toxic + other + self.prior), share)
        return np.log(share / (1 - share)) - np.log(self.share / (1 - self.share))

    def word_scores(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """The scores of each text's words, in order."""
        split = [split_words(t) for t in texts]
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.log_odds(new).tolist(), strict=True))
        for words in split:
            yield np.fromiter(map(self.known.__getitem__, words), np.float64, len(words)) - self.drift

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self.scale * best - np.log(np.maximum(words, 1))

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.offset, -500, 500)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in one pass.

    A segment is maximal if all its proper parts score less and no longer
    segment with that property contains it (Ruzzo and Tompa).
    """
    up = scores > 0
    if not up.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], up, [False]]).astype(np.int8)))
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    done: list[tuple[int, int, float]] = []
    open_: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, the last earlier one that starts lower
    floor = np.inf
    for start, end, low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), total[edges[::2]].tolist(), total[edges[1::2]].tolist(), strict=True):
        if low <= floor:  # no earlier segment starts lower, so none can grow any more
            done += [(a, b, h - x) for a, b, x, h, _ in open_]
            open_, floor = [], low
        while True:
            j = len(open_) - 1
            while j >= 0 and open_[j][2] >= low:
                j = open_[j][4]
            if j < 0 or open_[j][3] >= high:
                open_.append((start, end, low, high, j))
                break
            start, low = open_[j][0], open_[j][2]
            del open_[j:]
    return done + [(a, b, h - x) for a, b, x, h, _ in open_]


def _extreme_value_scale(scores: np.ndarray, weight: np.ndarray) -> float:
    """The positive root of ``mean(exp(scale * score)) = 1`` over ordinary words."""
    weight = weight / weight.sum()
    low, high = 0.0, 1.0
    while (weight * np.exp(np.minimum(high * scores, 700))).sum() < 1 and high < 1e3:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if (weight * np.exp(np.minimum(mid * scores, 700))).sum() < 1 else (low, mid)
    return high


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    most_labels: int = 40_000, prior: float = 4.0, drift: float = 0.5,
) -> ToxicityModel:
    """Learn word scores and their calibration from labelled texts.

    At most ``most_labels`` labelled keys are used, chosen by hash; only they
    are broadcast, so the texts are not shuffled. Three quarters of them teach
    the word scores and the rest the calibration. ``prior`` is the Dirichlet
    prior's weight in documents. Without any labels every text scores the same.
    """
    order = F.xxhash64(F.col(key))
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("y"), order.alias("h"))
    chosen = chosen.orderBy("h", key, "y").limit(most_labels)
    texts = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("binary").alias("text"))
    known = texts.join(F.broadcast(chosen), key).select("text", "y", (F.pmod("h", F.lit(4)) == 0).alias("later"))

    def count(batches):
        sums = np.zeros((2, BINS), np.int64)
        for batch in batches:
            for t, y in zip(batch["text"].to_pylist(), batch["y"].to_pylist(), strict=True):
                sums[0 if y else 1, np.unique(word_bins(list(set(split_words(t)))))] += 1
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], names=["bin", "toxic", "other"])

    first, later = known.where(~F.col("later")), known.where("later")
    size = first.agg(F.count(F.when(F.col("y") != 0, 1)), F.count(F.when(F.col("y") == 0, 1))).first()
    counted = first.select("text", "y").mapInArrow(count, "bin long, toxic long, other long")
    rows = counted.groupBy("bin").agg(F.sum("toxic"), F.sum("other")).toPandas().to_numpy(np.int64)  # at most BINS rows
    toxic, other = np.zeros((2, BINS), np.float32)
    toxic[rows[:, 0]], other[rows[:, 0]] = rows[:, 1], rows[:, 2]
    model = ToxicityModel(toxic, other, (size[0] + 1) / (sum(size) + 2), prior, drift)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def ordinary(batches):
        for batch in by_size(batches):
            values, n = np.unique(np.round(np.concatenate(list(shared.value.word_scores(batch["text"].to_pylist()))), 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], names=["score", "n"])

    seen = later.where("y = 0").select("text").mapInArrow(ordinary, "score double, n long").groupBy("score").agg(F.sum("n")).toPandas().to_numpy(float)
    if len(seen):
        model.scale = _extreme_value_scale(seen[:, 0], seen[:, 1])
    points = score_toxicity(later, ["y"], model).select("y", F.round("surprise", 1).alias("x"))
    table = points.groupBy("x").agg(F.sum(F.when(F.col("y") != 0, 1).otherwise(0)).alias("pos"), F.count(F.lit(1)).alias("n")).toPandas()
    slope, offset = _logistic(*(table[c].to_numpy(float) for c in ("x", "pos", "n")))
    return replace(model, slope=slope, offset=offset)


def _logistic(x: np.ndarray, positive: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counts, by Newton steps with a weak prior."""
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.array([0.5, -2.0])
    ridge = np.diag([0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -500, 500)))
        slope = features.T @ (positive - n * p) - ridge @ (beta - np.array([0.5, -2.0]))
        step = np.linalg.solve((features * (n * p * (1 - p))[:, None]).T @ features + ridge, slope)
        beta = beta + np.clip(step, -1, 1)
    return float(max(beta[0], 1e-3)), float(beta[1])


def score_toxicity(docs: DataFrame, keep: list[str], model: ToxicityModel, text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1), ``surprise`` and ``passages`` of each whole text.

    ``passages`` lists the significant segments as word positions and scores:
    those that ordinary text of that length would hold less than once in
    twenty times. NULL and empty texts have no passage and the lowest score.
    """
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("binary").alias("__text"))
    passage = T.StructType().add("start", "integer").add("end", "integer").add("score", "double")
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField("score", T.DoubleType()), T.StructField("surprise", T.DoubleType()), T.StructField("passages", T.ArrayType(passage))])
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        for batch in by_size(batches, "__text"):
            sizes, best, passages = [], [], []
            for scores in m.word_scores(batch["__text"].to_pylist()):
                found = maximal_segments(scores)
                sizes.append(len(scores))
                best.append(max((s for _, _, s in found), default=0.0))
                passages.append([{"start": a, "end": b, "score": s} for a, b, s in found if m.surprise(s, len(scores)) > 3])
            surprise = m.surprise(np.array(best), np.array(sizes))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(m.probability(surprise)), pa.array(surprise), pa.array(passages, arrow)], names=schema.names)

    return chosen.mapInArrow(run, schema)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row is kept from training: one row in ``folds``, by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0
