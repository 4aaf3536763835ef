"""Document quality from graded ratings: an ordinal (cumulative-link) regression on hashed text.

All grades share one weight per hashed feature; ordered thresholds cut the common score into
grades: P(grade > k) = sigmoid(score - threshold[k]). The model gives an expected grade and the
probability of reaching at least a wanted grade, by which documents are selected.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtally.llm.tables import id_type, map_texts

BUCKETS = 1 << 22      # hashed features
SAMPLE_ROWS = 10_000   # rated documents to learn from, about, where there are more
LEAST_DOCS = 8         # sampled documents that a feature must occur in
STEPS = 150
SHARE_SCALE = 4.0      # value of a share feature that makes up a whole text

# Punctuation separates words; how much of it a text has is told by the share features.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_SIGNS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
_SHARES = np.array([zlib.crc32(b"share %d" % k) % BUCKETS for k in range(len(_SIGNS) + 3)], np.uint32)


@dataclass(frozen=True)
class GradeModel:
    buckets: np.ndarray     # hashed features with a weight, ascending
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold (columns)."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -50, 50)))


def shares(text: bytes, words: list[bytes]) -> np.ndarray:
    """What part of a text is each sign, capital letters, digits and immediately repeated words."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=128)
    repeats = sum(map(operator.eq, words, words[1:]))
    found = np.array([*counts[_SIGNS], counts[65:91].sum() / 4, counts[48:58].sum() / 4, repeats])
    return SHARE_SCALE * np.minimum(found / max(1, len(words)), 1)


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's features: each different word once, then the shares."""
    words = (text or b"").lower().translate(_TO_WORDS).split()
    named = np.unique(np.fromiter(map(zlib.crc32, set(words)), np.uint32) % BUCKETS)
    return np.concatenate([named, _SHARES]), np.concatenate([np.ones(len(named)), shares(text or b"", words)])


def fit(buckets: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, levels: int) -> GradeModel:
    """Maximum likelihood with a slight pull of the weights to zero, by adaptive gradient steps.

    Rare grades weigh more in proportion to the root of their rarity. No weight is positive: a text
    loses its grade by what it contains, never by being short, and nothing makes up for abuse.
    """
    rows = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    columns, value = np.concatenate(buckets), np.concatenate(values)
    used, column, docs = np.unique(columns, return_inverse=True, return_counts=True)
    keep = docs[column] >= LEAST_DOCS
    rows, value = rows[keep], value[keep]
    used, column = np.unique(columns[keep], return_inverse=True)
    n, each = len(grades), np.arange(len(grades))
    share = np.bincount(grades, minlength=levels)
    doc_weight = (n / levels / np.maximum(share, 1))[grades] ** 0.5
    weights, thresholds = np.zeros(len(used)), np.linspace(-1.0, 1.0, levels - 1)
    moved, moved_t = np.full(len(used), 1e-8), np.full(levels - 1, 1e-8)
    edge = np.zeros((n, 1))
    for _ in range(STEPS):
        scores = np.bincount(rows, value * weights[column], minlength=n)
        reach = GradeModel(used, weights, thresholds).reach(scores)
        above = np.concatenate([edge + 1, reach, edge], 1)
        slope = np.concatenate([edge, reach * (1 - reach), edge], 1)
        chance = np.maximum(above[each, grades] - above[each, grades + 1], 1e-9) / doc_weight
        pull = (slope[each, grades] - slope[each, grades + 1]) / chance
        step = np.bincount(column, value * pull[rows], minlength=len(used)) - weights
        step_t = np.array([(slope[:, k + 1] * ((grades == k).astype(int) - (grades == k + 1)) / chance).sum()
                           for k in range(levels - 1)])
        moved += step ** 2
        moved_t += step_t ** 2
        weights = np.minimum(weights + 0.3 * step / np.sqrt(moved), 0)
        thresholds = np.sort(thresholds + 0.3 * step_t / np.sqrt(moved_t))
    return GradeModel(used, weights, thresholds)


def train(docs: DataFrame, ratings: DataFrame, levels: int, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Learn from ``ratings(doc_id, grade)`` with grades 0 to ``levels - 1``.

    Where there are more than about ``sample_rows`` ratings, a sample chosen by the hash of the
    doc_id is used, so what reaches the driver is bounded. Ratings without a grade, or of unknown
    documents, are left out; without any rating, every document gets the same score.
    """
    rated = ratings.where("grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    part = int(2 ** 31 * min(1.0, sample_rows / max(1, rated.count())))
    picked = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 31)) < part)
    sample = docs.select("doc_id", "text").join(picked, "doc_id")

    def produce(texts, grades):
        made = [features(text) for text in texts]
        return {"grade": grades, "buckets": [b.astype(np.uint32).tobytes() for b, _ in made],
                "amounts": [v.astype(np.float32).tobytes() for _, v in made]}

    rows = map_texts(sample, produce, "grade int, buckets binary, amounts binary", ("grade",)).collect()
    if not rows:
        return GradeModel(np.zeros(1, np.uint32), np.zeros(1), np.zeros(levels - 1))
    rows.sort(key=lambda r: r.buckets)
    return fit([np.frombuffer(r.buckets, np.uint32) for r in rows],
               [np.frombuffer(r.amounts, np.float32).astype(float) for r in rows],
               np.array([r.grade for r in rows]), levels)


def scorer(model: GradeModel) -> Callable[[bytes | None], float]:
    """The function that gives a text's score on the common scale."""
    weight_of = dict(zip(model.buckets.tolist(), model.weights.tolist()))
    share_weights = np.array([weight_of.get(int(b), 0.0) for b in _SHARES])

    def total(text: bytes | None) -> float:
        words = (text or b"").lower().translate(_TO_WORDS).split()
        named = {zlib.crc32(word) % BUCKETS for word in set(words)}
        return sum(weight_of[b] for b in named & weight_of.keys()) + float(shares(text or b"", words) @ share_weights)

    return total


def score(docs: DataFrame, model: GradeModel, least_grade: int) -> DataFrame:
    """Grade every document by its whole text.

    Returns ``doc_id, expected_grade`` and ``tail_probability``, the probability of at least
    ``least_grade``. Null and empty texts are graded as texts without words. Repeated rows and null
    doc_ids each keep their row; other columns are ignored.
    """
    total = scorer(model)

    def produce(texts, ids):
        reach = model.reach(np.array([total(text) for text in texts]))
        return {"doc_id": ids, "expected_grade": reach.sum(1), "tail_probability": reach[:, least_grade - 1]}

    return map_texts(docs, produce, f"doc_id {id_type(docs)}, expected_grade double, tail_probability double")


def keep(docs: DataFrame, model: GradeModel, least_grade: int, least_chance: float) -> DataFrame:
    """The documents, with all their columns, that reach ``least_grade`` with at least this chance.

    The decision is taken row by row: nothing is joined or shuffled.
    """
    judge = scorer(model)
    place = docs.columns.index("text")

    def choose(batches):
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            chance = model.reach(np.array([judge(text) for text in texts]))[:, least_grade - 1] if texts else np.zeros(0)
            yield batch.filter(pa.array(chance >= least_chance))

    return docs.mapInArrow(choose, docs.schema)
