"""Toxicity as an ordered grade, by cumulative-link regression.

One weight per text feature is shared by all thresholds between grades:
P(grade <= k) = sigmoid(threshold_k - weights . features). Training texts are
labelled toxic or not; among toxic ones the grade follows how much of the
vocabulary typical of toxic texts they hold. Features are words and word beginnings,
so an unseen inflection of a known insult still counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.llm.staging import staged

TRAINING_ROWS = 8_000  # labelled rows to train on, half of them toxic where there are as many
GRADES = 4  # 0: not toxic, 1 to 3: mild to severe
STARTS = range(4, 9)
HASHED = 1 << 20  # features are hashed to so many numbers
LEAST_APART = 20.0  # 4.5 standard errors, so that none of a million features passes by chance
LEAST_RATIO = 4.0
WORDS = re.compile(r"[^\W\d_]+")




def word_features(word: str) -> list[int]:
    """Hashes of the whole word and of its beginnings."""
    return [crc32(f.encode()) % HASHED for f in (f"{word}$", *(word[:n] for n in STARTS if n < len(word)))]


def distinct_words(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def text_features(text: str | None) -> np.ndarray:
    """The distinct features of a text, in order."""
    return np.array(sorted(set(chain.from_iterable(map(word_features, distinct_words(text))))), "i4")


@dataclass
class SeverityModel:
    """A weight per hashed feature and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[word] = float(self.weights[word_features(word)].sum())
        return found

    def above(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade is above 0, above 1, and so on."""
        return sigmoid(sum(map(self._weight, distinct_words(text))) - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def typical_features(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features toxic texts have much more often than others, and which almost only those have."""
    n, m = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    a, b = (np.bincount(feature[toxic[doc] == side], minlength=HASHED) for side in (True, False))
    share = (a + b) / (n + m)
    # squared difference of the shares in standard errors
    apart = (a / n - b / m) ** 2 / np.maximum(share * (1 - share) * (1 / n + 1 / m), 1e-12)
    # Only what toxic texts have counts: in a long text, the rest would drown it.
    typical = (a >= 4) & (apart >= LEAST_APART) & (a / n >= LEAST_RATIO * b / m)
    return typical, typical & (a / n >= 9 * b / m)


def severity_grades(held: np.ndarray, toxic: np.ndarray, grades: int) -> np.ndarray:
    """0 for texts that are not toxic; toxic ones in equal groups by how many marked features they hold."""
    edges = np.quantile(held[toxic], np.arange(1, grades - 1) / (grades - 1))
    return np.where(toxic, 1 + np.searchsorted(edges, held, side="right"), 0)


def fit_severity(
    features: list[np.ndarray], toxic: list[bool], grades: int = GRADES, steps: int = 500, penalty: float = 1e-4
) -> SeverityModel:
    """Fits shared weights and ordered thresholds by gradient descent (Adam).

    Without a toxic example, every text gets grade 0.
    """
    marks, n = np.array(toxic, bool), len(features)
    sizes = np.array([len(f) for f in features], int)
    doc, feature = np.repeat(np.arange(n), sizes), np.concatenate([*features, np.empty(0, "i4")])
    typical, marked = typical_features(doc, feature, marks)
    weights = np.zeros(HASHED)
    if not marks.any() or not typical.any():
        return SeverityModel(weights, np.full(grades - 1, 50.0))
    held = np.bincount(doc[marked[feature]], minlength=n)
    above = severity_grades(held, marks, grades)[:, None] > np.arange(grades - 1)  # is the grade above k?
    chosen = np.flatnonzero(typical)
    doc, feature = doc[typical[feature]], np.searchsorted(chosen, feature[typical[feature]])
    # parameters: weights, the first threshold, logs of the gaps to the next ones
    k = len(chosen)
    x = np.concatenate([np.zeros(k), [1.0], np.zeros(grades - 2)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    order = lambda: x[k] + np.concatenate([[0.0], np.cumsum(np.exp(x[k + 1 :]))])
    for step in range(1, steps + 1):
        score = np.bincount(doc, x[feature], n)
        off = (sigmoid(score[:, None] - order()) - above) / n
        tail = -off.sum(0)[::-1].cumsum()[::-1]
        slope = np.concatenate(
            [np.bincount(feature, off.sum(1)[doc], k) + penalty * x[:k], [tail[0]], tail[1:] * np.exp(x[k + 1 :])]
        )
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        x -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = x[:k]
    return SeverityModel(weights, order())


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label and features of each text."""
    for batch in batches:
        features = [text_features(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.int32()))], names=["toxic", "features"])


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows: int = TRAINING_ROWS,
) -> SeverityModel:
    """Trains on at most ``rows`` labelled texts, up to half of them toxic.

    Labels that are null, or whose document is missing, are ignored.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("labelled")).agg(
        F.max(F.col(label_col)).cast("int").alias("toxic")
    )
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
    known = staged(known.join(texts.select("labelled"), "labelled", "left_semi"), "severity")
    sides = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("labelled")).limit(rows // 2) for side in (0, 1)]
    chosen = sides[0].unionByName(sides[1])
    found = (
        texts.join(F.broadcast(chosen), "labelled")
        .select("toxic", "text")
        .mapInArrow(described, "toxic int, features array<int>")
        .toArrow()
    )
    sample = zip(found.column("features"), found.column("toxic").to_pylist(), strict=True)
    texts_once = {(np.asarray(f.values, "i4").tobytes(), t == 1) for f, t in sample}
    features, toxic = zip(*sorted(texts_once), strict=True) if texts_once else ((), ())
    return fit_severity([np.frombuffer(f, "i4") for f in features], list(toxic))


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its expected severity and whether it is toxic at all.

    Returns ``id_col``, ``severity`` (expected grade, 0 to 3), ``grade`` (the
    most fitting one) and ``toxic`` (a grade above 0 is likelier than not). A
    null or empty text is graded as one without words. Repeated and missing
    ids keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [shared.value.above(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([round(float(p.sum()), 6) for p in above], pa.float64()),
                    pa.array([int((p >= 0.5).sum()) for p in above], pa.int32()),
                    pa.array([bool(p[0] >= 0.5) for p in above], pa.bool_()),
                ],
                names=["id", "severity", "grade", "toxic"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(graded, "id long, severity double, grade int, toxic boolean").withColumnRenamed("id", id_col)
