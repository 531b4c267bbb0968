"""Quality scores of documents by regularised quadratic discriminant analysis.

Each class of labelled documents becomes a normal distribution over statistics of the text:
its mean, and its covariance shrunk towards that of all classes. A document's score is the
difference of its log densities under the two, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.encoding import slices, utf8
from crawlkit.llm.text import BLANKS, stored
from crawlkit.workers import ship


def _bytes(characters: str) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list(characters.encode())] = True
    return held


BLANK = _bytes(BLANKS)
#: Kinds of characters whose shares of a text are measured.
KINDS = [_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes(".,;:'\"()?-"), _bytes("#*$%&|<>!@^~=+_{}[]\\/`")]
_RANDOM = np.random.default_rng(0)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, on scales on which ordinary texts are spread evenly.

    Words and their length, the shares of each kind of character, lines, repeated neighbours
    and different words. Shares of short texts lean towards zero. A null text is empty.
    """
    data, ends = utf8(texts)
    blank = BLANK[data]

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[ends])

    opens = np.ones(len(data), bool)
    opens[1:] = blank[:-1]
    opens[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(opens & ~blank)
    owner = np.searchsorted(ends, starts, side="right") - 1
    words, repeated, distinct = (np.zeros(len(texts)) for _ in range(3))
    if len(starts):
        place = np.arange(len(data)) - np.maximum.accumulate(np.where(opens & ~blank, np.arange(len(data)), 0))
        prints = np.add.reduceat(np.where(blank, np.uint64(0), _BYTE[data] * _PLACE[place % 64]), starts)
        words = np.bincount(owner, minlength=len(texts))
        again = (prints[1:] == prints[:-1]) & (owner[1:] == owner[:-1])
        repeated = np.bincount(owner[1:][again], minlength=len(texts))
        order = np.lexsort((prints, owner))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(prints[order]) != 0) | (np.diff(owner[order]) != 0)
        distinct = np.bincount(owner[order][new], minlength=len(texts))
    letters = np.diff(ends) - total(blank)
    return np.stack([
        np.log1p(words), np.log1p(letters / np.maximum(words, 1)),
        *[np.log(0.003 + total(kind[data]) / (letters + 50)) for kind in KINDS],
        np.log(0.01 + total(data == 10) / (words + 10)), np.log(0.01 + repeated / (words + 10)),
        np.log1p(distinct) / np.log(words + 2),
    ], axis=1)


@dataclass
class Discriminant:
    """Two normal distributions, each with the inverse Cholesky factor of its covariance, and a calibration."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, shrinkage: float, floor: float = 1e-3) -> Discriminant | None:
        """Learns from statistics and 0/1 labels; None unless both labels occur.

        A class covariance gives up ``shrinkage`` of itself for the one within all classes,
        more if the class has few rows; ``floor`` is added to every variance.
        """
        if len(set(labels)) < 2:
            return None
        centre, scale = rows.mean(0), rows.std(0) + 1e-9
        rows = (rows - centre) / scale
        groups = [rows[labels == k] for k in (0, 1)]
        spreads = [(apart := g - g.mean(0)).T @ apart for g in groups]
        within, width = sum(spreads) / len(rows), rows.shape[1]
        factors = []
        for group, spread in zip(groups, spreads):
            own = (1 - shrinkage) * len(group) / (len(group) + width)
            covariance = own * spread / len(group) + (1 - own) * within + floor * np.eye(width)
            factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
        found = cls(centre, scale, [g.mean(0) for g in groups], factors)
        found.slope, found.shift = calibration(found.margins(rows * scale + centre), labels)
        return found

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log density under label 1 minus that under label 0."""
        rows = (rows - self.centre) / self.scale
        density = [np.log(np.diag(f)).sum() - (((rows - m) @ f.T) ** 2).sum(1) / 2 for m, f in zip(self.means, self.factors)]
        return density[1] - density[0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return sigmoid(self.slope * self.margins(rows) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def calibration(margins: np.ndarray, labels: np.ndarray, prior: float = 1e-2, steps: int = 100) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    unit = np.median(np.abs(margins)) + 1e-9
    x = np.stack([np.clip(margins / unit, -20, 20), np.ones(len(margins))], axis=1)
    weights = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + prior * np.eye(2), x.T @ (p - labels) + prior * weights)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return max(float(weights[0]), 1e-3) / unit, float(weights[1])


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", shrinkage: float = 0.3,
                  fit_rows: int = 200_000) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every document: how likely its label is 1.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` the known ``label`` of some ``doc_id``.
    The model is fitted on all labelled documents, or on about ``fit_rows`` of them drawn by a
    hash of the id. A null text is scored as an empty one. Unless both labels are known,
    every score is the share of label 1, and 0.5 without any label.
    """
    ship()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                found = text_statistics(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], ["doc_id", "statistics"])
                at += len(texts)

    statistics = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, "doc_id long, statistics array<double>"))
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, fit_rows / max(known.count(), 1)))
    fitted = statistics.join(known.filter(drawn), "doc_id").select("statistics", "label").toPandas()
    marks = fitted["label"].to_numpy()
    model = Discriminant.fit(np.stack(fitted["statistics"]), marks, shrinkage) if len(fitted) else None
    if model is None:
        return statistics.select("doc_id", F.lit(float(marks.mean()) if len(marks) else 0.5).alias("score"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return statistics.mapInArrow(scored, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned without the labels of one fold, which is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    scores = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
