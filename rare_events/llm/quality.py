"""Document quality by a regularised quadratic discriminant.

Every text gives a short vector of transformed statistics: its length, kinds of
characters, word lengths and repetition.  Each class has a mean and a covariance,
the latter shrunk towards its diagonal and the pooled covariance, so that it
stays invertible with few examples.  A score compares the log densities of the
two classes, whose Mahalanobis distances use Cholesky factors computed once.

The statistics are computed once per text in one pass without a shuffle.  Class
moments are sums over all labelled training rows, so they need no sample.

Defined results: null and empty texts have zero statistics and get the score of
that vector; labels of unknown ids and null labels are ignored; without examples
of both classes every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rare_events.llm import words
from rare_events.llm.scratch import Scratch
from rare_events.workers import ship_package


def _kinds() -> list[np.ndarray]:
    byte = np.arange(256)
    upper, lower, digit = (byte >= 65) & (byte < 91), (byte >= 97) & (byte < 123), (byte >= 48) & (byte < 58)
    stops = np.isin(byte, list(b".,;:?'\"-"))
    signs = (byte > 32) & (byte < 127) & ~upper & ~lower & ~digit & ~stops
    return [upper, digit, stops, signs, byte == 10, byte >= 128]


KINDS = _kinds()
STATISTICS = 6 + len(KINDS)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text."""
    data, offsets = words.utf8(column)
    size = np.diff(offsets)
    starts, ends, ranges = words.word_spans(data, offsets)
    hashes, count = words.span_hashes(data, starts, ends), np.diff(ranges)
    owner = np.repeat(np.arange(len(count)), count)
    share = lambda part, whole: np.sqrt(part / np.maximum(whole, 1))
    again = np.zeros(len(hashes), np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])

    def distinct(run: int) -> np.ndarray:
        values, owners = words.runs(hashes, ranges, run)
        keys = np.unique((owners.astype(np.uint64) << np.uint64(54)) | (values >> np.uint64(10)))
        return np.bincount((keys >> np.uint64(54)).astype(np.int64), minlength=len(count))

    length = words.segment_sums((ends - starts).astype(np.float64), ranges)
    return np.column_stack([
        np.log1p(size), np.log1p(count), np.log1p(length / np.maximum(count, 1)), share(words.segment_sums(again, ranges), count),
        share(distinct(1), count), share(distinct(3), np.maximum(count - 2, 1)),
        *[share(words.segment_sums(kind[data].astype(np.int64), offsets), size) for kind in KINDS],
    ])


def _matrix(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))


def _rows(part: pa.RecordBatch) -> np.ndarray:
    return part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _measure(batches):
    for part in words.slices(batches, "text", most_rows=1000):
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), _matrix(statistics(part.column("text")))], ["doc_id", "x"])


def _moments(batches):
    """Per batch and class: number of rows, sums and sums of products."""
    for part in batches:
        x, label = _rows(part), part.column("label").to_numpy(zero_copy_only=False)
        for value in np.unique(label):
            own = x[label == value]
            packed = np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([int(value)], pa.int32()), _matrix(packed[None])], ["label", "m"])


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of both classes, and the log odds before any text is seen."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        density = [-0.5 * ((((x - m) @ f.T) ** 2).sum(axis=1) + d) for m, f, d in zip(self.means, self.factors, self.log_dets)]
        # statistics of one text are not independent, so their evidence is averaged before it is squashed
        odds = (density[1] - density[0] + self.prior) / np.sqrt(x.shape[1])
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_discriminant(labelled: DataFrame, own: float = 0.9, ridge: float = 1e-4) -> Discriminant | None:
    """Fit rows ``label`` (0 or 1), ``x``; ``own`` is the weight of a class's own covariance against the pooled one."""
    parts = labelled.mapInArrow(_moments, "label int, m array<double>").select("label", F.posexplode("m"))
    sums = {0: {}, 1: {}}
    for r in parts.groupBy("label", "pos").agg(F.sum("col").alias("v")).collect():  # two classes, one row per moment
        sums[r.label][r.pos] = r.v
    if not sums[0] or not sums[1]:
        return None
    n, means, spreads = [], [], []
    for label in (0, 1):
        m = np.array([sums[label][i] for i in range(len(sums[label]))])
        n.append(m[0])
        means.append(m[1 : 1 + STATISTICS] / m[0])
        spreads.append(m[1 + STATISTICS :].reshape(STATISTICS, STATISTICS) / m[0] - np.outer(means[-1], means[-1]))
    pooled = (n[0] * spreads[0] + n[1] * spreads[1]) / sum(n)
    factors, log_dets = [], []
    for spread, count in zip(spreads, n):
        weight = own * count / (count + STATISTICS)
        shrunk = weight * spread + (1 - weight) * np.diag(np.diag(pooled)) + ridge * np.eye(STATISTICS)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(log_dets), float(np.log(n[1] / n[0])))


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5, held_out: int = 0) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality``.  Labels of
    the held-out fold are never used.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "quality")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = scratch.keep(rows.mapInArrow(_measure, "doc_id long, x array<double>"), "statistics")
    known = labels.where(F.col("quality").isin(0, 1) & (id_fold(F.col("doc_id"), folds) != held_out)).select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit_discriminant(measured.join(known, "doc_id").select("label", "x"))

    def score(batches):
        for part in batches:
            values = model.scores(_rows(part)) if model and part.num_rows else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(id_fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that the classifier does not reject, all columns kept."""
    gone = score_quality(docs, labels, **options).where("predicted = 0").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
