"""Grade the toxicity of texts with a cumulative-link (ordered logit) regression.

One set of feature weights is shared by all ordered thresholds: P(grade > k) =
sigmoid(score - cut[k]). Features are sparse: the words of a text and their first letters,
so that inflected forms of a marker count together. The result is the expected grade.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrow import ascii_words, slices_by_length

#: Labelled rows that a model is fitted on, at most, in equal parts from every grade.
TRAINING_ROWS = 20_000

#: Features in a model, at most.
FEATURES = 4_096

#: A feature must be this many times as frequent in graded texts as in clean ones.
LEAST_LIFT = 4.0

SLICE_CHARS = 8_000_000


class SeverityModel(NamedTuple):
    """Features with their weights, and the ascending cuts between grades. Without cuts
    (no labels, or one grade only) every text has the single grade ``lowest``."""

    features: dict[str, int]
    weights: np.ndarray
    cuts: np.ndarray
    lowest: int = 0


def word_features(word: str) -> set[str]:
    """A word of letters, and its stems of four and five letters."""
    return {word, word[:4] + "*", word[:5] + "*"} if len(word) > 4 else {word} if word else set()


def _letters(distinct: pa.Array) -> list[str]:
    return pc.replace_substring_regex(pc.utf8_lower(distinct), r"[^\pL]+", "").to_pylist()


def _text_features(text: pa.Array, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each known feature of each text once: (row, feature number), ordered by row."""
    distinct, codes, ends = ascii_words(text)
    found = [[known[f] for f in word_features(w) if f in known] for w in _letters(distinct)]
    n = np.array([len(f) for f in found], np.int64)
    flat = np.array([i for f in found for i in f], np.int64)
    row = np.repeat(np.arange(len(text)), np.diff(ends, prepend=0))
    hit = n[codes] > 0
    row, codes = row[hit], codes[hit]
    start = np.cumsum(n) - n
    within = np.arange(n[codes].sum()) - np.repeat(np.cumsum(n[codes]) - n[codes], n[codes])
    pairs = np.unique(np.repeat(row, n[codes]) * max(len(known), 1) + flat[np.repeat(start[codes], n[codes]) + within])
    return pairs // max(len(known), 1), pairs % max(len(known), 1)


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``grade`` from 0) covers.

    At most ``training_rows`` labelled rows are used, those with the smallest hash of their
    id in each grade. Null ids, grades and texts take no part.
    """
    graded = labels.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
    grades = sorted(r[0] for r in graded.select("grade").distinct().collect())
    if len(grades) < 2:
        return SeverityModel({}, np.zeros(0), np.zeros(0), *grades)
    parts = [graded.filter(F.col("grade") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows // len(grades)) for g in grades]
    chosen = reduce(DataFrame.unionAll, parts).dropDuplicates(["doc_id"])
    # Two id and grade columns of at most training_rows rows: small enough to send everywhere.
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "grade").checkpoint()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "text", SLICE_CHARS):
                grade = part.column(1).to_numpy()
                distinct, codes, ends = ascii_words(part.column(0))
                row = np.repeat(np.arange(part.num_rows), np.diff(ends, prepend=0))
                pairs = np.unique(row * (len(distinct) or 1) + codes)
                toxic = grade[pairs // (len(distinct) or 1)] > grades[0]
                counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
                by_word = [np.bincount(pairs[t] % (len(distinct) or 1), minlength=len(distinct)).tolist() for t in (toxic, ~toxic)]
                for word, a, b in zip(_letters(distinct), *by_word):
                    for feature in word_features(word):
                        counts[feature][0] += a
                        counts[feature][1] += b
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.string()), *(pa.array([c[i] for c in counts.values()], pa.int64()) for i in (0, 1))],
                    ["feature", "toxic", "clean"],
                )

    n = {r[0]: r[1] for r in sample.groupBy(F.col("grade") > grades[0]).count().collect()}
    if len(n) < 2:
        return SeverityModel({}, np.zeros(0), np.zeros(0), grades[0])
    lift = (F.col("toxic") + 0.5) / n[True] / ((F.col("clean") + 0.5) / n[False])
    best = (
        sample.mapInArrow(counted, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= 3) & (lift >= LEAST_LIFT))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "feature")
        .limit(FEATURES)
    )
    known = {r[0]: i for i, r in enumerate(best.select("feature").collect())}

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "text", SLICE_CHARS):
                row, feature = _text_features(part.column(0), known)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(1), lists], ["grade", "features"])

    rows = sample.mapInArrow(sparse, "grade int, features array<int>").toArrow()
    step = np.searchsorted(grades, rows["grade"].to_numpy())
    lists = rows["features"].combine_chunks()
    row = np.repeat(np.arange(len(step)), pc.list_value_length(lists).to_numpy())
    weights, cuts = ordered_logit(row, lists.flatten().to_numpy(), step, len(known), len(grades))
    return SeverityModel(known, weights, cuts, grades[0])


def ordered_logit(
    row: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_features: int, n_grades: int, penalty: float = 1e-3, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts that maximise the likelihood of grades 0 to ``n_grades - 1`` less an
    L2 penalty, by Adam steps on all rows. (row, feature) pairs say which features are set."""

    def sigmoid(x):
        return 0.5 + 0.5 * np.tanh(x / 2)

    # The cuts are the first one plus the exponentials of the gaps, so they stay in order.
    theta = np.zeros(n_features + n_grades - 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    at = np.arange(len(grade))
    for t in range(1, steps + 1):
        gaps = np.exp(theta[n_features + 1 :])
        cuts = theta[n_features] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(row, theta[feature], minlength=len(grade))
        below = np.column_stack([np.zeros(len(grade)), sigmoid(cuts - score[:, None]), np.ones(len(grade))])
        upper, lower = below[at, grade + 1], below[at, grade]
        p = np.maximum(upper - lower, 1e-12)
        slope = np.zeros_like(theta)
        slope[:n_features] = np.bincount(feature, (upper + lower - 1)[row], minlength=n_features)
        by_cut = np.bincount(grade, upper * (1 - upper) / p, minlength=n_grades)[:-1]
        by_cut -= np.bincount(grade, lower * (1 - lower) / p, minlength=n_grades)[1:]
        slope[n_features] = by_cut.sum()
        slope[n_features + 1 :] = by_cut[::-1].cumsum()[::-1][1:] * gaps
        slope = slope / len(grade) - penalty * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return theta[:n_features], theta[n_features] + np.concatenate(([0.0], np.cumsum(np.exp(theta[n_features + 1 :]))))


def severity(model: SeverityModel, text: str = "text") -> Column:
    """The expected grade of a text. Null and empty texts are scored as texts without any
    known feature."""

    @F.arrow_udf("double")
    def expected(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices_by_length(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_CHARS):
            row, feature = _text_features(part.column(0), model.features)
            score = np.bincount(row, model.weights[feature], minlength=part.num_rows)
            out.append(model.lowest + (0.5 + 0.5 * np.tanh((score[:, None] - model.cuts) / 2)).sum(axis=1))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return expected(F.col(text))
