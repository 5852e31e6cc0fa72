"""A quality classifier over simple statistics of each text.

Random Fourier features approximate a Gaussian kernel over the statistics, so
kernel ridge regression becomes linear: every task adds its labelled rows to
the normal equations, and the driver solves one small system. The raw scores
are then calibrated by isotonic regression over a fixed number of score bins.

Each text is read once; the statistics, some eighty bytes a text, are kept in
the checkpoint folder and serve both the fit and the scoring.

Defined results: a NULL text counts as empty, and empty texts get a score like
any other. Labels that are NULL are left out, and several labels of one id
count as their mean. Without any label every score is 0.5. Other columns of
the input stay as they are, except one named ``quality_score``, which is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehealth.llm.quality_rules import SYMBOLS, TOKEN_KIND, measures
from tablehealth.llm.sums import partition_sums
from tablehealth.llm.textarrays import TextBlock, bound_batches, span_sums, text_blocks
from tablehealth.sources.tables import shared_dir

FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 1e-3
SCORE_BINS = 1000
N_STATISTICS = 11

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def statistics(block: TextBlock) -> np.ndarray:
    """One row of statistics for each text: length, word length, and the
    shares of symbols, capitals, digits, punctuation and repetitions."""
    found = measures(block)
    _, _, firsts = block.words()
    hashes = block.word_hashes()
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = hashes[1:] == hashes[:-1]
    n_words = np.maximum(found["n_words"], 1)
    n_bytes = np.maximum(np.diff(block.bounds), 1)
    lines = block.count(block.data == 0x0A) + 1
    shares = [
        found["n_symbols"] / n_bytes,
        block.count(_UPPER[block.data]) / n_bytes,
        block.count(_DIGIT[block.data]) / n_bytes,
        block.count((TOKEN_KIND == 2)[block.data] & ~SYMBOLS[block.data]) / n_bytes,
        found["n_repeat_words"] / n_words,
        found["n_dup_lines"] / lines,
        span_sums(stutter, firsts) / n_words,
    ]
    columns = [
        np.log1p(found["n_words"]),
        np.log1p(found["word_chars"] / n_words),
        np.log1p(found["n_words"] / lines),
        *[np.sqrt(s) for s in shares],
        (found["n_words"] == 0).astype(float),
    ]
    return np.stack(columns, axis=1)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text as an array column."""
    rows = np.concatenate([statistics(b) for b in text_blocks(texts)])
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def fourier_features(center: np.ndarray, spread: np.ndarray, features: int) -> Callable[[np.ndarray], np.ndarray]:
    """The random feature map of a Gaussian kernel over standardised rows."""
    draw = np.random.default_rng(7)
    directions = draw.normal(size=(len(center), features)) / BANDWIDTH
    phases = draw.uniform(0, 2 * np.pi, features)

    def apply(rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - center) / spread, -8, 8)
        waves = np.cos(scaled @ directions + phases) * np.sqrt(2 / features)
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)

    return apply


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing fit to the share of positives in each bin (pool
    adjacent violators); bins without rows take the value between their neighbours."""
    used = np.flatnonzero(counts)
    pools: list[list[float]] = []
    for i in used:
        pools.append([positives[i], counts[i], 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    values = np.concatenate([np.full(int(n), p / c) for p, c, n in pools])
    return np.interp(np.arange(len(counts)), used, values)


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """The id of each row of ``docs`` with its ``quality_score``, the calibrated
    probability that the label is 1, learnt from the ids in ``labels``."""
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column), text_statistics(F.col(text)).alias("statistics")).checkpoint()
    marks = (
        labels.where(F.col(label).isNotNull())
        .groupBy(F.col(id_column))
        .agg(F.avg(F.col(label).cast("double")).alias("mark"))
    )
    known = rows.join(marks, id_column).select("statistics", "mark")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column(0))
        return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])

    n, *sums = partition_sums(known, moments, 1 + 2 * N_STATISTICS)
    if not n:
        return rows.select(id_column, F.lit(0.5).alias("quality_score"))
    center = np.array(sums[:N_STATISTICS]) / n
    spread = np.sqrt(np.maximum(np.array(sums[N_STATISTICS:]) / n - center**2, 0)) + 1e-3
    features = fourier_features(center, spread, FEATURES)
    size = FEATURES + 1

    def normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        z = features(_matrix(batch.column(0)))
        return np.concatenate([(z.T @ z).ravel(), z.T @ batch.column(1).to_numpy()])

    solved = partition_sums(known, normal_equations, size * (size + 1))
    gram = solved[: size * size].reshape(size, size)
    weights = np.linalg.solve(gram + RIDGE * n * np.eye(size) / size, solved[size * size :])

    def bins(column: pa.Array) -> np.ndarray:
        raw = features(_matrix(column)) @ weights
        return np.clip(raw, 0, 1) * (SCORE_BINS - 1)

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        at = bins(batch.column(0)).round().astype(int)
        marked = np.bincount(at, batch.column(1).to_numpy(), SCORE_BINS)
        return np.concatenate([marked, np.bincount(at, minlength=SCORE_BINS)])

    positives, counts = partition_sums(known, histogram, 2 * SCORE_BINS).reshape(2, SCORE_BINS)
    curve = isotonic(positives, counts)

    @F.arrow_udf("double")
    def calibrated(column: pa.Array) -> pa.Array:
        return pa.array(np.interp(bins(column), np.arange(SCORE_BINS), curve))

    return rows.select(id_column, calibrated("statistics").alias("quality_score"))
