"""Language identification with a string kernel.

Two texts are alike as far as they share n-grams: the kernel is the number of
n-grams of two to four bytes present in both, over the geometric mean of both
counts (a blended spectrum of presences, hashed into fixed buckets). A few
texts of each language serve as Nystroem landmarks, and one ridge regression
per language is fitted on the kernel values between sampled texts and the
landmarks. A text is scored by matrix products over blocks of texts.

Only the fit is bounded: at most ``SAMPLE_PER_LANGUAGE`` labelled texts of each
language, chosen by a hash of their id, of which ``LANDMARKS_PER_LANGUAGE`` are
landmarks. Every text is scored whole.

Defined results: a NULL text, or one without a letter, is ``und`` with score 0,
as is every text when no labelled text was given. Ties go to the language that
sorts first. Columns other than id, text and language are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.llm.sums import partition_sums
from tablehealth.llm.textarrays import bound_batches, struct_array, text_blocks

SAMPLE_PER_LANGUAGE = 1000
LANDMARKS_PER_LANGUAGE = 32
SIZES = (2, 3, 4)
BUCKETS = 1 << 15
BLOCK_TEXTS = 256
RIDGE = 1e-3
FIT_TASKS = 16
UNKNOWN = "und"

#: ASCII letters and all bytes beyond ASCII stay; anything else separates words.
_LETTERS = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def presence(texts: pa.Array):
    """For each block of texts a matrix with a 1 where an n-gram occurs, and a
    flag for texts that hold a letter."""
    letters = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
    done = 0
    for block in text_blocks(pc.utf8_lower(texts), block_texts=BLOCK_TEXTS):
        data = _LETTERS[block.data]
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
        owner = np.repeat(np.arange(block.size), np.diff(block.bounds))[keep]
        data = data[keep].astype(np.uint32)
        found = np.zeros((block.size, BUCKETS), np.float32)
        code = data
        for size in range(2, max(SIZES) + 1):
            if len(data) < size:
                break
            code = (code[:-1] << np.uint32(8)) | data[size - 1 :]
            whole = owner[: len(code)] == owner[size - 1 :]
            bucket = (code * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(17)
            found[owner[: len(code)][whole], bucket[whole]] = 1
        yield found, np.asarray(letters[done : done + block.size], bool)
        done += block.size


def _normalised(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


class LanguageModel:
    """The languages, and for each the weight of every n-gram bucket: landmark
    presences times regression coefficients, multiplied out once."""

    def __init__(self, languages: list[str], weights: np.ndarray) -> None:
        self.languages = languages
        self.weights = weights.astype(np.float32)


def fit(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from rows of ``labelled`` whose text and language are filled."""
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    order = Window.partitionBy("language").orderBy("draw", "id")
    chosen = (
        rows.select(F.col(id_column).alias("id"), F.col(language).alias("language"), F.xxhash64(id_column).alias("draw"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= SAMPLE_PER_LANGUAGE)
        .select("id", "language", "rank")
    )
    sample = (
        rows.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("text", "language", "rank")
        .repartition(FIT_TASKS)
    )

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(row).astype(np.int32) for found, _ in presence(texts) for row in found])

    marks = (
        sample.where(F.col("rank") <= LANDMARKS_PER_LANGUAGE)
        .select("language", buckets("text").alias("buckets"))
        .collect()
    )
    marks.sort(key=lambda r: (r.language, r.buckets))
    languages = sorted({r.language for r in marks})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    landmarks = np.zeros((len(marks), BUCKETS), np.float32)
    for row, mark in zip(landmarks, marks, strict=True):
        row[mark.buckets] = 1
    landmarks = _normalised(landmarks)
    m, n_languages = len(marks), len(languages)

    def normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((m, m + n_languages))
        spoken = np.array([languages.index(v) for v in batch.column(1).to_pylist()])
        done = 0
        for found, _ in presence(batch.column(0)):
            kernel = (_normalised(found) @ landmarks.T).astype(np.float64)
            targets = np.where(spoken[done : done + len(found), None] == np.arange(n_languages), 1.0, -1.0)
            out += kernel.T @ np.concatenate([kernel, targets], axis=1)
            done += len(found)
        return out.ravel()

    sums = partition_sums(sample, normal_equations, m * (m + n_languages)).reshape(m, -1)
    own = (landmarks @ landmarks.T).astype(np.float64)
    system = sums[:, :m] + RIDGE * np.trace(sums[:, :m]) / m * (own + 1e-3 * np.eye(m))
    return LanguageModel(languages, landmarks.T @ np.linalg.solve(system, sums[:, m:]))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang_pred`` and ``score``
    (0 to 1, from the ridge regression of the winning language)."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        names = np.array([*model.languages, UNKNOWN], object)
        best, score = [], []
        for found, letters in presence(texts):
            if not model.languages:
                letters = np.zeros(len(found), bool)
                values = np.zeros((len(found), 1))
            else:
                values = _normalised(found) @ model.weights
            best.append(np.where(letters, values.argmax(axis=1), len(names) - 1))
            score.append(np.where(letters, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0))
        return struct_array(
            {
                "lang_pred": pa.array(names[np.concatenate(best)], pa.string()),
                "score": np.concatenate(score).astype(float),
            }
        )

    return docs.withColumn("language", language(F.col(text)))
