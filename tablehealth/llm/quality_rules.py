"""Rule-based filtering of texts, with an n-gram likelihood ratio as the last rule.

A text first has to pass simple counts: enough words, and not too many of them
in repeated five-word windows. It is then judged by how much likelier its
n-grams are under trusted texts than under the whole corpus. Tokens and token
pairs are hashed into a fixed number of buckets; one multinomial is estimated
from every text, the other from the trusted ones; the mean log ratio over a
text's n-grams is its score, and a fixed threshold decides.

Defined results: a NULL or empty text has no words, a score of 0 and fails the
base rules. Columns other than the id and the text are not read, whatever
their names. Without a trusted text every score is 0 and the base rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.llm.textarrays import (
    SPACE,
    TextBlock,
    bound_batches,
    mix,
    repeated,
    span_sums,
    struct_array,
    text_blocks,
    window_hashes,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
BUCKETS = 1 << 16
MIN_SCORE = -0.15
#: Occurrences added to each bucket's count and to its expected count, so that
#: n-grams seen a few times say little.
PRIOR = 10.0

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: 0: white space, 1: letters, digits and all bytes beyond ASCII, 2: punctuation.
TOKEN_KIND = np.full(256, 1, np.uint8)
TOKEN_KIND[:128] = [0 if SPACE[c] else 1 if chr(c).isalnum() else 2 for c in range(128)]

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def measures(block: TextBlock) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text of a block."""
    starts, ends, firsts = block.words()
    chars = ((block.data & 0xC0) != 0x80) & ~SPACE[block.data]

    breaks = np.flatnonzero(block.data == 0x0A)
    line_starts = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts, len(block.data))[1:]
    line_ends = line_ends - ((line_ends > line_starts) & (block.data[line_ends - 1] == 0x0A))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    owners = block.text_of(line_starts)
    _, later = repeated(block.hashes(line_starts, line_ends), owners)

    windows, at = window_hashes(block.word_hashes(), firsts, WINDOW_WORDS)
    again, _ = repeated(windows, np.searchsorted(firsts, at, "right") - 1)
    steps = np.zeros(len(starts) + WINDOW_WORDS + 1, np.int64)
    steps[at[again]] += 1
    steps[at[again] + WINDOW_WORDS] -= 1
    covered = np.cumsum(steps)[: len(starts)] > 0
    return {
        "n_words": np.diff(firsts),
        "word_chars": block.count(chars),
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(owners[later], minlength=block.size),
        "n_repeat_words": span_sums(covered, firsts),
    }


def ngram_buckets(block: TextBlock, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all tokens and token pairs, and the text each belongs to.
    A token is a run of word characters or a run of punctuation. Pairs of equal
    tokens share one bucket, so stuttering counts whichever words it uses."""
    kind = TOKEN_KIND[block.data]
    new = np.ones(len(kind), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[block.bounds[block.bounds < len(kind)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts, len(kind))[1:]
    token = kind[starts] > 0
    starts, ends = starts[token], ends[token]
    hashes = block.hashes(starts, ends)
    firsts = np.searchsorted(starts, block.bounds)
    pairs, at = window_hashes(hashes, firsts, 2)
    pairs[hashes[at] == hashes[at + 1]] = 0
    owner = np.repeat(np.arange(block.size), np.diff(firsts))
    found = np.concatenate([hashes, mix(pairs)]) % np.uint64(buckets)
    return found.astype(np.int64), np.concatenate([owner, owner[at]])


def ngram_counts(docs: DataFrame, text: str, trusted: str, buckets: int = BUCKETS) -> DataFrame:
    """Occurrences of each n-gram bucket in all texts and in the trusted ones.
    Columns: bucket, n_all, n_trusted. Each task sends one row per bucket."""
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, buckets), np.int64)
        for batch in batches:
            flags = np.asarray(batch.column(1).fill_null(False).to_numpy(zero_copy_only=False), bool)
            done = 0
            for block in text_blocks(batch.column(0)):
                found, owner = ngram_buckets(block, buckets)
                totals[0] += np.bincount(found, minlength=buckets)
                totals[1] += np.bincount(found[flags[done + owner]], minlength=buckets)
                done += block.size
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])], ["bucket", "n_all", "n_trusted"]
        )

    parts = docs.select(F.col(text), F.col(trusted)).mapInArrow(count, "bucket bigint, n_all bigint, n_trusted bigint")
    return parts.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log likelihood ratio of each bucket: its count in trusted texts over the
    count expected from all texts. At most ``buckets`` rows reach the driver."""
    table = np.zeros((2, buckets))
    for bucket, n_all, n_trusted in counts.collect():
        table[:, bucket] = n_all, n_trusted
    if not table[1].any():
        return np.zeros(buckets)
    expected = table[0] * (table[1].sum() / table[0].sum())
    return np.log((table[1] + PRIOR) / (expected + PRIOR))


def judge(docs: DataFrame, text: str, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with a struct column ``verdict``: the measures of each text,
    its score, ``base_failed`` and ``kept``."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf(MEASURES + ", score double, base_failed boolean, kept boolean")
    def verdict(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            found = measures(block)
            buckets, owner = ngram_buckets(block, len(ratios))
            sums = np.bincount(owner, ratios[buckets], minlength=block.size)
            score = sums / np.maximum(np.bincount(owner, minlength=block.size), 1)
            repeats = 100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"]
            failed = (found["n_words"] < MIN_WORDS) | repeats
            kept = ~failed & (score >= min_score)
            parts.append(struct_array(found | {"score": score, "base_failed": failed, "kept": kept}))
        return pa.concat_arrays(parts)

    return docs.withColumn("verdict", verdict(F.col(text)))
