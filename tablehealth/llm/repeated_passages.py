"""Passages that several texts share, by a sparse suffix array.

A passage counts from ``MIN_WORDS`` words. Of all suffixes of a text only those at
selected places are kept: where a run of ``HEAD_WORDS`` words has the least hash among
its neighbours. The choice depends on nothing but these words, so texts that share a
passage keep a suffix at the same place of it.

Suffixes that begin alike are neighbours in the order of suffixes. They are brought
together by hashes of their first words instead of a sort, because equal rows can then
be combined before they are shuffled: a passage that a third of all texts share makes
one row for each task, and no run of neighbours has to fit into one task.

A kept suffix that another text has too is extended as far as a passage around it
reaches, ``SPACING - 1`` words to the left and as many to the right. Where both texts
agree on all of it, as within copies, that settles the match. Elsewhere, near the ends of
a passage, the suffixes that start up to as many words earlier are kept as well, and
compared by their first ``MIN_WORDS`` words, so every shared passage begins at a kept
suffix. Overlapping matches of a text are joined.

Defined results: texts below ``MIN_WORDS`` words, NULL and empty texts have no
passage. Repetitions within one text don't count; rows with the same id are one
text. Rows without an id, and columns other than id and text, are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.llm.textarrays import TextBlock, bound_batches, struct_array, text_blocks, window_hashes
from tablehealth.sources.tables import shared_dir

MIN_WORDS = 50
#: Words of a head, and the number of neighbouring places of which one is
#: selected: together they span MIN_WORDS.
HEAD_WORDS = 26
SPACING = MIN_WORDS - HEAD_WORDS + 1
#: Up to this many places go to every task; more are joined by a shuffle.
BROADCAST_PLACES = 4_000_000


def _spread(values: np.ndarray, width: int, pick: np.ufunc, before: bool) -> np.ndarray:
    """The least or greatest of ``width`` neighbouring values, from each value on or up to it."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        moved = out.copy()
        if before:
            moved[step:] = pick(out[step:], out[:-step])
        else:
            moved[:-step] = pick(out[:-step], out[step:])
        out, done = moved, done + step
    return out


def selected_heads(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word (counted within its text) and head hash of the selected heads."""
    _, _, firsts = block.words()
    hashes, at = window_hashes(block.word_hashes(), firsts, HEAD_WORDS)
    text = np.searchsorted(firsts, at, "right") - 1
    if len(hashes) < SPACING:
        return np.zeros(0, int), np.zeros(0, int), hashes[:0]
    least = _spread(hashes, SPACING, np.minimum, before=False)
    within = np.zeros(len(hashes), bool)
    within[: 1 - SPACING] = text[: 1 - SPACING] == text[SPACING - 1 :]
    chosen = _spread(np.where(within, least, 0), SPACING, np.maximum, before=True) == hashes
    return text[chosen], (at - firsts[text])[chosen], hashes[chosen]


def _lists(owner: np.ndarray, size: int, columns: dict[str, np.ndarray]) -> pa.ListArray:
    """One list of structs for each text, from rows ordered by text."""
    offsets = np.searchsorted(owner, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, struct_array(columns))


def _suffixes(texts: DataFrame) -> DataFrame:
    """The kept suffixes of all texts: id, place, head (a hash of the first words), and
    the words from ``first`` to ``last`` that a passage around the head can reach, with a hash."""

    @F.arrow_udf("array<struct<place: int, head: bigint, first: int, last: int, around: bigint>>")
    def suffixes(column: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(column):
            text, place, head = selected_heads(block)
            starts, ends, firsts = block.words()
            first = np.maximum(place - SPACING + 1, 0)
            last = np.minimum(place + MIN_WORDS, np.diff(firsts)[text])
            around = block.hashes(starts[firsts[text] + first], ends[firsts[text] + last - 1])
            columns = {
                "place": place.astype(np.int32),
                "head": head.view(np.int64),
                "first": first.astype(np.int32),
                "last": last.astype(np.int32),
                "around": around.view(np.int64),
            }
            parts.append(_lists(text, block.size, columns))
        return pa.concat_arrays(parts)

    return texts.select("id", F.inline(suffixes("text")))


def _windows(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Id, first word and hash of every window that holds one of the given heads."""

    @F.arrow_udf("array<struct<first: int, window: bigint>>")
    def windows(column: pa.Array, wanted: pa.Array) -> pa.Array:
        parts, done = [], 0
        for block in text_blocks(column):
            mine = wanted.slice(done, block.size)
            done += block.size
            _, _, firsts = block.words()
            hashes, at = window_hashes(block.word_hashes(), firsts, MIN_WORDS)
            text = np.repeat(np.arange(block.size), mine.value_lengths().to_numpy())
            head = firsts[text] + mine.flatten().to_numpy()
            real = head + HEAD_WORDS <= firsts[text + 1]
            text, head = text[real], head[real]
            change = np.zeros(firsts[-1] + 1, np.int64)
            np.add.at(change, np.maximum(head - SPACING + 1, firsts[text]), 1)
            np.add.at(change, head + 1, -1)
            near = np.cumsum(change)[at] > 0
            at, hashes = at[near], hashes[near]
            text = np.searchsorted(firsts, at, "right") - 1
            columns = {"first": (at - firsts[text]).astype(np.int32), "window": hashes.view(np.int64)}
            parts.append(_lists(text, block.size, columns))
        return pa.concat_arrays(parts)

    return texts.join(places, "id").select("id", F.inline(windows("text", "places")))


def _shared(rows: DataFrame, value: str) -> DataFrame:
    """The values that rows of different ids have."""
    ids = rows.groupBy(value).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return ids.where("low < high").select(value)


def _open_places(suffixes: DataFrame, extended: DataFrame) -> DataFrame:
    """The places near which suffixes have to be compared further: those that no other
    text agrees with all around, and, for the same heads, two texts of every match."""
    kinds = extended.groupBy("head").agg(F.bool_and("settled").alias("done")).where("not done")
    alone = suffixes.join(extended.where("not settled").select("head", "around"), ["head", "around"], "left_semi")
    partners = extended.where("settled").join(kinds, "head", "left_semi")
    partners = partners.select(F.inline(F.array("low", "high")))
    return alone.select("id", "place").union(partners)


def _joined(matches: DataFrame) -> DataFrame:
    """Overlapping matches (id, first, last) of each text as one passage."""
    text = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(text.rowsBetween(Window.unboundedPreceding, -1))
    starts = matches.distinct().withColumn("new", (F.col("first") > F.coalesce(reached, F.lit(-1))).cast("int"))
    passages = starts.withColumn("passage", F.sum("new").over(text)).groupBy("id", "passage")
    return passages.agg(F.min("first").alias("first_word"), F.max("last").alias("end_word")).drop("passage")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The passages of each text that another text repeats: id, ``first_word``
    and ``end_word`` (exclusive), counted in words from 0."""
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(quote(id_column)).cast("bigint").alias("id"), F.col(quote(text)).alias("text"))
    texts = texts.where("id is not null")
    suffixes = _suffixes(texts)
    suffixes = suffixes.join(_shared(suffixes.select("id", "head"), "head"), "head").checkpoint()
    ends = F.struct("id", "place")
    extended = suffixes.groupBy("head", "around").agg(F.min(ends).alias("low"), F.max(ends).alias("high"))
    extended = extended.withColumn("settled", F.expr("low.id < high.id")).checkpoint()
    settled = suffixes.join(extended.where("settled").select("head", "around"), ["head", "around"], "left_semi")
    places = _open_places(suffixes, extended).groupBy("id").agg(F.collect_set("place").alias("places")).checkpoint()
    total = places.agg(F.sum(F.size("places"))).collect()[0][0] or 0
    if total <= BROADCAST_PLACES:
        places = F.broadcast(places)
    windows = _windows(texts, places).checkpoint()
    repeated = windows.join(_shared(windows, "window"), "window")
    matches = repeated.select("id", "first", (F.col("first") + MIN_WORDS).alias("last"))
    return _joined(matches.union(settled.select("id", "first", "last"))).withColumnRenamed("id", id_column)
