"""Mining phrases whose words belong together, from a weighted de Bruijn graph.

Texts are cut into pieces at punctuation and line ends, and also at words that are too
rare to be in any phrase of the result, which a first pass finds. The graph's edges are
the runs of three words in the pieces, each with the number of its occurrences, and lead
from their first two words to their last two. Of the phrases only these longest runs are
counted. What pairs need follows from them: every occurrence of a pair either goes on
over an edge or ends its piece, so its count is the flow out of its node plus the pieces
that end with it.

A node through which all occurrences come in by one edge and leave by one edge is no
branch. Chains of such nodes are compacted into one path: a set phrase of any length
all of whose parts occur equally often.

A phrase of several words is scored by how often it occurs against its parts:
``SCALE`` * a * a / (l * r), rounded down, where a, l and r count the phrase, its first
part and the rest, for the cut with the lowest score. Phrases that mostly occur inside
a longer one are left out.

Words are told apart by 64-bit hashes, and counted per batch before they are shuffled, so
a phrase that is in every text costs one row for each batch of texts. Up to
``MAX_VOCABULARY`` frequent words, every task has their list, and edges name words by
their places in it; beyond that, edges hold the hashes and rare words too, which takes
more room and gives the same result.

Defined results: NULL and empty texts have no words. Texts without a language form a
language of their own, ``UNKNOWN``. Rows count as often as they occur, whatever their id.
Columns other than text and language are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.llm.textarrays import TextBlock, bound_batches, mix, text_blocks
from tablehealth.sources.tables import shared_dir

UNKNOWN = "und"
MIN_COUNT = 10
PER_LANGUAGE = 2000
SCALE = 1_000_000
#: A phrase is left out if a longer one around it has this share of its occurrences.
INSIDE_PCT = 50
BATCH_BYTES = 8_000_000
MAX_VOCABULARY = 8_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CUTS = np.zeros(256, bool)
_CUTS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORDS = "lang string, word string, hash bigint, n bigint"
_RUNS = "w1 bigint, w2 bigint, w3 bigint, n bigint"


def _counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct combination of keys, and how often it occurs."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.append(starts, len(order)))


def _words_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words between the given bytes, in ascending order of place."""
    offsets = np.append(np.stack([starts, ends], axis=1).ravel(), len(data)).astype(np.int32)
    spans = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    return spans.take(pa.array(np.arange(0, len(spans), 2)))


def _word_block(block: TextBlock, languages: np.ndarray) -> tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased block without punctuation, and for each word its hash, its text and
    its piece. ``languages`` has a hash of each text's language, which the words' hashes include."""
    data = _LOWER[block.data]
    cuts = _CUTS[data]
    data[cuts] = 0x20
    plain = TextBlock(data, block.bounds)
    starts, _, firsts = plain.words()
    text = np.repeat(np.arange(plain.size), np.diff(firsts))
    return plain, mix(plain.word_hashes() ^ languages[text]), text, np.cumsum(cuts)[starts] + text


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[TextBlock, np.ndarray, pa.Array]]:
    """Blocks of a batch of (text, hash of the language, language)."""
    done = 0
    for block in text_blocks(batch.column(0), BATCH_BYTES, 1 << 20):
        hashes, langs = (batch.column(i).slice(done, block.size) for i in (1, 2))
        yield block, hashes.to_numpy().view(np.uint64), langs
        done += block.size


def word_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """The words that occur at least ``min_count`` times in their language (lang, word,
    hash, n), and a row without a word for all words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, languages, langs in _blocks(batch):
                plain, words, text, _ = _word_block(block, languages)
                starts, ends, firsts = plain.words()
                hashes, first, counts = np.unique(words, return_index=True, return_counts=True)
                order = np.argsort(first)
                at = first[order]
                spelled = _words_at(plain.data, starts[at], ends[at])
                columns = [langs.take(pa.array(text[at])), spelled, pa.array(hashes[order].view(np.int64)), pa.array(counts[order])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "n"])
                none = pa.nulls(block.size, pa.string())
                columns = [langs, none, pa.array(np.zeros(block.size, np.int64)), pa.array(np.diff(firsts))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "n"])

    sums = texts.mapInArrow(count, _WORDS).groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
    return sums.where(f"n >= {min_count} or word is null")


def block_runs(words: np.ndarray, piece: np.ndarray, vocabulary: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
    """The runs of three words, or two at the end of a piece, with their counts. Words
    are numbered from 1 by their place in the sorted ``vocabulary``, 0 standing for none."""
    if vocabulary is None:
        ids = words.view(np.int64)
    else:
        place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        ids = np.where(vocabulary[place] == words, place + 1, 0)
    second, third = np.zeros((2, len(ids)), np.int64)
    second[:-1] = np.where(piece[1:] == piece[:-1], ids[1:], 0)
    third[:-1] = np.where(second[:-1] != 0, second[1:], 0)
    paired = np.flatnonzero((ids != 0) & (second != 0))
    runs = [column[paired] for column in (ids, second, third)]
    at, counts = _counted(runs)
    return [r[at] for r in runs], counts


def _runs(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """All runs of ``texts`` with their counts in a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, languages, _ in _blocks(batch):
                _, words, _, piece = _word_block(block, languages)
                runs, counts = block_runs(words, piece, vocabulary.value)
                yield pa.RecordBatch.from_arrays([*map(pa.array, runs), pa.array(counts)], ["w1", "w2", "w3", "n"])

    return texts.mapInArrow(count, _RUNS)


class SortedSums:
    """Sums of the last column by all others, over sorted rows that come in batches."""

    def __init__(self) -> None:
        self.open: list[np.ndarray] | None = None

    def add(self, columns: list[np.ndarray], end: bool = False) -> list[np.ndarray]:
        """The groups that these rows complete. The last group stays open until the ``end``."""
        if self.open is not None:
            columns = [np.append(o, c) for o, c in zip(self.open, columns, strict=True)]
        if not len(columns[0]):
            return columns
        *keys, values = columns
        new = np.ones(len(values), bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        starts = np.flatnonzero(new)
        groups = [*[k[starts] for k in keys], np.add.reduceat(values, starts)]
        self.open = None if end else [g[-1:] for g in groups]
        return groups if end else [g[:-1] for g in groups]


def _flows(runs: DataFrame, vocabulary: Broadcast, min_count: int) -> DataFrame:
    """Counts of edges and nodes from runs sorted within partitions that hold all runs of
    a node, with the hashes of their words."""

    def hashes(ids: np.ndarray) -> pa.Array:
        known = vocabulary.value
        return pa.array(ids if known is None else np.where(ids > 0, known[ids - 1].view(np.int64), 0))

    def flow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, nodes = SortedSums(), SortedSums()

        def frequent(columns: list[np.ndarray], end: bool = False) -> Iterator[pa.RecordBatch]:
            w1, w2, w3, n = edges.add(columns, end)
            v1, v2, out = nodes.add([w1, w2, n], end)
            for *words, counts in ([w1, w2, w3, np.where(w3 != 0, n, 0)], [v1, v2, np.zeros_like(v1), out]):
                kept = counts >= min_count
                places = [hashes(w[kept]) for w in words]
                yield pa.RecordBatch.from_arrays([*places, pa.array(counts[kept])], ["w1", "w2", "w3", "n"])

        for batch in batches:
            yield from frequent([c.to_numpy() for c in batch.columns])
        yield from frequent([np.zeros(0, np.int64)] * 4, end=True)

    return runs.mapInArrow(flow, _RUNS)


def phrase_counts(texts: DataFrame, words: DataFrame, min_count: int, max_vocabulary: int = MAX_VOCABULARY) -> DataFrame:
    """The pairs (with a w3 of 0) and triples of ``words`` that occur at least
    ``min_count`` times: w1, w2, w3 (hashes) and n."""
    frequent = words.where("word is not null").select("hash")
    listed = None
    if frequent.count() <= max_vocabulary:
        listed = np.sort(frequent.toArrow().column(0).to_numpy().view(np.uint64))
        if not len(listed):
            return texts.sparkSession.createDataFrame([], _RUNS)
    vocabulary = texts.sparkSession.sparkContext.broadcast(listed)
    runs = _runs(texts, vocabulary).repartition("w1", "w2").sortWithinPartitions("w1", "w2", "w3")
    return _flows(runs, vocabulary, min_count)


def _scored(phrases: DataFrame, cuts: list[tuple[str, str]]) -> DataFrame:
    """``phrases`` with l, r and score of the cut that scores least; ``cuts`` names
    the columns that count the two parts of each cut."""
    exact = {c: F.col(c).cast("decimal(20,0)") for c in {"a", *sum(cuts, ())}}
    scores = [
        F.struct(
            F.expr(f"(exact.a * exact.a * {SCALE}) div (exact.{left} * exact.{right})").alias("score"),
            F.lit(place).alias("place"),
            F.col(left).alias("l"),
            F.col(right).alias("r"),
        )
        for place, (left, right) in enumerate(cuts)
    ]
    best = F.array_min(F.array(*scores)).alias("cut")
    rows = phrases.withColumn("exact", F.struct(*[c.alias(name) for name, c in exact.items()]))
    return rows.select("*", best).select("*", "cut.l", "cut.r", "cut.score").drop("cut", "exact")


def _paths(edges: DataFrame) -> DataFrame:
    """The chains of edges through nodes that don't branch: ``edge`` and ``path``, the
    words of its whole chain. Edges that are no part of one are left out.

    Every edge points at the one before it, and in each round as far again, so a
    chain of a thousand edges takes ten rounds."""
    leaving = edges.where("a = pair_l").select("edge", "w1", "w2")
    coming = edges.where("a = pair_r").select(F.col("edge").alias("head"), F.col("w2").alias("w1"), F.col("w3").alias("w2"))
    chained = leaving.join(coming, ["w1", "w2"]).select("edge", "head", F.lit(1).alias("steps")).checkpoint()
    moved = not chained.isEmpty()
    while moved:
        ahead = chained.select(F.col("edge").alias("head"), F.col("head").alias("further"), F.col("steps").alias("more"))
        chained = chained.join(ahead, "head", "left").select(
            "edge",
            F.coalesce("further", "head").alias("head"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("moved"),
        )
        chained = chained.checkpoint()
        moved = not chained.where("moved").isEmpty()
        chained = chained.drop("moved")
    last = edges.select("edge", F.substring_index("phrase", " ", -1).alias("last"))
    ends = chained.join(last, "edge").groupBy("head").agg(F.sort_array(F.collect_list(F.struct("steps", "last"))).alias("ends"))
    heads = edges.select(F.col("edge").alias("head"), "phrase").join(ends, "head")
    whole = heads.select("head", F.concat_ws(" ", "phrase", F.array_join("ends.last", " ")).alias("path"))
    members = chained.select("edge", "head").union(ends.select("head", "head"))
    return members.join(whole, "head").select("edge", "path")


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = MIN_COUNT,
    per_language: int = PER_LANGUAGE,
    max_vocabulary: int = MAX_VOCABULARY,
) -> DataFrame:
    """The best phrases of each language: lang, rank (from 1), phrase, a, l, r, n (all
    words of the language), score, and ``path``, the set phrase that it is part of
    (the phrase itself if its surroundings vary)."""
    spark = docs.sparkSession
    shared_dir(spark)
    bound_batches(spark)
    language = F.coalesce(F.col(quote(lang)), F.lit(UNKNOWN))
    texts = docs.select(F.col(quote(text)).alias("text"), F.xxhash64(language).alias("hash"), language.alias("lang"))
    known = word_counts(texts, min_count).checkpoint()
    counts = phrase_counts(texts, known, min_count, max_vocabulary).checkpoint()
    words = known.where("word is not null").withColumnRenamed("hash", "w1")
    first = words.select("w1", "lang", F.col("word").alias("word_1"), F.col("n").alias("one_l"))
    second = words.select(F.col("w1").alias("w2"), F.col("word").alias("word_2"), F.col("n").alias("one_r"))
    pairs = counts.where("w3 = 0").select("w1", "w2", F.col("n").alias("a")).join(first, "w1").join(second, "w2")
    pairs = pairs.withColumn("phrase", F.concat_ws(" ", "word_1", "word_2")).checkpoint()
    left = pairs.select("w1", "w2", "lang", "phrase", "one_l", F.col("a").alias("pair_l"))
    right = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), "word_2", "one_r", F.col("a").alias("pair_r"))
    edges = counts.where("w3 <> 0").select("w1", "w2", "w3", F.col("n").alias("a"))
    edges = edges.join(left, ["w1", "w2"]).join(right, ["w2", "w3"])
    edges = edges.withColumn("phrase", F.concat_ws(" ", "phrase", "word_2")).withColumn("edge", F.xxhash64("w1", "w2", "w3"))
    edges = edges.checkpoint()
    around = edges.select("w1", "w2", "a").union(edges.select("w2", "w3", "a"))
    around = around.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    free = pairs.join(around, ["w1", "w2"], "left").where(f"longer is null or 100 * longer < {INSIDE_PCT} * a")
    columns = ["lang", "phrase", "a", "l", "r", "score", "edge"]
    found = (
        _scored(free.withColumn("edge", F.lit(None).cast("bigint")), [("one_l", "one_r")])
        .select(*columns)
        .union(_scored(edges, [("one_l", "pair_r"), ("pair_l", "one_r")]).select(*columns))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    totals = known.where("word is null").select("lang", "n")
    return (
        ranked.join(totals, "lang")
        .join(_paths(edges), "edge", "left")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score", F.coalesce("path", "phrase").alias("path"))
    )
