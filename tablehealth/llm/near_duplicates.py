"""Near-duplicate texts by order-preserving MinHash.

A text is its sequence of five-word shingles, each labelled with how often it
occurred before, so all are distinct. Every hash function picks the few shingles
with the least hashes and keeps them in text order; texts that agree on one such
ordered sample become candidates. Unlike a plain MinHash, the sample tells texts
apart that hold the same shingles in another order.

Candidates are checked by a banded alignment of their shingle sequences: the
longest common subsequence within the diagonals that a sufficient match can
reach. The similarity is the aligned part over all shingles of both texts; from
``SIMILARITY`` on two texts are linked, and linked texts form a class.

Texts with the same words in the same order are joined first and stand as one
text. A sample value shared by very many texts is split into groups by a hash of
the id, another split for each hash function, so no task holds the whole group,
and its texts are linked through the group's most central text and their
neighbours instead of all pairs.

Texts built on a common template share samples although most of them are not
similar. Where the texts of a sample end up in several classes, the pairs not yet
compared are searched by what is rare in them: two similar texts always share one
of the few shingles that are the rarest of each. No pair is lost in this step.

Defined results: texts of fewer than five words are a single shingle, the whole
text; NULL and empty texts have no words and are copies of each other. Rows
without an id are left out. Other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.llm.selection import sent_if_small
from tablehealth.llm.textarrays import TextBlock, bound_batches, mix, struct_array, text_blocks, window_hashes
from tablehealth.operators.components import connected_components
from tablehealth.sources.tables import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Samples for each text, and shingles in a sample: texts of similarity 0.8
#: agree on at least one sample with a probability above 0.999.
SAMPLES = 16
SAMPLE_SIZE = 4
GROUP_TEXTS = 5_000
#: The least part of the shingles of two similar texts, counted together, that is aligned in each.
ALIGNED = SIMILARITY / (1 + SIMILARITY)
#: Shingles are counted by a part of their hash. Which are taken for rare changes
#: the number of pairs to compare, not the result.
COUNTERS = 1 << 20
PAIRS_AT_ONCE = 250_000

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, SAMPLES), dtype=np.uint64) | np.uint64(1)


def labelled_shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the labelled shingles of all texts in order, and the first one
    of each text."""
    words = block.word_hashes()
    _, _, firsts = block.words()
    counts = np.diff(firsts)
    long, at = window_hashes(words, firsts, SHINGLE_WORDS)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.array([_sequence_hash(words[firsts[i] : firsts[i + 1]]) for i in short], np.uint64)
    places = np.concatenate([at, firsts[short]])
    order = np.argsort(places, kind="stable")
    hashes = np.concatenate([long, whole])[order]
    bounds = np.searchsorted(places[order], firsts)
    owner = np.repeat(np.arange(block.size), np.diff(bounds)).astype(np.uint64)
    keys = mix(hashes ^ mix(owner + np.uint64(1)))
    by_key = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[by_key[1:]] != keys[by_key[:-1]]
    runs = np.flatnonzero(new)
    seen = np.empty(len(keys), np.uint64)
    seen[by_key] = np.arange(len(keys)) - np.repeat(runs, np.diff(np.append(runs, len(keys))))
    return mix(hashes + seen), bounds


def _sequence_hash(hashes: np.ndarray, seed: int = 1) -> np.uint64:
    """An order-sensitive hash of a sequence of hashes."""
    steps = np.arange(seed, seed + len(hashes), dtype=np.uint64)
    return np.bitwise_xor.reduce(mix(hashes + mix(steps)), initial=np.uint64(len(hashes)))


def ordered_samples(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, a hash of the few least shingles in text order."""
    size = min(SAMPLE_SIZE, len(shingles))
    out = np.empty(SAMPLES, np.uint64)
    step = max(1, 1_000_000 // len(shingles))
    for first in range(0, SAMPLES, step):
        add, times = _SEEDS[:, first : first + step, None]
        draws = (shingles ^ add) * times
        least = np.sort(np.argpartition(draws, size - 1, axis=1)[:, :size], axis=1)
        value = np.full(len(draws), size, np.uint64)
        for j in range(size):
            value = mix(value * np.uint64(31) + shingles[least[:, j]])
        out[first : first + step] = value
    return out


def sketch(block: TextBlock) -> Iterator[tuple[np.uint64, np.uint64, int, np.ndarray]]:
    """For each text two hashes of its words, its number of shingles and its samples."""
    words = block.word_hashes()
    _, _, firsts = block.words()
    shingles, bounds = labelled_shingles(block)
    for i in range(block.size):
        own = words[firsts[i] : firsts[i + 1]]
        part = shingles[bounds[i] : bounds[i + 1]]
        samples = ordered_samples(part) if len(part) else np.zeros(0, np.uint64)
        yield _sequence_hash(own), _sequence_hash(own, 1 << 32), len(part), samples


def alignment_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned shingles over all shingles of two sequences without repetitions,
    or 0 if that is below ``SIMILARITY``.

    As no shingle repeats, the longest common subsequence is the longest
    increasing run of matching positions. A pair that reaches the limit leaves
    few shingles unmatched, which bounds how far its matches are off the diagonal.
    """
    needed = ALIGNED * (len(a) + len(b))
    order = np.argsort(b)
    slot = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    at = order[slot]
    places = np.arange(len(a))
    band = len(a) + len(b) - 2 * needed
    matched = at[(b[at] == a) & (np.abs(at - places) <= band)]
    if len(matched) < needed - 1e-9:
        return 0.0
    aligned = len(matched)
    if np.any(np.diff(matched) < 0):
        tails: list[int] = []
        for position in matched.tolist():
            k = bisect_left(tails, position)
            tails[k : k + 1] = [position]
        aligned = len(tails)
    similarity = aligned / (len(a) + len(b) - aligned)
    return similarity if similarity >= SIMILARITY - 1e-9 else 0.0


def _sketches(docs: DataFrame) -> DataFrame:
    @F.arrow_udf("word_hash bigint, word_hash_2 bigint, n_shingles int, samples array<bigint>")
    def sketched(texts: pa.Array) -> pa.Array:
        rows = [row for block in text_blocks(texts) for row in sketch(block)]
        first, second, counts, samples = zip(*rows, strict=True)
        offsets = np.cumsum([0] + [len(s) for s in samples], dtype=np.int32)
        return struct_array(
            {
                "word_hash": np.array(first, np.uint64).view(np.int64),
                "word_hash_2": np.array(second, np.uint64).view(np.int64),
                "n_shingles": np.array(counts, np.int32),
                "samples": pa.ListArray.from_arrays(offsets, np.concatenate(samples).view(np.int64)),
            }
        )

    return docs.select("id", sketched("text").alias("s")).select("id", "s.*")


def _neighbour_links(members: DataFrame) -> DataFrame:
    """Links within each group of texts that share a sample: every text to the
    group's most central one and to the one before it. ``members`` has sample,
    part, centrality and id. Columns: a, b."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(4, np.int64)
        started = False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns[:3]] + [np.zeros(batch.num_rows, np.int64)], axis=1)
            before = np.concatenate([last[None], rows[:-1]])
            same = (rows[:, :2] == before[:, :2]).all(axis=1)
            same[0] &= started
            heads = np.where(same, -1, np.arange(len(rows)))
            heads = np.maximum.accumulate(heads)
            leader = np.where(heads >= 0, rows[np.maximum(heads, 0), 2], last[3])
            ids = np.concatenate([rows[same, 2], rows[same, 2]])
            others = np.concatenate([leader[same], before[same, 2]])
            last, started = rows[-1].copy(), True
            last[3] = leader[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(ids, others)), pa.array(np.maximum(ids, others))], ["a", "b"]
            )

    ordered = members.repartition("sample", "part").sortWithinPartitions("sample", "part", F.desc("centrality"), "id")
    return ordered.select("sample", "part", "id").mapInArrow(link, "a bigint, b bigint").distinct()


def _members(sketches: DataFrame) -> DataFrame:
    """The texts of every sample that several texts share: sample, id and the number of texts."""
    samples = sketches.select("id", F.posexplode("samples").alias("at", "value")).select(
        "id", F.xxhash64("at", "value").alias("sample")
    )
    shared = samples.groupBy("sample").agg(F.count("*").alias("n")).where("n > 1")
    return samples.join(shared, "sample")


def _candidate_links(members: DataFrame) -> DataFrame:
    """Pairs of texts to compare, from the samples they share."""
    central = members.groupBy("id").agg(F.sum("n").alias("centrality"))
    parts = F.ceil(F.col("n") / GROUP_TEXTS)
    part = F.pmod(F.xxhash64("sample", "id"), parts).cast("bigint")
    return _neighbour_links(members.join(central, "id").select("sample", part.alias("part"), "centrality", "id"))


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts, with their class so far, of every sample whose texts are in
    several classes. Up to three texts have all been compared with each other."""
    known = classes.select(F.col("node").alias("id"), "component")
    texts = members.where("n > 3").join(known, "id", "left")
    texts = texts.select("sample", "id", F.coalesce("component", "id").alias("class"))
    mixed = texts.groupBy("sample").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return texts.join(mixed.select("sample"), "sample").select("id", "class").distinct()


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall on each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                at = (labelled_shingles(block)[0] % np.uint64(COUNTERS)).astype(np.int64)
                total += np.bincount(at, minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    sums = texts.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    return counts


def rarest_shingles(block: TextBlock, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of each text, rarest first, as far as the first one shared
    with a similar text can be: text, shingle, the text's number of shingles and
    how many of them are left from this one on."""
    shingles, bounds = labelled_shingles(block)
    text = np.repeat(np.arange(block.size), np.diff(bounds))
    n = counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((shingles, n, text))
    size = np.diff(bounds)[text]
    left = size - (np.arange(len(text)) - bounds[text])
    kept = (left >= SIMILARITY * size - 1e-6) & (n[order] > 1)
    return text[kept], shingles[order][kept], size[kept], left[kept]


def _rare_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of different classes that share a shingle and have enough shingles
    left from it on to be similar. ``table`` is sorted by shingle and size."""
    names = ("shingle", "size", "left", "id", "class")
    shingle, size, left, ids, classes = (table.column(n).to_numpy() for n in names)
    group = np.cumsum(np.append(True, shingle[1:] != shingle[:-1])) << 32
    largest = np.floor(left / ALIGNED - size + 1e-6).astype(np.int64)
    first = np.searchsorted(group + size, group + np.ceil(SIMILARITY * size - 1e-6).astype(np.int64))
    last = np.minimum(np.arange(len(size)), np.searchsorted(group + size, group + largest, "right"))
    ends = np.cumsum(np.maximum(last - first, 0))
    done = 0
    while done < len(size):
        before = ends[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
        lengths = np.diff(ends[done:stop], prepend=before)
        longer = np.repeat(np.arange(done, stop), lengths)
        shorter = first[longer] + np.arange(len(longer)) - np.repeat(ends[done:stop] - lengths - before, lengths)
        fits = (largest[shorter] >= size[longer]) & (classes[shorter] != classes[longer])
        a, b = ids[shorter[fits]], ids[longer[fits]]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
        done = stop


def _rare_links(texts: DataFrame) -> DataFrame:
    """All pairs of different classes that may be similar; ``texts`` has id, class and text."""
    counts = _shingle_counts(texts)

    @F.arrow_udf("array<struct<shingle: bigint, size: int, left: int>>")
    def rarest(column: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(column):
            text, shingles, size, left = rarest_shingles(block, counts)
            offsets = np.searchsorted(text, np.arange(block.size + 1)).astype(np.int32)
            columns = {"shingle": shingles.view(np.int64), "size": size.astype(np.int32), "left": left.astype(np.int32)}
            parts.append(pa.ListArray.from_arrays(offsets, struct_array(columns)))
        return pa.concat_arrays(parts)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle = batch.column(0).to_numpy()
            if group and group[-1].column(0)[-1].as_py() != shingle[-1]:
                start = int(np.argmax(shingle == shingle[-1]))
                yield from _rare_pairs(pa.Table.from_batches([*group, batch.slice(0, start)]))
                group = [batch.slice(start)]
            else:
                group.append(batch)
        if group:
            yield from _rare_pairs(pa.Table.from_batches(group))

    rare = texts.select("id", "class", F.inline(rarest("text"))).select("shingle", "size", "left", "id", "class")
    ordered = rare.repartition("shingle").sortWithinPartitions("shingle", "size")
    return ordered.mapInArrow(pair, "a bigint, b bigint").distinct()


def _verified(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The links whose texts are similar enough; ``texts`` has id and text."""

    @F.arrow_udf("binary")
    def sequence(column: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(column):
            shingles, bounds = labelled_shingles(block)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            out += [short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        numbers = ((np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)) for a, b in pairs)
        return pa.array([alignment_similarity(a, b) for a, b in numbers], pa.float64())

    ends = sent_if_small(links.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    # Written once, so that no task runs a second Python worker beside the comparison.
    sequences = texts.join(ends, "id").select("id", sequence("text").alias("sequence")).checkpoint()
    first = sequences.select(F.col("id").alias("a"), F.col("sequence").alias("sequence_a"))
    second = sequences.select(F.col("id").alias("b"), F.col("sequence").alias("sequence_b"))
    compared = links.join(first, "a").join(second, "b")
    # Spark would align a pair twice, for the filter and for the result, if it could repeat the call.
    once = similarity.asNondeterministic()
    return compared.select("a", "b", once("sequence_a", "sequence_b").alias("similarity")).where("similarity > 0")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every text: id, ``class_id`` (the smallest id of the class)
    and ``n_links``, the number of other texts it was found similar to."""
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(quote(id_column)).cast("bigint").alias("id"), F.col(quote(text)).alias("text"))
    rows = rows.where("id is not null")
    sketches = _sketches(rows).checkpoint()
    same = ["word_hash", "word_hash_2"]
    different = sketches.groupBy(*same).agg(F.min("id").alias("id"))
    members = _members(sketches.join(different, ["id", *same]).select("id", "samples")).checkpoint()
    similar = _verified(_candidate_links(members).checkpoint(), rows).checkpoint()
    classes = connected_components(similar, "a", "b")
    unsettled = sent_if_small(_unsettled(members, classes))
    if not unsettled.isEmpty():
        links = _rare_links(rows.join(unsettled, "id")).checkpoint()
        similar = similar.unionByName(_verified(links, rows)).checkpoint()
        classes = connected_components(similar, "a", "b")
    degrees = similar.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    found = (
        different.withColumnRenamed("id", "node")
        .join(classes, "node", "left")
        .join(degrees, "node", "left")
        .select(*same, F.coalesce("component", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    return sketches.select("id", *same).join(found, same).select(F.col("id").alias(id_column), "class_id", "n_links")
