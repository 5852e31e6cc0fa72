"""Finding benchmark passages in texts, allowing for a few edits.

A passage of m characters that occurs with at most e edits shares at least
m - q + 1 - q * e of its q-grams with the text (the q-gram lemma), and they lie
on diagonals no further than e apart. So the q-grams that a text shares with
each benchmark item are counted in overlapping diagonal bands, bands below that
count are dropped, and the others are checked by an alignment within the band.
Every occurrence within the edit budget is found, wherever it lies in the text.

The benchmark is searched in blocks of at most ``INDEX_CHARS`` characters, so
what each task holds stays bounded; every block looks at all texts.

Defined results: letter case and the kind of white space are ignored. NULL and
empty texts match nothing; benchmark items of fewer than q characters, or NULL,
are not searched. Equal items are each reported. The input's columns are passed
on as they are, except one named ``passages``, which is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.llm.textarrays import TextBlock, bound_batches, mix, text_blocks

Q = 8
EDIT_SHARE = 0.1
INDEX_CHARS = 4_000_000
FILTER_BITS = 22
ALIGN_ROWS = 256
_START = 1 << 14

#: Lower case for each letter that has one of a single character, a space for white space.
_FOLD = np.array(
    [32 if chr(c).isspace() else ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint32
)


def fold(codes: np.ndarray) -> np.ndarray:
    """Code points without letter case and kinds of white space."""
    return np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes)


def code_points(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The folded code points of a block, and where each text begins."""
    heads = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=heads[1:])
    codes = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return fold(codes), heads[block.bounds]


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``Q`` = 8 characters, built up from pairs."""
    out = codes.astype(np.uint64)
    for width, base in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        out = out[:-width] * np.uint64(base) + out[width:] if len(out) > width else out[:0]
    return mix(out)


class PassageIndex:
    """The q-grams of some benchmark items, with each item's edit budget."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = np.array([i for i, _ in items], np.int64)
        self.codes = [fold(np.frombuffer(t.encode("utf-32-le"), np.uint32)) for _, t in items]
        self.lengths = np.array([len(c) for c in self.codes])
        self.edits = np.minimum((self.lengths * EDIT_SHARE).astype(int), (self.lengths - Q) // Q)
        self.needed = self.lengths - Q + 1 - Q * self.edits
        grams = np.concatenate([gram_hashes(c) for c in self.codes])
        counts = self.lengths - Q + 1
        item = np.repeat(np.arange(len(items)), counts)
        offset = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(grams, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(text, item, band) of every diagonal band with enough shared q-grams.
        Band b of an item with e edits starts at diagonal b * (e + 1) and spans two such steps."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        text = np.searchsorted(bounds, at, "right") - 1
        real = (self.grams[slot] == hashes[at]) & (at + Q <= bounds[text + 1])
        at, slot, text = at[real], slot[real], text[real]
        times = self.first[slot + 1] - self.first[slot]
        where = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[where]
        diagonal = np.repeat(at - bounds[text], times) - self.offset[where]
        band = diagonal // (self.edits[item] + 1)
        low = int(band.min(initial=0)) - 1
        width = int(band.max(initial=0)) - low + 1
        key = (np.repeat(text, times) * len(self.ids) + item) * width + band - low
        steps, own = np.unique(key, return_counts=True)
        after = np.zeros_like(own)
        after[:-1] = np.where(steps[1:] == steps[:-1] + 1, own[1:], 0)
        alone = np.ones(len(steps), bool)
        alone[1:] = steps[1:] != steps[:-1] + 1
        found = np.concatenate([steps, steps[alone] - 1])
        counts = np.concatenate([own + after, own[alone]])
        item = found // width % len(self.ids)
        kept = counts >= self.needed[item]
        found = found[kept]
        return np.stack([found // width // len(self.ids), item[kept], found % width + low], axis=1)

    def align(self, codes: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Best alignment of each candidate's item within its band. Returns
        edits, start and end in the text, one row for each candidate.

        Cells hold edits * _START + start offset, so a cell's minimum also
        carries where its alignment began.
        """
        text, item, band = places.T
        edits, lengths = self.edits[item], self.lengths[item]
        width = 2 * (int(edits.max()) + 1)
        start = band * (edits + 1)
        columns = np.arange(lengths.max() + width)
        position = bounds[text][:, None] + start[:, None] + columns
        inside = (position >= bounds[text][:, None]) & (position < bounds[text + 1][:, None])
        window = np.where(inside, codes[np.clip(position, 0, len(codes) - 1)], np.uint32(0xFFFFFFFF))
        pattern = np.zeros((len(places), lengths.max()), np.uint32)
        for row, i in zip(pattern, item, strict=True):
            row[: self.lengths[i]] = self.codes[i]
        steps = np.arange(width) * _START
        outside = np.arange(width) >= 2 * (edits[:, None] + 1)
        cells = np.where(outside, 1 << 40, np.arange(width))
        best = np.zeros((len(places), 3), np.int64)
        for i in range(lengths.max()):
            moved = cells + _START * (pattern[:, i, None] != window[:, i : i + width])
            moved[:, :-1] = np.minimum(moved[:, :-1], cells[:, 1:] + _START)
            cells = np.minimum.accumulate(moved - steps, axis=1) + steps
            cells[outside] = 1 << 40
            for r in np.flatnonzero(lengths == i + 1):
                k = int(cells[r].argmin())
                best[r] = cells[r, k] // _START, start[r] + cells[r, k] % _START, start[r] + i + 1 + k
        size = bounds[text + 1] - bounds[text]
        best[:, 1], best[:, 2] = np.maximum(best[:, 1], 0), np.minimum(best[:, 2], size)
        return best

    def passages(self, block: TextBlock) -> list[list[tuple[int, int, int, int]]]:
        """(item id, start, end, edits) of the occurrences in each text of a block."""
        codes, bounds = code_points(block)
        found: list[dict] = [{} for _ in range(block.size)]
        places = self.candidates(codes, bounds) if len(codes) >= Q else np.zeros((0, 3), int)
        for first in range(0, len(places), ALIGN_ROWS):
            some = places[first : first + ALIGN_ROWS]
            for (text, item, _), (edits, start, end) in zip(some, self.align(codes, bounds, some), strict=True):
                if edits <= self.edits[item]:
                    known = found[text].setdefault((int(item), int(end)), (int(edits), int(start)))
                    found[text][int(item), int(end)] = min(known, (int(edits), int(start)))
        return [
            sorted((int(self.ids[item]), start, end, edits) for (item, end), (edits, start) in f.items()) for f in found
        ]


def index_blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[PassageIndex]:
    """Indexes over the benchmark, each of at most ``INDEX_CHARS`` characters or one longer item."""
    rows = benchmark.where(F.length(quote(text)) >= Q).select(F.col(quote(item)).cast("bigint"), F.col(quote(text)))
    block: list[tuple[int, str]] = []
    size = 0
    for number, content in rows.toLocalIterator():
        if block and size + len(content) > INDEX_CHARS:
            yield PassageIndex(block)
            block, size = [], 0
        block.append((-1 if number is None else number, content))
        size += len(content)
    if block:
        yield PassageIndex(block)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with a column ``passages``: an array of item_id, start, end and
    edits of every benchmark item that the text holds."""
    bound_batches(docs.sparkSession)
    kind = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"

    def search(index: PassageIndex):
        @F.arrow_udf(kind)
        def passages(texts: pa.Array) -> pa.Array:
            found = [f for block in text_blocks(texts) for f in index.passages(block)]
            values = np.array([p for f in found for p in f], np.int64).reshape(-1, 4)
            names = ["item_id", "start", "end", "edits"]
            columns = [pa.array(c.astype(np.int64 if i == 0 else np.int32)) for i, c in enumerate(values.T)]
            offsets = np.cumsum([0] + [len(f) for f in found], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=names))

        return passages(F.col(quote(text)))

    parts = [search(index) for index in index_blocks(benchmark, item, item_text)]
    return docs.withColumn("passages", F.concat(*parts) if parts else F.array().cast(kind))
