"""Scanning texts for secrets: known formats, and strings too random to be words.

Known formats are assignments to a password-like name, cloud access keys and
long hexadecimal strings. Any other long token, and any long part of a token that
no known format covers, is scanned by a sliding window:
the Shannon entropy of the window's characters is kept up to date from counts
as the window moves, and compared with the limit of the token's character
class. An allow-list suppresses harmless tokens such as UUIDs and
hyphenated words; it never suppresses a known format.

Defined results: a NULL or empty text has no span. Spans are in code points, the
end exclusive. Columns other than the text are passed on as they are, except
one named ``secrets``, which ``find_secrets`` replaces.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote
from tablehealth.llm.textarrays import bound_batches

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_TOKEN = 20
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}")

#: Character classes from narrow to wide: name, all its characters, window
#: length, and the least entropy in bits a character of a suspicious window.
CLASSES = (
    ("capitals", re.compile(r"[A-Z0-9]+"), 20, 3.4),
    ("mixed", re.compile(r"[A-Za-z0-9+/_=-]+"), 20, 3.7),
)

ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    # Words, joined or numbered. Capitals may start a word or fill it; a small
    # letter alone between capitals is what random keys have and words lack.
    r"(?:[A-Z]*+[a-z]{2,}+|[A-Z]++|(?<![A-Za-z])[a-z]|[-_/=+])*+[0-9]{0,4}",
    r"[0-9+/_=-]+",  # numbers, dates, rulers
)

#: A text without any of these holds no span, so Python never looks at it.
SUSPECT = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]|[0-9a-f]{16}|[A-Za-z0-9+/_=-]{20}"
)


def window_entropies(token: str, width: int) -> list[float]:
    """Entropy in bits of every window of ``width`` characters of ``token``."""
    cost = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    counts = dict.fromkeys(token, 0)
    total = 0.0
    out = []
    for i, char in enumerate(token):
        counts[char] += 1
        total += cost[counts[char]] - cost[counts[char] - 1]
        if i >= width:
            gone = token[i - width]
            total -= cost[counts[gone]] - cost[counts[gone] - 1]
            counts[gone] -= 1
        if i >= width - 1:
            out.append(math.log2(width) - total / width)
    return out


def random_part(token: str) -> tuple[int, int] | None:
    """The stretch of ``token`` from the first to the last suspicious window."""
    _, _, width, limit = next(c for c in CLASSES if c[1].fullmatch(token))
    high = [i for i, bits in enumerate(window_entropies(token, width)) if bits >= limit]
    return (high[0], high[-1] + width) if high else None


def uncovered(start: int, end: int, known: list[tuple[int, int, int]], at: int) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` outside the sorted spans ``known[at:]``."""
    while at < len(known) and known[at][0] < end:
        if start < known[at][0]:
            yield start, known[at][0]
        start = max(start, known[at][1])
        at += 1
    if start < end:
        yield start, end


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, end, index of the kind) of every secret, in text order."""
    found = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    known = sorted(found)
    at = 0
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        for start, end in uncovered(*m.span(), known, at):
            if end - start < m.end() - m.start():
                # A separator next to a known secret belongs to neither side.
                start += end - start - len(text[start:end].lstrip("+/_=-"))
            part = text[start:end]
            if len(part) >= MIN_TOKEN and not allowed.fullmatch(part) and (found_at := random_part(part)):
                found.append((start + found_at[0], start + found_at[1], 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of kind, start and end of
    every secret of the text, by start and then in the order of ``KINDS``."""
    bound_batches(docs.sparkSession)
    pattern = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        harmless = re.compile(pattern)
        counts = np.zeros(len(texts) + 1, np.int32)
        found = []
        for i in np.flatnonzero(pc.match_substring_regex(texts, SUSPECT).fill_null(False).to_numpy(zero_copy_only=False)):
            own = secret_spans(texts[int(i)].as_py(), harmless)
            counts[i + 1] = len(own)
            found += own
        starts, ends, kinds = np.array(found, np.int32).reshape(-1, 3).T
        names = pa.array(np.array(KINDS, object)[kinds], pa.string())
        values = pa.StructArray.from_arrays([names, pa.array(starts), pa.array(ends)], names=["kind", "start", "end"])
        return pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), values)

    return docs.withColumn("secrets", spans(F.col(quote(text))))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; overlapping
    spans become one mark, everything else stays as it was."""
    bound_batches(docs.sparkSession)
    pattern = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    def clean(value: str, harmless: re.Pattern) -> str:
        parts, done = [], 0
        for start, end, _ in secret_spans(value, harmless):
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        harmless = re.compile(pattern)
        suspect = pc.match_substring_regex(texts, SUSPECT).fill_null(False)
        cleaned = [clean(v, harmless) for v in texts.filter(suspect).to_pylist()]
        return pc.replace_with_mask(texts, suspect, pa.array(cleaned, texts.type))

    return docs.withColumn(text, redacted(F.col(quote(text))))
