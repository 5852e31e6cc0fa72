"""Formatting chat messages as training text.

A message is a role and a list of typed parts: text, images, audio and
documents. A visitor flattens the parts in order. Text is escaped so that it
can't be mistaken for the template's own marks; every other part becomes a
placeholder, with a reference to the attachment and the number of tokens the
placeholder stands for once a model expands it. The template then wraps the
message, and records which characters belong to the training loss: the content
of assistant messages.

Escaping is reversible: any control string gets a backslash after its first
character, and one that already has backslashes there gets one more.

Defined results: NULL text is empty, a NULL role is the empty role, a NULL or
empty list of parts makes an empty message. Parts of an unknown kind become a
placeholder of their own that stands for no token. Messages are formatted one
by one, so a conversation of any length is never gathered in memory; equal
messages stay, and ties in the turn number go by role and text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehealth.functions.exprs import quote

PARTS = (
    "array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
)
BEGIN, END = "<|begin|>", "<|end|>"

#: Control strings of this template and of other common chat templates.
CONTROL = re.compile(r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)")
MESSAGE = re.compile(r"<\|begin\|>(.*?)<\|role\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without anything that reads as a control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Flattens the parts of one message and notes its attachments."""

    #: Pixels of an image patch, audio tokens a second, tokens a document page.
    patch = 28
    audio_rate = 12.5
    page_tokens = 600

    def __init__(self) -> None:
        self.content: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        handler = getattr(self, f"visit_{part['kind']}", None)
        if handler is None:
            self.attach(part, "attachment", 0)
        else:
            handler(part)

    def visit_text(self, part: dict) -> None:
        self.content.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        tokens = math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch)
        self.attach(part, "image", tokens)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, "audio", math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self.attach(part, "document", (part["pages"] or 0) * self.page_tokens)

    def attach(self, part: dict, mark: str, tokens: int) -> None:
        position = sum(map(len, self.content))
        self.content.append(f"<|{mark}|>")
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "position": position, "tokens": tokens})


def format_message(role: str | None, parts: list[dict] | None) -> dict:
    """One message in the template: its text, the loss span within it, and its attachments."""
    visitor = PartVisitor()
    for part in parts or []:
        if part is not None:
            visitor.visit(part)
    head = f"{BEGIN}{escape(role or '')}<|role|>"
    content = "".join(visitor.content)
    learned = len(content) if role == "assistant" else 0
    for attachment in visitor.attachments:
        attachment["position"] += len(head)
    return {
        "formatted": f"{head}{content}{END}",
        "loss_start": len(head),
        "loss_end": len(head) + learned,
        "attachments": visitor.attachments,
    }


def text_parts(messages: DataFrame, text: str = "text") -> DataFrame:
    """``messages`` with a column ``parts`` that holds ``text`` as its only part."""
    others = [F.lit(None).alias(n) for n in ("uri", "width", "height", "seconds", "pages")]
    part = F.struct(F.lit("text").alias("kind"), F.col(quote(text)).alias("text"), *others)
    return messages.withColumn("parts", F.array(part).cast(PARTS))


def format_messages(messages: DataFrame, role: str = "role", parts: str = "parts") -> DataFrame:
    """``messages`` with a struct column ``message``: ``formatted``, the loss
    span ``loss_start`` to ``loss_end`` in its characters, and ``attachments``
    with their kind, reference, position and expanded token count."""
    attachment = "struct<kind: string, uri: string, position: int, tokens: int>"

    @F.arrow_udf(f"formatted string, loss_start int, loss_end int, attachments array<{attachment}>")
    def message(roles: pa.Array, contents: pa.Array) -> pa.Array:
        kinds = pa.struct(
            [
                ("formatted", pa.string()),
                ("loss_start", pa.int32()),
                ("loss_end", pa.int32()),
                (
                    "attachments",
                    pa.list_(
                        pa.struct(
                            [("kind", pa.string()), ("uri", pa.string()), ("position", pa.int32()), ("tokens", pa.int32())]
                        )
                    ),
                ),
            ]
        )
        rows = [format_message(r, p) for r, p in zip(roles.to_pylist(), contents.to_pylist(), strict=True)]
        return pa.array(rows, kinds)

    return messages.withColumn("message", message(F.col(quote(role)), F.col(quote(parts))))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every message in a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in MESSAGE.findall(formatted)]


class _Digest:
    """Running figures of one conversation, read back from its formatted text."""

    def __init__(self, conversation: int | None) -> None:
        self.conversation = conversation
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[loss_start:loss_end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (
            self.conversation,
            self.n_turns,
            self.turns.hexdigest(),
            self.loss_chars,
            self.loss.hexdigest(),
            self.formatted_chars,
        )


DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Length and checksums of each formatted conversation, read back from the
    formatted text. ``messages`` has conv_id, turn, role, text and ``message``.
    Messages stream through in order; only running figures are kept."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        types = [pa.string() if "sha" in n else pa.int64() for n in names]
        running = None
        for batch in batches:
            done = []
            for conversation, formatted, start, end in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if running is None or running.conversation != conversation:
                    done += [running.row()] if running else []
                    running = _Digest(conversation)
                running.add(formatted, start, end)
            yield _table(done, names, types)
        if running:
            yield _table([running.row()], names, types)

    ordered = messages.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text"
    )
    return ordered.select("conv_id", "message.formatted", "message.loss_start", "message.loss_end").mapInArrow(
        digest, DIGESTS
    )


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
